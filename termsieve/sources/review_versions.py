"""Deduplicate a table of review versions to the latest version of each review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, struct

REVIEW_KEY_COLUMNS = ["reviewer_id", "product_id"]
CONTENT_COLUMNS = ["category", "review_text"]


def version_sort_key() -> Column:
    """Return the sort key for versions. Content columns break ties deterministically."""
    return struct("delivered_at", "sequence", *CONTENT_COLUMNS)


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return each review's latest version, with ``was_stored`` true if any version was stored."""
    latest_df = versions.groupBy(*REVIEW_KEY_COLUMNS).agg(
        F.max(version_sort_key()).alias("newest"),
        bool_or("was_stored").alias("was_stored"),
    )
    return latest_df.select(*REVIEW_KEY_COLUMNS, "newest.*", "was_stored")
