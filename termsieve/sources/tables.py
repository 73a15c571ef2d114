"""Schemas and readers for the Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termsieve.sources.files import join_path

TEXT_SCHEMA = "file_id bigint, line string"
FEED_SCHEMA = "line_id bigint, file_id bigint, delivered_at timestamp, line string"
RUN_SCHEMA = "run_id bigint, line_no bigint, line string"
STOPWORD_SCHEMA = "list_name string, line string"

SCHEMAS = {
    "reviews": (
        "review_id bigint, reviewer_id string, product_id string, reviewer_name string, "
        "helpful array<bigint>, review_text string, overall double, summary string, "
        "unix_review_time bigint, review_time string, category string"
    ),
    "review_feed": FEED_SCHEMA,
    "text_lines": TEXT_SCHEMA,
    "stopword_lines": STOPWORD_SCHEMA,
    "count_lines": RUN_SCHEMA,
    "score_lines": RUN_SCHEMA,
    "toplist_lines": RUN_SCHEMA,
    "word_count_lines": RUN_SCHEMA,
    "report_lines": "run_id bigint, edition string, line_no bigint, line string",
    "documents": "doc_id bigint, text string, lang string, source string",
    "labels": "doc_id bigint, quality bigint",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of ``table_name`` in a data directory."""
    return join_path(data_dir, f"{table_name}.parquet")


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read ``path`` with the schema of ``table_name``, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load ``table_name`` from a data directory."""
    return read_table(spark, table_path(data_dir, table_name), table_name)
