"""Text reports: one ``category term:score ...`` line per category, then the dictionary line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    max_by,
    posexplode,
    regexp_extract_all,
    regexp_substr,
    struct,
    substring_index,
    when,
)

from termsieve.functions.json_values import NUMBER_PATTERN, is_finite
from termsieve.runtime import evaluate_once, join_totals
from termsieve.sources.files import join_path, list_names, rename
from termsieve.sources.lines import read_runs
from termsieve.sources.stages import REPORT_FILE, get_overwrite_writer


def write_report(report: DataFrame, output_dir: str) -> str:
    """Write a report as a single sorted file in a dedicated directory and return the file path.

    A single partition is enough because the report has only one line per category.
    """
    spark = report.sparkSession
    sorted_df = report.repartition(1).sortWithinPartitions("line_no")
    get_overwrite_writer(sorted_df.select("line"), output_dir).text(output_dir)
    (part_file,) = (
        name for name in list_names(spark, output_dir) if name.startswith("part-")
    )
    rename(spark, join_path(output_dir, part_file), join_path(output_dir, REPORT_FILE))
    return join_path(output_dir, REPORT_FILE)


def write_run_reports(reports: DataFrame, output_dir: str) -> None:
    """Write each run's report as a single sorted file in its ``run_id=<number>`` partition."""
    sorted_df = reports.repartition("run_id").sortWithinPartitions("run_id", "line_no")
    get_overwrite_writer(sorted_df.select("run_id", "line"), output_dir).partitionBy(
        "run_id"
    ).text(output_dir)


def split_report_line(line: Column | str) -> Column:
    """Split a report line into fields on ASCII whitespace."""
    return regexp_extract_all(line, lit(r"\S+"), 0)


def parse_entry(field: Column) -> Column:
    """Parse a ``term:score`` field into a struct of ``term`` and ``chi2``, or null if malformed."""
    chi2 = substring_index(field, ":", -1).try_cast("double")
    is_valid = field.rlike(rf"\A[^:]++:{NUMBER_PATTERN}\z") & is_finite(chi2)
    term = substring_index(field, ":", 1)
    return when(is_valid, struct(term.alias("term"), chi2.alias("chi2")))


def mark_dictionary(lines: DataFrame, report_keys: Sequence[str]) -> DataFrame:
    """Add ``is_dictionary``, true on the last line of each report, and the line's ``category``.

    ``report_keys`` are the columns that identify a report. Blank lines are dropped, except for a
    blank dictionary line.
    """
    last_line_df = lines.groupBy(*report_keys).agg(
        F.max("line_no").alias("line_no"), lit(1).alias("is_last")
    )
    flagged_df = join_totals(
        lines, last_line_df, [*report_keys, "line_no"], "left"
    ).select(
        *lines.columns,
        isnotnull("is_last").alias("is_dictionary"),
        regexp_substr("line", lit(r"\S+")).alias("category"),
    )
    return flagged_df.filter(col("is_dictionary") | col("category").isNotNull())


def parse_reports(
    lines: DataFrame, report_keys: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Parse each report into a ranking with ``category``, ``rank``, ``term`` and ``chi2``.

    Duplicate categories keep their last line. ``rank`` is the field's position in the line, so a
    malformed field leaves a gap instead of shifting the entries after it.
    """
    latest_df = (
        mark_dictionary(lines, report_keys)
        .filter(~col("is_dictionary"))
        .groupBy(*report_keys, "category")
        .agg(max_by("line", "line_no").alias("line"))
    )
    fields_df = latest_df.select(
        *report_keys, "category", posexplode(split_report_line("line"))
    )
    return (
        evaluate_once(fields_df.filter(col("pos") > 0), entry=parse_entry(col("col")))
        .filter(col("entry").isNotNull())
        .select(
            *report_keys, "category", col("pos").cast("bigint").alias("rank"), "entry.*"
        )
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the ranking from a single report file."""
    return parse_reports(read_runs(spark, path)).drop("run_id")
