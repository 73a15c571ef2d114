"""Remove boilerplate lines repeated across a host's documents and apply quality filters."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from termsieve.llm.execution import (
    digest,
    prepare_for_udf,
    checkpoint_and_release_shuffles,
    text_or_empty,
    with_lookup,
)
from termsieve.llm.text_measures import MEASURES, PROFILE_SCHEMA, profile_texts
from termsieve.runtime import join_totals, materialize_lookup_table


@dataclass(frozen=True)
class LineLimits:
    """Thresholds for boilerplate detection and document quality filtering.

    A line is removed if it appears in more than ``max_documents`` of a host's documents and in
    more than the fraction ``max_share`` of them. A document is flagged ``depleted`` if this removes
    more than ``max_lost_percent`` of its words or leaves fewer than ``min_words``. Regardless of
    host, it fails with fewer than ``min_words`` or more than ``max_repeat_percent`` repeated words.
    """

    max_documents: int = 4
    max_share: float = 0.005
    max_lost_percent: int = 50
    min_words: int = 10
    max_repeat_percent: int = 20


def filter_frequent_lines(
    documents: DataFrame,
    limits: LineLimits = LineLimits(),
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Add ``clean_text`` (the text without its host's frequent lines) and a ``kept`` quality flag.

    Words are split on ASCII whitespace and lines on line feeds. Lines are compared by a hash of
    their words, ignoring case and numeric values. Identical texts count as one document per host,
    so that exact duplicates don't cause a whole text to be removed as boilerplate.

    The other added columns explain the flag. For the original text: ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (non-blank lines equal to an earlier one), ``n_repeat_words``
    (words in repeated 5-grams) and ``base_failed``. For the line removal: ``n_lines_removed``,
    ``n_words_removed`` and ``depleted``. Input columns with the same names are overwritten.

    All rows are returned, including duplicates, and ids are not used. A null text is treated as
    empty and fails. Null hosts are grouped as one host. Texts are never truncated, lines and
    documents exactly at a threshold are kept, and empty input produces empty output.
    """
    text = text_or_empty(text_col)
    host = xxhash64(host_col)
    key = concat(host.cast("string").cast("binary"), digest(text))
    profile = arrow_udf(profile_texts, PROFILE_SCHEMA)(text)
    profiles = checkpoint_and_release_shuffles(
        prepare_for_udf(documents)
        .select(key.alias("key"), host.alias("host"), profile.alias("profile"))
        .select("key", "host", "profile.*")
        .dropDuplicates(["key"])
    )
    quality_results = checkpoint_and_release_shuffles(
        _apply_quality_rules(profiles, _find_frequent_lines(profiles, limits), limits)
    )
    output_cols = quality_results.drop("key", "removed").columns

    def build_columns(result: Column) -> dict[str, Column]:
        clean_text = _remove_lines(text, result["removed"])
        return {
            **{name: result[name] for name in output_cols},
            "clean_text": clean_text,
        }

    return with_lookup(documents, key, quality_results, build_columns)


def _find_frequent_lines(profiles: DataFrame, limits: LineLimits) -> DataFrame:
    """Return the line numbers and word count to remove for each document with frequent lines."""
    host_counts = profiles.groupBy("host").agg(count("*").alias("host_documents"))
    line_counts = (
        profiles.select("host", explode(array_distinct("line_hash")).alias("line_hash"))
        .groupBy("host", "line_hash")
        .agg(count("*").alias("documents"))
        .filter(col("documents") > limits.max_documents)
    )
    frequent_lines = join_totals(line_counts, host_counts, ["host"]).filter(
        col("documents") > limits.max_share * col("host_documents")
    )
    lines = profiles.select(
        "key", "host", inline(arrays_zip("line_no", "line_hash", "line_words"))
    )
    return (
        lines.join(
            materialize_lookup_table(frequent_lines), ["host", "line_hash"], "left_semi"
        )
        .groupBy("key")
        .agg(
            sort_array(collect_list("line_no")).alias("removed"),
            F.sum("line_words").alias("lost"),
        )
    )


def _apply_quality_rules(
    profiles: DataFrame, removals: DataFrame, limits: LineLimits
) -> DataFrame:
    n_words = col("n_words")
    n_words_removed = zeroifnull("lost")
    is_repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    base_failed = (n_words < limits.min_words) | is_repetitive
    too_few_remaining = (100 * n_words_removed > limits.max_lost_percent * n_words) | (
        n_words - n_words_removed < limits.min_words
    )
    is_depleted = (n_words_removed > 0) & too_few_remaining
    return profiles.join(removals, "key", "left").select(
        "key",
        "removed",
        *MEASURES,
        base_failed.alias("base_failed"),
        (~base_failed & ~is_depleted).alias("kept"),
        zeroifnull(array_size("removed")).cast("bigint").alias("n_lines_removed"),
        n_words_removed.alias("n_words_removed"),
        is_depleted.alias("depleted"),
    )


def _remove_lines(text: Column, removed_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_indices
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    # Bind the split text to a lambda argument so it is evaluated once rather than once per line.
    return when(removed_indices.isNull(), text).otherwise(
        transform(array(split(text, "\n")), join_remaining_lines)[0]
    )
