"""Word count job for plain text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termsieve.operators.counts import word_count
from termsieve.sources.files import join_path
from termsieve.sources.keyed import WORD_COUNT_LAYOUT, save_keyed
from termsieve.sources.lines import Paths, read_lines


def run_word_count(spark: SparkSession, texts: Paths, output: str) -> DataFrame:
    """Write the frequency of each word, including the empty token, to ``word_counts``."""
    counts = word_count(read_lines(spark, texts))
    return save_keyed(counts, join_path(output, "word_counts"), WORD_COUNT_LAYOUT)
