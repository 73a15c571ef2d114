"""Tokenization and term extraction."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_join,
    col,
    explode,
    length,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from termsieve.functions.text import (
    WORD_CHARACTERS,
    distinct_terms,
    drop_short_tokens,
    lowercase_words,
    tokenize,
)
from termsieve.operators.word_lists import WordList
from termsieve.runtime import repartition_small_input


@dataclass(frozen=True)
class TermRule:
    """Term extraction settings.

    A term is a lowercased run of at least ``min_length`` ``characters`` that is not a stopword.
    """

    stopwords: WordList = field(default_factory=WordList)
    characters: str = WORD_CHARACTERS
    min_length: int = 2

    def __post_init__(self) -> None:
        if self.min_length < 1:
            raise ValueError("min_length must be at least 1.")

    def candidates(self, repeats: bool = False) -> Column:
        """Return the candidate terms in ``text``, before stopword removal."""
        words = lowercase_words("text", self.characters, self.min_length)
        return words if repeats else distinct_terms(words)


def as_corpus(
    df: DataFrame,
    category: Column | str,
    text: Column | str,
    **extra_cols: Column | str,
) -> DataFrame:
    """Project a DataFrame to the corpus schema: ``category``, ``text`` and any ``extra_cols``.

    Category labels of any type are cast to strings.
    """
    columns = {
        "category": _to_column(category).cast("string"),
        "text": text,
        **extra_cols,
    }
    return df.select(
        *[_to_column(column).alias(name) for name, column in columns.items()]
    )


def explode_raw_tokens(corpus: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per ``token``, even if empty, with its 1-based ``position``."""
    other_cols = _non_text_columns(corpus)
    tokens = repartition_small_input(corpus).select(
        *other_cols, posexplode(tokenize("text")).alias("index", "token")
    )
    return tokens.select(
        *other_cols, (col("index") + 1).cast("bigint").alias("position"), "token"
    )


def remove_stopwords(terms: DataFrame, rule: TermRule) -> DataFrame:
    """Drop the rows whose ``term`` is a stopword."""
    return rule.stopwords.exclude(terms)


def explode_terms(
    corpus: DataFrame,
    rule: TermRule,
    repeats: bool = False,
    mark_documents: bool = False,
) -> DataFrame:
    """Explode ``text`` into one row per distinct ``term``, or per occurrence with ``repeats``.

    ``mark_documents`` adds a row with a null term to every document, so that one aggregation can
    count terms and documents, including the documents without terms.
    """
    words = rule.candidates(repeats)
    if mark_documents:
        words = array_append(words, lit(None).cast("string"))
    exploded = repartition_small_input(corpus).select(
        *_non_text_columns(corpus), explode(words).alias("term")
    )
    return remove_stopwords(exploded, rule)


def term_slots(corpus: DataFrame, rule: TermRule) -> DataFrame:
    """Replace ``text`` with ``slots``: its words in order, with filtered-out words set to null."""
    slots = transform(
        lowercase_words("text", rule.characters),
        lambda word: when(length(word) >= rule.min_length, word),
    )
    return rule.stopwords.blank_listed(
        _replace_text(corpus, slots.alias("slots")), "slots"
    )


def term_sequences(corpus: DataFrame, rule: TermRule) -> DataFrame:
    """Replace ``text`` with a ``terms`` array, preserving order and duplicates."""
    tokenized = _replace_text(corpus, rule.candidates(repeats=True).alias("terms"))
    return rule.stopwords.blank_listed(tokenized, "terms").withColumn(
        "terms", array_compact("terms")
    )


def extract_dictionary_terms(
    corpus: DataFrame, rule: TermRule, dictionary: WordList, repeats: bool = False
) -> DataFrame:
    """Replace ``text`` with a ``terms`` array of the words found in ``dictionary``."""
    tokenized = _replace_text(corpus, rule.candidates(repeats).alias("terms"))
    return dictionary.keep_listed(tokenized, "terms")


def clean_text(corpus: DataFrame, rule: TermRule) -> DataFrame:
    """Replace ``text`` with its terms joined by spaces, and count the words each filter removed."""
    tokenized = _replace_text(
        corpus, lowercase_words("text", rule.characters).alias("all_words")
    )
    length_filtered = tokenized.withColumn(
        "slots", drop_short_tokens("all_words", rule.min_length)
    )
    num_words = size("all_words").cast("bigint")
    num_slots = size("slots").cast("bigint")
    return rule.stopwords.blank_listed(length_filtered, "slots").select(
        *_non_text_columns(corpus),
        num_words.alias("words"),
        (num_words - num_slots).alias("short_words"),
        (num_slots - size(array_compact("slots"))).alias("stop_words"),
        array_join("slots", " ").alias("clean_text"),
    )


def _replace_text(corpus: DataFrame, column: Column) -> DataFrame:
    return repartition_small_input(corpus).select(*_non_text_columns(corpus), column)


def _non_text_columns(corpus: DataFrame) -> list[str]:
    return [name for name in corpus.columns if name != "text"]


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column
