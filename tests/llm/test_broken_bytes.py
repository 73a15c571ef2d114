"""Tests for invalid UTF-8 handling, using synthetic corrupted texts."""

from __future__ import annotations

import random

import pytest

from termsieve.llm import queries
from termsieve.llm.byte_bpe import encode_texts
from termsieve.llm.co_training import fit_quality_model, score_documents
from termsieve.llm.jaccard_join import link_documents
from termsieve.llm.line_frequency import filter_frequent_lines
from termsieve.llm.main_text import extract_main_text
from termsieve.llm.packing import pack_documents
from termsieve.llm.pseudonyms import pseudonymize
from termsieve.llm.suffix_dedup import remove_repeats
from termsieve.llm.token_cache import tokenizer_file
from termsieve.llm.transcripts import fit_speaker_model, parse_transcripts
from tests.llm import corpora
from tests.support import collect_sorted_rows

VALID_UTF8_TEXT = corpora.generate_text(random.Random(21), 100).encode()

# Latin-1, a truncated multibyte sequence, a surrogate and an overlong encoding.
INVALID_UTF8_TEXTS = [
    VALID_UTF8_TEXT + b" caf\xe9",
    VALID_UTF8_TEXT + b" \xf0\x9f\x99",
    b"\xed\xa0\x80 jo@x.example",
    b"\xc0\xaf",
]


def invalid_utf8_documents(spark):
    binary_df = spark.createDataFrame(
        enumerate(INVALID_UTF8_TEXTS), "doc_id bigint, text binary"
    ).coalesce(1)
    return binary_df.selectExpr(
        "doc_id",
        "string(text) AS text",
        "'en' AS lang",
        "'site' AS source",
        "9L AS n_chars",
    )


def judged(docs):
    labels = docs.selectExpr("doc_id", "doc_id > 1 AS spam")
    return score_documents(docs, fit_quality_model(docs, labels)).drop("text")


def parsed(docs):
    annotated = docs.selectExpr(
        "array(named_struct('role', 'user', 'raw', text)) AS segments"
    )
    return parse_transcripts(docs, fit_speaker_model(annotated), "text").select(
        "doc_id", "chat"
    )


OPERATORS = {
    "join": link_documents,
    "pseudonyms": lambda docs: pseudonymize(docs, b"a made-up key"),
    "lines": lambda docs: filter_frequent_lines(docs).drop("text"),
    "packing": lambda docs: pack_documents(docs, tokenizer_file(queries.TOKENIZER)),
    "transcripts": parsed,
    "tokens": lambda docs: encode_texts(docs, tokenizer_file(queries.RANKS)).drop(
        "text"
    ),
    "pages": lambda docs: extract_main_text(docs, "text"),
    "quality": judged,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_invalid_utf8_is_decoded_as_replacement_character(spark, name):
    invalid_df = invalid_utf8_documents(spark)
    texts = [
        text
        for _, text in collect_sorted_rows(
            invalid_df.selectExpr("doc_id", "make_valid_utf8(text)")
        )
    ]
    assert all("\ufffd" in text for text in texts)
    valid_rows = [(doc_id, text, "en", "site", 9) for doc_id, text in enumerate(texts)]
    expected = collect_sorted_rows(
        OPERATORS[name](
            spark.createDataFrame(valid_rows, invalid_df.schema).coalesce(1)
        )
    )
    assert len(expected) == len(INVALID_UTF8_TEXTS)
    assert collect_sorted_rows(OPERATORS[name](invalid_df)) == expected


def test_substring_deduplication_preserves_invalid_bytes(spark):
    actual = collect_sorted_rows(
        remove_repeats(invalid_utf8_documents(spark)), "doc_id", "kept_bytes"
    )
    assert actual == list(
        enumerate(
            text.removeprefix(VALID_UTF8_TEXT + b" ") for text in INVALID_UTF8_TEXTS
        )
    )


def test_words_are_compared_as_raw_bytes(spark):
    result_df = remove_repeats(invalid_utf8_documents(spark), min_words=1)
    spans = [
        [tuple(span) for span in doc_spans]
        for _, doc_spans in collect_sorted_rows(result_df, "doc_id", "repeated_words")
    ]
    assert spans == [[(0, 100)], [(0, 100)], [], []]
