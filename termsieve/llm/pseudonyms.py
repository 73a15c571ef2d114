"""Replace PII with keyed, format-preserving pseudonyms."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, struct, when

from termsieve.llm.execution import prepare_for_udf, sanitize_utf8, with_struct_fields
from termsieve.llm.feistel import FeistelPermutation
from termsieve.llm.private_formats import PII_FORMATS, PREFILTER_PATTERN, PermuteFn

_SPANS_SCHEMA = "array<struct<kind:string,start:bigint,length:bigint>>"
_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "length": pa.int64()}
)
_REWRITTEN_ARROW_TYPE = pa.struct(
    {"text": pa.string(), "spans": pa.list_(_SPAN_ARROW_TYPE)}
)


def pseudonymize(documents: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """Pseudonymize the PII in ``text_col`` and record the replacement spans in ``replaced``.

    Card numbers, IBANs, social security numbers, phone numbers, IP addresses and dates are
    validated and then permuted among the valid values of their format, with recomputed check
    digits. Email local parts and credential values are permuted among strings of the same shape.
    A pseudonym depends only on the value and the secret ``key``, not on separators or date layout,
    so the mapping is one-to-one and consistent across documents without a lookup table or a
    shuffle. Values that fail validation are left unchanged.

    ``replaced`` holds the ``kind``, ``start`` and ``length`` of each span, in code points of the
    output text. All rows, including duplicates, and all other columns are preserved. A null or
    empty text is unchanged and has no spans. An existing ``replaced`` column is overwritten. Texts
    are never truncated, invalid UTF-8 becomes U+FFFD, and empty input gives empty output.
    """
    return _rewrite_texts(documents, key, text_col, places=1)


def depseudonymize(
    documents: DataFrame, key: bytes, text_col: str = "text"
) -> DataFrame:
    """Reverse :func:`pseudonymize` with the same key. Dates may gain padding or full month names."""
    return _rewrite_texts(documents, key, text_col, places=-1)


def rewrite_pii(
    text: str, key: bytes, places: int = 1
) -> tuple[str, list[tuple[str, int, int]]]:
    """Permute PII by ``places`` steps and return the new text and (kind, start, length) spans."""

    def permute(number: int, domain_size: int, tweak: str) -> int:
        return FeistelPermutation(key, tweak, domain_size).move(number, places)

    parts, spans, read_pos, write_pos = [], [], 0, 0
    for start, end, kind, pseudonym in _find_replacements(text, permute):
        if start >= read_pos:
            parts += [text[read_pos:start], pseudonym]
            spans.append((kind, write_pos + start - read_pos, len(pseudonym)))
            read_pos, write_pos = end, write_pos + start - read_pos + len(pseudonym)
    return "".join(parts) + text[read_pos:], spans


def _find_replacements(
    text: str, permute: PermuteFn
) -> Iterator[tuple[int, int, str, str]]:
    """Yield (start, end, kind, pseudonym) for valid matches in text order, including overlaps."""
    prefilter, line_end = re.compile(PREFILTER_PATTERN), 0
    while candidate := prefilter.search(text, line_end):
        line_start, line_end = text.rfind("\n", 0, candidate.start()) + 1, text.find(
            "\n", candidate.end()
        )
        line_end = len(text) if line_end < 0 else line_end
        replacements = [
            (match.start(), match.end(), kind, pseudonym)
            for kind, pattern, rule in PII_FORMATS
            for match in pattern.finditer(text, line_start, line_end)
            if (pseudonym := rule(match, permute))
        ]
        yield from sorted(replacements, key=lambda span: (span[0], -span[1]))


def _rewrite_texts(
    documents: DataFrame, key: bytes, text_col: str, places: int
) -> DataFrame:
    if not key:
        raise ValueError("The key must not be empty.")

    @arrow_udf(f"text string, spans {_SPANS_SCHEMA}")
    def rewrite_batch(texts: pa.Array) -> pa.Array:
        rows = [text and rewrite_pii(text, key, places) for text in texts.to_pylist()]
        return pa.array(rows, _REWRITTEN_ARROW_TYPE)

    text = sanitize_utf8(text_col)
    rewritten = rewrite_batch(when(text.rlike(PREFILTER_PATTERN), text))
    fields = struct(
        coalesce(rewritten["text"], text).alias(text_col),
        coalesce(rewritten["spans"], array().cast(_SPANS_SCHEMA)).alias("replaced"),
    )
    return with_struct_fields(prepare_for_udf(documents), fields)
