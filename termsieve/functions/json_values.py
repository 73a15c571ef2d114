"""Typed accessors for parsed JSON values (variants), and JSON encoding of strings.

Spark's casts coerce ``17`` to ``"17"`` and ``"5"`` to ``5``. These accessors never coerce: they
return null when the JSON type does not match.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    from_json,
    length,
    lit,
    octet_length,
    schema_of_variant,
    substring_index,
    to_json,
    try_variant_get,
    when,
    xxhash64,
)

NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"

# Parser options that enforce standard JSON and allow strings of any length.
STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "corrupt",
}


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure the session to accept duplicate object keys at any depth, as most parsers do.

    Spark otherwise rejects the entire value. This setting is only available at session level.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", True)


def get_json_value(value: Column, path: str) -> Column:
    """Return the JSON value at ``path``, such as ``$[0]`` or ``$.name``, or null if missing."""
    return try_variant_get(value, path, "variant")


def parse_json_if_non_ascii(text: Column, schema: str) -> Column:
    """Parse JSON into plain strings if it may contain non-ASCII characters; otherwise return null.

    Spark extracts strings from variants using the JVM's default charset, which on many clusters
    is not UTF-8. Affected text is therefore reparsed with ``from_json``, which avoids variants.
    """
    maybe_non_ascii = (octet_length(text) != length(text)) | text.contains("\\u")
    return from_json(when(maybe_non_ascii, text), schema, STANDARD_JSON)


def as_string(value: Column, decoded: Column) -> Column:
    """Extract a JSON string. ``decoded`` is the same field from :func:`parse_json_if_non_ascii`."""
    return _cast_if_type_matches(value, "STRING", decoded)


def as_strings(value: Column, decoded: Column) -> Column:
    """Like :func:`as_string`, for an array of nullable strings with at least one non-null."""
    return _cast_if_type_matches(value, "ARRAY<STRING>", decoded)


def as_integer(value: Column) -> Column:
    """Extract a JSON number that has no fraction or exponent and fits in 64 bits."""
    return _cast_if_type_matches(value, "BIGINT")


def as_number(value: Column) -> Column:
    """Extract any JSON number as a double."""
    base_type = substring_index(schema_of_variant(value), "(", 1)
    return when(
        base_type.isin("BIGINT", "DECIMAL", "DOUBLE"),
        try_variant_get(value, "$", "double"),
    )


def as_array(value: Column) -> Column:
    """Extract a JSON array as an array of variants."""
    return try_variant_get(value, "$", "array<variant>")


def has_at_most_two_elements(value: Column) -> Column:
    """Check whether a JSON array has at most two elements."""
    return get_json_value(value, "$[2]").isNull()


def is_finite(number: Column) -> Column:
    """Return false for a literal that overflows a double, such as ``1e999``, and null for null."""
    return F.abs(number) < float("inf")


def seal(text: Column) -> Column:
    """Return a sentinel to append after ``text`` in a JSON array to detect trailing content.

    Spark's parsers stop after the first complete value and ignore the rest. The text is exactly
    one value if the sentinel is parsed as the next element. The sentinel is a hash of the text,
    so in practice the text cannot contain it.
    """
    return xxhash64(text)


def to_json_literal(text: Column | str) -> Column:
    """Encode a string as an ASCII-only JSON literal, or ``null`` for null input."""
    json_array = to_json(array(text), {"writeNonAsciiCharacterAsCodePoint": "true"})
    return btrim(json_array, lit("[]"))


def _cast_if_type_matches(value: Column, sql_type: str, *overrides: Column) -> Column:
    typed_value = coalesce(*overrides, try_variant_get(value, "$", sql_type))
    return when(schema_of_variant(value) == sql_type, typed_value)
