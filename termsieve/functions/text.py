"""Column expressions that split text into tokens, words and phrases."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    contains,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rlike,
    size,
    split,
    transform,
    translate,
    when,
    zip_with,
)

# Word characters, as the body of a regex character class. Java compiles an explicitly listed
# class to a single table lookup, which splits text several times faster than ranges do.
WORD_CHARACTERS = string.ascii_letters + "<>^|"
ANY_LETTER = r"\p{L}"

# The only non-ASCII characters whose lowercase form contains an ASCII letter.
_KELVIN_SIGN = "\N{KELVIN SIGN}"
_DOTTED_CAPITAL_I = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"


def tokenize(text: Column | str, characters: str = WORD_CHARACTERS) -> Column:
    """Split on runs of non-word characters. Leading or trailing delimiters yield empty tokens."""
    return split(coalesce(text, lit("")), f"[^{characters}]+", -1)


def words(
    text: Column | str, characters: str = WORD_CHARACTERS, min_length: int = 1
) -> Column:
    """Extract maximal runs of at least ``min_length`` word characters, keeping order and case."""
    pattern = f"[{characters}]{{{min_length},}}"
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def fold_case(tokens: Column | str) -> Column:
    """Lowercase each token."""
    return transform(tokens, lambda token: lower(token))


def lowercase_words(
    text: Column | str, characters: str = WORD_CHARACTERS, min_length: int = 1
) -> Column:
    """Extract the same tokens as :func:`words`, then lowercase each one.

    For the default characters it is faster to lowercase the whole text in one call. The result is
    the same once the two delimiters that lowercase to ASCII letters are replaced with spaces.
    """
    if characters != WORD_CHARACTERS:
        return fold_case(words(text, characters, min_length))
    needs_sanitizing = contains(text, lit(_KELVIN_SIGN)) | contains(
        text, lit(_DOTTED_CAPITAL_I)
    )
    sanitized = when(
        needs_sanitizing, translate(text, _KELVIN_SIGN + _DOTTED_CAPITAL_I, "  ")
    )
    return words(lower(coalesce(sanitized, text)), characters, min_length)


def drop_short_tokens(tokens: Column | str, min_length: int = 2) -> Column:
    """Drop tokens shorter than ``min_length`` characters."""
    return F.filter(tokens, lambda token: length(token) >= min_length)


def distinct_terms(tokens: Column | str) -> Column:
    """Deduplicate tokens within each row to avoid a distinct shuffle when counting documents."""
    return array_distinct(tokens)


def array_tail(items: Column | str) -> Column:
    """Drop the first element. Zipping the array with the result gives adjacent pairs."""
    return F.slice(items, 2, size(items))


def bigrams(tokens: Column | str) -> Column:
    """Join each token to the next with a space, yielding null if either is null or missing."""
    return zip_with(tokens, array_tail(tokens), lambda x, y: concat(x, lit(" "), y))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` only removes spaces."""
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only ASCII whitespace."""
    return ~rlike(text, lit(r"\S"))


def membership_sql(name: str, values: Iterable[str]) -> str:
    """Build a SQL predicate testing if the column or lambda variable ``name`` is in ``values``.

    Spark optimizes it to a single hash lookup. The same applies to ``Column.isin``, but building
    that takes one JVM call per value, which is slow for lists of hundreds of words.
    """
    literals = ", ".join(_string_literal(value) for value in sorted(values))
    return f"(`{name}` IN ({literals}))" if literals else "false"


def _string_literal(text: str) -> str:
    if re.fullmatch(r"[\w<>^| ]*", text):
        return f"'{text}'"
    return f"CAST(X'{text.encode().hex()}' AS STRING)"
