"""Patterns and rules for detecting, validating and pseudonymizing PII while preserving its format.

Each rule takes a regex match and ``move(number, size, tweak)``, a permutation of ``range(size)``.
It returns the replacement text, or None if the value fails validation.
"""

from __future__ import annotations

import math
import re
import string
import unicodedata
from collections.abc import Callable, Sequence
from datetime import date
from ipaddress import IPv6Address
from typing import NamedTuple

PermuteFn = Callable[[int, int, str], int]

# Lines that do not match cannot contain supported PII. Valid as both a Java and a Python regex.
PREFILTER_PATTERN = "[0-9@=_]|A[KS]IA"

_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_FIRST_DAY = date(1900, 1, 1).toordinal()
_LAST_DAY = date(2099, 12, 31).toordinal()

# Valid IPv4 octet values, keyed by digit count.
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

# Valid SSN area, group and serial numbers.
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)

_SYMBOLS_PER_CHUNK = 256


class PiiFormat(NamedTuple):
    """The detection pattern and rewrite rule for one format of a PII ``kind``."""

    kind: str
    pattern: re.Pattern
    rule: Callable[[re.Match, PermuteFn], str | None]


def _permute(
    symbols: Sequence, alphabets: Sequence[Sequence], move: PermuteFn, tweak: str
) -> list:
    """Encode the symbols as a mixed-radix integer, permute it and decode the result."""
    number = 0
    for symbol, alphabet in zip(symbols, alphabets):
        number = number * len(alphabet) + alphabet.index(symbol)
    number = move(number, math.prod(map(len, alphabets)), tweak)
    permuted = []
    for alphabet in reversed(alphabets):
        number, digit = divmod(number, len(alphabet))
        permuted.append(alphabet[digit])
    return permuted[::-1]


def _alphabet(character: str) -> str:
    """Return the letters or digits of the same script and case, or else the character itself."""
    for alphabet in (string.digits, string.ascii_lowercase, string.ascii_uppercase):
        if character in alphabet:
            return alphabet
    if not character.isalnum():
        return character
    block_start = ord(character) & ~127
    category = unicodedata.category(character)
    block = map(chr, range(block_start, block_start + 128))
    return "".join(char for char in block if unicodedata.category(char) == category)


def _hex_alphabet(character: str) -> str:
    return _alphabet(character)[: 10 if character.isdigit() else 6]


def _permute_text(
    text: str,
    move: PermuteFn,
    tweak: str,
    get_alphabet: Callable[[str], str] = _alphabet,
) -> str:
    chunks = (
        text[start : start + _SYMBOLS_PER_CHUNK]
        for start in range(0, len(text), _SYMBOLS_PER_CHUNK)
    )
    return "".join(
        "".join(_permute(chunk, [*map(get_alphabet, chunk)], move, tweak))
        for chunk in chunks
    )


def _strip_separators(text: str) -> str:
    return "".join(filter(str.isalnum, text))


def _apply_layout(layout: str, characters: str) -> str:
    """Replace the alphanumerics in ``layout`` with ``characters``, preserving separators."""
    replacements = iter(characters)
    return "".join(next(replacements) if char.isalnum() else char for char in layout)


def _luhn_digit(digits: str) -> str:
    weighted_digits = (
        int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(digits))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted_digits) % 10)


def _rewrite_card(match: re.Match, move: PermuteFn) -> str | None:
    digits = _strip_separators(match[0])
    if _luhn_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + _permute_text(digits[1:-1], move, f"card {digits[0]}")
    return _apply_layout(match[0], payload + _luhn_digit(payload))


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - number % 97:02}"


def _rewrite_iban(match: re.Match, move: PermuteFn) -> str | None:
    iban = _strip_separators(match[0])
    country = iban[:2]
    check_digits = iban[2:4]
    account = iban[4:]
    if len(account) < 11 or _iban_check_digits(country, account) != check_digits:
        return None
    account = _permute_text(account, move, f"iban {country}")
    return _apply_layout(
        match[0], country + _iban_check_digits(country, account) + account
    )


def _rewrite_ssn(match: re.Match, move: PermuteFn) -> str | None:
    parts = [int(part) for part in match[0].split("-")]
    if any(part not in valid_values for part, valid_values in zip(parts, _SSN_PARTS)):
        return None
    return "{:03}-{:02}-{:04}".format(*_permute(parts, _SSN_PARTS, move, "ssn"))


def _rewrite_nanp_phone(match: re.Match, move: PermuteFn) -> str:
    digits = _strip_separators(match[0])
    return _apply_layout(
        match[0], digits[:-10] + _permute_text(digits[-10:], move, "phone 1")
    )


def _rewrite_international_phone(match: re.Match, move: PermuteFn) -> str | None:
    digits = _strip_separators(match[0])
    if not 8 <= len(digits) <= 15:
        return None
    return _apply_layout(
        match[0], digits[:3] + _permute_text(digits[3:], move, f"phone {digits[:3]}")
    )


def _rewrite_ipv4(match: re.Match, move: PermuteFn) -> str | None:
    parts = match[0].split(".")
    octets = [int(part) for part in parts]
    valid_ranges = [_OCTETS[len(part)] for part in parts]
    if any(
        octet not in valid_range for octet, valid_range in zip(octets, valid_ranges)
    ):
        return None
    return ".".join(
        map(str, _permute(octets, valid_ranges, move, f"ip {[*map(len, parts)]}"))
    )


def _rewrite_ipv6(match: re.Match, move: PermuteFn) -> str | None:
    """Permute an address, keeping the first group and leading zeros so abbreviations stay valid."""
    try:
        prefix, *groups = (
            group.lstrip("0") for group in IPv6Address(match[0]).exploded.split(":")
        )
    except ValueError:
        return None
    alphabets = [
        _hex_alphabet(digit) if i else _hex_alphabet(digit).lstrip("0")
        for group in groups
        for i, digit in enumerate(group)
    ]
    if not alphabets:
        return None
    permuted = _permute(
        "".join(groups), alphabets, move, f"ip {prefix} {[*map(len, groups)]}"
    )
    digits = map(str.upper if match[0].isupper() else str.lower, permuted)

    def replace_group(group_match: re.Match) -> str:
        return group_match[1] + "".join(next(digits) for _ in group_match[2])

    return re.sub(r"(:0*)(\w*)", replace_group, match[0])


def _rewrite_date(match: re.Match, move: PermuteFn) -> str | None:
    month_text = match["month"]
    month_names = _MONTHS if month_text in _MONTHS else [name[:3] for name in _MONTHS]
    month = (
        int(month_text) if month_text.isdigit() else month_names.index(month_text) + 1
    )
    try:
        original = permuted = date(int(match["year"]), month, int(match["day"]))
    except ValueError:
        return None
    # A day above 12 disambiguates the day/month order, so the pseudonym must preserve that property.
    while permuted is original or (permuted.day > 12) != (original.day > 12):
        day_offset = move(
            permuted.toordinal() - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1, "date"
        )
        permuted = date.fromordinal(_FIRST_DAY + day_offset)
    if month_text.isdigit():
        width = min(len(month_text), len(match["day"]))
        fields = {"month": f"{permuted.month:0{width}}"}
    else:
        width = 2 if match["day"].startswith("0") else 1
        fields = {"month": month_names[permuted.month - 1]}
    fields |= {"year": str(permuted.year), "day": f"{permuted.day:0{width}}"}
    ordered_fields = (fields[name] for name in sorted(fields, key=match.start))
    return re.sub(r"\w+", lambda _: next(ordered_fields), match[0])


def _rewrite_email(match: re.Match, move: PermuteFn) -> str:
    local_part, _, domain = match[0].partition("@")
    return f"{_permute_text(local_part, move, f'email {domain.lower()}')}@{domain}"


def _rewrite_access_key(match: re.Match, move: PermuteFn) -> str:
    return match["label"] + _permute_text(match["value"], move, "key")


def _rewrite_assigned_secret(match: re.Match, move: PermuteFn) -> str | None:
    def is_hex(text: str) -> bool:
        return not text.strip(string.hexdigits)

    original = match["value"]
    if "=" not in match["label"] and not re.search("[0-9]", original):
        return None
    permuted = _permute_text(
        original, move, "secret", _hex_alphabet if is_hex(original) else _alphabet
    )
    while is_hex(permuted) != is_hex(original):
        permuted = _permute_text(permuted, move, "secret")
    return match["label"] + permuted


def _compile_with_boundaries(
    pattern: str, end: str = r"(?![0-9A-Za-z]|\.\d)"
) -> re.Pattern:
    """Compile a pattern so that it does not match inside a longer word or a decimal number."""
    return re.compile(rf"(?<![0-9A-Za-z])(?<!\d\.)(?:{pattern}){end}", re.ASCII)


_YEAR = r"(?P<year>(?:19|20)\d\d)"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_MONTH_NAME = f"(?P<month>{'|'.join([*_MONTHS, *(name[:3] for name in _MONTHS)])})"
_SECRET_LABEL = (
    r"""(?i:password|passwd|pwd|secret|token|api[_-]?key)["']?[ \t]*[=:][ \t]*["']?"""
)

# Overlapping valid matches are resolved by earliest start, then longest match, then the order below.
PII_FORMATS = (
    PiiFormat(
        "email",
        re.compile(r"(?<![\w.%+-])[\w.%+-]++@[\w-]+(?:\.[\w-]+)+"),
        _rewrite_email,
    ),
    PiiFormat(
        "secret",
        re.compile(rf"""(?P<label>{_SECRET_LABEL})(?P<value>[^\s"']{{5,}}[^\W_])"""),
        _rewrite_assigned_secret,
    ),
    PiiFormat(
        "secret",
        _compile_with_boundaries(r"(?P<label>A[KS]IA)(?P<value>[A-Z\d]{16})"),
        _rewrite_access_key,
    ),
    PiiFormat(
        "secret",
        _compile_with_boundaries(r"(?P<label>gh[pousr]_|sk_live_)(?P<value>\w{20,})"),
        _rewrite_access_key,
    ),
    PiiFormat(
        "iban", _compile_with_boundaries(r"[A-Z]{2}\d\d[A-Z\d]{11,30}"), _rewrite_iban
    ),
    PiiFormat(
        "iban",
        _compile_with_boundaries(r"[A-Z]{2}\d\d(?: [A-Z\d]{4}){2,7} [A-Z\d]{1,3}"),
        _rewrite_iban,
    ),
    PiiFormat(
        "iban",
        _compile_with_boundaries(r"[A-Z]{2}\d\d(?: [A-Z\d]{4}){3,7}"),
        _rewrite_iban,
    ),
    PiiFormat("card", _compile_with_boundaries(r"[2-6]\d{12,18}"), _rewrite_card),
    PiiFormat(
        "card",
        _compile_with_boundaries(
            r"[2-6]\d{3}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})"
        ),
        _rewrite_card,
    ),
    PiiFormat("ssn", _compile_with_boundaries(r"\d{3}-\d\d-\d{4}"), _rewrite_ssn),
    PiiFormat(
        "ip", _compile_with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"), _rewrite_ipv4
    ),
    PiiFormat(
        "ip",
        _compile_with_boundaries(
            r"(?i:(?:[23][\da-f]{3}|fe80)(?:::?[\da-f]{1,4}){1,7})"
        ),
        _rewrite_ipv6,
    ),
    PiiFormat(
        "phone",
        _compile_with_boundaries(r"\+1[ .-]?\d{3}[ .-]?\d{3}[ .-]?\d{4}"),
        _rewrite_nanp_phone,
    ),
    PiiFormat(
        "phone",
        _compile_with_boundaries(
            r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        ),
        _rewrite_nanp_phone,
    ),
    PiiFormat(
        "phone",
        _compile_with_boundaries(r"\+[2-9](?:(?:[ .-]| ?\(|\) ?)?\d){7,14}(?![/-]\d)"),
        _rewrite_international_phone,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_YEAR}([-/]){_MONTH}\2{_DAY}", end=r"(?!\d)"),
        _rewrite_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_MONTH}([-/]){_DAY}\2{_YEAR}"),
        _rewrite_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_DAY}([-/.]){_MONTH}\2{_YEAR}"),
        _rewrite_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_DAY}\.? {_MONTH_NAME},? {_YEAR}"),
        _rewrite_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_MONTH_NAME}\.? {_DAY},? {_YEAR}"),
        _rewrite_date,
    ),
)
