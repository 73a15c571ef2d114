"""Tests comparing column expressions with plain Python reference implementations."""

import math
import random
from datetime import date

import pytest
from pyspark.sql.functions import array_join, col, expr, struct

from termsieve.functions import calendar, text
from termsieve.functions.statistics import log10_p_value
from termsieve.operators.scoring import with_chi_squared
from tests import brute_force


def evaluate_expression(spark, values, data_type, expression):
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {data_type}")
    return [row[1] for row in sorted(df.select("place", expression).collect())]


def test_tokenize_keeps_case_and_empty_edge_tokens(spark):
    cases = {
        None: [""],
        "": [""],
        "...": ["", ""],
        "Hi, hi!": ["Hi", "hi", ""],
        "He's 2nd": ["He", "s", "nd"],
        "café über": ["caf", "ber"],
        "a<br>b ^^ x|y": ["a<br>b", "^^", "x|y"],
        "mp3_player-X": ["mp", "player", "X"],
        "İstanbul": ["", "stanbul"],
    }
    assert evaluate_expression(spark, cases, "string", text.tokenize("value")) == list(
        cases.values()
    )


def test_lowercasing_does_not_turn_unicode_separators_into_letters(spark):
    characters = [chr(code) for code in range(0x110000) if not 0xD800 <= code <= 0xDFFF]
    texts = [
        "Ab".join(characters[start : start + 5_000])
        for start in range(0, 0x110000, 5_000)
    ]
    actual = evaluate_expression(
        spark, texts, "string", array_join(text.lowercase_words("value"), " ")
    )
    assert actual == [" ".join(brute_force.words(value)).lower() for value in texts]


def test_unicode_word_length_is_checked_before_lowercasing(spark):
    words = text.lowercase_words("value", text.ANY_LETTER, 3)
    actual = evaluate_expression(
        spark, ["ΟΔΟΣ.ΣΑΣ İİ İzmir 𝒜𝒜 𝒜𝒜𝒜 a1b"], "string", words
    )
    assert actual == [[word.lower() for word in ("ΟΔΟΣ", "ΣΑΣ", "İzmir", "𝒜𝒜𝒜")]]


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    values = ["\t a b  ", " \n", "x"]
    assert evaluate_expression(spark, values, "string", text.strip("value")) == [
        "a b",
        "",
        "x",
    ]


def test_membership_sql_escapes_special_characters(spark):
    members = ["don't", "a\\b", "${x}", "é", "", "two words"]
    is_member = expr(text.membership_sql("value", members))
    assert evaluate_expression(spark, [*members, "dont"], "string", is_member) == [
        True
    ] * 6 + [False]


def test_calendar_periods_are_utc(spark):
    time = col("value")
    periods = struct(
        calendar.utc_year(time), calendar.utc_month(time), calendar.utc_week(time)
    )
    timestamps = [
        1_704_067_199,
        1_704_067_200,
        253_402_300_799,
        253_402_300_800,
        -1,
        None,
    ]
    assert evaluate_expression(spark, timestamps, "bigint", periods) == [
        (2023, date(2023, 12, 1), date(2023, 12, 25)),
        (2024, date(2024, 1, 1), date(2024, 1, 1)),
        (9999, date(9999, 12, 1), date(9999, 12, 27)),
        *[(None, None, None)] * 3,
    ]


def compute_chi_squared_scores(spark, margins):
    df = spark.createDataFrame(margins, "a bigint, nc bigint, nt bigint, n bigint")
    return {tuple(row[:4]): row.chi2 for row in with_chi_squared(df).collect()}


def generate_random_margins(
    max_total: int, count: int
) -> list[tuple[int, int, int, int]]:
    rng = random.Random(max_total)
    margins = []
    for _ in range(count):
        n = min(int(max_total ** rng.random()) + 1, max_total)
        nc, nt = rng.randrange(1, n), rng.randrange(1, n)
        a = rng.choice([rng.randint(max(0, nc + nt - n), min(nc, nt)), nc * nt // n])
        margins.append((a, nc, nt, n))
    return margins


def test_chi_squared_rounds_exact_fraction_to_nearest_double(spark):
    margins = [
        *generate_random_margins(180_000_000, 20_000),
        (5_405, 5_405, 5_405, 10_810),
    ]
    assert compute_chi_squared_scores(spark, margins) == {
        m: float(brute_force.chi_squared(*m)) for m in margins
    }


def test_chi_squared_is_accurate_up_to_max_bigint_counts(spark):
    for margins, chi2 in compute_chi_squared_scores(
        spark, generate_random_margins(2**63 - 1, 2_000)
    ).items():
        assert math.isclose(chi2, brute_force.chi_squared(*margins), rel_tol=1e-14)


def test_chi_squared_is_unsigned_and_null_for_zero_margin(spark):
    expected = {(1, 10, 10, 20): 12.8, (9, 10, 10, 20): 12.8}
    expected |= {(2, 2, 6, 6): None, (2, 6, 2, 6): None}
    assert compute_chi_squared_scores(spark, list(expected)) == expected


def test_log_p_value_matches_erfc_without_underflow(spark):
    scores = [0.0, 1e-6, 0.5, 3.84, 7.99, 8.0, 8.01, 20.0, 300.0, 1_400.0]
    *actual, extreme = evaluate_expression(
        spark, [*scores, 1e8], "double", log10_p_value(col("value"))
    )
    expected = [math.log10(math.erfc(math.sqrt(score / 2))) for score in scores]
    assert actual == pytest.approx(expected, rel=1e-11)
    assert extreme == pytest.approx(
        (-5e7 - math.log(math.pi * 5e7) / 2) / math.log(10), rel=1e-12
    )
