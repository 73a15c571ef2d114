"""Build a small dataset of edge-case rows.

All rows are synthetic, and many lines are deliberately malformed.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from termsieve.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<bigint>": pa.list_(pa.int64()),
}

_CATEGORIES = ["Kites"] * 4 + [
    "kites",
    "Kites ",
    "Tea Sets",
    "Éclairs",
    "𝒵",
    "ｚ",
    "null",
    "",
    None,
]
_WORDS = [
    prefix + suffix for prefix in "bdfgklm" for suffix in ("a", "el", "im", "or", "ush")
]
_TEXTS = [
    None,
    "",
    "...",
    "42 7",
    "a b c",
    "The the THE",
    "ba\N{KELVIN SIGN}da \N{LATIN CAPITAL LETTER I WITH DOT ABOVE}stanbul",
    "a<br>b ^^ x|y don't café\tba\nda",
    "ba ba ba ba ba ba da ba",
    "null NULL Plot plot",
    "zebra " + "q" * 3000,
]
_UNIX_TIMESTAMPS = [
    None,
    -1,
    0,
    1_640_995_199,
    1_640_995_200,
    1_704_067_199,
    1_704_067_200,
    17 * 10**11,
]
_DELIVERED_AT = datetime(2025, 3, 3, 0, 0, 0, 500_000, tzinfo=UTC)
_LARGE_INT = 2**62

_BAD_FEED_LINES = [
    "",
    " \t",
    "null",
    "[]",
    '[{"reviewText": "ba da"}]',
    "{}",
    "{'reviewText': 'ba da'}",
    '{"reviewText": "ba da',
    '{"reviewText": "ba da"} and more',
    '{"reviewText": "ba"}, {"reviewText": "da"}',
    '{"reviewText": "ba"}]}',
    '{"reviewText": 7, "category": "Kites"}',
    '{"ReviewText": "ba da"}',
    '{"shop": {"reviewText": "ba da"}}',
    ' {"reviewText": "", "category": "", "seal": "x"} ',
    '{"review\\u0054ext": "new\\u0077ord", "category": ["Kites"], "overall": 1e0}',
]

_COUNT_LINES = {
    1: [
        '["_n_"]\t3',
        '["_n_"]\t10',
        '["_cat_", "Kites"]\t4',
        '["_cat_","Caf\\u00e9"]\t5',
        '["_cat_", null]\t1',
        '["_w_", "ba"]\t5',
        '["_w_", "all"]\t10',
        '["_w_", "none"]\t0',
        '["_A_", "Kites", "ba"]\t2',
        '["_A_", "Café", "ba"]\t9',
        '["_A_", "Caf\\u00E9", "ba"]\t 2 ',
        '["_A_", null, "ba"]\t1',
        '["_A_", "Kites", "all"]\t4',
        '["_A_", "Kites", "none"]\t7',
        '["_A_", "Lost", "orphan"]\t1',
        '["_A_", "Kites", null]\t1',
        '["_A_", "Kites", "ba"]\t-1',
        '["_A_", "Kites", "ba"]\t2.0',
        '["_A_", "Kites", "ba"]\t"2"',
        '["_A_", "Kites", "ba"]\t9223372036854775808',
        '["_A_", 5, "ba"]\t2',
        '["_n_", "extra"]\t2',
        '["_n_"] junk\t2',
        '["_n_"]\t2, 3',
        '["_x_"]\t2',
        '["_n_"]',
        "",
    ],
    2: ['["_cat_", "Kites"]\t4', '["_w_", "ba"]\t2', '["_A_", "Kites", "ba"]\t2'],
    3: [
        f'["\\u005fn_"]\t{_LARGE_INT}',
        f'["_cat_", "Kites"]\t{_LARGE_INT // 2}',
        f'["_w_", "ba"]\t{_LARGE_INT // 2}',
        f'["_A_", "Kites", "ba"]\t{_LARGE_INT // 4 + 2**31}',
    ],
    4: ['["_n_"]\t', "garbage"],
    5: ['["_n_"]\t0'],
}

_SCORE_LINES = {
    1: [
        *(f'["Kites", "t{i}"]\t{{"chi2": {i % 7}}}' for i in range(90)),
        '["Tea", "ba"]\t{"chi2": 1e-7, "note": [1]}',
        '["Tea", "ba"]\t{"chi2": 1e-7}',
        '["Tea", "\\ud835\\udcb5"]\t{"chi2": -2.5}',
        '["Tea", "\\uff5a"]\t{"chi2": -2.5}',
        '["[Tea]", "a\\"b\\\\\\t"]\t{"chi2": 12345678901234567890}',
        '["Tea", "da"]\t{"chi2": null}',
        '["Tea", "da"]\t{"chi2": "3"}',
        '["Tea", "da"]\t{"chi2": 1e999}',
        '["Tea", "da"]\t{"chi2": NaN}',
        '["Tea", "da"]\t{"CHI2": 3}',
        '["Tea", null]\t{"chi2": 3}',
        '["Tea", "da", "fa"]\t{"chi2": 3}',
        '["Tea", "da"]\t3',
    ],
    2: ['["Tea", "d'],
}

_TOPLIST_LINES = {
    1: [
        '"Kites"\t[[9.0, "old"]]',
        '"Tea"\t[[1.0, "cc"], [1, "bb"], [1.0, "aa"], [2.5e-7, "tiny"], [12345678.9, "huge"]]',
        '"Kites"\t[[2.0, "ba"], [3.0, "aa"], [2.0, "ba"]]',
        '"Empty"\t[]',
        '"\\u00c9clairs"\t[[0.0, "\\u00e9"]]',
        '"Kites"\t[[2.0, "cut"], [1.',
        '"Kites"\t[["2.0", "ba"]]',
        '"Kites"\t[[2.0, "ba", null]]',
        '"Kites"\t[[2.0, 3]]',
        '"Kites"\t[null]',
        '"Kites"\t"[]"',
        'null\t[[2.0, "ba"]]',
    ],
    2: ["", "garbage"],
}

_WORD_COUNT_LINES = {
    1: [
        '""\t2',
        '"Ba"\t1',
        '"ba"\t9',
        '"b\\u0061"\t4000000000',
        '"ba"\t',
        '"ba"\t-1',
        "7\t7",
    ],
    2: ['"ba"\t4000000000', '["ba"]\t1', '"dä"\t0', '"d\\u00e4"\t3', '"da'],
}

_REPORT_LINES = {
    (1, "baseline"): ["Kites ba:3.0 da:2.0 fa:2.0", "Tea ga:1e-7", "ba da fa ga"],
    (1, "candidate"): [
        "Tea old:1",
        "  Kites\tba:3.0000000000001  fa:2.0 da:2.1 ka:1 ",
        "",
        "Tea ga: :1 a:b:1 la:1e999 la:01 la:.5 ma:-0.5",
        "ba da",
    ],
    (2, "baseline"): [""],
    (2, "other"): ["Kites ba:1", "Kites", "ba"],
    (3, "candidate"): [
        "Kites " + " ".join(f"t{i:02}:1" for i in range(76)),
        " ".join(f"t{i:02}" for i in range(76)),
    ],
    (4, "baseline"): ["Kites da:2 ba:1", "da ba"],
    (4, "candidate"): ["Kites da:2 ba:1", "Tea ga:1"],
}


def build_tables() -> dict[str, list[tuple]]:
    """Return the edge-case rows, keyed by table name."""
    rng = random.Random(7)
    reviews = [_generate_review(rng, review_id) for review_id in range(240)]
    reviews += [(1_000 + row[0], *row[1:]) for row in reviews[:10]]
    feed_lines = [_generate_feed_line(rng) for _ in range(90)] + _BAD_FEED_LINES
    feed_lines += feed_lines[-20:]
    stopwords = {
        "default": ["the", " the", "\tda\xa0", "", "  ", "Plot", "don't", "x", "${y}"],
        "minimal": ["the"],
        "extended": ["the", "ba", "fel", "two words"],
    }
    return {
        "reviews": reviews,
        "review_feed": [
            (i, i // 25, _DELIVERED_AT + timedelta(days=i // 25 * 2 % 3), line)
            for i, line in enumerate(feed_lines)
        ],
        "text_lines": [(i % 3, row[5] or "") for i, row in enumerate(reviews)],
        "stopword_lines": [
            (name, line) for name, lines in stopwords.items() for line in lines
        ],
        "count_lines": _number_lines(_COUNT_LINES),
        "score_lines": _number_lines(_SCORE_LINES),
        "toplist_lines": _number_lines(_TOPLIST_LINES),
        "word_count_lines": _number_lines(_WORD_COUNT_LINES),
        "report_lines": [
            (*report_key, *rest) for report_key, *rest in _number_lines(_REPORT_LINES)
        ],
        "documents": [
            *((row[0], row[5], row[10], row[2]) for row in reviews),
            (5_000, "ΟΔΟΣ οδος Straße 𝒜𝒜 𝒜𝒜𝒜 日本語", "el", "solo"),
        ],
        "labels": [(i, rng.choice([0, 1, -3, None])) for i in range(100, 400)],
    }


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema_ddl in SCHEMAS.items():
        columns = [column.split() for column in schema_ddl.split(", ")]
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_text(rng: random.Random, category: str | None) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(_TEXTS)
    start = 3 * _CATEGORIES.index(category) % len(_WORDS)
    return " ".join(
        rng.choices(_WORDS + _WORDS[start : start + 4] * 6, k=rng.randint(1, 8))
    )


def _generate_review(rng: random.Random, review_id: int) -> tuple:
    category = "Wordless" if review_id == 0 else rng.choice(_CATEGORIES)
    return (
        review_id,
        rng.choice(["r1", "r1", "r2", "R2", f"r{review_id}", f"r{review_id}", None]),
        rng.choice(["007", "007", "7", "p", None]),
        None,
        rng.choice([None, [], [None, 1], [3, 4], [3], [-1, 0], [9, 9, 9]]),
        "42" if review_id == 0 else _generate_text(rng, category),
        rng.choice([None, 0.0, 1.0, 2.0, 3.0, 4.0, 4.5, 5.0, 5.0, float("nan")]),
        rng.choice([None, "", "ba", "headline"]),
        rng.choice(_UNIX_TIMESTAMPS + [1_600_000_000, 1_680_000_000] * 3),
        None,
        category,
    )


def _generate_feed_line(rng: random.Random) -> str:
    category = rng.choice(_CATEGORIES)
    delivered_ts = int(_DELIVERED_AT.timestamp())
    offset = rng.choice([0, 1, -1, -86_400, -2_592_000, -2_591_999, -(10**8), 10**12])
    fields = {
        "reviewerID": rng.choice(["r1", "r2", "new", f"n{rng.randrange(40)}", None, 5]),
        "asin": rng.choice(["007", "7", "q", 7]),
        "reviewerName": rng.choice([" Å  B ", {"first": "Å"}]),
        "helpful": rng.choice(
            [[1, 2], [1], [1, 2, None], [1, None], [1.0, 2], ["1", "2"], "1"]
        ),
        "reviewText": f"{_generate_text(rng, category)} {rng.choice(['', 'fresh', 'novel'])}",
        "overall": rng.choice([5, 4.5, "5", True, None]),
        "unixReviewTime": rng.choice(
            [delivered_ts + offset] * 6 + [float(delivered_ts), "1", 2**64]
        ),
        "category": rng.choice([category] * 5 + [17]),
    }
    sampled_fields = {
        name: value for name, value in fields.items() if rng.random() > 0.05
    }
    return json.dumps(sampled_fields, ensure_ascii=rng.random() < 0.5)


def _number_lines(lines_by_run: dict) -> list[tuple]:
    return [
        (run, line_no, line)
        for run, lines in lines_by_run.items()
        for line_no, line in enumerate(lines, 1)
    ]
