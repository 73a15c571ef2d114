"""Tests for readers and writers. All malformed input lines are synthetic."""

import gzip
import json
import random
import struct

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from termsieve import read_lines, read_reviews, read_stopwords
from termsieve.operators.report import build_report, build_ranked_lists
from termsieve.sources import keyed
from termsieve.sources.incremental import IncrementalTable
from termsieve.sources.lines import read_runs, with_line_ids
from termsieve.sources.reports import read_report, write_report
from termsieve.sources.reviews import parse_reviews
from termsieve.sources.stages import UnfinishedStageError, load_stage, materialize
from termsieve.sources.totals import read_totals, write_totals
from tests.examples import (
    EXPECTED_RANKING,
    SIX_DOCUMENTS,
    read_part_files,
    write_lines,
    write_reviews,
)
from tests.support import collect_sorted_rows

EDGE_CASE_STRINGS = ["", "null", "[x]", 'a"b\\', "tab\tand\nbreak", "Café 𝒵", " "]


def inject_failure(df):
    return df.filter(raise_error("stopped").isNull())


def test_parse_reviews_requires_one_standard_json_object_per_line(spark):
    expected_reasons = {
        '{"reviewText": "a", "reviewText": "b", "x": {"y": 1, "y": 2}}': None,
        '\t{"reviewText": ""}\r': None,
        "\x0b\x0c ": "blank",
        " ": "bad_json",
        '{"reviewText": "a",}': "bad_json",
        '{"reviewText": "a", "x": NaN}': "bad_json",
        '{"reviewText": "a", "x": 01}': "bad_json",
        '{"reviewText": "a", "x": "\\q"}': "bad_json",
        '{"x": ["raw\ttab"], "reviewText": "a"}': "bad_json",
        '{"reviewText": "a"} // note': "bad_json",
        '{"reviewText": "a"}{"reviewText": "b"}': "bad_json",
        '{"reviewText": "a"}], "items": [{}, {"reviewText": "b"}': "bad_json",
        '{reviewText: "a"}': "bad_json",
        '"text"': "bad_json",
        '""': "bad_json",
        '{"reviewText": ["a"]}': "no_text",
        '{"reviewText": null}': "no_text",
    }
    parsed = parse_reviews(
        spark.createDataFrame([(line,) for line in expected_reasons], "line string")
    )
    assert dict(parsed.select("line", "reason").collect()) == expected_reasons


def test_parse_reviews_matches_python_json_parser_on_fuzzed_input(spark):
    rng, lines = random.Random(11), set()
    valid_line = '{"x": [1.5e3, {"y": null}], "reviewText": "é \\u00e9\\n", "category": "7", "z": true}'
    for _ in range(4_000):
        line = valid_line
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(line) + 1)
            replacement = rng.choice(["", *'{}[]",:\\ \t01-.e'])
            line = line[:offset] + replacement + line[offset + rng.randint(0, 3) :]
        lines.add(line)

    def parse_with_python(line: str) -> tuple:
        try:
            record = json.loads(line)
        except json.JSONDecodeError:
            return "bad_json", None, None
        text, category = (record.get(name) for name in ("reviewText", "category"))
        text, category = (
            value if isinstance(value, str) else None for value in (text, category)
        )
        return "no_text" if text is None else None, text, category

    parsed = parse_reviews(
        spark.createDataFrame([(line,) for line in lines], "line string")
    )
    actual = collect_sorted_rows(parsed, "line", "reason", "review_text", "category")
    assert actual == [(line, *parse_with_python(line)) for line in sorted(lines)]


def test_malformed_line_is_reported_in_strict_mode_and_skipped_otherwise(
    spark, tmp_path
):
    valid_path = write_reviews(tmp_path / "clean.json", extra_lines=[""])
    malformed_path = write_reviews(tmp_path / "dirty.json", extra_lines=["{oops"])
    columns = ["category", "review_text"]
    assert collect_sorted_rows(read_reviews(spark, valid_path, columns)) == sorted(
        SIX_DOCUMENTS
    )
    assert collect_sorted_rows(
        read_reviews(spark, malformed_path, columns, strict=False)
    ) == sorted(SIX_DOCUMENTS)
    with pytest.raises(SparkRuntimeException, match="dirty.json.*oops"):
        read_reviews(spark, malformed_path).count()


def test_read_stopwords_strips_whitespace_and_preserves_case(spark, tmp_path):
    path = write_lines(tmp_path / "stop.txt", ["the", "", "\tand ", "Plot"])
    assert collect_sorted_rows(read_stopwords(spark, path)) == [
        ("Plot",),
        ("and",),
        ("the",),
    ]


def test_lines_are_numbered_across_splits_and_part_files(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [str(number) * (number % 5) for number in range(300)]
    write_lines(tmp_path / "run" / "part-0", lines[:200])
    write_lines(tmp_path / "run" / "part-1", lines[200:203])
    compressed = gzip.compress("\n".join(lines[203:]).encode())
    (tmp_path / "run" / "part-2.gz").write_bytes(compressed)
    other_path = write_lines(tmp_path / "other", ["x"])

    runs = read_runs(spark, [str(tmp_path / "run"), other_path])
    assert collect_sorted_rows(runs) == [
        *((0, line_no, line) for line_no, line in enumerate(lines, 1)),
        (1, 1, "x"),
    ]
    numbered_df = with_line_ids(read_lines(spark, str(tmp_path / "run")))
    line_ids = [
        line_id for _, line_id in collect_sorted_rows(numbered_df, "file_id", "line_id")
    ]
    assert line_ids == [*range(1, 201), *range(1, 4), *range(1, 98)]


def generate_random_doubles(count: int) -> list[float]:
    rng = random.Random(3)
    bit_patterns = (struct.pack("Q", rng.randrange(0x7FF << 52)) for _ in range(count))
    typical_values = [rng.random() * 10 ** rng.randint(-4, 8) for _ in range(count)]
    return typical_values + [struct.unpack("d", pattern)[0] for pattern in bit_patterns]


ROUND_TRIP_CASES = {
    "count_lines": (
        "kind string, category string, term string, docs bigint",
        [
            ("corpus", None, None, 2**63 - 1),
            ("category", None, None, 0),
            ("pair", None, "x", 1),
        ]
        + [("term", None, text, 1) for text in EDGE_CASE_STRINGS]
        + [("pair", text, text, 2) for text in EDGE_CASE_STRINGS],
    ),
    "score_lines": (
        "category string, term string, chi2 double",
        [(text, text, 0.0) for text in EDGE_CASE_STRINGS]
        + [("c", "t", x) for x in generate_random_doubles(2_000)],
    ),
    "toplist_lines": (
        "category string, entries array<struct<term: string, chi2: double>>",
        [
            ("none", []),
            *((text, [(text, 1e22), ("b", 5e-324)]) for text in EDGE_CASE_STRINGS),
        ],
    ),
    "word_count_lines": (
        "word string, occurrences bigint",
        [(text, 2**40) for text in EDGE_CASE_STRINGS],
    ),
}


@pytest.mark.parametrize("name", ROUND_TRIP_CASES)
def test_keyed_text_round_trips_as_ascii_json(spark, tmp_path, name):
    schema, records = ROUND_TRIP_CASES[name]
    df = spark.createDataFrame(records, schema)
    keyed.write_keyed(df, str(tmp_path / name), keyed.LAYOUTS[name])
    assert collect_sorted_rows(
        keyed.read_keyed(spark, str(tmp_path / name), keyed.LAYOUTS[name])
    ) == collect_sorted_rows(df)
    text = read_part_files(tmp_path / name)
    decoded = [
        [json.loads(part) for part in line.split("\t")] for line in text.splitlines()
    ]
    assert text.isascii() and [len(parts) for parts in decoded] == [2] * len(records)


def test_totals_round_trip_without_run_field(spark, tmp_path):
    path = write_lines(
        tmp_path / "plain.json", ['{"n": 6, "cat_counts": {"Café": 2, "": 4}}']
    )
    totals = read_totals(spark, path)
    write_totals(totals, str(tmp_path / "again"))
    reloaded = read_totals(spark, str(tmp_path / "again"))
    assert (
        collect_sorted_rows(totals)
        == collect_sorted_rows(reloaded)
        == [(0, 6, {"Café": 2, "": 4})]
    )


def test_ranking_round_trips_through_report(spark, tmp_path):
    # Edge case: the first term on the dictionary line is also a category name.
    records = [*EXPECTED_RANKING, ("a<br>b", 1, "zz", 1 / 3e7)]
    ranking = spark.createDataFrame(
        records, "category string, rank long, term string, chi2 double"
    )
    path = write_report(
        build_report(build_ranked_lists(ranking)), str(tmp_path / "report")
    )
    assert collect_sorted_rows(read_report(spark, path)) == sorted(records)


def test_load_stage_rejects_incomplete_write(spark, tmp_path):
    path = str(tmp_path / "stage")
    materialize(spark.range(5), path)
    materialize(spark.range(2), path)
    assert collect_sorted_rows(load_stage(spark, path)) == [(0,), (1,)]
    with pytest.raises(Exception, match="stopped"):
        materialize(inject_failure(spark.range(9)), path)
    with pytest.raises(UnfinishedStageError):
        load_stage(spark, path)


def test_materialize_does_not_overwrite_unrelated_files(spark, tmp_path):
    write_lines(tmp_path / "notes.txt", ["mine"])
    with pytest.raises(FileExistsError):
        materialize(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_incremental_table_merges_idempotently_and_compacts(spark, tmp_path):
    def sum_ids(df):
        return df.agg(F.sum("id").alias("id"))

    table = IncrementalTable(spark, str(tmp_path / "table"), sum_ids, compact_after=2)
    for version in (0, 1, 1, 0, 2, 3):
        table.merge(version, spark.range(10**version, 10**version + 1))
    with pytest.raises(Exception, match="stopped"):
        table.merge(4, inject_failure(spark.range(1)))
    assert table.next_version() == 4
    assert [collect_sorted_rows(table.read(version)) for version in (1, None)] == [
        [(11,)],
        [(1_111,)],
    ]
    assert not any("000000000001" in file for file in table.read().inputFiles())


def test_append_only_table_uses_tiered_compaction(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path), compact_after=3)
    for version in range(1, 13):
        table.merge(version, spark.range(version, version + 1))
    for version in (1, 5, 7, 8, 12):
        assert collect_sorted_rows(table.read(version)) == [
            (number,) for number in range(1, version + 1)
        ]
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 3
