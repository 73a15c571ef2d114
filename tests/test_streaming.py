"""Failure recovery tests for streaming jobs over text files. All malformed input lines are synthetic."""

import os
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from termsieve import corpus_counts
from termsieve.sources.incremental import IncrementalTable
from termsieve.sources.lines import read_lines, stream_lines
from termsieve.streaming.counts import (
    CorpusCountStream,
    WeeklyTermCountStream,
    WordCountStream,
)
from termsieve.streaming.terms import NewTermStream, RankingStream, RoutingStream
from tests.examples import (
    EXPECTED_RANKING,
    SIX_DOCUMENTS,
    make_review_line,
    write_lines,
)
from tests.support import collect_sorted_rows

MONDAY_EPOCH_SECONDS = int(datetime(2025, 3, 3, tzinfo=UTC).timestamp())
SECONDS_PER_DAY = 86_400


@pytest.fixture
def run_with_a_stop(spark, tmp_path, monkeypatch):
    """Run a job with one file per micro-batch, fail it right after a write in the second batch, then restart it."""

    def run(make_job, files, stop_after):
        for day, lines in enumerate(files):
            path = write_lines(tmp_path / "inbox" / f"{day}.txt", lines)
            os.utime(path, (MONDAY_EPOCH_SECONDS + day * SECONDS_PER_DAY,) * 2)
        lines = stream_lines(spark, str(tmp_path / "inbox"), files_per_batch=1)

        job = make_job(str(tmp_path / "out"))
        table = getattr(job, stop_after)

        def merge_then_fail(version, df):
            IncrementalTable.merge(table, version, df)
            if version == 2:
                raise RuntimeError("killed")

        monkeypatch.setattr(table, "merge", merge_then_fail)
        with pytest.raises(StreamingQueryException, match="killed"):
            job.catch_up(lines)
        restarted_job = make_job(str(tmp_path / "out"))
        restarted_job.catch_up(lines)
        return restarted_job

    return run


def make_feed_lines(documents):
    return [make_review_line(*document) for document in documents]


def test_word_count_stream_recovers_after_failure(spark, run_with_a_stop):
    files = [["Hi, hi!"], ["", "hi"], ["a"]]
    job = run_with_a_stop(
        lambda output_dir: WordCountStream(spark, output_dir), files, "word_counts"
    )
    assert collect_sorted_rows(job.result()) == [
        ("", 2),
        ("Hi", 1),
        ("a", 1),
        ("hi", 2),
    ]


def test_start_fails_when_output_exists_without_checkpoint(spark, tmp_path):
    write_lines(tmp_path / "inbox" / "a.txt", ["hi"])
    job = WordCountStream(spark, str(tmp_path / "out"))
    job.apply(read_lines(spark, str(tmp_path / "inbox")), 1)
    with pytest.raises(RuntimeError, match="progress"):
        job.start(stream_lines(spark, str(tmp_path / "inbox")))


@pytest.mark.parametrize("stop_after", ["quarantine", "counts"])
def test_corpus_count_stream_recovers_after_failure(
    spark, run_with_a_stop, rule, make_corpus, stop_after
):
    files = [
        make_feed_lines(SIX_DOCUMENTS[:3]),
        ["{oops", *make_feed_lines(SIX_DOCUMENTS[3:])],
    ]
    job = run_with_a_stop(
        lambda output_dir: CorpusCountStream(spark, output_dir, rule), files, stop_after
    )
    assert collect_sorted_rows(job.result()) == collect_sorted_rows(
        corpus_counts(make_corpus(), rule)
    )
    assert collect_sorted_rows(job.quarantine.read(), "line") == [("{oops",)]


def test_ranking_is_published_after_each_batch(
    spark, run_with_a_stop, rule, make_corpus
):
    # The restarted job gets an empty initial corpus, so it must rely on the persisted counts.
    initial_corpora = iter([make_corpus(SIX_DOCUMENTS[:2]), make_corpus([])])
    files = [make_feed_lines(SIX_DOCUMENTS[2:4]), make_feed_lines(SIX_DOCUMENTS[4:])]
    job = run_with_a_stop(
        lambda output_dir: RankingStream(
            spark, output_dir, rule, next(initial_corpora)
        ),
        files,
        "counts",
    )
    assert collect_sorted_rows(job.result()) == EXPECTED_RANKING
    assert [job.ranking.read(version).count() for version in range(3)] == [0, 6, 8]


def test_weekly_counts_use_event_time(spark, run_with_a_stop, rule):
    def make_reviews_at(*timestamps):
        return [
            make_review_line("books", "plot", unixReviewTime=timestamp)
            for timestamp in timestamps
        ]

    files = [
        make_reviews_at(
            MONDAY_EPOCH_SECONDS,
            MONDAY_EPOCH_SECONDS - 1,
            MONDAY_EPOCH_SECONDS + 1,
            MONDAY_EPOCH_SECONDS - 30 * SECONDS_PER_DAY,
        ),
        make_reviews_at(
            MONDAY_EPOCH_SECONDS + 1,
            MONDAY_EPOCH_SECONDS - 30 * SECONDS_PER_DAY,
            None,
            float(MONDAY_EPOCH_SECONDS),
        ),
    ]
    job = run_with_a_stop(
        lambda output_dir: WeeklyTermCountStream(spark, output_dir, rule),
        files,
        "set_aside",
    )
    expected_counts = [
        (date(2025, 1, 27), 1),
        (date(2025, 2, 24), 1),
        (date(2025, 3, 3), 2),
    ]
    assert collect_sorted_rows(job.result(), "week_start", "docs") == expected_counts
    expected_reasons = [("future",), ("late",), ("undated",), ("undated",)]
    assert collect_sorted_rows(job.set_aside.read(), "reason") == expected_reasons


def test_new_term_stream_keeps_first_occurrence(
    spark, run_with_a_stop, rule, make_corpus
):
    files = [
        make_feed_lines([("a", "plot"), (None, "fresh"), ("b", "fresh")]),
        make_feed_lines([("c", "fresh novel")]),
    ]
    job = run_with_a_stop(
        lambda output_dir: NewTermStream(spark, output_dir, rule, make_corpus()),
        files,
        "new_terms",
    )
    assert collect_sorted_rows(job.result()) == [
        ("fresh", 3, 2, None),
        ("novel", 1, 1, "c"),
    ]


def test_routing_stream_emits_one_suggestion_per_review(
    spark, run_with_a_stop, rule, make_corpus
):
    files = [
        make_feed_lines([(None, "great"), (None, "")]),
        ["{oops", *make_feed_lines([("books", "great drill")] * 2)],
    ]
    job = run_with_a_stop(
        lambda output_dir: RoutingStream(spark, output_dir, rule, make_corpus()),
        files,
        "suggestions",
    )
    suggestions = [row[1:] for row in collect_sorted_rows(job.result())]
    assert suggestions == [
        (1, "books", 1),
        (2, None, 0),
        (2, "tools", 2),
        (3, "tools", 2),
    ]
    assert collect_sorted_rows(job.quarantine.read(), "line_id") == [(1,)]
