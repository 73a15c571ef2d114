"""End-to-end tests for jobs that process text files. The malformed lines are synthetic."""

import json
import os

import pytest

from termsieve import TermRule, cli, distinctive_terms
from termsieve.jobs import maintenance, term_report
from termsieve.jobs.archive import run_import, run_merge_counts
from termsieve.jobs.intake import run_load_reviews, run_validation
from termsieve.jobs.stages import (
    run_corpus_counts,
    run_corpus_totals,
    run_format_report,
)
from termsieve.operators.counts import compute_base_counts
from termsieve.plans.catalog import QUERIES
from termsieve.sources import lines as line_sources
from termsieve.sources.incremental import IncrementalTable
from termsieve.sources.keyed import LAYOUTS, parse_keyed
from termsieve.sources.lines import InvalidInputError, read_runs
from termsieve.sources.reviews import open_reviews
from termsieve.sources.stages import UnfinishedStageError, load_stage
from tests import brute_force
from tests.examples import (
    EXPECTED_RANKING,
    EXPECTED_REPORT,
    SIX_DOCUMENTS,
    read_part_files,
    make_review_line,
    write_lines,
    write_reviews,
)
from tests.support import collect_sorted_rows


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def stop(*_):
    raise SimulatedJobFailure


def command(*args) -> int:
    return cli.main([str(arg) for arg in args])


@pytest.fixture(autouse=True)
def commands_share_the_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)


def test_term_report_quarantines_invalid_lines_and_passes_audit(
    spark, tmp_path, stopword_file, capsys
):
    reviews = write_reviews(
        tmp_path / "reviews.json", extra_lines=["{oops", "{oops", "", "{}"]
    )
    output = tmp_path / "out"
    report = tmp_path / "out" / "report" / "report.txt"
    unrelated_file = write_lines(output / "notes.txt", ["mine"])
    assert command("term-report", reviews, stopword_file, output) == 0
    assert report.read_text() == EXPECTED_REPORT and os.path.exists(unrelated_file)
    rejected_rows = collect_sorted_rows(
        load_stage(spark, f"{output}/rejected_reviews"), "line", "reason", "copies"
    )
    assert rejected_rows == [("{oops", "bad_json", 2), ("{}", "no_text", 1)]

    tampered_report = write_lines(
        tmp_path / "forged.txt", EXPECTED_REPORT.replace("3.0", "3.1").splitlines()[::3]
    )
    with pytest.warns(UserWarning, match="Skipping 3 unusable lines"):
        assert command("audit", report, reviews, stopword_file, output) == 0
        assert command("audit", tampered_report, reviews, stopword_file, output) == 1
    assert capsys.readouterr().out.splitlines()[:4] == [
        "All match",
        "Mismatches: 6",
        "books #2: saved great:3.1, expected great:3.0",
        "tools #1: saved nothing, expected drill:6.0",
    ]

    with pytest.raises(Exception, match="Unusable line"):
        command("term-report", reviews, stopword_file, output, "--strict")


def test_resume_reuses_only_stages_from_current_run(
    spark, tmp_path, stopword_file, monkeypatch
):
    reviews = write_reviews(
        tmp_path / "reviews.json", [("old", "stale"), ("older", "gone")]
    )
    args = (spark, reviews, stopword_file, str(tmp_path / "out"))
    term_report.run_term_report(*args)

    write_reviews(tmp_path / "reviews.json")
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(term_report, "score", stop)
        term_report.run_term_report(*args)
    monkeypatch.setattr(term_report, "count_reviews", stop)
    term_report.run_term_report(*args, resume=True)
    assert (tmp_path / "out" / "report" / "report.txt").read_text() == EXPECTED_REPORT


def test_merged_partial_counts_produce_same_report_as_full_run(
    spark, tmp_path, stopword_file
):
    count_paths = []
    for shard in (0, 1):
        reviews = write_reviews(tmp_path / f"{shard}.json", SIX_DOCUMENTS[shard::2])
        run_corpus_counts(spark, reviews, stopword_file, f"{tmp_path}/{shard}")
        count_paths.append(f"{tmp_path}/{shard}/counts")
    assert '["_A_", "books", "plot"]\t1\n' in read_part_files(tmp_path / "0" / "counts")
    incomplete = write_lines(tmp_path / "incomplete", ['["_cat_", "books"]\t99'])

    out = tmp_path / "out"
    run_merge_counts(spark, [*count_paths, incomplete], str(out))
    assert collect_sorted_rows(load_stage(spark, f"{out}/runs_without_total")) == [(2,)]
    command("totals", out / "merged_counts", out)
    command("scores", out / "merged_counts", out / "totals", out)
    command("top-terms", out / "scores", out)
    command("format-report", out / "top_lists", out)
    category_counts = {"books": 2, "tools": 2, "toys": 2}
    assert json.loads(read_part_files(out / "totals")) == {
        "run_id": 0,
        "n": 6,
        "cat_counts": category_counts,
    }
    assert read_part_files(out / "reports" / "run_id=0") == EXPECTED_REPORT


def test_validates_saved_files_without_corpus(spark, tmp_path):
    valid_report = write_lines(tmp_path / "good.txt", EXPECTED_REPORT.splitlines())
    incomplete_report = write_lines(
        tmp_path / "cut.txt", EXPECTED_REPORT.replace(" twist:2.4", "").splitlines()
    )
    command("check-reports", valid_report, incomplete_report, tmp_path)
    command("compare-reports", valid_report, incomplete_report, tmp_path)
    command(
        "check-counts", write_lines(tmp_path / "counts.txt", ['["_n_"]\t2']), tmp_path
    )
    command(
        "check-stopwords", write_lines(tmp_path / "stop.txt", ["the", "The"]), tmp_path
    )

    def read_rows(table, *columns):
        return collect_sorted_rows(load_stage(spark, f"{tmp_path}/{table}"), *columns)

    assert read_rows("report_checks", "run_id", "dictionary_ok") == [
        (0, True),
        (1, False),
    ]
    assert read_rows("report_differences", "baseline_term", "problem") == [
        ("twist", "missing")
    ]
    assert read_rows("count_violations", "rule", "stated", "derived") == [
        ("corpus", 2, 0)
    ]
    assert read_rows("stopwords", "entry", "can_match") == [
        ("The", False),
        ("the", True),
    ]


def test_audit_skips_categories_that_do_not_round_trip(spark, tmp_path, stopword_file):
    edge_cases = [
        ("books ", "spine"),
        ("", "blank"),
        ("two words", "gap"),
        ("éclairs", "cream"),
    ]
    edge_cases += [
        ("Tools", "saw"),
        ("Tools v:2", "axe"),
        ("Books", "page"),
        ("Books\nUsed", "worn"),
    ]
    edge_cases += [("Used", "old"), ("a<br>b axe", "axe")]
    reviews = write_reviews(tmp_path / "reviews.json", [*SIX_DOCUMENTS, *edge_cases])
    command("term-report", reviews, stopword_file, tmp_path)
    assert command("audit", tmp_path / "report", reviews, stopword_file, tmp_path) == 0


def test_runs_without_a_corpus_total_are_reported(spark, tmp_path, odd_dir):
    totals = run_corpus_totals(spark, f"{odd_dir}/count_lines.parquet", str(tmp_path))
    assert collect_sorted_rows(totals, "run_id") == [(1,), (3,), (5,)]
    assert collect_sorted_rows(load_stage(spark, f"{tmp_path}/runs_without_total")) == [
        (2,),
        (4,),
    ]


def test_writes_one_ordered_report_file_per_run(spark, tmp_path, odd_dir):
    write_lines(
        tmp_path / "reports" / "run_id=9" / "part-0", ["left by an earlier run"]
    )
    lines = run_format_report(spark, f"{odd_dir}/toplist_lines.parquet", str(tmp_path))
    first_report = [
        "Empty",
        "Kites aa:3.0 ba:2.0 ba:2.0",
        "Tea huge:1.23456789E7 aa:1.0 bb:1.0 cc:1.0 tiny:2.5E-7",
        "Éclairs é:0.0",
        "aa ba bb cc huge tiny é",
    ]
    expected = [
        *((1, line_no, line) for line_no, line in enumerate(first_report, 1)),
        (2, 1, ""),
    ]
    assert collect_sorted_rows(lines, "run_id", "line_no", "line") == expected
    files = sorted(tmp_path.glob("reports/*/part-*"))
    assert [file.read_text(encoding="utf-8").splitlines() for file in files] == [
        first_report,
        [""],
    ]
    assert load_stage(spark, f"{tmp_path}/rejected_toplist_lines").count() == 8


def test_review_term_report_matches_brute_force_scores(spark, data_dir):
    *lines, dictionary_row = collect_sorted_rows(
        QUERIES["review_term_report"](spark, data_dir)
    )
    selection = brute_force.selection(brute_force.reviews(data_dir))
    assert [category for _, category, _ in lines] == sorted(selection)
    for _, category, line in lines:
        entries = [field.split(":") for field in line.removeprefix(category).split()]
        expected = [(score.term, float(score.chi2)) for score in selection[category]]
        assert [(term, float(chi2)) for term, chi2 in entries] == expected
    assert dictionary_row[2].split() == sorted(
        brute_force.dictionary(brute_force.reviews(data_dir))
    )


def test_word_count_overwrites_previous_output(tmp_path):
    command("word-count", write_lines(tmp_path / "old.txt", ["stale"]), tmp_path)
    first_file = write_lines(tmp_path / "first.txt", ["Hi, hi!", ""])
    command(
        "word-count",
        first_file,
        write_lines(tmp_path / "second.txt", ["hi a"]),
        tmp_path,
    )
    output_lines = sorted(read_part_files(tmp_path / "word_counts").splitlines())
    assert output_lines == ['""\t2', '"Hi"\t1', '"a"\t1', '"hi"\t2']


@pytest.mark.parametrize("layout", LAYOUTS)
def test_import_export_round_trip_preserves_records_and_order(
    spark, tmp_path, odd_dir, layout
):
    imported_df = run_import(
        spark, f"{odd_dir}/{layout}.parquet", layout, str(tmp_path)
    )
    exported_df = parse_keyed(
        read_runs(spark, f"{tmp_path}/export/{layout}"), LAYOUTS[layout]
    )
    imported_rows, exported_rows = (
        df.orderBy("run_id", "line_no")
        .select("run_id", *LAYOUTS[layout].columns)
        .collect()
        for df in (imported_df, exported_df)
    )
    assert imported_rows and imported_rows == exported_rows


def test_load_skips_already_ingested_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output = str(tmp_path / "out")
    write_reviews(input_dir / "a.json", SIX_DOCUMENTS[:4], ["", "{oops"])
    run_load_reviews(spark, str(input_dir), output)
    write_reviews(input_dir / "b.json", SIX_DOCUMENTS[4:])
    reviews = run_load_reviews(spark, str(input_dir), output)
    assert collect_sorted_rows(reviews, "category", "review_text") == sorted(
        SIX_DOCUMENTS
    )
    quarantine = IncrementalTable(spark, f"{output}/quarantine").read()
    assert collect_sorted_rows(quarantine, "line_id", "line") == [(6, "{oops")]

    file_stats = run_validation(spark, str(input_dir), output)
    assert collect_sorted_rows(file_stats, "total_lines", "first_bad_line_id") == [
        (2, None),
        (6, 6),
    ]
    assert collect_sorted_rows(
        load_stage(spark, f"{output}/rejected_reviews"), "reason"
    ) == [("bad_json",)]


def test_every_non_blank_line_is_loaded_or_quarantined_after_appends(spark, tmp_path):
    initial_lines = [
        '{"reviewText":"ok","category":"x","summary":{"a":1,"a":2}}',
        "",
        "{oops",
    ]
    appended_lines = [
        '{"reviewText":"too","category":{"a":1,"a":2}}',
        '{"reviewText":{"a":1,"a":2}}',
        " ",
    ]
    for content in (
        initial_lines,
        initial_lines + appended_lines,
        initial_lines + appended_lines,
    ):
        reviews = run_load_reviews(
            spark, write_lines(tmp_path / "a.json", content), str(tmp_path)
        )
        line_ids = collect_sorted_rows(reviews, "line_id")
        line_ids += collect_sorted_rows(
            IncrementalTable(spark, f"{tmp_path}/quarantine").read(), "line_id"
        )
        assert sorted(line_ids) == [
            (line_no,) for line_no, line in enumerate(content, 1) if line.strip()
        ]
    loaded_rows = collect_sorted_rows(reviews, "review_text", "category", "summary")
    assert loaded_rows == [("ok", "x", None), ("too", None, None)]
    file_stats = run_validation(spark, f"{tmp_path}/a.json", str(tmp_path))
    assert collect_sorted_rows(
        file_stats, "blank", "bad_json", "no_text", "no_category", "good"
    ) == [(2, 1, 1, 1, 1)]

    with pytest.raises(InvalidInputError, match="Line 3 of .* has changed"):
        run_load_reviews(
            spark,
            write_lines(tmp_path / "a.json", [*initial_lines[:2], "{}"]),
            str(tmp_path),
        )


def test_loaded_reviews_can_be_counted_and_ranked(spark, tmp_path, stopword_file):
    out = tmp_path / "out"
    command("load", write_reviews(tmp_path / "reviews.json"), out)
    open_reviews(spark, f"{out}/reviews").write.partitionBy("category").parquet(
        f"{tmp_path}/copy"
    )
    for table_path in (out / "reviews", tmp_path / "copy"):
        command("save-counts", table_path, out)
        command("rerank", out / "saved_counts", stopword_file, out)
        assert (
            collect_sorted_rows(load_stage(spark, f"{out}/ranking").drop("docs"))
            == EXPECTED_RANKING
        )
    for invalid_path in (out, out / "saved_counts", stopword_file):
        with pytest.raises(InvalidInputError):
            command("save-counts", invalid_path, tmp_path)
    with pytest.raises(InvalidInputError, match="Parquet"):
        command("counts", tmp_path / "copy", tmp_path)


def test_stopwords_are_optional(tmp_path):
    command("term-report", write_reviews(tmp_path / "reviews.json"), tmp_path)
    assert " the:2.4 " in (tmp_path / "report" / "report.txt").read_text()


@pytest.mark.parametrize(
    ("job", "content", "complaint"),
    [
        ("totals", ['["_cat_", "books"]\t2'], "No corpus size"),
        ("totals", ['["_n_"]\t2', '["_w_", "cut'], "Unusable line"),
        ("totals", [], "no count_lines"),
        ("scores", ['["_n_"]\t2'], "No totals"),
        ("top-terms", ["oops"], "Unusable line"),
        ("format-report", [""], "no toplist_lines"),
    ],
)
def test_stages_fail_on_invalid_input_only_in_strict_mode(
    tmp_path, job, content, complaint
):
    totals = [write_lines(tmp_path / "no.json", [])] if job == "scores" else []
    args = [job, write_lines(tmp_path / "input.txt", content), *totals, tmp_path]
    assert command(*args) == 0
    with pytest.raises(Exception, match=complaint):
        command(*args, "--strict")


def test_top_terms_checkpoints_only_rejected_lines_of_text_input(
    spark, tmp_path, monkeypatch, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "4000"})
    scores = [f'["c", "t{n}"]\t{{"chi2": {n}, "x": 1, "x": 2}}' for n in range(1000)]
    write_lines(tmp_path / "scores" / "part-0", [*scores[:600], "oops"])
    write_lines(
        tmp_path / "scores" / "part-1", [*scores[600:900], "oops", *scores[900:]]
    )
    checkpointed_dfs = []
    checkpoint = line_sources.checkpoint
    monkeypatch.setattr(
        line_sources,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or checkpoint(df),
    )
    command("top-terms", tmp_path / "scores", tmp_path, "--k", 1)
    assert (
        read_part_files(tmp_path / "top_lists" / "run_id=0")
        == '"c"\t[[999.0, "t999"]]\n'
    )
    rejected_df = load_stage(spark, f"{tmp_path}/rejected_score_lines")
    assert collect_sorted_rows(rejected_df, "line_no") == [(601,), (902,)]
    assert sum(df.count() for df in checkpointed_dfs) < 20


@pytest.fixture
def stored(spark, tmp_path) -> str:
    reviews = [
        (1, "ann", "p", "books", "first draft"),
        (2, "ann", "p", "books", "second draft"),
    ]
    reviews += [
        (3, "bo", "p", "toys", "kept"),
        (4, None, "p", "toys", "kept anonymous"),
    ]
    columns = ["review_id", "reviewer_id", "product_id", "category", "review_text"]
    spark.createDataFrame(reviews, columns).write.parquet(f"{tmp_path}/reviews.parquet")
    return f"{tmp_path}/reviews.parquet"


def write_delivery(tmp_path, day: int, **texts: str) -> str:
    lines = [
        make_review_line("books", text, reviewerID=reviewer_id, asin="p")
        for reviewer_id, text in texts.items()
    ]
    path = write_lines(
        tmp_path / f"day-{day}.json", [*lines, make_review_line("books", "no key")]
    )
    os.utime(path, (day * 86_400, day * 86_400))
    return path


def test_upsert_is_idempotent_and_handles_out_of_order_batches(spark, tmp_path, stored):
    older_batch = write_delivery(tmp_path, 1, ann="edit", cy="new")
    newer_batch = write_delivery(tmp_path, 2, ann="final")
    for changes in (newer_batch, older_batch, older_batch):
        upserted_df = maintenance.run_upsert(spark, stored, changes, f"{tmp_path}/out")
    assert collect_sorted_rows(
        upserted_df, "reviewer_id", "review_text", "outcome"
    ) == [
        ("ann", "final", "updated"),
        ("bo", "kept", "kept"),
        ("cy", "new", "inserted"),
    ]
    assert collect_sorted_rows(
        load_stage(spark, f"{tmp_path}/out/rejected_changes"), "reason"
    ) == [("no_key",)]
    reloaded_df = open_reviews(spark, f"{tmp_path}/out/current_reviews")
    assert collect_sorted_rows(reloaded_df, "review_text") == [
        ("final",),
        ("kept",),
        ("new",),
    ]


def test_incremental_counts_match_full_recount_after_failure_and_retry(
    spark, tmp_path, stored, stopword_file, make_corpus, monkeypatch
):
    def refresh(changes):
        maintenance.run_refresh_counts(
            spark, stored, changes, stopword_file, f"{tmp_path}/out"
        )

    older_batch = write_delivery(tmp_path, 1, ann="edit draft", cy="new draft")
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(maintenance, "count_changes", stop)
        refresh(older_batch)
    refresh(write_delivery(tmp_path, 2, ann="the final"))
    refresh(older_batch)

    current_reviews = [("books", "final"), ("books", "new draft")]
    current_reviews += [("toys", "kept"), ("toys", "kept anonymous")]
    expected_counts = compute_base_counts(make_corpus(current_reviews), TermRule())
    counts = IncrementalTable(
        spark, f"{tmp_path}/out/pair_counts", maintenance.sum_pair_counts
    )
    assert collect_sorted_rows(counts.read()) == collect_sorted_rows(expected_counts)
    ranking = maintenance.run_rerank(
        spark, f"{tmp_path}/out/pair_counts", "", str(tmp_path)
    )
    expected = distinctive_terms(make_corpus(current_reviews), "category", "text")
    assert collect_sorted_rows(ranking, *expected.columns) == collect_sorted_rows(
        expected
    )


def test_report_from_counts_skips_failed_runs_and_exits_nonzero(
    tmp_path, stopword_file, capsys
):
    command("counts", write_reviews(tmp_path / "reviews.json"), stopword_file, tmp_path)
    valid, out = tmp_path / "counts", tmp_path / "out"
    assert command("report-from-counts", valid, valid, out) == 0
    malformed = write_lines(
        tmp_path / "damaged", ["", " ", *read_part_files(valid).splitlines(), "x"]
    )
    total_only = write_lines(tmp_path / "bare", ['["_n_"]\t0'])
    blank = write_lines(tmp_path / "blank", [""])
    assert command("report-from-counts", valid, malformed, blank, total_only, out) == 1
    reports = {
        run_dir.name: read_part_files(run_dir)
        for run_dir in (out / "reports").glob("run_id=*")
    }
    assert reports == {"run_id=0": EXPECTED_REPORT, "run_id=3": "\n"}
    failure_messages = [
        "Failed runs: 2 of 4",
        "Run 1: malformed at line 2",
        "Run 2: no_total",
    ]
    assert capsys.readouterr().out.splitlines() == [
        "Failed runs: 0 of 2",
        *failure_messages,
    ]


def test_refresh_report_is_idempotent_and_prints_stale_entries(
    tmp_path, stored, capsys
):
    changes = write_delivery(tmp_path, 1, ann="edit", cy="new"), write_delivery(
        tmp_path, 2, ann="the end"
    )
    current_reviews = [
        ("books", "the end"),
        ("books", "new"),
        ("toys", "kept"),
        ("toys", "kept anonymous"),
    ]
    command(
        "term-report",
        write_reviews(tmp_path / "current.json", current_reviews),
        tmp_path,
    )
    for _ in range(2):
        assert command("refresh-report", stored, *changes, tmp_path / "out") == 0
        report = (tmp_path / "out" / "after" / "report" / "report.txt").read_text()
        assert report == (tmp_path / "report" / "report.txt").read_text()
        assert (
            "\nbooks #1: saved draft:4.0, expected end:1.33" in capsys.readouterr().out
        )


def test_rerank_rejects_partially_written_counts(spark, tmp_path, stopword_file):
    spark.range(1).write.parquet(f"{tmp_path}/counts")
    with pytest.raises(UnfinishedStageError):
        command("rerank", tmp_path / "counts", stopword_file, tmp_path)


def test_queries_and_streams_run_from_the_command_line(spark, tmp_path, odd_dir):
    command("query", "load_stopword_lists", odd_dir, tmp_path)
    assert load_stage(spark, f"{tmp_path}/load_stopword_lists").count() == 11
    write_lines(tmp_path / "inbox" / "a.txt", ["hi hi"])
    command("stream", "word-counts", tmp_path / "inbox", tmp_path)
    assert collect_sorted_rows(
        IncrementalTable(spark, f"{tmp_path}/word_counts").read()
    ) == [("hi", 2)]
    with pytest.raises(SystemExit, match="--stored"):
        command("stream", "ranking", tmp_path / "inbox", tmp_path)


def test_stream_counts_review_with_duplicate_nested_keys(spark, tmp_path, settings):
    settings({"spark.sql.variant.allowDuplicateKeys": "false"})
    write_lines(
        tmp_path / "inbox" / "a.json", ['{"reviewText":"ok","category":{"a":1,"a":2}}']
    )
    command("stream", "corpus-counts", tmp_path / "inbox", tmp_path)
    counts = IncrementalTable(spark, f"{tmp_path}/counts").read()
    assert collect_sorted_rows(counts.filter("kind = 'pair'")) == [
        ("pair", None, "ok", 1)
    ]
