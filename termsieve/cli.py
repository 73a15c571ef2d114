"""Command-line interface. Each subcommand's arguments are derived from its job's signature."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from termsieve.jobs import (
    archive,
    audit,
    checks,
    finish_runs,
    intake,
    maintenance,
    refresh_report,
    stages,
    term_report,
    word_count,
)
from termsieve.jobs.inputs import load_rule
from termsieve.jobs.outcome import JobResult
from termsieve.operators.terms import as_corpus
from termsieve.plans.catalog import QUERIES
from termsieve.runtime import build_session
from termsieve.sources.files import join_path
from termsieve.sources.keyed import LAYOUTS
from termsieve.sources.lines import stream_lines
from termsieve.sources.reviews import open_reviews
from termsieve.sources.stages import materialize
from termsieve.streaming.counts import (
    CorpusCountStream,
    WeeklyTermCountStream,
    WordCountStream,
)
from termsieve.streaming.terms import NewTermStream, RankingStream, RoutingStream

STREAMS = {
    "word-counts": WordCountStream,
    "corpus-counts": CorpusCountStream,
    "weekly-counts": WeeklyTermCountStream,
    "ranking": RankingStream,
    "new-terms": NewTermStream,
    "routing": RoutingStream,
}


def run_query(spark: SparkSession, query: str, data_dir: str, output: str) -> None:
    """Run a predefined query on a directory of tables and save the result under the query name."""
    materialize(QUERIES[query](spark, data_dir), join_path(output, query))


def run_stream(
    spark: SparkSession,
    stream: str,
    inbox: str,
    output: str,
    stopwords: str = "",
    stored: str = "",
    interval: str = "",
    files_per_batch: int = 0,
) -> None:
    """Incrementally update a table from files arriving in a directory.

    All streams except word-counts accept --stopwords; ranking, new-terms and routing require the
    --stored reviews. Without an --interval, such as "1 minute", the stream stops after processing
    all available files.
    """
    stream_params = inspect.signature(STREAMS[stream]).parameters
    if "stored" in stream_params and not stored:
        raise SystemExit(f"The {stream} stream lacks --stored; see --help.")
    stream_kwargs = {}
    if "rule" in stream_params:
        stream_kwargs["rule"] = load_rule(spark, stopwords)
    if "stored" in stream_params:
        stream_kwargs["stored"] = as_corpus(
            open_reviews(spark, stored), "category", "review_text"
        )
    lines = stream_lines(spark, inbox, files_per_batch)
    STREAMS[stream](spark, output, **stream_kwargs).start(
        lines, interval
    ).awaitTermination()


COMMANDS: dict[str, Callable] = {
    "term-report": term_report.run_term_report,
    "word-count": word_count.run_word_count,
    "audit": audit.run_audit,
    "counts": stages.run_corpus_counts,
    "totals": stages.run_corpus_totals,
    "scores": stages.run_chi_squared,
    "top-terms": stages.run_top_terms,
    "format-report": stages.run_format_report,
    "report-from-counts": finish_runs.run_report_from_counts,
    "check-counts": checks.run_check_counts,
    "check-reports": checks.run_check_reports,
    "compare-reports": checks.run_compare_reports,
    "check-stopwords": checks.run_check_stopwords,
    "validate": intake.run_validation,
    "load": intake.run_load_reviews,
    "import": archive.run_import,
    "merge-counts": archive.run_merge_counts,
    "merge-word-counts": archive.run_merge_word_counts,
    "upsert": maintenance.run_upsert,
    "refresh-counts": maintenance.run_refresh_counts,
    "refresh-report": refresh_report.run_refresh_report,
    "save-counts": maintenance.run_save_counts,
    "rerank": maintenance.run_rerank,
    "query": run_query,
    "stream": run_stream,
}

_CHOICES = {"query": QUERIES, "stream": STREAMS, "layout": LAYOUTS}


def build_parser() -> argparse.ArgumentParser:
    """Build one subcommand per job. Required parameters are positional; the rest are options."""
    parser = argparse.ArgumentParser(prog="termsieve")
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if an audit finds mismatches or a run fails."""
    arguments = vars(build_parser().parse_args(argv))
    spark_conf = dict(setting.split("=", 1) for setting in arguments.pop("conf"))
    job = COMMANDS[arguments.pop("command")]
    inputs = next(
        (value for value in arguments.values() if isinstance(value, list)), []
    )
    if len(inputs) > 1 and any(
        map(_is_optional_file, inspect.signature(job).parameters.values())
    ):
        # nargs="+" is greedy, so the trailing stopword file is parsed as the last input.
        arguments["stopwords"] = inputs.pop()
    spark = build_session(arguments.pop("master"), spark_conf)
    result = job(spark, **arguments)
    if isinstance(result, JobResult):
        print(*result.messages(), sep="\n")
        return int(result.failed)
    return 0


def _is_optional_file(parameter: inspect.Parameter) -> bool:
    return (
        parameter.name == "stopwords" and parameter.default is inspect.Parameter.empty
    )


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name, default = parameter.name, parameter.default
    option = f"--{name.replace('_', '-')}"
    if _is_optional_file(parameter):
        file_help = 'default: none; after several inputs, say so with ""'
        parser.add_argument(name, nargs="?", default="", help=file_help)
    elif default is inspect.Parameter.empty:
        nargs = "+" if parameter.annotation == "Paths" else None
        choices = _CHOICES.get(name)
        choices_help = f"one of: {', '.join(choices)}" if choices else None
        parser.add_argument(
            name, nargs=nargs, choices=choices, metavar=name, help=choices_help
        )
    elif isinstance(default, bool):
        parser.add_argument(option, action="store_true")
    else:
        default_help = f"default: {default}" if default else None
        parser.add_argument(
            option, type=type(default), default=default, help=default_help
        )
