"""Parse CLI arguments, run the selected command, and display or write its result."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date, datetime

from tickloom.cli import commands
from tickloom.errors import TickloomError
from tickloom.functions.clock import as_utc, utc_now
from tickloom.history.store import HISTORY_CONFIGS
from tickloom.models.catalog import MODELS
from tickloom.quality.suites import MODEL_TESTS, SOURCE_TESTS
from tickloom.reports.catalog import REPORTS
from tickloom.reports.prices import TREND_DAYS
from tickloom.runtime import session_builder
from tickloom.sinks.table import GRAINS
from tickloom.sources.inputs import InputSource

log = logging.getLogger(__name__)


def _parse_timestamp(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _build_common_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    add_arg = parser.add_argument
    add_arg(
        "--inputs", required=True, help="folder of the landed <table>.parquet inputs"
    )
    add_arg("--warehouse", required=True, help="folder of the stored tables")
    add_arg(
        "--at",
        type=_parse_timestamp,
        default=utc_now(),
        help="the job's time in UTC (default: now)",
    )
    add_arg(
        "--grain",
        choices=GRAINS,
        default="day",
        help="period that new tables are split by",
    )
    add_arg(
        "--output",
        help="write all result rows to this new Parquet folder, showing none",
    )
    add_arg("--rows", type=int, default=20, help="how many result rows to show")
    return parser


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tickloom", description="Market-data analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    common_parser = _build_common_parser()

    def add_command(name: str, command: Callable) -> Callable:
        summary = command.__doc__
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        return subparser.add_argument

    add_command("run", commands.run)
    add_arg = add_command("load", commands.load)
    add_arg("feed", choices=commands.LOADS)
    add_command("quarantine", commands.quarantine)
    add_command("reliability", commands.report_reliability)
    add_command("purge", commands.purge)
    add_arg = add_command("read-bars", commands.read_bars)
    add_arg("folder")
    add_arg("start", type=date.fromisoformat, help="the first day")
    add_arg("end", type=date.fromisoformat, help="the day after the last")

    add_arg = add_command("build", commands.build_models)
    add_arg("--select", nargs="+", choices=MODELS, default=tuple(MODELS))
    add_command("refresh", commands.refresh)
    add_command("restate", commands.restate)
    add_command("backfill", commands.backfill)
    add_command("gate", commands.run_quality_gate)

    add_arg = add_command("check", commands.run_checks)
    add_arg("subject", choices=("sources", "models", "freshness"))
    add_command("stalled", commands.list_stalled_feeds)
    add_arg = add_command("failing-rows", commands.failing_rows)
    add_arg("table", choices=SOURCE_TESTS | MODEL_TESTS)
    add_arg("test")
    add_arg("column")

    add_arg = add_command("record", commands.record)
    add_arg(
        "--select", nargs="+", choices=HISTORY_CONFIGS, default=tuple(HISTORY_CONFIGS)
    )
    add_arg = add_command("replay", commands.replay_runs)
    add_arg("history", choices=commands.EXTRACT_REPLAYS | commands.TIMED_REPLAYS)
    add_arg(
        "--runs",
        nargs="+",
        type=_parse_timestamp,
        metavar="TIME",
        help="the times of the past runs",
    )
    add_command("run-changes", commands.show_run_changes)
    add_arg = add_command("as-of", commands.as_of)
    add_arg(
        "history", nargs="?", choices=(*HISTORY_CONFIGS, "market"), default="daily_fact"
    )

    add_arg = add_command("kpis", commands.refresh_kpis)
    add_arg("--days", type=int, help="cover only the last so many days")
    add_arg = add_command("ranges", commands.refresh_time_ranges)
    add_arg(
        "--days", nargs="+", type=int, default=TREND_DAYS, help="the ranges to offer"
    )
    add_arg = add_command("report", commands.report)
    add_arg("name", choices=REPORTS)
    add_arg("--days", type=int, help="cover only the last so many days")
    add_arg = add_command("learn", commands.train_and_score)
    add_arg("name", choices=commands.PREDICTORS | commands.UNSUPERVISED_JOBS)
    add_arg(
        "--cutoff",
        type=date.fromisoformat,
        help="train before this day, score from it on",
    )
    add_arg("--stored", action="store_true", help="score with the stored model")

    add_command("publish-forecasts", commands.publish_forecasts)
    add_arg = add_command("stream", commands.stream)
    add_arg("name", choices=commands.STREAMS)
    add_arg("--every", help="keep running at this interval, such as '1 minute'")
    add_arg("--files-per-batch", type=int, default=InputSource.files_per_batch)
    add_command("close-bars", commands.close_bars)

    add_arg = add_command("show", commands.show)
    add_arg("table")
    add_arg = add_command("sql", commands.sql)
    add_arg("query")
    add_command("compact", commands.compact)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 1 if a test fails, a source is stale or the job cannot run, else 0."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        result_df = options.command(
            commands.Context(session_builder().getOrCreate(), options)
        )
    except TickloomError as error:
        log.error("%s", error)
        return 1
    if result_df is not None and options.output:
        result_df.write.parquet(options.output)
    elif result_df is not None:
        result_df.show(options.rows, truncate=False)
    return 0
