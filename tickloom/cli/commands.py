"""CLI command handlers. Each returns a result DataFrame, or None if it has no output."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.errors import UsageError
from tickloom.history import audits, replay
from tickloom.history.store import History
from tickloom.ingest import loads
from tickloom.ingest.nightly import load_nightly
from tickloom.ingest.purges import purge_snapshots
from tickloom.ingest.rejects import summarize_fetch_reliability, quarantine_fetches
from tickloom.learning import jobs
from tickloom.models.catalog import MODELS
from tickloom.operators.point_in_time import get_versions_as_of
from tickloom.plans import full_run
from tickloom.plans.build import build, check_models
from tickloom.plans.gate import publish_valid_symbols
from tickloom.plans.refresh import refresh_forecast
from tickloom.plans.revisions import backfill_and_build, restate_forecasts
from tickloom.plans.tables import TableCatalog
from tickloom.quality import suites
from tickloom.quality.freshness import evaluate_symbol_freshness
from tickloom.reports.catalog import run_report
from tickloom.reports.kpis import publish_kpis
from tickloom.reports.ranges import publish_ranges
from tickloom.runtime import create_literal_df
from tickloom.sinks.warehouse import SORT_COLUMNS, Warehouse
from tickloom.sources.bar_files import read_bar_files
from tickloom.sources.inputs import InputSource
from tickloom.streaming import bars, closing, forecast, landing, signals, snapshots
from tickloom.streaming.runner import StreamRunner

LOADS = {
    "daily": loads.load_daily_bars,
    "sentiment": loads.load_sentiment,
    "snapshots": loads.load_snapshots,
    "nightly": load_nightly,
    "daily-backfill": loads.load_daily_backfill,
    "sentiment-backfill": loads.load_sentiment_backfill,
    "snapshot-backfill": loads.load_end_of_day_snapshots,
}

STREAMS = {
    "daily-bars": landing.upsert_daily_bars,
    "snapshots": landing.ingest_snapshots,
    "forecast": forecast.start_forecast_stream,
    "dedupe": snapshots.dedupe_snapshots,
    "intraday-fact": snapshots.enrich_snapshots,
    "latest": snapshots.track_latest_snapshots,
    "validation": snapshots.validate_forecasts,
    "pressure": signals.track_pressure_changes,
    "outages": signals.track_feed_outages,
    "bars": bars.build_bars,
}

# Extract replays read their run timestamps from the extracts; timed replays need them passed in.
EXTRACT_REPLAYS = {
    "daily": replay.replay_daily_runs,
    "bars": replay.rebuild_bar_history,
}
TIMED_REPLAYS = {
    "intraday": replay.replay_intraday_runs,
    "forecast": replay.replay_forecast_runs,
}

# Predictors train on dates before a cutoff; unsupervised models are fitted on all dates.
PREDICTORS = {
    "next-day-return": jobs.next_day_return,
    "next-day-range": jobs.next_day_range,
    "forecast-intervals": jobs.forecast_intervals,
    "day-direction": jobs.noon_direction,
}
UNSUPERVISED_JOBS = {
    "regimes": jobs.market_regimes,
    "anomalies": jobs.snapshot_anomalies,
}


@dataclass(frozen=True)
class Context:
    """A command's Spark session and parsed options, with accessors for storage and run timestamp."""

    spark: SparkSession
    options: Namespace

    @property
    def inputs(self) -> InputSource:
        return InputSource(self.spark, self.options.inputs)

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse, self.options.grain)

    @property
    def tables(self) -> TableCatalog:
        return TableCatalog(self.inputs, self.warehouse)

    @property
    def time(self) -> datetime:
        return self.options.at


def load(context: Context) -> DataFrame:
    """Load a landed feed into its raw table."""
    loaded_df = LOADS[context.options.feed](
        context.inputs, context.warehouse, context.time
    )
    if "merge_action" in loaded_df.columns:
        return loaded_df.groupBy("merge_action").agg(F.count("*").alias("rows"))
    return loaded_df


def quarantine(context: Context) -> DataFrame:
    """Quarantine and list the scheduled fetches that cannot be loaded."""
    return quarantine_fetches(context.inputs, context.warehouse).drop("content")


def report_reliability(context: Context) -> DataFrame:
    """Count requests per feed and day that succeeded immediately, succeeded on retry, or failed."""
    return summarize_fetch_reliability(context.inputs)


def purge(context: Context) -> DataFrame:
    """Delete the snapshots whose purge request is due."""
    return purge_snapshots(context.inputs, context.warehouse, context.time)


def read_bars(context: Context) -> DataFrame:
    """Read a date range from a folder of JSON bar files."""
    options = context.options
    corrupt_records_table = context.warehouse.table("unreadable_lines")
    return read_bar_files(
        context.spark, options.folder, options.start, options.end, corrupt_records_table
    )


def build_models(context: Context) -> DataFrame:
    """Build and test all models, or the selected ones."""
    return build(
        context.tables, context.warehouse, context.time, context.options.select
    ).summary()


def refresh(context: Context) -> DataFrame:
    """Load new snapshots and rebuild the intraday fact and forecast tables."""
    return refresh_forecast(
        context.inputs, context.warehouse, context.time, context.time
    )


def restate(context: Context) -> DataFrame:
    """Load new bars and sentiment, rebuild downstream models, and list changed forecasts."""
    return restate_forecasts(
        context.inputs, context.warehouse, context.time, context.time
    )


def backfill(context: Context) -> DataFrame:
    """Backfill all feeds and rebuild the fact and forecast tables."""
    return backfill_and_build(
        context.inputs, context.warehouse, context.time, context.time
    )


def run(context: Context) -> DataFrame:
    """Load all feeds, build and test all models, and update their history tables."""
    return full_run.run_all(
        context.inputs, context.warehouse, context.time, context.time
    ).summary()


def run_quality_gate(context: Context) -> DataFrame:
    """Publish facts and forecasts for symbols whose inputs pass data quality checks."""
    return publish_valid_symbols(context.tables, context.warehouse, context.time)


def run_checks(context: Context) -> DataFrame:
    """Run source, model or freshness checks, store the results, and fail if any check fails."""
    tables = context.tables
    warehouse = context.warehouse
    run_time = context.time
    if context.options.subject == "sources":
        results = full_run.check_sources(tables, warehouse, run_time)
    elif context.options.subject == "models":
        results = check_models(
            {name: tables.read(name) for name in MODELS}, warehouse, run_time
        )
    else:
        results = full_run.check_freshness(tables, warehouse, run_time)
    results.require_pass()
    return results.frame


def list_stalled_feeds(context: Context) -> DataFrame:
    """List the symbols whose daily or intraday feed is late or stale."""
    return evaluate_symbol_freshness(context.tables, context.time).filter(
        "status != 'pass'"
    )


def failing_rows(context: Context) -> DataFrame:
    """Show the rows that fail the given data quality test."""
    options = context.options
    for rule in (suites.SOURCE_TESTS | suites.MODEL_TESTS)[options.table]:
        if (rule.name, rule.column) == (options.test, options.column):
            return rule.failing_rows(context.tables.read(options.table))
    raise UsageError(f"{options.table} has no test {options.test} on {options.column}")


def record(context: Context) -> None:
    """Record the stored facts and forecasts in their history tables."""
    full_run.record_histories(context.warehouse, context.time, context.options.select)


def replay_runs(context: Context) -> DataFrame:
    """Replay past runs into a history table, or rebuild the bar history from the extracts."""
    history_name = context.options.history
    run_times = context.options.runs
    if bool(run_times) != (history_name in TIMED_REPLAYS):
        raise UsageError(
            f"--runs goes with {' and '.join(TIMED_REPLAYS)}, and only with them"
        )
    if run_times:
        return TIMED_REPLAYS[history_name](context.tables, context.warehouse, run_times)
    return EXTRACT_REPLAYS[history_name](context.tables, context.warehouse)


def show_run_changes(context: Context) -> DataFrame:
    """Show how many keys each extract run inserted, updated, reinserted and deleted."""
    return audits.count_changes_by_run(replay.build_extracted_facts(context.tables))


def as_of(context: Context) -> DataFrame:
    """Show a history table, or forecasts joined with snapshots, as of the given timestamp."""

    def read_versions(model: str) -> DataFrame:
        return History.of(context.warehouse, model).versions()

    if context.options.history == "market":
        return audits.market_as_of(
            read_versions("forecast"), read_versions("intraday_fact"), context.time
        )
    return get_versions_as_of(read_versions(context.options.history), context.time)


def refresh_kpis(context: Context) -> DataFrame:
    """Overwrite the dashboard KPI table."""
    return publish_kpis(context.tables, context.warehouse, context.options.days)


def refresh_time_ranges(context: Context) -> DataFrame:
    """Overwrite the table used by the dashboard's time range filter."""
    return publish_ranges(context.tables, context.warehouse, context.options.days)


def report(context: Context) -> DataFrame:
    """Run a report on the stored tables."""
    return run_report(context.tables, context.options.name, context.options.days)


def train_and_score(context: Context) -> DataFrame:
    """Train a model and score with it, or score with the saved model."""
    options = context.options
    tables = context.tables
    warehouse = context.warehouse
    if options.name in UNSUPERVISED_JOBS:
        return UNSUPERVISED_JOBS[options.name](
            tables, warehouse, retrain=not options.stored
        )
    cutoff = options.cutoff or context.time.date()
    return PREDICTORS[options.name](
        tables, warehouse, cutoff, retrain=not options.stored
    )


def publish_forecasts(context: Context) -> None:
    """Refresh the validation stream's reference forecasts, even while the stream is running."""
    snapshots.publish_reference_forecasts(context.tables, context.warehouse)


def stream(context: Context) -> None:
    """Run a streaming query over the landed files, once or continuously."""
    options = context.options
    inputs = InputSource(context.spark, options.inputs, options.files_per_batch)
    if options.name == "validation" and not context.warehouse.has("standing_forecasts"):
        publish_forecasts(context)
    STREAMS[options.name](
        StreamRunner(inputs, context.warehouse, options.every)
    ).awaitTermination()


def close_bars(context: Context) -> DataFrame:
    """Ingest all landed ticks and emit the four-hour bars whose grace period has expired."""
    return closing.emit_closed_bars(
        StreamRunner(context.inputs, context.warehouse), context.time
    )


def show(context: Context) -> DataFrame:
    """Show or export a table or view; forecasts are sorted by target date."""
    table_name = context.options.table
    if table_name in SORT_COLUMNS:
        return context.warehouse.table(table_name).read_in_order()
    return context.tables.read(table_name)


def sql(context: Context) -> DataFrame:
    """Run a Spark SQL query with all tables, cleaned views and history tables registered."""
    context.tables.register_views()
    return context.spark.sql(context.options.query)


def compact(context: Context) -> DataFrame:
    """Compact small files in all tables and list the folders that are no longer in use."""
    unused_folders = []
    for name, table in context.warehouse.stored_tables().items():
        table.compact()
        unused_folders += [(name, folder) for folder in table.unused_folders()]
    return create_literal_df(
        context.spark, unused_folders, "table string, unused_folder string"
    )
