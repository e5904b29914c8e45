"""Predefined streaming queries that process an input folder, stop, and return their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.ingest.landing import get_or_create_raw_table
from tickloom.moments import LOAD_TIME, REBUILD_TIME
from tickloom.plans.build import materialize
from tickloom.sinks.warehouse import Warehouse
from tickloom.sources.inputs import InputSource
from tickloom.sources.schemas import FORECAST_KEY, PRICE_COLUMNS, SNAPSHOT_KEY
from tickloom.sources.snapshots import BAR_COLUMNS
from tickloom.streaming import bars, closing, forecast, landing, signals, snapshots
from tickloom.streaming.runner import StreamRunner


def _create_stream_runner(spark: SparkSession, input_dir: str) -> StreamRunner:
    return StreamRunner(InputSource(spark, input_dir), Warehouse.scratch(spark))


def stream_ingest_snapshots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ingest typed snapshots, writing each once as soon as both of its responses have arrived.

    Responses may arrive in either order, far apart, and more than once. Invalid ones are
    quarantined and do not fail the stream.
    """
    streams = _create_stream_runner(spark, input_dir)
    get_or_create_raw_table(
        streams.inputs, streams.warehouse, "raw_intraday", lambda df: df.limit(0)
    )
    landing.ingest_snapshots(streams, lambda: LOAD_TIME).awaitTermination()
    columns = (
        "fetch_id",
        *SNAPSHOT_KEY,
        "snapshot_date",
        "snapshot_hour",
        *BAR_COLUMNS,
    )
    return streams.warehouse.read("raw_intraday").select(*columns, "market_cap_usd")


def stream_snapshots_to_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Update the forecast table as exchange responses arrive, without a nightly build.

    Each returned row also includes the fetch ID of its actual and the snapshot count for its day.
    """
    streams = _create_stream_runner(spark, input_dir)
    materialize(streams.inputs, streams.warehouse, REBUILD_TIME, ["daily_fact"])
    forecast.start_forecast_stream(streams, lambda: REBUILD_TIME).awaitTermination()
    daily_stats = (
        streams.warehouse.read("intraday_fact")
        .groupBy("symbol", F.col("snapshot_date").alias("prediction_date"))
        .agg(
            F.max_by("fetch_id", "fetched_at").alias("actual_fetch_id"),
            F.count("*").alias("snapshots"),
        )
    )
    forecasts = streams.warehouse.read("forecast")
    return forecasts.join(daily_stats, list(FORECAST_KEY), "left").fillna(
        0, ["snapshots"]
    )


def stream_upsert_daily_bars(spark: SparkSession, input_dir: str) -> DataFrame:
    """Upsert fetches into the daily table as they arrive; older ones never overwrite newer data.

    The merge rules match the batch load, so both produce the same table.
    """
    streams = _create_stream_runner(spark, input_dir)
    landing.upsert_daily_bars(streams, lambda: LOAD_TIME).awaitTermination()
    return streams.warehouse.read("raw_daily").drop("fetch_id")


def stream_dedupe_snapshots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate snapshots, regardless of how late a redelivery arrives.

    The deduplication key is symbol and fetch time, so a retry within the same hour is kept.
    """
    streams = _create_stream_runner(spark, input_dir)
    snapshots.dedupe_snapshots(streams).awaitTermination()
    return streams.warehouse.read("unique_snapshots")


def stream_intraday_fact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the intraday fact incrementally as snapshots arrive.

    The batch model is applied unchanged, so duplicates and late data are kept.
    """
    streams = _create_stream_runner(spark, input_dir)
    snapshots.enrich_snapshots(streams).awaitTermination()
    return streams.read_files("intraday_fact")


def stream_latest_snapshot_per_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest snapshot per symbol and day, regardless of arrival order.

    This gives dashboards the current price and buy pressure without waiting for a batch build.
    """
    streams = _create_stream_runner(spark, input_dir)
    snapshots.track_latest_snapshots(streams).awaitTermination()
    return streams.warehouse.read("latest_snapshots")


def stream_forecast_validation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every snapshot against its day's forecast to track intraday forecast error.

    Errors and directions are computed as in the forecast table, which keeps only each day's last.
    """
    streams = _create_stream_runner(spark, input_dir)
    snapshots.publish_reference_forecasts(streams.inputs, streams.warehouse)
    snapshots.validate_forecasts(streams).awaitTermination()
    return streams.warehouse.read("scored_snapshots")


def stream_pressure_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Emit a signal for each change in a symbol's buy-pressure level.

    Snapshots are compared in fetch-time order. A late snapshot is inserted into that order, which
    may add, update or retract signals.
    """
    streams = _create_stream_runner(spark, input_dir)
    signals.track_pressure_changes(streams).awaitTermination()
    return streams.warehouse.read("pressure_changes")


def stream_feed_outages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect gaps in each symbol's snapshot feed that exceed the freshness thresholds.

    More than 12 hours between two snapshots is a warning, and more than 24 an error. A late
    snapshot shortens, splits or retracts the outage that it falls into.
    """
    streams = _create_stream_runner(spark, input_dir)
    signals.track_feed_outages(streams).awaitTermination()
    return streams.warehouse.read("feed_outages")


def stream_four_hour_bars(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate on-time ticks into four-hour bars.

    A tick is on time until four hours after the end of the window in which it was traded. Later
    ticks are written to ``late_ticks``.
    """
    streams = _create_stream_runner(spark, input_dir)
    bars.build_bars(streams, corrections=False).awaitTermination()
    return bars.four_hour_bars(streams.warehouse).select(
        "symbol",
        "slot_start",
        *PRICE_COLUMNS,
        "volume_base",
        "trades",
        "taker_buy_volume",
    )


def stream_late_tick_corrections(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the corrected bar, late trade count and late volume for each window with late ticks.

    Consumers of the on-time bars can replace a bar with its corrected version.
    """
    streams = _create_stream_runner(spark, input_dir)
    bars.build_bars(streams).awaitTermination()
    return bars.corrected_bars(streams.warehouse).select(
        "symbol",
        "slot_start",
        "late_trades",
        "late_volume",
        *PRICE_COLUMNS,
        "volume_base",
        "trades",
    )


def stream_closed_bars(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the four-hour bars whose grace period is over, each emitted once and never revised.

    All available files are read before any window closes, so their order and number do not matter.
    The latest windows are still open; :func:`tickloom.streaming.closing.get_open_bars` lists them.
    """
    return closing.emit_closed_bars(_create_stream_runner(spark, input_dir), LOAD_TIME)
