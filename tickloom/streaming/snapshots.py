"""Streaming queries that process each incoming snapshot independently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.forecasting.baseline import get_latest_forecasts
from tickloom.forecasting.validation import filter_scorable_snapshots, score_snapshots
from tickloom.functions.market import buy_pressure
from tickloom.models.daily import daily_prices
from tickloom.models.intraday import (
    intraday_fact,
    get_latest_per_day,
    filter_timestamped_snapshots,
)
from tickloom.sinks.merge import append_new, merge, find_new_rows
from tickloom.sinks.warehouse import Warehouse
from tickloom.sources.inputs import TableSource
from tickloom.sources.schemas import SNAPSHOT_KEY
from tickloom.streaming.runner import StreamRunner


def enrich_snapshots(streams: StreamRunner) -> StreamingQuery:
    """Append every timestamped snapshot with its metrics to the ``intraday_fact`` file sink."""
    return streams.to_files(
        "intraday_fact", intraday_fact(streams.inputs.stream("raw_intraday"))
    )


def dedupe_snapshots(streams: StreamRunner) -> StreamingQuery:
    """Append snapshots to ``unique_snapshots``, deduplicated by symbol and fetch time."""
    return streams.for_each_batch(
        "dedupe_snapshots",
        filter_timestamped_snapshots(streams.inputs.stream("raw_intraday")),
        lambda batch: append_new(
            streams.warehouse.table("unique_snapshots"), batch, SNAPSHOT_KEY
        ),
    )


def track_latest_snapshots(streams: StreamRunner) -> StreamingQuery:
    """Upsert the latest snapshot per symbol and day into ``latest_snapshots``."""
    merge_key = ["symbol", "snapshot_date"]

    def process_batch(batch: DataFrame) -> None:
        pressure_level = buy_pressure(F.col("taker_buy_ratio"))
        latest_snapshots = get_latest_per_day(batch).withColumn(
            "buy_pressure_level", pressure_level
        )
        merge(
            streams.warehouse.table("latest_snapshots"),
            latest_snapshots,
            merge_key,
            ["fetched_at"],
        )

    snapshots = streams.inputs.stream("raw_intraday").select(
        *merge_key, "fetched_at", "snapshot_hour", "close_price", "taker_buy_ratio"
    )
    return streams.for_each_batch("track_latest_snapshots", snapshots, process_batch)


def publish_reference_forecasts(source: TableSource, warehouse: Warehouse) -> None:
    """Overwrite the unrounded forecasts that :func:`validate_forecasts` scores against."""
    forecasts = get_latest_forecasts(daily_prices(source.read("raw_daily"))).select(
        "symbol",
        "prediction_date",
        "day_ahead",
        "base_close",
        "predicted_close",
        "predicted_direction",
    )
    warehouse.table("standing_forecasts").replace(forecasts)


def validate_forecasts(streams: StreamRunner) -> StreamingQuery:
    """Append each snapshot once to ``scored_snapshots``, with the error of its day's forecast.

    Each micro-batch reads only the partitions it needs from the latest published forecasts.
    """

    def process_batch(batch: DataFrame) -> None:
        forecast_table, scored_table = map(
            streams.warehouse.table, ("standing_forecasts", "scored_snapshots")
        )
        unscored = find_new_rows(scored_table, batch, SNAPSHOT_KEY)
        scored_table.append(
            score_snapshots(
                unscored, forecast_table.read(forecast_table.periods_of(batch))
            )
        )

    scorable = filter_scorable_snapshots(streams.inputs.stream("raw_intraday"))
    return streams.for_each_batch("validate_forecasts", scorable, process_batch)
