"""Deltas and buy-pressure transitions between consecutive intraday snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.market import buy_pressure
from tickloom.functions.numeric import is_true, relative_change
from tickloom.models.intraday import distinct_snapshots
from tickloom.operators.neighbours import with_previous
from tickloom.sources.schemas import SNAPSHOT_KEY

# Each series spans only one day, so buckets can be short enough to split even a burst of polls.
_BUCKET_SECONDS = 60


def _fetch_date() -> Column:
    return F.col("fetched_at").cast("date")


def _with_previous_of_day(snapshots: DataFrame, *columns: str) -> DataFrame:
    deduplicated = distinct_snapshots(snapshots).select(*SNAPSHOT_KEY, *columns)
    return with_previous(
        deduplicated, ["symbol", _fetch_date()], "fetched_at", columns, _BUCKET_SECONDS
    )


def compute_interval_flows(snapshots: DataFrame) -> DataFrame:
    """Compute volume, trade count and return since the day's previous snapshot, or since midnight.

    Snapshot totals are cumulative from midnight and should never decrease; ``volume_fell`` flags
    rows where the volume does.
    """
    previous = F.col("previous")
    is_first = previous.isNull()

    def compute_delta(cumulative_col: str) -> Column:
        return F.col(cumulative_col) - F.when(is_first, 0).otherwise(
            previous[cumulative_col]
        )

    volume = compute_delta("volume_base")
    taker_volume = compute_delta("taker_buy_volume")
    start_time = F.coalesce(previous["fetched_at"], _fetch_date().cast("timestamp_ntz"))
    start_price = F.when(is_first, F.col("open_price")).otherwise(
        previous["close_price"]
    )
    return _with_previous_of_day(
        snapshots,
        "open_price",
        "close_price",
        "volume_base",
        "trades",
        "taker_buy_volume",
    ).select(
        *SNAPSHOT_KEY,
        start_time.alias("interval_start"),
        volume.alias("interval_volume"),
        compute_delta("trades").alias("interval_trades"),
        taker_volume.alias("interval_taker_volume"),
        F.when(volume > 0, F.try_divide(taker_volume, volume)).alias(
            "interval_taker_ratio"
        ),
        relative_change(F.col("close_price"), start_price).alias("interval_return"),
        is_true(volume < 0).alias("volume_fell"),
    )


def count_pressure_transitions(snapshots: DataFrame) -> DataFrame:
    """Count same-day transitions between each pair of buy-pressure levels per symbol."""
    total_outgoing = F.sum("transitions").over(
        Window.partitionBy("symbol", "from_level")
    )
    return (
        _with_previous_of_day(snapshots, "taker_buy_ratio")
        .filter("previous IS NOT NULL")
        .groupBy(
            "symbol",
            buy_pressure(F.col("previous.taker_buy_ratio")).alias("from_level"),
            buy_pressure(F.col("taker_buy_ratio")).alias("to_level"),
        )
        .agg(F.count("*").alias("transitions"))
        .withColumn("share", F.col("transitions") / total_outgoing)
    )
