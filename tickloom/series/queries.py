"""Time series queries over an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.models.intraday import get_latest_per_day_with_count
from tickloom.series import bars, closes, flows
from tickloom.sources.inputs import InputSource


def resample_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Resample trade ticks into daily bars with order flow metrics.

    Ticks are deduplicated and filtered to those with a positive price and quantity.
    Trades with the same timestamp are ordered by tick ID.
    """
    return bars.daily_bars(InputSource(spark, folder).read("trade_ticks"))


def resample_cumulative_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Resample trade ticks into cumulative snapshots, as if polling the exchange every four hours.

    Each row is the day's bar from midnight up to, but not including, ``as_of``. Slots without
    trades are forward-filled from the previous bar.
    """
    return bars.running_day_bars(InputSource(spark, folder).read("trade_ticks"))


def latest_snapshot_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest snapshot per symbol and day, with the day's distinct snapshot count.

    This is the best end-of-day estimate until the official bar arrives. Missing values are not
    filled from earlier snapshots.
    """
    return get_latest_per_day_with_count(
        InputSource(spark, folder).read("raw_intraday")
    )


def snapshot_interval_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Convert cumulative snapshot totals into per-interval deltas.

    An interval starts at the symbol's previous snapshot of the same day, or at midnight.
    ``volume_fell`` flags a decrease in cumulative volume, which suggests a bad API response.
    """
    return flows.compute_interval_flows(InputSource(spark, folder).read("raw_intraday"))


def buy_pressure_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the intraday persistence of each buy-pressure level per symbol.

    Counts transitions between each pair of levels, including self-transitions, and reports each
    count as a fraction of all transitions from the source level.
    """
    return flows.count_pressure_transitions(
        InputSource(spark, folder).read("raw_intraday")
    )


def unified_close_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the canonical closing price and its source for each symbol and day.

    Uses the daily bar's close, falling back to the day's latest snapshot with a valid price, then
    to the last known price. There are no gaps between a symbol's first and last observed price.
    """
    inputs = InputSource(spark, folder)
    return closes.build_unified_closes(
        inputs.read("raw_daily"), inputs.read("raw_intraday")
    )
