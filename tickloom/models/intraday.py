"""Snapshot-grain models. A snapshot is a partial daily bar, cumulative from midnight UTC."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.market import buy_pressure, classify_direction
from tickloom.functions.numeric import as_percent, relative_change, round_half_away
from tickloom.operators.keyed import (
    deduplicate_by_key,
    get_latest_per_key,
    get_top_per_key,
)
from tickloom.sources.schemas import PRICE_COLUMNS, SNAPSHOT_KEY

_DAY_KEY = ("symbol", "snapshot_date")


def filter_timestamped_snapshots(snapshots: DataFrame) -> DataFrame:
    """Drop snapshots with a null ``fetched_at``, since they cannot be ordered in time."""
    return snapshots.filter("fetched_at IS NOT NULL")


def intraday_fact(snapshots: DataFrame) -> DataFrame:
    """Add metrics to each timestamped snapshot. Needs no shuffle and also works on streams."""
    open_, high, low, close = map(F.col, PRICE_COLUMNS)
    return filter_timestamped_snapshots(snapshots).withColumns(
        {
            "price_spread_usd": high - low,
            "snapshot_return_pct": as_percent(relative_change(close, open_)),
            "volatility_pct": as_percent(F.try_divide(high - low, open_)),
            "avg_trade_size": round_half_away(
                F.try_divide("volume_quote", "trades"), 2
            ),
            "snapshot_direction": classify_direction(close, open_),
            "buy_pressure_level": buy_pressure(F.col("taker_buy_ratio")),
            "record_updated_at": F.coalesce("inserted_at", "fetched_at"),
        }
    )


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return one timestamped snapshot per symbol and fetch time.

    Rows with the same key are exact duplicates unless they come from different fetches. In that
    case the highest ``fetch_id`` is kept, and any fetched row takes precedence over a seed row.
    """
    if "fetch_id" in snapshots.columns:
        return get_top_per_key(
            filter_timestamped_snapshots(snapshots), SNAPSHOT_KEY, "fetch_id"
        )
    return deduplicate_by_key(filter_timestamped_snapshots(snapshots), SNAPSHOT_KEY)


def get_latest_snapshots(snapshots: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the latest snapshot per group, without validating its values.

    Ties are resolved as in :func:`distinct_snapshots`.
    """
    if "fetch_id" in snapshots.columns:
        return get_top_per_key(
            filter_timestamped_snapshots(snapshots),
            group_cols,
            "fetched_at",
            "fetch_id",
        )
    return get_latest_per_key(
        filter_timestamped_snapshots(snapshots), group_cols, "fetched_at"
    )


def get_latest_per_day(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot per symbol and ``snapshot_date``."""
    return get_latest_snapshots(snapshots.filter("snapshot_date IS NOT NULL"), _DAY_KEY)


def get_latest_per_day_with_count(snapshots: DataFrame) -> DataFrame:
    """Like :func:`get_latest_per_day`, plus the day's distinct snapshot count as ``snapshots``."""
    deduplicated_df = distinct_snapshots(snapshots).filter("snapshot_date IS NOT NULL")
    return get_latest_per_key(
        deduplicated_df, _DAY_KEY, "fetched_at", snapshots=F.count("*")
    )
