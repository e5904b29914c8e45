"""One closing price per symbol and calendar day, from the highest-priority available source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.models.intraday import get_latest_per_day
from tickloom.operators.neighbours import forward_fill_days


def build_unified_closes(raw_daily: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Coalesce daily bar closes with each day's latest snapshot close, then forward-fill gaps."""
    has_valid_close = F.col("close_price") > 0
    daily_closes = raw_daily.filter(has_valid_close).selectExpr(
        "symbol", "trade_date AS priced_on", "close_price AS daily_close"
    )
    snapshot_closes = get_latest_per_day(snapshots.filter(has_valid_close)).selectExpr(
        "symbol", "snapshot_date AS priced_on", "close_price AS snapshot_close"
    )
    observed_closes = daily_closes.join(
        snapshot_closes, ["symbol", "priced_on"], "full"
    )
    price_source = (
        F.when(F.col("trade_date") > F.col("priced_on"), "carried")
        .when(F.col("daily_close").isNotNull(), "daily")
        .otherwise("snapshot")
    )
    return forward_fill_days(
        observed_closes, ["symbol"], "priced_on", "trade_date"
    ).select(
        "symbol",
        "trade_date",
        F.coalesce("daily_close", "snapshot_close").alias("close_price"),
        price_source.alias("price_source"),
        "priced_on",
    )
