"""Order flow reports: hourly buy and sell pressure, and trade size distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import fraction_true
from tickloom.models.intraday import distinct_snapshots, intraday_fact
from tickloom.operators.sketches import approx_quantiles
from tickloom.series.bars import deduplicate_ticks

# Keep quantile sketches small because there is one per symbol. Rank error is at most 0.1%.
_TRADE_SIZE_ACCURACY = 1_000


def pressure_by_hour(snapshots: DataFrame) -> DataFrame:
    """Aggregate taker buy pressure, volatility and trade size by symbol and hour of day."""
    pressure_level = F.col("buy_pressure_level")
    return (
        intraday_fact(distinct_snapshots(snapshots))
        .filter("snapshot_hour IS NOT NULL")
        .groupBy("symbol", "snapshot_hour")
        .agg(
            F.count("*").alias("snapshots"),
            F.avg("taker_buy_ratio").alias("avg_taker_buy_ratio"),
            F.avg("volatility_pct").alias("avg_volatility_pct"),
            F.avg("avg_trade_size").alias("avg_trade_size"),
            fraction_true(pressure_level == "strong_buy_pressure").alias(
                "strong_buy_share"
            ),
            fraction_true(pressure_level == "strong_sell_pressure").alias(
                "strong_sell_share"
            ),
            fraction_true(F.col("snapshot_direction") == "up").alias("up_share"),
        )
    )


def trade_size_quantiles(ticks: DataFrame) -> DataFrame:
    """Compute the exact mean and approximate p50, p90 and p99 trade size for each symbol."""
    trade_size = F.col("size")
    trades_df = deduplicate_ticks(
        ticks.withColumn("size", F.col("price") * F.col("quantity")), "size"
    )
    return approx_quantiles(
        trades_df,
        ["symbol"],
        trade_size,
        (50, 90, 99),
        _TRADE_SIZE_ACCURACY,
        avg_trade_size=F.avg(trade_size),
    )
