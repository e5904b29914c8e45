"""Aggregate trade ticks into OHLCV bars.

Each tick is treated as a single-trade bar, and merging bars is associative and commutative. This
lets a skewed symbol be split across many tasks, and lets a stream update stored bars incrementally
without rereading old ticks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    SLOTS_PER_DAY,
    day_start_ms,
    slot_boundary,
    slot_number,
)
from tickloom.operators.keyed import HOT_KEY_THRESHOLD, MAX_HOT_KEYS
from tickloom.sources.schemas import DAILY_KEY, PRICE_COLUMNS

SUM_COLUMNS = (
    "volume_base",
    "volume_quote",
    "trades",
    "taker_buy_volume",
    "taker_buy_quote",
)

# A bar's first and last trade, as (time, id, price) structs. Only needed to merge bars.
BOUNDARY_TRADE_COLUMNS = ("first_trade", "last_trade")

# Fraction of ticks sampled to detect skewed symbols. Affects only the query plan, not the results.
_SAMPLE_FRACTION = 0.01

# Spark sizes tasks by compressed shuffle bytes, but a tick takes over ten times that in memory.
TICKS_PER_TASK = 400_000


def usable_ticks(ticks: DataFrame) -> DataFrame:
    """Return ticks with a positive price and quantity."""
    return ticks.filter("price > 0 AND quantity > 0")


def deduplicate_ticks(ticks: DataFrame, *columns: str) -> DataFrame:
    """Return distinct valid ticks, selecting only ``tick_id``, ``symbol`` and ``columns``."""
    return usable_ticks(ticks).select("tick_id", "symbol", *columns).distinct()


def with_bar_columns(ticks: DataFrame) -> DataFrame:
    """Add the columns that represent each tick as a single-trade bar."""
    trade_struct = "struct(traded_at, tick_id, price)"
    return ticks.selectExpr(
        "*",
        f"{trade_struct} AS first_trade",
        f"{trade_struct} AS last_trade",
        "price AS high_price",
        "price AS low_price",
        "quantity AS volume_base",
        "price * quantity AS volume_quote",
        "1L AS trades",
        "IF(taker_is_buyer, quantity, 0) AS taker_buy_volume",
        "IF(taker_is_buyer, price * quantity, 0) AS taker_buy_quote",
    )


def _bar_aggregations() -> dict[str, Column]:
    return {
        "first_trade": F.min("first_trade"),
        "last_trade": F.max("last_trade"),
        "high_price": F.max("high_price"),
        "low_price": F.min("low_price"),
    } | {name: F.sum(name) for name in SUM_COLUMNS}


def aggregate_bars(
    bars: DataFrame, *group_cols: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Merge bars into one per group, adding ``extra_aggs``. Input bars must not share trades."""
    aggregations = _bar_aggregations() | extra_aggs
    return bars.groupBy(*group_cols).agg(
        *(column.alias(name) for name, column in aggregations.items())
    )


def finalize_bars(bars: DataFrame, *keep: Column | str) -> DataFrame:
    """Select the output columns: ``keep``, OHLC prices, totals and the taker-buy ratio."""
    open_close_cols = {
        "open_price": F.col("first_trade.price"),
        "close_price": F.col("last_trade.price"),
    }
    ratio = F.col("taker_buy_volume") / F.col("volume_base")
    return bars.withColumns(open_close_cols).select(
        *keep, *PRICE_COLUMNS, *SUM_COLUMNS, ratio.alias("taker_buy_ratio")
    )


def _salt_skewed_symbols(ticks: DataFrame, min_partitions: int) -> DataFrame:
    """Add a ``salt`` column that splits hot symbols in proportion to their size; others get zero.

    Duplicate ticks get the same salt, so symbols with heavy duplication are deduplicated first.
    """
    sample_counts = (
        ticks.sample(_SAMPLE_FRACTION, seed=0).groupBy("symbol", "tick_id").count()
    )
    estimated_counts = sample_counts.groupBy("symbol").agg(
        (F.sum("count") / _SAMPLE_FRACTION).alias("ticks"),
        (F.max("count") / _SAMPLE_FRACTION).alias("copies"),
    )
    hot_symbols = (
        estimated_counts.filter(F.col("ticks") >= HOT_KEY_THRESHOLD)
        .orderBy(F.desc("ticks"))
        .take(MAX_HOT_KEYS)
    )
    if symbols_to_dedup := [
        row.symbol for row in hot_symbols if row.copies >= HOT_KEY_THRESHOLD
    ]:
        needs_dedup = F.col("symbol").isin(symbols_to_dedup)
        ticks = ticks.filter(~needs_dedup).union(ticks.filter(needs_dedup).distinct())
    num_partitions = max(
        min_partitions, int(ticks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    ticks_per_partition = max(
        sum(row.ticks for row in hot_symbols) / num_partitions, HOT_KEY_THRESHOLD / 2
    )
    num_salts = F.when(F.lit(False), 1)
    for row in hot_symbols:
        num_salts = num_salts.when(
            F.col("symbol") == row.symbol, math.ceil(row.ticks / ticks_per_partition)
        )
    return ticks.withColumn(
        "salt", F.pmod(F.xxhash64("tick_id"), num_salts.otherwise(1))
    )


def build_partial_bars(ticks: DataFrame, **periods: Column) -> DataFrame:
    """Aggregate ticks into one partial bar per symbol, period and salt.

    A single shuffle serves both deduplication and aggregation. Once the input exceeds
    ``TICKS_PER_TASK`` per core, the partition count grows instead of the partition size.
    """
    trades = ticks.select(
        "tick_id", "symbol", "traded_at", "price", "quantity", "taker_is_buyer"
    )
    group_cols = ("symbol", *periods, "salt")
    num_partitions = math.ceil(trades.count() / TICKS_PER_TASK)
    salted = usable_ticks(_salt_skewed_symbols(trades, num_partitions)).withColumns(
        periods
    )
    if num_partitions > ticks.sparkSession.sparkContext.defaultParallelism:
        repartitioned = salted.repartition(num_partitions, *group_cols)
    else:
        repartitioned = salted.repartition(*group_cols)
    # The aggregation needs sorted input. Sort the ticks so Spark does not sort the much wider bars.
    return aggregate_bars(
        with_bar_columns(repartitioned.distinct().sortWithinPartitions(*group_cols)),
        *group_cols,
    )


def daily_bars(ticks: DataFrame) -> DataFrame:
    """Build one finalized bar per symbol and UTC day with trades."""
    partial_bars = build_partial_bars(ticks, trade_date=F.col("traded_at").cast("date"))
    return finalize_bars(aggregate_bars(partial_bars, *DAILY_KEY), *DAILY_KEY)


def running_day_bars(ticks: DataFrame) -> DataFrame:
    """Build cumulative daily bars at the end of each four-hour slot, from the day's first trade on.

    Ticks are pre-aggregated to one bar per slot, so each window partition has at most six rows.
    """
    slot = F.col("slot")
    window = Window.partitionBy(*DAILY_KEY).orderBy(slot)
    running_aggs = {
        name: column.over(window) for name, column in _bar_aggregations().items()
    }
    next_traded_slot = F.lead(slot, default=SLOTS_PER_DAY).over(window)
    traded_at = F.col("traded_at")
    partial_bars = build_partial_bars(
        ticks, trade_date=traded_at.cast("date"), slot=slot_number(traded_at)
    )
    slot_bars = aggregate_bars(partial_bars.repartition(*DAILY_KEY), *DAILY_KEY, "slot")
    cumulative_bars = slot_bars.withColumns(
        running_aggs | {"next_traded": next_traded_slot}
    ).withColumn("mark", F.explode(F.sequence(slot + 1, "next_traded")))
    trade_date = F.col("trade_date")
    return finalize_bars(
        cumulative_bars,
        "symbol",
        trade_date,
        day_start_ms(trade_date).alias("day_start_ms"),
        slot_boundary(trade_date, F.col("mark")).alias("as_of"),
    )
