"""Backtest the baseline forecast against actual closing prices.

Actual closes are read with ``lead`` in the same sorted pass that computes the forecasts, so each
backtest needs one shuffle of the daily rows and no joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.forecasting.baseline import (
    HORIZON_DAYS,
    get_base_records,
    symbol_date_window,
    records,
    trailing_mean,
)
from tickloom.functions.market import compound, classify_direction
from tickloom.functions.numeric import relative_change, fraction_true

WINDOW_SIZES = (3, 7, 14, 30)


def _mean_error_pct(actual: Column, predicted: Column) -> Column:
    return F.avg(F.abs(relative_change(actual, predicted)) * 100)


def _lead_close(offset: int) -> Column:
    """Return a struct of the day difference and the symbol's close ``offset`` rows ahead."""
    lead_date = F.lead("trade_date", offset).over(symbol_date_window())
    return F.struct(
        F.datediff(lead_date, "trade_date").alias("day_ahead"),
        F.lead("close_price_usd", offset).over(symbol_date_window()).alias("actual"),
    )


def backtest_horizons(daily: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Compute baseline error, direction hit rate and no-change error per symbol and horizon."""
    future_closes = F.array(*(_lead_close(i + 1) for i in range(horizon)))
    actual = F.col("actual")
    base_close = F.col("base_close")
    mean_return = F.col("mean_return")
    predicted = compound(base_close, mean_return, F.col("day_ahead"))
    return (
        get_base_records(daily.withColumn("following", future_closes))
        .select("symbol", base_close, mean_return, F.inline("following"))
        .filter(
            (F.col("day_ahead") <= horizon)
            & (actual > 0)
            & (base_close > 0)
            & (predicted > 0)
        )
        .groupBy("symbol", "day_ahead")
        .agg(
            F.count("*").alias("forecasts"),
            _mean_error_pct(actual, predicted).alias("mean_abs_error_pct"),
            _mean_error_pct(actual, base_close).alias("no_change_error_pct"),
            fraction_true(
                classify_direction(mean_return, 0)
                == classify_direction(actual, base_close)
            ).alias("direction_hit_rate"),
        )
    )


def backtest_window_sizes(
    daily: DataFrame, sizes: Sequence[int] = WINDOW_SIZES
) -> DataFrame:
    """Compute next-day error per symbol and window size, using base dates valid for every size."""
    forecasts = [
        F.struct(
            F.lit(size).alias("window_size"),
            (F.col("close_price_usd") * (1 + trailing_mean(size))).alias("predicted"),
        )
        for size in sizes
    ]
    actual = F.col("following.actual")
    all_positive = F.forall("forecasts", lambda forecast: forecast["predicted"] > 0)
    rank_window = Window.partitionBy("symbol").orderBy(
        "mean_abs_error_pct", "window_size"
    )
    return (
        records(daily.withColumn("following", _lead_close(1)))
        .withColumn("forecasts", F.array(*forecasts))
        .filter((F.col("following.day_ahead") == 1) & (actual > 0) & all_positive)
        .select("symbol", "following", F.inline("forecasts"))
        .groupBy("symbol", "window_size")
        .agg(
            F.count("*").alias("forecasts"),
            _mean_error_pct(actual, F.col("predicted")).alias("mean_abs_error_pct"),
        )
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
    )
