"""Forecasts fitted on each symbol's full time series: exponential smoothing and GARCH volatility."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.forecasting import recursions
from tickloom.forecasting.baseline import symbol_date_window, records

SMOOTHING_WEIGHT = 0.25
MIN_RECORDS_FOR_WEIGHT = 30
MIN_RECORDS_FOR_VOLATILITY = 60

_SERIES_SCHEMA = "symbol string, day_return double, position int"

# Pickle the recursions module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(recursions)


def _partition_and_sort_series(daily: DataFrame, *columns: Column | str) -> DataFrame:
    """Partition and sort records for :mod:`~tickloom.forecasting.recursions` in one shuffle."""
    return (
        records(daily)
        .select(
            "symbol",
            F.col("day_return_pct").alias("day_return"),
            F.row_number().over(symbol_date_window()).alias("position"),
            "trade_date",
            *columns,
        )
        .sortWithinPartitions("symbol", "trade_date")
    )


def _over_series(aggregate: Column) -> Column:
    full_window = symbol_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return aggregate.over(full_window)


def compute_smoothed_forecast(
    daily: DataFrame, weight: float = SMOOTHING_WEIGHT
) -> DataFrame:
    """Compute each record's exponentially smoothed return and the implied next-day close."""
    return (
        _partition_and_sort_series(daily, "close_price_usd")
        .mapInArrow(
            partial(recursions.smooth_returns, weight=weight),
            f"{_SERIES_SCHEMA}, trade_date date, close_price_usd double, smoothed_return double",
        )
        .selectExpr(
            "symbol",
            "trade_date",
            "smoothed_return",
            "date_add(trade_date, 1) AS prediction_date",
            "close_price_usd * (1 + smoothed_return) AS predicted_close",
        )
    )


def tune_smoothing_weights(
    daily: DataFrame, min_records: int = MIN_RECORDS_FOR_WEIGHT, steps: int = 100
) -> DataFrame:
    """Grid-search (0, 1] for the lowest-MSE smoothing weight of each symbol with enough records."""
    return (
        _partition_and_sort_series(daily, _over_series(F.count("*")).alias("records"))
        .filter(F.col("records") >= min_records)
        .drop("trade_date")
        .mapInArrow(
            partial(
                recursions.grid_search_smoothing,
                weights=np.arange(1, steps + 1) / steps,
            ),
            f"{_SERIES_SCHEMA}, records bigint, weight double, loss double, outlook double",
        )
        .selectExpr(
            "symbol",
            "records",
            "weight",
            "loss AS mean_squared_error",
            "outlook AS next_return",
        )
    )


def fit_garch_models(
    daily: DataFrame, min_records: int = MIN_RECORDS_FOR_VOLATILITY, steps: int = 20
) -> DataFrame:
    """Fit a GARCH(1,1) model per symbol and forecast next-day volatility.

    Symbols with fewer than ``min_records`` records or only zero returns are skipped.

    The long-run variance is fixed at the mean squared return (variance targeting). ``alpha`` and
    ``beta`` are grid-searched over multiples of ``1 / steps``, subject to ``alpha + beta < 1``.
    """
    param_grid = [
        (alpha, beta) for alpha in range(steps) for beta in range(steps - alpha)
    ]
    alpha, beta = np.array(param_grid).T / steps
    mean_squared_return = F.avg(F.col("day_return_pct") * F.col("day_return_pct"))
    return (
        _partition_and_sort_series(
            daily,
            _over_series(F.count("*")).alias("records"),
            _over_series(mean_squared_return).alias("long_run_variance"),
        )
        .filter((F.col("records") >= min_records) & (F.col("long_run_variance") > 0))
        .drop("trade_date")
        .mapInArrow(
            partial(recursions.grid_search_garch, alpha=alpha, beta=beta),
            f"""{_SERIES_SCHEMA}, records bigint, long_run_variance double,
                alpha double, beta double, loss double, outlook double""",
        )
        .selectExpr(
            "symbol",
            "records",
            "sqrt(long_run_variance) AS long_run_volatility",
            "alpha",
            "beta",
            "loss",
            "sqrt(outlook) AS next_volatility",
        )
    )
