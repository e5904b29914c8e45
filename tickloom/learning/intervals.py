"""Prediction intervals for the baseline's close price forecasts.

Baseline errors grow with volatility, so historical errors are normalised by the symbol's recent
mean absolute daily return. This makes them comparable across symbols and over time. Their
per-horizon quantiles are then rescaled for each new forecast.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.forecasting import baseline
from tickloom.functions.numeric import relative_change
from tickloom.operators.sketches import approx_quantiles

# Added to ``recent_move`` so that a flat price does not produce a zero-width interval.
_MIN_MOVE = 0.001


def _build_forecasts(daily: DataFrame) -> DataFrame:
    """Return each base record's positive forecasts, with ``recent_move`` and ``actual_close``."""
    future_closes = [
        baseline.close_days_later(offset + 1) for offset in range(baseline.HORIZON_DAYS)
    ]
    trailing_window = baseline.symbol_date_window().rowsBetween(
        -baseline.WINDOW_RECORDS, 0
    )
    daily_records = baseline.records(
        daily.withColumn("later_closes", F.array(*future_closes))
    ).withColumn(
        "recent_move", F.avg(F.abs("day_return_pct")).over(trailing_window) + _MIN_MOVE
    )
    actual = F.get("later_closes", F.col("day_ahead") - 1)
    return (
        baseline.project_forecasts(baseline.get_base_records(daily_records))
        .filter("predicted_close > 0")
        .withColumn("actual_close", F.when(actual > 0, actual))
    )


def calibrate_intervals(daily: DataFrame, cutoff: date) -> DataFrame:
    """Compute the 5% and 95% quantiles of the scaled errors before ``cutoff`` for each horizon."""
    scaled_error = relative_change(
        F.col("actual_close"), F.col("predicted_close")
    ) / F.col("recent_move")
    past_forecasts = _build_forecasts(daily.filter(F.col("trade_date") < cutoff))
    return approx_quantiles(past_forecasts, ["day_ahead"], scaled_error, (5, 95))


def predict_intervals(
    daily: DataFrame, calibration: DataFrame, start: date
) -> DataFrame:
    """Return each forecast from ``start`` onward with its 90% prediction interval.

    Bounds are null for horizons without historical errors. ``covered`` is null until the actual
    close is known.
    """

    def compute_bound(quantile: str) -> Column:
        return F.col("predicted_close") * (1 + F.col(quantile) * F.col("recent_move"))

    return (
        _build_forecasts(daily)
        .filter(F.col("base_date") >= start)
        # Broadcast the calibration table, which has only one row per horizon.
        .join(F.broadcast(calibration), "day_ahead", "left")
        .select(
            "symbol",
            "base_date",
            "day_ahead",
            "prediction_date",
            "predicted_close",
            compute_bound("p05").alias("lower_close"),
            compute_bound("p95").alias("upper_close"),
            "actual_close",
            F.col("actual_close")
            .between(compute_bound("p05"), compute_bound("p95"))
            .alias("covered"),
        )
    )
