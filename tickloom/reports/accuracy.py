"""Forecast accuracy reports. All validated forecasts are weighted equally."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.market import bucketize, normalize_sentiment_label
from tickloom.operators.sketches import approx_quantiles

# Band labels for observed daily volatility, and their boundaries in percent.
VOLATILITY_BANDS = ("under_2", "2_to_5", "5_to_10", "10_and_over")
VOLATILITY_BOUNDS = (2, 5, 10)

_METRICS = {
    "forecasts": "count(*)",
    "symbols": "count(DISTINCT symbol)",
    "mean_error_pct": "avg(error_pct)",
    "mean_abs_error_usd": "avg(abs(error_usd))",
    "mean_abs_error_pct": "avg(abs(error_pct))",
    "max_abs_error_pct": "max(abs(error_pct))",
    "mean_volatility_pct": "avg(realtime_volatility_pct)",
    "direction_hit_rate": "avg(CAST(direction_match AS double))",
}


def accuracy_metrics(*names: str) -> list[Column]:
    """Return the named aggregate expressions for validated forecasts, shared by all reports."""
    return [F.expr(f"{_METRICS[name]} AS {name}") for name in names]


def filter_scored_forecasts(forecast: DataFrame) -> DataFrame:
    """Return forecasts with a non-null ``error_pct``, which only validated forecasts can have."""
    return forecast.filter("error_pct IS NOT NULL")


def error_over_time(forecast: DataFrame) -> DataFrame:
    """Aggregate forecast error and observed volatility across symbols for each target date."""
    metrics = accuracy_metrics(
        "forecasts",
        "mean_error_pct",
        "mean_abs_error_pct",
        "max_abs_error_pct",
        "mean_volatility_pct",
        "direction_hit_rate",
    )
    return filter_scored_forecasts(forecast).groupBy("prediction_date").agg(*metrics)


def volatility_band() -> Column:
    """Return the band of the volatility observed on the target date, or ``unknown`` if null."""
    volatility = F.col("realtime_volatility_pct")
    known_band = bucketize(volatility, VOLATILITY_BOUNDS, VOLATILITY_BANDS)
    return F.when(volatility.isNull(), "unknown").otherwise(known_band)


def error_by_volatility(forecast: DataFrame) -> DataFrame:
    """Aggregate error and hit rate by the target date's volatility band."""
    metrics = accuracy_metrics(
        "forecasts", "symbols", "mean_abs_error_pct", "direction_hit_rate"
    )
    return (
        filter_scored_forecasts(forecast)
        .groupBy(volatility_band().alias("volatility_band"))
        .agg(*metrics)
    )


def error_by_sentiment_and_pressure(forecast: DataFrame) -> DataFrame:
    """Aggregate error and hit rate by base-date sentiment and target-date buy pressure."""
    label = normalize_sentiment_label(F.col("base_fear_greed_label")).alias(
        "sentiment_label"
    )
    metrics = accuracy_metrics(
        "forecasts", "mean_error_pct", "mean_abs_error_pct", "direction_hit_rate"
    )
    return (
        filter_scored_forecasts(forecast)
        .groupBy(label, "buy_pressure_level")
        .agg(*metrics)
    )


def error_quantiles(forecast: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 absolute percentage error for each horizon."""
    return approx_quantiles(forecast, ["day_ahead"], F.abs("error_pct"), (50, 90, 99))
