"""Predefined forecasting queries over an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.forecasting import backtests, baseline, smoothing
from tickloom.models.daily import daily_prices
from tickloom.sources.inputs import InputSource


def _read_daily_prices(spark: SparkSession, folder: str) -> DataFrame:
    return daily_prices(InputSource(spark, folder).read("raw_daily"))


def trailing_mean_return(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the baseline's only feature: the mean return of the previous seven daily records.

    Only days with a non-null return count, so the window skips date gaps and invalid bars.
    ``is_base`` flags forecast origins, starting with the eighth record.
    """
    return baseline.with_trailing_returns(_read_daily_prices(spark, folder))


def forecast_all_horizons(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecasts at all five horizons for every base date, including superseded ones.

    ``is_latest`` flags the current forecasts, which are the ones stored in the forecast table.
    """
    return baseline.get_all_forecasts(_read_daily_prices(spark, folder))


def forecast_revision_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize how each forecast was revised before its target date.

    For each symbol and target date, return the first, last, lowest and highest forecast, and the
    number of predicted direction changes between consecutive base dates.
    """
    return baseline.summarize_revisions(_read_daily_prices(spark, folder))


def forecast_horizon_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the baseline with a naive no-change forecast per symbol, one to five days ahead.

    Forecasts are scored against actual daily closes where the base, predicted and actual closes
    are all positive.
    """
    return backtests.backtest_horizons(_read_daily_prices(spark, folder))


def forecast_window_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Compare next-day forecast error per symbol for windows of 3, 7, 14 and 30 records.

    All four sizes are scored on the same dates. ``is_best`` flags the lowest error, with ties
    broken by the smallest window.
    """
    return backtests.backtest_window_sizes(_read_daily_prices(spark, folder))


def smoothed_return_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Compute next-day forecasts from exponentially smoothed returns.

    The latest return has weight 0.25 and the previous smoothed value 0.75. Unlike the baseline,
    this forecast does not jump when a large return drops out of the trailing window.
    """
    return smoothing.compute_smoothed_forecast(_read_daily_prices(spark, folder))


def fit_smoothing_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Tune the exponential smoothing weight for each symbol with at least 30 records.

    Grid search 0.01, 0.02, ..., 1 and return the weight that minimizes the one-step-ahead squared
    error, along with its forecast of the next return.
    """
    return smoothing.tune_smoothing_weights(_read_daily_prices(spark, folder))


def fit_volatility_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each symbol's next-day volatility as a measure of forecast uncertainty.

    Fit a GARCH(1,1) model for symbols with at least 60 records and non-constant prices. ``alpha``
    is the sensitivity to the previous return and ``beta`` the persistence of the previous variance.
    """
    return smoothing.fit_garch_models(_read_daily_prices(spark, folder))
