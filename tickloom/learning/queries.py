"""ML job entry points. Each saves its model to a scratch warehouse and scores with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.learning import jobs
from tickloom.learning.robust_line import fit_sentiment_lines
from tickloom.models.catalog import DerivedModels
from tickloom.moments import DAILY_MODEL_CUTOFF, NOON_MODEL_CUTOFF
from tickloom.sinks.warehouse import Warehouse
from tickloom.sources.inputs import InputSource


def _get_derived_models(spark: SparkSession, folder: str) -> DerivedModels:
    return DerivedModels(InputSource(spark, folder))


def fit_robust_sentiment_line(spark: SparkSession, folder: str) -> DataFrame:
    """Fit outlier-robust regressions of return and range on the sentiment index.

    The slope is the change per index point, and the intercept is the value at a neutral sentiment
    of 50. Residuals beyond 2% are penalised linearly rather than quadratically (Huber loss).
    """
    return fit_sentiment_lines(_get_derived_models(spark, folder).read("daily_fact"))


def learn_next_day_return(spark: SparkSession, folder: str) -> DataFrame:
    """Predict next-day closes with a linear return model pooled across all symbols.

    Fits ordinary least squares on the day's return, the mean of the previous seven returns and
    sentiment. Trains on data before the cutoff and scores from the cutoff onward. The output
    includes the baseline and actual closes for comparison.
    """
    models = _get_derived_models(spark, folder)
    return jobs.next_day_return(models, Warehouse.scratch(spark), DAILY_MODEL_CUTOFF)


def learn_next_day_range(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the next-day price range, a measure of risk that the point forecast omits.

    Fits a linear regression on the day's range, its mean over the last seven valid bars and
    sentiment.
    """
    return jobs.next_day_range(
        _get_derived_models(spark, folder), Warehouse.scratch(spark), DAILY_MODEL_CUTOFF
    )


def learn_forecast_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each baseline forecast with its 90% prediction interval.

    Intervals are calibrated on forecast errors before the cutoff, and widen with the horizon and
    the symbol's recent volatility. ``covered`` indicates whether the actual close fell inside.
    """
    models = _get_derived_models(spark, folder)
    return jobs.forecast_intervals(models, Warehouse.scratch(spark), DAILY_MODEL_CUTOFF)


def learn_day_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each day's probability of closing up, as of noon.

    Fits a logistic regression on the morning return and taker-buy ratio from the day's first noon
    snapshot.
    """
    return jobs.noon_direction(
        _get_derived_models(spark, folder), Warehouse.scratch(spark), NOON_MODEL_CUTOFF
    )


def learn_market_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster each symbol's days into four regimes, numbered by increasing volatility.

    The features are standardised return, range and sentiment. Invalid bars and days without a
    valid sentiment value are excluded.
    """
    return jobs.market_regimes(
        _get_derived_models(spark, folder), Warehouse.scratch(spark)
    )


def learn_snapshot_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Score each snapshot against the profile for its symbol and hour, and flag outliers.

    Volatility, trade size and buy pressure each get a robust z-score, and any absolute score above
    4 is an anomaly. Symbols with little history are scored mostly against the market-wide profile.
    """
    return jobs.snapshot_anomalies(
        _get_derived_models(spark, folder), Warehouse.scratch(spark)
    )
