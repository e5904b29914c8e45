"""Reports relating market sentiment to returns and intraday ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.forecasting.baseline import close_days_later, records
from tickloom.functions.market import SENTIMENT_LABELS, normalize_sentiment_label
from tickloom.functions.numeric import safe_corr, relative_change, fraction_true
from tickloom.operators.sampling import stratified_sample
from tickloom.operators.sketches import approx_quantiles
from tickloom.sources.schemas import DAILY_KEY

SENTIMENT_LAGS = (0, 1, 7)
FORWARD_RETURN_DAYS = (1, 3, 7)
MIN_CORRELATION_PAIRS = 3
SCATTER_POINTS = 500

# All symbols share the same daily sentiment, so sample size is measured in distinct dates.
MIN_DATES = 30


def _with_sentiment_label(daily: DataFrame) -> DataFrame:
    return records(daily).withColumn(
        "sentiment_label", normalize_sentiment_label(F.col("fear_greed_label"))
    )


def sentiment_series(daily: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Left join the sentiment index to the daily mean return and range across all symbols."""
    market_stats = daily.groupBy("trade_date").agg(
        F.count("*").alias("symbols"),
        F.avg("day_return_pct").alias("avg_return"),
        F.avg("intraday_range_pct").alias("avg_range"),
    )
    sentiment_index = sentiment.select(
        "trade_date", "fear_greed_value", "fear_greed_label"
    )
    return sentiment_index.join(market_stats, "trade_date", "left").fillna(
        0, ["symbols"]
    )


def sentiment_correlation(
    daily: DataFrame, sentiment: DataFrame, lags: Sequence[int] = SENTIMENT_LAGS
) -> DataFrame:
    """Correlate lagged sentiment with return and intraday range, per symbol and lag in days."""
    lagged_sentiment = (
        sentiment.filter("fear_greed_value IS NOT NULL")
        .withColumn("lag_days", F.explode(F.lit(list(lags))))
        .selectExpr(
            "date_add(trade_date, lag_days) AS trade_date",
            "lag_days",
            "fear_greed_value AS mood",
        )
    )
    response_cols = {"return": "day_return_pct", "range": "intraday_range_pct"}
    has_min_pairs = F.count("*") >= MIN_CORRELATION_PAIRS
    correlations = [
        F.when(has_min_pairs, safe_corr(F.col("mood"), F.col(column))).alias(
            f"{name}_correlation"
        )
        for name, column in response_cols.items()
    ]
    return (
        daily.select(*DAILY_KEY, *response_cols.values())
        .dropna()
        .join(lagged_sentiment, "trade_date")
        .groupBy("symbol", "lag_days")
        .agg(F.count("*").alias("pairs"), *correlations)
    )


def returns_by_sentiment(daily: DataFrame) -> DataFrame:
    """Compute daily return statistics per sentiment label and flag small samples."""
    day_return = F.col("day_return_pct")
    return (
        _with_sentiment_label(daily)
        .groupBy("sentiment_label")
        .agg(
            F.count("*").alias("bars"),
            F.count_distinct("trade_date").alias("dates"),
            F.avg(day_return).alias("avg_return"),
            F.stddev_samp(day_return).alias("stddev_return"),
            F.avg("intraday_range_pct").alias("avg_range"),
            fraction_true(day_return > 0).alias("up_share"),
        )
        .withColumn("small_sample", F.col("dates") < MIN_DATES)
    )


def returns_after_sentiment(
    daily: DataFrame, spans: Sequence[int] = FORWARD_RETURN_DAYS
) -> DataFrame:
    """Compute forward return statistics per sentiment label and horizon (``spans``, in days).

    Only rows with a positive close at both ends of the horizon are included.
    """
    close = F.col("close_price_usd")
    future_close = F.col("later_close")
    outcomes = [
        F.struct(
            F.lit(days).alias("days_later"), close_days_later(days).alias("later_close")
        )
        for days in spans
    ]
    return (
        daily.withColumn("outcomes", F.array(*outcomes))
        .select("trade_date", "fear_greed_label", close, F.inline("outcomes"))
        .filter((close > 0) & (future_close > 0))
        .groupBy(
            normalize_sentiment_label(F.col("fear_greed_label")).alias(
                "sentiment_label"
            ),
            "days_later",
        )
        .agg(
            F.count("*").alias("bars"),
            F.count_distinct("trade_date").alias("dates"),
            F.avg(relative_change(future_close, close)).alias("avg_change"),
            fraction_true(future_close < close).alias("down_share"),
        )
        .withColumn("small_sample", F.col("dates") < MIN_DATES)
    )


def return_quantiles_by_sentiment(daily: DataFrame) -> DataFrame:
    """Estimate the quartiles and the 5th and 95th percentiles of daily returns per label."""
    percentiles = (5, 25, 50, 75, 95)
    return approx_quantiles(
        _with_sentiment_label(daily),
        ["sentiment_label"],
        F.col("day_return_pct"),
        percentiles,
    )


def sample_scatter_points(
    daily: DataFrame, size: int = SCATTER_POINTS, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of up to ``size`` (sentiment, return) points per label."""
    points = (
        records(daily)
        .filter("fear_greed_value IS NOT NULL")
        .selectExpr(
            *DAILY_KEY,
            "fear_greed_label AS sentiment_label",
            "fear_greed_value",
            "day_return_pct AS day_return",
        )
    )
    return stratified_sample(
        points, "sentiment_label", SENTIMENT_LABELS, DAILY_KEY, size, seed
    )
