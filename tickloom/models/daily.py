"""Daily-grain models: standardized bars and sentiment, and the fact table that joins them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import MIN_TIMESTAMP, timestamp
from tickloom.functions.numeric import relative_change
from tickloom.sources.schemas import PRICE_COLUMNS

USD_PRICES = tuple(f"{price}_usd" for price in PRICE_COLUMNS)

_LINEAGE_EXPRS = ("fetched_at AS source_fetched_at_utc", "inserted_at AS loaded_at")


def clean_daily(raw_daily: DataFrame, *carry: str) -> DataFrame:
    """Standardize the column names and types of raw bars. No rows are dropped or corrected."""
    return raw_daily.selectExpr(
        *carry,
        "symbol",
        "trade_date",
        *(f"CAST({price} AS double) AS {price}_usd" for price in PRICE_COLUMNS),
        "CAST(volume AS decimal(38,0)) AS volume",
        *_LINEAGE_EXPRS,
    )


def clean_sentiment(raw_sentiment: DataFrame) -> DataFrame:
    """Standardize the column names and types of raw sentiment. No rows are dropped or corrected."""
    return raw_sentiment.selectExpr(
        "trade_date",
        "CAST(fng_value AS int) AS fear_greed_value",
        "fng_label AS fear_greed_label",
        *_LINEAGE_EXPRS,
    )


def with_day_metrics(bars: DataFrame) -> DataFrame:
    """Add price change, return and range to clean bars. The ``_pct`` columns hold fractions."""
    open_, high, low, close = map(F.col, USD_PRICES)
    return bars.withColumns(
        {
            "day_price_change_usd": close - open_,
            "day_return_pct": relative_change(close, open_),
            "intraday_range_pct": relative_change(high, low),
        }
    )


def daily_prices(raw_daily: DataFrame) -> DataFrame:
    """Return the price columns of the daily fact, for analyses that do not need sentiment."""
    return with_day_metrics(clean_daily(raw_daily))


def filter_valid_bars(daily_df: DataFrame) -> DataFrame:
    """Keep bars with positive OHLC prices whose open and close lie between the low and high."""
    open_, high, low, close = map(F.col, USD_PRICES)
    return daily_df.filter(
        (low > 0) & open_.between(low, high) & close.between(low, high)
    )


def _prefix_lineage_columns(prefix: str, df: DataFrame) -> DataFrame:
    lineage_cols = ("source_fetched_at_utc", "loaded_at")
    return df.withColumnsRenamed({name: f"{prefix}_{name}" for name in lineage_cols})


def daily_fact(
    bars: DataFrame, sentiment: DataFrame, known_at: str | None = None
) -> DataFrame:
    """Left-join clean bars to same-day sentiment, and add daily metrics and load times.

    ``known_at`` optionally names a timestamp column of ``bars``, which is kept in the output. Each
    row then joins only to sentiment loaded by that time, which rebuilds many point-in-time states
    in one pass.

    Sentiment has one row per calendar day, so Spark broadcasts it automatically and the bars are
    not shuffled.
    """
    sentiment_df = _prefix_lineage_columns("fear_greed", sentiment).withColumnRenamed(
        "trade_date", "mood_date"
    )
    join_condition = F.col("trade_date") == F.col("mood_date")
    bar_loaded_at, sentiment_loaded_at = (
        F.coalesce(name, timestamp(MIN_TIMESTAMP))
        for name in ("daily_loaded_at", "fear_greed_loaded_at")
    )
    if known_at:
        join_condition &= sentiment_loaded_at <= F.col(known_at)
    return (
        with_day_metrics(_prefix_lineage_columns("daily", bars))
        .join(sentiment_df, join_condition, "left")
        .select(
            *([known_at] if known_at else []),
            "symbol",
            "trade_date",
            *USD_PRICES,
            "volume",
            "fear_greed_value",
            "fear_greed_label",
            "day_price_change_usd",
            "day_return_pct",
            "intraday_range_pct",
            "daily_source_fetched_at_utc",
            "fear_greed_source_fetched_at_utc",
            "daily_loaded_at",
            "fear_greed_loaded_at",
            F.greatest(bar_loaded_at, sentiment_loaded_at).alias("record_updated_at"),
        )
    )
