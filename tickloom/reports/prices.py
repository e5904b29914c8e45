"""Price chart reports. Date ranges end on the latest trade date across all symbols, not today."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.forecasting.baseline import symbol_date_window
from tickloom.functions.numeric import relative_change
from tickloom.operators.keyed import get_latest_per_key

TREND_DAYS = (7, 30, 90)


def latest_date(daily: DataFrame) -> Column:
    """Return the latest trade date as a literal, allowing predicate pushdown even across joins."""
    return F.lit(daily.agg(F.max("trade_date")).first()[0]).cast("date")


def price_vs_forecast(
    daily: DataFrame, forecast: DataFrame, days: int = 90
) -> DataFrame:
    """Join closing prices with forecasts for the last ``days`` days and all future dates."""
    in_range = F.col("chart_date") > F.date_sub(latest_date(daily), days)
    closes = daily.selectExpr(
        "symbol", "trade_date AS chart_date", "close_price_usd AS daily_close"
    )
    forecasts = forecast.selectExpr(
        "symbol",
        "prediction_date AS chart_date",
        "predicted_close",
        "actual_realtime_close",
        "day_ahead",
        "validation_status",
    )
    return closes.filter(in_range).join(
        forecasts.filter(in_range), ["symbol", "chart_date"], "full"
    )


def recent_price_trend(daily: DataFrame, days: int = 30) -> DataFrame:
    """Return the last ``days`` days of closes with changes from the previous and first close."""
    end_date = latest_date(daily)
    trade_date = F.col("trade_date")
    close = F.col("close_price")
    in_range = trade_date > F.date_sub(end_date, days)
    valid_closes = daily.selectExpr(
        "symbol", "trade_date", "close_price_usd AS close_price"
    ).filter(close > 0)
    # Only each symbol's last close before the range is needed, so older history is not shuffled.
    prior_closes = get_latest_per_key(
        valid_closes.filter(~in_range), ["symbol"], "trade_date"
    )
    first_close = F.first(F.when(in_range, close), ignorenulls=True).over(
        symbol_date_window()
    )
    return (
        valid_closes.filter(in_range)
        .unionByName(prior_closes)
        .withColumns(
            {
                "change_vs_previous": relative_change(
                    close, F.lag(close).over(symbol_date_window())
                ),
                "change_since_start": relative_change(close, first_close),
                "in_last_7_days": trade_date > F.date_sub(end_date, 7),
            }
        )
        .filter(in_range)
    )


def short_vs_long_trend(
    daily: DataFrame, ranges: Sequence[int] = TREND_DAYS
) -> DataFrame:
    """Compute the count and mean of daily returns per symbol for each lookback range."""
    age_days = F.datediff(latest_date(daily), "trade_date")
    aggregations = []
    for days in ranges:
        return_in_range = F.when(age_days < days, F.col("day_return_pct"))
        aggregations.append(F.count(return_in_range).alias(f"days_{days}"))
        aggregations.append(F.avg(return_in_range).alias(f"avg_return_{days}"))
    return daily.groupBy("symbol").agg(*aggregations)
