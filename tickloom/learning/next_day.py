"""Predict next-day returns and price ranges from the daily fact table.

To avoid data leakage, models are trained on labels dated before a cutoff and score the days from
the cutoff onward.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.forecasting.baseline import (
    WINDOW_RECORDS,
    symbol_date_window,
    records,
    trailing_mean,
)
from tickloom.functions.market import NEUTRAL_SENTIMENT
from tickloom.learning.linear import LinearModel, fit_ols
from tickloom.models.daily import filter_valid_bars

RETURN_FEATURES = ("day_return_pct", "mean_return", "mood")
RANGE_FEATURES = ("intraday_range_pct", "mean_range", "mood")


def _next_day_value(column: str) -> Column:
    """Return the column's value for the symbol's next calendar day, or null if it is missing."""
    is_next_day = F.lead("trade_date").over(symbol_date_window()) == F.date_add(
        "trade_date", 1
    )
    return F.when(is_next_day, F.lead(column).over(symbol_date_window()))


def _build_examples(df: DataFrame, **columns: Column) -> DataFrame:
    sentiment = F.coalesce("fear_greed_value", F.lit(NEUTRAL_SENTIMENT))
    return df.withColumns(columns | {"mood": sentiment}).withColumnRenamed(
        "trade_date", "base_date"
    )


def _build_return_examples(daily: DataFrame) -> DataFrame:
    return _build_examples(
        records(daily),
        mean_return=trailing_mean(),
        label=_next_day_value("day_return_pct"),
        actual_close=_next_day_value("close_price_usd"),
    ).filter("mean_return IS NOT NULL")


def _build_range_examples(daily: DataFrame) -> DataFrame:
    trailing_window = symbol_date_window().rowsBetween(1 - WINDOW_RECORDS, 0)
    return _build_examples(
        filter_valid_bars(daily),
        mean_range=F.avg("intraday_range_pct").over(trailing_window),
        label=_next_day_value("intraday_range_pct"),
    )


def _before(daily: DataFrame, cutoff: date) -> DataFrame:
    return daily.filter(F.col("trade_date") < cutoff)


def train_return_model(daily: DataFrame, cutoff: date) -> LinearModel:
    """Regress next-day return on the current return, the baseline's mean return and sentiment."""
    examples = _build_return_examples(_before(daily, cutoff)).filter(
        "label IS NOT NULL"
    )
    return fit_ols(examples, RETURN_FEATURES, "label")


def predict_closes(daily: DataFrame, model: LinearModel, start: date) -> DataFrame:
    """Return the predicted, baseline and actual next-day closes from ``start`` onward."""
    close = F.col("close_price_usd")
    return (
        _build_return_examples(daily)
        .filter(F.col("base_date") >= start)
        .select(
            "symbol",
            "base_date",
            (close * (1 + model.value())).alias("predicted_close"),
            (close * (1 + F.col("mean_return"))).alias("baseline_close"),
            "actual_close",
        )
    )


def train_range_model(daily: DataFrame, cutoff: date) -> LinearModel:
    """Regress next-day range on the current range, its seven-bar moving average and sentiment."""
    examples = _build_range_examples(_before(daily, cutoff)).filter("label IS NOT NULL")
    return fit_ols(examples, RANGE_FEATURES, "label")


def predict_ranges(daily: DataFrame, model: LinearModel, start: date) -> DataFrame:
    """Return the predicted (floored at zero) and actual next-day ranges from ``start`` onward."""
    return (
        _build_range_examples(daily)
        .filter(F.col("base_date") >= start)
        .select(
            "symbol",
            "base_date",
            F.greatest(model.value(), F.lit(0.0)).alias("predicted_range"),
            F.col("label").alias("actual_range"),
        )
    )
