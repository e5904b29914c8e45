"""Predict the probability that a day closes up from its noon snapshot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import relative_change
from tickloom.learning.linear import LinearModel, fit_logistic
from tickloom.sources.schemas import DAILY_KEY

NOON = 12
FEATURES = ("side", "move", "pressure")

# Feature scales: a large morning return, and a large deviation of the taker-buy ratio from 0.5.
_LARGE_MOVE = 0.03
_LARGE_IMBALANCE = 0.1


def _build_examples(
    snapshots: DataFrame, daily: DataFrame, date_filter: Column
) -> DataFrame:
    """Build features and the ``closed_up`` label per symbol for dates matching ``date_filter``.

    Features come from the day's first noon snapshot with positive open and close prices.
    """
    open_ = F.col("open_price")
    close = F.col("close_price")
    value_columns = ("open_price", "close_price", "taker_buy_ratio")
    noon_snapshots = (
        snapshots.withColumn("trade_date", F.col("fetched_at").cast("date"))
        .filter(
            date_filter & (F.hour("fetched_at") == NOON) & (open_ > 0) & (close > 0)
        )
        .groupBy(*DAILY_KEY)
        .agg(
            F.min("fetched_at").alias("fetched_at"),
            *(F.min_by(name, "fetched_at").alias(name) for name in value_columns),
        )
    )
    labels = (
        daily.filter(date_filter)
        .filter("open_price_usd > 0 AND close_price_usd > 0")
        .selectExpr(*DAILY_KEY, "close_price_usd > open_price_usd AS closed_up")
    )
    # Bound every feature to [-1, 1] so that a bad price cannot dominate the fit.
    return noon_snapshots.join(labels, list(DAILY_KEY), "left").withColumns(
        {
            "side": F.when(close > open_, 1.0).otherwise(-1.0),
            "move": F.tanh(relative_change(close, open_) / _LARGE_MOVE),
            "pressure": F.zeroifnull(
                F.tanh((F.col("taker_buy_ratio") - 0.5) / _LARGE_IMBALANCE)
            ),
        }
    )


def train_direction_model(
    snapshots: DataFrame, daily: DataFrame, cutoff: date
) -> LinearModel:
    """Fit a logistic regression for ``closed_up`` on the days before ``cutoff``."""
    examples = _build_examples(snapshots, daily, F.col("trade_date") < cutoff)
    return fit_logistic(examples.filter("closed_up IS NOT NULL"), FEATURES, "closed_up")


def predict_directions(
    snapshots: DataFrame, daily: DataFrame, model: LinearModel, start: date
) -> DataFrame:
    """Predict the probability of closing up from ``start`` onward, with the outcome if known."""
    return _build_examples(snapshots, daily, F.col("trade_date") >= start).select(
        *DAILY_KEY,
        "fetched_at",
        model.probability().alias("up_probability"),
        "closed_up",
    )
