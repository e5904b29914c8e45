"""Validate forecasts against actual prices from exchange snapshots."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.forecasting.baseline import get_latest_forecasts
from tickloom.functions.clock import timestamp
from tickloom.functions.market import buy_pressure, classify_direction
from tickloom.functions.numeric import as_percent, relative_change, round_half_away
from tickloom.models.intraday import get_latest_per_day, filter_timestamped_snapshots
from tickloom.sources.schemas import FORECAST_KEY

# The baseline model's published name and the two validation statuses.
MODEL_NAME = "rolling_7_record_avg_return_multi_day_forecast"
STATUS_VALIDATED = "validated_with_realtime"
STATUS_FORECAST_ONLY = "forecast_only"

# Columns whose previous and current values are reported in a restatement.
RESTATEMENT_COLUMNS = (
    "base_date",
    "predicted_close",
    "predicted_direction",
    "error_pct",
    "base_fear_greed_value",
    "base_fear_greed_label",
)


def _round_to_cents(name: str) -> Column:
    return round_half_away(F.col(name), 2).alias(name)


def _validation_columns(actual: Column) -> list[Column]:
    """Build the signed error and direction columns for an unrounded forecast.

    Columns derived from ``actual`` are null when it is missing.
    """
    predicted = F.col("predicted_close")
    actual_direction = F.when(
        actual.isNotNull(), classify_direction(actual, F.col("base_close"))
    )
    return [
        round_half_away(actual - predicted, 2).alias("error_usd"),
        as_percent(relative_change(actual, predicted)).alias("error_pct"),
        F.col("predicted_direction"),
        actual_direction.alias("actual_direction"),
        (actual_direction == F.col("predicted_direction")).alias("direction_match"),
    ]


def build_validated_forecast(
    daily: DataFrame, intraday: DataFrame, build_time: datetime
) -> DataFrame:
    """Build the latest forecasts from the daily fact and join each to its day's last snapshot.

    Snapshots are taken intraday, so the "actual" is the last observed price, not the
    official close.
    """
    return with_actuals(get_latest_forecasts(daily), intraday, build_time)


def with_actuals(
    latest_forecasts: DataFrame, intraday: DataFrame, build_time: datetime
) -> DataFrame:
    """Join actuals to unrounded forecasts to produce :func:`build_validated_forecast` rows."""
    actuals = get_latest_per_day(intraday).selectExpr(
        "symbol",
        "snapshot_date AS prediction_date",
        "close_price AS actual_realtime_close",
        "fetched_at AS actual_fetched_at",
        "snapshot_hour AS actual_snapshot_hour",
        "volatility_pct AS realtime_volatility_pct",
        "taker_buy_ratio",
    )
    actual = F.col("actual_realtime_close")
    built_at = timestamp(build_time)
    base_features = (
        "fear_greed_value",
        "fear_greed_label",
        "intraday_range_pct",
        "volume",
    )
    return latest_forecasts.join(actuals, list(FORECAST_KEY), "left").select(
        "symbol",
        "prediction_date",
        "day_ahead",
        "base_date",
        *map(
            _round_to_cents, ("base_close", "predicted_close", "actual_realtime_close")
        ),
        "actual_fetched_at",
        "actual_snapshot_hour",
        *_validation_columns(actual),
        as_percent(F.col("mean_return")).alias("avg_return_7d_pct"),
        *(F.col(name).alias(f"base_{name}") for name in base_features),
        "realtime_volatility_pct",
        # Recomputed here because a string column would force Spark to sort to find the last snapshot.
        F.when(
            F.col("actual_fetched_at").isNotNull(),
            buy_pressure(F.col("taker_buy_ratio")),
        ).alias("buy_pressure_level"),
        "taker_buy_ratio",
        F.when(actual.isNull(), STATUS_FORECAST_ONLY)
        .otherwise(STATUS_VALIDATED)
        .alias("validation_status"),
        F.lit(MODEL_NAME).alias("model_name"),
        built_at.alias("model_created_at"),
        F.coalesce("actual_fetched_at", built_at).alias("record_updated_at"),
    )


def find_changed_actuals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return forecasts whose actual fetch time or price changed between two builds."""
    actual = F.struct("actual_fetched_at", "actual_realtime_close")
    previous = before.select(
        "symbol",
        "prediction_date",
        F.col("validation_status").alias("previous_status"),
        actual.alias("previous_actual"),
    )
    return (
        after.join(previous, list(FORECAST_KEY), "left")
        .filter(~actual.eqNullSafe(F.col("previous_actual")))
        .select(
            "symbol",
            "prediction_date",
            "day_ahead",
            "predicted_close",
            "previous_status",
            "validation_status",
            "actual_realtime_close",
            "actual_fetched_at",
            "error_usd",
            "error_pct",
            "direction_match",
        )
    )


def find_restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return changed forecasts with their old and new values and the first matching change type.

    ``change_kind`` is ``added``, ``removed``, ``rebased`` (base date changed), ``repriced``
    (predicted close or direction changed) or ``sentiment`` (base-date sentiment changed).
    """
    previous = before.select(
        *FORECAST_KEY, *(F.col(n).alias(f"previous_{n}") for n in RESTATEMENT_COLUMNS)
    )

    def has_changed(*names: str) -> Column:
        previous_values = F.struct(
            *(F.col(f"previous_{name}").alias(name) for name in names)
        )
        return ~previous_values.eqNullSafe(F.struct(*names))

    change_kind = (
        F.when(F.isnull("previous_base_date"), "added")
        .when(F.isnull("base_date"), "removed")
        .when(has_changed("base_date"), "rebased")
        .when(has_changed("predicted_close", "predicted_direction"), "repriced")
        .when(
            has_changed("base_fear_greed_value", "base_fear_greed_label"), "sentiment"
        )
    )
    diff_columns = (
        column for name in RESTATEMENT_COLUMNS for column in (f"previous_{name}", name)
    )
    return (
        after.join(previous, list(FORECAST_KEY), "full")
        .select(*FORECAST_KEY, change_kind.alias("change_kind"), *diff_columns)
        .filter("change_kind IS NOT NULL")
    )


def filter_scorable_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep snapshots with a fetch time, date and price, and rename their columns for scoring."""
    return (
        filter_timestamped_snapshots(snapshots)
        .selectExpr(
            "symbol",
            "fetched_at",
            "snapshot_date AS prediction_date",
            "close_price AS actual_close",
        )
        .filter("prediction_date IS NOT NULL AND actual_close IS NOT NULL")
    )


def score_snapshots(snapshots: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Score each :func:`filter_scorable_snapshots` row against its day's latest forecast, if any."""
    return snapshots.join(forecasts, list(FORECAST_KEY)).select(
        "symbol",
        "fetched_at",
        "prediction_date",
        "day_ahead",
        _round_to_cents("predicted_close"),
        "actual_close",
        *_validation_columns(F.col("actual_close")),
    )
