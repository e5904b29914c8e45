"""Baseline forecast that compounds the closing price by the trailing mean return.

Inputs use the column names of the daily fact table. Windows are partitioned by symbol, and each
symbol has at most one row per calendar day, so partition size is bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.market import compound, classify_direction
from tickloom.functions.numeric import round_half_away

WINDOW_RECORDS = 7
HORIZON_DAYS = 5


def symbol_date_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("trade_date")


def records(daily: DataFrame) -> DataFrame:
    """Keep rows with a non-null return, so row-based windows skip date gaps and invalid bars."""
    return daily.filter("day_return_pct IS NOT NULL")


def trailing_mean(size: int = WINDOW_RECORDS) -> Column:
    """Compute the mean return of the previous ``size`` records, or null if there are too few."""
    mean_return = F.avg("day_return_pct").over(
        symbol_date_window().rowsBetween(-size, -1)
    )
    return F.when(F.row_number().over(symbol_date_window()) > size, mean_return)


def close_days_later(days: int) -> Column:
    """Return the symbol's close exactly ``days`` calendar days later, or null if it is missing."""
    date_window = Window.partitionBy("symbol").orderBy(F.unix_date("trade_date"))
    return F.max("close_price_usd").over(date_window.rangeBetween(days, days))


def with_trailing_returns(daily: DataFrame, size: int = WINDOW_RECORDS) -> DataFrame:
    """Return each record with its row number, trailing mean return and window start date."""
    row_number = F.row_number().over(symbol_date_window())
    return records(daily).select(
        "symbol",
        "trade_date",
        row_number.cast("bigint").alias("record_no"),
        F.col("day_return_pct").alias("day_return"),
        trailing_mean(size).alias(f"avg_return_{size}"),
        F.lag("trade_date", size).over(symbol_date_window()).alias("window_start"),
        (row_number > size).alias("is_base"),
    )


def get_base_records(daily: DataFrame, size: int = WINDOW_RECORDS) -> DataFrame:
    """Return the base records (forecast origins) with ``mean_return`` and ``days_to_next_base``."""
    days_to_next = F.datediff(
        F.lead("trade_date").over(symbol_date_window()), "trade_date"
    )
    return (
        records(daily)
        .withColumns(
            {"mean_return": trailing_mean(size), "days_to_next_base": days_to_next}
        )
        .filter("mean_return IS NOT NULL")
        .withColumnsRenamed(
            {"trade_date": "base_date", "close_price_usd": "base_close"}
        )
    )


def project_forecasts(
    base_df: DataFrame, days: Column | int = HORIZON_DAYS
) -> DataFrame:
    """Generate unrounded forecasts for the ``days`` calendar days after each base date."""
    day_ahead = F.col("day_ahead")
    mean_return = F.col("mean_return")
    day_offsets = F.explode(F.sequence(F.lit(1), F.lit(days))).alias("day_ahead")
    return base_df.select("*", day_offsets).withColumns(
        {
            "prediction_date": F.date_add("base_date", day_ahead),
            "predicted_close": compound(F.col("base_close"), mean_return, day_ahead),
            "predicted_direction": classify_direction(mean_return, 0),
        }
    )


def get_latest_forecasts(daily: DataFrame) -> DataFrame:
    """Return the latest unrounded forecast for each symbol and target date.

    Each base record is projected no further than the next base date. Superseded forecasts are
    never generated, which avoids a second shuffle to deduplicate them.
    """
    return project_forecasts(
        get_base_records(daily), F.least("days_to_next_base", F.lit(HORIZON_DAYS))
    )


def get_all_forecasts(daily: DataFrame) -> DataFrame:
    """Return all forecasts for every base date; ``is_latest`` flags those not superseded."""
    max_latest_horizon = F.coalesce("days_to_next_base", F.lit(HORIZON_DAYS))
    return project_forecasts(get_base_records(daily)).select(
        "symbol",
        "base_date",
        "day_ahead",
        "prediction_date",
        "base_close",
        round_half_away(F.col("predicted_close"), 2).alias("predicted_close"),
        "predicted_direction",
        (F.col("day_ahead") <= max_latest_horizon).alias("is_latest"),
    )


def summarize_revisions(daily: DataFrame) -> DataFrame:
    """Summarize forecast revisions across base dates for each symbol and target date."""
    group_keys = ["symbol", "prediction_date"]
    prev_direction = F.lag("predicted_direction").over(
        Window.partitionBy(*group_keys).orderBy("base_date")
    )
    return (
        project_forecasts(get_base_records(daily))
        .withColumn("flipped", F.col("predicted_direction") != prev_direction)
        .groupBy(*group_keys)
        .agg(
            F.count("*").cast("int").alias("forecasts"),
            F.min("base_date").alias("first_base_date"),
            F.min_by("predicted_close", "base_date").alias("first_forecast"),
            F.max("base_date").alias("last_base_date"),
            F.max_by("predicted_close", "base_date").alias("last_forecast"),
            F.min("predicted_close").alias("lowest_forecast"),
            F.max("predicted_close").alias("highest_forecast"),
            F.count_if("flipped").cast("int").alias("direction_flips"),
        )
    )
