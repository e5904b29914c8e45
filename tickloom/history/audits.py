"""Audit queries over the SCD Type 2 history tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.forecasting.validation import find_changed_actuals
from tickloom.models.daily import USD_PRICES
from tickloom.operators.point_in_time import point_in_time_join, get_versions_as_of
from tickloom.operators.versions import classify_rows
from tickloom.sources.schemas import DAILY_KEY, PRICE_COLUMNS


def facts_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the daily fact versions that were valid at ``as_of``."""
    return get_versions_as_of(versions, as_of).select(
        *DAILY_KEY,
        "version_no",
        "close_price_usd",
        "volume",
        "fear_greed_value",
        "fear_greed_label",
        "day_return_pct",
        "valid_from",
        "valid_to",
    )


def market_as_of(
    forecasts: DataFrame, snapshots: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the forecast and snapshot summary for each symbol and day at ``as_of``.

    Forecasts are not recomputed, so one may reference a snapshot that had already been purged.
    """
    forecast = get_versions_as_of(forecasts, as_of).select(
        "symbol",
        F.col("prediction_date").alias("market_date"),
        "version_no",
        "base_date",
        "predicted_close",
        "actual_realtime_close",
        "actual_fetched_at",
        "error_pct",
        "validation_status",
        "valid_from",
        "valid_to",
    )
    snapshot_summary = (
        get_versions_as_of(snapshots, as_of)
        .filter("snapshot_date IS NOT NULL")
        .groupBy("symbol", F.col("snapshot_date").alias("market_date"))
        .agg(
            F.count("*").alias("snapshots"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.max_by("close_price", "fetched_at").alias("last_close"),
            F.max_by("buy_pressure_level", "fetched_at").alias(
                "last_buy_pressure_level"
            ),
        )
    )
    return forecast.join(snapshot_summary, ["symbol", "market_date"], "full").fillna(
        0, ["snapshots"]
    )


def lookup_versions_as_of(versions: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the version valid at each lookup's ``as_of`` time, or the reason none matched."""
    candidate_versions = versions.select(
        *DAILY_KEY,
        "version_no",
        "close_price_usd",
        "fear_greed_value",
        "valid_from",
        "valid_to",
    )
    return point_in_time_join(lookups, candidate_versions, DAILY_KEY, "as_of")


def count_changes_by_run(facts: DataFrame) -> DataFrame:
    """Count keys by change type for each run in the extracted daily facts."""
    change = F.col("change")
    change_kinds = ("new", "changed", "unchanged", "returned")
    # This unpartitioned window is applied after aggregation, so it only processes one row per run.
    run_window = Window.orderBy("run_at")
    retained_keys = F.col("changed_keys") + F.col("unchanged_keys")
    new_versions = F.col("open_versions") - F.col("unchanged_keys")
    return (
        classify_rows(facts, DAILY_KEY, "record_updated_at", "extracted_at")
        .groupBy(F.col("extracted_at").alias("run_at"))
        .agg(
            *(
                F.count_if(change == kind).alias(f"{kind}_keys")
                for kind in change_kinds
            ),
            F.count("*").alias("open_versions"),
        )
        .select(
            "run_at",
            *(f"{kind}_keys" for kind in change_kinds),
            (F.lag("open_versions", default=0).over(run_window) - retained_keys).alias(
                "deleted_keys"
            ),
            "open_versions",
            F.sum(new_versions).over(run_window).alias("total_versions"),
        )
    )


def find_missed_corrections(versions: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the raw ``bars`` whose prices or volume differ from their open version.

    Changes are detected by load time, which a correction does not update, so it creates no version.
    """
    open_versions = versions.filter("valid_to IS NULL").selectExpr(
        *DAILY_KEY,
        "version_no",
        *USD_PRICES,
        "CAST(volume AS bigint) AS history_volume",
    )
    column_pairs = zip(
        (*USD_PRICES, "history_volume"), (*PRICE_COLUMNS, "volume"), strict=True
    )
    change_flags = [
        (~F.col(old).eqNullSafe(F.col(new))).cast("int") for old, new in column_pairs
    ]
    return (
        open_versions.join(bars, list(DAILY_KEY))
        .select(
            *DAILY_KEY,
            "version_no",
            sum(change_flags).alias("fields_changed"),
            F.col("close_price_usd").alias("history_close"),
            F.col("close_price").alias("current_close"),
            "history_volume",
            F.col("volume").alias("current_volume"),
            F.col("fetched_at").alias("current_fetched_at"),
        )
        .filter("fields_changed > 0")
    )


def find_missed_validations(versions: DataFrame, forecast: DataFrame) -> DataFrame:
    """Return forecasts validated against a different snapshot than their open version records.

    A forecast without a snapshot is versioned by its build time. A late-arriving snapshot, fetched
    before that build but loaded after it, has an older timestamp and creates no version.
    """
    changed = find_changed_actuals(versions.filter("valid_to IS NULL"), forecast)
    return changed.withColumnRenamed("previous_status", "history_status")
