"""Build entry points. Each reads an input folder and writes its tables to a scratch warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.models.catalog import STORED_MODELS
from tickloom.moments import BUILD_TIME, LOAD_TIME, REBUILD_TIME
from tickloom.plans.build import build, materialize, register_view
from tickloom.plans.full_run import run_all
from tickloom.plans.gate import publish_valid_symbols
from tickloom.plans.refresh import refresh_forecast
from tickloom.plans.revisions import backfill_and_build, restate_forecasts
from tickloom.sinks.warehouse import Warehouse
from tickloom.sources.inputs import InputSource


def clean_daily_view(spark: SparkSession, folder: str) -> DataFrame:
    """Register the ``clean_daily`` view, which isolates models from raw column names and types.

    The view is not materialized and does not filter or correct any bars.
    """
    return register_view(InputSource(spark, folder), "clean_daily")


def clean_sentiment_view(spark: SparkSession, folder: str) -> DataFrame:
    """Register the ``clean_sentiment`` view, which standardizes sentiment column names and types.

    The view is not materialized. Invalid scores and labels are left for the data tests to detect.
    """
    return register_view(InputSource(spark, folder), "clean_sentiment")


def build_daily_fact(
    spark: SparkSession, folder: str, build_time: datetime = BUILD_TIME
) -> DataFrame:
    """Materialize and test the daily fact table: each bar with its sentiment, return and range.

    The return is relative to the open and the range to the low; both are unrounded fractions.
    ``record_updated_at`` is the later of the bar and sentiment load times, and drives history
    versioning.
    """
    result = build(
        InputSource(spark, folder), Warehouse.scratch(spark), build_time, ["daily_fact"]
    )
    return result.models["daily_fact"]


def build_intraday_fact(
    spark: SparkSession, folder: str, build_time: datetime = BUILD_TIME
) -> DataFrame:
    """Materialize and test the intraday fact table.

    Each timestamped snapshot is enriched with its price change and buy pressure. Return and
    volatility are percentages of the day's open. Duplicate snapshots are retained so that the
    uniqueness test can report them.
    """
    result = build(
        InputSource(spark, folder),
        Warehouse.scratch(spark),
        build_time,
        ["intraday_fact"],
    )
    return result.models["intraday_fact"]


def build_forecast_validation(
    spark: SparkSession, folder: str, build_time: datetime = BUILD_TIME
) -> DataFrame:
    """Materialize and test both fact tables, then the forecasts with their observed errors.

    Each close is compounded for one to five days at the mean return of the previous seven records.
    Each target date keeps the forecast with the latest base date, which is validated against the
    target date's last snapshot if one exists.
    """
    result = build(
        InputSource(spark, folder), Warehouse.scratch(spark), build_time, STORED_MODELS
    )
    return result.models["forecast"]


def build_all_models(
    spark: SparkSession, folder: str, build_time: datetime = BUILD_TIME
) -> DataFrame:
    """Build and test the two views and three tables in dependency order.

    Returns each model's row count, symbol count, date range and number of failed tests.
    """
    return build(
        InputSource(spark, folder), Warehouse.scratch(spark), build_time
    ).summary()


def refresh_forecast_branch(
    spark: SparkSession,
    folder: str,
    load_time: datetime = LOAD_TIME,
    build_time: datetime = REBUILD_TIME,
) -> DataFrame:
    """Run a nightly build, then load landed snapshots and rebuild only their downstream models.

    Returns the forecasts now validated against a different snapshot, with their previous status.
    """
    inputs = InputSource(spark, folder)
    warehouse = Warehouse.scratch(spark)
    materialize(inputs, warehouse, BUILD_TIME, STORED_MODELS)
    return refresh_forecast(inputs, warehouse, load_time, build_time)


def run_landing_to_forecast(
    spark: SparkSession,
    folder: str,
    load_time: datetime = LOAD_TIME,
    build_time: datetime = REBUILD_TIME,
) -> DataFrame:
    """Run the full nightly pipeline: the three loads, all checks, all models and their histories.

    Failed fetches and tests are recorded without aborting the run. Returns the forecast table.
    """
    result = run_all(
        InputSource(spark, folder), Warehouse.scratch(spark), load_time, build_time
    )
    return result.models["forecast"]


def restate_corrected_forecasts(
    spark: SparkSession,
    folder: str,
    load_time: datetime = LOAD_TIME,
    build_time: datetime = REBUILD_TIME,
) -> DataFrame:
    """Run a nightly build, load new and corrected bars and sentiment, and rebuild downstream models.

    Returns each published forecast with a change of type ``added``, ``removed``, ``rebased``,
    ``repriced`` or ``sentiment``, with its old and new values, so that consumers can be notified.
    """
    inputs = InputSource(spark, folder)
    warehouse = Warehouse.scratch(spark)
    materialize(inputs, warehouse, BUILD_TIME, STORED_MODELS)
    return restate_forecasts(inputs, warehouse, load_time, build_time)


def run_backfill_to_forecast(
    spark: SparkSession,
    folder: str,
    load_time: datetime = LOAD_TIME,
    build_time: datetime = REBUILD_TIME,
) -> DataFrame:
    """Backfill bars, sentiment and end-of-day snapshots, then rebuild to validate past forecasts.

    Returns the forecast table with the source of each actual and each row's previous status.
    """
    return backfill_and_build(
        InputSource(spark, folder), Warehouse.scratch(spark), load_time, build_time
    )


def quality_gate_by_symbol(
    spark: SparkSession, folder: str, build_time: datetime = BUILD_TIME
) -> DataFrame:
    """Publish facts and forecasts only for symbols whose inputs pass validation.

    Invalid rows are quarantined. Returns each symbol's invalid row count and whether each of its
    tables is ``published``, ``blocked`` or ``absent``.
    """
    return publish_valid_symbols(
        InputSource(spark, folder), Warehouse.scratch(spark), build_time
    )
