"""Jobs that revise historical data: bar and sentiment corrections, and backfills.

Both jobs report their changes to the forecast. Each first saves a copy of the existing forecast,
once per job and build time, so that a restarted run reports the same changes.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.forecasting.validation import RESTATEMENT_COLUMNS, find_restatements
from tickloom.functions.clock import as_utc
from tickloom.ingest import loads
from tickloom.ingest.landing import RAW_TABLES, get_or_create_raw_table
from tickloom.models.catalog import STORED_MODELS, DerivedModels
from tickloom.plans.build import build, require_built
from tickloom.plans.full_run import load_feeds
from tickloom.runtime import run_concurrently
from tickloom.sinks.warehouse import Warehouse
from tickloom.sources.inputs import InputSource
from tickloom.sources.schemas import FORECAST_KEY

_BACKFILLS = (
    loads.load_daily_backfill,
    loads.load_sentiment_backfill,
    loads.load_end_of_day_snapshots,
)


def restate_forecasts(
    inputs: InputSource, warehouse: Warehouse, load_time: datetime, build_time: datetime
) -> DataFrame:
    """Merge landed bars and sentiment, then rebuild and test the daily fact and forecast tables.

    The intraday fact table is reused without a rebuild. Overwrites ``restated_forecasts`` with the
    added, removed and changed forecasts, and returns them.
    """
    require_built(warehouse, "intraday_fact", "forecast")
    previous_df = _previous_forecast(warehouse, "restate", build_time)
    load_feeds(inputs, warehouse, load_time, ["raw_daily", "raw_sentiment"])
    current_df = build(
        warehouse, warehouse, build_time, ["daily_fact", "forecast"]
    ).models["forecast"]
    return warehouse.table("restated_forecasts").replace(
        find_restatements(previous_df, current_df)
    )


def backfill_and_build(
    inputs: InputSource, warehouse: Warehouse, load_time: datetime, build_time: datetime
) -> DataFrame:
    """Load the three backfills, then build and test both fact tables and the forecast.

    Returns the forecast with ``previous_status`` and ``actual_source`` columns. ``actual_source``
    is ``backfill`` or ``poll``, or null if the row has no actual.
    """
    spark = warehouse.spark
    run_concurrently(
        spark,
        *(
            partial(get_or_create_raw_table, inputs, warehouse, name)
            for name in RAW_TABLES
        ),
    )
    previous_df = _previous_forecast(warehouse, "backfill", build_time)
    run_concurrently(
        spark, *(partial(load, inputs, warehouse, load_time) for load in _BACKFILLS)
    )
    models = build(warehouse, warehouse, build_time, STORED_MODELS).models

    join_keys = list(FORECAST_KEY)
    previous_status_df = previous_df.select(
        *join_keys, F.col("validation_status").alias("previous_status")
    )
    backfilled_df = (
        models["intraday_fact"]
        .filter("is_backfill")
        .selectExpr(
            "symbol", "snapshot_date AS prediction_date", "fetched_at AS backfilled_at"
        )
    )
    actual_fetched_at = F.col("actual_fetched_at")
    is_backfill = actual_fetched_at == F.col("backfilled_at")
    actual_source = F.when(is_backfill, "backfill").when(
        actual_fetched_at.isNotNull(), "poll"
    )
    return (
        models["forecast"]
        .join(backfilled_df, join_keys, "left")
        .join(previous_status_df, join_keys, "left")
        .select(
            *models["forecast"].columns,
            actual_source.alias("actual_source"),
            "previous_status",
        )
    )


def _previous_forecast(
    warehouse: Warehouse, job: str, build_time: datetime
) -> DataFrame:
    """Return the forecast from before this run's first attempt, saving a copy for restarts.

    If no forecast is stored, it is derived from the raw tables.
    """
    table = warehouse.table("previous_forecast")
    run_metadata = {"job": job, "build_time": as_utc(build_time).isoformat()}
    if table.notes != run_metadata:
        models = (
            warehouse
            if warehouse.has("forecast")
            else DerivedModels(warehouse, build_time)
        )
        forecast_df = models.read("forecast").select(
            *FORECAST_KEY, *RESTATEMENT_COLUMNS, "validation_status"
        )
        table.replace(forecast_df, run_metadata)
    return table.read()
