"""Refresh between nightly builds: load new snapshots and rebuild only their downstream models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tickloom.forecasting.validation import find_changed_actuals
from tickloom.ingest.loads import load_snapshots
from tickloom.plans.build import build, require_built
from tickloom.sinks.warehouse import Warehouse
from tickloom.sources.inputs import InputSource


def refresh_forecast(
    inputs: InputSource, warehouse: Warehouse, load_time: datetime, build_time: datetime
) -> DataFrame:
    """Append the landed snapshots, then rebuild and test the intraday fact and forecast tables.

    The daily fact table is reused without a rebuild. Returns the forecasts with a new actual.
    """
    require_built(warehouse, "daily_fact", "forecast")
    previous_df = warehouse.read("forecast")
    load_snapshots(inputs, warehouse, load_time)
    result = build(
        warehouse, warehouse, build_time, select=["intraday_fact", "forecast"]
    )
    return find_changed_actuals(previous_df, result.models["forecast"])
