"""Jobs that train a model, save it to the warehouse and run batch scoring.

Pass ``retrain=False`` to skip training and score new days with the saved model.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tickloom.learning import anomalies, day_direction, intervals, next_day, regimes
from tickloom.learning.linear import LinearModel
from tickloom.sinks.warehouse import Warehouse
from tickloom.sources.inputs import TableSource


def next_day_return(
    models: TableSource, warehouse: Warehouse, cutoff: date, retrain: bool = True
) -> DataFrame:
    """Predict next-day closes from ``cutoff`` onward."""
    daily = models.read("daily_fact")
    table = warehouse.table("next_day_return_model")
    if retrain:
        next_day.train_return_model(daily, cutoff).save(table)
    return next_day.predict_closes(daily, LinearModel.load(table), cutoff)


def next_day_range(
    models: TableSource, warehouse: Warehouse, cutoff: date, retrain: bool = True
) -> DataFrame:
    """Predict next-day price ranges from ``cutoff`` onward."""
    daily = models.read("daily_fact")
    table = warehouse.table("next_day_range_model")
    if retrain:
        next_day.train_range_model(daily, cutoff).save(table)
    return next_day.predict_ranges(daily, LinearModel.load(table), cutoff)


def forecast_intervals(
    models: TableSource, warehouse: Warehouse, cutoff: date, retrain: bool = True
) -> DataFrame:
    """Return baseline forecasts with prediction intervals from ``cutoff`` onward."""
    daily = models.read("daily_fact")
    table = warehouse.table("interval_calibration")
    if retrain:
        table.replace(intervals.calibrate_intervals(daily, cutoff))
    return intervals.predict_intervals(daily, table.read(), cutoff)


def noon_direction(
    models: TableSource, warehouse: Warehouse, cutoff: date, retrain: bool = True
) -> DataFrame:
    """Predict each day's probability of closing up from ``cutoff`` onward."""
    snapshots = models.read("raw_intraday")
    daily = models.read("clean_daily")
    table = warehouse.table("day_direction_model")
    if retrain:
        day_direction.train_direction_model(snapshots, daily, cutoff).save(table)
    return day_direction.predict_directions(
        snapshots, daily, LinearModel.load(table), cutoff
    )


def market_regimes(
    models: TableSource, warehouse: Warehouse, retrain: bool = True
) -> DataFrame:
    """Assign a market regime to each day."""
    daily = models.read("daily_fact")
    table = warehouse.table("regime_model")
    if retrain:
        regimes.train_regimes(daily).save(table)
    return regimes.assign_regimes(daily, regimes.RegimeModel.load(table))


def snapshot_anomalies(
    models: TableSource, warehouse: Warehouse, retrain: bool = True
) -> DataFrame:
    """Compute anomaly scores for every snapshot."""
    snapshots = models.read("raw_intraday")
    table = warehouse.table("snapshot_profile")
    if retrain:
        table.replace(anomalies.fit_profile(snapshots))
    return anomalies.score_anomalies(snapshots, table.read())
