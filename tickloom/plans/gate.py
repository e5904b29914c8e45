"""Per-symbol quality gate: invalid rows block publishing only for the affected symbol."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.forecasting.validation import build_validated_forecast
from tickloom.models.catalog import DerivedModels
from tickloom.operators.keyed import skew_join
from tickloom.quality.faults import find_invalid_bars, find_invalid_snapshots
from tickloom.runtime import run_concurrently, union_all
from tickloom.sinks.warehouse import Warehouse
from tickloom.sources.inputs import TableSource


def _status(invalid_count: Column) -> Column:
    return (
        F.when(invalid_count.isNull(), "absent")
        .when(invalid_count > 0, "blocked")
        .otherwise("published")
    )


def _evaluate_symbols(
    raw_source: TableSource, invalid_bars_df: DataFrame, invalid_snapshots_df: DataFrame
) -> DataFrame:
    """Return each symbol's invalid row count per price feed and publish status per table."""
    # A symbol's sum is null if it has no rows in a feed, and 0 if all of its rows are valid.
    counts_df = union_all(
        [
            raw_source.read("raw_daily").selectExpr("symbol", "0 AS bars"),
            invalid_bars_df.selectExpr("symbol", "1 AS bars"),
            raw_source.read("raw_intraday").selectExpr("symbol", "0 AS snapshots"),
            invalid_snapshots_df.selectExpr("symbol", "copies AS snapshots"),
        ],
        fill_missing=True,
    )
    invalid_bar_count = F.sum("bars")
    invalid_snapshot_count = F.sum("snapshots")
    return counts_df.groupBy("symbol").agg(
        F.zeroifnull(invalid_bar_count).alias("bad_daily_rows"),
        F.zeroifnull(invalid_snapshot_count).alias("bad_snapshot_rows"),
        _status(invalid_bar_count).alias("daily_status"),
        _status(invalid_snapshot_count).alias("intraday_status"),
        _status(invalid_bar_count + F.zeroifnull(invalid_snapshot_count)).alias(
            "forecast_status"
        ),
    )


def publish_valid_symbols(
    raw_source: TableSource, warehouse: Warehouse, build_time: datetime
) -> DataFrame:
    """Quarantine invalid rows, replace the ``published_`` tables and return each symbol's status.

    Sentiment is shared by all symbols, so invalid sentiment rows never block publishing.
    """
    spark = warehouse.spark
    models = DerivedModels(raw_source)

    def replace_table(name: str, df: DataFrame) -> DataFrame:
        return warehouse.table(name).replace(df)

    invalid_dfs = run_concurrently(
        spark,
        lambda: replace_table(
            "bad_daily_rows", find_invalid_bars(raw_source.read("raw_daily"))
        ),
        lambda: replace_table(
            "bad_snapshot_rows", find_invalid_snapshots(raw_source.read("raw_intraday"))
        ),
    )
    status_df = replace_table(
        "symbol_gate", _evaluate_symbols(raw_source, *invalid_dfs)
    )

    def get_valid_symbols(status_col: str) -> DataFrame:
        return status_df.filter(F.col(status_col) == "published").select("symbol")

    def publish_daily() -> DataFrame:
        fact_df = models.read("daily_fact").join(
            get_valid_symbols("daily_status"), "symbol", "left_semi"
        )
        return replace_table("published_daily_fact", fact_df)

    def publish_intraday() -> DataFrame:
        symbols_df = get_valid_symbols("intraday_status")
        fact_df = skew_join(
            models.read("intraday_fact"), symbols_df, ["symbol"], "left_semi"
        )
        return replace_table("published_intraday_fact", fact_df)

    daily_df, intraday_df = run_concurrently(spark, publish_daily, publish_intraday)
    forecast_input_df = daily_df.join(
        get_valid_symbols("forecast_status"), "symbol", "left_semi"
    )
    forecast_df = replace_table(
        "published_forecast",
        build_validated_forecast(forecast_input_df, intraday_df, build_time),
    )
    counts_df = forecast_df.groupBy("symbol").agg(F.count("*").alias("forecast_rows"))
    return status_df.join(counts_df, "symbol", "left").fillna(0, ["forecast_rows"])
