"""Nightly pipeline: load daily bars, then sentiment for the dates with at least one bar."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.ingest.loads import load_daily_bars, merge_sentiment_fetches
from tickloom.runtime import create_literal_df
from tickloom.sinks.warehouse import Warehouse
from tickloom.sources.daily_bars import parse_scheduled_bars
from tickloom.sources.inputs import InputSource
from tickloom.sources.sentiment import parse_scheduled_readings


def _count_bar_outcomes(fetches: DataFrame) -> DataFrame:
    """Count the loaded and failed symbols for each requested date."""
    succeeded = F.col("succeeded")
    return (
        parse_scheduled_bars(fetches)
        .groupBy("trade_date", "symbol")
        .agg(F.bool_or(F.col("reason").isNull()).alias("succeeded"))
        .groupBy("trade_date")
        .agg(
            F.count_if(succeeded).alias("symbols_loaded"),
            F.count_if(~succeeded).alias("symbols_failed"),
        )
    )


def load_nightly(
    inputs: InputSource, warehouse: Warehouse, load_time: datetime
) -> DataFrame:
    """Run the bar and sentiment loads and return their status for each requested date.

    Bars are committed before the sentiment load starts, so a sentiment failure cannot undo them.
    """
    load_daily_bars(inputs, warehouse, load_time)
    bar_counts = _count_bar_outcomes(inputs.read("daily_fetches"))
    # Only one row per calendar day and used twice, so collect it to avoid rescanning the fetches.
    outcomes = create_literal_df(inputs.spark, bar_counts.collect(), bar_counts.schema)

    sentiment_fetches = inputs.read_or_empty("sentiment_fetches")
    loaded_dates = outcomes.filter("symbols_loaded > 0").selectExpr(
        "trade_date AS run_date"
    )
    triggered_fetches = sentiment_fetches.join(loaded_dates, "run_date", "left_semi")
    sentiment = merge_sentiment_fetches(triggered_fetches, inputs, warehouse, load_time)

    sentiment_outcomes = (
        parse_scheduled_readings(sentiment_fetches)
        .groupBy("trade_date")
        .agg(F.bool_or(F.col("reason").isNull()).alias("usable"))
    )
    status = (
        F.when(F.col("symbols_loaded") == 0, "not_triggered")
        .when(F.col("usable"), "loaded")
        .when(~F.col("usable"), "failed")
        .otherwise("missing")
    )
    return (
        outcomes.join(sentiment_outcomes, "trade_date", "full")
        .fillna(0, ["symbols_loaded", "symbols_failed"])
        .join(sentiment.select("trade_date", "fng_value"), "trade_date", "left")
        .select(
            F.col("trade_date").alias("run_date"),
            "symbols_loaded",
            "symbols_failed",
            status.alias("sentiment_status"),
            "fng_value",
        )
    )
