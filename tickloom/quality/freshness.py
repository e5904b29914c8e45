"""Source freshness checks based on the age of each feed's latest fetch."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import hours_between, timestamp
from tickloom.runtime import union_all
from tickloom.sources.inputs import TableSource

# (warn, error) thresholds for each raw table, in hours since its latest fetch.
FRESHNESS_LIMITS = {
    "raw_daily": (36, 72),
    "raw_sentiment": (36, 72),
    "raw_intraday": (12, 24),
}


def evaluate_freshness(
    df: DataFrame,
    thresholds: tuple[float, float],
    check_times: Sequence[datetime],
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the freshness status of a table, or of each ``per`` group, at each check time.

    The status is ``error`` if no fetch has been recorded.
    """
    warn_after, error_after = thresholds
    age = F.col("age_hours")
    status = (
        F.when(age <= warn_after, "pass")
        .when(age <= error_after, "warn")
        .otherwise("error")
    )
    checked_at = F.explode(F.array(*map(timestamp, check_times))).alias("checked_at")
    return (
        df.groupBy(*per)
        .agg(F.max("fetched_at").alias("last_fetched_at"))
        .select(*per, checked_at, "last_fetched_at")
        .withColumn(
            "age_hours", hours_between(F.col("last_fetched_at"), F.col("checked_at"))
        )
        .withColumn("status", status)
    )


def _evaluate_tables(
    source: TableSource,
    table_names: Sequence[str],
    check_times: Sequence[datetime],
    per: Sequence[str],
) -> DataFrame:
    return union_all(
        evaluate_freshness(
            source.read(name), FRESHNESS_LIMITS[name], check_times, per
        ).select(F.lit(name).alias("source_table"), "*")
        for name in table_names
    )


def source_freshness(source: TableSource, *check_times: datetime) -> DataFrame:
    """Return the freshness status of each raw table at each check time."""
    return _evaluate_tables(source, list(FRESHNESS_LIMITS), check_times, per=[])


def evaluate_symbol_freshness(source: TableSource, check_time: datetime) -> DataFrame:
    """Return the freshness status of each symbol in both price feeds.

    A table-level check can pass even when an individual symbol is stale.
    """
    return _evaluate_tables(
        source, ["raw_daily", "raw_intraday"], [check_time], ["symbol"]
    ).drop("checked_at")
