"""Parse daily bars from raw fetches."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import round_half_away
from tickloom.sources.schemas import PRICE_COLUMNS

PRICE_DECIMALS = 2


def _is_complete(bar: Column) -> Column:
    required_fields = ("bar_date", *PRICE_COLUMNS, "volume")
    return reduce(operator.and_, (bar[field].isNotNull() for field in required_fields))


def _bar_values() -> list[Column]:
    prices = [
        round_half_away(F.col(f"bar.{name}"), PRICE_DECIMALS).alias(name)
        for name in PRICE_COLUMNS
    ]
    return [*prices, F.col("bar.volume")]


def parse_scheduled_bars(fetches: DataFrame) -> DataFrame:
    """Return one row per scheduled fetch: its first complete bar, assigned to the requested date.

    A fetch with no complete bar gets a rejection ``reason`` and keeps its raw ``content`` instead.
    """
    bars = F.col("bars")
    is_invalid = F.col("bar").isNull()
    return (
        fetches.filter(F.col("fetch_kind") == "scheduled")
        .withColumn("bar", F.get(F.filter(bars, _is_complete), 0))
        .select(
            "fetch_id",
            "symbol",
            F.col("run_date").alias("trade_date"),
            *_bar_values(),
            "fetched_at",
            F.when(bars.isNull() | (F.size(bars) == 0), "empty")
            .when(is_invalid, "bad_value")
            .alias("reason"),
            F.when(is_invalid, F.to_json(bars)).alias("content"),
        )
    )


def parse_backfill_bars(fetches: DataFrame) -> DataFrame:
    """Return the complete bars of each backfill fetch dated within ``[run_date, end_date)``."""
    day = F.col("bar.bar_date")
    in_requested_range = (day >= F.col("run_date")) & (day < F.col("end_date"))
    return (
        fetches.filter(F.col("fetch_kind") == "backfill")
        .select("*", F.posexplode("bars").alias("position", "bar"))
        .filter(_is_complete(F.col("bar")) & in_requested_range)
        .select(
            "fetch_id",
            "symbol",
            day.alias("trade_date"),
            *_bar_values(),
            "fetched_at",
            "position",
        )
    )
