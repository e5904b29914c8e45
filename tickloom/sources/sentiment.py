"""Parse sentiment readings from the sentiment index API's responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import SECONDS_PER_DAY, epoch_to_date
from tickloom.functions.payloads import rejection_reason, with_json_body

# Responses list readings newest first. Numbers may be quoted, so all fields are read as strings.
_RESPONSE_SCHEMA = "struct<data:array<struct<value:string,value_classification:string,timestamp:string>>>"


def _parse_epoch_seconds(item: Column) -> Column:
    return item["timestamp"].try_cast("bigint")


def _parse_date(item: Column) -> Column:
    return epoch_to_date(_parse_epoch_seconds(item), SECONDS_PER_DAY)


def _parse_score(item: Column) -> Column:
    return item["value"].try_cast("int")


def parse_scheduled_readings(fetches: DataFrame) -> DataFrame:
    """Return one row per scheduled response, with the reading for the requested date.

    If the API has not published that date yet, its latest reading is assigned to the requested
    date and flagged ``is_fallback``. An unparseable timestamp listed before the match invalidates
    the response, because it could have been the match. An invalid response gets a rejection
    ``reason`` and keeps its raw ``content``.
    """
    items = F.col("body.data")
    item = F.col("item")
    match_position = F.col("found_at")
    is_match_or_invalid = F.transform(
        items,
        lambda reading: _parse_epoch_seconds(reading).isNull()
        | (_parse_date(reading) == F.col("run_date")),
    )
    reason = rejection_reason(
        items, _parse_epoch_seconds(item).isNotNull() & _parse_score(item).isNotNull()
    )
    return (
        with_json_body(fetches.filter("fetch_kind = 'scheduled'"), _RESPONSE_SCHEMA)
        .withColumn("found_at", F.array_position(is_match_or_invalid, True).cast("int"))
        .withColumn("item", F.get(items, F.greatest(match_position - 1, F.lit(0))))
        .select(
            "fetch_id",
            F.col("run_date").alias("trade_date"),
            _parse_score(item).alias("fng_value"),
            item["value_classification"].alias("fng_label"),
            "fetched_at",
            (match_position == 0).alias("is_fallback"),
            reason.alias("reason"),
            F.when(reason.isNotNull(), F.col("payload")).alias("content"),
        )
    )


def parse_backfill_readings(fetches: DataFrame) -> DataFrame:
    """Return every valid reading in the backfill responses, dated by its own timestamp."""
    item = F.col("item")
    return (
        with_json_body(fetches.filter("fetch_kind = 'backfill'"), _RESPONSE_SCHEMA)
        .select(
            "fetch_id",
            "fetched_at",
            F.posexplode_outer("body.data").alias("position", "item"),
        )
        .select(
            "fetch_id",
            _parse_date(item).alias("trade_date"),
            _parse_score(item).alias("fng_value"),
            item["value_classification"].alias("fng_label"),
            "fetched_at",
            F.lit(False).alias("is_fallback"),
            "position",
        )
        .dropna(subset=["trade_date", "fng_value"])
    )
