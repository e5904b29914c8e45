"""Quarantine and reliability metrics for all scheduled fetches, used to monitor the collectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import slot_start
from tickloom.functions.numeric import is_true
from tickloom.operators.keyed import null_safe_left_join
from tickloom.runtime import cached, union_all
from tickloom.sinks.warehouse import Warehouse
from tickloom.sources.daily_bars import parse_scheduled_bars
from tickloom.sources.inputs import InputSource
from tickloom.sources.sentiment import parse_scheduled_readings
from tickloom.sources.snapshots import parse_scheduled_snapshots

# Fetches that share this key are attempts at the same request.
_REQUEST_KEY = ("feed", "symbol", "asked_for")

# Maximum number of times each feed's collector retries a failed request.
MAX_RETRIES = {"daily": 2, "sentiment": 3, "snapshot": 2}


def _union_fetch_attempts(inputs: InputSource) -> DataFrame:
    """Union the scheduled fetches of all feeds into a common schema."""

    def normalize_feed(
        feed: str, parsed: DataFrame, symbol: Column, requested_period: Column
    ) -> DataFrame:
        return parsed.select(
            F.lit(feed).alias("feed"),
            "fetch_id",
            symbol.alias("symbol"),
            "fetched_at",
            requested_period.alias("asked_for"),
            F.lit(MAX_RETRIES[feed]).alias("retries_allowed"),
            "reason",
            "content",
        )

    read = inputs.read_or_empty
    symbol = F.col("symbol")
    null_symbol = F.lit(None).cast("string")
    day = F.col("trade_date").cast("timestamp_ntz")
    hour = slot_start(F.col("fetched_at"), 1)
    snapshots = parse_scheduled_snapshots(read("kline_fetches"), read("cap_fetches"))
    return union_all(
        [
            normalize_feed(
                "daily", parse_scheduled_bars(read("daily_fetches")), symbol, day
            ),
            normalize_feed(
                "sentiment",
                parse_scheduled_readings(read("sentiment_fetches")),
                null_symbol,
                day,
            ),
            normalize_feed("snapshot", snapshots, symbol, hour),
        ]
    )


def quarantine_fetches(inputs: InputSource, warehouse: Warehouse) -> DataFrame:
    """Overwrite ``rejected_fetches`` with each failed fetch, its reason and its raw content.

    ``recovered`` indicates whether a later attempt at the same request succeeded.
    """
    with cached(_union_fetch_attempts(inputs)) as attempts:
        successes = (
            attempts.filter("reason IS NULL")
            .groupBy(*_REQUEST_KEY)
            .agg(F.max("fetched_at").alias("last_success_at"))
        )
        failures = attempts.filter("reason IS NOT NULL").dropDuplicates(
            ["feed", "fetch_id"]
        )
        rejected = null_safe_left_join(failures, successes, _REQUEST_KEY).select(
            "feed",
            "fetch_id",
            "symbol",
            "fetched_at",
            "reason",
            is_true(F.col("last_success_at") > F.col("fetched_at")).alias("recovered"),
            "content",
        )
        return warehouse.table("rejected_fetches").replace(rejected)


def summarize_fetch_reliability(inputs: InputSource) -> DataFrame:
    """Count requests, attempts and request outcomes per feed and requested date.

    A request is ``served_at_once`` if its first attempt, ordered by time and then ID, succeeded,
    regardless of later attempts. Otherwise it is ``served_after_failures`` or ``unserved``.
    Unserved requests that are ``out_of_retries`` will not be retried and need a backfill.
    """
    attempt_count, first_attempt, first_success = map(
        F.col, ("tries", "first_try", "first_success")
    )
    sort_key = F.struct("fetched_at", "fetch_id")
    is_unserved = first_success.isNull()
    return (
        _union_fetch_attempts(inputs)
        .select(*_REQUEST_KEY, "retries_allowed", "fetched_at", "fetch_id", "reason")
        .distinct()
        .groupBy(*_REQUEST_KEY, "retries_allowed")
        .agg(
            F.count("*").alias("tries"),
            F.min(sort_key).alias("first_try"),
            F.min(F.when(F.isnull("reason"), sort_key)).alias("first_success"),
        )
        .groupBy("feed", F.col("asked_for").cast("date").alias("request_date"))
        .agg(
            F.count("*").alias("requests"),
            F.sum(attempt_count).alias("attempts"),
            F.count_if(first_success == first_attempt).alias("served_at_once"),
            F.count_if(first_success > first_attempt).alias("served_after_failures"),
            F.count_if(is_unserved).alias("unserved"),
            F.count_if(is_unserved & (attempt_count > F.col("retries_allowed"))).alias(
                "out_of_retries"
            ),
        )
    )
