"""Ingestion entry points. Each reads an input folder and writes to a scratch warehouse."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.ingest import loads
from tickloom.ingest.nightly import load_nightly
from tickloom.ingest.purges import purge_snapshots
from tickloom.ingest.rejects import summarize_fetch_reliability, quarantine_fetches
from tickloom.moments import BUILD_TIME, LOAD_TIME
from tickloom.sinks.warehouse import Warehouse
from tickloom.sources.inputs import InputSource

Load = Callable[[InputSource, Warehouse, datetime], DataFrame]


def _run_load(
    load: Load, spark: SparkSession, folder: str, load_time: datetime
) -> DataFrame:
    return load(InputSource(spark, folder), Warehouse.scratch(spark), load_time)


def ingest_daily_bars(
    spark: SparkSession, folder: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Upsert scheduled fetches into the daily table, so that a retry corrects that day's row.

    Takes the first complete bar of each fetch, rounded to cents and keyed by the requested date.
    The latest fetch per symbol and date is used; existing rows keep their ``inserted_at``. Returns
    the full table, with ``merge_action`` indicating whether a row was inserted, updated or kept.
    """
    return _run_load(loads.load_daily_bars, spark, folder, load_time).drop("fetch_id")


def ingest_sentiment(
    spark: SparkSession, folder: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Upsert scheduled sentiment index responses into the sentiment table.

    Takes each response's reading for the requested date, or falls back to its latest reading and
    sets ``is_fallback``. The latest valid fetch per date is used. Returns the full table with each
    row's ``merge_action``.
    """
    return _run_load(loads.load_sentiment, spark, folder, load_time).drop("fetch_id")


def ingest_snapshots(
    spark: SparkSession, folder: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Append a typed snapshot for each scheduled poll of the exchange, and return the new rows.

    A poll is valid only if both its bar and its market cap can be parsed. Retries are stored as
    separate snapshots, but redelivered responses are deduplicated.
    """
    inserted = _run_load(loads.load_snapshots, spark, folder, load_time).drop(
        "is_backfill"
    )
    return inserted.select(
        "fetch_id", *(name for name in inserted.columns if name != "fetch_id")
    )


def ingest_daily_then_sentiment(
    spark: SparkSession, folder: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Run the nightly pipeline: load bars, then sentiment for the dates with at least one bar.

    Returns one row per requested date with the loaded and failed symbol counts, the sentiment
    status (``loaded``, ``failed``, ``missing`` or ``not_triggered``) and the stored score.
    """
    return _run_load(load_nightly, spark, folder, load_time)


def backfill_daily_bars(
    spark: SparkSession, folder: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Upsert historical bars from backfill fetches into the daily table.

    Every complete bar within its fetch's requested range is keyed by its own date. Returns the
    inserted and updated rows, each with the previously stored close.
    """
    return (
        _run_load(loads.load_daily_backfill, spark, folder, load_time)
        .filter("merge_action != 'kept'")
        .withColumnRenamed("previous_close_price", "previous_close")
        .drop("fetch_id")
    )


def backfill_sentiment(
    spark: SparkSession, folder: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Upsert historical readings from backfill fetches into the sentiment table.

    Every parseable reading is keyed by its own date. Returns the full table with each row's
    ``merge_action``.
    """
    return _run_load(loads.load_sentiment_backfill, spark, folder, load_time).drop(
        "is_fallback", "fetch_id"
    )


def backfill_snapshots(
    spark: SparkSession, folder: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Backfill one end-of-day snapshot per symbol and date for the period before polling began.

    Days without a parseable market cap are kept, with a null market cap.
    """
    snapshots = _run_load(loads.load_snapshot_backfill, spark, folder, load_time)
    return snapshots.drop("fetched_at", "inserted_at", "merge_action")


def ingest_rejected_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine every scheduled fetch that cannot be loaded, together with its raw content.

    ``reason`` is ``http``, ``malformed``, ``empty``, ``bad_value`` or ``no_market_cap``, and
    ``recovered`` indicates whether a later attempt at the same request succeeded.
    """
    return quarantine_fetches(
        InputSource(spark, folder), Warehouse.scratch(spark)
    ).drop("content")


def report_fetch_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Count the requests per feed and day that succeeded immediately, after retries, or never.

    Use it to identify flaky services and check whether the collectors' retry limits are sufficient.
    """
    return summarize_fetch_reliability(InputSource(spark, folder))


def apply_snapshot_purges(
    spark: SparkSession, folder: str, as_of: datetime = BUILD_TIME
) -> DataFrame:
    """Delete the stored snapshots that are due for purging, writing one receipt per request.

    The receipts are persisted and prevent later loads from reinserting those snapshots.
    """
    return _run_load(purge_snapshots, spark, folder, as_of)
