"""Predefined history jobs and audit queries over an input folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.history import audits, replay
from tickloom.moments import AUDIT_TIME, FORECAST_RUNS, MARKET_AUDIT_TIME, NIGHTLY_RUNS
from tickloom.operators.point_in_time import get_versions_as_of
from tickloom.runtime import run_concurrently
from tickloom.sinks.warehouse import Warehouse
from tickloom.sources.inputs import InputSource
from tickloom.sources.schemas import DAILY_KEY, PRICE_COLUMNS


def snapshot_daily_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily fact history by replaying the extracted runs in order.

    Each run uses its own extract of the bars and the sentiment loaded by its run time. A reload or
    late-arriving sentiment opens a new version. Keys missing from a run are closed and may reappear
    later. Returns all versions.
    """
    versions = replay.replay_daily_runs(
        InputSource(spark, folder), Warehouse.scratch(spark)
    )
    return versions.drop("first_seen_at")


def snapshot_intraday_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the intraday fact history so that purged snapshots remain auditable.

    Snapshots are immutable, so each has one version. It is opened by the first nightly run after
    the snapshot is loaded, and closed by the first run after it is purged.
    """
    inputs = InputSource(spark, folder)
    warehouse = Warehouse.scratch(spark)
    versions = replay.replay_intraday_runs(inputs, warehouse, NIGHTLY_RUNS)
    return versions.drop("version_no")


def snapshot_forecast_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the forecast history from nightly rebuilds, each using the data loaded by its run time.

    A forecast without a snapshot is stamped with the build time, so every run creates a new
    version. A validated forecast gets a new version only when a later snapshot arrives.
    """
    inputs = InputSource(spark, folder)
    warehouse = Warehouse.scratch(spark)
    versions = replay.replay_forecast_runs(inputs, warehouse, FORECAST_RUNS)
    return versions.drop("first_seen_at")


def history_rebuild_by_fetch_time(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the full history of the extracted bars in one pass, for any number of runs.

    Rows are versioned by fetch time rather than load time, so price corrections are captured.
    """
    return replay.rebuild_bar_history(
        InputSource(spark, folder), Warehouse.scratch(spark)
    ).select(
        *DAILY_KEY,
        "version_no",
        *PRICE_COLUMNS,
        "volume",
        "updated_at",
        "valid_from",
        "valid_to",
    )


def history_as_of(
    spark: SparkSession, folder: str, moment: datetime = AUDIT_TIME
) -> DataFrame:
    """Return the daily fact as of ``moment``.

    Reproduces what a report would have shown at that time. Keys that did not exist yet or were
    deleted as of that time are excluded.
    """
    return audits.facts_as_of(
        replay.build_daily_versions(InputSource(spark, folder)), moment
    )


def history_market_as_of(
    spark: SparkSession,
    folder: str,
    moment: datetime = MARKET_AUDIT_TIME,
    only: str | None = None,
) -> DataFrame:
    """Return the forecast and snapshot summary for each symbol and day as of ``moment``.

    If ``only`` is ``daily_fact``, ``intraday_fact`` or ``forecast``, return that model's versions
    valid at ``moment`` instead.
    """
    inputs = InputSource(spark, folder)
    warehouse = Warehouse.scratch(spark)
    replays = {
        "daily_fact": lambda: replay.replay_daily_runs(inputs, warehouse),
        "intraday_fact": lambda: replay.replay_intraday_runs(
            inputs, warehouse, NIGHTLY_RUNS
        ),
        "forecast": lambda: replay.replay_forecast_runs(
            inputs, warehouse, FORECAST_RUNS
        ),
    }
    if only:
        return get_versions_as_of(replays[only](), moment)
    forecasts, snapshots = run_concurrently(
        spark, replays["forecast"], replays["intraday_fact"]
    )
    return audits.market_as_of(forecasts, snapshots, moment)


def history_point_in_time_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the daily fact version for each requested symbol, date and as-of time.

    Returns one row per lookup. Its ``outcome`` is ``found``, ``not_yet``, ``deleted``,
    ``unknown_key`` or, if the date or time is missing, ``invalid``.
    """
    inputs = InputSource(spark, folder)
    return audits.lookup_versions_as_of(
        replay.build_daily_versions(inputs), inputs.read("history_lookups")
    )


def history_run_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize daily history changes per nightly run, to detect large data losses or reloads.

    Each row has the run's new, changed, unchanged, returned and deleted key counts, plus the number
    of open and total versions after the run.
    """
    return audits.count_changes_by_run(
        replay.build_extracted_facts(InputSource(spark, folder))
    )


def history_missed_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return bars from the latest run whose corrections are missing from the daily history.

    A correction does not update the load time, so it creates no version. The result has the
    historical and current close and volume, and the number of OHLCV fields that differ.
    """
    inputs = InputSource(spark, folder)
    extracts = inputs.read("daily_extracts")
    latest_extract = extracts.filter(
        F.col("extracted_at") == extracts.agg(F.max("extracted_at")).scalar()
    )
    return audits.find_missed_corrections(
        replay.build_daily_versions(inputs), latest_extract
    )


def history_missed_validations(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecasts from the latest build whose snapshot is missing from the forecast history.

    This happens when a snapshot is loaded one nightly run late. Accuracy metrics computed from the
    history omit these rows.
    """
    inputs = InputSource(spark, folder)
    versions = replay.replay_forecast_runs(
        inputs, Warehouse.scratch(spark), FORECAST_RUNS
    )
    return audits.find_missed_validations(
        versions, replay.build_forecast_as_of(inputs, FORECAST_RUNS[-1])
    )
