"""Backfill history tables by replaying past runs on the data available at each run time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.errors import EmptyBatchError
from tickloom.functions.clock import MIN_TIMESTAMP, timestamp
from tickloom.history.store import History
from tickloom.models.catalog import DerivedModels
from tickloom.models.daily import clean_daily, clean_sentiment, daily_fact
from tickloom.models.intraday import distinct_snapshots, intraday_fact
from tickloom.operators.versions import (
    get_all_changes,
    collect_run_times,
    build_versions,
)
from tickloom.runtime import cached
from tickloom.sinks.warehouse import Warehouse
from tickloom.sources.inputs import TableSource
from tickloom.sources.schemas import DAILY_KEY, PRICE_COLUMNS, SNAPSHOT_KEY


@dataclass(frozen=True)
class AsOfInputs:
    """Point-in-time view of the raw tables that excludes rows loaded after ``moment``."""

    raw: TableSource
    moment: datetime

    def has(self, name: str) -> bool:
        return self.raw.has(name)

    def read(self, name: str) -> DataFrame:
        inserted_at = F.col("inserted_at")
        return self.raw.read(name).filter(
            inserted_at.isNull() | (inserted_at <= timestamp(self.moment))
        )


def build_extracted_facts(inputs: TableSource) -> DataFrame:
    """Build the daily fact as of each run in ``daily_extracts``, identified by ``extracted_at``."""
    bars = clean_daily(inputs.read("daily_extracts"), "extracted_at")
    return daily_fact(
        bars, clean_sentiment(inputs.read("raw_sentiment")), known_at="extracted_at"
    )


def build_daily_versions(inputs: TableSource) -> DataFrame:
    """Compute the same history as :func:`replay_daily_runs` in one pass, without persisting it."""
    changes = get_all_changes(
        build_extracted_facts(inputs), DAILY_KEY, "record_updated_at", "extracted_at"
    )
    return build_versions(changes, DAILY_KEY)


def replay_daily_runs(inputs: TableSource, warehouse: Warehouse) -> DataFrame:
    """Apply pending extracted runs to the daily history and validate the result."""
    runs = collect_run_times(inputs.read("daily_extracts"), "extracted_at")
    if not runs:
        raise EmptyBatchError("daily_extracts holds no run")
    facts = build_extracted_facts(inputs)

    def get_run_rows(run_at: datetime) -> DataFrame:
        return facts.filter(F.col("extracted_at") == timestamp(run_at)).drop(
            "extracted_at"
        )

    history = History.of(warehouse, "daily_fact")
    history.catch_up(runs, get_run_rows)
    history.require_sound()
    return history.versions()


def replay_intraday_runs(
    inputs: TableSource, warehouse: Warehouse, runs: Sequence[datetime]
) -> DataFrame:
    """Apply runs to the intraday history, each using the snapshots loaded and not yet purged."""
    purges = (
        inputs.read("snapshot_purges")
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.min("purged_at").alias("purged_at"))
    )
    # Cache the snapshots partitioned and sorted by key to avoid a shuffle and sort in every run.
    snapshots = (
        distinct_snapshots(inputs.read("raw_intraday"))
        .join(purges, list(SNAPSHOT_KEY), "left")
        .sortWithinPartitions(*SNAPSHOT_KEY)
    )
    facts = intraday_fact(snapshots)

    def get_run_rows(run_at: datetime) -> DataFrame:
        run_ts = timestamp(run_at)
        purged_at = F.col("purged_at")
        is_visible = (F.col("record_updated_at") <= run_ts) & (
            purged_at.isNull() | (purged_at > run_ts)
        )
        return facts.filter(is_visible).drop("purged_at")

    history = History.of(warehouse, "intraday_fact")
    with cached(snapshots, keep_partitioning=True):
        history.catch_up(runs, get_run_rows)
    return history.versions()


def build_forecast_as_of(raw: TableSource, run_at: datetime) -> DataFrame:
    """Build the forecast table as of ``run_at``, using only the data loaded by that time."""
    return DerivedModels(AsOfInputs(raw, run_at), build_time=run_at).read("forecast")


def replay_forecast_runs(
    raw: TableSource, warehouse: Warehouse, runs: Sequence[datetime]
) -> DataFrame:
    """Apply runs to the forecast history, rebuilding the forecast for each run."""
    history = History.of(warehouse, "forecast")
    history.catch_up(runs, lambda run_at: build_forecast_as_of(raw, run_at))
    return history.versions()


def rebuild_bar_history(inputs: TableSource, warehouse: Warehouse) -> DataFrame:
    """Overwrite ``bar_history`` with the versions from all extracted runs, in one pass.

    A corrected bar keeps its load time, so the daily history misses it. This history is versioned
    by fetch time instead, which a correction does update.
    """
    updated_at = F.coalesce("fetched_at", timestamp(MIN_TIMESTAMP)).alias("updated_at")
    bars = inputs.read("daily_extracts").select(
        "extracted_at", *DAILY_KEY, *PRICE_COLUMNS, "volume", updated_at
    )
    changes = get_all_changes(bars, DAILY_KEY, "updated_at", "extracted_at")
    return warehouse.table("bar_history").replace(build_versions(changes, DAILY_KEY))
