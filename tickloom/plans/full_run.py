"""The end-to-end pipeline, from landed API responses to tested models and their history tables.

Every step is idempotent, so an interrupted run can safely be restarted.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import datetime
from functools import partial

from tickloom.errors import EmptyBatchError
from tickloom.history.store import HISTORY_CONFIGS, History
from tickloom.ingest import loads
from tickloom.ingest.landing import get_or_create_raw_table
from tickloom.models.intraday import distinct_snapshots
from tickloom.plans.build import BuildResult, check_models, materialize
from tickloom.quality.freshness import source_freshness
from tickloom.quality.results import CheckResults
from tickloom.quality.suites import source_test_results
from tickloom.runtime import run_concurrently
from tickloom.sinks.warehouse import Warehouse
from tickloom.sources.inputs import InputSource, TableSource

log = logging.getLogger(__name__)

_LOADS = {
    "raw_daily": loads.load_daily_bars,
    "raw_sentiment": loads.load_sentiment,
    "raw_intraday": loads.load_snapshots,
}


def load_feeds(
    inputs: InputSource,
    warehouse: Warehouse,
    load_time: datetime,
    tables: Collection[str] = tuple(_LOADS),
) -> None:
    """Run the scheduled raw table loads. An empty batch in one feed does not block the others."""

    def load_table(name: str) -> None:
        try:
            _LOADS[name](inputs, warehouse, load_time)
        except EmptyBatchError as error:
            log.warning("%s stays as it is: %s", name, error)
            get_or_create_raw_table(inputs, warehouse, name)

    run_concurrently(warehouse.spark, *(partial(load_table, name) for name in tables))


def record_histories(
    warehouse: Warehouse,
    run_at: datetime,
    models: Collection[str] = tuple(HISTORY_CONFIGS),
) -> None:
    """Update the history of the fact and forecast tables, deduplicating intraday snapshots."""

    def record_history(model: str) -> None:
        df = warehouse.read(model)
        current_df = distinct_snapshots(df) if model == "intraday_fact" else df
        History.of(warehouse, model).record(
            current_df, run_at, HISTORY_CONFIGS[model].by_day
        )

    run_concurrently(
        warehouse.spark, *(partial(record_history, model) for model in models)
    )


def check_sources(
    raw_source: TableSource, warehouse: Warehouse, checked_at: datetime
) -> CheckResults:
    """Run the tests for the raw tables and add the results to ``source_tests``."""
    return CheckResults.of(source_test_results(raw_source)).store(
        warehouse.table("source_tests"), checked_at
    )


def check_freshness(
    raw_source: TableSource, warehouse: Warehouse, checked_at: datetime
) -> CheckResults:
    """Check the freshness of the raw tables and add the results to ``source_freshness``."""
    return CheckResults.of(source_freshness(raw_source, checked_at)).store(
        warehouse.table("source_freshness"), checked_at
    )


def run_all(
    inputs: InputSource, warehouse: Warehouse, load_time: datetime, build_time: datetime
) -> BuildResult:
    """Load, check, build and update history. Fetch and test failures are recorded, not raised."""
    load_feeds(inputs, warehouse, load_time)
    models, *_ = run_concurrently(
        warehouse.spark,
        lambda: materialize(warehouse, warehouse, build_time),
        lambda: check_sources(warehouse, warehouse, build_time),
        lambda: check_freshness(warehouse, warehouse, build_time),
    )
    test_results, _ = run_concurrently(
        warehouse.spark,
        lambda: check_models(models, warehouse, build_time),
        lambda: record_histories(warehouse, build_time),
    )
    return BuildResult(models, test_results)
