"""Persisted SCD Type 2 histories, updated incrementally on each run."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.errors import DataQualityError
from tickloom.functions.clock import as_utc
from tickloom.operators.versions import (
    get_initial_changes,
    get_incremental_changes,
    update_state,
    build_state,
    find_invalid_versions,
    build_versions,
)
from tickloom.sinks.table import Table
from tickloom.sinks.warehouse import Warehouse
from tickloom.sources.schemas import DAILY_KEY, FORECAST_KEY, SNAPSHOT_KEY

log = logging.getLogger(__name__)

# Changes are sorted as full rows. For the widest table (forecast), this many rows take 200 MB.
CHANGES_PER_TASK = 500_000


class HistoryConfig(NamedTuple):
    """A model's change log table, version view and key columns.

    ``by_day`` is passed to :meth:`History.record`. It is unset for the forecast, because every row
    without a snapshot changes on every build.
    """

    table: str
    view: str
    key: tuple[str, ...]
    by_day: str | None = None


HISTORY_CONFIGS = {
    "daily_fact": HistoryConfig(
        "daily_changes", "daily_history", DAILY_KEY, "trade_date"
    ),
    "intraday_fact": HistoryConfig(
        "intraday_changes", "intraday_history", SNAPSHOT_KEY, "fetched_at"
    ),
    "forecast": HistoryConfig("forecast_changes", "forecast_history", FORECAST_KEY),
}


@dataclass(frozen=True)
class History:
    """SCD Type 2 history of one table. See :mod:`tickloom.operators.versions` for the rules.

    ``table`` is partitioned by ``run_at``, and its null partition holds the state: one narrow row
    per key. A run reads only that state, so its cost does not grow with the number of runs. Its
    changes, new state and run time are committed atomically, so it is applied exactly once.
    """

    table: Table
    key: Sequence[str]
    updated_at: str = "record_updated_at"
    close_missing: bool = True

    def __post_init__(self) -> None:
        if self.table.dated_by != "run_at":
            raise ValueError("the table of a history must be dated by run_at")

    @classmethod
    def of(cls, warehouse: Warehouse, model: str) -> History:
        return cls(
            warehouse.table(HISTORY_CONFIGS[model].table), HISTORY_CONFIGS[model].key
        )

    def changes(self) -> DataFrame:
        """Return the change log for all applied runs."""
        return self.table.read(self.table.periods() - {None})

    def versions(self) -> DataFrame:
        """Return all versions, with ``version_no``, ``valid_from`` and ``valid_to``.

        By default Spark sorts with a fixed number of shuffle partitions regardless of history size.
        The partition count is instead scaled to the number of changes, read from the file footers.
        """
        spark, changes = self.table.spark, self.changes()
        num_tasks = math.ceil(changes.count() / CHANGES_PER_TASK)
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        if num_tasks > min(shuffle_partitions, spark.sparkContext.defaultParallelism):
            changes = changes.repartition(num_tasks, *self.key)
        return build_versions(changes, self.key)

    def has_seen(self, run_at: datetime) -> bool:
        """Return whether this run or a later one has already been applied."""
        last_run = self.table.notes.get("last_run")
        return last_run is not None and as_utc(run_at) <= datetime.fromisoformat(
            last_run
        )

    def record(
        self, current: DataFrame, run_at: datetime, by_day: str | None = None
    ) -> None:
        """Apply one run, creating the history if needed. ``current`` must have one row per key.

        ``by_day`` optionally names a date or timestamp key column. If set, a first pass over keys
        and update times finds the changed days, and full rows are read and shuffled only for those.
        This is worthwhile for a persisted table in which few days change.
        """
        if self.has_seen(run_at):
            log.info("%s already covers the run of %s", self.table.path, run_at)
            return
        if self.table.exists():
            state = self._state()
            changes = self._next_run(state, current, run_at, by_day)
        else:
            state, changes = None, get_initial_changes(current, self.updated_at, run_at)
        self.table.add_day(
            changes,
            as_utc(run_at).date(),
            undated=lambda written_changes: update_state(
                state, written_changes, self.key, self.updated_at
            ),
            notes={"last_run": as_utc(run_at).isoformat(), "has_state": True},
        )

    def catch_up(
        self, runs: Iterable[datetime], get_run_rows: Callable[[datetime], DataFrame]
    ) -> None:
        """Apply pending runs in chronological order."""
        for run_at in sorted(runs):
            if not self.has_seen(run_at):
                self.record(get_run_rows(run_at), run_at)

    def require_sound(self) -> None:
        """Raise ``DataQualityError`` if a key has overlapping versions or was opened twice."""
        if violation := find_invalid_versions(self.versions(), self.key).first():
            raise DataQualityError(
                f"{self.table.path} is not a sound history: {violation}"
            )

    def _state(self) -> DataFrame:
        """Read the state, first building and persisting it if missing (e.g. after a bulk build)."""
        if not self.table.notes.get("has_state"):
            changes = self.changes()
            state = build_state(changes, self.key, self.updated_at)
            metadata = self.table.notes | {"has_state": True}
            self.table.replace(
                changes.unionByName(state, allowMissingColumns=True), metadata
            )
        return self.table.read({None})

    def _next_run(
        self, state: DataFrame, current: DataFrame, run_at: datetime, by_day: str | None
    ) -> DataFrame:
        def detect_changes(key_filter: Column) -> DataFrame:
            existing = state.filter(key_filter)
            incoming = current.filter(key_filter)
            return get_incremental_changes(
                existing,
                incoming,
                self.key,
                self.updated_at,
                run_at,
                self.close_missing,
            )

        changes = detect_changes(F.lit(True))
        if by_day:
            day = F.col(by_day).cast("date")
            changed_days = [
                changed_day
                for (changed_day,) in changes.select(day).distinct().collect()
            ]
            # The lower bound is redundant with the IN list, but enables Parquet file skipping.
            changes = detect_changes(
                day.isin(changed_days)
                & (F.col(by_day) >= min(changed_days, default=date.max))
            )
        # Rebalance to avoid writing one small file per join task when few keys change.
        return changes.hint("rebalance", *self.key)
