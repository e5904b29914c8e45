"""Log, store and enforce the results of data tests and freshness checks."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tickloom.errors import DataQualityError
from tickloom.functions.clock import timestamp
from tickloom.runtime import create_literal_df
from tickloom.sinks.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CheckResults:
    """Collected results with one row per check. The first column names the checked table.

    ``status`` is ``pass``, ``warn``, or a failure: ``fail`` for a test, ``error`` for freshness.
    """

    rows: list[Row]
    frame: DataFrame

    @classmethod
    def of(cls, checks_df: DataFrame) -> CheckResults:
        """Run the checks and log a warning for each one that does not pass."""
        rows = checks_df.collect()
        for row in rows:
            if row["status"] != "pass":
                log.warning(
                    ", ".join(f"{name}={value}" for name, value in row.asDict().items())
                )
        return cls(
            rows, create_literal_df(checks_df.sparkSession, rows, checks_df.schema)
        )

    def failures(self) -> list[Row]:
        return [row for row in self.rows if row["status"] not in ("pass", "warn")]

    def require_pass(self) -> None:
        """Raise ``DataQualityError`` if any test failed or any source is stale."""
        if failures := self.failures():
            raise DataQualityError(f"{len(failures)} of the checks failed")

    def store(self, table: Table, run_at: datetime) -> CheckResults:
        """Upsert the results, replacing existing rows for the same checked table and ``run_at``."""
        results_df = self.frame.withColumn("run_at", timestamp(run_at))
        if table.exists():
            is_checked_table = F.col(results_df.columns[0]).isin(
                {row[0] for row in self.rows}
            )
            is_superseded = is_checked_table & (F.col("run_at") == timestamp(run_at))
            results_df = table.read().filter(~is_superseded).unionByName(results_df)
        table.replace(results_df.coalesce(1))
        return self
