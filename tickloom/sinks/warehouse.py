"""Storage locations and partitioning of the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.runtime import new_temp_path
from tickloom.sinks.table import Table

# Layer -> table -> partition column. Tables that are only overwritten or read in full are
# unpartitioned. This includes the fact tables: they are written without a shuffle, so their files
# keep the raw tables' date clustering, and Parquet statistics allow data skipping by date.
LAYOUT: dict[str, dict[str, str | None]] = {
    "raw": {
        "raw_daily": "trade_date",
        "raw_sentiment": None,
        "raw_intraday": "fetched_at",
        "closing_snapshots": "snapshot_date",
        "purge_receipts": "fetched_at",
    },
    "quarantine": {
        "rejected_daily": "fetched_at",
        "rejected_sentiment": "fetched_at",
        "rejected_snapshot": "fetched_at",
        "rejected_fetches": None,
        "unreadable_lines": None,
        "bad_daily_rows": None,
        "bad_snapshot_rows": None,
    },
    "analytics": {
        "daily_fact": None,
        "intraday_fact": None,
        "forecast": None,
        "previous_forecast": None,
        "restated_forecasts": None,
        "dashboard_kpis": None,
        "dashboard_ranges": None,
    },
    "published": {
        "published_daily_fact": None,
        "published_intraday_fact": None,
        "published_forecast": None,
    },
    "history": {
        "daily_changes": "run_at",
        "intraday_changes": "run_at",
        "forecast_changes": "run_at",
        "bar_history": None,
    },
    "quality": {
        "source_tests": None,
        "model_tests": None,
        "source_freshness": None,
        "symbol_gate": None,
    },
    "learned": {
        "next_day_return_model": None,
        "next_day_range_model": None,
        "day_direction_model": None,
        "interval_calibration": None,
        "regime_model": None,
        "snapshot_profile": None,
    },
    "live": {
        "answers": "answered_at",
        "waiting_answers": "answered_at",
        "unusable_answers": "answered_at",
        "unique_snapshots": "fetched_at",
        "latest_snapshots": "snapshot_date",
        "standing_forecasts": "prediction_date",
        "unrounded_forecast": "prediction_date",
        "scored_snapshots": "fetched_at",
        "ticks": "received_at",
        "late_ticks": "traded_at",
        "missed_ticks": "traded_at",
        "bar_parts": "slot_start",
        "bar_corrections": "slot_start",
        "closed_bars": "slot_start",
        "pressure_changes": "fetched_at",
        "pressure_changes_links": "fetched_at",
        "feed_outages": "silent_until",
        "feed_outages_links": "fetched_at",
    },
}

# Tables queried by a single lookup column. Sorting by it enables Parquet page skipping.
SORT_COLUMNS = {
    "forecast": "prediction_date",
    "published_forecast": "prediction_date",
    "waiting_answers": "fetch_id",
}

TABLE_NAMES = tuple(name for tables in LAYOUT.values() for name in tables)


class Warehouse:
    """The tables stored under one root folder.

    ``grain`` is the partition granularity of date-partitioned tables, and so the smallest unit a
    merge rewrites. Use ``month`` when daily partitions would produce small files.
    """

    def __init__(self, spark: SparkSession, root: str, grain: str = "day") -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.grain = grain

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse for a one-off job in the cluster's shared checkpoint folder.

        Tables are partitioned by month, so writes avoid the shuffle needed for daily partitions.
        """
        return cls(spark, new_temp_path(spark), grain="month")

    def table(
        self, name: str, grain: str | None = None, dated_by: str | None = None
    ) -> Table:
        """Return a table. ``dated_by`` enables partition overwrites on an unpartitioned one."""
        for layer, tables in LAYOUT.items():
            if name in tables:
                path = f"{self.root}/{layer}/{name}"
                dated_by = tables[name] or dated_by
                return Table(
                    self.spark,
                    path,
                    dated_by,
                    grain or self.grain,
                    SORT_COLUMNS.get(name),
                )
        raise KeyError(f"no table is called {name!r}")

    def aligned_tables(self, base_name: str, *other_names: str) -> list[Table]:
        """Return tables whose partitions must align; all are created with the first one's grain."""
        base_table = self.table(base_name)
        return [
            base_table,
            *(self.table(name, base_table.grain) for name in other_names),
        ]

    def has(self, name: str) -> bool:
        return name in TABLE_NAMES and self.table(name).exists()

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def stored_tables(self) -> dict[str, Table]:
        """Return the existing tables, keyed by name."""
        tables = {name: self.table(name) for name in TABLE_NAMES}
        return {name: table for name, table in tables.items() if table.exists()}

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location."""
        return f"{self.root}/checkpoints/{stream_name}"

    def stream_output(self, stream_name: str) -> str:
        """Return the output path of a stream that uses Spark's built-in exactly-once file sink."""
        return f"{self.root}/live/{stream_name}"
