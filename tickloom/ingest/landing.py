"""Shared ingestion helpers: empty-batch checks, raw table upserts and quarantine of failed fetches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.errors import EmptyBatchError
from tickloom.functions.clock import timestamp
from tickloom.runtime import cached, run_concurrently
from tickloom.sinks.merge import append_new, merge
from tickloom.sinks.table import Table
from tickloom.sinks.warehouse import Warehouse
from tickloom.sources.inputs import InputSource

# Load metadata columns added to each raw table. They are null in the table's seed rows.
_LOAD_COLUMNS = {
    "raw_daily": {"fetch_id": "bigint"},
    "raw_sentiment": {"is_fallback": "boolean", "fetch_id": "bigint"},
    "raw_intraday": {"fetch_id": "bigint", "is_backfill": "boolean"},
}
RAW_TABLES = tuple(_LOAD_COLUMNS)

_QUARANTINE_TABLES = {
    "raw_daily": "rejected_daily",
    "raw_sentiment": "rejected_sentiment",
    "raw_intraday": "rejected_snapshot",
}


def require_scheduled_fetches(inputs: InputSource, name: str) -> DataFrame:
    """Return a price feed's scheduled fetches. Raise if there are none, as markets never close."""
    fetches = inputs.read_or_empty(name).filter("fetch_kind = 'scheduled'")
    if fetches.isEmpty():
        raise EmptyBatchError(f"{inputs.folder} holds no scheduled fetch in {name}")
    return fetches


def get_or_create_raw_table(
    inputs: InputSource,
    warehouse: Warehouse,
    name: str,
    choose: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Table:
    """Return a raw table, seeding it if missing with the input rows selected by ``choose``."""
    table = warehouse.table(name)
    if not table.exists():
        null_columns = {
            column: F.lit(None).cast(dtype)
            for column, dtype in _LOAD_COLUMNS[name].items()
        }
        table.replace(choose(inputs.read_or_empty(name)).withColumns(null_columns))
    return table


def upsert_fetched_rows(
    table: Table,
    updates: DataFrame,
    key: Sequence[str],
    load_time: datetime,
    remember: Sequence[str] = (),
) -> DataFrame:
    """Upsert fetched rows into a raw table, preserving each key's original ``inserted_at``.

    Fetched rows take precedence over seed rows. Among fetches, the latest ``fetched_at`` wins
    regardless of load order, with ties broken by highest ``fetch_id``, then lowest ``position``.
    """
    return merge(
        table,
        updates.withColumn("inserted_at", timestamp(load_time)),
        key,
        [F.col("fetch_id").isNotNull(), "fetched_at", "fetch_id"],
        tie_break=[-F.col("position")] if "position" in updates.columns else [],
        keep=["inserted_at"],
        remember=remember,
    )


@contextmanager
def stage_fetches(
    parsed: DataFrame, inputs: InputSource, warehouse: Warehouse, name: str
) -> Iterator[tuple[Table, DataFrame]]:
    """Quarantine rejected fetches, then yield the raw table and the valid fetches.

    ``parsed`` is cached for the duration of the ``with`` block, so fetches are parsed only once.
    """
    id_columns = [
        column
        for column in ("fetch_id", "symbol", "fetched_at")
        if column in parsed.columns
    ]
    rejected = parsed.filter("reason IS NOT NULL").select(
        *id_columns, "reason", "content"
    )
    with cached(parsed):
        table, _ = run_concurrently(
            parsed.sparkSession,
            lambda: get_or_create_raw_table(inputs, warehouse, name),
            lambda: append_new(
                warehouse.table(_QUARANTINE_TABLES[name]), rejected, ["fetch_id"]
            ),
        )
        yield table, parsed.filter("reason IS NULL").drop("reason", "content")
