"""Process snapshot deletion requests.

One receipt is written per request before any rows are deleted. Receipts act as tombstones: batch
and streaming loads exclude matching snapshots, so a purge is permanent even though the fetch
remains in the landing folder. The next build removes a purged snapshot from the intraday fact
table and closes its version in the history table. The snapshot remains in the files of earlier
table versions until they are expired.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import timestamp
from tickloom.ingest.landing import get_or_create_raw_table
from tickloom.operators.keyed import null_safe_left_join, skew_join
from tickloom.sinks.merge import read_unconsumed_rows
from tickloom.sinks.table import Table
from tickloom.sinks.warehouse import Warehouse
from tickloom.sources.inputs import InputSource
from tickloom.sources.schemas import SNAPSHOT_KEY

_KEY = list(SNAPSHOT_KEY)


def purge_snapshots(
    inputs: InputSource, warehouse: Warehouse, now: datetime
) -> DataFrame:
    """Delete the snapshots that are due for purging from ``raw_intraday``, including duplicates.

    Only affected partitions are rewritten, and a retry is a no-op. Returns all receipts, with
    their ``outcome`` (``deleted`` or ``not_stored``) and ``rows_deleted``, plus the requests that
    are still ``pending``.
    """
    table = get_or_create_raw_table(inputs, warehouse, "raw_intraday")
    receipts = warehouse.table("purge_receipts")
    requests = inputs.read_or_empty("snapshot_purges")
    if receipts.exists():
        requests = requests.join(receipts.read(), "purge_id", "left_anti")
    is_due = F.col("purged_at") <= timestamp(now)
    _write_receipts(requests.filter(is_due), table, receipts)
    _apply_deletes(receipts, table)
    pending = requests.filter(~is_due).selectExpr(
        "*", "'pending' AS outcome", "0L AS rows_deleted"
    )
    return receipts.read().unionByName(pending)


def exclude_purged(snapshots: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Filter out snapshots with a purge receipt, reading only the matching receipt partitions."""
    receipts = warehouse.table("purge_receipts")
    if not receipts.exists():
        return snapshots
    purged_keys = receipts.read(receipts.periods_of(snapshots)).select(_KEY).distinct()
    return snapshots.join(purged_keys, _KEY, "left_anti").select(*snapshots.columns)


def _write_receipts(due_requests: DataFrame, table: Table, receipts: Table) -> None:
    partitions = table.periods_of(due_requests)
    if receipts.exists() and not partitions:
        return
    row_counts = table.read(partitions).groupBy(_KEY).agg(F.count("*").alias("copies"))
    joined = null_safe_left_join(
        due_requests, row_counts.join(due_requests.select(_KEY).distinct(), _KEY), _KEY
    )
    outcome = (
        F.when(F.col("copies") > 0, "deleted").otherwise("not_stored").alias("outcome")
    )
    rows_deleted = F.zeroifnull("copies").alias("rows_deleted")
    receipts.append(joined.select(*due_requests.columns, outcome, rows_deleted))


def _apply_deletes(receipts: Table, table: Table) -> None:
    """Apply the deletes for all unprocessed receipts, including those from an interrupted run."""
    unprocessed, checkpoint = read_unconsumed_rows(receipts, table)
    if checkpoint.items() <= table.notes.items():
        return
    keys_to_delete = unprocessed.filter("rows_deleted > 0").select(_KEY).distinct()
    partitions = table.periods_of(keys_to_delete)
    remaining_rows = skew_join(
        table.read(partitions), keys_to_delete, _KEY, "left_anti"
    )
    table.replace_periods(remaining_rows, partitions, checkpoint)
