"""Idempotent appends and upserts by key.

These writes scan only the period partitions affected by the batch, so cost scales with batch size
rather than table size. This requires the key to determine a row's date. The batch is evaluated
twice, once to find the partitions and once to write, so cache it if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.keyed import deduplicate_by_key, get_top_per_key, upsert
from tickloom.sinks.table import Period, Table


def find_new_rows(table: Table, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return deduplicated rows whose keys are not yet in a date-partitioned table.

    Rows with the same key must be exact duplicates with a non-null timestamp. Matching keys can
    then only fall within the batch's time range in each partition, so only those ranges are read.
    """
    deduplicated = deduplicate_by_key(df, key_cols)
    if not table.exists():
        return deduplicated
    time_col = table.dated_by
    bounds = (F.min(time_col).cast("string"), F.max(time_col).cast("string"))
    time_ranges = df.groupBy(table.period()).agg(*bounds).collect()
    if not time_ranges:
        return deduplicated
    range_predicate = " OR ".join(
        f"`{time_col}` BETWEEN '{start}' AND '{end}'" for _, start, end in time_ranges
    )
    existing = table.read({period for period, _, _ in time_ranges}).filter(
        range_predicate
    )
    return deduplicated.join(
        existing.select(*key_cols), list(key_cols), "left_anti"
    ).select(*df.columns)


def append_new(table: Table, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Append and return the rows selected by :func:`find_new_rows`."""
    return table.append(find_new_rows(table, df, key_cols))


def read_unconsumed_rows(log: Table, consumer: Table) -> tuple[DataFrame, dict]:
    """Return rows appended to ``log`` since the consumer's last offset, and the new offset metadata.

    Committing that metadata together with the consumer's rows gives exactly-once processing.
    """
    offset_key = f"{log.path.rpartition('/')[2]}_version"
    return log.appended_since(consumer.notes.get(offset_key, 0)), {
        offset_key: log.version
    }


def merge(
    table: Table,
    df: DataFrame,
    key_cols: Sequence[str],
    precedence: Sequence[Column | str],
    *,
    tie_break: Sequence[Column] = (),
    keep: Sequence[str] = (),
    remember: Sequence[str] = (),
    periods: set[Period] | None = None,
    notes: dict | None = None,
) -> DataFrame:
    """Upsert rows by key; see :func:`tickloom.operators.keyed.upsert` for the merge rules.

    Incoming rows are deduplicated by key, keeping the highest ``precedence`` and then the highest
    ``tie_break``, which may reference columns absent from an existing table. Pass ``periods`` if
    the affected partitions are already known, to avoid an extra scan of ``df``.

    Returns the full table after the merge, with each row's ``merge_action`` and the previous
    values of the ``remember`` columns.
    """
    if periods is None:
        periods = table.periods_of(df)
    updates = get_top_per_key(df, key_cols, *precedence, *tie_break)
    existing = table.read(periods) if table.exists() else updates.limit(0)
    merged = upsert(
        existing, updates, key_cols, precedence, keep=keep, remember=remember
    )
    audit_columns = set(merged.columns) - set(existing.columns)
    rewritten = table.replace_periods(merged, periods, notes, audit_columns)
    unchanged = table.read(table.periods() - periods).withColumn(
        "merge_action", F.lit("kept")
    )
    return rewritten.unionByName(unchanged, allowMissingColumns=True)
