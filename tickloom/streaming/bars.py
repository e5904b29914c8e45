"""Aggregate the tick stream into four-hour bars.

A tick is late if it was received more than a grace period after its slot ended. Lateness depends
only on the tick, not on its micro-batch, so replays and restarts produce the same bars.

Ticks are first deduplicated into the ``ticks`` log table. Downstream tables commit their offset
into that log atomically with their rows, so a failure cannot cause a tick to be counted twice.

Each batch only appends partial bars for its own ticks. These are merged on read, and compacted
once a partition has accumulated many of them.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import SLOT_HOURS, hours_interval, slot_start, timestamp
from tickloom.operators.keyed import get_latest_per_key
from tickloom.runtime import run_concurrently
from tickloom.series.bars import (
    BOUNDARY_TRADE_COLUMNS,
    with_bar_columns,
    aggregate_bars,
    finalize_bars,
    usable_ticks,
)
from tickloom.sinks.merge import append_new, read_unconsumed_rows
from tickloom.sinks.table import Period, Table
from tickloom.sinks.warehouse import Warehouse
from tickloom.streaming.runner import StreamRunner

GRACE_HOURS = 4
SLOT_KEY = ("symbol", "slot_start")

# A partition is compacted once appends have spread it over more than this many folders.
_MOST_PARTS = 100


def build_bars(streams: StreamRunner, corrections: bool = True) -> StreamingQuery:
    """Maintain :func:`four_hour_bars` from on-time ticks and route the rest to ``late_ticks``.

    If ``corrections`` is set, also maintain :func:`corrected_bars`.
    """

    def process_batch(batch_df: DataFrame) -> None:
        tick_log, parts, late_table, corrections_table = (
            streams.warehouse.aligned_tables(
                "ticks", "bar_parts", "late_ticks", "bar_corrections"
            )
        )
        append_new(tick_log, batch_df, ["symbol", "tick_id"])
        run_concurrently(
            batch_df.sparkSession,
            lambda: _append_partial_bars(tick_log, parts),
            lambda: _append_late_ticks(tick_log, late_table),
        )
        if corrections:
            _append_corrected_bars(tick_log, parts, late_table, corrections_table)

    deadline = slot_start(F.col("traded_at")) + hours_interval(SLOT_HOURS + GRACE_HOURS)
    ticks = usable_ticks(streams.inputs.stream("trade_ticks"))
    flagged_ticks = ticks.withColumn("is_late", F.col("received_at") > deadline)
    return streams.for_each_batch("build_bars", flagged_ticks, process_batch)


def four_hour_bars(
    warehouse: Warehouse, periods: Collection[Period] | None = None
) -> DataFrame:
    """Return one bar per symbol and slot from on-time ticks, optionally limited to ``periods``."""
    return _folded(warehouse.table("bar_parts").read(periods)).drop(
        *BOUNDARY_TRADE_COLUMNS
    )


def corrected_bars(warehouse: Warehouse) -> DataFrame:
    """Return the complete bar and late-tick totals for each symbol and slot with a late tick."""
    return _get_latest_corrections(warehouse.read("bar_corrections"))


def _with_slot_bar_columns(ticks: DataFrame) -> DataFrame:
    return with_bar_columns(ticks).withColumn(
        "slot_start", slot_start(F.col("traded_at"))
    )


def _folded(parts: DataFrame) -> DataFrame:
    return finalize_bars(
        aggregate_bars(parts, *SLOT_KEY), *SLOT_KEY, *BOUNDARY_TRADE_COLUMNS
    )


def _get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction per key; each has more trades than the one it supersedes."""
    return get_latest_per_key(corrections, SLOT_KEY, "trades")


def _append_partial_bars(tick_log: Table, parts: Table) -> None:
    ticks, offsets = read_unconsumed_rows(tick_log, parts)
    parts.append(_folded(_with_slot_bar_columns(ticks.filter("NOT is_late"))), offsets)
    parts.compact(_MOST_PARTS, _folded)


def _append_late_ticks(tick_log: Table, late_table: Table) -> None:
    ticks, offsets = read_unconsumed_rows(tick_log, late_table)
    late_table.append(ticks.filter("is_late"), offsets)
    late_table.compact(_MOST_PARTS)


def _append_corrected_bars(
    tick_log: Table, parts: Table, late_table: Table, corrections_table: Table
) -> None:
    """Append a recomputed bar for each symbol and slot that got a new tick and has a late one."""

    def sum_late_ticks(column: str) -> Column:
        return F.sum(F.when(F.col("is_late"), F.col(column)))

    ticks, offsets = read_unconsumed_rows(tick_log, corrections_table)
    affected_keys = _with_slot_bar_columns(ticks).select(*SLOT_KEY)
    slots = affected_keys.select("slot_start", parts.period()).distinct().collect()
    periods = {period for _, period in slots}
    partial_bars = (
        _with_slot_bar_columns(late_table.read(periods))
        .unionByName(parts.read(periods), allowMissingColumns=True)
        .filter(F.col("slot_start").isin([timestamp(start) for start, _ in slots]))
    )
    complete_bars = aggregate_bars(
        partial_bars.join(affected_keys.distinct(), list(SLOT_KEY), "left_semi"),
        *SLOT_KEY,
        late_trades=sum_late_ticks("trades"),
        late_volume=sum_late_ticks("volume_base"),
    ).filter("late_trades > 0")
    corrections_table.append(
        finalize_bars(complete_bars, *SLOT_KEY, "late_trades", "late_volume"), offsets
    )
    corrections_table.compact(_MOST_PARTS, _get_latest_corrections)
