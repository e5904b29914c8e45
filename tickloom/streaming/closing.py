"""Emit each four-hour bar exactly once, for consumers that cannot handle retractions.

A slot closes once a tick has been *received* after its grace period, and only when all landed files
have been processed. Neither file order nor an incorrect trade time can therefore close a bar early.
Every valid tick ends up in a closed bar, an open bar, ``late_ticks`` or ``missed_ticks``; the last
holds ticks that were received on time but landed after their slot had closed.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    MIN_TIMESTAMP,
    SLOT_HOURS,
    as_utc,
    slot_start,
    timestamp,
)
from tickloom.sinks.merge import read_unconsumed_rows
from tickloom.sinks.table import Table
from tickloom.sinks.warehouse import Warehouse
from tickloom.streaming.bars import GRACE_HOURS, build_bars, four_hour_bars
from tickloom.streaming.runner import StreamRunner

_SLOT_OPEN_DURATION = timedelta(hours=SLOT_HOURS + GRACE_HOURS)


def emit_closed_bars(streams: StreamRunner, now: datetime) -> DataFrame:
    """Process all available ticks, then append the newly closed bars to ``closed_bars``.

    A slot never closes before its grace period has elapsed as of ``now``, regardless of tick
    timestamps. Returns the appended bars.
    """
    build_bars(replace(streams, every=None), corrections=False).awaitTermination()
    tick_log, closed_table, missed_table = map(
        streams.warehouse.table, ("ticks", "closed_bars", "missed_ticks")
    )
    watermark = _get_metadata_timestamp(closed_table, "open_from")

    ticks, commit_metadata = read_unconsumed_rows(tick_log, missed_table)
    is_slot_closed = slot_start(F.col("traded_at")) < timestamp(watermark)
    missed_table.append(
        ticks.filter(is_slot_closed & ~F.col("is_late")), commit_metadata
    )

    ticks, commit_metadata = read_unconsumed_rows(tick_log, closed_table)
    (batch_max,) = ticks.agg(F.max("received_at")).first()
    max_received_at = max(
        batch_max or MIN_TIMESTAMP, _get_metadata_timestamp(closed_table, "heard_until")
    )
    watermark = max(watermark, min(max_received_at, as_utc(now)) - _SLOT_OPEN_DURATION)
    commit_metadata |= {
        "heard_until": max_received_at.isoformat(),
        "open_from": watermark.isoformat(),
    }
    bars_to_close = get_open_bars(streams.warehouse).filter(
        F.col("slot_start") < timestamp(watermark)
    )
    return closed_table.append(bars_to_close, commit_metadata)


def get_open_bars(warehouse: Warehouse) -> DataFrame:
    """Return the current bars for slots that are still open, pruning older partitions."""
    watermark = _get_metadata_timestamp(warehouse.table("closed_bars"), "open_from")
    periods = warehouse.table("bar_parts").periods()
    started_periods = sorted(period for period in periods if period <= watermark.date())
    bars = four_hour_bars(warehouse, periods - set(started_periods[:-1]))
    return bars.filter(F.col("slot_start") >= timestamp(watermark))


def _get_metadata_timestamp(table: Table, key: str) -> datetime:
    return (
        datetime.fromisoformat(table.notes[key])
        if key in table.notes
        else MIN_TIMESTAMP
    )
