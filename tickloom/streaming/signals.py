"""Derive signals from each symbol's consecutive snapshots, correcting for late data.

A links table stores every snapshot with its predecessor, plus one undated sentinel link per symbol
whose predecessor is the latest snapshot. A new snapshot changes only the link that follows it, and
that link identifies its predecessor. In-order snapshots and their signals are therefore only
appended. A late or duplicate snapshot rewrites its own partition and its successor's, however late
it is. On replay the whole micro-batch is treated as duplicates, so no signal is lost or emitted twice.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import hours_between
from tickloom.functions.market import buy_pressure
from tickloom.models.intraday import (
    distinct_snapshots,
    get_latest_snapshots,
    filter_timestamped_snapshots,
)
from tickloom.operators.keyed import null_safe_left_join
from tickloom.operators.neighbours import with_previous
from tickloom.quality.freshness import FRESHNESS_LIMITS
from tickloom.runtime import union_all
from tickloom.sinks.table import Period, Table
from tickloom.sources.schemas import SNAPSHOT_KEY
from tickloom.streaming.runner import StreamRunner

# Compact a partition's files once this many micro-batches have appended to it.
_MOST_PARTS = 100


def _find_late_snapshots(links_table: Table, batch: DataFrame) -> DataFrame:
    """Return the snapshots fetched at or before their symbol's latest stored snapshot."""
    latest_times = links_table.read({None}).select(
        "symbol", F.col("previous.fetched_at").alias("newest")
    )
    return (
        null_safe_left_join(batch, latest_times, ["symbol"])
        .filter("fetched_at <= newest")
        .drop("newest")
    )


def _find_affected_periods(links_table: Table, batch: DataFrame) -> set[Period]:
    """Return the batch's partitions and, for each, the next one with links for the same symbol."""
    batch_periods = links_table.periods_of(batch)
    earliest_period = min(batch_periods, default=date.max)
    later_periods = {
        period
        for period in links_table.periods() - batch_periods
        if period and period > earliest_period
    }
    if not later_periods:
        return batch_periods
    previous_period = F.lag("period").over(
        Window.partitionBy("symbol").orderBy("period")
    )
    successors = (
        batch.unionByName(links_table.read(later_periods).drop("previous"))
        .groupBy("symbol", links_table.period().alias("period"))
        .agg(F.min("fetched_at").alias("fetched_at"))
        .withColumn("follows_an_arrival", previous_period.isin(batch_periods))
        .filter("follows_an_arrival")
    )
    return batch_periods | links_table.periods_of(successors)


def _rebuild_links(
    links_table: Table, batch: DataFrame, periods: set[Period]
) -> DataFrame:
    """Link the batch's snapshots, rebuild all links in ``periods``, and return the links written."""
    value_columns = [name for name in batch.columns if name not in SNAPSHOT_KEY]
    snapshot_dfs = [batch.withColumn("arrived", F.lit(True))]
    if links_table.exists():
        stored_links = links_table.read(periods | {None})
        snapshot_dfs += [
            stored_links.drop("previous"),
            stored_links.select("symbol", "previous.*"),
        ]
    snapshots = union_all(snapshot_dfs, fill_missing=True)
    links = with_previous(
        distinct_snapshots(snapshots), ["symbol"], "fetched_at", value_columns
    )
    sentinel_links = get_latest_snapshots(snapshots, ["symbol"]).select(
        "symbol", F.struct("fetched_at", *value_columns).alias("previous")
    )
    updated_links = links.filter(
        F.col("arrived") | links_table.period().isin(periods)
    ).drop("arrived")
    return links_table.replace_periods(
        union_all([updated_links, sentinel_links], fill_missing=True), periods | {None}
    )


def _track_signals(
    streams: StreamRunner,
    name: str,
    snapshots: DataFrame,
    detect_signals: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    def process_batch(batch: DataFrame) -> None:
        links_table, signals_table = streams.warehouse.aligned_tables(
            f"{name}_links", name
        )
        periods = _find_affected_periods(
            links_table,
            _find_late_snapshots(links_table, batch) if links_table.exists() else batch,
        )
        links = _rebuild_links(links_table, batch, periods).dropna(
            subset=["fetched_at", "previous"]
        )
        signals_table.replace_periods(detect_signals(links), periods)
        for table in (links_table, signals_table):
            table.compact(_MOST_PARTS)

    return streams.for_each_batch(
        name, filter_timestamped_snapshots(snapshots), process_batch
    )


def pressure_changes(links: DataFrame) -> DataFrame:
    """Return the linked snapshots whose buy-pressure level differs from their predecessor's."""
    return links.select(
        *SNAPSHOT_KEY,
        F.col("previous.fetched_at").alias("previous_fetched_at"),
        buy_pressure(F.col("previous.taker_buy_ratio")).alias("from_level"),
        buy_pressure(F.col("taker_buy_ratio")).alias("to_level"),
        "taker_buy_ratio",
    ).filter("from_level != to_level")


def detect_outages(links: DataFrame) -> DataFrame:
    """Return the gaps between consecutive snapshots that exceed the feed's freshness thresholds."""
    warn_after_hours, error_after_hours = FRESHNESS_LIMITS["raw_intraday"]
    start = F.col("previous.fetched_at")
    end = F.col("fetched_at")
    gap_hours = hours_between(start, end)
    return links.filter(gap_hours > warn_after_hours).select(
        "symbol",
        start.alias("silent_from"),
        end.alias("silent_until"),
        gap_hours.alias("silent_hours"),
        F.when(gap_hours > error_after_hours, "error")
        .otherwise("warn")
        .alias("severity"),
    )


def track_pressure_changes(streams: StreamRunner) -> StreamingQuery:
    """Incrementally update ``pressure_changes``, skipping snapshots with a null taker buy ratio."""
    ratios = streams.inputs.stream("raw_intraday").select(
        *SNAPSHOT_KEY, "taker_buy_ratio"
    )
    non_null_ratios = ratios.filter("taker_buy_ratio IS NOT NULL")
    return _track_signals(
        streams, "pressure_changes", non_null_ratios, pressure_changes
    )


def track_feed_outages(streams: StreamRunner) -> StreamingQuery:
    """Incrementally update ``feed_outages``."""
    fetch_times = streams.inputs.stream("raw_intraday").select(*SNAPSHOT_KEY)
    return _track_signals(streams, "feed_outages", fetch_times, detect_outages)
