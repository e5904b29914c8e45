"""Streaming versions of the batch loads, which ingest API responses as they arrive."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import utc_now
from tickloom.ingest.landing import get_or_create_raw_table
from tickloom.ingest.loads import merge_daily_fetches, prepare_snapshot_rows
from tickloom.runtime import cached, run_concurrently, union_all
from tickloom.sinks.merge import append_new, read_unconsumed_rows
from tickloom.sinks.table import Table
from tickloom.sources.snapshots import (
    BAR_COLUMNS,
    parse_market_cap_responses,
    parse_exchange_responses,
)
from tickloom.streaming.runner import StreamRunner


def upsert_daily_bars(
    streams: StreamRunner, clock: Callable[[], datetime] = utc_now
) -> StreamingQuery:
    """Upsert scheduled fetches into ``raw_daily`` using the same rules as the batch load.

    ``clock`` provides the load timestamp for each micro-batch.
    """
    inputs = streams.inputs
    warehouse = streams.warehouse
    get_or_create_raw_table(inputs, warehouse, "raw_daily")
    return streams.for_each_batch(
        "upsert_daily_bars",
        inputs.stream("daily_fetches").filter("fetch_kind = 'scheduled'"),
        lambda fetches: merge_daily_fetches(fetches, inputs, warehouse, clock()),
    )


def _union_responses(klines: DataFrame, market_caps: DataFrame) -> DataFrame:
    """Union exchange (``bar``) and market-cap (``market_cap_usd``) responses into one schema.

    Backfills are included unparsed, only so that their market-cap responses do not stay pending.
    """
    exchange_columns = [
        F.lit("exchange").alias("service"),
        F.col("fetched_at").alias("answered_at"),
    ]
    bar = F.struct(
        "symbol", "fetched_at", "snapshot_date", "snapshot_hour", *BAR_COLUMNS
    )
    scheduled = parse_exchange_responses(
        klines.filter("fetch_kind = 'scheduled'")
    ).select(
        "fetch_id",
        *exchange_columns,
        F.when(F.isnull("reason"), bar).alias("bar"),
        "reason",
        "content",
    )
    backfills = klines.filter("fetch_kind != 'scheduled'").select(
        "fetch_id", *exchange_columns
    )
    parsed_caps = parse_market_cap_responses(market_caps).withColumn(
        "service", F.lit("market_cap")
    )
    return union_all([scheduled, backfills, parsed_caps], fill_missing=True)


def _join_response_batch(
    log_table: Table,
    pending_table: Table,
    write_snapshots: Callable[[DataFrame], object],
) -> None:
    """Write the fetches completed by new responses and buffer the unmatched responses.

    The lookup of pending responses is limited to the ``fetch_id`` range of the new ones.
    """
    responses, progress = read_unconsumed_rows(log_table, pending_table)
    periods = set()
    if pending_table.exists():
        min_fetch_id, max_fetch_id = responses.agg(
            F.min("fetch_id"), F.max("fetch_id")
        ).first()
        if min_fetch_id is None:
            return
        candidates = pending_table.read().filter(
            F.col("fetch_id").between(min_fetch_id, max_fetch_id)
        )
        periods = pending_table.periods_of(
            candidates.join(responses, "fetch_id", "left_semi")
        )
        responses = responses.unionByName(pending_table.read(periods))
    fetches = responses.groupBy("fetch_id").agg(
        F.min("service").alias("service"),
        F.min("answered_at").alias("answered_at"),
        F.first("bar", ignorenulls=True).alias("bar"),
        F.max("market_cap_usd").alias("market_cap_usd"),
        (F.min("service") != F.max("service")).alias("has_both"),
    )
    with cached(fetches):
        complete_fetches = fetches.filter(
            "bar IS NOT NULL AND market_cap_usd IS NOT NULL"
        )
        # Write snapshots first: after a failure between the writes, the replay still finds the matches.
        write_snapshots(complete_fetches.select("fetch_id", "bar.*", "market_cap_usd"))
        pending_table.replace_periods(
            fetches.filter("NOT has_both").drop("has_both"), periods, progress
        )


def join_responses(
    streams: StreamRunner, write_snapshots: Callable[[DataFrame], object]
) -> StreamingQuery:
    """Join exchange and market-cap responses on ``fetch_id`` and pass them to ``write_snapshots``.

    The two responses may arrive arbitrarily far apart. Each is logged once in ``answers``, so a
    redelivery never stays pending after its match has been consumed. Invalid responses are also
    written to ``unusable_answers``. After a restart, ``write_snapshots`` receives the snapshots of
    the uncommitted micro-batch again.
    """
    inputs = streams.inputs
    warehouse = streams.warehouse
    dedup_key = ["service", "fetch_id"]

    def process_batch(batch: DataFrame) -> None:
        log_table = warehouse.table("answers")
        invalid_responses = batch.filter("reason IS NOT NULL").drop(
            "bar", "market_cap_usd"
        )
        with cached(batch):
            run_concurrently(
                batch.sparkSession,
                lambda: append_new(
                    warehouse.table("unusable_answers"), invalid_responses, dedup_key
                ),
                lambda: append_new(
                    log_table, batch.drop("reason", "content"), dedup_key
                ),
            )
        _join_response_batch(
            log_table, warehouse.table("waiting_answers"), write_snapshots
        )

    responses = _union_responses(
        inputs.stream("kline_fetches"), inputs.stream("cap_fetches")
    )
    return streams.for_each_batch("pair_answers", responses, process_batch)


def ingest_snapshots(
    streams: StreamRunner, clock: Callable[[], datetime] = utc_now
) -> StreamingQuery:
    """Append joined responses to ``raw_intraday`` using the same rules as the batch load.

    ``clock`` provides the load timestamp for each micro-batch.
    """
    warehouse = streams.warehouse
    get_or_create_raw_table(streams.inputs, warehouse, "raw_intraday")

    def write_snapshots(snapshots: DataFrame) -> None:
        rows = prepare_snapshot_rows(snapshots, warehouse, clock())
        append_new(warehouse.table("raw_intraday"), rows, ["fetch_id"])

    return join_responses(streams, write_snapshots)
