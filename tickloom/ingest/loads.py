"""Scheduled and backfill loads for each feed.

``load_time`` becomes the ``inserted_at`` of new rows. Upsert loads return the full table after the
merge, with each row's ``merge_action``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import timestamp
from tickloom.ingest.landing import (
    upsert_fetched_rows,
    get_or_create_raw_table,
    require_scheduled_fetches,
    stage_fetches,
)
from tickloom.ingest.purges import exclude_purged
from tickloom.runtime import cached
from tickloom.sinks.merge import append_new
from tickloom.sinks.warehouse import Warehouse
from tickloom.sources.daily_bars import parse_backfill_bars, parse_scheduled_bars
from tickloom.sources.inputs import InputSource
from tickloom.sources.schemas import DAILY_KEY, SNAPSHOT_KEY
from tickloom.sources.sentiment import parse_backfill_readings, parse_scheduled_readings
from tickloom.sources.snapshots import (
    parse_backfill_snapshots,
    parse_scheduled_snapshots,
)


def merge_daily_fetches(
    fetches: DataFrame, inputs: InputSource, warehouse: Warehouse, load_time: datetime
) -> DataFrame:
    """Upsert scheduled fetches into ``raw_daily`` and quarantine failures in ``rejected_daily``."""
    with stage_fetches(
        parse_scheduled_bars(fetches), inputs, warehouse, "raw_daily"
    ) as (table, bars):
        return upsert_fetched_rows(table, bars, DAILY_KEY, load_time)


def merge_sentiment_fetches(
    fetches: DataFrame, inputs: InputSource, warehouse: Warehouse, load_time: datetime
) -> DataFrame:
    """Upsert scheduled fetches into ``raw_sentiment`` and quarantine failures."""
    with stage_fetches(
        parse_scheduled_readings(fetches), inputs, warehouse, "raw_sentiment"
    ) as (table, readings):
        return upsert_fetched_rows(table, readings, ["trade_date"], load_time)


def load_daily_bars(
    inputs: InputSource, warehouse: Warehouse, load_time: datetime
) -> DataFrame:
    """Upsert the landed scheduled fetches into ``raw_daily``. Fails if there are none."""
    fetches = require_scheduled_fetches(inputs, "daily_fetches")
    return merge_daily_fetches(fetches, inputs, warehouse, load_time)


def load_sentiment(
    inputs: InputSource, warehouse: Warehouse, load_time: datetime
) -> DataFrame:
    """Upsert the landed scheduled sentiment fetches, if any, into ``raw_sentiment``."""
    fetches = inputs.read_or_empty("sentiment_fetches")
    return merge_sentiment_fetches(fetches, inputs, warehouse, load_time)


def prepare_snapshot_rows(
    snapshots: DataFrame,
    warehouse: Warehouse,
    load_time: datetime,
    is_backfill: bool = False,
) -> DataFrame:
    """Exclude purged snapshots and add the audit columns for ``raw_intraday``."""
    audit_columns = {
        "inserted_at": timestamp(load_time),
        "is_backfill": F.lit(is_backfill),
    }
    return exclude_purged(snapshots, warehouse).withColumns(audit_columns)


def load_snapshots(
    inputs: InputSource, warehouse: Warehouse, load_time: datetime
) -> DataFrame:
    """Append the landed scheduled snapshots to ``raw_intraday``. Fails if there are none.

    Existing rows are never updated. Already loaded fetches and purged snapshots are skipped.
    Returns the inserted rows.
    """
    parsed = parse_scheduled_snapshots(
        require_scheduled_fetches(inputs, "kline_fetches"),
        inputs.read_or_empty("cap_fetches"),
    )
    with stage_fetches(parsed, inputs, warehouse, "raw_intraday") as (table, snapshots):
        return append_new(
            table, prepare_snapshot_rows(snapshots, warehouse, load_time), ["fetch_id"]
        )


def load_daily_backfill(
    inputs: InputSource, warehouse: Warehouse, load_time: datetime
) -> DataFrame:
    """Upsert backfill bars into ``raw_daily``; ``previous_close_price`` holds the replaced close."""
    bars = parse_backfill_bars(inputs.read_or_empty("daily_fetches"))
    table = get_or_create_raw_table(inputs, warehouse, "raw_daily")
    return upsert_fetched_rows(
        table, bars, DAILY_KEY, load_time, remember=["close_price"]
    )


def load_sentiment_backfill(
    inputs: InputSource, warehouse: Warehouse, load_time: datetime
) -> DataFrame:
    """Upsert backfill readings into ``raw_sentiment``, keyed by each reading's own date."""
    readings = parse_backfill_readings(inputs.read_or_empty("sentiment_fetches"))
    table = get_or_create_raw_table(inputs, warehouse, "raw_sentiment")
    return upsert_fetched_rows(table, readings, ["trade_date"], load_time)


def load_snapshot_backfill(
    inputs: InputSource, warehouse: Warehouse, load_time: datetime
) -> DataFrame:
    """Upsert backfill snapshots into ``closing_snapshots``, one per symbol and completed day."""
    snapshots = parse_backfill_snapshots(
        inputs.read_or_empty("kline_fetches"), inputs.read_or_empty("cap_fetches")
    )
    with cached(snapshots):
        table = warehouse.table("closing_snapshots")
        return upsert_fetched_rows(
            table, snapshots, ["symbol", "snapshot_date"], load_time
        )


def load_end_of_day_snapshots(
    inputs: InputSource, warehouse: Warehouse, load_time: datetime
) -> DataFrame:
    """Run the snapshot backfill and append its rows to ``raw_intraday`` for downstream models.

    Each end-of-day snapshot is timestamped 23:59:59 so that it sorts after that day's polls.
    Existing snapshots are left unchanged. Returns the inserted rows.
    """
    upserted = load_snapshot_backfill(inputs, warehouse, load_time).filter(
        "merge_action != 'kept'"
    )
    end_of_day = F.expr(
        "CAST(snapshot_date AS timestamp_ntz) + make_dt_interval(0, 23, 59, 59)"
    )
    timestamped = upserted.drop("merge_action").withColumns(
        {"fetched_at": end_of_day, "snapshot_hour": F.hour(end_of_day)}
    )
    snapshots = prepare_snapshot_rows(
        timestamped, warehouse, load_time, is_backfill=True
    )
    return append_new(
        get_or_create_raw_table(inputs, warehouse, "raw_intraday"),
        snapshots,
        SNAPSHOT_KEY,
    )
