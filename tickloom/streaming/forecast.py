"""Incrementally update the intraday fact and forecast tables as exchange responses arrive.

Each micro-batch appends its snapshots and their fact rows, and overwrites a partition only if it
supersedes a row there. Forecast partitions are refreshed when they receive a snapshot. The
predictions themselves depend only on the daily fact, so they are computed once per version of it.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.forecasting.baseline import get_latest_forecasts
from tickloom.forecasting.validation import with_actuals
from tickloom.functions.clock import utc_now
from tickloom.ingest.landing import get_or_create_raw_table
from tickloom.ingest.loads import prepare_snapshot_rows
from tickloom.models.intraday import distinct_snapshots, intraday_fact
from tickloom.quality.results import CheckResults
from tickloom.quality.rules import run_suites, unique
from tickloom.sinks.merge import find_new_rows
from tickloom.sinks.table import Period, Table
from tickloom.sinks.warehouse import Warehouse
from tickloom.sources.schemas import SNAPSHOT_KEY
from tickloom.streaming.landing import join_responses
from tickloom.streaming.runner import StreamRunner

_UNIQUE_KEY_TESTS = {"intraday_fact": [unique("fetched_at", "symbol")]}


def start_forecast_stream(
    streams: StreamRunner, clock: Callable[[], datetime] = utc_now
) -> StreamingQuery:
    """Stream joined responses into ``raw_intraday``, the intraday fact and the forecast.

    Snapshots are deduplicated by symbol and fetch time: ingested rows take precedence over the
    table's seed rows, then the highest ``fetch_id`` wins. The stored daily fact is read as is. Each
    micro-batch checks the intraday fact's key for uniqueness in the affected partitions and appends
    the result to ``model_tests``.
    """
    warehouse = streams.warehouse
    get_or_create_raw_table(
        streams.inputs, warehouse, "raw_intraday", distinct_snapshots
    )
    _ensure_partitioned_models(warehouse, clock())

    def write_snapshots(snapshots: DataFrame) -> None:
        raw_table = warehouse.table("raw_intraday")
        now = clock()
        incoming_rows = prepare_snapshot_rows(snapshots, warehouse, now)
        if periods := raw_table.periods_of(incoming_rows):
            raw_table.replace_periods(
                *_prepare_upsert(incoming_rows, raw_table, periods)
            )
            stored_rows = raw_table.read(periods).join(
                incoming_rows, "fetch_id", "left_semi"
            )
            _refresh_models(warehouse, intraday_fact(stored_rows), periods, now)

    return join_responses(streams, write_snapshots)


def _prepare_upsert(
    incoming_rows: DataFrame, table: Table, periods: set[Period]
) -> tuple[DataFrame, set[Period]]:
    """Return the rows to write and the partitions to overwrite because of key conflicts."""
    new_rows = find_new_rows(table, incoming_rows, ["fetch_id"])
    conflict_periods = table.periods_of(
        table.read(periods).join(new_rows, list(SNAPSHOT_KEY), "left_semi")
    )
    candidates = table.read(conflict_periods).unionByName(
        new_rows, allowMissingColumns=True
    )
    return distinct_snapshots(candidates), conflict_periods


def _ensure_partitioned_models(
    warehouse: Warehouse, now: datetime
) -> tuple[Table, Table, Table]:
    """Return the unrounded forecast, fact and forecast tables, partitioned like the snapshots.

    A batch build writes the last two unpartitioned, so they are fully rebuilt first in that case.
    """
    raw_table = warehouse.table("raw_intraday")
    daily_table = warehouse.table("daily_fact")
    unrounded_table = warehouse.table("unrounded_forecast", raw_table.grain)
    fact_table = warehouse.table(
        "intraday_fact", raw_table.grain, dated_by="fetched_at"
    )
    forecast_table = warehouse.table(
        "forecast", raw_table.grain, dated_by="prediction_date"
    )
    lineage = {"daily_fact_version": daily_table.version}
    if unrounded_table.notes != lineage:
        unrounded_table.replace(get_latest_forecasts(daily_table.read()), lineage)
    if (
        None in fact_table.periods()
        or not fact_table.notes == forecast_table.notes == lineage
    ):
        facts = fact_table.replace(intraday_fact(raw_table.read()), lineage)
        forecast_table.replace(
            with_actuals(unrounded_table.read(), facts, now), lineage
        )
    return unrounded_table, fact_table, forecast_table


def _refresh_models(
    warehouse: Warehouse, incoming_facts: DataFrame, periods: set[Period], now: datetime
) -> None:
    unrounded_table, fact_table, forecast_table = _ensure_partitioned_models(
        warehouse, now
    )
    upsert_rows, conflict_periods = _prepare_upsert(incoming_facts, fact_table, periods)
    dates = (
        fact_table.read(conflict_periods)
        .select("snapshot_date")
        .union(incoming_facts.select("snapshot_date"))
    )
    # Update the forecast first: only the old fact rows hold the dates of superseded snapshots.
    if forecast_periods := forecast_table.periods_of(
        dates.dropna().toDF("prediction_date")
    ):
        unchanged_facts = fact_table.read(fact_table.periods() - conflict_periods)
        facts = unchanged_facts.unionByName(upsert_rows, allowMissingColumns=True)
        actuals = facts.filter(
            F.col("snapshot_date").between(
                min(forecast_periods), F.last_day(F.lit(max(forecast_periods)))
            )
        )
        forecast_table.replace_periods(
            with_actuals(unrounded_table.read(forecast_periods), actuals, now),
            forecast_periods,
        )
    fact_table.replace_periods(upsert_rows, conflict_periods)
    results = run_suites(
        {"intraday_fact": fact_table.read(periods)}, _UNIQUE_KEY_TESTS, "model"
    )
    CheckResults.of(results).store(warehouse.table("model_tests"), now)
