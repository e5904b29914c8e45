"""Tests for streaming jobs with out-of-order data, multiple batches and mid-batch failures."""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_matches_sql,
    at,
    day,
    append_input_file,
    run_sql,
    values,
)
from tickloom.ingest.loads import load_snapshots
from tickloom.moments import LOAD_TIME, REBUILD_TIME
from tickloom.plans.build import materialize
from tickloom.plans.tables import TableCatalog
from tickloom.sinks.warehouse import Warehouse
from tickloom.statements import load_sql
from tickloom.streaming import bars, closing, forecast, landing, signals, snapshots
from tickloom.streaming.runner import StreamRunner

SNAPSHOT_TABLES = ["raw_intraday"]
FETCH_TABLES = ["kline_fetches", "cap_fetches"]

# Each entry: (job, source tables, tables to inject write failures into, sink -> reference SQL name).
JOBS = {
    "upsert": (
        partial(landing.upsert_daily_bars, clock=lambda: LOAD_TIME),
        ["daily_fetches"],
        ["rejected_daily"],
        {"raw_daily": "upserted_daily_bars"},
    ),
    "pairing": (
        landing.ingest_snapshots,
        FETCH_TABLES,
        ["waiting_answers", "unusable_answers"],
        {"raw_intraday": "paired_snapshots"},
    ),
    "dedupe": (
        snapshots.dedupe_snapshots,
        SNAPSHOT_TABLES,
        ["unique_snapshots"],
        {"unique_snapshots": "distinct_snapshots"},
    ),
    "latest": (
        snapshots.track_latest_snapshots,
        SNAPSHOT_TABLES,
        ["latest_snapshots"],
        {"latest_snapshots": "latest_snapshots"},
    ),
    "validation": (
        snapshots.validate_forecasts,
        SNAPSHOT_TABLES,
        ["scored_snapshots"],
        {"scored_snapshots": "scored_snapshots"},
    ),
    "pressure": (
        signals.track_pressure_changes,
        SNAPSHOT_TABLES,
        ["pressure_changes"],
        {"pressure_changes": "pressure_changes"},
    ),
    "outages": (
        signals.track_feed_outages,
        SNAPSHOT_TABLES,
        ["feed_outages_links", "feed_outages"],
        {"feed_outages": "feed_outages"},
    ),
    "bars": (
        bars.build_bars,
        ["trade_ticks"],
        ["bar_parts", "bar_corrections"],
        {"four_hour_bars": "four_hour_bars", "corrected_bars": "corrected_bars"},
    ),
}


@pytest.fixture
def streams(inputs, warehouse) -> StreamRunner:
    return StreamRunner(inputs, warehouse)


@pytest.mark.parametrize("name", JOBS)
def test_output_is_independent_of_arrival_order_batching_and_restarts(
    streams, odd_rows, stop_before, name
):
    job, source_tables, failure_points, sinks = JOBS[name]
    input_dir, rng = streams.inputs.folder, Random(5)
    append_input_file(input_dir, "raw_daily", odd_rows["raw_daily"])
    if name == "validation":
        snapshots.publish_reference_forecasts(streams.inputs, streams.warehouse)
    shuffled = {
        table: rng.sample(odd_rows[table], len(odd_rows[table]))
        for table in source_tables
    }

    for batch_index, failure_point in enumerate([None, *failure_points]):
        for table, rows in shuffled.items():
            append_input_file(
                input_dir, table, rows[batch_index :: len(failure_points) + 1]
            )
        if failure_point:
            stop_before(failure_point)
            with pytest.raises(
                StreamingQueryException, match=f"stopped while writing {failure_point}"
            ):
                job(streams).awaitTermination()
        job(streams).awaitTermination()

    for sink, sql_name in sinks.items():
        columns = run_sql(load_sql(sql_name), input_dir).column_names
        actual_df = TableCatalog(streams.inputs, streams.warehouse).read(sink)
        assert_matches_sql(actual_df.select(*columns), load_sql(sql_name), input_dir)


def test_streamed_snapshots_match_batch_load_and_redeliveries_are_not_buffered(
    streams, odd_rows
):
    inputs = streams.inputs
    warehouse = streams.warehouse
    append_input_file(inputs.folder, "raw_intraday", odd_rows["raw_intraday"])

    def ingest_and_get_pending_state() -> tuple:
        for table in FETCH_TABLES:
            append_input_file(inputs.folder, table, odd_rows[table])
            landing.ingest_snapshots(streams, lambda: LOAD_TIME).awaitTermination()
        return warehouse.table("waiting_answers").version, values(
            warehouse.read("waiting_answers")
        )

    assert ingest_and_get_pending_state() == ingest_and_get_pending_state()
    batch_warehouse = Warehouse.scratch(inputs.spark)
    load_snapshots(inputs, batch_warehouse, LOAD_TIME)
    assert values(warehouse.read("raw_intraday")) == values(
        batch_warehouse.read("raw_intraday")
    )


def test_forecast_stream_handles_out_of_order_responses_restarts_and_rebuilds(
    streams, odd_rows, stop_before
):
    input_dir = streams.inputs.folder
    warehouse = streams.warehouse
    for table in ("raw_daily", "raw_sentiment", "raw_intraday"):
        append_input_file(input_dir, table, odd_rows[table])
    materialize(streams.inputs, warehouse, REBUILD_TIME, ["daily_fact"])
    start_stream = partial(
        forecast.start_forecast_stream, streams, lambda: REBUILD_TIME
    )
    shuffled = {
        table: Random(5).sample(odd_rows[table], len(odd_rows[table]))
        for table in FETCH_TABLES
    }

    def append_batch(batch_index: int) -> None:
        for table, rows in shuffled.items():
            append_input_file(input_dir, table, rows[batch_index::3])

    append_batch(0)
    start_stream().awaitTermination()
    append_batch(1)
    stop_before("intraday_fact")
    with pytest.raises(
        StreamingQueryException, match="stopped while writing intraday_fact"
    ):
        start_stream().awaitTermination()
    start_stream().awaitTermination()
    assert (
        warehouse.read("intraday_fact").count()
        == warehouse.read("raw_intraday").count()
    )
    materialize(warehouse, warehouse, REBUILD_TIME, ["forecast"])
    append_batch(2)
    start_stream().awaitTermination()

    expected_sql = f"FROM ({load_sql('followed_forecast')}) SELECT * EXCLUDE(actual_fetch_id, snapshots)"
    assert_matches_sql(warehouse.read("forecast"), expected_sql, input_dir)
    assert warehouse.table("daily_fact").version == 1
    assert values(warehouse.read("model_tests"), "test_name", "status") == [
        ("unique", "pass")
    ]


def test_fact_stream_is_idempotent_on_batch_replay(streams, odd_rows):
    rows = odd_rows["raw_intraday"]
    input_dir = streams.inputs.folder
    append_input_file(input_dir, "raw_intraday", rows[::2])
    snapshots.enrich_snapshots(streams).awaitTermination()
    # Simulate a crash after the batch is written but before it is committed to the checkpoint.
    for commit_file in Path(
        streams.warehouse.checkpoint("intraday_fact"), "commits"
    ).iterdir():
        commit_file.unlink()
    append_input_file(input_dir, "raw_intraday", rows[1::2])
    snapshots.enrich_snapshots(streams).awaitTermination()
    assert_matches_sql(
        streams.read_files("intraday_fact"), load_sql("intraday_fact"), input_dir
    )


def test_late_snapshots_split_and_retract_outage_without_rewriting_earlier_partitions(
    spark, inputs, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "by_day"), grain="day")

    def ingest_and_get_outages(*timestamps: str | None) -> list:
        rows = [{"symbol": "A", "fetched_at": ts and at(ts)} for ts in timestamps]
        append_input_file(inputs.folder, "raw_intraday", rows)
        signals.track_feed_outages(StreamRunner(inputs, warehouse)).awaitTermination()
        return values(warehouse.read("feed_outages"), "silent_hours", "severity")

    def list_first_partition_files() -> list[str]:
        return (
            warehouse.table("feed_outages_links").read({day("2024-04-30")}).inputFiles()
        )

    assert ingest_and_get_outages("2024-04-30 10:00", "2024-04-30 22:00") == []
    initial_files = list_first_partition_files()
    assert ingest_and_get_outages("2024-05-02 12:00") == [(38.0, "error")]
    assert ingest_and_get_outages(None) == [(38.0, "error")]
    assert ingest_and_get_outages("2024-05-01 12:00") == [
        (14.0, "warn"),
        (24.0, "warn"),
    ]
    assert ingest_and_get_outages("2024-05-01 02:00", "2024-05-02 00:00") == []
    assert list_first_partition_files() == initial_files


def test_late_snapshots_update_later_signals_without_rewriting_intermediate_partitions(
    spark, inputs, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "by_day"), grain="day")

    def ingest_and_verify(*ratios: tuple[str, int, float]) -> None:
        rows = [
            {
                "symbol": symbol,
                "fetched_at": at(f"2024-05-{day_of_month:02}"),
                "taker_buy_ratio": ratio,
            }
            for symbol, day_of_month, ratio in ratios
        ]
        append_input_file(inputs.folder, "raw_intraday", rows)
        signals.track_pressure_changes(
            StreamRunner(inputs, warehouse)
        ).awaitTermination()
        actual_df = warehouse.read("pressure_changes")
        assert_matches_sql(actual_df, load_sql("pressure_changes"), inputs.folder)

    def list_intermediate_partition_files() -> list[str]:
        return (
            warehouse.table("pressure_changes_links")
            .read({day("2024-05-10")})
            .inputFiles()
        )

    ingest_and_verify(
        ("A", 2, 0.1), ("A", 20, 0.1), ("A", 25, 0.9), ("B", 4, 0.1), ("C", 10, 0.1)
    )
    initial_files = list_intermediate_partition_files()
    ingest_and_verify(("A", 3, 0.9), ("A", 30, 0.9))
    ingest_and_verify(
        ("A", 1, 0.9), ("A", 4, 0.5), ("A", 5, 0.1), ("B", 3, 0.9), ("A", 22, 0.9)
    )
    assert list_intermediate_partition_files() == initial_files


def test_in_order_snapshots_only_append_and_restarts_do_not_duplicate_signals(
    streams, stop_before
):
    input_dir = streams.inputs.folder
    warehouse = streams.warehouse

    def ingest_and_list_files(*ratios: tuple[int, float]) -> set[str]:
        for day_of_month, ratio in ratios:
            row = {
                "symbol": "A",
                "fetched_at": at(f"2024-05-0{day_of_month}"),
                "taker_buy_ratio": ratio,
            }
            append_input_file(input_dir, "raw_intraday", [row])
        signals.track_pressure_changes(streams).awaitTermination()
        tables = [
            warehouse.table(name)
            for name in ("pressure_changes", "pressure_changes_links")
        ]
        assert_matches_sql(tables[0].read(), load_sql("pressure_changes"), input_dir)
        return {
            file
            for table in tables
            for file in table.read({day("2024-05-01")}).inputFiles()
        }

    assert ingest_and_list_files((1, 0.1), (2, 0.9)) < ingest_and_list_files(
        (3, 0.1), (3, 0.1), (5, 0.9)
    )
    for ratios in ([(6, 0.1)], [(4, 0.5), (7, 0.9)]):
        stop_before("pressure_changes")
        with pytest.raises(StreamingQueryException, match="stopped while writing"):
            ingest_and_list_files(*ratios)
        ingest_and_list_files()


def tick(tick_id: int, trade_time: str, receive_time: str | None = None) -> dict:
    timestamps = {
        "traded_at": at(f"2024-03-10 {trade_time}"),
        "received_at": at(f"2024-03-10 {receive_time or trade_time}"),
    }
    return timestamps | {
        "tick_id": tick_id,
        "symbol": "A",
        "price": float(tick_id),
        "quantity": 1.0,
    }


def test_every_tick_is_aggregated_or_recorded_as_late_or_missed(streams):
    batches = [
        [tick(1, "02:30"), tick(2, "07:00", "08:00"), tick(7, "23:00", "07:00")],
        [tick(1, "02:30"), tick(3, "03:00", "08:00"), tick(4, "09:00")],
        [tick(5, "01:00", "09:30"), tick(6, "03:30")],
    ]
    emitted_counts = []
    for ticks in batches:
        append_input_file(streams.inputs.folder, "trade_ticks", ticks)
        emitted_counts.append(
            closing.emit_closed_bars(streams, at("2024-03-11")).count()
        )
    assert emitted_counts == [0, 1, 0]

    read_table = streams.warehouse.read
    columns = ("slot_start", "open_price", "close_price", "trades")
    assert values(read_table("closed_bars"), *columns) == [
        (at("2024-03-10"), 1.0, 3.0, 2)
    ]
    assert values(closing.get_open_bars(streams.warehouse), "open_price") == [
        2.0,
        4.0,
        7.0,
    ]
    assert values(read_table("late_ticks"), "tick_id") == [5]
    assert values(read_table("missed_ticks"), "tick_id") == [6]


def test_future_receive_time_does_not_close_bar_early(streams):
    append_input_file(
        streams.inputs.folder,
        "trade_ticks",
        [tick(1, "02:30"), tick(2, "03:00", "23:00")],
    )
    assert closing.emit_closed_bars(streams, at("2024-03-10 08:00")).isEmpty()
    assert values(
        closing.emit_closed_bars(streams, at("2024-03-10 08:01")), "trades"
    ) == [1]


def test_bars_are_append_only_until_partition_is_compacted(streams, monkeypatch):
    monkeypatch.setattr(bars, "_MOST_PARTS", 2)

    def ingest_and_list_files(*ticks: dict) -> set[str]:
        append_input_file(streams.inputs.folder, "trade_ticks", ticks)
        bars.build_bars(streams).awaitTermination()
        dfs = map(streams.warehouse.read, ("bar_parts", "bar_corrections"))
        return {file for df in dfs for file in df.inputFiles()}

    initial_files = ingest_and_list_files(
        tick(1, "02:30"), tick(2, "01:00", "09:00"), tick(3, "09:00")
    )
    assert initial_files < ingest_and_list_files(tick(4, "03:00"))
    assert initial_files.isdisjoint(ingest_and_list_files(tick(5, "03:30")))
    columns = ("open_price", "close_price", "trades")
    assert values(streams.warehouse.read("bar_parts"), *columns) == [
        (1.0, 5.0, 3),
        (3.0, 3.0, 1),
    ]
    assert values(bars.corrected_bars(streams.warehouse), *columns) == [(2.0, 5.0, 4)]
