"""Tests for ingestion. All API responses are synthetic, and some are intentionally malformed."""

from __future__ import annotations

import json
from itertools import product

import pytest

from tests.support import at, day, frame, append_input_file, values
from tickloom.errors import EmptyBatchError
from tickloom.ingest import loads
from tickloom.ingest.landing import get_or_create_raw_table
from tickloom.ingest.nightly import load_nightly
from tickloom.ingest.purges import purge_snapshots
from tickloom.ingest.rejects import summarize_fetch_reliability, quarantine_fetches
from tickloom.sinks.warehouse import Warehouse
from tickloom.sources.bar_files import read_bar_files
from tickloom.sources.inputs import InputSource
from tickloom.sources.schemas import PRICE_COLUMNS
from tickloom.sources.sentiment import parse_scheduled_readings
from tickloom.sources.snapshots import (
    parse_exchange_responses,
    parse_scheduled_snapshots,
)

MAY_1 = day("2024-05-01")
MAY_1_SECONDS = 1_714_521_600
FIRST_LOAD = at("2024-05-02 01:00")
SECOND_LOAD = at("2024-05-03 01:00")
VALID_BAR_PAYLOAD = '[[0,"1","2","0.5","1.5","10",0,"15",3,"4","6"]]'
VALID_CAP_PAYLOAD = '{"market_caps":[[0,1]]}'

PRICE_LOADS = [loads.load_daily_bars, loads.load_snapshots]
ALL_LOADS = [
    *PRICE_LOADS,
    loads.load_sentiment,
    loads.load_daily_backfill,
    loads.load_sentiment_backfill,
    loads.load_end_of_day_snapshots,
]


def fetch(fetch_id: int, **overrides) -> dict:
    return {
        "fetch_id": fetch_id,
        "symbol": "A",
        "fetch_kind": "scheduled",
        "run_date": MAY_1,
        "end_date": day("2024-05-02"),
        "fetched_at": at("2024-05-02 00:30"),
        "answered_at": at("2024-05-02 00:30"),
        "http_status": 200,
    } | overrides


def make_bars(price: float) -> list[dict]:
    return [dict.fromkeys(PRICE_COLUMNS, price) | {"bar_date": MAY_1, "volume": 1}]


def collect_tables(warehouse: Warehouse) -> dict[str, list]:
    return {
        name: values(table.read()) for name, table in warehouse.stored_tables().items()
    }


def test_upsert_preserves_inserted_at_and_ignores_stale_fetch(inputs, warehouse):
    append_input_file(inputs.folder, "daily_fetches", [fetch(1, bars=make_bars(100.0))])
    loads.load_daily_bars(inputs, warehouse, FIRST_LOAD)
    corrected_fetch = fetch(2, bars=make_bars(101.004), fetched_at=at("2024-05-03"))
    for incoming_fetch in (corrected_fetch, fetch(3, bars=make_bars(99.0))):
        fetches_df = frame(inputs.spark, "daily_fetches", incoming_fetch)
        loads.merge_daily_fetches(fetches_df, inputs, warehouse, SECOND_LOAD)
    stored_rows = values(
        warehouse.read("raw_daily"), "close_price", "fetched_at", "inserted_at"
    )
    assert stored_rows == [(101.0, at("2024-05-03"), FIRST_LOAD)]


@pytest.mark.parametrize(
    "load", [load for load in ALL_LOADS if load not in PRICE_LOADS]
)
def test_optional_load_returns_empty_table_without_input(inputs, warehouse, load):
    assert load(inputs, warehouse, FIRST_LOAD).isEmpty()


@pytest.mark.parametrize("load", PRICE_LOADS)
def test_price_load_fails_on_empty_batch_without_writing(inputs, warehouse, load):
    append_input_file(inputs.folder, "daily_fetches", [])
    with pytest.raises(EmptyBatchError):
        load(inputs, warehouse, FIRST_LOAD)
    assert not warehouse.stored_tables()


@pytest.mark.parametrize("load", ALL_LOADS)
def test_load_is_idempotent(spark, odd_folder, warehouse, load):
    load(InputSource(spark, odd_folder), warehouse, FIRST_LOAD)
    tables_before = collect_tables(warehouse)
    load(InputSource(spark, odd_folder), warehouse, SECOND_LOAD)
    assert collect_tables(warehouse) == tables_before


def test_nightly_pipeline_resumes_after_interruption_between_loads(
    spark, odd_folder, warehouse, stop_before
):
    inputs = InputSource(spark, odd_folder)
    reference_warehouse = Warehouse.scratch(spark)
    expected_report = values(load_nightly(inputs, reference_warehouse, FIRST_LOAD))
    stop_before("raw_sentiment")
    with pytest.raises(InterruptedError):
        load_nightly(inputs, warehouse, FIRST_LOAD)
    assert values(warehouse.read("raw_daily")) == values(
        reference_warehouse.read("raw_daily")
    )
    assert values(load_nightly(inputs, warehouse, FIRST_LOAD)) == expected_report
    assert collect_tables(warehouse) == collect_tables(reference_warehouse)


def test_sentiment_uses_requested_date_or_falls_back_to_latest(spark):
    def make_response(fetch_id: int, *readings: tuple) -> dict:
        data = [{"timestamp": seconds, "value": value} for seconds, value in readings]
        return fetch(fetch_id, payload=json.dumps({"data": data}))

    may_2_reading = (MAY_1_SECONDS + 86_400, "60")
    responses_df = frame(
        spark,
        "sentiment_fetches",
        make_response(1, may_2_reading, (str(MAY_1_SECONDS), 40), ("soon", 1)),
        make_response(2, may_2_reading),
        make_response(3, ("soon", 1), (MAY_1_SECONDS, 40)),
    )
    readings_df = parse_scheduled_readings(responses_df)
    valid_rows = values(
        readings_df.filter("reason IS NULL"), "trade_date", "fng_value", "is_fallback"
    )
    assert valid_rows == [(MAY_1, 40, False), (MAY_1, 60, True)]
    assert values(readings_df.filter("fetch_id = 3"), "reason") == ["bad_value"]


def test_snapshot_is_parsed_by_position_and_market_cap_is_truncated(spark):
    kline_fetches = [
        fetch(1, payload='[[0,"1.005","2","0.5","1.5","10",0,"15",3,"4","6"]]'),
        fetch(2, payload='[[0,"1","1","1","1","0",0,"0",0,"0","0"]]'),
    ]
    cap_fetches = [
        fetch(n, payload='{"market_caps":[[0,1],[1,1900000000000.7]]}')
        for n in (1, 2, 2)
    ]
    snapshots_df = parse_scheduled_snapshots(
        frame(spark, "kline_fetches", *kline_fetches),
        frame(spark, "cap_fetches", *cap_fetches),
    )
    assert values(
        snapshots_df, "open_price", "trades", "taker_buy_ratio", "market_cap_usd"
    ) == [
        (1.0, 0, None, 1_900_000_000_000),
        (1.01, 3, 0.4, 1_900_000_000_000),
    ]


def test_failed_fetches_are_quarantined_with_raw_payload(inputs, warehouse):
    error_page = "<html>" + "busy " * 50_000
    append_input_file(
        inputs.folder,
        "sentiment_fetches",
        [fetch(1, payload=error_page), fetch(1, payload=error_page)],
    )
    loads.load_sentiment(inputs, warehouse, FIRST_LOAD)
    for rejected_df in (
        warehouse.read("rejected_sentiment"),
        quarantine_fetches(inputs, warehouse),
    ):
        assert values(rejected_df, "fetch_id", "reason", "content") == [
            (1, "malformed", error_page)
        ]
    assert warehouse.read("raw_sentiment").isEmpty()


def test_due_purge_deletes_all_matches_idempotently_and_preserves_other_partitions(
    inputs, warehouse, stop_before
):
    def make_snapshot(symbol: str, fetched_at: str | None) -> dict:
        return {"symbol": symbol, "fetched_at": fetched_at and at(fetched_at)}

    due_row = make_snapshot("A", "2024-05-01")
    pending_row = make_snapshot("A", "2024-06-01")
    other_rows = [make_snapshot("B", "2024-05-01"), make_snapshot("C", None)]
    append_input_file(
        inputs.folder, "raw_intraday", [due_row, due_row, pending_row, *other_rows]
    )
    purge_requests = [
        due_row | {"purge_id": 1, "purged_at": FIRST_LOAD},
        pending_row | {"purge_id": 2, "purged_at": SECOND_LOAD},
    ]
    append_input_file(inputs.folder, "snapshot_purges", purge_requests)
    june_partition = {day("2024-06-01")}
    june_files = (
        get_or_create_raw_table(inputs, warehouse, "raw_intraday")
        .read(june_partition)
        .inputFiles()
    )

    stop_before("raw_intraday")
    with pytest.raises(InterruptedError):
        purge_snapshots(inputs, warehouse, FIRST_LOAD)
    for _ in range(2):
        receipts_df = purge_snapshots(inputs, warehouse, FIRST_LOAD)
        assert values(receipts_df, "outcome", "rows_deleted") == [
            ("deleted", 2),
            ("pending", 0),
        ]
        assert values(warehouse.read("raw_intraday"), "symbol") == ["A", "B", "C"]
        assert warehouse.table("purge_receipts").version == 1
        assert warehouse.table("raw_intraday").version == 2
    assert (
        warehouse.table("raw_intraday").read(june_partition).inputFiles() == june_files
    )
    assert values(purge_snapshots(inputs, warehouse, SECOND_LOAD), "rows_deleted") == [
        1,
        2,
    ]


def test_purged_snapshot_is_not_reloaded(inputs, warehouse):
    kline_fetches = [
        fetch(1, payload=VALID_BAR_PAYLOAD),
        fetch(2, payload=VALID_BAR_PAYLOAD, symbol="B"),
    ]
    append_input_file(inputs.folder, "kline_fetches", kline_fetches)
    append_input_file(
        inputs.folder,
        "cap_fetches",
        [fetch(n, payload=VALID_CAP_PAYLOAD) for n in (1, 2)],
    )
    append_input_file(
        inputs.folder,
        "snapshot_purges",
        [kline_fetches[0] | {"purge_id": 1, "purged_at": FIRST_LOAD}],
    )
    loads.load_snapshots(inputs, warehouse, FIRST_LOAD)
    purge_snapshots(inputs, warehouse, FIRST_LOAD)
    assert loads.load_snapshots(inputs, warehouse, SECOND_LOAD).isEmpty()
    assert values(warehouse.read("raw_intraday"), "symbol") == ["B"]


def test_number_validation_is_independent_of_other_array_elements(spark):
    reason_by_literal = {
        "31": None,
        '"31"': None,
        "31.0": "bad_value",
        '"31.0"': "bad_value",
    }
    cases = list(enumerate(product(reason_by_literal, ["", ",7"])))
    expected = [(n, reason_by_literal[literal]) for n, (literal, _) in cases]
    sentiment_template = '{"data":[{"timestamp":1714521600,"value":%s}%s]}'
    kline_template = '[[0,"1","2","1","1","10",0,"15",%s,"4","6"]%s]'
    for parse, table, template in (
        (parse_scheduled_readings, "sentiment_fetches", sentiment_template),
        (parse_exchange_responses, "kline_fetches", kline_template),
    ):
        responses_df = frame(
            spark, table, *(fetch(n, payload=template % case) for n, case in cases)
        )
        assert values(parse(responses_df), "fetch_id", "reason") == expected


def test_requests_are_classified_by_attempt_order(inputs, warehouse):
    outcomes_by_day = {1: "+", 2: "+-", 3: "-+-", 4: "--", 5: "---"}
    attempts = [
        fetch(
            10 * day_of_month + attempt_index,
            run_date=day(f"2024-05-0{day_of_month}"),
            fetched_at=at(f"2024-05-09 00:0{attempt_index}"),
            bars=make_bars(1.0) if outcome == "+" else [],
        )
        for day_of_month, outcomes in outcomes_by_day.items()
        for attempt_index, outcome in enumerate(outcomes)
    ]
    append_input_file(inputs.folder, "daily_fetches", attempts * 2)
    assert [row[2:] for row in values(summarize_fetch_reliability(inputs))] == [
        (1, 1, 1, 0, 0, 0),
        (1, 2, 1, 0, 0, 0),
        (1, 3, 0, 1, 0, 0),
        (1, 2, 0, 0, 1, 0),
        (1, 3, 0, 0, 1, 1),
    ]
    rejected_df = quarantine_fetches(inputs, warehouse)
    assert values(rejected_df, "fetch_id") == [21, 30, 32, 40, 41, 50, 51, 52]
    assert values(rejected_df.filter("recovered"), "fetch_id") == [30]


def test_read_bar_files_uses_half_open_range_and_quarantines_corrupt_records(
    spark, tmp_path, warehouse
):
    def make_json_line(date: str, **overrides) -> str:
        bar = {
            "symbol": "A",
            "Date": date,
            "Open": 1,
            "High": 2,
            "Low": 1,
            "Close": 2,
            "Volume": 3,
        }
        return json.dumps(bar | overrides)

    incomplete_line = make_json_line("2024-05-03", Low=None)
    lines_by_month = {
        "2024-04": ["broken, but never opened"],
        "2024-05": [
            make_json_line("2024-05-01"),
            make_json_line("2024-05-02"),
            "{broken",
            incomplete_line,
        ],
        "2024-06": [make_json_line("2024-06-01"), make_json_line("2024-06-02")],
    }
    for month, lines in lines_by_month.items():
        (tmp_path / "landing" / f"month={month}").mkdir(parents=True)
        (tmp_path / "landing" / f"month={month}" / "bars.json").write_text(
            "\n".join(lines)
        )
    quarantine_table = warehouse.table("unreadable_lines")
    bars_df = read_bar_files(
        spark,
        str(tmp_path / "landing"),
        day("2024-05-02"),
        day("2024-06-02"),
        quarantine_table,
    )
    assert values(bars_df, "trade_date") == [day("2024-05-02"), day("2024-06-01")]
    assert values(quarantine_table.read(), "line") == ["{broken"]
