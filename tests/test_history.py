"""Tests for SCD Type 2 history: versioning rules, recovery, and incremental vs. bulk builds."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import at, day, append_input_file, values
from tickloom.errors import DataQualityError
from tickloom.functions.clock import timestamp
from tickloom.history import replay, store
from tickloom.history.audits import find_missed_validations
from tickloom.history.store import History
from tickloom.moments import NIGHTLY_RUNS
from tickloom.operators.point_in_time import point_in_time_join, get_versions_as_of
from tickloom.operators.versions import (
    get_all_changes,
    find_invalid_versions,
    build_versions,
)
from tickloom.runtime import default_settings, create_literal_df
from tickloom.sinks.table import Table
from tickloom.sources.inputs import InputSource

TRACKED_DAY = day("2024-05-01")
STEADY_DAY = day("2024-05-02")
SCHEMA = "day date, updated_at timestamp_ntz, value string"


def hour(offset: int | None):
    return None if offset is None else at("2024-06-01") + timedelta(hours=offset)


# Run hour -> (update hour, value) of the tracked key, or None if the key is absent from the run.
TRACKED_ROW_BY_RUN = {
    10: (5, "first"),
    20: (5, "corrected without a new time"),
    30: (25, "reloaded"),
    40: (24, "restored from a backup"),
    50: None,
    60: (7, "back with an old time"),
    70: (99, "dated in the future"),
    80: None,
}
EXPECTED_VERSIONS = [
    (1, "first", hour(5), hour(25)),
    (2, "reloaded", hour(25), hour(50)),
    (3, "back with an old time", hour(50), hour(99)),
    (4, "dated in the future", hour(99), hour(99)),
]


def make_run_rows(run: int) -> list[tuple]:
    tracked_rows = (
        [(TRACKED_DAY, hour(TRACKED_ROW_BY_RUN[run][0]), TRACKED_ROW_BY_RUN[run][1])]
        if TRACKED_ROW_BY_RUN[run]
        else []
    )
    return [(STEADY_DAY, hour(0), "steady"), *tracked_rows]


def collect_tracked_versions(versions_df) -> list:
    tracked_df = versions_df.filter(F.col("day") == TRACKED_DAY)
    return values(tracked_df, "version_no", "value", "valid_from", "valid_to")


@pytest.fixture
def history(spark, tmp_path) -> History:
    return History(
        Table(spark, str(tmp_path / "history"), "run_at"), ["day"], "updated_at"
    )


def record(history: History, *runs: int, by_day: str | None = None) -> None:
    for run in runs:
        history.record(
            create_literal_df(history.table.spark, make_run_rows(run), SCHEMA),
            hour(run),
            by_day,
        )


@pytest.mark.parametrize("by_day", [None, "day"])
def test_incremental_runs_build_expected_versions_without_rewriting_changes(
    history, by_day
):
    record(history, 10)
    initial_files = set(history.table.read({hour(10).date()}).inputFiles())
    record(history, *TRACKED_ROW_BY_RUN, by_day=by_day)
    assert collect_tracked_versions(history.versions()) == EXPECTED_VERSIONS
    assert initial_files < set(history.table.read().inputFiles())
    assert history.changes().filter(F.col("day") == STEADY_DAY).count() == 1
    history.require_sound()


def test_rows_scanned_per_run_do_not_grow_with_history(spark, history, monkeypatch):
    original_read, scans = history.table.read, []

    def spy_read(*partitions):
        scans.append(original_read(*partitions))
        return scans[-1]

    monkeypatch.setattr(history.table, "read", spy_read)
    for run in range(1, 21):
        rows = [(key, hour(run), "renewed") for key in (TRACKED_DAY, STEADY_DAY)]
        history.record(create_literal_df(spark, rows, SCHEMA), hour(run))
    assert len(scans) == 19
    assert scans[0].count() == scans[-1].count() == 2
    assert history.versions().count() == 40


def test_state_is_split_across_files_and_small_change_set_is_coalesced(spark, history):
    large_history = History(history.table, ["id"], "updated_at")
    keys_df = spark.range(0, 8_000, numPartitions=8)
    with default_settings(spark, {"spark.sql.files.minPartitionNum": 8}):
        for run in (10, 20):
            updated_at = F.when(F.col("id") % 100 == 0, timestamp(hour(run)))
            current_df = keys_df.withColumn(
                "updated_at", updated_at.otherwise(timestamp(hour(0)))
            )
            large_history.record(current_df, hour(run))
    rows_per_file = values(
        large_history.table.read({None}).groupBy(F.input_file_name()).count(), "count"
    )
    assert sum(rows_per_file) == 8_000
    assert max(rows_per_file) <= 8_000 / 4
    updates_df = large_history.changes().filter("version_no = 2")
    assert values(updates_df.groupBy(F.input_file_name()).count(), "count") == [80]


@pytest.mark.parametrize("count", [8_000, 32_000])
def test_partition_size_stays_bounded_as_history_grows(
    spark, history, monkeypatch, count
):
    monkeypatch.setattr(store, "CHANGES_PER_TASK", 1_000)
    large_history = History(history.table, ["id"], "updated_at")
    for run in (10, 30):
        large_history.record(
            spark.range(count).withColumn("updated_at", timestamp(hour(run))), hour(run)
        )
    versions_df = large_history.versions().withColumn("task", F.spark_partition_id())
    partition_stats_df = versions_df.groupBy("task").agg(
        F.count("*"), F.count("valid_to")
    )
    _, row_counts, closed_counts = zip(*values(partition_stats_df), strict=True)
    assert (sum(row_counts), sum(closed_counts)) == (2 * count, count)
    assert max(row_counts) < 1_500
    intervals_df = versions_df.groupBy("version_no", "valid_from", "valid_to").count()
    assert values(intervals_df) == [
        (1, hour(10), hour(30), count),
        (2, hour(30), None, count),
    ]


def test_deleted_null_key_is_closed_only_once(spark, history):
    history.record(
        create_literal_df(spark, [(None, hour(5), "keyless")], SCHEMA), hour(10)
    )
    record(history, 50, 80)
    assert values(history.changes().filter("is_deletion"), "day", "run_at") == [
        (None, hour(50))
    ]


def compute_changes_for_runs(spark, *runs: int):
    rows = [(*row, hour(run)) for run in runs for row in make_run_rows(run)]
    all_runs_df = create_literal_df(spark, rows, f"{SCHEMA}, run timestamp_ntz")
    return get_all_changes(all_runs_df, ["day"], "updated_at", "run")


def test_bulk_built_history_supports_incremental_runs(spark, history):
    history.table.append(compute_changes_for_runs(spark, 10, 20, 30, 40, 50))
    record(history, 60, 70, 80)
    assert collect_tracked_versions(history.versions()) == EXPECTED_VERSIONS


def test_bulk_build_matches_incremental_versions(spark):
    versions_df = build_versions(
        compute_changes_for_runs(spark, *TRACKED_ROW_BY_RUN), ["day"]
    )
    assert collect_tracked_versions(versions_df) == EXPECTED_VERSIONS
    assert values(get_versions_as_of(versions_df, hour(25)), "value") == [
        "reloaded",
        "steady",
    ]
    assert values(get_versions_as_of(versions_df, hour(99)), "value") == ["steady"]


def test_repeated_or_out_of_order_run_is_skipped(history):
    record(history, 10, 30, 30, 20)
    assert history.table.version == 2


def test_missing_keys_stay_open_when_close_missing_is_disabled(history):
    record(History(history.table, ["day"], "updated_at", close_missing=False), 10, 50)
    assert collect_tracked_versions(history.versions()) == [(1, "first", hour(5), None)]


def test_detects_multiple_open_or_overlapping_versions(history):
    record(history, 10, 30)
    for valid_to, expected_fault in (
        (None, "open_but_superseded"),
        (str(hour(26)), "overlaps_next"),
    ):
        corrupted_df = history.versions().withColumn(
            "valid_to", F.lit(valid_to).cast("timestamp_ntz")
        )
        assert values(find_invalid_versions(corrupted_df, ["day"]), "fault") == [
            expected_fault
        ]


def test_detects_duplicate_keys_within_run(spark, history):
    history.record(create_literal_df(spark, make_run_rows(10) * 2, SCHEMA), hour(10))
    with pytest.raises(DataQualityError, match="misnumbered"):
        history.require_sound()


def test_point_in_time_join_reports_reason_for_unmatched_lookups(spark, history):
    record(history, 10, 50)
    outcome_by_hour = {
        4: "not_yet",
        5: "found",
        49: "found",
        50: "deleted",
        None: "invalid",
    }
    expected = [
        (TRACKED_DAY, hour(offset), outcome)
        for offset, outcome in outcome_by_hour.items()
    ]
    expected += [
        (day("2000-01-01"), hour(5), "unknown_key"),
        (None, hour(5), "invalid"),
    ]
    lookups_df = create_literal_df(
        spark, [row[:2] for row in expected], "day date, as_of timestamp_ntz"
    )
    result_df = point_in_time_join(lookups_df, history.versions(), ["day"], "as_of")
    assert sorted(values(result_df, "day", "as_of", "outcome"), key=str) == sorted(
        expected, key=str
    )


def test_late_arriving_snapshot_is_reported_as_missed_validation(inputs, warehouse):
    base_row = {"symbol": "A", "open_price": 1.0, "close_price": 1.0}
    bars = [
        base_row | {"trade_date": day(f"2024-05-{day_of_month}")}
        for day_of_month in range(24, 32)
    ]
    load_time_by_fetch_time = {hour(20): hour(30), hour(44): hour(44)}
    snapshots = [
        base_row
        | {
            "fetched_at": fetched_at,
            "snapshot_date": fetched_at.date(),
            "inserted_at": inserted_at,
        }
        for fetched_at, inserted_at in load_time_by_fetch_time.items()
    ]
    for table, rows in (
        ("raw_daily", bars),
        ("raw_sentiment", []),
        ("raw_intraday", snapshots),
    ):
        append_input_file(inputs.folder, table, rows)
    versions_df = replay.replay_forecast_runs(inputs, warehouse, [hour(25), hour(49)])
    missed_df = find_missed_validations(
        versions_df, replay.build_forecast_as_of(inputs, hour(49))
    )
    assert values(missed_df, "actual_fetched_at", "history_status") == [
        (hour(20), "forecast_only")
    ]


def test_forecast_history_state_stores_only_keys_and_metadata(spark, inputs, warehouse):
    base_row = {"symbol": "A", "open_price": 1.0, "close_price": 1.0}
    bars = [
        base_row | {"trade_date": day(f"2024-05-{day_of_month}")}
        for day_of_month in range(24, 32)
    ]
    for table, rows in (
        ("raw_daily", bars),
        ("raw_sentiment", []),
        ("raw_intraday", []),
    ):
        append_input_file(inputs.folder, table, rows)
    versions_df = replay.replay_forecast_runs(inputs, warehouse, [hour(25), hour(49)])
    assert (
        values(versions_df, "version_no", "predicted_close")
        == [(1, 1.0)] * 5 + [(2, 1.0)] * 5
    )
    forecast_history = History.of(warehouse, "forecast")
    assert forecast_history.table.periods() == {None, day("2024-06-01")}
    state_df = spark.read.parquet(*forecast_history.table.read({None}).inputFiles())
    metadata_columns = {"version_no", "run_at", "changed_at", "is_deletion"}
    assert set(state_df.columns) == {
        *forecast_history.key,
        forecast_history.updated_at,
        *metadata_columns,
    }
    assert values(state_df, "version_no") == [2] * 5


def test_replay_resumes_from_first_unapplied_run(
    spark, odd_folder, warehouse, stop_before
):
    inputs = InputSource(spark, odd_folder)
    is_first_run = F.col("extracted_at") == timestamp(NIGHTLY_RUNS[0])
    first_run_df = replay.build_extracted_facts(inputs).filter(is_first_run)
    History.of(warehouse, "daily_fact").record(
        first_run_df.drop("extracted_at"), NIGHTLY_RUNS[0]
    )
    stop_before("daily_changes")
    with pytest.raises(InterruptedError):
        replay.replay_daily_runs(inputs, warehouse)
    versions_df = replay.replay_daily_runs(inputs, warehouse)
    assert values(versions_df) == values(replay.build_daily_versions(inputs))
    replay.replay_daily_runs(inputs, warehouse)
    assert warehouse.table("daily_changes").version == len(NIGHTLY_RUNS)
