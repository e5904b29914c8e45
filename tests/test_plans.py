"""Tests for multi-step pipelines: output tables, validation, and recovery after interruption."""

from __future__ import annotations

from datetime import timedelta

import pytest

from tests.support import assert_matches_sql, values
from tickloom.errors import MissingTableError
from tickloom.history.store import HISTORY_CONFIGS, History
from tickloom.ingest.purges import purge_snapshots
from tickloom.moments import BUILD_TIME, LOAD_TIME, REBUILD_TIME
from tickloom.plans.build import build, materialize
from tickloom.plans.full_run import record_histories, run_all
from tickloom.plans.gate import publish_valid_symbols
from tickloom.plans.refresh import refresh_forecast
from tickloom.plans.revisions import backfill_and_build, restate_forecasts
from tickloom.sources.inputs import InputSource
from tickloom.statements import load_sql


@pytest.fixture
def odd_inputs(spark, odd_folder) -> InputSource:
    return InputSource(spark, odd_folder)


def test_invalid_model_selection_fails_before_any_write(odd_inputs, warehouse):
    with pytest.raises(MissingTableError, match="daily_fact"):
        build(odd_inputs, warehouse, BUILD_TIME, ["intraday_fact", "forecast"])
    with pytest.raises(MissingTableError, match="daily_fact"):
        refresh_forecast(odd_inputs, warehouse, LOAD_TIME, REBUILD_TIME)
    with pytest.raises(ValueError, match="weekly_fact"):
        build(odd_inputs, warehouse, BUILD_TIME, ["weekly_fact"])
    assert not warehouse.stored_tables()


def test_refresh_preserves_daily_fact_and_its_test_results(
    spark, odd_inputs, warehouse
):
    build(odd_inputs, warehouse, BUILD_TIME)
    assert set(warehouse.stored_tables()) == {*HISTORY_CONFIGS, "model_tests"}
    assert spark.catalog.getTable("clean_daily").isTemporary
    refresh_forecast(odd_inputs, warehouse, LOAD_TIME, REBUILD_TIME)
    assert [warehouse.table(model).version for model in HISTORY_CONFIGS] == [1, 2, 2]
    tests_per_run_df = warehouse.read("model_tests").groupBy("run_at").count()
    assert values(tests_per_run_df) == [(BUILD_TIME, 22), (REBUILD_TIME, 10)]


def test_full_run_recovers_from_interruption_at_each_stage(
    odd_inputs, warehouse, stop_before
):
    for table in ("rejected_snapshot", "forecast", "intraday_changes"):
        stop_before(table)
        with pytest.raises(InterruptedError):
            run_all(odd_inputs, warehouse, LOAD_TIME, REBUILD_TIME)
    run_all(odd_inputs, warehouse, LOAD_TIME, REBUILD_TIME)

    folder = odd_inputs.folder
    assert_matches_sql(
        warehouse.read("forecast"), load_sql("forecast_after_loads"), folder
    )
    fetch_ids = values(
        warehouse.read("raw_intraday").filter("fetch_id IS NOT NULL"), "fetch_id"
    )
    assert len(fetch_ids) == len(set(fetch_ids)) > 0
    for model, config in HISTORY_CONFIGS.items():
        keys_df = warehouse.read(model).select(*config.key).distinct()
        assert values(History.of(warehouse, model).versions(), *config.key) == values(
            keys_df
        )
    result_tables = ("source_tests", "model_tests", "source_freshness")
    assert [warehouse.read(name).count() for name in result_tables] == [11, 22, 3]


def test_second_nightly_run_closes_purged_snapshots_and_updates_only_unvalidated_forecasts(
    odd_inputs, warehouse
):
    next_run_at = REBUILD_TIME + timedelta(days=1)
    materialize(odd_inputs, warehouse, REBUILD_TIME)
    record_histories(warehouse, REBUILD_TIME)
    materialize(odd_inputs, warehouse, next_run_at, ["forecast"])
    receipts_df = purge_snapshots(odd_inputs, warehouse, next_run_at)
    materialize(warehouse, warehouse, next_run_at, ["intraday_fact"])
    record_histories(warehouse, next_run_at)

    def collect_closed_keys(model: str) -> list:
        versions_df = History.of(warehouse, model).versions()
        return values(
            versions_df.filter("valid_to IS NOT NULL"), *HISTORY_CONFIGS[model].key
        )

    purged_df = (
        receipts_df.filter("outcome = 'deleted'")
        .select("symbol", "fetched_at")
        .distinct()
    )
    unvalidated_df = warehouse.read("forecast").filter("actual_fetched_at IS NULL")
    assert collect_closed_keys("daily_fact") == []
    assert collect_closed_keys("intraday_fact") == values(purged_df) != []
    assert (
        collect_closed_keys("forecast")
        == values(unvalidated_df, "symbol", "prediction_date")
        != []
    )


def test_restatement_reports_same_changes_after_interruption(
    odd_inputs, warehouse, stop_before
):
    materialize(odd_inputs, warehouse, BUILD_TIME)
    stop_before("restated_forecasts")
    with pytest.raises(InterruptedError):
        restate_forecasts(odd_inputs, warehouse, LOAD_TIME, REBUILD_TIME)
    restated_df = restate_forecasts(odd_inputs, warehouse, LOAD_TIME, REBUILD_TIME)
    assert_matches_sql(restated_df, load_sql("restated_forecasts"), odd_inputs.folder)
    assert warehouse.table("intraday_fact").version == 1


def test_resumed_backfill_does_not_insert_duplicates(
    odd_inputs, warehouse, stop_before
):
    stop_before("model_tests")
    with pytest.raises(InterruptedError):
        backfill_and_build(odd_inputs, warehouse, LOAD_TIME, REBUILD_TIME)
    snapshots_before = values(warehouse.read("raw_intraday"))
    forecast_df = backfill_and_build(odd_inputs, warehouse, LOAD_TIME, REBUILD_TIME)
    assert values(warehouse.read("raw_intraday")) == snapshots_before
    assert_matches_sql(
        forecast_df, load_sql("forecast_after_backfills"), odd_inputs.folder
    )


def test_full_run_without_input_builds_empty_tables(inputs, warehouse):
    summary_df = run_all(inputs, warehouse, LOAD_TIME, REBUILD_TIME).summary()
    assert set(values(summary_df, "row_count", "first_date", "failed_tests")) == {
        (0, None, 0)
    }


def test_quality_gate_publishes_only_valid_symbols_and_quarantines_invalid_rows(
    spark, sample_folder, warehouse
):
    gate_results = publish_valid_symbols(
        InputSource(spark, sample_folder), warehouse, BUILD_TIME
    ).collect()
    for feed in ("daily", "intraday"):
        published_symbols = {
            row.symbol for row in gate_results if row[f"{feed}_status"] == "published"
        }
        assert (
            set(values(warehouse.read(f"published_{feed}_fact"), "symbol"))
            == published_symbols
            != set()
        )
    published_symbols = {
        row.symbol for row in gate_results if row.forecast_status == "published"
    }
    assert (
        set(values(warehouse.read("published_forecast"), "symbol")) <= published_symbols
    )
    assert warehouse.read("bad_daily_rows").count() == sum(
        row.bad_daily_rows for row in gate_results
    )
    occurrence_counts = values(warehouse.read("bad_snapshot_rows"), "copies")
    assert sum(occurrence_counts) == sum(row.bad_snapshot_rows for row in gate_results)
