"""Test that the CLI passes options to jobs and reports failures through its exit status."""

from __future__ import annotations

import re

import pytest

from tests.support import at, day, values
from tickloom.cli.main import main
from tickloom.reports.catalog import REPORTS
from tickloom.sinks.warehouse import Warehouse


def run_cli(input_dir: str, warehouse_dir: str, *arguments: str) -> int:
    return main(
        [
            *arguments,
            "--inputs",
            input_dir,
            "--warehouse",
            warehouse_dir,
            "--grain",
            "month",
        ]
    )


@pytest.fixture(scope="module")
def built(spark, odd_folder, tmp_path_factory) -> Warehouse:
    """Return a warehouse populated by one full pipeline run."""
    root = str(tmp_path_factory.mktemp("warehouse"))
    assert run_cli(odd_folder, root, "run", "--at", "2025-01-07T03:00+02:00") == 0
    return Warehouse(spark, root)


@pytest.fixture
def result_of(spark, odd_folder, built, tmp_path):
    def run_and_read_output(*arguments: str):
        output_path = str(tmp_path / "output")
        assert run_cli(odd_folder, built.root, *arguments, "--output", output_path) == 0
        return spark.read.parquet(output_path)

    return run_and_read_output


def test_run_time_is_converted_to_utc(built):
    assert set(values(built.read("forecast"), "model_created_at")) == {
        at("2025-01-07 01:00")
    }


@pytest.mark.parametrize(
    ("arguments", "status"),
    [
        ("check sources", 1),
        ("check models", 1),
        ("check freshness --at 2025-01-03", 0),
        ("check freshness --at 2025-03-01", 1),
        ("build --select forecast --at 2025-01-07T01:00", 0),
        ("record --select daily_fact", 0),
        ("load sentiment-backfill", 0),
        ("learn next-day-range --cutoff 2024-12-01", 0),
        ("learn regimes --stored", 1),
        ("stream validation --files-per-batch 1", 0),
        ("publish-forecasts", 0),
        ("report daily-gaps --days 3", 1),
        ("failing-rows raw_daily unique volume", 1),
        ("quarantine", 0),
        ("reliability", 0),
        ("stalled", 0),
        ("purge --at 2024-12-01", 0),
        ("replay bars", 0),
        ("replay forecast --runs 2025-01-01", 0),
        ("replay intraday", 1),
        ("run-changes", 0),
        ("show daily_history", 0),
        ("show weekly_fact", 1),
        ("kpis", 0),
        ("kpis --days 7", 0),
        ("ranges --days 3 10", 0),
        ("report sentiment-series --days 3", 0),
        ("as-of forecast", 0),
        ("as-of market", 0),
        ("close-bars", 0),
        ("show open_bars", 0),
        ("compact", 0),
    ],
)
def test_exit_status(odd_folder, built, arguments, status):
    assert run_cli(odd_folder, built.root, *arguments.split()) == status


@pytest.mark.parametrize(
    "arguments", ["load daily", "load snapshots", "build", "refresh", "restate", "gate"]
)
def test_jobs_fail_when_input_is_missing(inputs, warehouse, arguments):
    assert run_cli(inputs.folder, warehouse.root, *arguments.split()) == 1


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_runs_on_stored_tables(odd_folder, built, name):
    assert run_cli(odd_folder, built.root, "report", name) == 0


def test_recent_prices_report_respects_days_option(result_of):
    dates = values(result_of("report", "recent-prices", "--days", "2"), "trade_date")
    assert set(dates) == {day("2025-01-03"), day("2025-01-04")}


def test_as_of_reads_history_at_given_timestamp(result_of):
    valid_from_times = values(result_of("as-of", "--at", "2024-11-01"), "valid_from")
    assert at("2024-10-30") < max(valid_from_times) <= at("2024-11-01")


def test_failing_rows_can_be_listed(result_of):
    failing_df = result_of(
        "failing-rows", "clean_sentiment", "value_range", "fear_greed_value"
    )
    assert set(values(failing_df, "fear_greed_value")) >= {-1, 101}


def test_show_sorts_forecast_by_date(odd_folder, built, capsys):
    assert run_cli(odd_folder, built.root, "show", "forecast", "--rows", "10000") == 0
    dates = re.findall(
        r"^\|[^|]*\|(\d{4}-\d\d-\d\d)", capsys.readouterr().out, re.MULTILINE
    )
    assert dates == [
        str(date) for date in values(built.read("forecast"), "prediction_date")
    ]


def test_sql_can_query_stored_tables_and_views(result_of):
    anti_join_sql = (
        "SELECT * FROM clean_daily ANTI JOIN daily_history USING (symbol, trade_date)"
    )
    assert result_of("sql", anti_join_sql).isEmpty()
