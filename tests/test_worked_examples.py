"""Test queries against hand-calculated results, using small datasets that cover boundary cases."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pytest import approx

from tests.support import append_input_file, values
from tickloom.forecasting import queries as forecasting
from tickloom.history import queries as history
from tickloom.quality import queries as quality
from tickloom.reports import queries as reports


def may_date(number: int) -> date:
    return date(2024, 4, 30) + timedelta(days=number)


def moment(number: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2024, 4, 30, hour, minute) + timedelta(days=number)


def make_bar(
    symbol: str, number: int, open_: float | None, close: float | None, **extra
) -> dict:
    return dict(
        symbol=symbol,
        trade_date=may_date(number),
        open_price=open_,
        close_price=close,
        **extra,
    )


def snapshot(symbol: str, time: datetime, close: float | None = 1.0, **extra) -> dict:
    time_fields = {
        "fetched_at": time,
        "snapshot_date": time.date(),
        "snapshot_hour": time.hour,
    }
    return {"symbol": symbol, "close_price": close} | time_fields | extra


@pytest.fixture
def result_on(spark, tmp_path):
    def run_query(query, **tables: list[dict]) -> list:
        for table, rows in tables.items():
            append_input_file(tmp_path, table, rows)
        return values(query(spark, str(tmp_path)))

    return run_query


def test_daily_gaps_are_found_between_existing_dates_even_with_null_prices(result_on):
    bars = [make_bar("A", day, None, None) for day in (1, 2, 4, 8)] + [
        make_bar("B", 5, 1.0, 1.0)
    ]
    assert result_on(quality.find_daily_gaps, raw_daily=bars) == [
        ("A", may_date(3), may_date(4), 1),
        ("A", may_date(5), may_date(8), 3),
    ]


def test_schedule_slot_only_counts_snapshots_in_its_first_hour(result_on):
    times = [moment(1), moment(1), moment(1, 0, 59), moment(1, 1), moment(1, 20)]
    times += [moment(3, hour) for hour in range(0, 24, 4)]
    snapshots = [snapshot("A", time) for time in times] + [{"symbol": "A"}]
    assert result_on(quality.check_snapshot_schedule, raw_intraday=snapshots) == [
        ("A", may_date(1), 2, "4,8,12,16", 1, 1),
        ("A", may_date(2), 0, "0,4,8,12,16,20", 0, 0),
        ("A", may_date(3), 6, "", 0, 0),
    ]


def test_repeated_rows_with_null_timestamp_are_incomplete_but_not_duplicate_keys(
    result_on,
):
    duplicate = snapshot("A", moment(1))
    no_timestamp = {"symbol": "B", "snapshot_hour": 4}
    rows = [duplicate, duplicate, no_timestamp, no_timestamp]
    rows += [snapshot("C", moment(1), None), snapshot("D", moment(1))]
    assert result_on(quality.check_snapshot_rows, raw_intraday=rows) == [
        ("A", moment(1), may_date(1), 0, 1.0, 2, True, ""),
        ("B", None, None, 4, None, 2, False, "fetched_at,snapshot_date,close_price"),
        ("C", moment(1), may_date(1), 0, None, 1, False, "close_price"),
    ]


def test_snapshot_close_on_daily_range_boundary_is_consistent(result_on):
    bars = [
        make_bar("A", n, 0.0, 100.0, low_price=75.0, high_price=125.0)
        for n in (1, 2, 3)
    ]
    closes = {1: 125.0, 2: 50.0, 3: None, 4: 100.0}
    snapshots = [
        snapshot("A", moment(n, 8), close, open_price=1.0)
        for n, close in closes.items()
    ]
    snapshots.append(snapshot("A", moment(3, 4), 100.0))
    query = quality.reconcile_daily_with_snapshots
    assert result_on(query, raw_daily=bars, raw_intraday=snapshots) == [
        ("A", may_date(1), 100.0, 125.0, moment(1, 8), None, 25.0, "consistent"),
        ("A", may_date(2), 100.0, 50.0, moment(2, 8), None, -50.0, "outside_range"),
        ("A", may_date(3), 100.0, None, moment(3, 8), None, None, "incomplete"),
        ("A", may_date(4), None, 100.0, moment(4, 8), None, None, "no_daily_bar"),
    ]


# After seven flat days, May 8 is a base date with a trailing mean return of 0. Its return of 7
# raises the next mean to 1, so May 9 forecasts a daily doubling. May 10 has a null return and is
# not a base date.
TWO_BASE_BARS = [
    *(make_bar("A", day, 10.0, 10.0) for day in range(1, 8)),
    make_bar("A", 8, 10.0, 80.0),
    make_bar("A", 9, 100.0, 100.0),
    make_bar("A", 10, None, 160.0),
]


def test_eighth_record_is_first_base_and_excludes_its_own_return(result_on):
    assert result_on(forecasting.forecast_all_horizons, raw_daily=TWO_BASE_BARS) == [
        *(
            ("A", may_date(8), k, may_date(8 + k), 80.0, 80.0, "neutral", k == 1)
            for k in range(1, 6)
        ),
        *(
            ("A", may_date(9), k, may_date(9 + k), 100.0, 100.0 * 2**k, "up", True)
            for k in range(1, 6)
        ),
    ]


def test_revision_trail_spans_earliest_to_latest_base_date(result_on):
    revised = {10: 200.0, 11: 400.0, 12: 800.0, 13: 1_600.0}
    assert result_on(forecasting.forecast_revision_trail, raw_daily=TWO_BASE_BARS) == [
        ("A", may_date(9), 1, may_date(8), 80.0, may_date(8), 80.0, 80.0, 80.0, 0),
        *(
            ("A", may_date(n), 2, may_date(8), 80.0, may_date(9), p, 80.0, p, 1)
            for n, p in revised.items()
        ),
        (
            "A",
            may_date(14),
            1,
            may_date(9),
            3_200.0,
            may_date(9),
            3_200.0,
            3_200.0,
            3_200.0,
            0,
        ),
    ]


def test_horizon_backtest_uses_actual_closes_from_days_with_null_returns(result_on):
    assert result_on(
        forecasting.forecast_horizon_backtest, raw_daily=TWO_BASE_BARS
    ) == [
        ("A", 1, 2, approx((25 + 20) / 2), approx((25 + 60) / 2), 0.5),
        ("A", 2, 1, approx(100), approx(100), 0.0),
    ]


def test_window_backtest_breaks_ties_by_smallest_window(result_on):
    bars = [
        make_bar("A", day, 10.0, 310.0 if day == 1 else 10.0) for day in range(1, 33)
    ]
    assert result_on(forecasting.forecast_window_backtest, raw_daily=bars) == [
        ("A", 3, 1, 0.0, True),
        ("A", 7, 1, 0.0, False),
        ("A", 14, 1, 0.0, False),
        ("A", 30, 1, approx(50), False),
    ]


def make_extract_row(
    run_day: int, symbol: str, load_day: int, close: float | None = 1.0, volume: int = 5
) -> dict:
    timestamps = {
        "extracted_at": moment(run_day),
        "inserted_at": moment(load_day),
        "fetched_at": moment(run_day),
    }
    return make_bar(symbol, 1, 1.0, close, volume=volume, **timestamps)


# A is corrected without a new load timestamp, B is reloaded, and C is deleted and then reinserted.
EXTRACTS = [
    *(make_extract_row(10, symbol, 2) for symbol in "ABC"),
    make_extract_row(11, "A", 2),
    make_extract_row(11, "B", 11, 2.0),
    make_extract_row(12, "A", 2, None, volume=6),
    make_extract_row(12, "B", 11, 2.0),
    make_extract_row(12, "C", 2, 3.0),
    make_extract_row(12, "D", 12),
]


def test_run_changes_count_each_key_once_per_run(result_on):
    assert result_on(
        history.history_run_changes, daily_extracts=EXTRACTS, raw_sentiment=[]
    ) == [
        (moment(10), 3, 0, 0, 0, 0, 3, 3),
        (moment(11), 0, 1, 1, 0, 1, 2, 4),
        (moment(12), 1, 0, 2, 1, 0, 4, 6),
    ]


def test_missed_corrections_only_include_changes_without_a_new_version(result_on):
    missed_corrections = result_on(
        history.history_missed_corrections, daily_extracts=EXTRACTS, raw_sentiment=[]
    )
    assert missed_corrections == [("A", may_date(1), 1, 2, 1.0, None, 5, 6, moment(12))]


@pytest.fixture(scope="module")
def market(tmp_path_factory) -> str:
    """Write market inputs in which symbols A and B have constant prices, and return the folder.

    Every forecast is 100 and neutral, so each error is the actual price minus 100.
    """

    def make_market_snapshot(
        symbol: str, time: datetime, close: float, spread: float | None, buy_ratio
    ) -> dict:
        prices = {
            "open_price": 100.0,
            "low_price": 100.0,
            "high_price": spread and 100 + spread,
        }
        order_flow = {"taker_buy_ratio": buy_ratio, "volume_quote": 30.0, "trades": 3}
        return snapshot(symbol, time, close, **prices, **order_flow)

    folder = tmp_path_factory.mktemp("market")
    price_range = {"low_price": 100.0, "high_price": 125.0}
    bars = [
        make_bar(symbol, n, 100.0, 100.0, **price_range)
        for symbol in "AB"
        for n in range(1, 11)
    ]
    sentiment = {8: (20, "Fear"), 9: (101, "greed"), 11: (50, "Neutral")}
    append_input_file(folder, "raw_daily", [*bars, make_bar("C", 9, 100.0, 175.0)])
    append_input_file(
        folder,
        "raw_sentiment",
        [
            dict(trade_date=may_date(n), fng_value=v, fng_label=label)
            for n, (v, label) in sentiment.items()
        ],
    )
    append_input_file(
        folder,
        "raw_intraday",
        [
            make_market_snapshot("A", moment(9, 4), 500.0, 50.0, 0.45),
            make_market_snapshot("A", moment(9, 8), 110.0, 2.0, 0.55),
            make_market_snapshot("A", moment(10, 8), 100.0, 10.0, None),
            make_market_snapshot("B", moment(9, 8), 80.0, 4.0, 0.6),
            make_market_snapshot("B", moment(10, 8), 105.0, None, 0.5),
        ],
    )
    return str(folder)


def test_errors_by_date_use_the_last_snapshot_of_the_day(spark, market):
    expected = [
        (may_date(9), 2, -5.0, 15.0, 20.0, 3.0, 0.0),
        (may_date(10), 2, 2.5, 2.5, 5.0, 10.0, 0.5),
    ]
    assert values(reports.report_error_over_time(spark, market)) == expected
    assert values(reports.report_error_over_time(spark, market, days=1)) == expected[1:]


def test_volatility_band_includes_lower_bound(spark, market):
    assert values(reports.report_error_by_volatility(spark, market)) == [
        ("10_and_over", 1, 1, 0.0, 1.0),
        ("2_to_5", 2, 2, 15.0, 0.0),
        ("unknown", 1, 1, 5.0, 0.0),
    ]


def test_errors_are_grouped_by_base_date_sentiment(spark, market):
    assert values(reports.report_error_by_sentiment_and_pressure(spark, market)) == [
        ("Fear", "strong_buy_pressure", 2, -5.0, 15.0, 0.0),
        ("Unknown", "moderate_buy_pressure", 1, 5.0, 5.0, 0.0),
        ("Unknown", "strong_sell_pressure", 1, 0.0, 0.0, 1.0),
    ]


def test_sentiment_series_has_one_row_per_index_date(spark, market):
    expected = [
        (may_date(8), 20, "Fear", 2, 0.0, 0.25),
        (may_date(9), 101, "greed", 3, 0.25, 0.25),
        (may_date(11), 50, "Neutral", 0, None, None),
    ]
    assert values(reports.report_sentiment_series(spark, market)) == expected
    assert (
        values(reports.report_sentiment_series(spark, market, days=2)) == expected[1:2]
    )


def test_null_buy_ratio_counts_as_strong_sell_pressure(spark, market):
    assert values(reports.report_pressure_by_hour(spark, market)) == [
        ("A", 4, 1, 0.45, 50.0, 10.0, 0.0, 0.0, 1.0),
        ("A", 8, 2, 0.55, 6.0, 10.0, 0.5, 0.5, 0.5),
        ("B", 8, 2, approx(0.55), 4.0, 10.0, 0.5, 0.0, 0.5),
    ]


def test_price_chart_includes_date_range_and_future_forecasts(spark, market):
    chart_df = reports.report_price_vs_forecast(spark, market, days=2).filter(
        "symbol != 'B'"
    )
    assert values(chart_df) == [
        ("A", may_date(9), 100.0, 100.0, 110.0, 1, "validated_with_realtime"),
        ("A", may_date(10), 100.0, 100.0, 100.0, 1, "validated_with_realtime"),
        *(
            ("A", may_date(10 + k), None, 100.0, None, k, "forecast_only")
            for k in range(1, 6)
        ),
        ("C", may_date(9), 175.0, None, None, None, None),
    ]


def test_kpi_date_range_filters_averages_but_not_latest_price_or_sentiment(
    spark, market
):
    assert values(reports.publish_dashboard_kpis(spark, market)) == [
        ("A", 100.0, moment(10, 8), 50, "Neutral", 0.0, 2, 5.0, 5.0, 0.5),
        ("B", 105.0, moment(10, 8), 50, "Neutral", 0.0, 2, 12.5, 12.5, 0.0),
        ("C", None, None, 50, "Neutral", 0.75, 0, None, None, None),
    ]
    assert values(reports.publish_dashboard_kpis(spark, market, days=1)) == [
        ("A", 100.0, moment(10, 8), 50, "Neutral", 0.0, 1, 0.0, 0.0, 1.0),
        ("B", 105.0, moment(10, 8), 50, "Neutral", 0.0, 1, 5.0, 5.0, 0.0),
    ]


def test_one_day_range_covers_only_latest_bar_date(spark, market):
    assert values(reports.publish_dashboard_ranges(spark, market, [1])) == [
        (1, "date", "2024-05-10", 2, 0.0, None, 2, 2.5, 2.5, 0.5),
        (1, "sentiment", "Unknown", 2, 0.0, None, 2, 2.5, 2.5, 0.5),
        (1, "symbol", "A", 1, 0.0, None, 1, 0.0, 0.0, 1.0),
        (1, "symbol", "B", 1, 0.0, None, 1, 5.0, 5.0, 0.0),
        (1, "volatility", "10_and_over", 0, None, None, 1, 0.0, 0.0, 1.0),
        (1, "volatility", "unknown", 0, None, None, 1, 5.0, 5.0, 0.0),
    ]
