"""Tests for the dashboard reports, using hand-written rows."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import frame, values
from tickloom.models.daily import clean_daily, clean_sentiment, daily_fact
from tickloom.reports import prices, sentiment


def make_bar(number: int, close: float | None, symbol: str = "A") -> dict:
    defaults = {"open_price": 100.0, "high_price": 200.0, "low_price": 100.0}
    return defaults | {
        "symbol": symbol,
        "trade_date": date(2024, 5, number),
        "close_price": close,
    }


def mood(number: int, score: int, label: str = "Greed") -> dict:
    return {"trade_date": date(2024, 5, number), "fng_value": score, "fng_label": label}


@pytest.fixture
def moods_of(spark):
    return lambda *sentiment_rows: clean_sentiment(
        frame(spark, "raw_sentiment", *sentiment_rows)
    )


@pytest.fixture
def fact_of(spark, moods_of):
    def build_daily_fact(bars: list[dict], *sentiment_rows: dict):
        return daily_fact(
            clean_daily(frame(spark, "raw_daily", *bars)), moods_of(*sentiment_rows)
        )

    return build_daily_fact


def test_first_price_change_uses_last_close_before_window(fact_of):
    daily_df = fact_of(
        [
            make_bar(1, 10.0),
            make_bar(2, 50.0),
            make_bar(3, None),
            make_bar(19, 100.0),
            make_bar(20, 150.0),
        ]
    )
    trend_df = prices.recent_price_trend(daily_df, days=2)
    assert values(
        trend_df, "close_price", "change_vs_previous", "change_since_start"
    ) == [
        (100.0, 1.0, 0.0),
        (150.0, 0.5, 0.5),
    ]


def test_trend_windows_end_on_latest_date_across_symbols(fact_of):
    trends_df = prices.short_vs_long_trend(
        fact_of([make_bar(13, 150.0, "DELISTED"), make_bar(20, 125.0)])
    )
    assert values(trends_df, "symbol", "days_7", "avg_return_7", "avg_return_30") == [
        ("A", 1, 0.25, 0.25),
        ("DELISTED", 0, None, 0.5),
    ]


def test_correlation_requires_three_pairs_and_nonzero_variance(fact_of, moods_of):
    daily_df = fact_of([make_bar(2, 110.0), make_bar(3, 130.0), make_bar(4, 120.0)])
    sentiment_df = moods_of(mood(1, 10), mood(2, 30), mood(3, 20))
    correlation_df = sentiment.sentiment_correlation(daily_df, sentiment_df).drop(
        "symbol"
    )
    assert values(correlation_df) == [
        (0, 2, None, None),
        (1, 3, pytest.approx(1), None),
    ]


def test_small_sample_flag_counts_dates_not_bars(fact_of):
    bars = [
        make_bar(day_of_month, 150.0, f"S{i}")
        for day_of_month in (1, 2, 3)
        for i in range(40)
    ]
    report_df = sentiment.returns_by_sentiment(
        fact_of(bars, mood(1, 70), mood(2, 70, "greed"))
    )
    assert values(report_df, "sentiment_label", "bars", "dates", "small_sample") == [
        ("Greed", 40, 1, True),
        ("Unknown", 80, 2, True),
    ]


def test_forward_returns_use_calendar_days_and_start_date_sentiment(fact_of):
    daily_df = fact_of(
        [make_bar(1, 100.0), make_bar(4, 50.0), make_bar(9, 500.0)],
        mood(1, 70),
        mood(4, 30, "Fear"),
    )
    report_df = sentiment.returns_after_sentiment(daily_df)
    assert values(report_df, "sentiment_label", "days_later", "avg_change") == [
        ("Greed", 3, -0.5)
    ]
