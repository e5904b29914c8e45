"""Test the baseline forecast on synthetic series and recursive models against Python references."""

from __future__ import annotations

import math
from datetime import timedelta
from random import Random

import pytest

from tests.support import at, day, frame, values
from tickloom.forecasting import baseline, smoothing
from tickloom.forecasting.validation import build_validated_forecast
from tickloom.models.daily import clean_daily, clean_sentiment, daily_fact, daily_prices
from tickloom.models.intraday import intraday_fact

BUILD_TIME = at("2024-06-01")


def nth_day(number: int):
    return day("2024-04-30") + timedelta(days=number)


def make_bar(
    number: int, open_: float | None = 100.0, close: float = 101.0, symbol: str = "A"
) -> dict:
    return {
        "symbol": symbol,
        "trade_date": nth_day(number),
        "open_price": open_,
        "close_price": close,
    }


def snapshot(timestamp: str, close: float | None) -> dict:
    time_fields = {"fetched_at": at(timestamp), "snapshot_date": at(timestamp).date()}
    return time_fields | {"symbol": "A", "close_price": close}


def build_forecast(spark, bars: list[dict], *snapshots: dict):
    daily_df = daily_fact(
        clean_daily(frame(spark, "raw_daily", *bars)),
        clean_sentiment(frame(spark, "raw_sentiment")),
    )
    return build_validated_forecast(
        daily_df, intraday_fact(frame(spark, "raw_intraday", *snapshots)), BUILD_TIME
    )


WEEK_OF_BARS = [make_bar(number) for number in range(1, 8)]


def test_forecast_starts_at_eighth_record_and_excludes_base_date_return(spark):
    assert build_forecast(spark, WEEK_OF_BARS).isEmpty()
    forecast_df = build_forecast(spark, [*WEEK_OF_BARS, make_bar(8, 50.0, 100.0)])
    assert values(forecast_df, "predicted_close") == [
        101.0,
        102.01,
        103.03,
        104.06,
        105.1,
    ]


def test_days_without_returns_are_excluded_from_lookback(spark):
    forecast_df = build_forecast(
        spark, [*WEEK_OF_BARS, make_bar(8, None), make_bar(9, 0.0), make_bar(10)]
    )
    assert set(values(forecast_df, "base_date")) == {nth_day(10)}


def test_each_prediction_uses_latest_base_date_within_horizon(spark):
    daily_df = daily_prices(
        frame(
            spark, "raw_daily", *WEEK_OF_BARS, make_bar(8), make_bar(10), make_bar(20)
        )
    )
    horizons = {8: 2, 10: 5, 20: 5}
    assert values(
        baseline.get_latest_forecasts(daily_df), "base_date", "day_ahead"
    ) == [
        (nth_day(base_day), offset + 1)
        for base_day, horizon in horizons.items()
        for offset in range(horizon)
    ]


def test_forecast_is_validated_against_last_snapshot_of_day(spark):
    forecast_df = build_forecast(
        spark,
        [*WEEK_OF_BARS, make_bar(8, close=100.0)],
        snapshot("2024-05-09 04:00", 105.0),
        snapshot("2024-05-09 20:00", None),
        snapshot("2024-05-10 20:00", 100.0),
        snapshot("2024-05-10 16:00", 105.0),
    ).filter("day_ahead <= 3")
    assert values(
        forecast_df, "day_ahead", "error_usd", "error_pct", "direction_match"
    ) == [
        (1, None, None, None),
        (2, -2.01, -1.9704, False),
        (3, None, None, None),
    ]
    assert values(forecast_df, "record_updated_at", "validation_status") == [
        (at("2024-05-09 20:00"), "forecast_only"),
        (at("2024-05-10 20:00"), "validated_with_realtime"),
        (BUILD_TIME, "forecast_only"),
    ]


@pytest.fixture(scope="module")
def series() -> dict[str, list[float]]:
    """Generate returns by symbol: near each model's minimum length, flat, crashing and trending."""
    rng = Random(3)
    random_series = {
        f"N{length}": [
            rng.gauss(0, 0.01 * (1 + 3 * (i // 15 % 2))) for i in range(length)
        ]
        for length in (1, 29, 30, 59, 60, 150)
    }
    trend = [i / 1_000 for i in range(70)]
    return random_series | {
        "FLAT": [0.0] * 64,
        "CRASH": [*random_series["N60"], -0.99, 40.0, 0.0],
        "TREND": trend,
    }


@pytest.fixture(params=[7, 10_000], ids=["series_span_batches", "one_batch"])
def daily(request, spark, series):
    bars = [
        row
        for symbol, returns in series.items()
        for i, ret in enumerate(returns)
        for row in (
            make_bar(3 * i, 1.0, 1 + ret, symbol),
            make_bar(3 * i + 1, 0.0, 1.0, symbol),
        )
    ]
    Random(4).shuffle(bars)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", request.param)
    yield daily_prices(frame(spark, "raw_daily", *bars))
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_exponential_smoothing_matches_reference(daily, series):
    expected = []
    for _, returns in sorted(series.items()):
        level = returns[0]
        expected += [level := 0.25 * ret + 0.75 * level for ret in returns]
    actual = values(
        smoothing.compute_smoothed_forecast(daily),
        "symbol",
        "trade_date",
        "smoothed_return",
    )
    assert [smoothed for *_, smoothed in actual] == pytest.approx(expected)


def test_tuned_smoothing_weight_matches_grid_search(daily, series):
    def evaluate_weight(returns: list[float], weight: float) -> tuple[float, float]:
        squared_error_sum = prediction = 0.0
        for ret in returns:
            squared_error_sum += (ret - prediction) ** 2
            prediction = weight * ret + (1 - weight) * prediction
        return squared_error_sum / len(returns), prediction

    fits = smoothing.tune_smoothing_weights(daily).collect()
    assert sorted(fit.symbol for fit in fits) == sorted(set(series) - {"N1", "N29"})
    for fit in fits:
        returns = series[fit.symbol]
        min_mse = min(
            evaluate_weight(returns, percent / 100)[0] for percent in range(1, 101)
        )
        assert fit.records == len(returns)
        assert (min_mse, fit.next_return) == pytest.approx(
            evaluate_weight(returns, fit.weight)
        )
        assert fit.mean_squared_error == pytest.approx(min_mse)


def test_garch_fit_matches_grid_search(daily, series):
    def evaluate_garch(
        returns: list[float], alpha: float, beta: float
    ) -> tuple[float, float, float]:
        variance = long_run_variance = sum(ret**2 for ret in returns) / len(returns)
        loss = 0.0
        for ret in returns:
            loss += math.log(variance) + ret**2 / variance
            variance = (
                long_run_variance * (1 - alpha - beta)
                + alpha * ret**2
                + beta * variance
            )
        return loss / len(returns), math.sqrt(variance), math.sqrt(long_run_variance)

    param_grid = [
        (a / 100, b / 100) for a in range(0, 100, 5) for b in range(0, 100 - a, 5)
    ]
    fits = smoothing.fit_garch_models(daily).collect()
    assert sorted(fit.symbol for fit in fits) == ["CRASH", "N150", "N60", "TREND"]
    for fit in fits:
        returns = series[fit.symbol]
        actual = (fit.loss, fit.next_volatility, fit.long_run_volatility)
        assert actual == pytest.approx(evaluate_garch(returns, fit.alpha, fit.beta))
        assert fit.loss == pytest.approx(
            min(evaluate_garch(returns, *params)[0] for params in param_grid)
        )
