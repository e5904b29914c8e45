"""Tests comparing trained models with in-memory reference fits and baselines."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    at,
    frame,
    append_input_file,
    run_sql,
    values,
)
from tickloom.errors import MissingTableError, NotConvergedError
from tickloom.learning import anomalies, jobs, queries, regimes
from tickloom.learning.linear import fit_ols, fit_logistic
from tickloom.learning.robust_line import fit_huber_line
from tickloom.models.catalog import DerivedModels
from tickloom.moments import DAILY_MODEL_CUTOFF, NOON_MODEL_CUTOFF
from tickloom.runtime import create_literal_df
from tickloom.sources.inputs import InputSource
from tickloom.statements import load_sql

VALID_BAR_FILTER = "low_price > 0 AND open_price BETWEEN low_price AND high_price"
VALID_BAR_FILTER += " AND close_price BETWEEN low_price AND high_price"


def to_sorted_pandas(df, *sort_columns: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def with_next_day_label(folder: str, features_sql: str) -> pd.DataFrame:
    """Return daily feature rows with the same symbol's next-day ``feature`` as ``label``."""
    labeled_sql = f"""
        WITH today AS ({features_sql})
        SELECT today.*, ifnull(fng_value, 50) AS mood, 1 AS one,
               later.feature AS label, later.close_price AS later_close
        FROM today
        LEFT JOIN raw_sentiment USING (trade_date)
        LEFT JOIN today AS later
            ON later.symbol = today.symbol AND later.trade_date = today.trade_date + 1
        WHERE today.recent IS NOT NULL
        ORDER BY today.symbol, today.trade_date"""
    return run_sql(labeled_sql, folder).to_pandas()


def reference_ols_forecast(daily_pdf: pd.DataFrame) -> pd.DataFrame:
    features = ["one", "feature", "recent", "mood"]
    train_pdf = daily_pdf[
        (daily_pdf.trade_date < DAILY_MODEL_CUTOFF - timedelta(days=1))
        & daily_pdf.label.notna()
    ]
    weights = np.linalg.lstsq(train_pdf[features].to_numpy(float), train_pdf.label)[0]
    holdout_pdf = daily_pdf[daily_pdf.trade_date >= DAILY_MODEL_CUTOFF]
    return holdout_pdf.assign(fitted=holdout_pdf[features].to_numpy(float) @ weights)


def test_next_day_close_predictions_match_reference_ols(spark, folder):
    features_sql = f"""
        SELECT *, day_return AS feature, mean_return AS recent
        FROM ({load_sql("daily_records")})"""
    expected = reference_ols_forecast(with_next_day_label(folder, features_sql))
    result = to_sorted_pandas(
        queries.learn_next_day_return(spark, folder), "symbol", "base_date"
    )
    np.testing.assert_allclose(
        result.predicted_close, expected.close_price * (1 + expected.fitted)
    )
    np.testing.assert_allclose(
        result.baseline_close, expected.close_price * (1 + expected.recent)
    )
    np.testing.assert_array_equal(result.actual_close, expected.later_close)


def test_next_day_range_holdout_mae_is_no_worse_than_ols(spark, folder):
    features_sql = f"""
        SELECT *, day_range AS feature,
               avg(day_range) OVER (PARTITION BY symbol ORDER BY trade_date ROWS 6 PRECEDING)
                   AS recent
        FROM ({load_sql("day_metrics")}) WHERE {VALID_BAR_FILTER}"""
    expected = reference_ols_forecast(with_next_day_label(folder, features_sql))
    result = to_sorted_pandas(
        queries.learn_next_day_range(spark, folder), "symbol", "base_date"
    )
    np.testing.assert_array_equal(result.actual_range, expected.label)
    assert (result.predicted_range >= 0).all()
    mae = (result.predicted_range - result.actual_range).abs().mean()
    assert mae <= 1.001 * (expected.fitted - expected.label).abs().mean()


def test_prediction_interval_holdout_coverage_is_near_90_percent(spark, sample_folder):
    result = (
        queries.learn_forecast_intervals(spark, sample_folder).toArrow().to_pandas()
    )
    result["width"] = (result.upper_close - result.lower_close) / result.predicted_close
    by_horizon = result.dropna().astype({"covered": float}).groupby("day_ahead")
    assert by_horizon.covered.mean().between(0.8, 0.97).tolist() == [True] * 5
    assert by_horizon.width.median().is_monotonic_increasing


def test_prediction_intervals_use_baseline_forecasts_and_actual_closes(spark, folder):
    expected_sql = f"""
        SELECT made.symbol, base_date, day_ahead, predicted AS predicted_close,
               if(close_price > 0, close_price, NULL) AS actual_close
        FROM ({load_sql("unrounded_forecasts")}) AS made
        LEFT JOIN raw_daily ON raw_daily.symbol = made.symbol AND trade_date = prediction_date
        WHERE predicted > 0 AND base_date >= '{DAILY_MODEL_CUTOFF}'"""
    intervals_df = queries.learn_forecast_intervals(spark, folder).where(
        "lower_close <= upper_close"
    )
    forecasts_df = intervals_df.select(
        "symbol", "base_date", "day_ahead", "predicted_close", "actual_close"
    )
    assert_matches_sql(forecasts_df, expected_sql, folder)


def test_ols_handles_constant_and_collinear_features_and_empty_input(spark):
    train_df = spark.range(5).selectExpr(
        "id AS x", "id AS twin", "7 AS flat", "1 + 4 * id AS y"
    )
    model = fit_ols(train_df, ["x", "twin", "flat"], "y")
    assert (model.intercept, *model.weights.values()) == pytest.approx((1, 2, 2, 0))
    assert fit_ols(train_df.limit(0), ["x"], "y").weights == {"x": 0.0}


def test_noon_direction_holdout_brier_score_is_comparable_to_baseline(
    spark, sample_folder
):
    noon_snapshots_sql = """
        SELECT DISTINCT ON (noon.symbol, day) noon.symbol, noon.fetched_at::DATE AS day,
               noon.fetched_at, noon.close_price > noon.open_price AS side,
               if(bar.open_price > 0 AND bar.close_price > 0,
                  bar.close_price > bar.open_price, NULL)::DOUBLE AS label
        FROM raw_intraday AS noon
        LEFT JOIN raw_daily AS bar
            ON bar.symbol = noon.symbol AND bar.trade_date = noon.fetched_at::DATE
        WHERE hour(noon.fetched_at) = 12 AND noon.open_price > 0 AND noon.close_price > 0
        ORDER BY noon.symbol, day, noon.fetched_at"""
    daily_pdf = run_sql(noon_snapshots_sql, sample_folder).to_pandas()
    up_rate_by_side = (
        daily_pdf[daily_pdf.day < NOON_MODEL_CUTOFF].groupby("side").label.mean()
    )
    holdout_pdf = daily_pdf[daily_pdf.day >= NOON_MODEL_CUTOFF].reset_index()
    result = to_sorted_pandas(
        queries.learn_day_direction(spark, sample_folder), "symbol", "trade_date"
    )
    np.testing.assert_array_equal(result.fetched_at, holdout_pdf.fetched_at)
    np.testing.assert_array_equal(result.closed_up.astype(float), holdout_pdf.label)
    assert result.up_probability.between(0, 1).all()
    baseline_brier_score = (
        (holdout_pdf.side.map(up_rate_by_side) - holdout_pdf.label) ** 2
    ).mean()
    assert (
        (result.up_probability - holdout_pdf.label) ** 2
    ).mean() <= baseline_brier_score + 0.02


def test_logistic_model_predicts_smoothed_prior_for_single_class_or_empty_input(spark):
    df = spark.range(8).selectExpr("id AS x", "true AS up")
    for train_df, expected in ((df, 0.9), (df.limit(0), 0.5)):
        probability = fit_logistic(train_df, ["x"], "up").probability()
        assert df.select(probability).first()[0] == pytest.approx(expected)


def assert_zero_huber_gradient(x, y, intercept: float, slope: float) -> None:
    """Assert that the Huber loss gradient is zero, which implies a minimum by convexity."""
    clipped_residuals = np.clip(
        np.asarray(y) - intercept - slope * np.asarray(x), -0.02, 0.02
    )
    assert (clipped_residuals.mean(), (clipped_residuals * x).mean()) == pytest.approx(
        (0, 0), abs=1e-9
    )


def test_sentiment_regressions_minimize_huber_loss(spark, folder):
    sentiment_sql = "(FROM raw_sentiment WHERE fng_value BETWEEN 0 AND 100)"
    from_clause = (
        f"FROM ({load_sql('day_metrics')}) JOIN {sentiment_sql} USING (trade_date)"
    )
    daily_pdf = run_sql(
        f"SELECT fng_value, day_return, day_range {from_clause}", folder
    ).to_pandas()
    fits = queries.fit_robust_sentiment_line(spark, folder).collect()
    assert [fit.response for fit in fits] == ["return", "range"]
    for fit in fits:
        points = daily_pdf[["fng_value", f"day_{fit.response}"]].dropna().to_numpy()
        assert fit.points == len(points)
        assert_zero_huber_gradient(
            points[:, 0] - 50, points[:, 1], fit.intercept, fit.slope
        )


def test_huber_regression_handles_outliers_and_degenerate_input(spark):
    x = [-50, -20, 0, 3, 40, 40]
    y_with_outliers = [900.0, -3.0, 55.0, 7e5, 12.0, 61.0]
    y_at_single_x = [None] * 4 + [1.0, 2.0]
    rows = zip(x, y_with_outliers, y_at_single_x, [None] * 6, strict=True)
    points_df = create_literal_df(
        spark, rows, "x int, wild double, upright double, none double"
    )
    fits = {y: fit_huber_line(points_df, "x", y, 0.02) for y in points_df.columns[1:]}
    assert (fits["upright"], fits["none"]) == ((2, None, None), (0, None, None))
    assert_zero_huber_gradient(x, y_with_outliers, *fits["wild"][1:])
    with pytest.raises(NotConvergedError, match="wild"):
        fit_huber_line(points_df, "x", "wild", 0.02, max_passes=2)


def test_regimes_are_stable_ordered_and_no_worse_than_quadrant_baseline(spark, folder):
    result = queries.learn_market_regimes(spark, folder).toArrow().to_pandas()
    eligible_sql = (
        f"FROM raw_daily JOIN raw_sentiment USING (trade_date) WHERE {VALID_BAR_FILTER}"
    )
    assert len(result) == len(
        run_sql(f"{eligible_sql} AND fng_value BETWEEN 0 AND 100", folder)
    )
    features_pdf = result[list(regimes.FEATURES)]
    scaled_pdf = (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((scaled_pdf - scaled_pdf.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = scaled_pdf.groupby(result.regime).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.day_range.is_monotonic_increasing
    squared_distances = (
        (scaled_pdf.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == result.regime).mean() >= 0.97
    quadrants = (scaled_pdf.day_return > 0) + 2 * (scaled_pdf.fear_greed_value > 0)
    assert compute_inertia(result.regime) <= compute_inertia(quadrants)


def test_regimes_handle_constant_sentiment_identical_rows_and_empty_input(
    spark, odd_folder
):
    daily_df = DerivedModels(InputSource(spark, odd_folder)).read("daily_fact")
    constant_sentiment_df = daily_df.withColumn("fear_greed_value", F.lit(30))
    for predicate, expected in (
        ("true", {0, 1, 2, 3}),
        ("symbol = 'FLAT'", {0}),
        ("false", set()),
    ):
        train_df = constant_sentiment_df.where(predicate)
        assigned_df = regimes.assign_regimes(train_df, regimes.train_regimes(train_df))
        assert set(values(assigned_df, "regime")) == expected


def test_anomalies_are_scored_per_symbol_and_hour_with_market_fallback(spark):
    def make_snapshot(symbol: str, day_offset: int, hour: int, **overrides) -> dict:
        jitter = 1 + day_offset % 5 / 20
        return {
            "symbol": symbol,
            "fetched_at": at("2024-05-01") + timedelta(days=day_offset, hours=hour),
            "open_price": 100.0,
            "low_price": 100.0,
            "high_price": 100 + hour * jitter,
            "volume_quote": 500 * jitter,
            "trades": 10,
            "taker_buy_ratio": 0.45 * jitter,
        } | overrides

    train_rows = [
        make_snapshot("A", day_offset, hour)
        for day_offset in range(30)
        for hour in (4, 20)
    ]
    profile = anomalies.fit_profile(
        frame(spark, "raw_intraday", *train_rows, make_snapshot("NEW", 0, 4))
    )
    test_rows = [
        make_snapshot("A", 40, 20, high_price=122.0),
        make_snapshot("A", 41, 4, high_price=122.0),
        make_snapshot("A", 42, 4, trades=1, taker_buy_ratio=0.99),
        make_snapshot("A", 43, 4, open_price=0.0, trades=0, taker_buy_ratio=None),
        make_snapshot("NEW", 44, 4, high_price=900.0),
        make_snapshot("UNSEEN", 45, 4, taker_buy_ratio=0.01),
        make_snapshot("UNSEEN", 46, 4),
        make_snapshot("A", 47, 9, high_price=900.0),
    ]
    snapshots_df = frame(spark, "raw_intraday", *train_rows, *test_rows, *test_rows)
    scored_df = anomalies.score_anomalies(snapshots_df, profile)
    results = [
        row[1:] for row in values(scored_df, "fetched_at", "is_anomaly", "unusual")
    ]
    normal = (False, "")
    assert results[: len(train_rows)] == [normal] * len(train_rows)
    symbol_anomalies = [(True, "volatility"), (True, "trade_size,buy_pressure")]
    fallback_results = [(True, "volatility"), (True, "buy_pressure"), normal]
    assert results[len(train_rows) :] == [
        normal,
        *symbol_anomalies,
        normal,
        *fallback_results,
        normal,
    ]


def test_symbol_with_long_history_is_scored_against_own_baseline(spark):
    def make_snapshot(symbol: str, day_offset: int, ratio: float) -> dict:
        fetched_at = at("2023-01-01") + timedelta(days=day_offset)
        return {
            "symbol": symbol,
            "fetched_at": fetched_at,
            "taker_buy_ratio": ratio + day_offset % 5 / 100,
        }

    baseline_ratios = {"A": 0.5, "B": 0.5, "C": 0.5, "D": 0.5, "BOUGHT": 0.9}
    train_rows = [
        make_snapshot(symbol, n, ratio)
        for symbol, ratio in baseline_ratios.items()
        for n in range(200)
    ]
    profile = anomalies.fit_profile(frame(spark, "raw_intraday", *train_rows))
    test_df = frame(
        spark,
        "raw_intraday",
        make_snapshot("A", 302, 0.9),
        make_snapshot("BOUGHT", 302, 0.9),
    )
    scored_df = anomalies.score_anomalies(test_df, profile)
    assert values(scored_df, "symbol", "is_anomaly") == [("A", True), ("BOUGHT", False)]


@pytest.mark.parametrize(
    ("job", "arguments"),
    [
        (jobs.next_day_return, [DAILY_MODEL_CUTOFF]),
        (jobs.next_day_range, [DAILY_MODEL_CUTOFF]),
        (jobs.forecast_intervals, [DAILY_MODEL_CUTOFF]),
        (jobs.noon_direction, [NOON_MODEL_CUTOFF]),
        (jobs.market_regimes, []),
        (jobs.snapshot_anomalies, []),
    ],
)
def test_persisted_model_reproduces_scores_on_input_subset(
    spark, odd_folder, odd_rows, inputs, warehouse, job, arguments
):
    for table in ("raw_daily", "raw_sentiment", "raw_intraday"):
        append_input_file(
            inputs.folder,
            table,
            [row for row in odd_rows[table] if row.get("symbol") != "AAA"],
        )
    with pytest.raises(MissingTableError):
        job(DerivedModels(inputs), warehouse, *arguments, retrain=False)
    full_scores_df = job(
        DerivedModels(InputSource(spark, odd_folder)), warehouse, *arguments
    )
    subset_scores_df = job(DerivedModels(inputs), warehouse, *arguments, retrain=False)
    assert (
        values(subset_scores_df)
        == values(full_scores_df.where("symbol != 'AAA'"))
        != []
    )
