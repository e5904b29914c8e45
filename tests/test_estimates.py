"""Test sketch estimates and samples against exact results."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import run_sql, values
from tickloom.operators.sampling import stratified_sample
from tickloom.operators.sketches import approx_quantiles, approx_rolling_distinct
from tickloom.quality.queries import approx_feed_coverage
from tickloom.reports import queries as reports
from tickloom.statements import load_sql

# Query -> (group column, value expression, source SQL name, rank error tolerance).
QUANTILE_QUERIES = {
    reports.approx_return_quantiles_by_sentiment: (
        "sentiment_label",
        "day_return",
        "labelled_returns",
        0.005,
    ),
    reports.approx_forecast_error_quantiles: (
        "day_ahead",
        "abs(error_pct)",
        "scored_forecasts",
        0.002,
    ),
    reports.approx_trade_size_quantiles: (
        "symbol",
        "price * quantity",
        "usable_ticks",
        0.005,
    ),
}


@pytest.mark.parametrize("query", QUANTILE_QUERIES)
def test_quantiles_are_within_rank_error(spark, folder, query):
    group_col, value_expr, sql_name, rank_error = QUANTILE_QUERIES[query]
    reference_sql = f"""
        SELECT {group_col} AS name, list({value_expr}) AS sample FROM ({load_sql(sql_name)}) GROUP BY 1"""
    values_by_group = {
        row["name"]: np.array(row["sample"])
        for row in run_sql(reference_sql, folder).to_pylist()
    }
    actual_rows = [row.asDict() for row in query(spark, folder).collect()]
    assert sorted(row[group_col] for row in actual_rows) == sorted(values_by_group)
    for row in actual_rows:
        sample = values_by_group[row[group_col]]
        assert row["n"] == len(sample)
        assert row.get("avg_trade_size", sample.mean()) == pytest.approx(sample.mean())
        for name in (name for name in row if name[1:].isdigit()):
            quantile = int(name[1:]) / 100
            assert (sample < row[name]).sum() <= (quantile + rank_error) * len(
                sample
            ) + 1
            assert (sample <= row[name]).sum() >= (quantile - rank_error) * len(
                sample
            ) - 1


def test_quantiles_are_accurate_when_group_exceeds_sketch_size(spark):
    shuffled_ranks = "id * 7919 % 400000 + 1 AS v"
    df = spark.range(0, 400_000, numPartitions=8).selectExpr(
        "'all' AS g", shuffled_ranks
    )
    actual = approx_quantiles(
        df, ["g"], F.col("v"), (5, 50, 99), accuracy=1_000
    ).first()
    assert (actual.p05, actual.p50, actual.p99) == pytest.approx(
        (20_000, 200_000, 396_000), abs=400
    )


def test_feed_coverage_approximates_exact_counts(spark, folder):
    reference_sql = """
        WITH seen AS (
            SELECT 'daily' AS feed, trade_date AS day, symbol FROM raw_daily
            UNION ALL SELECT 'intraday', fetched_at::DATE, symbol FROM raw_intraday
            UNION ALL SELECT 'ticks', traded_at::DATE, symbol FROM trade_ticks
        )
        SELECT feed, day, count(*) AS total, count(DISTINCT symbol) AS of_day, (
            SELECT count(DISTINCT symbol) FROM seen AS week
            WHERE week.feed = own.feed AND week.day BETWEEN own.day - 6 AND own.day
        ) AS of_week
        FROM seen AS own WHERE day IS NOT NULL GROUP BY feed, day ORDER BY feed, day"""
    exact_counts = [
        tuple(row.values()) for row in run_sql(reference_sql, folder).to_pylist()
    ]
    for actual, expected in zip(
        values(approx_feed_coverage(spark, folder)), exact_counts, strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_distinct_counts_are_accurate_at_high_cardinality(spark):
    # Three days of 100,000 distinct items each, with a 50% overlap between consecutive days.
    df = spark.range(300_000).selectExpr(
        "date_add(DATE'2024-01-01', int(id DIV 100000)) AS day",
        "string(id - id DIV 100000 * 50000) AS item",
    )
    counts_df = approx_rolling_distinct(df, [], "day", "item", days=2)
    assert values(counts_df, "distinct_day") == pytest.approx([100_000] * 3, rel=0.05)
    assert values(counts_df, "distinct_window") == pytest.approx(
        [100_000, 150_000, 150_000], rel=0.05
    )


def test_scatter_sample_is_uniform_subset_of_each_stratum(spark, folder):
    predicate = "fng_value IS NOT NULL AND sentiment_label <> 'Unknown'"
    population_pdf = run_sql(
        f"FROM ({load_sql('labelled_returns')}) WHERE {predicate}", folder
    ).to_pandas()
    sampled_pdf = (
        reports.sample_sentiment_return_points(spark, folder).toArrow().to_pandas()
    )
    assert len(sampled_pdf.drop_duplicates().merge(population_pdf)) == len(sampled_pdf)
    for label, stratum in population_pdf.groupby("sentiment_label"):
        sample = sampled_pdf[sampled_pdf.sentiment_label == label]
        assert len(sample) == min(500, len(stratum))
        assert set(sample.weight) == {len(stratum) / len(sample)}
        for column in ("day_return", "trade_date", "symbol"):
            population = np.sort(stratum[column])
            sampled = np.sort(sample[column])
            cdf_diffs = population.searchsorted(population) / len(
                population
            ) - sampled.searchsorted(population) / len(sampled)
            assert np.abs(cdf_diffs).max() <= 0.12


def test_sample_depends_on_seed_but_not_row_order(spark):
    df = spark.range(5_000).selectExpr("id", "IF(id < 3, 'rare', 'common') AS kind")

    def sample_ids(input_df, seed: int) -> list[int]:
        strata = ["rare", "common", "absent"]
        return values(
            stratified_sample(input_df, "kind", strata, ["id"], 10, seed), "id"
        )

    assert len(sample_ids(df, 1)) == 13
    assert sample_ids(df, 1) == sample_ids(df.repartition(3), 1) != sample_ids(df, 2)
