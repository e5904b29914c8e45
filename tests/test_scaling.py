"""Scalability tests: shuffle counts, column pruning, predicate pushdown and skew handling."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tests.support import at, values
from tickloom.forecasting import queries as forecasting
from tickloom.functions.clock import timestamp
from tickloom.history import queries as history
from tickloom.models.catalog import DerivedModels
from tickloom.operators.keyed import (
    null_safe_left_join,
    deduplicate_by_key,
    get_latest_per_key,
    skew_join,
    get_top_per_key,
)
from tickloom.operators.neighbours import with_previous
from tickloom.operators.point_in_time import point_in_time_join
from tickloom.quality import queries as quality
from tickloom.reports import queries as reports
from tickloom.series import bars
from tickloom.series import queries as series
from tickloom.sources.inputs import InputSource
from tickloom.sources.snapshots import (
    parse_backfill_snapshots,
    parse_scheduled_snapshots,
)

NUM_ROWS = 60_000

SHUFFLE_COUNTS = {
    forecasting.trailing_mean_return: 1,
    forecasting.forecast_all_horizons: 1,
    forecasting.forecast_revision_trail: 1,
    forecasting.forecast_horizon_backtest: 1,
    forecasting.forecast_window_backtest: 1,
    forecasting.fit_volatility_model: 1,
    history.history_as_of: 1,
    quality.check_price_consistency: 0,
    quality.find_daily_gaps: 1,
    reports.report_sentiment_return_correlation: 1,
    reports.report_short_vs_long_trend: 1,
    reports.approx_trade_size_quantiles: 2,
    series.resample_cumulative_snapshots: 2,
    series.resample_daily_bars: 2,
    series.snapshot_interval_flows: 3,
}


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"\bExchange ", get_query_plan(df)))


def get_first_sort_columns(df: DataFrame) -> set[str]:
    sort_input = re.search(
        r"\) Sort\nInput .*", get_query_plan(df, "formatted")
    ).group()
    return set(re.findall(r"(\w+)#", sort_input))


def make_intraday_ticks(spark, num_ticks: int, symbols: int) -> DataFrame:
    return spark.range(num_ticks).select(
        F.col("id").alias("tick_id"),
        (F.col("id") % symbols).cast("string").alias("symbol"),
        F.timestamp_add("HOUR", F.col("id") % 23, timestamp(at("2024-05-01"))).alias(
            "traded_at"
        ),
        F.expr("id + 1d").alias("price"),
        F.expr("id + 2d").alias("quantity"),
        F.expr("id % 2 = 0").alias("taker_is_buyer"),
    )


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a skewed DataFrame with one row per second, where every third row has key 0."""
    return spark.range(0, NUM_ROWS, numPartitions=8).select(
        F.expr("IF(id % 3 = 0, 0, id % 1000)").alias("key"),
        F.timestamp_add("SECOND", "id", timestamp(at("2024-05-01"))).alias("time"),
        F.xxhash64("id").alias("value"),
    )


@pytest.fixture
def as_if_large(spark):
    """Disable auto-broadcast and lower AQE thresholds so Spark treats small tables as large."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize("query", SHUFFLE_COUNTS)
def test_query_has_expected_shuffle_count_and_no_expensive_operators(
    spark, sample_folder, query
):
    df = query(spark, sample_folder)
    assert count_shuffles(df) == SHUFFLE_COUNTS[query]
    assert not re.search(
        "SinglePartition|NestedLoop|Cartesian|BatchEvalPython", get_query_plan(df)
    )


def test_fact_tables_avoid_shuffles_and_forecast_avoids_self_join(spark, sample_folder):
    models = DerivedModels(InputSource(spark, sample_folder))
    assert (
        count_shuffles(models.read("daily_fact"))
        == count_shuffles(models.read("intraday_fact"))
        == 0
    )
    forecast_plan = get_query_plan(models.read("forecast"))
    assert forecast_plan.count("FileScan") == 3
    assert not re.search("SinglePartition|NestedLoop|Cartesian|Python", forecast_plan)


def test_report_uses_column_pruning_and_predicate_pushdown(spark, sample_folder):
    plan = get_query_plan(
        reports.report_recent_price_trend(spark, sample_folder), "formatted"
    )
    read_schemas = set(re.findall("ReadSchema: (.*)", plan))
    assert read_schemas == {"struct<symbol:string,trade_date:date,close_price:double>"}
    assert "GreaterThan(trade_date," in plan


@pytest.mark.parametrize("parse", [parse_scheduled_snapshots, parse_backfill_snapshots])
def test_each_json_response_is_parsed_once(spark, sample_folder, parse):
    read_table = InputSource(spark, sample_folder).read
    plan = get_query_plan(
        parse(read_table("kline_fetches"), read_table("cap_fetches")), "formatted"
    )
    assert plan.count("from_json(") == 2


def test_partial_bars_aggregate_in_one_shuffle_and_split_hot_symbol(spark, skewed):
    ticks_df = skewed.selectExpr(
        "value AS tick_id",
        "CAST(key AS string) AS symbol",
        "time AS traded_at",
        "1d AS price",
        "1d AS quantity",
        "true AS taker_is_buyer",
    )
    duplicates_df = (
        ticks_df.filter("symbol = '1'")
        .limit(1)
        .selectExpr("*", "explode(sequence(0, 30000)) n")
    )
    partial_df = bars.build_partial_bars(
        ticks_df.union(duplicates_df.drop("n")), day=F.col("traded_at").cast("date")
    )
    trade_counts = values(partial_df, "symbol", "trades")
    assert sum(trades for _, trades in trade_counts) == NUM_ROWS
    assert len(trade_counts) < 1_010
    assert max(trades for _, trades in trade_counts) < NUM_ROWS / 3 / 2
    assert count_shuffles(bars.build_partial_bars(ticks_df)) == 1


@pytest.mark.parametrize("per_core", [2_000, 8_000])
def test_partition_size_stays_bounded_as_tick_count_grows(spark, monkeypatch, per_core):
    monkeypatch.setattr(bars, "TICKS_PER_TASK", 1_000)
    num_ticks = per_core * spark.sparkContext.defaultParallelism
    partial_df = bars.build_partial_bars(
        make_intraday_ticks(spark, num_ticks, symbols=num_ticks // 4)
    )
    partition_counts_df = partial_df.groupBy(F.spark_partition_id()).agg(
        F.sum("trades").alias("ticks")
    )
    partition_sizes = values(partition_counts_df, "ticks")
    assert sum(partition_sizes) == num_ticks
    assert max(partition_sizes) < 1_500


def test_running_bars_sort_input_excludes_bar_columns(spark):
    ticks_df = make_intraday_ticks(spark, 100, symbols=7)
    running_df = bars.running_day_bars(ticks_df)
    assert get_first_sort_columns(running_df) <= {
        *ticks_df.columns,
        "trade_date",
        "slot",
        "salt",
    }


def test_hot_symbol_is_salted_by_size_and_merged_into_one_daily_bar(spark, monkeypatch):
    monkeypatch.setattr(bars, "TICKS_PER_TASK", 5_000)
    ticks_df = make_intraday_ticks(spark, 120_000, symbols=1)
    partial_df = bars.build_partial_bars(
        ticks_df, trade_date=F.col("traded_at").cast("date")
    )
    assert max(values(partial_df, "trades")) < 7_500
    daily_df = bars.daily_bars(ticks_df)
    assert get_first_sort_columns(daily_df) <= {*ticks_df.columns, "trade_date", "salt"}
    assert values(daily_df, "open_price", "high_price", "trades") == [
        (1.0, 120_000.0, 120_000)
    ]


def test_per_key_selection_reduces_rows_before_shuffle(skewed):
    def get_pre_shuffle_plan(df: DataFrame) -> str:
        return get_query_plan(df).partition("Exchange")[2]

    assert "partial_max" in get_pre_shuffle_plan(deduplicate_by_key(skewed, ["key"]))
    assert "partial_max_by" in get_pre_shuffle_plan(
        get_latest_per_key(skewed, ["key"], "time")
    )
    assert "WindowGroupLimit" in get_pre_shuffle_plan(
        get_top_per_key(skewed, ["key"], "time", "value")
    )


@pytest.mark.usefixtures("as_if_large")
def test_with_previous_matches_lag_and_spreads_hot_key_across_partitions(skewed):
    result_df = with_previous(skewed, ["key"], "time", ["value"], bucket_seconds=600)
    lag_col = F.lag(F.struct("time", "value")).over(
        Window.partitionBy("key").orderBy("time")
    )
    assert values(result_df) == values(skewed.withColumn("previous", lag_col))
    partition_counts_df = result_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.expr("key = 0 AND previous IS NOT NULL")).alias("hot_rows")
    )
    assert max(values(partition_counts_df, "hot_rows")) < NUM_ROWS / 3 / 3


@pytest.mark.usefixtures("as_if_large")
def test_aqe_handles_skew_in_null_safe_and_point_in_time_joins(skewed):
    agg_df = skewed.groupBy("key").agg(F.min("time").alias("valid_from"))
    versions_df = agg_df.selectExpr(
        "*", "1 AS version_no", "CAST(NULL AS timestamp_ntz) AS valid_to"
    )
    for joined_df in (
        null_safe_left_join(skewed, agg_df, ["key"]),
        point_in_time_join(skewed, versions_df, ["key"], "time"),
    ):
        assert len(joined_df.collect()) == NUM_ROWS
        assert "skew=true" in get_query_plan(joined_df)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join_without_skewed_partitions(spark, skewed, how):
    left_df = skewed.selectExpr("IF(key > 500, NULL, key) AS key")
    right_df = spark.range(0, 1_000, 2).selectExpr("id AS key", "-id AS partner")
    joined_df = skew_join(left_df, right_df, ["key"], how)
    assert values(joined_df) == values(left_df.join(right_df, "key", how))
    partition_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    assert max(values(partition_counts_df, "count")) < NUM_ROWS / 3 / 3
