"""Tests for temp paths, Spark config defaults, caching and concurrent execution."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tickloom.runtime import cached, default_settings, new_temp_path, run_concurrently
from tickloom.sinks.table import Table


def test_temp_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_temp_path(spark).startswith(spark.conf.get("spark.checkpoint.dir"))
    assert new_temp_path(spark) != new_temp_path(spark)


def test_temp_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_temp_path(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: 3, unset_key: 5}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_small_cached_dataframe_writes_single_file(spark, tmp_path):
    with cached(spark.range(1_000).selectExpr("id % 100 AS key").distinct()) as df:
        assert len(Table(spark, str(tmp_path)).replace(df).inputFiles()) == 1
    assert not df.is_cached


def test_run_concurrently_raises_after_remaining_steps_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
