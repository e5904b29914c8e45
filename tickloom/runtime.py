"""Utilities for Spark sessions, temporary paths and job execution."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Performance tuning only; results never depend on these settings.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SETTINGS_LOCK = threading.RLock()


def session_builder(app_name: str = "tickloom") -> SparkSession.Builder:
    """Return a session builder with recommended settings; the caller sets master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique path under the cluster's shared checkpoint directory.

    If none is configured, only a local session falls back to the system temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tickloom-{uuid.uuid4().hex}"


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small or empty local relation, which has a known size and needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union one or more DataFrames by name. ``fill_missing`` fills missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    Session config is shared across threads, so the block holds a lock and should be kept short.
    """
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame, keep_partitioning: bool = False) -> Iterator[DataFrame]:
    """Persist a DataFrame in memory or on disk within the context; lost blocks are recomputed.

    Spark may coalesce small shuffle partitions, which avoids writing many small files. Set
    ``keep_partitioning`` if downstream joins should reuse the partitioning.
    """
    cache_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": not keep_partitioning
    }
    with default_settings(rows.sparkSession, cache_settings):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all steps to finish, then raises the first failure, if any.
    """
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
