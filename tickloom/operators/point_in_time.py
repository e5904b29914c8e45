"""Point-in-time queries on an SCD Type 2 history.

A version is valid over ``[valid_from, valid_to)``, so a zero-length version is never valid.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import timestamp


def get_versions_as_of(versions_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the versions valid at ``as_of``, at most one per key."""
    as_of_ts = timestamp(as_of)
    still_valid = F.col("valid_to").isNull() | (F.col("valid_to") > as_of_ts)
    return versions_df.filter((F.col("valid_from") <= as_of_ts) & still_valid)


def point_in_time_join(
    requests_df: DataFrame,
    versions_df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
) -> DataFrame:
    """Join each lookup request to the version of its key that was valid at ``time_col``.

    ``outcome`` is ``found``, ``not_yet``, ``deleted``, ``unknown_key`` or, for a null key or
    time, ``invalid``. Each key's versions are first expanded into non-overlapping intervals that
    cover all time. A request for that key therefore matches exactly one interval, no aggregation
    is needed after the join, and Spark can split hot keys across tasks.
    """
    version_window = Window.partitionBy(*key_cols).orderBy("version_no")
    version_struct = F.struct(
        *(name for name in versions_df.columns if name not in key_cols)
    )
    valid_from = F.col("valid_from")
    valid_to = F.col("valid_to")
    null = F.lit(None)

    def build_interval(
        outcome: str, start: Column, end: Column, version: Column
    ) -> Column:
        return F.struct(
            F.struct(*key_cols).alias("_key"),
            F.lit(outcome).alias("outcome"),
            start.alias("_since"),
            end.alias("_until"),
            version.alias("_version"),
        )

    intervals = F.array(
        F.when(
            F.col("version_no") == 1, build_interval("not_yet", null, valid_from, null)
        ),
        build_interval("found", valid_from, valid_to, version_struct),
        F.when(
            valid_to.isNotNull(),
            build_interval("deleted", valid_to, F.col("_next_start"), null),
        ),
    )
    start = F.col("_since")
    end = F.col("_until")
    as_of = F.col(time_col)
    intervals_df = (
        versions_df.withColumn("_next_start", F.lead(valid_from).over(version_window))
        .select(F.inline(intervals))
        .filter(F.col("outcome").isNotNull() & ~start.eqNullSafe(end))
    )
    join_condition = [
        F.struct(*key_cols) == F.col("_key"),
        start.isNull() | (start <= as_of),
        end.isNull() | (as_of < end),
    ]
    is_invalid = F.greatest(*(F.col(name).isNull() for name in (*key_cols, time_col)))
    outcome = F.when(is_invalid, "invalid").otherwise(
        F.coalesce("outcome", F.lit("unknown_key"))
    )
    return requests_df.join(intervals_df, join_condition, "left").select(
        *requests_df.columns, outcome.alias("outcome"), "_version.*"
    )
