"""Approximate aggregations using fixed-size sketches, built per task before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# 2**14 registers: a standard error of 0.8% on distinct counts, in 16 KB per sketch.
_DISTINCT_PRECISION = 14


def approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    percentiles: Sequence[int],
    accuracy: int = QUANTILE_ACCURACY,
    **aggregates: Column,
) -> DataFrame:
    """Estimate percentiles per group, as columns ``p05``, ``p50``, etc.

    The result also has the exact count ``n`` of non-null values and any ``aggregates``.
    """
    estimates = F.percentile_approx(value, [p / 100 for p in percentiles], accuracy)
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return (
        df.filter(value.isNotNull())
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n"), *agg_exprs, estimates.alias("_estimates"))
        .withColumns(
            {f"p{p:02d}": F.col("_estimates")[i] for i, p in enumerate(percentiles)}
        )
        .drop("_estimates")
    )


def approx_rolling_distinct(
    df: DataFrame, group_cols: Sequence[str], date_col: str, value_col: str, days: int
) -> DataFrame:
    """Return ``row_count`` and daily and rolling distinct counts for each group and day with data.

    ``distinct_day`` and ``distinct_window`` are estimates. The input is scanned once to build an
    HLL sketch per day; the trailing window ending on that day only merges those sketches.
    """
    daily_df = df.groupBy(*group_cols, date_col).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(value_col, _DISTINCT_PRECISION).alias("sketch"),
    )
    is_current_day = F.col("later_by") == 0
    return (
        daily_df.withColumn(
            "later_by", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .groupBy(*group_cols, F.date_add(date_col, "later_by").alias(date_col))
        .agg(
            F.max(F.when(is_current_day, F.col("row_count"))).alias("row_count"),
            F.max(F.when(is_current_day, F.hll_sketch_estimate("sketch"))).alias(
                "distinct_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_window"),
        )
        .filter(F.col("row_count").isNotNull())
    )
