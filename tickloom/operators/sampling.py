"""Exact-size random samples that do not depend on row order or partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MAX_HASH = 2**63 - 1


def stratified_sample(
    df: DataFrame,
    stratum_col: str,
    strata: Sequence[str],
    key_cols: Sequence[str],
    sample_size: int,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``sample_size`` rows from each listed stratum and add a sampling ``weight``.

    Each row's key, which must be unique, is hashed and the lowest hashes are selected. A first
    pass counts the hashes by bit length, at most 64 counts per stratum. This histogram gives a
    threshold that is guaranteed to retain enough rows, so only about twice the sample size is
    sorted, however large a stratum is.
    """
    key_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 1)
    hashed_df = df.filter(F.col(stratum_col).isin(*strata)).withColumn(
        "_draw", key_hash
    )
    bit_length = F.length(F.bin("_draw")).alias("bits")
    histogram = (
        hashed_df.groupBy(stratum_col, bit_length).count().orderBy("bits").collect()
    )

    totals = dict.fromkeys(strata, 0)
    thresholds = dict.fromkeys(strata, _MAX_HASH)
    for stratum, bit_count, count in histogram:
        if totals[stratum] < sample_size:
            thresholds[stratum] = 2**bit_count - 1
        totals[stratum] += count

    def lookup_by_stratum(values: dict[str, int]) -> Column:
        pairs = [F.lit(item) for pair in values.items() for item in pair]
        return F.create_map(*pairs)[F.col(stratum_col)]

    total = lookup_by_stratum(totals)
    rank = F.row_number().over(
        Window.partitionBy(stratum_col).orderBy("_draw", *key_cols)
    )
    return (
        hashed_df.filter(F.col("_draw") <= lookup_by_stratum(thresholds))
        .withColumn("_place", rank)
        .filter(F.col("_place") <= sample_size)
        .select(
            *df.columns, (total / F.least(total, F.lit(sample_size))).alias("weight")
        )
    )
