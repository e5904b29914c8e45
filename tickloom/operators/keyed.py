"""Key-based operators: deduplication, top-row selection, joins and upserts.

The row-selection operators reduce each key to one row per task before the shuffle, so they
tolerate arbitrary key skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Minimum row count of a hot key. Any key outside the top 100 holds less than 1% of all rows.
HOT_KEY_THRESHOLD = 10_000
MAX_HOT_KEYS = 100


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return one row per key, plus any ``aggregates``. Rows sharing a key must be identical.

    Taking the ``max`` of identical values returns that value and, unlike ``dropDuplicates``,
    avoids shuffling an extra flag for every column.
    """
    value_exprs = {name: F.max(name) for name in df.columns if name not in key_cols}
    return _aggregate_per_key(df, key_cols, value_exprs, aggregates)


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_col: str, **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order_col``, plus any per-key ``aggregates``.

    ``order_col`` must not be null, and rows that tie on it must be exact duplicates. No sort is
    needed as long as the other columns have numeric or datetime types.
    """
    value_exprs = {
        name: F.max_by(name, order_col) for name in df.columns if name not in key_cols
    }
    return _aggregate_per_key(df, key_cols, value_exprs, aggregates)


def _aggregate_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    value_exprs: dict[str, Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    agg_exprs = [expr.alias(name) for name, expr in (value_exprs | aggregates).items()]
    if not agg_exprs:
        return df.distinct()
    return df.groupBy(*key_cols).agg(*agg_exprs).select(*df.columns, *aggregates)


def get_top_per_key(
    df: DataFrame, key_cols: Sequence[str], *order_cols: Column | str
) -> DataFrame:
    """Return the top row per key, ordered by ``order_cols`` descending with nulls last.

    Spark plans the rank filter as a window group limit both before and after the shuffle.
    """
    rank = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy(*map(F.desc, order_cols))
    )
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def null_safe_left_join(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Left-join possibly skewed ``df`` to a lookup with one row per key. Null keys compare equal.

    Spark splits a skewed join only if it shuffles both sides, and it skips the shuffle for a side
    that was just aggregated by the same columns. Packing the join key into a struct forces that
    shuffle of the smaller side, so a hot key can be split across many tasks.
    """
    keyed_lookup_df = lookup_df.withColumn("_key", F.struct(*key_cols)).drop(*key_cols)
    return (
        df.withColumn("_key", F.struct(*key_cols))
        .join(keyed_lookup_df, "_key", "left")
        .drop("_key")
    )


def skew_join(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str], how: str
) -> DataFrame:
    """Inner, left, semi or anti join to a lookup with one row per key, without shuffling hot keys.

    A first pass counts rows per key. The most frequent keys use a broadcast join, and the rest use
    a regular join. Use this when ``df`` may contain duplicate rows: they compress so well in a
    shuffle that Spark fails to detect the skew. ``df`` is scanned three times, so it should be
    read directly from files.
    """
    key_hash = F.xxhash64(*key_cols)
    hot_keys_df = (
        df.groupBy(key_hash).count().filter(F.col("count") >= HOT_KEY_THRESHOLD)
    )
    hot_hashes = [
        value for value, _ in hot_keys_df.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    ]
    if not hot_hashes:
        return df.join(lookup_df, list(key_cols), how)
    is_hot = key_hash.isin(hot_hashes)
    hot_joined_df = df.filter(is_hot).join(
        F.broadcast(lookup_df.filter(is_hot)), list(key_cols), how
    )
    return (
        df.filter(~is_hot)
        .join(lookup_df, list(key_cols), how)
        .unionByName(hot_joined_df)
    )


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    key_cols: Sequence[str],
    precedence: Sequence[Column | str],
    *,
    keep: Sequence[str] = (),
    remember: Sequence[str] = (),
) -> DataFrame:
    """Merge ``source_df`` into ``target_df``. Keys must be unique and non-null on each side.

    A source row replaces the target row unless the target has higher ``precedence``, so a late or
    replayed row cannot overwrite a newer one. Columns in ``keep`` retain their target value, even
    if null. ``merge_action`` marks each row as ``inserted``, ``updated`` or ``kept``, and the
    pre-merge value of each column in ``remember`` is added as ``previous_<column>``.
    """
    old_df = target_df.withColumn("_rank", F.struct(*precedence)).alias("old")
    new_df = source_df.withColumn("_rank", F.struct(*precedence)).alias("new")
    action = (
        F.when(F.col("old._rank").isNull(), "inserted")
        .when(F.col("new._rank") >= F.col("old._rank"), "updated")
        .otherwise("kept")
    )

    def merge_column(name: str) -> Column:
        if name in key_cols:
            return F.col(name)
        use_new = action == "inserted" if name in keep else action != "kept"
        return (
            F.when(use_new, F.col(f"new.{name}"))
            .otherwise(F.col(f"old.{name}"))
            .alias(name)
        )

    return old_df.join(new_df, list(key_cols), "full").select(
        *map(merge_column, target_df.columns),
        action.alias("merge_action"),
        *(F.col(f"old.{name}").alias(f"previous_{name}") for name in remember),
    )
