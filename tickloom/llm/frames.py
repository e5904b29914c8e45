"""Shared DataFrame helpers for corpus operators: checkpointing, sampling and skew handling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.runtime import new_temp_path

BROADCAST_BYTES = 32 << 20


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def clean_text_column(name: str) -> Column:
    """Read a text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def carried(keep: Sequence[str], output_cols: Sequence[str]) -> list[Column]:
    """Return the passthrough columns, excluding any replaced by an output of the same name."""
    output_names = {name.lower() for name in output_cols}
    return [column(name) for name in keep if name.lower() not in output_names]


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize rows in the shared checkpoint directory so they survive executor loss."""
    spark = rows.sparkSession
    path = new_temp_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def broadcast_if_small(rows: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint to checkpointed rows if their total size is at most ``BROADCAST_BYTES``.

    Larger DataFrames are returned unchanged, for use in a shuffle join.
    """
    return F.broadcast(rows) if _is_broadcastable(rows, row_bytes) else rows


def skew_safe_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    row_bytes: Column | int,
    spread_by: str,
) -> DataFrame:
    """Inner join ``rows`` to a checkpointed lookup table, tolerating any skew in the join key.

    A small table is broadcast. Otherwise the rows are salted using :func:`with_salt`, and each
    lookup row is replicated only for the salts that occur with its key.
    """
    if _is_broadcastable(lookup, row_bytes):
        return rows.join(F.broadcast(lookup), key)
    rows = with_salt(rows, spread_by)
    salted_lookup = lookup.join(rows.select(key, "salt").distinct(), key)
    return rows.join(salted_lookup, [key, "salt"]).drop("salt")


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Return the ``size`` rows with the smallest key hashes, regardless of partitioning.

    Rows are prefiltered by a hash threshold, so the final sort sees about ``2 * size`` rows.
    """
    key_hash = F.xxhash64(column(key))
    fraction = (2 * size + 100) / max(rows.count(), 1)
    if fraction < 1:
        rows = rows.filter(key_hash < int((2 * fraction - 1) * 2**63))
    return rows.orderBy(key_hash).limit(size)


def with_salt(rows: DataFrame, *spread_by: str) -> DataFrame:
    """Add a ``salt`` with enough values to spread one group over half the shuffle partitions."""
    n_salts = max(
        2, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 2
    )
    return rows.withColumn("salt", F.pmod(F.hash(*spread_by), F.lit(n_salts)))


def get_group_representatives(
    rows: DataFrame, key: Sequence[str], rank: Column | str
) -> DataFrame:
    """Return one row per key and salt (see :func:`with_salt`), with aggregates over the whole key.

    ``leader`` is the key's minimum ``rank`` and ``copies`` its row count; ``once`` is true for one
    row per key. No task processes an entire group, either here or in a join back on key and salt.
    """
    partials = rows.groupBy(*key, "salt").agg(
        F.min(rank).alias("leader"), F.count("*").alias("rows")
    )
    key_window = Window.partitionBy(*key)
    return partials.select(
        *key,
        "salt",
        F.min("leader").over(key_window).alias("leader"),
        F.sum("rows").over(key_window).alias("copies"),
        (F.col("salt") == F.min("salt").over(key_window)).alias("once"),
    )


def _is_broadcastable(rows: DataFrame, row_bytes: Column | int) -> bool:
    (total_bytes,) = rows.agg(F.sum(F.lit(row_bytes))).first()
    return (total_bytes or 0) <= BROADCAST_BYTES
