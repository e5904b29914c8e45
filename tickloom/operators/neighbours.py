"""Operators on adjacent rows of a time series: lag and forward fill."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import epoch_seconds


def with_previous(
    df: DataFrame,
    series_cols: Sequence[str | Column],
    time_col: str,
    value_cols: Sequence[str] = (),
    bucket_seconds: int = 3_600,
) -> DataFrame:
    """Add a ``previous`` struct with the preceding row's ``time_col`` and ``value_cols``.

    It is null for the first row of a series. Times must be non-null and unique within a series.

    A plain ``lag`` would sort each series in a single task, however large. Instead, series are
    split into short time buckets that are processed in parallel. The first and last row of each
    bucket then go to one shared window partition, where the first rows get their predecessors.
    That partition's size is bounded by the time range, not by the row count.
    """
    row_struct = F.struct(time_col, *value_cols)
    bucket_window = Window.partitionBy(*series_cols, "_bucket").orderBy(time_col)
    boundary_window = Window.partitionBy(*series_cols, "_inner_bucket").orderBy(
        time_col
    )
    previous = F.lag(row_struct).over(bucket_window)
    is_interior = (
        previous.isNotNull() & F.lead(time_col).over(bucket_window).isNotNull()
    )
    return (
        df.withColumn(
            "_bucket", F.floor(epoch_seconds(F.col(time_col)) / bucket_seconds)
        )
        .withColumns(
            {
                "previous": previous,
                "_inner_bucket": F.when(is_interior, F.col("_bucket")),
            }
        )
        .withColumn(
            "previous", F.coalesce("previous", F.lag(row_struct).over(boundary_window))
        )
        .drop("_bucket", "_inner_bucket")
    )


def forward_fill_days(
    df: DataFrame, series_cols: Sequence[str], date_col: str, output_col: str
) -> DataFrame:
    """Repeat each row for every day until the series' next row, with that day in ``output_col``.

    Dates must be unique within a series, which also bounds the size of each task's sort.
    """
    next_date = F.lead(date_col).over(
        Window.partitionBy(*series_cols).orderBy(date_col)
    )
    return (
        df.withColumn("_days", F.coalesce(F.datediff(next_date, date_col), F.lit(1)))
        .withColumn("_offset", F.explode(F.sequence(F.lit(0), F.col("_days") - 1)))
        .withColumn(output_col, F.date_add(date_col, "_offset"))
        .drop("_days", "_offset")
    )
