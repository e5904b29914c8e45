"""Read daily bars from JSON Lines files partitioned into ``month=yyyy-MM`` folders."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.sinks.table import Table

# Source JSON key -> (column name, data type).
FIELD_MAPPING = {
    "symbol": ("symbol", "string"),
    "Date": ("trade_date", "date"),
    "Open": ("open_price", "double"),
    "High": ("high_price", "double"),
    "Low": ("low_price", "double"),
    "Close": ("close_price", "double"),
    "Volume": ("volume", "bigint"),
}


def read_bar_files(
    spark: SparkSession, folder: str, start: date, end: date, quarantine_table: Table
) -> DataFrame:
    """Read the complete bars dated ``start <= day < end``, pruning other months' partitions.

    Overwrites ``quarantine_table`` with the corrupt records, each with its source ``file`` and any
    values that could be parsed.
    """
    fields_ddl = ", ".join(
        f"{key} {data_type}" for key, (_, data_type) in FIELD_MAPPING.items()
    )
    last_day = end - timedelta(days=1)
    raw_df = (
        spark.read.schema(f"{fields_ddl}, line string, month string")
        .options(
            mode="PERMISSIVE", columnNameOfCorruptRecord="line", dateFormat="yyyy-MM-dd"
        )
        .json(folder)
        .filter(F.col("month").between(f"{start:%Y-%m}", f"{last_day:%Y-%m}"))
        .withColumn("file", F.col("_metadata.file_path"))
    )
    quarantine_table.replace(raw_df.filter(F.col("line").isNotNull()))
    return (
        raw_df.filter(F.col("line").isNull() & F.col("Date").between(start, last_day))
        .select(
            *(F.col(key).alias(column) for key, (column, _) in FIELD_MAPPING.items())
        )
        .dropna()
    )
