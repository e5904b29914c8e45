"""Find invalid rows in the raw tables and flag the rules they violate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.market import (
    SENTIMENT_LABELS,
    SENTIMENT_RANGE,
    price_violations,
)
from tickloom.functions.numeric import is_true
from tickloom.models.intraday import filter_timestamped_snapshots
from tickloom.operators.keyed import deduplicate_by_key
from tickloom.quality.rules import accepted_values, value_range
from tickloom.quality.suites import REQUIRED_SNAPSHOT_COLUMNS
from tickloom.sources.schemas import PRICE_COLUMNS, SNAPSHOT_KEY


def _filter_flagged_rows(df: DataFrame, flags: dict[str, Column]) -> DataFrame:
    """Add a column for each flag and return the rows where at least one is true."""
    return df.withColumns(flags).filter(" OR ".join(flags))


def find_inconsistent_bars(raw_daily: DataFrame) -> DataFrame:
    """Return bars that violate the OHLC price consistency rules."""
    return _filter_flagged_rows(raw_daily, price_violations(*map(F.col, PRICE_COLUMNS)))


def find_invalid_bars(raw_daily: DataFrame) -> DataFrame:
    """Return bars with inconsistent prices, a null close or a null fetch time."""
    is_incomplete = F.col("close_price").isNull() | F.col("fetched_at").isNull()
    return _filter_flagged_rows(
        raw_daily,
        price_violations(*map(F.col, PRICE_COLUMNS)) | {"incomplete": is_incomplete},
    )


def find_invalid_sentiment(raw_sentiment: DataFrame) -> DataFrame:
    """Return sentiment rows with an out-of-range score or a label outside the accepted values."""
    rules = {
        "value_out_of_range": value_range("fng_value", *SENTIMENT_RANGE),
        "label_not_accepted": accepted_values("fng_label", SENTIMENT_LABELS),
    }
    return _filter_flagged_rows(
        raw_sentiment, {name: is_true(rule.fails()) for name, rule in rules.items()}
    )


def find_invalid_snapshots(raw_intraday: DataFrame) -> DataFrame:
    """Return snapshots that are duplicated or lack a required value, once each with ``copies``.

    Timestamped snapshots are deduplicated by key, so only the columns selected downstream are read
    and shuffled. Only snapshots with a null timestamp are compared on all columns.
    """
    row_count = F.count("*")
    all_columns = raw_intraday.columns
    timestamped_df = deduplicate_by_key(
        filter_timestamped_snapshots(raw_intraday), SNAPSHOT_KEY, copies=row_count
    )
    null_timestamp_df = deduplicate_by_key(
        raw_intraday.filter("fetched_at IS NULL"), all_columns, copies=row_count
    )
    missing_columns = [
        F.when(F.col(name).isNull(), name) for name in REQUIRED_SNAPSHOT_COLUMNS
    ]
    return (
        timestamped_df.unionByName(null_timestamp_df)
        .withColumns(
            {
                "duplicate_key": F.col("fetched_at").isNotNull()
                & (F.col("copies") > 1),
                "missing_columns": F.concat_ws(",", *missing_columns),
            }
        )
        .filter("duplicate_key OR missing_columns != ''")
    )
