"""Data test suites for the raw tables and the models."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.market import (
    SENTIMENT_LABELS,
    SENTIMENT_RANGE,
    price_violations,
)
from tickloom.models.daily import USD_PRICES
from tickloom.quality.rules import (
    RowRule,
    Rule,
    accepted_values,
    not_null,
    run_suites,
    unique,
    value_range,
)
from tickloom.sources.inputs import TableSource

REQUIRED_SNAPSHOT_COLUMNS = (
    "fetched_at",
    "snapshot_date",
    "snapshot_hour",
    "close_price",
)


def _primary_key_rules(column: str, *per: str) -> list[Rule]:
    return [not_null(column), unique(column, *per)]


def _has_inconsistent_prices() -> Column:
    return reduce(operator.or_, price_violations(*map(F.col, USD_PRICES)).values())


SOURCE_TESTS: dict[str, list[Rule]] = {
    "raw_daily": [*_primary_key_rules("trade_date", "symbol"), not_null("fetched_at")],
    "raw_sentiment": [
        *_primary_key_rules("trade_date"),
        accepted_values("fng_label", SENTIMENT_LABELS),
    ],
    "raw_intraday": [
        *map(not_null, REQUIRED_SNAPSHOT_COLUMNS),
        unique("fetched_at", "symbol"),
    ],
}

MODEL_TESTS: dict[str, list[Rule]] = {
    "clean_daily": [
        *_primary_key_rules("trade_date", "symbol"),
        not_null("close_price_usd"),
        RowRule("price_consistency", "prices", _has_inconsistent_prices),
    ],
    "clean_sentiment": [
        *_primary_key_rules("trade_date"),
        accepted_values("fear_greed_label", SENTIMENT_LABELS),
        value_range("fear_greed_value", *SENTIMENT_RANGE),
    ],
    "daily_fact": [
        *_primary_key_rules("trade_date", "symbol"),
        not_null("record_updated_at"),
        accepted_values("fear_greed_label", SENTIMENT_LABELS),
    ],
    "intraday_fact": [
        *_primary_key_rules("fetched_at", "symbol"),
        *map(not_null, ("snapshot_date", "close_price", "record_updated_at")),
    ],
    "forecast": [
        *_primary_key_rules("prediction_date", "symbol"),
        *map(not_null, ("predicted_close", "model_name", "record_updated_at")),
    ],
}


def source_test_results(source: TableSource) -> DataFrame:
    """Run the test suites for the three raw tables and return one row per test."""
    tables = {name: source.read(name) for name in SOURCE_TESTS}
    return run_suites(tables, SOURCE_TESTS, "source_table")


def model_test_results(models: Mapping[str, DataFrame]) -> DataFrame:
    """Run the test suites for the given models and return one row per test."""
    return run_suites(models, MODEL_TESTS, "model")
