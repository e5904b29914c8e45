"""Tests for data quality rules and freshness checks, using hand-written rows."""

from __future__ import annotations

from datetime import timedelta

import pytest

from tests.support import at, frame, values
from tickloom.errors import DataQualityError
from tickloom.quality import rules
from tickloom.quality.faults import find_inconsistent_bars
from tickloom.quality.freshness import evaluate_freshness
from tickloom.quality.results import CheckResults
from tickloom.runtime import create_literal_df
from tickloom.sources.schemas import PRICE_COLUMNS

RULES = [
    rules.not_null("score"),
    rules.unique("score", "team"),
    rules.accepted_values("label", ["Greed"]),
    rules.value_range("score", 0, 100),
]


@pytest.fixture
def scores(spark):
    rows = [
        ("a", 0, "Greed"),
        ("a", 0, "greed"),
        ("a", 0, None),
        ("b", 0, "Greed"),
        ("a", None, "Greed"),
        ("a", None, "Greed"),
        ("a", 100, "Greed"),
        ("a", 101, "Greed"),
        ("a", -1, "Greed"),
    ]
    return create_literal_df(spark, rows, "team string, score int, label string")


def test_each_rule_returns_its_failing_rows(scores):
    assert [values(rule.failing_rows(scores)) for rule in RULES] == [
        [("a", None, "Greed"), ("a", None, "Greed")],
        [("a", 0, 3)],
        [("a", 0, "greed")],
        [("a", -1, "Greed"), ("a", 101, "Greed")],
    ]


def test_counts_failures_for_all_rules_before_raising(scores):
    results_df = rules.count_failures(scores, RULES)
    assert values(results_df, "test_name", "failures") == [
        ("accepted_values", 1),
        ("not_null", 2),
        ("unique", 1),
        ("value_range", 2),
    ]
    with pytest.raises(DataQualityError, match="4 of the checks"):
        CheckResults.of(results_df).require_pass()


def test_empty_table_passes_all_rules(scores):
    results_df = rules.count_failures(scores.limit(0), RULES)
    assert values(results_df, "status") == ["pass"] * len(RULES)
    CheckResults.of(results_df).require_pass()


def test_freshness_thresholds_must_be_exceeded_and_warnings_do_not_raise(spark):
    fetched_at = at("2024-03-09")
    daily_df = frame(spark, "raw_daily", {"fetched_at": fetched_at}, {})
    ages = [
        timedelta(hours=hours, seconds=seconds)
        for hours in (36, 72)
        for seconds in (0, 1)
    ]
    freshness_df = evaluate_freshness(
        daily_df, (36, 72), [fetched_at + age for age in ages]
    )
    statuses = [status for _, status in values(freshness_df, "checked_at", "status")]
    assert statuses == ["pass", "warn", "warn", "error"]
    CheckResults.of(freshness_df.filter("status != 'error'")).require_pass()


def test_empty_table_fails_freshness_check(spark):
    freshness_df = evaluate_freshness(
        frame(spark, "raw_daily"), (36, 72), [at("2024-01-01")]
    )
    assert values(freshness_df, "age_hours", "status") == [(None, "error")]


def test_null_prices_neither_trigger_nor_mask_violations(spark):
    bars = {
        "sound": (2.0, 3.0, 1.0, 2.0),
        "empty": (None,) * 4,
        "zero": (None, None, None, 0.0),
        "high": (4.0, 3.0, None, None),
        "crossed": (None, 1.0, 2.0, None),
    }
    rows = [
        dict(zip(PRICE_COLUMNS, bar, strict=True), symbol=name)
        for name, bar in bars.items()
    ]
    inconsistent_df = find_inconsistent_bars(frame(spark, "raw_daily", *rows))
    assert values(
        inconsistent_df, "symbol", "non_positive", "high_too_low", "low_too_high"
    ) == [
        ("crossed", False, True, True),
        ("high", False, True, False),
        ("zero", True, False, False),
    ]
