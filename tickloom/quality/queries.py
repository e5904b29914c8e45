"""Entry points for running data quality checks on an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.models.catalog import MODELS, DerivedModels
from tickloom.moments import FRESHNESS_CHECK_TIMES
from tickloom.quality import completeness, faults, freshness, suites
from tickloom.sources.inputs import InputSource


def run_source_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the failure count for each data test on the raw tables.

    The tests cover required values, unique keys and accepted labels. Passing tests are included.
    Use :class:`~tickloom.quality.results.CheckResults` to raise an error on failures.
    """
    return suites.source_test_results(InputSource(spark, folder))


def run_model_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the failure count for each data test on the models, without materializing them.

    The tests cover keys, required values, labels, OHLC price consistency and the sentiment score
    range of 0 to 100.
    """
    models = DerivedModels(InputSource(spark, folder))
    return suites.model_test_results({name: models.read(name) for name in MODELS})


def check_source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the freshness status of each raw table at each default check time.

    Daily feeds warn after 36 hours without a fetch and fail after 72. Snapshots warn after 12 hours
    and fail after 24.
    """
    return freshness.source_freshness(
        InputSource(spark, folder), *FRESHNESS_CHECK_TIMES
    )


def check_symbol_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the freshness status of each symbol's daily and intraday feeds.

    Uses the same thresholds as the table-level check, which would miss a single stale symbol.
    """
    return freshness.evaluate_symbol_freshness(
        InputSource(spark, folder), FRESHNESS_CHECK_TIMES[0]
    )


def check_price_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily bars with inconsistent prices, flagged with the rules they violate.

    Prices must be positive and within the bar's low-high range. Null prices are not violations.
    """
    inconsistent_df = faults.find_inconsistent_bars(
        InputSource(spark, folder).read("raw_daily")
    )
    return inconsistent_df.drop("volume", "fetched_at", "inserted_at")


def check_sentiment_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return sentiment rows with an invalid score or label.

    Scores must be between 0 and 100, and labels must exactly match one of the five accepted values.
    Nulls pass.
    """
    invalid_df = faults.find_invalid_sentiment(
        InputSource(spark, folder).read("raw_sentiment")
    )
    return invalid_df.drop("fetched_at", "inserted_at")


def check_snapshot_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored snapshots that are duplicated or lack a required value.

    Duplicates are listed once. Each row includes its ``copies`` count and ``missing_columns``.
    """
    return faults.find_invalid_snapshots(
        InputSource(spark, folder).read("raw_intraday")
    ).select(
        "symbol",
        *suites.REQUIRED_SNAPSHOT_COLUMNS,
        "copies",
        "duplicate_key",
        "missing_columns",
    )


def find_daily_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the missing date ranges to backfill in each daily series.

    Markets trade every day. A gap runs from the first missing date (inclusive) to the next
    available date (exclusive).
    """
    return completeness.find_missing_date_ranges(
        InputSource(spark, folder).read("raw_daily")
    )


def check_snapshot_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Report filled and missed four-hour slots and extra snapshots per symbol and day.

    Covers every day from a symbol's first snapshot to its last, including days with no snapshots.
    """
    return completeness.compute_schedule_adherence(
        InputSource(spark, folder).read("raw_intraday")
    )


def reconcile_daily_with_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the exchange's last price of each day with the stored daily bar.

    The two come from different services. ``status`` is ``consistent`` if the price lies within the
    bar's range, otherwise ``outside_range``, ``incomplete`` or ``no_daily_bar``.
    """
    inputs = InputSource(spark, folder)
    return completeness.reconcile_sources(
        inputs.read("raw_daily"), inputs.read("raw_intraday")
    )


def approx_feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each feed's daily and weekly distinct symbol counts to detect declining coverage.

    The weekly window ends on the row's date. Symbol counts are sketch estimates with about 1%
    error; the row count is exact.
    """
    read = InputSource(spark, folder).read
    return completeness.compute_feed_coverage(
        read("raw_daily"), read("raw_intraday"), read("trade_ticks")
    )
