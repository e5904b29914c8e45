"""Report queries over an input folder. Each computes only the model columns it needs.

Where ``days`` defaults to ``None``, the report covers the full history unless ``days`` limits it to
that many days ending on the date of the latest bar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.models.catalog import DerivedModels
from tickloom.models.daily import daily_prices
from tickloom.reports import kpis, order_flow, prices, sentiment
from tickloom.reports.catalog import run_report
from tickloom.reports.ranges import filter_last_days, publish_ranges
from tickloom.sinks.warehouse import Warehouse
from tickloom.sources.inputs import InputSource


def _read_model(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return DerivedModels(InputSource(spark, folder)).read(name)


def _build_report(
    spark: SparkSession, folder: str, name: str, days: int | None
) -> DataFrame:
    return run_report(DerivedModels(InputSource(spark, folder)), name, days)


def _read_daily_prices(spark: SparkSession, folder: str) -> DataFrame:
    return daily_prices(InputSource(spark, folder).read("raw_daily"))


def publish_dashboard_kpis(
    spark: SparkSession, folder: str, days: int | None = None
) -> DataFrame:
    """Publish dashboard KPIs per symbol: latest price, sentiment, mean return and forecast error.

    Sentiment is market-wide, so it is the same on every row. Errors and the hit rate are computed
    from the symbol's validated forecasts.
    """
    return kpis.publish_kpis(
        DerivedModels(InputSource(spark, folder)), Warehouse.scratch(spark), days
    )


def publish_dashboard_ranges(
    spark: SparkSession, folder: str, ranges: Sequence[int] = prices.TREND_DAYS
) -> DataFrame:
    """Publish return, sentiment and error metrics per date range (7, 30 and 90 days by default).

    Each range is pre-aggregated by symbol, date, sentiment label and volatility band, so changing
    the dashboard's date filter reads a few stored rows instead of scanning the fact tables.
    """
    return publish_ranges(
        DerivedModels(InputSource(spark, folder)), Warehouse.scratch(spark), ranges
    )


def report_price_vs_forecast(
    spark: SparkSession, folder: str, days: int = 90
) -> DataFrame:
    """Return chart data comparing closing prices with forecasts.

    Covers the last ``days`` days and all future forecast dates. Forecasts are computed from the
    full history regardless of the range.
    """
    return prices.price_vs_forecast(
        _read_daily_prices(spark, folder), _read_model(spark, folder, "forecast"), days
    )


def report_recent_price_trend(
    spark: SparkSession, folder: str, days: int = 30
) -> DataFrame:
    """Return chart data for recent closing prices and their momentum.

    Includes each positive close of the last ``days`` days with its change from the previous close
    and from the first close in the range.
    """
    return prices.recent_price_trend(_read_daily_prices(spark, folder), days)


def report_short_vs_long_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Report each symbol's mean return over the last week, month and quarter.

    Comparing them shows whether a trend is reversing. Symbols without recent returns are included
    with null means.
    """
    return prices.short_vs_long_trend(_read_daily_prices(spark, folder))


def report_error_over_time(
    spark: SparkSession, folder: str, days: int | None = None
) -> DataFrame:
    """Return chart data for forecast error and volatility by date.

    Aggregates across all symbols: signed mean error (bias), mean and maximum absolute error, and
    direction hit rate.
    """
    return _build_report(spark, folder, "error-over-time", days)


def report_error_by_volatility(
    spark: SparkSession, folder: str, days: int | None = None
) -> DataFrame:
    """Report forecast error by volatility band.

    Validated forecasts are grouped by the volatility of their target date: under 2%, 2 to 5%, 5 to
    10%, 10% or more, and unknown.
    """
    return _build_report(spark, folder, "error-by-volatility", days)


def report_error_by_sentiment_and_pressure(
    spark: SparkSession, folder: str, days: int | None = None
) -> DataFrame:
    """Report forecast error by sentiment and buy pressure.

    Sentiment comes from the date the forecast was made, and buy pressure from its target date.
    """
    return _build_report(spark, folder, "error-by-sentiment", days)


def approx_forecast_error_quantiles(
    spark: SparkSession, folder: str, days: int | None = None
) -> DataFrame:
    """Estimate forecast error quantiles per horizon, which are robust to outliers.

    Returns the median, 90th and 99th percentiles of the absolute error, with a rank error of at
    most 0.01%.
    """
    return _build_report(spark, folder, "error-quantiles", days)


def report_sentiment_series(
    spark: SparkSession, folder: str, days: int | None = None
) -> DataFrame:
    """Return chart data for the sentiment index with the market-wide return and intraday range.

    Every index date is included with its stored values, even if it has no bars. All symbols are
    weighted equally.
    """
    bars = _read_daily_prices(spark, folder)
    sentiment_df = _read_model(spark, folder, "clean_sentiment")
    return sentiment.sentiment_series(
        filter_last_days(bars, bars, days), filter_last_days(sentiment_df, bars, days)
    )


def report_sentiment_return_correlation(
    spark: SparkSession, folder: str, days: int | None = None
) -> DataFrame:
    """Correlate same-day and lagged sentiment with each symbol's returns and intraday ranges.

    Computes Pearson correlations at lags of 0, 1 and 7 days. A correlation is null if there are
    fewer than three pairs or either series is constant.
    """
    bars = _read_daily_prices(spark, folder)
    sentiment_df = _read_model(spark, folder, "clean_sentiment")
    return sentiment.sentiment_correlation(
        filter_last_days(bars, bars, days), sentiment_df
    )


def report_returns_by_sentiment(
    spark: SparkSession, folder: str, days: int | None = None
) -> DataFrame:
    """Report the mean and standard deviation of returns per sentiment label.

    Missing and invalid labels count as ``Unknown``. A label seen on fewer than 30 dates is
    flagged as a small sample, regardless of how many symbols traded on them.
    """
    return _build_report(spark, folder, "returns-by-sentiment", days)


def report_returns_after_sentiment(
    spark: SparkSession, folder: str, days: int | None = None
) -> DataFrame:
    """Report forward returns to show whether prices reverse after extreme greed or fear.

    For each sentiment label, computes the mean change in the close over the next 1, 3 and 7 days
    and the fraction of declines. Labels seen on fewer than 30 dates are flagged.
    """
    return _build_report(spark, folder, "returns-after-sentiment", days)


def approx_return_quantiles_by_sentiment(
    spark: SparkSession, folder: str, days: int | None = None
) -> DataFrame:
    """Estimate the distribution of returns per sentiment label, including the tails.

    Returns the 5th, 25th, 50th, 75th and 95th percentiles, with a rank error of at most 0.01%.
    """
    return _build_report(spark, folder, "return-quantiles", days)


def sample_sentiment_return_points(
    spark: SparkSession, folder: str, days: int | None = None
) -> DataFrame:
    """Sample points for the sentiment vs. return scatter plot, with their sampling weights.

    Samples up to 500 points per label so that rare labels stay visible. The sample is
    deterministic for a given input.
    """
    return _build_report(spark, folder, "sentiment-scatter", days)


def report_pressure_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Report buy pressure, volatility and trade size by symbol and hour of day.

    Includes their means and the fractions of snapshots with strong buying, strong selling and a
    rising price.
    """
    return order_flow.pressure_by_hour(InputSource(spark, folder).read("raw_intraday"))


def approx_trade_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of trade size per symbol to complement the mean.

    Trade size is price times quantity. The count and mean are exact; the quantiles have a rank
    error of at most 0.1%.
    """
    return order_flow.trade_size_quantiles(
        InputSource(spark, folder).read("trade_ticks")
    )
