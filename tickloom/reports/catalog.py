"""Registry of read-only reports, mapping each name to its function and input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.errors import UsageError
from tickloom.forecasting import backtests, baseline, smoothing
from tickloom.history import audits
from tickloom.learning import robust_line
from tickloom.models import intraday
from tickloom.quality import completeness, faults
from tickloom.reports import accuracy, order_flow, prices, sentiment
from tickloom.reports.ranges import filter_last_days
from tickloom.series import bars, closes, flows
from tickloom.sources.inputs import TableSource

REPORTS = {
    "price-vs-forecast": (prices.price_vs_forecast, "daily_fact", "forecast"),
    "recent-prices": (prices.recent_price_trend, "daily_fact"),
    "short-vs-long-trend": (prices.short_vs_long_trend, "daily_fact"),
    "error-over-time": (accuracy.error_over_time, "forecast"),
    "error-by-volatility": (accuracy.error_by_volatility, "forecast"),
    "error-by-sentiment": (accuracy.error_by_sentiment_and_pressure, "forecast"),
    "error-quantiles": (accuracy.error_quantiles, "forecast"),
    "sentiment-series": (sentiment.sentiment_series, "daily_fact", "clean_sentiment"),
    "sentiment-correlation": (
        sentiment.sentiment_correlation,
        "daily_fact",
        "clean_sentiment",
    ),
    "sentiment-scatter": (sentiment.sample_scatter_points, "daily_fact"),
    "sentiment-lines": (robust_line.fit_sentiment_lines, "daily_fact"),
    "returns-by-sentiment": (sentiment.returns_by_sentiment, "daily_fact"),
    "returns-after-sentiment": (sentiment.returns_after_sentiment, "daily_fact"),
    "return-quantiles": (sentiment.return_quantiles_by_sentiment, "daily_fact"),
    "pressure-by-hour": (order_flow.pressure_by_hour, "raw_intraday"),
    "pressure-transitions": (flows.count_pressure_transitions, "raw_intraday"),
    "latest-snapshots": (intraday.get_latest_per_day_with_count, "raw_intraday"),
    "interval-flows": (flows.compute_interval_flows, "raw_intraday"),
    "trade-sizes": (order_flow.trade_size_quantiles, "trade_ticks"),
    "daily-bars": (bars.daily_bars, "trade_ticks"),
    "running-day-bars": (bars.running_day_bars, "trade_ticks"),
    "unified-closes": (closes.build_unified_closes, "raw_daily", "raw_intraday"),
    "trailing-returns": (baseline.with_trailing_returns, "daily_fact"),
    "all-horizons": (baseline.get_all_forecasts, "daily_fact"),
    "revision-trail": (baseline.summarize_revisions, "daily_fact"),
    "horizon-backtest": (backtests.backtest_horizons, "daily_fact"),
    "window-backtest": (backtests.backtest_window_sizes, "daily_fact"),
    "smoothed-forecast": (smoothing.compute_smoothed_forecast, "daily_fact"),
    "smoothing-weights": (smoothing.tune_smoothing_weights, "daily_fact"),
    "volatility-models": (smoothing.fit_garch_models, "daily_fact"),
    "impossible-bars": (faults.find_inconsistent_bars, "raw_daily"),
    "faulty-sentiment": (faults.find_invalid_sentiment, "raw_sentiment"),
    "faulty-snapshots": (faults.find_invalid_snapshots, "raw_intraday"),
    "daily-gaps": (completeness.find_missing_date_ranges, "raw_daily"),
    "snapshot-schedule": (completeness.compute_schedule_adherence, "raw_intraday"),
    "reconciliation": (completeness.reconcile_sources, "raw_daily", "raw_intraday"),
    "feed-coverage": (
        completeness.compute_feed_coverage,
        "raw_daily",
        "raw_intraday",
        "trade_ticks",
    ),
    "history-lookups": (
        audits.lookup_versions_as_of,
        "daily_history",
        "history_lookups",
    ),
    "missed-corrections": (
        audits.find_missed_corrections,
        "daily_history",
        "raw_daily",
    ),
    "missed-validations": (
        audits.find_missed_validations,
        "forecast_history",
        "forecast",
    ),
}

# Reports that take their own ``days`` argument, which has a default.
_PRICE_CHARTS = ("price-vs-forecast", "recent-prices")

# Reports that cover all history by default, mapped to the inputs to filter when ``days`` is set.
_DATE_FILTERED_INPUTS = {
    "error-over-time": ("forecast",),
    "error-by-volatility": ("forecast",),
    "error-by-sentiment": ("forecast",),
    "error-quantiles": ("forecast",),
    "sentiment-series": ("daily_fact", "clean_sentiment"),
    "sentiment-correlation": ("daily_fact",),
    "sentiment-scatter": ("daily_fact",),
    "returns-by-sentiment": ("daily_fact",),
    "returns-after-sentiment": ("daily_fact",),
    "return-quantiles": ("daily_fact",),
}


def run_report(source: TableSource, name: str, days: int | None = None) -> DataFrame:
    """Run the named report on ``source``, optionally limited to the last ``days`` days."""
    report_fn, *table_names = REPORTS[name]
    input_dfs = {table: source.read(table) for table in table_names}
    if days is None:
        return report_fn(*input_dfs.values())
    if name in _PRICE_CHARTS:
        return report_fn(*input_dfs.values(), days=days)
    if name not in _DATE_FILTERED_INPUTS:
        raise UsageError(f"{name} takes no range of days")
    daily_df = source.read("daily_fact")
    input_dfs |= {
        table: filter_last_days(input_dfs[table], daily_df, days)
        for table in _DATE_FILTERED_INPUTS[name]
    }
    return report_fn(*input_dfs.values())
