"""Dashboard date range filter. Ranges end on the latest bar date across all symbols."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.forecasting.baseline import records
from tickloom.functions.market import normalize_sentiment_label
from tickloom.reports.accuracy import filter_scored_forecasts, volatility_band
from tickloom.reports.prices import TREND_DAYS, latest_date
from tickloom.sinks.warehouse import Warehouse
from tickloom.sources.inputs import TableSource


def filter_last_days(df: DataFrame, daily: DataFrame, days: int | None) -> DataFrame:
    """Filter bars, sentiment or forecasts to the last ``days`` days of ``daily``, if specified."""
    return df if days is None else _filter_date_range(df, latest_date(daily), days)


def build_dashboard_ranges(
    daily: DataFrame, forecast: DataFrame, ranges: Sequence[int] = TREND_DAYS
) -> DataFrame:
    """Aggregate return, sentiment and forecast error by range, ``panel`` and ``item``.

    The panels group by ``symbol``, ``date``, ``sentiment`` and, for forecasts, ``volatility``. Only
    the longest range is read; shorter ones are conditional aggregates sharing a single shuffle.
    """
    end_date = latest_date(daily)

    def explode_panels(
        df: DataFrame, label_col: str, *value_cols: str, **extra_panels: Column
    ) -> DataFrame:
        panels = {
            "symbol": F.col("symbol"),
            "date": _date_column(df).cast("string"),
            "sentiment": normalize_sentiment_label(F.col(label_col)),
        } | extra_panels
        items = [
            F.struct(F.lit(name).alias("panel"), key.alias("item"))
            for name, key in panels.items()
        ]
        age_days = F.datediff(end_date, _date_column(df)).alias("age")
        return _filter_date_range(df, end_date, max(ranges)).select(
            age_days, *value_cols, F.inline(F.array(*items))
        )

    bars = explode_panels(
        records(daily), "fear_greed_label", "day_return_pct", "fear_greed_value"
    )
    error_cols = ("error_usd", "error_pct", "direction_match")
    forecasts = explode_panels(
        filter_scored_forecasts(forecast),
        "base_fear_greed_label",
        *error_cols,
        volatility=volatility_band(),
    )
    metrics = (
        bars.unionByName(forecasts, allowMissingColumns=True)
        .groupBy("panel", "item")
        .agg(F.array(*map(_range_metrics, sorted(set(ranges)))).alias("ranges"))
        .select("panel", "item", F.inline("ranges"))
        .filter("bars + forecasts > 0")
    )
    return metrics.select("range_days", *metrics.drop("range_days").columns)


def publish_ranges(
    models: TableSource, warehouse: Warehouse, ranges: Sequence[int] = TREND_DAYS
) -> DataFrame:
    """Overwrite the ``dashboard_ranges`` table, updating all panels in a single write."""
    metrics = build_dashboard_ranges(
        models.read("daily_fact"), models.read("forecast"), ranges
    )
    return warehouse.table("dashboard_ranges").replace(metrics)


def _date_column(df: DataFrame) -> Column:
    return F.col("prediction_date" if "prediction_date" in df.columns else "trade_date")


def _filter_date_range(df: DataFrame, end_date: Column, days: int) -> DataFrame:
    return df.filter(_date_column(df).between(F.date_sub(end_date, days - 1), end_date))


def _range_metrics(days: int) -> Column:
    def value_in_range(col_name: str) -> Column:
        return F.when(F.col("age") < days, F.col(col_name))

    return F.struct(
        F.lit(days).alias("range_days"),
        F.count(value_in_range("day_return_pct")).alias("bars"),
        F.avg(value_in_range("day_return_pct")).alias("avg_return"),
        F.avg(value_in_range("fear_greed_value")).alias("avg_fear_greed_value"),
        F.count(value_in_range("error_pct")).alias("forecasts"),
        F.avg(F.abs(value_in_range("error_usd"))).alias("mean_abs_error_usd"),
        F.avg(F.abs(value_in_range("error_pct"))).alias("mean_abs_error_pct"),
        F.avg(value_in_range("direction_match").cast("double")).alias(
            "direction_hit_rate"
        ),
    )
