"""KPIs for the dashboard's top panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.forecasting.validation import STATUS_VALIDATED
from tickloom.models.intraday import get_latest_snapshots
from tickloom.reports.accuracy import accuracy_metrics
from tickloom.reports.ranges import filter_last_days
from tickloom.sinks.warehouse import Warehouse
from tickloom.sources.inputs import TableSource


def build_dashboard_kpis(
    daily_df: DataFrame,
    sentiment_df: DataFrame,
    intraday_df: DataFrame,
    forecast_df: DataFrame,
) -> DataFrame:
    """Return each symbol's latest price, mean return and forecast error with the latest sentiment.

    Inputs are reduced to at most one row per symbol before joining.
    """
    prices_df = get_latest_snapshots(intraday_df, ["symbol"]).selectExpr(
        "symbol", "close_price AS latest_price", "fetched_at AS latest_price_at"
    )
    returns_df = daily_df.groupBy("symbol").agg(
        F.avg("day_return_pct").alias("avg_day_return")
    )
    metric_names = ("mean_abs_error_usd", "mean_abs_error_pct", "direction_hit_rate")
    errors_df = (
        forecast_df.filter(F.col("validation_status") == STATUS_VALIDATED)
        .groupBy("symbol")
        .agg(*accuracy_metrics("forecasts", *metric_names))
    )
    latest_sentiment_df = sentiment_df.agg(
        F.max_by(F.struct("fear_greed_value", "fear_greed_label"), "trade_date")
    )
    return (
        returns_df.join(errors_df, "symbol", "full")
        .join(prices_df, "symbol", "full")
        .withColumn("mood", latest_sentiment_df.scalar())
        .select(
            "symbol",
            "latest_price",
            "latest_price_at",
            "mood.*",
            "avg_day_return",
            F.zeroifnull("forecasts").alias("validated_forecasts"),
            *metric_names,
        )
    )


def publish_kpis(
    models: TableSource, warehouse: Warehouse, days: int | None = None
) -> DataFrame:
    """Compute KPIs from the given models and overwrite the ``dashboard_kpis`` table.

    ``days`` limits the range for returns and errors; price and sentiment are always the latest.
    """
    daily_df, sentiment_df, intraday_df = map(
        models.read, ("daily_fact", "clean_sentiment", "intraday_fact")
    )
    bars_df, forecast_df = (
        filter_last_days(df, daily_df, days)
        for df in (daily_df, models.read("forecast"))
    )
    kpis_df = build_dashboard_kpis(bars_df, sentiment_df, intraday_df, forecast_df)
    return warehouse.table("dashboard_kpis").replace(kpis_df)
