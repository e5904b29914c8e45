"""Feed completeness checks and reconciliation of the two price sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import SLOT_HOURS
from tickloom.functions.numeric import relative_change
from tickloom.models.intraday import get_latest_per_day, filter_timestamped_snapshots
from tickloom.operators.neighbours import forward_fill_days
from tickloom.operators.sketches import approx_rolling_distinct
from tickloom.runtime import union_all
from tickloom.sources.schemas import DAILY_KEY, SNAPSHOT_KEY

SCHEDULED_HOURS = tuple(range(0, 24, SLOT_HOURS))


def find_missing_date_ranges(raw_daily: DataFrame) -> DataFrame:
    """Return each gap in a symbol's daily series as a half-open date range to backfill."""
    next_date = F.lead("trade_date").over(
        Window.partitionBy("symbol").orderBy("trade_date")
    )
    return (
        raw_daily.select(
            "symbol",
            F.date_add("trade_date", 1).alias("gap_start"),
            next_date.alias("gap_end"),
        )
        .withColumn("missing_days", F.datediff("gap_end", "gap_start"))
        .filter("missing_days > 0")
    )


def compute_schedule_adherence(snapshots: DataFrame) -> DataFrame:
    """Compute daily schedule adherence for each symbol, from its first snapshot to its last."""
    on_schedule = F.hour("fetched_at").isin(*SCHEDULED_HOURS)
    # Encode each day's filled hours as a bitmask, which is cheap to aggregate.
    hour_bit = F.when(on_schedule, F.expr("shiftleft(1, hour(fetched_at))")).otherwise(
        0
    )
    aggregations = {
        "filled_hours": F.bit_or(hour_bit),
        "on_schedule": F.count_if(on_schedule),
        "off_schedule_snapshots": F.count_if(~on_schedule),
    }
    daily_stats_df = (
        filter_timestamped_snapshots(snapshots)
        .select(*SNAPSHOT_KEY)
        .distinct()
        .groupBy("symbol", F.col("fetched_at").cast("date").alias("day"))
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    has_snapshots = F.col("fetch_date") == F.col("day")
    filled_mask = F.col("filled_hours")
    slots_filled = F.bit_count(filled_mask).cast("bigint")
    missed_hours = [
        F.when(filled_mask.bitwiseAND(1 << hour) == 0, str(hour))
        for hour in SCHEDULED_HOURS
    ]
    return (
        forward_fill_days(daily_stats_df, ["symbol"], "day", "fetch_date")
        .withColumns(
            {
                name: F.when(has_snapshots, F.col(name)).otherwise(0)
                for name in aggregations
            }
        )
        .select(
            "symbol",
            "fetch_date",
            slots_filled.alias("slots_filled"),
            F.concat_ws(",", *missed_hours).alias("missed_hours"),
            (F.col("on_schedule") - slots_filled).alias("repeat_snapshots"),
            "off_schedule_snapshots",
        )
    )


def reconcile_sources(raw_daily: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compare each day's last snapshot with the daily bar, whose range should contain its close."""
    latest_snapshots_df = get_latest_per_day(snapshots).selectExpr(
        "symbol",
        "snapshot_date AS trade_date",
        "open_price AS snapshot_open",
        "close_price AS snapshot_close",
        "fetched_at AS snapshot_fetched_at",
    )
    snapshot_close = F.col("snapshot_close")
    high = F.col("high_price")
    low = F.col("low_price")
    status = (
        F.when(F.col("has_bar").isNull(), "no_daily_bar")
        .when(snapshot_close.isNull() | high.isNull() | low.isNull(), "incomplete")
        .when(snapshot_close.between(low, high), "consistent")
        .otherwise("outside_range")
    )
    differences = [
        (
            relative_change(F.col(f"snapshot_{field}"), F.col(f"{field}_price")) * 100
        ).alias(f"{field}_diff_pct")
        for field in ("open", "close")
    ]
    bars_df = raw_daily.withColumn("has_bar", F.lit(True))
    return latest_snapshots_df.join(bars_df, list(DAILY_KEY), "left").select(
        *DAILY_KEY,
        F.col("close_price").alias("daily_close"),
        snapshot_close,
        "snapshot_fetched_at",
        *differences,
        status.alias("status"),
    )


def compute_feed_coverage(
    raw_daily: DataFrame, snapshots: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Compute each feed's daily row count and approximate daily and rolling 7-day symbol counts."""
    feeds = {
        "daily": (raw_daily, "trade_date"),
        "intraday": (filter_timestamped_snapshots(snapshots), "fetched_at"),
        "ticks": (ticks, "traded_at"),
    }
    combined_df = union_all(
        df.selectExpr(
            f"'{feed}' AS feed", f"CAST({time_col} AS date) AS feed_date", "symbol"
        )
        for feed, (df, time_col) in feeds.items()
    )
    return approx_rolling_distinct(
        combined_df, ["feed"], "feed_date", "symbol", days=7
    ).withColumnsRenamed(
        {"distinct_day": "symbols_day", "distinct_window": "symbols_week"}
    )
