"""Detect snapshots that are anomalous for their symbol and hour of day.

Snapshot metrics accumulate from midnight, so their expected values depend on the hour. Profiles
use medians and quartiles, which are robust to outliers. Most symbols have too little history for
reliable estimates, so each symbol's profile is shrunk toward the market-wide profile for that
hour. The symbol's weight increases with its snapshot count.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import is_true
from tickloom.models.intraday import distinct_snapshots, intraday_fact
from tickloom.sources.schemas import SNAPSHOT_KEY

ANOMALY_THRESHOLD = 4.0

# Weight of the market-wide prior, as an equivalent number of a symbol's own snapshots.
MARKET_WEIGHT = 10


class Measure(NamedTuple):
    """An intraday fact column and the SQL transform that makes it approximately normal.

    ``least_spread`` is the minimum spread on the transformed scale. It prevents a symbol with no
    variance from being flagged for a negligible deviation.
    """

    column: str
    scaled: str
    least_spread: float


MEASURES = {
    "volatility": Measure("volatility_pct", "asinh(volatility_pct)", 0.25),
    "trade_size": Measure("avg_trade_size", "asinh(avg_trade_size)", 0.1),
    "buy_pressure": Measure("taker_buy_ratio", "taker_buy_ratio", 0.01),
}

_PROFILE_KEY = ["symbol", "fetch_hour"]
_MEASURE_COLUMNS = [measure.column for measure in MEASURES.values()]

# Interquartile range of a normal distribution, in standard deviations.
_STANDARD_NORMAL_IQR = 1.349
_QUARTILE_ACCURACY = 200


def _extract_measures(snapshots: DataFrame) -> DataFrame:
    facts = intraday_fact(distinct_snapshots(snapshots))
    return facts.select(
        *SNAPSHOT_KEY, F.hour("fetched_at").alias("fetch_hour"), *_MEASURE_COLUMNS
    )


def fit_profile(snapshots: DataFrame) -> DataFrame:
    """Compute the ``count``, ``centre`` and ``spread`` of each measure per symbol and hour.

    Rows with a null symbol hold the market-wide profile.
    """

    def compute_robust_stats(scaled: Column) -> Column:
        quartiles = F.percentile_approx(scaled, [0.25, 0.5, 0.75], _QUARTILE_ACCURACY)
        return F.struct(
            F.count(scaled).alias("count"),
            quartiles[1].alias("centre"),
            ((quartiles[2] - quartiles[0]) / _STANDARD_NORMAL_IQR).alias("spread"),
        )

    return (
        _extract_measures(snapshots)
        .groupingSets([_PROFILE_KEY, ["fetch_hour"]], *_PROFILE_KEY)
        .agg(
            *(
                compute_robust_stats(F.expr(measure.scaled)).alias(name)
                for name, measure in MEASURES.items()
            )
        )
    )


def _robust_z_score(name: str) -> Column:
    """Return a measure's robust z-score against the blended symbol and market profiles."""
    measure = MEASURES[name]
    symbol_stats = F.col(f"own.{name}")
    market_stats = F.col(f"market.{name}")
    symbol_weight = symbol_stats["count"] / (symbol_stats["count"] + MARKET_WEIGHT)

    def blend_stat(field: str) -> Column:
        return market_stats[field] + F.zeroifnull(
            symbol_weight * (symbol_stats[field] - market_stats[field])
        )

    spread = F.greatest(blend_stat("spread"), F.lit(measure.least_spread))
    return (F.expr(measure.scaled) - blend_stat("centre")) / spread


def score_anomalies(
    snapshots: DataFrame, profile: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return the deduplicated snapshots with a signed z-score for each non-null measure.

    ``anomaly_score`` is the maximum absolute score, and ``unusual`` lists the measures that exceed
    the threshold. Scores are null for hours in which no symbol was ever polled.
    """
    measure_stats = F.struct(*MEASURES)
    symbol_profile = profile.filter("symbol IS NOT NULL").select(
        *_PROFILE_KEY, measure_stats.alias("own")
    )
    market_profile = profile.filter("symbol IS NULL").select(
        "fetch_hour", measure_stats.alias("market")
    )
    scores = {f"{name}_score": _robust_z_score(name) for name in MEASURES}
    max_abs_score = F.greatest(*map(F.abs, scores))
    anomalous_measures = [
        F.when(F.abs(f"{name}_score") > threshold, name) for name in MEASURES
    ]
    return (
        _extract_measures(snapshots)
        .join(symbol_profile, _PROFILE_KEY, "left")
        # Broadcast the market profile, which has only one row per hour of the day.
        .join(F.broadcast(market_profile), "fetch_hour", "left")
        .withColumns(scores)
        .select(
            *SNAPSHOT_KEY,
            "fetch_hour",
            *_MEASURE_COLUMNS,
            *scores,
            max_abs_score.alias("anomaly_score"),
            is_true(max_abs_score > threshold).alias("is_anomaly"),
            F.concat_ws(",", *anomalous_measures).alias("unusual"),
        )
    )
