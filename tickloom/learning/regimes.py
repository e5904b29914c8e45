"""Market regimes: k-means over each day's standardised return, range and sentiment.

Lloyd's algorithm is initialised from the four quadrants of return and sentiment, so the result is
deterministic and never worse than that baseline. MLlib's DataFrame k-means does not accept initial
centroids, so each iteration is a plain aggregation that collects only the four centroids. The early
iterations run on a histogram, which avoids most passes over the daily data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tickloom.errors import NotConvergedError
from tickloom.functions.market import SENTIMENT_RANGE
from tickloom.models.daily import filter_valid_bars
from tickloom.runtime import cached, create_literal_df
from tickloom.sinks.table import Table
from tickloom.sources.schemas import DAILY_KEY

NUM_REGIMES = 4
FEATURES = ("day_return", "day_range", "fear_greed_value")

# Below this squared distance, a point and a centroid differ only by rounding error.
_DISTANCE_EPSILON = 1e-18

# Histogram cells are half a standard deviation wide and span four deviations on each side.
# Values beyond that are clamped to the outer cells, so there are at most 17 ** 3 cells.
_CELL_WIDTH = 0.5
_MAX_CELL_INDEX = 8

Point = list[float]


@dataclass(frozen=True)
class RegimeModel:
    """Feature scaling parameters and regime centroids, ordered by increasing volatility."""

    means: Point
    spreads: Point
    centres: list[Point]

    def regime(self) -> Column:
        return _nearest_centroid(
            _standardise_features(self.means, self.spreads), self.centres
        )

    def save(self, table: Table) -> None:
        schema = (
            "means array<double>, spreads array<double>, centres array<array<double>>"
        )
        table.replace(create_literal_df(table.spark, [astuple(self)], schema))

    @classmethod
    def load(cls, table: Table) -> RegimeModel:
        return cls(*table.read().first())


def build_regime_features(daily: DataFrame) -> DataFrame:
    """Select the regime features from valid bars whose sentiment value is in range."""
    return (
        filter_valid_bars(daily)
        .filter(F.col("fear_greed_value").between(*SENTIMENT_RANGE))
        .selectExpr(
            *DAILY_KEY,
            "day_return_pct AS day_return",
            "intraday_range_pct AS day_range",
            "fear_greed_value",
        )
    )


def _standardise_features(means: Point, stddevs: Point) -> list[Column]:
    """Return the z-score of each feature, or 0 for a constant feature."""
    return [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in zip(FEATURES, means, stddevs, strict=True)
    ]


def _squared_distances(point: Sequence[Column], centroids: list[Point]) -> Column:
    def squared_distance(centroid: Point) -> Column:
        diffs = (value - coord for value, coord in zip(point, centroid, strict=True))
        return sum(diff * diff for diff in diffs)

    return F.array(*map(squared_distance, centroids)).cast("array<double>")


def _nearest_centroid(point: Sequence[Column], centroids: list[Point]) -> Column:
    """Return the index of the centroid nearest to a point."""
    distances = _squared_distances(point, centroids)
    return F.array_position(distances, F.array_min(distances)).cast("int") - 1


def _init_centroids(points: DataFrame, max_passes: int) -> list[Point]:
    """Compute initial centroids by running weighted k-means on a histogram of the points."""

    def cell_index(feature: str) -> Column:
        index = F.ceil(F.col(feature) / _CELL_WIDTH)
        return F.greatest(
            F.least(index, F.lit(_MAX_CELL_INDEX)), F.lit(-_MAX_CELL_INDEX)
        )

    histogram = points.groupBy(*map(cell_index, FEATURES)).agg(
        F.count("*").alias("size"), *(F.avg(name).alias(name) for name in FEATURES)
    )
    cells = histogram.select("size", *FEATURES).toArrow()
    if not cells:
        return []
    weights = cells["size"].to_numpy()
    coords = np.column_stack([cells[name] for name in FEATURES])
    day_return, _, sentiment = coords.T
    labels = (day_return > 0) + 2 * (sentiment > 0)
    for _ in range(max_passes):
        masks = [labels == label for label in np.unique(labels)]
        centroids = np.array(
            [np.average(coords[mask], 0, weights[mask]) for mask in masks]
        )
        labels, previous = (
            np.square(coords[:, None] - centroids).sum(axis=2).argmin(axis=1),
            labels,
        )
        if np.array_equal(labels, previous):
            break
    return centroids.tolist()


def _compute_clusters(
    points: DataFrame, centroids: list[Point], previous: list[Point]
) -> list[Row]:
    """Assign points to centroids and return per-cluster statistics, by increasing volatility.

    Each row has the updated ``centre``, the cluster ``size``, and ``newcomers``: the number of
    points that had a different cluster index under the ``previous`` centroids.
    """
    point = [*map(F.col, FEATURES)]
    clusters = (
        points.withColumn("cluster", _nearest_centroid(point, centroids))
        .groupBy("cluster")
        .agg(
            F.array(*map(F.avg, FEATURES)).alias("centre"),
            F.count("*").alias("size"),
            F.count_if(F.col("cluster") != _nearest_centroid(point, previous)).alias(
                "newcomers"
            ),
        )
    )
    range_index = FEATURES.index("day_range")
    return sorted(
        clusters.collect(), key=lambda row: (row.centre[range_index], row.centre)
    )


def _reseed_empty_clusters(points: DataFrame, centroids: list[Point]) -> list[Point]:
    """Reseed empty clusters with the points farthest from their nearest centroid."""
    while 0 < len(centroids) < NUM_REGIMES:
        min_distance = F.array_min(
            _squared_distances([*map(F.col, FEATURES)], centroids)
        )
        distance, point = points.agg(
            F.max(F.struct(min_distance, F.array(*FEATURES)))
        ).first()[0]
        if distance < _DISTANCE_EPSILON:
            break
        centroids = [*centroids, point]
    return centroids


def train_regimes(
    daily: DataFrame, tolerance: float = 0.01, max_passes: int = 200
) -> RegimeModel:
    """Run k-means until another pass would reassign at most a ``tolerance`` fraction of rows."""
    features = build_regime_features(daily)
    means, stddevs = features.agg(
        F.array(*(F.zeroifnull(F.avg(name)) for name in FEATURES)),
        F.array(*(F.zeroifnull(F.stddev_pop(name)) for name in FEATURES)),
    ).first()
    with cached(
        features.select(_standardise_features(means, stddevs)).toDF(*FEATURES)
    ) as points:
        centroids = _reseed_empty_clusters(points, _init_centroids(points, max_passes))
        clusters = _compute_clusters(points, centroids, centroids)
        for _ in range(max_passes):
            centroids = [centroids[row.cluster] for row in clusters]
            new_centroids = _reseed_empty_clusters(
                points, [row.centre for row in clusters]
            )
            clusters = _compute_clusters(points, new_centroids, centroids)
            num_reassigned = sum(row.newcomers for row in clusters)
            if num_reassigned <= tolerance * sum(row.size for row in clusters):
                return RegimeModel(means, stddevs, centroids)
            centroids = new_centroids
    raise NotConvergedError(f"the regimes still shift after {max_passes} passes")


def assign_regimes(daily: DataFrame, model: RegimeModel) -> DataFrame:
    """Return the features and predicted ``regime`` for each day with a complete feature set."""
    return build_regime_features(daily).withColumn("regime", model.regime())
