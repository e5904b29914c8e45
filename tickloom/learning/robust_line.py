"""Linear regression of returns and ranges on sentiment, robust to crashes and bad prices.

The fits minimise the Huber loss with a fixed threshold; MLlib's Huber regression estimates a
scale instead. Each pass is one aggregation that computes a line's loss, gradient and curvature.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.errors import NotConvergedError
from tickloom.functions.market import NEUTRAL_SENTIMENT, SENTIMENT_RANGE
from tickloom.runtime import cached, run_concurrently, create_literal_df

HUBER_THRESHOLD = 0.02

# Maps each response variable to its column in the daily fact table.
RESPONSES = {"return": "day_return_pct", "range": "intraday_range_pct"}

# A fit has converged when its gradient is at most this fraction of the largest possible gradient.
_GRADIENT_TOLERANCE = 1e-10
# Approximate relative floating-point error of large sums from one pass to the next.
_SUM_TOLERANCE = 1e-12


class LineFit(NamedTuple):
    """The coefficients of a fitted line and the number of points used in the fit."""

    points: int
    intercept: float | None = None
    slope: float | None = None


@dataclass(frozen=True)
class _LineEvaluation:
    """The loss, negative gradient (``pull``) and curvature of a line (intercept, slope)."""

    line: np.ndarray
    loss: float
    pull: np.ndarray
    inlier_curvature: np.ndarray
    outlier_curvature: np.ndarray

    def next_line(self, damping: float) -> np.ndarray:
        """Take one step: reweighted least squares (always descends) at damping 1, Newton at 0."""
        curvature = self.inlier_curvature + damping * self.outlier_curvature
        return self.line + np.linalg.lstsq(curvature, self.pull)[0]


def _evaluate_line(
    points: DataFrame, line: np.ndarray, threshold: float
) -> _LineEvaluation:
    x = F.col("x")
    residual = F.col("error")
    delta = F.lit(threshold)

    def moments(weight: Column) -> Column:
        return F.array(F.sum(weight), F.sum(weight * x))

    def curvature(weight: Column) -> Column:
        return F.array(moments(weight), moments(weight * x))

    intercept, slope = line.tolist()
    clipped = F.greatest(F.least(residual, delta), -delta)
    is_outlier = F.abs(residual) > delta
    loss, *sums = (
        points.withColumn("error", F.col("y") - intercept - slope * x)
        .agg(
            F.sum(clipped * (residual - clipped / 2)),
            moments(clipped),
            curvature((~is_outlier).cast("double")),
            curvature(F.when(is_outlier, delta / F.abs(residual)).otherwise(0.0)),
        )
        .first()
    )
    return _LineEvaluation(line, loss, *map(np.array, sums))


def fit_huber_line(
    rows: DataFrame, x: str, y: str, threshold: float, max_passes: int = 200
) -> LineFit:
    """Fit a line that minimises the Huber loss, ignoring rows with a missing ``x`` or ``y``.

    The coefficients are None if ``x`` has fewer than two distinct values. Steps start fully damped
    and approach Newton steps while the loss decreases. Every pass reads ``rows``, so cache it.
    """
    points = rows.select(F.col(x).alias("x"), F.col(y).alias("y")).dropna()
    count, min_x, max_x = points.agg(F.count("*"), F.min("x"), F.max("x")).first()
    if min_x == max_x:
        return LineFit(count)
    tolerance = (
        _GRADIENT_TOLERANCE * count * threshold * np.array([1, max(-min_x, max_x)])
    )

    best = _evaluate_line(points, np.zeros(2), threshold)
    damping = 1.0
    for _ in range(max_passes):
        candidate = _evaluate_line(points, best.next_line(damping), threshold)
        if np.all(np.abs(candidate.pull) <= tolerance):
            return LineFit(count, *candidate.line.tolist())
        if damping == 1 or candidate.loss <= best.loss * (1 + _SUM_TOLERANCE):
            best, damping = candidate, damping / 32
        else:
            damping = min(1.0, damping * 8)
    raise NotConvergedError(f"no line was found for {y} in {max_passes} passes")


def fit_sentiment_lines(
    daily: DataFrame, threshold: float = HUBER_THRESHOLD
) -> DataFrame:
    """Fit each response's intercept at neutral sentiment and its slope per index point."""
    spark = daily.sparkSession
    sentiment = F.col("fear_greed_value")
    samples = daily.filter(sentiment.between(*SENTIMENT_RANGE)).select(
        (sentiment - NEUTRAL_SENTIMENT).alias("tilt"), *RESPONSES.values()
    )
    with cached(samples):
        fits = (
            partial(fit_huber_line, samples, "tilt", y, threshold)
            for y in RESPONSES.values()
        )
        lines = run_concurrently(spark, *fits)
    return create_literal_df(
        spark,
        [(response, *line) for response, line in zip(RESPONSES, lines, strict=True)],
        "response string, points bigint, intercept double, slope double",
    )
