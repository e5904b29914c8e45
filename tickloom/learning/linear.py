"""Training, persistence and scoring for linear models."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.runtime import cached, create_literal_df
from tickloom.sinks.table import Table

_INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    def value(self) -> Column:
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))

    def probability(self) -> Column:
        return 1 / (1 + F.exp(-self.value()))

    def save(self, table: Table) -> None:
        terms = [(_INTERCEPT, self.intercept), *self.weights.items()]
        table.replace(
            create_literal_df(
                table.spark, terms, "term string, weight double"
            ).coalesce(1)
        )

    @classmethod
    def load(cls, table: Table) -> LinearModel:
        terms = dict(table.read().collect())
        return cls(terms.pop(_INTERCEPT), terms)


def fit_ols(examples: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    """Fit ordinary least squares using means and covariances computed in a single pass.

    Returns the minimum-norm solution if features are constant or collinear, or the input is empty.
    """
    columns = [*features, label]
    means, covariances = examples.agg(
        F.array(*(F.zeroifnull(F.avg(name)) for name in columns)),
        F.array(
            *(
                F.zeroifnull(F.covar_pop(feature, name))
                for feature in features
                for name in columns
            )
        ),
    ).first()
    cov_matrix = np.reshape(covariances, (len(features), len(columns)))
    # Standardise features so that small returns and 0-100 scores are solved with equal precision.
    stddev = np.sqrt(cov_matrix.diagonal())
    stddev[stddev == 0] = 1
    solution = np.linalg.lstsq(
        cov_matrix[:, :-1] / np.outer(stddev, stddev), cov_matrix[:, -1] / stddev
    )
    weights = solution[0] / stddev
    intercept = means[-1] - weights @ means[:-1]
    return LinearModel(
        float(intercept), dict(zip(features, weights.tolist(), strict=True))
    )


def fit_logistic(
    examples: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit a logistic regression on a boolean label, with an L2 penalty of 1 / row count."""
    with cached(
        examples.select(*features, F.col(label).cast("double").alias("label"))
    ) as training_data:
        total, positives = training_data.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if positives in (0, total):
            return LinearModel(math.log((positives + 1) / (total - positives + 1)), {})
        vectors = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(training_data)
        model = LogisticRegression(regParam=1 / total, tol=1e-5).fit(vectors)
    weights = model.coefficients.toArray().tolist()
    return LinearModel(model.intercept, dict(zip(features, weights, strict=True)))
