"""Ordinary least squares, prediction and test metrics.

The fit needs only the means and the covariance matrix of the features and
the label over the training rows: aggregations whose state is quadratic in
the number of features and independent of the number of rows.  Spark merges it map-side; the driver then solves a tiny linear system.
The pseudo-inverse gives the minimum-norm solution when features are
collinear or constant, so predictions stay defined in that case too.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.schema import FEATURES, LABEL


@dataclass
class LinearModel:
    """Intercept and one coefficient per feature, in the features' units."""

    features: tuple[str, ...]
    intercept: float
    coefficients: tuple[float, ...]

    def prediction(self) -> Column:
        """``intercept + sum(coefficient * feature)`` as a column expression."""
        expr = F.lit(self.intercept)
        for f, b in zip(self.features, self.coefficients):
            expr = expr + F.lit(b) * F.col(f)
        return expr

    def terms(self, spark: SparkSession) -> DataFrame:
        """The fitted terms as rows ``(term, coefficient)``, intercept first."""
        rows = [("intercept", float(self.intercept))] + [(f, float(b)) for f, b in zip(self.features, self.coefficients)]
        return spark.createDataFrame(rows, "term string, coefficient double")


def fit_linear_regression(train: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL,
                          standardised: bool = False) -> LinearModel:
    """Least-squares fit with an intercept and no penalty.

    Products of values are summed about their means, which keeps the covariance accurate
    when values are large.  So there are two aggregations over the training rows, or one where
    the features are ``standardised`` and have means of zero already.  Both are plain ``sum``
    aggregates merged map-side; the result is a (k+1) x (k+1) matrix.
    """
    cols = list(features) + [label]
    about = np.zeros(len(cols))
    if not standardised:
        row = train.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]).first()
        about = np.array([row[f"m{i}"] or 0.0 for i in range(len(cols))], dtype=float)
    centred = [F.col(c) - F.lit(float(about[i])) for i, c in enumerate(cols)]
    aggs = [F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(centred)]]
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            aggs.append(F.sum(centred[i] * centred[j]).alias(f"c{i}_{j}"))
    row = train.agg(*aggs).first()
    n, k = row["n"], len(cols)
    if not n:
        raise ValueError("no training rows to fit")
    off = np.array([row[f"m{i}"] for i in range(k)], dtype=float)
    means = about + off
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = (row[f"c{i}_{j}"] or 0.0) / n - off[i] * off[j]
    p = len(features)
    sxx, sxy = cov[:p, :p], cov[:p, p]
    beta = np.linalg.pinv(sxx, rcond=1e-12, hermitian=True) @ sxy
    intercept = float(means[p] - beta @ means[:p])
    return LinearModel(tuple(features), intercept, tuple(float(b) for b in beta))


def predict(model: LinearModel, df: DataFrame, out: str = "prediction") -> DataFrame:
    """``df`` with a prediction column."""
    return df.withColumn(out, model.prediction())


def regression_metrics(df: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """One row ``(mse, r2)`` over ``df``.

    r2 = 1 - SSres / SStot about the rows' own mean.  When every label is equal,
    r2 is 1.0 for exact predictions and 0.0 otherwise; with fewer than two rows
    both metrics are null.
    """
    err = F.col(label) - F.col(prediction)
    agg = df.agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"),
                 F.var_pop(label).alias("vy"))
    r2 = (F.when(F.col("n") < 2, F.lit(None).cast("double"))
          .when(F.col("vy") == 0, F.when(F.col("mse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(F.lit(1.0) - F.col("mse") / F.col("vy")))
    return agg.select(F.when(F.col("n") >= 2, F.col("mse")).alias("mse"), r2.alias("r2"))


def mean_squared_error(df: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """One row ``mse``: the mean squared residual (null for fewer than two rows)."""
    return regression_metrics(df, label, prediction).select("mse")


def r2_score(df: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """One row ``r2``: 1 - SSres / SStot, with the equal-labels and small-set rules of the metrics."""
    return regression_metrics(df, label, prediction).select("r2")
