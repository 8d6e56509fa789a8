"""Ordinary least squares for a few features, using means and covariances from one aggregation."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, covar_pop, lit

INTERCEPT = "intercept"
# Features are treated as collinear if their correlation matrix has a singular value below this
# fraction of the largest one.
COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class RegressionFit:
    """Fitted coefficients by feature. If `unique` is false, other solutions fit equally well."""

    rows: int
    coefficients: dict[str, float]
    unique: bool

    def predict(self, features: Mapping[str, Column]) -> Column:
        """Return the prediction column. `features` must match those used for fitting."""
        weighted = (
            self.coefficients[name] * feature for name, feature in features.items()
        )
        return sum(weighted, lit(self.coefficients[INTERCEPT]))


def fit_least_squares(
    df: DataFrame, features: Mapping[str, Column], target: Column
) -> RegressionFit:
    """Fit an unregularised linear regression with an intercept. Inputs must not contain nulls."""
    values = df.select(
        *[column.cast("double") for column in (*features.values(), target)]
    )
    values = values.toDF(*features, "target")
    pairs = combinations_with_replacement(values.columns, 2)
    count, means, upper_triangle = values.agg(
        F.count("*"),
        array(*map(avg, values.columns)),
        array(*[covar_pop(*pair) for pair in pairs]),
    ).first()
    if count == 0:
        return RegressionFit(
            0, dict.fromkeys([INTERCEPT, *features], 0.0), unique=False
        )

    covariance = np.zeros((len(means), len(means)))
    covariance[np.triu_indices(len(means))] = upper_triangle
    covariance += np.triu(covariance, 1).T
    stddev = np.sqrt(covariance.diagonal()[:-1])
    scale = np.where(stddev > 0, stddev, 1.0)
    correlation = covariance[:-1, :-1] / np.outer(scale, scale)
    solution, _, rank, _ = np.linalg.lstsq(
        correlation, covariance[:-1, -1] / scale, COLLINEARITY_TOLERANCE
    )
    slopes = solution / scale
    intercept = float(means[-1] - slopes @ means[:-1])
    coefficients = {INTERCEPT: intercept, **dict(zip(features, slopes.tolist()))}
    return RegressionFit(count, coefficients, unique=bool(rank == len(features)))
