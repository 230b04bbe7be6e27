"""Least-squares regression for a small number of features, using a single aggregation to build the Gram matrix."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from effectframe.functions.sql_text import double, quoted

# Singular values below this fraction of the largest one are treated as zero.
_SINGULARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model and its RMSE on the ``n`` training rows. All weights are 0 if there were no rows."""

    n: int
    intercept: float
    weights: Mapping[str, float]
    rmse: float | None

    @property
    def prediction(self) -> Column:
        terms = [
            f"{double(weight)} * {quoted(name)}"
            for name, weight in self.weights.items()
        ]
        return expr(" + ".join([double(self.intercept), *terms]))


def fit_least_squares(
    df: DataFrame, target: str, features: Sequence[str], penalty: float = 0.0
) -> LinearModel:
    """Fit a linear model on rows with no missing values. Returns the minimum-norm solution if it is not unique.

    :param penalty: L2 (ridge) penalty on every coefficient, including the intercept, added to the summed squared error.
    """
    variables = ["1D", *(f"double({quoted(name)})" for name in (*features, target))]
    upper_indices = np.triu_indices(len(variables))
    complete_df = df.dropna(subset=[quoted(name) for name in (*features, target)])
    sums = complete_df.selectExpr(
        *(f"sum({variables[i]} * {variables[j]})" for i, j in zip(*upper_indices))
    ).first()
    if sums[0] is None:
        return LinearModel(0, 0.0, dict.fromkeys(features, 0.0), None)

    moments = np.zeros((len(variables), len(variables)))
    moments[upper_indices] = moments.T[upper_indices] = np.array(sums) / sums[0]
    ridge = np.eye(len(variables) - 1) * penalty / sums[0]
    solution = np.linalg.lstsq(
        moments[:-1, :-1] + ridge, moments[:-1, -1], rcond=_SINGULARITY_TOLERANCE
    )[0]
    residual_coefs = np.append(-solution, 1.0)
    intercept, *weights = solution.tolist()
    rmse = math.sqrt(max(residual_coefs @ moments @ residual_coefs, 0.0))
    return LinearModel(round(sums[0]), intercept, dict(zip(features, weights)), rmse)
