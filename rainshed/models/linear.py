"""Least-squares regression from cross-product sums, for fitting many small models at once."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainshed.functions.values import aliased_exprs

# Singular values of the normal equations below this fraction of the largest are treated as zero.
_RANK_TOLERANCE = 1e-12


def linear_prediction_sql(coefficients: str, features: Sequence[str]) -> str:
    """Build the SQL for a linear prediction from an array holding the intercept and one coefficient per feature."""
    return " + ".join(
        f"{coefficients}[{index}] * {name}"
        for index, name in enumerate(["1", *features])
    )


def fit_min_norm_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> list[float] | None:
    """Return the minimum-norm least-squares coefficients, or None if the input is empty."""
    sums = df.agg(*aliased_exprs(**_cross_product_sums(features, target))).first()
    if sums[0] is None:
        return None
    xtx, xty = _normal_equations(np.array([sums], dtype=float), len(features))
    return (
        (np.linalg.pinv(xtx[0], _RANK_TOLERANCE, hermitian=True) @ xty[0])
        .ravel()
        .tolist()
    )


def fit_expanding_ridge(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    features: Sequence[str],
    target: str,
    penalty: float,
) -> DataFrame:
    """Fit ridge `coefficients` per key and period on an expanding window: the `n_train` rows of all earlier periods.

    Cross-product sums are computed once per period and accumulated, so refits do not rescan the rows.
    The intercept is not penalised.
    """
    if penalty <= 0:
        raise ValueError(f"the penalty must be positive, not {penalty}")
    n_features = len(features)

    @F.pandas_udf("array<double>")
    def solve(sums: pd.Series) -> pd.Series:
        xtx, xty = _normal_equations(np.stack(sums), n_features)
        return pd.Series(
            list(
                np.linalg.solve(xtx + np.diag([0] + [penalty] * n_features), xty)[
                    ..., 0
                ]
            )
        )

    sum_exprs = _cross_product_sums(features, target)
    prior_periods = (
        Window.partitionBy(*keys)
        .orderBy(period)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_df = (
        df.groupBy(*keys, period)
        .agg(*aliased_exprs(n="count(*)", **sum_exprs))
        .select(
            *keys,
            period,
            F.sum("n").over(prior_periods).alias("n_train"),
            F.array(*(F.sum(name).over(prior_periods) for name in sum_exprs)).alias(
                "sums"
            ),
        )
    )
    return (
        cumulative_df.where(F.col("n_train") > 0)
        .withColumn("coefficients", solve("sums"))
        .drop("sums")
    )


def _cross_product_sums(features: Sequence[str], target: str) -> dict[str, str]:
    """Build SQL aggregates for the upper triangle of the Gram matrix of (1, features, target), in row-major order."""
    terms = ["1D", *features, target]
    pairs = zip(*np.triu_indices(len(terms)), strict=True)
    return {f"sum_{i}_{j}": f"sum({terms[i]} * {terms[j]})" for i, j in pairs}


def _normal_equations(
    sums: np.ndarray, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    size = n_features + 2
    i, j = np.triu_indices(size)
    gram = np.empty((len(sums), size, size))
    gram[:, i, j] = gram[:, j, i] = sums
    return gram[:, :-1, :-1], gram[:, :-1, -1:]
