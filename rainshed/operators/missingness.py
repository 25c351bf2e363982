"""Missing-value profiling for wide tables, and a test of whether values are missing completely at random."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainshed.functions.distributions import chi_square_sf
from rainshed.functions.values import aliased_exprs
from rainshed.operators.packing import make_row_udf
from rainshed.operators.series import Series, series_min, apply_series_windows

SIGNIFICANCE_LEVEL = 0.05
# A correlation matrix with a singular value below this is treated as non-invertible.
_SINGULAR_TOLERANCE = 1e-12


def missing_counts(
    wide_df: DataFrame, series: Series, columns: Sequence[str]
) -> DataFrame:
    """Return the null count and percentage per series and column, ranked by descending null count."""
    counts = wide_df.groupBy(*series.keys).agg(
        F.count("*").alias("n_rows"),
        *(F.count_if(F.isnull(name)).alias(name) for name in columns),
    )
    rank_window = Window.partitionBy(*series.keys).orderBy(
        F.desc("missing_count"), "reading_type"
    )
    long_df = counts.unpivot(
        [*series.keys, "n_rows"], list(columns), "reading_type", "missing_count"
    )
    return long_df.select(
        *series.keys,
        "reading_type",
        "n_rows",
        "missing_count",
        F.bround(100 * F.col("missing_count") / F.col("n_rows"), 2).alias(
            "missing_pct"
        ),
        F.row_number().over(rank_window).alias("worst_rank"),
    )


def missing_cells(
    wide_df: DataFrame, series: Series, columns: Sequence[str]
) -> DataFrame:
    """Return one row per null cell, with the column's minimum in that series (or 0) as a `baseline` for plotting."""
    rows = apply_series_windows(
        wide_df, series, **{f"_lowest_{name}": series_min(name) for name in columns}
    )
    stack_args = ", ".join(
        f"'{name}', {name} IS NULL, zeroifnull(_lowest_{name})" for name in columns
    )
    long_df = rows.selectExpr(
        "*", f"stack({len(columns)}, {stack_args}) AS (reading_type, missing, baseline)"
    )
    return long_df.filter("missing").select(
        *series.keys, "reading_type", "ts", "baseline"
    )


def pattern_means(
    wide_df: DataFrame, series: Series, columns: Sequence[str]
) -> DataFrame:
    """Return the row share and column means per series and `pattern` (bit i is set if column i is null)."""
    patterns = wide_df.groupBy(*series.keys, _missingness_pattern(columns)).agg(
        F.count("*").alias("n_rows"), *(F.avg(name).alias(name) for name in columns)
    )
    row_share = F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy(*series.keys))
    return patterns.select(
        *series.keys, "pattern", "n_rows", row_share.alias("row_share"), *columns
    )


def littles_test(
    wide_df: DataFrame, series: Series, columns: Sequence[str]
) -> DataFrame:
    """Run Little's (1988) test of whether values are missing completely at random (MCAR) on each series.

    Spark aggregates the rows into moments per missingness pattern. With k columns a series has at
    most 2^k patterns, so the test only solves small matrices built from those aggregates.
    """
    moments = {
        name: f"array({', '.join(f'{function}({column})' for column in columns)})"
        for name, function in {"means": "avg", "lows": "min", "highs": "max"}.items()
    }
    covariances = ", ".join(
        f"covar_pop({a}, {b})" for a, b in combinations_with_replacement(columns, 2)
    )
    patterns = wide_df.groupBy(*series.keys, _missingness_pattern(columns)).agg(
        *aliased_exprs(size="count(*)", covariances=f"array({covariances})", **moments)
    )
    littles_udf = make_row_udf(
        _littles_statistic, "n_variables int, dof int, statistic double, p_value double"
    )
    pattern_stats = F.collect_list(F.struct("size", "covariances", *moments))
    verdict = f"""CASE WHEN test.p_value > {SIGNIFICANCE_LEVEL} THEN 'plausibly_mcar'
                       WHEN test.p_value IS NOT NULL THEN 'not_mcar' ELSE 'skipped' END"""
    results = patterns.groupBy(*series.keys).agg(
        littles_udf(pattern_stats).alias("test")
    )
    return results.selectExpr(*series.keys, "test.*", f"{verdict} AS verdict")


def _missingness_pattern(columns: Sequence[str]) -> Column:
    bitmask = " + ".join(
        f"if({name} IS NULL, {1 << bit}, 0)" for bit, name in enumerate(columns)
    )
    return F.expr(f"{bitmask} AS pattern")


def _littles_statistic(
    patterns: Sequence[dict],
) -> tuple[int, int, float | None, float | None]:
    sizes, means, mins, maxs, covariances = (
        np.array([pattern[field] for pattern in patterns], dtype=float)
        for field in ("size", "means", "lows", "highs", "covariances")
    )
    non_constant = np.fmin.reduce(mins) < np.fmax.reduce(maxs)
    observed = ~np.isnan(means) & non_constant
    # Patterns that differ only in a constant column form one group.
    group_masks = np.unique(observed[observed.any(axis=1)], axis=0)
    n_variables = int(non_constant.sum())
    dof = int(group_masks.sum()) - n_variables
    if n_variables < 2 or dof == 0:
        return n_variables, dof, None, None

    grand_mean, covariance = _pairwise_moments(
        sizes, observed, np.nan_to_num(means), np.nan_to_num(covariances)
    )
    statistic = 0.0
    for mask in group_masks:
        std = np.sqrt(covariance.diagonal()[mask])
        correlation = covariance[np.ix_(mask, mask)] / np.outer(std, std)
        if (
            not np.isfinite(correlation).all()
            or np.linalg.matrix_rank(correlation, _SINGULAR_TOLERANCE) < mask.sum()
        ):
            return n_variables, dof, None, None
        in_group = (observed == mask).all(axis=1)
        scaled_diff = (
            np.average(means[in_group], axis=0, weights=sizes[in_group]) - grand_mean
        )[mask] / std
        statistic += (
            sizes[in_group].sum()
            * scaled_diff
            @ np.linalg.solve(correlation, scaled_diff)
        )
    return n_variables, dof, statistic, chi_square_sf(statistic, dof)


def _pairwise_moments(
    sizes: np.ndarray, observed: np.ndarray, means: np.ndarray, covariances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pool the per-pattern moments into column means and pairwise-complete sample covariances."""
    k = means.shape[1]
    a, b = np.triu_indices(k)
    weights = sizes[:, None] * (observed[:, a] & observed[:, b])
    n = weights.sum(axis=0)
    mean_a, mean_b = (
        (weights * means[:, indices]).sum(axis=0) / np.maximum(n, 1)
        for indices in (a, b)
    )
    cross_products = (
        weights * (covariances + (means[:, a] - mean_a) * (means[:, b] - mean_b))
    ).sum(axis=0)
    pooled_covariance = np.empty((k, k))
    pooled_covariance[a, b] = pooled_covariance[b, a] = cross_products / np.where(
        n > 1, n - 1, np.nan
    )
    return mean_a[a == b], pooled_covariance
