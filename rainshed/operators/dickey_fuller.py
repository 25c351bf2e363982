"""The augmented Dickey-Fuller unit-root test, with a constant and the lag chosen by AIC.

Each segment reduces its regression rows to the R factor of a QR decomposition. The R factors are
merged in two stages; the result summarises all rows and also gives the fit for every shorter lag.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from numpy.polynomial.polynomial import polyval
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainshed.functions.distributions import normal_cdf
from rainshed.functions.values import (
    sum_columns,
    passthrough_aggs,
    with_sql_columns,
    aliased_exprs,
)
from rainshed.operators.packing import regroup_into_segments, make_row_udf
from rainshed.operators.segments import SEGMENT_COL
from rainshed.operators.series import Series

# MacKinnon's (1994) approximation of the p-value for a regression with a constant: polynomial
# coefficients below and above the switch point, and the range in which they are valid.
_LOWER_TAIL_COEFFS = (2.1659, 1.4412, 0.038269)
_UPPER_TAIL_COEFFS = (1.7339, 0.93202, -0.12745, -0.010368)
_LOWEST, _SWITCH, _HIGHEST = -18.83, -1.61, 2.74
# MacKinnon's (2010) critical values by significance level in percent, as polynomials in 1 / observations.
_CRITICAL_VALUE_COEFFS = {
    1: (-3.43035, -6.5393, -16.786, -79.433),
    5: (-2.86154, -2.8903, -4.234, -40.040),
    10: (-2.56677, -1.5384, -2.809),
}

# Covers about thirty years of hourly data.
_R_FACTORS_PER_MERGE = 64
# A regression column is collinear if at most this fraction of its norm is orthogonal to the preceding columns.
_RANK_TOLERANCE = 1e-10


def dickey_fuller_statistics(
    blocks: DataFrame, series: Series, value_col: str, min_length: int
) -> DataFrame:
    """Return `n`, `used_lag`, `n_obs`, `adf_stat` and `p_value` per series.

    `blocks` is the output of `pack_blocks` and must include the series `mean`.
    """
    schwert_rule = (
        "int(greatest(least(ceil(12 * pow(length / 100, 0.25)), length div 2 - 2), 0))"
    )
    segments = regroup_into_segments(
        with_sql_columns(blocks, max_lag=schwert_rule),
        series,
        [value_col],
        before="max_lag + 1",
    )
    r_factor = make_row_udf(_compute_r_factor, "array<double>")(
        value_col, "mean", "max_lag"
    )
    # Take the initial rows, which only shorter lags can use, from the segment in which they end.
    initial_levels = F.expr(
        f"if({SEGMENT_COL} = max_lag div {series.segment_rows}, slice({value_col}, 1, max_lag + 1), NULL)"
    )
    merge_aggs = passthrough_aggs("length", "mean", "max_lag")
    merge_aggs += aliased_exprs(
        triangles="flatten(collect_list(triangle))",
        opening="first(opening) IGNORE NULLS",
    )
    adf_udf = make_row_udf(
        _run_adf_test, "used_lag int, n_obs bigint, adf_stat double, p_value double"
    )
    return (
        segments.withColumns({"triangle": r_factor, "opening": initial_levels})
        .groupBy(*series.keys, F.expr(f"{SEGMENT_COL} div {_R_FACTORS_PER_MERGE}"))
        .agg(*merge_aggs)
        .withColumn(
            "triangle",
            make_row_udf(_merge_r_factors, "array<double>")("triangles", "max_lag"),
        )
        .groupBy(*series.keys)
        .agg(*merge_aggs)
        .withColumn(
            "test",
            adf_udf(
                "length", F.lit(min_length), "mean", "max_lag", "triangles", "opening"
            ),
        )
        .selectExpr(*series.keys, "length AS n", "test.*")
    )


def critical_values(n_obs: str) -> list[Column]:
    """Return the `adf_critical_<percent>` columns. A statistic below the value rejects a unit root at that level."""
    return [
        sum_columns(
            coeff * F.pow(n_obs, -power) for power, coeff in enumerate(coeffs)
        ).alias(f"adf_critical_{percent}")
        for percent, coeffs in _CRITICAL_VALUE_COEFFS.items()
    ]


def _build_regression_matrix(levels: np.ndarray, lags: int) -> np.ndarray:
    """Build the matrix with columns: constant, lagged level, `lags` lagged differences, response difference."""
    if len(levels) < lags + 2:
        return np.empty((0, lags + 3))
    diff_windows = sliding_window_view(np.diff(levels), lags + 1)[:, ::-1]
    return np.column_stack(
        [
            np.ones(len(diff_windows)),
            levels[lags:-1],
            diff_windows[:, 1:],
            diff_windows[:, 0],
        ]
    )


def _compute_r_factor(levels: np.ndarray, centre: float, lags: int) -> np.ndarray:
    return np.linalg.qr(
        _build_regression_matrix(levels - centre, lags), mode="r"
    ).ravel()


def _merge_r_factors(triangles: np.ndarray, lags: int) -> np.ndarray:
    return np.linalg.qr(triangles.reshape(-1, lags + 3), mode="r").ravel()


def _run_adf_test(
    n: int,
    min_length: int,
    centre: float,
    max_lag: int,
    triangles: np.ndarray,
    opening: np.ndarray,
) -> tuple:
    """Return (lag, observations, statistic, p-value) for one series.

    `triangles` holds the series' flattened R factors and `opening` its first `max_lag` + 1 levels.
    """
    if n < min_length:
        return None, None, None, None
    merged_r = np.linalg.qr(triangles.reshape(-1, max_lag + 3), mode="r")
    if (
        np.abs(merged_r.diagonal())
        <= _RANK_TOLERANCE * np.linalg.norm(merged_r, axis=0)
    ).any():
        return None, None, None, None

    # The residual sum of squares for the first k regressors is the sum of squares of R's last column from row k on.
    rss_by_lag = np.cumsum(merged_r[::-1, -1] ** 2)[::-1][2:]
    lag = int(
        np.argmin((n - 1 - max_lag) * np.log(rss_by_lag) + 2 * np.arange(max_lag + 1))
    )

    # A shorter lag makes more initial rows usable. With the level as last regressor, R gives its t-statistic directly.
    column_order = [0, *range(2, lag + 2), 1, -1]
    n_obs = n - 1 - lag
    rows = np.vstack(
        [
            merged_r[:, column_order],
            _build_regression_matrix(opening - centre, lag)[:, column_order],
        ]
    )
    final_r = np.linalg.qr(rows, mode="r")
    residual_std_error = abs(final_r[-1, -1]) / np.sqrt(n_obs - (lag + 2))
    statistic = float(np.sign(final_r[-2, -2]) * final_r[-2, -1] / residual_std_error)
    return lag, n_obs, statistic, _p_value(statistic)


def _p_value(statistic: float) -> float:
    if not _LOWEST <= statistic <= _HIGHEST:
        return float(statistic > 0)
    return normal_cdf(
        polyval(
            statistic,
            _LOWER_TAIL_COEFFS if statistic <= _SWITCH else _UPPER_TAIL_COEFFS,
        )
    )
