"""Probability distribution functions for hypothesis tests and interval estimates."""

import math

import numpy as np

# Standard normal critical value for a two-sided 95% interval.
Z_95 = 1.959964


def normal_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2))


# For |x| > _FAR, the CDF is 0 or 1 to double precision.
_FAR, _POINTS_PER_UNIT = 9, 128
_NORMAL_CDF_TABLE = np.array(
    [normal_cdf(x) for x in np.linspace(-_FAR, _FAR, 2 * _FAR * _POINTS_PER_UNIT + 1)]
)


def normal_cdf_vectorized(x: np.ndarray) -> np.ndarray:
    """Approximate `normal_cdf` to about 1e-14 with a fourth-order Taylor expansion at the nearest lookup table point."""
    clipped = np.fmax(np.fmin(x, _FAR), -_FAR)
    x0 = np.rint(clipped * _POINTS_PER_UNIT) / _POINTS_PER_UNIT
    dx, x0_sq = clipped - x0, x0 * x0
    taylor_terms = dx * (
        1 + dx * (-x0 / 2 + dx * ((x0_sq - 1) / 6 + dx * x0 * (3 - x0_sq) / 24))
    )
    cdf_at_x0 = _NORMAL_CDF_TABLE[((x0 + _FAR) * _POINTS_PER_UNIT).astype(np.intp)]
    return (
        cdf_at_x0 + np.exp(-x0_sq / 2) / math.sqrt(2 * math.pi) * taylor_terms
    ).astype(x.dtype)


def chi_square_sf(statistic: float, dof: int) -> float:
    """Return the chi-square survival function, P(X > statistic).

    For integer degrees of freedom, the incomplete gamma function reduces to a finite sum.
    """
    if statistic <= 0:
        return 1.0
    half_stat = statistic / 2
    powers = (dof / 2 - k for k in range(1, dof // 2 + 1))
    series_sum = sum(
        math.exp(power * math.log(half_stat) - half_stat - math.lgamma(power + 1))
        for power in powers
    )
    return min(1.0, series_sum + (math.erfc(math.sqrt(half_stat)) if dof % 2 else 0.0))
