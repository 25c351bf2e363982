"""Test seasonal ARIMA fits and forecasts against a reference implementation of the recursion."""

from datetime import datetime
from itertools import product

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from rainshed.functions.clock import HOUR
from rainshed.functions.distributions import chi_square_sf
from rainshed.operators.series import row_index_functions, apply_series_windows
from rainshed.plans.evaluation.diagnostics import seasonal_residual_diagnostics
from rainshed.session import create_small_df
from rainshed.weather import SPLIT_AT
from tests import by_hand
from tests.support import assert_same_rows, run_statement_as_pandas

pytestmark = pytest.mark.together


def load_rainfall_splits(data_dir) -> dict:
    """Return the forward-filled training values and the test rows for each network."""
    rainfall = run_statement_as_pandas("series_values", data_dir).query(
        "reading_type == 'rainfall'"
    )
    return {
        network: (
            rows[rows.ts <= SPLIT_AT].value.ffill().dropna().to_numpy(),
            rows[rows.ts > SPLIT_AT],
        )
        for network, rows in rainfall.groupby("network_id")
    }


def create_indexed_splits(spark, y, n_train: int, series) -> list:
    rows = [(1, datetime(2020, 1, 1) + t * HOUR, value) for t, value in enumerate(y)]
    schema = "network_id bigint, ts timestamp_ntz, value double"
    splits = rows[:n_train], rows[n_train:]
    return [
        apply_series_windows(
            create_small_df(spark, split, schema), series, **row_index_functions()
        )
        for split in splits
    ]


def assert_least_squares(y, model, free_params=(1, 1, 1)):
    """Assert that `sigma2` is the model's MSE and that a coarse-to-fine grid search barely improves on it."""
    residuals = by_hand.seasonal_innovations(y, model.ar, model.ma, model.seasonal_ar)
    assert model.sigma2 == pytest.approx(np.mean(residuals**2), rel=1e-9, abs=1e-15)
    best_params = np.zeros(3)
    for radius in (0.99, 0.25, 0.06):
        offsets = np.array(
            list(
                product(
                    *(
                        np.linspace(-radius, radius, 9) if is_free else [0]
                        for is_free in free_params
                    )
                )
            )
        )
        candidates = np.clip(best_params + offsets, -0.99, 0.99)
        variances = np.mean(by_hand.seasonal_innovations(y, *candidates.T) ** 2, axis=0)
        best_params = candidates[variances.argmin()]
    assert model.sigma2 <= 1.002 * variances.min() + 1e-15


def test_residual_diagnostics(spark, data_dir):
    models = pd.read_parquet(f"{data_dir}/seasonal_models.parquet")
    valid_models = models[
        np.isfinite(models[["ar", "ma", "seasonal_ar", "sigma2"]]).all(axis=1)
        & (models.sigma2 >= 0)
    ]
    splits = load_rainfall_splits(data_dir)
    expected = []
    for model in (
        valid_models.sort_values(["saved_at", "model_id"])
        .groupby("network_id")
        .tail(1)
        .itertuples()
    ):
        residuals = by_hand.seasonal_innovations(
            splits.get(model.network_id, [[]])[0], model.ar, model.ma, model.seasonal_ar
        )
        n, diagnostics = len(residuals), (*[None] * 7, "untested")
        if n >= 50 and abs(model.ma) <= 1 and np.ptp(residuals) >= 1e-9:
            skewness, kurtosis = (
                np.mean(((residuals - residuals.mean()) / residuals.std()) ** power)
                for power in (3, 4)
            )
            ljung_box = (
                n
                * (n + 2)
                * sum(
                    (by_hand.autocovariance(residuals, k) / residuals.var()) ** 2
                    / (n - k)
                    for k in range(1, 49)
                )
            )
            p_value = chi_square_sf(ljung_box, 45)
            jarque_bera = n / 6 * (skewness**2 + (kurtosis - 3) ** 2 / 4)
            verdict = "autocorrelated" if p_value < 0.05 else "plausibly_white"
            diagnostics = (
                residuals.mean(),
                residuals.var(),
                skewness,
                kurtosis,
                jarque_bera,
                ljung_box,
                p_value,
                verdict,
            )
        expected += [(model.network_id, model.model_id, n, *diagnostics)] * (n > 0)
    assert_same_rows(seasonal_residual_diagnostics(spark, data_dir), expected)
