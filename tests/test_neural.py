"""Test scoring, gradients, and training for the recurrent models."""

import json

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from rainshed.functions.distributions import normal_cdf, normal_cdf_vectorized
from rainshed.plans.serving.live import live_rain_forecast
from rainshed.plans.serving.scoring import (
    recurrent_hurdle_scores,
    recurrent_single_head_scores,
)
from rainshed.sources.tables import read_table
from tests import by_hand
from tests.support import run_statement

pytestmark = pytest.mark.together

# Training runs in single precision.
TOLERANCE = 3e-6
# The reference samples used to check scores are rounded to single precision.
SAMPLE_TOLERANCE = 1e-6


def assert_beats_constant_forecasts(tensors_df, data_dir):
    """Assert that the trained weights beat constant baselines on unscaled holdout windows, as used in scoring jobs."""
    heads = {"regressor": {}, "classifier": {}}
    for head, name, dims, weights in tensors_df.collect():
        heads[head][name] = np.reshape(weights, dims)
    for head, trained_weights in heads.items():
        saved_weights = by_hand.load_saved_tensors(data_dir, head)
        assert {name: w.shape for name, w in trained_weights.items()} == {
            name: w.shape for name, w in saved_weights.items()
        }

    samples = run_statement("sequence_samples", data_dir)
    is_test = samples["split"].to_numpy() == "test"
    target = samples["target"].to_numpy()
    x, elapsed = by_hand.to_window_arrays(samples.filter(is_test))
    amount, logit = (
        by_hand.recurrent_output(heads[head], head, x, elapsed) for head in heads
    )
    y_train = target[~is_test]
    y_test = target[is_test]

    def log_loss(p):
        return -np.mean(np.log(np.where(y_test > 0, p, 1 - p)))

    assert np.mean((amount - y_test) ** 2) < 0.85 * np.mean(
        (y_train.mean() - y_test) ** 2
    )
    assert log_loss(by_hand.sigmoid(logit)) < 0.85 * log_loss(np.mean(y_train > 0))


def test_vectorized_normal_cdf_matches_scalar():
    points = np.append(
        np.random.default_rng(0).uniform(-12, 12, 5000), [-np.inf, np.inf]
    )
    np.testing.assert_allclose(
        normal_cdf_vectorized(points), list(map(normal_cdf, points)), rtol=0, atol=2e-14
    )
