"""Tests for the training jobs: output rows, holdout performance, and saved artifacts."""

import json

import numpy as np
import pandas as pd
import pytest
from rainshed.plans.evaluation.diagnostics import forest_feature_importance
from rainshed.plans.evaluation.linear import (
    BLENDED_MODELS,
    rolling_origin_backtest,
    stacked_forecast,
)
from rainshed.plans.serving.end_to_end import archive_to_served_forecast
from rainshed.plans.serving.scoring import saved_forest_scoring
from rainshed.plans.training.quantiles import multi_step_quantile_forecast
from rainshed.weather import SPLIT_AT, VARIABLES
from tests.support import (
    add_rows,
    assert_same_rows,
    run_statement_as_pandas,
    root_mean_square,
    run_statement,
    read_table_rows,
)

pytestmark = pytest.mark.together


def load_train_test(
    statement_name: str, data_dir, label_col: str
) -> tuple[pd.DataFrame, pd.DataFrame]:
    dataset = (
        run_statement(statement_name, data_dir)
        .select(["network_id", "ts", label_col, "split"])
        .to_pandas()
    )
    return tuple(
        dataset[dataset.split == split].drop(columns="split")
        for split in ("train", "test")
    )


def assert_complete_and_beats_mean_baseline(
    forecasts_df, train, test, folder, min_improvement=0.1
):
    """Check test set coverage, RMSE against the training-mean baseline, and saved artifacts.

    The first three columns of all three DataFrames must be the network ID, timestamp and label.
    """
    assert_same_rows(
        forecasts_df.select(*forecasts_df.columns[:3]),
        list(test.itertuples(index=False)),
    )
    forecasts_pdf = forecasts_df.toPandas()
    rmse = root_mean_square(forecasts_pdf.prediction - forecasts_pdf.iloc[:, 2])
    assert rmse < (1 - min_improvement) * root_mean_square(
        train.iloc[:, 2].mean() - test.iloc[:, 2]
    )
    assert pd.read_parquet(folder / "metrics").rmse.item() == pytest.approx(rmse)
    assert json.loads((folder / "settings.json").read_text())["target"] == "rainfall"
    return forecasts_pdf


def test_feature_importance_identifies_only_predictive_feature(spark, tmp_path):
    rng = np.random.default_rng(0)
    timestamps = pd.date_range(end="2024-01-20", periods=2000, freq="h")
    readings = pd.DataFrame(rng.uniform(size=(2000, 5)), timestamps, VARIABLES).assign(
        wind_direction=90.0
    )
    readings["rainfall"] = (readings.humidity.shift() > 0.5).astype(float)
    data_dir = add_rows(
        tmp_path,
        "hourly_series",
        [
            (1, variable, ts, value)
            for (ts, variable), value in readings.stack().items()
        ],
    )
    importance = (
        forest_feature_importance(spark, data_dir, max_depth=3)
        .toPandas()
        .set_index("feature")
    )
    target = readings.rainfall.shift(-1)[1:-1]
    assert len(importance) == 13 and set(importance.n_test) == {len(target[SPLIT_AT:])}
    np.testing.assert_allclose(
        importance.baseline_rmse,
        root_mean_square(target[SPLIT_AT:] - target[:SPLIT_AT].mean()),
    )
    assert (
        importance.split_share.sum() == pytest.approx(1)
        and importance.split_share.humidity > 0.95
    )
    assert importance.shuffled_rmse.humidity == pytest.approx(0.5**0.5, abs=0.06)
    np.testing.assert_allclose(
        importance.rmse_increase[["wind_direction", "month"]], 0, atol=1e-12
    )


def reference_blend(data_dir) -> list[tuple]:
    model_outputs = run_statement_as_pandas("scored_outputs", data_dir)
    base_predictions = model_outputs.pivot(
        index=["network_id", "ts"], columns="model_name", values="prediction"
    )
    samples = (
        base_predictions[list(BLENDED_MODELS)]
        .dropna()
        .reset_index()
        .merge(run_statement_as_pandas("observed_rainfall", data_dir), "left")
    )
    design_matrix = np.column_stack(
        [np.ones(len(samples)), samples[list(BLENDED_MODELS)]]
    )
    train_mask = (samples.ts < SPLIT_AT) & samples.actual.notna()
    samples["prediction"] = (
        design_matrix
        @ np.linalg.lstsq(design_matrix[train_mask], samples.actual[train_mask])[0]
    ).clip(0)
    return list(
        samples[samples.ts >= SPLIT_AT][
            ["network_id", "ts", "actual", "prediction"]
        ].itertuples(index=False)
    )


def test_stacked_forecast_matches_reference(spark, data_dir):
    assert_same_rows(stacked_forecast(spark, data_dir), reference_blend(data_dir))


def test_stacked_forecast_uses_minimum_norm_solution_for_collinear_models(
    spark, odd_dir, tmp_path
):
    add_rows(tmp_path, "hourly_series", read_table_rows(odd_dir, "hourly_series"))
    model_outputs = [
        (
            output_id,
            network_id,
            model_name,
            ts,
            0.25 if ts < SPLIT_AT and model_name in ("forest", "seasonal") else amount,
            logit,
        )
        for output_id, network_id, model_name, ts, amount, logit in read_table_rows(
            odd_dir, "model_outputs"
        )
    ]
    data_dir = add_rows(tmp_path, "model_outputs", model_outputs)
    assert_same_rows(stacked_forecast(spark, data_dir), reference_blend(data_dir))
