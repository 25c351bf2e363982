"""Test batch scoring, which applies one saved tree at a time to reproduce the loaded forest's predictions."""

import pytest
from pyspark.ml import PipelineModel
from rainshed.plans.evaluation.diagnostics import forest_feature_importance


def test_permutation_importance_avoids_row_by_row_scoring(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(
        PipelineModel,
        "transform",
        lambda *_: pytest.fail("rows were scored one by one"),
    )
    assert forest_feature_importance(spark, odd_dir, max_depth=1).count() == 13
