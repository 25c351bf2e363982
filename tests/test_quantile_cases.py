"""Test that quantile samples of a large input are joined to their targets in bounded-size partitions."""

from unittest.mock import patch

from rainshed.plans.inputs import read_complete_rows
from rainshed.plans.training.quantiles import _build_horizon_samples
from tests.support import assert_same_rows


def test_target_join_partitions_scale_with_input_size(spark, odd_dir):
    n_tasks = spark.sparkContext.defaultParallelism + 5
    with patch("rainshed.operators.skew.tasks_for", return_value=n_tasks):
        samples_df = _build_horizon_samples(read_complete_rows(spark, odd_dir), (1, 3))
    assert samples_df.rdd.getNumPartitions() == n_tasks
    assert_same_rows(
        samples_df,
        _build_horizon_samples(read_complete_rows(spark, odd_dir), (1, 3)).toArrow(),
    )
