"""Test that large inputs are repartitioned by size without changing results."""

from pathlib import Path
from unittest.mock import patch

import pytest

from rainshed.jobs import JOBS
from rainshed.operators.skew import _input_bytes
from tests.support import assert_same_rows, run_statement


@pytest.fixture
def as_if_large(spark, odd_dir):
    """Run a job as if every table needed more tasks than cores. Return its result and size-based repartition keys."""
    dataframe_cls = type(spark.range(0))
    n_tasks = spark.sparkContext.defaultParallelism + 1

    def run_job(name: str):
        with (
            patch("rainshed.operators.skew.TASK_BYTES", 1),
            patch(
                "rainshed.operators.skew._input_bytes",
                side_effect=lambda df: min(_input_bytes(df), n_tasks),
            ),
            patch.object(
                dataframe_cls,
                "repartition",
                autospec=True,
                side_effect=dataframe_cls.repartition,
            ) as repartition_spy,
        ):
            result_df = JOBS[name](spark, odd_dir)
        repartition_args = (call.args[1:] for call in repartition_spy.call_args_list)
        return result_df, [
            tuple(keys)
            for n_partitions, *keys in repartition_args
            if isinstance(n_partitions, int) and n_partitions >= n_tasks
        ]

    return run_job


def test_streamed_readings_are_repartitioned_before_each_aggregation(
    as_if_large, odd_dir
):
    hourly_df, partition_keys = as_if_large("stream_late_readings")
    assert [keys[2:] for keys in partition_keys] == [("late", "ts"), ("day",), ("ts",)]
    assert_same_rows(hourly_df, run_statement("stream_late_readings", odd_dir))


def test_upsert_batches_are_repartitioned_before_each_aggregation(as_if_large, odd_dir):
    hourly_df, partition_keys = as_if_large("hourly_incremental_upsert")
    assert {keys[2:] for keys in partition_keys} >= {
        ("ts", "arrival"),
        ("hour",),
        ("day",),
        ("ts",),
    }
    assert_same_rows(hourly_df, run_statement("hourly_incremental_upsert", odd_dir))


def test_hourly_values_are_repartitioned_before_averaging_duplicates(
    as_if_large, odd_dir
):
    errors_df, partition_keys = as_if_large("imputation_backtest")
    assert partition_keys == [("network_id", "reading_type", "ts")]
    assert_same_rows(errors_df, run_statement("imputation_backtest", odd_dir))
