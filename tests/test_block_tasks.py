"""Test that blocks of a large input are sorted in bounded-size partitions, even with few shuffle partitions set."""

import re
from unittest.mock import patch

import pytest

from rainshed.jobs import JOBS
from rainshed.plans.inputs import read_complete_rows
from rainshed.plans.training.quantiles import _build_horizon_samples


@pytest.fixture
def block_tasks(capsys):
    def get_partition_counts(df) -> set[int]:
        df.explain()
        return set(
            map(
                int,
                re.findall(
                    r"_block#\w+, (\d+)\), REPARTITION", capsys.readouterr().out
                ),
            )
        )

    return get_partition_counts


def test_uses_configured_shuffle_partitions_when_sufficient(
    spark, odd_dir, block_tasks
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "500")
    with patch("rainshed.operators.skew.tasks_for", return_value=499):
        assert block_tasks(JOBS["encoder_decoder_samples"](session, odd_dir)) == {500}


def test_quantile_sample_lag_partitions_scale_with_input_size(
    spark, odd_dir, block_tasks
):
    n_tasks = spark.sparkContext.defaultParallelism + 5
    with patch("rainshed.operators.skew.tasks_for", return_value=n_tasks):
        assert block_tasks(
            _build_horizon_samples(read_complete_rows(spark, odd_dir), (1, 3))
        ) == {n_tasks}


def test_quantile_sample_sort_partitions_are_not_coalesced_for_large_input(
    spark, odd_dir, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "500")
    with patch("rainshed.operators.skew.tasks_for", return_value=499):
        _build_horizon_samples(read_complete_rows(session, odd_dir), (1, 3)).explain()
    assert set(
        re.findall(r"_block#\w+, 500\), (REPARTITION\w+)", capsys.readouterr().out)
    ) == {"REPARTITION_BY_NUM"}


def test_scaled_sample_sort_partitions_are_not_coalesced_for_large_input(
    spark, odd_dir, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "500")
    with patch("rainshed.operators.skew.tasks_for", return_value=499):
        JOBS["scaled_encoder_samples"](session, odd_dir).explain()
    assert set(
        re.findall(r"_block#\w+, 500\), (REPARTITION\w+)", capsys.readouterr().out)
    ) == {"REPARTITION_BY_NUM"}
