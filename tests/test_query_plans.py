"""Test that single-query jobs have physical plans that scale with data volume."""

import inspect
import re

import pytest

from rainshed.jobs import JOBS
from rainshed.operators.resample import add_missing_hours, mean_by_hour, wide_hours
from rainshed.operators.series import PER_NETWORK, PER_VARIABLE
from rainshed.plans.ingest.feed import filter_latest_pages
from rainshed.sources.dated import (
    date_partitioned_table,
    affected_rows_filter,
    with_partition_columns,
)
from rainshed.sources.storage import JobFolder
from rainshed.sources.tables import read_table

SINGLE_QUERY_JOBS = [
    name
    for name, job in JOBS.items()
    if "output_dir" not in inspect.signature(job).parameters
]
# These jobs order all rows as one series. Only their per-block aggregates are shuffled to a single partition.
KEYLESS_JOBS = {"pooled_series_features", "shuffled_training_batches"}


@pytest.fixture
def session(spark):
    """Return a session that plans queries as if the tables were too large to broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def plan_of(session, odd_dir, capsys):
    def explain_job(name: str, **settings) -> str:
        JOBS[name](session, odd_dir, **settings).explain()
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize("name", SINGLE_QUERY_JOBS)
def test_plan_avoids_cross_joins_row_udfs_and_single_partition_shuffles(plan_of, name):
    plan = plan_of(name)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    single_partition_inputs = re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    assert bool(single_partition_inputs) == (name in KEYLESS_JOBS)
    assert all("Aggregate(keys=[_block" in node for node in single_partition_inputs)


@pytest.mark.parametrize(
    "name",
    [
        "autocorrelation",
        "forward_fill",
        "rolling_mean_fill",
        "sequence_samples",
        "multi_horizon_lag_table",
    ],
)
def test_row_windows_never_span_whole_series(plan_of, name):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", plan_of(name)
    )
    assert windows and all(re.search("_block|_segment", window) for window in windows)


@pytest.mark.parametrize(
    "name",
    [
        "autocorrelation",
        "forward_fill",
        "sequence_samples",
        "cross_correlation",
        "pair_histograms",
    ],
)
def test_block_aggregates_reuse_scan_and_exchange(plan_of, name):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1 and re.search(
        r"ReusedExchange.*_block.*REPARTITION_BY_COL", plan
    )


@pytest.mark.parametrize(
    ("to_hours", "series"), [(mean_by_hour, PER_VARIABLE), (wide_hours, PER_NETWORK)]
)
def test_add_missing_hours_scans_readings_once(
    session, odd_dir, capsys, to_hours, series
):
    add_missing_hours(
        to_hours(read_table(session, odd_dir, "station_readings"), series), series
    ).explain()
    assert capsys.readouterr().out.count("FileScan") == 1


def test_regular_grid_scans_once_and_repartitions_for_expansion(plan_of):
    plan = plan_of("station_regular_grid")
    assert plan.count("FileScan") == 1 and re.search("_start.*REPARTITION_BY_NUM", plan)


def test_date_filter_is_pushed_down_to_api_pages_scan(session, odd_dir, capsys):
    filter_latest_pages(read_table(session, odd_dir, "api_pages")).explain()
    (scan,) = re.findall(r"FileScan.*ReadSchema.*body_text", capsys.readouterr().out)
    assert re.search(r"PushedFilters:.*In\(request_date, \[[^]]*2024-01-10", scan)


def test_affected_rows_filter_prunes_to_changed_day_and_bucket(
    session, tmp_path, capsys
):
    folder = JobFolder(session, str(tmp_path))
    table = date_partitioned_table(
        folder, "rows", "network_id bigint, ts timestamp_ntz", ["network_id", "ts"]
    )
    changes_df = session.sql(
        "SELECT 1L AS network_id, TIMESTAMP_NTZ '2024-03-09 10:00' AS ts"
    )
    table.write(with_partition_columns(changes_df), 0)
    table.read(only=affected_rows_filter(changes_df)).explain()
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: [^]]*2024-03-01", plan)
    assert re.search(
        r"PushedFilters:.*EqualTo\(day,2024-03-09\).*EqualTo\(bucket,", plan
    )
