"""Test that partitioning a series into blocks and segments, however small, does not change operator results."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from rainshed.functions.clock import (
    HOUR,
    timestamp_ntz_lit,
    hour_start,
    parse_timestamp_ntz,
    week_start,
)
from rainshed.functions.values import with_sql_columns
from rainshed.operators import series as S
from rainshed.operators.features import FeatureSpec, build_labelled_rows
from rainshed.operators.impute import (
    FillStrategy,
    dense_trailing_means,
    fill_gaps,
    with_trailing_window,
)
from rainshed.operators.resample import add_missing_hours, mean_by_hour
from rainshed.operators.segments import (
    SEGMENT_COL,
    rows_window_sql,
    segment_with_row_overlap,
    drop_overlap_rows,
)
from rainshed.operators.skew import lookup_join
from rainshed.operators.splits import split_by_test_share
from rainshed.session import create_small_df
from tests.support import assert_same_rows

pytestmark = pytest.mark.together

SMALL_BLOCK_SERIES = S.Series(("key",), block=timedelta(hours=5), segment_rows=7)
START = datetime(2023, 3, 10)
SCHEMA = "key int, ts timestamp_ntz, v double"
REFERENCE_WINDOW = "PARTITION BY key ORDER BY ts"


@pytest.fixture(scope="module")
def rows(spark):
    """Generate irregular series of 1, 3 and 200 rows, with runs of nulls and gaps spanning many blocks."""
    rng, records = random.Random(0), []
    for key, size in enumerate((1, 3, 200)):
        ts = START
        for k in range(size):
            ts += rng.choice([0.5, 1, 1, 1, 1, 2, 24, 90]) * HOUR
            records.append(
                (
                    key,
                    ts,
                    None if k % 40 < 9 or rng.random() < 0.2 else rng.gauss(1000, 1),
                )
            )
    return create_small_df(spark, records, SCHEMA).repartition(3)


def test_series_functions_match_native_window_functions(rows):
    cases = {
        "place": (S.row_index(), f"row_number() OVER ({REFERENCE_WINDOW}) - 1"),
        "size": (S.series_length(), "count(*) OVER (PARTITION BY key)"),
        "back": (S.lag_value("v"), f"lag(v) OVER ({REFERENCE_WINDOW})"),
        "ahead": (S.lead_value("v"), f"lead(v) OVER ({REFERENCE_WINDOW})"),
        "carried": (S.last_non_null("v"), f"last(v, true) OVER ({REFERENCE_WINDOW})"),
        "before": (
            S.last_non_null_before("v"),
            f"lag(v) IGNORE NULLS OVER ({REFERENCE_WINDOW})",
        ),
        "low": (S.series_min("v"), "min(v) OVER (PARTITION BY key)"),
        "span": (
            S.series_range("v"),
            "max(v) OVER (PARTITION BY key) - min(v) OVER (PARTITION BY key)",
        ),
        "mean": (S.mean("v"), "avg(v) OVER (PARTITION BY key)"),
        "spread": (S.sample_stddev("v"), "stddev(v) OVER (PARTITION BY key)"),
    }
    actual_df = S.apply_series_windows(
        rows,
        SMALL_BLOCK_SERIES,
        **{name: function for name, (function, _) in cases.items()},
    )
    assert_same_rows(
        actual_df,
        with_sql_columns(
            rows, **{name: sql for name, (_, sql) in cases.items()}
        ).toArrow(),
    )


def test_overlap_can_exceed_segment_size(rows):
    segments_df = segment_with_row_overlap(
        S.apply_series_windows(rows, SMALL_BLOCK_SERIES, **S.row_index_functions()),
        SMALL_BLOCK_SERIES,
        before=17,
        after=9,
    )
    actual_df = drop_overlap_rows(
        with_sql_columns(
            segments_df, near=f"sum(v) {rows_window_sql(SMALL_BLOCK_SERIES, -17, 9)}"
        )
    ).drop("position", "length")
    expected_df = with_sql_columns(
        rows,
        near=f"sum(v) OVER ({REFERENCE_WINDOW} ROWS BETWEEN 17 PRECEDING AND 9 FOLLOWING)",
    )
    assert_same_rows(actual_df, expected_df.toArrow())
    assert (
        segments_df.groupBy("key", SEGMENT_COL).count().agg(F.max("count")).first()[0]
        == 17 + 7 + 9
    )


@pytest.mark.parametrize("hours", [5, 10, 25])
def test_trailing_means_exclude_window_start(rows, hours):
    records, window = rows.collect(), hours * HOUR

    def build_expected_row(row):
        window_values = [
            r.v
            for r in records
            if r.key == row.key and r.v is not None and row.ts - window < r.ts < row.ts
        ]
        return row.key, row.ts, np.mean(window_values) if window_values else None

    trailing_df = with_trailing_window(rows, SMALL_BLOCK_SERIES, "v", window).select(
        "key", "ts", "trailing_mean"
    )
    assert_same_rows(trailing_df, [build_expected_row(row) for row in records])
    assert_same_rows(
        dense_trailing_means(rows, SMALL_BLOCK_SERIES, "v", window),
        [build_expected_row(r) for r in records if r.v is None],
    )


@pytest.mark.parametrize("method", ["ffill", "rolling_mean"])
def test_fill_gaps_does_not_leak_future_values(rows, method):
    is_before_cutoff = F.col("ts") < timestamp_ntz_lit(START + 1500 * HOUR)
    altered_df = rows.withColumn(
        "v", F.when(is_before_cutoff, F.col("v")).otherwise(-1.0)
    )
    original_filled_df, altered_filled_df = (
        fill_gaps(df, SMALL_BLOCK_SERIES, "v", FillStrategy(method)).filter(
            is_before_cutoff
        )
        for df in (rows, altered_df)
    )
    assert_same_rows(original_filled_df, altered_filled_df.toArrow())


@pytest.mark.parametrize(("horizon", "deltas"), [(1, False), (9, True)])
def test_labels_at_any_horizon(rows, horizon, deltas):
    complete_df = rows.dropna()
    labelled_df = build_labelled_rows(
        complete_df, SMALL_BLOCK_SERIES, FeatureSpec(("v",), "v", horizon, deltas)
    )
    expected_df = with_sql_columns(
        complete_df,
        target=f"lead(v, {horizon}) OVER ({REFERENCE_WINDOW})",
        back=f"lag(v) OVER ({REFERENCE_WINDOW})",
    )
    expected_df = expected_df.dropna(
        subset=["target", "back"] if deltas else ["target"]
    )
    indexed_df = with_sql_columns(
        expected_df,
        position=f"row_number() OVER ({REFERENCE_WINDOW}) - 1",
        length="count(*) OVER (PARTITION BY key)",
    )
    columns = "key", "ts", "target", "position", "length"
    assert_same_rows(
        labelled_df.select(*columns), indexed_df.select(*columns).toArrow()
    )


def test_hourly_means_weight_timestamps_equally_and_gaps_become_nulls(spark):
    minute = timedelta(minutes=1)
    readings = [(0, START + 10 * minute, v) for v in (1.0, 2.0, 3.0)]
    readings += [(0, START + 20 * minute, 10.0), (0, START + 20 * HOUR, 5.0)]
    hourly_df = add_missing_hours(
        mean_by_hour(create_small_df(spark, readings, SCHEMA), SMALL_BLOCK_SERIES, "v"),
        SMALL_BLOCK_SERIES,
    )
    gaps = [(0, START + k * HOUR, None, None) for k in range(1, 20)]
    assert_same_rows(
        hourly_df, [(0, START, 6.0, 2), *gaps, (0, START + 20 * HOUR, 5.0, 1)]
    )


@pytest.mark.parametrize(
    ("size", "share", "n_test"), [(4, 0.2, 0), (100, 0.29, 29), (3, 1, 3)]
)
def test_split_by_test_share_gives_exact_row_count(spark, size, share, n_test):
    indexed_df = spark.range(size).selectExpr("id AS position", f"{size}L AS length")
    assert (
        split_by_test_share(indexed_df, share).filter("split = 'test'").count()
        == n_test
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_large_lookup_is_salted_instead_of_broadcast(spark, rows, how):
    lookup_df = create_small_df(
        spark, [(0, "a"), (2, "b"), (9, "c")], "key int, name string"
    )
    salted_df = lookup_join(rows, lookup_df, ["key"], how, broadcast_rows=2)
    assert "Broadcast" not in salted_df._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(salted_df, rows.join(lookup_df, "key", how).toArrow())


def test_timestamp_functions_ignore_session_time_zone(spark):
    timestamp_strings = [
        "2023-03-12T02:30:00-05:00",
        "1969-12-31T23:59:59",
        "2023-02-29T00:00:00",
        "2023-01-01T00:00:60",
    ]
    parsed_df = create_small_df(
        spark, [(text,) for text in timestamp_strings], "text string"
    ).select(parse_timestamp_ntz("text").alias("ts"))
    assert [
        tuple(row) for row in parsed_df.select(hour_start(), week_start("ts")).collect()
    ] == [
        (datetime(2023, 3, 12, 2), datetime(2023, 3, 6).date()),
        (datetime(1969, 12, 31, 23), datetime(1969, 12, 29).date()),
        (None, None),
        (None, None),
    ]
