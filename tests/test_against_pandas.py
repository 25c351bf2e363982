"""Test that the operators match their pandas equivalents on many short, irregular series."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from rainshed.operators.features import FeatureSpec, build_labelled_rows
from rainshed.operators.impute import FillStrategy, clean_series, fill_gaps
from rainshed.operators.resample import add_missing_hours, mean_by_hour, to_regular_grid
from rainshed.operators.series import Series
from rainshed.operators.splits import split_at_time
from rainshed.session import create_small_df
from tests.support import assert_same_rows

pytestmark = pytest.mark.together

SERIES = Series(("key",), block=timedelta(hours=7), segment_rows=5)
NEW_YEAR = datetime(2017, 1, 1)


@pytest.fixture(scope="module")
def frames() -> list[pd.DataFrame]:
    """Generate series of 1 to 30 rows, some evenly spaced, with null rates from 0% to 100%."""
    rng, series_pdfs = np.random.default_rng(0), []
    for _ in range(150):
        size = rng.choice([1, 2, 3, 8, 30])
        minutes = rng.choice(
            rng.choice([20, 30, 60, 60, 12 * 60, 24 * 60], rng.integers(1, 4)), size
        )
        timestamps = (
            NEW_YEAR - timedelta(hours=12) + pd.to_timedelta(minutes.cumsum(), "min")
        )
        values = pd.DataFrame(
            rng.integers(-2, 5, (size, 2)) / 4, timestamps, ["a", "b"]
        )
        series_pdfs.append(
            values.mask(rng.random(values.shape) < rng.choice([0, 0.2, 0.2, 0.7, 1]))
        )
    return series_pdfs


@pytest.fixture(scope="module")
def rows(spark, frames):
    records = compute_per_series(
        frames, lambda pdf: pdf.astype(object).where(pdf.notna(), None)
    )
    return create_small_df(
        spark, records, "key int, ts timestamp_ntz, a double, b double"
    ).repartition(3)


def compute_per_series(frames, func) -> list[tuple]:
    return [
        (key, *row)
        for key, pdf in enumerate(frames)
        for row in pd.DataFrame(func(pdf)).itertuples()
    ]


def test_hourly_means(frames, rows):
    hourly_df = add_missing_hours(
        mean_by_hour(rows.unpivot(["key", "ts"], None, "station", "v"), SERIES, "v"),
        SERIES,
    )
    assert_same_rows(
        hourly_df.drop("n_timestamps"),
        compute_per_series(frames, lambda pdf: pdf.mean(axis=1).resample("h").mean()),
    )


def test_regular_grid(frames, rows):
    grid_df = to_regular_grid(rows, SERIES).select(*rows.columns)
    assert_same_rows(
        grid_df,
        compute_per_series(
            frames, lambda pdf: pdf.asfreq(pdf.index.inferred_freq or "h")
        ),
    )


@pytest.mark.parametrize(
    ("method", "fill"),
    [
        ("ffill", pd.Series.ffill),
        ("rolling_mean", lambda a: a.fillna(a.rolling("24h").mean())),
    ],
)
def test_fill_gaps(frames, rows, method, fill):
    filled_df = fill_gaps(rows, SERIES, "a", FillStrategy(method)).select(
        "key", "ts", "filled"
    )
    assert_same_rows(filled_df, compute_per_series(frames, lambda pdf: fill(pdf.a)))


def test_clean_series(frames, rows):
    cleaned_df = clean_series(rows, SERIES, ["a", "b"], drop_year=2016).drop("n_filled")
    assert_same_rows(
        cleaned_df,
        compute_per_series(
            frames, lambda pdf: pdf[pdf.index.year != 2016].ffill().dropna()
        ),
    )


@pytest.mark.parametrize("horizon", [1, 6])
def test_labelled_rows(frames, rows, horizon):
    def build_expected(pdf):
        pdf = pdf.dropna()
        elapsed = pdf.index.to_series().diff().dt.total_seconds() / 3600
        return pdf.assign(
            elapsed=elapsed, delta=pdf.b.diff(), target=pdf.a.shift(-horizon)
        ).dropna()

    actual_df = build_labelled_rows(
        rows.dropna(), SERIES, FeatureSpec(("a", "b"), "a", horizon)
    )
    assert_same_rows(
        actual_df.select(*rows.columns, "elapsed_time", "b_delta", "target"),
        compute_per_series(frames, build_expected),
    )


@pytest.mark.parametrize(
    ("name", "part"),
    [("train", slice(None, NEW_YEAR)), ("test", slice(NEW_YEAR, None))],
)
def test_train_test_split(frames, rows, name, part):
    actual_df = split_at_time(rows, NEW_YEAR).where(f"split = '{name}'").drop("split")
    assert_same_rows(actual_df, compute_per_series(frames, lambda pdf: pdf.loc[part]))
