"""Test the statistical jobs against reference computations on whole series."""

import math

import numpy as np
import pandas as pd
import pytest
from rainshed.functions.distributions import chi_square_sf
from rainshed.operators.series import Series, mean, series_range
from rainshed.plans.analysis.correlation import (
    pairplot_sample,
    partial_autocorrelation,
    seasonal_correlogram,
)
from rainshed.plans.analysis.profiles import (
    reading_quantiles_approx,
    station_coverage_approx,
)
from rainshed.plans.gaps.reports import mcar_test
from tests import by_hand
from tests.support import (
    add_rows,
    assert_same_rows,
    run_statement_as_pandas,
    read_table_rows,
)

pytestmark = pytest.mark.together


def iter_series(data_dir):
    for key, rows in run_statement_as_pandas("values_on_the_hour", data_dir).groupby(
        ["network_id", "reading_type"]
    ):
        yield key, rows.set_index("ts").value


def test_partial_autocorrelation(spark, data_dir):
    expected = [
        (
            *key,
            lag,
            len(x),
            (
                by_hand.partial_autocorrelation(x.to_numpy(), lag)
                if x.nunique() > 1
                else None
            ),
        )
        for key, x in iter_series(data_dir)
        for lag in range(min(40, len(x) // 2) + 1)
    ]
    assert_same_rows(partial_autocorrelation(spark, data_dir), expected)


@pytest.mark.parametrize("dof", [1, 2, 5, 30, 75])
def test_chi_square_sf_matches_integrated_density(dof):
    x = np.linspace(dof, 500, 2_000_001)
    density = np.exp((dof / 2 - 1) * np.log(x / 2) - x / 2 - math.lgamma(dof / 2)) / 2
    assert chi_square_sf(dof, dof) == pytest.approx(np.trapezoid(density, x), abs=1e-8)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    readings = pd.read_parquet(f"{data_dir}/station_readings.parquet")
    groups = (
        readings[np.isfinite(readings.reading_value)]
        .groupby(["network_id", "reading_type"])
        .reading_value
    )
    actual_rows = reading_quantiles_approx(spark, data_dir).collect()
    assert len(actual_rows) == groups.ngroups
    for network, variable, n, min_value, max_value, *quantiles in actual_rows:
        values = np.sort(groups.get_group((network, variable)))
        assert (n, min_value, max_value) == (len(values), values[0], values[-1])
        for level, quantile in zip(
            (0.01, 0.25, 0.5, 0.75, 0.99), quantiles, strict=True
        ):
            assert (
                abs(np.flatnonzero(values == quantile) + 1 - level * n).min()
                <= 0.001 * n + 1
            )


def test_coverage_estimates_are_within_tolerance(spark, data_dir):
    readings = pd.read_parquet(f"{data_dir}/station_readings.parquet")
    valid_readings = readings[np.isfinite(readings.reading_value) & readings.ts.notna()]
    periods = pd.concat(
        [
            valid_readings.assign(period=valid_readings.ts.dt.strftime("%Y-%m")),
            valid_readings.assign(period="all"),
        ]
    )
    groups = periods.assign(hour=periods.ts.dt.floor("h")).groupby(
        ["reading_type", "period"]
    )
    actual_rows = station_coverage_approx(spark, data_dir).collect()
    assert len(actual_rows) == groups.ngroups
    for variable, period, n, n_stations, n_station_hours in actual_rows:
        rows = groups.get_group((variable, period))
        assert n == len(rows)
        assert n_stations == pytest.approx(rows.station_id.nunique(), rel=0.05, abs=2)
        assert n_station_hours == pytest.approx(
            len(rows.drop_duplicates(["station_id", "hour"])), rel=0.05, abs=2
        )


def test_coverage_estimates_ignore_duplicates_and_row_order(
    spark, sample_dir, tmp_path
):
    rows = [
        row
        for row in read_table_rows(sample_dir, "station_readings")
        if row[2] == "rainfall"
    ]
    expected = (
        station_coverage_approx(spark, add_rows(tmp_path, "station_readings", rows))
        .drop("n_readings")
        .toArrow()
    )
    actual_df = station_coverage_approx(
        spark, add_rows(tmp_path, "station_readings", rows[::-2])
    )
    assert_same_rows(actual_df.drop("n_readings"), expected)
