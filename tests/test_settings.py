"""Test that job settings are applied or rejected, and that saved models only serve their training configuration."""

from pathlib import Path

import pandas as pd
import pytest
from rainshed.plans.analysis.correlation import correlation_matrix, cross_correlation
from rainshed.plans.analysis.exploration import explore_any_variables
from rainshed.plans.datasets.tables import supervised_table
from rainshed.plans.gaps.repair import clean_hourly_table
from rainshed.plans.gaps.reports import mcar_test, missingness_report
from rainshed.plans.serving.live import live_rain_forecast
from rainshed.plans.serving.scoring import saved_forest_scoring
from rainshed.sources.hourly_csv import write_hourly_csv
from rainshed.sources.tables import read_table
from rainshed.weather import VARIABLES
from tests.odd_tables import HOUR, NEW_YEAR
from tests.support import add_rows, assert_same_rows, run_statement, read_table_rows

pytestmark = pytest.mark.together


def write_hourly_series(folder, **series) -> str:
    rows = [
        (1, name, NEW_YEAR + hour * HOUR, value)
        for name, values in series.items()
        for hour, value in enumerate(values)
    ]
    return add_rows(folder, "hourly_series", rows)


def test_reports_accept_custom_variables_and_target(spark, tmp_path):
    data_dir = write_hourly_series(
        tmp_path,
        pressure=[None, 1.0, None, 3.0, 5.0],
        sensor_2=[2.0, 9.0, 6.0, 10.0, 0.0],
    )
    variables = ("pressure", "sensor_2")
    report_df = missingness_report(spark, data_dir, variables=variables)
    assert_same_rows(
        report_df, [(1, "pressure", 5, 2, 40.0, 1), (1, "sensor_2", 5, 0, 0.0, 2)]
    )
    assert sorted(
        clean_hourly_table(spark, data_dir, variables=variables).toPandas().pressure
    ) == [1, 1, 3, 5]
    matrix_df = correlation_matrix(spark, data_dir, variables=variables)
    pairs_df = matrix_df.where("column_a = 'sensor_2' AND column_b = 'target'")
    assert_same_rows(pairs_df, [(1, "sensor_2", "target", 3, 1.0)])


def test_target_defaults_to_first_variable_without_rainfall(spark, tmp_path):
    data_dir = write_hourly_series(
        tmp_path, humidity=[1.0, 2.0, 3.0], wind_speed=[7.0, 8.0, 9.0]
    )
    assert supervised_table(
        spark, data_dir, variables=("humidity", "wind_speed")
    ).select("target").collect() == [(3,)]


@pytest.mark.parametrize(
    ("job", "setting"),
    [
        (missingness_report, {"variables": ("humidity", "rainfal")}),
        (cross_correlation, {"target": "rainfal"}),
        (explore_any_variables, {"targets": ("rainfal",)}),
    ],
)
def test_error_message_names_unknown_variable(spark, odd_dir, job, setting):
    with pytest.raises(ValueError, match="'rainfal'"):
        job(spark, odd_dir, **setting)


def test_csv_exploration_handles_special_characters_in_variable_names(
    spark, odd_dir, tmp_path
):
    rows = [
        row for row in read_table_rows(odd_dir, "hourly_series") if row[1] in VARIABLES
    ]
    data_dir = add_rows(
        tmp_path,
        "hourly_series",
        [(row[0], f"{row[1]} (%/`h`)", *row[2:]) for row in rows],
    )
    write_hourly_csv(read_table(spark, data_dir, "hourly_series"), f"{tmp_path}/csv")
    actual_df = explore_any_variables(
        spark, tmp_path / "csv", tmp_path / "out", targets=("rainfall (%/`h`)",)
    )
    expected = run_statement("explore_any_variables", data_dir).to_pandas()
    assert_same_rows(
        actual_df,
        list(
            expected[expected.target_variable == "rainfall (%/`h`)"].itertuples(
                index=False
            )
        ),
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/mcar"), mcar_test(spark, odd_dir).toArrow()
    )
    self_pairs = expected[expected.feature == expected.target_variable]
    cleaned, cross_correlations = (
        pd.read_parquet(tmp_path / "out" / name)
        for name in ("cleaned", "cross_correlations")
    )
    assert (len(cleaned), cleaned.was_filled.sum()) == (
        self_pairs.n_clean.sum(),
        self_pairs.n_filled.sum(),
    )
    assert len(cross_correlations[cross_correlations.network_id == 3]) == 4 * 25
