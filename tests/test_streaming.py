"""Test that streaming jobs match batch results regardless of row order, micro-batching, restarts, or replays."""

import json
import random
import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest

from rainshed.functions.clock import HOUR
from rainshed.streaming.accuracy import stream_forecast_accuracy
from rainshed.streaming.feed_cache import stream_api_cache
from rainshed.streaming.latest_window import stream_latest_window
from rainshed.streaming.means import (
    stream_closed_hours,
    stream_hourly_means,
    stream_late_readings,
)
from rainshed.streaming.wide import stream_gap_filled_hours, stream_rain_forecast
from rainshed.weather import VARIABLES
from tests import by_hand
from tests.odd_tables import NEW_YEAR
from tests.support import (
    add_rows,
    assert_same_rows,
    run_statement_as_pandas,
    read_table_rows,
)

pytestmark = pytest.mark.together


def split_into_three_batches(rows: list[tuple]) -> list[list[tuple]]:
    """Split each network's rows into three batches by time, assigning about 10% at random to arrive out of order."""
    rng, batches = random.Random(0), [[], [], []]
    pdf = pd.DataFrame(rows)
    timestamps = pdf.select_dtypes("datetime").iloc[:, 0]
    percent_ranks = (
        (timestamps.groupby(pdf[0]) if pdf[0].nunique() < 20 else timestamps)
        .rank(pct=True)
        .fillna(0)
    )
    for row, percent_rank in zip(rows, percent_ranks, strict=True):
        batches[
            rng.randrange(3) if rng.random() < 0.1 else int(2.999 * percent_rank)
        ].append(row)
    return batches


def run_with_crash_recovery(job, spark, source_dir, folder, tables):
    """Process two micro-batches, delete the second's commit file to simulate a crash, then resume with a third."""
    batches = {
        name: split_into_three_batches(read_table_rows(source_dir, name))
        for name in tables
    }
    for name in tables:
        add_rows(folder, name, batches[name][0])
        add_rows(folder, name, batches[name][1])
    job(spark, folder, folder / "out", files_per_batch=1)
    for commit_file in (folder / "out/progress/commits").glob("*1*"):
        commit_file.unlink()
    for name in tables:
        add_rows(folder, name, batches[name][2])
    job(spark, folder, folder / "out", files_per_batch=1)
    return job(spark, folder, folder / "out")


def reference_forecasts(data_dir) -> list[tuple]:
    networks = set(pd.read_parquet(f"{data_dir}/station_readings.parquet").network_id)
    forecasts = dict.fromkeys(networks, ("insufficient", None, None, None))
    for network, rows in run_statement_as_pandas("station_grid", data_dir).groupby(
        "network_id"
    ):
        window = (
            rows.assign(**{f"{name}_delta": rows[name].diff() for name in VARIABLES})
            .dropna()
            .tail(24)
        )
        if len(window) == 24:
            inputs = by_hand.step_inputs(window)[None]
            (amount,), (probability,) = by_hand.two_part_output(
                data_dir, inputs, np.ones((1, 24))
            )
            forecasts[network] = (
                "success",
                window.ts.max() + HOUR,
                probability,
                max(0, amount * probability),
            )
    assert {forecast[0] for forecast in forecasts.values()} == {
        "success",
        "insufficient",
    }
    return [(network, *forecast) for network, forecast in forecasts.items()]


def make_reading(
    hour: int, value: float, variable: str = "rainfall", network: int = 1
) -> tuple:
    return network, 1, variable, NEW_YEAR + hour * HOUR, value, NEW_YEAR + hour * HOUR


def test_running_stream_picks_up_new_files(spark, tmp_path):
    def wait_for_commit(batch_id: int) -> None:
        deadline = time.monotonic() + 300
        while not (tmp_path / f"out/progress/commits/{batch_id}").exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    session = spark.newSession()
    add_rows(tmp_path, "station_readings", [make_reading(0, 1.0)])
    add_rows(tmp_path / "later", "station_readings", [make_reading(0, 3.0)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_hourly_means, session, tmp_path, tmp_path / "out", every_seconds=0.5
        )
        try:
            wait_for_commit(0)
            # Source files must appear atomically, so this one is written elsewhere and then moved in.
            staged_file = tmp_path / "later/station_readings.parquet/part-0.parquet"
            staged_file.rename(tmp_path / "station_readings.parquet/part-1.parquet")
            wait_for_commit(1)
        finally:
            for query in session.streams.active:
                query.stop()
    assert_same_rows(future.result(), [(1, "rainfall", NEW_YEAR, 2.0, 1, 2)])


def test_invalid_newer_forecast_retracts_daily_metrics(spark, tmp_path):
    add_rows(tmp_path, "hourly_series", [(1, "rainfall", NEW_YEAR, 1.0)])
    for output_id, amount, expected in (
        (1, 3.0, [("forest", NEW_YEAR.date(), 1, 2.0, 2.0, 2.0)]),
        (2, None, []),
    ):
        add_rows(
            tmp_path,
            "model_outputs",
            [(output_id, 1, "forest", NEW_YEAR, amount, None)],
        )
        assert_same_rows(
            stream_forecast_accuracy(spark, tmp_path, tmp_path / "out"), expected
        )


def test_late_and_invalid_readings_go_to_side_outputs(spark, odd_dir, tmp_path):
    hourly = stream_late_readings(spark, odd_dir, tmp_path).toPandas()
    n_late, n_invalid = (
        len(pd.read_parquet(tmp_path / name))
        for name in ("late_readings", "quarantine")
    )
    assert n_late == hourly.n_late.sum()
    assert hourly.n_on_time.sum() + n_late + n_invalid == len(
        read_table_rows(odd_dir, "station_readings")
    )
    published_df = stream_late_readings(
        spark, odd_dir, tmp_path, as_of=NEW_YEAR + 3 * HOUR
    )
    assert published_df.toPandas().ts.max() == NEW_YEAR


def test_late_data_does_not_update_closed_hour(spark, tmp_path):
    for batch in ({0: 1.0, 20: 1.0, 40: 1.0}, {0: 9.0, 20: 3.0, 60: 1.0}):
        rows = [make_reading(hour, value) for hour, value in batch.items()]
        closed_df = stream_closed_hours(
            spark, add_rows(tmp_path, "station_readings", rows), tmp_path / "out"
        )
    assert_same_rows(
        closed_df,
        [
            (1, "rainfall", NEW_YEAR, 1.0, 1),
            (1, "rainfall", NEW_YEAR + 20 * HOUR, 2.0, 2),
        ],
    )
    batch_metrics = [
        json.loads(file.read_text())
        for file in (tmp_path / "out/batches").glob("*.json")
    ]
    assert sum(batch["n_groups_dropped_as_late"] for batch in batch_metrics) == 1
    assert list(pd.read_parquet(tmp_path / "out/late_readings").reading_value) == [9.0]


def test_closed_hours_state_size_does_not_grow_with_series_count(spark, tmp_path):
    def measure_state_bytes(n_networks: int) -> int:
        folder = tmp_path / str(n_networks)
        rows = [
            make_reading(hour, network / 7, network=network)
            for hour in (0, 40)
            for network in range(n_networks)
        ]
        closed_df = stream_closed_hours(
            spark, add_rows(folder, "station_readings", rows), folder / "out"
        )
        assert_same_rows(
            closed_df,
            [
                (network, "rainfall", NEW_YEAR, network / 7, 1)
                for network in range(n_networks)
            ],
        )
        return sum(
            file.stat().st_size for file in folder.glob("out/progress/state/**/*.delta")
        )

    assert measure_state_bytes(2000) < 1.1 * measure_state_bytes(1)


def test_future_timestamps_do_not_advance_watermark_or_lose_readings(spark, tmp_path):
    # Synthetic data: a reading dated years after its arrival, one whose arrival time is also wrong, and a null value.
    invalid_readings = [
        (*make_reading(62_000, 1.0, network=2)[:-1], NEW_YEAR),
        make_reading(900_000, 1.0, network=2),
        make_reading(1, None),
    ]
    batches = [
        [make_reading(0, 1.0), *invalid_readings],
        *(
            [make_reading(hour, 1.0) for hour in range(stop)]
            for stop in (40, 60, 80, 100)
        ),
    ]
    for rows in batches:
        add_rows(tmp_path, "station_readings", rows)
        time.sleep(0.01)
    closed_hours = stream_closed_hours(
        spark, tmp_path, tmp_path / "out", files_per_batch=1
    ).toPandas()
    late_readings, quarantine = (
        pd.read_parquet(tmp_path / "out" / name)
        for name in ("late_readings", "quarantine")
    )
    assert sorted(closed_hours.ts) == [NEW_YEAR + hour * HOUR for hour in range(69)]
    assert sorted(quarantine.reason) == [
        "from_the_future",
        "from_the_future",
        "unusable",
    ]
    assert (
        len(late_readings)
        and closed_hours.n_readings.sum() + len(late_readings) == 1 + 40 + 60 + 69 + 69
    )
