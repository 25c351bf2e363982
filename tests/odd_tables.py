"""Edge-case input tables for the tests. All rows are synthetic, and much of the text is deliberately malformed."""

import json
import math
import os
import random
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

from rainshed.sources.feed import ENDPOINT_VARIABLES
from rainshed.weather import VARIABLES
from tests.support import add_rows, read_table_rows

HOUR = timedelta(hours=1)
NEW_YEAR = datetime(2024, 1, 1)
NULL_AND_NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)


def write_all_tables(folder: Path) -> str:
    for build_rows in (
        networks,
        hourly_series,
        station_readings,
        archive_files,
        dataset_collections,
        api_pages,
        model_outputs,
        seasonal_models,
        checkpoint_tensors,
    ):
        add_rows(folder, build_rows.__name__, build_rows())
    return str(folder)


def hours(start: datetime, n_hours: int) -> list[datetime]:
    return [start + k * HOUR for k in range(n_hours)]


def generate_weather_value(rng: random.Random, variable: str, ts: datetime) -> float:
    if variable == "rainfall":
        return round(max(0.0, rng.gauss(0.3 * math.sin(ts.hour / 4), 0.3)), 2)
    return round(10 * len(variable) + 3 * math.sin(ts.hour / 4) + rng.gauss(0, 1), 3)


def networks() -> list[tuple]:
    return [
        (1, "Ørland", "coastal", 480),
        (2, None, None, None),
        (3, "Ørland", "Coastal", -210),
        (4, "Dry", "unknown", 345),
        (99, "No data", "alpine", 0),
    ]


def hourly_series() -> list[tuple]:
    rng, rows = random.Random(1), []
    timestamps_by_network = {
        # A regular series, except for missing hours, a long gap and rows on the half hour.
        1: [
            ts
            for ts in hours(NEW_YEAR - 900 * HOUR, 1000)
            if rng.random() > 0.03 and ts.day not in (9, 10)
        ]
        + [
            NEW_YEAR,
            NEW_YEAR - 40.5 * HOUR,
            NEW_YEAR - 39.5 * HOUR,
            NEW_YEAR + 30.5 * HOUR,
        ],
        # Has a gap within 2016 and spans an hour skipped by daylight saving time in the test time zone.
        2: hours(datetime(2015, 12, 30), 60)
        + hours(datetime(2016, 12, 31), 60)
        + hours(datetime(2017, 3, 11), 60),
        3: hours(NEW_YEAR - 130 * HOUR, 170),
        4: hours(NEW_YEAR - 140 * HOUR, 180),
        5: hours(NEW_YEAR + 5 * HOUR, 45),
        6: hours(datetime(1969, 12, 31, 22), 4),
        7: [NEW_YEAR],
    }
    for network_id, timestamps in timestamps_by_network.items():
        for variable in VARIABLES:
            for ts in timestamps:
                value = generate_weather_value(rng, variable, ts)
                if (network_id, variable) == (3, "humidity"):
                    continue
                if network_id == 4 and variable in ("rainfall", "wind_speed"):
                    value = 0.0 if variable == "rainfall" else 0.1
                if (network_id <= 4 and rng.random() < 0.02) or (network_id, ts) == (
                    2,
                    datetime(2017, 1, 1),
                ):
                    value = rng.choice(NULL_AND_NON_FINITE_VALUES)
                rows += [(network_id, variable, ts, value)] * rng.choice(
                    [1] * 20 + [2, 3]
                )
                if network_id == 1 and rng.random() < 0.02:
                    rows.append(
                        (
                            network_id,
                            variable,
                            ts,
                            generate_weather_value(rng, variable, ts),
                        )
                    )
    rows += [
        (2, "rainfall", datetime(2015, 12, 29), None),
        (8, "rainfall", NEW_YEAR, math.nan),
    ]
    for k, ts in enumerate(hours(datetime(2023, 6, 1), 200)):
        rows += [
            (9, "Rainfall", ts, 2.0 * k),
            (9, "pressure", ts, k * k + rng.random()),
            (9, "", ts, k % 2),
        ]
        rows.append((9, "every other hour", ts + k * HOUR, k + rng.random()))
    rng.shuffle(rows)
    return rows


def station_readings() -> list[tuple]:
    rng, rows = random.Random(2), []
    for network_id, start in {
        1: NEW_YEAR - 40 * HOUR,
        2: datetime(2016, 12, 31),
        3: datetime(2017, 3, 11),
    }.items():
        for station_id in (1, 2, 3):
            for variable in (*VARIABLES[network_id // 3 :], "pressure"):
                for step in range(140):
                    ts = start + step * timedelta(minutes=30, seconds=station_id // 3)
                    if rng.random() < 0.2 or 50 <= step < (
                        56 if network_id < 3 else 110
                    ):
                        continue
                    value = (
                        generate_weather_value(rng, variable, ts)
                        if rng.random() > 0.1
                        else rng.choice(NULL_AND_NON_FINITE_VALUES)
                    )
                    received_at = (
                        ts + rng.choice([0, 0, 0, 1, 2.5, 3, 3.01, 200]) * HOUR
                    )
                    row = (
                        network_id,
                        station_id,
                        variable,
                        ts if rng.random() > 0.02 else None,
                        value,
                        received_at,
                    )
                    rows += [row] * rng.choice([1] * 10 + [3])
                    if rng.random() < 0.03:
                        rows.append(
                            (
                                network_id,
                                station_id,
                                variable,
                                ts,
                                999.9,
                                received_at + HOUR,
                            )
                        )
    interval = timedelta(milliseconds=1500)
    rows += [(4, 1, "", NEW_YEAR + k * interval, float(k), NEW_YEAR) for k in range(4)]
    rows += [
        (4, 2, "rainfall", NEW_YEAR + k * HOUR, value, NEW_YEAR)
        for k, value in ((200, 1.0), (224, None))
    ]
    rows.append((5, 1, "rainfall", None, None, NEW_YEAR))
    rows.append((6, 1, "rainfall", datetime(1969, 12, 31, 23, 30), None, NEW_YEAR))
    rng.shuffle(rows)
    return rows


def archive_files() -> list[tuple]:
    edge_case_lines = [
        '\ufeff"station_id",note,reading_value,timestamp',
        'W1,"a, ""quoted"" note", 1.5 ,2023-12-30T14:05:00+05:30',
        '"W""2",,"2",2023-12-30 14:05:00',
        '"W""2",,"2",2023-12-30 14:05:00',
        "",
        " ",
        '"",back\\slash,-.5e1,"2023-12-30T18:00:00Z"',
        '"station_id",note,reading_value,timestamp',
        'W1,"never closed,1,2023-12-30T15:00:00',
        "W1,1,2023-12-30T15:00:00",
        "W1,,1,2023-12-30T15:00:00,",
        *(
            f"W1,,1,{text}"
            for text in (
                "2023-02-29T00:00:00",
                "2023-12-30T24:00:00",
                "2023-12-30T10:00",
                "",
            )
        ),
        *(
            f"W3,,{text},2024-01-01T02:00:00"
            for text in ("NaN", "n/a", "--", "", "inf", "1e999", "1d", "0x1p3")
        ),
    ]
    valid_csv = "timestamp,station_id,reading_value\n2023-03-12T02:30:00,W1,4\n2023-03-12T04:00:00,W1,6"
    return [
        (1, 1, "rainfall", "rainfall_2023.csv", "\r\n".join(edge_case_lines) + "\r\n"),
        (2, 2, "humidity", "humidity_2023.csv", valid_csv),
        (
            3,
            2,
            "humidity",
            "humidity_2023 (1).csv",
            valid_csv + "\n2023-03-12T02:30:00,W2,10\n",
        ),
        (4, 2, "humidity", "humidity_2024.csv.tmp", valid_csv),
        (5, 2, "humidity", "humidity_2022.CSV", valid_csv),
        (6, 1, "rainfall", "rainfall_2022.csv", ""),
        (7, 1, "rainfall", "rainfall_2021.csv", None),
        (8, 1, "rainfall", "rainfall_2024.csv", "timestamp,station_id,reading_value\n"),
        (
            9,
            3,
            "wind_speed",
            "wind_speed_2023.csv",
            "timestamp,Reading_Value\n2023-05-01T00:10:00,3\n",
        ),
        (
            10,
            3,
            "wind_speed",
            "wind_speed_2024.csv",
            "time,reading_value\n2024-05-01T00:10:00,3\n",
        ),
    ]


def dataset_collections() -> list[tuple]:
    coverages = [
        ("2021-03-01", "2024-01-09T23:59:59+08:00", ["a", "b", None, "d"]),
        ("2023", "2024", ["a"]),
        ("2024", "2023", []),
        ("n/a", "2024", ["a"]),
        (" 202", "2024", ["a"]),
        ("2023", None, ["a"]),
        ("2023", "2023", None),
        None,
    ]
    rows = [
        (collection_id, 1, "rainfall", coverage)
        for collection_id, coverage in enumerate(coverages)
    ]
    return [*rows, (20, 2, "humidity", ("2022-01-01", "2024-01-01", ["x", "y", "z"]))]


def build_page_body(entries, token=None) -> str:
    return json.dumps(
        {"code": 0, "data": {"readings": entries, "paginationToken": token}}
    )


def api_pages() -> list[tuple]:
    rng, rows, page_ids, fetch_ids = random.Random(3), [], count(1), count(1)
    today = date(2024, 1, 10)

    def add_fetch(network_id, endpoint, day, *pages):
        fetch_id = next(fetch_ids)
        for token, status, body in pages:
            fetched_at = datetime(2024, 1, 11) + rng.randrange(3) * HOUR
            rows.append(
                (
                    next(page_ids),
                    fetch_id,
                    network_id,
                    endpoint,
                    day,
                    token,
                    fetched_at,
                    status,
                    body,
                )
            )

    def generate_entries(variable, day, n_hours):
        return [
            {
                "timestamp": f"{ts.isoformat()}+08:00",
                "data": [
                    {
                        "stationId": code,
                        "value": generate_weather_value(rng, variable, ts),
                    }
                    for code in ("W1", "w1")
                ],
            }
            for ts in (
                datetime(day.year, day.month, day.day) + k * HOUR / 2
                for k in range(2 * n_hours)
            )
            if (variable, ts.day, ts.hour) != ("humidity", 10, 5)
        ]

    for network_id, day_offsets, n_hours in (
        (1, (0, 1, 2, 0), 24),
        (2, (0,), 9),
        (3, (4, 5), 12),
    ):
        for day in (today - timedelta(days_ago) for days_ago in day_offsets):
            for endpoint, variable in {
                **ENDPOINT_VARIABLES,
                "Rainfall": "rainfall",
            }.items():
                entries = generate_entries(variable, day, n_hours)
                first_body = build_page_body(entries[:9], "t")
                second_body = build_page_body(entries[8:], "")
                add_fetch(
                    network_id,
                    endpoint,
                    day,
                    (None, 200, first_body),
                    ("t", 200, second_body),
                )

    valid_entries = generate_entries("rainfall", today, 2)
    valid_timestamp = "2024-01-10T03:10:00"
    malformed_entries = [
        {"timestamp": "pending", "data": valid_entries[0]["data"]},
        {"timestamp": "2024-02-30T00:00:00", "data": valid_entries[0]["data"]},
        {"timestamp": "2024-01-10 03:00:00", "data": valid_entries[0]["data"]},
        {"timestamp": valid_timestamp, "data": []},
        {"timestamp": valid_timestamp},
        None,
        "text",
        {
            "timestamp": valid_timestamp,
            "data": [
                {"stationId": "W1", "value": v}
                for v in ("0.2", "NaN", True, None, 7, 8)
            ],
        },
        {
            "timestamp": valid_timestamp,
            "data": [None, 3, {"value": 1e2}, {"stationId": "W9", "value": [1]}],
        },
    ]
    add_fetch(1, "rainfall", today, (None, 200, build_page_body(malformed_entries)))
    add_fetch(
        1,
        "rainfall",
        today,
        (None, 200, build_page_body(valid_entries, "a")),
        ("a", 200, build_page_body(valid_entries)[:-20]),
    )
    cyclic_pages = ("a", 200, build_page_body(valid_entries, "b")), (
        "b",
        200,
        build_page_body([], "a"),
    )
    add_fetch(
        1,
        "rainfall",
        today,
        (None, 200, build_page_body(valid_entries, "a")),
        *cyclic_pages,
    )
    add_fetch(
        1,
        "rainfall",
        today,
        (None, 502, "<html>"),
        (None, 200, build_page_body(valid_entries, "a")),
        ("A", 200, build_page_body(valid_entries)),
    )
    add_fetch(
        1,
        "rainfall",
        today,
        ("a", 200, build_page_body(valid_entries)),
        ("", 200, build_page_body(valid_entries)),
    )
    for body in (
        build_page_body(valid_entries) + " x",
        build_page_body(valid_entries) + ",{}",
        build_page_body(valid_entries).replace('"', "'"),
        "",
        None,
    ):
        add_fetch(1, "rainfall", today, (None, 200, body))
    for body in ("[]", "null", '{"data": null}', '{"data": {"readings": null}}'):
        add_fetch(2, "rainfall", today, (None, 200, body))
    add_fetch(
        4, "rainfall", today - timedelta(2), (None, 200, build_page_body(valid_entries))
    )
    add_fetch(4, "uv-index", today, (None, None, None))
    add_fetch(5, "rainfall", today, (None, 429, build_page_body(valid_entries)))
    rows += rows[::7]
    rng.shuffle(rows)
    return rows


def model_outputs() -> list[tuple]:
    rng = random.Random(4)
    rows = []
    output_ids = count(1)
    for network_id, n_hours in ((1, 400), (4, 60), (7, 60), (1, 30)):
        for ts in hours(NEW_YEAR - (n_hours - 20) * HOUR, n_hours):
            for model in ("hurdle", "forest", "transformer", "seasonal", "Forest"):
                amount = (
                    rng.gauss(0.2, 0.3)
                    if rng.random() > 0.05
                    else rng.choice(NULL_AND_NON_FINITE_VALUES)
                )
                logit = rng.choice(
                    [rng.gauss(0, 2)] * 20
                    + [0.0, 750.0, -750.0, *NULL_AND_NON_FINITE_VALUES]
                )
                if (network_id, model) == (4, "Forest"):
                    amount = 0.0
                row = (
                    next(output_ids),
                    network_id,
                    model,
                    ts,
                    amount,
                    logit if model == "hurdle" else None,
                )
                rows += [row] * rng.choice([1] * 20 + [2])
    rng.shuffle(rows)
    return rows


def seasonal_models() -> list[tuple]:
    return [
        (1, 1, NEW_YEAR, 0.5, -0.7, -0.4, 0.1),
        (2, 1, NEW_YEAR, 0.3, -0.999, -0.5, 0.2),
        (3, 1, NEW_YEAR + HOUR, 0.3, math.nan, -0.5, 0.2),
        (4, 2, NEW_YEAR, 0.3, -0.5, -0.5, 0.2),
        (5, 3, NEW_YEAR - HOUR, -0.2, 0.0, 0.1, 0.0),
        (6, 3, NEW_YEAR, 0.2, 0.1, 0.1, -1.0),
        (7, 4, NEW_YEAR, 0.2, 3.0, 0.1, 1.0),
        (8, 5, NEW_YEAR, 0.2, 0.1, 0.1, 1.0),
        (9, 6, NEW_YEAR, None, 0.1, 0.1, 1.0),
    ]


def checkpoint_tensors() -> list[tuple]:
    return read_table_rows(
        Path(os.environ["TEST_DATA_DIR"]) / "sf0.001", "checkpoint_tensors"
    )
