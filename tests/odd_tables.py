"""Small input tables of edge-case rows: boundary values, ties, missing values, hot keys and malformed response bodies.

All of the data, including the API key and the corrupted text, is synthetic.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from skyledger import schema
from tests import rows
from tests.rows import ABSENT, BASE_EPOCH_SECONDS

SCHEMAS = {
    "observations": schema.OBSERVATION_SCHEMA,
    "poll_responses": schema.RESPONSE_SCHEMA,
    "parsed_readings": schema.READING_SCHEMA,
    "poll_locations": schema.LOCATION_SCHEMA,
    "poll_runs": schema.RUN_SCHEMA,
}
NAMES = [
    "Åby",
    "Åby",
    "ÅBY ",
    " åby",
    "",
    " ",
    'Old, "Town"',
    "a\\b",
    "two\r\nlines\n",
    "#1",
    "Ｚ",
    "𠁠",
    "x" * 400,
]
EDGE_POSITIONS = [
    (90.0, 0.0),
    (90.0, 77.0),
    (89.9995, -120.0),
    (89.8, 10.0),
    (-90.0, 0.0),
    (10.0, 180.0),
    (10.0, -180.0),
    (10.0005, 179.9993),
    (10.1, -179.9),
    (0.0, 0.0),
    (-0.0005, -0.0005),
    (-0.5, -10.0),
]
TIME_STEPS_SECONDS = [
    1,
    600,
    21_600,
    43_200,
    43_200,
    43_200,
    43_217,
    64_800,
    64_801,
    86_400,
    86_401,
    108_000,
]
NOT_JSON = [
    None,
    "",
    " ",
    "<html>",
    '{"coord":',
    "404 Not Found",
    "{} trailing",
    "{}{}",
    "1,2",
]
MALFORMED_BODIES = [*NOT_JSON, "null", "[]", '"x"', "7"]
INVALID_SECTIONS = [
    ("weather", []),
    ("weather", {}),
    ("weather", [None]),
    ("wind", []),
    ("rain", None),
    ("sys", "{}"),
]


def _generate_positions(rng: random.Random) -> list[tuple[float, float]]:
    drifting = [(45.0 + step * 0.00099, 7.0) for step in range(12)]
    clustered = [
        (round(50 + rng.random() * 0.012, 6), round(8 + rng.random() * 0.02, 6))
        for _ in range(60)
    ]
    return EDGE_POSITIONS + drifting + clustered


def _generate_values(
    rng: random.Random, city_name: str, temp: float, special_doubles: list
) -> dict:
    values = {
        "city_name": city_name if rng.random() < 0.9 else rng.choice([*NAMES, None]),
        "temp": temp,
        "temp_min": temp - rng.choice([1] * 30 + [-3]),
        "temp_max": temp + 1,
        "pressure": rng.choice(
            [850, 1100, 849, *range(996, 1024, 4), *range(996, 1024, 4)]
        ),
        "humidity": rng.randint(0, 101),
        "visibility": rng.choice([10_000] * 12 + [0, 300, 100_000, -1]),
        "wind_speed": rng.choice(
            [0.0, 0.49, 0.5, 120.0, *(round(rng.random() * 20, 2) for _ in range(8))]
        ),
        "wind_deg": rng.choice(
            [0, 11, 12, 348, 349, 360, *(rng.randint(0, 370) for _ in range(6))]
        ),
        "rain_1h": rng.choice([0.0] * 24 + [0.1, 2.5] * 4 + [400.0, 400.5, -1.0]),
        "clouds_all": 75 if city_name == "" else rng.randint(0, 100),
        "country": rng.choice(["AA"] * 8 + ["BB", ""]),
        "timezone": rng.choice([0, -34_200, 45_900, 86_400]),
    }
    for column in rng.sample(schema.UPDATABLE_COLUMNS, rng.choice([0] * 8 + [1, 1, 3])):
        values[column] = (
            rng.choice(special_doubles)
            if schema.FIELDS_BY_NAME[column].type == schema.DOUBLE
            else None
        )
    return values


def _generate_observations(rng: random.Random, positions: list) -> list[dict]:
    observations = []
    for index, (latitude, longitude) in enumerate(positions):
        city_name = NAMES[index % len(NAMES)]
        temp = rng.choice([273.15, 290.0, 303.15])
        series_length = {0: 1500, 4: 500, 5: 150}.get(index, rng.randint(1, 25))
        dt = {0: BASE_EPOCH_SECONDS - 500 * 86_400, 1: 0}.get(index, BASE_EPOCH_SECONDS)
        for _ in range(series_length):
            temp = round(
                temp + rng.choice([0, 0, 0, 0, rng.gauss(0, 4) + (288 - temp) / 20]), 2
            )
            spike = rng.choice([0] * 25 + [15, -15.01, 20])
            values = _generate_values(
                rng, city_name, temp + spike, [None, math.nan, math.inf, -math.inf]
            )
            daylight = rng.choice(
                [
                    (dt, dt + 40_000),
                    (dt - 40_000, dt),
                    (dt + 5, dt + 9),
                    (0, 0),
                    (dt, dt),
                ]
            )
            sun_times = {"sunrise": max(daylight[0], 0), "sunset": daylight[1]}
            observations.append(
                rows.make_observation(
                    latitude=latitude, longitude=longitude, dt=dt, **sun_times | values
                )
            )
            dt += rng.choice(TIME_STEPS_SECONDS + [200 * 86_400] * 4 * (index == 1))
    return observations


def _generate_readings(rng: random.Random, observations: list[dict]) -> list[dict]:
    readings, seq = [], -50
    for _ in range(900):
        seq += rng.choice([1, 1, 7, 10**9])
        base = (
            observations[0]
            if rng.random() < 1 / 3
            else rng.choice(observations[-150:] + observations[900:960])
        )
        key = {name: base[name] for name in schema.KEY}
        if base is not observations[0] and rng.random() < 0.5:
            key["dt"] = rng.choice(
                [key["dt"] + rng.choice(TIME_STEPS_SECONDS)] * 30 + [4_102_444_799]
            )
        if rng.random() < 0.02:
            key[rng.choice(schema.KEY)] = None
        updates = (
            _generate_values(rng, rng.choice(NAMES), 280.0, [None, math.nan, math.inf])
            if rng.random() < 0.5
            else {}
        )
        metadata = {
            "batch_id": rng.randint(1, 4),
            "received_at": datetime(2024, 3, 1) + timedelta(hours=rng.random() * 99),
        }
        readings += [
            rows.make_reading(seq, **base | updates | key | metadata)
        ] * rng.choice([1] * 9 + [3])
    return readings


def _generate_body(rng: random.Random, observation: dict) -> str | None:
    values = {name: observation[name] for name in schema.KEY} | _generate_values(
        rng, rng.choice(NAMES), 281.5, [None]
    )
    values["dt"] += rng.choice([0, 0, 43_200])
    for column in rng.sample(list(schema.FIELDS_BY_NAME), rng.choice([0, 0, 1, 2])):
        values[column] = rng.choice([ABSENT, None])
    if rng.random() < 0.15:
        values[rng.choice(["temp", "humidity", "rain_1h", "cod"])] = rng.choice(
            ["77", "n/a", "", "72F", "NaN"]
        )
    payload = rows.make_document(**values)
    edge_case_conditions = [None, {"main": "Rain"}, {"main": ""}, {"main": 5}, "Fog"]
    payload["weather"] += rng.choice([[], [], [{"main": "Mist"}], edge_case_conditions])
    payload |= rng.choice(
        [
            {},
            {},
            {"Name": "x"},
            {"a.b": [[1e-7, {'q"1': [True, None]}], -2], "": {"1": "\\"}},
        ]
    )
    if rng.random() < 0.2:
        del payload["rain"]
    json_options = {
        "indent": rng.choice([None, 1]),
        "ensure_ascii": rng.random() < 0.5,
        "sort_keys": rng.random() < 0.5,
    }
    return json.dumps(payload, **json_options)


def _generate_responses(rng: random.Random, observations: list[dict]) -> list[dict]:
    responses = []
    for index in range(900):
        run_id = 1 + index // 60
        # Runs 7 and 8 overlap in their sequence numbers.
        run_id = rng.choice([7, 8]) if run_id in (7, 8) else run_id
        place_id = 3 if rng.random() < 1 / 3 else rng.choice([*range(3, 60, 3), 999])
        fetched_at = datetime(2024, 3, 30) + timedelta(
            hours=12 * run_id, minutes=rng.choice([0, 0, 5, 7.51, 10])
        )
        columns = {"body": _generate_body(rng, rng.choice(observations[-200:]))}
        failure_draw = rng.random() * (0.35 if place_id in (6, 9) else 1)
        if failure_draw < 0.08:
            error = rng.choice(
                [
                    "",
                    "reset",
                    "GET /x?appid=made-up&lat=1\nagain appid=made-up now appid=",
                ]
            )
            columns = {"http_status": None, "body": None, "error": error}
        elif failure_draw < 0.24:
            columns["http_status"] = rng.choice([None, 399, 400, 404, 429, 500, 503])
        elif failure_draw < 0.3:
            columns["body"] = rng.choice(
                MALFORMED_BODIES if run_id % 5 == 0 else NOT_JSON
            )
        elif failure_draw < 0.4 and run_id % 5 == 0:
            columns["body"] = json.dumps(
                rows.make_document() | dict([rng.choice(INVALID_SECTIONS)])
            )
        responses.append(
            rows.make_response(
                index * 3,
                run_id=run_id,
                place_id=place_id,
                fetched_at=fetched_at,
                **columns,
            )
        )
    return responses


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate shuffled rows for all five tables, keyed by table name."""
    rng = random.Random(seed)
    positions = _generate_positions(rng)
    observations = _generate_observations(rng, positions)
    invalid_positions = [
        (None, 1.0),
        (1.0, math.nan),
        (math.inf, 0.0),
        (90.1, 0.0),
        (90.1, 0.0),
        (0.0, -180.5),
    ]
    poll_positions = (
        positions
        + [positions[-1]] * 40
        + invalid_positions
        + [(-0.0, 0.0), (-1e-7, 1e-6)]
    )
    rng.shuffle(poll_positions)
    start = datetime(2024, 4, 7, 2, 30)
    tables = {
        "observations": observations,
        "parsed_readings": _generate_readings(rng, observations),
        "poll_responses": _generate_responses(rng, observations),
        "poll_locations": [
            {
                "place_id": index * 3 - 6,
                "city": rng.choice([*NAMES, None]),
                "lat": lat,
                "lon": lon,
            }
            for index, (lat, lon) in enumerate(poll_positions)
        ],
        "poll_runs": [
            {
                "run_id": run_id,
                "scheduled_at": rng.choice([start] * 4 + [None]),
                "started_at": rng.choice(
                    [start + timedelta(seconds=rng.uniform(-5, 9000))] * 4 + [None]
                ),
                "units": rng.choice(["standard", "metric", "Metric", None]),
            }
            for run_id in (0, *range(2, 15), 20)
        ],
    }
    for table in tables.values():
        rng.shuffle(table)
    return tables


def write(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, table_schema in SCHEMAS.items():
        pq.write_table(
            rows.make_arrow_table(tables.get(name, []), table_schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
