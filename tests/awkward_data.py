"""A small edge-case dataset with nulls, ties, duplicates, boundary values and malformed input.

All data, including the corrupt messages and files, is synthetic.
"""

import csv
import io
import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from loamwatch.schemas import MEASURES, PH, SOIL_TEMP, WIRE_SCHEMA
from tests.builders import START_TIME, as_sent, at, message, reading, site, write_tables

LOCATION_REGISTRY = [
    site("busy", "Tomato", 30.00, 31.00),
    site("busy", "Pepper", 10.00, 10.00),
    site("north", "Tomato", 30.04, 31.00),
    site("North", "tomato", 30.08, 31.00),
    site("Café", None, 30.16, 31.01),
    site('a,"b"/c\\', "Pepper", -16.00, 179.99),
    site("حقل", "Pepper", -16.00, -179.99),
    site("x" * 320, "Melon", 89.99, 0.0),
    site("\U0001f331", "Melon", 89.99, 180.0),
    site("Ａ", "Melon", 95.0, 31.0),
    site("", "", None, None),
    site("42", "Pepper", 0.0, 0.0),
    site(None, "Tomato", 30.0, 31.0),
    site("silent", "Cucumber", 0.0, 0.0),
]
LOCATION_NAMES = [entry["location_name"] for entry in LOCATION_REGISTRY[2:-1]] + [
    "north ",
    "Café",
]

# For each measure: its typical range, and edge values at or beyond a rule's thresholds.
_MEASURES = {
    "temp": (15, 45, [-127.0, -20.0, -10.0, 0.0, 2.675, 35.0, 40.0, 60.0, 60.01]),
    "air": (15, 45, [-10.0, 2.665, 40.0, 50.0, 130.0]),
    "hum": (15, 55, [10.0, 30.0, 40.0, 90.0, 100.0, 100.5]),
    "air_hum": (30, 90, [-1.0, 0.0, 100.0]),
    "ph": (4, 9, [-0.005, 0.0, 3.0, 6.0, 7.5, 8.0, 9.0, 14.0, 25.5]),
    "salt": (0, 8, [2.0, 4.0]),
    "light": (0, 90_000, [0.0, 1.2345e9]),
    "water": (10, 95, [19.99, 20.0, 85.0]),
}
# Start times of reading sequences: before midnight, before a Thursday, in the hour skipped by
# North American daylight saving time, and after a device clock reset.
_RUN_STARTS = [
    datetime(2025, 8, 18, 23, 40),
    datetime(2025, 8, 19, 14, 20),
    datetime(2025, 8, 20, 23, 50),
    datetime(2025, 9, 9, 17, 30),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 1, 1),
]
_GAP_SECONDS = [0, 0.25, 5, 5, 60, 120, 900, 900.001]

_MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "12",
    "{}",
    '[{"timestamp": "2025-08-18T00:00:00"}]',
    '{"timestamp": "2025-08-18T00:00:00", "location": "nor',
    '{"timestamp": "2025-08-18T00:00:00"} trailing',
    '{"timestamp": null}',
    '{"timestamp": 1755475200}',
    '{"timestamp": "2025-02-30T00:00:00"}',
    '{"timestamp": "2025-08-18 00:00:00"}',
    '{"timestamp": "2025-08-18T00:00:00Z"}',
]
_SCHEMA_VIOLATIONS = [
    {SOIL_TEMP: "23.5"},
    {PH: "ERR"},
    {"is_error": 1},
    {"location": 42},
    {"extra": [{}]},
]


def write_edge_case_tables(data_dir: Path) -> str:
    """Write all input tables to ``data_dir``. The output is deterministic."""
    rng = Random(7)
    readings = _generate_readings(rng)
    batches = [readings[start : start + 25] for start in range(0, 300, 20)]
    return write_tables(
        data_dir,
        sensor_readings=readings,
        sensor_messages=_generate_messages(_generate_readings(rng), rng),
        farm_locations=LOCATION_REGISTRY,
        csv_exports=_make_file_rows(
            [_render_csv(batch, rng) for batch in batches] + ["", _render_csv([], rng)]
        ),
        json_exports=_make_file_rows(
            [_render_json(batch, rng) for batch in batches]
            + ["", "[]", "{}", "[1, {}]"]
        ),
        kpi_emissions=_generate_emissions(rng),
        inspections=_generate_inspections(len(readings), rng),
    )


def _generate_readings(rng: Random) -> list[dict]:
    rows = []
    for start in _RUN_STARTS:
        rows += _generate_reading_sequence("busy", start, 60, [0, 0.25, 5, 5, 30], rng)
        for location in rng.sample(LOCATION_NAMES, 9):
            rows += _generate_reading_sequence(
                location, start, rng.choice([1, 2, 16, 30]), _GAP_SECONDS, rng
            )
    rows += [reading(None, location) for location in ("north", "no clock", None)]
    rows += rng.sample(rows, 40)
    delay_seconds = [-90, 0, 0, 1, 3600, 3601, 200_000]
    return [
        row
        | {
            "received_at": row["received_at"]
            + timedelta(seconds=rng.choice(delay_seconds))
        }
        for row in rows
    ]


def _generate_reading_sequence(
    location: str | None, event_ts: datetime, count: int, gap_seconds: list, rng: Random
) -> list[dict]:
    baselines = {
        alias: rng.uniform(low, high) for alias, (low, high, _) in _MEASURES.items()
    }
    noise_stddev = rng.choice([0, 1, 1])
    missing_measure = rng.choice([None, None, "temp", "ph"])

    def sample_measure(alias: str) -> float | None:
        if alias == missing_measure or rng.random() < 0.05:
            return None
        if rng.random() < (0.4 if alias == "water" else 0.08):
            return rng.choice(_MEASURES[alias][2])
        return round(baselines[alias] + rng.gauss(0, noise_stddev), 2)

    rows = []
    for _ in range(count):
        is_error = rng.choice([None, True, False, False, False])
        measures = {alias: sample_measure(alias) for alias in _MEASURES}
        rows.append(
            reading(
                (event_ts - START_TIME) / timedelta(minutes=1),
                location,
                is_error,
                **measures,
            )
        )
        event_ts += timedelta(seconds=rng.choice(gap_seconds))
    return rows


def _generate_messages(readings: list[dict], rng: Random) -> list[dict]:
    rows = [message(row) for row in readings]
    for row in rng.sample(readings, 50):
        invalid_payload = dict(
            reversed((as_sent(row) | rng.choice(_SCHEMA_VIOLATIONS)).items())
        )
        rows.append(
            message(row)
            | {"payload": json.dumps(invalid_payload, indent=1, ensure_ascii=False)}
        )
    rows += [
        {"received_at": at(5), "payload": payload}
        for payload in _MALFORMED_PAYLOADS * 2
    ]
    rng.shuffle(rows)
    return rows


def _make_file_rows(contents: list[str]) -> list[dict]:
    return [{"file_name": "same/name", "content": content} for content in contents]


def _render_csv(readings: list[dict], rng: Random) -> str:
    header = [name for name in WIRE_SCHEMA.names if name not in ("daytime", "is_error")]
    columns = rng.choice([header, WIRE_SCHEMA.names])
    null_value = rng.choice(["", "n/a", "nan"])
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
    writer.writerow(header)
    for record in map(as_sent, readings):
        record |= {name: null_value for name in MEASURES if record[name] is None}
        row = [record[name] for name in columns]
        writer.writerows([row, *rng.choice([[], [], [], [[]], [row], [row[:9]]])])
    return buffer.getvalue()


def _render_json(readings: list[dict], rng: Random) -> str:
    records = [as_sent(row) for row in readings]
    if rng.random() < 0.3:
        records = [
            record | {name: str(record[name]) for name in MEASURES}
            for record in records
        ]
    text = json.dumps(records, indent=2)
    return text[:-20] if rng.random() < 0.2 else text


def _generate_emissions(rng: Random) -> list[dict]:
    rows = [
        {
            "batch_id": batch_id,
            "window_start": START_TIME + timedelta(day),
            "window_end": START_TIME + timedelta(day + 1),
            "location": location,
            "avg_env_health_score_day": rng.choice(
                [None, 12.5, 40.0, 59.9999999, 60.0, 80.0]
            ),
            "pct_time_dry": rng.random(),
            "anomaly_count_day": 1,
            "error_count_day": 0,
            "records_day": batch_id + 1,
        }
        for location in LOCATION_NAMES
        for day in rng.sample(range(-7, 2), 7)
        for batch_id in rng.sample(range(50), rng.randint(1, 3))
    ]
    return rows + rng.sample(rows, 20)


def _generate_inspections(num_readings: int, rng: Random) -> list[dict]:
    return [
        {
            "reading_id": rng.choice(
                [None, 1, rng.randint(1, num_readings + 50)] + [reading_id] * 3
            ),
            "is_anomaly": rng.choice([None, True, False, False]),
            "health_rating": rng.choice([None, *[rng.uniform(20, 100)] * 5]),
        }
        for reading_id in range(1, num_readings, 2)
    ]
