"""A small snapshot of edge-case rows. All data, including the malformed text, is synthetic."""

import json
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from meterledger.sources.snapshot import TABLES
from tests.helpers import INF, NAN, at, day

NON_BMP_CHAR = chr(0x1F3E0)
NO_BREAK_SPACE = chr(0xA0)

CODES = ["A", "A", "B", "C", " B", "a", "", " ", None]
LOCATIONS = [
    "North",
    "North",
    "South",
    "north",
    "North ",
    "",
    NON_BMP_CHAR * 50,
    NON_BMP_CHAR * 51,
    None,
]
NAMES = ["Hall", "School", "school", NON_BMP_CHAR, "x" * 101, "", None]
TYPES = ["Electricity"] * 3 + ["Heat"] * 3 + ["Water", "heat", "Heat ", None]
VALUES = [
    0.0,
    1.0,
    1.0,
    2.675,
    -2.675,
    1.005,
    12.34,
    12.34000015258789,
    99.995,
    NAN,
    INF,
    -INF,
    None,
]
LISTED_CODES = CODES + [
    "A,B",
    "A, B ja C",
    "A,",
    "A,A",
    "A JA B",
    "A,ja B",
    "B ja C,D",
    "a&b=c*~ ä",
]
LISTED_CODES += [f"\tA{NO_BREAK_SPACE}", " ja ", "y" * 101]
INVALID_TIMESTAMPS = [
    "20.03.2024",
    "2024-02-30",
    "",
    None,
    "1970-01-01",
    "2042-01-01T00:00",
    "2024-3-5",
    "2024",
]
INVALID_BODIES = [
    "[]",
    " [ ] ",
    "",
    None,
    "<html>",
    '{"error": "x"}',
    '[{"value": 1}',
    "[1, null]",
    "[] x",
]


def write_snapshot(folder: Path, tables: dict[str, list[tuple]]) -> str:
    for name, schema in TABLES.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def generate_properties(codes: list, count: int) -> list[tuple]:
        return [tuple(map(rng.choice, (codes, LOCATIONS, NAMES))) for _ in range(count)]

    return {
        "property_files": _files(rng, generate_properties(LISTED_CODES, 30)),
        "raw_properties": generate_properties(LISTED_CODES, 60),
        "stored_properties": generate_properties(CODES, 25)
        + [("A", "North", "Hall"), ("Z", "Silent", None)],
        "chosen_properties": generate_properties(CODES, 8)
        + [("A", "North", "Hall")] * 2,
        "api_responses": _generate_responses(rng),
        "api_records": _generate_records(rng),
        "stored_readings": _generate_readings(rng),
        "history_responses": _generate_response_history(rng),
    }


def _generate_response_history(rng: random.Random) -> list[tuple]:
    """Generate responses with overlapping date ranges that may not cover the dates of their records."""
    start_days = [rng.randint(5, 28) for _ in range(250)]
    return [
        (*row[:3], day(n), day(n + rng.randint(0, 14)), *row[5:])
        for row, n in zip(_generate_responses(rng), start_days)
    ]


def _files(rng: random.Random, properties: list[tuple]) -> list[tuple]:
    records = [
        {
            "propertyName": name,
            "extra": {"a": [1]},
            "propertyCode": code,
            "locationName": location,
        }
        for code, location, name in properties
    ]
    valid_json = json.dumps(records[:20], indent=2)
    texts = [
        valid_json,
        valid_json,
        valid_json[:-40],
        json.dumps(records[20:], indent="\t").replace("\n", "\r\n"),
    ]
    texts += [
        json.dumps(rng.choice(records)),
        "{}",
        "[{}]",
        "[]",
        "",
        "<html>",
        "[1]",
        "null",
    ]
    return [(file_id, f"{file_id}.json", text) for file_id, text in enumerate(texts)]


def _generate_timestamp(rng: random.Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(INVALID_TIMESTAMPS)
    return f"{day(rng.randint(20, 27))}" + rng.choice(
        ["", "T00:00:00", " 23:59:59Z", "T00:30:00+02:00"]
    )


def _generate_responses(rng: random.Random) -> list[tuple]:
    def generate_body() -> str | None:
        if rng.random() < 0.3:
            return rng.choice(INVALID_BODIES)
        items = [
            {
                "timestamp": _generate_timestamp(rng),
                "reportingGroup": rng.choice(TYPES),
                "locationName": rng.choice(LOCATIONS),
                "value": rng.choice(
                    [1, 1.0, 2.675, -0.004, 12.34, 1e3, None, "n/a", "1.5", [1], True]
                ),
                "unit": "kWh",
            }
            for _ in range(rng.randint(1, 6))
        ]
        items = [
            {key: value for key, value in item.items() if rng.random() > 0.05}
            for item in items
        ]
        return json.dumps(items + rng.choice([[], [], items[:1], [7, items[0]]]))

    rows = []
    for response_id in rng.sample(range(1000), 250):
        end_day = rng.choice([27, 31, 31])
        status = rng.choice([200] * 6 + [206, 404, 429, 500, 503, None])
        request = (
            rng.choice(CODES[:-1] + ["Gone"]),
            rng.choice(TYPES[:-1]),
            day(end_day - 14),
            day(end_day),
        )
        fetched_at = at(end_day, 0, rng.randint(-12, 12) * 5, 0, rng.choice([0, 0, 1]))
        rows.append(
            (
                response_id,
                *request,
                fetched_at,
                status,
                generate_body(),
                None if status else "timeout",
            )
        )
    return rows


def _generate_records(rng: random.Random) -> list[tuple]:
    rows = [
        (
            record_id,
            rng.choice(["A", "A", "A", "B", ""]),
            at(rng.choice([24, 25, 30]), rng.choice([0, 23]), 59, rng.randint(0, 2)),
            _generate_timestamp(rng),
            rng.choice(TYPES),
            rng.choice(["North"] * 12 + LOCATIONS + ["z" * 101]),
            rng.choice(VALUES),
            rng.choice(["kWh", "kWh", "KWH", "MWh", " wh", "m3", "L", None]),
        )
        for record_id in rng.sample(range(5000), 900)
    ]
    return rows + rng.choices(rows, k=100)


def _generate_readings(rng: random.Random) -> list[tuple]:
    rows = []
    for meter in [
        ("A", "North", "Heat"),
        ("A", "North", "Electricity"),
        ("B", "North", "Heat"),
    ]:
        meter_rng = random.Random(meter[2])
        recorded_date, value = date(2022, 12, 1), 10.0
        while recorded_date <= date(2024, 4, 3):
            value = meter_rng.choices(
                [value, round(meter_rng.uniform(5, 15), 2), 0.0, 90.0, -1.0],
                [12, 8, 1, 1, 1],
            )[0]
            rows.append((meter[0], meter[1], recorded_date, meter[2], value))
            recorded_date += timedelta(
                days=meter_rng.choices([1, 2, 15, 16, 70], [200, 8, 1, 1, 0.3])[0]
            )
    dates = [day(n) for n in range(-2, 28)] + [
        date(1969, 12, 31),
        date(2042, 1, 1),
        None,
    ]
    rows += [
        tuple(map(rng.choice, (CODES, LOCATIONS, dates, TYPES, VALUES)))
        for _ in range(1500)
    ]
    return rows + rng.choices(rows, k=200)
