"""Generate a small synthetic dataset covering the edge cases that the column types allow.

It includes widespread nulls, ties, duplicates, a hot key, NaN, 32-bit limits and malformed CSV lines.
"""

import random
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from stockloom.schema import BRONZE_COLUMNS, BRONZE_SCHEMA, EXPORT_HEADER, FEED_SCHEMA
from tests.helpers import make_arrow_table, make_feed_record

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)
NAN, INF = float("nan"), float("inf")

_FIRST_DAY = date(2023, 11, 20)
_EDGE_CASE_AMOUNTS = [
    None,
    NAN,
    INF,
    -INF,
    0.0,
    0.004,
    0.005,
    0.49,
    0.5,
    -2.5,
    1e8,
    99999999.99,
    1e300,
]

# Maps each column to (typical values, edge-case values).
_VALUE_POOLS = {
    "store_id": (
        ["S1", "S1", "S2", "S3", "S4", "S5", "S6"],
        [None, " ", " S1 ", "s1", "Š7", "S2\t"],
    ),
    "product_id": (
        ["P1", "P1", "P2", "P3", "P4"],
        [None, "", "P1  ", "p1", "🧸", "￥"],
    ),
    "category": (
        ["Toys", "toys", "CAFÉ & TEA"],
        [None, " ", "do-it  YOURSELF", 'a, 12" b', "é\xa0"],
    ),
    "region": (["East", "east ", "East", "mid-WEST"], [None, "", "HÖHE", "east\t"]),
    "inventory_level": (
        [0, 0, 1, 9, 10, 30, 50, 51, 400],
        [None, -1, -28, INT_MAX, INT_MIN],
    ),
    "units_sold": ([0, 1, 3, 10, 13, 28, 28, 70], [None, -1, -10, INT_MAX, INT_MIN]),
    "units_ordered": ([0, 5, 20, 300], [None, -12, INT_MAX]),
    "demand_forecast": ([0.4, 2.5, 9.5, 12.345, 28.0, 60.0], _EDGE_CASE_AMOUNTS),
    "price": ([1.0, 1.005, 2.5, 19.495, 19.5, 20.0], _EDGE_CASE_AMOUNTS),
    "discount": ([0, 0, 10, 33], [None, 100, 110, -5, INT_MAX, INT_MIN]),
    "weather_condition": (["Clear", "Rain "], [None, "", "雨", 'so "wet", ' * 400]),
    "holiday_promotion": ([0, 0, 1], [None, 2, -1]),
    "competitor_pricing": ([1.0, 2.49, 19.49, 25.0], _EDGE_CASE_AMOUNTS),
    "seasonality": (["Winter", "Winter", " Spring"], [None, "winter", " "]),
}

# Deliberately malformed or unusually formatted CSV fields.
EDGE_CASE_FIELDS = (
    *(
        "",
        '""',
        " ",
        '" "',
        "+7",
        "-0",
        "007",
        " 7",
        "7 ",
        '"7"',
        "7.0",
        "7.",
        ".5",
        ".",
        "-",
    ),
    *(
        "1e3",
        "1E-2",
        "1e",
        "1e999",
        "NaN",
        "Infinity",
        "0x10",
        "7d",
        "1_0",
        "٣",
        "$1",
        '"7,49"',
    ),
    *(
        "2147483647",
        "2147483648",
        "-2147483648",
        "9223372036854775807",
        "9223372036854775808",
    ),
    *(
        "2024-02-29",
        "2023-02-29",
        "2024-1-5",
        "31.01.2024",
        "0000-01-01",
        "2024-01-05T00",
    ),
    *(
        '"open',
        'in"side',
        '"a"b',
        '"a""b"',
        '""""',
        '"""',
        ' "a,b"',
        '"a" ',
        "a,b",
        "#",
        "\\",
    ),
    *(
        '"\\"',
        '\\"',
        "null",
        "\t",
        "\xa0",
        "é",
        "\x00",
        '"a"",""b"',
        'a""',
        "\u2028",
        "\ufeff",
    ),
)


def make_edge_case_observations(count, seed=0):
    rng = random.Random(seed)

    def sample_value(typical_values, edge_case_values):
        return rng.choice(edge_case_values if rng.random() < 0.06 else typical_values)

    dates = [
        _FIRST_DAY + timedelta(days=offset)
        for offset in range(0, 160, 3)
        if not 70 < offset < 105
    ]
    edge_dates = [None, None, date.min, date(1582, 10, 10)]
    return [
        {
            "obs_date": sample_value(dates, edge_dates),
            **{name: sample_value(*pool) for name, pool in _VALUE_POOLS.items()},
        }
        for _ in range(count)
    ]


def make_edge_case_records(count, seed=1):
    """Generate feed records with tied receipt timestamps, corrections and duplicate deliveries."""
    rng = random.Random(seed)
    rows = make_edge_case_observations(count, seed)
    records = [
        make_feed_record(n, hour=rng.randrange(40) * 20, **row)
        for n, row in enumerate(rows)
    ]
    return records + rng.sample(records, count // 5)


def _format_csv_field(value):
    text = "" if value is None else str(value)
    return '"' + text.replace('"', '""') + '"' if '"' in text or "," in text else text


def make_edge_case_lines(count, seed=2):
    rng = random.Random(seed)
    lines = [
        EXPORT_HEADER,
        "",
        "   ",
        "\t",
        EXPORT_HEADER.lower(),
        "," * 14,
        "," * 15,
        '"',
    ]
    for row in make_edge_case_observations(count, seed):
        fields = [_format_csv_field(row[name]) for name in BRONZE_COLUMNS]
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_FIELDS)
        lines.append(",".join(fields[: rng.choice([15] * 30 + [3, 14])]))
    return lines + lines[:40]


def _make_selections(count, seed=3):
    rng = random.Random(seed)
    dates = [
        None,
        *(_FIRST_DAY + timedelta(days=offset) for offset in (-9, 0, 30, 31, 80, 159)),
    ]
    return [
        {
            "selection_id": selection_id,
            "store_id": rng.choice([None, None, "S1", "S2", "", "S99"]),
            "region": rng.choice([None, None, "East", "east", "Mid-west"]),
            "category": rng.choice([None, None, "Toys", "Café & Tea", ""]),
            "date_from": rng.choice(dates),
            "date_to": rng.choice(dates),
        }
        for selection_id in range(count)
    ]


def write_tables(data_dir, observations=(), records=(), lines=(), selections=()):
    """Write Parquet tables to ``data_dir`` and return its path. ``lines`` holds (file name, text) pairs."""
    line_rows = [
        {"line_id": i, "file_name": file_name, "line_no": i + 1, "line_text": text}
        for i, (file_name, text) in enumerate(lines)
    ]
    string = pa.string()
    int64 = pa.int64()
    date32 = pa.date32()
    line_schema = {
        "line_id": int64,
        "file_name": string,
        "line_no": int64,
        "line_text": string,
    }
    filter_fields = {
        "store_id": string,
        "region": string,
        "category": string,
        "date_from": date32,
        "date_to": date32,
    }
    tables = {
        "raw_inventory": make_arrow_table(observations, BRONZE_SCHEMA),
        "inventory_feed": make_arrow_table(records, FEED_SCHEMA),
        "landing_lines": pa.Table.from_pylist(line_rows, pa.schema(line_schema)),
        "slicer_selections": pa.Table.from_pylist(
            list(selections), pa.schema({"selection_id": int64, **filter_fields})
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def write_edge_case_tables(data_dir):
    observations = make_edge_case_observations(2000)
    hot_key_row = observations[0] | {"store_id": "S1", "product_id": "P1", "price": 3.0}
    file_names = ["a.csv", "_b c+d%20.csv", "e/f=é.csv"]
    lines = [
        (file_names[i % 3], text) for i, text in enumerate(make_edge_case_lines(900))
    ]
    return write_tables(
        data_dir,
        observations=observations + observations[:150] + [hot_key_row] * 1000,
        records=make_edge_case_records(500),
        lines=[*lines, ("header_only.csv", EXPORT_HEADER)],
        selections=_make_selections(200),
    )
