"""Generators for a small synthetic dataset with frequent duplicate keys and edge-case values."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tallyhouse.sources import schemas
from tests.support import to_arrow_table, to_csv_line, make_sale

_EDGE_CASE_LABELS = [
    None,
    "",
    "  ",
    " home",
    "HOME\t",
    "décor",
    "дом",
    "\U0001f600",
    "～",
]
_EDGE_CASE_DATES = [
    None,
    "",
    "soon",
    "2020-02-30 09:00:00",
    "2020-01-05T09:00:00",
    "2020-03-08 02:30:00",
]
_EDGE_CASE_NUMBERS = [None, 0.0, -1.5, 1.0, 400.0, math.nan, math.inf, -math.inf]
_EDGE_CASE_TEXTS = [
    None,
    "",
    " 7 ",
    "+3",
    "2.0",
    "1e2",
    "1e999",
    "NaN",
    "12.5f",
    ".5",
    "9" * 20,
    "\t1",
]

LOADED_MONTHS = ["2019-03", "2019-12", "2020-01", "2020-03"]
LATER_MONTHS = ["2020-01", "2020-02", "2020-04"]


def generate_edge_case_sales(
    rng: Random, count: int, months: list[str], invoices: int = 60
) -> list[dict]:
    """Generate sales records with low-cardinality keys, including some exact duplicates."""

    def sample_value(typical_values: list, edge_cases: list):
        return rng.choice(edge_cases if rng.random() < 0.1 else typical_values)

    def generate_record() -> dict:
        date = f"{rng.choice(months)}-{rng.choice(['01', '08', '28'])}"
        return make_sale(
            sample_value([f"A{rng.randrange(invoices)}"], [None, "", "a1", "A1 "]),
            sample_value([f"S{rng.randrange(8)}"], [None, "", "s1"]),
            sample_value([f"{date} 00:00:00", f"{date} 23:59:00"], _EDGE_CASE_DATES),
            description=sample_value(
                [f"Mug {rng.randrange(4000)}"], [*_EDGE_CASE_LABELS, '12", "big"\\']
            ),
            quantity=sample_value([1, 2, 3, -1], [None, 0, 10**9]),
            unitprice=sample_value([0.335, 1.005, 2.5], _EDGE_CASE_NUMBERS),
            customerid=sample_value([float(rng.randrange(12))], [None, math.nan, 0.5]),
            discount=sample_value([0.0, 0.2, 0.5], _EDGE_CASE_NUMBERS),
            shippingcost=sample_value([0.0, 2.25, 4.995], _EDGE_CASE_NUMBERS),
            country=sample_value(["France", "Peru"], _EDGE_CASE_LABELS),
            category=sample_value(["Home", "Toys"], _EDGE_CASE_LABELS),
            saleschannel=sample_value(["Online", "Shop"], _EDGE_CASE_LABELS),
            returnstatus=sample_value(
                ["Not Returned", " returned "], [None, "Returned\t"]
            ),
            orderpriority=sample_value(["Low"], _EDGE_CASE_LABELS),
        )

    records = [generate_record() for _ in range(count)]
    return records + rng.choices(records, k=count // 10)


def generate_edge_case_deliveries(rng: Random, count: int) -> list[dict]:
    """Generate edge-case records with a few `landed_at` times, one before the initial build."""
    arrival_times = [
        datetime(2022, month, 3, hour, tzinfo=UTC)
        for month in (3, 5)
        for hour in (1, 23)
    ]
    records = generate_edge_case_sales(
        rng, count, LATER_MONTHS, invoices=count // 4 + 1
    )
    return [record | {"landed_at": rng.choice(arrival_times)} for record in records]


def write_dataset(output_dir: Path, size: int, seed: int = 7) -> str:
    """Write all tables of a dataset with about `size` landing records; 0 writes empty tables."""
    rng = Random(seed)
    v2_records = [
        record
        | {"quantity": rng.choice([0.5, -2.5, 3.0, None, math.nan]), "couponcode": " x"}
        for record in generate_edge_case_sales(rng, size // 3, LATER_MONTHS)
    ]
    untyped_records = [
        record
        | {name: rng.choice(_EDGE_CASE_TEXTS) for name in schemas.LANDING_NUMERIC_TYPES}
        for record in generate_edge_case_sales(rng, size // 3, LOADED_MONTHS)
    ]
    csv_lines = [
        to_csv_line(record)
        for record in generate_edge_case_sales(rng, size // 2, LATER_MONTHS)
    ]
    for line in csv_lines[:3]:
        csv_lines += ["", line[:20], f'"{line}', f"{line}\nx"]
    tables = {
        "raw_sales": (
            generate_edge_case_sales(rng, size, LOADED_MONTHS),
            schemas.LANDING_SCHEMA,
        ),
        "raw_arrivals": (
            generate_edge_case_deliveries(rng, size // 2),
            schemas.DELIVERY_SCHEMA,
        ),
        "raw_sales_v2": (v2_records, schemas.LANDING_V2_SCHEMA),
        "raw_sales_text": (untyped_records, schemas.UNTYPED_SCHEMA),
        "sales_csv": (
            [
                {"line_no": 2 * index, "csv_text": line}
                for index, line in enumerate(csv_lines)
            ],
            schemas.EXPORT_LINES_SCHEMA,
        ),
    }
    for name, (records, schema) in tables.items():
        pq.write_table(to_arrow_table(records, schema), output_dir / f"{name}.parquet")
    return str(output_dir)
