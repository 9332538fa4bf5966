"""Generate a small synthetic dataset dense in edge cases.

It covers ties, nulls, NaN, misaligned week starts, gaps, negative ids, an area in two states, a
date outside the calendar range, malformed strings, and a skewed key with a third of the raw rows.
"""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import count, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fuelmart.config import DIESEL, ETHANOL, PETROL, STATION_FUELS
from fuelmart.schemas import (
    CONTROL_SCHEMA,
    WATERMARK,
    WATERMARK_UPDATED_AT,
    STAGING_SCHEMA,
)
from tests.builders import (
    at,
    append_parquet_file,
    make_feed_row,
    sheet_row,
    staged_row,
    sunday,
    workbook,
)

REGIONS = {"ACRE": "NORTE", "PARA": "NORTE", "PARANA": "SUL", "SAO PAULO": "SUDESTE"}
AREAS = [("ACRE", -3), ("ACRE", 1), ("PARA", 1), ("PARANA", 63), ("PARANA", 64)] + [
    ("SAO PAULO", 2**40 + offset) for offset in range(12)
]
STAGED_WEEKS = [
    *range(-89, -70, 2),
    *range(-58, -52),
    -41,
    -40,
    -15,
    -14,
    *range(-8, -1),
]
NUMERIC_STRINGS = [
    *(
        "4.5",
        " 4.1 ",
        "4100E-3",
        "+.5",
        "7.",
        "-0.0000000005",
        "1.2345678914",
        "1.50000000000",
    ),
    *(
        "-",
        "--",
        " - ",
        "",
        " ",
        "4,10",
        "1,2,3",
        "NaN",
        "None",
        "1e29",
        "\t4",
        "4\n",
        "٤",
        None,
    ),
]
NOTES = [None] * 40 + ["-", "N/A", "null", "\u00e9", "e\u0301", "⛽", "x" * 20_000]
INVALID_OVERRIDES = [
    {"estado": "acre"},
    {"estado": "S\u00e3o Paulo"},
    {"estado": "PARA\u0301 "},
    {"estado": "-"},
    {"estado": None, "unidade_medida": "R$/L"},
    {"unidade_medida": None},
    *({"preco_medio_revenda": price} for price in (None, float("nan"), 0.0, -1.0)),
]


def write_edge_case_dataset(output_dir: Path, seed: int = 7) -> str:
    rng, row_ids = random.Random(seed), count(-200)
    for rows in _generate_feed_issues(rng, row_ids):
        append_parquet_file(output_dir / "price_feed.parquet", rows)
    append_parquet_file(
        output_dir / "raw_prices.parquet", _generate_raw_rows(rng, row_ids)
    )
    append_parquet_file(
        output_dir / "staged_prices.parquet", _generate_staged_rows(rng), STAGING_SCHEMA
    )
    control_row = {
        WATERMARK: sunday(-1),
        WATERMARK_UPDATED_AT: datetime(2024, 1, 8, tzinfo=UTC),
    }
    append_parquet_file(
        output_dir / "load_control.parquet", [control_row], CONTROL_SCHEMA
    )
    states = {"estado": list(REGIONS), "regiao": list(REGIONS.values())}
    pq.write_table(pa.table(states), output_dir / "fuel_states.parquet")
    products = {
        "produto": [*STATION_FUELS, "GLP"],
        "unidade_medida": ["R$/l"] * 5 + ["R$/13kg"],
        "station_fuel": [True] * 5 + [False],
    }
    pq.write_table(pa.table(products), output_dir / "fuel_products.parquet")
    first, second = (workbook([sheet_row(week)]) for week in (0, 1))
    files = {
        "workbook_id": [1, 2, 3, 4],
        "file_name": ["prices.xlsx"] * 4,
        "received_at": [at(sunday(2), hour) for hour in (9, 8, 8, 8)],
        "file_bytes": [first, first, first, second],
    }
    pq.write_table(pa.table(files), output_dir / "price_workbooks.parquet")
    return str(output_dir)


def _generate_feed_rows(
    rng: random.Random, row_ids, issue_week: int, weeks, size: int = 60
) -> list[dict]:
    rows = []
    for _ in range(size):
        week, (state, area) = rng.choice(weeks), rng.choice(AREAS[:7])
        row = make_feed_row(
            next(row_ids),
            week,
            issue_week,
            price=rng.choice([5.0, 5.0, 5.25, 4.75]),
            data_inicial=at(sunday(week), rng.choice([0, 0, 0, 3])),
            regiao=rng.choice([REGIONS[state]] * 4 + ["-", None]),
            estado=state,
            area_id=area,
            produto=rng.choice([PETROL, ETHANOL]),
            num_postos=rng.choice([None, 0, 10, 10, 37]),
            preco_medio_distribuicao=rng.choice(NUMERIC_STRINGS + ["4.5"] * 20),
            margem_media_revenda=rng.choice([f"{rng.random():.3f}", "0.5"]),
            desvio_padrao_revenda=rng.choice([None, float("nan"), rng.random()]),
            observacao=rng.choice(NOTES),
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _generate_feed_issues(rng: random.Random, row_ids) -> list[list[dict]]:
    def make_rows(issue_week: int, week: int, overrides: list[dict]) -> list[dict]:
        return [
            make_feed_row(next(row_ids), week, issue_week, **override)
            for override in overrides
        ]

    def make_valid_rows(issue_week: int, last_week: int) -> list[dict]:
        return _generate_feed_rows(
            rng, row_ids, issue_week, range(last_week - 4, last_week + 1)
        )

    other_products = [
        {"produto": name} for name in ("GLP", "-", None, "gasolina comum")
    ]
    bad_dates = [{"data_inicial": None}, {"data_inicial": datetime(2012, 12, 29, 3)}]
    return [
        make_valid_rows(0, 0) + make_rows(0, 0, other_products + bad_dates),
        make_valid_rows(1, 1) + make_rows(1, 1, INVALID_OVERRIDES),
        make_valid_rows(2, 2) + make_rows(2, 0, INVALID_OVERRIDES),
        make_valid_rows(3, 2) + make_rows(3, 3, other_products),
        make_valid_rows(4, 2),
        make_valid_rows(5, 5)
        + make_rows(5, 5, [{"data_inicial": at(sunday(5) + timedelta(2))}]),
        make_rows(6, 6, other_products),
    ]


def _generate_raw_rows(rng: random.Random, row_ids) -> list[dict]:
    issues = [
        _generate_feed_rows(rng, row_ids, week, [week - 1, week])
        for week in (-6, -5, -2, -1)
    ]
    rows = [row for batch in issues for row in batch] + _generate_feed_rows(
        rng, row_ids, -1, [1, 4], size=10
    )
    return rows + [rows[0]] * (len(rows) // 2)


def _generate_staged_rows(rng: random.Random) -> list[dict]:
    rows = [
        staged_row(data_inicial=date(2011, 5, 3)),
        staged_row(-4, estado="ATLANTIS", produto="QUEROSENE", area_id=999),
    ]
    for week, (state, area), fuel in product(
        STAGED_WEEKS, AREAS, (PETROL, ETHANOL, DIESEL)
    ):
        for day_offset in rng.choice([[0]] * 12 + [[], [], [1], [0, 3]]):
            start = sunday(week) + timedelta(day_offset)
            base_price = (3.5 if fuel == ETHANOL else 5.0) * (1.2 if week == -5 else 1)
            factor = rng.choice([1] * 20 + [1.05, 0.95, 1.002, 0.998, 1.01, 1.3, 10])
            duration_days = rng.choice([6] * 6 + [-1, 0, 70])
            overrides = {
                "data_inicial": start,
                "data_final": rng.choice(
                    [start + timedelta(duration_days)] * 9 + [None]
                ),
                "regiao": rng.choice([REGIONS[state]] * 9 + [None, "Sul", "UNKNOWN"]),
                "estado": state,
                "produto": fuel,
                "num_postos": rng.choice([None, 0, -2, 10, 10, 37]),
                "preco_medio_distribuicao": rng.choice(
                    [
                        None,
                        Decimal("4.5"),
                        Decimal("4.5" if state == "PARA" else "4.490000001"),
                    ]
                ),
                "margem_media_revenda": rng.choice(
                    [None, *map(Decimal, ("0.5", "0.49", "-0.1"))]
                ),
            }
            rows.append(
                staged_row(week, area, round(base_price * factor, 3), **overrides)
            )
    return rows
