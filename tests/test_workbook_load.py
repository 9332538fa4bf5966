"""Incremental load tests for a source that republishes its full history as a weekly workbook."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from fuelmart.analytics import regions, states
from fuelmart.config import ETHANOL, PETROL, LoadConfig
from fuelmart.plans.archive import restore
from fuelmart.plans.control import read_watermark
from fuelmart.plans.workbook_load import judge_workbooks, load_workbooks
from fuelmart.schemas import STATE_GRAIN, PRICE, WEEK, WHOLESALE
from tests.builders import (
    SHEET_HEADERS,
    sheet_row,
    make_workbooks_df,
    sunday,
    values,
    workbook,
)

CONFIG = LoadConfig()
FIRST = date(2022, 6, 19)
SECOND = date(2022, 6, 26)
HISTORY_ROWS = [
    [date(2012, 12, 29), None, "NORTE", "ACRE", PETROL, 10, "R$/l", 3.0, 2.5, 0.5],
    [FIRST, None, "NORTE", "ACRE", PETROL, 40, "R$/l", 7.5, 6.7, 0.8],
    [FIRST, None, "NORTE", "ACRE", PETROL, 41, "R$/l", 7.6, 6.8, 0.8],
    [FIRST, None, "NORTE", "RORAIMA", PETROL, 20, "R$/l", 7.4, "-", "-"],
    [FIRST, None, "SUL", "PARANA", PETROL, 300, "R$/l", 7.1, "6,40", "--"],
    [FIRST, None, "SUL", "PARANA", ETHANOL, 280, "R$/l", 5.0, 4.4, 0.6],
    [SECOND, None, "SUL", "PARANA", "GLP", 150, "R$/13kg", 112.0, "-", "-"],
    [FIRST, None, "SUL", "SANTA CATARINA", PETROL, 200, "R$/l", 7.0, 6.3, 0.7],
    [SECOND, None, "NORTE", "ACRE", PETROL, 40, "R$/l", 7.3, 6.5, 0.8],
    [SECOND, None, "NORTE", "RORAIMA", PETROL, 20, "R$/l", 7.1, "-", "-"],
    [SECOND, None, "SUL", "PARANA", PETROL, 300, "R$/l", 6.5, 5.9, 0.6],
]


def test_initial_load_noop_rerun_incremental_load_and_replay(spark, warehouse):
    warehouse = replace(warehouse, grain=STATE_GRAIN)

    def run_load(rows, after=None) -> tuple:
        batch = load_workbooks(
            make_workbooks_df(spark, workbook(rows)), warehouse, CONFIG, after
        )
        row_counts = (table.read().count() for table in (warehouse.raw, warehouse.fact))
        return (
            *values(batch.ledger, "outcome"),
            *row_counts,
            read_watermark(warehouse.control, date.min),
        )

    assert run_load(HISTORY_ROWS[:7]) == ("loaded", 5, 4, FIRST)
    assert values(warehouse.fact.read(), WHOLESALE) == [
        Decimal("4.4"),
        Decimal("6.8"),
        None,
        None,
    ]
    assert run_load(HISTORY_ROWS[:7]) == ("skipped", 5, 4, FIRST)
    assert run_load(HISTORY_ROWS) == ("loaded", 8, 7, SECOND)

    fact_df = warehouse.fact.read()
    ranking_df = states.rank_states(fact_df, PETROL, top=2)
    top_two = values(ranking_df, "price_rank", "estado", "mean_price")
    assert top_two == [
        (1, "ACRE", pytest.approx(7.45)),
        (2, "RORAIMA", pytest.approx(7.25)),
    ]
    gaps_df = regions.compute_regional_gap(
        fact_df, {"north": "NORTE", "south": "SUL"}
    ).dropna()
    assert values(gaps_df, WEEK, "price_gap") == [(FIRST, 0.4), (SECOND, 0.7)]

    assert run_load(HISTORY_ROWS) == ("skipped", 8, 7, SECOND)
    assert run_load(HISTORY_ROWS, after=CONFIG.default_mark) == (
        "loaded",
        17,
        8,
        SECOND,
    )


def test_partial_replay_preserves_watermark_and_archived_rows(spark, warehouse):
    warehouse = replace(warehouse, grain=STATE_GRAIN)
    files_df = make_workbooks_df(
        spark,
        workbook([sheet_row(0), sheet_row(5), sheet_row(5, "PARA")]),
        workbook([sheet_row(5, price=6.0)]),
        workbook([sheet_row(0, price=7.0)]),
    )
    for workbook_id in (1, 2, 3):
        file_df = files_df.filter(f"workbook_id = {workbook_id}")
        load_workbooks(file_df, warehouse, CONFIG, after=CONFIG.default_mark)
        assert read_watermark(warehouse.control, date.min) == sunday(5)
    restore(warehouse)
    assert values(warehouse.fact.read(), PRICE) == [5.0, 6.0, 7.0]


def test_validates_at_file_level_and_preserves_extra_columns(spark):
    files_df = make_workbooks_df(
        spark,
        workbook(
            [[*sheet_row(), "a note", "-"]], [*SHEET_HEADERS, "OBSERVAÇÃO", "OTHER"]
        ),
        workbook([sheet_row(), sheet_row(state="acre", price=None)]),
        workbook([sheet_row(), sheet_row(product="GLP", price="-")]),
        workbook([sheet_row()], ["START", *SHEET_HEADERS[1:]]),
        workbook([sheet_row(product="GLP", state="nowhere")]),
        b"made-up bytes that are no workbook",
    )
    batch = judge_workbooks(files_df, CONFIG, CONFIG.default_mark)
    outcomes = [
        outcome for _, outcome in values(batch.ledger, "workbook_id", "outcome")
    ]
    assert outcomes == [
        "loaded",
        "rejected",
        "bad_schema",
        "bad_schema",
        "skipped",
        "unreadable",
    ]
    assert values(batch.rows, "workbook_id", "extra_cells") == [
        (1, {"OBSERVAÇÃO": "a note"})
    ]
    assert values(
        batch.refusals.failures, "workbook_id", "column_name", "rule_name"
    ) == [
        (2, "estado", "in_set"),
        (2, "preco_medio_revenda", "not_null"),
        (3, "preco_medio_revenda", "no_text"),
        (4, "data_inicial", "has_header"),
        (6, "file", "readable"),
    ]
