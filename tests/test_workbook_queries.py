"""Compare the workbook queries with an independent pure-Python reference implementation."""

import html
import io
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise
from statistics import fmean, stdev
from zipfile import BadZipFile, ZipFile

import numpy as np
import pyarrow.parquet as pq
import pytest

from fuelmart.config import STATES, STATION_FUELS
from fuelmart.registry import discover_queries
from fuelmart.sources.workbooks import DEFAULT_NULL_TOKENS
from tests.builders import SHEET_HEADERS
from tests.comparison import assert_same_rows

START, END, REGION, STATE, PRODUCT, STATIONS, UNIT, PRICE, WHOLESALE, MARGIN = (
    SHEET_HEADERS
)
INITIAL_WATERMARK = date(2012, 12, 29)


class NumericCell(str):
    """The raw text value of a numeric cell."""


REQUIRED_COLUMN_TYPES = {
    START: NumericCell,
    PRICE: NumericCell,
    STATE: str,
    PRODUCT: str,
    UNIT: str,
}


def extract_xml_text(xml: str) -> str:
    return html.unescape("".join(re.findall(r"<t\b[^>]*>(.*?)</t>", xml, re.S)))


def read_sheet_cells(content: bytes) -> dict[int, dict[str, str]]:
    with ZipFile(io.BytesIO(content)) as package:
        parts = {name: package.read(name).decode() for name in package.namelist()}
    rel_id = re.search(r'r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    sheet_path = re.search(
        f'Id="{rel_id}"[^>]*Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
    )
    grid = {}
    cells = re.findall(
        r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', parts[f"xl/{sheet_path}"], re.S
    )
    for column, row, attributes, body in cells:
        if 't="' not in attributes:
            value = NumericCell(body[3:-4])
        else:
            value = extract_xml_text(
                shared_strings[int(body[3:-4])] if 't="s"' in attributes else body
            )
        if value not in DEFAULT_NULL_TOKENS:
            grid.setdefault(int(row), {})[column] = value
    return grid


def read_file(file: dict) -> dict:
    try:
        grid = read_sheet_cells(file["file_bytes"])
    except BadZipFile:
        return file | {"headers": None, "rows": {}}
    header_cells = [
        (text, column) for column, text in grid.get(18, {}).items() if type(text) is str
    ]
    headers = dict(reversed(header_cells))
    rows = {
        row_number: {
            header: cells[column]
            for header, column in headers.items()
            if column in cells
        }
        for row_number, cells in grid.items()
        if row_number > 18
    }
    return file | {"headers": headers, "rows": rows}


def number(cell) -> float | None:
    return float(cell) if isinstance(cell, NumericCell) else None


def parse_excel_datetime(cell) -> datetime | None:
    days = number(cell)
    return (
        None
        if days is None
        else datetime(1899, 12, 30) + timedelta(seconds=round(days * 86400))
    )


def cast_row(row: dict) -> dict:
    stations = number(row.get(STATIONS))
    return {header: row.get(header) for header in SHEET_HEADERS} | {
        START: parse_excel_datetime(row.get(START)),
        END: parse_excel_datetime(row.get(END)),
        STATIONS: (
            int(stations) if stations is not None and stations.is_integer() else None
        ),
        PRICE: number(row.get(PRICE)),
    }


def parse_decimal(text: str | None) -> Decimal | None:
    is_number = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text or "")
    if not is_number or abs(Decimal(text)) >= 10**29:
        return None
    return Decimal(text).quantize(Decimal("1e-9"), ROUND_HALF_UP)


def compute_expected_load_result(
    file: dict, watermark: date
) -> tuple[str, dict[int, dict]]:
    if file["headers"] is None:
        return "unreadable", {}
    cells = [
        row.get(header) for row in file["rows"].values() for header in (START, PRICE)
    ]
    if set(REQUIRED_COLUMN_TYPES) - set(file["headers"]) or str in map(type, cells):
        return "bad_schema", {}
    batch = {
        row_number: row
        for row_number, row in (
            (row_number, cast_row(row)) for row_number, row in file["rows"].items()
        )
        if row[PRODUCT] in STATION_FUELS
        and row[START]
        and row[START].date() > watermark
    }
    if not batch:
        return "skipped", {}
    row_checks = (
        row[STATE] in STATES and row[UNIT] == "R$/l" and (row[PRICE] or 0) > 0
        for row in batch.values()
    )
    return ("loaded", batch) if all(row_checks) else ("rejected", {})


def fact_rows(files: list[dict], watermark: date) -> list[tuple]:
    loaded_rows = {
        (row[START], file["received_at"], file["workbook_id"], row_number): row
        for file in files
        for row_number, row in compute_expected_load_result(file, watermark)[1].items()
    }
    latest_by_key = {}
    for _, row in sorted(loaded_rows.items()):
        normalized = {
            START: row[START].date(),
            END: row[END] and row[END].date(),
            REGION: None if row[REGION] == "-" else row[REGION],
            UNIT: "R$/L",
            WHOLESALE: parse_decimal(row[WHOLESALE]),
            MARGIN: parse_decimal(row[MARGIN]),
        }
        latest_by_key[normalized[START], row[STATE], row[PRODUCT]] = tuple(
            (row | normalized).values()
        )
    return list(latest_by_key.values())


@pytest.fixture(scope="module")
def data_dir(data_root):
    return data_root / "sf0.1"


@pytest.fixture(scope="module")
def files(data_dir) -> list[dict]:
    return list(
        map(read_file, pq.read_table(data_dir / "price_workbooks.parquet").to_pylist())
    )


@pytest.fixture
def run(spark, data_dir):
    return lambda name: discover_queries()[name](spark, str(data_dir)).collect()


def test_read_with_declared_schema(run, files):
    expected = [
        (file["workbook_id"], row_number, *cast_row(row).values())
        for file in files
        for row_number, row in file["rows"].items()
    ]
    assert_same_rows(run("read_workbooks"), expected)


def test_read_with_inferred_schema_matches_source_and_keeps_extra_column(run, files):
    rows_by_key = {
        (row.workbook_id, row.sheet_row): row for row in run("read_workbooks_inferred")
    }
    for file in (file for file in files if START in (file["headers"] or ())):
        for row_number, row in file["rows"].items():
            actual = rows_by_key[file["workbook_id"], row_number]
            assert all(
                actual[header] == cast_row(row)[header]
                for header in (START, STATE, PRICE)
            )
            assert actual["OBSERVAÇÃO"] == row.get("OBSERVAÇÃO")


def test_schema_check(run, files):
    def check_column(file: dict, header: str) -> tuple:
        if header not in (file["headers"] or ()):
            return "unreadable" if file["headers"] is None else "missing", None
        cells = [row[header] for row in file["rows"].values() if header in row]
        n_mismatches = sum(
            type(cell) is not REQUIRED_COLUMN_TYPES[header] for cell in cells
        )
        return "wrong_type" if n_mismatches else "ok", n_mismatches

    expected = [
        (file["workbook_id"], h, *check_column(file, h))
        for file in files
        for h in REQUIRED_COLUMN_TYPES
    ]
    assert_same_rows(run("check_workbook_schema"), expected)


def test_profile(run, files):
    expected = []
    for header, n_files in Counter(
        h for file in files for h in file["headers"] or ()
    ).items():
        files_with_header = [
            file for file in files if header in (file["headers"] or ())
        ]
        cells = [
            row.get(header)
            for file in files_with_header
            for row in file["rows"].values()
        ]
        texts = [cell for cell in cells if type(cell) is str]
        numbers = [float(cell) for cell in cells if type(cell) is NumericCell]
        counts = (n_files, len(cells), cells.count(None), len(texts), len(numbers))
        n_placeholders = sum(text in ("-", "--", " ") for text in texts)
        summary = (
            (min(numbers), fmean(numbers), max(numbers)) if numbers else (None,) * 3
        )
        expected.append((header, *counts, n_placeholders, len(set(texts)), *summary))
    assert_same_rows(run("profile_workbooks"), expected)


def test_initial_load(run, files):
    assert_same_rows(run("load_workbooks_to_fact"), fact_rows(files, INITIAL_WATERMARK))


def test_incremental_load_from_stored_watermark(run, files, data_dir):
    watermark = pq.read_table(data_dir / "load_control.parquet")[0][0].as_py()
    assert_same_rows(run("weekly_workbook_load"), fact_rows(files, watermark))


def test_reports_failures_for_all_and_only_invalid_files(run, files):
    failed_rules_by_file = defaultdict(set)
    for row in run("validate_workbooks"):
        failed_rules_by_file[row.workbook_id].add(row.rule_name)
    rules_by_outcome = {
        "unreadable": {"readable"},
        "bad_schema": {"has_header", "no_text"},
        "rejected": {"in_set", "not_null", "greater_than"},
    }
    for file in files:
        failed_rules, (outcome, _) = failed_rules_by_file[
            file["workbook_id"]
        ], compute_expected_load_result(file, INITIAL_WATERMARK)
        most_severe = next(
            (name for name, rules in rules_by_outcome.items() if rules & failed_rules),
            None,
        )
        assert most_severe == (outcome if outcome in rules_by_outcome else None)


def build_price_series(files: list[dict]) -> dict[tuple, dict[date, float]]:
    series = defaultdict(dict)
    for row in (
        dict(zip(SHEET_HEADERS, row, strict=True))
        for row in fact_rows(files, INITIAL_WATERMARK)
    ):
        series[row[STATE], row[PRODUCT]][row[START]] = row[PRICE]
    return series


def test_tax_cut(run, files):
    expected = []
    for series_key, prices in build_price_series(files).items():
        prices_by_offset = {
            (week - date(2022, 7, 1)).days: price for week, price in prices.items()
        }
        windows = (range(-56, 0), range(56), range(56, 10**6))
        periods = [
            [price for offset, price in prices_by_offset.items() if offset in window]
            for window in windows
        ]
        before, after, later = (fmean(period) if period else None for period in periods)
        change = round(after - before, 9) if before and after else None
        expected.append((*series_key, *map(len, periods), before, after, later, change))
    assert_same_rows(run("workbooks_to_tax_cut"), expected)


def test_state_dashboard(run, files):
    series, expected = build_price_series(files), []
    for (state, product), prices in series.items():
        latest_week = max(prices)
        prices_by_age = {
            (latest_week - week).days: price for week, price in prices.items()
        }
        month_prices, year_prices = (
            [price for age, price in prices_by_age.items() if age < n]
            for n in (28, 364)
        )
        n_gaps = sum(
            (next_week - week).days > 7 for week, next_week in pairwise(sorted(prices))
        )
        petrol_price = series.get((state, "GASOLINA COMUM"), {}).get(latest_week)
        metrics = (
            fmean(month_prices),
            min(year_prices),
            max(year_prices),
            n_gaps,
            petrol_price and prices[latest_week] / petrol_price,
        )
        expected.append((state, product, latest_week, prices[latest_week], *metrics))
    assert_same_rows(run("workbooks_to_state_board"), expected)


def test_weekly_run_report(run, files):
    files_by_run_date, watermark, expected = defaultdict(list), INITIAL_WATERMARK, []
    for file in files:
        day = file["received_at"].date()
        files_by_run_date[
            max(day + timedelta(7 - day.isoweekday() % 7), date(2024, 1, 14))
        ].append(file)
    for run_date in sorted(files_by_run_date):
        outcomes, batches = zip(
            *(
                compute_expected_load_result(file, watermark)
                for file in files_by_run_date[run_date]
            ),
            strict=True,
        )
        rows = [row for batch in batches for row in batch.values()]
        start_dates, end_dates = (
            [row[header].date() for row in rows if row[header]]
            for header in (START, END)
        )
        watermark = max([watermark, *start_dates])
        n_failed = sum(outcome not in ("loaded", "skipped") for outcome in outcomes)
        date_range = (min(start_dates, default=None), max(end_dates, default=None))
        products = "|".join(sorted({row[PRODUCT] for row in rows})) or None
        expected.append(
            (
                run_date,
                len(outcomes),
                n_failed,
                len(rows),
                *date_range,
                products,
                watermark,
            )
        )
    assert_same_rows(run("workbook_run_report"), expected)


def test_summary_statistics(run, files):
    groups, expected = defaultdict(list), []
    for row in (row for file in files for row in file["rows"].values()):
        groups[None, None].append(row)
        if type(row.get(PRODUCT)) is type(row.get(UNIT)) is str:
            groups[row[PRODUCT], row[UNIT]].append(row)
    for group_key, rows in groups.items():
        for header in (STATIONS, PRICE, WHOLESALE, MARGIN):
            numbers = [
                float(row[header])
                for row in rows
                if type(row.get(header)) is NumericCell
            ]
            stddev = stdev(numbers) if len(numbers) > 1 else None
            percentiles = (
                np.percentile(numbers, range(0, 101, 25)).tolist()
                if numbers
                else [None] * 5
            )
            mean = fmean(numbers) if numbers else None
            expected.append(
                (
                    *group_key,
                    header,
                    len(rows),
                    len(numbers),
                    mean,
                    stddev,
                    *percentiles,
                )
            )
    assert_same_rows(run("describe_workbooks"), expected)


def test_distinct_value_counts(run, files):
    value_counts = defaultdict(Counter)
    for file in sorted(
        files, key=lambda file: (file["received_at"], file["workbook_id"])
    ):
        for _, row in sorted(file["rows"].items()):
            for header in (header for header, cell in row.items() if type(cell) is str):
                value_counts[header][row[header]] += 1
    expected = [
        (header, position, text, n_cells, len(counts))
        for header, counts in value_counts.items()
        for position, (text, n_cells) in enumerate(counts.items(), 1)
        if len(counts) <= 30 or position <= 5 or position > len(counts) - 5
    ]
    assert_same_rows(run("workbook_value_lists"), expected)


def test_streaming_load_audit_log(run, files):
    expected = []
    for file in files:
        outcome, batch = compute_expected_load_result(file, INITIAL_WATERMARK)
        latest_week = max((row[START].date() for row in batch.values()), default=None)
        expected.append((file["workbook_id"], outcome, len(batch), latest_week))
    assert_same_rows(run("stream_workbook_folder"), expected)
