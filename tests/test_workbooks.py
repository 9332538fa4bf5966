"""Tests for reading workbooks. Malformed inputs are corrupted deliberately."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from fuelmart.config import PETROL
from fuelmart.profiling.sheets import profile_headers
from fuelmart.schemas import REQUIRED_SCHEMA
from fuelmart.sources import workbooks
from fuelmart.sources.dataset import SCHEMAS
from fuelmart.sources.inference import parse_with_inferred_schema
from fuelmart.sources.landing import export_workbooks, read_landing_files
from tests.builders import (
    SHEET_HEADERS,
    RawCell,
    at,
    make_df,
    sheet_row,
    make_workbooks_df,
    sunday,
    values,
    workbook,
)

BLANK_CELL = RawCell('s="1"/>')
ERROR_CELL = RawCell('t="e"><v>#DIV/0!</v></c>')
TRUE = RawCell('t="b"><v>1</v></c>')


def decode_workbooks(spark, *contents: bytes, **sheet_format):
    files_df = make_workbooks_df(spark, *contents)
    return workbooks.decode_sheets(files_df, workbooks.SheetFormat(**sheet_format))


def read_column(spark, header: str, column: str, cells: list) -> list:
    sheets_df = decode_workbooks(
        spark, workbook([[cell, "filler"] for cell in cells], [header])
    )
    return [
        value
        for _, value in values(
            workbooks.parse_with_declared_schema(sheets_df), "sheet_row", column
        )
    ]


def test_preserves_cell_values_and_row_numbers(spark):
    parsed_df = workbooks.parse_with_declared_schema(
        decode_workbooks(spark, workbook([[], [BLANK_CELL, "NA"], sheet_row()]))
    )
    start = datetime(2024, 1, 7)
    end = datetime(2024, 1, 13)
    assert values(parsed_df) == [
        (1, 21, start, end, "NORTE", "ACRE", PETROL, 10, "R$/l", 5.0, "4.5", "0.5")
    ]


def test_string_columns_preserve_raw_text_and_numbers(spark):
    rich_text = (
        "<r><t>SAO</t></r><r><rPr><b/></rPr><t> PAULO</t></r><rPh><t>sound</t></rPh>"
    )
    expected = {
        " - ": " - ",
        "-": "-",
        "D'ÁGUA & <b>": "D'ÁGUA & <b>",
        RawCell(f't="inlineStr"><is>{rich_text}</is></c>'): "SAO PAULO",
        RawCell('t="str"><f>A1</f><v>computed</v></c>'): "computed",
        RawCell("><v>4100E-3</v></c>"): "4100E-3",
    } | dict.fromkeys([None, BLANK_CELL, ERROR_CELL, *workbooks.DEFAULT_NULL_TOKENS])
    assert read_column(spark, "ESTADO", "estado", list(expected)) == list(
        expected.values()
    )


def test_numeric_columns_do_not_cast_text_cells(spark):
    stations = [12, 12.0, RawCell("><v>1.2E1</v></c>"), 12.5, "12", 1e30, TRUE]
    actual = read_column(spark, "NÚMERO DE POSTOS PESQUISADOS", "num_postos", stations)
    assert actual == [12, 12, 12, None, None, None, None]
    actual = read_column(
        spark, "DATA INICIAL", "data_inicial", [41273.125, "2012-12-30"]
    )
    assert actual == [datetime(2012, 12, 30, 3), None]


def test_1904_serial_and_iso_dates_parse_to_same_timestamp(spark):
    cells = [
        RawCell('s="1"><v>39811</v></c>'),
        RawCell('t="d"><v>2012-12-30T00:00:00</v></c>'),
    ]
    sheets_df = decode_workbooks(
        spark, workbook([cells], properties='<workbookPr date1904="1"/>')
    )
    actual = values(
        workbooks.parse_with_declared_schema(sheets_df), "data_inicial", "data_final"
    )
    assert actual == [(datetime(2012, 12, 30),) * 2]


def test_headers_match_exactly_in_any_order_using_leftmost_duplicate(spark):
    content = workbook(
        [["a", "b", "c", "d"]], ["PRODUTO", "ESTADO", "ESTADO", "Região"]
    )
    parsed_df = workbooks.parse_with_declared_schema(decode_workbooks(spark, content))
    assert values(parsed_df, "produto", "estado", "regiao") == [("a", "b", None)]


def test_unreadable_files_yield_no_rows_and_are_reported(spark, caplog):
    valid_file = workbook([sheet_row()])
    truncated_xml_file = workbook(
        [[1]] * (workbooks.ROWS_PER_BATCH + 2_000), ending="<row"
    )
    sheets_df = decode_workbooks(
        spark, valid_file[:200], b"", b"plain text", truncated_xml_file, valid_file
    )
    assert values(workbooks.parse_with_declared_schema(sheets_df), "workbook_id") == [5]
    assert values(workbooks.report_unreadable(sheets_df, logged=2), "workbook_id") == [
        1,
        2,
        3,
        4,
    ]
    assert "unreadable workbook 1.xlsx" in caplog.text
    assert "4 workbooks are unreadable in all" in caplog.text


def test_single_byte_corruption_does_not_fail_job(spark):
    valid_file = workbook([sheet_row()])
    corrupt_files = [
        valid_file[:index] + b"\x0e" + valid_file[index + 1 :]
        for index in range(len(valid_file))
    ]
    corrupt_files.append(workbook([sheet_row()], header_row=10**25))
    counts = (
        decode_workbooks(spark, *corrupt_files)
        .agg(F.count("error"), F.count("headers"))
        .first()
    )
    assert min(counts) > 0
    assert sum(counts) == len(corrupt_files)


def test_reads_all_rows_when_sheet_exceeds_batch_size(spark):
    counts = list(range(2 * workbooks.ROWS_PER_BATCH + 1))
    assert (
        read_column(spark, "NÚMERO DE POSTOS PESQUISADOS", "num_postos", counts)
        == counts
    )


def test_header_check_distinguishes_unreadable_missing_and_wrong_type(spark):
    prices = ["5.49", "-", "N/A", ERROR_CELL, None, 5.49]
    wrong_type_file = workbook([sheet_row(price=price, state=12) for price in prices])
    shifted_header_file = workbook([sheet_row()], header_row=17)
    sheets_df = decode_workbooks(
        spark, b"", shifted_header_file, wrong_type_file, workbook([])
    )
    report_df = workbooks.check_headers(sheets_df, REQUIRED_SCHEMA)
    outcomes = {
        (workbook_id, header): result
        for workbook_id, header, *result in values(report_df)
    }
    assert len(outcomes) == 4 * 5
    assert [
        outcomes[workbook_id, "PREÇO MÉDIO REVENDA"] for workbook_id in (1, 2, 3, 4)
    ] == [
        ["unreadable", None],
        ["missing", None],
        ["wrong_type", 2],
        ["ok", 0],
    ]
    assert outcomes[3, "ESTADO"] == ["wrong_type", 6]


def test_profile_counts_cells_per_header(spark):
    first_file = workbook(
        [[1, "-", "x"], [3, "a"], [None, "a"], [None, None, None, 9]], ["A", "B", "B"]
    )
    profile_df = profile_headers(
        decode_workbooks(spark, first_file, workbook([], ["B", "C", 7]), b"")
    )
    assert values(profile_df) == [
        ("A", 1, 4, 2, 0, 2, 0, 0, 1.0, 2.0, 3.0),
        ("B", 2, 4, 1, 3, 0, 1, 2, None, None, None),
        ("C", 1, 0, 0, 0, 0, 0, 0, None, None, None),
    ]


def test_schema_inference_detects_headers_and_types_without_data_loss(spark):
    headers = ["day", "count", "price", "ok", "Price", "never filled"]
    first_file = workbook(
        [[sunday(0), 3, 5, TRUE, "x"], [sunday(1), 4, "-"]], headers, header_row=4
    )
    second_file = workbook(
        [[sunday(2), None, 5.5, None, None, None, "stray"]], headers[:3]
    )
    parsed_df = parse_with_inferred_schema(
        decode_workbooks(spark, first_file, second_file, header_row=None)
    )
    assert parsed_df.dtypes[2:] == [
        ("day", "timestamp_ntz"),
        ("count", "bigint"),
        ("price", "double"),
        ("ok", "boolean"),
        ("Price_", "string"),
        ("never filled", "string"),
        ("Column 7", "string"),
        ("misfit_cells", "string"),
    ]
    rescued_json = json.dumps({"price": "-"}, separators=(",", ":"))
    assert values(parsed_df) == [
        (1, 5, at(sunday(0)), 3, 5.0, True, "x", None, None, None),
        (1, 6, at(sunday(1)), 4, None, None, None, None, None, rescued_json),
        (2, 19, at(sunday(2)), None, 5.5, None, None, None, "stray", None),
    ]


def test_landing_folder_round_trip_preserves_id_timestamp_and_bytes(spark, tmp_path):
    files = [
        (-4, "../same.xlsx", datetime(2018, 11, 4), b"first"),
        (2**62, "../same.xlsx", datetime(2024, 4, 1, 10, 30, 5, 120), b"second"),
    ]
    landing_dir = str(tmp_path / "landing área")
    assert (
        export_workbooks(make_df(spark, SCHEMAS["price_workbooks"], files), landing_dir)
        == 2
    )
    actual = values(
        read_landing_files(spark, landing_dir),
        "workbook_id",
        "received_at",
        "file_bytes",
    )
    assert actual == [
        (workbook_id, received_at, content)
        for workbook_id, _, received_at, content in files
    ]


def test_landing_read_includes_empty_workbook_files_and_ignores_non_xlsx(
    spark, tmp_path
):
    export_workbooks(make_workbooks_df(spark, b""), str(tmp_path))
    (tmp_path / "placed by hand.xlsx").write_bytes(
        workbook([sheet_row()], SHEET_HEADERS)
    )
    (tmp_path / "notes.txt").write_text("not a spreadsheet")
    sheets_df = workbooks.decode_sheets(read_landing_files(spark, str(tmp_path)))
    assert values(workbooks.report_unreadable(sheets_df), "workbook_id") == [1]
    assert workbooks.parse_with_declared_schema(sheets_df).count() == 1


def test_schema_inference_keeps_sheets_with_irregular_headers(spark):
    sheets_df = decode_workbooks(
        spark,
        workbook([["ACRE", 5.0]], ["state", "price"], header_row=3),
        workbook([["PARA", "-", 6.0]], ["state", 2024, "price"]),
        workbook([[7.0]], ["price"]),
        workbook([[8.0, 9.0]], [1, 2], header_row=3),
        header_row=None,
    )
    parsed_df = parse_with_inferred_schema(sheets_df)
    assert values(parsed_df.filter("workbook_id < 4"), "price", "state", "2024") == [
        (5.0, "ACRE", None),
        (6.0, "PARA", "-"),
        (7.0, None, None),
    ]
    assert values(parsed_df.filter("workbook_id = 4"), "Column 2") == [2, 9, None]
    assert values(workbooks.report_unreadable(sheets_df), "workbook_id") == [4]
