"""Spreadsheet files as rows.

A workbook is a zip archive and cannot be split, so the work is spread by file. Python only
unpacks cells. Typing, checking and everything else are column expressions over those cells.
"""

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, islice
from statistics import median_low

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from fuelmart.functions.columns import explode_records, get_type_category
from fuelmart.functions.dates import from_day_serial
from fuelmart.operators.validation import write_report
from fuelmart.schemas import (
    HEADERS,
    RECEIVED,
    SHEET_ROW,
    SHEET_SCHEMA,
    WORKBOOK,
    build_schema,
)
from fuelmart.session import enable_pickle_by_value
from fuelmart.sources.xlsx import (
    BOOLEAN,
    DATE,
    NUMBER,
    TEXT,
    UNREADABLE_FILE_ERRORS,
    Cell,
    iter_first_sheet_rows,
)

log = logging.getLogger(__name__)

# Cell texts that stand for a missing value.
DEFAULT_NULL_TOKENS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "#N/A",
    "null",
    "NULL",
    "None",
    "NaN",
    "nan",
)

DEFAULT_HEADER_ROW = 18
# A header row that is not declared is looked for among this many filled rows.
HEADER_SEARCH_ROWS = 200
ROWS_PER_BATCH = 1_000

_COMPATIBLE_CELL_KINDS = {"text": [TEXT], "boolean": [BOOLEAN]}

_CELL_SCHEMA = build_schema(
    {
        "position": IntegerType(),
        "kind": StringType(),
        "text": StringType(),
        "has_header": BooleanType(),
    }
)
_DECODED_SCHEMA = build_schema(
    {
        WORKBOOK: LongType(),
        "file_name": StringType(),
        RECEIVED: TimestampNTZType(),
        SHEET_ROW: LongType(),
        "cells": MapType(StringType(), _CELL_SCHEMA),
        "headers": MapType(StringType(), IntegerType()),
        "error": StringType(),
    }
)


@dataclass(frozen=True)
class SheetFormat:
    """Where the headers stand, counting from 1, and which texts are missing values.

    Without a `header_row`, it is found in each file, and numbers can be headers too. A file in
    which none is found keeps all its rows, under `Column 1` and so on, and is reported.
    """

    header_row: int | None = DEFAULT_HEADER_ROW
    missing_words: tuple[str, ...] = DEFAULT_NULL_TOKENS


def decode_sheets(
    workbooks: DataFrame, sheet_format: SheetFormat = SheetFormat()
) -> DataFrame:
    """Unpack the first sheet of every file. Checkpoint the result if it is used more than once.

    Each data row has its `sheet_row` and its non-null `cells` by header. Each file adds one row
    without a `sheet_row`, which holds its `headers` or the `error` that made it unreadable.

    A scan packs the largest files into the same task. They are dealt out afresh, since moving a
    file costs far less than decoding it.
    """
    enable_pickle_by_value()
    schema = to_arrow_schema(_DECODED_SCHEMA)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in zip(*batch.columns, strict=True):
                *identity, content = (value.as_py() for value in file)
                try:
                    rows = _buffer_file_rows(
                        identity, _decode_file_rows(content, sheet_format), schema
                    )
                except UNREADABLE_FILE_ERRORS as error:
                    rows = _buffer_file_rows(
                        identity, iter([(None, None, None, repr(error))]), schema
                    )
                yield from rows

    files = workbooks.select(WORKBOOK, "file_name", RECEIVED, "file_bytes")
    return files.hint("rebalance", WORKBOOK).mapInArrow(decode, _DECODED_SCHEMA)


def _buffer_file_rows(
    identity: list, rows: Iterator[tuple], schema: pa.Schema
) -> pa.RecordBatchReader:
    """Keep a file's rows, compressed, until the last one, so a file that breaks late gives none."""
    held = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(held, schema, options=options) as writer:
        while chunk := [(*identity, *row) for row in islice(rows, ROWS_PER_BATCH)]:
            writer.write(
                pa.RecordBatch.from_struct_array(pa.array(chunk, pa.struct(schema)))
            )
    return pa.ipc.open_stream(held.getvalue())


def _decode_file_rows(content: bytes, sheet_format: SheetFormat) -> Iterator[tuple]:
    header_row, names, error = sheet_format.header_row, {}, None
    rows = _iter_non_empty_rows(content, set(sheet_format.missing_words))
    searching = header_row is None
    if searching:
        first_rows = list(islice(rows, HEADER_SEARCH_ROWS))
        header_row = _find_header_row(dict(first_rows))
        rows = chain(first_rows, rows)
        error = None if header_row else "no header row was found"
    for number, cells in rows:
        if number == header_row:
            headers = [cell for cell in cells if searching or cell[1] == TEXT]
            leftmost = {text: column for column, _, text in reversed(headers)}
            names = {column: text for text, column in leftmost.items()}
        elif number > header_row:
            entries = [
                (
                    names.get(column) or f"Column {column}",
                    (column, kind, text, column in names),
                )
                for column, kind, text in cells
            ]
            yield number, entries, None, None
    yield None, None, [(text, column) for column, text in sorted(names.items())], error


def _iter_non_empty_rows(
    content: bytes, missing: set[str]
) -> Iterator[tuple[int, list[Cell]]]:
    for number, found in iter_first_sheet_rows(content):
        if cells := [
            cell for cell in found if cell[1] != TEXT or cell[2] not in missing
        ]:
            yield number, cells


def _find_header_row(rows: dict[int, list[Cell]]) -> int:
    """The first row with text that is as wide as the table, or nearly so and all text.

    Titles and notes above a table are narrower than it. Where that does not decide, as in a sheet
    of one column, the usual row is taken if it is filled. Zero means that there is no header.
    """
    widest = max(map(len, rows.values()), default=0)
    wide = {number: cells for number, cells in rows.items() if 2 * len(cells) > widest}
    if widest > 1 or DEFAULT_HEADER_ROW not in rows:
        for number, cells in wide.items():
            n_texts = sum(kind == TEXT for _, kind, _ in cells)
            full_width = len(cells) >= median_low(map(len, wide.values()))
            if n_texts and (full_width or n_texts == len(cells) > 2):
                return number
    return DEFAULT_HEADER_ROW if DEFAULT_HEADER_ROW in rows else 0


def is_data_row() -> Column:
    """Whether a decoded row is a sheet row rather than its file's summary."""
    return F.col(SHEET_ROW).isNotNull()


def get_cell(header: str) -> Column:
    """A decoded row's cell under a header, or null."""
    return F.try_element_at("cells", F.lit(header))


def is_header_missing(header: str) -> Column:
    """True on the summary row of a readable file that does not have this header."""
    return ~F.map_contains_key("headers", header)


def cell_number(cell: Column) -> Column:
    """The value of a number cell, dates as day numbers. Text is never read as a number."""
    return F.when(cell["kind"].isin(NUMBER, DATE), cell["text"].try_cast("double"))


def cast_cell(cell: Column, data_type: DataType) -> Column:
    """A cell's value in a column of this type, or null if it does not fit."""
    number = cell_number(cell)
    match get_type_category(data_type):
        case "text":
            value = cell["text"]
        case "boolean":
            value = F.when(cell["kind"] == BOOLEAN, cell["text"])
        case "timestamp" | "date":
            value = from_day_serial(number)
        case "integer":
            whole = F.coalesce(cell["text"].try_cast("long"), number.try_cast("long"))
            value = F.when(number == F.rint(number), whole)
        case _:
            value = F.when(number.isNotNull(), cell["text"])
    return value.try_cast(data_type)


def typed_columns(
    schema: StructType = SHEET_SCHEMA, headers: Mapping[str, str] = HEADERS
) -> list[Column]:
    """The declared columns of a decoded row. A header that a file lacks gives nulls."""
    return [
        cast_cell(get_cell(headers.get(field.name, field.name)), field.dataType).alias(
            field.name
        )
        for field in schema
    ]


def undeclared_cells(headers: Mapping[str, str] = HEADERS) -> Column:
    """The text of a decoded row's other cells, by header."""
    others = F.map_filter("cells", lambda header, _: ~header.isin(*headers.values()))
    return F.transform_values(others, lambda _, cell: cell["text"])


def parse_with_declared_schema(
    sheets: DataFrame,
    schema: StructType = SHEET_SCHEMA,
    headers: Mapping[str, str] = HEADERS,
) -> DataFrame:
    """The data rows in a declared schema, with their file and row position."""
    return sheets.where(is_data_row()).select(
        WORKBOOK, SHEET_ROW, *typed_columns(schema, headers)
    )


def check_headers(
    sheets: DataFrame, required: StructType, headers: Mapping[str, str] = HEADERS
) -> DataFrame:
    """Per file and required header: `unreadable`, `missing`, `wrong_type` or `ok`.

    `n_wrong` counts the cells of another type. Nothing is coerced: the text `5.49` is no number.
    """
    totals = [F.count("error").alias("errors")]
    verdicts = []
    for index, field in enumerate(required):
        header = headers.get(field.name, field.name)
        fitting = _COMPATIBLE_CELL_KINDS.get(
            get_type_category(field.dataType), [NUMBER, DATE]
        )
        totals += [
            F.count_if(is_header_missing(header)).alias(f"missing_{index}"),
            F.count_if(~get_cell(header)["kind"].isin(fitting)).alias(f"wrong_{index}"),
        ]
        missing = F.col(f"missing_{index}")
        wrong = F.col(f"wrong_{index}")
        outcome = (
            F.when(F.col("errors") > 0, "unreadable")
            .when(missing > 0, "missing")
            .when(wrong > 0, "wrong_type")
            .otherwise("ok")
        )
        n_wrong = F.when(F.col("errors") + missing == 0, wrong)
        verdicts.append(
            {"header_text": F.lit(header), "outcome": outcome, "n_wrong": n_wrong}
        )
    return (
        sheets.groupBy(WORKBOOK)
        .agg(*totals)
        .select(WORKBOOK, explode_records(verdicts))
    )


def report_unreadable(
    sheets: DataFrame, folder: str | None = None, logged: int = 100
) -> DataFrame:
    """Store and return every file that could not be read, with the reason.

    The log says where the report is, and repeats its first lines.
    """
    unreadable = sheets.where(F.col("error").isNotNull()).select(
        WORKBOOK, "file_name", "error"
    )
    if first := unreadable.orderBy("file_name").take(logged):
        unreadable, path = write_report(unreadable, folder)
        for file in first:
            log.warning("unreadable workbook %s: %s", file.file_name, file.error)
        n_files = len(first) if len(first) < logged else unreadable.count()
        log.warning("%d workbooks are unreadable in all; %s lists them", n_files, path)
    return unreadable
