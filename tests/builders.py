"""Builders for test rows, DataFrames and workbooks. All prices in the tests are synthetic."""

import io
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from fuelmart.config import PETROL
from fuelmart.schemas import FEED_SCHEMA, HEADERS, STAGING_SCHEMA
from fuelmart.sources.dataset import SCHEMAS


def sunday(week: int) -> date:
    """Return the start date of `week`, where week 0 starts on the first Sunday of 2024."""
    return date(2024, 1, 7) + timedelta(weeks=week)


def issue(week: int) -> date:
    """Return the date on which `week` is first published."""
    return sunday(week) + timedelta(days=8)


def at(day: date, hour: int = 0) -> datetime:
    return datetime.combine(day, time(hour))


def make_feed_row(
    row_id: int, week: int = 0, issued: int | None = None, price=5.0, **changes
) -> dict:
    """Build a valid feed row for `week`, published in the issue for week `issued`."""
    return {
        "row_id": row_id,
        "issue_date": issue(week if issued is None else issued),
        "data_inicial": at(sunday(week)),
        "data_final": at(sunday(week) + timedelta(6)),
        "regiao": "NORTE",
        "estado": "ACRE",
        "area_id": 1,
        "produto": PETROL,
        "num_postos": 10,
        "unidade_medida": "R$/l",
        "preco_medio_revenda": price,
        "preco_medio_distribuicao": "4.5",
        "margem_media_revenda": "0.5",
        "desvio_padrao_revenda": 0.1,
        "observacao": None,
    } | changes


def staged_row(week: int = 0, area: int = 1, price: float = 5.0, **changes) -> dict:
    return {
        "data_inicial": sunday(week),
        "data_final": sunday(week) + timedelta(6),
        "regiao": "NORTE",
        "estado": "ACRE",
        "area_id": area,
        "produto": PETROL,
        "num_postos": 10,
        "unidade_medida": "R$/L",
        "preco_medio_revenda": price,
        "preco_medio_distribuicao": Decimal("4.5"),
        "margem_media_revenda": Decimal("0.5"),
    } | changes


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def feed(spark, *rows: dict) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(list(rows), FEED_SCHEMA), FEED_SCHEMA)


def staged(spark, *rows: dict) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(list(rows), STAGING_SCHEMA), STAGING_SCHEMA
    )


def make_df(spark, ddl: str, rows: list[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def append_parquet_file(
    directory: Path, rows: list[dict], schema: StructType = FEED_SCHEMA
) -> None:
    """Write the rows to a new Parquet file in `directory`."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, schema),
        directory / f"{len(list(directory.iterdir()))}.parquet",
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, or as sorted scalars if one column is given. Nulls sort last."""
    rows = [tuple(row) for row in df.select(*(columns or ["*"])).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the modification time of every file under `directory`, recursively."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


class RawCell(str):
    """Raw XML following a cell's reference attribute, for cells that plain values cannot express."""


SHEET_HEADERS = list(HEADERS.values())

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_FIXED_PARTS = {
    "xl/workbook.xml": (
        f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets><sheet name="Prices" sheetId="2" r:id="b"/>'
        '<sheet name="Notes" sheetId="1" r:id="a"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="a" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/></Relationships>'
    ),
    "xl/styles.xml": (
        f'<styleSheet {_MAIN_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
        '<numFmt numFmtId="165" formatCode="0.00 &quot;reais&quot;"/></numFmts>'
        '<cellXfs><xf numFmtId="165"/><xf numFmtId="164"/></cellXfs></styleSheet>'
    ),
    "xl/worksheets/sheet1.xml": f"<worksheet {_MAIN_XMLNS}><sheetData/></worksheet>",
}


def sheet_row(
    week=0, state="ACRE", product=PETROL, price=5.0, unit="R$/l", wholesale=4.5
) -> list:
    start = sunday(week)
    return [
        start,
        start + timedelta(6),
        "NORTE",
        state,
        product,
        10,
        unit,
        price,
        wholesale,
        0.5,
    ]


def workbook(
    rows,
    headers=SHEET_HEADERS,
    header_row=18,
    properties="",
    ending="</sheetData></worksheet>",
) -> bytes:
    """Build an .xlsx file whose first sheet is stored as sheet2.xml, with a title above the headers."""
    shared_strings = []

    def render_cell(value) -> str:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, str):
            shared_strings.append(
                f'<si><t xml:space="preserve">{escape(value)}</t></si>'
            )
            return f't="s"><v>{len(shared_strings) - 1}</v></c>'
        if isinstance(value, date):
            return f's="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
        return f"><v>{value}</v></c>"

    sheet_xml = f"<worksheet {_MAIN_XMLNS}><sheetData>"
    for row_number, row in [
        (1, ["Weekly prices"]),
        *enumerate([headers, *rows], start=header_row),
    ]:
        non_null = [
            (chr(65 + index), value)
            for index, value in enumerate(row)
            if value is not None
        ]
        cells_xml = "".join(
            f'<c r="{letter}{row_number}" {render_cell(value)}'
            for letter, value in non_null
        )
        sheet_xml += f'<row r="{row_number}">{cells_xml}</row>'
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, text in _FIXED_PARTS.items():
            archive.writestr(name, text.replace("<sheets>", f"{properties}<sheets>"))
        archive.writestr("xl/worksheets/sheet2.xml", sheet_xml + ending)
        archive.writestr(
            "xl/sharedStrings.xml",
            f"<sst {_MAIN_XMLNS}>{''.join(shared_strings)}</sst>",
        )
    return buffer.getvalue()


def make_workbooks_df(spark, *contents: bytes) -> DataFrame:
    """Build a DataFrame of workbook files with ids from 1 and the same `received_at` timestamp."""
    rows = [
        (n, f"{n}.xlsx", at(issue(0)), content)
        for n, content in enumerate(contents, start=1)
    ]
    return make_df(spark, SCHEMAS["price_workbooks"], rows)
