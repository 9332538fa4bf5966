"""Read cell values from the first sheet of an .xlsx file. Runs on executors, once per file."""

import io
import lzma
import posixpath
import re
import struct
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta
from string import digits
from xml.etree.ElementTree import Element, ParseError, fromstring, iterparse
from zipfile import BadZipFile, ZipFile

from fuelmart.functions.dates import SERIAL_EPOCH

TEXT = "text"
NUMBER = "number"
DATE = "date"
BOOLEAN = "boolean"

# Exceptions raised by the zip and XML readers for corrupt, encrypted or non-xlsx files.
UNREADABLE_FILE_ERRORS = (
    BadZipFile,
    ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    struct.error,
    zlib.error,
)

# Built-in date and time number formats (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), 45, 46, 47}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')

# Offset for workbooks that use the 1904 date system, whose epoch is 1904-01-01.
_DAYS_BEFORE_1904 = 1462

Cell = tuple[int, str, str]


def iter_first_sheet_rows(content: bytes) -> Iterator[tuple[int, list[Cell]]]:
    """Yield each row's number and its cells as (column number, cell type, raw text) tuples.

    Row and column numbers are 1-based. Blank and error cells are skipped. Dates are returned as
    Excel serial numbers.
    """
    with ZipFile(io.BytesIO(content)) as archive:
        workbook = fromstring(archive.read("xl/workbook.xml"))
        ns = workbook.tag.removesuffix("workbook")
        read_cell = _make_cell_reader(archive, workbook, ns)
        row_number = 0
        for row in _iter_elements(
            archive, _find_first_sheet_path(archive, workbook, ns), f"{ns}row"
        ):
            row_number = int(row.get("r", row_number + 1))
            column, cells = 0, []
            for cell in row:
                column = _column_number(cell.get("r", "").rstrip(digits)) or column + 1
                cell_type, text = read_cell(cell)
                if text is not None:
                    cells.append((column, cell_type, text))
            yield row_number, cells


def _make_cell_reader(
    archive: ZipFile, workbook: Element, ns: str
) -> Callable[[Element], tuple]:
    shared_strings = [
        _text(item, ns)
        for item in _iter_elements(archive, "xl/sharedStrings.xml", f"{ns}si")
    ]
    date_styles = _read_date_styles(archive, ns)
    value_tag = f"{ns}v"
    is_date1904 = any(item.get("date1904") in ("1", "true") for item in workbook)

    def read_cell(cell: Element) -> tuple[str, str | None]:
        raw_value = cell.findtext(value_tag)
        match cell.get("t", "n"):
            case "n" if raw_value and cell.get("s", "0") in date_styles:
                return DATE, (
                    str(float(raw_value) + _DAYS_BEFORE_1904)
                    if is_date1904
                    else raw_value
                )
            case "n" if raw_value:
                return NUMBER, raw_value
            case "s" if raw_value:
                return TEXT, shared_strings[int(raw_value)]
            case "inlineStr" if (inline := cell.find(f"{ns}is")) is not None:
                return TEXT, _text(inline, ns)
            case "str":
                return TEXT, raw_value
            case "b" if raw_value:
                return BOOLEAN, "TRUE" if raw_value == "1" else "FALSE"
            case "d" if raw_value:
                timestamp = datetime.fromisoformat(raw_value).replace(tzinfo=None)
                return DATE, str(
                    (timestamp - datetime.fromisoformat(SERIAL_EPOCH)) / timedelta(1)
                )
        return TEXT, None

    return read_cell


def _find_first_sheet_path(archive: ZipFile, workbook: Element, ns: str) -> str:
    relationships = fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    targets = {rel.get("Id"): rel.attrib["Target"] for rel in relationships}
    sheet = workbook.findall(f"{ns}sheets/{ns}sheet")[0]
    rel_id = [value for name, value in sheet.items() if name.endswith("}id")][0]
    part_name = posixpath.normpath(posixpath.join("/xl", targets[rel_id])).lstrip("/")
    return archive.getinfo(part_name).filename


def _iter_elements(archive: ZipFile, part_name: str, tag: str) -> Iterator[Element]:
    if part_name in archive.namelist():
        with archive.open(part_name) as source:
            for _, element in iterparse(source):
                if element.tag == tag:
                    yield element
                    element.clear()


def _text(item: Element, ns: str) -> str:
    return "".join(
        [run.findtext(f"{ns}t", "") for run in (item, *item.findall(f"{ns}r"))]
    )


def _read_date_styles(archive: ZipFile, ns: str) -> set[str]:
    date_format_ids = set(_DATE_FORMAT_IDS)
    date_styles = set()
    for stylesheet in _iter_elements(archive, "xl/styles.xml", f"{ns}styleSheet"):
        for num_fmt in stylesheet.iterfind(f"{ns}numFmts/{ns}numFmt"):
            if re.search(
                "[dmyhs]", _FORMAT_LITERALS.sub("", num_fmt.get("formatCode", "")), re.I
            ):
                date_format_ids.add(int(num_fmt.attrib["numFmtId"]))
        for index, style in enumerate(stylesheet.iterfind(f"{ns}cellXfs/{ns}xf")):
            if int(style.get("numFmtId", 0)) in date_format_ids:
                date_styles.add(str(index))
    return date_styles


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters[:3]:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
