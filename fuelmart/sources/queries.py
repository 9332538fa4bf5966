"""Predefined queries over a dataset's published spreadsheets."""

from pyspark.sql import DataFrame, SparkSession

from fuelmart.schemas import REQUIRED_SCHEMA
from fuelmart.session import checkpoint
from fuelmart.sources import workbooks
from fuelmart.sources.dataset import Dataset
from fuelmart.sources.inference import parse_with_inferred_schema


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a dataset's spreadsheets into typed rows with their workbook ID and row number."""
    return workbooks.parse_with_declared_schema(Dataset(spark, data_dir).sheets())


def read_workbooks_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read spreadsheets of unknown layout, inferring the header row, columns and types."""
    auto_header_format = workbooks.SheetFormat(header_row=None)
    sheets_df = checkpoint(
        workbooks.decode_sheets(Dataset(spark, data_dir).workbooks, auto_header_format)
    )
    workbooks.report_unreadable(sheets_df)
    return parse_with_inferred_schema(sheets_df)


def check_workbook_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each spreadsheet has the five required columns with the expected types."""
    sheets_df = workbooks.decode_sheets(Dataset(spark, data_dir).workbooks)
    return workbooks.check_headers(sheets_df, REQUIRED_SCHEMA)
