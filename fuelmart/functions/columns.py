"""Helpers for referencing columns by exact name and selecting them by data type."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

NUMERIC_TYPE_CATEGORIES = ("integer", "float", "decimal")

_TYPE_CATEGORIES = {
    "text": StringType,
    "integer": IntegralType,
    "float": (FloatType, DoubleType),
    "decimal": DecimalType,
    "date": DateType,
    "timestamp": (TimestampType, TimestampNTZType),
}


def named(name: str) -> Column:
    """Reference a column by its exact name, quoted to allow dots, spaces and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def get_type_category(data_type: DataType) -> str:
    """Return the category of a Spark data type, such as `text`, `integer` or `timestamp`."""
    matches = (
        category
        for category, types in _TYPE_CATEGORIES.items()
        if isinstance(data_type, types)
    )
    return next(matches, data_type.typeName())


def get_columns_by_type(df: DataFrame, *categories: str) -> list[str]:
    """Return the names of the columns whose data type falls in one of `categories`."""
    return [
        field.name
        for field in df.schema
        if get_type_category(field.dataType) in categories
    ]


def nan_to_null(field: StructField) -> Column:
    """Return the field's column with NaN replaced by null, since both mean a missing value."""
    value = named(field.name)
    return (
        F.when(~F.isnan(value), value)
        if get_type_category(field.dataType) == "float"
        else value
    )


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Explode each input row into one row per record, with one column per record key."""
    structs = [
        F.struct(*[value.alias(name) for name, value in record.items()])
        for record in records
    ]
    return F.inline(F.array(*structs))
