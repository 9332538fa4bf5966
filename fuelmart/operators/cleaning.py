"""Row filters and column cleaning transformations. None of them triggers a shuffle."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelmart.functions.columns import get_columns_by_type, named
from fuelmart.functions.dates import as_date


def newer_than(frame: DataFrame, column: str, mark: date | Column) -> DataFrame:
    """Keep rows dated strictly after the watermark, ignoring time of day and dropping nulls."""
    return frame.filter(as_date(named(column)) > F.lit(mark))


def keep_values(frame: DataFrame, column: str, allowed: Collection) -> DataFrame:
    """Keep rows whose value exactly matches one of `allowed`. Nulls are dropped."""
    return frame.filter(named(column).isin(*allowed))


def select_by_type(frame: DataFrame, *kinds: str) -> DataFrame:
    """Select the columns in the given type categories, such as `text` or `float`."""
    return frame.select(*map(named, get_columns_by_type(frame, *kinds)))


def nullify_sentinels(
    frame: DataFrame, sentinels: Collection[str] = ("-",)
) -> DataFrame:
    """Replace sentinel values in text columns with null, without trimming or case folding."""
    return frame.withColumns(
        {
            name: F.when(~named(name).isin(*sentinels), named(name))
            for name in get_columns_by_type(frame, "text")
        }
    )


def conform_columns(
    frame: DataFrame, columns: Sequence[str], overrides: Mapping[str, Column]
) -> DataFrame:
    """Select `columns`, using the expression in `overrides` if present, else the named column."""
    return frame.select(
        *[overrides.get(name, named(name)).alias(name) for name in columns]
    )
