"""Structural profiling of any table: shape, column types, null counts and group counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelmart.functions.columns import explode_records, get_type_category, nan_to_null
from fuelmart.functions.numbers import percent
from fuelmart.operators.ordering import sort_rows


def shape(df: DataFrame) -> DataFrame:
    """Return each column's position and type category, with the table's row and column counts."""
    column_metadata = explode_records(
        {
            "column_name": F.lit(field.name),
            "column_position": F.lit(position).cast("long"),
            "column_kind": F.lit(get_type_category(field.dataType)),
        }
        for position, field in enumerate(df.schema, start=1)
    )
    n_columns = F.lit(len(df.columns)).cast("long").alias("n_columns")
    return df.agg(F.count("*").alias("n_rows")).select(
        column_metadata, "n_rows", n_columns
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return the count and percentage of null or NaN values in each column that has any."""
    non_null_counts = F.array(*[F.count(nan_to_null(field)) for field in df.schema])
    counts_df = df.agg(F.count("*").alias("n_rows"), non_null_counts.alias("present"))
    n_rows = F.col("n_rows")
    nulls_per_column = explode_records(
        {"column_name": F.lit(name), "n_null": n_rows - F.col("present")[index]}
        for index, name in enumerate(df.columns)
    )
    return (
        counts_df.select(n_rows, nulls_per_column)
        .filter(F.col("n_null") > 0)
        .select(
            "column_name", "n_null", percent(F.col("n_null"), n_rows).alias("pct_null")
        )
    )


def group_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows per combination of non-null `keys`, sorted and numbered in `sort_position`."""
    counts_df = (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count("*").alias("n_rows"))
    )
    return sort_rows(counts_df, keys, "sort_position")
