"""Profiling of spreadsheet columns by header, before any schema is applied."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelmart.functions.columns import explode_records
from fuelmart.operators.distributions import compute_moments, compute_quantiles
from fuelmart.operators.joins import join_groups
from fuelmart.profiling.measures import QUARTILES
from fuelmart.profiling.text import list_distinct_values
from fuelmart.schemas import HEADERS, RECEIVED, SHEET_ROW, WORKBOOK
from fuelmart.session import checkpoint
from fuelmart.sources.workbooks import cell_number, get_cell, is_data_row
from fuelmart.sources.xlsx import TEXT

# Null sentinels that remain after parsing; the reader converts the other common ones to null.
SHEET_SENTINELS = ("-", "--", " ")


def profile_headers(sheets_df: DataFrame) -> DataFrame:
    """Compute file and row counts, null/text/numeric cell counts and numeric range per header."""
    cell, text = F.col("cell"), F.col("text")
    number = cell_number(cell)
    cell_stats_df = (
        sheets_df.select(F.explode("cells").alias("header_text", "cell"))
        .filter("cell.has_header")
        .groupBy("header_text", _cell_text(cell).alias("text"))
        .agg(
            F.count("*").alias("n_cells"),
            F.count(number).alias("n_number"),
            F.min(number).alias("min_number"),
            F.sum(number).alias("total"),
            F.max(number).alias("max_number"),
        )
    )
    file_stats_df = (
        sheets_df.groupBy(WORKBOOK)
        .agg(
            F.count(SHEET_ROW).alias("n_rows"),
            F.max(F.map_keys("headers")).alias("headers"),
        )
        .select(F.explode("headers").alias("header_text"), "n_rows")
    )

    def sum_or_zero(column: Column | str) -> Column:
        return F.zeroifnull(F.sum(column))

    grouped = file_stats_df.unionByName(
        cell_stats_df, allowMissingColumns=True
    ).groupBy("header_text")
    return grouped.agg(
        F.count("n_rows").alias("n_files"),
        F.sum("n_rows").alias("n_rows"),
        (F.sum("n_rows") - sum_or_zero("n_cells")).alias("n_null"),
        sum_or_zero(F.when(text.isNotNull(), F.col("n_cells"))).alias("n_text"),
        sum_or_zero("n_number").alias("n_number"),
        sum_or_zero(F.when(text.isin(*SHEET_SENTINELS), F.col("n_cells"))).alias(
            "n_disguised"
        ),
        F.count(text).alias("n_distinct_text"),
        F.min("min_number").alias("min_number"),
        F.try_divide(F.sum("total"), F.sum("n_number")).alias("mean_number"),
        F.max("max_number").alias("max_number"),
    )


def describe_numeric_cells(
    sheets_df: DataFrame, group_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute count, mean, stddev, range and exact quartiles of each measure's numeric cells.

    Rows are grouped by the text values of `group_cols`, with an extra grand-total group in which
    those columns are null. Values are pre-aggregated, so only the counts are duplicated for the
    grand total.
    """
    unpivoted = explode_records(
        {
            "header_text": F.lit(HEADERS[name]),
            "value": cell_number(get_cell(HEADERS[name])),
        }
        for name in measures
    )
    group_exprs = [
        _cell_text(get_cell(HEADERS[name])).alias(name) for name in group_cols
    ]
    keys = [*group_cols, "header_text"]
    cells_df = sheets_df.filter(is_data_row()).select(*group_exprs, unpivoted)
    counts_df = checkpoint(
        cells_df.groupBy(*keys, "value").agg(F.count("*").alias("n"))
    )
    totals_df = counts_df.groupBy("header_text", "value").agg(F.sum("n").alias("n"))
    counts_df = counts_df.dropna(subset=group_cols).unionByName(
        totals_df, allowMissingColumns=True
    )
    numeric_df = counts_df.dropna(subset="value")
    summary_df = counts_df.groupBy(*keys).agg(F.sum("n").alias("n_rows"))
    for stats_df in (
        compute_moments(numeric_df, keys),
        compute_quantiles(numeric_df, keys, QUARTILES),
    ):
        summary_df = join_groups(summary_df, stats_df, keys, "left")
    stat_cols = ["mean_value", "std_value", "min_value", *QUARTILES, "max_value"]
    return summary_df.fillna(0, "n_values").select(
        *keys, "n_rows", "n_values", *stat_cols
    )


def list_text_values(sheets_df: DataFrame) -> DataFrame:
    """List each header's distinct text values in arrival order.

    High-cardinality columns are truncated to their first and last few values.
    """
    order_by = (RECEIVED, WORKBOOK, SHEET_ROW)
    cells_df = (
        sheets_df.select(*order_by, F.explode("cells").alias("column_name", "cell"))
        .filter("cell.has_header")
        .withColumn("cell_value", _cell_text(F.col("cell")))
        .dropna(subset="cell_value")
    )
    return list_distinct_values(cells_df, order_by).withColumnRenamed(
        "column_name", "header_text"
    )


def _cell_text(cell: Column) -> Column:
    return F.when(cell["kind"] == TEXT, cell["text"])
