"""Profiling of string columns: null sentinels, distinct values and drift."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelmart.functions.columns import explode_records, get_columns_by_type, named
from fuelmart.session import checkpoint

# Common placeholders for missing values. SENTINELS applies to source data; RESIDUAL_SENTINELS
# applies after dashes have been replaced with null.
SENTINELS = ("-", "--", "N/A", "n/a", "NA", "null", "NULL", " ", "")
RESIDUAL_SENTINELS = ("-", "--", "N/A", "n/a", "NA", "null", "NULL", "None", " ")


def unpivot_text_columns(df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot the string columns into `column_name` and `cell_value`, keeping `id_columns`."""
    text_columns = get_columns_by_type(df, "text")
    if not text_columns:
        return unpivot_text_columns(
            df.withColumn("_text", F.lit("")), id_columns
        ).limit(0)
    unpivoted = explode_records(
        {"column_name": F.lit(name), "cell_value": named(name)} for name in text_columns
    )
    return df.select(*id_columns, unpivoted)


def find_first_occurrences(cells_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return `n_cells` and `first_seen` (the minimum `order_by`) per column and distinct value.

    Taking the minimum of a struct forces a sort-based aggregation. Pre-aggregating the last
    ordering column uses a hash aggregation and leaves far fewer rows to sort.
    """
    *leading_cols, last_col = order_by
    return (
        cells_df.groupBy("cell_value", "column_name", *leading_cols)
        .agg(F.count("*").alias("n_cells"), F.min(last_col).alias(last_col))
        .groupBy("cell_value", "column_name")
        .agg(
            F.sum("n_cells").alias("n_cells"),
            F.min(F.struct(*order_by)).alias("first_seen"),
        )
    )


def count_sentinels(
    df: DataFrame,
    order_by: Sequence[str],
    sentinels: Collection[str] = SENTINELS,
    n_examples: int = 3,
) -> DataFrame:
    """Count sentinel matches (`n_hits`) per string column, with the first distinct ones seen.

    Columns with no matches are omitted.
    """
    matches_df = unpivot_text_columns(df, order_by).filter(
        F.col("cell_value").isin(*sentinels)
    )
    ordered_values = F.sort_array(F.collect_list(F.struct("first_seen", "cell_value")))[
        "cell_value"
    ]
    return (
        find_first_occurrences(matches_df, order_by)
        .groupBy("column_name")
        .agg(
            F.sum("n_cells").alias("n_hits"),
            *[
                F.get(ordered_values, index).alias(f"example_{index + 1}")
                for index in range(n_examples)
            ],
        )
    )


def list_column_domains(
    df: DataFrame, order_by: Sequence[str], max_values: int = 30, n_per_end: int = 5
) -> DataFrame:
    """List each string column's distinct values in order of first occurrence.

    Columns with more than `max_values` values are truncated to the first and last `n_per_end`.
    """
    cells_df = unpivot_text_columns(df, order_by).filter(F.isnotnull("cell_value"))
    return list_distinct_values(cells_df, order_by, max_values, n_per_end).drop(
        "n_cells"
    )


def list_distinct_values(
    cells_df: DataFrame,
    order_by: Sequence[str],
    max_values: int = 30,
    n_per_end: int = 5,
) -> DataFrame:
    """List distinct values and their `n_cells` from unpivoted `column_name`/`cell_value` rows.

    Ordering and truncation match `list_column_domains`. The head and tail each use a rank limit,
    which Spark applies before the shuffle, so a column with billions of values is never ranked
    in a single task.
    """
    values_df = checkpoint(find_first_occurrences(cells_df, order_by))
    cardinality_df = values_df.groupBy("column_name").agg(
        F.count("*").alias("n_distinct")
    )
    rank = F.col("place")
    n_distinct = F.col("n_distinct")

    def take_top_n(sort_fn, n: int) -> DataFrame:
        window = Window.partitionBy("column_name").orderBy(
            sort_fn("first_seen"), sort_fn("cell_value")
        )
        ranked_df = values_df.withColumn("place", F.row_number().over(window))
        return ranked_df.filter(rank <= n).join(cardinality_df, "column_name")

    head_df = take_top_n(F.asc, max(max_values, n_per_end)).filter(
        (n_distinct <= max_values) | (rank <= n_per_end)
    )
    tail_df = take_top_n(F.desc, n_per_end).withColumn("place", n_distinct + 1 - rank)
    return head_df.unionByName(
        tail_df.filter((n_distinct > max_values) & (rank > n_per_end))
    ).select(
        "column_name",
        rank.cast("long").alias("seen_order"),
        "cell_value",
        "n_cells",
        "n_distinct",
    )


def compute_quality_drift(
    df: DataFrame, period_col: str, sentinels: Collection[str] = SENTINELS
) -> DataFrame:
    """Compute current and previous missing rates and new-value counts by period and text column."""
    value = F.col("cell_value")
    counts_df = checkpoint(
        unpivot_text_columns(df, [period_col])
        .groupBy(value, "column_name", period_col)
        .count()
    )
    n_missing = F.sum(
        F.when(value.isNull() | value.isin(*sentinels), F.col("count")).otherwise(0)
    )
    missing_rates_df = counts_df.groupBy(period_col, "column_name").agg(
        F.sum("count").alias("n_rows"),
        (n_missing / F.sum("count")).alias("missing_share"),
    )
    new_values_df = (
        counts_df.filter(value.isNotNull())
        .groupBy(value, "column_name")
        .agg(F.min(period_col).alias(period_col))
        .groupBy(period_col, "column_name")
        .agg(F.count("*").alias("n_new_values"))
    )
    window = Window.partitionBy("column_name").orderBy(period_col)
    return missing_rates_df.join(
        new_values_df, [period_col, "column_name"], "left"
    ).select(
        *missing_rates_df.columns,
        F.lag("missing_share").over(window).alias("previous_share"),
        F.zeroifnull("n_new_values").alias("n_new_values"),
    )
