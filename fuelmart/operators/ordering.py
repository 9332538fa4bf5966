"""Order-dependent operators that avoid sorting a whole table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelmart.functions.columns import named
from fuelmart.operators.joins import broadcast_if_small, join_groups
from fuelmart.session import checkpoint


def preview(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first `n` rows with a 1-based `row_position`. Each task emits at most `n` rows."""
    sort_cols = [named(name) for name in order_by]
    position = F.row_number().over(Window.orderBy(*sort_cols)).cast("long")
    return df.orderBy(*sort_cols).limit(n).select(position.alias("row_position"), "*")


def add_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Add `running_total`, the inclusive cumulative sum of `weight` per group, and `group_total`.

    Rows are range-partitioned evenly, so a large group spans many tasks. Each partition is summed
    independently and offset by the totals of the preceding partitions. `order_by` must be unique
    within a group. The checkpoint ensures both passes use the same sampled range bounds.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)
    offsets_df = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *keys,
            "_range",
            (
                F.sum("_weight").over(group_window.orderBy("_range")) - F.col("_weight")
            ).alias("_offset"),
            F.sum("_weight").over(group_window).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        join_groups(partitioned_df, broadcast_if_small(offsets_df), [*keys, "_range"])
        .withColumn(
            "running_total", F.col("_offset") + F.sum(weight).over(running_window)
        )
        .drop("_range", "_offset")
    )


def sort_rows(df: DataFrame, order_by: Sequence[str], position_col: str) -> DataFrame:
    """Sort ascending by the unique `order_by` and add a 1-based row number as `position_col`."""
    numbered_df = add_running_totals(df, (), order_by, F.lit(1)).drop("group_total")
    return numbered_df.withColumnRenamed("running_total", position_col).orderBy(
        position_col
    )
