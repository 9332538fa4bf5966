"""Exact statistics for groups that may be too large for a single task.

All statistics are computed from value counts: one row per group and distinct `value`, with its
count `n`. Measured values repeat heavily, so map-side aggregation removes nearly all of the
data volume before the shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelmart.operators.joins import broadcast_if_small, join_groups
from fuelmart.operators.ordering import add_running_totals
from fuelmart.session import checkpoint

# Maximum number of distinct values per group to process in a single task.
MAX_VALUES_PER_TASK = 50_000


def value_counts(
    df: DataFrame, keys: Sequence[str], value: Column, weight: Column | None = None
) -> DataFrame:
    """Count each group's values, ignoring null and NaN. The result is checkpointed."""
    count = F.count("*") if weight is None else F.sum(weight)
    value = value.cast("double")
    valid_df = df.filter(value.isNotNull() & ~F.isnan(value))
    return checkpoint(
        valid_df.groupBy(*keys, value.alias("value")).agg(count.alias("n"))
    )


def find_oversized_groups(
    counts_df: DataFrame, keys: Sequence[str], max_values: int
) -> DataFrame:
    """Return the keys of groups with more than `max_values` distinct values."""
    sizes_df = counts_df.groupBy(*keys).agg(F.count("*").alias("_size"))
    return sizes_df.filter(F.col("_size") > max_values).drop("_size")


def compute_quantiles(
    counts_df: DataFrame,
    keys: Sequence[str],
    fractions: Mapping[str, float],
    max_values: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Compute one quantile column per named fraction p, linearly interpolated at p * (n - 1).

    Spark's `percentile` holds a group's distinct values in one task, so it is used only for
    groups within `max_values`. Larger groups are ranked across tasks.
    """
    oversized_keys = find_oversized_groups(counts_df, keys, max_values)
    if oversized_keys.isEmpty():
        return _quantiles_in_one_task(counts_df, keys, fractions)
    oversized_keys = broadcast_if_small(oversized_keys)
    ranked_df = add_running_totals(
        join_groups(counts_df, oversized_keys, keys, "semi"),
        keys,
        ["value"],
        F.col("n"),
    )
    large_results = ranked_df.groupBy(*keys).agg(
        *[
            _interpolate_quantile(fraction).alias(name)
            for name, fraction in fractions.items()
        ]
    )
    small_counts = join_groups(counts_df, oversized_keys, keys, "anti")
    return _quantiles_in_one_task(small_counts, keys, fractions).unionByName(
        large_results
    )


def _quantiles_in_one_task(
    counts_df: DataFrame, keys: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    quantiles_df = counts_df.groupBy(*keys).agg(
        F.percentile("value", list(fractions.values()), F.col("n")).alias("_found")
    )
    return quantiles_df.select(
        *keys,
        *[F.col("_found")[index].alias(name) for index, name in enumerate(fractions)],
    )


def _interpolate_quantile(fraction: float) -> Column:
    position = (F.col("group_total") - 1) * fraction
    lower = F.min(F.when(F.col("running_total") > F.floor(position), F.col("value")))
    upper = F.min(F.when(F.col("running_total") > F.ceil(position), F.col("value")))
    weight = F.min(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        (1 - weight) * lower + weight * upper
    )


def compute_medians(
    df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Compute each group's exact median of `value` as `output_col`."""
    return compute_quantiles(value_counts(df, keys, value), keys, {output_col: 0.5})


def compute_moments(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `n_values`, `mean_value`, sample `std_value`, `min_value` and `max_value` per group.

    Uses the two-pass algorithm, which is numerically stable when the variance is small.
    """
    value, n = F.col("value"), F.col("n")
    means_df = counts_df.groupBy(*keys).agg(
        (F.sum(value * n) / F.sum(n)).alias("_mean")
    )
    sum_of_squares = F.sum(n * F.pow(value - F.col("_mean"), 2))
    return (
        join_groups(counts_df, broadcast_if_small(means_df), keys)
        .groupBy(*keys)
        .agg(
            F.sum(n).alias("n_values"),
            F.min("_mean").alias("mean_value"),
            F.sqrt(F.try_divide(sum_of_squares, F.sum(n) - 1)).alias("std_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )
