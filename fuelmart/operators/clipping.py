"""Sigma clipping: group means computed by iteratively removing outliers until convergence."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelmart.operators.distributions import (
    MAX_VALUES_PER_TASK,
    compute_moments,
    find_oversized_groups,
)
from fuelmart.operators.joins import broadcast_if_small, join_groups
from fuelmart.session import checkpoint, enable_pickle_by_value

# Prevents floating-point error from dropping a value that lies exactly on the threshold.
CLIP_TOLERANCE = 1e-9

_RESULT_TYPES = {
    "n_rows": "long",
    "n_kept": "long",
    "n_rounds": "long",
    "plain_mean": "double",
    "clipped_mean": "double",
}


def compute_clipped_means(
    counts_df: DataFrame,
    keys: Sequence[str],
    n_sigma: float = 3.0,
    max_values: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Sigma-clip each group's value counts at `n_sigma` standard deviations until convergence.

    Returns `n_rows`, `n_kept`, `n_rounds` (iterations that dropped a value), `plain_mean` and
    `clipped_mean`. Groups with at most `max_values` distinct values are processed in a single
    task. Larger groups stay distributed and need one aggregation per iteration.
    """
    if n_sigma < 1:
        raise ValueError("a limit below one deviation could drop every value")
    oversized_keys = find_oversized_groups(counts_df, keys, max_values)
    if oversized_keys.isEmpty():
        return _clip_within_tasks(counts_df, keys, n_sigma)
    oversized_keys = broadcast_if_small(oversized_keys)
    small_results = _clip_within_tasks(
        join_groups(counts_df, oversized_keys, keys, "anti"), keys, n_sigma
    )
    large_counts = checkpoint(join_groups(counts_df, oversized_keys, keys, "semi"))
    return small_results.unionByName(_clip_distributed(large_counts, keys, n_sigma))


def _clip_within_tasks(
    counts_df: DataFrame, keys: Sequence[str], n_sigma: float
) -> DataFrame:
    enable_pickle_by_value()

    @F.pandas_udf(", ".join(f"{name} {dtype}" for name, dtype in _RESULT_TYPES.items()))
    def clip_udf(values: pd.Series, weights: pd.Series) -> pd.DataFrame:
        results = [
            _sigma_clip_group(*group, n_sigma)
            for group in zip(values, weights, strict=True)
        ]
        return pd.DataFrame(results, columns=list(_RESULT_TYPES))

    entries = F.sort_array(F.collect_list(F.struct("value", "n")))
    grouped_df = counts_df.groupBy(*keys).agg(entries.alias("_entries"))
    clipped_df = grouped_df.withColumn(
        "_result", clip_udf("_entries.value", "_entries.n")
    )
    return clipped_df.select(*keys, "_result.*")


def _sigma_clip_group(values: np.ndarray, weights: np.ndarray, n_sigma: float) -> tuple:
    n_rows, means = weights.sum(), []
    while True:
        n_kept = weights.sum()
        means.append(values @ weights / n_kept)
        distances = np.abs(values - means[-1])
        std = np.sqrt(distances**2 @ weights / max(n_kept - 1, 1))
        is_outlier = distances > n_sigma * std + CLIP_TOLERANCE
        if not is_outlier.any():
            return n_rows, n_kept, len(means) - 1, means[0], means[-1]
        values = values[~is_outlier]
        weights = weights[~is_outlier]


def _clip_distributed(
    counts_df: DataFrame, keys: Sequence[str], n_sigma: float
) -> DataFrame:
    """Sigma-clip groups that are too large for a single task.

    The retained values always form an interval, so each iteration stores one row per group.
    """
    value, mean = F.col("value"), F.col("mean_value")
    min_value = F.col("min_value")
    max_value = F.col("max_value")
    threshold = F.col("std_value") * n_sigma + CLIP_TOLERANCE
    has_outliers = (
        F.greatest(max_value - mean, mean - min_value) > threshold
    ).eqNullSafe(True)
    state_cols = [*keys, "n_rows", "plain_mean", "n_rounds"]

    initial_state = {
        "n_rows": F.col("n_values"),
        "plain_mean": mean,
        "n_rounds": F.lit(0),
    }
    stats_df = broadcast_if_small(
        compute_moments(counts_df, keys).withColumns(initial_state)
    )
    while not stats_df.where(has_outliers).isEmpty():
        inliers_df = (
            join_groups(counts_df, stats_df.where(has_outliers), keys)
            .where(
                value.between(min_value, max_value) & (F.abs(value - mean) <= threshold)
            )
            .select(*state_cols, "value", "n")
        )
        clipped_df = compute_moments(inliers_df, state_cols).withColumn(
            "n_rounds", F.col("n_rounds") + 1
        )
        stats_df = broadcast_if_small(
            stats_df.where(~has_outliers).unionByName(clipped_df)
        )
    result_df = stats_df.withColumnsRenamed(
        {"n_values": "n_kept", "mean_value": "clipped_mean"}
    )
    return result_df.select(
        *keys, *[F.col(name).cast(dtype) for name, dtype in _RESULT_TYPES.items()]
    )
