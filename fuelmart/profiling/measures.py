"""Exact and approximate column statistics."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelmart.functions.columns import (
    NUMERIC_TYPE_CATEGORIES,
    explode_records,
    named,
    nan_to_null,
)
from fuelmart.functions.sets import SKETCH_LG_CONFIG_K
from fuelmart.operators.cleaning import select_by_type
from fuelmart.operators.distributions import (
    compute_moments,
    compute_quantiles,
    value_counts,
)

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def get_measure_columns(df: DataFrame, id_columns: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns, excluding `id_columns`."""
    return select_by_type(df, *NUMERIC_TYPE_CATEGORIES).drop(*id_columns).columns


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, range and exact quartiles per column, ignoring NaN."""
    keys = ["column_name"]
    unpivoted = explode_records(
        {"column_name": F.lit(name), "cell": named(name).cast("double")}
        for name in columns
    )
    counts_df = value_counts(df.select(unpivoted), keys, F.col("cell"))
    column_names_df = df.sparkSession.tvf.explode(F.lit(list(columns))).toDF(*keys)
    stats_df = compute_moments(counts_df, keys).join(
        compute_quantiles(counts_df, keys, QUARTILES), keys
    )
    return column_names_df.join(stats_df, keys, "left").select(
        *keys,
        F.zeroifnull("n_values").alias("n_values"),
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def estimate_percentiles(
    df: DataFrame,
    group_col: str,
    columns: Sequence[str],
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate percentiles of each column per non-null value of `group_col`.

    Each estimate is an observed value whose rank is within `rank_error` of the percentile.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    values = {name: nan_to_null(df.schema[name]).cast("double") for name in columns}
    summaries = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(value).alias("n_values"),
                F.percentile_approx(value, fractions, round(1 / rank_error)).alias(
                    "estimates"
                ),
            )
            for name, value in values.items()
        ]
    )
    exploded_estimates = explode_records(
        {
            "percent_point": F.lit(percentile).cast("long"),
            "estimate": F.col("estimates")[index],
        }
        for index, percentile in enumerate(percentiles)
    )
    return (
        df.filter(F.isnotnull(group_col))
        .groupBy(group_col)
        .agg(summaries.alias("summaries"))
        .select(group_col, F.inline("summaries"))
        .filter(F.col("n_values") > 0)
        .select("*", exploded_estimates)
        .select(group_col, "column_name", "percent_point", "n_values", "estimate")
    )


def estimate_distinct(df: DataFrame, group_col: str, label_col: str) -> DataFrame:
    """Compute each column's exact `n_values` and approximate `n_distinct`, per group and overall.

    The overall rows, labelled `ALL`, merge the per-group HLL sketches, so the table is scanned
    once. Values are hashed first because the sketches support few types and ignore empty strings.
    """
    hashes = [
        F.when(nan_to_null(field).isNotNull(), F.xxhash64(named(field.name))).alias(
            field.name
        )
        for field in df.schema
    ]
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(named(name)).alias("n_values"),
            F.hll_sketch_agg(named(name), SKETCH_LG_CONFIG_K).alias("sketch"),
        )
        for name in df.columns
    ]
    sketches_df = (
        df.select(named(group_col).alias("_group"), *hashes)
        .groupBy("_group")
        .agg(F.array(*summaries).alias("summaries"))
        .withColumn(
            label_col, F.explode(F.array(F.col("_group").cast("string"), F.lit("ALL")))
        )
        .select(label_col, F.inline("summaries"))
    )
    column_names_df = df.sparkSession.tvf.explode(F.lit(df.columns)).toDF("column_name")
    default_totals_df = column_names_df.withColumns(
        {label_col: F.lit("ALL"), "n_values": F.lit(0)}
    )
    return (
        sketches_df.unionByName(default_totals_df, allowMissingColumns=True)
        .groupBy(label_col, "column_name")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_distinct"),
        )
        .withColumn("n_distinct", F.least("n_distinct", "n_values"))
    )
