"""Deterministic sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelmart.operators.joins import join_groups


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    id_cols: Sequence[str],
    size: int,
    seed: int = 0,
) -> DataFrame:
    """Sample up to `size` rows per stratum and add the stratum's row count as `group_rows`.

    Rows with the lowest hash of `id_cols` are selected, so the sample is independent of row order
    and partitioning. Spark applies the limit both before and after the shuffle, so a stratum's
    task receives at most `size` rows per map task rather than the whole stratum.
    """
    hash_window = Window.partitionBy(*strata).orderBy(
        F.xxhash64(F.lit(seed), *id_cols), *id_cols
    )
    sample_df = df.withColumn("_draw", F.row_number().over(hash_window)).filter(
        F.col("_draw") <= size
    )
    sizes_df = df.groupBy(*strata).agg(F.count("*").alias("group_rows"))
    return join_groups(sample_df.drop("_draw"), sizes_df, strata)
