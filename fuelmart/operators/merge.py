"""Deduplication and upsert by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MULTIPLE_MATCH_ERROR = "upsert refused: several source rows match the target row "


def dedupe_latest(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest `order_by` for each key, with nulls ordered last.

    Spark plans the rank-one filter as a window group limit before and after the shuffle, so each
    map task emits one row per key, even for a hot key.
    """
    latest_first = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    ranked_df = df.withColumn("_rank", F.row_number().over(latest_first))
    return ranked_df.filter(F.col("_rank") == 1).drop("_rank")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert `source` into `target` like SQL `MERGE`: update matches, insert new keys, keep the rest.

    Source values overwrite target values, including with nulls. Null keys never match. The job
    fails if multiple source rows match a target row, as the result would be nondeterministic. A
    source deduplicated by `dedupe_latest` on the same keys is not shuffled or sorted again.
    """
    value_cols = [name for name in target.columns if name not in keys]
    key_count = F.count("*").over(Window.partitionBy(*keys))
    incoming_df = source.select(
        *keys, F.struct(*value_cols).alias("_new"), key_count.alias("_claims")
    )
    new_row = F.col("_new")
    is_ambiguous = F.col("_stored") & (F.col("_claims") > 1)
    match_error = F.raise_error(
        F.concat(F.lit(MULTIPLE_MATCH_ERROR), F.to_json(F.struct(*keys)))
    )
    updates = {
        name: F.when(new_row.isNull(), F.col(name)).otherwise(new_row[name])
        for name in value_cols
    }
    return (
        target.withColumn("_stored", F.lit(True))
        .join(incoming_df, list(keys), "full")
        .filter(F.when(is_ambiguous, match_error).otherwise(True))
        .withColumns(updates)
        .select(*target.columns)
    )
