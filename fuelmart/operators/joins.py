"""Helpers for joining per-group aggregates back to their rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelmart.session import checkpoint

MAX_BROADCAST_ROWS = 500_000


def join_groups(
    df: DataFrame, groups_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `groups_df` to `df` on null-safe keys, so null forms a group as it does in `groupBy`."""
    aliases = {key: f"_group_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(groups_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Checkpoint a narrow aggregate and add a broadcast hint if it has at most `max_rows` rows.

    Broadcasting avoids shuffling the large side, so a hot key cannot slow the join. Larger inputs
    fall back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    df = checkpoint(df)
    return F.broadcast(df) if df.count() <= max_rows else df
