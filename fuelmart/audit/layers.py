"""Reconciliation between staging and its upstream layers.

Each side is reduced to one row per key before joining, which prevents key skew. Both sides grow
with the data and compress very well, so the joins are hinted to use sort-merge, never broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelmart.config import LoadConfig
from fuelmart.functions.dates import as_date
from fuelmart.plans.batches import filter_valid_rows
from fuelmart.plans.staging import (
    precedence_columns,
    raw_key_columns,
    cast_to_staging,
    deduplicate_raw,
)
from fuelmart.schemas import AREA_GRAIN, ISSUE, KEY, PRICE, WEEK

_JOIN_KEY = list(AREA_GRAIN.keys)


def find_pending_changes(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the keys a refresh would `insert` or `update` and the changed columns, skipping no-ops."""
    value_cols = [name for name in staged.columns if name not in KEY]
    existing = staged.select(*KEY, F.struct(*value_cols).alias("old")).hint("merge")
    old = F.col("old")
    changed_cols = [
        F.when(~old[name].eqNullSafe(F.col(name)), name) for name in value_cols
    ]
    return (
        cast_to_staging(deduplicate_raw(raw))
        .join(existing, _JOIN_KEY, "left")
        .select(
            *KEY,
            F.when(old.isNull(), "insert").otherwise("update").alias("merge_action"),
            F.when(old.isNotNull(), F.concat_ws("|", *changed_cols)).alias(
                "changed_columns"
            ),
            old[PRICE].alias("old_price"),
            F.col(PRICE).alias("new_price"),
        )
        .filter(~F.col("changed_columns").eqNullSafe(""))
    )


def find_late_and_corrected_rows(
    feed: DataFrame, staged: DataFrame, config: LoadConfig
) -> DataFrame:
    """Find valid feed rows for already staged weeks that are `late` or have a `corrected` price."""
    max_staged_week = staged.agg(F.max(WEEK)).scalar()
    candidates = filter_valid_rows(feed, config).filter(
        as_date(WEEK) <= max_staged_week
    )
    latest = deduplicate_raw(candidates).select(
        *KEY, ISSUE, F.col(PRICE).alias("feed_price")
    )
    return (
        latest.join(_select_staged_prices(staged), _JOIN_KEY, "left")
        .filter(~F.col("feed_price").eqNullSafe(F.col("staged_price")))
        .select(
            *KEY,
            F.when(F.isnull("staged_price"), "late")
            .otherwise("corrected")
            .alias("missed_kind"),
            ISSUE,
            "feed_price",
            "staged_price",
            F.datediff(ISSUE, WEEK).cast("long").alias("days_old"),
        )
    )


def reconcile(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Count keys per week: raw only, staging only, and in both with matching or differing prices."""
    raw_by_key = raw.groupBy(*raw_key_columns()).agg(
        F.count("*").alias("n_rows"),
        F.max_by(PRICE, F.struct(*precedence_columns(raw))).alias("raw_price"),
    )
    raw_price = F.col("raw_price")
    staged_price = F.col("staged_price")
    return (
        raw_by_key.join(_select_staged_prices(staged), _JOIN_KEY, "full")
        .groupBy(WEEK)
        .agg(
            F.zeroifnull(F.sum("n_rows")).alias("raw_rows"),
            F.count_if(staged_price.isNull()).alias("only_raw"),
            F.count_if(raw_price.isNull()).alias("only_staged"),
            F.count_if(raw_price == staged_price).alias("same_price"),
            F.count_if(raw_price != staged_price).alias("other_price"),
        )
    )


def _select_staged_prices(staged: DataFrame) -> DataFrame:
    return staged.select(*KEY, F.col(PRICE).alias("staged_price")).hint("merge")
