"""Audits for duplicate keys, price revisions and duplicate files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelmart.operators.merge import dedupe_latest
from fuelmart.plans.staging import raw_key_columns
from fuelmart.schemas import (
    AREA_GRAIN,
    ISSUE,
    KEY,
    PRICE,
    PRODUCT,
    RECEIVED,
    ROW_ID,
    STATE,
    WEEK,
    WORKBOOK,
)


def find_duplicate_keys(raw_df: DataFrame) -> DataFrame:
    """Find duplicate keys, labeled `resent` (same row ID), `restated` (same price) or `conflict`."""
    duplicate_kind = (
        F.when(F.min(ROW_ID) == F.max(ROW_ID), "resent")
        .when(F.min(PRICE) == F.max(PRICE), "restated")
        .otherwise("conflict")
    )
    key_stats_df = raw_df.groupBy(*raw_key_columns()).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(ISSUE).alias("n_issues"),
        F.min(PRICE).alias("min_price"),
        F.max(PRICE).alias("max_price"),
        duplicate_kind.alias("duplicate_kind"),
    )
    return key_stats_df.filter(F.col("n_rows") > 1).select(
        *KEY, *key_stats_df.drop(*KEY).columns
    )


def build_revision_history(feed_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per key, each version valid from its issue until the next.

    Rows are deduplicated first, so each window partition holds at most one row per issue.
    """
    valid_df = feed_df.dropna(subset=[WEEK, STATE, PRODUCT, PRICE]).filter(
        F.col(PRICE) > 0
    )
    deduped_df = dedupe_latest(valid_df, [*raw_key_columns(), ISSUE], [WEEK, ROW_ID])
    key_window = Window.partitionBy(*AREA_GRAIN.keys).orderBy(ISSUE)
    return (
        deduped_df.select(*raw_key_columns(), ISSUE, PRICE)
        .withColumn("price_before", F.lag(PRICE).over(key_window))
        .filter(~F.col(PRICE).eqNullSafe(F.col("price_before")))
        .select(
            *KEY,
            F.row_number().over(key_window).cast("long").alias("version_no"),
            PRICE,
            F.col(ISSUE).alias("valid_from"),
            F.lead(ISSUE).over(key_window).alias("valid_to"),
        )
    )


def find_duplicate_files(workbooks_df: DataFrame) -> DataFrame:
    """Return one row per duplicated content hash. Only hashes are shuffled, not file contents."""
    return (
        workbooks_df.groupBy(F.sha2("file_bytes", 256).alias("sha256"))
        .agg(
            F.count("*").alias("n_files"),
            F.min_by(WORKBOOK, F.struct(RECEIVED, WORKBOOK)).alias("first_workbook_id"),
            F.min(RECEIVED).alias("first_received"),
            F.max(RECEIVED).alias("last_received"),
        )
        .filter(F.col("n_files") > 1)
    )
