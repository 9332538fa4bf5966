"""Archiving of loaded batches, and recovery of all other tables from the archive."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelmart.functions.dates import as_date
from fuelmart.operators.joins import broadcast_if_small
from fuelmart.plans import fact, staging
from fuelmart.plans.control import write_watermark
from fuelmart.plans.warehouse import Warehouse
from fuelmart.schemas import BATCH_DATE, ISSUE, WATERMARK, WEEK
from fuelmart.sources.tables import Table


def archive_batch(archive: Table, rows: DataFrame, batch_date: date | Column) -> None:
    """Write rows to their batch date's archive partition, overwriting its existing contents."""
    archive.replace_partitions(
        rows.withColumn(BATCH_DATE, F.lit(batch_date)), grouped=True
    )


def read_archived_rows(archive: Table, batch_dates: Iterable[date]) -> DataFrame:
    """Read the archived batches for the given dates, in the raw table's schema."""
    return archive.read([day.isoformat() for day in batch_dates]).drop(BATCH_DATE)


def archive_issues(archive: Table, rows: DataFrame) -> None:
    """Archive each issue under its latest week, keeping only the latest issue per partition."""
    partitions_df = (
        rows.groupBy(ISSUE)
        .agg(F.max(as_date(WEEK)).alias(BATCH_DATE))
        .dropna()
        .groupBy(BATCH_DATE)
        .agg(F.max(ISSUE).alias(ISSUE))
    )
    archive_batch(
        archive, rows.join(broadcast_if_small(partitions_df), ISSUE), F.col(BATCH_DATE)
    )


def restore(warehouse: Warehouse) -> date | None:
    """Rebuild the raw, staging and fact tables from the archive alone, then write the watermark.

    Returns the restored watermark, or None without writing anything if the archive is empty.
    """
    batch_dates = [
        date.fromisoformat(partition) for partition in warehouse.archive.partitions()
    ]
    if not batch_dates:
        return None
    warehouse.raw.replace(read_archived_rows(warehouse.archive, batch_dates))
    staging.rebuild(warehouse, deduplicate=True)
    fact.publish(warehouse)
    write_watermark(warehouse.control, batch_dates[-1])
    return batch_dates[-1]


def compute_recovery_totals(warehouse: Warehouse) -> DataFrame:
    """Return weekly raw and fact row counts, mean price and the watermark to verify a recovery."""
    raw_counts = warehouse.raw.read().groupBy(as_date(WEEK).alias(WEEK)).count()
    watermark = warehouse.control.read().agg(F.max(WATERMARK)).scalar()
    return raw_counts.join(
        fact.compute_weekly_stats(warehouse.fact.read()), WEEK, "full"
    ).select(
        WEEK,
        F.zeroifnull("count").alias("raw_rows"),
        F.zeroifnull("n_rows").alias("fact_rows"),
        "mean_price",
        watermark.alias("restored_mark"),
    )
