"""Publish the fact table and serve it to the dashboard."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelmart.functions.dates import as_date
from fuelmart.plans.calendar import calendar_attributes, extend_calendar
from fuelmart.plans.freshness import (
    SOURCE_DIGESTS_KEY,
    find_changed_partitions,
    compute_partition_digests,
)
from fuelmart.plans.staging import merge_raw
from fuelmart.plans.warehouse import Warehouse
from fuelmart.schemas import (
    DAY,
    ISSUE,
    MARGIN,
    PRICE,
    PRODUCT,
    QUARTER,
    STATE,
    STATIONS,
    WEEK,
    YEAR,
)
from fuelmart.sources.catalog import register_table
from fuelmart.sources.tables import Table


def publish(warehouse: Warehouse) -> None:
    """Sync the fact table with staging, copying only the months changed since the last publish.

    Staging files are already clustered by week, so copying them needs no shuffle.
    """
    staging, fact = warehouse.staging, warehouse.fact
    digests = compute_partition_digests(staging)
    if SOURCE_DIGESTS_KEY not in fact.note():
        fact.replace(staging.read(), {SOURCE_DIGESTS_KEY: digests}, grouped=True)
    elif changed_months := find_changed_partitions(digests, fact):
        weeks = [
            week for week in fact.partitions() if f"{week[:-2]}01" in changed_months
        ]
        fact.replace_partitions(
            staging.read(changed_months),
            weeks,
            {SOURCE_DIGESTS_KEY: digests},
            grouped=True,
        )
    _refresh_calendar_and_catalog(warehouse)


def overwrite_fact(warehouse: Warehouse, staging_df: DataFrame) -> None:
    """Overwrite the entire fact table with the given staging rows."""
    warehouse.fact.replace(staging_df)
    _refresh_calendar_and_catalog(warehouse)


def _refresh_calendar_and_catalog(warehouse: Warehouse) -> None:
    """Extend the calendar to cover the fact table if needed, and update the catalog."""
    weeks = [date.fromisoformat(week) for week in warehouse.fact.partitions()]
    extend_calendar(warehouse.calendar, weeks)
    for table, name in warehouse.catalog_names.items():
        register_table(getattr(warehouse, table), name)


def rewrite_affected_weeks(warehouse: Warehouse, last_merged: date) -> list[date]:
    """Merge raw directly into the fact table for the weeks affected by issues after `last_merged`.

    Returns the affected weeks. Other fact partitions are neither read nor written.
    """
    raw, fact = warehouse.raw, warehouse.fact
    affected_weeks_df = (
        raw.read().filter(F.col(ISSUE) > last_merged).select(as_date(WEEK)).distinct()
    )
    weeks = sorted(week for (week,) in affected_weeks_df.collect())
    if weeks:
        existing_df = fact.read([week.isoformat() for week in weeks])
        months = {week.replace(day=1).isoformat() for week in weeks}
        raw_df = raw.read_stamped(months).filter(as_date(WEEK).isin(weeks))
        fact.replace_partitions(merge_raw(existing_df, raw_df, warehouse.grain))
        _refresh_calendar_and_catalog(warehouse)
    return weeks


def compute_weekly_stats(fact: DataFrame) -> DataFrame:
    """Return the row count and unweighted mean price per week."""
    return fact.groupBy(WEEK).agg(
        F.count("*").alias("n_rows"), F.avg(PRICE).alias("mean_price")
    )


def compute_weekly_totals(fact: DataFrame) -> DataFrame:
    """Return weekly control totals for reconciling the published fact table with staging."""
    subtotals = fact.groupBy(WEEK, STATE, PRODUCT).agg(
        F.count("*").alias("n_rows"),
        *[F.sum(name).alias(name) for name in (STATIONS, MARGIN, PRICE)],
    )
    return subtotals.groupBy(WEEK).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_distinct(STATE).alias("n_states"),
        F.count_distinct(PRODUCT).alias("n_products"),
        F.sum(STATIONS).alias("total_stations"),
        F.sum(MARGIN).alias("total_margin"),
        (F.sum(PRICE) / F.sum("n_rows")).alias("mean_price"),
    )


def compute_quarterly_totals(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join the fact to the calendar and aggregate by product, year and quarter, as a dashboard does."""
    weekly_df = fact.groupBy(PRODUCT, WEEK).agg(
        F.count("*").alias("n_rows"), F.sum(PRICE).alias(PRICE)
    )
    by_quarter = weekly_df.join(calendar, F.col(WEEK) == F.col(DAY)).groupBy(
        PRODUCT, YEAR, QUARTER
    )
    return by_quarter.agg(
        F.sum("n_rows").alias("n_rows"),
        F.max(WEEK).alias("latest_week"),
        (F.sum(PRICE) / F.sum("n_rows")).alias("mean_price"),
    )


def select_quarters(
    fact: DataFrame, calendar: DataFrame, year: int, quarters: Collection[int]
) -> DataFrame:
    """Return the fact rows whose week starts in the given quarters of `year`.

    The dates (366 at most) are collected into a literal filter to enable partition pruning.
    """
    days_df = calendar.filter((F.col(YEAR) == year) & F.col(QUARTER).isin(*quarters))
    return fact.filter(
        F.col(WEEK).isin([day for (day,) in days_df.select(DAY).collect()])
    )


def export_extract(fact: DataFrame, path: str) -> DataFrame:
    """Overwrite the denormalised table that the dashboard imports, and return it as read back.

    Calendar attributes are derived without a join, so there is no shuffle and no row is dropped.
    """
    denormalised_df = fact.withColumns(calendar_attributes(WEEK))
    extract = Table(fact.sparkSession, path, denormalised_df.schema)
    extract.replace(denormalised_df)
    return extract.read()
