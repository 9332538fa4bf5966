"""Load raw into staging: deduplicate by key, cast to the staging schema and upsert."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelmart.functions.dates import as_date
from fuelmart.functions.numbers import safe_decimal
from fuelmart.operators.cleaning import conform_columns
from fuelmart.operators.merge import dedupe_latest, upsert
from fuelmart.plans.freshness import (
    SOURCE_DIGESTS_KEY,
    find_changed_partitions,
    compute_partition_digests,
)
from fuelmart.plans.warehouse import Warehouse
from fuelmart.schemas import AREA_GRAIN, MARGIN, UNIT, WEEK, WEEK_END, WHOLESALE, Grain
from fuelmart.sources.tables import WRITTEN_AT
from fuelmart.task_sizes import tune_shuffle_partitions

# Flags staging as a copy of raw with duplicates. It then has no staging-only rows to preserve.
_HAS_DUPLICATES_KEY = "with_repeats"


def staging_conversions() -> dict[str, Column]:
    """Return the conversion expressions for columns that differ between raw and staging."""
    return {
        WEEK: as_date(WEEK),
        WEEK_END: as_date(WEEK_END),
        UNIT: F.upper(UNIT),
        WHOLESALE: safe_decimal(F.col(WHOLESALE)),
        MARGIN: safe_decimal(F.col(MARGIN)),
    }


def cast_to_staging(raw_df: DataFrame, grain: Grain = AREA_GRAIN) -> DataFrame:
    """Cast raw rows to the staging schema. Unparseable numbers become null."""
    return conform_columns(raw_df, grain.staging.names, staging_conversions())


def raw_key_columns(grain: Grain = AREA_GRAIN) -> list[Column]:
    """Return the staging key columns for raw rows, truncating the week start to a date."""
    return [
        as_date(WEEK).alias(WEEK) if name == WEEK else F.col(name)
        for name in grain.keys
    ]


def precedence_columns(raw_df: DataFrame, grain: Grain = AREA_GRAIN) -> list[str]:
    """Return the ordering columns for deduplication, which keeps the greatest row per key.

    For rows read from the raw table with their write time, ties go to the later load.
    """
    load_order = [WRITTEN_AT] if WRITTEN_AT in raw_df.columns else []
    return [WEEK, *grain.arrival, *load_order]


def deduplicate_raw(raw_df: DataFrame, grain: Grain = AREA_GRAIN) -> DataFrame:
    """Return the latest raw row per key, with its week start cast to a date."""
    _, *tiebreakers = precedence_columns(raw_df, grain)
    dated_df = raw_df.withColumns({"_start": F.col(WEEK), WEEK: as_date(WEEK)})
    return dedupe_latest(dated_df, grain.keys, ["_start", *tiebreakers]).drop("_start")


def merge_raw(
    staging_df: DataFrame, raw_df: DataFrame, grain: Grain = AREA_GRAIN
) -> DataFrame:
    """Upsert the latest raw row per key into `staging_df`, and return the result."""
    return upsert(
        staging_df, cast_to_staging(deduplicate_raw(raw_df, grain), grain), grain.keys
    )


def merge_months(
    warehouse: Warehouse,
    raw_df: DataFrame,
    months: list[str],
    metadata: dict | None = None,
) -> None:
    """Merge raw rows for the given months into staging. No other partition is read or written."""
    merged_df = merge_raw(warehouse.staging.read(months), raw_df, warehouse.grain)
    warehouse.staging.replace_partitions(merged_df, note=metadata)


def refresh(warehouse: Warehouse) -> None:
    """Incrementally update staging from raw, preserving rows that exist only in staging.

    Only the months in which raw has changed since the last refresh are merged. If the last rebuild
    kept duplicates, staging is rebuilt without them, so a merge never sees duplicate keys.
    """
    raw, staging = warehouse.raw, warehouse.staging
    digests = compute_partition_digests(raw)
    if staging.note().get(_HAS_DUPLICATES_KEY):
        rebuild(warehouse, deduplicate=True)
    elif changed_months := find_changed_partitions(digests, staging):
        raw_df = raw.read_stamped(changed_months)
        with tune_shuffle_partitions(
            warehouse.spark, raw.size(changed_months) + staging.size(changed_months)
        ):
            merge_months(
                _align_keys_with_sort_order(warehouse),
                raw_df,
                changed_months,
                {SOURCE_DIGESTS_KEY: digests},
            )
    staging.ensure()


def _align_keys_with_sort_order(warehouse: Warehouse) -> Warehouse:
    """Return a copy of the warehouse with its key reordered so that raw's sort columns come first.

    A merge sorts by the key. This order keeps similar rows together, so shuffle data compresses well.
    """
    grain = warehouse.grain
    sort_columns = warehouse.raw.layout.sort_by
    keys = sorted(grain.keys, key=lambda name: name not in sort_columns)
    return replace(warehouse, grain=replace(grain, keys=tuple(keys)))


def rebuild(warehouse: Warehouse, deduplicate: bool = False) -> None:
    """Overwrite staging with a typed copy of raw, optionally keeping only the latest row per key."""
    raw, grain = warehouse.raw, warehouse.grain
    if deduplicate:
        raw_df = deduplicate_raw(raw.read_stamped(), grain)
        metadata = {SOURCE_DIGESTS_KEY: compute_partition_digests(raw)}
    else:
        raw_df = raw.read()
        metadata = {_HAS_DUPLICATES_KEY: True}
    warehouse.staging.replace(cast_to_staging(raw_df, grain), metadata)
