"""Rollback of a previously loaded issue."""

from datetime import date

from pyspark.sql import functions as F

from fuelmart.plans import fact, staging
from fuelmart.plans.warehouse import Warehouse
from fuelmart.schemas import ISSUE
from fuelmart.sources.tables import Table


def withdraw(warehouse: Warehouse, issue_date: date) -> None:
    """Delete an issue from every table and restore the values it overwrote.

    Each key in the issue is rebuilt by deduplicating its remaining raw rows, or deleted if none
    remain. Other keys are unchanged. Raw is updated last because it identifies the affected keys,
    so an interrupted withdrawal can be completed by rerunning it.
    """
    raw, grain = warehouse.raw, warehouse.grain
    is_withdrawn = F.col(ISSUE) == issue_date
    months = raw.layout.partitions_of(raw.read().filter(is_withdrawn))
    if months:
        versions_df = raw.read_stamped(months)
        affected_keys_df = (
            versions_df.filter(is_withdrawn)
            .select(*staging.raw_key_columns(grain))
            .distinct()
        )
        deduplicated_df = staging.cast_to_staging(
            staging.deduplicate_raw(versions_df.filter(~is_withdrawn), grain), grain
        )
        restored_df = deduplicated_df.join(affected_keys_df, list(grain.keys), "semi")
        unaffected_df = warehouse.staging.read(months).join(
            affected_keys_df, list(grain.keys), "anti"
        )
        note = warehouse.staging.note()
        warehouse.staging.replace_partitions(
            unaffected_df.unionByName(restored_df), months, note
        )
    fact.publish(warehouse)
    archive = warehouse.archive
    _delete_issue_rows(
        archive,
        archive.layout.partitions_of(archive.read().filter(is_withdrawn)),
        issue_date,
    )
    _delete_issue_rows(raw, months, issue_date)


def _delete_issue_rows(table: Table, partitions: list[str], issue_date: date) -> None:
    if partitions:
        remaining_df = table.read(partitions).filter(F.col(ISSUE) != issue_date)
        table.replace_partitions(remaining_df, partitions, grouped=True)
