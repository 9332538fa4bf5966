"""Compaction of the append-only raw table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelmart.plans.staging import precedence_columns, raw_key_columns
from fuelmart.plans.warehouse import Warehouse
from fuelmart.session import checkpoint


def compact(warehouse: Warehouse) -> DataFrame:
    """Overwrite raw with the latest row per key. Merging it into staging gives the same result.

    Returns the retained rows with `n_versions`, the number of rows per key before compaction.
    """
    raw, grain = warehouse.raw, warehouse.grain
    raw_df = raw.read_stamped()
    latest_row = F.max_by(
        F.struct(*grain.raw.names), F.struct(*precedence_columns(raw_df, grain))
    )
    grouped = raw_df.groupBy(*raw_key_columns(grain))
    latest_df = grouped.agg(
        latest_row.alias("winner"), F.count("*").alias("n_versions")
    )
    compacted_df = checkpoint(latest_df.select("winner.*", "n_versions"))
    raw.replace(compacted_df.drop("n_versions"))
    return compacted_df
