"""A permissive load that quarantines invalid rows instead of rejecting the whole batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelmart.config import LoadConfig
from fuelmart.operators.cleaning import newer_than
from fuelmart.operators.validation import failed_columns, require_schema
from fuelmart.plans import fact, staging
from fuelmart.plans.archive import archive_batch
from fuelmart.plans.batches import clean_rows, build_validation_rules
from fuelmart.plans.control import latest_week, read_watermark, write_watermark
from fuelmart.plans.warehouse import Warehouse
from fuelmart.schemas import ISSUE, REQUIRED_SCHEMA, ROW_ID, WEEK
from fuelmart.session import checkpoint


def load_valid_rows(
    feed: DataFrame, warehouse: Warehouse, config: LoadConfig, publish: bool = True
) -> None:
    """Load new valid rows into raw and staging, and quarantine the rest with their failed columns.

    Only valid rows advance the watermark, so the next run may read an invalid row again. It is
    not quarantined a second time.
    """
    require_schema(feed, REQUIRED_SCHEMA)
    watermark = read_watermark(warehouse.control, config.default_mark)
    batch = clean_rows(newer_than(feed, WEEK, watermark), config)
    checked_df = checkpoint(
        batch.withColumn(
            "failed_columns", failed_columns(build_validation_rules(config))
        )
    )
    is_valid = F.col("failed_columns") == ""

    quarantine = warehouse.quarantine
    quarantined_keys = quarantine.read().select(ROW_ID, ISSUE).distinct()
    quarantine.append(
        checked_df.filter(~is_valid).join(quarantined_keys, [ROW_ID, ISSUE], "anti")
    )

    valid_df = checked_df.filter(is_valid).drop("failed_columns")
    if (new_watermark := latest_week(valid_df)) is None:
        return
    archive_batch(warehouse.archive, valid_df, new_watermark)
    warehouse.raw.append(valid_df)
    staging.refresh(warehouse)
    if publish:
        fact.publish(warehouse)
    write_watermark(warehouse.control, new_watermark)
