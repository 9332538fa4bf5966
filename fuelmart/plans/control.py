"""Read and update the load watermark: the latest week start date loaded so far."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelmart.functions.dates import as_date, load_timestamp
from fuelmart.schemas import WATERMARK, WATERMARK_UPDATED_AT, WEEK
from fuelmart.sources.tables import Table


def read_watermark(control: Table, default: date) -> date:
    """Return the stored watermark, or `default` if the control table is missing or empty.

    An unreadable table raises an error, as falling back would silently reload all history.
    """
    if not control.exists():
        return default
    n_rows, watermark = control.read().agg(F.count("*"), F.max(WATERMARK)).first()
    if n_rows and watermark is None:
        raise ValueError(f"the control table has rows but no {WATERMARK}")
    return watermark or default


def write_watermark(
    control: Table, watermark: date, now: datetime | None = None
) -> None:
    """Overwrite the control table with a single row holding the watermark and its update time."""
    control_df = control.spark.range(0, 1, numPartitions=1).select(
        F.lit(watermark).alias(WATERMARK),
        load_timestamp(now).alias(WATERMARK_UPDATED_AT),
    )
    control.replace(control_df)


def advance_watermark_to(
    control: Table, week: date, now: datetime | None = None
) -> date:
    """Set the watermark to the later of `week` and its stored value, and return it."""
    watermark = max(week, read_watermark(control, default=week))
    write_watermark(control, watermark, now)
    return watermark


def latest_week(batch: DataFrame) -> date | None:
    """Return the latest week start date in a batch, or None if there is none."""
    return batch.agg(F.max(as_date(WEEK))).first()[0]


def advance_watermark(
    control: Table, batch: DataFrame, now: datetime | None = None
) -> None:
    """Advance the watermark to the batch's latest week.

    The watermark never moves backwards, and a batch with no dates leaves it unchanged.
    """
    max_week = latest_week(batch)
    if max_week is None:
        control.ensure()
    else:
        advance_watermark_to(control, max_week, now)
