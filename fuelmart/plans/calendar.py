"""The calendar dimension: one row per day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelmart.functions import dates
from fuelmart.schemas import DAY, MONTH, QUARTER, WEEK, WEEK_NUMBER, WEEKDAY, YEAR
from fuelmart.sources.tables import Table

# Minimum date range of the calendar: from the first published week to the end of 2026.
FIRST_DAY = date(2012, 12, 30)
LAST_DAY = date(2026, 12, 31)


def calendar_attributes(day: Column | str) -> dict[str, Column]:
    """Return columns for a date's year, month, Sunday-based week, quarter and weekday name."""
    return {
        YEAR: dates.date_year(day),
        MONTH: dates.date_month(day),
        WEEK_NUMBER: dates.sunday_week_of_year(day),
        QUARTER: dates.date_quarter(day),
        WEEKDAY: dates.weekday_name(day),
    }


def build_covering_calendar(
    fact: DataFrame, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Build a daily calendar from `start` to `end`.

    The range is extended to cover every week in the fact table, so that joins drop no rows.
    """
    date_range = fact.agg(
        F.least(F.min(WEEK), F.lit(start)).alias("first"),
        F.greatest(F.max(WEEK), F.lit(end)).alias("last"),
    )
    return _generate_calendar_days(date_range)


def extend_calendar(calendar: Table, days: Sequence[date]) -> None:
    """Write the calendar unless it already covers `days`. The end date is rounded up to year end."""
    stored_range = calendar.note()
    start = min([FIRST_DAY, *days, *map(date.fromisoformat, stored_range.values())])
    end = max([LAST_DAY, *days, *map(date.fromisoformat, stored_range.values())])
    date_range = {
        "first": start.isoformat(),
        "last": date(end.year, 12, 31).isoformat(),
    }
    if date_range != stored_range:
        bounds = [
            F.lit(day).cast("date").alias(name) for name, day in date_range.items()
        ]
        calendar.replace(
            _generate_calendar_days(
                calendar.spark.range(0, 1, numPartitions=1).select(*bounds)
            ),
            date_range,
        )


def _generate_calendar_days(date_range: DataFrame) -> DataFrame:
    days = date_range.select(dates.date_series("first", "last").alias(DAY))
    return days.withColumns(calendar_attributes(DAY)).orderBy(DAY)
