"""Date expressions."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Epoch for spreadsheet serial dates. The bounds correspond to 0001-01-01 and 9999-12-31.
SERIAL_EPOCH = "1899-12-30"
FIRST_SERIAL, LAST_SERIAL = -693_593, 2_958_465


def as_date(column: Column | str) -> Column:
    """Convert a timestamp or timestamp string to a date."""
    return F.to_date(column)


def as_timestamp(column: Column) -> Column:
    """Cast a date or ISO date string to a `timestamp_ntz` at midnight."""
    return column.cast("timestamp_ntz")


def iso_date_text(column: Column | str) -> Column:
    """Format the date as an ISO string, e.g. `2024-01-07`."""
    return as_date(column).cast("string")


def month_start(column: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(as_date(column), "month")


def date_year(column: Column | str) -> Column:
    """Return the calendar year."""
    return F.year(column).cast("long")


def date_month(column: Column | str) -> Column:
    """Return the month (1-12)."""
    return F.month(column).cast("long")


def date_quarter(column: Column | str) -> Column:
    """Return the quarter (1-4)."""
    return F.quarter(column).cast("long")


def sunday_week_of_year(column: Column | str) -> Column:
    """Return the week of the year (0-53), where week 1 starts on the year's first Sunday.

    This differs from the ISO week returned by `weekofyear`, which starts on Monday.
    """
    return F.floor((F.dayofyear(column) + 7 - F.dayofweek(column)) / 7)


def weekday_name(column: Column | str) -> Column:
    """Return the full English name of the weekday."""
    return F.date_format(as_date(column), "EEEE")


def year_label(column: Column | str) -> Column:
    """Format the date as a year label, e.g. `2022`."""
    return F.date_format(as_date(column), "yyyy")


def quarter_label(column: Column | str) -> Column:
    """Format the date as a quarter label, e.g. `2022-Q2`."""
    return F.date_format(as_date(column), "yyyy-'Q'Q")


def month_label(column: Column | str) -> Column:
    """Format the date as a month label, e.g. `2022-06`."""
    return F.date_format(as_date(column), "yyyy-MM")


def load_timestamp(now: datetime | None = None) -> Column:
    """Return the load timestamp: `now` if given, otherwise the current timestamp."""
    return F.current_timestamp() if now is None else F.lit(now)


def from_day_serial(days: Column) -> Column:
    """Convert a spreadsheet serial date to a timestamp (nearest second); null if out of range."""
    seconds = F.floor(days * SECONDS_PER_DAY + 0.5)
    timestamp = F.timestamp_add("SECOND", seconds, as_timestamp(F.lit(SERIAL_EPOCH)))
    return F.when(days.between(FIRST_SERIAL, LAST_SERIAL), timestamp)


def date_series(start: Column | str, end: Column | str, step: str = "1 day") -> Column:
    """Generate one row per `step` from `start` to `end`, inclusive."""
    return F.explode(F.sequence(start, end, F.expr(f"INTERVAL {step}")))
