"""Numeric expressions: strict string parsing, percentages and comparisons with tolerance."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from fuelmart.schemas import MONEY

# Matches ASCII digits with an optional sign, decimal point, exponent and surrounding spaces.
# The capture groups are the integer digits, the fractional digits and the exponent.
NUMERIC_PATTERN = (
    r"\A *+[+-]?(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))? *+\z"
)

# Round means and differences to this scale so that floating-point error cannot break a tie.
DECIMAL_SCALE = 9


def safe_decimal(text: Column) -> Column:
    """Parse a numeric string as `decimal(38,9)`, rounding half away from zero; null if invalid.

    Spark's built-in cast also accepts tabs and non-ASCII digits and mishandles extreme exponents,
    so the format and magnitude are validated first.
    """
    magnitude = F.abs(text.try_cast("double"))
    return F.when(
        text.rlike(NUMERIC_PATTERN),
        F.when(magnitude < 1e-10, F.lit(0).cast(MONEY)).when(
            magnitude < 1e30, text.try_cast(MONEY)
        ),
    )


def is_numeric_string(text: Column) -> Column:
    """Check whether a string is a well-formed number with an absolute value below 1e29."""
    digits, point_position = _parse_digits_and_point(text)
    significant_digits = F.length(F.ltrim(digits, F.lit("0")))
    integer_digits = point_position - (F.length(digits) - significant_digits)
    in_range = (significant_digits == 0) | (
        integer_digits <= MONEY.precision - MONEY.scale
    )
    return text.rlike(NUMERIC_PATTERN) & in_range


def decimal_places(text: Column) -> Column:
    """Return the scale needed to represent a numeric string exactly, e.g. 1 for `4100E-3`."""
    digits, point_position = _parse_digits_and_point(text)
    trimmed_length = F.length(F.rtrim(digits, F.lit("0")))
    return F.when(
        (trimmed_length == 0) | (trimmed_length < point_position), 0
    ).otherwise(trimmed_length - point_position)


def _parse_digits_and_point(text: Column) -> tuple[Column, Column]:
    """Return a numeric string's digits and its exponent-adjusted decimal point position."""
    integer_part, fractional_part, exponent = (
        F.regexp_extract(text, NUMERIC_PATTERN, group) for group in (1, 2, 3)
    )
    return F.concat(integer_part, fractional_part), F.length(
        integer_part
    ) + F.zeroifnull(exponent.try_cast("double"))


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total` (two decimals, half-even); null if `total` is 0."""
    return F.rint(F.try_divide(part * 10_000.0, total)) / 100


def settled(value: Column) -> Column:
    """Round `value` to `DECIMAL_SCALE` decimal places."""
    return F.round(value, DECIMAL_SCALE)


def exceeds(value: Column, threshold: float, places: int = DECIMAL_SCALE) -> Column:
    """Check whether `value`, rounded to `places`, is above a positive `threshold`.

    Shifting the threshold by half a unit in the last place avoids rounding every row.
    """
    return value >= float(Decimal(str(threshold)) + _half_unit(places))


def falls_below(value: Column, threshold: float, places: int = DECIMAL_SCALE) -> Column:
    """Check whether `value`, rounded to `places`, is below a positive `threshold`."""
    return value < float(Decimal(str(threshold)) - _half_unit(places))


def _half_unit(places: int) -> Decimal:
    return Decimal(5).scaleb(-places - 1)
