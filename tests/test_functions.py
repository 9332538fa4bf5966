"""Test column expressions against Python's datetime and decimal modules."""

import re
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fuelmart.functions import dates, numbers, sets
from fuelmart.plans.calendar import build_covering_calendar
from tests.builders import make_df, staged, staged_row, values

INPUT_COLUMN = "x"


def evaluate_expression(spark, data_type: str, inputs, expression) -> list:
    df = make_df(spark, f"{INPUT_COLUMN} {data_type}", [(value,) for value in inputs])
    return [row[0] for row in df.select(expression(F.col(INPUT_COLUMN))).collect()]


def test_safe_decimal_parses_only_valid_numeric_strings(spark):
    valid_cases = {
        "4.123": "4.123",
        " 4.1 ": "4.1",
        "4100E-3": "4.1",
        "+.5": "0.5",
        "7.": "7",
        "0.0000000005": "0.000000001",
        "-0.0000000005": "-0.000000001",
        "0.00000000049": "0",
        "0e50": "0",
        "1e-999999999999": "0",
        "0" * 60 + "1": "1",
        "9" * 29: "9" * 29,
    }
    invalid_cases = ["", "-", ".", "4,12", "NaN", "1e29", "1e999999999999"]
    invalid_cases += ["1_000", "\t4", "4\n", "٤", "1d"]
    actual = evaluate_expression(
        spark, "string", [*valid_cases, *invalid_cases], numbers.safe_decimal
    )
    assert actual == [*map(Decimal, valid_cases.values()), *[None] * len(invalid_cases)]


NUMERIC_STRING_PATTERN = r" ?[+-]?[0-9]{0,4}\.?[0-9]{0,12}([eE][+-]?[0-9]{1,2})? ?"


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.from_regex(NUMERIC_STRING_PATTERN, fullmatch=True), min_size=40, max_size=40
    )
)
def test_numeric_string_parsing_matches_python_decimal(spark, texts):
    decimal_context = Context(prec=200, rounding=ROUND_HALF_UP)

    def parse_with_python(text: str) -> tuple:
        if not re.match(r" ?[+-]?\.?\d", text) or Decimal(text).copy_abs() >= 10**29:
            return None, None
        scale = max(0, -Decimal(text).normalize().as_tuple().exponent)
        return decimal_context.quantize(Decimal(text), Decimal("1e-9")), scale

    def parse_with_spark(text):
        scale = F.when(numbers.is_numeric_string(text), numbers.decimal_places(text))
        return F.struct(numbers.safe_decimal(text), scale)

    assert evaluate_expression(spark, "string", texts, parse_with_spark) == [
        parse_with_python(text) for text in texts
    ]


def test_percent_rounds_half_to_even(spark):
    actual = evaluate_expression(
        spark, "long", [1, 3, 5, 20_000], lambda x: numbers.percent(x, F.lit(20_000))
    )
    assert actual == [0.0, 0.02, 0.02, 100.0]
    assert evaluate_expression(spark, "long", [0], lambda x: numbers.percent(x, x)) == [
        None
    ]


@pytest.mark.parametrize("bound", [0.7, 0.95, 1.05])
def test_threshold_checks_match_comparison_after_rounding(spark, bound):
    boundary_values = [bound + step * 1e-10 for step in range(-7, 8)] + [bound * 3 / 3]

    def matches_rounded_comparison(x):
        exceeds_matches = numbers.exceeds(x, bound) == (numbers.settled(x) > bound)
        return exceeds_matches & (
            numbers.falls_below(x, bound) == (numbers.settled(x) < bound)
        )

    assert all(
        evaluate_expression(
            spark, "double", boundary_values, matches_rounded_comparison
        )
    )


def test_serial_dates_convert_to_timestamps_rounded_to_nearest_second(spark):
    serials = [41273.0, 41273.125, 43408.0, 41273.999999, 1e15, float("nan"), None]
    assert evaluate_expression(spark, "double", serials, dates.from_day_serial) == [
        datetime(2012, 12, 30),
        datetime(2012, 12, 30, 3),
        datetime(2018, 11, 4),
        datetime(2012, 12, 31),
        None,
        None,
        None,
    ]


def test_converts_between_dates_timestamps_and_strings(spark):
    def convert(text):
        return F.struct(
            dates.as_timestamp(dates.as_date(text)), dates.iso_date_text(text)
        )

    actual = evaluate_expression(spark, "string", ["2024-01-07 23:30:00"], convert)
    assert actual == [(datetime(2024, 1, 7), "2024-01-07")]


def test_calendar_has_every_day_with_sunday_based_weeks(spark):
    days = [date(2012, 12, 30) + timedelta(offset) for offset in range(5115)]
    assert values(build_covering_calendar(staged(spark))) == [
        (day, day.year, day.month, int(f"{day:%U}"), (day.month + 2) // 3, f"{day:%A}")
        for day in days
    ]


def test_calendar_extends_to_cover_fact_date_range(spark):
    date_bounds = [date(2012, 12, 23), date(2027, 1, 3)]
    fact_df = staged(spark, *[staged_row(data_inicial=day) for day in date_bounds])
    days = values(build_covering_calendar(fact_df), "data")
    assert [days[0], days[-1]] == date_bounds
    assert len(days) == 5115 + 7 + 3


def test_bitmaps_count_distinct_ids(spark):
    ids = [0, 1, 63, 64, -1, -64, -65, 2**63 - 1, -(2**63)]
    grouped_by_word = make_df(
        spark, f"{INPUT_COLUMN} long", [(value,) for value in ids * 3]
    ).groupBy(sets.bitmap_word_index(INPUT_COLUMN))
    bit_counts_df = grouped_by_word.agg(
        F.bit_count(F.bit_or(sets.bitmap_bit_mask(INPUT_COLUMN))).alias("size")
    )
    assert sum(values(bit_counts_df, "size")) == len(ids)
