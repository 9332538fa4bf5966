"""Row-level data quality audits for values that the loads silently drop or fail to catch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelmart.config import LoadConfig
from fuelmart.functions.columns import explode_records, named
from fuelmart.functions.dates import date_year
from fuelmart.functions.numbers import decimal_places, exceeds, is_numeric_string
from fuelmart.functions.text import normalize_name
from fuelmart.operators.validation import in_set, count_rule_failures
from fuelmart.schemas import (
    ISSUE,
    MARGIN,
    MONEY,
    PRICE,
    PRODUCT,
    REGION,
    STATE,
    STATIONS,
    UNIT,
    WEEK,
    WEEK_END,
    WHOLESALE,
    YEAR,
)

SUNDAY = 1

# Retail price, wholesale price and margin are published separately and may differ by a cent.
MARGIN_TOLERANCE = 0.01


def classify_cast_outcomes(
    raw_df: DataFrame, columns: Sequence[str] = (WHOLESALE, MARGIN)
) -> DataFrame:
    """Count each column's values by decimal cast outcome, classifying each distinct string once."""
    text = F.col("text")
    outcome = (
        F.when(text.isNull(), "missing")
        .when(is_numeric_string(text) & (decimal_places(text) <= MONEY.scale), "exact")
        .when(is_numeric_string(text), "rounded")
        .when(is_numeric_string(F.translate(text, ",", ".")), "decimal_comma")
        .otherwise("not_a_number")
    )
    return (
        raw_df.select(
            explode_records(
                {"column_name": F.lit(name), "text": named(name)} for name in columns
            )
        )
        .groupBy("column_name", text)
        .count()
        .groupBy("column_name", outcome.alias("outcome"))
        .agg(
            F.sum("count").alias("n_cells"),
            F.count(text).alias("n_distinct"),
            F.min(text).alias("least_text"),
        )
    )


def find_misspellings(feed_df: DataFrame, config: LoadConfig) -> DataFrame:
    """Find rejected values that differ from an allowed one only in case, accents or punctuation."""
    allowed = {STATE: config.states, PRODUCT: config.products, UNIT: config.units}
    failures_df = count_rule_failures(
        feed_df, [in_set(name, values) for name, values in allowed.items()], [ISSUE]
    )
    candidates = F.coalesce(
        *[
            F.when(F.col("column_name") == name, F.lit(list(allowed[name])))
            for name in allowed
        ]
    )
    normalized_value = normalize_name(F.col("cell_value"))
    matched_value = F.array_min(
        F.filter(candidates, lambda value: normalize_name(value) == normalized_value)
    )
    return (
        failures_df.groupBy("column_name", F.col("failure_case").alias("cell_value"))
        .agg(F.sum("n_rows").alias("n_rows"), F.min(ISSUE).alias("first_issue"))
        .withColumn("allowed_value", matched_value)
        .filter(F.isnotnull("allowed_value"))
    )


def count_inconsistencies(fact_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Count the rows that fail each consistency check, per state and year.

    Rows are pre-aggregated by their stored region, so only the totals are joined to `states_df`.
    """
    margin_residual = (
        F.col(PRICE) - F.col(WHOLESALE).cast("double") - F.col(MARGIN).cast("double")
    )
    date_violations = {
        "n_not_sunday": F.dayofweek(WEEK) != SUNDAY,
        "n_bad_end": ~F.datediff(WEEK_END, WEEK).eqNullSafe(6),
    }
    value_violations = {
        "n_no_stations": F.zeroifnull(STATIONS) <= 0,
        "n_negative_margin": F.col(MARGIN) < 0,
        "n_margin_mismatch": exceeds(
            F.abs(margin_residual), MARGIN_TOLERANCE, places=6
        ),
    }
    region_counts_df = fact_df.groupBy(STATE, date_year(WEEK).alias(YEAR), REGION).agg(
        F.count("*").alias("n_rows"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in (date_violations | value_violations).items()
        ],
    )
    region_mismatch_count = F.when(F.col(REGION) == F.col("true_region"), 0).otherwise(
        F.col("n_rows")
    )

    def sum_columns(*names: str) -> list[Column]:
        return [F.sum(name).alias(name) for name in names]

    return (
        region_counts_df.join(
            states_df.select(STATE, F.col(REGION).alias("true_region")), STATE, "left"
        )
        .groupBy(STATE, YEAR)
        .agg(
            *sum_columns("n_rows", *date_violations),
            F.sum(region_mismatch_count).alias("n_bad_region"),
            *sum_columns(*value_violations),
        )
    )
