"""Extract, clean and validate source rows to prepare a batch for loading."""

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fuelmart.config import LoadConfig
from fuelmart.operators import validation
from fuelmart.operators.cleaning import keep_values, newer_than, nullify_sentinels
from fuelmart.plans.control import read_watermark
from fuelmart.schemas import (
    ISSUE,
    PRICE,
    PRODUCT,
    REQUIRED_SCHEMA,
    STATE,
    UNIT,
    WEEK,
    WEEK_END,
)
from fuelmart.sources.tables import Table, parquet_roundtrip

log = logging.getLogger(__name__)


def is_station_fuel(config: LoadConfig) -> Column:
    """Return whether a row's product is a configured station fuel; null for a null product."""
    return F.col(PRODUCT).isin(*config.products)


def clean_rows(df: DataFrame, config: LoadConfig) -> DataFrame:
    """Filter to station fuels and replace null tokens (such as dashes) with nulls.

    The filter is applied first so that it can be pushed down to the scan.
    """
    return nullify_sentinels(
        keep_values(df, PRODUCT, config.products), config.null_tokens
    )


def build_validation_rules(config: LoadConfig) -> list[validation.Rule]:
    """Return the validation rules that every row must pass before it is loaded."""
    return [
        *map(validation.not_null, REQUIRED_SCHEMA),
        validation.in_set(STATE, config.states),
        validation.in_set(PRODUCT, config.products),
        validation.in_set(UNIT, config.units),
        validation.greater_than(PRICE, 0),
    ]


def fails_validation(config: LoadConfig) -> Column:
    """Return whether a row violates any validation rule; never null."""
    return validation.violates_any_rule(build_validation_rules(config))


def validate_batch(batch: DataFrame, config: LoadConfig) -> DataFrame:
    """Return the batch unchanged if it is valid; otherwise raise one error listing all failures."""
    return validation.validate(batch, REQUIRED_SCHEMA, build_validation_rules(config))


def filter_valid_rows(df: DataFrame, config: LoadConfig) -> DataFrame:
    """Return the cleaned rows after the default watermark that pass row-level validation."""
    return clean_rows(newer_than(df, WEEK, config.default_mark), config).filter(
        ~fails_validation(config)
    )


def write_increment(
    feed: DataFrame, control: Table, config: LoadConfig, path: str
) -> DataFrame | None:
    """Write the rows after the watermark to a new Parquet directory for the next task.

    Returns them as read back, or None if nothing is new and the rest of the run should be skipped.
    """
    watermark = read_watermark(control, config.default_mark)
    increment = newer_than(feed, WEEK, watermark)
    if increment.isEmpty():
        log.info("nothing new after %s", watermark)
        return None
    return parquet_roundtrip(increment, path)


def write_cleaned(df: DataFrame, config: LoadConfig, path: str) -> DataFrame:
    """Write the cleaned rows to Parquet for the next task, and log their count and products."""
    observation = Observation()
    cleaned_df = clean_rows(df, config).observe(
        observation,
        F.count("*").alias("n_rows"),
        F.collect_set(PRODUCT).alias("products"),
    )
    written_df = parquet_roundtrip(cleaned_df, path)
    log.info(
        "cleaned %d rows of %s",
        observation.get["n_rows"],
        sorted(observation.get["products"]),
    )
    return written_df


def summarise_batches(feed: DataFrame, config: LoadConfig) -> DataFrame:
    """Return per-issue row counts before and after cleaning, and the remaining dates and products."""
    fuel = F.when(is_station_fuel(config), F.col(PRODUCT)).alias("fuel")
    fuel_stats = feed.groupBy(ISSUE, fuel).agg(
        F.count("*").alias("n_rows"),
        F.min(WEEK).alias("first_start"),
        F.max(WEEK).alias("last_start"),
        F.max(WEEK_END).alias("last_end"),
    )

    def null_unless_fuel(col_name: str) -> Column:
        return F.when(F.col("fuel").isNotNull(), F.col(col_name))

    return fuel_stats.groupBy(ISSUE).agg(
        F.sum("n_rows").alias("n_delivered"),
        F.zeroifnull(F.sum(null_unless_fuel("n_rows"))).alias("n_cleaned"),
        F.min(null_unless_fuel("first_start")).alias("first_start"),
        F.max(null_unless_fuel("last_start")).alias("last_start"),
        F.max(null_unless_fuel("last_end")).alias("last_end"),
        F.nullif(
            F.array_join(F.sort_array(F.collect_set("fuel")), "|"), F.lit("")
        ).alias("products"),
    )
