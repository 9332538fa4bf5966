"""Entry points that run each model on a dataset's staged prices."""

from pyspark.sql import DataFrame, SparkSession

from fuelmart.models.anomalies import score_prices
from fuelmart.models.clusters import (
    RELATIVE_PRICES,
    build_area_profiles,
    assign_clusters,
)
from fuelmart.models.fitting import get_holdout_start
from fuelmart.models.forecast import forecast_prices
from fuelmart.models.price_index import compute_mix_adjusted_index
from fuelmart.models.regimes import detect_price_regimes
from fuelmart.models.wholesale import estimate_wholesale
from fuelmart.operators.cleaning import newer_than
from fuelmart.plans.batches import filter_valid_rows
from fuelmart.plans.control import latest_week
from fuelmart.plans.staging import cast_to_staging, deduplicate_raw
from fuelmart.schemas import AREA, WEEK
from fuelmart.sources.dataset import Dataset


def forecast_next_week_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' retail price one week ahead, evaluated on the latest eight weeks."""
    fact = Dataset(spark, data_dir).staged
    return forecast_prices(fact, get_holdout_start(fact))


def impute_wholesale_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing wholesale prices, evaluated on known prices from the latest eight weeks."""
    fact = Dataset(spark, data_dir).staged
    return estimate_wholesale(fact, get_holdout_start(fact))


def learned_price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid feed prices newer than the latest staged week against each series' history."""
    dataset = Dataset(spark, data_dir)
    watermark = latest_week(dataset.staged) or dataset.config.default_mark
    incoming_df = filter_valid_rows(
        newer_than(dataset.feed, WEEK, watermark), dataset.config
    )
    return score_prices(dataset.staged, cast_to_staging(deduplicate_raw(incoming_df)))


def price_regime_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each state's price history into five regimes and date the change points."""
    return detect_price_regimes(Dataset(spark, data_dir).staged)


def mix_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a national weekly price, adjusted for areas entering and leaving the data."""
    return compute_mix_adjusted_index(Dataset(spark, data_dir).staged)


def area_price_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group areas into five clusters by each fuel's price relative to the national level."""
    return assign_clusters(
        build_area_profiles(Dataset(spark, data_dir).staged),
        AREA,
        list(RELATIVE_PRICES),
    )
