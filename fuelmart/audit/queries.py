"""Predefined audit queries over a dataset."""

from pyspark.sql import DataFrame, SparkSession

from fuelmart.audit import layers, values, versions
from fuelmart.operators.sampling import stratified_sample
from fuelmart.schemas import KEY, PRICE, PRODUCT, STATE
from fuelmart.sources.dataset import Dataset


def decimal_cast_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wholesale prices and margins that the decimal cast nulls or truncates, by cause."""
    return values.classify_cast_outcomes(Dataset(spark, data_dir).raw)


def misspelt_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find states, products and units that loads reject only because they are misspelled."""
    dataset = Dataset(spark, data_dir)
    return values.find_misspellings(dataset.feed, dataset.config)


def cross_field_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cross-column inconsistencies that pass validation and reach the fact table."""
    dataset = Dataset(spark, data_dir)
    return values.count_inconsistencies(dataset.staged, dataset.states)


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys in the raw layer, distinguishing harmless duplicates from conflicts."""
    return versions.find_duplicate_keys(Dataset(spark, data_dir).raw)


def resent_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List workbooks delivered more than once, which would duplicate rows in the raw layer."""
    return versions.find_duplicate_files(Dataset(spark, data_dir).workbooks)


def price_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the validity history of each published price from overlapping bulletin issues."""
    return versions.build_revision_history(Dataset(spark, data_dir).feed)


def merge_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the inserts and updates the next staging refresh would apply, excluding no-ops."""
    dataset = Dataset(spark, data_dir)
    return layers.find_pending_changes(dataset.raw, dataset.staged)


def missed_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving rows and corrections excluded by the watermark, to decide on a replay."""
    dataset = Dataset(spark, data_dir)
    return layers.find_late_and_corrected_rows(
        dataset.feed, dataset.staged, dataset.config
    )


def reconcile_raw_and_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staging with the raw layer by week to detect partially completed runs."""
    dataset = Dataset(spark, data_dir)
    return layers.reconcile(dataset.raw, dataset.staged)


def stratified_audit_sample(
    spark: SparkSession, data_dir: str, sample_size: int = 20
) -> DataFrame:
    """Draw a deterministic sample per state and product for manual checks against the source."""
    prices = Dataset(spark, data_dir).staged.select(*KEY, PRICE)
    return stratified_sample(prices, (STATE, PRODUCT), KEY, sample_size)
