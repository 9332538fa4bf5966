"""Predefined profiling queries over a dataset's source data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelmart.operators.cleaning import nullify_sentinels
from fuelmart.operators.ordering import preview
from fuelmart.profiling import measures, sheets, structure, text
from fuelmart.schemas import (
    AREA,
    FEED_ORDER,
    ISSUE,
    MARGIN,
    PRICE,
    PRODUCT,
    ROW_ID,
    STATIONS,
    UNIT,
    WHOLESALE,
)
from fuelmart.sources.dataset import Dataset

LAYERS = ("price_feed", "raw_prices", "staged_prices")


def profile_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each workbook column: row count, cell types, nulls, cardinality and range."""
    return sheets.profile_headers(Dataset(spark, data_dir).sheets())


def describe_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the workbook measures, per product and unit."""
    sheets_df = Dataset(spark, data_dir).sheets()
    return sheets.describe_numeric_cells(
        sheets_df, (PRODUCT, UNIT), (STATIONS, PRICE, WHOLESALE, MARGIN)
    )


def workbook_value_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct text values per workbook column: all if at most 30, else first and last 5."""
    return sheets.list_text_values(Dataset(spark, data_dir).sheets())


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape and stored column types of the feed, raw and staging tables."""
    dataset = Dataset(spark, data_dir)
    shape_dfs = [
        structure.shape(dataset.as_stored(name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in LAYERS
    ]
    return reduce(DataFrame.unionByName, shape_dfs)


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and NaN values per feed column, omitting columns with none."""
    return structure.null_counts(Dataset(spark, data_dir).feed)


def profile_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null sentinels, such as `-` and `N/A`, in each string column of the feed."""
    return text.count_sentinels(Dataset(spark, data_dir).feed, FEED_ORDER)


def residual_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null sentinels that remain after dashes are replaced with null."""
    cleaned_df = nullify_sentinels(Dataset(spark, data_dir).feed)
    return text.count_sentinels(cleaned_df, FEED_ORDER, text.RESIDUAL_SENTINELS)


def profile_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct values per feed string column: all if at most 30, else first and last 5."""
    return text.list_column_domains(Dataset(spark, data_dir).feed, FEED_ORDER)


def issue_quality_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track missing-value rates and new values across issues to detect source drift."""
    return text.compute_quality_drift(Dataset(spark, data_dir).feed, ISSUE)


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, range and exact quartiles for each feed measure."""
    feed_df = Dataset(spark, data_dir).feed
    return measures.describe_columns(
        feed_df, measures.get_measure_columns(feed_df, (ROW_ID, AREA))
    )


def approx_profile_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's quartiles and tails per product, when exact ones are too costly."""
    feed_df = Dataset(spark, data_dir).feed
    columns = measures.get_measure_columns(feed_df, (ROW_ID, AREA))
    return measures.estimate_percentiles(feed_df, PRODUCT, columns)


def approx_profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each feed column, per issue and overall."""
    return measures.estimate_distinct(
        Dataset(spark, data_dir).feed, ISSUE, "issue_label"
    )


def product_unit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per product and unit, to see which products have comparable prices."""
    return structure.group_counts(Dataset(spark, data_dir).feed, (PRODUCT, UNIT))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first `n` feed rows in source order, with dashes replaced by null."""
    return nullify_sentinels(preview(Dataset(spark, data_dir).feed, n, FEED_ORDER))
