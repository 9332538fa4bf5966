"""Aggregate expressions shared across analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelmart.schemas import PRICE, STATIONS, WEEK


def row_count(name: str = "n_rows") -> Column:
    """Return the row count."""
    return F.count("*").alias(name)


def mean_price() -> Column:
    """Return the unweighted mean retail price."""
    return F.avg(PRICE).alias("mean_price")


def price_range() -> list[Column]:
    """Return the minimum and maximum retail price."""
    return [F.min(PRICE).alias("min_price"), F.max(PRICE).alias("max_price")]


def station_weight() -> Column:
    """Return the row's station count if positive, otherwise null."""
    return F.when(F.col(STATIONS) > 0, F.col(STATIONS))


def weighted_price() -> Column:
    """Return the station-weighted mean retail price, or null if no row has stations."""
    weight = station_weight().cast("double")
    return (F.sum(weight * F.col(PRICE)) / F.sum(weight)).alias("weighted_price")


def compute_weekly_means(fact: DataFrame, *group_cols: str) -> DataFrame:
    """Compute `mean_price` by `group_cols` and week, dropping rows with a null in `group_cols`."""
    return (
        fact.dropna(subset=list(group_cols))
        .groupBy(*group_cols, WEEK)
        .agg(mean_price())
    )
