"""Weekly nationwide price dispersion, computed with exact order statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelmart.functions.numbers import exceeds
from fuelmart.operators.clipping import compute_clipped_means
from fuelmart.operators.distributions import compute_quantiles, value_counts
from fuelmart.operators.joins import broadcast_if_small
from fuelmart.schemas import AREA, KEY, PRICE, PRODUCT, WEEK
from fuelmart.session import checkpoint

MARKET_KEY = [WEEK, PRODUCT]

# Smaller samples have too few prices to identify which one is the outlier.
MIN_OUTLIER_SAMPLE_SIZE = 3


def compute_weekly_dispersion(fact: DataFrame) -> DataFrame:
    """Compute p10, p50, p90 and the min and max prices with their areas, per week and product."""
    grouped_prices = fact.groupBy(*MARKET_KEY, F.col(PRICE).alias("value"))
    counts = checkpoint(
        grouped_prices.agg(F.count("*").alias("n"), F.min(AREA).alias(AREA))
    )
    extremes = counts.groupBy(*MARKET_KEY).agg(
        F.sum("n").alias("n_rows"),
        F.min("value").alias("min_price"),
        F.max("value").alias("max_price"),
        F.min_by(AREA, "value").alias("cheapest_area"),
        F.max_by(AREA, "value").alias("dearest_area"),
    )
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    return extremes.join(
        compute_quantiles(counts, MARKET_KEY, quantiles), MARKET_KEY
    ).select(
        *MARKET_KEY,
        "n_rows",
        "min_price",
        *quantiles,
        "max_price",
        "cheapest_area",
        "dearest_area"
    )


def find_outliers(
    fact: DataFrame, threshold: float = 10, min_mad: float = 0.01
) -> DataFrame:
    """Return rows more than `threshold` median absolute deviations (MAD) from the weekly median.

    The median and MAD share one value-count table, so the fact table is scanned twice and never
    sorted.
    """
    median = F.col("median_price")
    mad = F.col("typical_distance")
    counts = value_counts(fact, MARKET_KEY, F.col(PRICE))
    sample_sizes = counts.groupBy(*MARKET_KEY).agg(F.sum("n").alias("n_rows"))
    medians = compute_quantiles(counts, MARKET_KEY, {"median_price": 0.5}).join(
        sample_sizes.filter(F.col("n_rows") >= MIN_OUTLIER_SAMPLE_SIZE),
        MARKET_KEY,
        "semi",
    )
    group_cols = [*MARKET_KEY, "median_price"]
    with_median = counts.join(broadcast_if_small(medians), MARKET_KEY)
    deviations = value_counts(
        with_median, group_cols, F.abs(F.col("value") - median), weight=F.col("n")
    )
    market_stats = compute_quantiles(
        deviations, group_cols, {"typical_distance": 0.5}
    ).withColumn("typical_distance", F.greatest(mad, F.lit(min_mad)))
    return (
        fact.join(broadcast_if_small(market_stats), MARKET_KEY)
        .filter(exceeds(F.abs(F.col(PRICE) - median) / mad, threshold, places=6))
        .select(*KEY, PRICE, median, mad)
    )


def compute_sigma_clipped_means(fact: DataFrame) -> DataFrame:
    """Compute national weekly means, applying three-sigma clipping until convergence."""
    return compute_clipped_means(
        value_counts(fact, MARKET_KEY, F.col(PRICE)), MARKET_KEY
    )
