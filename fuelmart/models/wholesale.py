"""Imputation of wholesale prices that are missing from the source.

The wholesale share of the retail price is stable within a series and similar within a state, so
the model estimates that share per series and shrinks it towards the state and product means.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelmart.functions.dates import date_year
from fuelmart.models.fitting import shrink_towards_prior, report_mae
from fuelmart.operators.distributions import compute_medians
from fuelmart.operators.joins import broadcast_if_small
from fuelmart.schemas import KEY, PRICE, PRODUCT, SERIES, STATE, WEEK, WHOLESALE, YEAR
from fuelmart.session import checkpoint

# Fallback share for a product with no known wholesale price.
DEFAULT_SHARE = 0.9

# Shares outside this range indicate a mistyped price and are excluded from training.
VALID_SHARE_RANGE = (0.2, 2.0)


def estimate_wholesale(fact: DataFrame, test_start: date) -> DataFrame:
    """Train on weeks before `test_start`, then predict all `missing` and holdout `test` prices."""
    prices_df = _with_rescaled_retail(fact)
    wholesale = F.col(WHOLESALE).cast("double")
    retail = F.col("retail")
    is_training = wholesale.isNotNull() & (F.col(WEEK) < test_start)
    estimates_df = checkpoint(
        _with_shares(
            prices_df.filter(~is_training), prices_df.filter(is_training)
        ).select(
            *KEY,
            PRICE,
            F.when(wholesale.isNull(), "missing").otherwise("test").alias("row_role"),
            F.col(WHOLESALE).alias("actual_wholesale"),
            F.round(retail * F.col("share"), 6).alias("predicted_wholesale"),
        )
    )
    _report_test_errors(estimates_df, fact.filter(is_training))
    return estimates_df.drop(PRICE)


def _with_shares(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add `share`, estimated hierarchically (product, state, series) in one scan of `train_df`."""
    observed_share = F.try_divide(F.col(WHOLESALE).cast("double"), "retail")
    series_totals = checkpoint(
        train_df.filter(observed_share.between(*VALID_SHARE_RANGE))
        .groupBy(*SERIES)
        .agg(F.count("*").alias("n"), F.sum(observed_share).alias("total"))
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n", "total")]
    rollups = {
        level: broadcast_if_small(series_totals.groupBy(*level).agg(*sum_exprs))
        for level in ((PRODUCT,), (PRODUCT, STATE))
    }
    smoothed_share = shrink_towards_prior(F.col("share"), F.col("total"), F.col("n"))
    df = df.withColumn("share", F.lit(DEFAULT_SHARE))
    for level, totals_df in (rollups | {SERIES: series_totals}).items():
        joined_df = df.join(totals_df, list(level), "left")
        df = joined_df.withColumn("share", smoothed_share).drop("n", "total")
    return df


def _with_rescaled_retail(fact: DataFrame) -> DataFrame:
    """Add `retail`: the price rescaled by a power of ten to its product's magnitude that year."""
    prices_df = fact.select(*KEY, PRICE, WHOLESALE, date_year(WEEK).alias(YEAR))
    magnitudes_df = prices_df.groupBy(PRODUCT, YEAR).agg(
        F.avg(F.log10(PRICE)).alias("magnitude")
    )
    decimal_shift = F.zeroifnull(F.rint(F.log10(PRICE) - F.col("magnitude")))
    return prices_df.join(
        broadcast_if_small(magnitudes_df), [PRODUCT, YEAR]
    ).withColumn("retail", F.col(PRICE) / F.pow(10.0, decimal_shift))


def _report_test_errors(estimates_df: DataFrame, train_df: DataFrame) -> None:
    """Log the test MAE against a baseline of retail price times the product's median share."""
    share = F.try_divide(F.col(WHOLESALE).cast("double"), PRICE)
    medians_df = compute_medians(train_df, [PRODUCT], share, "median_share")
    test_df = estimates_df.filter(F.col("row_role") == "test").join(
        broadcast_if_small(medians_df), PRODUCT, "left"
    )
    test_df = test_df.withColumn("baseline", F.col(PRICE) * F.col("median_share"))
    report_mae(
        "wholesale price",
        test_df,
        "actual_wholesale",
        "predicted_wholesale",
        "baseline",
    )
