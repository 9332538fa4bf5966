"""Anomaly scoring of new prices against the history of their series and state.

Each series has an expected premium over the national price and a spread (standard deviation)
around it. Both are estimated from its history and shrunk towards the state-level estimates. The
national price for a new week is estimated from that week's own rows, so a market-wide move is not
flagged as an anomaly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelmart.analytics.dispersion import MARKET_KEY, MIN_OUTLIER_SAMPLE_SIZE
from fuelmart.models.fitting import TYPO_THRESHOLD, shrink_towards_prior
from fuelmart.operators.distributions import compute_medians
from fuelmart.operators.joins import broadcast_if_small
from fuelmart.schemas import KEY, PRICE, PRODUCT, SERIES, STATE, WEEK
from fuelmart.session import checkpoint

# Prior between-series and within-series variances of the log price, assumed without any history.
DEFAULT_BETWEEN, DEFAULT_WITHIN = 0.08**2, 0.02**2

# Lower bound on the spread, so that a 1% move is normal even for a very stable series.
MIN_SPREAD = 0.01


def score_prices(
    history: DataFrame, new_prices: DataFrame, threshold: float = 6.0
) -> DataFrame:
    """Return each new price with its `expected_price` and `score`, the z-score of its log price.

    `is_anomaly` flags absolute scores above `threshold`. Both inputs must have one row per key.
    """
    national_medians = broadcast_if_small(
        compute_medians(history, MARKET_KEY, F.col(PRICE), "national")
    )
    with_premium = checkpoint(
        _with_expected_premium(
            new_prices.select(*KEY, PRICE), history.join(national_medians, MARKET_KEY)
        )
    )
    expected_price = F.col("level") * F.exp("premium")
    score = F.round((F.log(PRICE) - F.log(expected_price)) / F.col("spread"), 3)
    return with_premium.join(
        broadcast_if_small(_estimate_new_week_levels(with_premium, national_medians)),
        MARKET_KEY,
    ).select(
        *KEY,
        PRICE,
        F.round(expected_price, 3).alias("expected_price"),
        score.alias("score"),
        (F.abs(score) > threshold).alias("is_anomaly"),
    )


def _with_expected_premium(new_prices: DataFrame, history: DataFrame) -> DataFrame:
    """Add each row's expected `premium`, and the `spread` of prices around it.

    This is a random-effects model. A series' own mean gets more weight the longer its history and
    the lower its variance relative to the between-series variance in its state.
    """
    log_premium, n, mean, sum_squares = (
        F.col(name) for name in ("seen", "n", "mean", "squares")
    )
    series_stats = checkpoint(
        history.withColumn("seen", F.log(PRICE) - F.log("national"))
        .filter(F.abs(log_premium) < TYPO_THRESHOLD)
        .groupBy(*SERIES)
        .agg(
            F.count("*").alias("n"),
            F.avg(log_premium).alias("mean"),
            _sum_squared_deviations(log_premium).alias("squares"),
        )
    )
    state_stats = series_stats.groupBy(STATE, PRODUCT).agg(
        F.avg(mean).alias("state_mean"),
        shrink_towards_prior(
            DEFAULT_BETWEEN, _sum_squared_deviations(mean), F.count("*") - 1
        ).alias("between"),
        shrink_towards_prior(DEFAULT_WITHIN, F.sum(sum_squares), F.sum(n - 1)).alias(
            "within"
        ),
    )
    state_mean = F.col("state_mean")
    between_var = F.col("between")
    within_var = shrink_towards_prior(F.col("within"), sum_squares, n - 1)
    series_weight = F.zeroifnull(n * between_var / (n * between_var + within_var))
    return (
        new_prices.join(broadcast_if_small(state_stats), [STATE, PRODUCT], "left")
        .fillna(
            {"state_mean": 0.0, "between": DEFAULT_BETWEEN, "within": DEFAULT_WITHIN}
        )
        .join(series_stats, list(SERIES), "left")
        .select(
            *new_prices.columns,
            (state_mean + series_weight * F.zeroifnull(mean - state_mean)).alias(
                "premium"
            ),
            F.greatest(
                F.sqrt(within_var + (1 - series_weight) * between_var),
                F.lit(MIN_SPREAD),
            ).alias("spread"),
        )
    )


def _sum_squared_deviations(value: Column) -> Column:
    """Return the sum of squared deviations from the mean."""
    return F.var_pop(value) * F.count(value)


def _estimate_new_week_levels(
    new_prices: DataFrame, national_medians: DataFrame
) -> DataFrame:
    """Estimate each new week's national price, using the last known one if it has too few rows."""
    implied_levels = compute_medians(
        new_prices, MARKET_KEY, F.round(F.col(PRICE) / F.exp("premium"), 4), "implied"
    )
    last_known = national_medians.groupBy(PRODUCT).agg(
        F.max_by("national", WEEK).alias("last_known")
    )
    fallback = F.when(F.col("count") < MIN_OUTLIER_SAMPLE_SIZE, F.col("last_known"))
    return (
        implied_levels.join(new_prices.groupBy(*MARKET_KEY).count(), MARKET_KEY)
        .join(last_known, PRODUCT, "left")
        .select(*MARKET_KEY, F.coalesce(fallback, "implied").alias("level"))
    )
