"""One-week-ahead retail price forecast for every series.

Log price is modelled as the product's national level plus a per-series offset. The offset is
noisy and mean-reverting, while the national level has momentum. A single pooled regression
estimates both effects, so it also applies to series not seen in training.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelmart.analytics.series import get_key_columns, same_weekday_window
from fuelmart.models.fitting import TYPO_THRESHOLD, fit_ridge, report_mae
from fuelmart.operators.joins import broadcast_if_small
from fuelmart.schemas import PRICE, PRODUCT, WEEK
from fuelmart.session import checkpoint

OFFSET_LAGS = range(1, 6)
MOVE_LAGS = range(1, 4)
FEATURES = [f"drift_{lag}" for lag in OFFSET_LAGS[1:]] + [
    f"move_{lag}" for lag in MOVE_LAGS
]


def forecast_prices(fact: DataFrame, test_start: date) -> DataFrame:
    """Train on weeks before `test_start` and predict remaining rows that have a prior-week row."""
    features_df = checkpoint(_build_features(fact))
    train_df = features_df.filter(
        (F.col(WEEK) < test_start) & (F.abs("change") < TYPO_THRESHOLD)
    )
    change = fit_ridge(train_df, FEATURES, "change", penalty=1e-3)
    predicted = F.coalesce(
        F.round(F.exp(F.col("anchor") + change), 6), "previous_price"
    )
    test_df = features_df.filter(F.col(WEEK) >= test_start).select(
        *get_key_columns(fact),
        "previous_price",
        F.col(PRICE).alias("actual_price"),
        predicted.alias("predicted_price"),
    )
    report_mae(
        "price forecast", test_df, "actual_price", "predicted_price", "previous_price"
    )
    return test_df


def _make_series_lag(fact: DataFrame) -> Callable[..., Column]:
    """Return a function that lags a column by `lag` rows within the same series and weekday."""
    window = same_weekday_window(fact)
    return lambda value, lag=1: F.lag(value, lag).over(window)


def _calendar_week() -> Column:
    return F.next_day(WEEK, "Sunday").alias("calendar_week")


def _compute_national_levels(fact: DataFrame) -> DataFrame:
    """Compute each product's mean weekly log-price change (`move`) and cumulative sum (`level`)."""
    series_lag = _make_series_lag(fact)
    log_change = F.log(PRICE) - series_lag(F.log(PRICE))
    is_valid = (F.datediff(WEEK, series_lag(WEEK)) == 7) & (
        F.abs(log_change) < TYPO_THRESHOLD
    )
    running_window = Window.partitionBy(PRODUCT).orderBy("calendar_week")
    return (
        fact.select(
            PRODUCT, _calendar_week(), F.when(is_valid, log_change).alias("step")
        )
        .groupBy(PRODUCT, "calendar_week")
        .agg(F.zeroifnull(F.round(F.avg("step"), 9)).alias("move"))
        .withColumn("level", F.sum("move").over(running_window))
    )


def _build_features(fact: DataFrame) -> DataFrame:
    """Build each row's features from earlier weeks only, plus its label, `change` from `anchor`.

    The anchor is the previous week's log price, corrected if it looks like a typo.
    """
    series_lag = _make_series_lag(fact)
    offset = F.log(PRICE) - F.col("level")
    lagged_df = (
        fact.select(*get_key_columns(fact), PRICE, _calendar_week())
        .join(
            broadcast_if_small(_compute_national_levels(fact)),
            [PRODUCT, "calendar_week"],
        )
        .select(
            *get_key_columns(fact),
            PRICE,
            series_lag(WEEK).alias("previous_week"),
            series_lag(PRICE).alias("previous_price"),
            series_lag("level").alias("previous_level"),
            *[series_lag(offset, lag).alias(f"offset_{lag}") for lag in OFFSET_LAGS],
            *[
                F.zeroifnull(series_lag("move", lag)).alias(f"move_{lag}")
                for lag in MOVE_LAGS
            ],
        )
        .filter(F.datediff(WEEK, "previous_week") == 7)
        .withColumn("usual", _median_of_three("offset_1", "offset_2", "offset_3"))
    )

    def clean_offset(lag: int) -> Column:
        observed = F.col(f"offset_{lag}")
        median = F.col("usual")
        return F.when(F.abs(observed - median) < TYPO_THRESHOLD, observed).otherwise(
            median
        )

    anchor = F.col("previous_level") + clean_offset(1)
    return lagged_df.select(
        *get_key_columns(fact),
        PRICE,
        "previous_price",
        anchor.alias("anchor"),
        (F.log(PRICE) - anchor).alias("change"),
        *[
            (clean_offset(lag) - clean_offset(1)).alias(f"drift_{lag}")
            for lag in OFFSET_LAGS[1:]
        ],
        *[f"move_{lag}" for lag in MOVE_LAGS],
    )


def _median_of_three(first: str, second: str, third: str) -> Column:
    """Return the median of three columns, or `first` if the series is too short for all three."""
    median = F.greatest(
        F.least(first, second), F.least(F.greatest(first, second), third)
    )
    return F.when(F.isnotnull(third), median).otherwise(F.col(first))
