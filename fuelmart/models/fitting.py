"""Aggregation-based estimators and helpers for evaluating them on a holdout period."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelmart.plans.control import latest_week

log = logging.getLogger(__name__)

# Number of pseudo-observations the prior contributes to a group's mean.
PRIOR_WEIGHT = 2.0

# Log-price deviations above this (a factor of 1.65) are treated as typos, not market moves.
TYPO_THRESHOLD = 0.5


def get_holdout_start(fact: DataFrame, days: int = 56) -> date:
    """Return the start of the `days`-day holdout period ending on the fact table's latest week."""
    return (latest_week(fact) or date.max) - timedelta(days - 1)


def report_mae(
    model_name: str,
    test_df: DataFrame,
    actual_col: str,
    predicted_col: str,
    baseline_col: str,
) -> tuple[float | None, float | None]:
    """Log and return the mean absolute error of the predictions and of the baseline."""
    mae_exprs = [
        F.avg(F.abs(F.col(name) - F.col(actual_col)))
        for name in (predicted_col, baseline_col)
    ]
    n_rows, model_mae, baseline_mae = test_df.agg(
        F.count(actual_col), *mae_exprs
    ).first()
    log.info(
        "%s: mean absolute error %s on %d test rows, against %s for %s",
        model_name,
        model_mae,
        n_rows,
        baseline_mae,
        baseline_col,
    )
    return model_mae, baseline_mae


def fit_ridge(
    train_df: DataFrame, features: Sequence[str], label: str, penalty: float
) -> Column:
    """Fit a ridge regression with no intercept in one scan and return its prediction column.

    Only the Gram matrix is collected to the driver. Weights are rounded to six decimal places so
    that summation order does not affect the predictions. With no training rows, it predicts 0.
    """
    columns = [*features, label]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    sums = train_df.agg(
        *[F.sum(F.col(columns[i]) * F.col(columns[j])) for i, j in pairs]
    ).first()
    gram = np.zeros((len(columns), len(columns)))
    for (i, j), total in zip(pairs, sums, strict=True):
        gram[i, j] = gram[j, i] = total or 0.0
    normal_matrix = gram[:-1, :-1] + penalty * np.eye(len(features))
    weights = np.linalg.solve(normal_matrix, gram[:-1, -1]).round(6).tolist()
    return sum(
        F.col(name) * weight for name, weight in zip(features, weights, strict=True)
    )


def shrink_towards_prior(prior: Column | float, total: Column, count: Column) -> Column:
    """Return the mean `total / count` smoothed towards `prior`, or `prior` if both are null.

    The prior acts as pseudo-observations, so small groups shrink towards their parent level's
    estimate and unseen groups fall back to it.
    """
    return (F.zeroifnull(total) + PRIOR_WEIGHT * prior) / (
        F.zeroifnull(count) + PRIOR_WEIGHT
    )
