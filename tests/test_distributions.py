"""Test that exact statistics match NumPy, whether a group fits in one task or spans many."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fuelmart.operators.clipping import compute_clipped_means
from fuelmart.operators.distributions import (
    compute_moments,
    compute_quantiles,
    value_counts,
)
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.plans import sql_settings

RNG = np.random.default_rng(3)
GROUPS = {
    "hot": [*RNG.normal(5, 0.2, 2000), 50.0, 0.5, 500.0, *[5.0] * 1000],
    "repeats": list(RNG.integers(-3, 3, 200).astype(float)),
    "four": [1.0, 2.0, 3.0, 4.0],
    "single": [7.5],
    "equal": [0.1] * 30,
    None: [*RNG.normal(0, 1, 40), 90.0],
}
ALL_FIT, SOME_FIT, NONE_FITS = 10_000, 10, 0


@pytest.fixture(scope="module")
def counts(spark):
    rows = [
        (key, value)
        for key, group in GROUPS.items()
        for value in [*group, None, np.nan]
    ]
    return value_counts(
        make_df(spark, "key string, x double", rows), ["key"], F.col("x")
    )


@pytest.mark.parametrize("max_values", [ALL_FIT, NONE_FITS])
def test_quantiles_are_exact_and_interpolated(spark, counts, max_values):
    quantiles = {"least": 0.0, "p10": 0.1, "q25": 0.25, "median": 0.5, "greatest": 1.0}
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = compute_quantiles(counts, ["key"], quantiles, max_values).collect()
    probabilities = list(quantiles.values())
    assert_same_rows(
        actual,
        [(key, *np.quantile(x, probabilities).tolist()) for key, x in GROUPS.items()],
    )


def test_moments_use_sample_standard_deviation(counts):
    expected = [
        (
            key,
            len(x),
            np.mean(x),
            np.std(x, ddof=1) if len(x) > 1 else None,
            min(x),
            max(x),
        )
        for key, x in GROUPS.items()
    ]
    assert_same_rows(compute_moments(counts, ["key"]).collect(), expected)


def reference_sigma_clip(group: list[float]) -> tuple:
    remaining, n_iterations = np.array(group), 0
    while len(remaining) > 1:
        inliers = remaining[
            np.abs(remaining - remaining.mean()) <= 3 * remaining.std(ddof=1) + 1e-9
        ]
        if len(inliers) == len(remaining):
            break
        remaining = inliers
        n_iterations = n_iterations + 1
    return len(group), len(remaining), n_iterations, np.mean(group), remaining.mean()


@pytest.mark.parametrize("max_values", [ALL_FIT, SOME_FIT, NONE_FITS])
def test_sigma_clipping_iterates_until_convergence(counts, max_values):
    expected = [(key, *reference_sigma_clip(group)) for key, group in GROUPS.items()]
    assert max(row[3] for row in expected) > 2
    assert_same_rows(
        compute_clipped_means(counts, ["key"], max_values=max_values).collect(),
        expected,
    )
