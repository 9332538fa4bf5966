"""Test models against brute force on small inputs and by holdout accuracy on larger ones."""

import logging
from collections import Counter
from datetime import timedelta
from decimal import Decimal
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fuelmart.config import DIESEL
from fuelmart.models import queries
from fuelmart.models.anomalies import score_prices
from fuelmart.models.clusters import RELATIVE_PRICES, assign_clusters
from fuelmart.models.forecast import forecast_prices
from fuelmart.models.price_index import AREAS_PER_STEP, compute_mix_adjusted_index
from fuelmart.models.regimes import TIE_TOLERANCE, find_optimal_boundaries
from fuelmart.models.wholesale import estimate_wholesale
from fuelmart.schemas import AREA, KEY, MARGIN, PRICE, PRODUCT, STATE, WEEK, WHOLESALE
from fuelmart.sources.dataset import Dataset
from tests.builders import make_df, staged, staged_row, sunday, values
from tests.comparison import assert_same_rows


def staged_prices(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/staged_prices.parquet")


def in_test_period(prices: pd.DataFrame) -> pd.Series:
    return prices[WEEK] > prices[WEEK].max() - timedelta(56)


def to_tuples(pdf: pd.DataFrame, *columns: str) -> list[tuple]:
    return list(pdf[list(columns)].itertuples(index=False))


def test_forecast_beats_naive_previous_week_baseline(spark, medium_dir, caplog):
    with caplog.at_level(logging.INFO, "fuelmart"):
        predictions = queries.forecast_next_week_price(spark, medium_dir).toPandas()
    prices = staged_prices(medium_dir)
    lagged_prices = prices.assign(**{WEEK: prices[WEEK] + timedelta(7)})
    expected = prices[in_test_period(prices)].merge(
        lagged_prices, on=KEY, suffixes=("", "_before")
    )
    assert_same_rows(
        to_tuples(predictions, *KEY, "actual_price", "previous_price"),
        to_tuples(expected, *KEY, PRICE, f"{PRICE}_before"),
    )
    abs_errors = (
        predictions[["predicted_price", "previous_price"]]
        .sub(predictions.actual_price, axis=0)
        .abs()
    )
    assert np.isfinite(predictions.predicted_price).all()
    assert abs_errors.predicted_price.mean() < 0.9 * abs_errors.previous_price.mean()
    assert f"on {len(predictions)} test rows" in caplog.text


def test_forecast_has_no_data_leakage_and_is_independent_of_partitioning(
    spark, awkward_dir
):
    fact_df = Dataset(spark, awkward_dir).staged
    week = sunday(-4)
    perturbed_price = F.when(F.col(WEEK) >= week, F.col(PRICE) * 1.1).otherwise(
        F.col(PRICE)
    )
    forecasts = [
        values(
            forecast_prices(df, week).where(F.col(WEEK) == week),
            *KEY,
            "predicted_price",
        )
        for df in (fact_df, fact_df.withColumn(PRICE, perturbed_price).repartition(5))
    ]
    assert forecasts[0] == forecasts[1] != []


def test_forecast_without_training_data_carries_forward_last_non_outlier_price(spark):
    rows = [
        staged_row(week, price=price)
        for week, price in enumerate([5.0, 5.0, 50.0, 5.0])
    ]
    forecast = values(
        forecast_prices(staged(spark, *rows), sunday(0)), "predicted_price"
    )
    assert forecast == [5.0, 5.0, 5.0]


def test_wholesale_estimates_beat_product_median_ratio_baseline(spark, medium_dir):
    predictions = queries.impute_wholesale_price(spark, medium_dir).toPandas()
    prices = staged_prices(medium_dir).astype({WHOLESALE: float})
    is_training = prices[WHOLESALE].notna() & ~in_test_period(prices)
    prices["role"] = np.where(prices[WHOLESALE].isna(), "missing", "test")
    assert_same_rows(
        to_tuples(predictions, *KEY, "row_role"),
        to_tuples(prices[~is_training], *KEY, "role"),
    )
    assert np.isfinite(predictions.predicted_wholesale).all()

    median_ratios = (
        (prices[WHOLESALE] / prices[PRICE])[is_training]
        .groupby(prices[PRODUCT])
        .median()
    )
    holdout = predictions[predictions.row_role == "test"].merge(prices, on=KEY)
    baseline_mae = (
        (holdout[PRICE] * holdout[PRODUCT].map(median_ratios) - holdout[WHOLESALE])
        .abs()
        .mean()
    )
    assert (
        holdout.predicted_wholesale - holdout[WHOLESALE]
    ).abs().mean() < 0.6 * baseline_mae


def test_wholesale_estimates_avoid_label_leakage_and_handle_unseen_areas_and_outliers(
    spark,
):
    training_fields = {WHOLESALE: Decimal(4)}
    training_rows = [
        staged_row(week, area, **training_fields)
        for week in range(6)
        for area in (1, 2)
    ]
    leaky_fields = {WHOLESALE: Decimal(3), MARGIN: Decimal(2)}
    null_fields = {WHOLESALE: None, "regiao": None, "num_postos": None}
    scoring_rows = [
        staged_row(6, 1, **leaky_fields),
        staged_row(6, 2, price=50.0, **null_fields),
        staged_row(6, 3, estado="PARA", **null_fields),
        staged_row(6, 4, produto=DIESEL, **null_fields),
    ]
    predictions_df = estimate_wholesale(
        staged(spark, *training_rows, *scoring_rows), sunday(6)
    )
    estimates = dict(values(predictions_df, AREA, "predicted_wholesale"))
    assert estimates == pytest.approx({1: 4.0, 2: 4.0, 3: 4.0, 4: 4.5}, abs=0.08)


def test_anomaly_detection_flags_series_deviations_but_not_market_wide_moves(spark):
    rng = np.random.default_rng(5)

    def make_noisy_row(week: int, area: int, factor: float = 1.0) -> dict:
        return staged_row(week, area, (4.0 + area / 10) * factor * rng.normal(1, 0.005))

    training_rows = [
        make_noisy_row(week, area) for week in range(30) for area in range(20)
    ]
    anomaly_factors = {3: 10.0, 19: 0.8}
    market_spike_rows = [
        make_noisy_row(30, area, 1.3 * anomaly_factors.get(area, 1))
        for area in range(20)
    ]
    edge_case_rows = [
        staged_row(30, 77, 6.5),
        staged_row(30, 78, produto=DIESEL),
        make_noisy_row(31, 5, 0.1),
    ]
    scored = score_prices(
        staged(spark, *training_rows),
        staged(spark, *market_spike_rows, *edge_case_rows),
    ).toPandas()
    assert len(scored) == 23
    assert np.isfinite(scored[["expected_price", "score"]]).all(axis=None)
    flagged = scored[scored.is_anomaly].set_index(AREA)
    assert (flagged.score > 0).to_dict() == {3: True, 5: False, 19: False}


def test_anomaly_detection_flags_all_decimal_point_errors_with_few_false_positives(
    spark, medium_dir
):
    scored = queries.learned_price_anomalies(spark, medium_dir).toPandas()
    ratio_to_median = scored[PRICE] / scored.groupby(PRODUCT)[PRICE].transform("median")
    is_decimal_error = ~ratio_to_median.between(1 / 3, 3)
    assert not scored.duplicated(list(KEY)).any()
    assert is_decimal_error.any()
    assert scored.is_anomaly[is_decimal_error].all()
    assert scored.is_anomaly[~is_decimal_error].mean() < 0.01


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([1.0, 1.1, 2.0, 5.3]), min_size=1, max_size=10),
    st.integers(1, 5),
)
def test_segmentation_is_optimal_and_breaks_ties_by_earliest_boundaries(
    series, n_segments
):
    prices = np.array(series)
    sse_by_bounds = {}
    for change_points in combinations(
        range(1, len(prices)), min(n_segments, len(prices)) - 1
    ):
        bounds = (0, *change_points, len(prices))
        sse_by_bounds[bounds] = sum(
            prices[a:b].var() * (b - a) for a, b in pairwise(bounds)
        )
    expected = min(
        bounds
        for bounds, sse in sse_by_bounds.items()
        if sse <= min(sse_by_bounds.values()) + TIE_TOLERANCE
    )
    assert tuple(find_optimal_boundaries(prices, n_segments)) == expected


def test_regimes_match_segments_of_weekly_state_means(spark, awkward_dir):
    expected = []
    for group_key, group_prices in staged_prices(awkward_dir).groupby([STATE, PRODUCT]):
        weekly_means = group_prices.groupby(WEEK)[PRICE].mean()
        for segment_no, (a, b) in enumerate(
            pairwise(find_optimal_boundaries(weekly_means.to_numpy(), 5)), start=1
        ):
            segment = weekly_means.iloc[a:b]
            expected.append(
                (
                    *group_key,
                    segment_no,
                    segment.index[0],
                    segment.index[-1],
                    b - a,
                    segment.mean(),
                )
            )
    assert_same_rows(
        queries.price_regime_breaks(spark, awkward_dir).collect(), expected
    )


@pytest.mark.parametrize("rows_per_block", [1_000_000, 40])
def test_index_matches_full_penalised_regression(spark, awkward_dir, rows_per_block):
    expected = []
    for product, product_prices in staged_prices(awkward_dir).groupby(PRODUCT):
        week_dummies = pd.get_dummies(product_prices[WEEK])
        area_dummies = pd.get_dummies(
            product_prices[STATE] + product_prices[AREA].astype(str)
        )
        design = np.hstack([week_dummies, area_dummies]).astype(float)
        penalty = np.eye(design.shape[1])[week_dummies.shape[1] :]
        log_prices = np.log(product_prices[PRICE])
        solution = np.linalg.lstsq(
            np.vstack([design, penalty]), np.r_[log_prices, np.zeros(len(penalty))]
        )
        for week, week_effect in zip(week_dummies, solution[0], strict=False):
            observed = log_prices[week_dummies[week]]
            expected.append(
                (
                    product,
                    week,
                    len(observed),
                    np.exp(observed.mean()),
                    np.exp(week_effect),
                )
            )
    fact_df = Dataset(spark, awkward_dir).staged
    assert_same_rows(
        compute_mix_adjusted_index(fact_df, rows_per_block).collect(), expected
    )


def test_index_equals_unadjusted_mean_for_balanced_panel(spark):
    areas = range(AREAS_PER_STEP + 500)
    rows = [
        staged_row(week, area, 4.0 + week + area % 7)
        for week in range(3)
        for area in areas
    ]
    price_index = compute_mix_adjusted_index(staged(spark, *rows)).toPandas()
    assert price_index.adjusted_price.tolist() == pytest.approx(
        price_index.plain_price.tolist(), rel=1e-10
    )


def test_clusters_are_compact_converged_and_numbered_by_size(spark, medium_dir):
    assignments = (
        queries.area_price_clusters(spark, medium_dir)
        .toPandas()
        .set_index(AREA)
        .sort_index()
    )
    prices = staged_prices(medium_dir)
    prices["relative"] = prices[PRICE] / prices.groupby([WEEK, PRODUCT])[
        PRICE
    ].transform("median")
    profiles = prices.pivot_table("relative", AREA, PRODUCT, "median", fill_value=1.0)
    points = assignments[list(RELATIVE_PRICES)].to_numpy()
    np.testing.assert_allclose(
        points, profiles[list(RELATIVE_PRICES.values())], rtol=1e-12
    )

    clusters = assignments.groupby("cluster_no")
    assert list(clusters.groups) == [1, 2, 3, 4, 5]
    sort_keys = [(-len(areas), min(areas)) for areas in clusters.groups.values()]
    assert sort_keys == sorted(sort_keys)
    sq_distances = ((points[:, None] - clusters.mean().to_numpy()) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(points)), assignments.cluster_no - 1
    ]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert (
        assigned_sq_distances.sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 2
    )


@pytest.mark.parametrize(
    ("positions", "sizes"),
    [
        ([], []),
        ([1 / 3] * 9 + [2 / 3], [9, 1]),
        ([1.0] * 500 + [1 + 1e-12, 1 + 2e-12, 1 + 3e-12, 1000.0], [500, 1, 1, 1, 1]),
    ],
)
def test_cluster_count_is_reduced_only_with_too_few_distinct_points(
    spark, positions, sizes
):
    points_df = make_df(spark, "id long, x double", list(enumerate(positions)))
    actual_sizes = Counter(
        values(assign_clusters(points_df, "id", ["x"]), "cluster_no")
    )
    assert actual_sizes == dict(enumerate(sizes, start=1))


def test_clusters_are_independent_of_partitioning(spark):
    rows = list(enumerate(np.random.default_rng(1).random(200).tolist()))
    points_df = make_df(spark, "id long, x double", rows)
    repartitioned_df = points_df.repartition(3)
    assert values(assign_clusters(points_df, "id", ["x"])) == values(
        assign_clusters(repartitioned_df, "id", ["x"])
    )
