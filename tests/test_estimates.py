"""Test that sketches and samples stay within their stated error bounds."""

import numpy as np
import pandas as pd
import pytest

from fuelmart.analytics.queries import approx_area_coverage
from fuelmart.audit.queries import stratified_audit_sample
from fuelmart.profiling.queries import approx_profile_distinct, approx_profile_quartiles
from fuelmart.schemas import (
    AREA,
    ISSUE,
    KEY,
    PRICE,
    PRODUCT,
    SPREAD,
    STATE,
    STATIONS,
    WEEK,
)


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def approx_estimate(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2 if exact else 0)


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    actual = {
        row[:3]: row[3:] for row in approx_profile_quartiles(spark, data_dir).collect()
    }
    melted_pdf = (
        table(data_dir, "price_feed").melt(PRODUCT, [STATIONS, PRICE, SPREAD]).dropna()
    )
    for group_key, observed in melted_pdf.groupby([PRODUCT, "variable"])["value"]:
        for percentile in (1, 25, 50, 75, 99):
            n_values, estimate = actual.pop((*group_key, percentile))
            assert n_values == len(observed)
            assert (observed == estimate).any()
            assert (observed < estimate).sum() <= (
                percentile / 100 + 0.005
            ) * n_values + 1
            assert (observed <= estimate).sum() >= (
                percentile / 100 - 0.005
            ) * n_values - 1
    assert not actual


def test_approx_distinct_counts_per_issue_and_overall(spark, data_dir):
    feed_pdf = table(data_dir, "price_feed")
    expected = {
        (str(label), column): (
            group_pdf[column].count(),
            approx_estimate(group_pdf[column].nunique()),
        )
        for label, group_pdf in [*feed_pdf.groupby(ISSUE), ("ALL", feed_pdf)]
        for column in feed_pdf
    }
    actual = approx_profile_distinct(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in actual} == expected


def test_area_coverage_counts_distinct_areas_at_every_rollup_level(spark, data_dir):
    fact_pdf = table(data_dir, "staged_prices")
    iso_dates = fact_pdf[WEEK].astype(str)
    fact_pdf = fact_pdf.assign(
        country="ALL", ever="ALL", year=iso_dates.str[:4], month=iso_dates.str[:7]
    )
    expected = {
        group_key: (len(areas), approx_estimate(areas.nunique()))
        for geo_column in (STATE, "country")
        for period_column in ("month", "year", "ever")
        for group_key, areas in fact_pdf.groupby([geo_column, period_column])[AREA]
    }
    assert {
        row[:2]: row[2:] for row in approx_area_coverage(spark, data_dir).collect()
    } == expected


def test_audit_sample_draws_twenty_unmodified_rows_uniformly_per_stratum(
    spark, data_dir
):
    fact_pdf = table(data_dir, "staged_prices").sort_values([WEEK, AREA])
    strata = fact_pdf.groupby([STATE, PRODUCT])
    fact_pdf["group_rows"] = strata[PRICE].transform("size")
    fact_pdf["place"] = (strata.cumcount() + 0.5) / fact_pdf.group_rows
    sample_pdf = stratified_audit_sample(spark, data_dir).toPandas()
    matched_pdf = sample_pdf.merge(
        fact_pdf, on=[*KEY, PRICE, "group_rows"], validate="one_to_one"
    )
    assert len(matched_pdf) == len(sample_pdf)
    assert (
        matched_pdf.groupby([STATE, PRODUCT])
        .size()
        .equals(strata.size().clip(upper=20))
    )
    assert matched_pdf.place.mean() == pytest.approx(
        0.5, abs=1.5 / np.sqrt(len(matched_pdf))
    )
