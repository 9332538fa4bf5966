"""Test the analytics against hand-computed results at both area and state grain."""

from datetime import timedelta

import pytest

from fuelmart.analytics import cube, regions, relations, series, states
from fuelmart.config import ETHANOL, PETROL
from fuelmart.models.forecast import forecast_prices
from fuelmart.plans.calendar import build_covering_calendar
from fuelmart.schemas import AREA, STATE, WEEK
from tests.builders import make_df, staged, staged_row, sunday, values

SOUTH_REGION_FIELDS = {"estado": "PARANA", "regiao": "SUL"}


@pytest.fixture(params=["by area", "by state"])
def fact(request, spark):
    """Return a fact DataFrame factory at area grain (feed) or state grain (spreadsheets)."""
    dropped_columns = [AREA] if request.param == "by state" else []
    return lambda *rows: staged(spark, *rows).drop(*dropped_columns)


def make_row_days_before(days: int, price: float, **overrides) -> dict:
    return staged_row(
        price=price, data_inicial=sunday(0) - timedelta(days), **overrides
    )


def test_states_with_tied_means_are_ranked_by_name(fact):
    prices = {"PARA": (0.1, 0.2), "BAHIA": (0.15, 0.15), "ACRE": (0.1, 0.1)}
    rows = [
        staged_row(w, price=p, estado=s)
        for s in prices
        for w, p in enumerate(prices[s])
    ]
    ranking_df = states.rank_states(
        fact(*rows, staged_row(price=9.0, produto=ETHANOL)), PETROL
    )
    assert values(ranking_df, "price_rank", STATE) == [
        (1, "BAHIA"),
        (2, "PARA"),
        (3, "ACRE"),
    ]


def test_regional_trend_weights_only_rows_with_stations(fact):
    fact_df = fact(
        staged_row(0, price=4.0, num_postos=1),
        staged_row(1, price=8.0, num_postos=3),
        staged_row(2, price=3.0, num_postos=0),
        staged_row(3, price=9.0, regiao=None),
        staged_row(4, price=6.0, num_postos=None),
    )
    assert values(
        regions.compute_regional_trend(fact_df, build_covering_calendar(fact_df))
    ) == [
        (PETROL, "NORTE", 2024, 1, 1, 3, 5.0, 7.0),
        (PETROL, "NORTE", 2024, 2, 1, 1, 6.0, None),
    ]


def test_weekly_change_uses_previous_available_week(fact):
    changes_df = regions.compute_weekly_change(
        fact(staged_row(0, price=5.0), staged_row(3, price=4.7))
    )
    assert values(changes_df, WEEK, "previous_week", "price_change") == [
        (sunday(0), None, None),
        (sunday(3), sunday(0), -0.3),
    ]


def test_regional_gap_requires_both_regions_and_is_compared_with_prior_years(fact):
    north_rows = [staged_row(-1, price=5.5), staged_row(0, price=7.0), staged_row(1)]
    fact_df = fact(
        *north_rows,
        staged_row(-1, **SOUTH_REGION_FIELDS),
        staged_row(0, **SOUTH_REGION_FIELDS)
    )
    gap_df = regions.compute_regional_gap(fact_df, {"north": "NORTE", "south": "SUL"})
    expected = [(sunday(-1), 0.5), (sunday(0), 2.0), (sunday(1), None)]
    assert values(gap_df, WEEK, "price_gap") == expected
    assert values(regions.compute_yearly_gap(gap_df, 2024), "ano", "widening") == [
        (2023, 0.0),
        (2024, 1.5),
    ]


def test_nationwide_move_must_exceed_one_percent_in_every_region(spark, fact):
    north_rows = [
        staged_row(week, price=price) for week, price in enumerate([100.0, 110.0, 55.0])
    ]
    south_rows = [
        staged_row(w, price=price, **SOUTH_REGION_FIELDS)
        for w, price in enumerate([100.0, 101.0, 90.9])
    ]
    lookup_df = make_df(
        spark, "estado string, regiao string", [("ACRE", "NORTE"), ("PARANA", "SUL")]
    )
    moves_df = regions.find_nationwide_moves(fact(*north_rows, *south_rows), lookup_df)
    assert values(moves_df) == [(PETROL, sunday(2), "fall", -0.5, -0.1)]


def test_eight_day_interval_counts_as_gap(fact):
    fact_df = fact(*[make_row_days_before(days, 5.0) for days in (0, 7, 15, 36)])
    assert values(series.find_gaps(fact_df), "n_missing") == [1, 2]
    assert series.forward_fill_gaps(fact_df).filter("is_filled").count() == 3


def test_rolling_windows_cover_28_and_364_days(fact):
    price_by_days_ago = {0: 4.0, 27: 6.0, 28: 7.0, 363: 2.0, 364: 1.0}
    ethanol_rows = [
        make_row_days_before(days, price, produto=ETHANOL)
        for days, price in price_by_days_ago.items()
    ]
    rolling_df = series.compute_rolling_statistics(fact(*ethanol_rows))
    assert values(rolling_df, WEEK, "mean_4w", "low_52w", "high_52w")[-1] == (
        sunday(0),
        5.0,
        2.0,
        7.0,
    )
    snapshot_df = series.build_price_snapshot(
        fact(*ethanol_rows, staged_row(0), staged_row(1, price=9.0)), PETROL
    )
    assert values(snapshot_df.drop(AREA)) == [
        ("ACRE", ETHANOL, sunday(0), 4.0, 5.0, 2.0, 7.0, 2, 0.8),
        ("ACRE", PETROL, sunday(1), 9.0, 7.0, 5.0, 9.0, 0, 1.0),
    ]


def test_year_ago_price_looks_back_364_to_392_days(fact):
    days_ago = {"ACRE": (363, 393), "BAHIA": (392,), "PARA": (364, 371)}
    rows = [
        make_row_days_before(n, float(n), estado=state)
        for state in days_ago
        for n in (0, *days_ago[state])
    ]
    year_ago_prices = values(
        series.get_latest_prices(fact(*rows)), STATE, "year_ago_price"
    )
    assert year_ago_prices == [("ACRE", None), ("BAHIA", 392.0), ("PARA", 364.0)]


def test_event_date_falls_in_post_event_window(fact):
    price_by_days_ago = {57: 9.0, 56: 7.0, 1: 6.0, 0: 5.0, -55: 4.0, -56: 3.0}
    fact_df = fact(
        *[make_row_days_before(*pair) for pair in price_by_days_ago.items()],
        make_row_days_before(0, 1.0, **SOUTH_REGION_FIELDS)
    )
    assert values(states.compute_event_price_change(fact_df, sunday(0))) == [
        ("ACRE", PETROL, 1, 6.5, 4.5, -2.0)
    ]
    assert values(states.compute_event_price_levels(fact_df, sunday(0))) == [
        ("ACRE", PETROL, 2, 2, 1, 6.5, 4.5, 3.0, -2.0),
        ("PARANA", PETROL, 0, 1, 0, None, 1.0, None, None),
    ]


def test_ethanol_parity_threshold_includes_exactly_70_percent(fact):
    ethanol_rows = [
        staged_row(w, price=p, produto=ETHANOL) for w, p in enumerate([4.2, 4.21, 1.0])
    ]
    parity_df = relations.compute_ethanol_parity(
        fact(*ethanol_rows, staged_row(0, 1, 6.0), staged_row(1, 1, 6.0))
    )
    assert values(parity_df, "n_pairs", "n_ethanol_better") == [(2, 1)]


def test_cube_counts_distinct_areas_per_period(fact):
    fact_df = fact(
        staged_row(0), staged_row(9), staged_row(9, 2, 8.0, **SOUTH_REGION_FIELDS)
    )
    cube_df = cube.build_price_cube(fact_df)
    grand_total_df = cube_df.filter("place_level = 'country' and period_level = 'all'")
    assert values(grand_total_df, "n_rows", "n_areas", "mean_price") == [(3, 2, 6.0)]


def test_forecast_of_constant_series_is_constant(fact):
    forecast_df = forecast_prices(fact(*map(staged_row, range(10))), sunday(9))
    assert values(forecast_df, WEEK, "predicted_price") == [(sunday(9), 5.0)]
