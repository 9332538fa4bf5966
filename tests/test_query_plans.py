"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from fuelmart.config import LoadConfig
from fuelmart.plans.issues import LOADED, IssueRun, extract_batches
from fuelmart.plans.staging import deduplicate_raw
from fuelmart.registry import discover_queries
from fuelmart.sources.dataset import Dataset
from tests.builders import issue, sunday
from tests.plans import get_physical_plan


@pytest.fixture
def plan_of(spark, awkward_dir):
    return lambda name, mode="simple": get_physical_plan(
        discover_queries()[name](spark, awkward_dir), mode
    )


def extract_pushed_filters(plan: str) -> str:
    return " ".join(re.findall(r"PushedFilters: .*", plan))


def test_extract_batches_pushes_down_filters_without_shuffle(spark, awkward_dir):
    run = IssueRun(issue(1), sunday(0), LOADED, sunday(1))
    batch_df = extract_batches(Dataset(spark, awkward_dir).feed, LoadConfig(), [run])
    plan = get_physical_plan(batch_df, "formatted")
    for predicate in (
        "EqualTo(issue_date",
        "GreaterThanOrEqual(data_inicial",
        "In(produto",
    ):
        assert predicate in extract_pushed_filters(plan)
    assert "Exchange" not in plan


def test_ranking_pushes_down_product_filter_and_prunes_columns(plan_of):
    plan = plan_of("dearest_states", "formatted")
    assert "EqualTo(produto,GASOLINA COMUM)" in extract_pushed_filters(plan)
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 4


def test_window_group_limit_is_applied_before_shuffle(spark, awkward_dir, plan_of):
    dedupe_plan = get_physical_plan(deduplicate_raw(Dataset(spark, awkward_dir).raw))
    for plan in (
        dedupe_plan,
        plan_of("price_revision_history"),
        plan_of("stratified_audit_sample"),
    ):
        assert re.search(
            r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan
        )


@pytest.mark.parametrize(
    "name",
    [
        "fill_missing_weeks",
        "missing_weeks",
        "moving_average_price",
        "north_south_gap",
        "profile_nulls",
        "retail_margin_by_state",
        "state_week_rollup",
        "validate_batches",
    ],
)
def test_plan_has_one_scan_one_shuffle_and_no_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert not re.search("Python|Pandas|Arrow", plan)


@pytest.mark.parametrize(
    "name", ["price_cube", "approx_profile_distinct", "profile_sentinels"]
)
def test_cube_and_column_profiles_use_single_scan(plan_of, name):
    assert plan_of(name).count("FileScan") == 1


@pytest.mark.parametrize(
    "name", ["latest_price_board", "missed_rows_report", "regional_trend"]
)
def test_global_aggregates_avoid_cross_join(plan_of, name):
    assert not re.search("Cartesian|NestedLoop", plan_of(name))


def test_preview_avoids_global_sort(plan_of):
    plan = plan_of("preview_rows")
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan
