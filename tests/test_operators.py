"""Tests for the cleaning, merge, ordering and sampling operators."""

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fuelmart.operators import cleaning
from fuelmart.operators.joins import broadcast_if_small
from fuelmart.operators.merge import MULTIPLE_MATCH_ERROR, dedupe_latest, upsert
from fuelmart.operators.ordering import preview, add_running_totals, sort_rows
from fuelmart.operators.sampling import stratified_sample
from tests.builders import make_df, values
from tests.plans import get_physical_plan, sql_settings

KEY_VALUE_SCHEMA = "key string, value long"


def test_newer_than_compares_dates_and_drops_nulls(spark):
    timestamps = [
        datetime(2024, 1, 7),
        datetime(2024, 1, 7, 23),
        datetime(2024, 1, 8),
        None,
    ]
    df = make_df(spark, "at timestamp_ntz", [(ts,) for ts in timestamps])
    assert values(cleaning.newer_than(df, "at", date(2024, 1, 7)), "at") == [
        timestamps[2]
    ]


def test_nullify_sentinels_matches_exactly_and_handles_special_column_names(spark):
    inputs = ["-", "--", " -", "-1", "", None]
    df = make_df(
        spark, "`PREÇO MÉD. (R$)` string, n long", [(value, -1) for value in inputs]
    )
    cleaned_df = cleaning.nullify_sentinels(df)
    assert [tuple(row) for row in cleaned_df.collect()] == [
        (value, -1) for value in [None, *inputs[1:]]
    ]
    assert cleaning.select_by_type(cleaned_df, "text").columns == ["PREÇO MÉD. (R$)"]


def test_keep_values_matches_exactly(spark):
    df = make_df(spark, KEY_VALUE_SCHEMA, [("A", 1), ("a", 2), ("A ", 3), (None, 4)])
    assert values(cleaning.keep_values(df, "key", ["A"]), "value") == [1]
    assert values(cleaning.keep_values(df, "key", [])) == []


def test_upsert_overwrites_with_null_and_never_matches_null_keys(spark):
    target = make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 2), (None, 3)])
    source = make_df(
        spark, "value long, key string", [(None, "b"), (4, "c"), (5, None)]
    )
    merged = values(upsert(target, source, ["key"]))
    assert merged == [("a", 1), ("b", None), ("c", 4), (None, 3), (None, 5)]


def test_upsert_raises_when_multiple_source_rows_match_a_target_row(spark):
    target = make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)])
    source = make_df(spark, KEY_VALUE_SCHEMA, [("a", 2), ("a", 3)])
    with pytest.raises(Exception, match=MULTIPLE_MATCH_ERROR):
        upsert(target, source, ["key"]).count()


def test_upsert_handles_unambiguous_duplicate_keys_like_sql_merge(spark):
    target = make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("a", 2)])
    source = make_df(spark, KEY_VALUE_SCHEMA, [("a", 3), ("b", 4), ("b", 5)])
    assert values(upsert(target, source, ["key"])) == [
        ("a", 3),
        ("a", 3),
        ("b", 4),
        ("b", 5),
    ]


KEY_VALUE_STRATEGY = st.dictionaries(
    st.sampled_from("abcde"), st.none() | st.integers(0, 9)
)


@settings(max_examples=8, deadline=None, database=None)
@given(KEY_VALUE_STRATEGY, KEY_VALUE_STRATEGY)
def test_upsert_matches_dict_update_and_is_idempotent(spark, existing, updates):
    target, source = (
        make_df(spark, KEY_VALUE_SCHEMA, list(rows.items()))
        for rows in (existing, updates)
    )
    upserted_twice_df = upsert(upsert(target, source, ["key"]), source, ["key"])
    assert values(upserted_twice_df) == sorted((existing | updates).items())


@pytest.mark.parametrize("partitions", [1, 5])
def test_dedupe_latest_keeps_max_row_regardless_of_partitioning(spark, partitions):
    rows = [("a", 1), ("a", 3), ("a", None), ("b", None), (None, 1), (None, 2)] + [
        ("a", 2)
    ] * 50
    df = make_df(spark, KEY_VALUE_SCHEMA, rows).repartition(partitions)
    assert values(dedupe_latest(df, ["key"], ["value"])) == [
        ("a", 3),
        ("b", None),
        (None, 2),
    ]


def test_running_totals_accumulate_across_partitions(spark):
    group_sizes = {"hot": 500, "small": 3, None: 20}
    rows = [
        (key, value)
        for key, size in group_sizes.items()
        for value in range(1, size + 1)
    ]
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        totals_df = add_running_totals(
            make_df(spark, KEY_VALUE_SCHEMA, rows), ["key"], ["value"], F.col("value")
        )
    assert values(totals_df, "key", "value", "running_total", "group_total") == [
        (key, value, sum(range(value + 1)), sum(range(group_sizes[key] + 1)))
        for key, value in rows
    ]


def test_sort_rows_assigns_row_numbers_in_code_point_order(spark):
    keys = ["", "A", "Z", "a", "Ó", "～", "\U0001d11e"]
    df = make_df(spark, KEY_VALUE_SCHEMA, [(key, 0) for key in reversed(keys)])
    sorted_rows = sort_rows(df, ["key"], "place").collect()
    assert [(row.place, row.key) for row in sorted_rows] == list(
        enumerate(keys, start=1)
    )


def test_preview_assigns_distinct_row_numbers_to_duplicates(spark):
    df = make_df(spark, KEY_VALUE_SCHEMA, [("c", 3), ("a", 1), ("a", 1), ("b", 2)])
    assert values(preview(df, 3, ["value"])) == [(1, "a", 1), (2, "a", 1), (3, "b", 2)]


def test_stratified_sample_is_deterministic_unbiased_and_keeps_small_groups(spark):
    group_sizes = {f"group {i}": 300 for i in range(30)} | {None: 7}
    df = make_df(
        spark,
        KEY_VALUE_SCHEMA,
        [(key, n) for key, size in group_sizes.items() for n in range(size)],
    )
    sample, repartitioned_sample = (
        values(stratified_sample(input_df, ["key"], ["key", "value"], 20))
        for input_df in (df, df.repartition(3))
    )
    assert sample == repartitioned_sample
    assert len(set(sample)) == 30 * 20 + 7
    assert all(group_size == group_sizes[key] for key, _, group_size in sample)
    mean_quantile = sum((value + 0.5) / size for _, value, size in sample) / len(sample)
    assert mean_quantile == pytest.approx(0.5, abs=1.5 / len(sample) ** 0.5)


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(10, True), (9, False)])
def test_broadcast_if_small_respects_row_limit(spark, max_rows, is_broadcast):
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = spark.range(100).join(
            broadcast_if_small(spark.range(10), max_rows), "id"
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
        assert joined_df.count() == 10
