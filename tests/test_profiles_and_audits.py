"""Tests for profiling and audits, using small inputs with hand-computed expected results."""

from decimal import Decimal

import pytest

from fuelmart.audit import layers, versions
from fuelmart.audit.values import (
    classify_cast_outcomes,
    count_inconsistencies,
    find_misspellings,
)
from fuelmart.config import LoadConfig
from fuelmart.operators.cleaning import nullify_sentinels
from fuelmart.profiling import measures, structure, text
from fuelmart.schemas import PRICE, WEEK, WHOLESALE
from tests.builders import (
    feed,
    make_feed_row,
    make_df,
    issue,
    staged,
    staged_row,
    make_workbooks_df,
    sunday,
    values,
)


def test_shape_and_null_counts_with_nan_as_missing(spark):
    rows = [(1, None, float("nan")), (2, "", None), (3, "-", 1.0)]
    df = make_df(spark, "n long, word string, x double", rows)
    assert values(structure.shape(df)) == [
        ("n", 1, "integer", 3, 3),
        ("word", 2, "text", 3, 3),
        ("x", 3, "float", 3, 3),
    ]
    assert values(structure.null_counts(df)) == [("word", 1, 33.33), ("x", 2, 66.67)]


def test_count_sentinels_before_and_after_nullifying_dashes(spark):
    words = ["ok", "", "-", "", "N/A", "None", " -", "--"]
    df = make_df(spark, "n long, word string", list(enumerate(words)))
    assert values(text.count_sentinels(df, ["n"])) == [("word", 5, "", "-", "N/A")]
    residual_df = text.count_sentinels(
        nullify_sentinels(df), ["n"], text.RESIDUAL_SENTINELS
    )
    assert values(residual_df) == [("word", 3, "N/A", "None", "--")]


def test_column_domains_are_truncated_to_head_and_tail_above_thirty_values(spark):
    rows = [(n, f"v{n % 30}", f"v{30 - n}") for n in range(31)]
    domains = values(
        text.list_column_domains(
            make_df(spark, "n long, few string, many string", rows), ["n"]
        )
    )
    assert domains[:30] == [("few", n + 1, f"v{n}", 30) for n in range(30)]
    assert domains[30:] == [
        ("many", n, f"v{31 - n}", 31) for n in (*range(1, 6), *range(27, 32))
    ]


def test_describe_columns_uses_interpolated_quartiles_and_sample_stddev(spark):
    df = make_df(
        spark, "x double", [(4.0,), (1.0,), (3.0,), (2.0,), (None,), (float("nan"),)]
    )
    stddev = pytest.approx((5 / 3) ** 0.5)
    assert values(measures.describe_columns(df, ["x"])) == [
        ("x", 4, 2.5, stddev, 1, 1.75, 2.5, 3.25, 4)
    ]


def test_group_counts_exclude_null_keys(spark):
    df = make_df(
        spark, "a string, b string", [("y", "l"), ("x", "l"), ("y", "l"), ("x", None)]
    )
    assert values(structure.group_counts(df, ["a", "b"])) == [
        ("x", "l", 1, 1),
        ("y", "l", 2, 2),
    ]


def test_classifies_string_to_decimal_cast_outcomes(spark):
    inputs = [None, "4.123456789", "4.1234567891", "4,10", "--", "1e29"]
    raw_df = feed(
        spark, *[make_feed_row(1, preco_medio_distribuicao=value) for value in inputs]
    )
    assert values(
        classify_cast_outcomes(raw_df, [WHOLESALE]), "outcome", "n_cells"
    ) == [
        ("decimal_comma", 1),
        ("exact", 1),
        ("missing", 1),
        ("not_a_number", 2),
        ("rounded", 1),
    ]


def test_find_misspellings_maps_to_allowed_value(spark):
    states = ["São Paulo", "São Paulo", "ATLANTIS", "SAO PAULO"]
    feed_df = feed(
        spark,
        *[make_feed_row(week, week, estado=state) for week, state in enumerate(states)],
    )
    misspellings = values(find_misspellings(feed_df, LoadConfig()))
    assert misspellings == [("estado", "São Paulo", 2, issue(0), "SAO PAULO")]


def test_count_inconsistencies_allows_one_cent_margin_tolerance(spark):
    invalid_row = staged_row(2, data_final=None, regiao=None, num_postos=0)
    invalid_row["margem_media_revenda"] = Decimal(-1)
    staging_df = staged(
        spark, staged_row(0, price=5.01), staged_row(1, price=5.011), invalid_row
    )
    lookup_df = make_df(spark, "estado string, regiao string", [("ACRE", "NORTE")])
    assert values(count_inconsistencies(staging_df, lookup_df)) == [
        ("ACRE", 2024, 3, 0, 1, 1, 1, 1, 2)
    ]


def test_duplicate_keys_are_classified_and_only_price_changes_create_versions(spark):
    duplicates = [
        make_feed_row(0, 0),
        make_feed_row(7, 1, issued=5),
        make_feed_row(8, 2, issued=5, price=6.0),
    ]
    feed_df = feed(
        spark, *[make_feed_row(week, week) for week in range(4)], *duplicates
    )
    assert values(versions.find_duplicate_keys(feed_df), WEEK, "duplicate_kind") == [
        (sunday(0), "resent"),
        (sunday(1), "restated"),
        (sunday(2), "conflict"),
    ]
    assert values(
        versions.build_revision_history(feed_df), WEEK, PRICE, "valid_from", "valid_to"
    )[1:4] == [
        (sunday(1), 5.0, issue(1), None),
        (sunday(2), 5.0, issue(2), issue(5)),
        (sunday(2), 6.0, issue(5), None),
    ]


def test_duplicate_files_reference_first_workbook(spark):
    duplicates_df = versions.find_duplicate_files(
        make_workbooks_df(spark, b"a", b"b", b"c", b"b", b"b")
    )
    assert values(duplicates_df, "n_files", "first_workbook_id") == [(3, 2)]


def test_detects_differences_between_raw_and_staging(spark):
    raw_df = feed(
        spark,
        make_feed_row(0, 0),
        make_feed_row(1, 1, price=6.0),
        make_feed_row(2, 2),
        make_feed_row(4, 4),
    )
    staging_df = staged(spark, staged_row(0), staged_row(1), staged_row(3))
    assert values(
        layers.find_pending_changes(raw_df, staging_df),
        WEEK,
        "merge_action",
        "changed_columns",
    ) == [
        (sunday(1), "update", PRICE),
        (sunday(2), "insert", None),
        (sunday(4), "insert", None),
    ]
    missed_df = layers.find_late_and_corrected_rows(raw_df, staging_df, LoadConfig())
    assert values(missed_df, WEEK, "missed_kind") == [
        (sunday(1), "corrected"),
        (sunday(2), "late"),
    ]
    assert [row[1:] for row in values(layers.reconcile(raw_df, staging_df))] == [
        (1, 0, 0, 1, 0),
        (1, 0, 0, 0, 1),
        (1, 1, 0, 0, 0),
        (0, 0, 1, 0, 0),
        (1, 1, 0, 0, 0),
    ]
