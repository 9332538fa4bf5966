"""Tests for the weekly load of issues: outputs, write order and failure recovery."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from fuelmart.config import LoadConfig
from fuelmart.plans.archive import restore, compute_recovery_totals
from fuelmart.plans.control import read_watermark
from fuelmart.plans.quarantine import load_valid_rows
from fuelmart.plans.weekly import WRITE_ORDER, load_issues, replay_issues
from fuelmart.plans.withdrawal import withdraw
from fuelmart.schemas import DAY, PRICE, WEEK
from fuelmart.sources.tables import Table
from tests.builders import (
    at,
    feed,
    make_feed_row,
    get_file_mtimes,
    issue,
    sunday,
    values,
)

CONFIG = LoadConfig()


def load(warehouse, *rows, **kwargs):
    return load_issues(feed(warehouse.spark, *rows), warehouse, CONFIG, **kwargs)


def prices(warehouse) -> list[tuple]:
    return values(warehouse.fact.read(), WEEK, PRICE)


def mark(warehouse) -> date:
    return read_watermark(warehouse.control, CONFIG.default_mark)


def test_backfill_matches_incremental_loads(warehouse, tmp_path):
    issues = [
        [make_feed_row(1, 0), make_feed_row(2, 0, price=5.5, observacao="-")],
        [make_feed_row(3, 1, estado="acre"), make_feed_row(4, 1)],
        [
            make_feed_row(5, 0, issued=2, price=-1.0),
            make_feed_row(6, 1, issued=2),
            make_feed_row(7, 2),
        ],
        [make_feed_row(8, 3, produto="GLP")],
    ]
    report = load(warehouse, *[row for rows in issues for row in rows])
    incremental = replace(warehouse, root=str(tmp_path / "stepwise"))
    assert report.runs == [load(incremental, *rows).runs[0] for rows in issues]
    assert [run.outcome for run in report.runs] == [
        "loaded",
        "rejected",
        "loaded",
        "skipped",
    ]
    for name in ("archive", "raw", "staging", "fact"):
        assert values(getattr(warehouse, name).read()) == values(
            getattr(incremental, name).read()
        )
    assert prices(warehouse) == [(sunday(0), 5.5), (sunday(1), 5.0), (sunday(2), 5.0)]
    assert warehouse.archive.partitions() == ["2024-01-07", "2024-01-21"]
    assert mark(warehouse) == mark(incremental) == sunday(2)


def test_rejected_and_empty_batches_write_nothing(warehouse):
    rejected_rows = [make_feed_row(1), make_feed_row(2, estado="-", price=0.0)]
    report = load(warehouse, *rejected_rows, make_feed_row(3, 1, produto="GNV"))
    assert values(warehouse.spark.read.parquet(report.refusals.path)) == [
        (issue(0), "estado", "not_null", None, 1),
        (issue(0), PRICE, "greater_than", "0.000", 1),
    ]
    assert len(report.refusals.problems) == 2
    assert load(warehouse).runs == []
    assert not Path(warehouse.root).exists()


@pytest.mark.parametrize("step", WRITE_ORDER[:-1])
def test_interrupted_load_is_completed_by_next_run(warehouse, step):
    rows = [make_feed_row(1, 0), make_feed_row(2, 5, price=6.0)]
    load(warehouse, rows[0])
    load(warehouse, *rows, stop_after=step)
    assert mark(warehouse) == sunday(0)
    load(warehouse, *rows)
    assert prices(warehouse) == [(sunday(0), 5.0), (sunday(5), 6.0)]
    assert values(warehouse.archive.read(), "row_id") == [1, 2]
    assert mark(warehouse) == sunday(5)


def test_rerun_is_noop_even_if_rejected_issue_has_rows_past_watermark(warehouse):
    rejected_rows = [make_feed_row(1, 0, price=0.0), make_feed_row(2, 3, issued=0)]
    rows = [*rejected_rows, make_feed_row(3, 1, data_inicial=at(sunday(1), 3))]
    load(warehouse, *rows)
    mtimes_before = get_file_mtimes(warehouse.root)
    assert not load(warehouse, *rows).loaded
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_rejected_issue_is_reported_until_corrected_then_loaded(warehouse):
    future_week_row = make_feed_row(2, 3, issued=0, price=6.0)
    next_issue_row = make_feed_row(3, 1)
    load(warehouse, make_feed_row(1, 0, price=0.0), future_week_row)
    load(warehouse, next_issue_row)
    unchanged_report = load(
        warehouse, future_week_row, make_feed_row(1, 0, price=0.0), next_issue_row
    )
    assert [run.outcome for run in unchanged_report.runs] == ["rejected", "skipped"]
    assert values(unchanged_report.refusals.failures, "failure_case") == ["0.000"]
    corrected_report = load(
        warehouse, make_feed_row(1, 0), future_week_row, next_issue_row
    )
    assert [run.outcome for run in corrected_report.runs] == ["loaded", "skipped"]
    assert prices(warehouse) == [(sunday(1), 5.0), (sunday(3), 6.0)]


def test_fact_and_calendar_stay_current_by_catalog_name_and_path(spark, warehouse):
    warehouse = replace(
        warehouse, catalog_names={"fact": "served_fact", "calendar": "served_days"}
    )
    for weeks, last_day in (
        ([0], date(2026, 12, 31)),
        ([0, 1, 160], date(2027, 12, 31)),
    ):
        load(warehouse, *[make_feed_row(week, week) for week in weeks])
        for df in (spark.table("served_fact"), spark.read.parquet(warehouse.fact.path)):
            assert values(df, WEEK) == list(map(sunday, weeks))
        for df in (
            spark.table("served_days"),
            spark.read.parquet(warehouse.calendar.path),
        ):
            assert values(df, DAY)[-1] == last_day


@pytest.mark.parametrize("stop_before", ["fact", "raw"])
def test_withdraw_restores_previous_values_when_retried_after_crash(
    spark, warehouse, monkeypatch, stop_before
):
    withdrawn_rows = [make_feed_row(2, 0, issued=9, price=9.0), make_feed_row(3, 9)]
    replay_issues(feed(spark, make_feed_row(1, 0), *withdrawn_rows), warehouse, CONFIG)
    original_replace_partitions = Table.replace_partitions

    def fail_before_write(table, *args, **kwargs):
        if Path(table.path).name == stop_before:
            raise OSError("simulated crash")
        original_replace_partitions(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="simulated"):
        patch.setattr(Table, "replace_partitions", fail_before_write)
        withdraw(warehouse, issue(9))
    withdraw(warehouse, issue(9))
    assert prices(warehouse) == [(sunday(0), 5.0)]
    assert (
        warehouse.fact.partitions()
        == warehouse.archive.partitions()
        == [str(sunday(0))]
    )
    assert values(warehouse.raw.read(), "row_id") == [1]
    mtimes_before = get_file_mtimes(warehouse.root)
    withdraw(warehouse, issue(9))
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_weekly_load_writes_only_affected_month_partition(warehouse):
    load(warehouse, make_feed_row(1, 0), make_feed_row(2, 4))
    mtimes_before = get_file_mtimes(warehouse.root)
    load(warehouse, make_feed_row(3, 5))
    written_partitions = {
        path.parent.name
        for path in get_file_mtimes(warehouse.root)
        if path not in mtimes_before
    }
    assert "month=2024-02-01" in written_partitions
    assert not {"month=2024-01-01", "data_inicial=2024-01-07"} & written_partitions
    assert [week for week, _ in prices(warehouse)] == [sunday(0), sunday(4), sunday(5)]


def test_weekly_load_merges_rows_appended_to_raw_by_other_writers(spark, warehouse):
    load(warehouse, make_feed_row(1, 0))
    warehouse.raw.append(feed(spark, make_feed_row(2, 0, price=5.5)))
    load(warehouse, make_feed_row(3, 9))
    assert prices(warehouse) == [(sunday(0), 5.5), (sunday(9), 5.0)]


@pytest.mark.parametrize(("n_old", "n_new"), [(300, 20), (20, 300)])
def test_deduplication_prefers_newly_loaded_row_on_exact_tie(
    spark, warehouse, n_old, n_new
):
    """Spark scans the larger file first, so the two cases read the rows in opposite orders."""
    existing_rows = [
        make_feed_row(area_id, price=9.0, area_id=area_id) for area_id in range(n_old)
    ]
    warehouse.raw.append(feed(spark, *existing_rows))
    load(
        warehouse,
        *[make_feed_row(area_id, area_id=area_id) for area_id in range(n_new)]
    )
    assert prices(warehouse).count((sunday(0), 5.0)) == n_new


def test_corrections_apply_only_on_replay_and_replay_is_repeatable(spark, warehouse):
    rows = [
        make_feed_row(1, 0),
        make_feed_row(2, 0, issued=1, price=5.5),
        make_feed_row(3, 1),
        make_feed_row(4, 1, 2),
    ]
    load(warehouse, *rows)
    assert prices(warehouse) == [(sunday(0), 5.0), (sunday(1), 5.0)]
    for n_replays in (1, 2):
        replay_issues(feed(spark, *rows), warehouse, CONFIG)
        assert prices(warehouse) == [(sunday(0), 5.5), (sunday(1), 5.0)]
        assert warehouse.raw.read().count() == 2 + 4 * n_replays
    assert values(warehouse.archive.read(), "row_id") == [1, 4]
    assert mark(warehouse) == sunday(1)


def test_quarantine_is_idempotent_and_only_valid_rows_advance_watermark(
    spark, warehouse
):
    invalid_row = make_feed_row(
        2, 1, estado="-", unidade_medida="R$/kg", price=float("nan")
    )
    for _ in range(2):
        load_valid_rows(
            feed(spark, make_feed_row(1, 0), invalid_row, invalid_row),
            warehouse,
            CONFIG,
        )
    failed_columns = "estado|preco_medio_revenda|unidade_medida"
    assert (
        values(warehouse.quarantine.read(), "row_id", "failed_columns")
        == [(2, failed_columns)] * 2
    )
    assert values(warehouse.raw.read(), "row_id") == [1]
    assert prices(warehouse) == [(sunday(0), 5.0)]
    assert mark(warehouse) == sunday(0)


def test_restore_rebuilds_all_tables_from_archive(warehouse, tmp_path):
    assert restore(warehouse) is None
    load(
        warehouse,
        make_feed_row(1, 0),
        make_feed_row(2, 0, price=6.0),
        make_feed_row(3, 1),
    )
    archive_only = {"archive": warehouse.archive.path}
    recovered = replace(
        warehouse, root=str(tmp_path / "recovered"), locations=archive_only
    )
    for _ in range(2):
        assert restore(recovered) == sunday(1)
    for name in ("raw", "staging", "fact"):
        assert values(getattr(recovered, name).read()) == values(
            getattr(warehouse, name).read()
        )
    assert values(compute_recovery_totals(recovered)) == [
        (sunday(0), 2, 1, 6.0, sunday(1)),
        (sunday(1), 1, 1, 5.0, sunday(1)),
    ]
