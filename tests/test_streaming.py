"""Tests that streaming jobs match batch results across incremental runs and crash recovery."""

import random
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fuelmart.config import LoadConfig
from fuelmart.plans import staging, weekly
from fuelmart.registry import get_equivalent_sql
from fuelmart.schemas import STATE_GRAIN, FEED_SCHEMA, PRICE, STAGING_SCHEMA, WEEK
from fuelmart.sources.dataset import Dataset
from fuelmart.sources.landing import stream_landing_files
from fuelmart.sources.tables import Table
from fuelmart.streaming import loads, monitors, queries
from tests.builders import (
    append_parquet_file,
    feed,
    make_feed_row,
    get_file_mtimes,
    sheet_row,
    sunday,
    values,
    workbook,
)
from tests.comparison import assert_same_table, run_duckdb_query
from tests.plans import get_physical_plan


@pytest.fixture
def data(spark, awkward_dir) -> Dataset:
    return Dataset(spark, awkward_dir)


@pytest.fixture
def crash(monkeypatch):
    """Run a job and fail it right after a table write, before Spark commits the micro-batch."""

    def run_and_crash(job, table_name: str) -> None:
        original_write = Table._write

        def write_then_fail(table, *args, **kwargs):
            original_write(table, *args, **kwargs)
            if Path(table.path).name == table_name:
                raise OSError("simulated crash")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="simul"
        ):
            patch.setattr(Table, "_write", write_then_fail)
            job()

    return run_and_crash


@pytest.fixture
def deliver_twice(spark, tmp_path, crash):
    """Process one batch, crash and restart on a second, then check that a rerun is a no-op."""

    def run(job, batches, schema, crash_after: str):
        def start():
            return job(spark.readStream.schema(schema).parquet(str(tmp_path / "inbox")))

        append_parquet_file(tmp_path / "inbox", batches[0], schema)
        first_result = start()
        append_parquet_file(tmp_path / "inbox", batches[1], schema)
        crash(start, crash_after)
        start()
        files_before = {
            path for path in get_file_mtimes(tmp_path) if path.suffix == ".parquet"
        }
        start()
        assert {
            path for path in get_file_mtimes(tmp_path) if path.suffix == ".parquet"
        } == files_before
        return first_result

    return run


def read_table_rows(dataset: Dataset, name: str) -> list[dict]:
    return pq.read_table(dataset.path(name)).to_pylist()


def split(rows: list[dict], is_early) -> tuple[list[dict], list[dict]]:
    early, late = [], []
    for row in rows:
        (early if is_early(row) else late).append(row)
    return early, late


def split_randomly(rows: list[dict]) -> tuple[list[dict], list[dict]]:
    rng = random.Random(11)
    return split(rows, lambda _: rng.random() < 0.5)


def assert_matches_batch_query(table: Table, query, dataset: Dataset) -> None:
    assert_same_table(
        table.read().toArrow(),
        run_duckdb_query(get_equivalent_sql(query), dataset.folder),
    )


def test_data_quality_monitor_deduplicates_rows_across_runs(
    data, tmp_path, deliver_twice
):
    early, late = split_randomly(read_table_rows(data, "price_feed"))
    counts = deliver_twice(
        lambda stream_df: monitors.monitor_data_quality(
            stream_df, data.config, f"{tmp_path}/monitor"
        ),
        (early, late + early[::2]),
        FEED_SCHEMA,
        crash_after="counts",
    )
    assert_matches_batch_query(counts, queries.stream_gate_monitor, data)


def test_regional_windows_include_arbitrarily_late_data(data, tmp_path, deliver_twice):
    windows = deliver_twice(
        lambda fact_df: monitors.track_regional_windows(fact_df, f"{tmp_path}/monitor"),
        split_randomly(read_table_rows(data, "staged_prices")),
        STAGING_SCHEMA,
        crash_after="windows",
    )
    assert_matches_batch_query(windows, queries.stream_regional_windows, data)


@pytest.mark.parametrize("crash_after", ["alerts", "last_prices"])
def test_alerts_are_written_exactly_once_across_restarts(
    data, tmp_path, deliver_twice, crash_after
):
    alerts = deliver_twice(
        lambda fact_df: monitors.alert_on_price_jumps(fact_df, f"{tmp_path}/monitor"),
        split(
            read_table_rows(data, "staged_prices"), lambda row: row[WEEK] < sunday(-5)
        ),
        STAGING_SCHEMA,
        crash_after,
    )
    assert_matches_batch_query(alerts, queries.stream_price_jump_alerts, data)


@pytest.mark.parametrize("crash_after", ["raw", "ledger"])
def test_workbooks_are_loaded_and_recorded_exactly_once(
    spark, warehouse, tmp_path, crash, crash_after
):
    warehouse, landing_dir = replace(warehouse, grain=STATE_GRAIN), tmp_path / "inbox"

    def start():
        files_df = stream_landing_files(spark, str(landing_dir), files_per_batch=2)
        loads.load_arriving_workbooks(
            files_df, warehouse, LoadConfig(), f"{tmp_path}/done"
        )

    landing_dir.mkdir()
    (landing_dir / "a.xlsx").write_bytes(workbook([sheet_row(0), sheet_row(1)]))
    (landing_dir / "b.xlsx").write_bytes(b"made-up bytes that are no workbook")
    crash(start, crash_after)
    (landing_dir / "c.xlsx").write_bytes(workbook([sheet_row(0)]))
    start()
    assert values(warehouse.ledger.read().drop("workbook_id")) == [
        ("a.xlsx", "loaded", 2, sunday(1)),
        ("b.xlsx", "unreadable", 0, None),
        ("c.xlsx", "loaded", 1, sunday(0)),
    ]
    assert warehouse.raw.read().count() == 3


@pytest.fixture
def three_triggers(spark, tmp_path):
    """Stream three issues, one per trigger. Each revises the week 0 price and adds its own week."""
    for week in (1, 2, 3):
        revised_row = make_feed_row(1000 * week, 0, issued=week, price=5.0 + week)
        append_parquet_file(
            tmp_path / "inbox", [revised_row, make_feed_row(1000 * week + 100, week)]
        )
    reader = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", 1)
    return reader.parquet(str(tmp_path / "inbox"))


@pytest.fixture
def rows_written(monkeypatch) -> dict[str, list[int]]:
    """Record the row count of each write, keyed by table name."""
    original_write, row_counts = Table._write, {}

    def count_and_write(table, df, *args):
        row_counts.setdefault(Path(table.path).name, []).append(df.count())
        original_write(table, df, *args)

    monkeypatch.setattr(Table, "_write", count_and_write)
    return row_counts


def test_upsert_merges_once_per_run_and_is_not_reverted_by_refresh(
    spark, warehouse, tmp_path, three_triggers, rows_written
):
    loads.upsert_arriving_rows(
        three_triggers, warehouse, LoadConfig(), f"{tmp_path}/done"
    )
    assert rows_written == {"raw": [2, 2, 2], "staging": [4]}
    warehouse.raw.append(feed(spark, make_feed_row(1, 0)))
    staging.refresh(warehouse)
    assert values(warehouse.staging.read(), WEEK, PRICE)[0] == (sunday(0), 8.0)


def test_data_quality_monitor_emits_only_updated_state(
    tmp_path, three_triggers, rows_written
):
    monitors.monitor_data_quality(three_triggers, LoadConfig(), f"{tmp_path}/monitor")
    assert rows_written == {"words": [2, 2, 2], "counts": [1, 1, 1]}


def test_watermark_filter_is_pushed_down_to_micro_batch_scan(
    warehouse, tmp_path, three_triggers, monkeypatch
):
    original_archive_batch = weekly.archive_batch
    plans = []

    def explain_and_archive(table, df, batch_date):
        plans.append(get_physical_plan(df, "formatted"))
        original_archive_batch(table, df, batch_date)

    monkeypatch.setattr(weekly, "archive_batch", explain_and_archive)
    loads.load_arriving_issues(
        three_triggers, warehouse, LoadConfig(), f"{tmp_path}/done"
    )
    assert "GreaterThanOrEqual(data_inicial,2024-01-22" in plans[-1]
