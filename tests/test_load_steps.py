"""Test the individual load steps: watermark, extract, clean, archive, staging and fact."""

import logging
import re
from dataclasses import replace
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fuelmart.config import DIESEL, ETHANOL, PETROL, LoadConfig
from fuelmart.plans import batches, fact, queries, staging
from fuelmart.plans.archive import archive_issues
from fuelmart.plans.calendar import build_covering_calendar
from fuelmart.plans.compaction import compact
from fuelmart.plans.control import advance_watermark, read_watermark, write_watermark
from fuelmart.schemas import WATERMARK, WATERMARK_UPDATED_AT, PRICE, WEEK, WHOLESALE
from tests.builders import (
    at,
    feed,
    make_feed_row,
    get_file_mtimes,
    issue,
    staged,
    staged_row,
    sunday,
    values,
)
from tests.plans import recorded_writes

CONFIG = LoadConfig()


def corrupt_data_files(directory: str | Path) -> None:
    """Overwrite every Parquet file under a test directory with invalid content."""
    for file in Path(directory).rglob("*.parquet"):
        file.write_text("made-up damage")


def test_watermark_is_upserted_and_never_decreases(spark, warehouse):
    control_table = warehouse.control
    now = datetime(2024, 5, 1, tzinfo=UTC)
    advance_watermark(control_table, feed(spark, make_feed_row(1, data_inicial=None)))
    assert control_table.exists()
    assert read_watermark(control_table, CONFIG.default_mark) == date(2012, 12, 29)
    for week in (1, 3, 2):
        advance_watermark(control_table, feed(spark, make_feed_row(1, week)), now)
    stored_df = control_table.read().select(
        WATERMARK, F.unix_seconds(WATERMARK_UPDATED_AT)
    )
    assert values(stored_df) == [(sunday(3), now.timestamp())]


def test_watermark_query_returns_latest_fuel_week_and_current_timestamp(
    spark, awkward_dir
):
    started_at = datetime.now(UTC).timestamp()
    (row,) = queries.advance_load_mark(spark, awkward_dir).collect()
    assert row[WATERMARK] == date(2024, 2, 13)
    assert (
        started_at
        <= row[WATERMARK_UPDATED_AT].timestamp()
        <= datetime.now(UTC).timestamp()
    )


def test_unreadable_control_table_raises_instead_of_triggering_full_reload(warehouse):
    write_watermark(warehouse.control, sunday(0))
    corrupt_data_files(warehouse.control.path)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_watermark(warehouse.control, CONFIG.default_mark)


def test_write_increment_returns_none_without_new_rows(spark, warehouse, tmp_path):
    write_watermark(warehouse.control, sunday(0))
    already_loaded_df = feed(spark, make_feed_row(1, data_inicial=at(sunday(0), 3)))
    assert (
        batches.write_increment(
            already_loaded_df, warehouse.control, CONFIG, f"{tmp_path}/next"
        )
        is None
    )
    assert not (tmp_path / "next").exists()


def test_cleaning_logs_remaining_row_count_and_products(spark, tmp_path, caplog):
    rows = [
        make_feed_row(1),
        make_feed_row(2, produto=ETHANOL),
        make_feed_row(3, produto="GLP"),
    ]
    with caplog.at_level(logging.INFO, "fuelmart"):
        batches.write_cleaned(feed(spark, *rows), CONFIG, f"{tmp_path}/cleaned")
    assert f"cleaned 2 rows of {[ETHANOL, PETROL]}" in caplog.text


def test_rearchiving_batch_date_overwrites_only_that_partition(spark, warehouse):
    archive = warehouse.archive
    archive_issues(
        archive,
        feed(spark, make_feed_row(1, 0), make_feed_row(2, 1), make_feed_row(3, 1)),
    )
    mtimes_before = get_file_mtimes(f"{archive.path}/batch_date={sunday(0)}")
    archive_issues(
        archive,
        feed(spark, make_feed_row(4, 1, issued=2), make_feed_row(5, 1, issued=3)),
    )
    stored_df = spark.read.parquet(archive.path)
    assert values(stored_df, "batch_date", "row_id") == [(sunday(0), 1), (sunday(1), 5)]
    assert mtimes_before.items() <= get_file_mtimes(archive.path).items()


VERSIONED_ROWS = [
    make_feed_row(
        1, 0, price=1.0, data_inicial=at(sunday(0), 3), preco_medio_distribuicao="6,40"
    ),
    make_feed_row(2, 0, issued=1, price=2.0),
    make_feed_row(9, 1, price=3.0),
    make_feed_row(3, 1, issued=2, price=4.0),
    make_feed_row(4, 1, issued=2, price=5.0),
]


def test_refresh_upserts_latest_by_timestamp_then_issue_then_row_id(spark, warehouse):
    warehouse.staging.replace(
        staged(spark, staged_row(-1, price=9.0), staged_row(0, price=9.0))
    )
    warehouse.raw.append(feed(spark, *VERSIONED_ROWS))
    staging.refresh(warehouse)
    assert values(warehouse.staging.read(), WEEK, PRICE, WHOLESALE) == [
        (sunday(-1), 9.0, Decimal("4.5")),
        (sunday(0), 1.0, None),
        (sunday(1), 5.0, Decimal("4.5")),
    ]
    mtimes_before = get_file_mtimes(warehouse.root)
    staging.refresh(warehouse)
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_refresh_sorts_only_in_file_sort_order(spark, warehouse):
    warehouse.staging.replace(staged(spark, staged_row()))
    warehouse.raw.append(feed(spark, *VERSIONED_ROWS))
    with recorded_writes() as writes:
        staging.refresh(warehouse)
    ((plan, _),) = writes
    sort_orders = re.findall(r"Sort \[(.*?)\]", plan)
    assert len(sort_orders) > 1
    for sort_order in sort_orders:
        columns = [
            name for name in re.findall(r"(\w+)#", sort_order) if name != "month"
        ]
        assert columns[:3] == [WEEK, "estado", "produto"]


def test_refresh_deduplicates_rows_and_never_matches_null_keys(spark, warehouse):
    warehouse.staging.replace(
        staged(spark, staged_row(price=9.0), staged_row(0, None, 8.0))
    )
    rows = [
        make_feed_row(1, price=1.0, preco_medio_distribuicao=None),
        make_feed_row(2, price=2.0, area_id=None),
        make_feed_row(3, price=3.0, area_id=None),
        make_feed_row(4, price=4.0, estado=None),
        make_feed_row(5, price=5.0, data_inicial=None),
    ]
    warehouse.raw.append(feed(spark, *rows, *rows))
    staging.refresh(warehouse)
    null_key_rows = [(price, Decimal("4.5")) for price in (3.0, 4.0, 5.0, 8.0)]
    assert values(warehouse.staging.read(), PRICE, WHOLESALE) == [
        (1.0, None),
        *null_key_rows,
    ]


def test_refresh_prunes_month_partitions_absent_from_raw(spark, warehouse):
    warehouse.staging.replace(staged(spark, staged_row(-9), staged_row(0, price=9.0)))
    corrupt_data_files(f"{warehouse.staging.path}/month=2023-11-01")
    warehouse.raw.append(feed(spark, *VERSIONED_ROWS))
    staging.refresh(warehouse)
    assert values(warehouse.staging.read(["2024-01-01"]), PRICE) == [1.0, 5.0]
    assert warehouse.staging.partitions() == ["2023-11-01", "2024-01-01"]


def test_failed_refresh_leaves_staging_unchanged(spark, warehouse):
    warehouse.staging.replace(staged(spark, staged_row(price=9.0)))
    warehouse.raw.append(feed(spark, *VERSIONED_ROWS))
    corrupt_data_files(warehouse.raw.path)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        staging.refresh(warehouse)
    assert values(warehouse.staging.read(), PRICE) == [9.0]


def test_rebuild_keeps_duplicate_keys_until_next_refresh(spark, warehouse):
    warehouse.staging.replace(staged(spark, staged_row(-1, price=9.0)))
    warehouse.raw.append(feed(spark, *VERSIONED_ROWS))
    staging.rebuild(warehouse)
    assert values(warehouse.staging.read(), PRICE) == [1.0, 2.0, 3.0, 4.0, 5.0]
    staging.refresh(warehouse)
    assert values(warehouse.staging.read(), PRICE) == [1.0, 5.0]


def test_compaction_keeps_latest_versions_and_preserves_raw_schema(spark, warehouse):
    warehouse.raw.append(feed(spark, *VERSIONED_ROWS))
    assert values(compact(warehouse), "row_id", "n_versions") == [(1, 2), (4, 3)]
    stored_df = spark.read.parquet(warehouse.raw.path).drop("month")
    assert values(stored_df) == values(
        feed(spark, VERSIONED_ROWS[0], VERSIONED_ROWS[4])
    )


@pytest.mark.parametrize("stored_staging", [True, False])
def test_fact_is_partitioned_by_week_and_sorted_by_state_and_product(
    spark, warehouse, stored_staging
):
    state_product_pairs = [
        (state, product)
        for state in ("PARA", "ACRE", "BAHIA")
        for product in (DIESEL, ETHANOL)
    ]
    rows = [
        staged_row(week, estado=s, produto=p)
        for s, p in state_product_pairs
        for week in (0, 1)
    ]
    warehouse.fact.replace(staged(spark, staged_row(-5)))
    if stored_staging:
        warehouse.staging.replace(staged(spark, *rows))
        fact.publish(warehouse)
    else:
        fact.overwrite_fact(warehouse, staged(spark, *rows))
    partition_dirs = sorted(Path(warehouse.fact.path).glob("data_inicial=*"))
    assert [partition_dir.name for partition_dir in partition_dirs] == [
        "data_inicial=2024-01-07",
        "data_inicial=2024-01-14",
    ]
    for partition_dir in partition_dirs:
        stored_rows = pq.read_table(partition_dir).to_pylist()
        assert [(row["estado"], row["produto"]) for row in stored_rows] == sorted(
            state_product_pairs
        )
    assert warehouse.fact.read().dtypes == staged(spark).dtypes
    assert values(warehouse.fact.read()) == values(staged(spark, *rows))


def test_rewriting_affected_weeks_keeps_files_of_other_partitions(spark, warehouse):
    warehouse.fact.replace(
        staged(spark, *[staged_row(w, a, 9.0) for w in (0, 1) for a in (1, 2)])
    )
    unaffected_files = warehouse.fact.read(["2024-01-07"]).inputFiles()
    warehouse.raw.append(feed(spark, *VERSIONED_ROWS))
    assert fact.rewrite_affected_weeks(warehouse, last_merged=issue(1)) == [sunday(1)]
    assert values(warehouse.fact.read(), PRICE) == [5.0, 9.0, 9.0, 9.0]
    assert set(unaffected_files) < set(warehouse.fact.read().inputFiles())


def test_drill_down_prunes_partitions_outside_selected_quarters(spark, warehouse):
    days = [date(2023, 3, 31), date(2023, 4, 1), date(2023, 9, 30), date(2023, 10, 1)]
    staged_df = staged(spark, *[staged_row(data_inicial=day) for day in days])
    fact.overwrite_fact(
        replace(warehouse, catalog_names={"fact": "drill_down_fact"}), staged_df
    )
    for day in (days[0], days[-1]):
        (partition_dir,) = Path(warehouse.fact.path).glob(f"data_inicial={day}")
        corrupt_data_files(partition_dir)
    fact_df = spark.table("drill_down_fact")
    selected_df = fact.select_quarters(
        fact_df, build_covering_calendar(staged_df), 2023, (2, 3)
    )
    assert values(selected_df, WEEK, PRICE) == [(day, 5.0) for day in days[1:3]]


def test_calendar_is_stored_in_date_order(warehouse):
    fact.publish(warehouse)
    (file,) = Path(warehouse.calendar.path).rglob("*.parquet")
    days = pq.read_table(file)["data"].to_pylist()
    assert days == sorted(days)


def test_export_overwrites_previous_extract(spark, tmp_path):
    for week in (0, 1):
        extract_df = fact.export_extract(
            staged(spark, staged_row(week)), f"{tmp_path}/extract"
        )
    assert values(extract_df, WEEK, "semana", "dia_semana") == [
        (sunday(1), 2, "Sunday")
    ]
    assert values(spark.read.parquet(f"{tmp_path}/extract")) == values(extract_df)
