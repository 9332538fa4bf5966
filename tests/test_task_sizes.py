"""Tests that the data per task stays bounded during writes, regardless of table size."""

import re
from contextlib import ExitStack
from datetime import date

import pytest
from pyspark.sql import functions as F

from fuelmart import task_sizes
from fuelmart.config import LoadConfig
from fuelmart.plans import staging
from fuelmart.plans.archive import archive_batch
from fuelmart.plans.warehouse import Warehouse
from fuelmart.schemas import AREA, BATCH_DATE, FEED_SCHEMA, PRICE, WEEK
from fuelmart.sources.tables import PartitionLayout, Table
from fuelmart.streaming.loads import upsert_arriving_rows
from tests.builders import (
    append_parquet_file,
    feed,
    make_feed_row,
    make_df,
    staged,
    staged_row,
    values,
)
from tests.plans import recorded_writes

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
SCHEMA = "day date, n long"
DAY = date(2024, 1, 1)
SORTED_LAYOUT = PartitionLayout("day", ("n",))


@pytest.fixture
def session(spark):
    """Return a session that sizes tasks by bytes only, as Spark does once all cores are in use."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.files.minPartitionNum", 1)
    new_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.parallelismFirst", False
    )
    return new_session


@pytest.mark.parametrize("grouped", [False, True])
def test_large_partition_is_sorted_by_multiple_tasks(session, tmp_path, grouped):
    ids_df = session.range(4_000_000, numPartitions=16)
    df = ids_df.select(F.lit(DAY).alias("day"), F.xxhash64("id").alias("n"))
    df.write.parquet(f"{tmp_path}/source")
    table = Table(session, f"{tmp_path}/t", df.schema, SORTED_LAYOUT)
    table.replace(session.read.parquet(f"{tmp_path}/source"), grouped=grouped)
    rows_per_task = values(table.read().groupBy(F.input_file_name()).count(), "count")
    assert sum(rows_per_task) == 4_000_000
    assert max(rows_per_task) < 1_500_000


@pytest.mark.parametrize("pairs", [[], [(DAY, 1), (DAY, 1), (DAY, None), (None, 2)]])
def test_write_preserves_edge_case_rows_and_lower_max_partition_bytes(
    session, tmp_path, pairs
):
    session.conf.set(MAX_PARTITION_BYTES_KEY, "2m")
    df = make_df(session, SCHEMA, pairs)
    conf_before = session.conf.getAll
    table = Table(session, f"{tmp_path}/t", df.schema, SORTED_LAYOUT)
    with recorded_writes() as writes:
        table.replace(df)
    assert [conf[MAX_PARTITION_BYTES_KEY] for _, conf in writes] == ["2m"]
    assert session.conf.getAll == conf_before
    assert values(table.read()) == pairs


def test_session_config_is_restored_after_overlapping_and_failed_writes(session):
    session.conf.set(MAX_PARTITION_BYTES_KEY, "1g")
    conf_before = session.conf.getAll
    with pytest.raises(OSError, match="out of luck"), ExitStack() as outer_stack:
        outer_stack.enter_context(task_sizes.small_sorts(session))
        with task_sizes.small_sorts(session):
            outer_stack.close()
            raise OSError("out of luck")
    assert session.conf.getAll == conf_before


@pytest.mark.parametrize("n_weeks", [2, task_sizes.MAX_OPEN_FILES + 2])
def test_archive_batch_writes_multiple_partitions_without_planned_sort(
    spark, warehouse, n_weeks
):
    unique_rows = [
        make_feed_row(0, data_inicial=None),
        *(make_feed_row(n + 1, n) for n in range(n_weeks)),
    ]
    feed_df = feed(spark, *unique_rows, *unique_rows).coalesce(1)
    with recorded_writes() as writes:
        archive_batch(warehouse.archive, feed_df, F.to_date(WEEK))
    ((plan, conf),) = writes
    assert "Sort" not in plan
    assert int(conf["spark.sql.maxConcurrentOutputFileWriters"]) > 1
    archived_df = warehouse.archive.read()
    assert values(archived_df) == values(
        feed_df.withColumn(BATCH_DATE, F.to_date(WEEK))
    )
    assert len(archived_df.inputFiles()) == len(unique_rows)


def test_merge_shuffle_partitions_scale_with_input_size(spark, warehouse, monkeypatch):
    monkeypatch.setattr(task_sizes, "SCAN_BYTES_PER_TASK", 512)
    warehouse.staging.replace(
        staged(spark, staged_row(price=9.0), staged_row(-9, price=8.0))
    )
    partition_counts = []
    for row_id in (1, 2):
        warehouse.raw.append(feed(spark, make_feed_row(row_id, price=float(row_id))))
        with recorded_writes() as writes:
            staging.refresh(warehouse)
        ((plan, _),) = writes
        partition_counts.append(
            int(re.search(r"area_id#\d+L, (\d+)\), ENSURE_REQUIREMENTS", plan)[1])
        )
    assert (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        < partition_counts[0]
        < partition_counts[1]
    )
    assert values(warehouse.staging.read(), PRICE) == [2.0, 8.0]


def test_streaming_scan_is_split_into_small_tasks(session, tmp_path, monkeypatch):
    for area_id in range(4):
        append_parquet_file(
            tmp_path / "inbox", [make_feed_row(area_id, area_id=area_id)] * 2
        )
    task_counts, original_append = [], Table.append

    def count_tasks_and_append(table, batch_df, tag):
        task_counts.append(batch_df.select(F.spark_partition_id()).distinct().count())
        original_append(table, batch_df, tag)

    monkeypatch.setattr(task_sizes, "SCAN_BYTES_PER_TASK", 4096)
    monkeypatch.setattr(Table, "append", count_tasks_and_append)
    warehouse = Warehouse(session, f"{tmp_path}/warehouse")
    stream_df = session.readStream.schema(FEED_SCHEMA).parquet(f"{tmp_path}/inbox")
    upsert_arriving_rows(stream_df, warehouse, LoadConfig(), f"{tmp_path}/progress")
    assert task_counts == [4]
    assert values(warehouse.staging.read(), AREA) == [0, 1, 2, 3]
