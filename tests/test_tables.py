"""Tests for tables stored as plain Parquet at a fixed path, with atomic writes."""

from dataclasses import replace
from datetime import date
from itertools import count
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fuelmart.operators.validation import ValidationError
from fuelmart.plans.freshness import (
    SOURCE_DIGESTS_KEY,
    find_changed_partitions,
    compute_partition_digests,
)
from fuelmart.sources import files
from fuelmart.sources.catalog import register_table
from fuelmart.sources.tables import PartitionLayout, Table, parquet_roundtrip
from tests.builders import get_file_mtimes, make_df, values

SCHEMA = "day date, n long"
ONE, TWO, THREE = (date(2024, 1, day) for day in (1, 2, 3))


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(spark, SCHEMA, list(records))


@pytest.fixture
def new_table(spark, tmp_path):
    return lambda **kwargs: Table(
        spark, f"{tmp_path}/t", StructType.fromDDL(SCHEMA), **kwargs
    )


def read_with_external_engine(table: Table) -> list[tuple]:
    """Read all Parquet files under the table path with DuckDB."""
    return duckdb.sql(
        f"SELECT day, n FROM '{table.path}/**/*.parquet' ORDER BY ALL"
    ).fetchall()


@pytest.mark.parametrize("layout", [None, PartitionLayout("day")])
def test_ensure_creates_empty_table_with_schema_and_is_idempotent(
    new_table, rows, layout
):
    table = new_table(layout=layout)
    assert not table.exists()
    table.ensure()
    assert table.exists()
    assert table.read().dtypes == [("day", "date"), ("n", "bigint")]
    table.append(rows((ONE, 1)))
    table.ensure()
    assert values(table.read()) == [(ONE, 1)]


@pytest.mark.parametrize("layout", [None, PartitionLayout("day")])
def test_append_resolves_columns_by_name_and_keeps_duplicates_and_existing_files(
    new_table, rows, layout
):
    table = new_table(layout=layout)
    table.append(rows((ONE, 1), (None, 2)))
    mtimes_before = get_file_mtimes(table.path)
    table.append(rows((ONE, 1)).select("n", "day"))
    assert values(table.read()) == [(ONE, 1), (ONE, 1), (None, 2)]
    assert mtimes_before.items() <= get_file_mtimes(table.path).items()


def test_append_with_same_tag_is_idempotent(new_table, rows):
    table = new_table()
    for tag in ("batch-1", "batch-1", "batch-2", "batch-1"):
        table.append(rows((ONE, 1)), tag)
    assert table.read().count() == 2


def test_replace_can_read_from_target_table(new_table, rows):
    table = new_table()
    table.replace(rows((ONE, 1), (TWO, 2)))
    replaced_files = {file.name for file in get_file_mtimes(table.path)}
    table.replace(table.read().filter(F.col("n") > 1))
    assert values(table.read()) == read_with_external_engine(table) == [(TWO, 2)]
    unused_files = {
        file.name
        for folder in table.unused_folders()
        for file in get_file_mtimes(folder)
    }
    assert unused_files == replaced_files


@pytest.mark.parametrize("write", ["replace", "replace_partitions", "append"])
def test_failed_write_leaves_table_unchanged(new_table, rows, write):
    table = new_table(layout=PartitionLayout("day"))
    table.replace(rows((ONE, 1)))
    failing_col = F.when(F.col("n") == 3, F.raise_error("out of luck")).otherwise(
        F.col("n")
    )
    with pytest.raises(Exception, match="out of luck"):
        getattr(table, write)(
            rows((ONE, 2), (TWO, 3)).repartition(2).withColumn("n", failing_col)
        )
    assert values(table.read()) == [(ONE, 1)]


@pytest.mark.parametrize(
    ("write", "options", "after"),
    [
        ("replace", {}, [(TWO, 3), (THREE, 4)]),
        ("replace_partitions", {"clearing": [str(ONE)]}, [(TWO, 3), (THREE, 4)]),
        ("append", {"tag": "once"}, [(ONE, 1), (TWO, 2), (TWO, 3), (THREE, 4)]),
    ],
)
def test_write_is_atomic_after_crash_at_any_rename(
    new_table, rows, monkeypatch, write, options, after
):
    original_move = files.move
    before = [(ONE, 1), (TWO, 2)]
    for n_moves in count():
        table = new_table(layout=PartitionLayout("day"))
        table = replace(table, path=f"{table.path}{n_moves}")
        table.replace(rows(*before))
        allowed_moves = iter([original_move] * n_moves)
        try:
            with monkeypatch.context() as patch:
                patch.setattr(
                    files,
                    "move",
                    lambda *paths, remaining=allowed_moves: next(remaining)(*paths),
                )
                getattr(table, write)(rows((TWO, 3), (THREE, 4)), **options)
            break
        except StopIteration:
            expected = after if n_moves else before
            assert values(table.read()) == read_with_external_engine(table) == expected
    assert n_moves > 3 and read_with_external_engine(table) == after


def test_replace_partitions_changes_only_target_partitions_and_their_digests(
    new_table, rows
):
    table = new_table(layout=PartitionLayout("day"))
    table.replace(rows((ONE, 1), (TWO, 2), (TWO, 3)))
    mtimes_before = get_file_mtimes(f"{table.path}/day={ONE}")
    downstream = replace(table, path=f"{table.path}-copy")
    downstream.replace(
        table.read(), {SOURCE_DIGESTS_KEY: compute_partition_digests(table)}
    )
    assert find_changed_partitions(compute_partition_digests(table), downstream) == []
    table.replace_partitions(rows((TWO, 4), (THREE, 5)))
    assert (
        values(table.read())
        == read_with_external_engine(table)
        == [(ONE, 1), (TWO, 4), (THREE, 5)]
    )
    assert values(table.read(["2024-01-02", "2030-01-01"])) == [(TWO, 4)]
    assert find_changed_partitions(compute_partition_digests(table), downstream) == [
        "2024-01-02",
        "2024-01-03",
    ]
    assert get_file_mtimes(f"{table.path}/day={ONE}") == mtimes_before
    table.replace(rows((THREE, 6)))
    assert read_with_external_engine(table) == [(THREE, 6)]
    assert (
        len(find_changed_partitions(compute_partition_digests(table), downstream)) == 3
    )


def test_append_rejects_schema_mismatch(new_table, rows):
    mismatched_df = rows((ONE, 1)).withColumns({"n": F.lit("1"), "note": F.lit("x")})
    with pytest.raises(
        ValidationError, match=r"(?s)n is string, not bigint.*note is unknown"
    ):
        new_table().append(mismatched_df)


def test_read_raises_on_folder_of_unmanaged_files(new_table, rows):
    table = new_table(layout=PartitionLayout("day"))
    rows((ONE, 1)).write.parquet(table.path)
    with pytest.raises(OSError, match="is not a table"):
        table.read()


def test_parquet_roundtrip_supports_special_column_names_and_never_overwrites(
    spark, tmp_path
):
    batch_df = make_df(spark, "`PREÇO MÉDIO REVENDA` double", [(5.0,), (None,)])
    assert values(parquet_roundtrip(batch_df, f"{tmp_path}/batch")) == values(batch_df)
    with pytest.raises(Exception, match="already exists"):
        parquet_roundtrip(batch_df, f"{tmp_path}/batch")


def test_register_table_refreshes_and_repoints_catalog_entry(new_table, rows):
    table = new_table(layout=PartitionLayout("day"))
    other_table = replace(table, path=f"{table.path} other")
    for target, day in (
        (table, ONE),
        (table, TWO),
        (other_table, THREE),
        (other_table, ONE),
    ):
        target.replace(rows((day, 1)))
        assert values(register_table(target, "moving_name")) == [(day, 1)]
    assert Path(table.path, f"day={TWO}").is_dir()
