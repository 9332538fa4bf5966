"""Test streaming exact deduplication across runs, after a crash and with hash collisions."""

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from fuelmart.llm import exchange, queries
from fuelmart.llm.exact_dedup import DuplicateLedger, drop_exact_duplicates
from fuelmart.registry import get_equivalent_sql
from tests.llm.corpus import documents, rows_equal_unordered, make_documents_table

FIRST_BATCH = [(1, "a"), (2, "b"), (3, None), (4, "a ")]
SECOND = [(0, "a"), (9, "b"), (5, ""), (6, "A")]
EXPECTED_GROUPS = [
    (0, 1, 2, False),
    (1, 1, 2, True),
    (2, 9, 2, False),
    (9, 9, 2, True),
    (3, 5, 2, False),
    (5, 5, 2, True),
    (4, 4, 1, True),
    (6, 6, 1, True),
]


@pytest.fixture
def source(tmp_path):
    source_dir = tmp_path / "new files [1] 5%"
    source_dir.mkdir()
    pq.write_table(make_documents_table(FIRST_BATCH), source_dir / "z first.parquet")
    return source_dir


def groups(ledger: DuplicateLedger) -> list:
    return ledger.groups().select("doc_id", "keep_id", "group_size", "kept").collect()


def test_persists_state_across_runs_and_resolves_hash_collisions_by_content(
    spark, source, tmp_path
):
    ledger = DuplicateLedger(
        spark, f"{tmp_path}/ledger", lambda text: F.hex(F.length(text))
    )
    ledger.ingest(str(source))
    pq.write_table(make_documents_table(SECOND), source / "a second.parquet")
    ledger.ingest(str(source))
    ledger.ingest(str(source))
    assert rows_equal_unordered(groups(ledger), EXPECTED_GROUPS)
    assert {
        row.first_id for row in ledger.entries.read().filter("digest = '1'").collect()
    } == {1}
    assert list(
        (tmp_path / "ledger/progress/state").rglob("*.zip")
    ), "RocksDB holds the state"


def test_batch_replay_is_idempotent(spark, source, tmp_path, monkeypatch):
    pq.write_table(make_documents_table(SECOND), source / "second.parquet")
    ledger = DuplicateLedger(spark, str(tmp_path / "ledger"))
    original_record = DuplicateLedger._record

    def record_then_fail(*args):
        original_record(*args)
        raise OSError("lost")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DuplicateLedger, "_record", record_then_fail)
        ledger.ingest(str(source))
    ledger.ingest(str(source))
    assert rows_equal_unordered(groups(ledger), EXPECTED_GROUPS)


def test_keeps_one_full_row_per_text_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(exchange, "MAX_BROADCAST_ROWS", -1)
    long_text = "long " * 400_000
    rows = [
        *FIRST_BATCH,
        *SECOND,
        (7, "twice"),
        (7, "twice"),
        (None, long_text),
        (8, long_text),
        (None, "alone"),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows_equal_unordered(
        deduped_df.select("doc_id").collect(), zip([1, 4, 5, 6, 7, 8, 9, None])
    )


def test_reads_parquet_input_in_place_and_respects_filters(spark, tmp_path):
    documents(spark, FIRST_BATCH + SECOND).write.parquet(f"{tmp_path}/docs")
    docs_df = spark.read.parquet(f"{tmp_path}/docs")
    deduped_df = drop_exact_duplicates(docs_df)
    assert set(docs_df.inputFiles()) < set(deduped_df.inputFiles())
    assert rows_equal_unordered(
        deduped_df.select("doc_id").collect(), zip([1, 4, 5, 6, 9])
    )
    deduped_df = drop_exact_duplicates(docs_df.filter("doc_id < 3"))
    assert rows_equal_unordered(deduped_df.select("doc_id").collect(), zip([1, 2]))


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_equivalent_sql(spark, medium_dir):
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'")
    expected = conn.execute(get_equivalent_sql(queries.exact_duplicates)).fetchall()
    assert rows_equal_unordered(
        queries.exact_duplicates(spark, medium_dir).collect(), expected
    )
