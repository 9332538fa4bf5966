"""Streaming ingestion into the warehouse."""

from pyspark.sql import DataFrame

from fuelmart.config import LoadConfig
from fuelmart.operators.validation import FailureReport
from fuelmart.plans import staging
from fuelmart.plans.batches import filter_valid_rows
from fuelmart.plans.warehouse import Warehouse
from fuelmart.plans.weekly import load_issues
from fuelmart.plans.workbook_load import archive_workbooks, judge_workbooks
from fuelmart.sources.deliveries import read_delivery
from fuelmart.sources.files import path_of
from fuelmart.streaming.runner import run_available_now
from fuelmart.task_sizes import small_sorts


def load_arriving_issues(
    feed_df: DataFrame, warehouse: Warehouse, config: LoadConfig, checkpoint_dir: str
) -> list[FailureReport]:
    """Run the weekly load on a stream of Parquet files. Issues must arrive complete, in date order.

    The stream is used only to discover new files. They are then batch-read, so each file's schema
    is validated and the watermark filter is pushed down to the scan. A rejected issue does not stop
    the stream; one failure report is returned per micro-batch. Replaying a batch is a no-op because
    the watermark has already advanced.
    """
    reports = []

    def load_batch(batch_df: DataFrame, _: str) -> None:
        if paths := [path_of(uri) for (uri,) in batch_df.distinct().collect()]:
            delivery = read_delivery(warehouse.spark, paths, warehouse.grain.raw)
            reports.append(
                load_issues(delivery.rows, warehouse, config, delivery.faults).refusals
            )

    run_available_now(feed_df.select("_metadata.file_path"), checkpoint_dir, load_batch)
    return reports


def load_arriving_workbooks(
    files_df: DataFrame, warehouse: Warehouse, config: LoadConfig, checkpoint_dir: str
) -> list[FailureReport]:
    """Archive valid workbooks' rows, append them to raw, and record each file once in the ledger.

    Files may arrive out of order, so the stored watermark is not applied. Returns one failure
    report per micro-batch.
    """
    reports = []

    def load_batch(batch_df: DataFrame, batch_tag: str) -> None:
        validated = judge_workbooks(
            batch_df, config, config.default_mark, warehouse.reports
        )
        if validated.summary.n_loaded:
            archive_workbooks(warehouse, validated)
        warehouse.raw.append(validated.rows, batch_tag)
        warehouse.ledger.append(validated.ledger, batch_tag)
        reports.append(validated.refusals)

    run_available_now(files_df, checkpoint_dir, load_batch)
    return reports


def upsert_arriving_rows(
    feed_df: DataFrame, warehouse: Warehouse, config: LoadConfig, checkpoint_dir: str
) -> None:
    """Upsert valid rows into staging, including late and out-of-order rows.

    Each micro-batch only appends to raw, and a single refresh then merges all rows from the run.
    Streamed and batch-loaded rows therefore share the same precedence rules: a lower-priority row
    cannot win by arriving later, a refresh never reverts a correction, and the query is stateless.
    """
    # A stream splits its scans using the config it starts with, so the append would set it too late.
    with small_sorts(feed_df.sparkSession):
        run_available_now(
            filter_valid_rows(feed_df, config), checkpoint_dir, warehouse.raw.append
        )
    staging.refresh(warehouse)
