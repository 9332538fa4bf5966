"""Entry points that run each streaming job on a dataset, writing to a new shared scratch path."""

from pyspark.sql import DataFrame, SparkSession

from fuelmart.plans.warehouse import Warehouse
from fuelmart.schemas import STATE_GRAIN
from fuelmart.session import new_scratch_path
from fuelmart.sources.dataset import Dataset
from fuelmart.sources.landing import stream_landing_files
from fuelmart.streaming import loads, monitors


def stream_weekly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all available issues into an empty warehouse and return the fact table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    checkpoint_dir = new_scratch_path(spark, "progress")
    loads.load_arriving_issues(
        dataset.stream("price_feed"), warehouse, dataset.config, checkpoint_dir
    )
    return warehouse.fact.read()


def stream_workbook_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid workbooks from a landing directory into raw and return the file ledger."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark, STATE_GRAIN)
    checkpoint_dir = new_scratch_path(spark, "progress")
    files_df = stream_landing_files(spark, dataset.unpack_workbooks())
    loads.load_arriving_workbooks(files_df, warehouse, dataset.config, checkpoint_dir)
    return warehouse.ledger.read().drop("file_name")


def stream_upsert_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid rows, including late rows and corrections, and return the staging table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark, staging=dataset.staged)
    checkpoint_dir = new_scratch_path(spark, "progress")
    loads.upsert_arriving_rows(
        dataset.stream("price_feed"), warehouse, dataset.config, checkpoint_dir
    )
    return warehouse.staging.read()


def stream_gate_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of invalid and stale rows per issue, deduplicating resent rows."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "gate-monitor")
    return monitors.monitor_data_quality(
        dataset.stream("price_feed"), dataset.config, output_dir
    ).read()


def stream_regional_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each region's sliding four-week mean price as fact rows arrive."""
    fact_df = Dataset(spark, data_dir).stream("staged_prices")
    return monitors.track_regional_windows(
        fact_df, new_scratch_path(spark, "windows")
    ).read()


def stream_price_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert as soon as a series' price rises or falls by more than 5%."""
    fact_df = Dataset(spark, data_dir).stream("staged_prices")
    return monitors.alert_on_price_jumps(
        fact_df, new_scratch_path(spark, "alerts")
    ).read()
