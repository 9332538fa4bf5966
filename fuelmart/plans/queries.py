"""Entry points that run each job on a dataset. Jobs write to a scratch warehouse, never the dataset."""

import uuid
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelmart.config import PETROL, LoadConfig
from fuelmart.functions.dates import as_date, iso_date_text
from fuelmart.operators.cleaning import newer_than
from fuelmart.operators.validation import require_schema, count_rule_failures
from fuelmart.plans import batches, fact, staging
from fuelmart.plans.archive import archive_issues
from fuelmart.plans.calendar import build_covering_calendar
from fuelmart.plans.compaction import compact
from fuelmart.plans.control import advance_watermark, read_watermark
from fuelmart.plans.issues import LOADED, extract_batches, plan_issue_runs
from fuelmart.plans.quarantine import load_valid_rows
from fuelmart.plans.run_report import load_and_report
from fuelmart.plans.warehouse import PUBLISHED_TABLES, Warehouse
from fuelmart.plans.weekly import WRITE_ORDER, load_issues, replay_issues
from fuelmart.plans.withdrawal import withdraw
from fuelmart.plans.workbook_load import (
    judge_workbooks,
    load_week_by_week,
    load_workbooks,
)
from fuelmart.schemas import (
    BATCH_DATE,
    STATE_GRAIN,
    ISSUE,
    NOTE,
    PRODUCT,
    REQUIRED_SCHEMA,
    ROW_ID,
    STATE,
    WEEK,
    WHOLESALE,
)
from fuelmart.session import checkpoint, new_scratch_path
from fuelmart.sources.dataset import Dataset
from fuelmart.sources.landing import read_landing_files
from fuelmart.sources.tables import Table


def load_workbooks_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load of a workbook directory into the fact table by week, state and product."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark, STATE_GRAIN)
    load_workbooks(
        read_landing_files(spark, dataset.unpack_workbooks()), warehouse, dataset.config
    )
    return warehouse.fact.read()


def weekly_workbook_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weeks after the watermark from re-issued workbooks, and return their fact rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark, STATE_GRAIN, control=dataset.control)
    load_workbooks(dataset.workbooks, warehouse, dataset.config)
    return warehouse.fact.read()


def validate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation failures for each workbook that an initial load would reject."""
    dataset = Dataset(spark, data_dir)
    return judge_workbooks(
        dataset.workbooks, dataset.config, dataset.config.default_mark
    ).refusals.failures


def workbook_run_report(
    spark: SparkSession, data_dir: str, first_run: date = date(2024, 1, 14)
) -> DataFrame:
    """Load the workbooks week by week, and report what each run rejected and loaded."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark, STATE_GRAIN)
    config = dataset.config
    files = read_landing_files(spark, dataset.unpack_workbooks())
    runs = []
    for run_date, batch in load_week_by_week(files, warehouse, config, first_run):
        watermark = read_watermark(warehouse.control, config.default_mark)
        runs.append(
            vars(batch.summary) | {"run_date": run_date, "mark_after": watermark}
        )
    return spark.createDataFrame(
        runs,
        "run_date date, n_files long, n_refused long, n_loaded long, first_week date, "
        "last_week_end date, products string, mark_after date",
    )


def weekly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the new weeks of all pending issues, and return the fact table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.working_copy(dataset)
    if not load_issues(dataset.feed, warehouse, dataset.config).loaded:
        fact.publish(warehouse)
    return warehouse.fact.read()


def weekly_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the issues one by one, taking a snapshot of quarterly totals via the catalog after each."""
    dataset = Dataset(spark, data_dir)
    warehouse = _with_catalog_names(Warehouse.working_copy(dataset))
    fact.publish(warehouse)

    def build_snapshot(issue: date) -> DataFrame:
        tables = (
            spark.table(warehouse.catalog_names[table]) for table in PUBLISHED_TABLES
        )
        return fact.compute_quarterly_totals(*tables).select(
            F.lit(issue).alias(ISSUE), "*"
        )

    snapshots = Table(
        spark, new_scratch_path(spark, "imports"), build_snapshot(date.max).schema
    )
    for (issue,) in sorted(dataset.feed.select(ISSUE).distinct().collect()):
        load_issues(
            dataset.feed.filter(F.col(ISSUE) == issue), warehouse, dataset.config
        )
        snapshots.append(build_snapshot(issue))
    return snapshots.read()


def withdraw_issue(
    spark: SparkSession, data_dir: str, issue: date = date(2023, 4, 3)
) -> DataFrame:
    """Roll back a loaded issue, restoring the values it overwrote, and return the fact table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark, raw=dataset.raw, staging=dataset.staged)
    withdraw(warehouse, issue)
    return warehouse.fact.read()


def weekly_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly load and report per issue what was read, loaded, skipped or rejected."""
    dataset = Dataset(spark, data_dir)
    _, metrics_df = load_and_report(
        dataset.feed, Warehouse.working_copy(dataset), dataset.config
    )
    return metrics_df.drop("first_start", "last_end")


def weekly_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery by stopping and restarting after each write; return weekly fact stats."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.working_copy(dataset)
    for step in WRITE_ORDER:
        load_issues(dataset.feed, warehouse, dataset.config, stop_after=step)
    fact.publish(warehouse)
    watermark = read_watermark(warehouse.control, dataset.config.default_mark)
    return fact.compute_weekly_stats(warehouse.fact.read()).withColumn(
        "final_mark", F.lit(watermark)
    )


def replay_after_mark_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all issues to pick up late-arriving rows and corrections; return the fact table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark, raw=dataset.raw, staging=dataset.staged)
    replay_issues(dataset.feed, warehouse, dataset.config)
    return warehouse.fact.read()


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new valid rows into staging, and return the quarantined rows with their failed columns."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.working_copy(dataset)
    load_valid_rows(dataset.feed, warehouse, dataset.config, publish=False)
    return warehouse.quarantine.read()


def extract_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feed rows after the watermark. An empty result means skip the run."""
    dataset = Dataset(spark, data_dir)
    control = Warehouse.scratch(spark, control=dataset.control).control
    output_path = new_scratch_path(spark, "increment")
    increment = batches.write_increment(
        dataset.feed, control, LoadConfig(), output_path
    )
    return dataset.feed.limit(0) if increment is None else increment


def clean_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feed's station-fuel rows, with dashes replaced by nulls."""
    dataset = Dataset(spark, data_dir)
    return batches.write_cleaned(
        dataset.feed, dataset.config, new_scratch_path(spark, "cleaned")
    )


def validate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures in the uncleaned feed by issue, rule and offending value."""
    dataset = Dataset(spark, data_dir)
    feed = require_schema(dataset.as_stored("price_feed"), REQUIRED_SCHEMA)
    return count_rule_failures(
        feed, batches.build_validation_rules(dataset.config), by=[ISSUE]
    )


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issue's row counts, and its date range and products after cleaning."""
    dataset = Dataset(spark, data_dir)
    return batches.summarise_batches(dataset.feed, dataset.config)


def archive_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each cleaned issue under its latest week, and summarise the archived batches."""
    dataset = Dataset(spark, data_dir)
    archive = Warehouse.scratch(spark).archive
    published_df = newer_than(dataset.feed, WEEK, dataset.config.default_mark)
    archive_issues(archive, batches.clean_rows(published_df, dataset.config))
    by_batch = archive.read().groupBy(BATCH_DATE, ISSUE)
    return by_batch.agg(
        F.count("*").alias("n_rows"),
        as_date(F.min(WEEK)).alias("first_week"),
        F.count_if(F.isnull(WHOLESALE)).alias("n_null_wholesale"),
    ).withColumn(BATCH_DATE, iso_date_text(BATCH_DATE))


def append_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid batches to a copy of raw without advancing the watermark; summarise by issue."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark, control=dataset.control)
    warehouse.raw.append(dataset.raw)
    watermark = read_watermark(warehouse.control, dataset.config.default_mark)
    runs = plan_issue_runs(dataset.feed, dataset.config, watermark, hold_mark=True)
    accepted_runs = [run for run in runs if run.outcome == LOADED]
    warehouse.raw.append(extract_batches(dataset.feed, dataset.config, accepted_runs))
    by_issue = warehouse.raw.read().groupBy(ISSUE)
    return by_issue.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(ROW_ID).alias("n_row_ids"),
        F.count(NOTE).alias("n_notes"),
        as_date(F.min(WEEK)).alias("first_week"),
        as_date(F.max(WEEK)).alias("last_week"),
    )


def advance_load_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance the watermark to the feed's latest station-fuel week, and return the control row."""
    dataset = Dataset(spark, data_dir)
    control = Warehouse.scratch(spark, control=dataset.control).control
    advance_watermark(control, batches.clean_rows(dataset.feed, dataset.config))
    return control.read()


def refresh_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest raw row per key into staging, and return staging."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark, staging=dataset.staged)
    staging.merge_months(
        warehouse, dataset.raw, warehouse.raw.layout.partitions_of(dataset.raw)
    )
    return warehouse.staging.read()


def rebuild_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite staging with a typed copy of raw, including duplicates, and return it."""
    warehouse = Warehouse.scratch(spark, raw=Dataset(spark, data_dir).raw)
    staging.rebuild(warehouse)
    return warehouse.staging.read()


def compact_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact raw to one row per key, and return those rows with their version counts."""
    return compact(Warehouse.scratch(spark, raw=Dataset(spark, data_dir).raw))


def publish_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish staging as the fact table, and return weekly control totals of the written data."""
    warehouse = Warehouse.scratch(spark)
    fact.overwrite_fact(warehouse, Dataset(spark, data_dir).staged)
    return fact.compute_weekly_totals(warehouse.fact.read())


def refresh_touched_weeks(
    spark: SparkSession, data_dir: str, last_merged: date = date(2023, 12, 18)
) -> DataFrame:
    """Rewrite only the fact partitions affected by later issues; compare each week before and after."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark, raw=dataset.raw, fact=dataset.staged)
    counts_before = checkpoint(warehouse.fact.read().groupBy(WEEK).count())
    rewritten_weeks = fact.rewrite_affected_weeks(warehouse, last_merged)
    stats_after = fact.compute_weekly_stats(warehouse.fact.read())
    return stats_after.join(counts_before, WEEK, "left").select(
        WEEK,
        F.col(WEEK).isin(rewritten_weeks).alias("rewritten"),
        F.zeroifnull("count").alias("rows_before"),
        F.col("n_rows").alias("rows_after"),
        "mean_price",
    )


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the star schema's daily calendar, covering the fact table's date range."""
    calendar = Warehouse.scratch(spark).calendar
    calendar.replace(build_covering_calendar(Dataset(spark, data_dir).staged))
    return calendar.read()


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fact table with its calendar attributes as a denormalised dashboard extract."""
    return fact.export_extract(
        Dataset(spark, data_dir).staged, new_scratch_path(spark, "extract")
    )


def read_fact_slice(
    spark: SparkSession,
    data_dir: str,
    state: str = "SAO PAULO",
    product: str = PETROL,
    year: int = 2023,
    quarters: tuple[int, ...] = (2, 3),
) -> DataFrame:
    """Publish the fact table to the catalog and query a slice of it with partition pruning."""
    warehouse = _with_catalog_names(Warehouse.scratch(spark))
    fact.overwrite_fact(warehouse, Dataset(spark, data_dir).staged)
    fact_df, calendar_df = (
        spark.table(warehouse.catalog_names[name]) for name in PUBLISHED_TABLES
    )
    period_df = fact.select_quarters(fact_df, calendar_df, year, quarters)
    slice_df = period_df.filter((F.col(STATE) == state) & (F.col(PRODUCT) == product))
    return slice_df.select(*warehouse.fact.schema.names)


def _with_catalog_names(warehouse: Warehouse) -> Warehouse:
    """Return a copy of the warehouse with unique catalog names for its published tables."""
    suffix = uuid.uuid4().hex
    return replace(
        warehouse,
        catalog_names={table: f"{table}_{suffix}" for table in PUBLISHED_TABLES},
    )
