"""Scheduled jobs that run against a persistent warehouse, and their shared settings."""

import json
import logging
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fuelmart.config import LoadConfig
from fuelmart.operators.validation import (
    FailureReport,
    ValidationError,
    report_failures,
    count_rule_failures,
)
from fuelmart.plans import archive, batches, compaction, fact, staging, withdrawal
from fuelmart.plans.quarantine import load_valid_rows
from fuelmart.plans.run_report import load_and_report
from fuelmart.plans.warehouse import TABLE_NAMES, Warehouse
from fuelmart.plans.weekly import replay_issues
from fuelmart.plans.workbook_load import judge_workbooks, load_workbooks
from fuelmart.schemas import AREA_GRAIN, STATE_GRAIN, ISSUE
from fuelmart.session import checkpoint
from fuelmart.sources.deliveries import Delivery, read_delivery
from fuelmart.sources.landing import (
    stream_landing_files,
    stream_landing_paths,
    read_landing_files,
)
from fuelmart.streaming import loads

log = logging.getLogger(__name__)

GRAINS = {"issues": AREA_GRAIN, "workbooks": STATE_GRAIN}
SETTING_KEYS = (
    "source",
    "source_kind",
    "extra_columns",
    "warehouse",
    "tables",
    "names",
    "allowed",
)


@dataclass(frozen=True, eq=False)
class Job:
    """A job's source location and kind, target warehouse and load configuration."""

    source: str | None
    source_kind: str
    warehouse: Warehouse
    config: LoadConfig

    @classmethod
    def from_settings(cls, spark: SparkSession, settings: dict) -> "Job":
        """Build a job from parsed JSON. See the README for the available settings."""
        if unknown_keys := set(settings) - set(SETTING_KEYS):
            raise ValueError(
                f"unknown settings {sorted(unknown_keys)}; choose from {SETTING_KEYS}"
            )
        source_kind = settings.get("source_kind", "issues")
        if source_kind not in GRAINS or "warehouse" not in settings:
            raise ValueError(
                f"a job needs a warehouse, and a source_kind in {list(GRAINS)}"
            )
        grain = GRAINS[source_kind]
        if source_kind == "issues" and "extra_columns" in settings:
            extra_schema = StructType.fromDDL(settings["extra_columns"])
            grain = replace(grain, raw=StructType([*grain.raw, *extra_schema]))
        locations = settings.get("tables", {})
        names = settings.get("names", {})
        warehouse = Warehouse(spark, settings["warehouse"], grain, locations, names)
        if undeclared_columns := warehouse.raw.undeclared_columns():
            raise ValueError(
                f"raw also holds {undeclared_columns}; check source_kind and extra_columns"
            )
        config = LoadConfig.from_settings(settings.get("allowed", {}))
        return cls(settings.get("source"), source_kind, warehouse, config)

    def folder(self, expected_kind: str) -> str:
        """Return the source directory, raising if it is unset or not of the expected kind."""
        if self.source is None or self.source_kind != expected_kind:
            raise ValueError(f"this job needs a source of {expected_kind}")
        return self.source

    def issues(self) -> Delivery:
        """Read the source issues with the raw schema. Files with extra columns fail validation."""
        warehouse = self.warehouse
        return read_delivery(
            warehouse.spark, [self.folder("issues")], warehouse.grain.raw
        )

    def workbooks(self) -> DataFrame:
        """Read the workbook files from the source directory."""
        return read_landing_files(self.warehouse.spark, self.folder("workbooks"))


def weekly(job: Job) -> None:
    """Incrementally load new weeks from all source files and publish the fact table."""
    if job.source_kind == "workbooks":
        result = load_workbooks(job.workbooks(), job.warehouse, job.config)
        print(json.dumps(vars(result.summary), default=str, ensure_ascii=False))
    else:
        delivery = job.issues()
        result, metrics_df = load_and_report(
            delivery.rows, job.warehouse, job.config, delivery.faults
        )
        metrics_df.show(len(result.runs), truncate=False)
    _raise_if_rejected(result.refusals)


def watch(job: Job) -> None:
    """Load only the files that arrived since the last watch run and publish the fact table."""
    warehouse = job.warehouse
    checkpoint_dir = f"{job.warehouse.root}/_progress"
    if job.source_kind == "workbooks":
        file_stream = stream_landing_files(warehouse.spark, job.folder("workbooks"))
        reports = loads.load_arriving_workbooks(
            file_stream, warehouse, job.config, checkpoint_dir
        )
        refresh(job)
    else:
        path_stream = stream_landing_paths(warehouse.spark, job.folder("issues"))
        reports = loads.load_arriving_issues(
            path_stream, warehouse, job.config, checkpoint_dir
        )
    _raise_if_rejected(*reports)


def replay(job: Job) -> None:
    """Reprocess the source from the first week to pick up late-arriving rows and corrections."""
    if job.source_kind == "workbooks":
        result = load_workbooks(
            job.workbooks(), job.warehouse, job.config, job.config.default_mark
        )
    else:
        delivery = job.issues()
        result = replay_issues(
            delivery.rows, job.warehouse, job.config, delivery.faults
        )
    _raise_if_rejected(result.refusals)


def quarantine(job: Job) -> None:
    """Load the valid new rows from the source issues and quarantine the invalid ones."""
    delivery = job.issues()
    if delivery.faults is not None:
        _raise_if_rejected(
            report_failures(delivery.faults, job.warehouse.reports, by=[ISSUE])
        )
    load_valid_rows(delivery.rows, job.warehouse, job.config)


def validate(job: Job) -> None:
    """Validate every source file and station-fuel row without modifying any table."""
    config = job.config
    reports = job.warehouse.reports
    if job.source_kind == "workbooks":
        _raise_if_rejected(
            judge_workbooks(
                job.workbooks(), config, config.default_mark, reports
            ).refusals
        )
    else:
        delivery = job.issues()
        cleaned_df = batches.clean_rows(delivery.rows, config)
        failures_df = checkpoint(
            count_rule_failures(
                cleaned_df, batches.build_validation_rules(config), by=[ISSUE]
            )
        )
        if delivery.faults is not None:
            failures_df = failures_df.unionByName(delivery.faults)
        if not failures_df.isEmpty():
            _raise_if_rejected(report_failures(failures_df, reports, by=[ISSUE]))
    log.info("all rows pass")


def withdraw(job: Job, issue: date) -> None:
    """Roll back a loaded issue from every table, restoring the values it overwrote."""
    if job.source_kind != "issues":
        raise ValueError("only issues can be withdrawn")
    withdrawal.withdraw(job.warehouse, issue)


def refresh(job: Job) -> None:
    """Merge the raw table into staging and publish the fact table."""
    staging.refresh(job.warehouse)
    fact.publish(job.warehouse)


def rebuild(job: Job) -> None:
    """Overwrite staging with a typed copy of the raw table, without deduplication."""
    staging.rebuild(job.warehouse)


def publish(job: Job) -> None:
    """Overwrite the fact table from staging and print its Parquet directory."""
    fact.overwrite_fact(job.warehouse, job.warehouse.staging.read())
    print(job.warehouse.fact.path)


def compact(job: Job) -> None:
    """Compact the raw table by deduplicating it to one row per key."""
    compaction.compact(job.warehouse)


def restore(job: Job) -> None:
    """Rebuild the raw, staging and fact tables and the watermark from the archive."""
    if archive.restore(job.warehouse) is None:
        raise ValueError(f"there is no archived batch in {job.warehouse.archive.path}")


def unused(job: Job) -> None:
    """Print the directories that are no longer referenced by any table."""
    for table_name in TABLE_NAMES:
        for folder in getattr(job.warehouse, table_name).unused_folders():
            print(folder)


def _raise_if_rejected(*reports: FailureReport) -> None:
    """Fail the job if any delivery was rejected. Loads call this after writing the valid ones."""
    if any(report.problems for report in reports):
        raise ValidationError(reports=reports)


JOBS = (
    weekly,
    watch,
    replay,
    quarantine,
    validate,
    withdraw,
    refresh,
    rebuild,
    publish,
    compact,
    restore,
    unused,
)
