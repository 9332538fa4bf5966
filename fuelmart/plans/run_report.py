"""Run the weekly load and build the metrics table that a scheduler stores for each run."""

from datetime import date
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from fuelmart.config import LoadConfig
from fuelmart.operators.cleaning import newer_than
from fuelmart.plans.control import read_watermark
from fuelmart.plans.issues import LOADED, IssueRun
from fuelmart.plans.staging import raw_key_columns
from fuelmart.plans.warehouse import Warehouse
from fuelmart.plans.weekly import LoadReport, load_issues
from fuelmart.schemas import ISSUE, WEEK

_RUN_METRICS_SCHEMA = pa.schema(
    {
        ISSUE: pa.date32(),
        "mark_before": pa.date32(),
        "n_extracted": pa.int64(),
        "n_cleaned": pa.int64(),
        "n_failing": pa.int64(),
        "outcome": pa.string(),
        "mark_after": pa.date32(),
        "raw_rows": pa.int64(),
        "fact_rows": pa.int64(),
        "first_start": pa.date32(),
        "last_end": pa.date32(),
    }
)


def load_and_report(
    feed: DataFrame,
    warehouse: Warehouse,
    config: LoadConfig,
    faults: DataFrame | None = None,
) -> tuple[LoadReport, DataFrame]:
    """Run the weekly load. Return its report and per-issue metrics, including table row counts."""
    initial_counts = _count_weekly_keys_after(
        warehouse, read_watermark(warehouse.control, config.default_mark)
    )
    report = load_issues(feed, warehouse, config, faults)

    rows_added = [run.n_cleaned if run.outcome == LOADED else 0 for run in report.runs]
    raw_rows_before = warehouse.raw.read().count() - sum(rows_added)
    fact_sizes = _compute_fact_sizes(
        warehouse.staging.read(), initial_counts, report.loaded
    )
    rows = [
        vars(run)
        | {
            "raw_rows": raw_rows_before + cumulative_added,
            "fact_rows": fact_sizes.get(run),
        }
        for run, cumulative_added in zip(
            report.runs, accumulate(rows_added), strict=True
        )
    ]
    return report, warehouse.spark.createDataFrame(
        pa.Table.from_pylist(rows, _RUN_METRICS_SCHEMA)
    )


def _count_weekly_keys_after(warehouse: Warehouse, watermark: date) -> dict[date, int]:
    """Count distinct raw and staging keys per week after the watermark, pruning earlier months."""
    raw = warehouse.raw
    staging = warehouse.staging
    grain = warehouse.grain
    first_month = watermark.replace(day=1).isoformat()
    months = [
        month
        for month in raw.partitions() + staging.partitions()
        if month >= first_month
    ]
    keys_df = (
        raw.read(months)
        .select(*raw_key_columns(grain))
        .union(staging.read(months).select(*grain.keys))
    )
    return dict(
        newer_than(keys_df, WEEK, watermark).distinct().groupBy(WEEK).count().collect()
    )


def _compute_fact_sizes(
    staging_df: DataFrame, initial_counts: dict[date, int], runs: list[IssueRun]
) -> dict:
    """Return the fact table's row count after each loaded issue.

    At that point, weeks up to the issue's watermark are final and later weeks are still unchanged.
    """
    final_counts = dict(staging_df.groupBy(WEEK).count().collect()) if runs else {}
    return {
        run: sum(
            count for week, count in final_counts.items() if week <= run.mark_after
        )
        + sum(count for week, count in initial_counts.items() if week > run.mark_after)
        for run in runs
    }
