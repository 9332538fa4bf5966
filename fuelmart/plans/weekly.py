"""Weekly load: extract, clean, validate, archive, append, merge, publish, advance the watermark."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from fuelmart.config import LoadConfig
from fuelmart.operators.cleaning import keep_values
from fuelmart.operators.validation import (
    FailureReport,
    report_failures,
    count_rule_failures,
)
from fuelmart.plans import fact, staging
from fuelmart.plans.archive import archive_batch, read_archived_rows
from fuelmart.plans.batches import build_validation_rules
from fuelmart.plans.control import advance_watermark_to, read_watermark
from fuelmart.plans.issues import (
    LOADED,
    REJECTED,
    IssueRun,
    extract_batches,
    lookup_issue_date,
    plan_issue_runs,
)
from fuelmart.plans.rejections import record_rejections, find_unchanged_rejections
from fuelmart.plans.warehouse import Warehouse
from fuelmart.schemas import ISSUE

log = logging.getLogger(__name__)

WRITE_ORDER = ("archive", "raw", "staging", "fact", "mark")


@dataclass(frozen=True, eq=False)
class LoadReport:
    """Load outcome of each issue, with the validation failures of the rejected ones."""

    runs: list[IssueRun]
    refusals: FailureReport

    @property
    def loaded(self) -> list[IssueRun]:
        """Runs whose batch was loaded."""
        return [run for run in self.runs if run.outcome == LOADED]

    @property
    def rejected(self) -> list[IssueRun]:
        """Runs whose batch was rejected."""
        return [run for run in self.runs if run.outcome == REJECTED]


def load_issues(
    feed_df: DataFrame,
    warehouse: Warehouse,
    config: LoadConfig,
    faults_df: DataFrame | None = None,
    stop_after: str = "mark",
) -> LoadReport:
    """Incrementally load the new weeks of all pending issues, as if processed in date order.

    Each issue is loaded in full or not at all, and a rejected issue does not block later ones. It
    stays rejected until its rows change, and is then revalidated against the current watermark.
    Issues with delivery faults listed in `faults_df` are also rejected. A backlog is batched into
    one write per table. The watermark is written last, so a run that fails or ends early at
    `stop_after` can be completed by rerunning it.
    """
    watermark = read_watermark(warehouse.control, config.default_mark)
    known_rejections = _collect_faulty_issues(faults_df) | find_unchanged_rejections(
        warehouse.rejections, feed_df
    )
    runs = plan_issue_runs(feed_df, config, watermark, refused=known_rejections)
    report = _build_load_report(feed_df, config, runs, faults_df, warehouse.reports)
    newly_rejected = [
        run for run in report.rejected if run.issue_date not in known_rejections
    ]
    record_rejections(warehouse.rejections, feed_df, newly_rejected)
    if report.loaded:
        _write(
            extract_batches(feed_df, config, report.loaded),
            report.loaded,
            warehouse,
            stop_after,
        )
    return report


def replay_issues(
    feed_df: DataFrame,
    warehouse: Warehouse,
    config: LoadConfig,
    faults_df: DataFrame | None = None,
) -> LoadReport:
    """Reload all issues, ignoring the watermark, to backfill late rows and corrections."""
    faulty_issues = _collect_faulty_issues(faults_df)
    runs = plan_issue_runs(
        feed_df, config, config.default_mark, hold_mark=True, refused=faulty_issues
    )
    report = _build_load_report(feed_df, config, runs, faults_df, warehouse.reports)
    if report.loaded:
        _write(
            extract_batches(feed_df, config, report.loaded), report.loaded, warehouse
        )
    else:
        staging.refresh(warehouse)
        fact.publish(warehouse)
    return report


def _collect_faulty_issues(faults_df: DataFrame | None) -> dict[date, None]:
    issues = (
        []
        if faults_df is None
        else faults_df.select(ISSUE).dropna().distinct().collect()
    )
    return {issue: None for (issue,) in issues}


def _build_load_report(
    feed_df: DataFrame,
    config: LoadConfig,
    runs: list[IssueRun],
    faults_df: DataFrame | None,
    folder: str,
) -> LoadReport:
    for run in runs:
        log.info(
            "issue %(issue_date)s %(outcome)s: %(n_extracted)d rows after %(mark_before)s, "
            "%(n_cleaned)d cleaned (%(first_start)s to %(last_end)s), %(n_failing)d failing",
            vars(run),
        )
    rejected_runs = [run for run in runs if run.outcome == REJECTED]
    failures_df = count_rule_failures(
        extract_batches(feed_df, config, rejected_runs),
        build_validation_rules(config),
        by=[ISSUE],
    )
    if faults_df is not None:
        failures_df = failures_df.unionByName(faults_df)
    elif not rejected_runs:
        return LoadReport(runs, FailureReport(failures_df))
    failure_report = report_failures(failures_df, folder, by=[ISSUE])
    for problem in failure_report.problems:
        log.warning("rejected issue %s", problem)
    log.warning("%s lists every failure", failure_report.path)
    return LoadReport(runs, failure_report)


def _write(
    rows: DataFrame,
    runs: list[IssueRun],
    warehouse: Warehouse,
    stop_after: str = "mark",
) -> None:
    """Write the accepted batches to each table in `WRITE_ORDER`, up to and including `stop_after`.

    Raw is loaded from the archive, which is much smaller than the source issues. A batch is only
    re-extracted if a later batch with the same batch date superseded it in the archive.
    """
    latest_issue_by_batch_date = {run.mark_after: run.issue_date for run in runs}
    batch_date_by_issue = {
        issue: batch_date for batch_date, issue in latest_issue_by_batch_date.items()
    }
    superseded_issues = [
        run.issue_date for run in runs if run.issue_date not in batch_date_by_issue
    ]

    def write_archive() -> None:
        archive_batch(
            warehouse.archive,
            keep_values(rows, ISSUE, batch_date_by_issue),
            lookup_issue_date(batch_date_by_issue),
        )

    def write_raw() -> None:
        archived_df = read_archived_rows(warehouse.archive, latest_issue_by_batch_date)
        warehouse.raw.append(
            archived_df.unionByName(keep_values(rows, ISSUE, superseded_issues))
        )

    writers = {
        "archive": write_archive,
        "raw": write_raw,
        "staging": lambda: staging.refresh(warehouse),
        "fact": lambda: fact.publish(warehouse),
        "mark": lambda: advance_watermark_to(
            warehouse.control, max(latest_issue_by_batch_date)
        ),
    }
    for step in WRITE_ORDER[: WRITE_ORDER.index(stop_after) + 1]:
        writers[step]()
        log.info("wrote %s", step)
