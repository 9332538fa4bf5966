"""Plan which pending issues to load, and which of their rows, before anything is written.

Each loaded issue advances the watermark for the next, so the decisions are sequential. However,
they depend on only two dates per issue: its latest week and its latest week with an invalid row.
A single scan can therefore plan a whole backlog, and only one row per issue is collected.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelmart.config import LoadConfig
from fuelmart.functions.dates import as_date
from fuelmart.operators.cleaning import keep_values, newer_than
from fuelmart.operators.validation import require_schema
from fuelmart.plans.batches import clean_rows, fails_validation, is_station_fuel
from fuelmart.schemas import ISSUE, REQUIRED_SCHEMA, WEEK, WEEK_END
from fuelmart.session import checkpoint

LOADED = "loaded"
SKIPPED = "skipped"
REJECTED = "rejected"


@dataclass(frozen=True)
class IssueRun:
    """Load outcome and metrics for one issue. `first_start` and `last_end` span its cleaned rows."""

    issue_date: date
    mark_before: date
    outcome: str
    mark_after: date
    n_extracted: int = 0
    n_cleaned: int = 0
    n_failing: int = 0
    first_start: date | None = None
    last_end: date | None = None


def lookup_issue_date(dates_by_issue: Mapping[date, date]) -> Column:
    """Look up a row's issue in `dates_by_issue`; null if the issue is not in the mapping."""
    lookup = F.create_map(
        *[F.lit(day) for pair in dates_by_issue.items() for day in pair]
    )
    return F.try_element_at(lookup.cast("map<date,date>"), F.col(ISSUE))


def plan_issue_runs(
    feed: DataFrame,
    config: LoadConfig,
    watermark: date,
    hold_mark: bool = False,
    refused: Mapping[date, date | None] | None = None,
) -> list[IssueRun]:
    """Plan one run per issue, in date order. With `hold_mark`, all start from the same watermark.

    Issues in `refused` are always rejected, against the watermark given there if there is one.
    """
    refused = refused or {}
    require_schema(feed, REQUIRED_SCHEMA)
    is_fuel = is_station_fuel(config)
    weekly_stats = checkpoint(
        feed.groupBy(
            ISSUE, F.greatest(as_date(WEEK), F.lit(watermark)).alias(WEEK)
        ).agg(
            F.count("*").alias("n_extracted"),
            F.count_if(is_fuel).alias("n_cleaned"),
            F.count_if(is_fuel & fails_validation(config)).alias("n_failing"),
            F.max(F.when(is_fuel, as_date(WEEK_END))).alias("last_end"),
        )
    )
    last_weeks_df = weekly_stats.groupBy(ISSUE).agg(
        F.max(_week_if_nonzero("n_cleaned")), F.max(_week_if_nonzero("n_failing"))
    )
    last_weeks_by_issue = dict.fromkeys(refused, (None, None)) | {
        row[0]: row[1:] for row in last_weeks_df.collect()
    }
    runs = []
    for issue, (last_week, last_failing_week) in sorted(last_weeks_by_issue.items()):
        if issue in refused:
            runs.append(
                IssueRun(issue, refused[issue] or watermark, REJECTED, watermark)
            )
        elif last_week is None or last_week <= watermark:
            runs.append(IssueRun(issue, watermark, SKIPPED, watermark))
        elif last_failing_week is not None and last_failing_week > watermark:
            runs.append(IssueRun(issue, watermark, REJECTED, watermark))
        else:
            runs.append(IssueRun(issue, watermark, LOADED, last_week))
            watermark = watermark if hold_mark else last_week
    return _with_counts(runs, weekly_stats)


def _week_if_nonzero(count_col: str) -> Column:
    return F.when(F.col(count_col) > 0, F.col(WEEK))


def _with_counts(runs: list[IssueRun], weekly_stats: DataFrame) -> list[IssueRun]:
    totals_df = (
        _filter_after_issue_watermark(weekly_stats, runs)
        .groupBy(ISSUE)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("n_extracted", "n_cleaned", "n_failing")
            ],
            F.min(_week_if_nonzero("n_cleaned")).alias("first_start"),
            F.max("last_end").alias("last_end"),
        )
    )
    totals_by_issue = {row[ISSUE]: row.asDict() for row in totals_df.collect()}
    return [replace(run, **totals_by_issue.get(run.issue_date, {})) for run in runs]


def extract_batches(
    feed: DataFrame, config: LoadConfig, runs: Sequence[IssueRun]
) -> DataFrame:
    """Extract and clean the rows for the given runs."""
    return clean_rows(_filter_after_issue_watermark(feed, runs), config)


def _filter_after_issue_watermark(df: DataFrame, runs: Sequence[IssueRun]) -> DataFrame:
    """Keep the rows that are newer than their issue's starting watermark.

    The first two filters are implied by the third, but unlike it they are pushed down to the scan.
    """
    watermarks = {run.issue_date: run.mark_before for run in runs}
    return (
        df.transform(keep_values, ISSUE, watermarks)
        .transform(newer_than, WEEK, min(watermarks.values(), default=date.max))
        .transform(newer_than, WEEK, lookup_issue_date(watermarks))
    )
