"""Track rejected issues so that each stays rejected until its content changes.

Otherwise a later issue could advance the watermark past an earlier issue's invalid rows, and the
next run would load the rest of that issue.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelmart.functions.columns import named
from fuelmart.operators.cleaning import keep_values
from fuelmart.plans.issues import IssueRun, lookup_issue_date
from fuelmart.schemas import ISSUE
from fuelmart.sources.tables import Table


def record_rejections(
    rejections: Table, feed: DataFrame, runs: Sequence[IssueRun]
) -> None:
    """Store each issue's content fingerprint and the watermark against which it was rejected."""
    if watermarks := {run.issue_date: run.mark_before for run in runs}:
        rejections.append(
            _fingerprint_issues(feed, watermarks).withColumn(
                "mark_before", lookup_issue_date(watermarks)
            )
        )


def find_unchanged_rejections(rejections: Table, feed: DataFrame) -> dict[date, date]:
    """Map each issue that is unchanged since its rejection to the watermark at that time."""
    if not rejections.exists():
        return {}
    stored_df = rejections.read()
    current_df = _fingerprint_issues(
        feed, [issue for (issue,) in stored_df.select(ISSUE).distinct().collect()]
    )
    return dict(
        stored_df.join(current_df, current_df.columns)
        .groupBy(ISSUE)
        .agg(F.min("mark_before"))
        .collect()
    )


def _fingerprint_issues(feed: DataFrame, issues: Collection[date]) -> DataFrame:
    """Return each issue's row count and an order-independent hash of its rows."""
    columns = [named(name) for name in sorted(feed.columns)]
    row_hash = F.xxhash64(*columns, *(column.isNull() for column in columns))
    content_hash = F.sum(row_hash.cast("decimal(28,0)")).cast("string")
    by_issue = keep_values(feed, ISSUE, issues).groupBy(ISSUE)
    return by_issue.agg(
        F.count("*").alias("n_rows"), content_hash.alias("content_hash")
    )
