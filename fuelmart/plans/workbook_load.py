"""Validation and loading of published workbooks, each accepted or rejected as a whole."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelmart.config import LoadConfig
from fuelmart.functions.dates import as_date
from fuelmart.operators.cleaning import nullify_sentinels
from fuelmart.operators.joins import MAX_BROADCAST_ROWS
from fuelmart.operators.validation import (
    FailureReport,
    Rule,
    violates_any_rule,
    describe_failures,
    count_rule_failures,
    write_report,
)
from fuelmart.plans import fact, staging
from fuelmart.plans.archive import archive_batch, read_archived_rows
from fuelmart.plans.batches import build_validation_rules, is_station_fuel
from fuelmart.plans.control import advance_watermark_to, read_watermark
from fuelmart.plans.issues import LOADED, REJECTED, SKIPPED
from fuelmart.plans.warehouse import Warehouse
from fuelmart.schemas import (
    STATE_GRAIN,
    EXTRA_CELLS,
    HEADERS,
    LEDGER_SCHEMA,
    PRICE,
    PRODUCT,
    RECEIVED,
    REQUIRED_SCHEMA,
    SHEET_ROW,
    WEEK,
    WEEK_END,
    WORKBOOK,
)
from fuelmart.session import checkpoint, new_scratch_path
from fuelmart.sources import workbooks
from fuelmart.sources.tables import PartitionLayout, Table
from fuelmart.sources.xlsx import TEXT

log = logging.getLogger(__name__)

UNREADABLE = "unreadable"
BAD_SCHEMA = "bad_schema"

# Any text cell in these columns, even a dash, fails schema validation for the whole sheet.
_NUMERIC_ONLY_COLUMNS = (WEEK, PRICE)


@dataclass(frozen=True)
class BatchSummary:
    """Total and rejected file counts, plus the row count, date range and products loaded."""

    n_files: int
    n_refused: int
    n_loaded: int
    first_week: date | None
    last_week: date | None
    last_week_end: date | None
    products: str | None


@dataclass(frozen=True, eq=False)
class WorkbookBatch:
    """Validation result: accepted `rows`, one `ledger` row per file, and rejection reasons."""

    rows: DataFrame
    ledger: DataFrame
    summary: BatchSummary
    refusals: FailureReport


def judge_workbooks(
    files_df: DataFrame,
    config: LoadConfig,
    watermark: date,
    report_dir: str | None = None,
) -> WorkbookBatch:
    """Validate each file's headers, cell types and values.

    Value rules apply only to station-fuel rows after `watermark`. All rejected files and their
    failures are written to a report. No table is modified.
    """
    readable_rule = Rule("file", "readable", F.col("error").isNotNull(), F.col("error"))
    structure_rules = _build_structure_rules()
    value_rules = [
        Rule(rule.column, rule.name, F.col("in_batch") & rule.violated, rule.case)
        for rule in build_validation_rules(config)
    ]
    is_relevant = (
        F.col("in_batch")
        | ~workbooks.is_data_row()
        | violates_any_rule(structure_rules)
    )
    parsed_df = checkpoint(
        _parse_sheet_rows(workbooks.decode_sheets(files_df), config, watermark).filter(
            is_relevant
        )
    )
    outcome = (
        F.when(F.bool_or(readable_rule.violated), UNREADABLE)
        .when(F.bool_or(violates_any_rule(structure_rules)), BAD_SCHEMA)
        .when(~F.bool_or("in_batch"), SKIPPED)
        .when(F.bool_or(violates_any_rule(value_rules)), REJECTED)
        .otherwise(LOADED)
    )
    file_stats_df = checkpoint(_summarise_per_file(parsed_df, outcome))
    summary = _build_batch_summary(file_stats_df)
    failures_df = count_rule_failures(
        parsed_df,
        [readable_rule, *structure_rules, *value_rules],
        by=[WORKBOOK, "file_name"],
    )
    failure_report = (
        _build_failure_report(failures_df, report_dir)
        if summary.n_refused
        else FailureReport(failures_df)
    )

    accepted_files_df = file_stats_df.filter(F.col("outcome") == LOADED).select(
        WORKBOOK, "file_name"
    )
    if summary.n_files <= MAX_BROADCAST_ROWS:
        accepted_files_df = F.broadcast(accepted_files_df)
    valid_df = parsed_df.filter("in_batch").join(
        accepted_files_df, accepted_files_df.columns, "semi"
    )
    ledger_df = file_stats_df.select(*LEDGER_SCHEMA.names)
    return WorkbookBatch(
        valid_df.select(*STATE_GRAIN.raw.names), ledger_df, summary, failure_report
    )


def _summarise_per_file(parsed_df: DataFrame, outcome: Column) -> DataFrame:
    """Return each file's outcome and, if accepted, its batch row count, date range and products."""

    def when_in_batch(value: Column) -> Column:
        return F.when(F.col("in_batch"), value)

    metrics = {
        "n_loaded": F.count_if("in_batch"),
        "first_week": F.min(when_in_batch(as_date(WEEK))),
        "last_week": F.max(when_in_batch(as_date(WEEK))),
        "last_week_end": F.max(when_in_batch(as_date(WEEK_END))),
        "products": F.sort_array(F.collect_set(when_in_batch(F.col(PRODUCT)))),
    }
    loaded_metrics = [
        F.when(outcome == LOADED, value).alias(name) for name, value in metrics.items()
    ]
    file_stats_df = parsed_df.groupBy(WORKBOOK, "file_name").agg(
        outcome.alias("outcome"), *loaded_metrics
    )
    return file_stats_df.fillna(0, "n_loaded")


def _build_batch_summary(file_stats_df: DataFrame) -> BatchSummary:
    products = F.sort_array(F.array_distinct(F.flatten(F.collect_set("products"))))
    totals_df = file_stats_df.agg(
        F.count("*"),
        F.count_if(~F.col("outcome").isin(LOADED, SKIPPED)),
        F.zeroifnull(F.sum("n_loaded")),
        F.min("first_week"),
        F.max("last_week"),
        F.max("last_week_end"),
        F.nullif(F.array_join(products, "|"), F.lit("")),
    )
    return BatchSummary(*totals_df.first())


def _build_failure_report(
    failures_df: DataFrame, report_dir: str | None
) -> FailureReport:
    failures_df, path = write_report(failures_df, report_dir)
    case_with_file_name = F.concat_ws(": ", "file_name", "failure_case")
    problems = describe_failures(
        failures_df.withColumn("failure_case", case_with_file_name)
    )
    for problem in problems:
        log.warning("refused workbooks: %s", problem)
    log.warning("%s lists every refused workbook with every reason", path)
    return FailureReport(failures_df, problems, path)


def _parse_sheet_rows(
    sheets_df: DataFrame, config: LoadConfig, watermark: date
) -> DataFrame:
    extra_cells = F.map_filter(
        workbooks.undeclared_cells(), lambda _, text: ~text.isin(*config.null_tokens)
    )
    typed_df = sheets_df.select(
        WORKBOOK,
        "file_name",
        RECEIVED,
        SHEET_ROW,
        "headers",
        "error",
        *workbooks.typed_columns(),
        extra_cells.alias(EXTRA_CELLS),
        *[
            workbooks.get_cell(HEADERS[name])["kind"]
            .eqNullSafe(TEXT)
            .alias(f"{name}_is_text")
            for name in _NUMERIC_ONLY_COLUMNS
        ],
    )
    in_batch = (is_station_fuel(config) & (as_date(WEEK) > watermark)).eqNullSafe(True)
    return nullify_sentinels(
        typed_df.withColumn("in_batch", in_batch), config.null_tokens
    )


def _build_structure_rules() -> list[Rule]:
    null_case = F.lit(None).cast("string")
    header_rules = [
        Rule(
            name,
            "has_header",
            workbooks.is_header_missing(HEADERS[name]).eqNullSafe(True),
            null_case,
        )
        for name in REQUIRED_SCHEMA.names
    ]
    type_rules = [
        Rule(name, "no_text", F.col(f"{name}_is_text"), null_case)
        for name in _NUMERIC_ONLY_COLUMNS
    ]
    return header_rules + type_rules


def load_workbooks(
    files_df: DataFrame,
    warehouse: Warehouse,
    config: LoadConfig,
    after: date | None = None,
) -> WorkbookBatch:
    """Load the weeks after the stored watermark from all valid files.

    Pass `after` to replay from a different date. Replaying old weeks does not move the watermark.
    """
    watermark = after or read_watermark(warehouse.control, config.default_mark)
    batch = judge_workbooks(files_df, config, watermark, warehouse.reports)
    if batch.summary.n_loaded:
        archive_workbooks(warehouse, batch)
        warehouse.raw.append(batch.rows)
        staging.refresh(warehouse)
        fact.publish(warehouse)
        watermark = advance_watermark_to(warehouse.control, batch.summary.last_week)
    log.info(
        "%(n_files)d workbooks, %(n_refused)d refused; loaded %(n_loaded)d rows from "
        "%(first_week)s to %(last_week_end)s of %(products)s; the mark is %(mark)s",
        vars(batch.summary) | {"mark": watermark},
    )
    return batch


def archive_workbooks(warehouse: Warehouse, batch: WorkbookBatch) -> None:
    """Archive a batch in the partition for its latest week, preserving other workbooks' rows."""
    batch_date = batch.summary.last_week
    loaded_files_df = batch.ledger.filter(F.col("outcome") == LOADED)
    retained_df = read_archived_rows(warehouse.archive, [batch_date]).join(
        loaded_files_df, WORKBOOK, "anti"
    )
    archive_batch(warehouse.archive, batch.rows.unionByName(retained_df), batch_date)


def load_week_by_week(
    files_df: DataFrame, warehouse: Warehouse, config: LoadConfig, first_run_date: date
) -> Iterator[tuple[date, WorkbookBatch]]:
    """Backfill the Sunday runs from `first_run_date`, each with the files received before it."""
    run_date = F.greatest(
        F.next_day(as_date(RECEIVED), "Sunday"), F.lit(first_run_date)
    )
    pending_table = Table(
        files_df.sparkSession,
        new_scratch_path(files_df.sparkSession, "waiting-workbooks"),
        files_df.schema,
        PartitionLayout("run_date", derived=run_date),
    )
    pending_table.replace(files_df, grouped=True)
    for partition in pending_table.partitions():
        yield date.fromisoformat(partition), load_workbooks(
            pending_table.read([partition]), warehouse, config
        )
