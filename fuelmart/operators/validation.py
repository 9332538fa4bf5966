"""Declarative data quality checks that report all of a table's failures in a single scan."""

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fuelmart.functions.columns import explode_records, named, nan_to_null
from fuelmart.session import new_scratch_path

# Maximum number of invalid values listed per rule in a message. The stored report has them all.
CASES_PER_MESSAGE = 50


@dataclass(frozen=True, eq=False)
class Rule:
    """A single-column check. `violated` is never null; `case` is the invalid value as a string."""

    column: str
    name: str
    violated: Column
    case: Column


@dataclass(frozen=True, eq=False)
class FailureReport:
    """Validation results: the `failures` rows, their storage `path` and a summary in `problems`.

    If there are no failures, `problems` is empty and nothing is written.
    """

    failures: DataFrame
    problems: Sequence[str] = ()
    path: str | None = None


class ValidationError(Exception):
    """Raised when validation fails. The message lists every failed check and the report paths."""

    def __init__(
        self, problems: Sequence[str] = (), reports: Sequence[FailureReport] = ()
    ):
        self.reports = [report for report in reports if report.problems]
        self.problems = [
            *problems,
            *(line for report in reports for line in report.problems),
        ]
        paths = ", ".join(report.path for report in self.reports)
        heading = "validation failed" + (
            f"; every case is listed in {paths}" if paths else ""
        )
        super().__init__("\n  ".join([f"{heading}:", *self.problems]))

    @property
    def failures(self) -> DataFrame | None:
        """The union of all reports' failure rows, or None if there were only schema errors."""
        dfs = [report.failures for report in self.reports]
        return reduce(DataFrame.unionByName, dfs) if dfs else None


def not_null(field: StructField) -> Rule:
    """Build a rule that rejects null and NaN values."""
    return Rule(
        field.name, "not_null", nan_to_null(field).isNull(), F.lit(None).cast("string")
    )


def in_set(column: str, allowed: Collection) -> Rule:
    """Build a rule that requires non-null values to be in `allowed`."""
    value = named(column)
    return Rule(
        column,
        "in_set",
        value.isNotNull() & ~value.isin(*allowed),
        value.cast("string"),
    )


def greater_than(column: str, bound: float) -> Rule:
    """Build a rule that requires non-null values to be strictly greater than `bound`."""
    value = named(column)
    failure_case = F.format_string("%.3f", value.cast("double"))
    return Rule(
        column, "greater_than", value.isNotNull() & (value <= bound), failure_case
    )


def violates_any_rule(rules: Sequence[Rule]) -> Column:
    """Return a predicate that is true if a row violates at least one rule."""
    return reduce(or_, (rule.violated for rule in rules), F.lit(False))


def violates_column_rules(rules: Sequence[Rule], column: str) -> Column:
    """Return a predicate that is true if a row violates any rule on `column`."""
    return violates_any_rule([rule for rule in rules if rule.column == column])


def failed_columns(rules: Sequence[Rule]) -> Column:
    """Return the names of a row's failing columns, sorted alphabetically and joined by `|`."""
    columns = sorted({rule.column for rule in rules})
    return F.concat_ws(
        "|", *[F.when(violates_column_rules(rules, name), name) for name in columns]
    )


def count_rule_failures(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Count failing rows per `by`, `column_name`, `rule_name` and `failure_case`."""
    rule_results = explode_records(
        {
            "column_name": F.lit(rule.column),
            "rule_name": F.lit(rule.name),
            "failure_case": F.when(rule.violated, rule.case),
            "violated": rule.violated,
        }
        for rule in rules
    )
    return (
        df.filter(violates_any_rule(rules))
        .select(*by, rule_results)
        .filter("violated")
        .groupBy(*by, "column_name", "rule_name", "failure_case")
        .agg(F.count("*").alias("n_rows"))
    )


def describe_failures(failures_df: DataFrame, by: Sequence[str] = ()) -> list[str]:
    """Return one message per failed rule and `by` value, with its most frequent invalid values."""
    group_cols = [*by, "column_name", "rule_name"]
    cases_df = failures_df.groupBy(*group_cols, "failure_case").agg(
        F.sum("n_rows").alias("n_rows")
    )
    frequency_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("n_rows"), "failure_case"
    )
    top_cases_df = (
        cases_df.withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") <= CASES_PER_MESSAGE)
        .groupBy(*group_cols)
        .agg(F.sort_array(F.collect_list("failure_case")).alias("cases"))
    )
    totals_df = cases_df.groupBy(*group_cols).agg(
        F.sum("n_rows").alias("n_rows"), F.count("failure_case").alias("n_cases")
    )
    lines = []
    for row in totals_df.join(top_cases_df, group_cols).collect():
        values = [repr(case) for case in row.cases]
        if row.n_cases > len(values):
            values.append(f"and {row.n_cases - len(values)} more")
        label = " ".join(str(row[name]) for name in (*by, "column_name"))
        line = f"{label} fails {row.rule_name} in {row.n_rows} row(s)"
        lines.append(f"{line}: {', '.join(values)}" if values else line)
    return sorted(lines)


def write_report(df: DataFrame, report_dir: str | None = None) -> tuple[DataFrame, str]:
    """Write `df` as Parquet to a new directory under `report_dir` (default: shared scratch space).

    Returns the DataFrame read back from storage and its path.
    """
    spark = df.sparkSession
    name = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    path = f"{report_dir}/{name}" if report_dir else new_scratch_path(spark, "report")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def report_failures(
    failures_df: DataFrame, report_dir: str | None = None, by: Sequence[str] = ()
) -> FailureReport:
    """Write `failures_df`, which must not be empty, and return a report summarised per `by`."""
    failures_df, path = write_report(failures_df, report_dir)
    return FailureReport(failures_df, describe_failures(failures_df, by), path)


def check_schema(df: DataFrame, expected_schema: StructType) -> dict[str, str]:
    """Return an error message for each expected column that is missing or has the wrong type.

    Types are not coerced, and extra columns are allowed.
    """
    actual_types = {field.name: field.dataType.simpleString() for field in df.schema}
    errors = {}
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors[field.name] = f"{field.name} is missing"
        elif actual_types[field.name] != expected_type:
            errors[field.name] = (
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    return errors


def require_schema(df: DataFrame, expected_schema: StructType) -> DataFrame:
    """Return `df` if it has the expected columns and types; otherwise raise `ValidationError`."""
    if errors := check_schema(df, expected_schema):
        raise ValidationError(list(errors.values()))
    return df


def validate(
    df: DataFrame,
    expected_schema: StructType,
    rules: Sequence[Rule],
    report_dir: str | None = None,
) -> DataFrame:
    """Return `df` unchanged if valid; otherwise write all failures and raise one `ValidationError`.

    A column with the wrong type is reported as a schema error; rules on other columns still run.
    """
    schema_errors = check_schema(df, expected_schema)
    reports = []
    applicable_rules = [rule for rule in rules if rule.column not in schema_errors]
    if not df.filter(violates_any_rule(applicable_rules)).isEmpty():
        reports.append(
            report_failures(count_rule_failures(df, applicable_rules), report_dir)
        )
    if schema_errors or reports:
        raise ValidationError(list(schema_errors.values()), reports)
    return df
