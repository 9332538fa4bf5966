"""Read delivered Parquet files, validating each file's footer against the expected schema."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from fuelmart.schemas import AREA, ISSUE, REQUIRED_SCHEMA, ROW_ID
from fuelmart.session import checkpoint, enable_pickle_by_value
from fuelmart.sources import files

REQUIRED_COLUMNS = (ROW_ID, ISSUE, AREA, *REQUIRED_SCHEMA.names)

_FAULT_COLUMNS = ("file", "column_name", "rule_name")
_FILE_LEVEL_COLUMN = "file"


@dataclass(frozen=True, eq=False)
class Delivery:
    """The `rows` of valid files and the `faults` of invalid ones (None if all files are valid).

    Faults are per-issue failures in the validation gate's format, with the file as the failure
    case. The issue is null if it cannot be read from the file.
    """

    rows: DataFrame
    faults: DataFrame | None = None


def read_delivery(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> Delivery:
    """Read the files at `paths` that have all required columns and conform to `schema`."""
    enable_pickle_by_value()
    df = spark.read.schema(schema).parquet(*paths)

    def check_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["file"].to_pylist()):
            for fault in _find_file_faults(uri, schema):
                yield pa.record_batch(
                    [[value] for value in (uri, *fault)], names=_FAULT_COLUMNS
                )

    files_df = spark.createDataFrame(
        pa.table({"file": pa.array(df.inputFiles(), pa.string())})
    )
    files_df = files_df.repartition(spark.sparkContext.defaultParallelism)
    ddl = ", ".join(f"{name} string" for name in _FAULT_COLUMNS)
    faults_df = checkpoint(files_df.mapInArrow(check_footers, ddl))
    is_issue_unreadable = F.bool_or(
        F.col("column_name").isin(ISSUE, _FILE_LEVEL_COLUMN)
    )
    invalid_files = dict(faults_df.groupBy("file").agg(is_issue_unreadable).collect())
    if not invalid_files:
        return Delivery(df)

    def read_files(uris: list[str]) -> DataFrame:
        if not uris:
            return df.limit(0).withColumn("_file", F.lit(""))
        subset_df = spark.read.schema(schema).parquet(*map(files.path_of, uris))
        return subset_df.withColumn("_file", _strip_scheme("_metadata.file_path"))

    counts_df = (
        read_files([uri for uri in invalid_files if not invalid_files[uri]])
        .groupBy("_file", ISSUE)
        .count()
    )
    issue_faults_df = faults_df.join(
        counts_df, _strip_scheme("file") == F.col("_file"), "left"
    ).select(
        ISSUE,
        "column_name",
        "rule_name",
        F.col("file").alias("failure_case"),
        F.zeroifnull("count").alias("n_rows"),
    )
    valid_df = read_files([uri for uri in df.inputFiles() if uri not in invalid_files])
    return Delivery(valid_df.drop("_file"), issue_faults_df)


def _strip_scheme(uri_col: str) -> Column:
    """Strip the URI scheme, since Spark reports both `file:/` and `file:///` forms."""
    return F.regexp_replace(uri_col, r"^\w+:/+", "")


def _find_file_faults(uri: str, schema: StructType) -> list[tuple[str, str]]:
    """Return a (column name, rule name) pair for each validation failure in a file."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    try:
        arrow_schema = pq.read_schema(path, filesystem=filesystem)
        file_schema = from_arrow_schema(arrow_schema, prefer_timestamp_ntz=True)
    except (pa.ArrowInvalid, TypeError):
        return [(_FILE_LEVEL_COLUMN, "readable")]
    partition_cols = [name for name in REQUIRED_COLUMNS if f"/{name}=" in path]
    missing_cols = set(REQUIRED_COLUMNS).difference(file_schema.names, partition_cols)
    faults = [(name, "has_column") for name in sorted(missing_cols)]
    for field in file_schema:
        if field.name not in schema.names:
            faults.append((field.name, "declared"))
        elif (
            field.dataType.simpleString() != schema[field.name].dataType.simpleString()
        ):
            faults.append((field.name, "has_type"))
    return faults
