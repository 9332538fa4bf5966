"""Batch and streaming readers for a landing directory of spreadsheet files.

A name like `17_2024-04-01T10h30m00.xlsx` encodes the workbook ID and received timestamp. Any
other .xlsx file uses a hash of its path as the ID and its modification time as the timestamp.
"""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelmart.schemas import RECEIVED, WORKBOOK
from fuelmart.sources import files

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_STAMPED_NAME_PATTERN = r"^(-?\d+)_(\d{4}-\d\d-\d\dT\d\dh\d\dm[\d.]+)\.xlsx$"


def read_landing_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return one row per file with `workbook_id`, `file_name`, `received_at` and `file_bytes`."""
    return _load_with_file_metadata(spark.read, landing_dir)


def stream_landing_files(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream one row per file. Files are tracked by path, so a new issue needs a new file name."""
    reader = spark.readStream
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _load_with_file_metadata(reader, landing_dir)


def stream_landing_paths(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream one row per new file of any type. Files are not opened, so corruption is harmless."""
    return spark.readStream.load(landing_dir, "binaryFile", _FILE_SCHEMA)


def _load_with_file_metadata(reader, landing_dir: str) -> DataFrame:
    files_df = reader.load(
        landing_dir, "binaryFile", _FILE_SCHEMA, pathGlobFilter="*.{xlsx,XLSX}"
    )
    file_name = F.substring_index("path", "/", -1)
    parsed_id = F.regexp_extract(file_name, _STAMPED_NAME_PATTERN, 1).try_cast("long")
    timestamp_str = F.regexp_extract(file_name, _STAMPED_NAME_PATTERN, 2)
    parsed_ts = F.translate(timestamp_str, "hm", "::").try_cast("timestamp_ntz")
    return files_df.select(
        F.coalesce(parsed_id, F.xxhash64("path")).alias(WORKBOOK),
        file_name.alias("file_name"),
        F.coalesce(parsed_ts, F.col("modificationTime").cast("timestamp_ntz")).alias(
            RECEIVED
        ),
        F.col("content").alias("file_bytes"),
    )


def export_workbooks(workbooks_df: DataFrame, landing_dir: str) -> int:
    """Write each stored workbook to a landing directory and return the number of files written.

    Executors write to a hidden temporary file and then rename it, so a retried task never exposes
    a partial file. Spark skips empty files when listing, so an empty payload is written as a
    single null byte to have it reported as unreadable rather than silently ignored.
    """
    uri = files.qualify_path(workbooks_df.sparkSession, landing_dir)
    filesystem, root = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(root)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content in zip(
                batch["name"], batch["file_bytes"], strict=True
            ):
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as output:
                    output.write(content.as_py() or b"\0")
                filesystem.move(temp_path, f"{root}/{file_name}")
            yield batch.select(["name"])

    timestamp_str = F.regexp_replace(
        F.col(RECEIVED).cast("string"), r" (\d+):(\d+):", "T$1h$2m"
    )
    file_name = F.format_string("%d_%s.xlsx", WORKBOOK, timestamp_str).alias("name")
    return (
        workbooks_df.select(file_name, "file_bytes")
        .mapInArrow(write_files, "name string")
        .count()
    )
