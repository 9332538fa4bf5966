"""Plain Parquet tables at fixed paths, with atomic writes.

Spark's overwrite mode deletes the existing data before writing, and an interrupted append leaves
partial output. Writes are therefore staged under `<path>.aside` and renamed into place once
complete. An interrupted swap is finished on the next access to the table. Replaced files are
archived, never deleted. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fuelmart.functions.columns import named
from fuelmart.operators.validation import ValidationError, check_schema
from fuelmart.sources import files
from fuelmart.task_sizes import open_file_per_partition, small_sorts

WRITTEN_AT = "written_at"

_WHOLE = "whole"
_PARTITIONS = "partitions"
_ADDED = "added"
_METADATA_FILE = "_note.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True, eq=False)
class PartitionLayout:
    """Partitioning by the date column `partition_by`, with each file sorted by `sort_by`.

    `derived` is the expression for the partition column if it is not part of the table schema.
    """

    partition_by: str
    sort_by: tuple[str, ...] = ()
    derived: Column | None = None

    @property
    def label(self) -> Column:
        """A row's partition value, as it appears in the directory name."""
        value = F.col(self.partition_by) if self.derived is None else self.derived
        return F.coalesce(value.cast("string"), F.lit(_NULL_PARTITION))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values in `df` (at most one per calendar day)."""
        return sorted(value for (value,) in df.select(self.label).distinct().collect())

    def arrange(self, df: DataFrame, grouped: bool = False) -> DataFrame:
        """Sort rows for writing, rebalancing by partition column unless already `grouped`.

        Rebalancing splits large partitions across tasks and coalesces small ones.
        """
        if self.derived is not None:
            df = df.withColumn(self.partition_by, self.derived)
        if not grouped:
            df = df.hint("rebalance", self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(self.partition_by, *self.sort_by)
        return df

    def write(self, df: DataFrame, path: str, grouped: bool = False) -> None:
        """Write `df` to a new directory, sorting (in small tasks) only if `sort_by` is set."""
        write_settings = small_sorts if self.sort_by else open_file_per_partition
        with write_settings(df.sparkSession):
            self.arrange(df, grouped).write.partitionBy(self.partition_by).parquet(path)


@dataclass(frozen=True, eq=False)
class Table:
    """A fixed-schema table at `path`, readable by any Parquet reader. Empty until first written.

    An overwrite can store a small `note` with the table as lineage metadata.
    """

    spark: SparkSession
    path: str
    schema: StructType
    layout: PartitionLayout | None = None

    def exists(self) -> bool:
        """Return whether the table has been written."""
        self._finish_swap()
        return files.exists(self.spark, self.path)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only `partitions`. Consume the result before it is overwritten."""
        return self.read_stamped(partitions).drop(WRITTEN_AT)

    def read_stamped(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Like `read`, but add each row's file modification time as `written_at`."""
        paths = [self.path] if self._entries() else []
        if partitions is not None:
            existing_partitions = sorted(
                set(self.partitions()).intersection(partitions)
            )
            paths = [
                f"{self.path}/{self.layout.partition_by}={value}"
                for value in existing_partitions
            ]
        if not paths:
            return self._no_rows().withColumn(WRITTEN_AT, F.lit(None).cast("timestamp"))
        reader = self.spark.read.schema(self.schema).options(
            basePath=self.path, ignoreCorruptFiles=False, ignoreMissingFiles=False
        )
        written_at = F.col("_metadata.file_modification_time").alias(WRITTEN_AT)
        return reader.parquet(*paths).select(*map(named, self.schema.names), written_at)

    def partitions(self) -> list[str]:
        """Return the partition values as ISO dates in ascending order."""
        return [name.partition("=")[2] for name in self._entries()]

    def size(self, partitions: Collection[str]) -> int:
        """Return the on-disk size of `partitions` in bytes, without opening any files."""
        partition_dirs = (
            name for name in self._entries() if name.partition("=")[2] in partitions
        )
        return sum(
            files.size(self.spark, f"{self.path}/{name}") for name in partition_dirs
        )

    def note(self) -> dict:
        """Return the metadata stored by the latest overwrite, or an empty dict."""
        path = f"{self.path}/{_METADATA_FILE}"
        has_metadata = self.exists() and files.exists(self.spark, path)
        return json.loads(files.read_text(self.spark, path)) if has_metadata else {}

    def undeclared_columns(self) -> list[str]:
        """Return the latest partition's columns that the schema lacks and a rewrite would drop."""
        if not (entries := self._entries()):
            return []
        latest_df = self.spark.read.parquet(f"{self.path}/{entries[-1]}")
        return latest_df.drop(*self.schema.names).columns

    def unused_folders(self) -> list[str]:
        """List directories of replaced files and failed writes that a retention job may delete."""
        self._finish_swap()
        names = files.list_children(self.spark, self._aside)
        return [f"{self._aside}/{name}" for name in names if name != "receipts"]

    def ensure(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            self.replace(self._no_rows())

    def replace(
        self, df: DataFrame, note: dict | None = None, grouped: bool = False
    ) -> None:
        """Overwrite the whole table with `df`, which may itself read from this table."""
        self._write(
            df, _WHOLE, grouped, {f"{_WHOLE}/{_METADATA_FILE}": json.dumps(note or {})}
        )

    def replace_partitions(
        self,
        df: DataFrame,
        partitions_to_clear: Collection[str] = (),
        note: dict | None = None,
        grouped: bool = False,
    ) -> None:
        """Overwrite the partitions present in `df` and drop any others in `partitions_to_clear`."""
        if self.layout is None:
            raise ValueError(f"{self.path} is not partitioned")
        if not self.exists():
            self.replace(df, note, grouped)
            return
        sidecar_files = {f"{_PARTITIONS}/{_METADATA_FILE}": json.dumps(note or {})}
        self._write(df, _PARTITIONS, grouped, sidecar_files, partitions_to_clear)

    def append(self, df: DataFrame, idempotency_key: str = "") -> None:
        """Append rows, matching columns by name. Reusing an `idempotency_key` is a no-op."""
        mode = _ADDED if self.exists() else _WHOLE
        if not idempotency_key or not files.exists(
            self.spark, f"{self._aside}/receipts/{idempotency_key}"
        ):
            self._write(
                df,
                mode,
                False,
                {f"receipts/{idempotency_key}": ""} if idempotency_key else {},
            )

    @property
    def _aside(self) -> str:
        return f"{self.path.rstrip('/')}.aside"

    def _entries(self) -> list[str]:
        """List the table's data files or partition directories, raising on any other entry."""
        self._finish_swap()
        names = files.list_children(self.spark, self.path)
        for name in names:
            if self.layout is None and name.endswith(".parquet"):
                continue
            if self.layout is None or not name.startswith(
                f"{self.layout.partition_by}="
            ):
                raise OSError(f"{self.path} is not a table: it holds {name!r}")
        return names

    def _write(
        self,
        df: DataFrame,
        mode: str,
        grouped: bool,
        sidecar_files: dict[str, str],
        partitions_to_clear: Collection[str] = (),
    ) -> None:
        """Stage `df` and `sidecar_files`, then commit by renaming their directory to `pending`."""
        errors = list(check_schema(df, self.schema).values())
        errors += [f"{name} is unknown" for name in df.drop(*self.schema.names).columns]
        if errors:
            raise ValidationError([f"{self.path}: {error}" for error in errors])
        existing_entries = self._entries()
        output_df = df.select(*map(named, self.schema.names))
        staging_dir = f"{self._aside}/unfinished-{uuid.uuid4().hex}"
        if self.layout is None:
            output_df.write.parquet(f"{staging_dir}/{mode}")
        else:
            self.layout.write(output_df, f"{staging_dir}/{mode}", grouped)
        if partitions_to_clear:
            untouched_dirs = set(existing_entries).difference(
                files.list_children(self.spark, f"{staging_dir}/{mode}")
            )
            dirs_to_clear = (
                name
                for name in untouched_dirs
                if name.partition("=")[2] in partitions_to_clear
            )
            sidecar_files = sidecar_files | {
                f"emptied/{name}": "" for name in dirs_to_clear
            }
        for name, content in sidecar_files.items():
            files.write_text(self.spark, f"{staging_dir}/{name}", content)
        files.move(self.spark, staging_dir, f"{self._aside}/pending")
        self._finish_swap()

    def _finish_swap(self) -> None:
        """Rename a committed write into place. Each step is safe to retry after a crash."""
        spark = self.spark
        pending_dir = f"{self._aside}/pending"
        if not files.exists(spark, pending_dir):
            return

        def archive(subpath: str) -> None:
            if files.exists(spark, self.path + subpath):
                files.move(spark, self.path + subpath, f"{pending_dir}/old{subpath}")

        if files.exists(spark, f"{pending_dir}/{_WHOLE}"):
            archive("")
            files.move(spark, f"{pending_dir}/{_WHOLE}", self.path)
        for name in files.list_children(spark, f"{pending_dir}/emptied"):
            archive(f"/{name}")
        if files.exists(spark, f"{pending_dir}/{_PARTITIONS}/{_METADATA_FILE}"):
            for name in [
                *files.list_children(spark, f"{pending_dir}/{_PARTITIONS}"),
                _METADATA_FILE,
            ]:
                archive(f"/{name}")
                files.move(
                    spark, f"{pending_dir}/{_PARTITIONS}/{name}", f"{self.path}/{name}"
                )
        files.move_contents(spark, f"{pending_dir}/{_ADDED}", self.path)
        files.move_contents(spark, f"{pending_dir}/receipts", f"{self._aside}/receipts")
        files.move(spark, pending_dir, f"{self._aside}/replaced-{uuid.uuid4().hex}")

    def _no_rows(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema).limit(0)


def parquet_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new Parquet directory for the downstream task and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
