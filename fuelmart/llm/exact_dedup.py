"""Exact deduplication of a stream of Parquet files, using streaming state that never expires.

Spark keeps one state row per digest in RocksDB: the ID and locator (file and row index) of the
first document with that digest, and an occurrence count. Duplicates are partially aggregated
before the shuffle, so a large duplicate group does not become a hot key. When a digest repeats,
the new texts are compared byte for byte with the original to detect hash collisions, and the
result is recorded in a ledger table.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader

from fuelmart.llm.exchange import prepare_lookup_table, session_settings
from fuelmart.session import new_scratch_path
from fuelmart.sources.files import escape_glob, path_of
from fuelmart.sources.tables import Table, parquet_roundtrip
from fuelmart.streaming.runner import run_available_now

_SOURCE_SCHEMA = "doc_id long, text string"
_LOCATOR_TYPE = "struct<file: string, row: long>"
_LEDGER_SCHEMA = f"doc_id long, locator {_LOCATOR_TYPE}, digest string, first_id long, colliding_text string"
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "64",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "8",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes as lowercase hex."""
    return F.sha2(text, 256)


@dataclass(frozen=True)
class DuplicateLedger:
    """Deduplication state for a document stream, persisted in `folder` across runs.

    Texts are compared byte for byte, with null treated as an empty string. Source files must not
    be moved or modified, because the state references rows in them.
    """

    spark: SparkSession
    folder: str
    digest: Callable[[Column], Column] = sha256

    def ingest(self, source: str, files_per_batch: int = 10_000) -> None:
        """Ingest the files at `source` that no previous run has processed, then stop.

        `source` is a Parquet file or directory. A failed run resumes from its checkpoint.
        """
        parent, _, name = source.rstrip("/").rpartition("/")
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        # The braces turn the path into a glob, which is the only way to stream a single file.
        stream_df = self._located(
            reader, [f"{escape_glob(parent or '.')}/{{{escape_glob(name)}}}"]
        )
        arrival = F.struct(
            F.current_timestamp().alias("batch_time"), "locator", "doc_id"
        )
        digest, file = F.col("digest"), F.col("file")
        # The second grouping set exposes the input files of each micro-batch.
        state_df = (
            stream_df.select("digest", "locator.file", arrival.alias("arrival"))
            .groupingSets([[digest], [file]], digest, file)
            .agg(F.min("arrival").alias("first"), F.count("*").alias("n_seen"))
        )
        with session_settings(self.spark, _ROCKSDB_STATE_CONF):
            run_available_now(
                state_df, f"{self.folder}/progress", self._record, "update"
            )

    @property
    def entries(self) -> Table:
        """The ledger table, with one row per ingested document.

        Each row has `doc_id`, `locator`, `digest` and that digest's `first_id`. `colliding_text`
        holds the text if it differs from the first text with the same digest, and is otherwise
        null.
        """
        return Table(
            self.spark, f"{self.folder}/entries", StructType.fromDDL(_LEDGER_SCHEMA)
        )

    def groups(self) -> DataFrame:
        """Return the duplicate group of each ingested document.

        The columns are `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and `locator`. Exactly
        one row is kept per distinct text: the one with the largest ID, with nulls sorting first.
        If that ID repeats, the last row is kept.
        """
        entries = self.entries.read().withColumn(
            "text_key", F.struct("digest", "colliding_text")
        )
        candidate = F.struct("doc_id", "locator")
        duplicate_groups = (
            entries.groupBy("text_key")
            .agg(F.max(candidate).alias("keeper"), F.count("*").alias("group_size"))
            .filter("group_size > 1")
        )
        canonical = F.coalesce("keeper", candidate)
        return entries.join(
            prepare_lookup_table(duplicate_groups, "copies"), "text_key", "left"
        ).select(
            "doc_id",
            canonical["doc_id"].alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (canonical["locator"] == F.col("locator")).alias("kept"),
            "digest",
            "locator",
        )

    def _record(self, updates: DataFrame, batch_tag: str) -> None:
        """Check a micro-batch for hash collisions and append it to the ledger idempotently."""
        updates = parquet_roundtrip(
            updates, new_scratch_path(self.spark, "digest-updates")
        )
        batch_docs = self._read(updates.filter("digest is null").select("file"))
        repeated_digests = updates.filter("digest is not null and n_seen > 1").select(
            "digest", F.col("first.doc_id").alias("first_id"), "first.locator"
        )
        repeated_digests = prepare_lookup_table(repeated_digests, "digest-hits")
        originals = self._read(repeated_digests.select("locator.file")).select(
            "locator", "text"
        )
        originals = originals.join(repeated_digests, "locator").select(
            "digest", "first_id", F.col("text").alias("first_text")
        )
        # Rebalance first: AQE only splits a skewed digest when the join runs in its own stage.
        candidates = batch_docs.join(repeated_digests, "digest", "left_semi").hint(
            "rebalance"
        )
        candidates = candidates.join(originals, "digest", "left")
        colliding_text = F.when(
            F.col("first_text").isNull(),
            F.raise_error(F.lit("a source file has changed")),
        ).when(F.col("text") != F.col("first_text"), F.col("text"))
        verified = candidates.select(
            "doc_id",
            "locator",
            "digest",
            "first_id",
            colliding_text.alias("colliding_text"),
        )
        unique_docs = updates.filter("digest is not null and n_seen = 1").select(
            "first.doc_id",
            "first.locator",
            "digest",
            F.col("first.doc_id").alias("first_id"),
        )
        self.entries.append(
            verified.unionByName(unique_docs, allowMissingColumns=True), batch_tag
        )

    def _read(self, files: DataFrame) -> DataFrame:
        """Read the listed source files, adding `digest` and `locator` columns."""
        paths = [path_of(file) for (file,) in files.distinct().collect()]
        if not paths:
            schema = f"{_SOURCE_SCHEMA}, digest string, locator {_LOCATOR_TYPE}"
            return self.spark.createDataFrame([], schema).limit(0)
        return self._located(self.spark.read, paths)

    def _located(
        self, reader: DataFrameReader | DataStreamReader, paths: Iterable[str]
    ) -> DataFrame:
        text = F.coalesce("text", F.lit(""))
        df = (
            reader.schema(_SOURCE_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )
        digest = self.digest(text).alias("digest")
        return df.select("doc_id", text.alias("text"), digest, _row_locator(df))


def _row_locator(df: DataFrame) -> Column:
    """Return a struct of the file path and row index of each row in a Parquet scan."""
    metadata = df.metadataColumn("_metadata")
    file = metadata["file_path"].alias("file")
    row = metadata["row_index"].alias("row")
    return F.struct(file, row).alias("locator")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping all columns of the row that `DuplicateLedger.groups` selects.

    A plain Parquet scan is streamed in place; any other DataFrame is written to Parquet first.
    """
    spark = docs.sparkSession
    if (source := _find_parquet_source(docs)) is None:
        source = new_scratch_path(spark, "documents")
        docs.write.parquet(source)
    ledger = DuplicateLedger(spark, new_scratch_path(spark, "duplicate-ledger"))
    ledger.ingest(source)
    duplicates = prepare_lookup_table(
        ledger.groups().filter("not kept").select("locator"), "dropped-copies"
    )
    source_df = spark.read.schema(docs.schema).parquet(escape_glob(source))
    with_locator = source_df.select(
        F.struct("*").alias("columns"), _row_locator(source_df)
    )
    return with_locator.join(duplicates, "locator", "left_anti").select("columns.*")


def _find_parquet_source(docs: DataFrame) -> str | None:
    """Return the Parquet file or directory if `docs` is a full, untransformed scan, else None."""
    files = docs.inputFiles()
    is_bare_scan = docs._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"
    if not (is_bare_scan and files and files[0].endswith(".parquet")):
        return None
    uri = files[0] if len(files) == 1 else files[0].rpartition("/")[0]
    source_df = docs.sparkSession.read.parquet(path_of(uri))
    is_full_scan = (
        set(source_df.inputFiles()) == set(files) and source_df.schema == docs.schema
    )
    return unquote(uri) if is_full_scan else None
