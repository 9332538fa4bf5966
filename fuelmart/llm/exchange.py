"""Helpers for exchanging data between stages: materialization, bucket sizing and skew handling."""

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelmart.llm.arrays import pack_arrays, unpack_arrays
from fuelmart.session import new_scratch_path

MAX_BROADCAST_ROWS = 300_000
MAX_HOT_KEYS = 100_000
CELLS_PER_STRIPE = 1 << 14

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Tasks process about 1 MB at a time, so larger Arrow batches only waste JVM and Python memory.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark SQL settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to shared scratch storage and read it back, so it survives executor loss.

    Upstream shuffle files are cleaned up, since they will not be read again.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF | _SMALL_ARROW_BATCH_CONF):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_narrow(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame with a few numeric columns, coalesced to one file per core.

    Shuffle partitions are sized for document text and would produce many small files here.
    """
    return materialize(
        df.coalesce(df.sparkSession.sparkContext.defaultParallelism), label
    )


def prepare_lookup_table(df: DataFrame, label: str) -> DataFrame:
    """Materialize a narrow lookup table, adding a broadcast hint if it has few enough rows.

    A larger table gets a new shuffle, which lets adaptive query execution (AQE) split skewed
    join keys.
    """
    df = materialize_narrow(df, label)
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def bucket_count(docs: DataFrame, bucket_bytes: int) -> int:
    """Return the bucket count for `bucket_bytes` of text each, at least one per shuffle partition."""
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(n_partitions, math.ceil(total_bytes / bucket_bytes))


def hash_to_unit_interval(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / (1 << 52)


def find_hot_keys(sample_df: DataFrame, min_count: float) -> list[int]:
    """Return up to `MAX_HOT_KEYS` values of `key` that occur more than `min_count` times.

    Callers spread these keys across tasks to reduce skew. The list only affects load balancing,
    never results.
    """
    counts = sample_df.groupBy("key").count().filter(F.col("count") > min_count)
    with session_settings(sample_df.sparkSession, _SMALL_ARROW_BATCH_CONF):
        return [
            row.key for row in counts.orderBy(F.desc("count"), "key").take(MAX_HOT_KEYS)
        ]


def hot_key_sample_fraction(max_group: int) -> float:
    """Return the sampling fraction that yields about 200 rows from a group of size `max_group`."""
    return min(1.0, 200 / max_group)


def sum_partition_arrays(
    df: DataFrame,
    reduce_partition: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Reduce each partition to an array of the given `shape` and return the element-wise sum.

    The arrays are summed on the executors in fixed-size chunks (stripes), and only the total is
    collected to the driver.
    """

    def emit_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = reduce_partition(batches).ravel()
        for offset in range(0, len(cells), CELLS_PER_STRIPE):
            if (stripe := cells[offset : offset + CELLS_PER_STRIPE]).any():
                yield pa.record_batch(
                    {"begin": [offset], "cells": [pack_arrays(stripe)]}
                )

    def sum_stripes(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        arrays = (
            unpack_arrays(cells.as_py())[0]
            for batch in batches
            for cells in batch["cells"]
        )
        stripe = sum(array.astype(np.float64) for array in arrays)
        yield pa.record_batch(
            {"begin": [key[0].as_py()], "cells": [pack_arrays(stripe)]}
        )

    schema = "begin long, cells binary"
    sums = (
        df.mapInArrow(emit_stripes, schema)
        .groupBy("begin")
        .applyInArrow(sum_stripes, schema)
    )
    total = np.zeros(math.prod(shape))
    with session_settings(df.sparkSession, _SMALL_ARROW_BATCH_CONF):
        for offset, cells in sums.collect():
            total[offset : offset + CELLS_PER_STRIPE] = unpack_arrays(cells)[0]
    return total.reshape(shape)
