"""Spark config overrides that bound per-task memory regardless of table size.

Spark sizes tasks in compressed bytes, but a sort holds all of a task's rows uncompressed. Rows of
dates and repeated names expand to about 10x their shuffle size and 20x their Parquet size, so a
task would sort gigabytes under Spark's defaults.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Parquet and shuffle input sizes that each expand to roughly 100 MB in a sort.
SCAN_BYTES_PER_TASK = 4 << 20
SHUFFLE_BYTES_PER_TASK = 12 << 20

MAX_OPEN_FILES = 16


def small_sorts(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap scan and shuffle partition sizes so each task can sort in memory.

    The file open cost is scaled down too, so small files are still packed into one task.
    """
    limits = {
        "spark.sql.files.maxPartitionBytes": SCAN_BYTES_PER_TASK,
        "spark.sql.files.openCostInBytes": SCAN_BYTES_PER_TASK // 4,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLE_BYTES_PER_TASK,
    }
    return _bounded_settings(spark, min, limits)


def tune_shuffle_partitions(
    spark: SparkSession, stored_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily raise the shuffle partition count to sort `stored_bytes` of Parquet in memory.

    AQE coalesces small partitions but cannot split those of a window or a full outer join, so
    the initial partition count must be high enough.
    """
    num_partitions = math.ceil(stored_bytes / SCAN_BYTES_PER_TASK)
    return _bounded_settings(
        spark, max, {"spark.sql.shuffle.partitions": num_partitions}
    )


def open_file_per_partition(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent partition writers, which skip the sort and buffer compressed rows.

    A task that reaches `MAX_OPEN_FILES` partitions falls back to sorting its remaining rows.
    """
    settings = {"spark.sql.maxConcurrentOutputFileWriters": MAX_OPEN_FILES}
    return _bounded_settings(spark, max, settings)


@contextmanager
def _bounded_settings(
    spark: SparkSession, pick: Callable[[int, int], int], bounds: Mapping[str, int]
) -> Iterator[None]:
    """Temporarily clamp each numeric setting to `pick(current value, bound)`.

    Only changed settings are restored on exit, so overlapping contexts leave the session unchanged.
    """
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    originals = {}
    try:
        for key, bound in bounds.items():
            original = spark.conf.get(key, None)
            value = parse_bytes(original or spark.conf.get(key))
            if pick(value, bound) != value:
                originals[key] = original
                spark.conf.set(key, bound)
        yield
    finally:
        for key, original in originals.items():
            if original is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original)
