"""Spark session setup and the shared directory used for checkpoints and scratch tables."""

import tempfile
import uuid
from collections.abc import Mapping
from urllib.parse import urlparse

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

import fuelmart

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Streaming state can exceed the executor heap, so clusters keep it on disk in RocksDB.
_CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local session with `cores` threads, or use the master set by `spark-submit`.

    If a session is already active, it is returned with its configuration unchanged.
    """
    if (active_session := SparkSession.getActiveSession()) is not None:
        return active_session
    options = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    options |= _CLUSTER_SETTINGS if cores is None else _single_machine_settings(cores)
    options |= settings or {}
    return SparkSession.builder.appName("fuelmart").config(map=options).getOrCreate()


def _single_machine_settings(cores: int) -> dict[str, str]:
    """Return local-mode settings that cut overhead and use all cores on tables of a few MB."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.icu.caseMappings.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
    }


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fuelmart-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/fuelmart/{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    shared_dir = get_shared_folder(df.sparkSession)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or urlparse(shared_dir).path not in current_dir:
        sc.setCheckpointDir(shared_dir)
    return df.checkpoint()


def enable_pickle_by_value() -> None:
    """Pickle this package's code by value so that it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(fuelmart)
