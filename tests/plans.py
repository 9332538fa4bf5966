"""Test helpers for inspecting query plans and temporarily overriding Spark SQL configuration."""

import io
from contextlib import contextmanager, redirect_stdout

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@contextmanager
def recorded_writes():
    """Record the physical plan and session configuration of each Parquet write in the block."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path):
        writes.append(
            (get_physical_plan(writer._df), writer._df.sparkSession.conf.getAll)
        )
        original_parquet(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_write)
        yield writes


@contextmanager
def sql_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
