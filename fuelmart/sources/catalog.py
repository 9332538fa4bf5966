"""Register tables in the Spark catalog for SQL users and BI tools."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelmart.sources import files
from fuelmart.sources.tables import Table


def register_table(table: Table, name: str) -> DataFrame:
    """Create or refresh the external table `name` at the table's path and return its data.

    An external table with the same name at another location is dropped, leaving its files intact.
    A managed table is never dropped, as that would delete its data; Spark raises a name conflict.
    """
    spark, layout = table.spark, table.layout
    sql_args = {"name": name, "folder": files.qualify_path(spark, table.path)}
    if _get_table_location(spark, name) not in (None, sql_args["folder"]):
        spark.sql("DROP TABLE IDENTIFIER(:name)", sql_args)
    if _get_table_location(spark, name) is None:
        partition_clause = f"PARTITIONED BY (`{layout.partition_by}`)" if layout else ""
        spark.sql(
            f"CREATE TABLE IDENTIFIER(:name) ({table.schema.toDDL()}) USING parquet "
            f"{partition_clause} LOCATION :folder",
            sql_args | {"folder": unquote(sql_args["folder"])},
        )
    if layout:
        spark.sql("REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", sql_args)
    spark.catalog.refreshTable(name)
    return spark.table(name).select(*table.schema.names)


def _get_table_location(spark: SparkSession, name: str) -> str | None:
    """Return the location of the external table `name`, or None if there is no such table."""
    if (
        not spark.catalog.tableExists(name)
        or spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        return None
    details_df = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": name})
    return files.qualify_path(
        spark, details_df.filter(F.col("col_name") == "Location").first().data_type
    )
