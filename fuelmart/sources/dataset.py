"""A read-only directory of input tables, each a Parquet file or directory `<name>.parquet`."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelmart.config import LoadConfig
from fuelmart.schemas import (
    CONTROL_SCHEMA,
    FEED_SCHEMA,
    PRODUCT,
    RECEIVED,
    REGION,
    STAGING_SCHEMA,
    STATE,
    UNIT,
    WORKBOOK,
)
from fuelmart.session import checkpoint, new_scratch_path
from fuelmart.sources import files
from fuelmart.sources.landing import export_workbooks, read_landing_files
from fuelmart.sources.workbooks import decode_sheets, report_unreadable

# Allowed values are inlined as filter literals, so the lookup tables must stay small.
MAX_ALLOWED_VALUES = 10_000

SCHEMAS = {
    "price_workbooks": (
        f"{WORKBOOK} long, file_name string, {RECEIVED} timestamp_ntz, file_bytes binary"
    ),
    "price_feed": FEED_SCHEMA,
    "raw_prices": FEED_SCHEMA,
    "staged_prices": STAGING_SCHEMA,
    "load_control": CONTROL_SCHEMA,
    "fuel_states": f"{STATE} string, {REGION} string",
    "fuel_products": f"{PRODUCT} string, {UNIT} string, station_fuel boolean",
}


@dataclass(frozen=True)
class Dataset:
    """Source data awaiting ingestion, plus a snapshot of the target tables."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files."""
        return self.spark.read.parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream. The glob braces let Spark accept a single file as a source."""
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return self.spark.readStream.schema(SCHEMAS[name]).parquet(pattern)

    def unpack_workbooks(self) -> str:
        """Export the stored workbooks to a new landing directory and return its path."""
        landing_dir = new_scratch_path(self.spark, "landing")
        export_workbooks(self.workbooks, landing_dir)
        return landing_dir

    def sheets(self) -> DataFrame:
        """Decode and checkpoint workbooks from a landing directory, reporting unreadable files."""
        sheets_df = checkpoint(
            decode_sheets(read_landing_files(self.spark, self.unpack_workbooks()))
        )
        report_unreadable(sheets_df)
        return sheets_df

    @property
    def workbooks(self) -> DataFrame:
        """The published spreadsheet files, one row per file."""
        return self.table("price_workbooks")

    @property
    def feed(self) -> DataFrame:
        """The weekly issues as delivered, before cleaning and validation."""
        return self.table("price_feed")

    @property
    def raw(self) -> DataFrame:
        """All rows loaded so far, including duplicates."""
        return self.table("raw_prices")

    @property
    def staged(self) -> DataFrame:
        """The typed prices, one row per key. Analyses use this as the fact table."""
        return self.table("staged_prices")

    @property
    def states(self) -> DataFrame:
        """The valid states and their regions."""
        return self.table("fuel_states")

    @property
    def control(self) -> DataFrame | None:
        """The control table recording where the last load ended, or None if it does not exist."""
        table_exists = files.exists(self.spark, self.path("load_control"))
        return self.table("load_control") if table_exists else None

    @cached_property
    def config(self) -> LoadConfig:
        """A load configuration with this dataset's states and station fuels."""
        states_df = self.states.select(F.lit(STATE), STATE)
        fuels_df = (
            self.table("fuel_products")
            .filter("station_fuel")
            .select(F.lit(PRODUCT), PRODUCT)
        )
        lookup_df = states_df.union(fuels_df).toDF("column", "value")
        allowed_values = lookup_df.orderBy("value").take(MAX_ALLOWED_VALUES + 1)
        if len(allowed_values) > MAX_ALLOWED_VALUES:
            raise ValueError(
                f"the lookup tables list more than {MAX_ALLOWED_VALUES} values"
            )
        return LoadConfig(
            states=tuple(value for column, value in allowed_values if column == STATE),
            products=tuple(
                value for column, value in allowed_values if column == PRODUCT
            ),
        )
