"""Definitions of the warehouse tables maintained by the load jobs."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StringType, StructField, StructType

from fuelmart.functions.dates import month_start
from fuelmart.schemas import (
    BATCH_DATE,
    AREA_GRAIN,
    CALENDAR_SCHEMA,
    CONTROL_SCHEMA,
    LEDGER_SCHEMA,
    PRODUCT,
    REJECTION_SCHEMA,
    STATE,
    WEEK,
    Grain,
)
from fuelmart.session import new_scratch_path
from fuelmart.sources.dataset import Dataset
from fuelmart.sources.tables import PartitionLayout, Table

TABLE_NAMES = (
    "archive",
    "raw",
    "staging",
    "fact",
    "control",
    "calendar",
    "quarantine",
    "ledger",
)
LOCATIONS = (*TABLE_NAMES, "reports")
PUBLISHED_TABLES = ("fact", "calendar")


@dataclass(frozen=True, eq=False)
class Warehouse:
    """The warehouse tables, each stored at `<root>/<name>` unless overridden in `locations`.

    `catalog_names` optionally maps the fact and calendar tables to catalog entries, which are
    refreshed on publish.
    """

    spark: SparkSession
    root: str
    grain: Grain = AREA_GRAIN
    locations: Mapping[str, str] = field(default_factory=dict)
    catalog_names: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        for names, allowed in (self.locations, LOCATIONS), (
            self.catalog_names,
            PUBLISHED_TABLES,
        ):
            if unknown := set(names) - set(allowed):
                raise ValueError(
                    f"unknown tables {sorted(unknown)}; choose from {allowed}"
                )

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        grain: Grain = AREA_GRAIN,
        **seed_dfs: DataFrame | None,
    ) -> "Warehouse":
        """Create a warehouse in the shared scratch directory, seeding tables from `seed_dfs`."""
        warehouse = cls(spark, new_scratch_path(spark, "warehouse"), grain)
        names = [name for name, df in seed_dfs.items() if df is not None]
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    lambda name: getattr(warehouse, name).replace(seed_dfs[name]), names
                )
            )
        return warehouse

    @classmethod
    def working_copy(cls, dataset: Dataset) -> "Warehouse":
        """Create a scratch warehouse from the dataset's snapshot, with no published tables."""
        return cls.scratch(
            dataset.spark,
            raw=dataset.raw,
            staging=dataset.staged,
            control=dataset.control,
        )

    @property
    def reports(self) -> str:
        """Directory for validation failure reports; defaults to a sibling of `root`."""
        return self.locations.get("reports", f"{self.root.rstrip('/')}-reports")

    @property
    def rejections(self) -> Table:
        """Fingerprints of rejected issues, stored with the reports because nothing was loaded."""
        return Table(self.spark, f"{self.reports}/rejected_issues", REJECTION_SCHEMA)

    @property
    def archive(self) -> Table:
        """Archive of loaded batches, partitioned by each batch's latest week."""
        schema = StructType([*self.grain.raw, StructField(BATCH_DATE, DateType())])
        return self._table("archive", schema, PartitionLayout(BATCH_DATE))

    @property
    def raw(self) -> Table:
        """Append-only table of loaded rows with all source columns; may contain duplicate keys."""
        return self._table("raw", self.grain.raw, _monthly_layout())

    @property
    def staging(self) -> Table:
        """Typed, deduplicated table with one row per key."""
        return self._table("staging", self.grain.staging, _monthly_layout())

    @property
    def fact(self) -> Table:
        """Published copy of staging, partitioned by week and sorted by state and product."""
        return self._table(
            "fact", self.grain.staging, PartitionLayout(WEEK, (STATE, PRODUCT))
        )

    @property
    def control(self) -> Table:
        """Single-row table holding the watermark (latest week loaded) and its update time."""
        return self._table("control", CONTROL_SCHEMA)

    @property
    def calendar(self) -> Table:
        """Date dimension with one row per day."""
        return self._table("calendar", CALENDAR_SCHEMA)

    @property
    def quarantine(self) -> Table:
        """Quarantined rows, with the names of the columns that failed validation."""
        schema = StructType(
            [*self.grain.raw, StructField("failed_columns", StringType())]
        )
        return self._table("quarantine", schema)

    @property
    def ledger(self) -> Table:
        """Load outcome of each received workbook."""
        return self._table("ledger", LEDGER_SCHEMA)

    def _table(
        self, name: str, schema: StructType, layout: PartitionLayout | None = None
    ) -> Table:
        path = self.locations.get(name, f"{self.root}/{name}")
        return Table(self.spark, path, schema, layout)


def _monthly_layout() -> PartitionLayout:
    """Return the partitioning shared by raw and staging, so merges read only changed months."""
    return PartitionLayout("month", (WEEK, STATE, PRODUCT), derived=month_start(WEEK))
