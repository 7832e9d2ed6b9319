"""Storage layout of the warehouse tables.

::

    <root>/raw/<source>           raw ingested rows; monthly sources are partitioned by month
    <root>/raw/load_manifest      the latest load of each table and month
    <root>/raw/order_index        the partition months of each order, maintained by refreshes
    <root>/marts/<model>          the star schema
    <root>/analytics/<model>      seller performance
    <root>/audit/<report>         results of the latest load, check and run
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructType

from stallhouse.sources.files import FileStore
from stallhouse.sources.schemas import TEXT, TIME, Source, columns
from stallhouse.sources.tables import MONTH_COLUMN, KeyedTable, Table

LOADED_AT = "_loaded_at"
MANIFEST_KEY = ("table_name", "partition_key")
MANIFEST_SCHEMA = columns(
    table_name=TEXT,
    partition_key=TEXT,
    row_count=LongType(),
    file_name=TEXT,
    file_stamp=LongType(),
    loaded_at=TIME,
)


class Warehouse:
    """A folder of Parquet tables, with one namespace per layer. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._tables: dict[str, Table] = {}

    def exists(self) -> bool:
        """Return whether the raw, marts or analytics layer exists."""
        store = FileStore(self.spark)
        return any(
            store.exists(f"{self.root}/{layer}")
            for layer in ("raw", "marts", "analytics")
        )

    def required(self) -> Warehouse:
        """Return this warehouse, or raise ``FileNotFoundError`` if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"No warehouse at {self.root}")
        return self

    def table(self, layer: str, name: str) -> Table:
        """Return the table for a model or report."""
        path = f"{self.root}/{layer}/{name}"
        if path not in self._tables:
            self._tables[path] = Table(self.spark, path)
        return self._tables[path]

    def raw_table(self, source: Source) -> Table:
        """Return a source's raw table, including the load timestamp and, for monthly sources, the partition month."""
        load_columns = columns(
            **{LOADED_AT: TIME}, **({MONTH_COLUMN: TEXT} if source.monthly else {})
        )
        return Table(
            self.spark,
            f"{self.root}/raw/{source.name}",
            StructType([*source.schema, *load_columns]),
        )

    def raw(self, source: Source) -> DataFrame:
        """Read a source's raw table without the load metadata columns."""
        return self.raw_table(source).read().select(*source.columns)

    @property
    def manifest(self) -> KeyedTable:
        """The row count, file and timestamp of the latest load per table and month. Each version is a full snapshot."""
        return KeyedTable(
            self.spark,
            f"{self.root}/raw/load_manifest",
            MANIFEST_SCHEMA,
            MANIFEST_KEY,
            max_deltas=0,
        )

    def latest_load_tag(self) -> str:
        """Return the tag that marks a table as up to date with the latest load."""
        return f"LOAD_{self.manifest.version()}"
