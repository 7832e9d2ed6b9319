"""Index from order ID to the raw month partitions that contain the order's rows.

An order's rows usually land in a single month, but this is not guaranteed. Querying this index (eight bytes per order)
instead of the four raw tables lets a refresh prune all other partitions.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import LongType

from stallhouse.operators.joins import filter_by_keys
from stallhouse.operators.rows import union_all
from stallhouse.sources.schemas import MONTHLY_SOURCES, TEXT, columns
from stallhouse.sources.tables import MONTH_COLUMN, Table, collect_partition_months
from stallhouse.sources.warehouse import Warehouse


class OrderIndex:
    """Order ID hashes per month. Hash collisions can cause false positives, but never false negatives."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        schema = columns(order_hash=LongType(), **{MONTH_COLUMN: TEXT})
        self._table = Table(
            warehouse.spark, f"{warehouse.root}/raw/order_index", schema
        )

    def months_holding(self, orders: DataFrame) -> list[str]:
        """Return the months containing any of the given orders, rebuilding the index first if it is stale."""
        if not self._table.has_tag(self._warehouse.latest_load_tag()):
            self._table.replace(self._entries())
            self._table.tag(self._warehouse.latest_load_tag())
        order_hashes = orders.select(xxhash64("order_id").alias("order_hash"))
        return collect_partition_months(
            filter_by_keys(self._table.read(), order_hashes)
        )

    def follow_load(self, months: Collection[str]) -> None:
        """Reindex the months overwritten by a load, which must be the only load since the last lookup."""
        self._table.replace_months(self._entries(months), months)
        self._table.tag(self._warehouse.latest_load_tag())

    def _entries(self, months: Collection[str] | None = None) -> DataFrame:
        raw_dfs = (
            self._warehouse.raw_table(source).read(months) for source in MONTHLY_SOURCES
        )
        return union_all(
            df.select(xxhash64("order_id").alias("order_hash"), MONTH_COLUMN)
            for df in raw_dfs
        ).distinct()
