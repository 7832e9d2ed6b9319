"""Referential integrity checks across the four monthly sources.

The sources land in separate files, so a re-sent month of orders can orphan items, payments and reviews, or one source
can lag behind. Joins in the models silently drop such rows, so checks on the models cannot detect them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    struct,
    when,
)

from stallhouse.functions.numbers import zero_if_null
from stallhouse.landing.backfill import purchase_months
from stallhouse.operators.rows import union_all
from stallhouse.sources.schemas import MONTHLY_SOURCES, ORDERS
from stallhouse.sources.tables import MONTH_COLUMN
from stallhouse.sources.warehouse import MANIFEST_KEY, Warehouse

_COUNTS = (
    "row_count",
    "orphan_rows",
    "misfiled_rows",
    "expected_orders",
    "uncovered_orders",
)


def check_month_consistency(warehouse: Warehouse) -> DataFrame:
    """Report consistency per monthly source, for every month that any of them has in the manifest. Read-only.

    ``status`` is missing, empty or loaded. ``orphan_rows`` counts stored rows that match no order with a purchase
    timestamp, and ``misfiled_rows`` those whose order's latest purchase timestamp falls in another month.
    ``uncovered_orders`` counts the month's expected orders that have no row in any partition of the source.
    """
    source_names = [source.name for source in MONTHLY_SOURCES]
    source_rows = union_all(
        warehouse.raw_table(source)
        .read()
        .select("order_id", lit(source.name).alias("table_name"), MONTH_COLUMN)
        for source in MONTHLY_SOURCES
    )
    # Pre-aggregate so that each order has at most one entry per source and month, regardless of its row count.
    order_partitions = (
        source_rows.withColumnRenamed(MONTH_COLUMN, "partition_key")
        .groupBy("order_id", *MANIFEST_KEY)
        .count()
    )
    orders = order_partitions.groupBy("order_id").agg(
        collect_list(struct(*MANIFEST_KEY, "count")).alias("places")
    )
    orders = orders.join(purchase_months(warehouse.raw(ORDERS)), "order_id", "left")
    check_results = orders.withColumn("sources", lit(source_names)).selectExpr(
        f"""inline(concat(
            transform(places, place -> struct(
                place.table_name, place.partition_key, place.count AS row_count,
                IF({MONTH_COLUMN} IS NULL, place.count, 0) AS orphan_rows,
                IF({MONTH_COLUMN} != place.partition_key, place.count, 0) AS misfiled_rows,
                0 AS expected_orders, 0 AS uncovered_orders)),
            transform(sources, source -> struct(
                source AS table_name, {MONTH_COLUMN} AS partition_key, 0L AS row_count, 0L AS orphan_rows, 0L AS misfiled_rows,
                1 AS expected_orders, INT(NOT array_contains(places.table_name, source)) AS uncovered_orders))))"""
    )

    manifest_entries = warehouse.manifest.read().filter(
        col("table_name").isin(source_names)
    )
    months = manifest_entries.groupBy("partition_key").agg(
        collect_set("table_name").alias("recorded")
    )
    expected_partitions = months.withColumn("table_name", explode(lit(source_names)))
    totals = check_results.groupBy(*MANIFEST_KEY).agg(
        *[F.sum(name).alias(name) for name in _COUNTS]
    )
    is_missing = ~array_contains("recorded", col("table_name"))
    status = (
        when(is_missing, "missing")
        .when(col("row_count") > 0, "loaded")
        .otherwise("empty")
    )
    return expected_partitions.join(totals, list(MANIFEST_KEY), "left").select(
        *MANIFEST_KEY,
        status.alias("status"),
        *[zero_if_null(name).alias(name) for name in _COUNTS],
    )
