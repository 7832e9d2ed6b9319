"""Backfill: split flat exports into the monthly extracts that the source systems would have sent.

Items, payments and reviews have no landing date of their own, so they are partitioned by their order's purchase month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from stallhouse.concurrency import run_concurrently
from stallhouse.functions.dates import month_label
from stallhouse.functions.numbers import zero_if_null
from stallhouse.landing.extracts import landed_file_name
from stallhouse.landing.load import load_time, partition_replace_load, seed_full_refresh
from stallhouse.landing.manifest import counted_parts, load_manifest_upsert
from stallhouse.landing.selection import SNAPSHOT_PARTITION
from stallhouse.landing.zone import LandingZone
from stallhouse.operators.joins import skew_join
from stallhouse.operators.rows import empty_text_to_null, union_all
from stallhouse.scratch import materialize
from stallhouse.sources.csv_files import scan_csv, csv_writer
from stallhouse.sources.csv_records import FILE_PATH_COLUMN
from stallhouse.sources.exports import RawTables
from stallhouse.sources.schemas import ALL_SOURCES, MONTHLY_SOURCES, ORDERS, Source
from stallhouse.sources.tables import MONTH_COLUMN
from stallhouse.sources.warehouse import Warehouse

MISMATCH = "MISMATCH"


def purchase_months(orders: DataFrame) -> DataFrame:
    """Return the latest purchase month per order ID, skipping rows without an ID or a purchase timestamp."""
    valid_orders = orders.filter(
        (col("order_id") != "") & col("order_purchase_timestamp").isNotNull()
    )
    latest_purchases = valid_orders.groupBy("order_id").agg(
        F.max("order_purchase_timestamp").alias("purchased_at")
    )
    return latest_purchases.select(
        "order_id", month_label("purchased_at").alias(MONTH_COLUMN)
    )


def copartition_by_parent_month(df: DataFrame, months: DataFrame) -> DataFrame:
    """Join each row to its order's month. Unmatched rows are dropped, and no row is duplicated."""
    return skew_join(df, months, "order_id").select(*df.columns, MONTH_COLUMN)


def write_landing_zone(
    spark: SparkSession, read_raw: RawTables, landing_dir: str
) -> LandingZone:
    """Write all eight sources as CSV extracts under ``landing_dir``, overwriting any earlier backfill."""
    months = materialize(purchase_months(read_raw(ORDERS)))

    def write_source(source: Source) -> None:
        if not source.monthly:
            csv_writer(read_raw(source)).save(
                f"{landing_dir}/snapshots/{source.name}.csv"
            )
            return
        file_name = concat(lit(f"{source.name}_"), MONTH_COLUMN, lit(".csv"))
        with_file_name = (
            copartition_by_parent_month(read_raw(source), months)
            .withColumn("file_name", file_name)
            .drop(MONTH_COLUMN)
        )
        # Each join task writes its own part file for every month, which avoids a second shuffle.
        csv_writer(with_file_name).partitionBy("file_name").save(
            f"{landing_dir}/{source.name}"
        )

    run_concurrently(spark, ALL_SOURCES, write_source)
    return LandingZone(spark, landing_dir)


def partition_row_audit(
    spark: SparkSession, read_raw: RawTables, landing_dir: str
) -> DataFrame:
    """Reconcile source, written and unmatched (no order month) row counts for each monthly source.

    The three counts are computed independently. The status is OK only if the written and source counts match.
    """

    def read_source_keys(source: Source) -> DataFrame:
        return read_raw(source).select(lit(source.name).alias("table_name"), "order_id")

    def count_written_rows(source: Source) -> DataFrame:
        file_row_counts = (
            scan_csv(spark, [f"{landing_dir}/{source.name}"], source.schema)
            .groupBy(FILE_PATH_COLUMN)
            .count()
        )
        return file_row_counts.agg(
            lit(source.name).alias("table_name"),
            F.sum("count").alias("written_rows"),
            count_distinct(landed_file_name(col(FILE_PATH_COLUMN))).alias(
                "partition_count"
            ),
        )

    with_months = skew_join(
        union_all(map(read_source_keys, MONTHLY_SOURCES)),
        purchase_months(read_raw(ORDERS)),
        "order_id",
        "left",
    )
    source_counts = with_months.groupBy("table_name").agg(
        count("*").alias("source_rows"),
        count_if(col(MONTH_COLUMN).isNull()).alias("unmatched_rows"),
    )
    count_columns = ("source_rows", "written_rows", "unmatched_rows", "partition_count")
    return (
        union_all([source_counts, *map(count_written_rows, MONTHLY_SOURCES)])
        .groupBy("table_name")
        .agg(*[zero_if_null(F.sum(name)).alias(name) for name in count_columns])
        .withColumn(
            "status",
            when(col("written_rows") == col("source_rows"), "OK").otherwise(MISMATCH),
        )
    )


def backfill_warehouse(
    warehouse: Warehouse, read_raw: RawTables, sources: Sequence[Source] = ALL_SOURCES
) -> None:
    """Populate a new warehouse as if a landing zone had been written and loaded, but without the CSV round trip."""
    if warehouse.manifest.version() is not None:
        raise FileExistsError(
            f"{warehouse.root} has been loaded before; land the exports and load them instead"
        )
    months = (
        materialize(purchase_months(read_raw(ORDERS)))
        if any(source.monthly for source in sources)
        else None
    )
    loaded_at = load_time()

    def load_source(source: Source) -> list[str]:
        df = empty_text_to_null(read_raw(source))
        if not source.monthly:
            seed_full_refresh(warehouse, source, df, loaded_at)
            return [SNAPSHOT_PARTITION]
        partition_replace_load(
            warehouse, source, copartition_by_parent_month(df, months), (), loaded_at
        )
        return warehouse.raw_table(source).months()

    load_manifest_upsert(
        warehouse,
        counted_parts(
            warehouse, run_concurrently(warehouse.spark, sources, load_source)
        ),
        loaded_at,
    )
