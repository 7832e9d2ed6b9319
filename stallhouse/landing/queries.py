"""Landing jobs that read a folder of flat exports and its landing archive, and write to new temporary storage."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stallhouse.landing import backfill, consistency, preview, selection, validation
from stallhouse.landing.archive import LandingArchive, archived_records
from stallhouse.landing.extracts import scan_extracts
from stallhouse.landing.zone import LandingZone, scan_landing_zone
from stallhouse.operators.rows import empty_text_to_null
from stallhouse.scratch import materialize, create_temp_folder
from stallhouse.sources.exports import open_flat_exports
from stallhouse.sources.schemas import (
    ALL_SOURCES,
    MONTHLY_SOURCES,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    SELLERS,
    SNAPSHOT_SOURCES,
    Source,
)
from stallhouse.sources.tables import MONTH_COLUMN, Table
from stallhouse.sources.warehouse import MANIFEST_KEY, Warehouse


def create_backfilled_warehouse(
    spark: SparkSession, exports_dir: str, sources: Sequence[Source] = ALL_SOURCES
) -> Warehouse:
    """Create a temporary warehouse and backfill its raw tables from the flat exports of the given sources."""
    warehouse = Warehouse(spark, create_temp_folder(spark, "warehouse"))
    backfill.backfill_warehouse(
        warehouse, open_flat_exports(spark, exports_dir), sources
    )
    return warehouse


def _read_raw_rows(warehouse: Warehouse, source: Source) -> DataFrame:
    return (
        warehouse.raw_table(source)
        .read()
        .select(*source.columns, col(MONTH_COLUMN).alias("partition_month"))
    )


def items_by_purchase_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exported item with its partition month, which is its order's purchase month."""
    read_raw = open_flat_exports(spark, data_dir)
    items = backfill.copartition_by_parent_month(
        read_raw(ORDER_ITEMS), backfill.purchase_months(read_raw(ORDERS))
    )
    return items.withColumnRenamed(MONTH_COLUMN, "partition_month")


def landing_zone_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the exports into monthly CSV extracts and reconcile the row counts."""
    read_raw = open_flat_exports(spark, data_dir)
    landing_dir = create_temp_folder(spark, "landing")
    backfill.write_landing_zone(spark, read_raw, landing_dir)
    return backfill.partition_row_audit(spark, read_raw, landing_dir)


def landing_record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine archived records that fail schema validation and return them with their errors."""
    quarantine = Table(spark, f"{create_temp_folder(spark, 'quarantine')}/bad_records")
    return quarantine.replace(
        validation.bad_records(archived_records(spark, data_dir))
    ).drop("record_text")


def landing_scan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover, validate and read landed order files without loading them, adding the month from each file name."""
    landing_dir = create_temp_folder(spark, "landing")
    LandingArchive.open(spark, data_dir, [ORDERS]).restore(landing_dir)
    return scan_landing_zone(spark, landing_dir, ORDERS).withColumnRenamed(
        MONTH_COLUMN, "partition_month"
    )


def _scan_selected_files(spark: SparkSession, folder: str, source: Source) -> DataFrame:
    batch = LandingArchive.open(spark, folder, [source]).restore()
    return scan_extracts(spark, source, batch.extracts).withColumnRenamed(
        MONTH_COLUMN, "partition_month"
    )


def landing_scan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the selected item files with exact amounts, counts and timestamps, adding the month from each file name."""
    return _scan_selected_files(spark, data_dir, ORDER_ITEMS)


def landing_scan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the selected review files with free text preserved, adding the month from each file name."""
    return _scan_selected_files(spark, data_dir, REVIEWS)


def reload_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each re-sent month would add, remove and change in the backfilled exports."""
    read_raw = open_flat_exports(spark, data_dir)
    months = materialize(backfill.purchase_months(read_raw(ORDERS)))

    def read_stored(source: Source) -> DataFrame:
        return backfill.copartition_by_parent_month(
            empty_text_to_null(read_raw(source)), months
        )

    batch = LandingArchive.open(spark, data_dir, MONTHLY_SOURCES).restore()
    return preview.build_change_report(spark, read_stored, batch.extracts)
