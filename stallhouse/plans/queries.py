"""Warehouse jobs that each read a folder of flat exports and write to a new temporary warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stallhouse.landing.archive import LandingArchive
from stallhouse.landing.backfill import write_landing_zone
from stallhouse.landing.extracts import LandingBatch, scan_extracts
from stallhouse.landing.queries import create_backfilled_warehouse
from stallhouse.models.catalog import Models, get_model_table
from stallhouse.operators.rows import create_local_df
from stallhouse.plans import incremental, seller_history
from stallhouse.scratch import create_temp_folder
from stallhouse.sources.exports import open_flat_exports
from stallhouse.sources.schemas import ORDER_ITEMS, ORDERS, REVIEWS, SELLERS, Source
from stallhouse.sources.warehouse import Warehouse

_RUNS_SCHEMA = """
    run_name string, export_name string, status string, malformed_files long, row_count long, item_revenue decimal(20,2)
"""


def _create_temp_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_temp_folder(spark, "warehouse"))


def seller_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the seller history from the export, merge the newly landed snapshot, and return all versions."""
    warehouse = _create_temp_warehouse(spark)
    seller_history.merge_snapshot(
        warehouse, open_flat_exports(spark, data_dir)(SELLERS), as_of=None
    )
    batch = LandingArchive.open(spark, data_dir, [SELLERS]).restore()
    for extract in batch.extracts:
        landed_at = (
            batch.verdicts.filter(col("file_name") == extract.file_name)
            .first()
            .landed_at
        )
        seller_history.merge_snapshot(
            warehouse, scan_extracts(spark, SELLERS, [extract]), landed_at
        )
    return seller_history.get_history_table(warehouse).read()
