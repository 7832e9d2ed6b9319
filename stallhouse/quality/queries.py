"""Data quality checks and audits that run against a folder of flat exports or a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallhouse.models.catalog import Models, open_models
from stallhouse.quality import checks, profiling, reconciliation, rules, suite
from stallhouse.scratch import create_temp_folder
from stallhouse.sources.warehouse import Warehouse


def _open_models_for_analytics(spark: SparkSession, folder: str) -> Models:
    """Open the models for a job that reads all analytics tables, reusing their shared seller-orders model."""
    return open_models(spark, folder).reusing("partner_order_performance")


def check_no_negative_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with a negative value."""
    return rules.check_no_negative_payments(open_models(spark, data_dir).fact_payments)


def check_review_before_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of reviews that predate their order with the known baseline."""
    return rules.early_review_count(open_models(spark, data_dir).fact_reviews)


def check_revenue_reconciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare total item revenue between the item fact table and the seller-orders model."""
    models = open_models(spark, data_dir)
    return rules.revenue_totals(
        models.fact_order_items, models.partner_order_performance
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, duplicates and value ranges for all 47 source columns."""
    return profiling.column_profile(open_models(spark, data_dir).raw)


def reused_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review IDs shared by multiple orders in the source."""
    return profiling.reused_review_ids(open_models(spark, data_dir).stg_reviews)


def order_timeline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and out-of-order timestamps by order status."""
    models = open_models(spark, data_dir)
    return profiling.timeline_anomalies(models.stg_orders, models.stg_reviews)


def revenue_by_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where joins drop or duplicate revenue between the raw items and the scorecard."""
    return reconciliation.revenue_by_layer(_open_models_for_analytics(spark, data_dir))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that are overpaid, underpaid, unpaid, or paid with no items."""
    models = open_models(spark, data_dir)
    return reconciliation.payment_reconciliation(
        models.stg_orders, models.stg_order_items, models.stg_payments
    )
