"""Query entry points for the models and executive reports. Each reads a flat export directory or a warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit

from stallhouse.models import marts, partner_orders, reports, segments
from stallhouse.models.catalog import get_model_table, open_models
from stallhouse.scratch import create_temp_folder
from stallhouse.sources.warehouse import Warehouse


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with a non-null ID, standardized timestamp column names and the purchase date."""
    return open_models(spark, data_dir).stg_orders


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items with non-null order and product IDs."""
    return open_models(spark, data_dir).stg_order_items


def stg_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with a non-null order ID, filling null payment types with ``unknown``."""
    return open_models(spark, data_dir).stg_payments


def stg_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews with their composite key and trimmed comments."""
    return open_models(spark, data_dir).stg_reviews


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with a non-null ID, converting the state to upper case."""
    return open_models(spark, data_dir).stg_customers


def stg_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sellers with a non-null ID, converting the state to upper case."""
    return open_models(spark, data_dir).stg_sellers


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with a non-null ID, including the translated category name."""
    return open_models(spark, data_dir).stg_products


def stg_category_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup table of product category translations."""
    return open_models(spark, data_dir).stg_category_translation


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension."""
    return open_models(spark, data_dir).dim_customers


def dim_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller dimension."""
    return open_models(spark, data_dir).dim_sellers


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension, with English category names."""
    return open_models(spark, data_dir).dim_products


def order_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with daily order row counts, extended by whole years to cover every purchase."""
    orders = open_models(spark, data_dir).stg_orders.select(
        col("order_purchase_date").alias("date_day")
    )
    [(min_date, max_date)] = orders.agg(
        least(F.min("date_day"), lit(marts.CALENDAR_START)),
        greatest(F.max("date_day"), lit(marts.CALENDAR_END)),
    ).collect()
    calendar = marts.dim_date(
        spark, date(min_date.year, 1, 1), date(max_date.year, 12, 31)
    )
    daily_counts = orders.groupBy("date_day").agg(count("*").alias("order_rows"))
    return calendar.join(daily_counts, "date_day", "left").fillna(0, "order_rows")


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit sold, with its order's customer, dates and delivery outcome."""
    return open_models(spark, data_dir).fact_order_items


def fact_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment, with its order's customer and date."""
    return open_models(spark, data_dir).fact_payments


def fact_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review, with its order's customer and date."""
    return open_models(spark, data_dir).fact_reviews


def item_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item facts with category, weight, seller and customer states and unique customer ID for drill-downs."""
    return open_models(spark, data_dir).item_details


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with item, payment and review aggregates and customer attributes."""
    return open_models(spark, data_dir).order_summary


def reviews_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean review score for each staged order.

    Duplicate order rows would fan out all of an order's reviews equally, so joining on distinct IDs gives the same mean.
    """
    models = open_models(spark, data_dir)
    scores = partner_orders.aggregate_reviews_by_order(models.stg_reviews)
    return scores.join(models.stg_orders.select("order_id").distinct(), "order_id")


def partner_order_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, delivery and review metrics per seller and order."""
    return open_models(spark, data_dir).partner_order_performance


def partner_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's sales, service rates and growth per active month."""
    return open_models(spark, data_dir).partner_monthly_performance


def portfolio_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five exact quantiles used to benchmark sellers."""
    return segments.portfolio_benchmarks(open_models(spark, data_dir).seller_lifetimes)


def partner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's lifetime metrics and segment."""
    return open_models(spark, data_dir).partner_scorecard


def partner_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single-row portfolio summary. It is persisted once so the KPI cards never recompute it."""
    models = open_models(spark, data_dir)
    if "partner_kpi_summary" in models.stored:
        return reports.executive_kpi_cards(models.warehouse)
    warehouse = Warehouse(spark, create_temp_folder(spark, "kpi"))
    summary = models.reusing("partner_order_performance").partner_kpi_summary
    get_model_table(warehouse, "partner_kpi_summary").replace(summary)
    return reports.executive_kpi_cards(warehouse)


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue share of the top 10% of sellers."""
    return reports.revenue_concentration(open_models(spark, data_dir).seller_lifetimes)


def delivery_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare review scores for late and on-time deliveries."""
    return reports.delivery_experience(
        open_models(spark, data_dir).partner_order_performance
    )


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seller counts, revenue and service metrics per segment."""
    return reports.segment_distribution(open_models(spark, data_dir).partner_scorecard)


def monthly_portfolio_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return portfolio order volume, revenue, cancellation and late delivery rates and review score by month."""
    return reports.monthly_portfolio_trend(
        open_models(spark, data_dir).partner_monthly_performance
    )
