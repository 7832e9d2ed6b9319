"""The star schema: four dimension tables and three fact tables.

Each fact table inner-joins a child table to orders on ``order_id``. Orphan rows are dropped and duplicate keys cause
join fan-out; the data quality checks report both.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofmonth,
    dayofweek,
    lit,
    month,
    weekday,
    year,
)

from stallhouse.functions.delivery import delivery_outcome_columns
from stallhouse.functions.text import composite_key
from stallhouse.operators.joins import skew_join
from stallhouse.sources import schemas

# The first and last day of the calendar dimension.
CALENDAR_START = date(2016, 1, 1)
CALENDAR_END = date(2018, 12, 31)


def dim_customers(customers: DataFrame) -> DataFrame:
    """Build the customer dimension. ``customer_id`` is issued per order; the unique id identifies the person."""
    return customers.select(*schemas.CUSTOMERS.columns)


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """Build the seller dimension with each seller's current address."""
    return sellers.select(*schemas.SELLERS.columns)


def dim_products(products: DataFrame) -> DataFrame:
    """Build the product dimension with category and size attributes."""
    return products.select(
        *[name for name in products.columns if name.startswith("product_")]
    )


def dim_date(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Return one row per day from ``start`` to ``end`` inclusive. ``day_of_week`` is 0 for Sunday."""
    offsets = spark.range(0, (end - start).days + 1, numPartitions=1)
    days = offsets.select(date_add(lit(start), col("id").cast("int")).alias("date_day"))
    return days.withColumns(
        {
            "year": year("date_day").cast("long"),
            "month": month("date_day").cast("long"),
            "day": dayofmonth("date_day").cast("long"),
            "day_of_week": dayofweek("date_day").cast("long") - 1,
            "month_name": date_format("date_day", "MMMM"),
            "day_name": date_format("date_day", "EEEE"),
            "is_weekend": weekday("date_day") >= 5,
        }
    )


def _join_orders(child_df: DataFrame, orders: DataFrame) -> DataFrame:
    return skew_join(
        child_df,
        orders.withColumnRenamed("order_purchase_date", "order_date"),
        "order_id",
    )


def fact_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Join each unit sold to its order's customer, dates and delivery outcome."""
    outcome_columns = delivery_outcome_columns()
    return _join_orders(items, orders.withColumns(outcome_columns)).select(
        composite_key("order_id", "order_item_id").alias("order_item_key"),
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "customer_id",
        "order_date",
        "order_purchase_at",
        "order_status",
        "order_delivered_customer_at",
        "order_estimated_delivery_at",
        *outcome_columns,
        "price",
        "freight_value",
    )


def fact_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Join each payment to its order's customer and date."""
    key = composite_key("order_id", "payment_sequential").alias("payment_key")
    detail_columns = [name for name in payments.columns if name != "order_id"]
    return _join_orders(payments, orders).select(
        key, "order_id", "customer_id", "order_date", *detail_columns
    )


def fact_reviews(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Join each review to its order's customer and date."""
    key_columns = ["review_key", "review_id", "order_id"]
    detail_columns = [name for name in reviews.columns if name not in key_columns]
    return _join_orders(reviews, orders).select(
        *key_columns, "customer_id", "order_date", *detail_columns
    )
