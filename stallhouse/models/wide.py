"""Denormalized views of the star schema at item or order grain. Duplicate dimension keys never cause join fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct

from stallhouse.functions.delivery import delivery_outcome_columns
from stallhouse.functions.numbers import money_sum, zero_if_null
from stallhouse.models.partner_orders import aggregate_reviews_by_order
from stallhouse.models.staging import UNKNOWN
from stallhouse.operators.joins import lookup_attributes

# Sort keys for selecting an order's latest lifecycle state, highest priority first. Nulls sort lowest.
ORDER_PROGRESS_COLUMNS = (
    "order_delivered_customer_at",
    "order_delivered_carrier_at",
    "order_approved_at",
    "order_purchase_at",
    "order_estimated_delivery_at",
    "order_status",
    "customer_id",
)


def with_product(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product's English ``category`` (``unknown`` if missing) and its weight."""
    renamed = products.withColumnRenamed("product_category_name_english", "category")
    return lookup_attributes(
        df, renamed, "product_id", "category", "product_weight_g"
    ).fillna(UNKNOWN, "category")


def with_seller_state(df: DataFrame, sellers: DataFrame) -> DataFrame:
    """Add the seller's state, defaulting to ``unknown``."""
    return lookup_attributes(df, sellers, "seller_id", "seller_state").fillna(
        UNKNOWN, "seller_state"
    )


def with_buyer(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``customer_unique_id`` and ``customer_state``, leaving missing values null."""
    return lookup_attributes(
        df, customers, "customer_id", "customer_unique_id", "customer_state"
    )


def with_customer_state(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``customer_unique_id`` and ``customer_state``, defaulting the state to ``unknown``."""
    return with_buyer(df, customers).fillna(UNKNOWN, "customer_state")


def item_details(
    items: DataFrame, products: DataFrame, sellers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Enrich the item fact table with dimension attributes for drill-downs, preserving its row count."""
    return with_customer_state(
        with_seller_state(with_product(items, products), sellers), customers
    ).select(
        "order_item_key",
        "order_id",
        "product_id",
        "seller_id",
        "customer_id",
        "order_date",
        "is_delivered",
        "is_cancelled",
        "is_late",
        "delivery_days",
        "price",
        "freight_value",
        "category",
        "product_weight_g",
        "seller_state",
        "customer_state",
        "customer_unique_id",
    )


def current_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate orders to their latest lifecycle state and add the delivery outcome.

    One whole row is selected per order, so values from different rows are never mixed.
    """
    latest = (
        orders.groupBy("order_id")
        .agg(F.max(struct(*ORDER_PROGRESS_COLUMNS)).alias("row"))
        .select("order_id", "row.*")
    )
    latest_with_date = latest.withColumn(
        "order_purchase_date", col("order_purchase_at").cast("date")
    )
    return latest_with_date.withColumns(delivery_outcome_columns())


def _join_order_totals(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join per-order totals, filling nulls with 0.

    Both sides are unique on ``order_id`` and already partitioned by it, so the join has no skew and needs no shuffle.
    """
    zero_filled_columns = {
        name: zero_if_null(name) for name in totals.columns if name != "order_id"
    }
    return orders.join(totals, "order_id", "left").withColumns(zero_filled_columns)


def with_item_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add item and seller counts, revenue and freight to the ``current_orders`` output, defaulting to 0."""
    totals = items.groupBy("order_id").agg(
        count("*").alias("item_count"),
        count_distinct("seller_id").alias("seller_count"),
        money_sum("price").alias("item_revenue"),
        money_sum("freight_value").alias("freight_value"),
    )
    return _join_order_totals(orders, totals)


def with_payment_totals(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add the payment count and total value to the ``current_orders`` output, defaulting to 0."""
    totals = payments.groupBy("order_id").agg(
        count("*").alias("payment_count"),
        money_sum("payment_value").alias("payment_value"),
    )
    return _join_order_totals(orders, totals)


def with_review_score(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add the mean review score to the ``current_orders`` output. Orders without reviews get null."""
    return orders.join(aggregate_reviews_by_order(reviews), "order_id", "left")


def order_summary(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Build one row per marketplace order. Items, payments and reviews are pre-aggregated to avoid double counting."""
    orders_with_totals = with_payment_totals(
        with_item_totals(current_orders(orders), items), payments
    )
    return with_buyer(with_review_score(orders_with_totals, reviews), customers).select(
        "order_id",
        "customer_id",
        "customer_unique_id",
        "customer_state",
        "order_status",
        "order_purchase_at",
        "order_approved_at",
        "order_delivered_carrier_at",
        "order_delivered_customer_at",
        "order_estimated_delivery_at",
        "is_cancelled",
        "is_late",
        "delivery_days",
        "item_count",
        "seller_count",
        "item_revenue",
        "freight_value",
        "payment_count",
        "payment_value",
        "review_score",
    )
