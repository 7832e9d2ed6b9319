"""Staging models: one cleaned view per source.

Staging casts columns, standardizes their names and drops rows with null IDs. It never deduplicates rows or corrects
invalid values, so the data quality checks can still detect them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, upper

from stallhouse.functions.text import composite_key, trim_to_null
from stallhouse.operators.joins import skew_join
from stallhouse.sources import schemas
from stallhouse.sources.schemas import Source, conform_to_schema

# Placeholder for a missing payment type, category or state.
UNKNOWN = "unknown"


def _conform_and_drop_null_ids(
    raw_df: DataFrame, source: Source, *id_columns: str
) -> DataFrame:
    """Conform to the source schema and drop rows where any of ``id_columns`` is null."""
    conformed = conform_to_schema(raw_df.select(*source.columns), source.schema)
    return conformed.filter(" AND ".join(f"{name} IS NOT NULL" for name in id_columns))


def stg_orders(raw_df: DataFrame) -> DataFrame:
    """Stage orders with a non-null ID, renaming timestamps to end in ``_at`` and adding the purchase date."""
    renamed = _conform_and_drop_null_ids(
        raw_df, schemas.ORDERS, "order_id"
    ).withColumnsRenamed(
        {
            "order_purchase_timestamp": "order_purchase_at",
            "order_delivered_carrier_date": "order_delivered_carrier_at",
            "order_delivered_customer_date": "order_delivered_customer_at",
            "order_estimated_delivery_date": "order_estimated_delivery_at",
        }
    )
    return renamed.withColumn(
        "order_purchase_date", col("order_purchase_at").cast("date")
    )


def stg_order_items(raw_df: DataFrame) -> DataFrame:
    """Stage items with non-null order and product IDs. Rows with a null seller or price are kept."""
    items = _conform_and_drop_null_ids(
        raw_df, schemas.ORDER_ITEMS, "order_id", "product_id"
    )
    return items.withColumnRenamed("shipping_limit_date", "shipping_limit_at")


def stg_payments(raw_df: DataFrame) -> DataFrame:
    """Stage payments with a non-null order ID, filling null types with ``unknown``. Negative values are kept."""
    return _conform_and_drop_null_ids(raw_df, schemas.PAYMENTS, "order_id").fillna(
        UNKNOWN, "payment_type"
    )


def stg_reviews(raw_df: DataFrame) -> DataFrame:
    """Stage reviews with trimmed comments, keyed by review and order because the source reuses review IDs."""
    reviews = _conform_and_drop_null_ids(
        raw_df, schemas.REVIEWS, "review_id", "order_id"
    )
    return (
        reviews.select(composite_key("review_id", "order_id").alias("review_key"), "*")
        .withColumns(
            {
                name: trim_to_null(name)
                for name in ("review_comment_title", "review_comment_message")
            }
        )
        .withColumnsRenamed(
            {
                "review_creation_date": "review_creation_at",
                "review_answer_timestamp": "review_answered_at",
            }
        )
    )


def stg_customers(raw_df: DataFrame) -> DataFrame:
    """Stage customers with a non-null ID, converting the state to upper case."""
    return _conform_and_drop_null_ids(
        raw_df, schemas.CUSTOMERS, "customer_id"
    ).withColumn("customer_state", upper("customer_state"))


def stg_sellers(raw_df: DataFrame) -> DataFrame:
    """Stage sellers with a non-null ID, converting the state to upper case."""
    return _conform_and_drop_null_ids(raw_df, schemas.SELLERS, "seller_id").withColumn(
        "seller_state", upper("seller_state")
    )


def stg_category_translation(raw_df: DataFrame) -> DataFrame:
    """Stage translations with a non-null source category name."""
    return _conform_and_drop_null_ids(
        raw_df, schemas.CATEGORY_TRANSLATION, "product_category_name"
    )


def stg_products(raw_df: DataFrame, translations: DataFrame) -> DataFrame:
    """Stage products with a non-null ID, including weight, dimensions and both category names.

    Null names are filled with ``unknown`` after the join, so a product without a category never matches a translation.
    """
    category_columns = ["product_category_name", "product_category_name_english"]
    size_columns = [
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ]
    translated = skew_join(
        _conform_and_drop_null_ids(raw_df, schemas.PRODUCTS, "product_id"),
        translations,
        category_columns[0],
        "left",
    )
    return translated.select("product_id", *category_columns, *size_columns).fillna(
        UNKNOWN, category_columns
    )
