"""Reconciliation of revenue across warehouse layers, and of billed amounts against payments."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from stallhouse.functions.numbers import MONEY, money_sum, zero_if_null
from stallhouse.models.catalog import Models
from stallhouse.operators.rows import create_local_df, union_all
from stallhouse.sources.schemas import ORDER_ITEMS

PAYMENT_TOLERANCE = Decimal("0.01")


def _count_join_fanout(
    parent: DataFrame, revenue_col: str, key: str, lookup: DataFrame
) -> DataFrame:
    """Return the parent's revenue per join key, and that key's fan-out in an inner join with ``lookup``."""
    amounts = parent.select(key, col(revenue_col).alias("revenue"))
    matches = lookup.select(key, lit(1).alias("match"))
    unioned = union_all([amounts, matches])
    return (
        unioned.groupBy(key)
        .agg(F.sum("revenue").alias("parent_revenue"), count("match").alias("uses"))
        .drop(key)
    )


def revenue_by_layer(models: Models) -> DataFrame:
    """Return each model's item count and revenue, and how much upstream revenue it dropped or duplicated.

    Totals come from the model itself; dropped and duplicated revenue are derived from its parent and the joined table.
    """
    raw_items = models.raw(ORDER_ITEMS)
    orders = models.partner_order_performance
    is_staged = col("order_id").isNotNull() & col("product_id").isNotNull()
    seller_fanout = _count_join_fanout(
        orders, "item_revenue", "seller_id", models.dim_sellers
    )
    fanouts = {
        "stg_order_items": raw_items.select(
            col("price").alias("parent_revenue"), is_staged.cast("long").alias("uses")
        ),
        "fact_order_items": _count_join_fanout(
            models.stg_order_items, "price", "order_id", models.stg_orders
        ),
        "partner_monthly_performance": seller_fanout,
        "partner_scorecard": seller_fanout,
    }
    item_models = {
        "raw_order_items": raw_items,
        "stg_order_items": models.stg_order_items,
        "fact_order_items": models.fact_order_items,
    }
    agg_models = (
        "partner_order_performance",
        "partner_monthly_performance",
        "partner_scorecard",
        "partner_kpi_summary",
    )
    measures = {
        **{
            name: items.selectExpr("1L AS item_count", "price AS item_revenue")
            for name, items in item_models.items()
        },
        **{
            name: models[name].select("item_count", "item_revenue")
            for name in agg_models
        },
    }

    model_names = create_local_df(
        models.spark, [(name,) for name in measures], "model string"
    )
    labelled_dfs = [
        df.withColumn("model", lit(name))
        for name, df in (*measures.items(), *fanouts.items())
    ]
    revenue = col("parent_revenue")
    fanout = col("uses")
    return (
        union_all([model_names, *labelled_dfs])
        .groupBy("model")
        .agg(
            zero_if_null(F.sum("item_count")).alias("item_count"),
            zero_if_null(money_sum("item_revenue")).alias("item_revenue"),
            zero_if_null(money_sum(when(fanout == 0, revenue))).alias(
                "dropped_revenue"
            ),
            zero_if_null(money_sum(when(fanout > 1, revenue * (fanout - 1)))).alias(
                "multiplied_revenue"
            ),
        )
    )


def payment_reconciliation(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    tolerance: Decimal = PAYMENT_TOLERANCE,
) -> DataFrame:
    """Return orders whose payments differ from price plus freight, with voucher totals and payment counts for context.

    The three tables are unioned and aggregated per order in a single shuffle, which avoids join fan-out.
    """
    voucher = when(col("payment_type") == "voucher", col("payment_value"))
    unioned = union_all(
        [
            orders.select("order_id", lit(1).alias("order_row")),
            items.select(
                "order_id", lit(1).alias("item_row"), "price", "freight_value"
            ),
            payments.select(
                "order_id",
                lit(1).alias("payment_row"),
                "payment_value",
                voucher.alias("voucher"),
            ),
        ]
    )
    totals = unioned.groupBy("order_id").agg(
        (count("order_row") > 0).alias("order_known"),
        money_sum(zero_if_null("price") + zero_if_null("freight_value")).alias(
            "billed"
        ),
        zero_if_null(money_sum("payment_value")).alias("paid"),
        zero_if_null(money_sum("voucher")).alias("voucher_value"),
        count("payment_row").alias("payment_count"),
        count("item_row").alias("item_count"),
    )
    difference = (col("paid") - col("billed")).cast(MONEY)
    finding = (
        when(col("item_count") + col("payment_count") == 0, None)
        .when(col("item_count") == 0, "no_items")
        .when(col("payment_count") == 0, "no_payments")
        .when(difference > tolerance, "overpaid")
        .when(difference < -tolerance, "underpaid")
    )
    classified = totals.withColumns({"difference": difference, "finding": finding})
    return classified.filter(col("finding").isNotNull()).drop("item_count")
