"""Models at the seller-order grain (one seller's part of one order), which underlies every seller measure.

An order can contain items from several sellers. Revenue is attributed per seller, while the order's delivery outcome
and review apply to all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, trunc, when

from stallhouse.functions.delivery import delivery_outcome_columns
from stallhouse.functions.numbers import MONEY, money_sum, safe_divide
from stallhouse.functions.text import composite_key
from stallhouse.models.measures import MONEY_MEASURES
from stallhouse.operators.joins import skew_join
from stallhouse.operators.rows import union_all

# The highest score that counts as a low review.
LOW_SCORE_THRESHOLD = 2

_OUTCOME_COLUMNS = ("is_delivered", "is_cancelled", "is_late", "delivery_days")


def get_distinct_order_sellers(items: DataFrame) -> DataFrame:
    """Return the distinct (order_id, seller_id) pairs, excluding null keys."""
    return items.select("order_id", "seller_id").dropna().distinct()


def aggregate_reviews_by_order(reviews: DataFrame) -> DataFrame:
    """Average the review scores per order, so join fan-out cannot inflate revenue."""
    return reviews.groupBy("order_id").agg(avg("review_score").alias("review_score"))


def partner_order_performance(
    fact_order_items: DataFrame, fact_reviews: DataFrame
) -> DataFrame:
    """Compute revenue, delivery and review measures per seller, order and customer from the stored fact tables."""
    sales = fact_order_items.groupBy("seller_id", "order_id", "customer_id").agg(
        *_sales_exprs(), *_order_state_exprs("order_date")
    )
    return _select_output_columns(
        skew_join(sales, aggregate_reviews_by_order(fact_reviews), "order_id", "left")
    )


def build_from_staging(
    items: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Build ``partner_order_performance`` from staging when the fact tables are not stored.

    Orders and reviews are combined first, so the items are joined only once.
    """
    unioned = union_all(
        [_prepare_orders(orders), reviews.select("order_id", "review_score")]
    )
    score_exprs = [
        F.sum("review_score").alias("points"),
        count("review_score").alias("scores"),
    ]
    order_states = unioned.groupBy("order_id", "customer_id").agg(
        *_order_state_and_count_exprs(), *score_exprs
    )
    order_window = Window.partitionBy("order_id")
    scored_orders = order_states.withColumn(
        "review_score",
        safe_divide(
            F.sum("points").over(order_window), F.sum("scores").over(order_window)
        ),
    )
    return _select_output_columns(
        _join_sales(scored_orders.filter("copies > 0"), items)
    )


def seller_order_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Build seller-orders directly from staging, without review columns."""
    return _join_sales(
        _prepare_orders(orders)
        .groupBy("order_id", "customer_id")
        .agg(*_order_state_and_count_exprs()),
        items,
    )


def _prepare_orders(orders: DataFrame) -> DataFrame:
    return orders.withColumns({**delivery_outcome_columns(), "copies": lit(1)})


def _order_state_and_count_exprs() -> list[Column]:
    return [F.sum("copies").alias("copies"), *_order_state_exprs("order_purchase_date")]


def _join_sales(order_states: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate items per seller-order and join them to the pre-aggregated orders.

    An order row that occurs n times would duplicate each of its items n times in the fact table. Multiplying the totals
    by n gives the same result without the join fan-out.
    """
    sales = items.groupBy("seller_id", "order_id").agg(*_sales_exprs())
    scaled_amounts = {
        name: (col(name) * col("copies")).cast(MONEY) for name in MONEY_MEASURES
    }
    scaled_measures = {
        "item_count": col("item_count") * col("copies"),
        **scaled_amounts,
    }
    return (
        skew_join(sales, order_states, "order_id")
        .withColumns(scaled_measures)
        .drop("copies")
    )


def _select_output_columns(scored_sales: DataFrame) -> DataFrame:
    """Select the output columns. ``is_low_review`` is 0 for orders without a review."""
    return scored_sales.select(
        composite_key("seller_id", "order_id").alias("partner_order_key"),
        "seller_id",
        "order_id",
        "customer_id",
        "order_date",
        "order_month",
        "order_status",
        "item_count",
        *MONEY_MEASURES,
        *_OUTCOME_COLUMNS,
        "review_score",
        when(col("review_score") <= LOW_SCORE_THRESHOLD, 1)
        .otherwise(0)
        .alias("is_low_review"),
    )


def _sales_exprs() -> list[Column]:
    """Return the sales aggregates. Items with a null price or freight value are excluded from ``customer_value``."""
    return [
        count("*").alias("item_count"),
        money_sum("price").alias("item_revenue"),
        money_sum("freight_value").alias("freight_value"),
        money_sum(col("price") + col("freight_value")).alias("customer_value"),
    ]


def _order_state_exprs(purchase_date_col: str) -> list[Column]:
    """Return aggregates that resolve conflicting order rows: the earliest date and the maximum status and outcomes."""
    max_exprs = [
        F.max(name).alias(name) for name in ("order_status", *_OUTCOME_COLUMNS)
    ]
    earliest_date = F.min(purchase_date_col)
    return [
        earliest_date.alias("order_date"),
        trunc(earliest_date, "month").alias("order_month"),
        *max_exprs,
    ]
