"""Streaming transformations.

Corrections can arrive months late, so there are no watermarks and late rows are never dropped. Results are independent
of arrival order and batch boundaries. The trade-off is that state grows with the number of keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from stallhouse.functions.dates import month_start, week_start, week_offset_dates
from stallhouse.functions.delivery import delivery_outcome_columns
from stallhouse.functions.numbers import money_sum, safe_divide
from stallhouse.models import staging
from stallhouse.models.partner_orders import LOW_SCORE_THRESHOLD
from stallhouse.models.wide import ORDER_PROGRESS_COLUMNS
from stallhouse.operators.joins import bloom_filter_rows, skew_join
from stallhouse.operators.rows import union_all
from stallhouse.quality.rules import NEGATIVE_PAYMENT
from stallhouse.sources.schemas import ORDERS, PAYMENTS

ALERT_DAYS = 30
SCORE_WINDOW_WEEKS = 4
MIN_WINDOW_REVIEWS = 5

_ANSWERED_REVIEW_COLUMNS = ("review_id", "order_id", "review_score", "answered_at")
_SELLER_ORDER_KEY = ("seller_id", "order_id")
# Alert name -> (row predicate, number of matching rows per payment key that triggers the alert).
_PAYMENT_ALERT_RULES = {
    "negative_value": (NEGATIVE_PAYMENT, 1),
    "missing_value": ("payment_value IS NULL", 1),
    "missing_key": ("payment_sequential IS NULL", 1),
    "repeated_key": ("payment_sequential IS NOT NULL", 2),
}


def first_occurrences(stream: DataFrame, spread: int = 1024) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row when first seen. Unlike an aggregation, this can feed a join.

    Spark shuffles all duplicates of a row to the same state partition, so a salted pass runs first to reduce skew.
    """
    salted = stream.withColumn("_salt", spark_partition_id() % spread)
    return salted.dropDuplicates().drop("_salt").dropDuplicates()


def with_running_counts(
    stream: DataFrame, key: Sequence[str], conditions: Mapping[str, str]
) -> DataFrame:
    """Add a 0/1 flag per condition, and union in a row of running counts ``<name>_so_far`` for each key in a batch.

    Comparing flags with counts shows what is new in a batch. The counts are the streaming state and are partially
    aggregated before the shuffle.
    """
    flagged = stream.withColumns(
        {name: expr(f"IF({condition}, 1, 0)") for name, condition in conditions.items()}
    )
    return union_all(
        [
            flagged,
            flagged.groupBy(*key).agg(
                *[F.sum(name).alias(f"{name}_so_far") for name in conditions]
            ),
        ]
    )


def _reached_count_in_batch(name: str, threshold: int = 1) -> Column:
    """Build an aggregate that is true if a key's ``with_running_counts`` count first reached ``threshold`` in this batch."""
    running_count = F.max(f"{name}_so_far")
    return (running_count >= threshold) & (running_count - F.sum(name) < threshold)


def latest_order_states(raw_orders: DataFrame) -> DataFrame:
    """Return the most advanced state seen for each order, so that an older state never overwrites a newer one."""
    orders = staging.stg_orders(raw_orders).drop("order_purchase_date")
    latest_state = F.max(struct(*ORDER_PROGRESS_COLUMNS)).alias("row")
    latest = orders.groupBy("order_id").agg(latest_state, count("*").alias("rows_seen"))
    flattened = latest.select("order_id", "row.*", "rows_seen").select(
        *orders.columns, "rows_seen"
    )
    return flattened.toDF(*ORDERS.columns, "rows_seen")


def service_alerts(
    raw_orders: DataFrame, raw_reviews: DataFrame, spread: int = 8
) -> DataFrame:
    """Join late deliveries to low-score reviews answered between the estimated date and 30 days after delivery.

    Only deduplicated late deliveries and low-score reviews are kept in state. The join key is salted into ``spread``
    buckets so that an order with many reviews does not overload one state store.
    """
    late_deliveries = (
        staging.stg_orders(raw_orders)
        .filter(delivery_outcome_columns()["is_late"] == 1)
        .select(
            "order_id", "order_estimated_delivery_at", "order_delivered_customer_at"
        )
        .toDF("order_id", "estimated_at", "delivered_at")
        .transform(first_occurrences)
        .withColumn("salt", explode(sequence(lit(0), lit(spread - 1))))
    )
    salt = pmod(F.hash("review_id", "answered_at"), lit(spread))
    low_reviews = first_occurrences(
        _select_answered_reviews(raw_reviews).filter(
            col("review_score") <= LOW_SCORE_THRESHOLD
        )
    ).withColumn("salt", salt)
    in_alert_window = expr(
        f"answered_at BETWEEN estimated_at AND delivered_at + INTERVAL {ALERT_DAYS} DAYS"
    )
    matched = late_deliveries.join(low_reviews, ["order_id", "salt"]).filter(
        in_alert_window
    )
    return matched.select(
        "order_id",
        "review_id",
        "review_score",
        "estimated_at",
        "delivered_at",
        "answered_at",
    )


def items_with_running_counts(raw_items: DataFrame) -> DataFrame:
    """Return the items that have a seller, with a running row count per seller and order."""
    items = staging.stg_order_items(raw_items).dropna(subset="seller_id")
    return with_running_counts(
        items.select(*_SELLER_ORDER_KEY, "price", "freight_value"),
        _SELLER_ORDER_KEY,
        {"rows": "true"},
    )


def seller_month_increments(batch: DataFrame, months: DataFrame) -> DataFrame:
    """Compute the increments to each seller's monthly totals from a batch of ``items_with_running_counts``.

    ``months`` is the static output of ``count_order_rows_by_month``.
    """
    per_order = batch.groupBy(*_SELLER_ORDER_KEY).agg(
        _reached_count_in_batch("rows").cast("long").alias("orders"),
        F.sum("rows").alias("items"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
    )
    order_row_count = col("copies")
    return (
        skew_join(per_order, bloom_filter_rows(months, batch, "order_id"), "order_id")
        .groupBy("seller_id", "order_month")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum(col("items") * order_row_count).alias("item_count"),
            money_sum(col("revenue") * order_row_count).alias("item_revenue"),
            money_sum(col("freight") * order_row_count).alias("freight_value"),
        )
    )


def count_order_rows_by_month(orders: DataFrame) -> DataFrame:
    """Count the rows per order and purchase month. This is the fan-out when an order's items are joined to it."""
    by_order_month = orders.groupBy(
        "order_id", month_start("order_purchase_date").alias("order_month")
    )
    return by_order_month.agg(count("*").alias("copies"))


def payments_with_running_counts(raw_payments: DataFrame) -> DataFrame:
    """Return order payments, with a running count per payment key of the rows matching each alert rule."""
    payments = staging.stg_payments(raw_payments).select(*PAYMENTS.key, "payment_value")
    return with_running_counts(
        payments,
        PAYMENTS.key,
        {name: condition for name, (condition, _) in _PAYMENT_ALERT_RULES.items()},
    )


def new_payment_alerts(batch: DataFrame) -> DataFrame:
    """Return the alerts triggered by a batch of ``payments_with_running_counts``.

    Counts only increase, so no later batch triggers the same alert again.
    """
    triggered = array(
        *[
            when(_reached_count_in_batch(name, threshold), name)
            for name, (_, threshold) in _PAYMENT_ALERT_RULES.items()
        ]
    )
    alerts_per_key = batch.groupBy(*PAYMENTS.key).agg(triggered.alias("alert"))
    return alerts_per_key.withColumn("alert", explode("alert")).dropna(subset="alert")


def score_window_increments(batch: DataFrame, sellers: DataFrame) -> DataFrame:
    """Compute the increments to each seller's four-week windows from a batch of ``reviews_with_running_counts``.

    ``sellers`` is the static output of ``get_distinct_order_sellers``.
    Reviews are aggregated per order and window before the join, which avoids a review-by-seller fan-out.
    Windows start on Mondays by calendar date; Spark's built-in time windows would shift with the session time zone.
    """
    window_starts = week_offset_dates(
        week_start("answered_at"), range(1 - SCORE_WINDOW_WEEKS, 1)
    )
    aggregates = {
        "reviews": count("*"),
        "low_reviews": count_if(col("review_score") <= LOW_SCORE_THRESHOLD),
        "score_points": F.sum("review_score"),
    }
    per_order = (
        batch.groupBy(*_ANSWERED_REVIEW_COLUMNS)
        .agg(_reached_count_in_batch("rows").alias("new"))
        .filter("new")
        .withColumn("window_start", explode(window_starts))
        .groupBy("order_id", "window_start")
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
    )
    sellers = bloom_filter_rows(sellers, batch, "order_id")
    per_seller = skew_join(sellers, per_order, "order_id").groupBy(
        "seller_id", "window_start"
    )
    return per_seller.agg(*[F.sum(name).alias(name) for name in aggregates])


def score_windows(totals: DataFrame) -> DataFrame:
    """Return the windows with at least ``MIN_WINDOW_REVIEWS`` reviews, with their average score."""
    eligible_windows = totals.filter(col("reviews") >= MIN_WINDOW_REVIEWS)
    return eligible_windows.withColumn(
        "average_review_score", safe_divide("score_points", "reviews")
    ).drop("score_points")


def reviews_with_running_counts(raw_reviews: DataFrame) -> DataFrame:
    """Return the scored and answered reviews, with a running occurrence count for each."""
    return with_running_counts(
        _select_answered_reviews(raw_reviews),
        _ANSWERED_REVIEW_COLUMNS,
        {"rows": "true"},
    )


def _select_answered_reviews(raw_reviews: DataFrame) -> DataFrame:
    return (
        raw_reviews.withColumnRenamed("review_answer_timestamp", "answered_at")
        .select(*_ANSWERED_REVIEW_COLUMNS)
        .dropna()
    )
