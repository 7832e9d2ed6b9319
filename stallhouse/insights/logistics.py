"""Logistics analytics: seller dispatch delays, route performance and order backlog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_if, expr, greatest, lit, when

from stallhouse.functions.dates import seconds_between
from stallhouse.functions.numbers import mean_score, safe_divide, score_to_fixed_point
from stallhouse.operators.joins import skew_join
from stallhouse.operators.quantiles import quantile_from_positions, with_positions
from stallhouse.operators.ranking import with_running_totals
from stallhouse.operators.rows import union_all


def dispatch_delays(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate missed shipping deadlines per seller: rate, average delay, and late deliveries with and without a miss.

    ``orders`` must have one row per order. A seller's deadline for an order is the earliest among their items in it.
    """
    deadlines = (
        items.dropna(subset=["seller_id", "shipping_limit_at"])
        .groupBy("seller_id", "order_id")
        .agg(F.min("shipping_limit_at").alias("deadline"))
    )
    handovers = orders.select(
        "order_id", col("order_delivered_carrier_at").alias("handed_over_at"), "is_late"
    )
    shipments = skew_join(
        deadlines, handovers.dropna(subset="handed_over_at"), "order_id"
    )

    missed_deadline = col("handed_over_at") > col("deadline")
    is_late = col("is_late") == 1
    total_delay_seconds = F.sum(
        when(missed_deadline, seconds_between("deadline", "handed_over_at"))
    )
    return shipments.groupBy("seller_id").agg(
        count("*").alias("shipments"),
        count_if(missed_deadline).alias("missed_shipments"),
        safe_divide(count_if(missed_deadline), count("*")).alias("missed_rate"),
        safe_divide(total_delay_seconds, count_if(missed_deadline) * 3600).alias(
            "average_hours_over"
        ),
        count_if(is_late & missed_deadline).alias("late_after_miss"),
        count_if(is_late & ~missed_deadline).alias("late_without_miss"),
    )


def route_performance(deliveries: DataFrame) -> DataFrame:
    """Aggregate lateness, exact delivery-time quantiles, freight and reviews of delivered seller-orders by state pair.

    Delivery times are whole days, so even the busiest route is pre-aggregated to a small histogram before sorting.
    """
    route_keys = ["seller_state", "customer_state"]
    histogram = deliveries.groupBy(
        *route_keys, col("delivery_days").alias("value")
    ).agg(
        count("*").alias("count"),
        count_if(col("is_late") == 1).alias("late"),
        F.sum("freight_value").alias("freight"),
        count("freight_value").alias("with_freight"),
        F.sum(score_to_fixed_point("review_score")).alias("ticks"),
        count("review_score").alias("reviewed"),
    )
    return (
        with_positions(histogram, route_keys, in_ranges=False)
        .groupBy(*route_keys)
        .agg(
            F.sum("count").alias("delivered_orders"),
            F.sum("late").alias("late_orders"),
            safe_divide(F.sum("late"), F.sum("count")).alias("late_delivery_rate"),
            quantile_from_positions(0.5).alias("median_days"),
            quantile_from_positions(0.9).alias("p90_days"),
            safe_divide(F.sum("freight"), F.sum("with_freight")).alias(
                "average_freight"
            ),
            mean_score(F.sum("ticks"), F.sum("reviewed")).alias("average_review_score"),
        )
    )


def daily_backlog(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count placed, delivered, open and overdue orders for each calendar day.

    ``orders`` must have one row per order. Cancelled orders, and deliveries whose timestamp is missing or precedes the
    purchase, are excluded. Each order emits only state-change events, regardless of how long it stays open.
    """
    purchased_at = col("order_purchase_at")
    delivered_at = col("order_delivered_customer_at")
    is_consistent = when(delivered_at.isNull(), col("is_delivered") == 0).otherwise(
        delivered_at >= purchased_at
    )
    valid_orders = orders.filter(
        (col("is_cancelled") == 0) & purchased_at.isNotNull() & is_consistent
    )

    purchase_date = purchased_at.cast("date")
    delivery_date = delivered_at.cast("date")
    estimated_date = col("order_estimated_delivery_at").cast("date")
    due_date = greatest(purchase_date, estimated_date)
    becomes_overdue = estimated_date.isNotNull() & (
        delivery_date.isNull() | (delivery_date > due_date)
    )
    event_dates = {
        "placed": purchase_date,
        "delivered": delivery_date,
        "fell_due": when(becomes_overdue, due_date),
        "caught_up": when(becomes_overdue, delivery_date),
    }
    events = (
        valid_orders.withColumns(event_dates)
        .unpivot([], list(event_dates), "event", "date_day")
        .dropna()
    )

    def count_events(event: str) -> Column:
        return count_if(col("event") == event)

    date_spine = calendar.select("date_day", lit("in_calendar").alias("event"))
    count_exprs = [
        count_events(event).alias(event) for event in (*event_dates, "in_calendar")
    ]
    daily_counts = union_all([events, date_spine]).groupBy("date_day").agg(*count_exprs)
    backlog_deltas = {
        "open_orders": expr("placed - delivered"),
        "overdue_orders": expr("fell_due - caught_up"),
    }
    return (
        with_running_totals(daily_counts, backlog_deltas, [asc("date_day")])
        .filter(col("in_calendar") > 0)
        .selectExpr(
            "date_day",
            "placed AS placed_orders",
            "delivered AS delivered_orders",
            *backlog_deltas,
        )
    )
