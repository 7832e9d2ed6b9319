"""Trends in each seller's service metrics and segment over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    datediff,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    size,
    sort_array,
    unix_date,
    when,
)

from stallhouse.functions.numbers import MONEY, zero_if_null, safe_divide
from stallhouse.models import measures, segments
from stallhouse.operators.quantiles import exact_quantiles
from stallhouse.scratch import materialize

ROLLING_DAYS = (30, 60)
WATCH_DAYS = 60


def rolling_service(daily_metrics: DataFrame) -> DataFrame:
    """Compute trailing 30- and 60-day orders, revenue, late rate and low-review rate for each day a seller had orders."""

    def build_rolling_metrics(window_days: int) -> list[Column]:
        window = (
            Window.partitionBy("seller_id")
            .orderBy("day_number")
            .rangeBetween(1 - window_days, 0)
        )

        def rolling_sum(measure: str) -> Column:
            return F.sum(measure).over(window)

        return [
            rolling_sum("order_count").alias(f"orders_{window_days}d"),
            rolling_sum("item_revenue").cast(MONEY).alias(f"revenue_{window_days}d"),
            safe_divide(
                zero_if_null(rolling_sum("late_orders")),
                rolling_sum("delivered_orders"),
            ).alias(f"late_rate_{window_days}d"),
            safe_divide(
                rolling_sum("low_review_orders"), rolling_sum("reviewed_orders")
            ).alias(f"low_review_rate_{window_days}d"),
        ]

    with_day_number = daily_metrics.withColumn("day_number", unix_date("order_date"))
    rolling_columns = [
        column
        for window_days in ROLLING_DAYS
        for column in build_rolling_metrics(window_days)
    ]
    return with_day_number.select("seller_id", "order_date", *rolling_columns)


def segment_history(partner_orders: DataFrame) -> DataFrame:
    """Compute each seller's point-in-time segment at every month end, using only the orders up to that month."""
    valid_orders = partner_orders.dropna(subset=["seller_id", "order_month"])
    seller_months = materialize(
        valid_orders.groupBy("seller_id", "order_month").agg(
            *measures.additive_measure_exprs()
        )
    )
    # All months with at least one order; the array size is bounded by the number of calendar months.
    months = seller_months.agg(sort_array(collect_set("order_month"))).scalar()

    # Forward-fill each seller's running totals from one active month until their next.
    seller_window = Window.partitionBy("seller_id").orderBy("position")
    running_totals = seller_months.withColumn(
        "position", array_position(months, col("order_month")).cast("int")
    ).select(
        "seller_id",
        "position",
        lead("position").over(seller_window).alias("next"),
        *measures.rollup_exprs(over=seller_window),
    )
    fill_length = coalesce("next", size(months) + 1) - col("position")
    snapshots = measures.with_rates(
        running_totals.withColumn("held", F.slice(months, "position", fill_length))
    ).select(
        "seller_id",
        explode("held").alias("as_of_month"),
        *[benchmark.column for benchmark in segments.BENCHMARKS],
    )

    segmented = segments.with_benchmarks(snapshots, period="as_of_month").select(
        "seller_id",
        "as_of_month",
        "order_count",
        "item_revenue",
        segments.partner_segment().alias("partner_segment"),
    )
    previous_segment = lag("partner_segment").over(
        Window.partitionBy("seller_id").orderBy("as_of_month")
    )
    return segmented.withColumn("previous_segment", previous_segment)


def strategic_watchlist(
    scorecard: DataFrame, partner_orders: DataFrame, as_of: date
) -> DataFrame:
    """For the top 20% of sellers by revenue, compare service in the 60 days before ``as_of`` with the prior 60 days."""
    revenue_threshold = exact_quantiles(
        scorecard, [segments.REVENUE_BENCHMARK]
    ).scalar()
    share = safe_divide("item_revenue", scorecard.agg(F.sum("item_revenue")).scalar())
    top_sellers = scorecard.filter(
        col("item_revenue").cast("double") >= revenue_threshold
    ).select(
        "seller_id",
        "seller_city",
        "seller_state",
        "partner_segment",
        "item_revenue",
        share.alias("revenue_share"),
    )

    age_days = datediff(lit(as_of), "order_date")
    period = when(age_days <= WATCH_DAYS, "recent").otherwise("prior").alias("period")
    period_totals = (
        partner_orders.filter(age_days.between(1, 2 * WATCH_DAYS))
        .groupBy("seller_id", period)
        .agg(*measures.additive_measure_exprs())
    )
    measures_by_label = {
        "orders": "order_count",
        "late_rate": "late_delivery_rate",
        "review_score": "average_review_score",
    }
    pivot_exprs = [
        F.max(when(col("period") == name, col(measure))).alias(f"{name}_{label}")
        for label, measure in measures_by_label.items()
        for name in ("prior", "recent")
    ]
    service_metrics = (
        measures.with_rates(period_totals).groupBy("seller_id").agg(*pivot_exprs)
    )

    has_min_orders = least("prior_orders", "recent_orders") >= segments.MIN_ORDERS
    has_worsened = expr(
        "recent_late_rate > prior_late_rate OR recent_review_score < prior_review_score"
    )
    watchlist = top_sellers.join(service_metrics, "seller_id", "left").fillna(
        0, ["prior_orders", "recent_orders"]
    )
    return watchlist.withColumn(
        "deteriorating", (has_min_orders & has_worsened).eqNullSafe(True)
    )
