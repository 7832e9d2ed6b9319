"""Seller performance per month, over a lifetime and for the whole portfolio. Sellers are also called partners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_distinct, lag

from stallhouse.functions.numbers import zero_if_null, safe_divide
from stallhouse.functions.text import composite_key
from stallhouse.models import measures, segments
from stallhouse.models.measures import MEASURES, ADDITIVE_MEASURES

ADDRESS_COLUMNS = ("seller_city", "seller_state")


def _aggregate_by_seller(
    partner_orders: DataFrame, sellers: DataFrame, by: list[str], *extra: Column
) -> DataFrame:
    """The measures per seller, address and the columns in ``by``. Sellers missing from the dimension vanish.

    Orders are tallied before they meet the dimension, so the largest seller arrives as a few rows. A dimension row that
    occurs n times counts the seller's orders n times, as joining first would.
    """
    tallied = partner_orders.groupBy("seller_id", *by).agg(
        *measures.additive_measure_exprs(ADDITIVE_MEASURES),
        count_distinct("customer_id").alias("customer_count"),
        *extra,
    )
    addresses = sellers.groupBy("seller_id", *ADDRESS_COLUMNS).agg(
        count("*").alias("copies")
    )
    return _with_derived_measures(
        measures.scale_measures(tallied.join(addresses, "seller_id"), "copies")
    )


def _with_derived_measures(tallied: DataFrame) -> DataFrame:
    return measures.with_rates(tallied).withColumn(
        "average_order_value", safe_divide("item_revenue", "priced_orders")
    )


def compute_monthly_measures(
    partner_orders: DataFrame, sellers: DataFrame
) -> DataFrame:
    """The measures of each seller's active months. Each month depends on its own orders only."""
    key = composite_key("seller_id", "order_month").alias("partner_month_key")
    months = _aggregate_by_seller(partner_orders, sellers, ["order_month"])
    return months.select(key, "seller_id", "order_month", *ADDRESS_COLUMNS, *MEASURES)


def with_revenue_growth(months: DataFrame) -> DataFrame:
    """Compare each month's revenue with the seller's previous *active* month; quiet months are not filled in."""
    in_time_order = Window.partitionBy("seller_id").orderBy(
        *map(asc_nulls_last, ("order_month", *ADDRESS_COLUMNS))
    )
    previous = col("previous_month_revenue")
    return months.withColumn(
        "previous_month_revenue", lag("item_revenue").over(in_time_order)
    ).withColumn(
        "revenue_growth_rate", safe_divide(col("item_revenue") - previous, previous)
    )


def partner_monthly_performance(
    partner_orders: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Each seller's sales, service rates and revenue growth per active month."""
    return with_revenue_growth(compute_monthly_measures(partner_orders, sellers))


def compute_lifetime_measures(
    partner_orders: DataFrame, sellers: DataFrame
) -> DataFrame:
    """The measures of each seller over all their orders."""
    span = (
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("latest_order_date"),
    )
    lifetimes = _aggregate_by_seller(partner_orders, sellers, [], *span)
    return lifetimes.select(
        "seller_id",
        *ADDRESS_COLUMNS,
        "first_order_date",
        "latest_order_date",
        *MEASURES,
    )


def partner_scorecard(
    partner_orders: DataFrame,
    sellers: DataFrame,
    min_orders: int = segments.MIN_ORDERS,
    growth_score: float = segments.MIN_GROWTH_REVIEW_SCORE,
) -> DataFrame:
    """Each seller's lifetime measures and their segment: whom to protect, grow, investigate or monitor."""
    lifetimes = compute_lifetime_measures(partner_orders, sellers)
    segment = segments.partner_segment(min_orders, growth_score).alias(
        "partner_segment"
    )
    return segments.with_benchmarks(lifetimes).select(*lifetimes.columns, segment)


def partner_kpi_summary(partner_orders: DataFrame, scorecard: DataFrame) -> DataFrame:
    """One row for the whole portfolio. Rates pool all seller-orders, also those of unknown sellers."""

    def sellers_in(segment: str) -> Column:
        return scorecard.agg(
            F.sum((col("partner_segment") == segment).cast("long")).alias("sellers")
        ).scalar()

    # Two distinct counts in one aggregate would have every seller-order expanded threefold.
    per_seller = partner_orders.groupBy("seller_id").agg(
        *measures.additive_measure_exprs(ADDITIVE_MEASURES)
    )
    tallied = per_seller.agg(
        *measures.rollup_exprs(ADDITIVE_MEASURES),
        count("seller_id").alias("partner_count"),
    )
    return _with_derived_measures(tallied).select(
        "partner_count",
        zero_if_null("order_count").alias("partner_order_count"),
        partner_orders.agg(count_distinct("customer_id"))
        .scalar()
        .alias("customer_count"),
        "item_count",
        "item_revenue",
        "freight_value",
        "average_order_value",
        "cancellation_rate",
        "late_delivery_rate",
        "average_review_score",
        "review_coverage_rate",
        sellers_in(segments.STRATEGIC).alias("strategic_partner_count"),
        sellers_in(segments.AT_RISK).alias("at_risk_partner_count"),
    )
