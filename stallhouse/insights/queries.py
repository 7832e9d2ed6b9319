"""Seller, sales and delivery queries. Each reads from a warehouse or a directory of flat exports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stallhouse.insights import (
    logistics,
    peers,
    queue,
    review_terms,
    sales,
    sketches,
    trends,
)
from stallhouse.models import wide
from stallhouse.models.catalog import open_models
from stallhouse.scratch import materialize, create_temp_folder
from stallhouse.sources.tables import Table


def _load_seller_days(spark: SparkSession, folder: str) -> DataFrame:
    return queue.aggregate_seller_days(
        open_models(spark, folder).partner_order_performance
    )


def weekly_at_risk_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each Monday, rank by priority the sellers who breached the benchmarks over the trailing 13 weeks."""
    return queue.weekly_at_risk_queue(
        queue.weekly_queue_status(_load_seller_days(spark, data_dir))
    )


def queue_followup_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare service metrics 30 and 60 days before and after queue entry with those of sellers not yet queued."""
    seller_days = materialize(_load_seller_days(spark, data_dir))
    return queue.followup_comparison(
        queue.weekly_queue_status(seller_days), seller_days
    )


def strategic_partner_watchlist(
    spark: SparkSession, data_dir: str, as_of: date = date(2018, 11, 1)
) -> DataFrame:
    """Return the top sellers by revenue, with their revenue share and whether their service is deteriorating."""
    models = open_models(spark, data_dir).reusing("partner_order_performance")
    return trends.strategic_watchlist(
        models.partner_scorecard, models.partner_order_performance, as_of
    )


def partner_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's current and previous segment at every month end."""
    return trends.segment_history(
        open_models(spark, data_dir).partner_order_performance
    )


def partner_rolling_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's volume, lateness and low reviews over trailing 30- and 60-day windows."""
    return trends.rolling_service(_load_seller_days(spark, data_dir))


def partner_peer_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three most similar healthy sellers for each at-risk seller."""
    return peers.match_healthy_peers(open_models(spark, data_dir).partner_scorecard)


def partner_shared_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sellers who repeatedly share orders."""
    return peers.shared_order_groups(open_models(spark, data_dir).stg_order_items)


def partner_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sellers by revenue, with cumulative shares."""
    return sales.revenue_pareto(open_models(spark, data_dir).seller_lifetimes)


def partner_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's category mix and their position within each category."""
    models = open_models(spark, data_dir)
    return sales.category_mix(
        wide.with_product(models.fact_order_items, models.dim_products)
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month, category and customer state, with all subtotals."""
    models = open_models(spark, data_dir)
    items = wide.with_product(models.fact_order_items, models.dim_products)
    return sales.revenue_cube(wide.with_customer_state(items, models.dim_customers))


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly breakdown of payment methods."""
    return sales.payment_method_mix(open_models(spark, data_dir).fact_payments)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention of unique customers, in cohorts by month of first purchase."""
    models = open_models(spark, data_dir)
    orders = wide.with_item_totals(models.current_orders, models.stg_order_items)
    return sales.cohort_retention(wide.with_buyer(orders, models.dim_customers))


def partner_dispatch_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's missed shipping deadlines, and their late deliveries with and without a miss."""
    models = open_models(spark, data_dir)
    return logistics.dispatch_delays(models.stg_order_items, models.current_orders)


def delivery_route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lateness, delivery time and reviews by seller state and customer state."""
    models = open_models(spark, data_dir)
    delivered = models.partner_order_performance.filter(col("is_delivered") == 1)
    with_states = wide.with_customer_state(
        wide.with_seller_state(delivered, models.dim_sellers), models.dim_customers
    )
    return logistics.route_performance(with_states)


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count placed, delivered, open and overdue orders for each calendar day."""
    models = open_models(spark, data_dir)
    return logistics.daily_backlog(models.current_orders, models.dim_date)


def low_review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how strongly each term is associated with low review scores."""
    return review_terms.low_review_terms(open_models(spark, data_dir).stg_reviews)


def approx_customer_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a distinct-customer sketch per seller and month, and estimate all rollups from the saved sketches."""
    models = open_models(spark, data_dir)
    reach_sketches = sketches.build_reach_sketches(
        wide.with_buyer(models.fact_order_items, models.dim_customers)
    )
    table = Table(
        spark, f"{output_dir or create_temp_folder(spark, 'reach')}/reach_summaries"
    )
    return sketches.customer_reach(table.replace(reach_sketches))


def approx_portfolio_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the five portfolio benchmarks for each month."""
    return sketches.monthly_benchmarks(
        open_models(spark, data_dir).partner_monthly_performance
    )


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile delivery time by destination and month."""
    models = open_models(spark, data_dir)
    return sketches.delivery_quantiles(
        wide.with_customer_state(models.current_orders, models.dim_customers)
    )
