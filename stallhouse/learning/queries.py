"""Entry points that run the statistical models on a folder of flat exports or a warehouse.

Models, cluster centres and evaluation metrics are saved to ``output_dir``, or to temporary storage if none is given.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stallhouse.insights import queue
from stallhouse.learning import (
    clusters,
    delivery,
    intervals,
    intervention,
    lateness,
    outlook,
    review_causes,
)
from stallhouse.models import wide
from stallhouse.models.catalog import open_models
from stallhouse.scratch import materialize, create_temp_folder


def late_delivery_risk_model(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2018, 7, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the late-delivery probability of orders placed on or after ``as_of``, training on earlier orders."""
    features = delivery.build_order_features(open_models(spark, data_dir), as_of)
    return delivery.predict_late_delivery_risk(
        features, output_dir or create_temp_folder(spark, "model")
    )


def delivery_days_model(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2018, 7, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Predict median and p90 delivery times for orders placed on or after ``as_of``, training on earlier orders."""
    features = delivery.build_order_features(open_models(spark, data_dir), as_of)
    return delivery.delivery_days(
        features, output_dir or create_temp_folder(spark, "model")
    )


def partner_churn_model(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2018, 8, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that each active seller has no orders in the 90 days from ``as_of``."""
    sales = open_models(spark, data_dir).seller_order_sales
    return outlook.predict_churn_risk(
        sales, as_of, output_dir or create_temp_folder(spark, "model")
    )


def partner_revenue_forecast(
    spark: SparkSession, data_dir: str, as_of: date = date(2018, 8, 1)
) -> DataFrame:
    """Return each seller's forecast and actual revenue for the month of ``as_of`` and the next two months."""
    return outlook.forecast_revenue(
        open_models(spark, data_dir).fact_order_items, as_of.replace(day=1)
    )


def partner_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign sellers to four k-means clusters, returned alongside their rule-based segments."""
    scorecard = open_models(spark, data_dir).partner_scorecard
    return clusters.cluster_sellers(
        scorecard, output_dir or create_temp_folder(spark, "model")
    )


def partner_score_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% bootstrap confidence interval for each seller's mean review score."""
    return intervals.bootstrap_score_intervals(
        open_models(spark, data_dir).partner_order_performance
    )


def partner_adjusted_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each seller's lateness factor, adjusted for order month and destination state."""
    models = open_models(spark, data_dir)
    return lateness.adjusted_lateness(
        wide.with_customer_state(models.seller_order_sales, models.dim_customers)
    )


def low_review_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how lateness, delivery time, multi-seller orders and order value affect the odds of a low review."""
    models = open_models(spark, data_dir)
    orders = wide.with_item_totals(models.current_orders, models.stg_order_items)
    return review_causes.low_review_odds(
        wide.with_review_score(orders, models.stg_reviews)
    )


def review_complaint_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract complaint topics from low reviews and compute each seller's topic distribution."""
    models = open_models(spark, data_dir)
    return review_causes.complaint_topics(
        models.stg_reviews, models.stg_order_items, output_dir
    )


def intervention_causal_effect(
    spark: SparkSession, data_dir: str, contact_log: str | None = None
) -> DataFrame:
    """Estimate the effect of contacting sellers on their late-delivery and low-review rates.

    ``contact_log`` is a Parquet table of ``seller_id`` and ``contact_date``. If omitted, sellers are treated as
    contacted when they first enter the queue.
    """
    models = open_models(spark, data_dir)
    seller_days = materialize(
        queue.aggregate_seller_days(models.partner_order_performance)
    )
    queue_status = queue.weekly_queue_status(seller_days)
    contacts = intervention.simulate_contacts_on_queue_entry(queue_status)
    if contact_log:
        contacts = intervention.read_contact_log(spark, contact_log)
    return intervention.estimate_contact_effects(
        contacts, queue_status, seller_days, models.dim_sellers
    )


def seller_call_effects(
    spark: SparkSession, data_dir: str, contact_log: str | None = None
) -> DataFrame:
    """Estimate the effect of logged seller calls on dispatch time, late-delivery rate and low-review rate.

    ``contact_log`` defaults to ``seller_contacts.parquet`` in ``data_dir``.
    """
    models = open_models(spark, data_dir)
    contacts = intervention.read_contact_log(
        spark, contact_log or f"{data_dir}/seller_contacts.parquet"
    )
    seller_days = materialize(
        queue.aggregate_seller_days(models.partner_order_performance)
    )
    daily_metrics = materialize(
        intervention.with_dispatch_metrics(
            seller_days, models.stg_order_items, models.current_orders
        )
    )
    outcomes = intervention.DISPATCH_OUTCOMES | intervention.OUTCOMES
    return intervention.estimate_contact_effects(
        contacts,
        queue.weekly_queue_status(seller_days),
        daily_metrics,
        models.dim_sellers,
        outcomes,
    )
