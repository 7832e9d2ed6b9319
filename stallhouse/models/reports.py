"""Executive reports on the analytics tables. Percentages range from 0 to 100, and metrics have two decimal places."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    ceil,
    col,
    count,
    desc_nulls_last,
    lit,
    when,
)

from stallhouse.functions.numbers import (
    MONEY,
    money_sum,
    percentage,
    safe_divide,
    round_two_decimals,
)
from stallhouse.models.catalog import get_model_table
from stallhouse.operators.ranking import with_running_totals
from stallhouse.sources.warehouse import Warehouse


def executive_kpi_cards(warehouse: Warehouse) -> DataFrame:
    """Read the KPI cards from the persisted summary table."""
    return get_model_table(warehouse, "partner_kpi_summary").read()


def rank_by_revenue(scorecard: DataFrame) -> DataFrame:
    """Return each seller's revenue rank and cumulative revenue, plus the ``sellers`` count and ``total`` revenue."""
    totals = {"revenue_rank": lit(1), "cumulative_revenue": col("item_revenue")}
    order_by = [desc_nulls_last("item_revenue"), asc("seller_id")]
    ranked = with_running_totals(
        scorecard.select("seller_id", "item_revenue"), totals, order_by
    )
    renamed = ranked.withColumnsRenamed(
        {"final_revenue_rank": "sellers", "final_cumulative_revenue": "total"}
    )
    return renamed.withColumn(
        "cumulative_revenue", col("cumulative_revenue").cast(MONEY)
    )


def revenue_concentration(scorecard: DataFrame, fraction: float = 0.10) -> DataFrame:
    """Compute the revenue share of the top ``fraction`` of sellers, rounding the seller count up."""
    exact_fraction = Decimal(str(fraction))
    cutoff_df = rank_by_revenue(scorecard).filter(
        col("revenue_rank") == ceil(col("sellers") * exact_fraction)
    )
    column_name = f"top_{(exact_fraction * 100).normalize():f}_percent_partner_revenue_share".replace(
        ".", "_"
    )
    return cutoff_df.agg(
        F.max(percentage("cumulative_revenue", "total")).alias(column_name)
    )


def delivery_experience(partner_orders: DataFrame) -> DataFrame:
    """Aggregate review metrics by delivery status. The low-review denominator includes unreviewed deliveries."""
    status = (
        when(col("is_late").isNull(), "Unknown")
        .when(col("is_late") == 1, "Late")
        .otherwise("On time")
    )
    return (
        partner_orders.filter(col("is_delivered") == 1)
        .groupBy(status.alias("delivery_status"))
        .agg(
            count("*").alias("partner_orders"),
            round_two_decimals(avg("review_score")).alias("average_review_score"),
            percentage(F.sum("is_low_review"), count("*")).alias(
                "low_review_percentage"
            ),
        )
        .orderBy("delivery_status")
    )


def segment_distribution(scorecard: DataFrame) -> DataFrame:
    """Aggregate seller counts, revenue and service metrics by segment. Service metrics are unweighted seller means."""
    portfolio_revenue = scorecard.agg(F.sum("item_revenue")).scalar()
    return (
        scorecard.groupBy("partner_segment")
        .agg(
            count("*").alias("partners"),
            money_sum("item_revenue").alias("item_revenue"),
            percentage(F.sum("item_revenue"), portfolio_revenue).alias(
                "revenue_share_percentage"
            ),
            round_two_decimals(avg("late_delivery_rate") * 100).alias(
                "average_late_delivery_percentage"
            ),
            round_two_decimals(avg("average_review_score")).alias(
                "average_review_score"
            ),
        )
        .orderBy(desc_nulls_last("item_revenue"))
    )


def monthly_portfolio_trend(monthly_performance: DataFrame) -> DataFrame:
    """Aggregate order volume, revenue and service metrics by month, pooled over all sellers' orders."""
    weighted_score_sum = F.sum(col("average_review_score") * col("reviewed_orders"))
    return (
        monthly_performance.groupBy("order_month")
        .agg(
            F.sum("order_count").alias("partner_orders"),
            money_sum("item_revenue").alias("item_revenue"),
            percentage(F.sum("cancelled_orders"), F.sum("order_count")).alias(
                "cancellation_percentage"
            ),
            percentage(F.sum("late_orders"), F.sum("delivered_orders")).alias(
                "late_delivery_percentage"
            ),
            round_two_decimals(
                safe_divide(weighted_score_sum, F.sum("reviewed_orders"))
            ).alias("weighted_average_review_score"),
        )
        .orderBy(asc_nulls_last("order_month"))
    )
