"""Portfolio benchmarks and seller segmentation rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, when

from stallhouse.operators.quantiles import Quantile, exact_quantiles
from stallhouse.scratch import materialize

# Segment labels, in rule evaluation order.
AT_RISK = "At risk"
STRATEGIC = "Strategic"
GROWTH = "Growth opportunity"
MONITOR = "Monitor"
SEGMENTS = (AT_RISK, STRATEGIC, GROWTH, MONITOR)

# Minimum order count to flag a seller for poor service, and minimum mean review score for the growth segment.
MIN_ORDERS = 5
MIN_GROWTH_REVIEW_SCORE = 4.0

# The five portfolio quantiles used to benchmark sellers.
REVENUE_BENCHMARK = Quantile("revenue_p80", "item_revenue", 0.80)
VOLUME_BENCHMARK = Quantile("orders_p50", "order_count", 0.50)
SERVICE_BENCHMARKS = (
    Quantile("cancellation_rate_p75", "cancellation_rate", 0.75),
    Quantile("late_delivery_rate_p75", "late_delivery_rate", 0.75),
    Quantile("review_score_p25", "average_review_score", 0.25),
)
BENCHMARKS = (REVENUE_BENCHMARK, VOLUME_BENCHMARK, *SERVICE_BENCHMARKS)


def portfolio_benchmarks(sellers: DataFrame) -> DataFrame:
    """Return one row of exact, unweighted quantiles over all sellers."""
    return exact_quantiles(
        materialize(sellers.select(*[benchmark.column for benchmark in BENCHMARKS])),
        BENCHMARKS,
    )


def with_benchmarks(
    sellers: DataFrame,
    benchmarks: tuple[Quantile, ...] = BENCHMARKS,
    period: str | None = None,
) -> DataFrame:
    """Add benchmark columns to each seller row, computed portfolio-wide or per calendar ``period``."""
    sellers = materialize(sellers)
    quantiles = exact_quantiles(sellers, benchmarks, [period] if period else [])
    if period:
        # Safe to broadcast: one row per week or month, regardless of the number of sellers.
        return sellers.join(broadcast(materialize(quantiles)), period)
    [benchmark_row] = quantiles.collect()
    return sellers.withColumns(
        {
            name: lit(value).cast("double")
            for name, value in benchmark_row.asDict().items()
        }
    )


def breach_count() -> Column:
    """Count how many of the three service metrics are strictly worse than their benchmark, ignoring nulls."""
    breaches = (
        col("cancellation_rate") > col("cancellation_rate_p75"),
        col("late_delivery_rate") > col("late_delivery_rate_p75"),
        col("average_review_score") < col("review_score_p25"),
    )
    return sum(when(breach, 1).otherwise(0) for breach in breaches)


def is_at_risk(min_orders: int = MIN_ORDERS) -> Column:
    """Check whether a seller has at least ``min_orders`` orders and breaches a service benchmark."""
    return (col("order_count") >= min_orders) & (breach_count() > 0)


def partner_segment(
    min_orders: int = MIN_ORDERS, min_growth_score: float = MIN_GROWTH_REVIEW_SCORE
) -> Column:
    """Return the first matching segment. Risk is checked before revenue, so even the largest seller can be at risk."""
    has_high_review_score = col("average_review_score") >= min_growth_score
    return (
        when(is_at_risk(min_orders), AT_RISK)
        .when(col("item_revenue") >= col("revenue_p80"), STRATEGIC)
        .when((col("order_count") >= col("orders_p50")) & has_high_review_score, GROWTH)
        .otherwise(MONITOR)
    )
