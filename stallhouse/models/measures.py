"""Seller measure definitions shared by every grain.

*Additive measures* are counts and sums over seller-orders. They can be rolled up across days, weeks and months without
rescanning the orders. Averages and rates are derived from them after aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.window import WindowSpec

from stallhouse.functions.numbers import (
    MONEY,
    mean_score,
    safe_divide,
    score_to_fixed_point,
)

MONEY_MEASURES = ("item_revenue", "freight_value", "customer_value")
RATES = (
    "cancellation_rate",
    "late_delivery_rate",
    "review_coverage_rate",
    "low_review_rate",
)

# Additive measures required by segments, queues and service trends.
ADDITIVE_SERVICE_MEASURES = (
    "order_count",
    "item_revenue",
    "delivered_orders",
    "cancelled_orders",
    "late_orders",
    "score_ticks",
    "reviewed_orders",
    "low_review_orders",
)
ADDITIVE_MEASURES = (
    *ADDITIVE_SERVICE_MEASURES,
    "item_count",
    "freight_value",
    "customer_value",
    "priced_orders",
)

# Output measures of the monthly table and the scorecard, in column order.
MEASURES = (
    "order_count",
    "customer_count",
    "item_count",
    *MONEY_MEASURES,
    "average_order_value",
    "delivered_orders",
    "cancelled_orders",
    "late_orders",
    "average_review_score",
    "reviewed_orders",
    "low_review_orders",
    *RATES,
)


def _cast_measure(name: str, total: Column) -> Column:
    return (total.cast(MONEY) if name in MONEY_MEASURES else total).alias(name)


def additive_measure_exprs(
    names: Iterable[str] = ADDITIVE_SERVICE_MEASURES,
) -> list[Column]:
    """Return aggregate expressions that compute additive measures from seller-order rows."""
    # Deliveries with unknown lateness contribute null, so a group with only such rows has a null late count, not 0.
    late_flag = when(col("is_delivered") == 1, col("is_late")).otherwise(0)
    agg_exprs = {
        "order_count": count("*"),
        "priced_orders": count("item_revenue"),
        "delivered_orders": F.sum("is_delivered"),
        "cancelled_orders": F.sum("is_cancelled"),
        "late_orders": F.sum(late_flag),
        "score_ticks": F.sum(score_to_fixed_point("review_score")),
        "reviewed_orders": count("review_score"),
        "low_review_orders": F.sum("is_low_review"),
    }
    return [
        _cast_measure(name, agg_exprs[name] if name in agg_exprs else F.sum(name))
        for name in names
    ]


def rollup_exprs(
    names: Iterable[str] = ADDITIVE_SERVICE_MEASURES, over: WindowSpec | None = None
) -> list[Column]:
    """Return aggregate or window expressions that roll up additive measures from a finer grain."""
    return [
        _cast_measure(name, F.sum(name) if over is None else F.sum(name).over(over))
        for name in names
    ]


def scale_measures(totals: DataFrame, multiplier_col: str) -> DataFrame:
    """Multiply every additive measure by ``multiplier_col``, as if each seller-order occurred that many times."""
    return totals.withColumns(
        {
            name: _cast_measure(name, col(name) * col(multiplier_col))
            for name in ADDITIVE_MEASURES
        }
    )


def with_rates(totals: DataFrame) -> DataFrame:
    """Add the average review score and the four rates. A rate is null if its denominator is zero or null."""
    return totals.withColumns(
        {
            "average_review_score": mean_score("score_ticks", "reviewed_orders"),
            "cancellation_rate": safe_divide("cancelled_orders", "order_count"),
            "late_delivery_rate": safe_divide("late_orders", "delivered_orders"),
            "review_coverage_rate": safe_divide("reviewed_orders", "order_count"),
            "low_review_rate": safe_divide("low_review_orders", "reviewed_orders"),
        }
    )
