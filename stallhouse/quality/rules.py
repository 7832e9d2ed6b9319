"""Data quality rules. Each ``check_`` function returns its violations, so an empty result means the check passed."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from stallhouse.functions.numbers import money_sum
from stallhouse.models.measures import RATES
from stallhouse.operators.joins import skew_join

PASS = "pass"
FAIL = "fail"

# Known number of source reviews that predate their order. They cannot be corrected; a higher count fails the check.
EARLY_REVIEW_BASELINE = 74
# Maximum allowed revenue difference between the seller-orders model and the item fact table.
REVENUE_TOLERANCE = Decimal("0.01")

NEGATIVE_PAYMENT = "payment_value < 0"
EARLY_REVIEW = "CAST(review_creation_at AS DATE) < order_date"
RATE_OUT_OF_RANGE = " OR ".join(f"{rate} < 0 OR {rate} > 1" for rate in RATES)


def status(failed: Column) -> Column:
    """Map a failure condition to a pass/fail status. A null condition passes."""
    return when(failed, FAIL).otherwise(PASS)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return rows where the column is null."""
    return df.filter(col(column).isNull())


def _count_occurrences(df: DataFrame, column: str) -> DataFrame:
    return (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("occurrences"))
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicated non-null values with their counts."""
    return _count_occurrences(df, column).filter(col("occurrences") > 1)


def check_accepted_values(
    df: DataFrame, column: str, accepted: Sequence[str]
) -> DataFrame:
    """Return non-null values not in ``accepted``, with their counts."""
    return _count_occurrences(df.filter(~col(column).isin(*accepted)), column)


def check_relationships(
    child_df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return orphan rows, whose non-null foreign key has no match in the parent table."""
    parent_keys = parent_df.select(col(parent_column).alias(column)).distinct()
    return skew_join(
        child_df.filter(col(column).isNotNull()), parent_keys, column, "left_anti"
    )


def check_no_negative_payments(fact_payments: DataFrame) -> DataFrame:
    """Return payments with a negative value."""
    return fact_payments.filter(NEGATIVE_PAYMENT)


def check_rates_in_range(seller_months: DataFrame) -> DataFrame:
    """Return seller-months with a rate outside [0, 1]."""
    return seller_months.filter(RATE_OUT_OF_RANGE)


def check_review_before_order(
    fact_reviews: DataFrame, baseline: int = EARLY_REVIEW_BASELINE
) -> DataFrame:
    """Return the early review count if it exceeds the baseline."""
    return (
        early_review_count(fact_reviews, baseline)
        .filter(col("status") == FAIL)
        .drop("status")
    )


def check_revenue_reconciles(
    fact_order_items: DataFrame,
    partner_orders: DataFrame,
    tolerance: Decimal = REVENUE_TOLERANCE,
) -> DataFrame:
    """Return both revenue totals if they differ by more than ``tolerance``."""
    return (
        revenue_totals(fact_order_items, partner_orders, tolerance)
        .filter(col("status") == FAIL)
        .drop("status")
    )


def early_review_count(
    fact_reviews: DataFrame, baseline: int = EARLY_REVIEW_BASELINE
) -> DataFrame:
    """Return one row with the count of reviews created before their order date, the baseline, and the status."""
    count_df = fact_reviews.filter(EARLY_REVIEW).agg(count("*").alias("anomaly_count"))
    return count_df.withColumns(
        {
            "baseline": lit(baseline).cast("long"),
            "status": status(col("anomaly_count") > baseline),
        }
    )


def revenue_totals(
    fact_order_items: DataFrame,
    partner_orders: DataFrame,
    tolerance: Decimal = REVENUE_TOLERANCE,
) -> DataFrame:
    """Return one row with the revenue totals of the item fact table and the seller-orders model, and the status."""
    unioned = fact_order_items.select("price").unionByName(
        partner_orders.select("item_revenue"), allowMissingColumns=True
    )
    totals = unioned.agg(
        money_sum("price").alias("source_revenue"),
        money_sum("item_revenue").alias("partner_revenue"),
    )
    return totals.withColumn(
        "status",
        status(F.abs(col("source_revenue") - col("partner_revenue")) > tolerance),
    )


def rate_ranges(seller_months: DataFrame) -> DataFrame:
    """Return each rate's non-null and null counts, min, max, and number of values outside [0, 1]."""

    def summarize_rate(rate: str) -> Column:
        return struct(
            lit(rate).alias("rate_name"),
            count(rate).alias("rows_checked"),
            count_if(col(rate).isNull()).alias("null_rows"),
            F.min(rate).alias("lowest"),
            F.max(rate).alias("highest"),
            count_if(~col(rate).between(0, 1)).alias("failures"),
        )

    return seller_months.agg(array(*map(summarize_rate, RATES)).alias("rates")).select(
        inline("rates")
    )
