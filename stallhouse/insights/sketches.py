"""Approximate distinct counts and quantiles from small, mergeable sketches, for low-latency dashboards."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from stallhouse.functions.dates import month_start, seconds_between
from stallhouse.models.segments import BENCHMARKS

# 2^14 buckets give distinct counts a standard error of 0.8%. Small sets use far less space and are nearly exact.
LOG_BUCKETS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _aggregate_grouping_sets(
    df: DataFrame,
    columns: Sequence[str],
    levels: Mapping[str, Sequence[str]],
    *aggregates: Column,
) -> DataFrame:
    """Aggregate over named grouping sets of ``columns``, with each set's name in the ``level`` column."""

    def get_grouping_id(group_columns: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in group_columns
        )

    level = coalesce(
        *[
            when(grouping_id() == get_grouping_id(group_columns), name)
            for name, group_columns in levels.items()
        ]
    )
    grouped = df.groupingSets(list(levels.values()), *columns).agg(
        *aggregates, level.alias("level")
    )
    return grouped.select("level", *grouped.columns[:-1])


def build_reach_sketches(items: DataFrame) -> DataFrame:
    """Count items sold to known customers and build a HyperLogLog sketch of those customers, per seller and month."""
    valid_items = items.dropna(subset=["seller_id", "order_date", "customer_unique_id"])
    # Hash the ID first because the sketch would skip an empty string.
    customer_sketch = hll_sketch_agg(xxhash64("customer_unique_id"), LOG_BUCKETS)
    return valid_items.groupBy(
        "seller_id", month_start("order_date").alias("order_month")
    ).agg(count("*").alias("item_count"), customer_sketch.alias("persons"))


def customer_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per seller-month, seller, month and overall, using only the sketches."""

    def estimate_customers(sketch: Column) -> Column:
        return hll_sketch_estimate(sketch).alias("approx_customers")

    per_seller_month = sketches.select(
        lit("seller_month").alias("level"),
        "seller_id",
        "order_month",
        "item_count",
        estimate_customers(col("persons")),
    )
    rolled_up = _aggregate_grouping_sets(
        sketches,
        ("seller_id", "order_month"),
        {"seller": ["seller_id"], "month": ["order_month"], "all": []},
        F.sum("item_count").alias("item_count"),
        estimate_customers(hll_union_agg("persons")),
    )
    return per_seller_month.unionByName(rolled_up)


def monthly_benchmarks(monthly_metrics: DataFrame) -> DataFrame:
    """Estimate each portfolio benchmark per month, in one pass with one small shuffle."""
    estimates = [
        struct(
            lit(benchmark.name).alias("benchmark"),
            count(benchmark.column).alias("value_count"),
            percentile_approx(benchmark.column, benchmark.share, QUANTILE_ACCURACY)
            .cast("double")
            .alias("estimate"),
        )
        for benchmark in BENCHMARKS
    ]
    per_month = (
        monthly_metrics.dropna(subset="order_month")
        .groupBy("order_month")
        .agg(array(*estimates).alias("estimates"))
    )
    return per_month.select("order_month", inline("estimates")).filter(
        col("value_count") > 0
    )


def delivery_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 hours from purchase to delivery per state and month, per state, and overall."""
    hours = (
        seconds_between("order_purchase_at", "order_delivered_customer_at").cast(
            "double"
        )
        / 3600
    )
    delivery_times = orders.dropna(subset="delivery_days").select(
        "customer_state",
        month_start("order_purchase_at").alias("order_month"),
        hours.alias("hours"),
    )
    percentiles = (50, 90, 99)
    estimates = _aggregate_grouping_sets(
        delivery_times.filter(col("hours") >= 0),
        ("customer_state", "order_month"),
        {
            "state_month": ["customer_state", "order_month"],
            "state": ["customer_state"],
            "all": [],
        },
        count("*").alias("order_count"),
        percentile_approx(
            "hours", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
        ).alias("hours"),
    )
    return estimates.withColumns(
        {f"p{p}_hours": col("hours")[i] for i, p in enumerate(percentiles)}
    ).drop("hours")
