"""Weekly at-risk seller queue and follow-up analysis of queued sellers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    date_sub,
    desc,
    desc_nulls_last,
    explode,
    expr,
    inline,
    struct,
    unix_date,
    when,
)

from stallhouse.functions.dates import week_start, week_offset_dates
from stallhouse.functions.numbers import zero_if_null, safe_divide
from stallhouse.models import measures, segments
from stallhouse.models.marts import CALENDAR_END, CALENDAR_START
from stallhouse.operators.ranking import with_rank
from stallhouse.operators.rows import union_all

WINDOW_WEEKS = 13
HORIZON_DAYS = (30, 60)
_ORDER_COUNTS = (
    "order_count",
    "delivered_orders",
    "late_orders",
    "reviewed_orders",
    "low_review_orders",
)


def aggregate_seller_days(partner_orders: DataFrame) -> DataFrame:
    """Aggregate service measures by non-null seller and date. One row per seller-day limits downstream skew."""
    valid_orders = partner_orders.dropna(subset=["seller_id", "order_date"])
    return valid_orders.groupBy("seller_id", "order_date").agg(
        *measures.additive_measure_exprs()
    )


def weekly_queue_status(seller_days: DataFrame) -> DataFrame:
    """For each Monday, return the sellers with enough orders in the trailing 13 weeks, with a ``queued`` flag.

    Every seller in the window contributes to that Monday's benchmarks, regardless of order count.
    """
    # Repartition by seller before exploding each week into its 13 Mondays, to avoid shuffling the exploded rows.
    by_seller = seller_days.repartition("seller_id")
    weekly_totals = by_seller.groupBy(
        "seller_id", week_start("order_date").alias("week")
    ).agg(*measures.rollup_exprs())
    window_totals = (
        weekly_totals.withColumn(
            "queue_date", explode(week_offset_dates("week", range(1, WINDOW_WEEKS + 1)))
        )
        .filter(col("queue_date").between(CALENDAR_START, CALENDAR_END))
        .groupBy("queue_date", "seller_id")
        .agg(*measures.rollup_exprs())
    )
    metric_cols = [
        "order_count",
        "item_revenue",
        *[benchmark.column for benchmark in segments.SERVICE_BENCHMARKS],
    ]
    metrics = measures.with_rates(window_totals).select(
        "queue_date", "seller_id", *metric_cols
    )
    benchmarked = segments.with_benchmarks(
        metrics, segments.SERVICE_BENCHMARKS, period="queue_date"
    )
    return benchmarked.filter(col("order_count") >= segments.MIN_ORDERS).select(
        "queue_date",
        "seller_id",
        segments.is_at_risk().alias("queued"),
        segments.breach_count().alias("breach_count"),
        *metric_cols,
    )


def with_queue_history(queue_status: DataFrame) -> DataFrame:
    """Add ``is_new`` (queued this week but not the previous week) and ``ever_queued`` (queued this week or earlier)."""
    prior_weeks = (
        Window.partitionBy("seller_id")
        .orderBy("queue_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_queued_date = F.max(when(col("queued"), col("queue_date"))).over(prior_weeks)
    return queue_status.withColumns(
        {
            "is_new": col("queued")
            & ~last_queued_date.eqNullSafe(date_sub("queue_date", 7)),
            "ever_queued": col("queued") | last_queued_date.isNotNull(),
        }
    )


def weekly_at_risk_queue(queue_status: DataFrame) -> DataFrame:
    """Rank each Monday's queued sellers by contact priority: most breaches first, then highest revenue."""
    queue = with_queue_history(queue_status.filter("queued")).drop(
        "queued", "ever_queued"
    )
    priority_order = [
        desc("breach_count"),
        desc_nulls_last("item_revenue"),
        asc("seller_id"),
    ]
    leading_cols = ["queue_date", "seller_id", "priority", "is_new"]
    ranked = with_rank(queue, "priority", priority_order, by=["queue_date"])
    return ranked.select(
        *leading_cols, *[name for name in queue.columns if name not in leading_cols]
    )


def with_window_totals(
    seller_weeks: DataFrame,
    seller_days: DataFrame,
    measure_cols: Sequence[str],
    windows: Mapping[str, tuple[int, int]],
) -> DataFrame:
    """Add a struct of per-seller totals for each window, given as inclusive day offsets from ``queue_date``.

    Avoids a range join by unioning weekly and daily rows into one timeline per seller, bounded in size by the calendar.
    """
    daily = seller_days.select(
        "seller_id", "order_date", struct(*measure_cols).alias("daily")
    )
    timeline = union_all([seller_weeks, daily]).withColumn(
        "day", unix_date(coalesce("queue_date", "order_date"))
    )

    def sum_range(start_offset: int, end_offset: int) -> Column:
        window = (
            Window.partitionBy("seller_id")
            .orderBy("day")
            .rangeBetween(start_offset, end_offset)
        )
        return struct(
            *[
                zero_if_null(F.sum(f"daily.{name}").over(window)).alias(name)
                for name in measure_cols
            ]
        )

    totals = timeline.select(
        *seller_weeks.columns,
        *[sum_range(*bounds).alias(name) for name, bounds in windows.items()],
    )
    return totals.dropna(subset="queue_date")


def followup_comparison(queue_status: DataFrame, seller_days: DataFrame) -> DataFrame:
    """Compare service metrics before and after each Monday for newly queued sellers and sellers not yet queued.

    Sellers are queued after a period of poor service, so expect regression to the mean; the comparison cohort only
    captures seasonality. For an estimate of the causal effect of contacting them, see ``learning.intervention``.
    """
    cohort = when(col("is_new"), "entered").when(~col("ever_queued"), "comparison")
    members = (
        with_queue_history(queue_status)
        .select("queue_date", "seller_id", cohort.alias("cohort"))
        .dropna()
    )
    windows = {f"before_{n}": (-n, -1) for n in HORIZON_DAYS} | {
        f"after_{n}": (0, n - 1) for n in HORIZON_DAYS
    }
    horizons = [
        expr(f"struct({n} AS horizon_days, before_{n} AS before, after_{n} AS after)")
        for n in HORIZON_DAYS
    ]
    periods = ("before", "after")

    def rate_exprs(name: str, numerator: str, denominator: str) -> list[Column]:
        return [
            safe_divide(F.sum(f"{p}.{numerator}"), F.sum(f"{p}.{denominator}")).alias(
                f"{name}_{p}"
            )
            for p in periods
        ]

    cohorts = (
        with_window_totals(members, seller_days, _ORDER_COUNTS, windows)
        .select("queue_date", "cohort", inline(array(*horizons)))
        .groupBy("queue_date", "cohort", "horizon_days")
        .agg(
            count("*").alias("sellers"),
            *[F.sum(f"{p}.order_count").alias(f"orders_{p}") for p in periods],
            *rate_exprs("late_rate", "late_orders", "delivered_orders"),
            *rate_exprs("low_review_rate", "low_review_orders", "reviewed_orders"),
        )
    )
    has_new_entries = F.max(col("cohort") == "entered").over(
        Window.partitionBy("queue_date")
    )
    return (
        cohorts.withColumn("anyone_entered", has_new_entries)
        .filter("anyone_entered")
        .drop("anyone_entered")
    )
