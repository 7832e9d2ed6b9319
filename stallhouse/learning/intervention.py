"""Estimate the causal effect of contacting a seller on their late-delivery and low-review rates.

Sellers are contacted after a period of poor performance, so regression to the mean inflates any before/after estimate.
Each contacted seller is instead compared with a control group: sellers in the same state who were eligible in the same
week but not yet contacted, controlling for order volume and for recent and lifetime performance.

Some control sellers are themselves contacted before the horizon ends. Excluding them would bias the group towards good
performers, so they are kept, and the difference is scaled up for the share of their orders placed after contact. The
estimate assumes no unmeasured confounders affect both who was contacted and their later performance.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain, product
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, ln, struct, to_date, when

from stallhouse.concurrency import run_concurrently
from stallhouse.functions.dates import seconds_between, week_start
from stallhouse.functions.numbers import clip, zero_if_null, safe_divide
from stallhouse.insights.queue import HORIZON_DAYS, WINDOW_WEEKS, with_window_totals
from stallhouse.learning.regression import estimate_stratified_effect
from stallhouse.models.marts import CALENDAR_START
from stallhouse.models.partner_orders import get_distinct_order_sellers
from stallhouse.models.wide import with_seller_state
from stallhouse.operators.joins import skew_join
from stallhouse.operators.rows import create_local_df
from stallhouse.scratch import materialize
from stallhouse.sources.files import escape_glob_path

Outcomes = Mapping[str, tuple[str, str]]

# Each outcome is a ratio, defined by its (numerator, denominator) columns.
OUTCOMES = {
    "late_delivery_rate": ("late_orders", "delivered_orders"),
    "low_review_rate": ("low_review_orders", "reviewed_orders"),
}
DISPATCH_OUTCOMES = {"dispatch_days": ("days_to_carrier", "shipments")}
_LONGEST_DISPATCH_DAYS = 30
# Historical rates are smoothed with this many pseudo-orders, shrinking small samples towards the global rate.
_PRIOR_ORDERS = 20
_SCHEMA = """
    outcome string, horizon_days int, contacted_sellers long, comparison_sellers long,
    rate_after_contact double, rate_without_contact double,
    effect double, standard_error double, effect_low double, effect_high double
"""


def simulate_contacts_on_queue_entry(queue_status: DataFrame) -> DataFrame:
    """Simulate a contact log in which each seller is contacted in the week they first enter the queue."""
    return (
        queue_status.filter("queued")
        .groupBy("seller_id")
        .agg(F.min("queue_date").alias("contact_date"))
    )


def read_contact_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a manually maintained contact log, dropping rows without a seller or a valid date."""
    contacts = spark.read.parquet(escape_glob_path(path)).select(
        "seller_id", col("contact_date").cast("date")
    )
    return contacts.dropna().filter(col("contact_date") >= CALENDAR_START)


def with_dispatch_metrics(
    seller_days: DataFrame, items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Add ``shipments`` and total ``days_to_carrier`` (clipped to 0-30 per shipment) by seller and purchase date."""
    dispatch_days = (
        seconds_between("order_purchase_at", "order_delivered_carrier_at") / 86_400
    )
    dispatched = orders.filter(dispatch_days.isNotNull()).select(
        "order_id",
        to_date("order_purchase_at").alias("order_date"),
        dispatch_days.alias("taken"),
    )
    grouped = skew_join(
        get_distinct_order_sellers(items), dispatched, "order_id"
    ).groupBy("seller_id", "order_date")
    total = F.sum(clip("taken", 0, _LONGEST_DISPATCH_DAYS)).alias("days_to_carrier")
    return seller_days.join(
        grouped.agg(count("*").alias("shipments"), total),
        ["seller_id", "order_date"],
        "full",
    )


def estimate_contact_effects(
    contacts: DataFrame,
    queue_status: DataFrame,
    seller_days: DataFrame,
    sellers: DataFrame,
    outcomes: Outcomes = OUTCOMES,
    confidence: float = 0.95,
) -> DataFrame:
    """Return the contacted sellers' observed rate, counterfactual rate and treatment effect per outcome and horizon.

    ``contacts`` has ``seller_id`` and ``contact_date``; only each seller's first contact is used. A negative effect is
    an improvement. The estimate is null when no contacted seller has a control to compare with.
    """
    baseline_columns = [
        f"{window}_{outcome}"
        for window in ("recent", "lifetime")
        for outcome in outcomes
    ]
    # A linear fit underpredicts outcomes for very poor baselines, and that bias would be mistaken for an effect.
    quadratic_terms = {f"{name}_squared": col(name) ** 2 for name in baseline_columns}
    covariates = ["log_orders", *baseline_columns, *quadratic_terms]
    panel = materialize(
        with_seller_state(
            _build_seller_week_panel(contacts, queue_status, seller_days, outcomes),
            sellers,
        )
    )
    panel = panel.withColumns(quadratic_terms)
    z_score = NormalDist().inv_cdf((1 + confidence) / 2)

    def estimate(outcome_horizon: tuple[str, int]) -> tuple:
        outcome, horizon = outcome_horizon
        observations = panel.select("*", f"{outcome}_{horizon}d.*").filter("weight > 0")
        [(contacted_count, control_count, rate)] = observations.selectExpr(
            "count_if(assigned = 1)",
            "count(DISTINCT IF(assigned = 0, seller_id, NULL))",
            "try_divide(sum(assigned * weight * outcome), sum(assigned * weight))",
        ).collect()
        summary = (outcome, horizon, contacted_count, control_count, rate)
        effect = estimate_stratified_effect(
            observations, covariates, ["queue_date", "seller_state"], "seller_id"
        )
        if effect is None:
            return summary
        value = effect.value
        std_error = effect.standard_error
        return (
            *summary,
            rate - value,
            value,
            std_error,
            value - z_score * std_error,
            value + z_score * std_error,
        )

    estimates = run_concurrently(
        panel.sparkSession, product(outcomes, HORIZON_DAYS), estimate
    )
    return create_local_df(panel.sparkSession, estimates.values(), _SCHEMA)


def _build_seller_week_panel(
    contacts: DataFrame,
    queue_status: DataFrame,
    seller_days: DataFrame,
    outcomes: Outcomes,
) -> DataFrame:
    """Build one row per seller and week eligible for first contact, with baseline rates and follow-up outcomes."""
    first_contacts = contacts.groupBy("seller_id").agg(
        F.min("contact_date").alias("contact_date")
    )
    queue_week = col("queue_date")
    contact_week = week_start("contact_date")
    assigned = queue_week.eqNullSafe(contact_week).cast("double")
    candidates = (
        queue_status.join(first_contacts, "seller_id", "left")
        .filter(contact_week.isNull() | (queue_week <= contact_week))
        .select(
            "seller_id",
            "queue_date",
            assigned.alias("assigned"),
            ln("order_count").alias("log_orders"),
        )
    )

    is_contacted = col("order_date") >= col("contact_date")
    post_contact_counts = {
        f"contacted_{denominator}": when(is_contacted, col(denominator))
        for _, denominator in outcomes.values()
    }
    daily_counts = seller_days.join(first_contacts, "seller_id", "left").withColumns(
        post_contact_counts
    )
    windows = {
        "recent": (-7 * WINDOW_WEEKS, -1),
        "lifetime": (Window.unboundedPreceding, -1),
    }
    windows |= {f"next_{horizon}": (0, horizon - 1) for horizon in HORIZON_DAYS}
    totals = with_window_totals(
        candidates,
        daily_counts,
        [*chain(*outcomes.values()), *post_contact_counts],
        windows,
    )
    [global_rates] = seller_days.agg(
        *[
            zero_if_null(safe_divide(F.sum(numerator), F.sum(denominator)))
            for numerator, denominator in outcomes.values()
        ]
    ).collect()

    metrics = []
    for (outcome, (numerator, denominator)), global_rate in zip(
        outcomes.items(), global_rates
    ):
        for window in ("recent", "lifetime"):
            smoothed_rate = (col(window)[numerator] + _PRIOR_ORDERS * global_rate) / (
                col(window)[denominator] + _PRIOR_ORDERS
            )
            metrics.append(smoothed_rate.alias(f"{window}_{outcome}"))
        for horizon in HORIZON_DAYS:
            horizon_totals = col(f"next_{horizon}")
            follow_up = struct(
                safe_divide(
                    horizon_totals[numerator], horizon_totals[denominator]
                ).alias("outcome"),
                horizon_totals[denominator].alias("weight"),
                safe_divide(
                    horizon_totals[f"contacted_{denominator}"],
                    horizon_totals[denominator],
                ).alias("treated"),
            )
            metrics.append(follow_up.alias(f"{outcome}_{horizon}d"))
    return totals.select(*candidates.columns, *metrics)
