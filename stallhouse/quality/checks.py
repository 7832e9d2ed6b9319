"""Data quality checks, each applying a rule to a model column.

A check declares the metrics to collect and how to derive a failure count from their per-value totals. This lets any
number of checks share one scan of each model and one aggregation; see ``gate``. Each check can also return its
violations for debugging.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame

from stallhouse.models.catalog import Models
from stallhouse.quality import rules


@dataclass(frozen=True)
class CheckMetric:
    """A metric defined by SQL expressions: the sum of ``amount`` per ``value`` over a model's rows matching ``where``.

    Totals with the same ``domain`` and value are aggregated into one row. A metric without a domain only counts rows.
    """

    model: str
    where: str
    domain: str | None = None
    value: str = "NULL"
    amount: str = "1"


@dataclass(frozen=True)
class Check:
    """A check definition. ``failures`` is a SQL expression over the per-value metric totals, ``{0}`` and ``{1}``.

    A check with a ``baseline`` reports one failure if the summed failures exceed it, and none otherwise.
    """

    model: str
    check_type: str
    column_name: str
    evidence: Sequence[CheckMetric]
    failures: str
    violations: Callable[[Models], DataFrame]
    baseline: int | None = None


def _value_count_metric(
    model: str, column: str, domain: str | None = None
) -> CheckMetric:
    return CheckMetric(
        model, f"{column} IS NOT NULL", domain or f"{model}.{column}", column
    )


def row_count(model: str) -> Check:
    """Build a pseudo-check that counts a model's rows during the shared scan by reporting each as a failure."""
    return Check(
        model,
        "row_count",
        "*",
        [CheckMetric(model, "true")],
        "{0}",
        lambda models: models[model],
    )


def not_null(model: str, column: str) -> Check:
    """Build a check that reports one failure per row where the column is null."""

    def find_violations(models: Models) -> DataFrame:
        return rules.check_not_null(models[model], column)

    metrics = [CheckMetric(model, f"{column} IS NULL")]
    return Check(model, "not_null", column, metrics, "{0}", find_violations)


def unique(model: str, column: str) -> Check:
    """Build a check that reports one failure per duplicated value."""

    def find_violations(models: Models) -> DataFrame:
        return rules.check_unique(models[model], column)

    metrics = [_value_count_metric(model, column)]
    return Check(model, "unique", column, metrics, "{0} > 1", find_violations)


def accepted_values(model: str, column: str, accepted: Sequence[str]) -> Check:
    """Build a check that reports one failure per distinct value not in ``accepted``."""

    def find_violations(models: Models) -> DataFrame:
        return rules.check_accepted_values(models[model], column, accepted)

    metrics = [
        CheckMetric(
            model,
            f"{column} NOT IN ({', '.join(map(repr, accepted))})",
            f"{model}.{column}",
            column,
        )
    ]
    return Check(model, "accepted_values", column, metrics, "1", find_violations)


def relationships(
    model: str, column: str, parent: str, parent_column: str | None = None
) -> Check:
    """Build a check that reports one failure per orphan row. Keys are counted on both sides to avoid a join."""
    parent_key = parent_column or column

    def find_violations(models: Models) -> DataFrame:
        return rules.check_relationships(
            models[model], column, models[parent], parent_key
        )

    metrics = [
        _value_count_metric(model, column, f"{parent}.{parent_key}"),
        _value_count_metric(parent, parent_key),
    ]
    return Check(
        model,
        "relationships",
        column,
        metrics,
        "IF({1} IS NULL, {0}, 0)",
        find_violations,
    )


def no_negative_payments() -> Check:
    """Build a check that reports one failure per negative payment."""

    def find_violations(models: Models) -> DataFrame:
        return rules.check_no_negative_payments(models["fact_payments"])

    metrics = [CheckMetric("fact_payments", rules.NEGATIVE_PAYMENT)]
    return Check(
        "fact_payments",
        "non_negative",
        "payment_value",
        metrics,
        "{0}",
        find_violations,
    )


def rates_in_range() -> Check:
    """Build a check that reports one failure per seller-month with a rate outside [0, 1]."""
    model = "partner_monthly_performance"

    def find_violations(models: Models) -> DataFrame:
        return rules.check_rates_in_range(models[model])

    return Check(
        model,
        "rates_in_range",
        "rates",
        [CheckMetric(model, rules.RATE_OUT_OF_RANGE)],
        "{0}",
        find_violations,
    )


def review_before_order(baseline: int = rules.EARLY_REVIEW_BASELINE) -> Check:
    """Build a check that reports one failure if more than ``baseline`` reviews predate their order."""

    def find_violations(models: Models) -> DataFrame:
        return rules.check_review_before_order(models["fact_reviews"], baseline)

    metrics = [CheckMetric("fact_reviews", rules.EARLY_REVIEW)]
    return Check(
        "fact_reviews",
        "review_before_order",
        "review_creation_at",
        metrics,
        "{0}",
        find_violations,
        baseline,
    )


def revenue_reconciles(tolerance: Decimal = rules.REVENUE_TOLERANCE) -> Check:
    """Build a check that seller-order and item fact revenue match within ``tolerance``. Both are summed in cents."""
    model = "partner_order_performance"

    def find_violations(models: Models) -> DataFrame:
        return rules.check_revenue_reconciles(
            models["fact_order_items"], models[model], tolerance
        )

    metrics = [
        CheckMetric(model, "true", "revenue", amount="item_revenue * 100"),
        CheckMetric("fact_order_items", "true", "revenue", amount="price * 100"),
    ]
    failures_sql = f"abs({{0}} - {{1}}) > {tolerance * 100}"
    return Check(
        model,
        "revenue_reconciles",
        "item_revenue",
        metrics,
        failures_sql,
        find_violations,
    )
