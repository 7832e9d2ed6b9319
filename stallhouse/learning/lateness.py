"""Estimate each seller's tendency to deliver late, adjusted for destination and month.

The expected late rate is the global rate times a seller factor times a *cell* factor, where a cell is a month and
destination state. Each factor is the ratio of observed to expected late deliveries, with add-one smoothing to keep
small samples near 1. Seller and cell factors depend on each other and are updated alternately until convergence.

Plain fixed-point iteration slows down as counts grow, because scaling all seller factors up and all cell factors down
barely changes the fit. Each iteration therefore solves for that common scale exactly, and Anderson mixing over recent
iterations accelerates the remaining slow components.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    ln,
)

from stallhouse.operators.joins import skew_join
from stallhouse.scratch import materialize_to_parquet

_CELL = ["order_month", "customer_state"]
_MAX_ITERATIONS = 1000
_MIXING_HISTORY_SIZE = 8


def adjusted_lateness(seller_orders: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    """Return each seller's total and late delivery counts and ``lateness_factor`` (1 is expected, higher is worse)."""
    valid = seller_orders.dropna(subset=["seller_id", "order_month", "is_late"])
    counts = valid.groupBy("seller_id", *_CELL).agg(
        count("*").alias("deliveries"), F.sum("is_late").alias("late")
    )
    return fit_lateness_factors(counts, tolerance)


def fit_lateness_factors(
    counts: DataFrame, tolerance: float = 1e-10, max_iterations: int = _MAX_ITERATIONS
) -> DataFrame:
    """Fit lateness factors from ``deliveries`` and ``late`` per seller and cell. Only aggregates are collected."""
    counts = materialize_to_parquet(counts, "lateness-counts")
    total_exprs = [
        "count(DISTINCT seller_id)",
        "ifnull(sum(late), 0)",
        "ifnull(sum(late) / sum(deliveries), 0)",
    ]
    seller_count, late_count, late_rate = counts.selectExpr(*total_exprs).first()

    def update_factors(
        fixed_factors: DataFrame, join_keys: list[str], group_keys: list[str]
    ) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("deliveries", "late")]
        expected = (late_rate * expr("sum(deliveries * factor)")).alias("expected")
        totals = (
            skew_join(counts, fixed_factors.select(*join_keys, "factor"), join_keys)
            .groupBy(*group_keys)
            .agg(*sums, expected)
        )
        return totals.withColumn("factor", (1 + col("late")) / (1 + col("expected")))

    empty_history = expr("CAST(array() AS array<double>)")
    initial_state = {
        "guess": lit(0.0),
        "results": empty_history,
        "changes": empty_history,
    }
    cells = counts.select(*_CELL).distinct().withColumns(initial_state)
    history_size, last_error = 0, math.inf
    for _ in range(max_iterations):
        sellers = update_factors(
            cells.withColumn("factor", exp("guess")), _CELL, ["seller_id"]
        )
        if last_error < tolerance or not late_count:
            return sellers.selectExpr(
                "seller_id",
                "deliveries",
                "late AS late_deliveries",
                "factor AS lateness_factor",
            )
        updated = materialize_to_parquet(
            update_factors(sellers, ["seller_id"], _CELL).join(cells, _CELL),
            "lateness-cells",
        )
        log_factor = ln("factor") - _log_scale(updated, seller_count, late_count)
        latest = {"results": log_factor, "changes": log_factor - col("guess")}
        history = {
            name: array_prepend(F.slice(name, 1, history_size), value)
            for name, value in latest.items()
        }
        updated = updated.withColumns(history).select(*cells.columns)

        error, weights = _mixing_weights(updated, history_size)
        if history_size > 1 and error > 2 * last_error:
            cells, history_size = cells.withColumn("guess", col("results")[0]), 0
            continue
        results = col("results")
        correction = sum(
            (weight * (results[i] - results[0]) for i, weight in enumerate(weights, 1)),
            lit(0.0),
        )
        cells = updated.withColumn(
            "guess", results[0] + greatest(lit(-2.0), least(lit(2.0), correction))
        )
        history_size, last_error = min(history_size + 1, _MIXING_HISTORY_SIZE), error
    raise RuntimeError("The lateness factors did not converge")


def _log_scale(cells: DataFrame, seller_count: int, late_count: int) -> float:
    """Return the log of the scale by which to multiply seller factors and divide cell factors.

    The scale makes ``sum(factor - 1)`` equal for sellers and cells, as it is at convergence.
    """
    cell_count, cell_factor_sum, expected = cells.selectExpr(
        "count(*)", "sum(factor)", "sum(exp(guess) * expected)"
    ).first()
    seller_factor_sum = seller_count + late_count - expected
    count_diff = seller_count - cell_count
    root = math.sqrt(count_diff * count_diff + 4 * seller_factor_sum * cell_factor_sum)
    return math.log(
        (count_diff + root) / (2 * seller_factor_sum)
        if count_diff >= 0
        else 2 * cell_factor_sum / (root - count_diff)
    )


def _mixing_weights(cells: DataFrame, history_size: int) -> tuple[float, list[float]]:
    """Return the latest maximum absolute residual and the least-squares Anderson weights for earlier iterations."""
    terms = [
        "changes[0]",
        *[f"(changes[{i}] - changes[0])" for i in range(1, history_size + 1)],
    ]
    rows, columns = np.triu_indices(len(terms))
    products = [
        f"sum({terms[row]} * {terms[column]})" for row, column in zip(rows, columns)
    ]
    error, *sums = cells.selectExpr("max(abs(changes[0]))", *products).first()
    gram = np.zeros((len(terms), len(terms)))
    gram[rows, columns] = gram[columns, rows] = sums
    norms = np.sqrt(np.diag(gram)[1:]) + 1e-100
    scaled_weights, *_ = np.linalg.lstsq(
        gram[1:, 1:] / np.outer(norms, norms), -gram[0, 1:] / norms, rcond=1e-12
    )
    return error, (scaled_weights / norms).tolist()
