"""Two regression models missing from Spark ML. Spark aggregates the cross products; NumPy solves the small system."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from stallhouse.functions.numbers import zero_if_null
from stallhouse.operators.joins import skew_join
from stallhouse.scratch import materialize

_MAX_NEWTON_STEPS = 100


def _sums_of_products(
    left_cols: Sequence[str], right_cols: Sequence[str], weight: str = "1D"
) -> Column:
    """Build an aggregate expression for the weighted cross-product matrix of the left and right columns."""
    rows = (
        ", ".join(f"coalesce(sum({weight} * {a} * {b}), 0)" for b in right_cols)
        for a in left_cols
    )
    return expr(f"array({', '.join(f'array({row})' for row in rows)})")


def _dot(terms: Sequence[str], coefficients: np.ndarray) -> Column:
    return sum(
        col(term) * float(coefficient) for term, coefficient in zip(terms, coefficients)
    )


def fit_ridge_logistic(
    df: DataFrame, terms: Sequence[str], label: str
) -> tuple[np.ndarray, int]:
    """Fit an L2-regularised logistic regression and return the coefficients and row count.

    Minimises the total log loss plus half the squared L2 norm of the coefficients. Every term is penalised, including
    any intercept, so the minimum is unique for any data. Newton's method with step halving converges in a few passes
    over the distinct rows.
    """
    counts_df = materialize(df.groupBy(*terms, label).count())

    def evaluate(coefficients: np.ndarray) -> tuple[float, np.ndarray, int]:
        scored = counts_df.withColumn("_z", _dot(terms, coefficients)).withColumn(
            "_p", expr("1 / (1 + exp(-_z))")
        )
        [(loss, [gradient], hessian, row_count)] = scored.agg(
            zero_if_null(
                expr(
                    f"sum(count * (greatest(_z, 0) + log1p(exp(-abs(_z))) - {label} * _z))"
                )
            ),
            _sums_of_products([f"(_p - {label})"], terms, "count"),
            _sums_of_products(terms, terms, "count * _p * (1 - _p)"),
            zero_if_null(F.sum("count")),
        ).collect()
        step = np.linalg.solve(hessian + np.eye(len(terms)), gradient + coefficients)
        return loss + coefficients @ coefficients / 2, step, row_count

    coefficients = np.zeros(len(terms))
    loss, step, row_count = evaluate(coefficients)
    for _ in range(_MAX_NEWTON_STEPS):
        # Convergence is quadratic near the minimum, so the next step would be about 1e-12.
        if np.abs(step).max() < 1e-6:
            return coefficients - step, row_count
        next_loss, next_step, _ = evaluate(coefficients - step)
        if next_loss > loss * (1 + 1e-9):
            step = step / 2
        else:
            coefficients, loss, step = coefficients - step, next_loss, next_step
    raise RuntimeError("The logistic regression did not converge")


@dataclass(frozen=True)
class Estimate:
    """A coefficient and its standard error."""

    value: float
    standard_error: float


def estimate_stratified_effect(
    df: DataFrame, controls: Sequence[str], strata: Sequence[str], cluster_col: str
) -> Estimate | None:
    """Estimate the effect of ``treated`` on ``outcome``, using ``assigned`` as the instrumental variable.

    Uses two-stage least squares, weighted by ``weight``, with the controls and stratum fixed effects. The standard
    error is clustered on ``cluster_col``. Returns None if assignment has no effect on treatment after adjusting for
    strata and controls.
    """
    terms = ["treated", *controls]
    instruments = ["assigned", *controls]
    columns = ["outcome", "assigned", *terms]
    means = df.groupBy(*strata).agg(
        *[expr(f"sum(weight * {c}) / sum(weight) AS _mean_{c}") for c in columns]
    )
    deviations = [f"{column} - _mean_{column} AS {column}" for column in columns]
    centred = materialize(
        skew_join(df, means, strata).selectExpr(cluster_col, "weight", *deviations)
    )

    [(products,)] = centred.agg(
        _sums_of_products(instruments, [*terms, "outcome"], "weight")
    ).collect()
    gram = np.array(products)[:, :-1]
    moments = np.array(products)[:, -1]
    inverse = np.linalg.pinv(gram, rcond=1e-10)
    if abs(gram[0, 0]) < 1e-9 or not np.isclose(inverse[0] @ gram[:, 0], 1):
        return None

    coefficients = inverse @ moments
    influence = (
        col("weight")
        * (col("outcome") - _dot(terms, coefficients))
        * _dot(instruments, inverse[0])
    )
    per_cluster = centred.groupBy(cluster_col).agg(F.sum(influence).alias("influence"))
    [(sum_squares, num_clusters)] = per_cluster.agg(
        F.sum(col("influence") ** 2), count("*")
    ).collect()
    return Estimate(
        float(coefficients[0]),
        (sum_squares * num_clusters / max(num_clusters - 1, 1)) ** 0.5,
    )
