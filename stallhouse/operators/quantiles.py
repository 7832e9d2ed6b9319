"""Exact, interpolated quantiles that, unlike ``percentile``, never hold a group's values in a single buffer."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, lit, when

from stallhouse.operators.ranking import with_running_totals

MAX_WINDOW_ROWS = 100_000


@dataclass(frozen=True)
class Quantile:
    """A quantile specification: output ``name``, input ``column`` and probability ``share`` (0 to 1)."""

    name: str
    column: str
    share: float


def exact_quantiles(
    df: DataFrame,
    quantiles: Sequence[Quantile],
    by: Sequence[str] = (),
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Return one row per group with a column per quantile, ignoring nulls. ``df`` is read twice, so materialize it.

    Values are pre-aggregated into counts before the shuffle. Above ``max_window_rows`` input rows, the distinct values
    are range-partitioned for a distributed sort; this affects performance only, not the result.
    """
    names = [quantile.name for quantile in quantiles]
    values = df.select(
        *by, *[col(q.column).cast("double").alias(q.name) for q in quantiles]
    )
    histogram = (
        values.unpivot(list(by), names, "name", "value")
        .groupBy(*by, "name", "value")
        .count()
    )
    cumulative_counts = with_positions(
        histogram, [*by, "name"], in_ranges=df.count() > max_window_rows
    )
    quantile_exprs = [
        quantile_from_positions(q.share, col("name") == q.name).alias(q.name)
        for q in quantiles
    ]
    return cumulative_counts.groupBy(*by).agg(*quantile_exprs)


def with_positions(
    histogram: DataFrame, by: Sequence[str], in_ranges: bool
) -> DataFrame:
    """Add each group's cumulative (``passed``) and total (``size``) counts to a (``value``, ``count``) histogram.

    Unless ``in_ranges`` is set, a single task sorts each group's distinct values, so their cardinality must be low.
    """
    non_null_count = when(col("value").isNotNull(), col("count"))
    if in_ranges:
        cumulative_counts = with_running_totals(
            histogram, {"passed": non_null_count}, [asc("value")], by
        )
        return cumulative_counts.withColumnRenamed("final_passed", "size")
    running_window = Window.partitionBy(*by).orderBy("value")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "passed": F.sum(non_null_count).over(running_window),
            "size": F.sum(non_null_count).over(full_window),
        }
    )


def quantile_from_positions(
    probability: float, condition: Column | None = None
) -> Column:
    """Aggregate the ``with_positions`` output to the quantile at zero-based position ``probability * (n - 1)``.

    The position uses decimal arithmetic, so a quantile that falls on an observed value returns exactly that value.
    """
    position = (col("size") - 1) * lit(Decimal(str(probability)))
    if condition is not None:
        position = when(condition, position)
    value = col("value").cast("double")
    lower = F.min(when(col("passed") > position, value))
    upper = F.min(when(col("passed") - 1 >= position, value))
    return lower + (upper - lower) * F.max((position % 1).cast("double"))
