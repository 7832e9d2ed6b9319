"""Row numbers and running totals over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct

from stallhouse.functions.numbers import zero_if_null
from stallhouse.scratch import materialize


def with_running_totals(
    df: DataFrame,
    totals: Mapping[str, Column],
    order_by: Sequence[Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group running total ``<name>`` and group total ``final_<name>`` for each expression in ``totals``.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned, summed within each
    partition and offset by the totals of preceding partitions, so only one subtotal per partition is combined centrally.
    ``order_by`` should end with an ID so that long runs of ties can be split across partitions. Nulls count as 0.
    """
    partitioned = df.repartitionByRange(*by, *order_by).withColumns(
        {"_group": struct(lit(0), *by), "_range": spark_partition_id()}
    )
    # Range boundaries are sampled, so materialize to give both branches below the same partition assignment.
    partitioned = materialize(partitioned)

    group_window = Window.partitionBy("_group").orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(*[F.sum(value).alias(name) for name, value in totals.items()])
        .withColumns(
            {f"_before_{name}": F.sum(name).over(preceding_window) for name in totals}
        )
        .withColumns(
            {
                f"final_{name}": zero_if_null(F.sum(name).over(full_window))
                for name in totals
            }
        )
        .drop(*totals)
    )

    running_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = partitioned.withColumns(
        {name: F.sum(value).over(running_window) for name, value in totals.items()}
    )
    running_totals = [
        (zero_if_null(f"_before_{name}") + zero_if_null(name)).alias(name)
        for name in totals
    ]
    return local_sums.join(offsets, ["_group", "_range"]).select(
        *df.columns, *running_totals, *[f"final_{n}" for n in totals]
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], limit: int = 1
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked in ``place``. Spark applies the limit per task before shuffling."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def with_rank(
    df: DataFrame, name: str, order_by: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive, 1-based row number within each group."""
    return with_running_totals(df, {name: lit(1)}, order_by, by).drop(f"final_{name}")
