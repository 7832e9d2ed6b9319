"""Revenue breakdowns by seller, category, state, payment method and customer cohort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_if,
    desc,
    expr,
    first,
    grouping,
    grouping_id,
    lag,
    lit,
    row_number,
    when,
)

from stallhouse.functions.dates import month_start, calendar_months_between
from stallhouse.functions.numbers import MONEY, money_sum, zero_if_null, safe_divide
from stallhouse.models.reports import rank_by_revenue
from stallhouse.operators.ranking import with_running_totals
from stallhouse.scratch import materialize_to_parquet

_CUBE_DIMENSIONS = ("order_month", "category", "customer_state")
_CUBE_ROWS_PER_TASK = 250_000


def revenue_pareto(scorecard: DataFrame) -> DataFrame:
    """Build the full Pareto curve: every seller ranked by revenue, with decile and cumulative revenue share."""
    return rank_by_revenue(scorecard).select(
        "revenue_rank",
        "seller_id",
        "item_revenue",
        expr("CAST(10 * (revenue_rank - 1) DIV sellers + 1 AS INT) AS decile"),
        "cumulative_revenue",
        safe_divide("cumulative_revenue", "total").alias("cumulative_share"),
    )


def category_mix(items: DataFrame) -> DataFrame:
    """Aggregate sales by seller and ``category``, with revenue share and rank within the seller and the category."""
    per_order = (
        items.dropna(subset="seller_id")
        .groupBy("seller_id", "category", "order_id")
        .agg(
            count("*").alias("items"),
            F.max("is_late").alias("is_late"),
            F.sum("price").alias("revenue"),
        )
    )
    mix = per_order.groupBy("seller_id", "category").agg(
        F.sum("items").alias("item_count"),
        count("*").alias("order_count"),
        count_if(col("is_late") == 1).alias("late_orders"),
        zero_if_null(money_sum("revenue")).alias("item_revenue"),
    )

    # One category can contain most sellers, so rank it in ranges to avoid skew. A seller has few categories, so a
    # plain window is enough there.
    running_totals = {
        "rank_in_category": lit(1),
        "category_revenue": col("item_revenue"),
    }
    ranked = with_running_totals(
        mix, running_totals, [desc("item_revenue"), asc("seller_id")], by=["category"]
    )
    seller_window = Window.partitionBy("seller_id")
    return ranked.select(
        *mix.columns,
        safe_divide("item_revenue", F.sum("item_revenue").over(seller_window)).alias(
            "share_of_seller"
        ),
        safe_divide("item_revenue", "final_category_revenue").alias(
            "share_of_category"
        ),
        row_number()
        .over(seller_window.orderBy(desc("item_revenue"), "category"))
        .cast("long")
        .alias("rank_in_seller"),
        "rank_in_category",
    )


def revenue_cube(items: DataFrame) -> DataFrame:
    """Build a sales cube by month, category and customer state. ``level`` is a bitmask of the rolled-up columns.

    Distinct counts are not additive, and a plain cube would shuffle every order and seller once per level. Instead,
    for every level, each order and seller is flagged in exactly one base (finest-grain) cell of each group it belongs
    to. The flags can then be summed like the other measures.
    """
    id_columns = ("order_id", "seller_id")
    additive_aggs = {
        "item_count": count("*"),
        "item_revenue": F.sum("price"),
        "freight_value": F.sum("freight_value"),
    }
    is_seller_row = grouping("order_id") == 1
    # One row per (base cell, order) and one per (base cell, seller), so no ID has more rows than there are cells.
    cells = materialize_to_parquet(
        items.withColumn("order_month", month_start("order_date"))
        .groupingSets(
            [(*_CUBE_DIMENSIONS, name) for name in id_columns],
            *_CUBE_DIMENSIONS,
            *id_columns,
        )
        .agg(
            *[
                when(is_seller_row, agg_expr).alias(name)
                for name, agg_expr in additive_aggs.items()
            ]
        ),
        "cube-cells",
    )
    # Each task buffers its rows in three sorts at once, so size partitions by row count rather than compressed bytes.
    num_partitions = max(
        cells.count() // _CUBE_ROWS_PER_TASK + 1,
        items.sparkSession.sparkContext.defaultParallelism,
    )
    cells = cells.repartition(num_partitions, *id_columns)

    # Every subset of the three dimensions is a prefix of one of their rotations, so three sorts cover all eight levels.
    # For each sort, record the 1-based position of the first column that differs from the previous row, or 0 for an
    # ID's first row.
    rotations = [
        _CUBE_DIMENSIONS[start:] + _CUBE_DIMENSIONS[:start]
        for start in range(len(_CUBE_DIMENSIONS))
    ]
    for sort_columns in rotations:
        id_window = Window.partitionBy(*id_columns).orderBy(*sort_columns)
        first_change = when(row_number().over(id_window) == 1, 0)
        for position, name in enumerate(sort_columns, 1):
            first_change = first_change.when(
                ~lag(name).over(id_window).eqNullSafe(col(name)), position
            )
        cells = cells.withColumn(f"change_by_{sort_columns[0]}", first_change)

    def is_first_in_group(level: int) -> Column:
        group_columns = [
            name
            for bit, name in enumerate(reversed(_CUBE_DIMENSIONS))
            if not level >> bit & 1
        ]
        sort_columns = next(
            rotation
            for rotation in rotations
            if set(rotation[: len(group_columns)]) == set(group_columns)
        )
        return col(f"change_by_{sort_columns[0]}") <= len(group_columns)

    levels = range(2 ** len(_CUBE_DIMENSIONS))
    cell_totals = (
        cells.withColumns(
            {f"marks_{level}": is_first_in_group(level) for level in levels}
        )
        .groupBy(*_CUBE_DIMENSIONS)
        .agg(
            *[F.sum(name).alias(name) for name in additive_aggs],
            *[
                array(
                    *[count(when(col(f"marks_{n}"), col(key))) for n in levels]
                ).alias(key)
                for key in id_columns
            ],
        )
    )
    rolled_up = cell_totals.cube(*_CUBE_DIMENSIONS).agg(
        grouping_id().cast("int").alias("level"),
        F.sum("item_count").alias("item_count"),
        *[
            array(*[F.sum(col(name)[level]) for level in levels]).alias(name)
            for name in id_columns
        ],
        money_sum("item_revenue").alias("item_revenue"),
        money_sum("freight_value").alias("freight_value"),
    )
    count_exprs = [
        "item_count",
        "order_id[level] AS order_count",
        "seller_id[level] AS seller_count",
    ]
    return rolled_up.selectExpr(
        "level", *_CUBE_DIMENSIONS, *count_exprs, "item_revenue", "freight_value"
    )


def payment_method_mix(payments: DataFrame) -> DataFrame:
    """Compute value, value share, average installments and split-payment orders per month and payment type."""
    per_order = payments.groupBy(
        "order_id", month_start("order_date").alias("order_month"), "payment_type"
    ).agg(
        count("*").alias("payments"),
        F.min("payment_sequential").alias("first_part"),
        F.max("payment_sequential").alias("last_part"),
        F.sum("payment_value").alias("value"),
        F.sum("payment_installments").alias("installments"),
        count("payment_installments").alias("with_installments"),
    )
    # After pre-aggregation, each order has one row per payment type and month, regardless of its payment count.
    order_window = Window.partitionBy("order_id")
    mix = (
        per_order.withColumn(
            "is_split",
            F.min("first_part").over(order_window)
            < F.max("last_part").over(order_window),
        )
        .groupBy("order_month", "payment_type")
        .agg(
            F.sum("payments").alias("payments"),
            count("*").alias("order_count"),
            count_if("is_split").alias("split_orders"),
            money_sum("value").alias("payment_value"),
            safe_divide(F.sum("installments"), F.sum("with_installments")).alias(
                "average_installments"
            ),
        )
    )
    value_share = safe_divide(
        "payment_value", F.sum("payment_value").over(Window.partitionBy("order_month"))
    )
    return mix.select(
        *mix.columns[:-1], value_share.alias("value_share"), "average_installments"
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly customer retention by first-purchase month, excluding cancelled orders."""
    valid_orders = orders.filter(col("is_cancelled") == 0).dropna(
        subset=["customer_unique_id", "order_purchase_at"]
    )
    customer_months = valid_orders.groupBy(
        "customer_unique_id", month_start("order_purchase_at").alias("month")
    ).agg(count("*").alias("orders"), F.sum("item_revenue").alias("revenue"))
    cohorts = (
        customer_months.withColumn(
            "cohort_month",
            F.min("month").over(Window.partitionBy("customer_unique_id")),
        )
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_since"),
        )
        .agg(
            count("*").alias("active_customers"),
            F.sum("orders").alias("orders"),
            F.sum("revenue").alias("revenue"),
        )
    )
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        safe_divide("active_customers", cohort_size).alias("retention_rate"),
        col("orders").alias("order_count"),
        col("revenue").cast(MONEY).alias("item_revenue"),
    )
