"""Source data profiling, used to find unreliable keys and corrupt timestamps before modelling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    substring_index,
    when,
)

from stallhouse.functions.delivery import DELIVERED
from stallhouse.functions.numbers import zero_if_null
from stallhouse.operators.joins import skew_join
from stallhouse.operators.rows import create_local_df, union_all
from stallhouse.quality.rules import EARLY_REVIEW
from stallhouse.sources.exports import RawTables
from stallhouse.sources.schemas import ALL_SOURCES, AMOUNT, COUNT, TEXT, TIME, Source

# Each unpivoted value goes in the column matching its type, which preserves its sort order; the other three are null.
_VALUE_COLUMN_TYPES = {
    "as_text": TEXT,
    "as_count": COUNT,
    "as_amount": AMOUNT,
    "as_time": TIME,
}

_TIMELINE_RULES = {
    "no_purchase_time": "order_purchase_at IS NULL",
    "approved_before_purchase": "order_approved_at < order_purchase_at",
    "carrier_before_approval": "order_delivered_carrier_at < order_approved_at",
    "delivered_before_carrier": "order_delivered_customer_at < order_delivered_carrier_at",
    "delivered_without_time": f"order_status = '{DELIVERED}' AND order_delivered_customer_at IS NULL",
}


def column_profile(
    raw_tables: RawTables, sources: Sequence[Source] = ALL_SOURCES
) -> DataFrame:
    """Profile each source column: null count, exact distinct and duplicate counts, top value frequency, min and max.

    Each table is scanned once. Value counts are pre-aggregated before the shuffle; only min and max are cast to string.
    """
    source_columns = [
        (source, column) for source in sources for column in source.schema
    ]

    def unpivot_source(source: Source) -> DataFrame:
        structs = []
        for index, (column_source, column) in enumerate(source_columns):
            if column_source == source:
                value_exprs = [
                    f"CAST({column.name if column.dataType == dtype else 'NULL'} AS {dtype.simpleString()}) AS {name}"
                    for name, dtype in _VALUE_COLUMN_TYPES.items()
                ]
                structs.append(f"struct({index} AS number, {', '.join(value_exprs)})")
        return raw_tables(source).selectExpr(f"inline(array({', '.join(structs)}))")

    def aggregate_as_string(agg_func):
        as_text = {name: agg_func(name).cast("string") for name in _VALUE_COLUMN_TYPES}
        return coalesce(
            *{
                **as_text,
                "as_time": substring_index(as_text["as_time"], ".", 1),
            }.values()
        )

    value_counts = (
        union_all(map(unpivot_source, sources))
        .groupBy("number", *_VALUE_COLUMN_TYPES)
        .count()
    )
    non_null_count = when(
        F.expr(" OR ".join(f"{name} IS NOT NULL" for name in _VALUE_COLUMN_TYPES)),
        col("count"),
    )
    count_exprs = {
        "row_count": F.sum("count"),
        "null_count": F.sum("count") - zero_if_null(F.sum(non_null_count)),
        "distinct_count": count(non_null_count),
        "repeated_values": count_if(non_null_count > 1),
        "top_count": F.max(non_null_count),
    }
    profiles = value_counts.groupBy("number").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()],
        aggregate_as_string(F.min).alias("min_value"),
        aggregate_as_string(F.max).alias("max_value"),
    )
    column_lookup = create_local_df(
        value_counts.sparkSession,
        [
            (index, source.name, column.name)
            for index, (source, column) in enumerate(source_columns)
        ],
        "number int, table_name string, column_name string",
    )
    return (
        column_lookup.join(profiles, "number", "left")
        .drop("number")
        .fillna(0, list(count_exprs))
    )


def reused_review_ids(reviews: DataFrame) -> DataFrame:
    """Return review IDs shared by multiple orders, with their count of duplicated (review, order) pairs."""
    pair_stats = reviews.groupBy("review_id", "order_id").agg(
        count("*").alias("rows"),
        F.min("review_score").alias("lowest"),
        F.max("review_score").alias("highest"),
    )
    review_stats = pair_stats.groupBy("review_id").agg(
        count("*").alias("order_count"),
        F.sum("rows").alias("row_count"),
        count_if(col("rows") > 1).alias("repeated_pairs"),
        F.min("lowest").alias("lowest_score"),
        F.max("highest").alias("highest_score"),
    )
    return review_stats.filter(col("order_count") > 1)


def timeline_anomalies(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count rows and distinct orders with missing or out-of-order timestamps, by rule and order status."""
    violated_rules = array_compact(
        array(*[when(F.expr(sql), rule) for rule, sql in _TIMELINE_RULES.items()])
    )
    order_anomalies = orders.select(
        "order_id",
        "order_status",
        explode(violated_rules).alias("rule"),
        lit(1).alias("rows"),
    )

    grouped_orders = orders.groupBy(
        "order_id", "order_status", col("order_purchase_date").alias("order_date")
    )
    grouped_reviews = reviews.groupBy("order_id", "review_creation_at")
    joined = skew_join(
        grouped_reviews.agg(count("*").alias("reviews")),
        grouped_orders.agg(count("*").alias("copies")),
        "order_id",
    )
    review_anomalies = joined.filter(EARLY_REVIEW).select(
        "order_id",
        "order_status",
        lit("review_before_order").alias("rule"),
        F.expr("reviews * copies AS rows"),
    )
    return (
        order_anomalies.unionByName(review_anomalies)
        .groupBy("rule", "order_status")
        .agg(
            F.sum("rows").alias("row_count"),
            count_distinct("order_id").alias("order_count"),
        )
    )
