"""Seller peer matching and grouping by shared orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, ln, struct

from stallhouse.functions.numbers import zero_if_null
from stallhouse.models.partner_orders import get_distinct_order_sellers
from stallhouse.models.segments import AT_RISK, MIN_ORDERS
from stallhouse.operators.components import connected_components
from stallhouse.operators.cooccurrence import link_members_sharing_two_groups
from stallhouse.operators.joins import skew_join
from stallhouse.operators.neighbours import nearest_neighbours
from stallhouse.scratch import materialize


def match_healthy_peers(scorecard: DataFrame, num_peers: int = 3) -> DataFrame:
    """Find each at-risk seller's nearest healthy neighbours in the same state, by order count and average order value.

    Both features are log-scaled, so doubling the orders is the same distance for small and large sellers. Sellers
    with multiple addresses, or too few orders to be rated, are excluded.
    """
    single_address_ids = scorecard.groupBy("seller_id").count().filter("count = 1")
    eligible = scorecard.filter(
        (col("order_count") >= MIN_ORDERS) & (col("average_order_value") > 0)
    )
    points = materialize(
        skew_join(
            eligible.dropna(subset="seller_state"),
            single_address_ids,
            "seller_id",
            "left_semi",
        ).select(
            col("seller_state").alias("group"),
            struct("seller_id", "partner_segment").alias("id"),
            ln("order_count").alias("x"),
            ln("average_order_value").alias("y"),
        )
    )
    is_at_risk = col("id.partner_segment") == AT_RISK
    return nearest_neighbours(
        points.filter(is_at_risk), points.filter(~is_at_risk), num_peers, cell_width=2.0
    ).select(
        "id.seller_id",
        col("place").alias("peer_rank"),
        col("neighbour.seller_id").alias("peer_seller_id"),
        col("neighbour.partner_segment").alias("peer_segment"),
        "distance",
    )


def shared_order_groups(items: DataFrame) -> DataFrame:
    """Group sellers into connected components, with an edge between sellers that share at least two orders.

    Linked sellers share reviews and delivery outcomes, so one seller's poor service affects the others' metrics.
    """
    memberships = materialize(get_distinct_order_sellers(items).toDF("group", "member"))
    cooccurrence = link_members_sharing_two_groups(memberships)
    components = connected_components(cooccurrence.links).toDF("member", "group_id")
    other_member_counts = components.groupBy("group_id").agg(count("*").alias("others"))
    sellers = (
        memberships.select("member")
        .distinct()
        .join(cooccurrence.partner_counts, "member", "left")
        .join(components, "member", "left")
        .withColumn("group_id", coalesce("group_id", "member"))
    )
    return skew_join(sellers, other_member_counts, "group_id", "left").select(
        col("member").alias("seller_id"),
        "group_id",
        (zero_if_null("others") + 1).alias("group_size"),
        zero_if_null("partners").alias("linked_sellers"),
    )
