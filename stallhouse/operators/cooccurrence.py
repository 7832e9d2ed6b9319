"""Find members that share at least two groups, without enumerating all pairs within each group.

Two members sharing two groups form a 4-cycle in the bipartite membership graph. Each cycle is found only from its
highest-degree node (Chiba and Nishizeki, "Arboricity and Subgraph Listing Algorithms"), so the cost per edge is the
smaller of its endpoints' degrees. A high-degree group or member therefore adds linear rather than quadratic work.

If the highest-degree node is a member, the cycle yields one link. If it is a group, the members common to both groups
form a clique. Small cliques are expanded into pairwise links; large ones are counted without expansion.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    bit_or,
    bit_xor,
    col,
    count,
    expr,
    lit,
    struct,
    xxhash64,
)

from stallhouse.operators.joins import skew_join
from stallhouse.operators.ranking import with_rank
from stallhouse.scratch import materialize

# Column names for the 64-bit words in one bitmap row.
_BITMAP_WORD_COLUMNS = [f"word_{index}" for index in range(16)]


@dataclass(frozen=True)
class Cooccurrence:
    """A connectivity-preserving subset of (member, partner) ``links``, and exact partner counts per linked member."""

    links: DataFrame
    partner_counts: DataFrame


def link_members_sharing_two_groups(
    memberships: DataFrame, max_small_clique_size: int = 32
) -> Cooccurrence:
    """Link members that share at least two groups.

    ``memberships`` must contain distinct, non-null (``member``, ``group``) rows. ``max_small_clique_size`` tunes
    performance and does not affect connectivity or partner counts.
    """
    edges = memberships
    for side in ("member", "group"):
        degrees = (
            memberships.groupBy(side)
            .agg(count("*").alias(f"{side}_size"))
            .filter(f"{side}_size > 1")
        )
        edges = skew_join(edges, degrees, side)
    edges = materialize(edges)

    direct_pairs = (
        _find_wedges(edges, "member", "group")
        .groupBy("top", "other")
        .count()
        .filter("count > 1")
    )
    cliques = _find_cliques(_find_wedges(edges, "group", "member"))
    small_cliques = cliques.filter(col("size") <= max_small_clique_size)
    large_cliques = cliques.filter(col("size") > max_small_clique_size)
    clique_pairs = small_cliques.join(
        small_cliques.select("clique", col("member").alias("partner")), "clique"
    )
    links = materialize(
        direct_pairs.selectExpr("stack(2, top, other, other, top) AS (member, partner)")
        .union(clique_pairs.filter("member != partner").select("member", "partner"))
        .distinct()
    )
    if large_cliques.isEmpty():
        return Cooccurrence(
            links, links.groupBy("member").agg(count("*").alias("partners"))
        )
    return Cooccurrence(
        links.union(large_cliques.select("member", "first_member")),
        _count_partners_with_bitmaps(links, large_cliques),
    )


def _degree_order_key(side: str) -> Column:
    """Build a (degree, side, ID) sort key that defines a strict total order across members and groups."""
    return struct(
        col(f"{side}_size").alias("size"),
        lit(side).alias("side"),
        col(side).alias("id"),
    )


def _find_wedges(edges: DataFrame, endpoint: str, centre: str) -> DataFrame:
    """Find two-edge paths from ``top`` through ``centre`` to ``other``, where ``top`` is the highest-degree node."""
    top_edges = edges.filter(
        _degree_order_key(endpoint) > _degree_order_key(centre)
    ).select(centre, _degree_order_key(endpoint).alias("top"))
    paths = skew_join(
        edges.select(centre, _degree_order_key(endpoint).alias("other")),
        top_edges,
        centre,
    ).filter("other < top")
    return paths.select(
        centre, col("top.id").alias("top"), col("other.id").alias("other")
    )


def _find_cliques(wedges: DataFrame) -> DataFrame:
    """Return the members shared by each pair of groups, for pairs that share at least two."""
    members = wedges.select(struct("top", "other").alias("clique"), "member")
    sizes = members.groupBy("clique").agg(
        count("*").alias("size"), F.min("member").alias("first_member")
    )
    return materialize(skew_join(members, sizes.filter("size > 1"), "clique"))


def _count_partners_with_bitmaps(
    links: DataFrame, large_cliques: DataFrame
) -> DataFrame:
    """Count each member's distinct partners, using bitmap unions to avoid enumerating pairs in large cliques.

    Members of exactly the same large cliques share a fingerprint (``kind``), so the union is computed once per
    fingerprint. Members with the same fingerprint get consecutive indices, which keeps the bitmaps small and dense.
    """
    fingerprint = struct(
        *[
            bit_xor(xxhash64(lit(seed), "clique")).alias(f"half_{seed}")
            for seed in (0, 1)
        ]
    )
    member_fingerprints = large_cliques.groupBy("member").agg(fingerprint.alias("kind"))
    member_fingerprints = materialize(
        with_rank(member_fingerprints, "number", [asc("kind"), asc("member")])
    )
    members = materialize(
        skew_join(
            large_cliques.select("clique", "member"), member_fingerprints, "member"
        )
    )

    word_exprs = [
        f"bit_or(IF(number DIV 64 % {len(_BITMAP_WORD_COLUMNS)} = {index}, 1L << INT(number % 64), 0L)) AS {word}"
        for index, word in enumerate(_BITMAP_WORD_COLUMNS)
    ]
    bitmaps = members.groupBy(
        "clique", expr(f"number DIV {64 * len(_BITMAP_WORD_COLUMNS)} AS row")
    ).agg(*map(expr, word_exprs))
    bit_counts = skew_join(
        members.select("clique", "kind").distinct(), bitmaps, "clique"
    ).groupBy("kind", "row")
    bit_counts = bit_counts.agg(
        sum(bit_count(bit_or(word)) for word in _BITMAP_WORD_COLUMNS).alias("members")
    )
    counts_by_fingerprint = bit_counts.groupBy("kind").agg(
        (F.sum("members") - 1).alias("partners")
    )
    clique_partner_counts = skew_join(
        member_fingerprints, counts_by_fingerprint, "kind"
    ).select("member", "partners")

    partners = members.select("clique", col("member").alias("partner"))
    counted_links = skew_join(
        skew_join(links, members, "member"),
        partners,
        ["partner", "clique"],
        "left_semi",
    )
    remaining_counts = links.join(
        counted_links, ["member", "partner"], "left_anti"
    ).select("member", lit(1))
    return (
        clique_partner_counts.union(remaining_counts)
        .groupBy("member")
        .agg(F.sum("partners").alias("partners"))
    )
