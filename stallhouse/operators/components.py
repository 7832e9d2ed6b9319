"""Connected components via large-star/small-star (Kiveris et al., "Connected Components in MapReduce and Beyond")."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from stallhouse.operators.joins import skew_join
from stallhouse.scratch import materialize_to_parquet


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the component's smallest node.

    ``edge_list`` has two node columns. The smallest node of each component is omitted from the result. The iteration
    count is logarithmic in the longest path, and neighbours are only aggregated to their minimum, never collected.
    """
    src, dst = edge_list.columns
    edges = edge_list.filter(col(src) != col(dst))
    oriented = edges.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    edges = materialize_to_parquet(oriented.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize_to_parquet(_small_star(_large_star(edges)), "edges")
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def _find_min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_column)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return skew_join(edges, _find_min_neighbours(edges, "low"), "low", "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = skew_join(edges, _find_min_neighbours(edges, "high"), "high")
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    is_unconverged = (count_if(col("end") == "high") > 0) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
