"""Exact 2D k-nearest-neighbour search that avoids a cross join within each group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    hypot,
    lit,
    rint,
    struct,
    when,
)

from stallhouse.operators.joins import skew_join
from stallhouse.operators.ranking import top_n_per_group
from stallhouse.scratch import materialize

_LOCATION_COLUMNS = ["group", "x", "y"]
# Distances are ranked at this precision so that differences due to floating-point noise count as ties.
_RESOLUTION = 1e-12


def nearest_neighbours(
    query_points: DataFrame,
    candidates: DataFrame,
    k: int,
    cell_width: float,
    cell_points: int = 64,
) -> DataFrame:
    """Find the ``k`` nearest candidates in the same group for each query point, breaking ties by smallest ID.

    Both inputs have the columns ``group``, ``id``, ``x`` and ``y``. The result has the query point's ``id``, the rank
    (``place``), the ``neighbour`` ID and the Euclidean ``distance``.

    The search iteratively refines a grid. The initial ``cell_width`` should cover the points with a few dozen cells.
    Each level prunes the cells that cannot contain a query point's nearest neighbours and subdivides the rest. Points
    are compared once no remaining cell has more than ``cell_points`` points, however dense or remote the region.
    """
    # Only the first k candidates at a location can be selected, and query points at one location share their result.
    points = materialize(top_n_per_group(candidates, _LOCATION_COLUMNS, ["id"], k))
    cell = lit(0)
    frontier = (
        query_points.select(*_LOCATION_COLUMNS).distinct().withColumn("cell", cell)
    )
    while True:
        subcell = struct(
            floor(col("x") / cell_width).alias("i"),
            floor(col("y") / cell_width).alias("j"),
        )
        frontier = materialize(
            _refine_frontier(
                frontier, _compute_bounding_boxes(points, cell, subcell), k
            )
        )
        cell, cell_width = subcell, cell_width / 4
        if (
            cell_width < _RESOLUTION
            or frontier.filter(col("points") > cell_points).isEmpty()
        ):
            break

    candidates_by_cell = points.select(
        "group", cell.alias("cell"), struct("id", "x", "y").alias("other")
    )
    distances = skew_join(frontier, candidates_by_cell, ["group", "cell"]).select(
        *_LOCATION_COLUMNS,
        col("other.id").alias("neighbour"),
        hypot(col("x") - col("other.x"), col("y") - col("other.y")).alias("distance"),
    )
    nearest = top_n_per_group(
        distances,
        _LOCATION_COLUMNS,
        [rint(col("distance") / _RESOLUTION), "neighbour"],
        k,
    )
    return skew_join(query_points, nearest, _LOCATION_COLUMNS).select(
        "id", "place", "neighbour", "distance"
    )


def _compute_bounding_boxes(
    points: DataFrame, cell: Column, subcell: Column
) -> DataFrame:
    """Compute the point count and bounding box of each non-empty subcell."""
    return points.groupBy("group", cell.alias("cell"), subcell.alias("subcell")).agg(
        count("*").alias("points"),
        *[F.min(axis).alias(f"min_{axis}") for axis in "xy"],
        *[F.max(axis).alias(f"max_{axis}") for axis in "xy"],
    )


def _refine_frontier(
    frontier: DataFrame, bounding_boxes: DataFrame, k: int
) -> DataFrame:
    """Subdivide each query point's cells, pruning subcells beyond the upper bound on its k-th neighbour distance."""
    min_distance = hypot(
        *[
            expr(f"greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0D)")
            for axis in "xy"
        ]
    )
    max_distance = hypot(
        *[expr(f"greatest({axis} - min_{axis}, max_{axis} - {axis})") for axis in "xy"]
    )
    distance_window = Window.partitionBy(*_LOCATION_COLUMNS).orderBy("farthest")
    full_window = distance_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        skew_join(frontier.drop("points"), bounding_boxes, ["group", "cell"])
        .select(
            *_LOCATION_COLUMNS,
            "subcell",
            "points",
            min_distance.alias("nearest"),
            max_distance.alias("farthest"),
        )
        .withColumn("enough", F.sum("points").over(distance_window) >= k)
        .withColumn(
            "reach", F.min(when(col("enough"), col("farthest"))).over(full_window)
        )
        .filter(
            col("reach").isNull() | (col("nearest") <= col("reach") + 2 * _RESOLUTION)
        )
        .select(*_LOCATION_COLUMNS, col("subcell").alias("cell"), "points")
    )
