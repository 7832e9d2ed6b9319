"""Test generic operators against brute-force results, using settings that force the large-data code paths."""

import math
import random
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc_nulls_last, expr, lit

from stallhouse.operators.components import connected_components
from stallhouse.operators.cooccurrence import link_members_sharing_two_groups
from stallhouse.operators.joins import (
    broadcast_if_few,
    bloom_filter_rows,
    lookup_attributes,
    skew_join,
)
from stallhouse.operators.neighbours import nearest_neighbours
from stallhouse.operators.quantiles import Quantile, exact_quantiles
from stallhouse.operators.ranking import with_running_totals
from stallhouse.operators.rows import repeat_rows, create_local_df
from tests.support import get_executed_plan, session_settings, to_sorted_tuples

MANY_PARTITIONS = {
    "spark.sql.shuffle.partitions": "13",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    left = create_local_df(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key int, side string"
    )
    right = create_local_df(
        spark, [(1, "x"), (1, "y"), (3, "z"), (None, "w")], "key long, other string"
    )
    assert to_sorted_tuples(skew_join(left, right, "key", how)) == to_sorted_tuples(
        left.join(right, "key", how)
    )


def test_skewed_partition_is_split_between_aggregations_on_join_key(spark):
    low_thresholds = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    fact_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    dimension_df = spark.range(90_000).selectExpr(
        "id + 0 AS key", "id * 2 AS attribute"
    )
    with session_settings(spark, low_thresholds):
        joined_df = lookup_attributes(fact_df, dimension_df, "key", "attribute")
        per_key_df = joined_df.groupBy("key").agg(expr("max(value ^ attribute) AS top"))
        assert "skew=true" in get_executed_plan(per_key_df.agg(F.max("top")))


def test_broadcasts_only_when_count_is_within_limit(spark):
    df = spark.range(10).selectExpr("id", "array(1, 2) AS items")
    assert broadcast_if_few(df, "items", limit=29) is df
    assert broadcast_if_few(df, "items", limit=30) is not df


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).selectExpr("STRING(id) AS key")
    keys_df = spark.range(0, 200_000, 50).selectExpr("STRING(id) AS key")
    matched_keys = {
        int(key) for (key,) in to_sorted_tuples(bloom_filter_rows(df, keys_df, "key"))
    }
    assert matched_keys >= set(range(0, 100_000, 50))
    assert len(matched_keys) < 2020


def test_running_totals_span_range_partitions_and_reset_per_group(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot"] * 6 + ["a", "b", None]),
            n,
            rng.choice([None, 5, 5, 5, n % 17]),
        )
        for n in range(2000)
    ]
    expected = []
    for group in {row[0] for row in rows}:
        group_rows = [row for row in rows if row[0] == group]
        sorted_rows = sorted(
            group_rows, key=lambda row: (row[2] is None, -(row[2] or 0), row[1])
        )
        totals = list(accumulate(row[2] or 0 for row in sorted_rows))
        expected += [
            (row[1], rank, total, totals[-1])
            for rank, (row, total) in enumerate(zip(sorted_rows, totals), 1)
        ]

    with session_settings(spark, MANY_PARTITIONS):
        df = create_local_df(spark, rows, "group string, id int, value int")
        sum_exprs = {"rank": lit(1), "total": col("value")}
        result_df = with_running_totals(
            df, sum_exprs, [desc_nulls_last("value"), asc("id")], by=["group"]
        )
        assert to_sorted_tuples(
            result_df, "id", "rank", "total", "final_total"
        ) == sorted(expected)


@pytest.mark.parametrize("max_window_rows", [0, 100_000])
def test_quantiles_are_exact_with_single_window_or_range_partitions(
    spark, max_window_rows
):
    rng = random.Random(2)
    sizes = {1: 1, 2: 2, 3: 21, 4: 161, 5: 5000}
    rows = [
        (
            period,
            rng.lognormvariate(0, 2),
            rng.choice([None, 0.0, 0.0, 0.0, float(rng.randint(-3, 9))]),
        )
        for period, size in sizes.items()
        for _ in range(size)
    ]
    quantiles = [
        Quantile(f"q{i}_{name}", name, p)
        for name in ("smooth", "tied")
        for i, p in enumerate((0, 0.25, 0.8, 1))
    ]
    rows.append((None, 1.0, None))
    df = create_local_df(spark, rows, "period int, smooth double, tied double")
    with session_settings(spark, MANY_PARTITIONS):
        results = to_sorted_tuples(
            exact_quantiles(df, quantiles, ["period"], max_window_rows)
        )
    assert [period for period, *_ in results] == [*sizes, None]
    for period, *actual in results:
        for quantile, value in zip(quantiles, actual):
            values = [
                row[df.columns.index(quantile.column)]
                for row in rows
                if row[0] == period
            ]
            values = [value for value in values if value is not None]
            assert value == (
                pytest.approx(np.quantile(values, quantile.share), rel=1e-9)
                if values
                else None
            )


def test_quantile_at_data_point_has_no_rounding_error(spark):
    df = spark.range(101).selectExpr("id / 7 AS value")
    assert to_sorted_tuples(exact_quantiles(df, [Quantile("q", "value", 0.07)])) == [
        (1.0,)
    ]


def test_rows_are_repeated_across_chunks(spark):
    counts = [("many", 250_001), ("none", 0), ("one", 1)]
    repeated_df = repeat_rows(
        create_local_df(spark, counts, "name string, times long"), "times"
    )
    assert to_sorted_tuples(repeated_df.groupBy("name").count()) == [
        ("many", 250_001),
        ("one", 1),
    ]


@pytest.mark.parametrize("cell_points", [2, 64])
def test_nearest_neighbours_match_brute_force(spark, cell_points):
    rng = random.Random(3)

    def make_points(prefix, count):
        samplers = [
            lambda: (rng.gauss(1, 0.001), rng.gauss(1, 0.001)),
            lambda: (rng.uniform(-6, 6), rng.uniform(-6, 6)),
            lambda: (float(rng.randint(0, 2)), float(rng.randint(0, 2))),
        ]
        return [
            (rng.choice("aaab"), f"{prefix}{n}", *rng.choice(samplers)())
            for n in range(count)
        ]

    query_points = make_points("s", 150) + [
        ("a", "remote", 90.0, -70.0),
        ("few", "s", 0.0, 0.0),
        ("none", "alone", 0.0, 0.0),
    ]
    candidates = make_points("c", 600) + [("few", "only", 30.0, 40.0)]
    expected = []
    for group, query_id, *coords in query_points:
        ranked = sorted(
            (round(math.dist(coords, point[2:]), 12), point[1])
            for point in candidates
            if point[0] == group
        )
        for rank, (distance, neighbour_id) in enumerate(ranked[:3], 1):
            expected.append(
                (query_id, rank, neighbour_id, pytest.approx(distance, abs=1e-9))
            )

    dfs = [
        create_local_df(spark, rows, "group string, id string, x double, y double")
        for rows in (query_points, candidates)
    ]
    assert to_sorted_tuples(
        nearest_neighbours(*dfs, k=3, cell_width=4.0, cell_points=cell_points)
    ) == sorted(expected)


def brute_force_connected_components(edges):
    """Map each node to the smallest node in its component by propagating labels until convergence."""
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    rng = random.Random(4)
    chain = rng.sample(range(300), 300)
    star_edges = [(999, leaf) for leaf in range(400, 700)]
    edges = [
        *zip(chain, chain[1:]),
        *star_edges,
        (1000, 1000),
        (1002, 1001),
        (1001, 1002),
    ]
    expected = sorted(
        (node, label)
        for node, label in brute_force_connected_components(edges).items()
        if node != label
    )
    assert (
        to_sorted_tuples(
            connected_components(create_local_df(spark, edges, "a int, b int"))
        )
        == expected
    )


@pytest.mark.parametrize("small_clique", [1, 4, 1000])
def test_members_sharing_two_groups_match_brute_force(spark, small_clique):
    rng = random.Random(5)
    members = [f"m{n}" for n in range(160)]
    groups = {f"g{n}": set(rng.sample(members, rng.randint(1, 4))) for n in range(260)}
    groups |= {f"huge{n}": set(rng.sample(members[:110], 55)) for n in range(3)}
    groups |= {"m1": {"twin1", "twin2"}, "m2": {"twin1", "twin2"}}
    for name in rng.sample(sorted(groups), 120):
        groups[name].add("everywhere")
    pair_counts = Counter(
        pair for group in groups.values() for pair in combinations(sorted(group), 2)
    )
    edges = [pair for pair, count in pair_counts.items() if count > 1]

    rows = [(member, name) for name, group in groups.items() for member in group]
    result = link_members_sharing_two_groups(
        create_local_df(spark, rows, "member string, group string"), small_clique
    )
    assert dict(to_sorted_tuples(result.partner_counts)) == Counter(
        member for edge in edges for member in edge
    )
    assert brute_force_connected_components(
        to_sorted_tuples(result.links)
    ) == brute_force_connected_components(edges)


def test_two_large_groups_are_counted_without_enumerating_pairs(spark):
    num_members = 100_000
    memberships_df = spark.range(num_members).selectExpr(
        "STRING(id) AS member", "explode(array('a', 'b')) AS group"
    )
    result = link_members_sharing_two_groups(memberships_df)
    assert to_sorted_tuples(result.partner_counts.groupBy("partners").count()) == [
        (num_members - 1, num_members)
    ]
    assert result.links.count() == num_members


def test_partially_overlapping_large_groups_are_counted_without_enumerating_pairs(
    spark,
):
    num_members = 20_000
    membership_mask = np.random.default_rng(6).random((num_members, 16)) < 0.4
    rows = [
        (f"{member:05d}", f"g{group}")
        for member, group in zip(*np.nonzero(membership_mask))
    ]
    result = link_members_sharing_two_groups(
        create_local_df(spark, rows, "member string, group string")
    )
    incidence = membership_mask.astype(np.float32)
    match_counts = np.concatenate(
        [
            (chunk @ incidence.T > 1).sum(axis=1)
            for chunk in np.array_split(incidence, 20)
        ]
    )
    assert to_sorted_tuples(result.partner_counts) == [
        (f"{member:05d}", count - 1)
        for member, count in enumerate(match_counts)
        if count > 1
    ]
    assert result.links.count() < 25 * num_members
