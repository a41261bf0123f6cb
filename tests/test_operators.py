"""Test the generic operators against brute-force reference implementations."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_same_rows, create_df, physical_plan, collect_tuples
from tripyard.operators.clustering import k_means
from tripyard.operators.communities import find_communities
from tripyard.operators.components import connected_components
from tripyard.operators.graphs import page_rank, shortest_paths
from tripyard.operators.joins import lookup_join, sparse_join, split_by_keys
from tripyard.operators.merging import find_changed_groups
from tripyard.operators.ordering import first_per_group, number_rows, weighted_medians
from tripyard.operators.sampling import stratified_sample

EDGES_SCHEMA = "source bigint, target bigint, weight bigint"


def random_edges(num_nodes: int, max_edges: int) -> dict[tuple[int, int], int]:
    rng = random.Random(num_nodes)
    pairs = (
        (rng.randrange(num_nodes - 2), rng.randrange(num_nodes))
        for _ in range(max_edges)
    )
    return {pair: rng.randint(1, 4) for pair in pairs}


def create_edges_df(spark, weights):
    return create_df(
        spark, [(*pair, weight) for pair, weight in weights.items()], EDGES_SCHEMA
    )


def create_skewed_df(spark):
    """Create a DataFrame where half of the rows share one hot key and some keys are null."""
    return spark.range(0, 4000, 1, 16).selectExpr(
        "if(id % 2 = 0, 7, nullif(id % 101, 1)) as key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, without_broadcasts, how):
    lookup_df = create_df(
        spark, [(7, "a"), (7, "b"), (3, "c"), (None, "d")], "key bigint, name string"
    )
    joined_df = lookup_join(create_skewed_df(spark), lookup_df, "key", how)
    assert "_salt" in physical_plan(joined_df)
    assert_same_rows(joined_df, create_skewed_df(spark).join(lookup_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark, without_broadcasts):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = lookup_join(
            create_skewed_df(spark), spark.range(101).toDF("key"), "key"
        )
        partition_counts = (
            joined_df.filter("key = 7")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert max(num_rows for _, num_rows in partition_counts) <= 1000


def test_small_lookup_is_broadcast(spark):
    plan = physical_plan(
        lookup_join(create_skewed_df(spark), spark.range(5).toDF("key"), "key")
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("nullif(id, 0) as key")
    candidates_df, unmatched_df = split_by_keys(
        df, df.filter("key is null or key % 10 = 0")
    )
    assert candidates_df.filter("key is null or key % 10 = 0").count() == 2_000
    assert candidates_df.count() + unmatched_df.count() == 20_000
    assert candidates_df.count() < 2_400


def test_sparse_join_matches_plain_join_when_bloom_filter_is_saturated(
    spark, without_broadcasts
):
    df = create_skewed_df(spark)
    lookup_df = spark.range(5, 60).selectExpr("id as key", "-id as value")
    assert_same_rows(
        sparse_join(df, lookup_df, "key"), df.join(lookup_df, "key", "left")
    )


def test_first_per_group_applies_group_limit_before_shuffle(spark):
    df = spark.range(9).selectExpr("id", "id % 2 as key")
    plan = physical_plan(first_per_group(df, ["key"], ["id"]))
    assert "row_number(), 1, Partial" in plan


@pytest.mark.parametrize("keys", [["key"], []])
def test_rows_are_numbered_across_partitions(spark, keys):
    rows = [
        (None if n % 7 == 0 else "hot" if n % 3 else f"k{n % 5}", n) for n in range(600)
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_df = number_rows(
            create_df(spark, rows, "key string, n int"), keys, ["n"]
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    counts = Counter()
    previous_by_group = {}
    expected = []
    for key, n in rows:
        group = key if keys else None
        counts[group] += 1
        expected.append((key, n, counts[group], previous_by_group.get(group)))
        previous_by_group[group] = n
    assert_same_rows(
        numbered_df.selectExpr("key", "n", "position", "previous.n as before"), expected
    )


def test_weighted_medians_are_exact_across_partitions(spark):
    df = spark.range(1_000).selectExpr(
        "nullif(id % 2, 0) key", "id", "if(id = 9, 499, 1) weight"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert_same_rows(
            weighted_medians(df, ["key"], "id", "weight"), [(None, 498), (1, 9)]
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_connected_components_handles_long_chains_and_stars(spark):
    chain = [(n, n + 1) for n in range(2_500)]
    star = [(5_000, n) for n in range(5_001, 5_600)]
    edges = [*chain, *star, (9_000, 9_001), (9_001, 9_000), (9_500, 9_500)]
    edges_df = create_df(spark, edges, "source int, target int")
    labels = dict(collect_tuples(connected_components(edges_df)))
    expected = brute_force.components(edges)
    assert labels.keys() == expected.keys()
    assert (
        len(set(labels.values()))
        == len({(labels[n], expected[n]) for n in labels})
        == 4
    )


@pytest.mark.parametrize("nodes", [12, 3_000])
def test_page_rank(spark, nodes):
    weights = random_edges(nodes, 2 * nodes + 1)
    scores_df = page_rank(create_edges_df(spark, weights), 0.85, 4)
    assert_same_rows(scores_df, brute_force.page_rank(weights, 4).items())


@pytest.mark.parametrize("islands", [1, 200])
def test_shortest_paths_prefer_fewer_hops_at_equal_cost(spark, islands):
    weights = random_edges(14, 35)
    offsets = range(0, 14 * islands, 14)
    edges = {
        (a + n, b + n): weight for (a, b), weight in weights.items() for n in offsets
    }
    paths = brute_force.shortest_paths(weights)
    expected = [(a + n, b + n, *rest) for a, b, *rest in paths for n in offsets]
    assert_same_rows(shortest_paths(create_edges_df(spark, edges)), expected)


def test_graph_operators_accept_empty_graph(spark):
    edges_df = create_edges_df(spark, {})
    groups_df = create_df(spark, [], "node bigint, group string")
    results = [
        page_rank(edges_df, 0.85, 2),
        shortest_paths(edges_df),
        find_communities(edges_df, groups_df),
    ]
    assert all(
        result.isEmpty() for result in [*results, connected_components(edges_df)]
    )


def test_find_communities_improves_on_baseline_modularity(spark):
    weights = {
        (a, b): 9 if a // 6 == b // 6 else 1 for a in range(18) for b in range(a)
    }
    baseline_labels = {node: str(node % 2) for node in range(15)}
    groups_df = create_df(spark, baseline_labels.items(), "node bigint, group string")
    assignments = collect_tuples(
        find_communities(create_edges_df(spark, weights), groups_df)
    )
    labels = {node: community for node, community, _ in assignments}
    assert assignments[0][2] == pytest.approx(brute_force.modularity(weights, labels))
    assert assignments[0][2] > brute_force.modularity(weights, baseline_labels)
    assert labels == {node: node // 6 * 6 for node in range(18)}


def test_find_communities_handles_thousands_of_nodes_and_groups(spark):
    nodes = range(3_000)
    triangles = {(node, node // 3 * 3 + (node + 1) % 3): 1 for node in nodes}
    groups_df = create_df(
        spark, [(node, str(node // 2)) for node in nodes], "node bigint, group string"
    )
    communities_df = find_communities(create_edges_df(spark, triangles), groups_df)
    assert_same_rows(communities_df, [(node, node // 3 * 3, 0.999) for node in nodes])


def test_k_means_converges_on_full_dataset(spark):
    rng = random.Random(3)
    points = [(n, [n % 3 * 4 + rng.random(), rng.random()]) for n in range(90)]
    clustered_df = k_means(create_df(spark, points, "n int, vector array<double>"), 3)
    rows = collect_tuples(clustered_df.select("vector", "cluster", "distance"))
    assert len({cluster for _, cluster, _ in rows}) == 3
    brute_force.assert_clusters_converged(rows, tolerance=0.001)


def test_k_means_isolates_single_outlier(spark):
    points_df = spark.range(5_000).selectExpr(
        "array(if(id = 77, 1e6, id / 5000)) as vector"
    )
    cluster_sizes_df = k_means(points_df, 2).groupBy("cluster").count()
    assert sorted(size for _, size in cluster_sizes_df.collect()) == [1, 4_999]


def test_k_means_returns_no_more_clusters_than_distinct_points(spark):
    points_df = create_df(spark, [([1.0],), ([1.0],), ([2.0],)], "vector array<double>")
    assert sorted(
        Counter(row.cluster for row in k_means(points_df, 4).collect()).values()
    ) == [1, 2]


def test_stratified_sample_treats_duplicates_as_separate_rows(spark):
    df = spark.range(30_000).selectExpr(
        "id % 30 as stratum", "if(id < 10000, null, id) as value"
    )
    sample = collect_tuples(stratified_sample(df, "stratum", 100))
    assert Counter((stratum, weight) for stratum, _, weight in sample) == {
        (stratum, 10.0): 100 for stratum in range(30)
    }
    assert sum(value is None for _, value, _ in sample) == pytest.approx(1000, abs=100)
    assert_same_rows(stratified_sample(df.repartition(5), "stratum", 100), sample)


def test_stratified_sample_selects_rows_uniformly(spark):
    """Each of the 4,000 strata has 50 unique rows and 50 identical rows."""
    df = spark.range(400_000).selectExpr(
        "id div 100 as stratum", "least(id % 100, 50) as value"
    )
    sample = collect_tuples(stratified_sample(df, "stratum", 2))
    value_counts = Counter(value for _, value, _ in sample)
    chi_square = sum((value_counts[value] - 80) ** 2 / 80 for value in range(50))
    assert chi_square < 87 and value_counts[50] == pytest.approx(4000, abs=150)
    duplicates_per_stratum = Counter(
        stratum for stratum, value, _ in sample if value == 50
    )
    num_duplicate_pairs = list(duplicates_per_stratum.values()).count(2)
    assert num_duplicate_pairs == pytest.approx(4000 * 50 / 100 * 49 / 99, abs=90)


def test_find_changed_groups_compares_values_nulls_and_duplicates_ignoring_order(spark):
    nan = float("nan")
    old = [(1, 1, 2), (1, nan, 0.0), (2, None, 5), (3, 1, 1), (4, nan, 1), (5, 1, 1)]
    new = [(1, nan, -0.0), (1, 1, 2), (2, 5, None), *[(3, 1, 1)] * 3, (4, None, 1)]
    old, new = (
        create_df(spark, rows, "key int, a double, b double") for rows in (old, new)
    )
    assert sorted(collect_tuples(find_changed_groups(old, new, "key"))) == [
        (2,),
        (3,),
        (4,),
        (5,),
    ]
