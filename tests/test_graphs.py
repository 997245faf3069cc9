"""Tests for the graph and clustering operators, covering single-task and distributed execution."""

import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tests.build import count_rows, create_df
from tripmill.analytics import queries
from tripmill.operators import communities
from tripmill.operators.communities import find_communities
from tripmill.operators.components import connected_components
from tripmill.operators.kmeans import kmeans
from tripmill.operators.pagerank import pagerank
from tripmill.operators.paths import shortest_paths
from tripmill.schemas import ROUTE_KEY


def build_adjacency_matrix(edges, fill_value=0.0):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: n for n, node in enumerate(nodes)}
    matrix = np.full((len(nodes), len(nodes)), fill_value)
    for source, target, weight in edges:
        matrix[node_index[source], node_index[target]] = weight
    return nodes, matrix


def solve_pagerank(edges, damping):
    nodes, weights = build_adjacency_matrix(edges)
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - damping * transitions.T, teleport),
        )
    )


def floyd_warshall(edges):
    nodes, dist = build_adjacency_matrix(
        [(source, target, cost * 1000 + 1) for source, target, cost in edges], np.inf
    )
    for via in range(len(nodes)):
        dist = np.minimum(dist, dist[:, [via]] + dist[[via]])
    return {
        (nodes[a], nodes[b], *divmod(dist[a, b], 1000))
        for a, b in np.argwhere(dist < np.inf)
        if a != b
    }


def max_modularity_gains(edges, community_by_node):
    """Return the maximum modularity gains from moving one node and from merging two communities."""
    nodes, weights = build_adjacency_matrix(edges)
    weights = (weights + weights.T) / (2 * weights.sum())
    modularity_matrix = weights - np.outer(weights.sum(axis=1), weights.sum(axis=1))
    labels = np.array([community_by_node[node] for node in nodes])

    def compute_gain(new_labels):
        return (
            modularity_matrix[new_labels[:, None] == new_labels].sum()
            - modularity_matrix[labels[:, None] == labels].sum()
        )

    unique_labels = set(labels)
    move_gains = [
        compute_gain(np.where(np.array(nodes) == node, label, labels))
        for node in nodes
        for label in unique_labels | {-1}
    ]
    return max(move_gains), max(
        (
            compute_gain(np.where(labels == a, b, labels))
            for a, b in combinations(unique_labels, 2)
        ),
        default=0,
    )


def distances_to_centroids(positions, labels):
    centroids = positions.groupby(labels).mean()
    return pd.DataFrame(
        {
            label: np.linalg.norm(positions - centroid, axis=1)
            for label, centroid in centroids.iterrows()
        }
    )


@pytest.mark.parametrize("max_edges_per_task", [100, 0], ids=["in a task", "by joins"])
def test_pagerank_matches_exact_solution(spark, max_edges_per_task):
    graphs = {
        "a": [(1, 2, 3), (2, 1, 1), (2, 2, 1), (1, 3, 1), (4, 1, 5)],
        "b": [(7, 7, 1)],
    }
    rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    edges_df = create_df(
        spark, "name string, source bigint, target bigint, weight bigint", rows
    )
    ranks_df = pagerank(
        edges_df,
        "name",
        damping=0.2,
        tolerance=1e-5,
        max_edges_per_task=max_edges_per_task,
    )
    expected = {
        (name, node): s
        for name, edges in graphs.items()
        for node, s in solve_pagerank(edges, 0.2).items()
    }
    assert {
        (row.name, row.node): row.score for row in ranks_df.collect()
    } == pytest.approx(expected, abs=1e-5)


def test_zone_flow_rank_matches_reference_on_full_table(spark, tables, staged_trips):
    expected = {}
    for month, trips in staged_trips.dropna(subset=ROUTE_KEY).groupby(
        staged_trips.pickup_datetime.dt.to_period("M")
    ):
        outbound, inbound = (trips[column].value_counts() for column in ROUTE_KEY)
        for zone, score in solve_pagerank(
            trips.value_counts(list(ROUTE_KEY)).reset_index().values, 0.85
        ).items():
            expected[
                month.start_time.date(),
                zone,
                outbound.get(zone, 0),
                inbound.get(zone, 0),
            ] = score
    actual = {
        (*row[:2], *row[3:]): row.score
        for row in queries.zone_flow_rank(spark, tables).collect()
    }
    assert actual == pytest.approx(expected, abs=1e-10)


@pytest.mark.parametrize("max_nodes_per_task", [100, 0], ids=["in tasks", "by joins"])
def test_shortest_paths_minimise_cost_then_hop_count(spark, max_nodes_per_task):
    edges = [
        (1, 2, 5),
        (2, 3, 5),
        (1, 3, 10),
        (3, 4, 1),
        (1, 4, 50),
        (4, 5, 2),
        (5, 1, 7),
        (6, 1, 1),
        (8, 9, 4),
    ]
    paths_df = shortest_paths(
        create_df(spark, "source bigint, target bigint, cost bigint", edges),
        max_nodes_per_task,
    )
    assert set(count_rows(paths_df)) == floyd_warshall(edges)


def test_distributed_pagerank_and_paths_match_reference_on_larger_graph(spark):
    rng = random.Random(2)
    pairs = rng.sample([(a, b) for a in range(30) for b in range(30) if a != b], 250)
    edges = [(*pair, rng.randint(1, 20)) for pair in pairs]
    edges_df = create_df(spark, "source bigint, target bigint, weight bigint", edges)
    ranks_df = pagerank(
        edges_df.selectExpr("*", "0 AS graph"),
        "graph",
        tolerance=1e-4,
        max_edges_per_task=0,
    )
    assert dict(ranks_df.select("node", "score").collect()) == pytest.approx(
        solve_pagerank(edges, 0.85), abs=1e-4
    )
    assert set(
        count_rows(shortest_paths(edges_df.toDF("source", "target", "cost"), 0))
    ) == floyd_warshall(edges)


def test_fastest_zone_paths_match_reference_on_full_table(spark, tables, staged_trips):
    trips = staged_trips.dropna(subset=ROUTE_KEY).query(
        "pickup_location_id != dropoff_location_id"
    )
    trips = trips.assign(
        seconds=(trips.dropoff_datetime - trips.pickup_datetime)
        // pd.Timedelta(seconds=1)
    )
    median_seconds = (
        trips.query("60 <= seconds <= 10800")
        .groupby(list(ROUTE_KEY))
        .seconds.quantile(0.5, "lower")
        .to_dict()
    )
    expected = {
        (*path, median_seconds.get(path[:2]))
        for path in floyd_warshall(
            [(*route, seconds) for route, seconds in median_seconds.items()]
        )
    }
    assert set(count_rows(queries.fastest_zone_paths(spark, tables))) == expected


@pytest.mark.parametrize(
    "arcs_per_block", [100, 20], ids=["fewest blocks", "three blocks"]
)
def test_recovers_planted_communities(spark, arcs_per_block):
    cliques = [
        (a, b, 100)
        for start in (10, 20, 30)
        for a, b in combinations(range(start, start + 4), 2)
    ]
    edges = [
        *cliques,
        (10, 20, 5),
        (20, 30, 5),
        (11, 15, 1),
        (11, 16, 1),
        (22, 25, 2),
        (40, 41, 1),
    ]
    communities_df = find_communities(
        create_df(spark, "one bigint, other bigint, weight bigint", edges),
        arcs_per_block,
    )
    assert set(count_rows(communities_df, "node", "community")) == {
        (node, node // 10 * 10) for node in build_adjacency_matrix(edges)[0]
    }


@pytest.mark.parametrize(
    "arcs_per_block", [10_000, 3_000], ids=["fewest blocks", "two blocks"]
)
def test_disconnected_pairs_form_separate_communities(spark, arcs_per_block):
    pairs_df = create_df(
        spark,
        "one bigint, other bigint, weight bigint",
        [(n, n + 1, 1) for n in range(0, 5000, 2)],
    )
    assert set(count_rows(find_communities(pairs_df, arcs_per_block))) == {
        (node, 1, node // 2 * 2) for node in range(5000)
    }


def test_small_graph_is_partitioned_into_multiple_blocks(spark, monkeypatch):
    blocks, original_moved = set(), communities._moved

    def spy_moved(proposals_df, moving):
        blocks.update(row.block for row in proposals_df.collect())
        return original_moved(proposals_df, moving)

    monkeypatch.setattr(communities, "_moved", spy_moved)
    edges = [
        (a, b, 1)
        for start in (10, 20)
        for a, b in combinations(range(start, start + 5), 2)
    ]
    communities_df = find_communities(
        create_df(spark, "one bigint, other bigint, weight bigint", edges)
    )
    assert count_rows(communities_df, "community") == {(10,): 5, (20,): 5}
    assert len(blocks) > 1


def test_zone_communities_reach_local_modularity_optimum(spark, tables, staged_trips):
    trips = staged_trips.dropna(subset=ROUTE_KEY).query(
        "pickup_location_id != dropoff_location_id"
    )
    actual = queries.zone_communities(spark, tables).toPandas().set_index("location_id")
    assert (
        actual.trip_ends.to_dict()
        == trips[list(ROUTE_KEY)].stack().value_counts().to_dict()
    )
    assert all(
        community_id == zones.index.min()
        for community_id, zones in actual.groupby("community_id")
    )
    assert (
        max(
            max_modularity_gains(
                trips.value_counts(list(ROUTE_KEY)).reset_index().values,
                actual.community_id.to_dict(),
            )
        )
        < 1e-9
    )


def test_connected_components_merge_across_arrow_batches(spark):
    nodes = [f"{n:02d}" for n in range(40)]
    random.Random(5).shuffle(nodes)
    chains = [nodes[:30], nodes[30:]]
    edges_df = create_df(
        spark,
        "one string, other string",
        [edge for chain in chains for edge in zip(chain, chain[1:])],
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        actual = count_rows(connected_components(edges_df, near=["other"]))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert actual == {(node, min(chain)): 1 for chain in chains for node in chain}


@pytest.mark.parametrize(
    ("k", "points_per_task", "clusters"), [(3, 100, 3), (3, 2, 3), (9, 100, 5)]
)
def test_kmeans_converges_to_fixed_point(spark, k, points_per_task, clusters):
    positions = [
        [0.0, 0.0],
        [0.0, 0.0],
        [0.0, 1.0],
        [9.0, 9.0],
        [9.0, 8.0],
        [-9.0, 5.0],
    ]
    points_df = create_df(spark, "id int, position array<double>", enumerate(positions))
    actual = kmeans(points_df, k, points_per_task).orderBy("id").toPandas()
    assert actual.cluster.nunique() == clusters
    assert np.allclose(
        actual.distance,
        distances_to_centroids(pd.DataFrame(positions), actual.cluster).min(axis=1),
    )


def test_kmeans_initialisation_considers_all_points(spark):
    rng = random.Random(1)
    offsets = [(0, 0)] * 400 + [(100, 0)] * 30 + [(100, 20)] * 30
    positions = [[x + rng.random(), y + rng.random()] for x, y in offsets]
    clusters_df = kmeans(
        create_df(spark, "id int, position array<double>", enumerate(positions)),
        3,
        points_per_task=100,
    )
    assert sorted(count_rows(clusters_df, "cluster").values()) == [30, 30, 400]


def test_zone_clusters_explain_variance_in_hourly_profiles(spark, tables, staged_trips):
    pickup_time = staged_trips.pickup_datetime.dt
    counts = pd.crosstab(
        staged_trips.pickup_location_id,
        pickup_time.hour + 24 * (pickup_time.weekday >= 5),
    )
    counts = counts[counts.sum(axis=1) >= 20]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    actual = (
        queries.cluster_zone_profiles(spark, tables)
        .orderBy("pickup_location_id")
        .toPandas()
    )

    assert actual.trip_count.tolist() == counts.sum(axis=1).tolist()
    assert set(actual.cluster_id) == set(
        actual.groupby("cluster_id").pickup_location_id.min()
    )
    assert actual.cluster_id.nunique() == 4
    assert np.allclose(
        actual.centre_distance,
        distances_to_centroids(profiles, actual.cluster_id.values).min(axis=1),
    )
    assert (
        np.square(actual.centre_distance).sum()
        <= 0.75 * np.square(profiles - profiles.mean()).values.sum()
    )
