"""Louvain-style community detection for weighted, undirected graphs of any size (Blondel et al., 2008)."""

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from tripmill.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

ARCS_PER_BLOCK = 500_000
MIN_BLOCKS = 2
MIN_GAIN = 1e-12


def find_communities(
    edges: DataFrame, arcs_per_block: int = ARCS_PER_BLOCK
) -> DataFrame:
    """Return each `node` with its `degree` and `community`, labelled by the community's smallest node ID.

    `edges` must be materialized, with integer columns `one`, `other` and `weight`. The algorithm alternates between
    moving nodes and merging communities until neither improves modularity. Every node is eligible to move regardless
    of graph size: nodes are hash-partitioned into blocks of about `arcs_per_block` arcs, each optimised by one task.
    Small graphs still use `MIN_BLOCKS` blocks, so the same algorithm runs at every scale.
    """
    arcs = edges.selectExpr(
        "stack(2, one, other, other, one) AS (node, neighbour)", "weight"
    )
    nodes, _ = _run_local_moves(arcs, _init_singleton_communities(arcs), arcs_per_block)
    while True:
        community_arcs = (
            _join_node_attributes(arcs, nodes)
            .groupBy("community", "far_community")
            .sum("weight")
        )
        community_arcs = materialize(community_arcs.toDF("node", "neighbour", "weight"))
        merged, has_merged = _run_local_moves(
            community_arcs, _init_singleton_communities(community_arcs), arcs_per_block
        )
        if not has_merged:
            labels = nodes.groupBy("community").agg(F.min("node").alias("name"))
            return nodes.join(labels, "community").selectExpr(
                "node", "degree", "name AS community"
            )
        nodes = nodes.join(
            merged.selectExpr("node AS community", "community AS larger"), "community"
        )
        nodes, _ = _run_local_moves(
            arcs,
            materialize(nodes.selectExpr("node", "degree", "larger AS community")),
            arcs_per_block,
        )


def _init_singleton_communities(arcs: DataFrame) -> DataFrame:
    return materialize(
        arcs.groupBy("node").agg(
            F.sum("weight").alias("degree"), col("node").alias("community")
        )
    )


def _join_node_attributes(arcs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join the attributes of both endpoints onto `arcs`, prefixing the neighbour's columns with `far_`."""
    neighbours = nodes.toDF("neighbour", *(f"far_{name}" for name in nodes.columns[1:]))
    return arcs.join(nodes, "node").join(neighbours, "neighbour")


def _run_local_moves(
    arcs: DataFrame, nodes: DataFrame, arcs_per_block: int
) -> tuple[DataFrame, bool]:
    """Reassign nodes until no move improves modularity. Return the assignments and whether any node moved.

    Blocks are optimised in parallel, so their moves can conflict. If modularity does not improve, the set of
    active blocks is halved repeatedly, down to a single block, which is guaranteed to improve it.
    """
    graph_stats = arcs.agg(
        F.count("*").alias("arcs"), F.sum("weight").alias("weight")
    ).first()
    num_blocks = max(graph_stats.arcs // arcs_per_block + 1, MIN_BLOCKS)
    for iteration in count():
        proposed = materialize(
            _propose_moves(arcs, nodes, graph_stats, num_blocks, iteration)
        )
        active_blocks = sorted(
            row.block
            for row in proposed.where("wanted != community")
            .select("block")
            .distinct()
            .collect()
        )
        if not active_blocks:
            return nodes, iteration > 0
        baseline = (
            _modularity(arcs, nodes, graph_stats) if len(active_blocks) > 1 else None
        )
        while (
            len(active_blocks) > 1
            and _modularity(arcs, _moved(proposed, active_blocks), graph_stats)
            <= baseline + MIN_GAIN
        ):
            active_blocks = active_blocks[: len(active_blocks) // 2]
        nodes = _moved(proposed, active_blocks)


def _propose_moves(
    arcs: DataFrame, nodes: DataFrame, graph: Row, blocks: int, iteration: int
) -> DataFrame:
    """Return each node's `block` and proposed community (`wanted`), holding all other blocks fixed."""
    community_sizes = nodes.groupBy("community").agg(F.sum("degree").alias("size"))
    nodes_with_size = nodes.join(community_sizes, "community").select(
        *nodes.columns, "size"
    )
    arcs_with_block = _join_node_attributes(arcs, nodes_with_size).withColumn(
        "block", pmod(xxhash64("node", lit(iteration)), lit(blocks))
    )
    schema = "node long, degree long, community long, block long, wanted long"
    return arcs_with_block.groupBy("block").applyInPandas(
        lambda pdf: _optimise_block(graph.weight, pdf), schema
    )


def _moved(proposed: DataFrame, blocks: list[int]) -> DataFrame:
    community = when(col("block").isin(blocks), col("wanted")).otherwise(
        col("community")
    )
    return proposed.select("node", "degree", community.alias("community"))


def _modularity(arcs: DataFrame, nodes: DataFrame, graph: Row) -> float:
    intra_community = (
        _join_node_attributes(arcs, nodes)
        .where("community = far_community")
        .agg(F.sum("weight") / graph.weight)
    )
    expected = (
        nodes.groupBy("community")
        .agg(-F.pow(F.sum("degree") / graph.weight, 2))
        .drop("community")
    )
    return intra_community.union(expected).toDF("share").agg(F.sum("share")).first()[0]


def _optimise_block(total: int, arcs: pd.DataFrame) -> pd.DataFrame:
    """Greedily move each node in a block to its best community, possibly an empty one, until convergence."""
    arcs = arcs.sort_values(["node", "neighbour"])
    block_nodes = arcs.drop_duplicates("node")[
        ["node", "degree", "community", "size", "block"]
    ]
    neighbour_nodes = arcs[
        ["neighbour", "far_degree", "far_community", "far_size", "block"]
    ].set_axis(block_nodes.columns, axis=1)
    all_nodes = pd.concat([block_nodes, neighbour_nodes]).drop_duplicates("node")
    community_ids, first_indices, labels = np.unique(
        all_nodes["community"], return_index=True, return_inverse=True
    )
    # Reserve one empty community per node in the block.
    sizes = np.append(
        all_nodes["size"].to_numpy()[first_indices], np.zeros(len(block_nodes))
    )
    degrees = all_nodes["degree"].to_numpy()
    arcs = arcs[arcs["node"] != arcs["neighbour"]]
    neighbours = pd.Index(all_nodes["node"]).get_indexer(arcs["neighbour"])
    weights = arcs["weight"].to_numpy()
    offsets = np.append(np.searchsorted(arcs["node"], block_nodes["node"]), len(arcs))

    rng = np.random.default_rng(block_nodes["community"].to_numpy().view(np.uint64))
    moved = True
    while moved:
        moved = False
        for node in rng.permutation(len(block_nodes)):
            arc_slice = slice(offsets[node], offsets[node + 1])
            current_label = labels[node]
            sizes[current_label] -= degrees[node]
            candidates, candidate_indices = np.unique(
                np.append(labels[neighbours[arc_slice]], current_label),
                return_inverse=True,
            )
            gains = (
                np.bincount(candidate_indices, np.append(weights[arc_slice], 0))
                - degrees[node] * sizes[candidates] / total
            ) / total
            if max(gains.max(), 0) > gains[candidate_indices[-1]] + MIN_GAIN:
                labels[node], moved = (
                    candidates[gains.argmax()] if gains.max() > 0 else sizes.argmin()
                ), True
            sizes[labels[node]] += degrees[node]
    community_ids = np.append(community_ids, rng.integers(2**63, size=len(block_nodes)))
    return block_nodes.drop(columns="size").assign(
        wanted=community_ids[labels[: len(block_nodes)]]
    )
