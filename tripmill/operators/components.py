"""Connected components of a graph of any size or diameter."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode

from tripmill.operators.joins import broadcast_if_small
from tripmill.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame, near: Sequence[str]) -> DataFrame:
    """Return each `node` in `edges` with its `component`, labelled by the component's smallest node ID.

    `edges` has columns `one` and `other` of the same type. Edges are first co-located by the `near` columns and
    merged into local components within each Arrow batch. Only the edges between local components then go through
    alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond",
    2014). The number of iterations is logarithmic in the length of the longest chain of local components.
    """
    partitioned_edges = (
        edges.hint("rebalance", *near)
        .sortWithinPartitions(*near, "one")
        .select("one", "other")
    )
    node_type = dict(edges.dtypes)["one"]
    local_components = materialize(
        partitioned_edges.mapInPandas(
            _find_local_components, f"node {node_type}, piece {node_type}"
        )
    )
    node_labels = local_components.groupBy("node").agg(
        F.min("piece").alias("first_piece")
    )
    overlaps = local_components.join(node_labels, "node").where("piece != first_piece")
    cross_edges = materialize(
        overlaps.selectExpr("piece AS node", "first_piece AS component").distinct()
    )
    while not _has_converged(cross_edges):
        cross_edges = materialize(_small_star(_large_star(cross_edges)))
    joined = node_labels.join(
        broadcast_if_small(cross_edges.toDF("first_piece", "component")),
        "first_piece",
        "left",
    )
    return joined.selectExpr("node", "ifnull(component, first_piece) AS component")


def union_roots(
    roots: np.ndarray, source: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Merge edges into `roots` using in-memory union-find and return each node's smallest connected node."""
    while (roots[source] != roots[target]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[source], roots[target]),
            np.minimum(roots[source], roots[target]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _has_converged(edges: DataFrame) -> bool:
    """Check whether the edges form disjoint stars, i.e. each child node appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, component, false) AS (name, points)"
    )
    degrees = endpoints.groupBy("name").agg(
        count("*").alias("uses"), F.max("points").alias("points")
    )
    return degrees.where(col("points") & (col("uses") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour. Edges always point to the smaller ID."""
    min_neighbours = edges.groupBy(col("node").alias("_via")).agg(
        F.min("component").alias("_smallest")
    )
    joined = edges.join(min_neighbours, col("component") == col("_via"), "left")
    return joined.select("node", coalesce("_smallest", "component").alias("component"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("component").alias("_smallest"))
    return (
        edges.join(min_neighbours, "node")
        .select(
            explode(array("node", "component")).alias("node"),
            col("_smallest").alias("component"),
        )
        .where(col("node") != col("component"))
        .distinct()
    )


def _find_local_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        codes, node_ids = pd.factorize(
            pd.concat([batch["one"], batch["other"]]), sort=True
        )
        roots = union_roots(np.arange(len(node_ids)), *codes.reshape(2, -1))
        yield pd.DataFrame({"node": node_ids, "piece": node_ids[roots]})
