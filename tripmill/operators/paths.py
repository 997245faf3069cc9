"""All-pairs shortest paths in a weighted, directed graph."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit, sequence, struct

from tripmill.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Limits each task to at most four million edges.
MAX_NODES_PER_TASK = 2_000
SOURCES_PER_TASK = 64


def shortest_paths(
    edges: DataFrame, max_nodes_per_task: int = MAX_NODES_PER_TASK
) -> DataFrame:
    """Return the minimum `cost` from each `source` to every other reachable `target`, breaking ties by fewest `hops`.

    `edges` must be materialized, with one row per `source` and `target` and a positive integer `cost`.

    A graph with at most `max_nodes_per_task` nodes is replicated across tasks, each handling one shard of
    the source nodes. For larger graphs, iterative joins extend the most recently improved paths until
    convergence.
    """
    num_nodes = edges.select(explode(array("source", "target"))).distinct().count()
    if num_nodes > max_nodes_per_task:
        return _search_with_joins(edges)
    num_shards = max(1, math.ceil(num_nodes / SOURCES_PER_TASK))
    return (
        edges.withColumn("share", explode(sequence(lit(0), lit(num_shards - 1))))
        .repartitionById(num_shards, "share")
        .groupBy("share")
        .applyInPandas(
            lambda pdf: _search_in_task(pdf, num_shards),
            "source long, target long, cost long, hops long",
        )
    )


def _search_in_task(edges: pd.DataFrame, num_shards: int) -> pd.DataFrame:
    edges = edges.sort_values("target")
    nodes, codes = np.unique(
        np.concatenate([edges["source"], edges["target"]]), return_inverse=True
    )
    source, target = codes.reshape(2, -1)
    targets, offsets = np.unique(target, return_index=True)
    # A shortest path has fewer hops than there are nodes, so (cost, hops) can be encoded as one sortable integer.
    encoded_costs = edges["cost"].to_numpy(np.int64) * len(nodes) + 1
    infinity = np.iinfo(np.int64).max // 2

    paths = []
    for start in range(edges["share"].iloc[0], len(nodes), num_shards):
        distances = np.where(np.arange(len(nodes)) == start, 0, infinity)
        while (
            (
                candidates := np.minimum.reduceat(
                    distances[source] + encoded_costs, offsets
                )
            )
            < distances[targets]
        ).any():
            distances[targets] = np.minimum(distances[targets], candidates)
        reachable = (distances > 0) & (distances < infinity)
        cost, hops = np.divmod(distances[reachable], len(nodes))
        paths.append(
            pd.DataFrame(
                {
                    "source": nodes[start],
                    "target": nodes[reachable],
                    "cost": cost,
                    "hops": hops,
                }
            )
        )
    return pd.concat(paths)


def _search_with_joins(edges: DataFrame) -> DataFrame:
    next_edges = edges.selectExpr(
        "source AS target", "target AS _next", "cost AS _step"
    )
    paths = edges.selectExpr(
        "source", "target", "cost", "1L AS hops", "true AS _improved"
    )
    while not paths.where("_improved").isEmpty():
        extended_paths = (
            paths.where("_improved")
            .join(next_edges, "target")
            .where("source != _next")
            .selectExpr(
                "source",
                "_next AS target",
                "cost + _step AS cost",
                "hops + 1 AS hops",
                "_improved",
            )
        )
        candidates = paths.withColumn("_improved", lit(False)).union(extended_paths)
        best = candidates.groupBy("source", "target").agg(
            F.min(struct("cost", "hops", "_improved")).alias("_best")
        )
        paths = materialize(best.select("source", "target", "_best.*"))
    return paths.drop("_improved")
