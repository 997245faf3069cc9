"""Weighted PageRank over multiple graphs in parallel."""

import math
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit

from tripmill.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

MAX_EDGES_PER_TASK = 2_000_000


def pagerank(
    edges: DataFrame,
    graph: str,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Compute the PageRank `score` of every `node`. Scores sum to 1 within each graph.

    `edges` must be materialized, with `source`, `target`, `weight` and the graph ID column named by `graph`.
    With probability `damping`, the random walk follows an outgoing edge chosen in proportion to its weight.
    Otherwise, and always from a dangling node, it teleports to a random node in the same graph.

    If no graph exceeds `max_edges_per_task` edges, each is solved within a single task, avoiding a
    shuffle per iteration. Otherwise each iteration runs as a distributed join.
    """
    max_edge_count = edges.groupBy(graph).count().agg(F.max("count")).first()[0] or 0
    if max_edge_count > max_edges_per_task:
        return _iterate_with_joins(edges, graph, damping, tolerance)
    schema = edges.select(
        graph, col("source").alias("node"), lit(0.0).alias("score")
    ).schema
    iterate = partial(
        _iterate_in_task, graph=graph, damping=damping, tolerance=tolerance
    )
    return edges.groupBy(graph).applyInPandas(lambda pdf: iterate(pdf), schema)


def _max_iterations(damping: float, tolerance: float) -> int:
    """Return an iteration count that guarantees convergence, as each iteration scales the error by at most `damping`."""
    return math.ceil(math.log(tolerance / 2) / math.log(damping))


def _iterate_in_task(
    edges: pd.DataFrame, graph: str, damping: float, tolerance: float
) -> pd.DataFrame:
    nodes, codes = np.unique(
        np.concatenate([edges["source"], edges["target"]]), return_inverse=True
    )
    source, target = codes.reshape(2, -1)
    weight = edges["weight"].to_numpy(float)
    transition_prob = damping * weight / np.bincount(source, weight)[source]
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(_max_iterations(damping, tolerance)):
        contributions = np.bincount(
            target, scores[source] * transition_prob, minlength=len(nodes)
        )
        prev_scores = scores
        scores = contributions + (1 - contributions.sum()) / len(nodes)
        if np.abs(scores - prev_scores).sum() < tolerance:
            break
    return pd.DataFrame({graph: edges[graph].iloc[0], "node": nodes, "score": scores})


def _iterate_with_joins(
    edges: DataFrame, graph: str, damping: float, tolerance: float
) -> DataFrame:
    out_weights = edges.groupBy(graph, "source").agg(F.sum("weight").alias("_leaving"))
    transition_prob = (damping * col("weight") / col("_leaving")).alias("_share")
    transitions = materialize(
        edges.join(out_weights, [graph, "source"]).select(
            graph, "source", "target", transition_prob
        )
    )
    nodes = edges.select(
        graph, explode(array("source", "target")).alias("node")
    ).distinct()

    def add_teleportation(state: DataFrame) -> DataFrame:
        teleport = state.groupBy(graph).agg(
            ((1 - F.sum("_arriving")) / count("*")).alias("_jump")
        )
        return state.join(teleport, graph).withColumn(
            "score", col("_arriving") + col("_jump")
        )

    scores = add_teleportation(materialize(nodes.withColumn("_arriving", lit(0.0))))
    for _ in range(_max_iterations(damping, tolerance)):
        prev_scores = scores.select(graph, "node", col("score").alias("_previous"))
        contributions = (
            transitions.join(
                prev_scores.withColumnRenamed("node", "source"), [graph, "source"]
            )
            .groupBy(graph, col("target").alias("node"))
            .agg(F.sum(col("_previous") * col("_share")).alias("_arriving"))
        )
        scores = add_teleportation(
            materialize(
                prev_scores.join(contributions, [graph, "node"], "left").fillna(
                    {"_arriving": 0.0}
                )
            )
        )
        residuals = scores.groupBy(graph).agg(
            F.sum(F.abs(col("score") - col("_previous"))).alias("_moved")
        )
        if residuals.agg(F.max("_moved")).first()[0] < tolerance:
            break
    return scores.select(graph, "node", "score")
