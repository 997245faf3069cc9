"""k-means clustering that runs to convergence and is deterministic regardless of input partitioning."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, pmod, sequence, struct, xxhash64

from tripmill.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

POINTS_PER_TASK = 5_000
SUMMARY_POINTS = 64
SEED_TASKS = 4
STARTS_PER_TASK = 16


def kmeans(
    points: DataFrame, k: int, points_per_task: int = POINTS_PER_TASK
) -> DataFrame:
    """Return `points` with each point's `cluster` index and `distance` to the cluster centre.

    `points` must be materialized, with a unique `id` and a `position` array. The number of clusters is `k`,
    capped at the number of distinct positions. At convergence, each centre is the unweighted mean of its
    points and each point is assigned to its nearest centre.

    Random restarts run on a weighted coreset that represents every point (Guha et al., 2000). The best
    result is then refined on the full dataset, with one pass per iteration.
    """
    centres = _select_initial_centres(_build_coreset(points, points_per_task), k)
    if not centres.size:
        return points.withColumns({"cluster": lit(0), "distance": lit(0.0)})
    while True:
        assigned = _assign_clusters(points, centres)
        mean = expr(
            f"array({', '.join(f'avg(position[{axis}])' for axis in range(centres.shape[1]))})"
        )
        farthest = F.max(struct("distance", "position"))
        clusters = sorted(
            assigned.groupBy("cluster")
            .agg(mean.alias("mean"), farthest.alias("farthest"))
            .collect()
        )
        means = np.array([cluster.mean for cluster in clusters])
        outlier = max(cluster.farthest for cluster in clusters)
        if len(means) < k and outlier.distance > 1e-12:
            means = np.vstack([means, outlier.position])
        elif means.shape == centres.shape and np.allclose(
            means, centres, rtol=0, atol=1e-12
        ):
            return assigned
        centres = means


def _assign_clusters(points: DataFrame, centres: np.ndarray) -> DataFrame:
    centres_sql = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in centre)})"
        for centre in centres.tolist()
    )
    nearest_sql = f"""
        array_min(transform(array({centres_sql}), (centre, number) -> named_struct(
            'distance', sqrt(aggregate(zip_with(position, centre, (a, b) -> a - b), 0D, (sum, d) -> sum + d * d)),
            'cluster', number)))
    """
    return points.withColumn("_nearest", expr(nearest_sql)).select(
        *points.columns, "_nearest.*"
    )


def _build_coreset(points: DataFrame, points_per_task: int) -> DataFrame:
    """Repeatedly replace groups of points with their weighted centres until the result fits in one task."""
    coreset = points.select(
        xxhash64("id").alias("id"), "position", lit(1.0).alias("weight")
    )
    num_centres = max(1, min(SUMMARY_POINTS, points_per_task // 4))
    while (size := coreset.count()) > max(points_per_task, 2):
        groups = coreset.groupBy(
            pmod(xxhash64("id", lit(size)), lit(-(-size // max(points_per_task, 2))))
        )
        coreset = materialize(
            groups.applyInPandas(
                lambda pdf: _summarise_points(num_centres, pdf), coreset.schema
            )
        )
    return coreset


def _select_initial_centres(coreset: DataFrame, k: int) -> np.ndarray:
    results = (
        coreset.withColumn("task", explode(sequence(lit(0), lit(SEED_TASKS - 1))))
        .repartitionById(SEED_TASKS, "task")
        .groupBy("task")
        .applyInPandas(
            lambda pdf: _run_restarts(k, pdf),
            "error double, centres array<array<double>>",
        )
        .collect()
    )
    return np.array(min(results).centres if results else [])


def _summarise_points(num_centres: int, points: pd.DataFrame) -> pd.DataFrame:
    _, centres, weights = _fit_weighted_kmeans(
        points, num_centres, np.random.default_rng(0)
    )
    return pd.DataFrame(
        {
            "id": sorted(points["id"])[: len(centres)],
            "position": centres,
            "weight": weights,
        }
    )


def _run_restarts(k: int, points: pd.DataFrame) -> pd.DataFrame:
    rng = np.random.default_rng(int(points["task"].iloc[0]))
    best = min(_fit_weighted_kmeans(points, k, rng)[:2] for _ in range(STARTS_PER_TASK))
    return pd.DataFrame([best], columns=["error", "centres"])


def _fit_weighted_kmeans(
    points: pd.DataFrame, k: int, rng: np.random.Generator
) -> tuple[float, list, list]:
    """Fit weighted k-means from one random initialisation. Return the inertia, centres and cluster weights."""
    points = points.sort_values("id")
    positions = np.stack(points["position"])
    weights = points["weight"].to_numpy()
    centres, inertia = _init_kmeans_plus_plus(positions, weights, k, rng), np.inf
    while True:
        sq_distances = np.stack(
            [np.square(positions - centre).sum(axis=1) for centre in centres]
        )
        prev_inertia, inertia, labels = (
            inertia,
            weights @ sq_distances.min(axis=0),
            sq_distances.argmin(axis=0),
        )
        cluster_masks = [labels == label for label in np.unique(labels)]
        centres = np.array(
            [
                np.average(positions[mask], axis=0, weights=weights[mask])
                for mask in cluster_masks
            ]
        )
        if inertia >= prev_inertia:
            return (
                inertia,
                centres.tolist(),
                [weights[mask].sum() for mask in cluster_masks],
            )


def _init_kmeans_plus_plus(
    positions: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Sample up to `k` distinct centres by weight times squared distance to the nearest chosen centre (k-means++)."""
    centres = []
    sampling_weights = weights
    min_sq_distances = np.inf
    while len(centres) < k and sampling_weights.any():
        centres.append(
            rng.choice(positions, p=sampling_weights / sampling_weights.sum())
        )
        min_sq_distances = np.minimum(
            min_sq_distances, np.square(positions - centres[-1]).sum(axis=1)
        )
        sampling_weights = weights * min_sq_distances
    return centres
