"""A classifier for categorical features with hierarchical backoff smoothing.

Features are ordered by importance, and each subdivides the cells (value combinations) of the preceding ones. A label's
probability in a cell is its relative frequency, smoothed towards its probability in the parent cell. Large cells rely
on their own counts, while rare and unseen ones back off. Fitting takes a single pass and scoring a few lookup joins.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    ifnull,
    lit,
    map_from_entries,
    struct,
    transform,
    try_element_at,
)

from tripmill.folders import Folder
from tripmill.models.features import EmptyTrainingSetError, encode_category
from tripmill.operators.joins import enrich_lookup
from tripmill.runtime import snapshot

MAX_LABELS = 1000

# Row count at which a cell and its parent cell get equal weight.
SMOOTHING_ROWS = 50

PRIORS_FILE = "shares.json"


@dataclass(frozen=True)
class Classifier:
    """A saved classifier holding the class priors (`shares`) and the label counts per cell (`cells`)."""

    shares: dict[str, float]
    cells: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        feature_cols: Sequence[Column],
        label: Column,
        path: str,
        max_labels: int = MAX_LABELS,
    ) -> Classifier:
        """Fit `label`, cast to string, on `feature_cols`, save the model to `path` and return the reloaded model.

        Each cell stores a count per label, so exceeding `max_labels` raises ValueError. Labels are never dropped.
        """
        counts_df = df.groupBy(
            *_cell_keys(feature_cols), label.cast("string").alias("label")
        ).count()
        with snapshot(counts_df) as counts:
            totals = dict(
                sorted(counts.groupBy("label").sum("count").take(max_labels + 1))
            )
            if not totals:
                raise EmptyTrainingSetError("There are no labelled rows to learn from")
            if len(totals) > max_labels:
                raise ValueError(
                    f"There are more than {max_labels} labels; raise max_labels if that is meant"
                )
            _roll_up_cell_counts(counts, list(totals)).write.parquet(f"{path}/cells")
        priors = {name: count / sum(totals.values()) for name, count in totals.items()}
        Folder(df.sparkSession, path).write_text(PRIORS_FILE, json.dumps(priors))
        return cls.load(df.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        """Load the model that `fit` saved to `path`."""
        priors_json = Folder(spark, path).read_text(PRIORS_FILE)
        if priors_json is None:
            raise FileNotFoundError(f"There is no classifier at {path}")
        cells = spark.read.schema(
            "cell bigint, cell_rows bigint, label_rows array<bigint>"
        ).parquet(f"{path}/cells")
        return cls(json.loads(priors_json), cells)

    def predict(self, df: DataFrame, feature_cols: Sequence[Column]) -> DataFrame:
        """Add `chances`, an array of label probabilities in the same order as `shares`."""
        smoothed = expr(
            "zip_with(chances, label_rows, (chance, seen) -> "
            f"(ifnull(seen, 0) + {SMOOTHING_ROWS} * chance) / (cell_rows + {SMOOTHING_ROWS}))"
        )
        scored = df.withColumn("chances", lit(list(self.shares.values())))
        for cell_key in _cell_keys(feature_cols):
            joined = enrich_lookup(
                scored.withColumn("_cell", cell_key), self.cells, {"_cell": "cell"}
            )
            scored = joined.withColumn(
                "chances", ifnull(smoothed, col("chances"))
            ).select(scored.columns)
        return scored


def _cell_keys(cols: Sequence[Column]) -> list[Column]:
    """Build one cell key per depth, from coarsest to finest."""
    return [
        encode_category(lit(depth), *cols[: depth + 1]).alias(f"cell_{depth}")
        for depth in range(len(cols))
    ]


def _roll_up_cell_counts(counts: DataFrame, labels: list[str]) -> DataFrame:
    """Roll up the finest-grained label counts to the cells at every depth."""
    by_label = map_from_entries(collect_list(struct("label", "count")))
    ordered_counts = transform(
        lit(labels), lambda label: try_element_at("by_label", label)
    )
    return (
        counts.withColumn(
            "cell", explode(array(*counts.drop("label", "count").columns))
        )
        .groupBy("cell", "label")
        .agg(F.sum("count").alias("count"))
        .groupBy("cell")
        .agg(F.sum("count").alias("cell_rows"), by_label.alias("by_label"))
        .select("cell", "cell_rows", ordered_counts.alias("label_rows"))
    )
