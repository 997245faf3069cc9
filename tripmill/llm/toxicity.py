"""A toxicity classifier trained on confirmed toxic texts and unlabelled texts, with no negative examples.

Training minimises the non-negative positive-unlabelled (PU) risk (Kiryo et al., 2017) of a linear model. Its
features, called cues, are whole words and short byte prefixes, so inflected forms of an insult share features.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    log,
    pmod,
    xxhash64,
)

from tripmill.llm.texts import bounds, iter_chunk_slices, split_words, text_or_empty
from tripmill.operators.joins import broadcast_if_small, is_small
from tripmill.runtime import snapshot

STEM_BYTES = (4, 5, 6, 7)
MIN_TOXIC_TEXTS = 3

# Critical value of the G-test at p = 0.001.
MIN_EVIDENCE = 10.83

# Cue counts are length-normalised in texts with more words than this.
SHORT_TEXT_WORDS = 100

_SAMPLE_TICKETS = 2**40


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and training hyperparameters.

    Each cue found in at least `MIN_TOXIC_TEXTS` toxic texts is counted across all unlabelled texts, and the
    `model_size` most significant become features. Weights are fitted on up to `sample_rows` toxic and
    `sample_rows` unlabelled texts, sampled by row hash.
    """

    sample_rows: int = 100_000
    model_size: int = 20_000
    steps: int = 300
    learning_rate: float = 0.2
    weight_decay: float = 0.003


@dataclass(frozen=True)
class ToxicityModel:
    """A picklable linear model with one weight per cue. Whole-word cues have a trailing space."""

    cues: pa.Array
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Score each full text from 0 to 1; 0.5 or more means toxic. Null and empty texts get the lowest score."""

        @arrow_udf("double")
        def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in _iter_text_chunks(batches):
                row_ids, cue_ids, values = _extract_features(texts, self.cues)
                yield pa.array(
                    _sigmoid(
                        np.bincount(row_ids, values * self.weights[cue_ids], len(texts))
                        + self.bias
                    )
                )

        return scores(text_or_empty(text))


def train_toxicity(
    toxic_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on the `text` column of both inputs. `prior` is the toxic fraction of `unlabelled_df`.

    `doc_id` is used only for sampling, and other columns are ignored. Null texts are treated as empty, and rows
    are not deduplicated. If either input is empty or `prior` is 0, the model scores every text 0.
    """
    if not 0 <= prior < 1:
        raise ValueError("The share of toxic texts must be at least 0 and less than 1")
    toxic_df, unlabelled_df = (
        df.select("doc_id", text_or_empty().alias("text"))
        for df in (toxic_df, unlabelled_df)
    )
    with snapshot(toxic_df) as toxic_df:
        row_counts = toxic_df.count(), unlabelled_df.count()
        if not (prior and all(row_counts)):
            return ToxicityModel(pa.array([], pa.large_binary()), np.zeros(0), -np.inf)
        cues = _select_significant_cues(
            toxic_df, unlabelled_df, prior * row_counts[1] / row_counts[0], training
        )
        samples = [
            _sample_features(df, size, cues, training.sample_rows)
            for df, size in zip((toxic_df, unlabelled_df), row_counts)
        ]
    return ToxicityModel(cues, *_minimise_pu_risk(*samples, len(cues), prior, training))


def train_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Run `train_toxicity` with all `docs` as unlabelled data and those labelled `toxic` = 1 as positives.

    If `prior` is omitted, it is estimated as the toxic fraction of the labelled documents, which are assumed to be
    representative, smoothed with one extra negative. Labels of 0 are used only for this estimate. Null labels are
    ignored, and 1 takes precedence when a document has conflicting labels.
    """
    doc_labels_df = (
        labels.filter(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic") == 1).alias("toxic"))
    )
    if prior is None:
        matched_df = doc_labels_df.join(
            docs.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        prior = matched_df.agg(count_if("toxic") / (count("*") + 1)).first()[0]
    toxic_ids_df = broadcast_if_small(doc_labels_df.filter("toxic").select("doc_id"))
    return train_toxicity(
        docs.join(toxic_ids_df, "doc_id", "left_semi"), docs, prior, training
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the `docs` that score below `threshold`, with all columns unchanged."""
    return docs.filter(model.score("text") < threshold)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _iter_text_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return (
        texts[chunk_slice]
        for texts in batches
        for chunk_slice in iter_chunk_slices(texts)
    )


def _count_terms(
    texts: pa.Array, cues: pa.Array | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the cues (by default all found) and their length-normalised counts as COO rows, columns and values."""
    words = split_words(texts)
    space, empty = (pa.scalar(value, words.vocabulary.type) for value in (b" ", b""))
    lengths = pc.binary_length(words.vocabulary).to_numpy()
    stems = [
        pc.if_else(lengths >= size, pc.binary_slice(words.vocabulary, 0, size), None)
        for size in STEM_BYTES
    ]
    terms = pa.concat_arrays(
        [pc.binary_join_element_wise(words.vocabulary, space, empty), *stems]
    )
    cues = terms.unique().drop_null() if cues is None else cues

    row_keys = np.repeat(np.arange(len(texts)) << 32, words.counts)
    pairs = []
    for word_to_cue in np.split(
        pc.index_in(terms, cues).fill_null(-1).to_numpy(), 1 + len(STEM_BYTES)
    ):
        word_cue_ids = word_to_cue[words.ids]
        pairs.append((row_keys | word_cue_ids).compress(word_cue_ids >= 0))
    pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
    row_ids = pairs >> 32
    cue_ids = pairs & (2**32 - 1)
    return (
        cues,
        row_ids,
        cue_ids,
        counts
        * np.sqrt(SHORT_TEXT_WORDS / np.maximum(words.counts, SHORT_TEXT_WORDS))[
            row_ids
        ],
    )


def _extract_features(
    texts: pa.Array, cues: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse feature matrix as COO rows, columns and values."""
    _, row_ids, cue_ids, counts = _count_terms(texts, cues)
    return row_ids, cue_ids, np.log1p(counts)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for texts in _iter_text_chunks(batch["text"] for batch in batches):
        cues, _, cue_ids, _ = _count_terms(texts)
        yield pa.record_batch(
            {
                "cue": cues.cast(pa.binary()),
                "texts": np.bincount(cue_ids, minlength=len(cues)),
            }
        )


def _count_texts_by_cue(
    df: DataFrame, name: str, candidates_df: DataFrame | None = None
) -> DataFrame:
    """Return each `cue` with its document frequency in column `name`. Filters to `candidates_df` only if it is small."""
    partial_counts_df = df.select("text").mapInArrow(
        _count_document_frequencies, "cue binary, texts long"
    )
    if candidates_df is not None and is_small(candidates_df):
        partial_counts_df = partial_counts_df.join(
            broadcast(candidates_df.select("cue")), "cue", "left_semi"
        )
    return partial_counts_df.groupBy("cue").agg(F.sum("texts").alias(name))


def _select_significant_cues(
    toxic_df: DataFrame,
    unlabelled_df: DataFrame,
    toxic_per_confirmed: float,
    training: TrainingConfig,
) -> pa.Array:
    """Select cues that are significantly frequent in toxic texts and whose unlabelled texts are likely mostly toxic."""
    toxic_count = col("confirmed")
    unlabelled_count = coalesce("others", lit(0))
    trials = greatest(toxic_count, unlabelled_count)
    with (
        snapshot(
            _count_texts_by_cue(toxic_df, "confirmed").filter(
                toxic_count >= MIN_TOXIC_TEXTS
            )
        ) as candidates_df,
        snapshot(
            candidates_df.join(
                _count_texts_by_cue(unlabelled_df, "others", candidates_df),
                "cue",
                "left",
            )
        ) as counts_df,
    ):
        rate = counts_df.agg(
            least(F.sum(toxic_count) / F.sum(trials), lit(0.5))
        ).first()[0]
        scored_df = counts_df.withColumn(
            "evidence", _g_statistic(toxic_count, trials, rate)
        )
        significant_df = scored_df.filter(
            (col("evidence") >= MIN_EVIDENCE)
            & (toxic_count * toxic_per_confirmed > unlabelled_count / 2)
        )
        top_cues_df = significant_df.orderBy(
            desc("evidence"), toxic_count.desc(), "cue"
        ).limit(training.model_size)
        return top_cues_df.toArrow()["cue"].combine_chunks().cast(pa.large_binary())


def _g_statistic(successes: Column, trials: Column, rate: float) -> Column:
    """Compute the G statistic of `successes` in `trials` against the base `rate`, which must be well below 1."""
    cells = ((successes, trials * rate), (trials - successes, trials * (1 - rate)))
    return 2 * sum(
        observed * log(greatest(observed, lit(1)) / expected)
        for observed, expected in cells
    )


def _sample_features(
    df: DataFrame, size: int, cues: pa.Array, sample_rows: int
) -> pa.ListArray:
    """Collect features for up to `sample_rows` of the `size` rows in `df`. The texts stay on the executors."""

    @arrow_udf("array<struct<cue: int, value: float>>")
    def compute_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _iter_text_chunks(batches):
            row_ids, cue_ids, values = _extract_features(texts, cues)
            entries = pa.StructArray.from_arrays(
                [cue_ids.astype("i4"), values.astype("f4")], ["cue", "value"]
            )
            yield pa.ListArray.from_arrays(
                bounds(np.bincount(row_ids, minlength=len(texts))), entries
            )

    hash_bucket = pmod(xxhash64("doc_id", "text"), lit(_SAMPLE_TICKETS))
    sampled_df = df.filter(hash_bucket < _SAMPLE_TICKETS * sample_rows / size)
    features_df = sampled_df.select(
        hash_bucket.alias("ticket"), compute_features("text").alias("features")
    )
    # Materialise first, or the planner would gather the texts and compute their features after the limit.
    with snapshot(features_df) as snapshot_df:
        return (
            snapshot_df.orderBy("ticket")
            .limit(sample_rows)
            .toArrow()["features"]
            .combine_chunks()
        )


def _minimise_pu_risk(
    toxic: pa.ListArray,
    unlabelled: pa.ListArray,
    size: int,
    prior: float,
    training: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias with Adam on the sigmoid loss. Weights are non-negative so no word can offset an insult.

    The negative-class risk is the risk on unlabelled texts minus `prior` times the risk on toxic texts. A value
    below zero can only mean overfitting, so that step uses gradient ascent instead of descent.
    """
    features = pa.concat_arrays([toxic, unlabelled])
    row_ids = pc.list_parent_indices(features).to_numpy()
    cue_ids, values = (field.to_numpy() for field in features.flatten().flatten())
    pos_coeffs = np.repeat(
        [prior / max(len(toxic), 1), 0], [len(toxic), len(unlabelled)]
    )
    neg_coeffs = (
        np.repeat([0, 1 / max(len(unlabelled), 1)], [len(toxic), len(unlabelled)])
        - pos_coeffs
    )
    decay = training.weight_decay / max(len(unlabelled), 1)

    parameters = np.append(np.zeros(size), np.log(prior / (1 - prior)))
    weights = parameters[:-1]
    momentum = 0.0
    variance = 0.0
    for step in range(1, training.steps + 1):
        scores = _sigmoid(
            np.bincount(row_ids, values * weights[cue_ids], len(features))
            + parameters[-1]
        )
        logit_grads = (
            (neg_coeffs - pos_coeffs if neg_coeffs @ scores >= 0 else -neg_coeffs)
            * scores
            * (1 - scores)
        )
        gradient = np.append(
            np.bincount(cue_ids, values * logit_grads[row_ids], size) + decay * weights,
            logit_grads.sum(),
        )
        momentum = 0.9 * momentum + 0.1 * gradient
        variance = 0.99 * variance + 0.01 * gradient**2
        learning_rate = training.learning_rate * (1 - step / (training.steps + 1))
        parameters -= (
            learning_rate
            * momentum
            / (1 - 0.9**step)
            / (np.sqrt(variance / (1 - 0.99**step)) + 1e-9)
        )
        weights.clip(min=0, out=weights)
    return weights, float(parameters[-1])
