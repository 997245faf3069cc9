import pickle
import random
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.build import count_rows, create_df
from tests.llm.build import EDGE_CASE_ROWS, documents, generate_text
from tripmill.llm import queries, toxicity
from tripmill.llm.corpus import Corpus, is_held_out
from tripmill.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    train_from_labels,
    train_toxicity,
)

# Made-up insults.
INSULTS = ["blorgish", "blorgling", "Snarfwit", "grumpf"]


def make_text(doc_id):
    """Generate a deterministic text that is toxic when doc_id is a multiple of 5."""
    rng = random.Random(doc_id)
    words = generate_text(doc_id, rng.randrange(20, 200)).split()
    for _ in range(0 if doc_id % 5 else 3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def make_numbered_documents(spark, doc_ids):
    return documents(spark, [(doc_id, make_text(doc_id)) for doc_id in doc_ids])


def labels(spark, rows):
    return create_df(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    """Train a model with only a third of the toxic documents labelled as positive."""
    return train_toxicity(
        make_numbered_documents(spark, range(0, 1500, 15)),
        make_numbered_documents(spark, range(1500)),
        prior=0.2,
    )


def test_drops_unseen_and_unlabelled_toxic_docs_and_keeps_clean_docs(spark, model):
    filtered_df = drop_toxic(
        make_numbered_documents(spark, range(1000, 2000)),
        pickle.loads(pickle.dumps(model)),
    )
    assert count_rows(filtered_df) == count_rows(
        make_numbered_documents(
            spark, [doc_id for doc_id in range(1000, 2000) if doc_id % 5]
        )
    )


def test_detects_insult_variants_and_insults_at_end_of_long_text(spark, model):
    texts = [
        "A face and a bag",
        "BLORGFACE, you blorgy blorgbag",
        f"{generate_text(1, 20_000)} {' '.join(INSULTS * 50)}",
    ]
    scores = dict(
        documents(spark, enumerate(texts)).select("doc_id", model.score()).collect()
    )
    assert scores[1] > 100 * scores[0] and scores[2] > 0.5


def test_edge_case_rows_get_low_scores(spark, model):
    scores = [
        row[0]
        for row in documents(spark, EDGE_CASE_ROWS).select(model.score()).collect()
    ]
    assert len(scores) == len(EDGE_CASE_ROWS) and 0 < min(scores) <= max(scores) < 0.5


def test_training_tolerates_small_sample_and_noisy_labels(spark):
    docs_df = make_numbered_documents(spark, range(900)).union(
        documents(spark, EDGE_CASE_ROWS)
    )
    label_rows = [(n, int(n % 5 == 0)) for n in range(0, 900, 3)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (5000, 1),
        (901, 1),
    ]
    model = train_from_labels(
        docs_df, labels(spark, label_rows), training=TrainingConfig(sample_rows=300)
    )
    assert (
        drop_toxic(make_numbered_documents(spark, range(1000, 1200)), model).count()
        == 160
    )


def test_learns_rare_insult_among_many_more_frequent_features(spark):
    rng = random.Random(1)
    # Random benign words that produce over 600,000 features.
    benign_text = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(130_000)
    )
    toxic = [benign_text] * 6 + [INSULTS[0]] * 5
    unlabelled = toxic + [benign_text] * 18
    model = train_toxicity(
        *(documents(spark, enumerate(texts)) for texts in (toxic, unlabelled)),
        prior=11 / 29,
    )
    assert count_rows(
        drop_toxic(documents(spark, enumerate([benign_text, INSULTS[0]])), model),
        "doc_id",
    ) == {(0,): 1}


def test_model_is_identical_when_features_are_too_large_to_broadcast(
    spark, model, monkeypatch
):
    monkeypatch.setattr(toxicity, "is_small", lambda df: False)
    non_broadcast_model = train_toxicity(
        make_numbered_documents(spark, range(0, 1500, 15)),
        make_numbered_documents(spark, range(1500)),
        prior=0.2,
    )
    assert non_broadcast_model.cues == model.cues and np.array_equal(
        non_broadcast_model.weights, model.weights
    )


@pytest.mark.parametrize(
    ("rows", "verdicts"),
    [
        ([], [(1, 1)]),
        (EDGE_CASE_ROWS, []),
        (EDGE_CASE_ROWS, [(905, 0)]),
        (EDGE_CASE_ROWS, [(902, 1), (903, 0)]),
    ],
)
def test_keeps_all_documents_without_usable_training_data(spark, rows, verdicts):
    docs_df = documents(spark, rows)
    assert drop_toxic(
        docs_df, train_from_labels(docs_df, labels(spark, verdicts))
    ).count() == len(rows)


def test_pu_risk_correction_prevents_overfitting():
    def build_features(rows):
        arrow_type = pa.list_(pa.struct({"cue": pa.int32(), "value": pa.float32()}))
        return pa.array(
            [[(feature_id, 1.0) for feature_id in feature_ids] for feature_ids in rows],
            arrow_type,
        )

    # Each toxic example has a unique feature absent from the unlabelled set. Uncorrected risk would overfit to all of them.
    toxic = build_features([feature_id] for feature_id in range(20))
    unlabelled = build_features([[]] * 200)
    weights, bias = toxicity._minimise_pu_risk(
        toxic, unlabelled, 20, 0.2, TrainingConfig()
    )
    negative_class_risk = (
        toxicity._sigmoid(bias) - 0.2 * toxicity._sigmoid(weights + bias).mean()
    )
    assert negative_class_risk > -0.02


def test_held_out_labels_and_texts_do_not_leak_into_training(spark, tmp_path):
    docs_df = make_numbered_documents(spark, range(600))
    weights = []
    for name, held_out_label in (("true", col("toxic")), ("flipped", 1 - col("toxic"))):
        labels_df = labels(spark, [(n, int(n % 5 == 0)) for n in range(600)])
        labels_df = labels_df.withColumn(
            "toxic", when(is_held_out(), held_out_label).otherwise(col("toxic"))
        )
        labels_df.write.parquet(str(tmp_path / name / "labels.parquet"))
        modified_df = docs_df.withColumn(
            "text", when(is_held_out(), name).otherwise(col("text"))
        )
        weights.append(
            Corpus(spark, str(tmp_path / name)).toxicity_model(modified_df).weights
        )
    assert len(weights[0]) and np.array_equal(*weights)


def test_model_is_accurate_on_held_out_corpus_documents(spark, tables):
    scores = queries.toxicity_scores(spark, tables).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    true_labels = dict(
        Corpus(spark, tables).labels().select("doc_id", "toxic").dropna().collect()
    )
    pairs = [
        (true_labels[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in true_labels
    ]
    assert np.mean([label == predicted for label, predicted in pairs]) > 0.92
    assert pairs.count((1, 1)) > pairs.count((1, 0)) + pairs.count((0, 1))
