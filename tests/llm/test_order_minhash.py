import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.build import create_df
from tests.llm.build import EDGE_CASE_ROWS, documents, generate_text
from tripmill.llm import order_minhash
from tripmill.llm.order_minhash import OrderMinHash, fingerprint_documents

HIGH_PRECISION_MINHASH = OrderMinHash(slots=2048)


def likeness(text_a, text_b, minhash=HIGH_PRECISION_MINHASH):
    return np.mean(minhash.signature(text_a) == minhash.signature(text_b))


@given(st.lists(st.integers(0, 5), min_size=1))
@settings(deadline=None)
def test_occurrences_are_numbered_in_text_order(kmer_ids):
    kmers = order_minhash._mix_hash(np.array(kmer_ids, np.uint64) + 1)
    assert order_minhash._occurrence_numbers(kmers).tolist() == [
        kmer_ids[:n].count(k) for n, k in enumerate(kmer_ids)
    ]


@pytest.mark.parametrize("count", [3, 4, 30, 200, 5000])
def test_early_stopping_matches_exhaustive_kmer_ranking(count):
    minhash = OrderMinHash(tuple_size=3, slots=16)
    hashes = np.random.default_rng(count).integers(2**64, size=count, dtype="u8")

    def rank(position, slot):
        value = int(hashes[position])
        return (
            next(
                step
                for step in range(16)
                if (value + step * (value >> 16 | 1)) % 16 == slot
            ),
            value,
        )

    expected = [
        sorted(range(count), key=lambda position: rank(position, slot))[:3]
        for slot in range(16)
    ]
    assert minhash._smallest(hashes).tolist() == expected


def test_single_kmers_estimate_weighted_jaccard_similarity():
    text_a = generate_text(1, 400) * 2
    text_b = generate_text(1, 400) + generate_text(2, 200)
    counts_a, counts_b = (
        Counter(text[n : n + 8] for n in range(len(text) - 7))
        for text in (text_a, text_b)
    )
    exact_jaccard = (counts_a & counts_b).total() / (counts_a | counts_b).total()
    assert likeness(
        text_a, text_b, OrderMinHash(tuple_size=1, slots=2048)
    ) == pytest.approx(exact_jaccard, abs=0.04)


def test_similarity_decreases_with_edit_count():
    text = generate_text(1, 600)
    rng = random.Random(1)
    scores = []
    for num_edits in (0, 10, 50, 200, 2000):
        edited = list(text)
        for position in rng.sample(range(len(text)), num_edits):
            edited[position] = "#"
        scores.append(likeness(text, "".join(edited)))
    assert (
        scores == sorted(set(scores), reverse=True)
        and scores[0] == 1
        and scores[1] > 0.85
        and scores[-1] < 0.02
    )


def test_reordering_passages_lowers_similarity_despite_shared_kmers():
    rng = random.Random(1)
    passages = [rng.randbytes(300).hex() for _ in range(10)]
    original = "".join(passages)
    reordered = "".join(reversed(passages))
    assert (
        likeness(original, reordered)
        < 0.15
        < 0.9
        < likeness(original, reordered, OrderMinHash(tuple_size=1))
    )


def test_fingerprints_full_text_of_every_row(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    rows = fingerprint_documents(docs).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and list(rows[0].asDict()) == docs.columns
    assert all(
        row.fingerprint
        == OrderMinHash().signature(row.text or "").byteswap().tobytes().hex()
        for row in rows
    )
    assert len({row.fingerprint for row in rows}) == len(
        {text or "" for _, text in EDGE_CASE_ROWS}
    )
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_spark_similarity_is_fraction_of_matching_slots(spark):
    minhash = OrderMinHash()
    text = generate_text(1, 100)
    pairs_df = create_df(
        spark, "a string, b string", [(text, text), (text, text[:-90]), (text, None)]
    )
    results = pairs_df.select(
        minhash.likeness(minhash.fingerprint("a"), minhash.fingerprint("b"))
    ).collect()
    assert [row[0] for row in results] == [
        1.0,
        likeness(text, text[:-90], minhash),
        0.0,
    ]
    assert (
        pairs_df.select(
            minhash.likeness(minhash.fingerprint("a"), lit(None).cast("string"))
        ).first()[0]
        is None
    )
