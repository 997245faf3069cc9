import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when
from xxhash import xxh64_intdigest

from tests.build import count_rows, create_df
from tests.llm.build import EDGE_CASE_ROWS, documents, generate_text
from tripmill.llm import queries, spreading
from tripmill.llm.corpus import Corpus
from tripmill.llm.pivot_search import (
    cell_masks,
    link_fingerprints,
    may_be_close,
    compute_pivot_distances,
)
from tripmill.llm.simhash import drop_near_duplicates, group_near_duplicates


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 4]), 42)
        for i in range(max(len(words) - 3, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def group_by_hamming_distance(values, max_distance=4):
    values = set(values)
    return find_components(
        values,
        [
            (a, b)
            for a in values
            for b in values
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ],
    )


def reference_components(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    groups = group_by_hamming_distance(value for _, value in fingerprints)
    return Counter(
        (
            doc_id,
            value,
            min(
                (
                    n
                    for n, other in fingerprints
                    if other in groups[value] and n is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    )


def make_near_duplicate_chain():
    """Build a chain of texts, each one word apart, so the first and last are only connected transitively."""
    rows, words = [], generate_text(1, 400).split()
    for i in range(40):
        words[i * 10] = "changed"
        rows.append((100 - i, " ".join(words)))
    return [
        *rows,
        *((n, generate_text(n, 30)) for n in range(200, 230)),
        *((n, generate_text(7, 9).upper()) for n in range(300, 400)),
    ]


def test_pivot_filter_prunes_distant_pairs_without_false_negatives():
    rng = np.random.default_rng(1)
    base, far = rng.integers(2**64, size=(2, 5000), dtype=np.uint64)
    near = base ^ np.bitwise_or.reduce(
        np.uint64(1) << rng.integers(64, size=(4, 5000), dtype=np.uint64)
    )
    assert may_be_close(
        compute_pivot_distances(base), compute_pivot_distances(near), 4
    ).all()
    assert (
        may_be_close(compute_pivot_distances(base), compute_pivot_distances(far), 4)
        .all(axis=0)
        .mean()
        < 0.001
    )
    left, right = (compute_pivot_distances(values)[0] for values in (base, far))
    max_diffs = (
        np.abs(left.view(np.int8) - right.view(np.int8)).reshape(-1, 8).max(axis=1)
    )
    assert np.array_equal(may_be_close(left, right, 9), max_diffs <= 9)


@pytest.mark.parametrize("count", [0, 10**5, 10**8, 10**11])
def test_close_fingerprints_share_a_cell_at_any_corpus_size(count):
    masks = cell_masks(4, count, 2048)
    rng = random.Random(1)
    bit_diffs = [sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(2000)]
    assert all(any(mask & bit_diff == 0 for mask in masks) for bit_diff in bit_diffs)
    assert count / 2 ** min((mask % 2**64).bit_count() for mask in masks) <= 2048


@pytest.mark.parametrize(
    ("distance", "cell_size"), [(0, 2048), (4, 2048), (4, 16), (9, 64)]
)
def test_edges_yield_same_components_as_all_pairs_search(spark, distance, cell_size):
    rng = random.Random(distance)
    values = [rng.randrange(2**64) for _ in range(20)]
    for _ in range(700):
        values.append(
            rng.choice(values[-30:])
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(12)))
        )
    values = {value - 2**63 for value in values}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        edges = link_fingerprints(
            create_df(spark, "fingerprint long", zip(values)), distance, cell_size
        ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert find_components(values, edges) == group_by_hamming_distance(values, distance)


def test_pairs_sharing_only_a_skewed_cell_are_linked_across_splits(spark):
    rng = random.Random(1)
    # All fingerprints share the lowest bit block. Each pair differs in all four remaining blocks.
    originals = [rng.randrange(2**48) << 14 for _ in range(100)]
    variants = [value ^ (1 << 15 | 1 << 30 | 1 << 45 | 1 << 60) for value in originals]
    values = {
        *originals,
        *variants,
        *(originals[0] ^ bit_diff << 16 for bit_diff in range(128)),
    }
    edges = link_fingerprints(
        create_df(spark, "fingerprint long", zip(values)), 4, cell_size=16
    ).collect()
    assert (
        find_components(values, edges) == group_by_hamming_distance(values)
        and len(set(group_by_hamming_distance(values).values())) == 100
    )


def test_edges_are_independent_of_row_order(spark):
    values = [(value,) for value in range(0, 900, 7)]
    forward_df, reversed_df = (
        link_fingerprints(create_df(spark, "fingerprint long", rows), 2)
        for rows in (values, values[::-1])
    )
    assert count_rows(forward_df) == count_rows(reversed_df)


def test_groups_match_brute_force(spark):
    rows = [*make_near_duplicate_chain(), *EDGE_CASE_ROWS]
    actual = group_near_duplicates(documents(spark, rows)).collect()
    assert Counter(
        (doc_id, value % 2**64, component) for doc_id, value, component in actual
    ) == reference_components(rows)


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        *make_near_duplicate_chain(),
        *EDGE_CASE_ROWS,
        (None, generate_text(7, 9).upper()),
        (None, "twice"),
        (None, "TWICE"),
        (301, "own"),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and not count_rows(
        deduped_df
    ) - count_rows(docs_df)

    groups = group_by_hamming_distance(reference_simhash(text) for _, text in rows)
    expected = {
        (groups[value], min_doc_id)
        for _, value, min_doc_id in reference_components(rows)
    }
    assert Counter(
        (groups[reference_simhash(row.text)], row.doc_id)
        for row in deduped_df.collect()
    ) == Counter(expected)


def test_empty_input_returns_no_groups(spark):
    empty_df = documents(spark, [])
    assert (
        group_near_duplicates(empty_df).collect()
        == drop_near_duplicates(empty_df).collect()
        == []
    )


def test_large_lookup_join_salts_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(spreading, "is_small", lambda df: False)
    skewed_df = spark.range(900).select(
        "id", when(col("id") > 2, 0).when(col("id") > 0, col("id")).alias("key")
    )
    lookup_df = create_df(
        spark, "key long, name string", [(0, "hot"), (1, "rare"), (9, "unused")]
    )
    joined_df = spreading.join_lookup(
        skewed_df.hint("merge"), lookup_df, "key", col("id")
    )
    assert count_rows(joined_df, "name") == {("hot",): 897, ("rare",): 1, (None,): 2}
    assert re.search(
        r"hashpartitioning\(key#\w+, salt#",
        joined_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_corpus_groups_match_brute_force(spark, tables):
    expected = reference_components(
        Corpus(spark, tables).documents().select("doc_id", "text").collect()
    )
    assert set(count_rows(queries.near_duplicate_groups(spark, tables))) == {
        (n, f"{v:016x}", c) for n, v, c in expected
    }
