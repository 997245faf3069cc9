import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.build import count_rows, create_df
from tests.compare import assert_matches_sql
from tests.llm.build import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
    reference_split_words,
)
from tripmill.llm import queries, sql
from tripmill.llm.decontamination import (
    PassageSearch,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tripmill.llm.fm_index import FmIndex, suffix_array
from tripmill.llm.texts import split_words

SYMBOLS = st.lists(st.integers(1, 5), max_size=200)


def benchmark(spark, items):
    return with_conflicting_columns(
        create_df(spark, "item_id long, text string", items)
    )


def find_contamination_brute_force(text, items, window_words):
    words = reference_split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        size = min(window_words, len(reference_split_words(item_text)))
        ngrams = {
            tuple(reference_split_words(item_text)[i : i + size])
            for i in range(len(reference_split_words(item_text)) - size + 1)
        } - {()}
        for start in (
            i for i in range(len(words)) if tuple(words[i : i + size]) in ngrams
        ):
            hit_positions.update(range(start, start + size))
            matched_ids.add("" if item_id is None else str(item_id))
    spans = list(
        zip(
            sorted(i for i in hit_positions if i - 1 not in hit_positions),
            sorted(i + 1 for i in hit_positions if i + 1 not in hit_positions),
        )
    )
    return len(words), len(hit_positions), spans, sorted(matched_ids)


@given(st.lists(st.text(max_size=30), min_size=1, max_size=6))
@settings(deadline=None)
def test_split_words_matches_reference_regex(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    text_bytes = "".join(texts).encode().lower()
    expected = [word.encode() for text in texts for word in reference_split_words(text)]
    assert words.vocabulary.take(words.ids).to_pylist() == expected
    assert [
        text_bytes[start:end] for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(reference_split_words(text)) for text in texts]


@given(SYMBOLS)
@settings(deadline=None)
def test_suffix_array_is_sorted(symbols):
    text = [*symbols, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@given(SYMBOLS, st.lists(st.integers(0, 9), min_size=1, max_size=4), st.integers(1, 20))
@settings(deadline=None, max_examples=300)
def test_fm_index_locates_every_occurrence(symbols, pattern, sample_rate):
    index = FmIndex(np.array(symbols, int), sample_rate)
    (first,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize(
    "search",
    [PassageSearch(4), PassageSearch(4, shard_bytes=900, block_bytes=250)],
    ids=repr,
)
def test_find_contamination_matches_brute_force(spark, search):
    rng = random.Random(1)

    def generate_random_text(max_words):
        return "".join(
            rng.choice("aBcdé") + rng.choice([" ", ", ", "\n"])
            for _ in range(rng.randint(3, max_words))
        )

    items = [(n, generate_random_text(9)) for n in range(5, 20)]
    items += [
        items[0],
        (5, generate_random_text(9)),
        (20, items[1][1]),
        (None, "with two"),
        (21, None),
        (22, "?"),
        (23, "🙂"),
    ]
    items += [(24, EDGE_CASE_ROWS[-1][1][-60:])]
    rows = [*((n, generate_random_text(60)) for n in range(150)), *EDGE_CASE_ROWS]
    results = find_contamination(
        documents(spark, rows), benchmark(spark, items), search
    ).collect()

    assert len(results) == len(rows) and {row.found for row in results} == {"extra"}
    for row in results:
        spans = [span[:2] for span in row.spans]
        assert (
            row.n_words,
            row.n_hit,
            spans,
            row.item_ids,
        ) == find_contamination_brute_force(row.text, items, 4)
        for start_word, end_word, start_byte, end_byte in row.spans:
            assert (
                reference_split_words(row.text.encode()[start_byte:end_byte].decode())
                == reference_split_words(row.text)[start_word:end_word]
            )


def test_matches_do_not_cross_document_boundaries(spark):
    words = generate_text(1, 10).split()
    docs = create_df(
        spark,
        "doc_id long, text string",
        [(1, " ".join(words[:5])), (2, " ".join(words[5:]))],
    )
    assert (
        drop_contaminated(docs, benchmark(spark, [(1, " ".join(words))])).count() == 2
    )


def test_removes_only_contaminated_documents_or_spans(spark):
    leaked_text = generate_text(1, 12)
    docs = documents(
        spark, [(1, f"Été: {leaked_text}! Fin ({leaked_text})"), *EDGE_CASE_ROWS]
    )
    benchmark_df = benchmark(spark, [(1, leaked_text)])
    assert count_rows(drop_contaminated(docs, benchmark_df)) == count_rows(
        documents(spark, EDGE_CASE_ROWS)
    )
    assert count_rows(remove_contaminated_spans(docs, benchmark_df)) == count_rows(
        documents(spark, [(1, "Été: ! Fin ()"), *EDGE_CASE_ROWS])
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), benchmark(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, "a b")])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, None)]), benchmark(spark, [(1, "a b")])
        ).count()
        == 1
    )


def test_benchmark_overlap_matches_reference_sql(spark, tables):
    assert_matches_sql(
        queries.benchmark_overlap(spark, tables), sql.BENCHMARK_OVERLAP, tables
    )
