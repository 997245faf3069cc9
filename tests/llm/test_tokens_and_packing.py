import json
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.build import EDGE_CASE_ROWS, documents, generate_text
from tripmill.llm import packing, queries, tokens, word_memory
from tripmill.llm.corpus import Corpus, packing_vocabulary, token_file_vocabulary
from tripmill.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from tripmill.llm.tokens import Encoder, Vocabulary

EDGE_CASE_FRAGMENTS = [
    *"ab Z9 '.,!\n\t\réΣ中\u00a0\u2003\u3000\x85\x1c",
    "'s",
    "'ll",
    "  ",
    "e\u0301",
]


def reference_token_ids(vocabulary, texts):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, vocabulary.end_id]
        for text in texts
    ]


def encoded(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def assert_contiguous_packing(chunks, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("load", [packing_vocabulary, token_file_vocabulary])
def test_per_word_encoding_matches_full_text_encoding(load):
    vocabulary, rng = load(), random.Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(25)))
        for _ in range(5000)
    ]
    encoder = Encoder(vocabulary)
    assert encoded(encoder, texts[:2500]) + encoded(
        encoder, texts[2500:]
    ) == reference_token_ids(vocabulary, texts)


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 100)
    encoder = Encoder(packing_vocabulary())
    texts = [generate_text(seed, 50) for seed in range(4)]
    assert [encoded(encoder, [text])[0] for text in texts] == reference_token_ids(
        packing_vocabulary(), texts
    )


def test_hash_collisions_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(
        word_memory,
        "_hashes_of",
        lambda words: np.array([len(word.as_py()) for word in words], "i8"),
    )
    encoder = Encoder(packing_vocabulary())
    texts = [generate_text(seed, 50) for seed in (1, 2, 1, 3)]
    assert [encoded(encoder, [text])[0] for text in texts] == reference_token_ids(
        packing_vocabulary(), texts
    )


def test_cached_words_are_not_recomputed():
    cache = word_memory.WordCache(2**20)
    cache_misses = []

    def repeat_words(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([2 * word for word in words.to_pylist()], pa.large_binary())

    for words in ([b"a", b"bc"], [], [b"d", b"bc", b"a"], [b"d"]):
        assert cache.values_of(
            pa.array(words, pa.large_binary()), repeat_words
        ).to_pylist() == [2 * word for word in words]
    assert sorted(cache_misses) == [b"a", b"bc", b"d"]


@pytest.mark.parametrize("load", [packing_vocabulary, token_file_vocabulary])
def test_concatenated_words_keep_token_ids_across_unicode_scripts(load):
    characters = [chr(code) for code in range(0x3100)]
    texts = [
        *(f" {char}a{char} b{char}" for char in characters),
        " \u1100\u1161\u11a8",
        " a\u0130\u0958b",
        "",
    ]
    assert encoded(Encoder(load()), texts) == reference_token_ids(load(), texts)


def test_falls_back_to_full_text_when_tokenizer_does_not_split_on_words():
    definition = json.loads(packing_vocabulary().definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    vocabulary = Vocabulary(json.dumps(definition), 2)
    texts = ["One, two. Three!"]
    assert encoded(Encoder(vocabulary), texts) == reference_token_ids(vocabulary, texts)


def test_text_cannot_inject_special_tokens():
    assert 50256 not in encoded(Encoder(packing_vocabulary()), ["<|endoftext|>"])[0]


def test_vocabulary_loads_from_full_path(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    expected = packing_vocabulary()
    monkeypatch.delenv("TOKENIZER_DIR")
    assert Vocabulary.load(path, 2) == expected


@given(st.lists(st.integers(1, 20)), st.integers(1, 5))
@settings(deadline=None)
def test_bitset_packer_matches_brute_force_best_fit(lengths, max_open):
    packer, free_capacities, num_bins = BestFitPacker(20, max_open), [], 0
    for length in lengths:
        bin_id, offset = packer.place(length)
        best_fit = min(
            (space for space in free_capacities if space >= length), default=20
        )
        if best_fit < 20:
            free_capacities.remove(best_fit)
        else:
            assert bin_id == num_bins
            num_bins += 1
            if len(free_capacities) == max_open and length < 20:
                free_capacities.remove(min(free_capacities))
        free_capacities += [best_fit - length] if best_fit > length else []
        assert offset == 20 - best_fit and len(free_capacities) <= max_open


def test_packing_preserves_all_token_ids(spark):
    boundary_rows = [
        (n, " a" * (num_tokens - 1))
        for n, num_tokens in enumerate((63, 64, 65, 128, 129))
    ]
    rows = [
        *boundary_rows,
        *((n, generate_text(n, n)) for n in range(10, 60)),
        *EDGE_CASE_ROWS,
    ]
    packed_df = pack_documents(
        documents(spark, rows), packing_vocabulary(), capacity=64, open_bins=4
    )
    chunks = packed_df.collect()

    expected = Counter()
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(packing_vocabulary(), [text for _, text in rows])
    ):
        boundaries = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]
        expected.update(
            (doc_id, n, a, b - a, tuple(ids[a:b]))
            for n, (a, b) in enumerate(zip(boundaries, boundaries[1:]))
        )
    assert (
        Counter(
            (*chunk[:4], tuple(np.frombuffer(chunk.ids, "<u4").tolist()))
            for chunk in chunks
        )
        == expected
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == assert_contiguous_packing(chunks, 64)
    assert all(
        sequences[c.sequence_id].ids[4 * c.offset : 4 * (c.offset + c.length)] == c.ids
        for c in chunks
    )


@pytest.mark.parametrize("batch_rows", [1, 3, 20])
def test_lookahead_respects_byte_and_row_limits_across_batches(monkeypatch, batch_rows):
    monkeypatch.setattr(packing, "LOOKAHEAD_BYTES", 10)
    monkeypatch.setattr(packing, "LOOKAHEAD_ROWS", 5)
    groups = [["a" * 11], ["b" * 4, "c" * 6], ["d", ""], [""] * 5, [""]]
    batches = pa.table({"text": sum(groups, [])}).to_batches(batch_rows)
    assert [
        group["text"].to_pylist() for group in packing._iter_lookahead_groups(batches)
    ] == groups


def test_empty_input_returns_no_sequences(spark):
    assert (
        assemble_sequences(
            pack_documents(documents(spark, []), packing_vocabulary())
        ).collect()
        == []
    )


def test_corpus_packing_is_near_optimal_without_shuffle(spark, tables):
    packed_df = queries.packed_pieces(spark, tables)
    assert "Exchange" not in packed_df._jdf.queryExecution().executedPlan().toString()
    chunks = packed_df.collect()
    texts = dict(Corpus(spark, tables).documents().select("doc_id", "text").collect())
    ids_by_doc = dict(
        zip(texts, reference_token_ids(packing_vocabulary(), texts.values()))
    )
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(chunk.length for chunk in chunks) == total_tokens
    assert all(
        c.ids_crc32
        == zlib.crc32(np.array(ids_by_doc[c.doc_id][c.start :][: c.length], "<u4"))
        for c in chunks
    )
    assert assert_contiguous_packing(chunks, 1024) <= 1.01 * total_tokens / 1024 + 1
