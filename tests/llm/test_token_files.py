import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException

from tests.llm.build import EDGE_CASE_ROWS, documents, generate_text
from tests.llm.test_tokens_and_packing import reference_token_ids
from tripmill.llm import queries, simple8b
from tripmill.llm.corpus import Corpus, token_file_vocabulary
from tripmill.llm.token_files import Segment, read_token_files, write_token_files

RUNS = st.lists(st.tuples(st.integers(0, 64), st.integers(1, 1500)), max_size=6)


@given(RUNS, st.integers(0, 5000), st.integers(0, 3000))
@settings(deadline=None)
def test_simple8b_round_trips_any_slice(runs, start, length):
    rng = np.random.default_rng(0)
    values = np.concatenate(
        [
            np.zeros(0, np.uint64),
            *(rng.integers(2**b, size=n, dtype=np.uint64) for b, n in runs),
        ]
    )
    packed = simple8b.encode(values)
    assert np.array_equal(packed.decode(), values)
    assert np.array_equal(
        packed.decode(start, start + length), values[start : start + length]
    )


@pytest.mark.parametrize("selector", range(16))
def test_each_selector_fills_exactly_one_word(selector):
    max_value = min(2 ** int(simple8b.WIDTHS[selector]) - 1, 2**60 - 2)
    words = simple8b.encode(
        np.full(simple8b.COUNTS[selector], max_value, np.uint64)
    ).words
    assert (words >> 60).tolist() == [selector]


def test_values_too_wide_for_a_word_are_escaped():
    values = np.array([5, 2**60 - 2, 2**60 - 1, 2**64 - 1, 7], np.uint64)
    packed = simple8b.encode(values)
    assert packed.escapes.tolist() == [2**60 - 1, 2**64 - 1] and np.array_equal(
        packed.decode(), values
    )


def test_token_files_round_trip_in_doc_id_order(spark, tmp_path):
    rows = [
        *((n * 7 % 101, generate_text(n, 10 * n)) for n in range(100)),
        *EDGE_CASE_ROWS,
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "docs"))
    output_dir = tmp_path / "token ids"
    vocabulary = token_file_vocabulary()
    manifest_df = write_token_files(
        spark.read.parquet(str(tmp_path / "docs")), str(output_dir), vocabulary, 2**17
    )
    # Dummy bytes simulate an orphaned partial file from a lost executor.
    (output_dir / "part-000000-lost.s8b").write_bytes(b"cut off")

    stored = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    expected = zip(
        (doc_id for doc_id, _ in rows),
        map(tuple, reference_token_ids(vocabulary, [text for _, text in rows])),
    )
    assert Counter(
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in stored
    ) == Counter(expected)
    assert [row.doc_id for row in stored] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]

    files = sorted(manifest_df.collect())
    with open(output_dir / files[0].file, "rb") as stream:
        assert (
            Segment.read(stream).ids_of(9).tolist()
            == np.frombuffer(stored[9].ids, "<u4").tolist()
        )
    assert len(files) > 2 and sum(file.n_bytes for file in files) < 2.5 * sum(
        file.n_tokens for file in files
    )


def test_empty_input_writes_no_token_files(spark, tmp_path):
    assert write_token_files(
        documents(spark, []), str(tmp_path), token_file_vocabulary()
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_rejects_overwrite_and_detects_corrupt_files(spark, tmp_path):
    docs_df = documents(spark, [(1, generate_text(1, 100))])
    path = (
        tmp_path
        / write_token_files(docs_df, str(tmp_path), token_file_vocabulary())
        .first()
        .file
    )
    with pytest.raises(AnalysisException):
        write_token_files(docs_df, str(tmp_path), token_file_vocabulary())
    # Truncate the file to simulate corruption.
    path.write_bytes(path.read_bytes()[:-8])
    with pytest.raises(PythonException):
        read_token_files(spark, str(tmp_path)).collect()


def test_corpus_round_trips_with_matching_checksums(spark, tables):
    doc_ids, texts = zip(
        *sorted(Corpus(spark, tables).documents().select("doc_id", "text").collect())
    )
    token_ids = [
        np.array(ids, "<u4")
        for ids in reference_token_ids(token_file_vocabulary(), texts)
    ]
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    assert sorted(
        map(tuple, queries.stored_token_ids(spark, tables).collect())
    ) == list(expected)
