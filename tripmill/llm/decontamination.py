"""Detect benchmark contamination in training documents using one FM-index per document shard."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_sort,
    array_union,
    arrow_udf,
    col,
    concat,
    get,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from tripmill.llm.fm_index import FmIndex
from tripmill.llm.spreading import unique_column_name
from tripmill.llm.texts import (
    TokenizedTexts,
    bounds,
    iter_chunk_slices,
    expand_ranges,
    flatten_bytes,
    split_words,
    text_or_empty,
)
from tripmill.runtime import materialize

SHARD_BYTES = 2 * 2**20
BENCHMARK_BLOCK_BYTES = 32 * 2**20

# Separator appended to each document in a shard's index so matches cannot span documents. Word symbols start above it.
DOCUMENT_END = 1

SPAN_FIELDS = ("start_word", "end_word", "start_byte", "end_byte")
_SPANS = f"array<struct<{', '.join(f'{name}: long' for name in SPAN_FIELDS)}>>"


@dataclass(frozen=True)
class PassageSearch:
    """Configuration for the contamination search.

    A window is `window_words` consecutive words of a benchmark item, or the whole item if it is shorter.

    Each task indexes `shard_bytes` of text at a time; a larger document gets its own shard. The benchmark is
    broadcast in blocks of about `block_bytes`, and each additional block costs another pass over the documents.
    """

    window_words: int = 10
    shard_bytes: int = SHARD_BYTES
    block_bytes: int = BENCHMARK_BLOCK_BYTES

    def __post_init__(self) -> None:
        if min(self.window_words, self.shard_bytes, self.block_bytes) < 1:
            raise ValueError(
                "Windows, shards and blocks must have a size of at least 1"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: PassageSearch = PassageSearch()
) -> DataFrame:
    """Annotate `docs` with every span of `text` that matches a window of a `benchmark` row (`item_id`, `text`).

    Documents are indexed in full. Windows are matched by backward search, located through the sampled suffix
    array, and merged into `spans` where they overlap or are adjacent. Each span has end-exclusive word and UTF-8
    byte offsets. `n_words` is the total word count, `n_hit` is the number of words inside spans, and `item_ids`
    lists the distinct matched items as sorted strings. Matching ignores ASCII case and punctuation. Documents
    are not shuffled.

    Null and empty texts have no words in either input. A null item ID is reported as an empty string. Duplicate
    documents are retained. The four output columns overwrite existing columns of the same name; all others are
    preserved. Empty `docs` produce an empty result, and an empty benchmark produces no spans.
    """
    matches_name = unique_column_name(docs, "found")
    matches = col(matches_name)
    n_hit = aggregate(
        matches.spans,
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.start_word,
    )
    columns = {
        "n_words": matches.n_words,
        "n_hit": n_hit,
        "spans": matches.spans,
        "item_ids": array_sort(matches.item_ids),
    }
    return (
        _with_matches(docs, benchmark, config, matches_name)
        .withColumns(columns)
        .drop(matches_name)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: PassageSearch = PassageSearch()
) -> DataFrame:
    """Return the documents with no `find_contamination` matches, leaving their columns unchanged."""
    matches_name = unique_column_name(docs, "found")
    return (
        _with_matches(docs, benchmark, config, matches_name)
        .filter(size(col(matches_name).spans) == 0)
        .drop(matches_name)
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, config: PassageSearch = PassageSearch()
) -> DataFrame:
    """Remove the `find_contamination` spans from `text`, preserving all rows, null texts and other columns."""
    matches_name = unique_column_name(docs, "found")
    encoded_name = unique_column_name(docs, "encoded")
    spans = col(matches_name).spans
    text_bytes = col(encoded_name)
    starts = array_prepend(spans.end_byte.cast("array<int>"), 0)
    ends = array_append(spans.start_byte.cast("array<int>"), length(text_bytes))
    clean_segments = zip_with(
        starts,
        ends,
        lambda start, end: substring(text_bytes, start + 1, end - start).cast("string"),
    )
    return (
        _with_matches(docs, benchmark, config, matches_name)
        .withColumn(encoded_name, col("text").cast("binary"))
        .withColumn(
            "text",
            when(size(spans) > 0, array_join(clean_segments, "")).otherwise(
                col("text")
            ),
        )
        .drop(matches_name, encoded_name)
    )


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, config: PassageSearch, name: str
) -> DataFrame:
    """Add a struct column `name` with `n_words`, `spans` and `item_ids`, merged across all benchmark blocks."""
    items = benchmark.select(
        text_or_empty("item_id").alias("item_id"), text_or_empty().alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length("item_id") + octet_length("text"))).first()[0] or 0
    )
    num_blocks = total_bytes // config.block_bytes + 1
    for block_id in range(num_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        block = docs.sparkSession.sparkContext.broadcast(block_items.toArrow())
        matches = _find_block_matches(text_or_empty(), block, config)
        docs = docs.withColumn(
            name, _merge_matches(col(name), matches) if block_id else matches
        )
        if block_id < num_blocks - 1:
            docs = materialize(docs, "searched")
            block.destroy()
    return docs


def _merge_matches(left: Column, right: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        last = get(acc, size(acc) - 1)
        extended = last.withField("end_word", greatest(last.end_word, span.end_word))
        extended = extended.withField(
            "end_byte", greatest(last.end_byte, span.end_byte)
        )
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        return when(span.start_word <= last.end_word, merged).otherwise(
            array_append(acc, span)
        )

    spans = aggregate(
        array_sort(concat(left.spans, right.spans)), array().cast(_SPANS), merge_span
    )
    item_ids = array_union(left.item_ids, right.item_ids)
    return struct(
        left.n_words.alias("n_words"), spans.alias("spans"), item_ids.alias("item_ids")
    )


def _find_block_matches(
    text: Column, block: Broadcast, config: PassageSearch
) -> Column:
    @arrow_udf(f"n_words long, spans {_SPANS}, item_ids array<string>")
    def search_shards(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        windows = _Windows(block.value, config.window_words)
        for texts in batches:
            for shard in iter_chunk_slices(texts, config.shard_bytes):
                yield _search_shard(texts[shard], windows)

    return search_shards(text)


class _Windows:
    """Sliding windows over benchmark items: `starts` and `lengths` refer to `words`; `items` indexes `item_ids`."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        self.words = split_words(items["text"].combine_chunks())
        lengths = np.minimum(self.words.counts, window_words)
        window_counts = np.where(lengths > 0, self.words.counts - lengths + 1, 0)
        self.starts = expand_ranges(self.words.text_bounds[:-1], window_counts)
        self.lengths = np.repeat(lengths, window_counts)
        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        self.items = np.repeat(encoded_ids.indices.to_numpy(), window_counts)
        self.item_ids = encoded_ids.dictionary


def _search_shard(texts: pa.Array, windows: _Windows) -> pa.Array:
    words = split_words(texts)
    index = FmIndex(
        np.insert(words.ids + DOCUMENT_END + 1, words.text_bounds[1:], DOCUMENT_END)
    )
    symbols = (
        pc.add(
            pc.index_in(windows.words.vocabulary, words.vocabulary), DOCUMENT_END + 1
        )
        .fill_null(0)
        .to_numpy()
    )
    first_rows, counts = index.search(
        symbols[windows.words.ids], windows.starts, windows.lengths
    )

    # Deduplicate identical windows across items so each phrase is located only once.
    hits = np.flatnonzero(counts)
    _, unique_indices, hit_phrase_ids = np.unique(
        first_rows[hits] << 32 | windows.lengths[hits], True, True
    )
    unique_hits = hits[unique_indices]
    phrase_ids = np.repeat(np.arange(len(unique_hits)), counts[unique_hits])
    positions = index.locate(
        expand_ranges(first_rows[unique_hits], counts[unique_hits])
    )
    doc_indices = (
        np.searchsorted(
            words.text_bounds + np.arange(len(texts) + 1), positions, side="right"
        )
        - 1
    )

    spans = _merge_spans(
        texts,
        words,
        doc_indices,
        positions,
        positions + windows.lengths[unique_hits][phrase_ids],
    )
    doc_phrases = (
        pa.table({"doc": doc_indices, "phrase": phrase_ids})
        .group_by(["doc", "phrase"], use_threads=False)
        .aggregate([])
    )
    matches = doc_phrases.join(
        pa.table({"phrase": hit_phrase_ids, "item": windows.items[hits]}),
        "phrase",
        use_threads=False,
    )
    doc_indices, item_indices = np.divmod(
        np.unique(matches["doc"].to_numpy() << 32 | matches["item"].to_numpy()), 2**32
    )
    item_ids = _group_by_document(
        windows.item_ids.take(item_indices), doc_indices, len(texts)
    )
    return pa.StructArray.from_arrays(
        [pa.array(words.counts), spans, item_ids], ["n_words", "spans", "item_ids"]
    )


def _merge_spans(
    texts: pa.Array,
    words: TokenizedTexts,
    doc_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Array:
    """Merge overlapping or adjacent matches, given as positions in the shard's index, into per-document spans."""
    order = np.argsort(starts)
    doc_indices = doc_indices[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_boundary = np.ones(len(starts) + 1, np.bool_)
    is_boundary[1:-1] = starts[1:] > max_ends[:-1]
    doc_indices = doc_indices[is_boundary[:-1]]
    starts = starts[is_boundary[:-1]] - doc_indices
    ends = max_ends[is_boundary[1:]] - doc_indices
    word_offsets = words.text_bounds[doc_indices]
    byte_offsets = flatten_bytes(texts)[1][doc_indices]
    fields = [starts - word_offsets, ends - word_offsets]
    fields += [words.starts[starts] - byte_offsets, words.ends[ends - 1] - byte_offsets]
    return _group_by_document(
        pa.StructArray.from_arrays(fields, SPAN_FIELDS), doc_indices, len(texts)
    )


def _group_by_document(
    values: pa.Array, doc_indices: np.ndarray, num_docs: int
) -> pa.Array:
    return pa.ListArray.from_arrays(
        bounds(np.bincount(doc_indices, minlength=num_docs)), values
    )
