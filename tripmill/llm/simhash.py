"""Near-duplicate detection and deduplication using SimHash fingerprints (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, isnull, md5, struct, unhex
from xxhash import xxh64_intdigest

from tripmill.llm.pivot_search import BITS, CELL_SIZE, link_fingerprints
from tripmill.llm.spreading import join_lookup, unique_column_name
from tripmill.llm.texts import text_or_empty
from tripmill.operators.components import connected_components
from tripmill.operators.joins import broadcast_if_small
from tripmill.runtime import materialize

SHINGLE_SEED = 42

# Maximum number of hashes that can be summed per bit without overflowing a 16-bit counter.
HASHES_PER_SUM = 2**16 - 1


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the SimHash of the full text as a long. A bit is set if it is set in over half of the shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Each shingle is `shingle_words` words (or all words of a
    shorter text), joined by spaces and hashed with XXH64. Nulls and texts without words get fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle must have at least one word")

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = [
            _fingerprint(text.as_py(), shingle_words)
            for text in texts.cast(pa.large_binary())
        ]
        return pa.array(values, pa.int64())

    return compute_fingerprints(text_or_empty(text))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints within Hamming distance `max_distance` are linked, and links are followed transitively. The result
    is exact. Text is read once and never shuffled, and fingerprints are deduplicated before the search.

    Null and empty texts get fingerprint 0, which links like any other. Duplicate rows are preserved. `component_id`
    is null only if all ids in the component are. Other columns are ignored, and empty input returns an empty result.
    """
    fingerprints = docs.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    members = _members(fingerprints, max_distance, cell_size)
    linked = members.filter(col("component").isNotNull())
    component_ids = materialize(
        linked.groupBy("component").agg(F.min("doc_id").alias("first_id")), "names"
    )
    labeled = join_lookup(members, component_ids, "component", col("doc_id"))
    return labeled.select(
        "doc_id", "fingerprint", coalesce("first_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each `group_near_duplicates` component, preserving all columns.

    Null ids sort last and ties are broken by a hash of the text. If both are equal, an arbitrary row is kept.
    """
    digest = unhex(md5(text_or_empty()))
    row_key = struct(
        isnull("doc_id").alias("no_id"),
        col("doc_id").alias("id"),
        digest.alias("digest"),
    )
    fingerprints = docs.select(
        row_key.alias("identity"), simhash("text", shingle_words).alias("fingerprint")
    )
    linked = _members(fingerprints, max_distance, cell_size).filter(
        col("component").isNotNull()
    )
    canonical = materialize(
        linked.groupBy("component").agg(F.min("identity").alias("keeper")), "keepers"
    )
    key_counts = join_lookup(
        linked.groupBy("component", "identity").count(),
        canonical,
        "component",
        col("identity"),
    )

    key = unique_column_name(docs, "identity")
    duplicates = key_counts.filter("identity != keeper OR count > 1")
    duplicates = materialize(
        duplicates.selectExpr(f"identity AS {key}", "identity = keeper AS kept"),
        "surplus",
    )
    keyed = docs.withColumn(key, row_key)
    result = keyed.join(broadcast_if_small(duplicates.select(key)), key, "left_anti")
    # The anti join also drops canonical rows whose key is duplicated, so restore one copy of each.
    keys_to_restore = duplicates.filter("kept").select(key)
    if not keys_to_restore.isEmpty():
        result = result.union(
            keyed.join(
                broadcast_if_small(keys_to_restore), key, "left_semi"
            ).dropDuplicates([key])
        )
    return result.drop(key)


def _members(df: DataFrame, max_distance: int, cell_size: int) -> DataFrame:
    """Add the connected `component` of each row's `fingerprint`, or null if the row has no exact or near duplicate."""
    df = materialize(df, "fingerprints")
    fingerprint_counts = materialize(df.groupBy("fingerprint").count(), "distinct")
    self_loops = fingerprint_counts.filter("count > 1").selectExpr(
        "fingerprint AS one", "fingerprint AS other"
    )
    edges = link_fingerprints(fingerprint_counts, max_distance, cell_size).union(
        self_loops
    )
    components = materialize(
        connected_components(edges, ["other"]).toDF("fingerprint", "component"),
        "components",
    )
    return join_lookup(df, components, "fingerprint", struct(*df.columns))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), HASHES_PER_SUM):
        bits = np.unpackbits(hashes[start : start + HASHES_PER_SUM].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )
