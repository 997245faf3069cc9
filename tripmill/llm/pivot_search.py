"""Link all 64-bit fingerprints within a Hamming distance threshold, using pivot-based filtering.

By the triangle inequality, the distance between two fingerprints is at least the difference of their distances to
any pivot. A pair is pruned once that bound exceeds the threshold, and only the remaining candidates are verified.

Each pivot distance table is searched in a single task, so fingerprints are first bucketed into cells by bit blocks
such that every matching pair shares a cell. Oversized cells are salted and searched per salt, which connects most
of a large near-duplicate cluster. Only the remainder is compared across all salts. Connectivity is preserved.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tripmill.llm.spreading import join_lookup
from tripmill.operators.components import connected_components, union_roots
from tripmill.runtime import materialize

BITS = 64
PIVOTS = 32
PIVOT_SEED = 7
CELL_SIZE = 2048

# Each distance table entry packs eight pivot distances into one integer, one per byte.
_BYTE_LOW_BITS = 0x0101010101010101
_BYTE_HIGH_BITS = np.uint64(0x80 * _BYTE_LOW_BITS)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return edges (`one`, `other`) that connect distinct fingerprints as all pairs within `max_distance` would.

    Each tile emits only a spanning forest of its matching pairs, so a dense cluster costs one row per member.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"The distance must be from 0 to {BITS - 1} bits")
    masks = cell_masks(max_distance, fingerprints.count(), cell_size)
    cell_keys = [
        xxhash64(lit(i), col("fingerprint").bitwiseAND(mask))
        for i, mask in enumerate(masks)
    ]
    cells = fingerprints.select("fingerprint", explode(array(*cell_keys)).alias("cell"))

    salt_counts = cells.groupBy("cell").agg(
        ceil(F.count("*") / cell_size).alias("parts")
    )
    oversized_cells = materialize(salt_counts.filter("parts > 1"), "crowded")
    cells = join_lookup(cells, oversized_cells, "cell", col("fingerprint"))
    cells = cells.withColumn("part", _hash_salt(coalesce("parts", lit(1))))
    edges = _find_links(cells, xxhash64("cell", "part"), max_distance)
    if oversized_cells.isEmpty():
        return edges
    edges = materialize(edges, "links")
    return edges.union(
        _link_across_salts(cells.dropna(subset="parts"), edges, max_distance, cell_size)
    )


def cell_masks(max_distance: int, num_fingerprints: int, cell_size: int) -> list[int]:
    """Return signed bitmasks such that any two fingerprints within `max_distance` are equal under at least one.

    With `max_distance` + k blocks, at least k must match exactly, so there is one mask per combination of k blocks.
    k increases until the average cell holds at most half of `cell_size`, or more masks stop reducing comparisons.
    """

    def mean_cell_size(k: int) -> float:
        return num_fingerprints / 2 ** (BITS * k / (max_distance + k))

    def search_cost(k: int) -> float:
        return math.comb(max_distance + k, k) * mean_cell_size(k)

    key_blocks = next(
        k
        for k in count(1)
        if mean_cell_size(k) <= cell_size / 2 or search_cost(k + 1) >= search_cost(k)
    )
    block_bounds = [
        BITS * block // (max_distance + key_blocks)
        for block in range(max_distance + key_blocks + 1)
    ]
    block_masks = [
        2**high - 2**low for low, high in zip(block_bounds, block_bounds[1:])
    ]
    return (
        np.array(
            [sum(masks) for masks in combinations(block_masks, key_blocks)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Build the packed pivot distance table, with one row per eight pivots and one column per fingerprint."""
    pivots = np.random.default_rng(PIVOT_SEED).integers(
        2**BITS, size=PIVOTS, dtype=np.uint64
    )
    return np.ascontiguousarray(
        np.bitwise_count(fingerprints[:, None] ^ pivots).view(np.uint64).T
    )


def may_be_close(left: np.ndarray, right: np.ndarray, max_distance: int) -> np.ndarray:
    """Check whether all eight packed pivot distances in `left` and `right` differ by at most `max_distance`.

    In each byte, 128 + limit + a - b has its high bit set iff a - b >= -limit, and never borrows from the next byte.
    """
    bias = _BYTE_HIGH_BITS + np.uint64(max_distance * _BYTE_LOW_BITS)
    return (bias + left - right) & (
        bias + right - left
    ) & _BYTE_HIGH_BITS == _BYTE_HIGH_BITS


def _hash_salt(num_salts: Column | str) -> Column:
    return pmod(xxhash64("cell", "fingerprint"), num_salts)


def _link_across_salts(
    salted: DataFrame, edges: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Find the remaining edges in each oversized cell by comparing rows outside its largest component to all salts."""
    components = connected_components(edges, ["other"]).toDF("fingerprint", "group")
    salted = salted.join(components, "fingerprint", "left").withColumn(
        "group", coalesce("group", "fingerprint")
    )
    salted = materialize(salted, "crowds")
    largest_component = F.max(struct("count", "group"))["group"].alias("largest")
    num_residual_salts = ceil((F.sum("count") - F.max("count")) / cell_size).alias(
        "stray_parts"
    )
    cell_stats = (
        salted.groupBy("cell", "group")
        .count()
        .groupBy("cell")
        .agg(largest_component, num_residual_salts)
    )
    salted = join_lookup(
        salted, materialize(cell_stats, "unsettled"), "cell", col("fingerprint")
    ).filter("stray_parts > 0")

    members = salted.withColumn(
        "stray_part", expr("explode(sequence(0L, stray_parts - 1))")
    )
    residual = salted.filter("`group` != largest").withColumn(
        "stray_part", _hash_salt("stray_parts")
    )
    residual = residual.withColumn("part", expr("explode(sequence(0L, parts - 1))"))
    return _find_links(
        members.unionByName(residual),
        xxhash64("cell", "part", "stray_part"),
        max_distance,
    )


def _find_links(df: DataFrame, tile_key: Column, max_distance: int) -> DataFrame:
    # A total order makes retries pick the same forest. Mixing output from two forests could disconnect a component.
    tiles = df.select(tile_key.alias("tile"), "fingerprint").repartition("tile")
    search = partial(_search_tiles, max_distance=max_distance)
    return tiles.sortWithinPartitions("tile", "fingerprint").mapInArrow(
        search, "one long, other long"
    )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Search the complete tiles in each batch, buffering the last tile since it may continue in the next batch."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        combined = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        complete, pending = np.hsplit(
            combined, [np.searchsorted(combined[0], combined[0, -1])]
        )
        yield _spanning_forest(*complete, max_distance)
    yield _spanning_forest(*pending, max_distance)


def _spanning_forest(
    tiles: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Build a spanning forest of each tile's matching pairs. Pass n compares rows n apart to keep memory linear."""
    bits = fingerprints.view(np.uint64)
    distance_table = compute_pivot_distances(bits)
    tile_ends = np.searchsorted(tiles, tiles, side="right")
    roots = np.arange(len(bits))
    active_rows = np.arange(len(bits))
    for offset in count(1):
        candidates = active_rows = active_rows[
            active_rows + offset < tile_ends[active_rows]
        ]
        if not len(active_rows):
            break
        for distances in distance_table:
            candidates = candidates[
                may_be_close(
                    distances[candidates], distances[candidates + offset], max_distance
                )
            ]
        candidates = candidates[
            np.bitwise_count(bits[candidates] ^ bits[candidates + offset])
            <= max_distance
        ]
        roots = union_roots(roots, candidates, candidates + offset)
    is_non_root = fingerprints != fingerprints[roots]
    return pa.record_batch(
        {"one": fingerprints[is_non_root], "other": fingerprints[roots[is_non_root]]}
    )
