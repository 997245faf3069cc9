import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.build import count_rows, create_df
from tests.llm.build import EDGE_CASE_ROWS, documents
from tripmill.llm import queries
from tripmill.llm.corpus import Corpus
from tripmill.llm.sharding import (
    assign_shards,
    jump_hash,
    rows_to_move,
    shard_for_key,
    write_shards,
)


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(slot_counts):
    shard_sizes = Counter(shard for shard, _ in slot_counts.elements())
    assert slot_counts == Counter(
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    )


@pytest.mark.parametrize("shards", [1, 2, 8, 1000, 2**31 - 1])
def test_jump_hash_matches_reference_implementation(spark, shards):
    rng = random.Random(1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    result_df = create_df(spark, "key long", zip(keys)).select(
        "key", jump_hash(col("key"), shards)
    )
    assert dict(result_df.collect()) == {
        key: reference_jump_hash(key, shards) for key in keys
    }


def test_resharding_is_balanced_and_moves_rows_only_to_new_shards(spark):
    keys_df = spark.range(30_000).toDF("doc_id")
    assert all(
        abs(count - 3750) < 250
        for count in count_rows(
            keys_df.select(shard_for_key(col("doc_id"), 8))
        ).values()
    )
    moved_counts = count_rows(rows_to_move(keys_df, 8, 10), "grown_shard")
    assert set(moved_counts) == {(8,), (9,)} and all(
        abs(count - 3000) < 250 for count in moved_counts.values()
    )


def test_slots_are_contiguous_with_hot_key_and_edge_case_rows(spark):
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            *((7, str(n)) for n in range(500)),
            *((n, "copy") for n in range(1000)),
        ],
    )
    sharded_df = assign_shards(docs, 4)
    assert_contiguous_slots(count_rows(sharded_df, "shard", "slot"))
    assert count_rows(sharded_df.drop("shard", "slot")) == count_rows(
        docs.drop("shard", "slot")
    )
    assert len(count_rows(sharded_df, "doc_id", "shard")) == len(
        count_rows(docs, "doc_id")
    )
    assert count_rows(assign_shards(docs.repartition(7), 4)) == count_rows(sharded_df)
    assert assign_shards(documents(spark, []), 4).collect() == []


def test_heavily_duplicated_row_is_numbered_across_multiple_partitions(spark):
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            *[(7, "same")] * 600,
            *[(None, None)] * 60,
            *((n, "") for n in range(1100)),
        ],
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        sharded_df = assign_shards(docs, 4, max_repeats=50)
        rows = sharded_df.select("text", "slot", spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    partition_counts = Counter(
        partition_id for text, _, partition_id in rows if text == "same"
    )
    assert partition_counts.total() == 600 and max(partition_counts.values()) <= 300
    assert_contiguous_slots(count_rows(sharded_df, "shard", "slot"))
    assert count_rows(sharded_df.drop("shard", "slot")) == count_rows(
        docs.drop("shard", "slot")
    )
    assert count_rows(
        assign_shards(docs.repartition(7), 4, max_repeats=50)
    ) == count_rows(sharded_df)


def test_write_shards_preserves_all_rows(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_ROWS).select("doc_id", "text")
    write_shards(docs, str(tmp_path / "shards"), 3)
    assert count_rows(spark.read.parquet(str(tmp_path / "shards"))) == count_rows(
        assign_shards(docs, 3).drop("slot")
    )


def test_corpus_is_sharded_by_doc_id_without_python_udfs(spark, tables):
    sharded_df = queries.shard_assignments(spark, tables)
    assert "Python" not in sharded_df._jdf.queryExecution().executedPlan().toString()
    assert_contiguous_slots(count_rows(sharded_df, "shard", "slot"))
    assert all(
        new_shard in (shard, 8)
        for shard, new_shard in count_rows(sharded_df, "shard", "grown_shard")
    )
    docs = Corpus(spark, tables).documents().collect()
    assert set(count_rows(sharded_df, "doc_id", "size")) == {
        (doc.doc_id, len((doc.text or "").encode()) + 1) for doc in docs
    }
