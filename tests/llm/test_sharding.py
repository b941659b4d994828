"""Tests for sharding by consistent hashing with bounded loads."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import sharding
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, make_documents_df


def ids(spark, num_rows: int):
    return spark.range(num_rows).toDF("doc_id")


def shards_by_id(df, num_shards: int, **options) -> dict:
    assigned_df = sharding.assign_shards(df, num_shards, **options)
    return dict(assigned_df.select("doc_id", "shard").collect())


def assert_balanced_and_contiguous(assigned_df, num_rows: int, num_shards: int) -> None:
    shard_sizes = [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]
    expected_slots = [
        (shard, slot) for shard, size in enumerate(shard_sizes) for slot in range(size)
    ]
    assert to_multiset(assigned_df.select("shard", "slot")) == to_multiset(
        expected_slots
    )


@pytest.mark.parametrize("count", [0, 5, 3001])
def test_shard_sizes_differ_by_at_most_one(spark, count):
    assert_balanced_and_contiguous(
        sharding.assign_shards(ids(spark, count), 24), count, 24
    )


def test_skewed_key_overflows_to_other_shards(spark):
    skewed_df = ids(spark, 3000).select(
        F.when(F.col("doc_id") >= 1000, F.col("doc_id")).alias("doc_id")
    )
    assert_balanced_and_contiguous(
        sharding.assign_shards(skewed_df, 7, rows_per_task=50), 3000, 7
    )


def test_assigns_rows_to_next_virtual_node_when_under_capacity(spark):
    node_hashes, node_shards = sharding.build_hash_ring(6, 256)
    doc_hashes = ids(spark, 2000).select("doc_id", F.xxhash64("doc_id")).collect()
    expected = {
        i: node_shards[np.searchsorted(node_hashes, doc_hash) % len(node_hashes)]
        for i, doc_hash in doc_hashes
    }
    assert shards_by_id(ids(spark, 2000), 6, slack=1.0) == expected


def test_adding_a_shard_reassigns_few_rows_and_repartitioning_reassigns_none(spark):
    ids_df = ids(spark, 20_000)
    before = shards_by_id(ids_df, 24)
    after = shards_by_id(ids_df, 25)
    assert sum(before[i] != after[i] for i in before) < 0.1 * len(before)
    assert shards_by_id(ids_df.repartition(5), 24) == before


def test_slack_bounds_max_shard_size(spark):
    shard_sizes = Counter(
        shards_by_id(ids(spark, 1000), 10, slack=0.05, virtual_nodes=2).values()
    )
    assert max(shard_sizes.values()) == 105


def test_write_shards_preserves_edge_case_rows_and_sorts_by_slot(spark, tmp_path):
    docs_df = make_documents_df(spark, [*EDGE_CASE_ROWS, (1, "long " * 500_000)])
    sharding.write_shards(docs_df, str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_multiset(written_df.drop("shard", "slot")) == to_multiset(
        docs_df.drop("shard", "slot")
    )
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert pq.read_table(files, partitioning=None)["slot"].to_pylist() == [0, 1, 2, 3]
