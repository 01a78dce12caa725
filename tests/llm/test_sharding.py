"""Test weighted shard assignment, rebalancing within changed subtrees, and slot contiguity."""

import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    PYTHON_OPERATOR_PATTERN,
    create_documents,
    collect_sorted_by_id,
)
from tests.support import get_physical_plan, collect_tuples
from tillflow.llm.queries import document_shards
from tillflow.llm.sharding import Shard, Topology, assign_shards, write_shards

UNIFORM_TOPOLOGY = Topology.even(8)
NUM_KEYS = 40_000


def count_shard_moves(spark, old_topology, new_topology):
    counts_df = (
        spark.range(NUM_KEYS)
        .groupBy(old_topology.shard_of("id"), new_topology.shard_of("id"))
        .count()
    )
    return Counter({(old, new): n for old, new, n in counts_df.collect() if old != new})


def assert_contiguous_slots(assigned_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_tuples(assigned_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_key_distribution_follows_weights_at_every_level(spark):
    weights = [1, 3, 0, 2, 0.5, 0.5, 1, 2]
    topology = Topology(
        [replace(shard, weight=w) for shard, w in zip(UNIFORM_TOPOLOGY.shards, weights)]
    )
    counts = Counter(
        dict(spark.range(NUM_KEYS).groupBy(topology.shard_of("id")).count().collect())
    )
    assert [counts[shard_id] / NUM_KEYS for shard_id in range(8)] == pytest.approx(
        [w / 10 for w in weights], abs=0.01
    )
    assert counts[2] == 0


def test_adding_shard_moves_proportional_share_of_keys_only_to_new_shard(spark):
    topology = Topology.even(7)
    for shard_id in (7, 8, 9):
        moves = count_shard_moves(spark, topology, topology.grown())
        assert {new for _, new in moves} == {shard_id}
        assert moves.total() / NUM_KEYS == pytest.approx(1 / (shard_id + 1), abs=0.01)
        topology = topology.grown()


def test_rebalancing_is_limited_to_reweighted_subtrees(spark):
    first, second, *others = Topology.even(12).shards
    reweighted = Topology(
        [replace(first, weight=1.5), replace(second, weight=0.5), *others]
    )
    assert set(count_shard_moves(spark, Topology.even(12), reweighted)) == {(1, 0)}
    moves = count_shard_moves(
        spark, Topology.even(12), Topology([replace(first, weight=3), second, *others])
    )
    assert {new for _, new in moves} <= {0, 1, 2, 3}
    assert {new for old, new in moves if old in (2, 3)} <= {0, 1}


def test_slots_are_contiguous_and_independent_of_partitioning_with_hot_key(spark):
    df = spark.range(3_000).selectExpr("id AS doc_id", "IF(id % 3 = 0, 0, id) AS site")
    assigned_df = assign_shards(df, UNIFORM_TOPOLOGY, key="site")
    assert_contiguous_slots(assigned_df)
    assert assigned_df.filter("site = 0").select("shard").distinct().count() == 1
    assert collect_tuples(assigned_df) == collect_tuples(
        assign_shards(df.repartition(5), UNIFORM_TOPOLOGY, key="site")
    )
    assert not PYTHON_OPERATOR_PATTERN.search(get_physical_plan(assigned_df))


def test_handles_null_and_duplicate_ids_column_collisions_and_empty_input(spark):
    rows = [(None, "x", 1, 1), (None, "x", 2, 1), (7, None, 3, 1), (7, None, 3, 1)]
    df = spark.createDataFrame(
        rows, "doc_id long, shard string, row int, `a.block` int"
    )
    assigned_df = assign_shards(df, UNIFORM_TOPOLOGY)
    assert assigned_df.columns == ["doc_id", "shard", "row", "a.block", "slot"]
    assert collect_tuples(assigned_df, "row") == [(1,), (2,), (3,), (3,)]
    assert_contiguous_slots(assigned_df)
    assert assign_shards(df.limit(0), UNIFORM_TOPOLOGY).collect() == []


def test_rejects_invalid_topologies():
    for shards in (
        [],
        [Shard(0, "a", "a", 0)],
        [Shard(0, "a", "a", -1)],
        [Shard(0, "a", "a")] * 2,
    ):
        with pytest.raises(ValueError):
            Topology(shards)


def test_each_output_file_has_contiguous_slots(spark, tmp_path):
    assigned_df = assign_shards(spark.range(500).toDF("doc_id"), Topology.even(2))
    write_shards(assigned_df, f"{tmp_path}/shards", rows_per_file=40)
    slots_per_file = [
        pq.read_table(path)["slot"].to_pylist()
        for path in tmp_path.glob("shards/*/*.parquet")
    ]
    assert sum(map(len, slots_per_file)) == 500
    assert all(
        slots == list(range(slots[0], slots[-1] + 1)) for slots in slots_per_file
    )


def test_manifest_checksums_cover_full_text(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "long " * 300_000]
    create_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    encoded_texts = [(text or "").encode() for text in texts]
    actual = collect_sorted_by_id(document_shards(spark, str(tmp_path)))
    expected = [(len(content) + 1, zlib.crc32(content)) for content in encoded_texts]
    assert [(row.size, row.text_crc32) for row in actual] == expected
    assert all(row.grown_shard in (row.shard, 8) for row in actual)
