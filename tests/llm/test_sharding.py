"""Test shard tree key distribution, rebalancing and slot numbering."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    read_sample_table,
    with_conflicting_columns,
)
from tidelog.llm import queries
from tidelog.llm.assembly.sharding import (
    ShardNode,
    ShardTree,
    with_shards,
    write_shards,
)
from tidelog.session import configured

KEYS = np.random.default_rng(0).integers(2**64, size=100_000, dtype=np.uint64)


def weighted_tree(*weights: float) -> ShardTree:
    nodes = [ShardNode(shard, weight) for shard, weight in enumerate(weights)]
    return ShardTree(
        {"north": {"a": nodes[:2], "b": nodes[2:4]}, "south": {"a": nodes[4:]}}
    )


def assert_contiguous_slots(rows: list) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards", [1, 7, 19, 20, 40, 41])
def test_adding_shard_keeps_balance_and_only_moves_keys_to_new_shard(shards):
    before, after = (
        ShardTree.even(count).place(KEYS) for count in (shards, shards + 1)
    )
    assert set(after[after != before]) == {shards}
    assert np.bincount(after) == pytest.approx(
        [len(KEYS) / (shards + 1)] * (shards + 1), rel=0.08
    )


def test_key_distribution_is_proportional_to_weights():
    weights = np.array([1, 2, 3, 4, 5, 10])
    key_fractions = np.bincount(weighted_tree(*weights).place(KEYS)) / len(KEYS)
    assert key_fractions == pytest.approx(weights / weights.sum(), rel=0.05)


def test_rebalancing_is_limited_to_reweighted_subtree():
    before = weighted_tree(2, 2, 2, 2, 2, 2).place(KEYS)
    within_rack = weighted_tree(1, 3, 2, 2, 2, 2)
    within_region = weighted_tree(1, 1, 3, 3, 2, 2)
    for tree, expected_moves in (
        (within_rack, {(0, 1)}),
        (within_region, {(0, 2), (0, 3), (1, 2), (1, 3)}),
    ):
        after = tree.place(KEYS)
        assert (
            set(zip(before[before != after], after[before != after])) == expected_moves
        )


def test_tree_requires_a_shard_and_positive_weights():
    for nodes in ([ShardNode(None)], [ShardNode(0, weight=0)], []):
        with pytest.raises(ValueError):
            ShardTree({"north": {"a": nodes}})


def test_slots_are_independent_of_shuffle_partition_count(spark):
    docs = documents(spark, [(n, "") for n in range(2000)])
    rows = sorted(with_shards(docs, ShardTree.even(3)).collect())
    assert_contiguous_slots(rows)
    with configured(spark, {"spark.sql.shuffle.partitions": "13"}):
        assert sorted(with_shards(docs, ShardTree.even(3)).collect()) == rows


def test_hot_key_maps_to_single_shard(spark):
    docs = documents(spark, [(n if n % 2 else None, f"text {n}") for n in range(3000)])
    rows = with_shards(with_conflicting_columns(docs), ShardTree.even(3)).collect()
    assert_contiguous_slots(rows)
    assert (
        len(rows) == 3000
        and len({row.shard for row in rows if row.doc_id is None}) == 1
    )


def test_shard_placement_on_sample_corpus(spark, small_sample):
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_sample_table(small_sample, "documents")
    }
    rows = queries.shard_placement(spark, small_sample).collect()
    assert_contiguous_slots(rows)
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert all(
        0 <= row.shard < 40 and row.grown_shard in (row.shard, 40) for row in rows
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "none"])
def test_placement_metadata_matches_written_shards(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    placement_df = queries.shard_placement(spark, str(tmp_path), str(tmp_path / "out"))
    stored = pq.read_table(tmp_path / "out" / "shards").to_pylist()
    assert Counter((doc["doc_id"], doc["text"]) for doc in stored) == Counter(
        r[:2] for r in rows
    )
    texts = {
        (doc["shard"], doc["slot"]): (doc["text"] or "").encode() for doc in stored
    }
    assert sorted(
        placement_df.select("shard", "slot", "size", "text_crc32").collect()
    ) == sorted(
        (*shard_slot, len(text) + 16, zlib.crc32(text))
        for shard_slot, text in texts.items()
    )


def test_resharding_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    sharded_df = with_shards(with_shards(docs, ShardTree.even(9)), ShardTree.even(2))
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    rows = sharded_df.collect()
    assert_contiguous_slots(rows)
    assert Counter(row[:3] for row in rows) == Counter(edge_case_rows())
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )


def test_files_contain_contiguous_slots(spark, tmp_path):
    sharded_df = with_shards(
        documents(spark, [(n, "") for n in range(25)]), ShardTree.even(1)
    )
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=10)
    files = sorted(tmp_path.glob("shards/shard=0/part=*/*.parquet"))
    slots = [pq.read_table(file)["slot"].to_pylist() for file in files]
    assert slots == [list(range(10)), list(range(10, 20)), list(range(20, 25))]


def test_empty_input_returns_no_rows(spark):
    assert with_shards(documents(spark, []), ShardTree.even(40)).collect() == []


def test_parts_preserve_slots_and_write_one_file_each(spark, tmp_path):
    docs = documents(spark, [(n, "") for n in range(1000)])
    tree = ShardTree.even(1)
    sharded_df = with_shards(docs, tree, rows_per_part=250)
    assert sorted(sharded_df.drop("part").collect()) == sorted(
        with_shards(docs, tree).collect()
    )
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=None)
    files = sorted(tmp_path.glob("shards/shard=0/part=*/*.parquet"))
    slots = [pq.read_table(file)["slot"].to_pylist() for file in files]
    assert [file.parent.name for file in files] == [f"part={n}" for n in range(4)]
    assert [slot for part in slots for slot in part] == list(range(1000))
    assert list(map(len, slots)) == pytest.approx([250] * 4, abs=50)


def test_placement_and_write_shuffle_text_once(spark, tmp_path, monkeypatch, capsys):
    docs = documents(spark, [(n, f"text {n}") for n in range(100)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    original_write = type(docs).write.fget

    def write_with_explain(df):
        df.explain("formatted")
        return original_write(df)

    monkeypatch.setattr(type(docs), "write", property(write_with_explain))
    queries.shard_placement(spark, str(tmp_path), str(tmp_path / "out"))
    assert (
        len(re.findall(r"\) Exchange\nInput.*\b(?:row|text)#", capsys.readouterr().out))
        == 1
    )
