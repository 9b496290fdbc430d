from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm import corpus
from tests.support import rows_of
from txnwatch.llm import sharding
from txnwatch.llm.queries import document_shards


def shard_bytes(df, slot_map) -> list[int]:
    sizes = Counter()
    for text, shard in rows_of(sharding.assign_shards(df, slot_map), "text", "shard"):
        sizes[shard] += len((text or "").encode()) + 1
    return [sizes[shard] for shard in range(slot_map.shards)]


def assert_contiguous_positions(assignments) -> None:
    by_shard = defaultdict(list)
    for shard, position in assignments:
        by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in by_shard.values()
    )


def test_query_balances_shards_and_colocates_identical_texts(
    spark, typical_source, thin_slices
):
    texts = dict(
        rows_of(pq.read_table(f"{typical_source}/documents.parquet"), "doc_id", "text")
    )
    result = document_shards(spark, typical_source).toArrow()
    assert sorted(rows_of(result, "doc_id", "size", "text_crc32")) == sorted(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    )
    sizes = np.bincount(result["shard"], result["size"])
    assert len(sizes) == 8 and np.ptp(sizes) <= 0.002 * sizes.mean()
    assert_contiguous_positions(rows_of(result, "shard", "slot"))
    assignments = {
        (texts[doc_id], shard) for doc_id, shard in rows_of(result, "doc_id", "shard")
    }
    assert len(assignments) == len(set(texts.values())) < len(texts)


def test_rebalance_updates_slot_map_incrementally_and_keeps_all_versions(
    spark, tmp_path
):
    df = corpus.documents(
        spark, ((n, corpus.text(n, 1 + n % 40)) for n in range(6_000))
    )
    store = sharding.SlotMapStore(spark, str(tmp_path))
    initial_df = df.filter("doc_id < 5000")
    initial = sharding.rebalance(initial_df, store, shards=8)
    assert sharding.rebalance(initial_df.repartition(3), store, shards=8) == initial

    updated = sharding.rebalance(df, store, shards=8)
    assert 0 < len(updated.moves_since(initial)) < 100
    scaled_out = sharding.rebalance(df, store, shards=9)
    moved_to = Counter(new for _, new in scaled_out.moves_since(updated).values())
    assert moved_to[8] >= 0.95 * moved_to.total()
    scaled_in = sharding.rebalance(df, store, shards=4)
    assert all(old >= 4 for old, _ in scaled_in.moves_since(scaled_out).values())

    assert [store.load(version) for version in (1, 2, 3, 4)] == [
        initial,
        updated,
        scaled_out,
        scaled_in,
    ]
    for slot_map in (updated, scaled_out, scaled_in):
        sizes = shard_bytes(df, slot_map)
        assert np.ptp(sizes) <= 0.002 * np.mean(sizes)


def test_hot_key_larger_than_one_shard_is_spread_across_shards(spark, tmp_path):
    df = corpus.documents(
        spark, ((n, corpus.text(n * (n % 3 > 0), 9)) for n in range(3_000))
    )
    slot_map = sharding.rebalance(
        df, sharding.SlotMapStore(spark, str(tmp_path)), shards=8
    )
    sizes = shard_bytes(df, slot_map)
    assert len(slot_map.scattered) == 1 and np.ptp(sizes) < 0.01 * np.mean(sizes)


def test_handles_edge_case_rows(spark, tmp_path, thin_slices):
    rows = [
        (1, None),
        (2, ""),
        (3, "é" * 2_000_000),
        *[(4, "twin"), (None, "twin")] * 30,
    ]
    df = corpus.with_clashing_columns(corpus.documents(spark, rows))
    df = df.selectExpr("*", "'x' AS shard", "'x' AS virtual_slot", "'x' AS position")
    slot_map = sharding.rebalance(
        df, sharding.SlotMapStore(spark, str(tmp_path / "maps")), shards=3
    )
    sharded_df = sharding.with_positions(sharding.assign_shards(df, slot_map))
    assert_contiguous_positions(rows_of(sharded_df, "shard", "position"))
    corpus.assert_clashing_columns_kept(sharded_df)

    sharding.write_shards(df, slot_map, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    columns = "doc_id", "text", "shard"
    assert Counter(rows_of(written_df, *columns)) == Counter(
        rows_of(sharded_df, *columns)
    )
    assert written_df.count() == len(rows)


def test_empty_input_produces_complete_slot_map(spark, tmp_path):
    df = corpus.documents(spark, [])
    store = sharding.SlotMapStore(spark, str(tmp_path))
    slot_map = sharding.rebalance(df, store, shards=8)
    assert Counter(slot_map.shard_of_slot) == dict.fromkeys(range(8), 512)
    assert sharding.with_positions(sharding.assign_shards(df, slot_map)).isEmpty()
    with pytest.raises(ValueError, match="shards"):
        sharding.rebalance(df, store, shards=0)
