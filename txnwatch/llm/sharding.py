"""Byte-balanced sharding over a fixed set of virtual slots.

Each document hashes to one of a few thousand slots, and a small map assigns each slot to a shard.
The hash never changes. When the corpus or shard count changes, the map is updated and saved as a
new version, and only the reassigned slots move between shards.

Identical texts have the same hash and share a shard. The exception is a text whose duplicates
exceed the size of a whole shard: the map records it, and its rows are distributed by id instead.

Edge cases: a document's size is its UTF-8 byte length plus 1, and null text is treated as empty.
Every row gets its own position, including duplicates and rows with a null id. An empty corpus still
produces a complete map.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from txnwatch.operators.slices import SlicedWindows
from txnwatch.sources.folders import HadoopFileSystem
from txnwatch.sources.scratch import IntermediateTables, materialize

DEFAULT_SLOTS = 4096


@dataclass(frozen=True)
class SlotMap:
    """Slot-to-shard mapping. `scattered` lists hashes of oversized texts (fewer than `shards`)."""

    version: int
    shards: int
    shard_of_slot: list[int]
    scattered: list[int]

    def moves_since(self, previous: SlotMap) -> dict[int, tuple[int, int]]:
        """Return `{slot: (old_shard, new_shard)}` for the slots reassigned since `previous`."""
        pairs = enumerate(zip(previous.shard_of_slot, self.shard_of_slot, strict=True))
        return {slot: (old, new) for slot, (old, new) in pairs if old != new}


class SlotMapStore:
    """Versioned slot maps under `location`. Each version is written atomically and is immutable."""

    def __init__(self, spark: SparkSession, location: str):
        self._location = location.rstrip("/")
        self._folders = HadoopFileSystem(spark, location)

    def latest(self) -> SlotMap | None:
        versions = self._folders.matching(f"{self._location}/version=*")
        return self.load(int(versions[-1].rpartition("=")[2])) if versions else None

    def load(self, version: int) -> SlotMap:
        return SlotMap(
            **json.loads(self._folders.read_text(f"{self._folder(version)}/map.json"))
        )

    def save(self, slot_map: SlotMap) -> None:
        with self._folders.staged(self._folder(slot_map.version)) as staging:
            self._folders.write_text(
                f"{staging}/map.json", json.dumps(asdict(slot_map))
            )

    def _folder(self, version: int) -> str:
        return f"{self._location}/version={version:08d}"


def rebalance(
    documents: DataFrame,
    store: SlotMapStore,
    shards: int,
    num_slots: int = DEFAULT_SLOTS,
    tolerance: float = 0.002,
) -> SlotMap:
    """Rebalance the latest map using current slot sizes, and save a new version if it changed.

    Slots move until shard sizes differ by at most `tolerance` times their mean, or no move helps.
    `num_slots` applies only to the first version; set it well above any future shard count.
    """
    latest = store.latest()
    num_slots = len(latest.shard_of_slot) if latest else num_slots
    if not 1 <= shards <= num_slots:
        raise ValueError(
            f"{num_slots} slots can fill 1 to {num_slots} shards, not {shards}"
        )
    with IntermediateTables() as scratch:
        doc_sizes = scratch.materialize(
            documents.select(
                "doc_id", _text_hash().alias("hash"), document_size().alias("size")
            )
        )
        total_size = doc_sizes.agg(F.sum("size")).first()[0] or 0
        text_sizes = doc_sizes.groupBy("hash").agg(F.sum("size").alias("size"))
        oversized = text_sizes.filter(col("size") > total_size // shards).collect()
        skewed_hashes = sorted(row["hash"] for row in oversized)
        weights = np.zeros(num_slots, np.int64)
        slot_sizes = doc_sizes.groupBy(
            _slot(col("hash"), num_slots, skewed_hashes)
        ).sum("size")
        for slot, size in slot_sizes.collect():
            weights[slot] = size
    assignments = rebalance_slots(
        latest.shard_of_slot if latest else [], weights, shards, tolerance
    )
    updated = SlotMap(
        latest.version if latest else 0, shards, assignments, skewed_hashes
    )
    if updated != latest:
        updated = SlotMap(updated.version + 1, shards, assignments, skewed_hashes)
        store.save(updated)
    return updated


def assign_shards(documents: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add or replace the `virtual_slot` and `shard` columns without a shuffle."""
    slot = _slot(_text_hash(), len(slot_map.shard_of_slot), slot_map.scattered)
    assignments = from_json(lit(json.dumps(slot_map.shard_of_slot)), "array<int>")
    with_slots = documents.withColumn("virtual_slot", slot)
    return with_slots.withColumn("shard", get(assignments, "virtual_slot"))


def with_positions(assigned: DataFrame) -> DataFrame:
    """Add or replace `position`, the zero-based row number per shard, ordered by slot and id."""
    assigned = materialize(assigned.drop("position"))
    keyed = assigned.select(
        "shard",
        "virtual_slot",
        coalesce(col("doc_id").cast("long"), lit(-(2**63))).alias("id"),
        struct(assigned["*"]).alias("row"),
    )
    numbered = SlicedWindows(keyed, "shard", ["virtual_slot", "id"]).with_running_sums(
        keyed, n=lit(1)
    )
    return numbered.selectExpr("row.*", "n - 1 AS position")


def write_shards(documents: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write Parquet partitioned by `shard`. Large shards are written by multiple tasks."""
    assigned = assign_shards(documents, slot_map).hint("rebalance", "shard")
    assigned.write.partitionBy("shard").parquet(path)


def document_size() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def rebalance_slots(
    current_assignments: list[int], weights: np.ndarray, shards: int, tolerance: float
) -> list[int]:
    """Return balanced slot-to-shard assignments, preserving the current ones where possible.

    Slots without a valid shard go to the least loaded shard, largest first. The least loaded shard
    then repeatedly takes a slot from the most loaded shard with one small enough to narrow the gap.
    """
    assignments = np.full(len(weights), -1)
    assignments[: len(current_assignments)] = current_assignments
    assignments[assignments >= shards] = -1
    loads = np.zeros(shards, np.int64)
    np.add.at(loads, assignments[assignments >= 0], weights[assignments >= 0])
    for slot in np.argsort(-weights, kind="stable"):
        if assignments[slot] < 0:
            assignments[slot] = loads.argmin() if weights[slot] else slot % shards
            loads[assignments[slot]] += weights[slot]
    while np.ptp(loads) > tolerance * loads.mean():
        least_loaded = loads.argmin()
        gaps = loads[assignments] - loads[least_loaded]
        movable = np.flatnonzero((weights > 0) & (weights < gaps))
        if not len(movable):
            break
        movable = movable[gaps[movable] == gaps[movable].max()]
        target_weight = min(
            loads[assignments[movable[0]]] - loads.mean(),
            loads.mean() - loads[least_loaded],
        )
        slot = movable[np.abs(weights[movable] - target_weight).argmin()]
        loads[assignments[slot]] -= weights[slot]
        loads[least_loaded] += weights[slot]
        assignments[slot] = least_loaded
    return assignments.tolist()


def _text_hash() -> Column:
    return xxhash64(coalesce("text", lit("")))


def _slot(text_hash: Column, num_slots: int, skewed_hashes: list[int]) -> Column:
    key = when(text_hash.isin(skewed_hashes), xxhash64("doc_id")).otherwise(text_hash)
    return pmod(key, lit(num_slots)).cast("int")
