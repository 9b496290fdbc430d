"""Compute exact set overlaps across components using tiled matrix multiplication."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from txnwatch.llm.words import labelled_by_occurrence
from txnwatch.operators.salting import with_leader

# Target number of elements and approximate maximum number of members per block.
BLOCK_ELEMENTS, BLOCK_MEMBERS = 1 << 19, 512

_COLUMNS_PER_CHUNK = 2048

# Floating-point tolerance, so that a product such as 0.7 * 10 does not round above 7.
_EPSILON = 1e-9


def overlapping_pairs(members: DataFrame, share: float) -> DataFrame:
    """Return cross-component (`low`, `high`) pairs sharing at least `share` of the larger multiset.

    `members` has columns (`arena`, `node`, `component`, `content`), where `content` is a multiset
    and `arena` is a grouping key equal to the id of the group's main component. Only nodes with the
    same `arena` are compared, and blocks of the main component are never compared with each other.
    """
    is_outside_main = col("component") != col("arena")
    weight = greatest(size("content") / BLOCK_ELEMENTS, lit(1 / BLOCK_MEMBERS))
    block_counts = struct(
        ceil(F.sum(weight * is_outside_main.cast("int"))).alias("outer"),
        ceil(F.sum(weight * (~is_outside_main).cast("int"))).alias("inner"),
    )
    num_outer = col("leader.outer")
    num_inner = col("leader.inner")
    node_hash = xxhash64("node")
    block = when(is_outside_main, pmod(node_hash, num_outer)).otherwise(
        num_outer + pmod(node_hash, num_inner)
    )
    paired_blocks = sequence(
        lit(0), when(is_outside_main, num_outer + num_inner).otherwise(num_outer) - 1
    )
    tiles = (
        with_leader(members, "arena", "node", block_counts, how="inner")
        .withColumn("block", block)
        .withColumn("other", explode(paired_blocks))
        .withColumn("tile", sort_array(array("block", "other")))
        .select("arena", "tile", "block", "node", "component", "content")
    )
    return tiles.groupBy("arena", "tile").applyInArrow(
        lambda tile: _find_overlapping_pairs(tile, share), "low long, high long"
    )


def _find_overlapping_pairs(tile: pa.Table, share: float) -> pa.Table:
    nodes, components, blocks = (
        tile[name].to_numpy() for name in ("node", "component", "block")
    )
    sets = [
        labelled_by_occurrence(content.values.to_numpy()) for content in tile["content"]
    ]
    sizes = np.array([len(elements) for elements in sets])
    low_indices, high_indices = np.nonzero(
        (_intersection_sizes(sets) >= share * np.maximum.outer(sizes, sizes) - _EPSILON)
        & (blocks[:, None] + blocks == sum(tile["tile"][0].as_py()))
        & (components[:, None] != components)
        & (nodes[:, None] < nodes)
    )
    return pa.table({"low": nodes[low_indices], "high": nodes[high_indices]})


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return a matrix of pairwise intersection sizes, valid only off the diagonal.

    Only elements that occur in multiple sets get a column in the incidence matrix.
    """
    rows = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    _, element_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[element_ids]
    rows = rows[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[element_ids[is_shared]]
    overlaps = np.zeros((len(sets), len(sets)))
    for start in range(0, columns.max(initial=-1) + 1, _COLUMNS_PER_CHUNK):
        in_chunk = (columns >= start) & (columns < start + _COLUMNS_PER_CHUNK)
        incidence = np.zeros(
            (len(sets), columns[in_chunk].max() - start + 1), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps
