"""Exact near-duplicate vector search using tiled int8 matrix products with error bounds.

Vectors are compared within each label. Exact duplicates are first collapsed into one weighted
vector. Each label is split into blocks, and each pair of blocks is a tile processed by one task, so
a large label is distributed across the cluster. Cost per label is quadratic in its distinct vectors.

Within a tile, a unit vector u is represented as q + e, where q is a scaled int8 vector. By the
Cauchy-Schwarz inequality, dot(u, v) <= dot(q_u, q_v) + |e_u| + |q_u| |e_v|. Only pairs whose upper
bound reaches the threshold are recomputed in double precision, and there are no false negatives.
A tile returns counts and a spanning forest rather than the pairs themselves.

Edge cases:
- A vector matches nothing if it is null, empty or zero, if it contains a null or non-finite
  element, or if its label is null. Vectors of different dimensions never match.
- Rows are deduplicated by id, keeping the smallest valid vector by (label, embedding).
- Rows with a null id are dropped.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from txnwatch.operators.graphs import connected_components_from_edges
from txnwatch.operators.salting import with_leader
from txnwatch.session import shuffle_partitions
from txnwatch.sources.scratch import IntermediateTables, materialize

# Tolerance well above the rounding error of the bound and of a double-precision cosine.
_EPSILON = 1e-9


def embedding_components(
    embeddings: DataFrame, threshold: float = 0.98, block_rows: int = 1024
) -> DataFrame:
    """Cluster vectors with the same `label` and cosine similarity of at least `threshold`.

    Returns one row per `vec_id`. `n_links` is the number of direct neighbours, `component_id` is
    the smallest id in the connected component, and `kept` flags the vector with that id. Each task
    loads two blocks of about `block_rows` vectors.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(
            f"a cosine lies between -1 and 1, so {threshold} is no threshold"
        )
    vector = col("embedding").cast("array<double>")
    is_valid = (
        col("label").isNotNull()
        & forall(vector, lambda x: F.abs(x) < float("inf"))
        & exists(vector, lambda x: x != 0)
    )
    vectors = embeddings.filter("vec_id IS NOT NULL").select(
        col("vec_id").cast("long"),
        when(is_valid, struct("label", "embedding")).alias("key"),
    )
    with IntermediateTables() as scratch:
        valid_vectors = (
            vectors.filter("key IS NOT NULL")
            .groupBy("vec_id")
            .agg(F.min("key").alias("key"))
        )
        node_mapping = scratch.materialize(
            with_leader(valid_vectors, "key", "vec_id", F.min("vec_id")).selectExpr(
                "vec_id",
                "coalesce(leader, vec_id) AS node",
                "coalesce(group_size, 1) AS weight",
                "if(leader <> vec_id, NULL, key) AS key",
            )
        )
        tile_results = scratch.materialize(
            _replicate_to_tiles(node_mapping.filter("vec_id = node"), block_rows)
            .groupBy("space", "tile")
            .applyInArrow(
                _make_tile_search(threshold), "node long, links long, root long"
            )
        )
        components = connected_components_from_edges(
            tile_results.selectExpr("root AS low", "node AS high")
        )
        degrees = tile_results.groupBy("node").agg(F.sum("links").alias("links"))
        node_results = degrees.join(components, "node").selectExpr(
            "node AS vec_id", "struct(links, component) AS own"
        )
        vector_results = node_mapping.drop("key").join(node_results, "vec_id", "left")
        assignments = materialize(
            with_leader(vector_results, "node", "vec_id", F.min("own")).selectExpr(
                "vec_id",
                "weight - 1 + coalesce(leader.links, own.links, 0) AS n_links",
                "coalesce(leader.component, own.component, node) AS component_id",
            )
        )
    all_vectors = (
        vectors.select("vec_id").distinct().join(assignments, "vec_id", "left")
    )
    return all_vectors.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(component_id, vec_id) = vec_id AS kept",
    )


def cosine_upper_bounds(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return upper bounds on the pairwise cosine similarity of the rows of `left` and `right`."""
    (left_codes, left_scales, left_errors), (
        right_codes,
        right_scales,
        right_errors,
    ) = map(_quantise, (left, right))
    # Floating-point matrix products are fast, and exact while the integer sums fit the mantissa.
    dtype = np.float32 if left_codes.shape[1] * 127**2 < 2**24 else np.float64
    bounds = (left_codes.astype(dtype) @ right_codes.astype(dtype).T) * left_scales[
        :, None
    ]
    bounds *= right_scales
    bounds += left_errors[:, None] + _EPSILON
    bounds += (1 + left_errors.max()) * right_errors
    return bounds


def _quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalise and quantise each vector, returning its int8 codes, scale and residual norm."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scales = np.abs(unit_vectors).max(axis=1) / 127
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    return codes, scales, np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)


def _replicate_to_tiles(distinct_vectors: DataFrame, block_rows: int) -> DataFrame:
    """Assign each vector to a block and replicate it to every tile that includes that block."""
    keyed_vectors = distinct_vectors.selectExpr(
        "node",
        "weight",
        "key.embedding",
        "struct(key.label, size(key.embedding) AS size) AS space",
    )
    with_group_size = with_leader(
        keyed_vectors, "space", "node", F.min("node"), how="inner"
    )
    num_blocks = ceil(col("group_size") / block_rows)
    tiles = (
        with_group_size.withColumn("block", pmod(xxhash64("node", "space"), num_blocks))
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .withColumn("tile", sort_array(array("block", "other")))
        .select("space", "tile", "block", "node", "weight", "embedding")
    )
    # Tiles are small but compute-heavy, so AQE must not coalesce the partitions.
    return tiles.repartition(shuffle_partitions(tiles.sparkSession), "space", "tile")


def _make_tile_search(threshold: float) -> Callable[[pa.Table], pa.Table]:
    def search_tile(tile):
        """Return each matched vector's total neighbour weight and component root in this tile."""
        tile = tile.sort_by("node")
        nodes, weights, blocks = (
            tile[name].to_numpy() for name in ("node", "weight", "block")
        )
        values = tile["embedding"].combine_chunks().flatten().to_numpy()
        vectors = values.astype(np.float64).reshape(len(nodes), -1)
        # Scaling by a power of two preserves cosines and avoids overflow or underflow when squaring.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        indices_by_block = [
            np.flatnonzero(blocks == block) for block in tile["tile"][0].as_py()
        ]
        left, right = _find_similar_pairs(vectors, *indices_by_block, threshold)
        degrees = np.zeros(len(nodes), np.int64)
        np.add.at(degrees, left, weights[right])
        np.add.at(degrees, right, weights[left])
        roots = nodes[_connected_components(len(nodes), left, right)]
        return pa.table({"node": nodes, "links": degrees, "root": roots}).filter(
            degrees > 0
        )

    return search_tile


def _find_similar_pairs(
    vectors: np.ndarray, rows: np.ndarray, columns: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique index pairs in `rows` x `columns` that meet the similarity threshold."""
    if not len(rows) or not len(columns):
        return rows[:0], columns[:0]
    is_candidate = cosine_upper_bounds(vectors[rows], vectors[columns]) >= threshold
    row_idx, col_idx = np.nonzero(
        np.triu(is_candidate, 1) if rows[0] == columns[0] else is_candidate
    )
    left, right = rows[row_idx], columns[col_idx]
    norms = np.linalg.norm(vectors, axis=1)
    dot_products = np.empty(len(left))
    batch_size = max((1 << 18) // vectors.shape[1], 1)
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        dot_products[batch] = np.einsum(
            "ij,ij->i", vectors[left[batch]], vectors[right[batch]]
        )
    is_match = dot_products / (norms[left] * norms[right]) >= threshold
    return left[is_match], right[is_match]


def _connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each node's component, by union-find with path compression."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
