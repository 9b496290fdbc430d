"""Detect near-duplicate documents with Order MinHash and verify them with banded alignment.

Each text is represented as a sequence of five-word shingles, ignoring case and punctuation.
The similarity of two texts is 1 - d / n, where d is the edit distance between their sequences and
n is the longer length. Unlike set overlap, this is sensitive to repeated and reordered passages.

The sketch follows Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). Each
shingle is labeled with its occurrence number. For each hash function, the shingles with the lowest
hashes form a tuple in text order, and texts that match on any tuple become candidates. With the
defaults, the false negative rate is about 1 in 30,000 for texts of 100+ words at the threshold.

Edge cases:
- A text shorter than one shingle matches only texts with the same words.
- A text with no words matches only identical texts. Null text is treated as empty.
- Rows with the same id are one document. If their texts differ, the lowest text hash is used.
- Rows with a null id are dropped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, col, greatest, min_by

from txnwatch.llm.alignment import banded_edit_distance
from txnwatch.llm.linking import verified_groups
from txnwatch.llm.overlaps import overlapping_pairs
from txnwatch.llm.tables import deduplicate_by_id, text_version
from txnwatch.llm.words import (
    labelled_by_occurrence,
    mix64,
    iter_text_chunks,
    rolling_hashes,
    word_hashes_per_text,
)
from txnwatch.operators.salting import with_leader
from txnwatch.sources.scratch import IntermediateTables, materialize

# Size of the parity sketch in 64-bit words. Each bit is a shingle count modulo 2.
_PARITY_WORDS = 16

# Floating-point tolerance, so that a product such as (1 - 0.8) * 10 is not truncated to 1.
_EPSILON = 1e-9


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity and sketch settings. A sketch has `tuples` tuples of `tuple_size` shingles."""

    threshold: float = 0.8
    shingle_words: int = 5
    tuples: int = 48
    tuple_size: int = 4


def find_duplicate_clusters(
    documents: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Cluster near duplicates and return (`doc_id`, `class_id`, `kept`) for each document.

    `class_id` is the cluster's minimum id, and only that document is `kept`. Clustering is
    transitive, so two documents can share a cluster without being similar to each other.
    """
    texts = documents.select(col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    texts = texts.withColumn("version", text_version())
    with IntermediateTables() as scratch:
        sketches = scratch.materialize(
            texts.mapInArrow(
                partial(_sketch_batches, method=method),
                "doc_id long, version int, digest binary, buckets array<long>",
            )
        )
        digests = sketches.groupBy("doc_id").agg(
            min_by("digest", "version").alias("digest")
        )
        digest_groups = with_leader(digests, "digest", "doc_id", F.min("doc_id"))
        canonical_ids = scratch.materialize(
            digest_groups.selectExpr("doc_id", "coalesce(leader, doc_id) AS node")
        )
        unique_docs = sketches.join(canonical_ids.filter("doc_id = node"), "doc_id")
        unique_docs = unique_docs.groupBy("doc_id").agg(
            min_by("buckets", "version").alias("buckets")
        )
        node_buckets = unique_docs.selectExpr(
            "doc_id AS node", "explode(buckets) AS bucket"
        )
        members = scratch.materialize(
            with_leader(node_buckets, "bucket", "node", F.min("node"), "inner").select(
                "node", "bucket"
            )
        )
        candidates = (
            members.selectExpr("node AS doc_id").distinct().hint("shuffle_hash")
        )
        contents = texts.join(candidates, "doc_id").mapInArrow(
            partial(_contents, method=method),
            "node long, version int, sketch struct<shingles long, parity array<long>>,"
            " content array<int>",
        )
        contents = scratch.materialize(deduplicate_by_id(contents, "node", "version"))
        components = verified_groups(
            scratch.materialize(
                members.join(contents.select("node", "sketch"), "node")
            ),
            contents,
            partial(_is_candidate_pair, method=method),
            lambda pairs: pairs.mapInArrow(
                partial(_verify_pairs, method=method), "low long, high long"
            ),
            partial(overlapping_pairs, share=method.threshold),
        )
        return materialize(_propagate_cluster_ids(canonical_ids, components))


def drop_near_duplicates(
    documents: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep one document per near-duplicate cluster, preserving all columns."""
    retained_ids = (
        find_duplicate_clusters(documents, method).filter("kept").select("doc_id")
    )
    deduplicated = deduplicate_by_id(
        documents.join(retained_ids, "doc_id", "semi"), "doc_id", text_version()
    )
    return deduplicated.to(documents.schema.toNullable())


def order_sketch(shingles: np.ndarray, method: OrderMinHash) -> np.ndarray:
    """Return one hash per tuple of lowest-ranked, occurrence-labeled shingles in text order."""
    labeled = labelled_by_occurrence(shingles)
    tuple_size = min(method.tuple_size, len(labeled))
    seeds = mix64(np.arange(1, method.tuples + 1, dtype=np.uint64))
    keys = labeled.astype(np.uint32)
    multipliers = seeds.astype(np.uint32) | 1
    positions = np.empty((method.tuples, tuple_size), np.intp)
    chunk_size = max((1 << 20) // len(keys), 1)
    for start in range(0, method.tuples, chunk_size):
        ranks = multipliers[start : start + chunk_size, None] * keys
        row_indices = np.arange(len(ranks))
        for i in range(tuple_size):
            positions[start : start + chunk_size, i] = min_indices = ranks.argmin(
                axis=1
            )
            ranks[row_indices, min_indices] = np.iinfo(np.uint32).max
    positions.sort(axis=1)
    weights = mix64(np.arange(tuple_size, dtype=np.uint64) + seeds[0]) | 1
    return labeled[positions] @ weights + seeds


def are_similar(first: np.ndarray, second: np.ndarray, threshold: float) -> bool:
    """Check whether two shingle sequences meet the threshold, widening the band only as needed."""
    max_length = max(len(first), len(second))
    max_distance = int((1 - threshold) * max_length + _EPSILON)
    intersection = np.intersect1d(
        *map(labelled_by_occurrence, (first, second)), assume_unique=True
    )
    band = max_length - len(intersection)
    if band > max_distance:
        return False
    sequences = first.tolist(), second.tolist()
    while banded_edit_distance(*sequences, band) > max_distance:
        if band == max_distance:
            return False
        band = min(4 * band + 16, max_distance)
    return True


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], method: OrderMinHash
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_text_chunks(batches):
        digests, buckets = [], []
        for text, word_hashes in zip(texts, word_hashes_per_text(texts)):
            dedup_key = word_hashes.tobytes() or text.encode()
            digests.append(hashlib.blake2b(dedup_key, digest_size=16).digest())
            shingles = rolling_hashes(word_hashes, method.shingle_words)
            sketch = order_sketch(shingles, method) if len(shingles) else shingles
            buckets.append(sketch.view(np.int64))
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "version": rows["version"],
                "digest": digests,
                "buckets": pa.array(buckets, pa.list_(pa.int64())),
            }
        )


def _contents(
    batches: Iterator[pa.RecordBatch], method: OrderMinHash
) -> Iterator[pa.RecordBatch]:
    """Compute the 32-bit shingle hashes and parity sketch needed to verify each candidate."""
    num_bits = 64 * _PARITY_WORDS
    sketch_type = pa.struct({"shingles": pa.int64(), "parity": pa.list_(pa.int64())})
    for rows, texts in iter_text_chunks(batches):
        contents, sketches = [], []
        for word_hashes in word_hashes_per_text(texts):
            shingles = mix64(rolling_hashes(word_hashes, method.shingle_words)).astype(
                np.int32
            )
            bit_indices = (labelled_by_occurrence(shingles) % num_bits).astype(int)
            parity = np.packbits(np.bincount(bit_indices, minlength=num_bits) % 2).view(
                np.int64
            )
            contents.append(shingles)
            sketches.append({"shingles": len(shingles), "parity": parity})
        yield pa.record_batch(
            {
                "node": rows["doc_id"],
                "version": rows["version"],
                "sketch": pa.array(sketches, sketch_type),
                "content": contents,
            }
        )


def _is_candidate_pair(first: Column, second: Column, method: OrderMinHash) -> Column:
    """Check whether a pair could meet the threshold, using a lower bound on edit distance.

    There are no false negatives, since each differing parity bit implies an unshared shingle.
    """
    hamming_distance = sum(
        bit_count(first.parity[i].bitwiseXOR(second.parity[i]))
        for i in range(_PARITY_WORDS)
    )
    length_diff = F.abs(first.shingles - second.shingles)
    min_distance = (greatest(hamming_distance, length_diff) + length_diff) / 2
    max_length = greatest(first.shingles, second.shingles)
    return min_distance <= (1 - method.threshold) * max_length + _EPSILON


def _verify_pairs(
    batches: Iterator[pa.RecordBatch], method: OrderMinHash
) -> Iterator[pa.RecordBatch]:
    for pairs in batches:
        is_similar = [
            are_similar(
                *(content.values.to_numpy() for content in pair), method.threshold
            )
            for pair in zip(pairs["low_content"], pairs["high_content"])
        ]
        yield pairs.select(["low", "high"]).filter(pa.array(is_similar, pa.bool_()))


def _propagate_cluster_ids(
    canonical_ids: DataFrame, components: DataFrame
) -> DataFrame:
    """Propagate each canonical document's cluster id to its exact duplicates."""
    labeled = canonical_ids.join(
        components.selectExpr("node AS doc_id", "component"), "doc_id", "left"
    )
    propagated = with_leader(labeled, "node", "doc_id", F.min("component"))
    cluster_id = coalesce("leader", "component", "node")
    return propagated.select(
        "doc_id",
        cluster_id.alias("class_id"),
        (col("doc_id") == cluster_id).alias("kept"),
    )
