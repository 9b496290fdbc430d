"""Detect documents that contain a benchmark item, even if it is partly edited or reordered.

Texts are tokenized into words, ignoring case and punctuation. A seed is an n-gram of `min_match`
words. Documents and items are joined on their seeds, and pairs that share enough of them go through
greedy string tiling, which marks non-overlapping common runs, longest first. A document is
contaminated if the tiles cover `min_coverage` of an item's words or, regardless of item length, if
they form an excerpt: one long run, or enough words across several shorter runs.

The corpus is scanned once and its texts are not shuffled. A fixed-size Bloom filter keeps only the
excerpts that may contain a seed. The benchmark is never broadcast, so it can be any size.

Edge cases:
- Null and empty texts, and texts or items shorter than `min_match` words, match nothing.
- Duplicate rows with the same id count once. Rows with a null id match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    least,
    lit,
    posexplode,
    size,
    when,
)

from txnwatch.llm.tiling import Tile, greedy_tiles
from txnwatch.llm.words import (
    mix64,
    iter_text_chunks,
    rolling_hashes,
    word_hashes_per_text,
)
from txnwatch.operators.salting import salted_join, with_leader
from txnwatch.sources.scratch import IntermediateTables, materialize

# A seed that occurs more often than this in the benchmark is treated as common (boilerplate).
_COMMON_SEED_THRESHOLD = 4

# Floating-point tolerance, so that a product such as 0.7 * 10 does not round up to 8.
_EPSILON = 1e-9


@dataclass(frozen=True)
class TilingConfig:
    """Thresholds for contamination detection.

    An excerpt is one tile of `min_run` words, or `min_total` words in tiles of `min_part` or more.

    The Bloom filter has 2^`filter_bits` bits, at most 2^32. Its size affects only performance; a
    hundred or more bits per benchmark word works well.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    filter_bits: int = 26
    min_run: int = 13
    min_total: int = 20
    min_part: int = 8


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, method: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return one row per matching (document, benchmark item) pair.

    The columns are `doc_id`, `item_id`, `coverage` (the fraction of the item covered) and `tiles`,
    longest first. A tile has zero-based `item_start` and `doc_start` and a `length`, all in words.
    """
    texts = documents.select(col("doc_id").cast("long"), "text").dropna()
    items = benchmark.select(col("item_id").cast("long"), "text").dropna().distinct()
    with IntermediateTables() as scratch:
        items = scratch.materialize(
            items.mapInArrow(
                partial(_tokenize_items, method=method),
                "item_id long, needed long, item_words binary, seeds array<long>",
            )
        )
        seed_filter = items.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(items, method)
        )
        excerpts = scratch.materialize(
            texts.mapInArrow(
                partial(_extract_excerpts, method=method, seed_filter=seed_filter),
                "doc_id long, words binary, places binary, seeds array<long>",
            )
        )
        seed_filter.unpersist()
        pairs = scratch.materialize(_candidate_pairs(excerpts, items, method))
        pairs = salted_join(
            pairs, excerpts.drop("seeds"), "doc_id", spread_by="item_id"
        )
        pairs = salted_join(pairs, items.drop("seeds"), "item_id", spread_by="doc_id")
        matches = pairs.mapInArrow(
            partial(_tile_candidate_pairs, method=method),
            "doc_id long, item_id long, coverage double,"
            " tiles array<struct<item_start long, doc_start long, length long>>",
        )
        return materialize(matches.distinct())


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, method: TilingConfig = TilingConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    contaminated = materialize(
        find_contamination(documents, benchmark, method).select("doc_id").distinct()
    )
    return documents.join(
        contaminated, documents["doc_id"] == contaminated["doc_id"], "anti"
    )


def _candidate_pairs(
    excerpts: DataFrame, items: DataFrame, method: TilingConfig
) -> DataFrame:
    """Return the pairs whose shared seeds could meet the coverage or excerpt threshold.

    A common seed, such as one from a question template, would cause a many-to-many join explosion.
    Common seeds are therefore excluded from the join and assumed to match in all of the item's
    pairs, which loses no matches. If they meet the threshold on their own, they are joined as usual.
    """
    required_words = least("needed", lit(min(method.min_run, method.min_total))).alias(
        "needed"
    )
    seeds = items.select(
        "item_id", required_words, posexplode("seeds").alias("start", "seed")
    )
    seeds = with_leader(seeds, "seed", "item_id", F.min("item_id"))
    is_common = coalesce(col("group_size") > _COMMON_SEED_THRESHOLD, lit(False))
    common_positions = when(
        is_common, expr(f"sequence(start, start + {method.min_match - 1})")
    )
    common_coverage = seeds.groupBy("item_id").agg(
        size(array_distinct(flatten(collect_list(common_positions)))).alias("credit")
    )
    item_seeds = seeds.join(common_coverage, "item_id").filter(
        ~is_common | expr("credit >= needed")
    )
    item_seeds = item_seeds.selectExpr(
        "seed", "item_id", "if(credit < needed, needed - credit, needed) AS uncovered"
    )
    doc_seeds = excerpts.select("doc_id", explode("seeds").alias("seed"))
    shared_seeds = salted_join(doc_seeds, item_seeds, "seed", spread_by="doc_id")
    counts = shared_seeds.groupBy("doc_id", "item_id", "uncovered").count()
    return counts.filter(f"count * {method.min_match} >= uncovered").select(
        "doc_id", "item_id"
    )


def _seed_hashes(words: np.ndarray, method: TilingConfig) -> np.ndarray:
    return mix64(rolling_hashes(words, method.min_match)).view(np.int64)


def _tokenize_items(
    batches: Iterator[pa.RecordBatch], method: TilingConfig
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_text_chunks(batches):
        items = word_hashes_per_text(texts)
        required_words = np.ceil(
            [len(words) * method.min_coverage - _EPSILON for words in items]
        )
        yield pa.record_batch(
            {
                "item_id": rows["item_id"],
                "needed": required_words.astype(np.int64),
                "item_words": [words.tobytes() for words in items],
                "seeds": pa.array(
                    [_seed_hashes(words, method) for words in items],
                    pa.list_(pa.int64()),
                ),
            }
        )


def _build_bloom_filter(items: DataFrame, method: TilingConfig) -> np.ndarray:
    """Build a Bloom filter in which each seed sets two bits, one per 32-bit half of its hash."""
    mask = (1 << method.filter_bits) - 1
    bits = items.select(explode("seeds").alias("seed")).selectExpr(
        f"explode(array(seed & {mask}, shiftright(seed, 32) & {mask})) AS bit"
    )
    cells = bits.groupBy(expr("bit DIV 64").alias("cell"))
    cell_masks = cells.agg(
        expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits")
    ).toArrow()
    bitset = np.zeros(mask // 64 + 1, np.int64)
    bitset[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return bitset


def _probe_bloom_filter(
    seeds: np.ndarray, bitset: np.ndarray, method: TilingConfig
) -> np.ndarray:
    """Return the positions of the seeds that may be in the Bloom filter."""
    positions = np.arange(len(seeds))
    for shift in (0, 32):
        bits = (seeds[positions] >> shift) & ((1 << method.filter_bits) - 1)
        positions = positions[(bitset[bits >> 6] >> (bits & 63)) & 1 == 1]
    return positions


def _extract_excerpts(
    batches: Iterator[pa.RecordBatch], method: TilingConfig, seed_filter: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Extract each document's words covered by a Bloom filter hit. Only these can be in a tile.

    A zero sentinel follows each contiguous span so that no tile crosses a gap.
    """
    for rows, texts in iter_text_chunks(batches):
        records = []
        for doc_id, words in zip(
            rows["doc_id"].to_pylist(), word_hashes_per_text(texts)
        ):
            seeds = _seed_hashes(words, method)
            starts = _probe_bloom_filter(seeds, seed_filter.value, method)
            if not len(starts):
                continue
            covered = np.unique(starts[:, None] + np.arange(method.min_match))
            positions = np.union1d(covered, covered + 1)
            excerpt = np.zeros(len(positions), np.uint64)
            excerpt[np.searchsorted(positions, covered)] = words[covered]
            records.append(
                (
                    doc_id,
                    excerpt.tobytes(),
                    positions.tobytes(),
                    np.unique(seeds[starts]),
                )
            )
        if records:
            yield pa.record_batch(
                dict(zip(("doc_id", "words", "places", "seeds"), zip(*records)))
            )


def _is_excerpt(tiles: list[Tile], method: TilingConfig) -> bool:
    total_length = sum(tile.length for tile in tiles if tile.length >= method.min_part)
    return total_length >= method.min_total or any(
        tile.length >= method.min_run for tile in tiles
    )


def _tile_candidate_pairs(
    batches: Iterator[pa.RecordBatch], method: TilingConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matches = []
        for pair in batch.to_pylist():
            item_words = np.frombuffer(pair["item_words"], np.uint64)
            positions = np.frombuffer(pair["places"], np.int64)
            tiles = greedy_tiles(
                item_words, np.frombuffer(pair["words"], np.uint64), method.min_match
            )
            num_covered = sum(tile.length for tile in tiles)
            if tiles and (num_covered >= pair["needed"] or _is_excerpt(tiles, method)):
                spans = [
                    {
                        "item_start": item_start,
                        "doc_start": int(positions[excerpt_start]),
                        "length": length,
                    }
                    for item_start, excerpt_start, length in tiles
                ]
                matches.append(
                    (
                        pair["doc_id"],
                        pair["item_id"],
                        num_covered / len(item_words),
                        spans,
                    )
                )
        if matches:
            doc_ids, item_ids, coverages, tiles = zip(*matches)
            tile_type = pa.struct(
                dict.fromkeys(("item_start", "doc_start", "length"), pa.int64())
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "item_id": item_ids,
                    "coverage": coverages,
                    "tiles": pa.array(tiles, pa.list_(tile_type)),
                }
            )
