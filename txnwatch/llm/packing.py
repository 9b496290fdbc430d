"""Pack tokenized documents into training sequences to reduce padding.

Documents are split into chunks that fit in a sequence. The packing plan uses the
shortest-pack-first algorithm from Krell et al., "Efficient Sequence Packing without
Cross-contamination" (2021). It needs only the histogram of chunk lengths, so its size is
independent of corpus size. The n-th chunk of each length fills the n-th slot for that length.

Edge cases: null text is treated as empty, and an empty document yields only its end token.
Duplicate rows and rows with a null id are packed as usual. An empty corpus yields no chunks.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    least,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from txnwatch.llm.tokens import Encoder
from txnwatch.operators.slices import SlicedWindows
from txnwatch.sources.scratch import materialize

SEQUENCE_LENGTH = 1024

# The lengths of the chunks in one sequence, in order.
Pattern = tuple[int, ...]


def tokenize_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_length: int = SEQUENCE_LENGTH,
    frugal: bool = False,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split into chunks of up to `max_length` tokens.

    Returns `doc_id`, `start` (the chunk's token offset in the document), `length`, `doc_tokens` and
    `ids` (encoded as little-endian uint32). Only the driver needs access to `tokenizer_file`.
    With `frugal`, workers release unused Arrow memory after each batch, at some cost in speed.
    """
    sc = documents.sparkSession.sparkContext
    definition = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    return documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        partial(_tokenize_batches, definition, end_id, max_length, frugal),
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_chunks(chunks: DataFrame, max_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` in it, both zero-based and without gaps.

    `chunks` must have `doc_id`, `start` and `length`, and is evaluated once. Other columns are kept.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    histogram = chunks.groupBy(least("length", lit(max_length + 1))).count()
    placements = _build_placement_table(
        shortest_pack_first(dict(histogram.collect()), max_length)
    )
    keyed = chunks.select(
        "length",
        xxhash64("doc_id").alias("draw"),
        "start",
        struct(chunks["*"]).alias("piece"),
    )
    ranked = SlicedWindows(keyed, "length", ["draw", "start"]).with_running_sums(
        keyed, rank=lit(1)
    )
    # The plan is small enough to broadcast: each length adds at most two patterns, each with fewer
    # than sqrt(2 * max_length) distinct lengths.
    plan = broadcast(chunks.sparkSession.createDataFrame(placements))
    assigned = ranked.join(plan, "length").filter(
        "rank BETWEEN first_rank AND last_rank"
    )
    return assigned.selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) DIV repeats AS sequence_id",
        "first_offset + (rank - first_rank) % repeats * length AS offset",
    )


def build_sequences(
    packed: DataFrame, pad_id: int, max_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Build one row per `sequence_id` with padded token `ids` and chunk positions in `pieces`."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id",
        rpad(token_ids, 4 * max_length, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        transform("parts", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )


def shortest_pack_first(
    histogram: Mapping[int, int], max_length: int
) -> dict[Pattern, int]:
    """Return the number of sequences per packing pattern, given a histogram of chunk lengths.

    Lengths are assigned in descending order to the packs with the most remaining capacity. Packs
    with the same pattern are extended in a single step, up to the number of remaining chunks.
    """
    if not all(1 <= length <= max_length for length in histogram):
        raise ValueError(f"pieces must have from 1 to {max_length} tokens")
    by_capacity: dict[int, Counter[Pattern]] = defaultdict(Counter)
    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining and (capacity := max(by_capacity, default=0)) >= length:
            pattern, num_packs = by_capacity[capacity].popitem()
            num_extended = min(num_packs, remaining)
            by_capacity[capacity - length][(*pattern, length)] += num_extended
            remaining -= num_extended
            if num_packs > num_extended:
                by_capacity[capacity][pattern] = num_packs - num_extended
            elif not by_capacity[capacity]:
                del by_capacity[capacity]
        # Put chunks that fit no existing pack into new packs, as many per pack as will fit.
        num_full, remainder = divmod(remaining, max_length // length)
        for repeats, num_packs in ((max_length // length, num_full), (remainder, 1)):
            if repeats and num_packs:
                by_capacity[max_length - repeats * length][
                    (length,) * repeats
                ] += num_packs
    return {
        pattern: num_packs
        for counts in by_capacity.values()
        for pattern, num_packs in counts.items()
    }


def _build_placement_table(plan: Mapping[Pattern, int]) -> pa.Table:
    """Build a table with the range of 1-based chunk ranks for each length in each pattern."""
    columns = (
        "length",
        "repeats",
        "first_rank",
        "last_rank",
        "first_sequence",
        "first_offset",
    )
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern, num_packs in sorted(plan.items(), reverse=True):
        offset = 0
        for length, repeats in Counter(pattern).items():
            first_rank = assigned_counts[length] + 1
            assigned_counts[length] += repeats * num_packs
            rows.append(
                (
                    length,
                    repeats,
                    first_rank,
                    assigned_counts[length],
                    sequence_id,
                    offset,
                )
            )
            offset += repeats * length
        sequence_id += num_packs
    return pa.table(
        dict(zip(columns, np.array(rows, np.int64).reshape(-1, len(columns)).T))
    )


def _tokenize_batches(
    definition: Broadcast,
    end_id: int,
    max_length: int,
    frugal: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism because Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = Encoder(definition.value)
    for batch in batches:
        doc_ids = batch["doc_id"]
        for encoded in encoder.encode(batch["text"]):
            yield _split_into_chunks(
                doc_ids[: len(encoded)], encoded, end_id, max_length
            )
            doc_ids = doc_ids[len(encoded) :]
        if frugal:
            pa.default_memory_pool().release_unused()


def _split_into_chunks(
    doc_ids: pa.Array, encoded: pa.Array, end_id: int, max_length: int
) -> pa.RecordBatch:
    offsets = encoded.offsets.to_numpy()
    token_ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
        "<u4", copy=False
    )
    token_counts = np.diff(offsets) + 1
    chunk_counts = -(-token_counts // max_length)
    doc_indices = np.repeat(np.arange(len(token_counts)), chunk_counts)
    starts = (
        np.arange(len(doc_indices))
        - (np.cumsum(chunk_counts) - chunk_counts)[doc_indices]
    ) * max_length
    lengths = np.minimum(token_counts[doc_indices] - starts, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": token_counts[doc_indices],
            "ids": [
                chunk.tobytes()
                for chunk in np.split(token_ids, np.cumsum(lengths)[:-1])
            ],
        }
    )
