from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import corpus
from tests.support import rows_of
from txnwatch.llm.packing import (
    pack_chunks,
    build_sequences,
    shortest_pack_first,
    tokenize_documents,
)
from txnwatch.llm.queries import packed_documents
from txnwatch.llm.tokens import Encoder

FRAGMENTS = [
    *" \n\t.,'’aZé×7\u00a0\u2003\x85\x1c中😀",
    "  ",
    "\n\n",
    "'s",
    "the",
    "<|endoftext|>",
]


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def encoders(name: str = "byte_bpe_50k.json") -> tuple[Tokenizer, Encoder]:
    tokenizer_json = Path(tokenizer_file(name)).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json)


def encode_document(text: str | None) -> list[int]:
    return [*encoders()[0].encode(text or "", add_special_tokens=False).ids, 0]


def reference_bin_fills(lengths: list[int], max_length: int) -> list[int]:
    fills = []
    for length in sorted(lengths, reverse=True):
        fills.sort()
        if fills and fills[0] + length <= max_length:
            fills[0] += length
        else:
            fills.append(length)
    return sorted(fills)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
)
def test_encoding_by_distinct_words_matches_reference_tokenizer(name, texts):
    tokenizer, encoder = encoders(name)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    batches = encoder.encode(pa.array(["skipped", *texts])[1:])
    with patch("txnwatch.llm.tokens._BYTES_PER_RESULT", 8):
        assert [ids for batch in batches for ids in batch.to_pylist()] == expected


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 16), max_size=80))
def test_packing_plan_matches_reference_shortest_pack_first(lengths):
    packs = list(Counter(shortest_pack_first(Counter(lengths), 16)).elements())
    assert sorted(length for pattern in packs for length in pattern) == sorted(lengths)
    assert sorted(map(sum, packs)) == reference_bin_fills(lengths, 16)


def test_packing_plan_size_is_bounded_regardless_of_chunk_count():
    histogram = {length: 10**12 // length for length in range(1, 1025)}
    assert len(shortest_pack_first(histogram, 1024)) <= 2 * 1024
    with pytest.raises(ValueError, match="1024"):
        shortest_pack_first({1025: 1}, 1024)


def test_query_packs_every_token_once_with_little_padding(
    spark, typical_source, thin_slices
):
    docs = rows_of(
        pq.read_table(f"{typical_source}/documents.parquet"), "doc_id", "text"
    )
    token_ids = {
        doc_id: np.array(encode_document(text), "<u4") for doc_id, text in docs
    }
    chunks = packed_documents(spark, typical_source).collect()
    consumed, seq_lengths = Counter(), Counter()
    for chunk in sorted(chunks):
        assert (chunk.start, chunk.doc_tokens) == (
            consumed[chunk.doc_id],
            len(token_ids[chunk.doc_id]),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.doc_id][chunk.start :][: chunk.length]
        )
        consumed[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == seq_lengths[chunk.sequence_id]
        seq_lengths[chunk.sequence_id] += chunk.length
    assert consumed == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) == 1024
    )
    assert seq_lengths.total() > 0.99 * 1024 * len(seq_lengths)


def test_edge_case_rows_round_trip_through_packed_sequences(spark, thin_slices):
    rows = [
        (1, None),
        (2, ""),
        (3, corpus.text(1, 30_000)),
        (None, "no id"),
        *[(4, "a b")] * 40,
    ]
    df = corpus.with_clashing_columns(corpus.documents(spark, rows))
    chunks_df = corpus.with_clashing_columns(
        tokenize_documents(df, tokenizer_file(), 0, max_length=64)
    )
    packed_df = pack_chunks(chunks_df, max_length=64)
    corpus.assert_clashing_columns_kept(packed_df)
    doc_chunks = defaultdict(list)
    for sequence in build_sequences(packed_df, pad_id=7, max_length=64).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        num_tokens = sum(chunk.length for chunk in sequence.pieces)
        assert ids[num_tokens:] == [7] * (64 - num_tokens)
        for chunk in sequence.pieces:
            doc_chunks[chunk.doc_id].append(
                (chunk.start, ids[chunk.offset :][: chunk.length])
            )
    actual = {
        doc_id: [n for _, ids in sorted(chunks) for n in ids]
        for doc_id, chunks in doc_chunks.items()
    }
    assert actual == {
        row[0]: encode_document(row[1]) * count for row, count in Counter(rows).items()
    }


def test_handles_empty_input(spark):
    assert pack_chunks(
        tokenize_documents(corpus.documents(spark, []), tokenizer_file(), 0)
    ).isEmpty()
