"""Batch tokenization that encodes each distinct word only once."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from txnwatch.llm.words import slice_by_bytes

# Tokenizer output is memory-heavy, so limit each call to roughly this many input bytes.
_BYTES_PER_CALL = 1 << 16

_BYTES_PER_RESULT = 1 << 20


class Encoder:
    """Encodes texts with a `tokenizers` JSON definition, without adding special tokens."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words_are_independent = _splits_at_words(json.loads(tokenizer_json))

    def encode(self, texts: pa.Array) -> Iterator[pa.LargeListArray]:
        """Yield each text's uint32 token ids in small batches. Null text gives an empty list."""
        batches = _chunk_texts(texts.fill_null("").cast(pa.string()), _BYTES_PER_RESULT)
        if not self._words_are_independent:
            yield from map(self._encode_each, batches)
            return
        word_batches = [_split_into_words(batch) for batch in batches]
        dict_encoded = pc.dictionary_encode(
            pa.chunked_array([words for words, _ in word_batches], pa.string())
        )
        distinct_word_tokens = self._encode_each(
            dict_encoded[:1].combine_chunks().dictionary
        )
        for words, bounds in word_batches:
            batch_encoded, dict_encoded = (
                dict_encoded[: len(words)],
                dict_encoded[len(words) :],
            )
            word_indices = pa.chunked_array(
                [chunk.indices for chunk in batch_encoded.chunks], pa.int32()
            )
            word_tokens = distinct_word_tokens.take(word_indices.combine_chunks())
            yield pa.LargeListArray.from_arrays(
                word_tokens.offsets.take(bounds), word_tokens.values
            )

    def _encode_each(self, texts: pa.Array) -> pa.LargeListArray:
        ids_type = pa.large_list(pa.uint32())
        id_arrays = [pa.array([], ids_type)]
        for batch in _chunk_texts(texts, _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], ids_type)
            )
        return pa.concat_arrays(id_arrays)


def _chunk_texts(texts: pa.Array, chunk_bytes: int) -> list[pa.Array]:
    return [texts[span] for span in slice_by_bytes(texts, chunk_bytes)]


def _splits_at_words(config: dict) -> bool:
    """Return whether tokens never cross `_split_into_words` splits, as in plain byte-level BPE."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" \n.,")
            for token in config.get("added_tokens", [])
        )
    )


def _split_into_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts, zero-copy, where the byte-level pre-tokenizer is guaranteed to split them too.

    Splits before a space or newline that follows a visible character, and before a period or comma
    that follows an ASCII letter. Returns the words and each text's bounds in the word array.
    """
    offsets = np.frombuffer(
        texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
    )
    buffer = texts.buffers()[2] or pa.py_buffer(b"")
    data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets - offsets[0]] = True

    space_indices = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    prev_byte = data[space_indices - 1]
    lead_byte = data[space_indices - 2]
    # Two-byte UTF-8 characters from U+00C0 onward are never whitespace.
    is_boundary[
        space_indices[
            (prev_byte > 0x20) & (prev_byte < 0x7F)
            | (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
        ]
    ] = True

    punct_indices = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    prev_byte = data[punct_indices - 1] | 0x20
    is_boundary[punct_indices[(prev_byte >= ord("a")) & (prev_byte <= ord("z"))]] = True

    word_offsets = np.flatnonzero(is_boundary).astype(np.int32) + offsets[0]
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), buffer
    )
    return words, np.searchsorted(word_offsets, offsets)
