"""Vectorized 64-bit hashing of words and word n-grams over batches of texts within a task."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in chunks of about this size so that the arrays fit in the CPU cache.
_CHUNK_BYTES = 1 << 18

# The base of the Karp-Rabin polynomial. It is odd, so it has an inverse modulo 2^64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Yield small chunks of rows with their `text` values, replacing nulls with empty strings."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _CHUNK_BYTES):
            chunk = batch[row_slice]
            yield chunk, [text or "" for text in chunk["text"].to_pylist()]


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> list[slice]:
    """Return consecutive slices of about `target_bytes` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_ids = np.cumsum(sizes + 1, dtype=np.int64) // target_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return list(map(slice, starts, [*starts[1:], len(texts)]))


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, each newline-terminated, and their boundary offsets."""
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    return codes.astype(np.intp), np.cumsum([0, *(len(text) + 1 for text in texts)])


def map_code_points(
    codes: np.ndarray, translate: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map each character to a number, calling `translate` once per distinct character."""
    counts = np.bincount(codes)
    distinct_codes = np.flatnonzero(counts)
    lookup_table = np.zeros(len(counts), dtype)
    lookup_table[distinct_codes] = [
        translate(chr(code)) for code in distinct_codes.tolist()
    ]
    return lookup_table[codes]


def hash_words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the case-insensitive hash and start offset of each word (letters, marks and digits)."""
    folded = map_code_points(codes, _fold_case, np.uint64)
    boundaries = np.flatnonzero(np.diff(folded != 0, prepend=False))
    starts = boundaries[::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    sums = np.add.reduceat(folded * _powers(_BASE, len(folded)), starts)
    return mix64(sums * _powers(_INVERSE_BASE, len(folded))[starts]), starts


def word_hashes_per_text(texts: Sequence[str]) -> list[np.ndarray]:
    """Return the word hashes of each text, in order."""
    codes, text_offsets = code_points(texts)
    hashes, starts = hash_words(codes)
    word_offsets = np.searchsorted(starts, text_offsets).tolist()
    return [hashes[start:end] for start, end in zip(word_offsets, word_offsets[1:])]


def rolling_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the Karp-Rabin hash of each `width`-word window, at a cost independent of `width`."""
    if len(word_hashes) < width:
        return word_hashes[:0]
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(word_hashes * _powers(_BASE, len(word_hashes)), out=prefix_sums[1:])
    window_sums = prefix_sums[width:] - prefix_sums[:-width]
    return window_sums * _powers(_INVERSE_BASE, len(window_sums))


def occurrence_numbers(values: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each value."""
    order = np.argsort(values, kind="stable")
    sorted_values = values[order]
    indices = np.arange(len(values))
    is_first = np.ones(len(values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    occurrences = np.empty(len(values), np.uint64)
    occurrences[order] = indices - np.maximum.accumulate(indices * is_first)
    return occurrences


def labelled_by_occurrence(values: np.ndarray) -> np.ndarray:
    """Hash each value with its occurrence number, converting a multiset into a set."""
    return mix64(mix64(values.astype(np.uint64)) + occurrence_numbers(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values bijectively, using the constants of the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _fold_case(character: str) -> int:
    is_word_char = unicodedata.category(character)[0] in "LMN"
    return ord(character.lower()[0]) if is_word_char else 0


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
