"""Split texts into passages and extract language-agnostic features for each passage."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from txnwatch.llm.words import (
    code_points,
    hash_words,
    mix64,
    occurrence_numbers,
    map_code_points,
    rolling_hashes,
)

_LETTER, _CAPITAL, _DIGIT, _SPACE, _LINE_BREAK, _STOP, _PAUSE, _PUNCTUATION, _OTHER = (
    range(9)
)
_NUM_CHAR_CLASSES = _OTHER + 1

# Words are bucketed by length, measured to the start of the next word and capped at this value.
_MAX_WORD_LENGTH = 14

NUM_FEATURES = _NUM_CHAR_CLASSES**2 + _MAX_WORD_LENGTH + 4


class Passages(NamedTuple):
    """Passage features in text order, passage counts per text, and start offsets in each text."""

    features: np.ndarray
    counts: np.ndarray
    starts: np.ndarray


def extract_passage_features(texts: Sequence[str], passage_words: int) -> Passages:
    """Split each text evenly into passages of at most `passage_words` words and featurize them.

    The features are character-class transition frequencies, the word length distribution,
    repetition rates within the passage and against the preceding text, and the passage length.
    A text with no words yields one passage.
    """
    codepoints, text_bounds = code_points(texts)
    word_hashes, word_starts = hash_words(codepoints)
    word_bounds = np.searchsorted(word_starts, text_bounds)
    words_per_text = np.diff(word_bounds)
    passage_counts = np.maximum(-(-words_per_text // passage_words), 1)

    text_ids = np.repeat(np.arange(len(texts)), passage_counts)
    index_in_text = (
        np.arange(len(text_ids))
        - (np.cumsum(passage_counts) - passage_counts)[text_ids]
    )
    first_word = (
        word_bounds[text_ids]
        + index_in_text * words_per_text[text_ids] // passage_counts[text_ids]
    )
    starts = text_bounds[text_ids]
    starts[index_in_text > 0] = word_starts[first_word[index_in_text > 0]]
    word_counts = np.diff(first_word, append=len(word_hashes))

    char_classes = map_code_points(codepoints, _classify_char, np.uint8)
    transitions = np.roll(char_classes, 1) * _NUM_CHAR_CLASSES + char_classes
    passage_ids = np.repeat(np.arange(len(starts)), word_counts)
    text_ends = text_bounds[text_ids + 1][passage_ids]
    word_ends = np.minimum(np.append(word_starts, len(codepoints))[1:], text_ends)
    length_buckets = np.minimum(word_ends - word_starts, _MAX_WORD_LENGTH) - 1
    repeat_flags = _repetition_flags(word_hashes, passage_ids, text_ids[passage_ids])
    proportions = [
        _class_proportions(
            transitions, np.diff(starts, append=len(codepoints)), _NUM_CHAR_CLASSES**2
        ),
        _class_proportions(length_buckets, word_counts, _MAX_WORD_LENGTH),
        *(
            _class_proportions(is_repeat, word_counts, 2)[:, 1:]
            for is_repeat in repeat_flags
        ),
        word_counts[:, None] / passage_words,
    ]
    return Passages(
        np.sqrt(np.hstack(proportions)), passage_counts, starts - text_bounds[text_ids]
    )


def _repetition_flags(
    word_hashes: np.ndarray, passage_ids: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Flag repeats of the previous word, of a word in the passage, and of a trigram in the text."""
    text_scoped_hashes = mix64(word_hashes + text_ids.astype(np.uint64))
    flags = np.zeros((3, len(word_hashes)), bool)
    flags[0, 1:] = text_scoped_hashes[1:] == text_scoped_hashes[:-1]
    flags[1] = occurrence_numbers(word_hashes + passage_ids.astype(np.uint64))
    flags[2, 2:] = occurrence_numbers(rolling_hashes(text_scoped_hashes, 3))
    return flags


def _class_proportions(
    values: np.ndarray, group_sizes: np.ndarray, num_classes: int
) -> np.ndarray:
    """Return the class proportions for each consecutive group of `values`."""
    flat_indices = (
        np.repeat(np.arange(len(group_sizes)) * num_classes, group_sizes) + values
    )
    counts = np.bincount(
        flat_indices, minlength=len(group_sizes) * num_classes
    ).reshape(-1, num_classes)
    return counts / np.maximum(group_sizes, 1)[:, None]


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _LETTER
    if character.isspace():
        return _LINE_BREAK if character == "\n" else _SPACE
    if category[0] == "P":
        return (
            _STOP
            if character in ".?。"
            else _PAUSE if character in ",;:、，" else _PUNCTUATION
        )
    return _DIGIT if category[0] == "N" else _OTHER
