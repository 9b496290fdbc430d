from __future__ import annotations

from collections import Counter
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tests.support import ids_of, rows_of
from txnwatch.llm import linking, overlaps
from txnwatch.llm.alignment import banded_edit_distance
from txnwatch.llm.near_duplicates import (
    OrderMinHash,
    drop_near_duplicates,
    find_duplicate_clusters,
    order_sketch,
)
from txnwatch.llm.words import rolling_hashes, word_hashes_per_text

sequences = st.lists(st.integers(0, 3), max_size=40)


def classes_of(spark, rows) -> dict[int, int]:
    return dict(
        rows_of(
            find_duplicate_clusters(corpus.documents(spark, rows)), "doc_id", "class_id"
        )
    )


def sketch_of(words: list[str]) -> np.ndarray:
    return order_sketch(
        rolling_hashes(word_hashes_per_text([" ".join(words)])[0], 5), OrderMinHash()
    )


def is_similar_brute_force(left: list[str], right: list[str]) -> bool:
    left, right = (list(zip(*(words[i:] for i in range(5)))) for words in (left, right))
    max_length = max(len(left), len(right))
    return (
        bool(set(left) & set(right))
        and 5 * corpus.edit_distance(left, right) <= max_length
    )


@settings(max_examples=1500, deadline=None)
@given(sequences, sequences, st.integers(0, 40))
def test_banded_distance_is_exact_within_band_and_never_underestimates(
    left, right, band
):
    exact = corpus.edit_distance(left, right)
    actual = banded_edit_distance(left, right, band)
    assert actual == exact if exact <= band else actual >= exact


@settings(deadline=None)
@given(st.lists(st.text("abAÉé7ß中 \n.’\u00a0😀", max_size=12), max_size=6))
def test_word_hashes_match_iff_words_are_equal_ignoring_case(texts):
    pairs = {
        pair
        for text, hashes in zip(texts, word_hashes_per_text(texts), strict=True)
        for pair in zip(corpus.tokenize(text), hashes.tolist(), strict=True)
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({value for _, value in pairs})
    )


def test_sketch_is_sensitive_to_order_and_repetition():
    parts = [corpus.random_words(seed, 100) for seed in range(8)]
    words = sum(parts, [])
    reordered = sum(reversed(parts), [])

    def sketch_similarity(other: list[str]) -> float:
        return (sketch_of(words) == sketch_of(other)).mean()

    assert sketch_similarity(corpus.apply_random_edits(words, 7, seed=1)) > 0.5
    assert sketch_similarity(reordered) < 0.1
    assert sketch_similarity(words * 3) < 0.1


def test_pairs_at_similarity_threshold_become_candidates():
    for seed in range(300):
        words = corpus.random_words(seed, 104)
        edited = [f"{word}x" if i % 25 == 10 else word for i, word in enumerate(words)]
        assert (sketch_of(words) == sketch_of(edited)).any()


def test_clusters_match_brute_force_alignment(spark, monkeypatch):
    monkeypatch.setattr(linking, "TILE_MEMBERS", 4)
    texts = []
    for group_id, size in enumerate((60, 12, 6, 2, 2, 1, 1)):
        start = len(texts)
        texts.append(corpus.random_words(group_id, 60))
        for i in range(1, size):
            parent = texts[start + i // 3]
            texts.append(corpus.apply_random_edits(parent, 1 + i % 4, seed=len(texts)))
    pairs = combinations(range(len(texts)), 2)
    edges = [(a, b) for a, b in pairs if is_similar_brute_force(texts[a], texts[b])]
    # Negate the ids so each group's minimum id is its last edited copy, a poor representative.
    expected = corpus.connected_components(
        (-n for n in range(len(texts))), ((-a, -b) for a, b in edges)
    )
    assert 10 < len(set(expected.values())) < len(texts) - 20
    assert (
        classes_of(spark, ((-n, " ".join(words)) for n, words in enumerate(texts)))
        == expected
    )


def test_threshold_is_inclusive_and_swapped_halves_are_not_duplicates(spark):
    words = corpus.random_words(1, 54)
    other = corpus.random_words(2, 54)
    long_doc = corpus.random_words(3, 400)
    texts = [
        words,
        words[:44],
        other,
        other[:43],
        long_doc,
        long_doc[200:] + long_doc[:200],
    ]
    actual = classes_of(spark, enumerate(map(" ".join, texts)))
    assert actual == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 5}


def test_connects_large_cluster_with_few_comparisons(spark):
    members = spark.range(3_000).selectExpr(
        "0L AS bucket", "id AS node", "id % 7 AS sketch"
    )
    pair_counts = []

    def verify(pairs):
        pair_counts.append(pairs.count())
        return pairs

    contents = members.selectExpr("node", "'' AS content")
    groups = linking.verified_groups(members, contents, lambda a, b: a + b >= 0, verify)
    assert rows_of(groups.groupBy("component").count()) == [(0, 3_000)]
    assert sum(pair_counts) <= 2 * 3_000


def test_prunes_pairs_between_large_clusters_just_below_threshold(spark):
    members = spark.range(600).selectExpr(
        "0L AS bucket", "id AS node", "id % 2 AS sketch"
    )
    pair_counts = []

    def verify(pairs):
        pair_counts.append(pairs.count())
        return pairs.filter("low_content = high_content")

    contents = members.selectExpr("node", "array(7, 7, 8, int(sketch)) AS content")
    prefilter = partial(overlaps.overlapping_pairs, share=0.8)
    groups = linking.verified_groups(
        members, contents, lambda a, b: a + b >= 0, verify, prefilter
    )
    assert sorted(rows_of(groups.groupBy("component").count())) == [(0, 300), (1, 300)]
    assert sum(pair_counts) <= 2 * 600


def test_tiled_overlaps_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(overlaps, "BLOCK_MEMBERS", 7)
    rng = np.random.default_rng(0)
    rows = [
        (n % 2, n, n % 3 * (n % 5), rng.integers(4, size=8 + n % 3)) for n in range(120)
    ]
    expected = [
        (a[1], b[1])
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and a[2] != b[2]
        if 5 * (Counter(a[3]) & Counter(b[3])).total() >= 4 * max(len(a[3]), len(b[3]))
    ]
    id_fields = dict.fromkeys(("arena", "node", "component"), pa.int64())
    members = corpus.table(spark, rows, **id_fields, content=pa.list_(pa.int64()))
    assert sorted(rows_of(overlaps.overlapping_pairs(members, 0.8))) == expected != []


def test_handles_edge_case_rows(spark):
    long_doc = corpus.random_words(5, 120_000)
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, "?!"),
            (4, "?!"),
            (5, "..."),
            (6, "One two"),
            (7, "one, TWO."),
        ],
        *[(8, "one three"), (8, "one three"), (None, "One two")],
        *[
            (9, " ".join(long_doc)),
            (10, " ".join(corpus.apply_random_edits(long_doc, 50, seed=1))),
        ],
        *[
            (11, "la " * 5_000),
            (12, "la " * 4_500),
            (13, "la " * 100),
            (12, "la " * 4_500),
        ],
    ]
    expected = {
        1: 1,
        2: 1,
        3: 3,
        4: 3,
        5: 5,
        6: 6,
        7: 6,
        8: 8,
        9: 9,
        10: 9,
        11: 11,
        12: 11,
        13: 13,
    }
    assert classes_of(spark, rows) == expected
    deduped_df = drop_near_duplicates(
        corpus.with_clashing_columns(corpus.documents(spark, rows))
    )
    assert ids_of(deduped_df, "doc_id") == sorted(set(expected.values()))
    corpus.assert_clashing_columns_kept(deduped_df)


def test_handles_empty_input(spark):
    assert classes_of(spark, []) == {}
