from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tests.support import rows_of
from txnwatch.llm.decontamination import TilingConfig, find_contamination, decontaminate
from txnwatch.llm.tiling import greedy_tiles
from txnwatch.llm.words import mix64

sequences = st.lists(st.integers(1, 3), max_size=30)


def benchmark(spark, rows):
    return corpus.documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def brute_force_tiles(
    pattern: list, text: list, min_match: int
) -> list[tuple[int, int, int]]:
    pattern, text, tiles = [*pattern, object()], [*text, object()], []

    def match_length(i: int, j: int) -> int:
        return next(n for n in range(len(pattern)) if pattern[i + n] != text[j + n])

    while True:
        starts = ((i, j) for i in range(len(pattern)) for j in range(len(text)))
        i, j = max(starts, key=lambda start: match_length(*start))
        if (length := match_length(i, j)) < min_match:
            return tiles
        tiles.append((i, j, length))
        pattern[i : i + length], text[j : j + length] = [object()] * length, [
            object()
        ] * length


@settings(max_examples=400, deadline=None)
@given(sequences, sequences, st.integers(1, 5))
def test_greedy_tiling_matches_brute_force(pattern, text, min_match):
    hashed = (mix64(np.array(tokens, np.uint64)) for tokens in (pattern, text))
    assert greedy_tiles(*hashed, min_match) == brute_force_tiles(
        pattern, text, min_match
    )


@pytest.mark.parametrize("filter_bits", [26, 6])
def test_find_contamination_matches_all_pairs_tiling(spark, filter_bits):
    rng = random.Random(0)
    boilerplate = corpus.random_words(99, 9)
    items = [
        boilerplate * (n % 2) + corpus.random_words(n, rng.randint(5, 30))
        for n in range(14)
    ]
    texts = []
    for i in range(70):
        item = corpus.apply_random_edits(rng.choice(items), i % 5, i)
        chunks = [item[start : start + 7] for start in range(0, len(item), 7)]
        chunks = [
            *rng.sample(chunks, rng.randint(1, len(chunks))),
            corpus.random_words(100 + i, 12),
        ]
        rng.shuffle(chunks)
        texts.append(sum(chunks, boilerplate * (i % 3 == 0)))
    expected = {}
    for doc_id, words in enumerate(texts):
        for item_id, item in enumerate(items):
            tiles = brute_force_tiles(item, words, 4)
            lengths = [tile[2] for tile in tiles]
            is_excerpt = (
                max(lengths, default=0) >= 13 or sum(n for n in lengths if n >= 8) >= 20
            )
            if (coverage := sum(lengths) / len(item)) >= 0.5 or is_excerpt:
                expected[doc_id, item_id] = coverage, tiles
    assert 20 < len({doc_id for doc_id, _ in expected}) < 60

    matches_df = find_contamination(
        corpus.documents(spark, enumerate(map(" ".join, texts))),
        benchmark(spark, enumerate(map(" ".join, items))),
        TilingConfig(filter_bits=filter_bits),
    )
    assert expected == {
        (row.doc_id, row.item_id): (row.coverage, list(map(tuple, row.tiles)))
        for row in matches_df.collect()
    }


def test_detects_excerpts_regardless_of_item_length(spark):
    boilerplate = corpus.random_words(99, 12)
    items = [boilerplate + corpus.random_words(n, 238) for n in range(6)]
    contaminated_spans = [[(50, 100)], [(50, 13)], [(0, 13)], [(200, 12), (50, 8)]]
    clean_spans = [
        [(50, 12)],
        [(0, 12)],
        [(200, 11), (50, 8)],
        [(50, 7), (100, 7), (150, 7)],
    ]
    texts = [
        " aside ".join(
            " ".join(items[0][start : start + length]) for start, length in spans
        )
        for spans in contaminated_spans + clean_spans
    ]
    matches_df = find_contamination(
        corpus.documents(spark, enumerate(texts)),
        benchmark(spark, enumerate(map(" ".join, items))),
    )
    expected = [
        (n, 0, num_words / 250) for n, num_words in enumerate((100, 13, 13, 20))
    ]
    assert sorted(rows_of(matches_df, "doc_id", "item_id", "coverage")) == expected


def test_handles_edge_case_rows(spark):
    item = corpus.random_words(1, 24)
    reordered = ", ".join(item[16:] + item[8:16] + item[:8]).upper()
    items = [
        (1, " ".join(item)),
        (1, " ".join(item)),
        (2, None),
        (3, ""),
        (4, "too short"),
    ]
    clean = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (4, " ".join(item[:11] * 50)),
        (None, reordered),
    ]
    contaminated = [
        (5, reordered),
        (5, reordered),
        (6, f"{corpus.text(2, 200_000)} {reordered}"),
    ]
    docs_df = corpus.with_clashing_columns(
        corpus.documents(spark, clean + contaminated)
    )
    items = corpus.with_clashing_columns(
        benchmark(spark, [*items, (None, " ".join(item[:11]))])
    )

    matches = rows_of(
        find_contamination(docs_df, items), "doc_id", "item_id", "coverage"
    )
    assert sorted(matches) == [(5, 1, 1.0), (6, 1, 1.0)]
    clean_df = decontaminate(docs_df, items)
    assert set(rows_of(clean_df, "doc_id", "text")) == set(clean)
    corpus.assert_clashing_columns_kept(clean_df)


def test_handles_empty_inputs(spark):
    rows = [(1, corpus.text(1, 20))]
    assert find_contamination(
        corpus.documents(spark, []), benchmark(spark, rows)
    ).isEmpty()
    assert (
        decontaminate(corpus.documents(spark, rows), benchmark(spark, [])).count() == 1
    )
