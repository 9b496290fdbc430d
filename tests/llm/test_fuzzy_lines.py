from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import asc_nulls_last, expr, xxhash64

from tests.llm import corpus
from tests.support import rows_of
from txnwatch.llm import fuzzy_lines, linking, recurrence
from txnwatch.llm.fuzzy_lines import (
    FuzzyLineConfig,
    drop_duplicate_lines,
    line_fingerprints,
)

ALL_BITS = 2**64 - 1


def deduplicated_texts(spark, rows, method=FuzzyLineConfig()) -> dict[int, str]:
    result_df = drop_duplicate_lines(corpus.documents(spark, rows), method)
    return dict(rows_of(result_df, "doc_id", "text"))


def simhashes(spark, lines: list[list[str]]) -> list[int]:
    vocabulary_df = corpus.documents(
        spark, enumerate({word for line in lines for word in line})
    )
    hashes = dict(rows_of(vocabulary_df.select("text", xxhash64("text"))))
    return [
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(hashes[word] >> bit & 1 for word in set(line)) > len(set(line))
        )
        for line in lines
    ]


def test_fingerprints_match_simhash_of_distinct_words(spark):
    lines = [
        corpus.random_words(seed, count)
        for seed, count in enumerate((1, 2, 7, 40, 900))
    ]
    lines.append(["again"] * 9 + ["once", "more"])
    result_df = line_fingerprints(
        corpus.documents(spark, enumerate(map(" ".join, lines)))
    )
    actual = [
        value & ALL_BITS
        for (value,) in rows_of(result_df.orderBy("doc_id"), "fingerprint")
    ]
    assert actual == simhashes(spark, lines)


def test_deduplication_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(linking, "TILE_MEMBERS", 4)
    lines = [
        corpus.random_words(seed, count)
        for seed, count in enumerate((4, 9, 20, 40, 40))
    ]
    for i in range(235):
        parent = lines[i // 3]
        reordered = sorted(parent)
        lines.append(
            reordered if i % 11 == 0 else corpus.apply_random_edits(parent, i % 3, i)
        )
    lines.reverse()

    def is_near_duplicate(a: int, b: int) -> bool:
        return 5 * corpus.edit_distance(lines[a], lines[b]) <= max(
            len(lines[a]), len(lines[b])
        )

    line_ids = range(len(lines))
    components = corpus.connected_components(
        line_ids, (p for p in combinations(line_ids, 2) if is_near_duplicate(*p))
    )
    assert 30 < len(set(components.values())) < len(set(map(tuple, lines))) - 30

    def build_texts(should_keep) -> dict[int, str]:
        return {
            start: "\n".join(
                " ".join(lines[n]) for n in range(start, start + 6) if should_keep(n)
            )
            for start in line_ids[::6]
        }

    assert deduplicated_texts(
        spark, build_texts(lambda n: True).items()
    ) == build_texts(lambda n: components[n] == n)


@pytest.mark.parametrize(
    "method", [FuzzyLineConfig(), FuzzyLineConfig(blocks=7, matching_blocks=3)]
)
def test_fingerprints_within_guaranteed_hamming_distance_share_blocking_key(method):
    for bits in combinations(range(0, 64, 3), method.blocks - method.matching_blocks):
        assert any(not sum(1 << bit for bit in bits) & mask for mask in method.masks())


def test_full_recall_for_single_word_substitutions(spark):
    min_recall = {15: 1.0, 35: 1.0, 100: 1.0}
    rows = []
    for count in min_recall:
        for seed in range(1000 * count, 1000 * count + 300):
            words = corpus.random_words(seed, count)
            edited = [*words[:7], corpus.text(-seed - 1_000_000, 1), *words[8:]]
            rows.append((seed, f"{' '.join(words)}\n{' '.join(edited)}"))
    result_df = drop_duplicate_lines(corpus.documents(spark, rows))
    recall = dict(
        rows_of(result_df.groupBy(expr("doc_id DIV 1000")).avg("lines_removed"))
    )
    assert all(
        recall[count] >= minimum for count, minimum in min_recall.items()
    ), recall


def test_evenly_spaced_edits_match_only_within_threshold(spark):
    rows, expected = [], {}
    for count in (*range(5, 32), 100, 400):
        for edit_type in ("replaced", "dropped", "added", "too many"):
            words = corpus.random_words(len(rows), count)
            edited = list(words)
            for pos in reversed(range(3, count - 1, 5)):
                edited[pos : pos + 1] = (
                    [] if edit_type in ("dropped", "added") else ["xx"]
                )
            if edit_type == "too many":
                edited[0] = "xx"
            lines = [" ".join(words), " ".join(edited)][
                :: -1 if edit_type == "added" else 1
            ]
            expected[len(rows)] = (
                "\n".join(lines) if edit_type == "too many" else lines[0]
            )
            rows.append((len(rows), "\n".join(lines)))
    assert deduplicated_texts(spark, rows) == expected


@pytest.mark.parametrize(("percent", "vocabulary"), [(80, 3), (40, 25)])
def test_small_vocabulary_clusters_match_brute_force_edit_similarity(
    spark, percent, vocabulary
):
    rng = random.Random(0)
    words = corpus.random_words(0, vocabulary)
    lines = [rng.choices(words, k=rng.randint(1, 12)) for _ in range(200)]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(lines), 2)
        if 100 * corpus.edit_distance(left, right)
        <= (100 - percent) * max(len(left), len(right))
    ]
    components = corpus.connected_components(range(len(lines)), edges)
    assert 30 < len(set(components.values())) < 170

    rows = list(enumerate(map(" ".join, lines)))
    actual = deduplicated_texts(spark, rows, FuzzyLineConfig(threshold=percent / 100))
    assert actual == {n: line if components[n] == n else "" for n, line in rows}


def test_lines_sharing_bigrams_by_chance_are_not_candidates(spark, monkeypatch):
    rng = random.Random(0)
    words = corpus.random_words(0, 60)
    candidates = set()
    lines = [rng.choices(words, k=40) for _ in range(400)]
    lines.append(corpus.apply_random_edits(lines[0], 8, 0))

    def spy_verified_groups(members, *args):
        candidates.update(rows_of(members.select("node.doc_id")))
        return linking.verified_groups(members, *args)

    monkeypatch.setattr(fuzzy_lines, "verified_groups", spy_verified_groups)
    texts = dict(enumerate(map(" ".join, lines)))
    assert deduplicated_texts(spark, texts.items()) == texts | {400: ""}
    assert candidates == {(0,), (400,)}


def test_exact_duplicates_and_sparse_ngram_sampling_do_not_affect_result(
    spark, monkeypatch
):
    monkeypatch.setattr(fuzzy_lines, "_SAMPLE_WORDS", 500)
    monkeypatch.setattr(fuzzy_lines, "_COMMON_USES", 2)
    originals = {count: corpus.random_words(count, count) for count in range(5, 40)}
    rows = [
        (
            n,
            "\n".join(
                map(
                    " ".join,
                    [words] * 3 + [corpus.apply_random_edits(words, n // 5, n)] * 2,
                )
            ),
        )
        for n, words in originals.items()
    ]
    assert deduplicated_texts(spark, rows) == {
        n: " ".join(words) for n, words in originals.items()
    }


def test_shuffle_record_count_is_well_below_word_count(spark, monkeypatch):
    monkeypatch.setattr(fuzzy_lines, "_SAMPLE_WORDS", 5_000)
    sc = spark.sparkContext
    texts = {n: corpus.text(n, 1_000) for n in range(100)}
    sc.setLocalProperty("spark.jobGroup.id", "unrelated lines")
    try:
        assert deduplicated_texts(spark, texts.items()) == texts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("unrelated lines"))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    assert (
        0
        < sum(store.lastStageAttempt(n).shuffleWriteRecords() for n in stages)
        < 30_000
    )


def test_extracts_ngrams_once_per_distinct_line(spark, monkeypatch):
    line, row_counts = corpus.text(0, 40), []

    def spy_recurring_keys(occurrences_df, *args):
        row_counts.append(occurrences_df.count())
        return recurrence.recurring_keys(occurrences_df, *args)

    monkeypatch.setattr(fuzzy_lines, "recurring_keys", spy_recurring_keys)
    original_conf = spark.conf.getAll
    assert deduplicated_texts(spark, enumerate([line] * 50)) == dict(
        enumerate([line] + [""] * 49)
    )
    assert row_counts == [41]
    assert spark.conf.getAll == original_conf


def test_prunes_most_pairs_with_different_repeated_words_before_alignment(
    spark, monkeypatch
):
    lines = [["again"] * 40 + corpus.random_words(seed, 3) * 20 for seed in range(30)]
    lines.append(corpus.apply_random_edits(lines[0], 15, 0))
    original_alike = fuzzy_lines._alike
    pair_counts = []

    def spy_alike(pairs, method):
        pair_counts.append(pairs.count())
        return original_alike(pairs, method)

    monkeypatch.setattr(fuzzy_lines, "_alike", spy_alike)
    texts = dict(enumerate(map(" ".join, lines)))
    assert deduplicated_texts(spark, texts.items()) == texts | {30: ""}
    assert sum(pair_counts) < 2 * len(lines)


def test_detects_near_duplicates_across_word_count_limit(spark):
    line_at_limit = " ".join(["echo"] * (2**15 - 1))
    assert deduplicated_texts(
        spark, [(1, line_at_limit), (2, f"{line_at_limit} echo")]
    ) == {1: line_at_limit, 2: ""}


def test_handles_edge_case_rows(spark):
    long_line = corpus.text(3, 70_000)
    cases = [
        (1, None, None),
        (2, "", ""),
        (
            3,
            "Page 1 of 9\n\n---\nown words\nPAGE 2 OF 9!\n",
            "Page 1 of 9\n\n---\nown words\n",
        ),
        (4, "page 3, of 9\r\n\n---\nÉté\nété", "\n---\nÉté"),
        (4, "page 3, of 9\r\n\n---\nÉté\nété", "\n---\nÉté"),
        (5, "Own  words.", ""),
        (6, long_line, long_line),
        (7, f"{long_line}\nlast", "last"),
        (8, "\n".join(["echo"] * 20_000), "echo"),
        (None, "last\nown words", "last\nown words"),
    ]
    docs_df = corpus.with_clashing_columns(corpus.documents(spark, cases))
    result_df = drop_duplicate_lines(docs_df)
    expected = [(doc_id, expected_text) for doc_id, _, expected_text in cases]
    assert (
        rows_of(result_df.orderBy(asc_nulls_last("doc_id")), "doc_id", "text")
        == expected
    )
    corpus.assert_clashing_columns_kept(result_df)


def test_removes_near_duplicate_line_from_duplicate_rows(spark):
    words = corpus.random_words(0, 40)
    variant = (2, " ".join(corpus.apply_random_edits(words, 2, 0)))
    original = " ".join(words)
    assert deduplicated_texts(spark, [(1, original), variant, variant]) == {
        1: original,
        2: "",
    }


def test_handles_empty_input(spark):
    assert deduplicated_texts(spark, []) == {}


def test_physical_plans_have_no_python_operators(spark, writes):
    deduplicated_texts(spark, [(1, "a b c\nc b a\na b c")])
    corpus.assert_no_python_operators(writes)
