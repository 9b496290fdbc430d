"""Quality model tests on synthetic clean and deliberately corrupted texts."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import corpus
from tests.support import rows_of
from txnwatch.llm import quality
from txnwatch.llm.attention import AttentionModel, gradients, initial_weights
from txnwatch.llm.passages import extract_passage_features
from txnwatch.llm.quality import fit_quality_model, filter_by_quality, score_quality
from txnwatch.llm.queries import quality_scores


def labels(spark, rows):
    return corpus.table(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def make_corrupted_text(seed: int, num_passages: int, bad_passage: int | None) -> str:
    words = corpus.random_words(seed, 48 * num_passages)
    return " ".join(
        f"{word.upper()}!!" if i // 48 == bad_passage else word
        for i, word in enumerate(words)
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on documents labelled low quality if any one passage is corrupted."""
    texts = [
        make_corrupted_text(n, 1 + n % 13, None if n % 2 else n * 7 % (1 + n % 13))
        for n in range(400)
    ]
    df = corpus.with_clashing_columns(corpus.documents(spark, enumerate(texts)))
    label_rows = [
        *((n, n % 2) for n in range(400)),
        (0, 1),
        (1, None),
        (None, 0),
        (999, 0),
    ]
    return fit_quality_model(
        df, corpus.with_clashing_columns(labels(spark, label_rows))
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = initial_weights(5, 0.4, rng)
    weights.classify[:] = rng.normal(size=len(weights.classify))
    instances = rng.normal(size=(9, 5))
    sizes = np.array([1, 5, 3])
    targets = np.array([1, 0, 1])

    def loss() -> float:
        scores, _ = AttentionModel(np.zeros(5), np.ones(5), weights).predict(
            instances, sizes
        )
        return -np.log(np.where(targets, scores, 1 - scores)).mean()

    for weight, gradient in zip(weights, gradients(weights, instances, sizes, targets)):
        loss_before = loss()
        delta = 1e-7 * rng.normal(size=weight.shape)
        weight += delta
        assert loss() - loss_before == pytest.approx((gradient * delta).sum(), rel=1e-3)


def test_passage_features_are_independent_of_other_texts_in_batch():
    texts = ["", "ha ha ha ha", "ha ha", "?!", make_corrupted_text(1, 3, 1), "ha", ""]
    unbatched = np.vstack(
        [extract_passage_features([text], 48).features for text in texts]
    )
    assert np.array_equal(extract_passage_features(texts, 48).features, unbatched)


def test_attention_locates_corrupted_passage_in_unseen_documents(spark, model):
    bad_passages = {n: None if n % 2 else n % 30 for n in range(1_000, 1_060)}
    texts = {n: make_corrupted_text(n, 30, index) for n, index in bad_passages.items()}
    for row in score_quality(corpus.documents(spark, texts.items()), model).collect():
        assert (row.score >= 0.3) == (bad_passages[row.doc_id] is None)
        if bad_passages[row.doc_id] is not None:
            assert (
                texts[row.doc_id][: row.decisive_start].count(" ")
                == 48 * bad_passages[row.doc_id]
            )


def test_held_out_labels_are_predicted_and_excluded_from_training(
    spark, typical_source, tmp_path
):
    label_table = pq.read_table(f"{typical_source}/labels.parquet")
    targets = dict(rows_of(label_table, "doc_id", "quality"))
    scored = sorted(quality_scores(spark, typical_source).collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    held_out = {
        row.doc_id: row.predicted
        for row in scored
        if row.held_out and row.doc_id in targets
    }
    for label in (0, 1):
        assert (
            np.mean([held_out[n] == label for n in held_out if targets[n] == label])
            >= 0.9
        )

    flipped = pa.array(
        [label ^ (n in held_out) for n, label in targets.items()], pa.int32()
    )
    pq.write_table(
        label_table.set_column(1, "quality", flipped), tmp_path / "labels.parquet"
    )
    docs_df = spark.read.parquet(f"{typical_source}/documents.parquet").select(
        "doc_id", "text"
    )
    docs_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    rescored = sorted(quality_scores(spark, str(tmp_path)).collect())
    assert [row.score for row in rescored] == pytest.approx(
        [row.score for row in scored]
    )


def test_training_sample_respects_document_and_passage_limits(spark, monkeypatch):
    bag_sizes = []
    monkeypatch.setattr(
        quality, "fit_attention", lambda bags, *_: bag_sizes.append([*map(len, bags)])
    )
    docs_df = corpus.documents(
        spark, ((n, make_corrupted_text(n, 3, None)) for n in range(50))
    )
    labels_df = labels(spark, ((n, n % 2) for n in range(50)))
    fit_quality_model(docs_df, labels_df, max_documents=10)
    fit_quality_model(docs_df, labels_df, max_passages=20)
    assert bag_sizes == [[3] * 10, [3] * 6]


def test_handles_edge_case_rows(spark, model):
    good = make_corrupted_text(1, 4_000, None)
    bad = make_corrupted_text(2, 2, 0)
    rows = [
        (1, None),
        (2, ""),
        (3, "\0😀"),
        (4, good),
        (5, bad),
        (5, bad),
        (None, good[:900]),
    ]
    df = corpus.with_clashing_columns(corpus.documents(spark, rows))
    scores = rows_of(score_quality(df, model), "doc_id", "score", "passages")
    assert [passages for *_, passages in scores] == [1, 1, 1, 4_000, 2, 2, 3]
    assert all(0 <= score <= 1 for _, score, _ in scores)
    assert scores[0][1] == pytest.approx(scores[1][1])
    filtered_df = filter_by_quality(df, model)
    assert rows_of(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, score, _ in scores if score >= 0.3
    ]
    assert (
        {4, None}
        <= {doc_id for (doc_id,) in rows_of(filtered_df, "doc_id")}
        <= {1, 2, 3, 4, None}
    )
    corpus.assert_clashing_columns_kept(filtered_df)


def test_handles_empty_input_and_single_class_labels(spark, model):
    empty_df = corpus.documents(spark, [])
    df = corpus.documents(spark, [(1, "a"), (2, "b")])
    assert score_quality(empty_df, model).isEmpty()
    for train_df, label_rows, score in (
        (empty_df, [], 0.5),
        (df, [(1, 1), (2, 1)], 0.75),
    ):
        constant_model = fit_quality_model(train_df, labels(spark, label_rows))
        assert (
            rows_of(score_quality(df, constant_model), "score")
            == [(pytest.approx(score),)] * 2
        )
