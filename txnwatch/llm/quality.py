"""Document quality scoring with attention pooling over passages.

Labels are document-level only. The model encodes every passage, learns which passages determine
the label, and scores their weighted mean, so the end of a long text counts as much as its start.
It is trained on a bounded sample and has a few thousand weights; scoring is a single pass over the
corpus with no shuffle. Scores depend only on the text.

Edge cases:
- Null text is treated as empty, and empty text is scored as one empty passage.
- Every row is scored, including duplicates and rows with a null id.
- Null labels and labels with no matching document are ignored. If labels conflict, the lower wins.
- Unless both classes are present, every score is the smoothed label mean (0.5 with no labels).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from txnwatch.llm.attention import AttentionModel, fit_attention
from txnwatch.llm.passages import NUM_FEATURES, extract_passage_features
from txnwatch.llm.tables import deduplicate_by_id
from txnwatch.llm.words import iter_text_chunks
from txnwatch.sources.scratch import IntermediateTables

# Below 0.5 because dropping a good document costs more than keeping a borderline one.
DEFAULT_MIN_SCORE = 0.3


@dataclass(frozen=True)
class QualityModel:
    passage_words: int
    network: AttentionModel


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_passages: int = 120_000,
    passage_words: int = 48,
    num_steps: int = 1_200,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on (`doc_id`, `quality`) labels, where 1 is good and 0 is bad.

    Documents are sampled by a hash of their id. The sample holds at most `max_documents` whole
    documents and at most `max_passages` passages of about 200 bytes each.
    """
    sampled_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("label"))
        .withColumn("draw", xxhash64("doc_id", lit(seed)))
        .orderBy("draw")
        .limit(max_documents)
    )
    labelled = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    featurized = labelled.mapInArrow(
        partial(_featurize_batches, passage_words=passage_words),
        "draw long, label int, passages long, features binary",
    )
    with IntermediateTables() as scratch:
        bags = scratch.materialize(
            deduplicate_by_id(featurized, "draw", xxhash64("features"))
        )
        excluded_keys = _find_over_budget_bags(
            sorted(bags.select("draw", "passages").collect()), max_passages
        )
        rows = sorted(bags.filter(~col("draw").isin(excluded_keys)).toLocalIterator())
    features = [
        np.frombuffer(row.features, "<f2").reshape(-1, NUM_FEATURES) for row in rows
    ]
    network = fit_attention(
        features, np.array([row.label for row in rows]), NUM_FEATURES, num_steps, seed
    )
    return QualityModel(passage_words, network)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return (`doc_id`, `score`, `passages`, `decisive_start`, `decisive_weight`) for every row.

    Scores range from 0 to 1. The `decisive_*` columns describe the passage with the highest
    attention weight; its start is a zero-based character offset.
    """
    return documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        partial(_score_batches, model=model),
        "doc_id long, score double, passages long, decisive_start long, decisive_weight double",
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, min_score: float = DEFAULT_MIN_SCORE
) -> DataFrame:
    """Return the documents that score at least `min_score`, preserving all columns."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_chunks(batches):
            passages = extract_passage_features(texts, model.passage_words)
            scores, _ = model.network.predict(passages.features, passages.counts)
            yield batch.filter(scores >= min_score)

    return documents.mapInArrow(filter_batches, documents.schema)


def _find_over_budget_bags(bag_sizes: list[tuple[int, int]], budget: int) -> list[int]:
    """Fill the passage budget greedily in order and return the keys of bags that do not fit."""
    excluded_keys = []
    for sample_key, num_passages in bag_sizes:
        if num_passages <= budget:
            budget -= num_passages
        else:
            excluded_keys.append(sample_key)
    return excluded_keys


def _featurize_batches(
    batches: Iterator[pa.RecordBatch], passage_words: int
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_chunks(batches):
        passages = extract_passage_features(texts, passage_words)
        bags = np.split(
            passages.features.astype("<f2"), np.cumsum(passages.counts)[:-1]
        )
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "label": batch["label"],
                "passages": passages.counts,
                "features": [bag.tobytes() for bag in bags],
            }
        )


def _score_batches(
    batches: Iterator[pa.RecordBatch], model: QualityModel
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_chunks(batches):
        passages = extract_passage_features(texts, model.passage_words)
        scores, attention = model.network.predict(passages.features, passages.counts)
        attention_order = np.lexsort(
            (-attention, np.repeat(np.arange(len(texts)), passages.counts))
        )
        top_indices = attention_order[np.cumsum(passages.counts) - passages.counts]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": scores,
                "passages": passages.counts,
                "decisive_start": passages.starts[top_indices],
                "decisive_weight": attention[top_indices],
            }
        )
