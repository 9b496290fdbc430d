"""Queries that run the corpus operators on a source directory with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from txnwatch.llm import sharding, warc
from txnwatch.llm.decontamination import find_contamination
from txnwatch.llm.embedding_duplicates import embedding_components
from txnwatch.llm.fuzzy_lines import drop_duplicate_lines
from txnwatch.llm.licenses import scan_licenses
from txnwatch.llm.near_duplicates import find_duplicate_clusters
from txnwatch.llm.packing import pack_chunks, tokenize_documents
from txnwatch.llm.quality import (
    DEFAULT_MIN_SCORE,
    QualityModel,
    fit_quality_model,
    score_quality,
)
from txnwatch.llm.tables import read_corpus_table
from txnwatch.sources.scratch import scratch_path

END_OF_DOCUMENT = 0

# Brute-force reference implementation of `similar_embeddings` in DuckDB SQL.
SIMILAR_EMBEDDINGS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id
      AND CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.98 END
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT r.vec_id, l.other FROM reached r JOIN links l ON l.vec_id = r.other
)
SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
       min(other) AS component_id, min(other) = vec_id AS kept
FROM reached r GROUP BY vec_id
"""


def document_shards(
    spark: SparkSession, source: str, shards: int = 8, maps: str | None = None
) -> DataFrame:
    """Return each document's byte-balanced shard, with its position in the shard as `slot`.

    The slot map stored under `maps` is rebalanced first. If `maps` is omitted, a new one is created.
    """
    documents = read_corpus_table(spark, source, "documents")
    store = sharding.SlotMapStore(spark, maps or scratch_path(spark, "slot-maps"))
    slot_map = sharding.rebalance(documents, store, shards)
    assigned = sharding.assign_shards(documents, slot_map).select(
        "doc_id",
        sharding.document_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        "shard",
        "virtual_slot",
    )
    return sharding.with_positions(assigned).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


def packed_documents(
    spark: SparkSession, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document chunk's location in the packed sequences and its token id checksum."""
    documents = read_corpus_table(spark, source, "documents")
    return pack_chunks(tokenize_with_checksums(documents, tokenizer_file).drop("ids"))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = read_corpus_table(spark, source, "documents")
    return score_quality(documents, train_quality_model(documents, source)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= DEFAULT_MIN_SCORE).cast("int").alias("predicted"),
        "passages",
        "decisive_start",
        "decisive_weight",
    )


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item and matching word spans."""
    tables = (
        read_corpus_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return find_contamination(*tables)


def similar_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label and its connected component."""
    return embedding_components(read_corpus_table(spark, source, "embeddings"))


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text without exact or near duplicates of earlier corpus lines."""
    documents = read_corpus_table(spark, source, "documents")
    return drop_duplicate_lines(documents.select("doc_id", "text"))


def archived_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the pages as WARC files to the new directory `target` and read the records back."""
    target = target or scratch_path(spark, "archives")
    warc.write_warc(read_corpus_table(spark, source, "pages"), target)
    return warc.read_warc(spark, target).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether it is kept."""
    return find_duplicate_clusters(read_corpus_table(spark, source, "documents"))


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's license family and the paragraphs that declare a license."""
    return scan_licenses(read_corpus_table(spark, source, "documents"))


def train_quality_model(documents: DataFrame, source: str) -> QualityModel:
    """Fit a quality model on the source's labels, holding out 20% for evaluation."""
    labels = read_corpus_table(documents.sparkSession, source, "labels")
    return fit_quality_model(documents, labels.filter(~_is_held_out()))


def tokenize_with_checksums(
    documents: DataFrame, tokenizer_file: str | None = None, frugal: bool = False
) -> DataFrame:
    """Return token chunks with `ids_crc32`. The default tokenizer is read from `TOKENIZER_DIR`."""
    tokenizer_path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    return tokenize_documents(
        documents, tokenizer_path, END_OF_DOCUMENT, frugal=frugal
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
