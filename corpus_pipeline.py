"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the source directory. All but the
last preserve the input columns. See the operators in `txnwatch.llm` for how they handle null and
empty text, duplicate rows, extra columns and empty tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from txnwatch.llm.decontamination import decontaminate
from txnwatch.llm.fuzzy_lines import drop_duplicate_lines
from txnwatch.llm.near_duplicates import drop_near_duplicates
from txnwatch.llm.packing import pack_chunks
from txnwatch.llm.quality import filter_by_quality
from txnwatch.llm.queries import tokenize_with_checksums, train_quality_model
from txnwatch.llm.tables import read_corpus_table, unique_column_name
from txnwatch.session import overriding
from txnwatch.sources.scratch import (
    IntermediateTables,
    forgetting_finished_steps,
    materialize,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the source's labels."""
    return filter_by_quality(docs, train_quality_model(docs, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, drop documents left blank as a result, and update `n_chars`."""
    removed_count_col = unique_column_name(docs, "lines_removed")
    with _low_memory_config(spark):
        deduped_df = drop_duplicate_lines(docs, count_as=removed_count_col)
    filtered_df = deduped_df.filter(
        (col(removed_count_col) == 0) | col("text").rlike(r"\S")
    )
    return filtered_df.withColumn("n_chars", length("text")).to(
        docs.schema.toNullable()
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    with _low_memory_config(spark):
        return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the source's benchmark table."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids` and position in a packed sequence."""
    return pack_chunks(tokenize_with_checksums(docs, frugal=True))


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source documents, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with IntermediateTables() as intermediates:
        for _, stage in filter_stages:
            docs = intermediates.materialize(stage(spark, docs, sf_dir), replacing=docs)
        return materialize(final_stage(spark, docs, sf_dir))


@contextmanager
def _low_memory_config(spark: SparkSession) -> Iterator[None]:
    """Stop query plans and broadcasts from accumulating in memory over dozens of dedup steps."""
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with forgetting_finished_steps():
            yield
