"""Schemas and helpers for corpus tables, each stored as a `<name>.parquet` file or directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import min_by, shiftright, struct, xxhash64

COLUMNS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table with its declared schema, ignoring any extra columns in the files."""
    return spark.read.schema(COLUMNS[name]).parquet(f"{source}/{name}.parquet")


def text_version() -> Column:
    """Return a 32-bit hash of `text` to distinguish different texts with the same id."""
    return shiftright(xxhash64("text"), 32).cast("int")


def deduplicate_by_id(
    df: DataFrame, id_column: str, order_by: Column | str
) -> DataFrame:
    """Keep the row with the lowest `order_by` per id. Stable on retry, unlike `dropDuplicates`."""
    first_row = min_by(struct(df["*"]), order_by)
    return df.groupBy(id_column).agg(first_row.alias("row")).select("row.*")


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate
