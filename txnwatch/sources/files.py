"""Read and write tables as CSV, JSON Lines or Parquet, with options for lossless round trips."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from txnwatch.schema import Table

# Spark's default format drops microseconds on write. Reads need no explicit format: the built-in
# ISO timestamp parser preserves them and is faster.
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}

# Uncompressed text is 5-10x the size of Parquet. The fastest gzip level removes most of that.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

_FORMAT_OPTIONS = {
    # RFC 4180: quotes are escaped by doubling; spaces and line breaks are preserved. A null is
    # written as an empty field and an empty string as a pair of quotes.
    "csv": {
        **_GZIP_OPTIONS,
        "header": True,
        "escape": '"',
        "lineSep": "\n",
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {**_GZIP_OPTIONS, "ignoreNullFields": False},
    "parquet": {},
}

FILE_FORMATS = tuple(_FORMAT_OPTIONS)

# Cap the file size: gzip is not splittable, so each file is read by a single task.
_MAX_ROWS_PER_FILE = 2_000_000


def write_files(df: DataFrame, table: Table, file_format: str, path: str) -> None:
    """Write the table's declared columns to a new directory."""
    writer = (
        table.conform(df)
        .select(*table.columns)
        .write.options(**_FORMAT_OPTIONS[file_format])
    )
    writer.save(
        path,
        format=file_format,
        maxRecordsPerFile=_MAX_ROWS_PER_FILE,
        **_TIMESTAMP_OPTIONS,
    )


def read_files(
    spark: SparkSession, table: Table, file_format: str, path: str
) -> DataFrame:
    """Read a directory with the table's declared schema, failing on malformed records."""
    reader = spark.read.schema(table.ddl).options(
        **_FORMAT_OPTIONS[file_format], mode="FAILFAST"
    )
    if file_format == "csv":
        # Strings equal to `nullValue` are read as null, so use a sentinel that no file contains.
        reader = reader.option("nullValue", uuid4().hex)
    return reader.load(path, format=file_format)
