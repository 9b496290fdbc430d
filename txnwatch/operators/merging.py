"""Incremental updates to stored totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from txnwatch.schema import Table


def merge_totals(table: Table, stored: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add `deltas` to the stored totals and return upsert rows for only the keys in `deltas`."""
    sums = (
        F.sum(name).alias(name)
        for name in table.columns
        if name not in table.upsert_key
    )
    combined = deltas.withColumn("added", lit(True)).unionByName(
        stored, allowMissingColumns=True
    )
    merged = combined.groupBy(*table.upsert_key).agg(
        *sums, F.max("added").alias("added")
    )
    return table.conform(merged.filter("added"))
