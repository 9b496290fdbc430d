"""Find the few hashed keys shared by multiple owners in a large set of mostly unshared keys.

Shuffling and sorting one row per key occurrence is expensive, so each occurrence is packed into a
single integer entry: the key's high bits followed by its owner's tag (a truncated hash). The key's
low bits select a bin. Each bin's entries are shuffled as arrays and sorted as one array, making
occurrences of a key adjacent. Only entries with a matching neighbor are expanded back into rows.

Keys that collide on all these bits are treated as equal, giving a false positive rate of about 1 in
500. Any two owners collide on their tag, and are treated as one, with probability 2^-38.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    count,
    dense_rank,
    expr,
    posexplode,
    shiftright,
    sort_array,
)

from txnwatch.session import defaulting, overriding, shuffle_partitions
from txnwatch.sources.scratch import IntermediateTables

_TAG_BITS = 38
_ENTRIES_PER_BIN = 1 << 17

# Array aggregation buffers cannot spill, so limit each task to roughly this many entries.
_TASK_ENTRIES = 4_000_000

# Only one pass's shuffle files are on disk at a time.
_MIN_PASSES = 2

# Above this many occurrences, a key not listed as a hot key could exceed the array size limit.
_MOST_USES_IN_ARRAYS = 10**11

# Arrays are limited to 2 GB, so this many bits can index any entry.
_POSITION_BITS = 28

_IS_SHARED = "bin < 0 OR low < high"

_ONE_FILE_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.openCostInBytes": "1g",
}
_SMALL_PARTITIONS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(8 * _TASK_ENTRIES)
}


def tag_from_hash(hash_expr: str) -> Column:
    """Extract an owner's tag from the low bits of its 64-bit hash."""
    return expr(hash_expr).bitwiseAND((1 << _TAG_BITS) - 1)


def recurring_keys(
    uses: DataFrame,
    hot_keys: DataFrame,
    total: int,
    max_rows_per_file: int,
    scratch: IntermediateTables,
) -> DataFrame:
    """Return (`tag`, `uses`, `bucket`, `places`) for hot keys and keys with multiple owners.

    `uses` has columns (`key`, `tag`, `salt`) and must come from a file scan with no shuffle. It has
    about `total` rows, with at most `max_rows_per_file` per file. The few `hot_keys` (`key`, `uses`,
    `bucket`) are distributed by salt instead of being counted, and rank above all other keys.

    All owners of a key get the same `uses` and `bucket` for it. The sum of `places` for an owner is
    its total number of occurrences of these keys.
    """
    spark = uses.sparkSession
    num_passes = max(_MIN_PASSES, math.ceil(max_rows_per_file / _TASK_ENTRIES))
    num_partitions = max(
        shuffle_partitions(spark), math.ceil(2 * total / num_passes / _TASK_ENTRIES)
    )
    num_bins = max(8 * num_partitions, math.ceil(total / num_passes / _ENTRIES_PER_BIN))
    conf_overrides = _ONE_FILE_PER_TASK | {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
            2 * num_bins + 1
        ),
    }
    frequency_window = Window.orderBy("uses", "bucket")
    hot_key_ranks = broadcast(
        hot_keys.select("key", dense_rank().over(frequency_window).alias("rank"))
    )
    count_entries = (
        _count_with_arrays if total <= _MOST_USES_IN_ARRAYS else _count_with_sort
    )
    pass_results = []
    with defaulting(spark, _SMALL_PARTITIONS), overriding(spark, conf_overrides):
        for pass_index in range(num_passes):
            entries = _build_entries(
                uses, hot_key_ranks, pass_index, num_passes, num_bins
            )
            pass_results.append(scratch.materialize(count_entries(entries)))
    return reduce(DataFrame.union, pass_results)


def _build_entries(
    uses: DataFrame,
    hot_key_ranks: DataFrame,
    pass_index: int,
    num_passes: int,
    num_bins: int,
) -> DataFrame:
    """Build (`bin`, `entry`) for one pass. Hot keys go to negative bins and are keyed by rank."""
    low_bits = f"(key & {(1 << _TAG_BITS) - 1})"
    ranked = uses.filter(f"{low_bits} % {num_passes} = {pass_index}").join(
        hot_key_ranks, "key", "left"
    )
    return ranked.selectExpr(
        f"if(rank IS NULL, {low_bits} DIV {num_passes} % {num_bins}, ~pmod(hash(salt), {num_bins})) AS bin",
        f"shiftleft(coalesce(rank, key >> {_TAG_BITS}), {_TAG_BITS}) | tag AS entry",
    )


def _count_with_arrays(entries: DataFrame) -> DataFrame:
    """Compute the same counts as `_count_with_sort` using sorted arrays.

    A key's entries form a contiguous run whose end is found by binary search. Most runs have two
    entries, so entries are aggregated in pairs.
    """

    def in_run(position: str) -> str:
        return f"(get(entries, {position}) >> {_TAG_BITS}) <=> key"

    def tag_at(position: str) -> Column:
        return tag_from_hash(f"get(entries, {position})")

    binned = entries.groupBy("bin").agg(
        sort_array(collect_list("entry")).alias("entries")
    )
    runs = (
        binned.select("*", posexplode("entries").alias("start", "entry"))
        .selectExpr(
            "bin", "entries", "start", f"entry >> {_TAG_BITS} AS key", "start AS stop"
        )
        .filter(f"(bin < 0 OR {in_run('start + 1')}) AND NOT {in_run('start - 1')}")
    )
    for bit in reversed(range(_POSITION_BITS)):
        candidate_stop = f"stop + {1 << bit}"
        runs = runs.withColumn(
            "stop", expr(f"if({in_run(candidate_stop)}, {candidate_stop}, stop)")
        )
    runs = runs.withColumns({"low": tag_at("start"), "high": tag_at("stop")})
    # Avoid filtering on these columns: pushdown would triple the predicate's size per search step.
    positions_expr = f"explode(if({_IS_SHARED}, sequence(start, stop, 2), NULL)) AS at"
    pairs = runs.selectExpr("*", "stop - start + 1 AS uses", positions_expr)
    pairs = pairs.withColumns(
        {"one": tag_at("at"), "two": tag_at("if(at < stop, at + 1, NULL)")}
    )
    tags_expr = "explode(if(two IS NULL, array(one), array(one, two))) AS tag"
    return _assign_buckets(pairs, "one", "two").selectExpr(
        tags_expr, "uses", "bucket", "places"
    )


def _count_with_sort(entries: DataFrame) -> DataFrame:
    """Compute (`tag`, `uses`, `bucket`, `places`) for one pass using a sort that can spill."""
    keyed = entries.select(
        "bin",
        shiftright("entry", _TAG_BITS).alias("key"),
        tag_from_hash("entry").alias("tag"),
    )
    key_window = Window.partitionBy("bin", "key")
    key_counts = keyed.select(
        "*",
        F.min("tag").over(key_window).alias("low"),
        F.max("tag").over(key_window).alias("high"),
        count("*").over(key_window).alias("uses"),
    )
    return _assign_buckets(key_counts.filter(_IS_SHARED), "tag")


def _assign_buckets(key_counts: DataFrame, *tag_columns: str) -> DataFrame:
    """Bucket keys by a hash of their min and max tag (rank for hot keys) and count occurrences."""
    bucketed = key_counts.selectExpr(
        *tag_columns,
        f"if(bin < 0, {1 << 62} + key, uses) AS uses",
        "if(bin < 0, xxhash64(key), xxhash64(low, high)) AS bucket",
    )
    return bucketed.groupBy(*tag_columns, "uses", "bucket").agg(
        count("*").alias("places")
    )
