"""Salted joins for heavily skewed data, where one key may account for a third of all rows.

Each row is hashed to one of 64 salts. A bitmask records the salts each key uses, and the other
side of the join is replicated to only those salts. Rare keys therefore add no extra rows, while
hot keys are split into 64 buckets, which adaptive execution can split further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, explode, expr, lit, pmod, xxhash64

_SALT, _USED_SALTS = "_salt", "_used_salts"


def with_leader(
    df: DataFrame, key: str, spread_by: str, leader_agg: Column, how: str = "left"
) -> DataFrame:
    """Add `leader`, an aggregate over the rows that share `key`, and their count, `group_size`.

    Both are null for single-row groups; with `how="inner"`, those rows are dropped.
    """
    df = _with_salt(df, spread_by)
    groups = df.groupBy(key).agg(
        leader_agg.alias("leader"), count("*").alias("group_size"), _used_salts()
    )
    return df.join(
        _replicate_per_salt(groups.filter("group_size > 1")), [key, _SALT], how
    ).drop(_SALT)


def salted_join(
    skewed_df: DataFrame, other_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Inner join `skewed_df`, which may have hot keys, with a table that has none."""
    skewed_df = _with_salt(skewed_df, spread_by)
    matched_df = other_df.join(skewed_df.groupBy(key).agg(_used_salts()), key)
    return skewed_df.join(_replicate_per_salt(matched_df), [key, _SALT]).drop(_SALT)


def join_pair_contents(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """Add `low_content` and `high_content` to (`low`, `high`) pairs from (`node`, `content`).

    A node may be a hot key on either side. Its content is replicated once to the salts of both,
    which needs fewer shuffles than two nested `salted_join` calls.
    """
    endpoints = pairs.selectExpr("stack(2, low, high, high, low) AS (node, other)")
    salt_masks = _with_salt(endpoints, "other").groupBy("node").agg(_used_salts())
    replicated = _replicate_per_salt(contents.join(salt_masks, "node"))
    for side, other_side in (("low", "high"), ("high", "low")):
        side_contents = replicated.withColumnsRenamed(
            {"node": side, "content": f"{side}_content"}
        )
        pairs = (
            _with_salt(pairs, other_side).join(side_contents, [side, _SALT]).drop(_SALT)
        )
    return pairs


def _with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    return df.withColumn(_SALT, pmod(xxhash64(spread_by), lit(64)).cast("int"))


def _used_salts() -> Column:
    return expr(f"bit_or(shiftleft(1L, {_SALT}))").alias(_USED_SALTS)


def _replicate_per_salt(df: DataFrame) -> DataFrame:
    salts = expr(f"filter(sequence(0, 63), salt -> bit_get({_USED_SALTS}, salt) = 1)")
    return df.withColumn(_SALT, explode(salts)).drop(_USED_SALTS)
