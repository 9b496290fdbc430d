"""Synthetic corpus builders and brute-force reference implementations for tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Temporary column names that the operators use internally.
CLASHING_NAMES = (
    "_salt _slice bucket count digest draw dropped features id key label leader line n node rank"
    " row score suffix words"
).split()


def random_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    letters = string.ascii_lowercase
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def text(seed: int, count: int) -> str:
    return " ".join(random_words(seed, count))


def apply_random_edits(words: Sequence[str], num_edits: int, seed: int) -> list[str]:
    """Return a copy of `words` with `num_edits` random substitutions, deletions or insertions."""
    rng, words = random.Random(seed), list(words)
    for new_word in random_words(seed + 10**6, num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice([[new_word], [], [new_word, words[pos]]])
    return words


def table(
    spark: SparkSession, rows: Iterable[tuple], **types: pa.DataType
) -> DataFrame:
    records = [dict(zip(types, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(types)))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    extra_columns = {
        name: lit(name) for name in CLASHING_NAMES if name not in rows.columns
    }
    return rows.withColumns(extra_columns)


def assert_clashing_columns_kept(df: DataFrame) -> None:
    assert [list(row) for row in df.select(CLASHING_NAMES).distinct().collect()] == [
        CLASHING_NAMES
    ]


def assert_no_python_operators(writes: list[tuple]) -> None:
    plans = "".join(plan for _, plan, _ in writes)
    assert plans and not re.search("Python|Arrow|Pandas|RDD", plans)


def tokenize(content: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (content or "").lower())


def edit_distance(source: Sequence, target: Sequence) -> int:
    costs = list(range(len(target) + 1))
    for i, source_token in enumerate(source, 1):
        diagonal, costs[0] = costs[0], i
        for j, target_token in enumerate(target, 1):
            min_cost = min(
                diagonal + (source_token != target_token),
                costs[j] + 1,
                costs[j - 1] + 1,
            )
            diagonal, costs[j] = costs[j], min_cost
    return costs[-1]


def connected_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
