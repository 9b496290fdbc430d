from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm import corpus
from tests.support import rows_of
from txnwatch.llm import recurrence
from txnwatch.sources.scratch import IntermediateTables


@pytest.mark.parametrize("most_in_arrays", [0, 10**6])
def test_recurring_keys_match_reference_counts(spark, monkeypatch, most_in_arrays):
    monkeypatch.setattr(recurrence, "_MOST_USES_IN_ARRAYS", most_in_arrays)
    monkeypatch.setattr(recurrence, "_TASK_ENTRIES", 4_000)
    rng = random.Random(0)
    keys = [rng.getrandbits(64) - 2**63 for _ in range(2_000)]
    pairs = {(rng.choice(keys), rng.randrange(50)) for _ in range(2_500)} | {
        (keys[0], 0)
    }
    rows = [pair for pair in sorted(pairs) for _ in range(rng.choice([1, 1, 2, 12]))]
    counts, tag_counts = (
        Counter(key for key, _ in entries) for entries in (rows, pairs)
    )
    counts[keys[0]] = 2**62 + 1
    expected = Counter(
        (tag, counts[key]) for key, tag in rows if tag_counts[key] > 1 or key == keys[0]
    )

    int64 = pa.int64()
    df = corpus.table(spark, rows, key=int64, tag=int64).selectExpr("*", "tag AS salt")
    hot_keys_df = corpus.table(
        spark, [(keys[0], 9, 0)], key=int64, uses=int64, bucket=int64
    )
    original_conf = spark.conf.getAll
    with IntermediateTables() as tables:
        recurring_df = recurrence.recurring_keys(
            df, hot_keys_df, len(rows), len(rows), tables
        )
        actual = rows_of(recurring_df.groupBy("tag", "uses").sum("places"))
    assert {(tag, count): occurrences for tag, count, occurrences in actual} == expected
    assert spark.conf.getAll == original_conf
