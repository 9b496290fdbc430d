"""URL classification tests. All URLs and labels are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tests.llm import corpus
from tests.support import rows_of
from txnwatch.llm.urls import ALLOW, BLOCK, Rule, entropy, fit_url_model, classify_urls

RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(BLOCK, "com", "/de/"),
    Rule(ALLOW, "com", "/de/"),
)


def make_labelled_df(spark, rows):
    return corpus.table(spark, rows, url=pa.string(), blocked=pa.bool_())


def generate_labelled_urls(seeds: range) -> list[tuple[str, bool]]:
    """Generate URLs, labelled blocked for a random host, many query parameters or a bad TLD."""
    rows = []
    for seed in seeds:
        rng, (name, directory, page) = random.Random(seed), corpus.random_words(seed, 3)
        kind = rng.randrange(8)
        host = f"{rng.getrandbits(64):x}" if kind == 0 else name
        query = "&".join(
            f"{key}=1" for key in "abcdefg"[: rng.randint(0, 2) + 5 * (kind == 1)]
        )
        suffix = "bad" if kind == 2 else rng.choice(["net", "org", "com"])
        rows.append((f"https://{host}.{suffix}/{directory}/{page}?{query}", kind < 3))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    df = make_labelled_df(
        spark,
        [
            *generate_labelled_urls(range(2_000)),
            (None, False),
            ("https://a.org/", None),
        ],
    )
    return fit_url_model(corpus.with_clashing_columns(df), max_urls=1_500)


def test_classifies_unseen_urls_accurately(spark, model):
    classified_df = classify_urls(
        make_labelled_df(spark, generate_labelled_urls(range(5_000, 6_000))), model
    )
    is_correct = (col("verdict") == BLOCK) == col("blocked")
    assert classified_df.agg(avg(is_correct.cast("int"))).first()[0] >= 0.98
    assert model.suffixes.agg(F.sum("urls")).first()[0] == 3 * 1_500


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark, model):
    long_path = "/é" * 50_000
    expected = [
        (
            "https://M.Example.ORG/es/1?x=/#y",
            "m.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        ("x://org/a://b\n#c", "org", "/a://b\n", "org/", ALLOW),
        (f"://É.org{long_path}", "É.org", long_path, "org/", ALLOW),
        ("https://a.com/de/", "a.com", "/de/", "com/de/", BLOCK),
        ("http://example.org?/es/", "example.org", "", None),
        ("http://example.org:80/es/", "example.org:80", "/es/", None),
        ("example.org/es/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ]
    df = corpus.with_clashing_columns(corpus.table(spark, expected, url=pa.string()))
    classified_df = classify_urls(
        df.selectExpr("*", "1 AS host", "2 AS verdict"), model, RULES
    )
    actual = rows_of(classified_df, "url", "host", "path", "rule", "verdict")
    assert [
        row[: len(case)] for row, case in zip(actual, expected, strict=True)
    ] == expected
    assert {row[-1] for row in actual} == {ALLOW, BLOCK}
    corpus.assert_clashing_columns_kept(classified_df)


def test_entropy_returns_bits_per_character(spark):
    df = corpus.documents(spark, enumerate(["", "aaaa", "abab", "ab\n😀", "aabc"]))
    assert rows_of(df.select(entropy(col("text")))) == [(0,), (0,), (1,), (2,), (1.5,)]


def test_handles_empty_input_and_single_class_labels(spark, model):
    empty_df = make_labelled_df(spark, [])
    blocked_df = make_labelled_df(spark, [("https://a.net/", True)])
    assert classify_urls(empty_df, model, RULES).isEmpty()
    assert rows_of(classify_urls(blocked_df, fit_url_model(empty_df)), "verdict") == [
        (ALLOW,)
    ]
    assert rows_of(classify_urls(blocked_df, fit_url_model(blocked_df)), "verdict") == [
        (BLOCK,)
    ]
