"""Allow or block pages by URL, using explicit rules first and a trained classifier as fallback.

The classifier is a gradient-boosted tree ensemble over URL features: lengths, depths, digit ratios,
character entropy, parameter counts, and the block rates of the host and file suffixes in the
training data. Classification requires no shuffle.

Edge cases:
- A URL that is null or has no `://` gets an empty host and path, and matches no rule.
- Every row is classified, including duplicates. Result columns replace same-named input columns.
- Null labels are ignored. If only one class is present, the classifier predicts it for every URL.
  With no labels, it allows every URL.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    length,
    lit,
    log1p,
    log2,
    lower,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from txnwatch.sources.scratch import IntermediateTables, materialize

ALLOW, BLOCK = "allow", "block"

_RESULT_COLUMNS = ("host", "path", "rule", "verdict", "block_score")

# Pseudo-count of URLs used to smooth each suffix's block rate toward the global rate.
_SMOOTHING_WEIGHT = 20

# Training uses out-of-fold suffix rates to avoid target leakage.
_FOLDS = 5


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the `path` prefix."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A fitted classifier. `suffixes` has counts by suffix hash, up to 3 rows per sampled URL."""

    block_rate: float
    suffixes: DataFrame
    trees: GBTClassificationModel | None


def fit_url_model(
    labelled: DataFrame,
    max_urls: int = 50_000,
    num_trees: int = 20,
    max_depth: int = 4,
    seed: int = 0,
) -> UrlModel:
    """Fit a URL model on at most `max_urls` distinct (`url`, `blocked`) rows, sampled by hash."""
    valid_df = labelled.select("url", col("blocked").cast("int")).filter(
        "blocked IS NOT NULL"
    )
    hashed_df = valid_df.distinct().withColumn(
        "draw", xxhash64("url", "blocked", lit(seed))
    )
    with IntermediateTables() as scratch:
        sample = scratch.materialize(
            _with_host_and_path(hashed_df.orderBy("draw").limit(max_urls))
        )
        sample = sample.withColumn("fold", pmod("draw", lit(_FOLDS)))
        block_rate = sample.agg(avg("blocked")).first()[0] or 0.0
        suffix_labels = sample.select(
            "fold", "blocked", explode(array(*_suffix_hashes())).alias("suffix")
        )
        count_exprs = count("*").alias("urls"), F.sum("blocked").alias("blocks")
        suffix_counts = materialize(suffix_labels.groupBy("suffix").agg(*count_exprs))
        if block_rate in (0, 1):
            return UrlModel(block_rate, suffix_counts, None)
        other_folds = array_remove(sequence(lit(0), lit(_FOLDS - 1)), col("fold"))
        out_of_fold = suffix_labels.withColumn("fold", explode(other_folds)).groupBy(
            "suffix", "fold"
        )
        train_df = _with_features(
            sample, out_of_fold.agg(*count_exprs), block_rate, "fold"
        )
        train_df = train_df.select("draw", "features", col("blocked").alias("label"))
        # Write a single sorted file so training is deterministic regardless of input partitioning.
        train_df = scratch.materialize(
            train_df.repartition(1).sortWithinPartitions("draw")
        )
        classifier = GBTClassifier(
            maxIter=num_trees, maxDepth=max_depth, stepSize=0.3, seed=seed
        )
        return UrlModel(block_rate, suffix_counts, classifier.fit(train_df))


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `block_score` to a DataFrame with a `url` column.

    The longest matching rule wins; ties go to the longer host, then to the block rule. If no rule
    matches, a URL is blocked when its score exceeds 0.5.
    """
    df = _with_host_and_path(
        pages.select("url", struct(pages.drop(*_RESULT_COLUMNS)["*"]).alias("page"))
    )
    if model.trees is None:
        df = df.withColumn("block_score", lit(model.block_rate))
    else:
        df = model.trees.transform(_with_features(df, model.suffixes, model.block_rate))
        df = df.withColumn("block_score", vector_to_array(col("probability"))[1])
    rule_match = _match_rule(rules)
    model_verdict = when(col("block_score") > 0.5, BLOCK).otherwise(ALLOW)
    classified = df.withColumns(
        {
            "rule": rule_match.rule,
            "verdict": coalesce(rule_match.verdict, model_verdict),
        }
    )
    return classified.select("page.*", *_RESULT_COLUMNS)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host after the first `://`, and the path up to `?` or `#`."""
    url = coalesce(url, lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy of `text`, in bits."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return acc - probability * log2(probability)

    characters = array_distinct(regexp_extract_all(text, lit("(?s)."), 0))
    return aggregate(characters, lit(0.0), add_entropy_term)


def _with_host_and_path(df: DataFrame) -> DataFrame:
    return df.withColumns(dict(zip(("host", "path"), host_and_path(col("url")))))


def _match_rule(rules: Sequence[Rule]) -> Column:
    def build_match_expr(rule: Rule) -> Column:
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {rule.verdict}")
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        outcome = struct(
            lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        return when(host_matches & col("path").startswith(rule.path), outcome)

    ranked = sorted(
        rules, key=lambda rule: (len(rule.name), len(rule.host), rule.verdict)
    )
    no_match = lit(None).cast("struct<rule string, verdict string>")
    return coalesce(*map(build_match_expr, reversed(ranked)), no_match)


def _suffix_hashes() -> list[Column]:
    """Return hashes of the top-level domain, the last two host labels, and the file extension."""
    host = regexp_replace("host", r":\d*$", "")
    return [
        xxhash64(lit("top"), substring_index(host, ".", -1)),
        xxhash64(lit("domain"), substring_index(host, ".", -2)),
        xxhash64(lit("file"), lower(regexp_extract("path", r"\.(\w{1,8})$", 1))),
    ]


def _with_features(
    df: DataFrame, suffix_counts: DataFrame, block_rate: float, *extra_join_keys: str
) -> DataFrame:
    df = df.withColumn(
        "features", array(*(x.cast("double") for x in _lexical_features()))
    )
    url_count = zeroifnull("urls")
    block_count = zeroifnull("blocks")
    smoothed_rate = (block_count + _SMOOTHING_WEIGHT * block_rate) / (
        url_count + _SMOOTHING_WEIGHT
    )
    for suffix in _suffix_hashes():
        df = df.withColumn("suffix", suffix)
        df = df.join(broadcast(suffix_counts), ["suffix", *extra_join_keys], "left")
        df = df.withColumn(
            "features", concat("features", array(smoothed_rate, log1p(url_count)))
        )
        df = df.drop("suffix", "urls", "blocks")
    return df.withColumn("features", array_to_vector(col("features")))


def _lexical_features() -> list[Column]:
    url = coalesce("url", lit(""))
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def match_count(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def match_ratio(text: Column, pattern: str) -> Column:
        return match_count(text, pattern) / greatest(length(text), lit(1))

    return [
        *(length(part) for part in (url, host, path, query)),
        *(match_ratio(part, "[0-9]") for part in (url, host)),
        *(entropy(part) for part in (url, host)),
        match_count(host, "[^.]+"),
        match_count(host, "-"),
        match_ratio(host, "[aeiou]"),
        match_count(path, "[^/]+"),
        match_count(query, "[^&;]+"),
        match_count(url, "[%@]"),
        lower(url).startswith("https:"),
    ]
