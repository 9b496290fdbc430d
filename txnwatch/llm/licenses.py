"""Detect license declarations with a trained paragraph classifier evaluated in pure Spark SQL.

A paragraph's features are its unigrams and bigrams that occur in any license template. A
multinomial logistic regression over these sparse features predicts the license family. It is
trained on noisy copies of the templates mixed with prose from the corpus. The unknown class is
trained on unmixed prose and on template fragments that simulate passing mentions. Platt scaling on
held-out examples calibrates the probability that the predicted family is correct; below 0.5, the
paragraph is `unknown`. A prediction is confirmed if the paragraph contains most of the bigrams of
one of the family's templates.

Edge cases:
- Null texts, empty texts and documents with no declaration get no findings and license `unknown`.
- Rows with the same id are treated as one document. Rows with a null id are dropped.
- Each paragraph gets one family. A document's license is its most probable confirmed family, with
  ties broken by name. `families` lists all confirmed families.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    array_position,
    array_sort,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    exp,
    explode,
    expr,
    flatten,
    from_json,
    get,
    inline,
    lit,
    log,
    lower,
    min_by,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from txnwatch.llm.license_templates import UNKNOWN, standard_templates
from txnwatch.sources.scratch import IntermediateTables, materialize

_WORD_PATTERN = r"[\p{L}\p{N}]+"

# Each template yields _COPIES examples, which drop each feature with probability 1 / _DAMAGE.
_COPIES, _DAMAGE = 8, 12

# Each template also yields _SCRAPS negative examples, which keep each unigram with probability
# 1 / 2 and each bigram with probability 1 / _PAIRS_PER_SCRAP.
_SCRAPS, _PAIRS_PER_SCRAP = 4, 4

# Number of hash buckets used to pair examples with the prose paragraphs mixed into them.
_NUM_BUCKETS = 512

# One example in this many is held out for calibration.
_HOLDOUT_MODULUS = 4


@dataclass(frozen=True)
class LicenseScanConfig:
    """Templates, paragraph separator and confirmation threshold for a license scan.

    Extracted text has one paragraph per line; for hard-wrapped text, use a blank line as separator.
    At most `max_prose` paragraphs of the corpus are sampled as examples of the unknown class.
    """

    templates: Mapping[str, Sequence[str]] = field(default_factory=standard_templates)
    separator: str = "\n"
    min_similarity: float = 0.75
    max_prose: int = 4_000


@dataclass(frozen=True)
class _TemplateCatalog:
    """Featurized templates and their n-gram vocabulary. Label 0 is the unknown class."""

    families: list[str]
    grams: list[int]
    templates: list[dict]


@dataclass(frozen=True)
class _Classifier:
    """Per-class feature weights and intercepts, with Platt scaling parameters for the log-odds."""

    weights: list[list[float]]
    intercepts: list[float]
    slope: float = 1.0
    shift: float = 0.0


def scan_licenses(
    documents: DataFrame, method: LicenseScanConfig | None = None
) -> DataFrame:
    """Return (`doc_id`, `license`, `families`, `findings`) for every document.

    Each finding has the zero-based `paragraph` index, the predicted `family`, its calibrated
    `probability`, the `similarity` to the closest template, and whether it is `confirmed`.
    """
    method = method or LicenseScanConfig()
    texts = documents.select("doc_id", "text").filter("doc_id IS NOT NULL")
    catalog = _build_catalog(documents.sparkSession, method)
    with IntermediateTables() as scratch:
        paragraphs = scratch.materialize(_paragraph_features(texts, catalog, method))
        examples = _build_training_examples(paragraphs, catalog, method, scratch)
        predictions = _with_predictions(
            paragraphs, _fit_classifier(examples, catalog, scratch)
        )
        findings = materialize(
            _collect_findings(predictions.filter("probability >= 0.5"), catalog, method)
        )
    doc_findings = texts.select("doc_id").distinct().join(findings, "doc_id", "left")
    all_findings = coalesce(
        "findings", array().cast(findings.schema["findings"].dataType)
    )
    confirmed = F.filter(all_findings, lambda finding: finding.confirmed)
    sort_keys = transform(
        confirmed, lambda x: struct(-x.probability, x.family.alias("family"))
    )
    return doc_findings.select(
        "doc_id",
        coalesce(array_min(sort_keys).family, lit(UNKNOWN)).alias("license"),
        array_sort(array_distinct(confirmed.family)).alias("families"),
        all_findings.alias("findings"),
    )


def _ngram_hashes(paragraphs: DataFrame, *key_cols: str) -> DataFrame:
    """Hash every unigram and bigram in `text`, flagging bigrams with `is_pair`."""
    words = regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)
    # Explode a single-element array so the regex is evaluated once per row, not once per word.
    exploded = paragraphs.select(*key_cols, explode(array(words)).alias("words"))
    exploded = exploded.select(
        *key_cols, "words", posexplode("words").alias("place", "word")
    )
    bigram = expr("if(place > 0, xxhash64(get(words, place - 1), word), NULL)")
    ngrams = exploded.select(*key_cols, posexplode(array(xxhash64("word"), bigram)))
    return ngrams.selectExpr(*key_cols, "col AS gram", "pos = 1 AS is_pair").filter(
        "gram IS NOT NULL"
    )


def _build_catalog(spark: SparkSession, method: LicenseScanConfig) -> _TemplateCatalog:
    families = [UNKNOWN, *sorted(set(method.templates) - {UNKNOWN})]
    labeled_texts = [
        {"label": label, "text": text}
        for label, family in enumerate(families)
        for text in method.templates.get(family, ())
    ]
    templates = _literal_rows(spark, labeled_texts, "label int, text string")
    rows = sorted(
        _ngram_hashes(templates.withColumn("name", col("text")), "label", "name")
        .groupBy("label", "name")
        .agg(collect_set("gram"), collect_set(when(col("is_pair"), col("gram"))))
        .collect()
    )
    vocabulary = sorted({ngram for _, _, ngrams, _ in rows for ngram in ngrams})
    get_index = {ngram: index for index, ngram in enumerate(vocabulary)}.get
    template_features = [
        {
            "label": label,
            "present": sorted(map(get_index, ngrams)),
            "pairs": sorted(map(get_index, bigrams)),
        }
        for label, _, ngrams, bigrams in rows
    ]
    return _TemplateCatalog(families, vocabulary, template_features)


def _paragraph_features(
    texts: DataFrame, catalog: _TemplateCatalog, method: LicenseScanConfig
) -> DataFrame:
    """Return the feature indices `present` in each paragraph, omitting paragraphs with none.

    Only the template vocabulary is broadcast.
    """
    vocabulary_rows = [
        {"gram": ngram, "feature": index} for index, ngram in enumerate(catalog.grams)
    ]
    vocabulary = _literal_rows(
        texts.sparkSession, vocabulary_rows, "gram long, feature int"
    )
    paragraph_cols = posexplode(split("text", method.separator)).alias(
        "paragraph", "text"
    )
    ngrams = _ngram_hashes(
        texts.select("doc_id", paragraph_cols), "doc_id", "paragraph"
    )
    return (
        ngrams.join(broadcast(vocabulary), "gram")
        .groupBy("doc_id", "paragraph")
        .agg(sort_array(collect_set("feature")).alias("present"))
    )


def _build_training_examples(
    paragraphs: DataFrame,
    catalog: _TemplateCatalog,
    method: LicenseScanConfig,
    scratch: IntermediateTables,
) -> DataFrame:
    """Build (`label`, `present`, `draw`) examples from augmented templates and sampled prose.

    Prose that resembles a template is excluded because it may be a real declaration.
    """
    hashed = paragraphs.select("present", xxhash64("doc_id", "paragraph").alias("draw"))
    sample = scratch.materialize(hashed.orderBy("draw").limit(method.max_prose))
    template_bigrams = flatten(_template_bigrams(catalog))
    prose = scratch.materialize(
        sample.filter(_max_containment(template_bigrams) < method.min_similarity)
    )
    bucket = pmod(xxhash64("draw"), lit(_NUM_BUCKETS)).alias("lot")
    prose_by_bucket = prose.groupBy(bucket).agg(
        min_by("present", "draw").alias("around")
    )

    schema = "label int, present array<int>, pairs array<int>"
    copies = (
        _literal_rows(paragraphs.sparkSession, catalog.templates, schema)
        .withColumn("copy", explode(sequence(lit(-_SCRAPS), lit(_COPIES - 1))))
        .withColumn("draw", xxhash64("present", "copy"))
    )

    def should_keep(feature: Column) -> Column:
        sample_hash = xxhash64("draw", feature)
        modulus = when(array_contains("pairs", feature), _PAIRS_PER_SCRAP).otherwise(2)
        return when(col("copy") < 0, sample_hash % modulus == 0).otherwise(
            sample_hash % _DAMAGE != 0
        )

    sampled_features = F.filter("present", should_keep)
    mixed_features = when(col("copy") % 2 != 0, array_union(sampled_features, "around"))
    augmented = copies.withColumn("lot", bucket).join(
        broadcast(prose_by_bucket), "lot", "left"
    )
    augmented = augmented.select(
        expr("if(copy < 0, 0, label) AS label"),
        coalesce(mixed_features, sampled_features).alias("present"),
        "draw",
    )
    examples = augmented.unionByName(prose.withColumn("label", lit(0)))
    # Write a single sorted file so training is deterministic regardless of input partitioning.
    return scratch.materialize(
        examples.repartition(1).sortWithinPartitions("draw", "label")
    )


def _fit_classifier(
    examples: DataFrame, catalog: _TemplateCatalog, scratch: IntermediateTables
) -> _Classifier:
    is_held_out = col("draw") % _HOLDOUT_MODULUS == 0
    feature_names = [str(index) for index in range(len(catalog.grams))]
    vectors = CountVectorizerModel.from_vocabulary(
        feature_names, "names", "features"
    ).transform(
        examples.filter(~is_held_out).withColumn(
            "names", col("present").cast("array<string>")
        )
    )
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(catalog.families)}}
    model = LogisticRegression(
        family="multinomial", maxIter=60, regParam=1e-4, standardization=False
    ).fit(vectors.withMetadata("label", label_metadata))
    uncalibrated = _Classifier(
        model.coefficientMatrix.toArray().T.tolist(), list(model.interceptVector)
    )

    calibration_set = _with_predictions(
        examples.filter(is_held_out), uncalibrated
    ).select(
        array_to_vector(array("log_odds")).alias("features"),
        expr("int(family = label) AS label"),
    )
    platt = LogisticRegression(maxIter=25, regParam=1e-4).fit(
        scratch.materialize(calibration_set)
    )
    return _Classifier(
        uncalibrated.weights,
        uncalibrated.intercepts,
        float(platt.coefficients[0]),
        platt.intercept,
    )


def _with_predictions(paragraphs: DataFrame, classifier: _Classifier) -> DataFrame:
    """Add the most probable known `family`, its raw `log_odds` and its calibrated `probability`."""
    weights = _literal(classifier.weights, "array<array<double>>")
    logits = aggregate(
        "present",
        _literal(classifier.intercepts, "array<double>"),
        lambda acc, feature: zip_with(acc, weights[feature], lambda a, b: a + b),
    )
    known_logits = F.slice("logits", 2, len(classifier.intercepts) - 1)
    inverse_odds = aggregate(
        F.filter("logits", lambda _, label: label != col("family")),
        lit(1e-300),
        lambda acc, logit: acc + exp(logit - get("logits", "family")),
    )
    calibrated_log_odds = classifier.slope * col("log_odds") + classifier.shift
    return (
        paragraphs.withColumn("logits", explode(array(logits)))
        .withColumn(
            "family",
            explode(array(array_position(known_logits, array_max(known_logits)))),
        )
        .withColumn("family", col("family").cast("int"))
        .withColumn("log_odds", -log(inverse_odds))
        .withColumn("probability", 1 / (1 + exp(-calibrated_log_odds)))
    )


def _collect_findings(
    predictions: DataFrame, catalog: _TemplateCatalog, method: LicenseScanConfig
) -> DataFrame:
    similarity = _max_containment(get(_template_bigrams(catalog), "family"))
    finding = struct(
        "paragraph",
        get(lit(catalog.families), "family").alias("family"),
        "probability",
        "similarity",
        (col("similarity") >= method.min_similarity).alias("confirmed"),
    )
    by_document = predictions.withColumn("similarity", similarity).groupBy("doc_id")
    return by_document.agg(sort_array(collect_list(finding)).alias("findings"))


def _template_bigrams(catalog: _TemplateCatalog) -> Column:
    """Return each template's bigrams, grouped by class. The unknown class is left empty."""
    by_class: list[list[list[int]]] = [[] for _ in catalog.families]
    for template in catalog.templates:
        if template["label"] and template["pairs"]:
            by_class[template["label"]].append(template["pairs"])
    return _literal(by_class, "array<array<array<int>>>")


def _max_containment(templates: Column) -> Column:
    """Return the largest fraction of any template's bigrams contained in the paragraph."""

    def containment(bigrams: Column) -> Column:
        matched = F.filter(bigrams, lambda bigram: array_contains("present", bigram))
        return size(matched) / size(bigrams)

    return coalesce(array_max(transform(templates, containment)), lit(0.0))


def _literal(value: object, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def _literal_rows(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    one_row = spark.range(1, numPartitions=1)
    return one_row.select(inline(_literal(rows, f"array<struct<{schema}>>")))
