"""Remove exact and near-duplicate lines across a corpus, using only Spark SQL.

Each line is normalised to its words (lowercased runs of letters). Lines with the same words are
exact duplicates, regardless of punctuation, spacing or numbers. Two lines match if their word-level
edit similarity reaches the threshold. In each connected component, only the first occurrence in
(`doc_id`, line number) order is kept. The result is the same as an all-pairs comparison.

Candidate pairs come from two kinds of blocking key:
- Blocks of a 64-bit SimHash of the line's set of words. By the pigeonhole principle, all lines
  within `blocks - matching_blocks` bits share a key (Manku et al., "Detecting Near-Duplicates for
  Web Crawling", 2007). These keys pair near-duplicates even when all their n-grams are common.
- The line's rarest n-grams of up to four words (prefix filtering), which has no false negatives. An
  edit changes at most four n-grams, so if each line selects one more than its edits can change,
  matching lines both select their rarest shared n-gram (Xiao et al., "Ed-Join", 2008).

A line with more unshared n-grams than its edits can change has no match and gets no keys. Lines
that mostly share a template but do not match are compared pairwise in tiles, at quadratic cost.

Edge cases:
- Lines with no letters, including blank lines, are always kept. Null and empty texts are unchanged.
- Rows with the same id and text are one document and get the same result. Different texts with the
  same id are separate documents, ordered by their hashes.
- Rows with a null id are unchanged and do not affect other rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    bit_count,
    coalesce,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    decode,
    desc,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    isnull,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from txnwatch.llm.linking import verified_groups
from txnwatch.llm.recurrence import recurring_keys, tag_from_hash
from txnwatch.llm.tables import text_version, unique_column_name
from txnwatch.operators.salting import salted_join
from txnwatch.session import defaulting, overriding
from txnwatch.sources.scratch import IntermediateTables, materialize

# Matches a run of letters and marks. Most words have no marks, and one character class is faster
# to match than two.
_LETTERS_PATTERN = r"[\p{L}\p{M}]\p{L}*[\p{L}\p{M}]*"

# Floating-point tolerance, so that a product such as (1 - 0.8) * 10 does not round down to 1.
_EPSILON = 1e-9

# Use a shuffled hash join when every partition is under this size, to avoid sorting narrow rows.
_HASH_JOIN_CONFIG = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}

# Dictionary encoding does not help with hashes. Files are kept small because a downstream task
# loads all the n-grams of one file.
_WORD_FILE_CONFIG = {
    "parquet.enable.dictionary": "false",
    "spark.sql.files.maxRecordsPerFile": "120000",
}

# Casting an integer to binary requires ANSI mode off, but only while the DataFrame is being defined.
_BYTE_CAST_CONFIG = {"spark.sql.ansi.enabled": "false"}

# The sketch comparison is a large expression, and the JVM won't JIT-compile methods over this size.
_CODEGEN_CONFIG = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# In a large corpus most bigrams recur by chance, but far fewer n-grams of this size do.
_MAX_NGRAM_SIZE = 4

# Sample about this many words to detect hot n-grams that would overload a single task. The sample
# affects only how work is distributed, never the result.
_SAMPLE_WORDS = 1_000_000
_COMMON_USES = 16
_MAX_COMMON_NGRAMS = 20_000

# Each column holds 64 parity bits. A bit is set if an odd number of the line's words hash to it.
_PARITY_COLUMNS = [f"parity{part}" for part in range(4)]

# Repeated words cancel out in the parity bits, so each of these columns packs four 16-bit counts of
# the words that hash to them. They are filled only for lines too short to overflow a counter.
_COUNTER_COLUMNS = [f"tally{part}" for part in range(len(_PARITY_COLUMNS))]
_MAX_COUNTED_WORDS = (1 << 15) - 1


@dataclass(frozen=True)
class FuzzyLineConfig:
    """Settings for near-duplicate line matching.

    Only `threshold` affects the result. The other fields tune the SimHash keys, which pair lines
    that agree on `matching_blocks` of the `blocks` and are within Hamming distance `max_distance`.
    The default 25-bit keys suit up to a few billion distinct lines; beyond that, raise both block
    counts by one or two.
    """

    threshold: float = 0.8
    blocks: int = 5
    matching_blocks: int = 2
    max_distance: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @property
    def span(self) -> int:
        """The n-gram size, small enough that matching lines always share an n-gram."""
        return max(
            n for n in range(1, _MAX_NGRAM_SIZE + 1) if n * (1 - self.threshold) <= 1
        )

    @property
    def overhang(self) -> int:
        """The padding at each end of a line, so that it has more n-grams than edits can change."""
        return min(self.span - 1, (self.span + 1) // 2)

    def masks(self) -> list[int]:
        """Return a signed 64-bit mask for each combination of matching blocks."""
        offsets = [64 * block // self.blocks for block in range(self.blocks + 1)]
        block_masks = [
            (1 << end) - (1 << start) for start, end in zip(offsets, offsets[1:])
        ]
        masks = map(sum, combinations(block_masks, self.matching_blocks))
        return [mask - (mask >> 63 << 64) for mask in masks]


def drop_duplicate_lines(
    documents: DataFrame,
    method: FuzzyLineConfig = FuzzyLineConfig(),
    count_as: str = "lines_removed",
) -> DataFrame:
    """Remove duplicate lines from `text` and record the number removed in column `count_as`.

    Every row is returned, even if its text becomes empty. Other columns are unchanged.
    """
    dropped_col, version_col = (
        unique_column_name(documents, name) for name in ("dropped", "version")
    )
    duplicates_by_doc = materialize(
        find_duplicate_lines(documents, method)
        .groupBy("doc_id", F.col("version").alias(version_col))
        .agg(sort_array(collect_list("line")).alias(dropped_col))
    )
    # The line numbers are never larger than the texts, and a hash join avoids sorting the texts.
    joined = documents.withColumn(version_col, text_version()).join(
        duplicates_by_doc.hint("shuffle_hash"), ["doc_id", version_col], "left"
    )
    deduplicated = joined.withColumns(
        {
            "text": when(isnull(dropped_col), F.col("text")).otherwise(
                _remove_lines(F.col(dropped_col))
            ),
            count_as: coalesce(array_size(dropped_col), lit(0)),
        }
    )
    return deduplicated.drop(dropped_col, version_col)


def find_duplicate_lines(
    documents: DataFrame, method: FuzzyLineConfig = FuzzyLineConfig()
) -> DataFrame:
    """Return (`doc_id`, `version`, `line`) for every occurrence but the first in its component.

    `version` is the document's `text_version`, and line numbers are zero-based.
    """
    texts = documents.select("doc_id", "text").filter("doc_id IS NOT NULL")
    with IntermediateTables() as scratch, defaulting(
        texts.sparkSession, _HASH_JOIN_CONFIG | _WORD_FILE_CONFIG
    ):
        occurrences = scratch.materialize(_encode_lines(_explode_lines(texts)))
        distinct_lines = scratch.materialize(
            occurrences.groupBy("digest").agg(
                F.min(_node_key()).alias("node"),
                *(F.first(name).alias(name) for name in ("words", "codes")),
            )
        )
        first_occurrences = distinct_lines.select("node.*")
        exact_duplicates = scratch.materialize(
            occurrences.select(first_occurrences.columns).join(
                first_occurrences, first_occurrences.columns, "anti"
            )
        )
        scratch.release(occurrences)
        ngram_buckets = _find_rarest_ngrams(distinct_lines, method, scratch)
        scratch.release(distinct_lines)
        lines = scratch.materialize(_get_candidate_lines(texts, ngram_buckets))
        sketches = scratch.materialize(_compute_sketches(lines))
        simhash_buckets = _find_shared_buckets(sketches, method, scratch)
        simhash_members = salted_join(
            sketches, simhash_buckets, "fingerprint", spread_by="node"
        )
        ngram_members = ngram_buckets.join(sketches, "node").withColumn(
            "bucket", explode("bucket")
        )
        members = simhash_members.unionByName(ngram_members).select(
            "bucket", "node", "sketch"
        )
        members, contents = scratch.materialize(members), scratch.materialize(
            _contents(lines)
        )
        scratch.release(ngram_buckets, sketches, simhash_buckets, lines)
        with defaulting(texts.sparkSession, _CODEGEN_CONFIG):
            components = verified_groups(
                members,
                contents,
                partial(_is_candidate_pair, method=method),
                partial(_alike, method=method),
            )
        near_duplicates = components.filter("node <> component").select("node.*")
        return materialize(
            _decode_positions(exact_duplicates.unionByName(near_duplicates).distinct())
        )


def line_fingerprints(texts: DataFrame) -> DataFrame:
    """Return (`doc_id`, `place`, `words`, `digest`, `fingerprint`) for each line with words."""
    return _compute_simhashes(_explode_lines(texts)).drop(
        *_PARITY_COLUMNS, *_COUNTER_COLUMNS
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return (`doc_id`, `place`, `normal`, `words`, `digest`) for each line with words."""
    lines = texts.withColumn("version", text_version()).select(
        "doc_id", "version", posexplode(split("text", "\n")).alias("line", "text")
    )
    return _filter_lines_with_words(lines)


def _encode_lines(lines: DataFrame) -> DataFrame:
    """Replace `normal` with `codes`, which concatenates two bytes of each word's hash.

    This stores a line as one binary value, with each n-gram a substring of it. Hash collisions only
    add extra candidates.
    """
    with overriding(lines.sparkSession, _BYTE_CAST_CONFIG):
        codes = _pack_bytes(F.col("normal").cast("array<smallint>"))
        return lines.withColumn("codes", codes).drop("normal")


def _pack_bytes(numbers: Column) -> Column:
    """Pack an integer array into big-endian bytes. Requires `_BYTE_CAST_CONFIG`."""
    return concat_ws("", numbers.cast("array<binary>").cast("array<string>")).cast(
        "binary"
    )


def _get_candidate_lines(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Rebuild one `_explode_lines` row per node. Texts are cheaper to shuffle than word hashes."""
    positions = _decode_positions(candidates.select("node.*"))
    positions = positions.groupBy("doc_id", "version").agg(
        collect_list("line").alias("line")
    )
    candidate_docs = texts.withColumn("version", text_version()).join(
        positions.hint("shuffle_hash"), ["doc_id", "version"]
    )
    lines = candidate_docs.withColumn("text", split("text", "\n")).withColumn(
        "line", explode("line")
    )
    lines = lines.withColumn("text", get("text", "line"))
    return _filter_lines_with_words(lines.distinct())


def _filter_lines_with_words(lines: DataFrame) -> DataFrame:
    # The explode makes Spark compute the word hashes once, rather than in each expression below.
    lines = lines.select(
        "doc_id",
        _encode_position(),
        explode(array(_word_hashes("text"))).alias("normal"),
    )
    lines = lines.selectExpr("*", "size(normal) AS words", "xxhash64(normal) AS digest")
    return lines.filter("words > 0")


def _compute_simhashes(lines: DataFrame) -> DataFrame:
    """Compute each line's SimHash by a per-bit majority vote over its distinct word hashes.

    Each sum counts two bit positions, one per 32-bit half. The whole vote runs as one
    code-generated aggregation, which also computes the parity bits and counters over all words.
    """
    hashes = (
        lines.withColumn("once", array_distinct("normal"))
        .select("*", posexplode("normal").alias("position", "word"))
        .withColumn("hash", get("once", "position"))
        .selectExpr(
            "*", "coalesce(hash, 0L) AS vote", "shiftleft(1L, int(word & 63)) AS flip"
        )
        .withColumn("part", expr(f"pmod(word >> 6, {len(_PARITY_COLUMNS)})"))
        .selectExpr(
            "*", f"bigint(words <= {_MAX_COUNTED_WORDS}) << int(word & 48) AS stroke"
        )
    )
    lane_mask = 1 << 32 | 1
    votes = hashes.groupBy("doc_id", "place", "words", "digest").agg(
        expr(f"({(1 << 30) - 1} - count(hash) DIV 2) * {lane_mask}").alias("bias"),
        *(
            expr(f"sum((vote >>> {bit}) & {lane_mask}) AS votes{bit}")
            for bit in range(32)
        ),
        *(
            expr(f"bit_xor(if(part = {i}, flip, 0L)) {name}")
            for i, name in enumerate(_PARITY_COLUMNS)
        ),
        *(
            expr(f"sum(if(part = {i}, stroke, 0L)) {name}")
            for i, name in enumerate(_COUNTER_COLUMNS)
        ),
    )
    # After adding the bias, only a majority count carries into bit 30 of its half.
    bits = (
        f"((((votes{bit} + bias) >> 30) & {lane_mask}) << {bit})" for bit in range(32)
    )
    fingerprint = f"{' | '.join(bits)} AS fingerprint"
    return votes.selectExpr(
        "doc_id",
        "place",
        "words",
        "digest",
        fingerprint,
        *_PARITY_COLUMNS,
        *_COUNTER_COLUMNS,
    )


def _encode_position() -> Column:
    """Pack `version` and `line` into one bigint to keep shuffled rows narrow."""
    return expr("shiftleft(bigint(version), 32) | line").alias("place")


def _node_key() -> Column:
    return struct("doc_id", "place").alias("node")


def _decode_positions(positions: DataFrame) -> DataFrame:
    return positions.selectExpr(
        "doc_id", "int(place >> 32) version", f"int(place & {2**31 - 1}) line"
    )


def _word_hashes(line: Column | str) -> Column:
    """Hash each word. Integers are much cheaper to compare and deduplicate than strings."""
    words = regexp_extract_all(lower(line), lit(_LETTERS_PATTERN), 0)
    return transform(words, lambda word: xxhash64(word))


def _extract_ngrams(lines: DataFrame, method: FuzzyLineConfig) -> DataFrame:
    """Return the n-gram hash (`phrase`) at each position of lines long enough to allow an edit."""
    eligible_lines = lines.filter(
        _allowed_edits(F.col("words"), F.col("words") + 1, method) > 0
    )
    start_expr = f"explode(sequence({-method.overhang}, words - {method.span - method.overhang}))"
    ngram_expr = f"substring(codes, 2 * greatest(start, 0) + 1, 2 * ({method.span} + least(start, 0)))"
    exploded = eligible_lines.withColumn("start", expr(start_expr))
    return exploded.selectExpr(
        "digest", f"xxhash64({ngram_expr}, least(start, 0)) AS phrase"
    )


def _find_rarest_ngrams(
    lines: DataFrame, method: FuzzyLineConfig, scratch: IntermediateTables
) -> DataFrame:
    """Return `node` and a `bucket` array for each distinct line that may have a match.

    An n-gram's bucket is keyed by the min and max digest of the lines that contain it. Merging
    buckets this way loses no candidates, and pairs two near-duplicates once, however many n-grams
    they share.
    """
    words_per_file = lines.groupBy("_metadata.file_path").agg(
        F.sum("words").alias("words")
    )
    total_words, max_file_words = (
        n or 0 for n in words_per_file.agg(F.sum("words"), F.max("words")).first()
    )
    occurrences = _extract_ngrams(lines, method).select(
        F.col("phrase").alias("key"),
        tag_from_hash("digest").alias("tag"),
        F.col("digest").alias("salt"),
    )
    with IntermediateTables() as local_scratch:
        hot_keys = local_scratch.materialize(
            _sample_common_ngrams(lines, total_words, method)
        )
        shared_buckets = recurring_keys(
            occurrences,
            hot_keys.withColumnRenamed("phrase", "key"),
            total_words,
            max_file_words,
            local_scratch,
        )
        return scratch.materialize(
            _select_rarest_buckets(shared_buckets, lines, method)
        )


def _sample_common_ngrams(
    lines: DataFrame, total_words: int, method: FuzzyLineConfig
) -> DataFrame:
    """Estimate (`phrase`, `uses`, `bucket`) for the most frequent n-grams from a sample.

    Estimates are enough, as any n-gram ordering is valid provided all lines use the same one.
    """
    stride = 1 + total_words // _SAMPLE_WORDS
    sample = lines.filter(f"pmod(digest, {stride}) = 0")
    return (
        _extract_ngrams(sample, method)
        .groupBy("phrase")
        .agg(
            (count("*") * stride).alias("uses"),
            xxhash64(F.min("digest"), F.max("digest")).alias("bucket"),
        )
        .filter(F.col("uses") >= _COMMON_USES * stride)
        .orderBy(desc("uses"), "phrase")
        .limit(_MAX_COMMON_NGRAMS)
    )


def _select_rarest_buckets(
    shared_buckets: DataFrame, distinct_lines: DataFrame, method: FuzzyLineConfig
) -> DataFrame:
    """Return each line's shared buckets, skipping its `min_overlap - 1` most frequent n-grams.

    A longer matching line allows more edits, but its extra words are insertions, which each change
    one fewer n-gram. A line's own length therefore bounds how many of its n-grams can change. Tag
    collisions combine the position counts of different lines, which only adds buckets.
    """
    num_words = F.col("words")
    max_changed = floor(
        method.span * (1 - method.threshold) * num_words + method.span * _EPSILON
    )
    min_overlap = num_words + 2 * method.overhang - method.span + 1 - max_changed
    frequency_window = Window.partitionBy("tag").orderBy(desc("uses"), "bucket")
    cumulative_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        shared_buckets.withColumn("places", F.sum("places").over(cumulative_window))
        .join(distinct_lines.withColumn("tag", tag_from_hash("digest")), "tag")
        .filter(F.col("places") >= min_overlap)
        .groupBy("tag", "node")
        .agg(collect_set("bucket").alias("bucket"))
        .drop("tag")
    )


def _compute_sketches(lines: DataFrame) -> DataFrame:
    """Return (`node`, `fingerprint`, `sketch`). Sketches give a lower bound on edit distance."""
    sketch = struct("fingerprint", "words", *_PARITY_COLUMNS, *_COUNTER_COLUMNS)
    return _compute_simhashes(lines).select(
        _node_key(), "fingerprint", sketch.alias("sketch")
    )


def _find_shared_buckets(
    sketches: DataFrame, method: FuzzyLineConfig, scratch: IntermediateTables
) -> DataFrame:
    """Return (`fingerprint`, `bucket`) for fingerprints with a near neighbour or multiple lines.

    The semi-join runs on distinct fingerprints and returns each once per bucket, however many
    neighbours it has.
    """
    fingerprint_counts = scratch.materialize(sketches.groupBy("fingerprint").count())
    bucket_keys = (
        xxhash64(lit(table_index), F.col("fingerprint").bitwiseAND(mask))
        for table_index, mask in enumerate(method.masks())
    )
    buckets = fingerprint_counts.select(
        "fingerprint", explode(array(*bucket_keys)).alias("bucket")
    )
    distance = expr("bit_count(own.fingerprint ^ other.fingerprint)")
    join_condition = expr("own.bucket = other.bucket") & distance.between(
        1, method.max_distance
    )
    near_matches = buckets.alias("own").join(
        buckets.alias("other"), join_condition, "semi"
    )
    exact_matches = fingerprint_counts.filter("count > 1").select(
        "fingerprint", xxhash64("fingerprint")
    )
    return scratch.materialize(near_matches.union(exact_matches))


def _contents(lines: DataFrame) -> DataFrame:
    """Encode each candidate line as one character per word, so `levenshtein` counts word edits.

    Each word hash maps to one of the 2^20 Unicode supplementary code points.
    """
    code_points = expr(
        f"transform(normal, word -> int(word & {(1 << 20) - 1}) + {1 << 16})"
    )
    with overriding(lines.sparkSession, _BYTE_CAST_CONFIG):
        return lines.select(
            _node_key(), decode(_pack_bytes(code_points), "UTF-32").alias("content")
        )


def _allowed_edits(
    first_length: Column, second_length: Column, method: FuzzyLineConfig
) -> Column:
    max_length = greatest(first_length, second_length)
    return floor((1 - method.threshold) * max_length + _EPSILON).cast("int")


def _is_candidate_pair(
    first: Column, second: Column, method: FuzzyLineConfig
) -> Column:
    """Check from their sketches whether two lines could be within the allowed edit distance.

    A substitution flips at most two parity bits; an insertion or deletion flips one. The counters
    obey the same bound, and also distinguish lines that repeat a few words many times.
    """
    parity_diff = sum(
        bit_count(first[name].bitwiseXOR(second[name])) for name in _PARITY_COLUMNS
    )
    length_diff = F.abs(first.words - second.words)
    max_edits = _allowed_edits(first.words, second.words, method)
    counter_diff = sum(
        F.abs(a - b) for a, b in zip(_unpack_counters(first), _unpack_counters(second))
    )
    skip_counters = greatest(first.words, second.words) > _MAX_COUNTED_WORDS
    max_diff = 2 * max_edits - length_diff
    return (
        (length_diff <= max_edits)
        & (parity_diff <= max_diff)
        & (skip_counters | (counter_diff <= max_diff))
    )


def _unpack_counters(sketch: Column) -> list[Column]:
    packed_cols = (sketch[name] for name in _COUNTER_COLUMNS)
    return [
        shiftright(col, shift).bitwiseAND(0xFFFF)
        for col in packed_cols
        for shift in range(0, 64, 16)
    ]


def _alike(pairs: DataFrame, method: FuzzyLineConfig) -> DataFrame:
    """Keep the pairs within the allowed edit distance.

    Most candidates differ by only a few words, so a narrow Levenshtein band is tried first.
    """
    max_edits = _allowed_edits(length("low_content"), length("high_content"), method)
    return pairs.withColumn("allowed", max_edits).filter(
        "levenshtein(low_content, high_content, int(ceil(allowed / 6))) >= 0"
        " OR levenshtein(low_content, high_content, allowed) >= 0"
    )


def _remove_lines(line_numbers: Column) -> Column:
    """Remove the given lines from `text` by concatenating the slices between them."""

    def join_remaining_lines(lines: Column) -> Column:
        lower_bounds = concat(array(lit(-1)), line_numbers)
        upper_bounds = concat(line_numbers, array(size(lines)))
        slices = zip_with(
            lower_bounds, upper_bounds, lambda a, b: F.slice(lines, a + 2, b - a - 1)
        )
        return array_join(flatten(slices), "\n")

    # A lambda's argument is evaluated once, so the text is not split again for each slice.
    return transform(array(split("text", "\n")), join_remaining_lines)[0]
