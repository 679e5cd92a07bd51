"""Spot signatures (Theobald, Siddharth and Paepcke, 2008), using only DataFrame functions.

Stop words are frequent in prose and rare in menus, lists and captions. Each one anchors a signature
made of that word and the next few content words, so a text's signature set fingerprints its prose.
Sets are compared by Jaccard similarity. Sets of very different lengths cannot be similar, so they
are partitioned by length and compared only within the same or adjacent partitions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    asc_nulls_first,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from pixelferry.llm.frames import salted_lookup_join, sanitize_text
from pixelferry.llm.words import COMMON_WORDS
from pixelferry.sinks.tables import materialize

# Tolerance on the pruning bounds, so that rounding never drops a pair exactly at the threshold.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SpotRule:
    """Configuration for building spot signatures.

    Attributes:
        anchors: Lowercase words that start a signature. All other words are content words.
        chain_length: Number of content words per signature, or fewer at the end of the text.
        distance: Stride between the content words selected after the anchor.
    """

    anchors: tuple[str, ...] = COMMON_WORDS
    chain_length: int = 3
    distance: int = 1


@dataclass(frozen=True)
class FingerprintMatches:
    """Equivalence classes of documents with identical fingerprints, and the links between them.

    Each class is identified by its smallest document id.

    Attributes:
        members: The id column and ``class_id`` for every input row.
        links: ``left_class``, ``right_class`` and ``similarity``, with one row per similar pair.
    """

    members: DataFrame
    links: DataFrame


def spot_signatures(text: str = "text", rule: SpotRule = SpotRule()) -> Column:
    """Return the fingerprint of each full text: its distinct 64-bit signatures, sorted ascending.

    Words are lowercased runs of letters and digits. If no anchor is followed by a content word, as
    in a list or another language, every word is treated as both anchor and content. Null texts and
    texts without words yield an empty array. The fingerprint depends only on the text, so identical
    texts have identical fingerprints.
    """

    def is_anchor(word: Column) -> Column:
        return word.isin(*rule.anchors)

    def hash_chain(anchor: Column, content_words: Column, start: Column) -> Column:
        offsets = range(
            rule.distance - 1, rule.distance * rule.chain_length, rule.distance
        )
        return xxhash64(
            anchor, *(get(content_words, start + offset) for offset in offsets)
        )

    def build_anchored_signatures(words: Column, content_words: Column) -> Column:
        anchor_positions = array_compact(
            transform(words, lambda word, i: when(is_anchor(word), i))
        )

        def hash_at_anchor(position: Column, anchors_before: Column) -> Column:
            start = position - anchors_before
            return when(
                start < size(content_words),
                hash_chain(get(words, position), content_words, start),
            )

        return array_compact(transform(anchor_positions, hash_at_anchor))

    def build_signatures(words: Column) -> Column:
        content_words = F.filter(words, lambda word: ~is_anchor(word))
        fallback = transform(words, lambda word, i: hash_chain(word, words, i + 1))
        return _evaluate_once(
            _evaluate_once(
                content_words, lambda content: build_anchored_signatures(words, content)
            ),
            lambda anchored: when(size(anchored) > 0, anchored).otherwise(fallback),
        )

    words = regexp_extract_all(
        lower(sanitize_text(text)), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return sort_array(array_distinct(_evaluate_once(words, build_signatures)))


def length_partition(length: Column, threshold: float) -> Column:
    """Partition sets by length so that pairs meeting ``threshold`` are at most one index apart."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return floor(log(greatest(length, lit(1))) / -math.log(threshold - _EPSILON))


def pruned_jaccard(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the exact Jaccard similarity of two fingerprints, or null if below ``threshold``.

    Sets are intersected only if their lengths allow a match. Two empty sets have similarity 1.
    """
    min_size = least(size(left), size(right))
    max_size = greatest(size(left), size(right))

    def compute_similarity(overlap: Column) -> Column:
        jaccard = coalesce(try_divide(overlap, min_size + max_size - overlap), lit(1.0))
        return when(jaccard >= threshold, jaccard)

    can_match = min_size >= (threshold - _EPSILON) * max_size
    return when(
        can_match,
        _evaluate_once(size(array_intersect(left, right)), compute_similarity),
    )


def match_fingerprints(
    docs: DataFrame,
    threshold: float = 0.8,
    *,
    rule: SpotRule = SpotRule(),
    id_column: str = "doc_id",
    text: str = "text",
) -> FingerprintMatches:
    """Find all pairs of classes whose fingerprint similarity is at least ``threshold``.

    The result is exact. Every row is assigned to a class, including duplicate rows and rows with
    null ids. Texts without words form a single class. Other columns are ignored.
    """
    fingerprints = docs.select(
        col(id_column).alias("id"), spot_signatures(text, rule).alias("spots")
    )
    fingerprints = fingerprints.withColumn(
        "digest", unhex(fingerprint_digest(col("spots")))
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    classes = fingerprints.groupBy("digest").agg(
        F.min("id").alias("class_id"),
        count("*").alias("n_rows"),
        first("spots").alias("spots"),
    )
    classes = materialize(
        classes.withColumn("key", monotonically_increasing_id()), "classes"
    )
    class_lookup = classes.select("digest", "class_id", "n_rows")
    members = salted_lookup_join(
        fingerprints, class_lookup, {"digest": col("digest")}, "class", col("id")
    )

    def alias_classes(prefix: str) -> DataFrame:
        return classes.select("key", "class_id", "spots").toDF(
            prefix, f"{prefix}_id", f"{prefix}_spots"
        )

    pairs = (
        _generate_candidate_pairs(classes, threshold)
        .join(alias_classes("a"), "a")
        .join(alias_classes("b"), "b")
    )
    is_ordered = coalesce(col("a_id") <= col("b_id"), isnull("b_id"))
    links = pairs.select(
        when(is_ordered, col("a_id")).otherwise(col("b_id")).alias("left_class"),
        when(is_ordered, col("b_id")).otherwise(col("a_id")).alias("right_class"),
        pruned_jaccard(col("a_spots"), col("b_spots"), threshold).alias("similarity"),
    )
    return FingerprintMatches(
        members.select(col("id").alias(id_column), "class.class_id"),
        links.where(col("similarity").isNotNull()),
    )


def fingerprint_digest(signatures: Column) -> Column:
    """Return the SHA-256 digest of a fingerprint as 64 hexadecimal digits."""
    return sha2(array_join(signatures.cast("array<string>"), " "), 256)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and apply ``func`` to the result.

    Spark would otherwise re-evaluate an expression inside a lambda for every array element.
    """
    return get(transform(array(value), func), 0)


def _generate_candidate_pairs(classes: DataFrame, threshold: float) -> DataFrame:
    """Return candidate key pairs, ``a`` and ``b``, as a superset of the similar pairs.

    Uses prefix filtering: with each set sorted by ascending signature frequency, similar sets must
    share a signature in their prefixes. Only prefixes are indexed, which keeps frequent signatures
    out of the inverted index.
    """
    lower_bound = threshold - _EPSILON
    spots = classes.select(
        "key", size("spots").alias("length"), explode("spots").alias("spot")
    )
    shared_spots = (
        spots.groupBy("spot").agg(count("*").alias("n_rows")).where(col("n_rows") > 1)
    )
    spots_with_counts = salted_lookup_join(
        spots, shared_spots, {"spot": col("spot")}, "shared", col("key")
    )
    frequency_window = Window.partitionBy("key").orderBy(
        asc_nulls_first("shared.n_rows"), "spot"
    )
    postings = (
        spots_with_counts.withColumn(
            "left", col("length") - row_number().over(frequency_window) + 1
        )
        .where(col("shared").isNotNull() & (col("left") >= lower_bound * col("length")))
        .select("spot", "key", "length", "left")
        .withColumn("partition", length_partition(col("length"), threshold))
    )
    postings = materialize(postings, "postings")

    posting = struct("length", "key", "left")
    probe_partitions = explode(array(col("partition"), col("partition") + 1)).alias(
        "partition"
    )
    joined = postings.select("spot", probe_partitions, posting.alias("a")).join(
        postings.select("spot", "partition", posting.alias("b")), ["spot", "partition"]
    )
    # Positional filter: two sets can only overlap from their first shared signature onward.
    min_overlap = lower_bound / (1 + lower_bound) * (col("a.length") + col("b.length"))
    candidates = joined.where(
        (col("a") < col("b")) & (least("a.left", "b.left") >= min_overlap)
    )
    return candidates.select(
        col("a.key").alias("a"), col("b.key").alias("b")
    ).distinct()
