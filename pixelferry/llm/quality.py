"""Text quality scoring with weak supervision instead of manual labels.

Overlapping heuristic labeling functions vote on every text. Expectation-maximization estimates each
function's accuracy from their agreement (Dawid and Skene, 1979), which converts the votes into a
probability that the text is good. These soft labels train a linear scorer over hashed features,
which needs no thresholds and also covers texts on which the labeling functions abstain.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from pixelferry.llm import linear
from pixelferry.llm.frames import sanitize_text
from pixelferry.llm.linear import LinearModel, SampleBound, SparseRows
from pixelferry.llm.words import (
    COMMON_WORDS,
    TokenizedTexts,
    combine_hashes,
    hash_strings,
    apply_text_udf,
)
from pixelferry.session import scratch_folder
from pixelferry.sinks.tables import save_table

GOOD, ABSTAIN, BAD = 1, 0, -1
# Vote pattern counts are collected to the driver, and there can be 3 ** MAX_LABELING_FUNCTIONS.
MAX_LABELING_FUNCTIONS = 12

# Prior pseudo-counts of correct and incorrect votes for each labeling function.
_PRIOR_RIGHT, _PRIOR_WRONG = 4.0, 1.0
_MAX_ITERATIONS = 500
_MIN_TEXTS_PER_FEATURE = 5
_L2_PENALTY = 0.005
# Added to the word count to smooth feature frequencies, since short texts give little evidence.
_UNSEEN_WORDS = 10


@dataclass(frozen=True)
class LabelingFunction:
    """A threshold heuristic over one metric from :func:`compute_text_metrics`.

    Votes ``GOOD`` if the metric is within ``good`` and ``BAD`` if it is outside ``tolerable``.
    Abstains in between, and on texts with fewer than ``min_words`` words.
    """

    measure: str
    good: tuple[float, float]
    tolerable: tuple[float, float]
    min_words: int = 1

    def vote(self, metrics: dict[str, np.ndarray]) -> np.ndarray:
        values = metrics[self.measure]
        is_good, is_tolerable = (
            values == values.clip(*r) for r in (self.good, self.tolerable)
        )
        votes = np.select([is_good, is_tolerable], [GOOD, ABSTAIN], BAD)
        return np.where(metrics["words"] >= self.min_words, votes, ABSTAIN)


DEFAULT_LABELING_FUNCTIONS = (
    LabelingFunction(
        "symbol_characters", good=(0, 0.08), tolerable=(0, 0.2), min_words=5
    ),
    LabelingFunction("plain_words", good=(0.85, 1), tolerable=(0.6, 1), min_words=3),
    LabelingFunction("shouted_words", good=(0, 0.1), tolerable=(0, 0.5), min_words=5),
    LabelingFunction(
        "common_words", good=(0.12, 0.65), tolerable=(0.03, 0.85), min_words=25
    ),
    LabelingFunction(
        "sentence_ends", good=(0.04, 0.25), tolerable=(0.005, 0.5), min_words=50
    ),
    LabelingFunction("top_word", good=(0, 0.15), tolerable=(0, 0.3), min_words=20),
    LabelingFunction(
        "doubled_words", good=(0, 0.04), tolerable=(0, 0.25), min_words=10
    ),
    LabelingFunction("variety", good=(0.8, 1), tolerable=(0.65, 1), min_words=20),
    LabelingFunction("word_length", good=(3.5, 8), tolerable=(2.5, 12), min_words=10),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts and each labeling function's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return P(good) for each row of votes, ignoring abstentions."""
        good_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_weights = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return linear.sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_weights
            - (votes == BAD) @ bad_weights
        )


@dataclass(frozen=True)
class QualityModel:
    """A linear scorer and the label model that produced its training labels."""

    labels: LabelModel
    scorer: LinearModel

    def probability(self, text_column: str) -> Column:
        """Return the probability that each text is good, or 0 if it has no words."""
        scorer = self.scorer

        def score_batch(texts: pa.Array) -> pa.Array:
            features = style_features(texts)
            has_words = np.bincount(features.rows, minlength=len(texts)) > 0
            return pa.array(scorer.predict(features) * has_words)

        return apply_text_udf(score_batch, "double", sanitize_text(text_column))


def fit_quality(
    docs: DataFrame,
    labeling_functions: Sequence[LabelingFunction] = DEFAULT_LABELING_FUNCTIONS,
    *,
    bound: SampleBound = SampleBound(),
    text_column: str = "text",
) -> QualityModel:
    """Fit the label model on the votes for all texts, and the scorer on a bounded sample.

    Texts are deduplicated so that a heavily duplicated one cannot dominate the fit. Empty input
    yields a scorer that returns 0.5 for every text that contains words.
    """
    if not 0 < len(labeling_functions) <= MAX_LABELING_FUNCTIONS:
        raise ValueError(f"give between 1 and {MAX_LABELING_FUNCTIONS} labellers")
    # Encode each text's votes as the digits of a single base-3 integer.
    place_values = 3 ** np.arange(len(labeling_functions))

    def encode_votes(texts: pa.Array) -> pa.Array:
        metrics = compute_text_metrics(texts)
        return pa.array(
            place_values @ [lf.vote(metrics) + 1 for lf in labeling_functions]
        )

    def decode_votes(table: pa.Table) -> np.ndarray:
        return table["pattern"].to_numpy()[:, None] // place_values % 3 - 1

    clean_text = sanitize_text(text_column)
    vote_pattern = apply_text_udf(encode_votes, "long", clean_text).alias("pattern")
    with scratch_folder(docs.sparkSession, "votes") as scratch_dir:
        votes_df = docs.select(
            *linear.sampling_keys(clean_text), vote_pattern
        ).dropDuplicates(["draw"])
        votes_df = save_table(votes_df, f"{scratch_dir}/texts")
        pattern_counts = (
            votes_df.groupBy("pattern").count().toArrow().sort_by("pattern")
        )
        sampled_keys = linear.collect_bounded_sample(votes_df, bound)
    label_model = fit_label_model(
        decode_votes(pattern_counts), pattern_counts["count"].to_numpy()
    )

    features_col = linear.feature_column(style_features, col("text"))
    sample = linear.join_sampled_texts(docs, clean_text, sampled_keys).withColumn(
        "features", features_col
    )
    sample = sample.drop("text").toArrow().sort_by("draw")
    features = SparseRows.from_arrow(sample["features"])
    feature_ids, doc_freqs = np.unique(features.columns, return_counts=True)
    scorer = linear.fit_logistic(
        features,
        label_model.posterior(decode_votes(sample)),
        np.ones(features.n_rows),
        columns=feature_ids[doc_freqs >= _MIN_TEXTS_PER_FEATURE],
        penalty=_L2_PENALTY,
        fit_bias=False,
    )
    return QualityModel(label_model, scorer)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, max_accuracy_on_bad: float = 0.5
) -> LabelModel:
    """Fit a label model by expectation-maximization over vote patterns weighted by ``counts``.

    Args:
        max_accuracy_on_bad: Cap on each function's accuracy on bad texts. A heuristic detects only
            some defect types, so without the cap, those that detect the most common type would
            together label texts with any rarer defect as good.
    """

    def estimate_accuracy(texts: np.ndarray, correct_vote: int) -> np.ndarray:
        n_correct = texts @ (votes == correct_vote)
        n_votes = texts @ (votes != ABSTAIN)
        return (n_correct + _PRIOR_RIGHT) / (n_votes + _PRIOR_RIGHT + _PRIOR_WRONG)

    # Majority vote would be a poor initialization, since each heuristic detects only some defects.
    p_good = ((votes == BAD).sum(axis=1) < 2).astype(float)
    for _ in range(_MAX_ITERATIONS):
        good_counts = counts * p_good
        bad_counts = counts * (1 - p_good)
        good_prior = (good_counts.sum() + 1) / (counts.sum() + 2)
        accuracy_on_bad = np.minimum(
            estimate_accuracy(bad_counts, BAD), max_accuracy_on_bad
        )
        model = LabelModel(
            float(good_prior), estimate_accuracy(good_counts, GOOD), accuracy_on_bad
        )
        prev_p_good = p_good
        p_good = model.posterior(votes)
        if np.allclose(prev_p_good, p_good, rtol=0, atol=1e-9):
            break
    return model


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``quality``, the probability that the whole text is good, and a boolean ``keep`` flag.

    No rows are dropped or deduplicated. Null or blank text scores 0, and the threshold is
    inclusive. Existing ``quality`` and ``keep`` columns are overwritten; all others pass through.
    """
    scored_df = docs.withColumn("quality", model.probability(text_column))
    return scored_df.withColumn("keep", col("quality") >= threshold)


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Filter to the rows that :func:`score_quality` flags as ``keep``, preserving the schema."""
    return docs.where(model.probability(text_column) >= threshold)


def compute_text_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the metrics for labeling functions: the ``words`` count and mostly per-word ratios."""
    words = TokenizedTexts.of(texts)
    vocabulary = words.vocabulary
    n_words = np.maximum(words.counts, 1)

    def word_fraction(mask: pa.Array) -> np.ndarray:
        return words.total(mask) / n_words

    n_chars = np.maximum(words.total(pc.utf8_length(vocabulary)), 1)
    symbol_counts = pc.count_substring_regex(vocabulary, r"[^\p{L}\p{M}\p{N}]")
    plain_word_regex = r"^\p{P}?[\p{L}\p{N}][\p{L}\p{M}\p{N}'’-]*\p{P}?$"
    term_counts = SparseRows.counting(
        len(texts), words.owners, hash_strings(vocabulary)[words.codes]
    )
    max_term_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_counts, term_counts.rows, term_counts.values)
    return {
        "words": words.counts,
        "word_length": n_chars / n_words,
        "symbol_characters": words.total(symbol_counts) / n_chars,
        "plain_words": word_fraction(
            pc.match_substring_regex(vocabulary, plain_word_regex)
        ),
        "shouted_words": word_fraction(pc.utf8_is_upper(vocabulary)),
        "common_words": word_fraction(_is_common_word(vocabulary)),
        "sentence_ends": word_fraction(
            pc.match_substring_regex(vocabulary, r"[\p{L}\p{N}][.!?。]$")
        ),
        "top_word": max_term_counts / n_words,
        "doubled_words": np.bincount(
            words.owners, _is_repeated_word(words, 1), len(texts)
        )
        / n_words,
        # Herdan's C (log type-token ratio), which is fairly insensitive to text length.
        "variety": np.log1p(np.bincount(term_counts.rows, minlength=len(texts)))
        / np.log1p(n_words),
    }


def style_features(texts: pa.Array) -> SparseRows:
    """Compute hashed unigram and bigram frequencies of word classes for each text.

    A word's class combines its shape (case, digits and symbols), whether it repeats one of the two
    preceding words, and the word itself if it is common. This makes the features topic-independent.
    """
    words = TokenizedTexts.of(texts)
    shapes = words.vocabulary
    for pattern, replacement in (
        (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
        (r"\p{Lu}+", "A"),
        (r"\p{N}+", "0"),
    ):
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    common_words = pc.if_else(_is_common_word(words.vocabulary), words.vocabulary, "")
    repeat_flags = (
        _is_repeated_word(words, 1) + 2 * _is_repeated_word(words, 2)
    ).astype(np.uint64)
    shape_hashes = combine_hashes(hash_strings(shapes)[words.codes], repeat_flags)
    class_hashes = combine_hashes(shape_hashes, hash_strings(common_words)[words.codes])
    same_text = words.owners[1:] == words.owners[:-1]
    counts = SparseRows.counting(
        len(texts),
        np.concatenate([words.owners, words.owners, words.owners[1:][same_text]]),
        np.concatenate(
            [
                shape_hashes,
                class_hashes,
                combine_hashes(class_hashes[:-1], class_hashes[1:])[same_text],
            ]
        ),
    )
    frequencies = counts.values / (words.counts + _UNSEEN_WORDS)[counts.rows]
    return replace(counts, values=frequencies)


def _is_common_word(vocabulary: pa.Array) -> pa.Array:
    return pc.is_in(pc.utf8_lower(vocabulary), pa.array(COMMON_WORDS, vocabulary.type))


def _is_repeated_word(words: TokenizedTexts, lag: int) -> np.ndarray:
    """Return a mask of words that equal the word ``lag`` positions earlier in the same text."""
    mask = np.zeros(len(words.codes), bool)
    mask[lag:] = (words.codes[lag:] == words.codes[:-lag]) & (
        words.owners[lag:] == words.owners[:-lag]
    )
    return mask
