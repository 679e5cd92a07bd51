"""Toxicity classification with classifier chains (Read, Pfahringer, Holmes and Frank, 2011).

Categories are predicted sequentially, each by a linear model over the text's hashed word features
and the probabilities of all earlier categories. Training uses out-of-fold probabilities, so later
models rely on earlier predictions only to the extent that they generalize to unseen text.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    log,
    lower,
    size,
)

from pixelferry.llm import linear
from pixelferry.llm.frames import sanitize_text
from pixelferry.llm.linear import LinearModel, SampleBound, SparseRows
from pixelferry.llm.words import (
    TokenizedTexts,
    combine_hashes,
    hash_strings,
    apply_text_udf,
)
from pixelferry.session import scratch_folder
from pixelferry.sinks.tables import save_table

# English keywords used to assign categories to texts that annotators have already labelled toxic.
CATEGORY_KEYWORDS = {
    "threat": ("behead", "hurt", "kill", "murder", "shoot", "strangle"),
    "obscenity": ("asshole", "bastard", "bitch", "crap", "fuck", "fucking", "shit"),
    "insult": ("dumb", "fool", "idiot", "imbecile", "jerk", "loser", "moron", "stupid"),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "parasite",
        "scum",
        "trash",
        "vermin",
    ),
}

# Word prefixes serve as stems, so inflections and compounds share features.
_STEM_LENGTHS = (4, 6)
_TYPICAL_WORDS = 100
_MIN_TEXTS_PER_FEATURE = 2
_MIN_LOG_RATIO = 1.0
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class ClassifierChain:
    """One linear model per category, in prediction order."""

    links: Mapping[str, LinearModel]

    def predict(self, features: SparseRows) -> list[np.ndarray]:
        model_features = features.only(
            np.concatenate([model.columns for model in self.links.values()])
        )
        probabilities: list[np.ndarray] = []
        for model in self.links.values():
            probabilities.append(model.predict(model_features, probabilities))
        return probabilities

    def probabilities(self, text: str) -> Column:
        """Return a struct column of per-category probabilities, all 0 for a text with no words."""

        def score_batch(texts: pa.Array) -> pa.Array:
            features = word_features(texts)
            has_words = np.bincount(features.rows, minlength=len(texts)) > 0
            columns = [
                probability * has_words for probability in self.predict(features)
            ]
            return pa.StructArray.from_arrays(columns, list(self.links))

        fields = ", ".join(f"`{category}`: double" for category in self.links)
        return apply_text_udf(score_batch, f"struct<{fields}>", sanitize_text(text))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    *,
    keywords: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS,
    folds: int = 3,
    bound: SampleBound = SampleBound(),
    id_column: str = "doc_id",
    text: str = "text",
) -> ClassifierChain:
    """Fit a classifier chain on the labelled documents.

    Labels with a null id, a null last category or no matching document are ignored; a null in any
    other category is treated as 0. Identical texts are deduplicated, keeping the maximum of each
    label, so duplicates neither carry extra weight nor leak across folds. If there are no toxic
    examples, the model classifies nothing as toxic.

    Args:
        labels: ``id_column`` plus a 0/1 column for each of ``categories``.
        categories: Label columns in chain order. The last is the overall toxicity label.
        keywords: Keywords for categories not listed in ``categories``, which go first in the chain.
            A toxic text belongs to such a category if it contains any of its keywords.
        bound: Sample size limit, split evenly between toxic and non-toxic texts. Each class is
            reweighted to its true proportion.
    """
    chain_order = [*(name for name in keywords if name not in categories), *categories]
    flag_cols = {name: f"flag_{i}" for i, name in enumerate(chain_order)}
    toxic_col = flag_cols[categories[-1]]
    flags_df = labels.where(col(categories[-1]).isNotNull()).select(
        col(id_column).alias("id"),
        *(
            coalesce(col(n).cast("boolean"), lit(False)).alias(flag_cols[n])
            for n in categories
        ),
    )
    labelled_df = (
        docs.select(
            col(id_column).alias("id"), *linear.sampling_keys(sanitize_text(text))
        )
        .distinct()
        .join(flags_df.distinct(), "id")
        .groupBy("draw")
        .agg(*(F.max(name).alias(name) for name in ["length", *flags_df.columns[1:]]))
    )
    keyword_flags = {
        flag_cols[n]: col(toxic_col) & _contains_any_word(keywords[n])
        for n in chain_order
        if n not in categories
    }
    derived_cols = {
        **keyword_flags,
        "features": linear.feature_column(word_features, col("text")),
    }
    with scratch_folder(docs.sparkSession, "toxicity") as scratch:
        sampled_keys = _stratified_sample(
            save_table(labelled_df, f"{scratch}/labelled"), toxic_col, bound
        )
        sample_df = linear.join_sampled_texts(
            docs, sanitize_text(text), sampled_keys
        ).withColumns(derived_cols)
        sample_df = save_table(sample_df.drop("text"), f"{scratch}/sample")
        examples = (
            sample_df.withColumn("features", size("features")).toArrow().sort_by("draw")
        )
        features = _select_informative_features(
            sample_df, examples, [flag_cols[name] for name in categories]
        )
    return fit_chain(
        features,
        {
            name: examples[flag_cols[name]].to_numpy().astype(float)
            for name in chain_order
        },
        examples["importance"].to_numpy(),
        fold=np.arange(len(examples)) % folds,
        sizes=examples["features"].to_numpy(),
    )


def fit_chain(
    features: SparseRows,
    targets: Mapping[str, np.ndarray],
    sample_weights: np.ndarray,
    fold: np.ndarray,
    sizes: np.ndarray,
) -> ClassifierChain:
    """Fit one model per category, using the out-of-fold probabilities of earlier categories.

    Args:
        sizes: Number of features per text, including those filtered out of ``features``.
    """
    models, previous_probs = {}, []
    for category, target in targets.items():
        models[category] = _fit_category_model(
            features, sizes, target, sample_weights, previous_probs
        )
        if len(models) < len(targets):
            out_of_fold_probs = np.zeros(features.n_rows)
            for held_out in (fold == fold_id for fold_id in np.unique(fold)):
                model = _fit_category_model(
                    features, sizes, target, sample_weights * ~held_out, previous_probs
                )
                out_of_fold_probs[held_out] = model.predict(features, previous_probs)[
                    held_out
                ]
            previous_probs.append(out_of_fold_probs)
    return ClassifierChain(models)


def score_toxicity(
    docs: DataFrame,
    chain: ClassifierChain,
    *,
    threshold: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add a ``toxicity`` struct of per-category probabilities and an ``is_toxic`` flag.

    Every row, including duplicates, is kept and scored on its full text. A null or blank text
    scores 0, and a probability equal to the threshold is not toxic. Existing columns with these two
    names are overwritten; all others pass through.
    """
    scored_df = docs.withColumn("toxicity", chain.probabilities(text))
    return scored_df.withColumn(
        "is_toxic", col("toxicity")[[*chain.links][-1]] > threshold
    )


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    *,
    threshold: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` flags as toxic. The schema is unchanged."""
    return docs.where(chain.probabilities(text)[[*chain.links][-1]] <= threshold)


def word_features(texts: pa.Array) -> SparseRows:
    """Extract hashed word and stem features.

    Length normalization is mild, so a few abusive words still count in a long text, at lower weight.
    """
    tokens = TokenizedTexts.of(texts)
    normalized_vocab = tokens.bare()
    word_lengths = pc.utf8_length(normalized_vocab).to_numpy()
    rows = [tokens.owners]
    hashes = [hash_strings(normalized_vocab)[tokens.codes]]
    for stem_length in _STEM_LENGTHS:
        has_stem = (word_lengths > stem_length)[tokens.codes]
        stem_hashes = combine_hashes(
            hash_strings(pc.utf8_slice_codeunits(normalized_vocab, 0, stem_length)),
            stem_length,
        )
        rows.append(tokens.owners[has_stem])
        hashes.append(stem_hashes[tokens.codes[has_stem]])
    counts = SparseRows.counting(
        len(texts), np.concatenate(rows), np.concatenate(hashes)
    )
    length_norm = (1 + tokens.counts / _TYPICAL_WORDS) ** 0.25
    return replace(counts, values=np.sqrt(counts.values) / length_norm[counts.rows])


def _contains_any_word(words: Sequence[str]) -> Column:
    return lower("text").rlike(
        rf"(?<!\p{{L}})(?:{'|'.join(map(re.escape, words))})(?!\p{{L}})"
    )


def _stratified_sample(
    labelled_df: DataFrame, label_col: str, bound: SampleBound
) -> pa.Table:
    """Sample each class separately and add ``importance``, the inverse of its sampling rate."""
    class_bound = SampleBound(bound.texts // 2, bound.characters // 2)
    samples = []
    for class_df in (
        labelled_df.where(col(label_col)),
        labelled_df.where(~col(label_col)),
    ):
        class_sample = linear.collect_bounded_sample(class_df, class_bound)
        sample_weights = pa.repeat(
            class_df.count() / max(len(class_sample), 1), len(class_sample)
        )
        samples.append(class_sample.append_column("importance", sample_weights))
    return pa.concat_tables(samples)


def _select_informative_features(
    sample_df: DataFrame, examples: pa.Table, flag_cols: Sequence[str]
) -> SparseRows:
    """Collect only features that pass a relaxed form of the :func:`_fit_category_model` filter."""
    sizes = examples["features"].to_numpy()

    def is_informative(flag_col: str) -> Column:
        is_positive = examples[flag_col].to_numpy().astype(bool)
        n_positive = count_if(col(flag_col))
        n_expected = (count("*") - n_positive) * float(
            _exposure_ratio(sizes, is_positive, ~is_positive)
        )
        log_ratio = log((n_positive + 1) / (n_expected + 1))
        return (n_positive >= _MIN_TEXTS_PER_FEATURE) & (log_ratio > _MIN_LOG_RATIO / 2)

    exploded_df = sample_df.select("draw", *flag_cols, inline("features"))
    any_informative = reduce(operator.or_, map(is_informative, flag_cols)).alias(
        "tells"
    )
    informative_df = (
        exploded_df.groupBy("column")
        .agg(any_informative)
        .where("tells")
        .select("column")
    )
    selected = exploded_df.join(broadcast(informative_df), "column")
    selected = (
        selected.drop(*flag_cols)
        .toArrow()
        .sort_by([("draw", "ascending"), ("column", "ascending")])
    )
    rows = np.searchsorted(examples["draw"].to_numpy(), selected["draw"].to_numpy())
    return SparseRows(
        len(examples), rows, selected["column"].to_numpy(), selected["value"].to_numpy()
    )


def _exposure_ratio(
    sizes: np.ndarray, is_positive: np.ndarray, is_negative: np.ndarray
) -> float:
    """Return the expected ratio of positive to negative occurrences for an uninformative feature."""
    return sizes[is_positive].sum() / max(sizes[is_negative].sum(), 1)


def _fit_category_model(
    features: SparseRows,
    sizes: np.ndarray,
    target: np.ndarray,
    sample_weights: np.ndarray,
    previous_probs: list[np.ndarray],
) -> LinearModel:
    """Fit a logistic regression on the features positively associated with the category.

    Each feature is scaled by its log-count ratio (Wang and Manning, 2012).
    """
    is_positive, is_negative = (
        (sample_weights > 0) & (target == value) for value in (1, 0)
    )
    columns, column_indices = np.unique(features.columns, return_inverse=True)
    n_positive, n_negative = (
        np.bincount(column_indices, mask[features.rows])
        for mask in (is_positive, is_negative)
    )
    log_ratios = np.log(
        (n_positive + 1)
        / (n_negative * _exposure_ratio(sizes, is_positive, is_negative) + 1)
    )
    is_selected = (n_positive >= _MIN_TEXTS_PER_FEATURE) & (log_ratios > _MIN_LOG_RATIO)
    feature_kwargs = {
        "columns": columns[is_selected],
        "scales": log_ratios[is_selected],
    }
    return linear.fit_logistic(
        features,
        target,
        sample_weights,
        previous_probs,
        **feature_kwargs,
        penalty=_L2_PENALTY,
    )
