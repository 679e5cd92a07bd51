"""Predict the task of untagged catalog entries with a classifier trained on tagged entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exp,
    explode,
    get,
    lit,
    log,
    log1p,
    lower,
    max_by,
    md5,
    regexp_extract_all,
    size,
    struct,
    substring,
    transform,
)

from pixelferry.functions import tags
from pixelferry.scale import broadcast_if_small
from pixelferry.sinks.tables import save_table

# Entries are held out for testing if the MD5 of their id starts with one of these digits.
HELD_OUT_DIGITS = ("0", "1", "2")

# Dirichlet smoothing: each task gets this many pseudo-counts, spread by overall word frequency.
_SMOOTHING_PRIOR_WORDS = 300
# Log-likelihood ratios are summed as integer multiples of this, so row order cannot affect sums.
_LOG_LIKELIHOOD_PRECISION = 1e-9


def predict_tasks(entries: DataFrame, scratch_dir: str) -> DataFrame:
    """Return ``predicted_task`` and its ``score`` for held-out entries and those without a task.

    A naive Bayes model is trained on the remaining entries that have exactly one task. Its
    features are the words in the id and the tags that do not mention a task. Held-out entries
    also include their ``true_task``.

    The model is a table of co-occurring (word, task) pairs, and entries are scored by joining to
    it. An entry's candidates are the tasks it shares a word with, plus the most frequent task.

    Args:
        scratch_dir: Shared directory for the examples and the model. The result reads from it.
    """
    tasks = tags.tag_values(col("tags"), tags.TASK_PREFIX)
    is_held_out = substring(md5("id"), 1, 1).isin(*HELD_OUT_DIGITS)
    examples = (
        entries.where(size(tasks) <= 1)
        .select(
            "id", get(tasks, 0).alias("true_task"), _extract_tokens().alias("words")
        )
        .withColumn("trains", col("true_task").isNotNull() & ~is_held_out)
    )
    examples = save_table(examples, f"{scratch_dir}/examples")
    train_df = examples.where("trains").select(col("true_task").alias("task"), "words")
    inference_df = examples.where("NOT trains")

    task_counts = train_df.groupBy("task").agg(
        count("*").alias("n_entries"), F.sum(size("words")).alias("n_words")
    )
    task_counts = save_table(task_counts, f"{scratch_dir}/tasks")
    most_frequent_task, n_words = task_counts.select(
        max_by(struct(task_counts.columns), struct("n_entries", "task")),
        F.sum("n_words"),
    ).first()
    model = save_table(
        _compute_word_log_ratios(train_df, task_counts, n_words), f"{scratch_dir}/model"
    )

    words = inference_df.select("id", "true_task", explode("words").alias("word"))
    fallback = {
        name: lit(value)
        for name, value in zip(task_counts.columns, most_frequent_task or ())
    }
    return _select_top_task(
        words.join(broadcast_if_small(model), "word").unionByName(
            inference_df.select("id", "true_task").withColumns(fallback),
            allowMissingColumns=True,
        )
    )


def compute_held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with ``n_held_out`` and the prediction ``accuracy`` on those entries."""
    is_correct = (col("predicted_task") == col("true_task")).cast("double")
    return predictions.agg(
        count("true_task").alias("n_held_out"), avg(is_correct).alias("accuracy")
    )


def _compute_word_log_ratios(
    train_df: DataFrame, task_counts: DataFrame, n_words: int | None
) -> DataFrame:
    """Compute the log ratio of each smoothed P(word | task) to its zero-count baseline."""
    word_counts = (
        train_df.select("task", explode("words").alias("word"))
        .groupBy("word", "task")
        .count()
    )
    pseudo_count = (
        _SMOOTHING_PRIOR_WORDS
        * F.sum("count").over(Window.partitionBy("word"))
        / lit(n_words)
    )
    log_ratio = log1p(col("count") / pseudo_count) / _LOG_LIKELIHOOD_PRECISION
    return word_counts.select(
        "word", "task", log_ratio.cast("long").alias("evidence")
    ).join(task_counts, "task")


def _select_top_task(matches: DataFrame) -> DataFrame:
    """Select each entry's highest-scoring task, given one row per (entry, word, task) match."""
    entry_window = Window.partitionBy("id")
    log_odds = (
        log("n_entries")
        - col("n_known") * log1p(col("n_words") / _SMOOTHING_PRIOR_WORDS)
        + coalesce(F.sum("evidence"), lit(0)) * _LOG_LIKELIHOOD_PRECISION
    )
    candidates = (
        matches.withColumn("n_known", size(collect_set("word").over(entry_window)))
        .groupBy("id", "true_task", "task", "n_entries", "n_words", "n_known")
        .agg(log_odds.alias("log_odds"))
        .withColumn("odds", exp(col("log_odds") - F.max("log_odds").over(entry_window)))
    )
    return candidates.groupBy("id", "true_task").agg(
        max_by("task", struct("odds", "task")).alias("predicted_task"),
        F.round(1 / F.sum("odds"), 6).alias("score"),
    )


def _extract_tokens() -> Column:
    id_tokens = regexp_extract_all(lower("id"), lit(r"\p{L}+"), 0)
    feature_tags = F.filter(
        coalesce("tags", array()), lambda tag: ~tags.contains_term(tag, "task")
    )
    tag_tokens = transform(feature_tags, lambda tag: concat(lit("#"), tag))
    return array_distinct(concat(id_tokens, tag_tokens))
