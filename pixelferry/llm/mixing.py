"""Mix sources according to target weights, using only built-in DataFrame functions.

Each source is allocated a token budget, which is first filled with as many complete epochs as fit.
The remainder is a weighted sample without replacement (Efraimidis and Spirakis, 2006): each
document's sampling key is an exponential variate divided by its quality weight, and documents are
selected in key order until their cumulative size reaches the budget. The sort only produces one
cutoff key per source, so the texts themselves are never sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    regexp_replace,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pixelferry.llm.frames import (
    lookup_join,
    salted_lookup_join,
    unique_column_name,
    sanitize_text,
    with_running_sums,
)
from pixelferry.sinks.tables import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MIN_QUALITY = 1e-6


def word_count(text: str = "text") -> Column:
    """Count the words separated by ASCII whitespace; null text counts as 0."""
    return regexp_count(sanitize_text(text), lit(_WORD_PATTERN)).cast("long")


def prose_weight(text: str = "text") -> Column:
    """Return a heuristic quality weight, at most 1, that falls sharply with the symbol ratio."""
    n_symbols = length(regexp_replace(sanitize_text(text), r"[\p{L}\p{M}\s]+", ""))
    return F.pow(1 - try_divide(n_symbols, length(sanitize_text(text))), 4)


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign weights round-robin to the sources, ordered by name with null last."""
    sources = docs.select(col(source).alias("source")).distinct()
    ranked = with_running_sums(
        sources.withColumn("unnamed", isnull("source")),
        [],
        ["unnamed", "source"],
        place=lit(1),
    )
    cycle_index = (col("place.before") % len(cycle)).cast("int")
    return ranked.select(
        "source", get(lit([*map(float, cycle)]), cycle_index).alias("weight")
    )


def plan_mixture(
    docs: DataFrame,
    weights: Mapping[str | None, float] | DataFrame,
    *,
    budget: float | None = None,
    max_epochs: float = 3,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    source: str = "source",
    name: str = "mixture",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a struct column with each row's ``size``, ``copies``, ``source_size`` and ``target``.

    The budget is split into per-source targets in proportion to the weights. A target is capped at
    ``max_epochs`` times its source's size, and the excess is redistributed to the other sources.
    Documents are never split, so a source misses its target by at most half the size of the
    document at the cutoff.

    Null is treated as a regular source, and a source without a positive weight gets no budget. A
    null or negative size counts as 0, and such rows get no copies. A null, NaN or non-positive
    quality is clamped to a small minimum. Rows with the same id, size and quality have the same
    sampling key, and are selected or skipped together. An existing column called ``name`` is
    replaced; all others pass through. The result depends on the seed but not on row order or
    partitioning.

    Args:
        weights: Weight per source, as a mapping or a DataFrame with one row of ``source`` and
            ``weight`` per source.
        budget: Total number of tokens. Defaults to the total size of the documents.
        size: Token count per row. Defaults to :func:`word_count`.
        quality: Sampling weight per row. Defaults to :func:`prose_weight`.
        keep: The only columns to pass through, if the texts are not needed. They are materialized
            with each row's size and key, so each text is read and measured once instead of twice.
    """
    size = greatest((word_count() if size is None else size).cast("long"), lit(0))
    quality = (prose_weight() if quality is None else quality).cast("double")
    quality = greatest(nanvl(quality, lit(0.0)), lit(_MIN_QUALITY))
    source_col, size_col, weight_col, key_col, quota_col = (
        unique_column_name(docs, base_name)
        for base_name in ("source", "size", "weight", "draw", "quota")
    )
    keyed_docs = docs.withColumns(
        {source_col: col(source), size_col: size, weight_col: quality}
    )
    hash_bits = shiftrightunsigned(
        xxhash64(lit(seed), id_column, size_col, weight_col), 12
    )
    keyed_docs = keyed_docs.withColumn(
        key_col, -log((hash_bits + 0.5) / 2**52) / col(weight_col)
    )
    if keep is not None:
        keyed_docs = materialize(
            keyed_docs.select(*keep, source_col, size_col, key_col), "draws"
        )

    key_totals = keyed_docs.groupBy(
        col(source_col).alias("source"), col(key_col).alias("key")
    ).agg(F.sum(size_col).alias("size"), count("*").alias("n_rows"))
    key_totals = materialize(key_totals, "lots")
    targets = _allocate_budget(
        key_totals, _build_weight_table(docs, weights), budget, max_epochs
    )
    planned = salted_lookup_join(
        keyed_docs,
        _with_cutoffs(key_totals, targets),
        {"source": col(source_col)},
        quota_col,
        col(key_col),
    )

    quota = col(quota_col)
    is_sampled = coalesce(col(key_col) <= quota["cutoff"], lit(False))
    copies = when(
        col(size_col) > 0, quota["epochs"] + is_sampled.cast("int")
    ).otherwise(0)
    mixture = struct(
        col(size_col).alias("size"),
        copies.cast("int").alias("copies"),
        quota["source_size"].alias("source_size"),
        quota["target"].alias("target"),
    )
    return planned.withColumn(name, mixture).drop(
        source_col, size_col, weight_col, key_col, quota_col
    )


def mix_sources(
    docs: DataFrame, weights: Mapping[str | None, float] | DataFrame, **options
) -> DataFrame:
    """Return the mixed corpus, with one unchanged row per copy planned by :func:`plan_mixture`."""
    mixture_col = unique_column_name(docs, "mixture")
    epoch_col = unique_column_name(docs, "epoch")
    planned = plan_mixture(docs, weights, name=mixture_col, **options)
    epochs = explode(array_repeat(lit(0), col(mixture_col)["copies"]))
    return planned.withColumn(epoch_col, epochs).drop(mixture_col, epoch_col)


def _build_weight_table(
    docs: DataFrame, weights: Mapping[str | None, float] | DataFrame
) -> DataFrame:
    if isinstance(weights, DataFrame):
        return weights.select("source", "weight")
    names = lit(list(weights)).cast("array<string>").alias("source")
    values = lit([*map(float, weights.values())]).cast("array<double>").alias("weight")
    return docs.sparkSession.range(1).select(inline(arrays_zip(names, values)))


def _allocate_budget(
    key_totals: DataFrame, weights: DataFrame, budget: float | None, max_epochs: float
) -> DataFrame:
    """Compute each source's ``target``, split into complete ``epochs`` and a ``remainder``."""
    sources = key_totals.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum("n_rows").alias("n_rows")
    )
    sources = lookup_join(sources, weights, {"source": col("source")}, "given").select(
        *sources.columns,
        greatest(col("given.weight").cast("double"), lit(0.0)).alias("weight"),
        (col("source_size") * float(max_epochs)).alias("most"),
    )
    sources = materialize(sources, "sources")
    if budget is None:
        budget = sources.select(F.sum("source_size")).first()[0] or 0

    # Water-filling: sources reach their caps in order of capacity per weight. For each source, cap
    # all earlier ones and split the remaining budget by weight; the highest rate is the true one.
    capacity_per_weight = col("most") / col("weight")
    active_sources = sources.where(col("weight") > 0).withColumn(
        "room", capacity_per_weight
    )
    active_sources = with_running_sums(
        active_sources,
        [],
        ["room", "source"],
        filled=col("most"),
        weights=col("weight"),
    )
    remaining_weight = greatest(
        col("weights.total") - col("weights.before"), col("weight")
    )
    rate = (
        active_sources.select(
            F.max((budget - col("filled.before")) / remaining_weight)
        ).first()[0]
        or 0.0
    )

    target = least(col("most"), col("weight") * rate)
    epochs = coalesce(floor(try_divide(target, col("source_size"))), lit(0))
    remainder = target - epochs * col("source_size")
    return sources.withColumns(
        {"target": target, "epochs": epochs, "remainder": remainder}
    )


def _with_cutoffs(key_totals: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each source's ``cutoff``: the largest key sampled to fill its remainder, or null."""
    join_keys = {"source": col("source")}
    running_totals = with_running_sums(
        salted_lookup_join(key_totals, targets, join_keys, "quota", col("key")).select(
            "source", "key", "size", "quota.remainder"
        ),
        ["source"],
        ["key"],
        tokens=col("size"),
    )
    sampled = running_totals.where(
        col("tokens.before") + col("size") / 2 < col("remainder")
    )
    cutoffs = sampled.groupBy("source").agg(F.max("key").alias("cutoff"))
    return lookup_join(targets, cutoffs, join_keys, "last").select(
        *targets.columns, "last.cutoff"
    )
