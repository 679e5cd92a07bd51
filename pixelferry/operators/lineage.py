"""Traces catalog entries through their ``source_datasets:`` tags to the nearest original.

Every derived entry keeps the ``best`` root found so far, and its ``exits``: the entries through
which a better one may still lie, each with the steps to it. A pass offers each entry the best
roots of its exits and then moves on to their exits. The reach doubles that way, so a chain of n
entries takes about log2(n) passes, and cycles simply stop improving.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from pixelferry.functions import tags
from pixelferry.session import scratch_folder
from pixelferry.sinks.tables import materialize, save_and_count, save_table

# A frontier node is not expanded if that would grow an entry's frontier beyond this size. It is
# revisited in the next iteration, so the limit can add iterations but never changes the result.
_MAX_FOLLOWED_EXITS = 64
# Upper bound on the length of a shortest path; only paths that loop through a cycle exceed it.
_MAX_STEPS = 2**31 - 1


def trace_lineage(entries: DataFrame) -> DataFrame:
    """Return each entry's ``n_sources``, its nearest ``root_id`` and the ``depth`` of that root.

    A root is an entry that lists no other catalog entry as a source. Ties are broken by the
    smallest id. ``root_id`` and ``depth`` are null if no root is reachable.
    """
    source_ids = array_remove(
        tags.tag_values(col("tags"), tags.SOURCE_PREFIX), col("id")
    )
    with scratch_folder(entries.sparkSession, "lineage") as scratch_dir:
        entries = save_table(
            entries.select("id", source_ids.alias("named")), f"{scratch_dir}/entries"
        )
        edges = entries.select("id", explode("named").alias("via")).join(
            entries.select(col("id").alias("via")), "via", "semi"
        )
        sources = edges.groupBy("id").agg(collect_list("via").alias("sources"))
        derived = _classify_sources(save_table(sources, f"{scratch_dir}/sources"))
        for iteration in count():
            derived, n_improved = save_and_count(
                derived, f"{scratch_dir}/{iteration}", col("improved")
            )
            if not n_improved:
                break
            derived = _advance(derived)

        is_root = col("n_sources").isNull()
        lineage = entries.join(derived, "id", "left").select(
            "id",
            coalesce("n_sources", lit(0)).alias("n_sources"),
            when(is_root, col("id")).otherwise(col("best.root_id")).alias("root_id"),
            when(is_root, 0).otherwise(col("best.steps")).cast("int").alias("depth"),
        )
        return materialize(lineage, "lineage")


def _classify_sources(sources: DataFrame) -> DataFrame:
    """Split each derived entry's direct sources into roots and frontier nodes (``exits``)."""
    via = col("via")
    one_step = lit(1).cast("long")
    derived = sources.select(col("id").alias("via"), lit(True).alias("is_derived"))
    edges = sources.select("id", explode("sources").alias("via")).join(
        derived, "via", "left"
    )
    best_route = F.min(when(col("is_derived").isNull(), _route_struct(one_step, via)))
    initial_state = edges.groupBy("id").agg(
        F.count("*").alias("n_sources"),
        best_route.alias("best"),
        collect_list(when(col("is_derived"), _exit_struct(via, one_step))).alias(
            "exits"
        ),
        best_route.isNotNull().alias("improved"),
    )
    return initial_state.withColumn("exits", _prune_exits())


def _advance(derived: DataFrame) -> DataFrame:
    steps = col("steps")
    target_exits = col("their_exits")
    targets = derived.select("id", "best", "exits").toDF(
        "via", "their_best", "their_exits"
    )
    edges = (
        derived.withColumns({"known": col("best"), "n_exits": size("exits")})
        .select("id", "n_sources", "known", "n_exits", inline("exits"))
        .join(targets, "via")
    )
    candidate = _route_struct(
        steps + col("their_best.steps"), col("their_best.root_id")
    )
    max_fanout = greatest(lit(1), _MAX_FOLLOWED_EXITS / col("n_exits"))
    next_exits = when(
        size(target_exits) <= max_fanout,
        transform(
            target_exits, lambda hop: _exit_struct(hop["via"], steps + hop["steps"])
        ),
    ).otherwise(array(_exit_struct(col("via"), steps)))
    best_route = least("known", F.min(when(col("their_best").isNotNull(), candidate)))
    updated = edges.groupBy("id", "n_sources", "known").agg(
        best_route.alias("best"),
        flatten(collect_list(next_exits)).alias("exits"),
        (~best_route.eqNullSafe(col("known"))).alias("improved"),
    )
    converged = derived.where(size("exits") == 0).withColumn("improved", lit(False))
    return (
        updated.drop("known").withColumn("exits", _prune_exits()).unionByName(converged)
    )


def _prune_exits() -> Column:
    """Keep the shortest path to each other entry that could still tie or beat the best root."""
    best_steps = coalesce("best.steps", lit(_MAX_STEPS))
    candidates = F.filter(
        "exits", lambda hop: (hop["steps"] < best_steps) & (hop["via"] != col("id"))
    )

    def append_if_new(acc: Column, hop: Column) -> Column:
        is_duplicate = try_element_at(acc, lit(-1))["via"] == hop["via"]
        return when(is_duplicate, acc).otherwise(concat(acc, array(hop)))

    empty_array = array().cast("array<struct<via:string,steps:long>>")
    return aggregate(sort_array(candidates), empty_array, append_if_new)


def _route_struct(steps: Column, root_id: Column) -> Column:
    return struct(steps.alias("steps"), root_id.alias("root_id"))


def _exit_struct(via: Column, steps: Column) -> Column:
    return struct(via.alias("via"), steps.alias("steps"))
