"""Resolve most of a large family of near-duplicates with one comparison per text.

Each text picks as its centroid the candidate whose LSH forest nodes hold the most texts, which is
usually the original or its least edited copy. Texts verified to be close to the same centroid form
a core and skip pairwise comparison:

- At or above the similarity threshold, each links to the centroid, so the core is in one cluster.
- Within half that distance, every pair in the core is a link, since Jaccard distance is a metric.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from pixelferry.llm.forest import Forest
from pixelferry.llm.frames import salted_lookup_join, get_shuffle_partitions
from pixelferry.schemas import LONG, make_struct
from pixelferry.sinks.tables import save_table

_MEMBER_SCHEMA = make_struct(key=LONG, root=LONG, n_rows=LONG)
# For smaller families, pairwise comparison is cheaper than an extra pass over the texts.
_MIN_FAMILY_TEXTS = 64


def find_cores(
    candidates: DataFrame,
    texts: DataFrame,
    forest: Forest,
    min_similarity: float,
    partition_load: float,
    output_dir: str,
) -> DataFrame:
    """Return the ``key``, centroid (``root``) and ``n_links`` of each text in a core.

    ``n_links`` is the number of rows belonging to the core's other texts.

    Args:
        candidates: Each text's ``key``, ``load``, ``nodes`` and total node size (``company``).
        texts: The ``text`` for each ``key``, and the number of rows with that text (``n_rows``).
        min_similarity: Minimum similarity between a core text and its centroid.
        partition_load: Approximate load that a task compares with a centroid in one batch.
    """
    assignments = save_table(_assign_centroids(candidates), f"{output_dir}/centred")
    families = assignments.groupBy("root").agg(
        bool_or(col("key") == col("root")).alias("has_centre"),
        least(ceil(F.sum("load") / partition_load), count("*")).alias("n_parts"),
        count("*").alias("n_rows"),
    )
    # Skip centroids that are themselves assigned to another text, so that cores never overlap.
    families = families.where(col("has_centre") & (col("n_rows") >= _MIN_FAMILY_TEXTS))
    families = save_table(families, f"{output_dir}/centres")
    if families.isEmpty():
        return (
            families.select("root", "root", "n_rows")
            .toDF("key", "root", "n_links")
            .limit(0)
        )

    def filter_core_members(partition: pa.Table) -> pa.Table:
        is_centroid = partition["key"].to_numpy() == partition["root"].to_numpy()
        centroid_index = np.flatnonzero(is_centroid)
        all_indices = np.arange(len(partition))
        similarity = forest.similarities(
            partition["text"].combine_chunks(), centroid_index, all_indices
        )[0]
        is_replica = is_centroid & (partition["part"].to_numpy() > 0)
        return partition.select(_MEMBER_SCHEMA.names).filter(
            (similarity >= min_similarity) & ~is_replica
        )

    partitions = _partition_families(assignments, families).join(
        texts.select("key", "n_rows", "text"), "key"
    )
    partitions = partitions.repartition(
        get_shuffle_partitions(partitions), "root", "part"
    ).groupBy("root", "part")
    members = save_table(
        partitions.applyInArrow(filter_core_members, _MEMBER_SCHEMA),
        f"{output_dir}/close",
    )
    core_sizes = members.groupBy("root").agg(
        F.sum("n_rows").alias("total"), count("*").alias("n_rows")
    )
    joined = salted_lookup_join(
        members, core_sizes, {"root": col("root")}, "core", col("key")
    )
    n_links = (col("core.total") - col("n_rows")).alias("n_links")
    return save_table(joined.select("key", "root", n_links), f"{output_dir}/cores")


def _assign_centroids(candidates: DataFrame) -> DataFrame:
    """Return the ``key``, ``load`` and centroid (``root``) of each text with many candidates."""
    eligible = candidates.where(col("company") >= _MIN_FAMILY_TEXTS)
    node_members = eligible.select(
        "key", "load", "company", explode("nodes").alias("node")
    )
    node_centroids = node_members.groupBy("node").agg(
        F.max(struct("company", "key")).alias("centre"), count("*").alias("n_rows")
    )
    joined = salted_lookup_join(
        node_members, node_centroids, {"node": col("node")}, "offer", col("key")
    )
    return joined.groupBy("key", "load").agg(F.max("offer.centre")["key"].alias("root"))


def _partition_families(assignments: DataFrame, families: DataFrame) -> DataFrame:
    """Hash-partition each family, replicating its centroid to every partition.

    The result has columns ``key``, ``root`` and ``part``.
    """
    members = salted_lookup_join(
        assignments, families, {"root": col("root")}, "family", col("key")
    )
    partition_id = pmod(xxhash64("key"), col("family.n_parts")).alias("part")
    non_centroids = members.select("key", "family.root", partition_id).where(
        col("key") != col("root")
    )
    all_partition_ids = explode(sequence(lit(0), col("n_parts") - 1)).alias("part")
    return non_centroids.unionByName(
        families.select(col("root").alias("key"), "root", all_partition_ids)
    )
