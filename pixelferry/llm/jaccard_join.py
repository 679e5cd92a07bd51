"""A self-join on the Jaccard similarity of word shingles, using an LSH forest.

1. Exact duplicates are counted and collapsed, so each distinct text is searched once.
2. All labels are sorted, which lays each tree out as a trie: a node is a run of adjacent leaves
   with a common prefix. One sort serves every depth, and most leaves have no close neighbour.
3. Texts that share a node are candidates, and are verified on their full shingle sets. The core of
   a large family is verified only against its centre (:mod:`pixelferry.llm.family_cores`).
4. The observed similarities give an estimate of the links missed at this depth. While recall is
   below target, the prefixes are shortened and the new candidates are verified.

Candidate pairs are never materialized as rows. Texts that share nodes are grouped into blocks of
bounded size. A task compares two blocks (a tile) and emits only each text's link count and enough
edges to preserve connectivity. This spreads a large family of near duplicates over many tasks, and
no pair is compared twice.
"""

from __future__ import annotations

import logging
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    shiftright,
    struct,
    substring,
    unhex,
    xxhash64,
)

from pixelferry.llm.family_cores import find_cores
from pixelferry.llm.forest import SYMBOL_DTYPE, Forest, binary_to_matrix
from pixelferry.llm.frames import (
    lookup_join,
    salted_lookup_join,
    get_shuffle_partitions,
    unique_column_name,
    sanitize_text,
    with_duplicate_index,
    with_running_sums,
)
from pixelferry.llm.words import apply_text_udf
from pixelferry.operators.components import (
    connected_components,
    local_connected_components,
)
from pixelferry.operators.frames import union_all
from pixelferry.schemas import BINARY, INT, LONG, make_struct
from pixelferry.session import scratch_folder
from pixelferry.sinks.tables import materialize, save_table

logger = logging.getLogger(__name__)

_LEAF_SCHEMA = make_struct(label=BINARY, key=LONG, length=INT, reach=INT)
# A row holds either a text's link count and component root, or one similarity histogram bucket.
_MATCH_SCHEMA = make_struct(
    key=LONG, root=LONG, n_links=LONG, percent=LONG, n_pairs=LONG
)
# Every text counts as at least this many characters, which bounds the number of texts per block.
_MIN_TEXT_LENGTH = 2048
_MIN_BLOCK_LENGTH = 2**17
# Prevents rounding errors from admitting a pair just below the threshold to a core.
_EPSILON = 1e-9


def jaccard_classes(
    docs: DataFrame,
    forest: Forest = Forest(),
    *,
    block_characters: int = 2**21,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``id_column``, ``class_id`` and ``n_links`` for each row of ``docs``.

    Two rows are linked if their similarity is at or above the forest's threshold. ``n_links``
    counts the rows linked to a row, including exact duplicates. Each connected component forms a
    class, identified by its smallest id. Links are derived from exact similarities, so there are no
    false positives; the forest's target recall controls how many are found.

    A text shorter than a shingle is a single shingle, so null and blank texts are duplicates of
    each other. Repeated rows are duplicates too. Rows with a null id are included, but ``class_id``
    is null only if the class has no other id. Other columns are ignored. Row order and partitioning
    can affect only the links that the target recall allows to be missed.

    Args:
        block_characters: Approximate maximum characters per block. A task compares two blocks at
            a time.
    """
    rows = docs.select(col(id_column).alias("id"), sanitize_text(text).alias("text"))
    rows = with_duplicate_index(rows, "id", "repeat")
    core_threshold = (1 + forest.threshold) / 2 + _EPSILON
    return _cluster_rows(rows, forest, core_threshold, block_characters).select(
        col("id").alias(id_column), col("first.id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    forest: Forest = Forest(),
    *,
    block_characters: int = 2**21,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row from each of the :func:`jaccard_classes`, with its columns unchanged.

    The row with the smallest id is kept, with ties broken by row content. Link counts are not
    needed, so the run time is linear in the number of near duplicates of one original.
    """
    index_col = unique_column_name(docs, "repeat")
    match_col = unique_column_name(docs, "gone")
    indexed = with_duplicate_index(docs, id_column, index_col)
    join_keys = {"id": col(id_column), "repeat": col(index_col)}
    rows = indexed.select(
        *(value.alias(name) for name, value in join_keys.items()),
        sanitize_text(text).alias("text"),
    )
    classes = _cluster_rows(rows, forest, forest.threshold, block_characters)
    duplicates = materialize(
        classes.where(col("first") != _rank()).select(*join_keys), "duplicates"
    )
    return (
        lookup_join(indexed, duplicates, join_keys, match_col)
        .where(isnull(match_col))
        .drop(index_col, match_col)
    )


def _rank() -> Column:
    """Return a unique sort key per row; the row with the smallest key represents its class."""
    return struct(isnull("id").alias("unnamed"), "id", "repeat")


def _text_digest() -> Column:
    return substring(unhex(sha2("text", 256)), 1, 16).alias("digest")


def _cluster_rows(
    rows: DataFrame, forest: Forest, core_threshold: float, block_characters: int
) -> DataFrame:
    """Return each row's ``id``, ``repeat`` and ``n_links``, and the ``first`` row of its class.

    Texts whose similarity to a family's centre is at least ``core_threshold`` are treated as linked
    to each other.
    """
    with scratch_folder(rows.sparkSession, "jaccard") as scratch_dir:
        texts = save_table(_deduplicate_texts(rows, forest), f"{scratch_dir}/texts")
        matches = _search_forest(
            rows, texts, forest, core_threshold, block_characters, scratch_dir
        )

        edges = matches.where(col("key") != col("root"))
        edges = edges.select("key", "root").toDF("left", "right")
        components = connected_components(edges, scratch_dir, n_edges=edges.count())
        link_counts = matches.groupBy("key").agg(F.sum("n_links").alias("n_links"))
        linked = components.toDF("key", "group").join(link_counts, "key")
        duplicate_texts = (
            texts.drop("signature")
            .join(linked, "key", "left")
            .withColumn("group", coalesce("group", "key"))
            .withColumn("n_links", coalesce("n_links", lit(0)) + col("n_rows") - 1)
            .where(col("n_links") > 0)
        )
        duplicate_texts = save_table(duplicate_texts, f"{scratch_dir}/related")
        representatives = duplicate_texts.groupBy("group").agg(
            F.min("first").alias("first"), F.count("*").alias("n_rows")
        )
        classes = salted_lookup_join(
            duplicate_texts,
            representatives,
            {"group": col("group")},
            "class",
            col("key"),
        )
        classified = salted_lookup_join(
            rows.select("id", "repeat", _text_digest()),
            classes.select("digest", "n_rows", "n_links", "class.first"),
            {"digest": col("digest")},
            "class",
            _rank(),
        )
    return classified.select(
        "id",
        "repeat",
        coalesce("class.first", _rank()).alias("first"),
        coalesce("class.n_links", lit(0)).alias("n_links"),
    )


def _deduplicate_texts(rows: DataFrame, forest: Forest) -> DataFrame:
    """Return ``key``, ``signature``, ``length``, ``n_rows`` and ``first`` row per distinct text."""
    signatures = rows.select(
        _text_digest(),
        _rank().alias("first"),
        F.length("text").alias("length"),
        apply_text_udf(forest.signatures, "binary", col("text")).alias("signature"),
    )
    min_aggs = (F.min(name).alias(name) for name in ("first", "length", "signature"))
    distinct = signatures.groupBy("digest").agg(F.count("*").alias("n_rows"), *min_aggs)
    return distinct.withColumn("key", monotonically_increasing_id())


def _search_forest(
    rows: DataFrame,
    texts: DataFrame,
    forest: Forest,
    core_threshold: float,
    block_characters: int,
    scratch_dir: str,
) -> DataFrame:
    """Shorten prefixes until the target recall is met; return ``key``, ``root`` and ``n_links``."""
    leaves = save_table(_build_sorted_leaves(texts, forest), f"{scratch_dir}/leaves")
    candidate_texts = texts.join(leaves.select("key").distinct(), "key")
    candidate_texts = lookup_join(
        rows,
        candidate_texts.select(
            "first.id", "first.repeat", "key", "n_rows", "signature"
        ),
        {"id": col("id"), "repeat": col("repeat")},
        "suspect",
    ).where(col("suspect").isNotNull())
    candidate_texts = candidate_texts.select(
        "suspect.key", "suspect.n_rows", "suspect.signature", "text"
    )
    candidate_texts = save_table(candidate_texts, f"{scratch_dir}/suspects")

    match_dfs, similarity_counts = [], Counter()
    depth, searched = forest.depth, None
    while depth != searched:
        folder = f"{scratch_dir}/depth-{depth}"
        family_members = save_table(
            _find_texts_with_new_candidates(leaves, depth, searched),
            f"{folder}/followers",
        )
        block_load = min(_balanced_block_load(family_members), block_characters)
        if searched is None:
            cores = find_cores(
                family_members,
                candidate_texts,
                forest,
                core_threshold,
                block_load,
                folder,
            )
        tiles = _assign_blocks(family_members, cores, block_load, folder).join(
            candidate_texts, "key"
        )
        match_dfs.append(
            save_table(_verify(tiles, forest, depth, searched), f"{folder}/findings")
        )
        histogram = match_dfs[-1].where(isnull("key")).groupBy("percent").sum("n_pairs")
        similarity_counts.update(
            {percent / 100: count for percent, count in histogram.collect()}
        )
        logger.info(
            "%d links outside the cores at depth %d", similarity_counts.total(), depth
        )
        depth, searched = forest.sufficient_depth(similarity_counts, depth), depth
    verified = union_all(*match_dfs).where(col("key").isNotNull())
    return union_all(cores, verified.select(cores.columns))


def _build_sorted_leaves(texts: DataFrame, forest: Forest) -> DataFrame:
    """Return the leaves that can match, with their longest common prefix length as ``reach``."""
    label_width = forest.depth * SYMBOL_DTYPE.itemsize
    min_depth = forest.sufficient_depth({}, forest.depth)

    def with_reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            labels = binary_to_matrix(batch["label"], np.uint8)
            prefix_bytes = np.logical_and.accumulate(
                labels[1:] == labels[:-1], axis=1
            ).sum(axis=1)
            # Neighbours across a batch boundary are unknown, so assume a full-depth match there.
            prefix_lengths = np.pad(
                (prefix_bytes - 1) // SYMBOL_DTYPE.itemsize,
                1,
                constant_values=forest.depth,
            )
            reach = np.maximum(prefix_lengths[:-1], prefix_lengths[1:]).astype(np.int32)
            yield batch.append_column("reach", pa.array(reach)).filter(
                reach >= min_depth
            )

    labels = [
        concat(
            lit(bytes([tree])),
            substring("signature", tree * label_width + 1, label_width),
        )
        for tree in range(forest.trees)
    ]
    leaves = texts.select(explode(array(labels)).alias("label"), "key", "length")
    sorted_leaves = leaves.repartitionByRange("label", "key").sortWithinPartitions(
        "label"
    )
    return sorted_leaves.mapInArrow(with_reach, _LEAF_SCHEMA)


def _find_texts_with_new_candidates(
    leaves: DataFrame, depth: int, searched: int | None
) -> DataFrame:
    """Return texts with new candidates at this depth, with ``nodes`` and family ``leader``."""

    def hash_prefix(length: int) -> Column:
        return xxhash64(substring("label", 1, 1 + length * SYMBOL_DTYPE.itemsize))

    child = col("key") if searched is None else hash_prefix(searched)
    node_leaves = leaves.where(col("reach") >= depth).select(
        "key", "length", hash_prefix(depth).alias("node"), child.alias("child")
    )
    has_multiple_children = (F.min("child") != F.max("child")).alias("branches")
    nodes = node_leaves.groupBy("node").agg(
        F.min("key").alias("leader"),
        F.count("*").alias("n_rows"),
        has_multiple_children,
    )
    join_keys = {"node": col("node")}
    members = salted_lookup_join(
        node_leaves, nodes.where("branches"), join_keys, "shared", col("key")
    )

    # Texts with the same leader (a family) are likely to match, so they are blocked together.
    return (
        members.where(col("shared").isNotNull())
        .groupBy("key", greatest("length", lit(_MIN_TEXT_LENGTH)).alias("load"))
        .agg(
            F.min("shared.leader").alias("leader"),
            collect_list("node").alias("nodes"),
            F.sum("shared.n_rows").alias("company"),
        )
    )


def _balanced_block_load(family_members: DataFrame) -> float:
    """Return the block size at which comparing two blocks fits one task's share of the work."""
    families = family_members.groupBy("leader").agg(F.sum("load").alias("load"))
    total_cost = families.select(F.sum(F.pow("load", 2))).first()[0] or 0
    return max(
        math.sqrt(total_cost / get_shuffle_partitions(family_members)),
        _MIN_BLOCK_LENGTH,
    )


def _assign_blocks(
    family_members: DataFrame, cores: DataFrame, block_load: float, folder: str
) -> DataFrame:
    """Assign each text a ``block``, with one row per ``other`` block it shares a new node with."""
    # Each core becomes a separate family, identified by a negative leader.
    leader = coalesce(bitwise_not("root"), col("leader")).alias("leader")
    members = family_members.join(cores, "key", "left").select(
        "key", "nodes", "load", leader
    )
    running_loads = with_running_sums(members, ["leader"], ["key"], loads=col("load"))
    running_loads = save_table(running_loads, f"{folder}/families")

    part = floor(col("loads.before") / block_load).alias("part")
    position = floor(col("loads.before") / _MIN_TEXT_LENGTH)
    bitmap_cols = [
        shiftright(position, 6).alias("row"),
        (position % 64).cast("int").alias("seat"),
    ]
    return _find_block_pairs(
        running_loads.select("key", "nodes", "leader", part, *bitmap_cols)
    )


def _find_block_pairs(members: DataFrame) -> DataFrame:
    """Return ``key``, ``block`` and ``other``, where a block is one part of a leader's family.

    The join on node matches whole families against bitmasks of up to 64 texts each (``row`` is the
    mask index and ``seat`` the bit index). A core is never paired with itself.
    """
    node_members = members.withColumn("node", explode("nodes"))
    bit = call_function("shiftleft", lit(1).cast("long"), "seat")
    node_masks = node_members.groupBy("node", "leader", "row").agg(
        bit_or(bit).alias("seats")
    )
    families = node_members.groupBy("node", col("leader").alias("other")).agg(
        F.min("part").alias("first"), F.max("part").alias("last")
    )
    parts = sequence(F.min("first"), F.max("last"))
    pair_masks = (
        node_masks.join(families, "node")
        .where((col("leader") >= 0) | (col("leader") != col("other")))
        .groupBy("leader", "row", "other")
        .agg(bit_or("seats").alias("seats"), parts.alias("parts"))
    )
    matched = members.join(pair_masks, ["leader", "row"]).where(
        bit_get("seats", "seat") == 1
    )
    return matched.withColumn("other_part", explode("parts")).select(
        "key",
        struct("leader", "part").alias("block"),
        struct(col("other").alias("leader"), col("other_part").alias("part")).alias(
            "other"
        ),
    )


def _verify(
    tiles: DataFrame, forest: Forest, depth: int, searched: int | None
) -> DataFrame:
    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compare_blocks(
            tile.combine_chunks().to_batches()[0], forest, depth, searched
        )

    low = least("block", "other")
    high = greatest("block", "other")
    # Distribute a family's tiles round-robin, which balances tasks better than hashing.
    tile_index = floor(high["part"] * (high["part"] + 1) / 2) + low["part"]
    n_tasks = get_shuffle_partitions(tiles)
    tile_rows = tiles.select(
        pmod(F.hash(low["leader"], high["leader"]) + tile_index, n_tasks)
        .cast("int")
        .alias("task"),
        array(low["leader"], low["part"], high["leader"], high["part"]).alias("tile"),
        *("key", "n_rows", "signature", "text"),
        (col("block") == low).alias("is_left"),
        (col("block") == high).alias("is_right"),
    )
    partitioned = tile_rows.repartitionById(n_tasks, "task")
    return partitioned.groupBy("task", "tile").applyInArrow(compare_tile, _MATCH_SCHEMA)


def _compare_blocks(
    tile: pa.RecordBatch, forest: Forest, depth: int, searched: int | None
) -> pa.Table:
    """Verify the pairs across two blocks, or within one, that first share a node at this depth."""
    left, right = (
        np.flatnonzero(tile[side].to_numpy(zero_copy_only=False))
        for side in ("is_left", "is_right")
    )

    def shared_node_mask(length: int) -> np.ndarray:
        nodes = forest.nodes(tile["signature"], length)
        shared = np.zeros((len(left), len(right)), bool)
        for left_nodes, right_nodes in zip(nodes[:, left, None], nodes[:, right]):
            shared |= left_nodes == right_nodes
        return shared

    candidates = shared_node_mask(depth)
    if searched is not None:
        candidates &= ~shared_node_mask(searched)
    if len(left) == len(right) == len(tile):
        candidates = np.triu(candidates, 1)
    left_mask = candidates.any(axis=1)
    right_mask = candidates.any(axis=0)
    left, right, candidates = (
        left[left_mask],
        right[right_mask],
        candidates[left_mask][:, right_mask],
    )

    similarity = (
        forest.similarities(tile["text"], left, right) if len(left) else candidates
    )
    is_link = candidates & (similarity >= forest.threshold)
    endpoints = [
        side[indices] for side, indices in zip((left, right), np.nonzero(is_link))
    ]
    keys = tile["key"].to_numpy()
    row_counts = tile["n_rows"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(
        n_links, np.concatenate(endpoints), row_counts[np.concatenate(endpoints[::-1])]
    )
    has_links = n_links > 0
    roots = local_connected_components(len(tile), *endpoints)
    percents, n_pairs = np.unique(
        (100 * similarity[is_link]).astype(np.int64), return_counts=True
    )
    text_links = {
        "key": keys[has_links],
        "root": keys[roots[has_links]],
        "n_links": n_links[has_links],
    }
    histogram = {"percent": percents, "n_pairs": n_pairs}
    return pa.concat_tables(
        [pa.table(text_links), pa.table(histogram)], promote_options="default"
    )
