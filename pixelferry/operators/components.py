"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration assigns new random ranks to the nodes and merges every node into the lowest-ranked
node it is known to be connected to. This removes a constant fraction of the nodes regardless of
graph topology, so a chain of n nodes takes O(log n) iterations, and the graph never grows. Before
the shuffle, each task contracts its local edges, like a map-side combiner.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from pixelferry.schemas import LONG, make_struct
from pixelferry.sinks.tables import save_and_count, save_table


def connected_components(
    edges: DataFrame,
    scratch_dir: str,
    *,
    edges_per_chunk: int = 500_000,
    n_edges: int | None = None,
) -> DataFrame:
    """Return ``node`` and ``component`` for each node of undirected edges (``left``, ``right``).

    Node ids are strings or numbers. Each component is identified by the id of one of its nodes.

    Args:
        scratch_dir: A shared directory for each iteration's intermediate tables. The returned
            DataFrame reads from it.
        edges_per_chunk: The approximate number of edges a task holds in memory at a time.
        n_edges: The edge count, if known. Used to repartition the edges into full chunks, which
            maximizes local contraction.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches, edges_per_chunk):
            yield _build_star_edges(chunk)

    node_type = edges.schema["left"].dataType
    star_schema = make_struct(node=node_type, root=node_type, root_rank=LONG)
    mappings = []
    for iteration in count():
        rank_columns = {
            f"{endpoint}_rank": xxhash64(lit(iteration), endpoint)
            for endpoint in ("left", "right")
        }
        if n_edges is not None:
            edges = edges.repartition(1 + n_edges // edges_per_chunk)
        star_edges = (
            edges.select("left", "right")
            .withColumns(rank_columns)
            .mapInArrow(contract_partition, star_schema)
        )
        star_edges, n_edges = save_and_count(
            star_edges, f"{scratch_dir}/stars-{iteration}", lit(True)
        )
        roots = star_edges.groupBy("node").agg(
            min_by("root", struct("root_rank", "root")).alias("component"),
            (F.min("root") != F.max("root")).alias("is_bridge"),
        )
        roots, n_bridges = save_and_count(
            roots, f"{scratch_dir}/roots-{iteration}", col("is_bridge")
        )
        mappings.append(roots.drop("is_bridge"))
        if not n_bridges:
            break
        edges = (
            star_edges.join(mappings[-1].toDF("node", "left"), "node")
            .join(mappings[-1].toDF("root", "right"), "root")
            .where(col("left") != col("right"))
            .select(least("left", "right"), greatest("left", "right"))
            .toDF("left", "right")
            .distinct()
        )

    components = mappings.pop()
    while mappings:
        final_mapping = components.toDF("component", "final")
        resolved = mappings.pop().join(final_mapping, "component", "left")
        components = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
        components = save_table(components, f"{scratch_dir}/components-{len(mappings)}")
    return components


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's component, for an in-memory graph."""
    roots = np.arange(n_nodes)
    while (roots[left] != roots[right]).any():
        min_roots = np.minimum(roots[left], roots[right])
        max_roots = np.maximum(roots[left], roots[right])
        np.minimum.at(roots, max_roots, min_roots)
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer, n_buffered = [], 0
    for batch in batches:
        for offset in range(0, batch.num_rows, chunk_size):
            buffer.append(batch.slice(offset, chunk_size))
            n_buffered += buffer[-1].num_rows
            if n_buffered >= chunk_size:
                yield pa.Table.from_batches(buffer)
                buffer, n_buffered = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _build_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node of its connected component within the chunk."""
    endpoints = pa.concat_arrays(
        edges["left"].chunks + edges["right"].chunks
    ).dictionary_encode()
    node_indices = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[node_indices] = np.concatenate([edges["left_rank"], edges["right_rank"]])
    rank_order = np.argsort(ranks)
    roots = local_connected_components(
        len(ranks), *np.split(np.argsort(rank_order)[node_indices], 2)
    )
    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch(
        {
            "node": nodes,
            "root": nodes.take(roots),
            "root_rank": ranks[rank_order][roots],
        }
    )
