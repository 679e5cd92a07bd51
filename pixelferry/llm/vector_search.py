"""Exact top-k inner product search with vector-approximation files (Weber et al., 1998).

Vectors are stored in blocks. Each block holds the exact vectors and their quantized approximations:
a few bits per component that identify its quantization cell. The cells give lower and upper bounds
on a vector's score; the upper bound on the score plays the role of the lower bound on distance.

1. Filter: every query scans the approximations of every block. The k-th best lower bound across
   blocks becomes the query's score threshold (``floor``), which prunes most blocks.
2. Refine: in the remaining blocks, exact vectors are scored in descending order of upper bound,
   until no remaining candidate could displace the k-th result.

Neither vectors nor queries are broadcast. A task holds one block and a bounded group of queries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegralType, StructType

from pixelferry.llm.frames import get_shuffle_partitions
from pixelferry.operators.frames import top_n_per_group
from pixelferry.schemas import BINARY, DOUBLE, LONG, make_struct
from pixelferry.sinks.tables import materialize

_BLOCK_SCHEMA = make_struct(
    block=LONG,
    n_rows=LONG,
    bits=LONG,
    marks=BINARY,
    cells=BINARY,
    ids=BINARY,
    vectors=BINARY,
)
_BOUNDS_SCHEMA = make_struct(
    id=LONG, block=LONG, highest=DOUBLE, guaranteed=ArrayType(DOUBLE)
)
_MIN_BLOCK_ROWS = 1024
_BOUNDS_BATCH_SIZE = 2**18
_PAIR_BATCH_SIZE = 2**15
_COMPONENT_BATCH_SIZE = 2**16
# Minimum relative margin added to each cell, so that rounding errors cannot invalidate a bound.
_EPSILON = 1e-9
_LONG_RANGE = np.iinfo(np.int64)


@dataclass(frozen=True)
class ApproximationFiles:
    """A VA-file index: one row per block, numbered from 0, and a flag for integer vectors."""

    blocks: DataFrame
    n_blocks: int
    is_integral: bool


def build_approximation_files(
    vectors: DataFrame,
    *,
    bits: int = 6,
    block_bytes: int = 2**24,
    id_column: str = "vec_id",
    vector: str = "embedding",
) -> ApproximationFiles:
    """Index all valid vectors and materialize the index in the shared folder.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate ids
    keep their lexicographically greatest vector. Short vectors, including empty ones, are
    zero-padded. Other columns are ignored.

    Args:
        bits: Bits per component, from 1 to 8. Within a block, cells have roughly equal counts.
        block_bytes: Approximate size of a block's exact vectors.
    """
    if not 1 <= bits <= 8:
        raise ValueError("bits must lie between 1 and 8")
    is_integral = isinstance(vectors.schema[vector].dataType.elementType, IntegralType)
    valid_df = _select_valid_vectors(vectors, id_column, vector, is_integral)
    n_rows, width = vectors.select(count(vector), F.max(array_size(vector))).first()
    parallelism = min(get_shuffle_partitions(valid_df), n_rows // _MIN_BLOCK_ROWS)
    n_blocks = max(math.ceil(8 * n_rows * (width or 1) / block_bytes), parallelism, 1)
    bucketed_df = valid_df.withColumn("block", pmod(xxhash64("id"), lit(n_blocks)))
    blocks_df = bucketed_df.groupBy("block").applyInArrow(
        lambda block: _encode_block(block, bits), _BLOCK_SCHEMA
    )
    return ApproximationFiles(
        materialize(blocks_df, "approximations"), n_blocks, is_integral
    )


def top_k(
    index: ApproximationFiles,
    queries: DataFrame,
    k: int,
    *,
    skip_own_id: bool = False,
    queries_per_task: int = 4096,
    id_column: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for each query's top ``k``.

    Ties go to the smaller id, and all vectors are returned if there are fewer than ``k``. Queries
    are validated and deduplicated like indexed rows, and cast to the same type. Integer vectors
    give exact scores, clamped to the range of a long.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries_df = materialize(
        _select_valid_vectors(queries, id_column, vector, index.is_integral), "queries"
    )
    # The query's own row may be in the top k, and each block holds only a fraction of the top k.
    n_needed = k + skip_own_id
    n_per_block = min(n_needed, 1 + math.ceil(2 * n_needed / index.n_blocks))

    block_ids = explode(sequence(lit(0).cast("long"), lit(index.n_blocks - 1)))
    bounds_df = _cogroup_queries_with_blocks(
        queries_df.withColumn("block", block_ids),
        index.blocks.drop("ids", "vectors"),
        lambda group, block: _scan_block(group, block, n_per_block),
        _BOUNDS_SCHEMA,
        queries_per_task,
    )
    bounds_df = materialize(bounds_df, "bounds")
    lower_bounds_df = bounds_df.select("id", explode("guaranteed").alias("floor"))
    thresholds_df = top_n_per_group(
        lower_bounds_df, ["id"], [desc("floor")], n_needed, "place"
    )
    thresholds_df = thresholds_df.where(col("place") == n_needed).drop("place")
    candidates_df = (
        bounds_df.join(thresholds_df, "id", "left")
        .select(
            "id", "block", "highest", coalesce("floor", lit(-math.inf)).alias("floor")
        )
        .where(col("highest") >= col("floor"))
    )

    scored_df = _cogroup_queries_with_blocks(
        materialize(candidates_df, "visits").join(queries_df, "id"),
        index.blocks,
        lambda group, block: _refine_block(group, block, k, skip_own_id),
        make_struct(
            query_id=LONG, vec_id=LONG, score=LONG if index.is_integral else DOUBLE
        ),
        queries_per_task,
    )
    ranked_df = top_n_per_group(
        scored_df, ["query_id"], [desc("score"), asc("vec_id")], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def search_top_k(
    highest: np.ndarray,
    ids: np.ndarray,
    score_fn: Callable[[np.ndarray], np.ndarray],
    k: int,
    askers: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of each query's top ``k`` rows, pruning by upper bound.

    Args:
        highest: Upper bound on each row's score.
        score_fn: Returns the exact scores for the given row indices. It is called with batches of
            increasing size that cover all queries at once.
        askers: The 0-based query index of each row. Defaults to a single query.
    """
    askers = np.zeros(len(ids), int) if askers is None else askers
    thresholds = np.full(askers.max(initial=0) + 1, -math.inf)
    pending = np.lexsort((-highest, askers))
    top_rows = pending[:0]
    scores = score_fn(pending[:0])
    batch_size = k
    while len(pending):
        in_batch = _rank_within_query(askers[pending]) < batch_size
        rows = pending[in_batch]
        pending = pending[~in_batch]
        batch_size = 2 * batch_size
        top_rows = np.append(top_rows, rows)
        scores = np.append(scores, score_fn(rows))
        order = np.lexsort((~ids[top_rows], scores, -askers[top_rows]))[::-1]
        ranks = _rank_within_query(askers[top_rows[order]])
        top_indices = order[ranks < k]
        kth_indices = order[ranks == k - 1]
        thresholds[askers[top_rows[kth_indices]]] = scores[kth_indices]
        top_rows = top_rows[top_indices]
        scores = scores[top_indices]
        pending = pending[highest[pending] >= thresholds[askers[pending]]]
    return top_rows, scores


def _rank_within_query(askers: np.ndarray) -> np.ndarray:
    """Return each row's 0-based rank within its query. Rows must be sorted by query index."""
    counts = np.bincount(askers)
    return np.arange(len(askers)) - np.repeat(counts.cumsum() - counts, counts)


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector: str, is_integral: bool
) -> DataFrame:
    is_finite = forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )
    values = col(vector).cast("array<long>" if is_integral else "array<double>")
    valid_df = df.where(col(id_column).isNotNull() & is_finite)
    vectors_df = valid_df.select(
        col(id_column).cast("long").alias("id"), values.alias("vector")
    )
    return vectors_df.groupBy("id").agg(F.max("vector").alias("vector"))


def _cogroup_queries_with_blocks(
    queries_df: DataFrame,
    blocks_df: DataFrame,
    func: Callable[[pa.Table, dict], pa.Table],
    schema: StructType,
    queries_per_task: int,
) -> DataFrame:
    """Cogroup each block with its queries and apply ``func``, replicating it per query group."""
    group_counts_df = queries_df.groupBy("block").agg(
        ceil(count("*") / queries_per_task).alias("n_groups")
    )
    group_counts_df = materialize(group_counts_df, "groups")
    queries_df = queries_df.join(group_counts_df, "block").withColumn(
        "group", pmod(F.hash("id"), "n_groups")
    )
    replicated_df = blocks_df.join(
        group_counts_df.toDF("block", "n_copies"), "block"
    ).withColumn("group", explode(sequence(lit(0), col("n_copies") - 1)))
    left, right = (
        df.repartition(get_shuffle_partitions(df), "block", "group").groupBy(
            "block", "group"
        )
        for df in (queries_df, replicated_df)
    )

    def process_group(group: pa.Table, block: pa.Table) -> pa.Table:
        return (
            func(group, block.to_pylist()[0])
            if len(group) and len(block)
            else pa.table({})
        )

    return left.cogroup(right).applyInArrow(process_group, schema)


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int = 1) -> np.ndarray:
    """Stack vectors into a zero-padded matrix with at least ``width`` columns."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _encode_block(rows: pa.Table, bits: int) -> pa.Table:
    """Quantize and serialize one block. ``marks`` holds each cell's min and max per dimension."""
    rows = rows.sort_by("id")
    vectors = _to_padded_matrix(rows["vector"])
    n_rows, n_cells = len(vectors), 2**bits
    order = np.argsort(vectors, axis=0, kind="stable")
    cell_by_rank = np.arange(n_rows) * n_cells // n_rows
    cells = np.empty(vectors.shape, np.uint8)
    np.put_along_axis(cells, order, cell_by_rank[:, None], axis=0)
    cell_starts = np.searchsorted(cell_by_rank, np.arange(n_cells + 1))
    boundary_ranks = np.clip([cell_starts[:-1], cell_starts[1:] - 1], 0, n_rows - 1)
    marks = np.take_along_axis(vectors, order, axis=0)[boundary_ranks].astype(float)
    packed = np.packbits(
        np.unpackbits(cells[..., None], axis=-1, count=bits, bitorder="little")
    )
    arrays = (marks, packed, rows["id"].to_numpy(), vectors)
    values = [
        rows["block"][0].as_py(),
        n_rows,
        bits,
        *(array.tobytes() for array in arrays),
    ]
    return pa.table([[value] for value in values], names=_BLOCK_SCHEMA.names)


def _iter_score_bounds(
    group: pa.Table, block: dict
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of query vectors with lower and upper score bounds for each row in the block."""
    n_rows, bits = block["n_rows"], block["bits"]
    cell_min, cell_max = marks = np.frombuffer(block["marks"]).reshape(2, 2**bits, -1)
    width = cell_min.shape[1]
    unpacked = np.unpackbits(
        np.frombuffer(block["cells"], np.uint8), count=n_rows * width * bits
    )
    cells = np.packbits(
        unpacked.reshape(n_rows, width, bits), axis=-1, bitorder="little"
    )[..., 0]
    queries = _to_padded_matrix(group["vector"], width)[:, :width]

    # Single precision halves the work. Widen the cells to cover its rounding and underflow errors.
    use_float32 = _is_numerically_safe(marks, queries)
    precision = np.finfo(np.float32 if use_float32 else float)
    margin = _EPSILON + (width + 4) * precision.eps
    tiny = np.sqrt(precision.tiny)
    radii = (
        (cell_max - cell_min) / 2
        + margin * (np.abs(cell_min) + np.abs(cell_max))
        + tiny
    )
    centres, radii = (
        np.take_along_axis(array.astype(precision.dtype), cells, 0).T
        for array in ((cell_min + cell_max) / 2, radii)
    )

    limit = math.inf if queries.dtype == float else float(_LONG_RANGE.max)
    batch_size = max(_BOUNDS_BATCH_SIZE // n_rows, 16)
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        rounded = batch.astype(precision.dtype)
        estimate = rounded @ centres
        max_error = (np.abs(rounded) + tiny) @ radii
        lower = estimate - max_error
        upper = estimate + max_error
        if not use_float32:
            lower = np.minimum(lower, limit, out=lower)
            upper = np.maximum(upper, -limit, out=upper)
        yield batch, lower, upper


def _is_numerically_safe(marks: np.ndarray, queries: np.ndarray) -> bool:
    """Check that single precision can distinguish the scores and that none overflows a long."""
    smaller, larger = sorted(
        max(float(array.max()), -float(array.min())) for array in (marks, queries)
    )
    return smaller > 2**-30 and smaller * larger * queries.shape[1] < 2**62


def _scan_block(group: pa.Table, block: dict, n_lower_bounds: int) -> pa.Table:
    """Return each query's maximum upper bound and top ``n_lower_bounds`` lower bounds in a block."""
    n_top = min(n_lower_bounds, block["n_rows"])
    upper_bounds, lower_bounds = [], []
    for _, lower, upper in _iter_score_bounds(group, block):
        upper_bounds.append(upper.max(axis=1))
        lower_bounds.append(np.partition(lower, -n_top, axis=1)[:, -n_top:].flatten())
    offsets = np.arange(len(group) + 1) * n_top
    lower_bound_lists = pa.ListArray.from_arrays(
        offsets, np.concatenate(lower_bounds, dtype=float)
    )
    columns = [
        group["id"],
        group["block"],
        np.concatenate(upper_bounds, dtype=float),
        lower_bound_lists,
    ]
    return pa.table(columns, _BOUNDS_SCHEMA.names)


def _refine_block(group: pa.Table, block: dict, k: int, skip_own_id: bool) -> pa.Table:
    """Return each query's top ``k`` rows in a block, dropping those below its score threshold."""
    ids = np.frombuffer(block["ids"], np.int64)
    dtype = group["vector"].type.value_type.to_pandas_dtype()
    vectors = np.frombuffer(block["vectors"], dtype).reshape(len(ids), -1)
    results, start = [], 0
    for queries, _, upper in _iter_score_bounds(group, block):
        query_ids, thresholds = (
            group[c].slice(start, len(queries)).to_numpy() for c in ("id", "floor")
        )
        start += len(queries)
        pairs = np.flatnonzero(upper >= thresholds[:, None])
        # Duplicate vectors all pass the threshold together, so there may be very many pairs.
        for batch in np.array_split(pairs, len(pairs) // _PAIR_BATCH_SIZE + 1):
            query_indices, rows = np.divmod(batch, len(ids))
            if skip_own_id:
                is_not_self = ids[rows] != query_ids[query_indices]
                query_indices = query_indices[is_not_self]
                rows = rows[is_not_self]
            score_fn = partial(_score_pairs, vectors, queries, rows, query_indices)
            top_pairs, scores = search_top_k(
                upper[query_indices, rows], ids[rows], score_fn, k, query_indices
            )
            below_threshold = scores < thresholds[query_indices[top_pairs]]
            top_pairs = top_pairs[~below_threshold]
            scores = scores[~below_threshold]
            results.append(
                (query_ids[query_indices[top_pairs]], ids[rows[top_pairs]], scores)
            )
    return pa.table(
        [*map(np.concatenate, zip(*results))], ["query_id", "vec_id", "score"]
    )


def _score_pairs(
    vectors: np.ndarray,
    queries: np.ndarray,
    rows: np.ndarray,
    askers: np.ndarray,
    at: np.ndarray,
) -> np.ndarray:
    """Compute exact scores for the (row, query) pairs at indices ``at``, in bounded batches."""
    batches = np.array_split(
        at, len(at) * vectors.shape[1] // _COMPONENT_BATCH_SIZE + 1
    )
    return np.concatenate(
        [_exact(vectors[rows[batch]], queries[askers[batch]]) for batch in batches]
    )


def _exact(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Compute the row-wise inner product of ``vectors`` and ``queries``."""
    if queries.dtype == float:
        # Unlike a matrix product, this gives identical vectors the same score at any position.
        return np.cumsum(vectors * queries, axis=1).take(-1, axis=1)
    magnitudes = np.einsum(
        "ij,ij->i", np.abs(vectors.astype(float)), np.abs(queries.astype(float))
    )
    if (magnitudes < 2**62).all():
        return np.einsum("ij,ij->i", vectors, queries)
    bigint_scores = (vectors.astype(object) * queries.astype(object)).sum(axis=1)
    return bigint_scores.clip(_LONG_RANGE.min, _LONG_RANGE.max).astype(np.int64)
