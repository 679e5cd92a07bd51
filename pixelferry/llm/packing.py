"""Batch training sequences by length to minimize padding.

Every sequence is padded to the upper boundary of its length bucket. Dynamic programming over the
length histogram finds the boundaries that minimize total padding. Each bucket is then shuffled and
split into batches that fit a token budget.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    collect_list,
    get,
    greatest,
    least,
    lit,
    rpad,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    xxhash64,
)

from pixelferry.llm.frames import (
    shuffle_hash_lookup_join,
    unique_column_name,
    sanitize_text,
    with_duplicate_index,
    with_row_key,
    with_running_sums,
)
from pixelferry.llm.words import counts_to_offsets, iter_text_slices
from pixelferry.schemas import BINARY, INT, make_struct

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex that byte-level BPE applies before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CHUNK_CHARACTERS = 2**17


def load_tokenizer(
    path: str | None = None, pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    """Load a tokenizer from a BPE ranks file, using the next free id as the end-of-text token.

    Args:
        path: Path to the ranks file. Defaults to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.
    """
    vocab_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    lines = map(bytes.split, vocab_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    eot = {"<|endoftext|>": max(ranks.values()) + 1}
    return tiktoken.Encoding(
        vocab_file.stem, pat_str=pattern, mergeable_ranks=ranks, special_tokens=eot
    )


def token_dtype(tokenizer: tiktoken.Encoding) -> np.dtype:
    """Return the dtype of the ids in ``tokens``: little-endian uint16 if they fit, else uint32."""
    return np.dtype("<u2" if tokenizer.max_token_value < 2**16 else "<u4")


def tokenize_documents(
    docs: DataFrame,
    tokenizer: tiktoken.Encoding,
    *,
    max_length: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents and return one row per sequence.

    The output has ``id_column``, ``piece`` (0-based), ``n_tokens`` and ``tokens``; other columns
    are dropped. Each document ends with the end-of-text token and is split, not truncated, into
    sequences of at most ``max_length`` tokens. Null or empty text yields only the end-of-text
    token. Every row is tokenized, including duplicates and rows with null ids.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    dtype = token_dtype(tokenizer)
    text_df = docs.select(
        col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    schema = make_struct(
        id=text_df.schema["id"].dataType, piece=INT, n_tokens=INT, tokens=BINARY
    )

    def tokenize_slice(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        encoder = broadcast_tokenizer.value
        doc_indices = []
        piece_indices = []
        pieces = []
        for doc_index, text in enumerate(texts.to_pylist()):
            chunks = [
                encoder.encode_to_numpy(s, disallowed_special=())
                for s in _split_long_text(text)
            ]
            tokens = np.concatenate([*chunks, [encoder.eot_token]]).astype(dtype)
            for piece_index, start in enumerate(range(0, len(tokens), max_length)):
                doc_indices.append(doc_index)
                piece_indices.append(piece_index)
                pieces.append(tokens[start : start + max_length])
        columns = [
            ids.take(pa.array(doc_indices, pa.int32())),
            pa.array(piece_indices, pa.int32()),
            pa.array(map(len, pieces), pa.int32()),
            pa.array([piece.tobytes() for piece in pieces], pa.binary()),
        ]
        return pa.record_batch(columns, names=schema.names)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for texts in iter_text_slices(batch["text"]):
                yield tokenize_slice(batch["id"][offset:], texts)
                offset += len(texts)

    return text_df.mapInArrow(tokenize_partition, schema).withColumnRenamed(
        "id", id_column
    )


def optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, n_buckets: int
) -> list[int]:
    """Return at most ``n_buckets`` bucket boundaries that minimize the padded token count.

    Args:
        lengths: Distinct sequence lengths in ascending order.
        counts: Number of sequences of each length.
    """
    n_buckets = min(n_buckets, len(lengths))
    cum_counts = counts_to_offsets(counts)
    # cost[b, i]: minimum padded token count when b buckets cover the first i lengths.
    cost = np.full((n_buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    cost[0, 0] = 0
    best_start = np.zeros_like(cost)
    for end, length in enumerate(lengths, 1):
        candidates = cost[:-1, :end] + length * (cum_counts[end] - cum_counts[:end])
        cost[1:, end], best_start[1:, end] = candidates.min(axis=1), candidates.argmin(
            axis=1
        )

    boundaries, end = [], len(lengths)
    for remaining_buckets in range(n_buckets, 0, -1):
        boundaries.append(int(lengths[end - 1]))
        end = best_start[remaining_buckets, end]
    return boundaries[::-1]


def batch_by_length(
    sequences: DataFrame,
    *,
    n_buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
    length_column: str = "n_tokens",
) -> DataFrame:
    """Assign rows to batches, adding ``bucket``, ``padded_length``, ``batch_id`` and ``slot``.

    A batch holds as many rows from one bucket as fit in ``token_budget`` after padding; only a
    bucket's last batch may be smaller. Batch ids are consecutive from 0, in bucket order.

    Every row gets a unique slot in its batch, and duplicate rows are shuffled independently. A null
    or negative length is treated as 1. Ties between optimal boundaries go to the lower ones.
    Existing columns with the four output names are overwritten; all others pass through. The result
    depends on the seed but not on input order or partitioning.

    Raises:
        ValueError: If a sequence is longer than ``token_budget``.
    """
    key_col = unique_column_name(sequences, "sequence")
    placement_col = unique_column_name(sequences, "placement")
    hash_col = unique_column_name(sequences, "content")
    keyed_df = with_row_key(
        sequences.withColumn(hash_col, xxhash64(to_json(struct("*")))), key_col
    )
    keys_df = keyed_df.select(
        col(key_col).alias("row"),
        col(hash_col).alias("content"),
        greatest(col(length_column).cast("long"), lit(1)).alias("length"),
    )

    # Put all lengths over the budget in a single bin to bound the histogram size.
    capped_length = least("length", lit(token_budget + 1)).alias("length")
    histogram = keys_df.groupBy(capped_length).count().toArrow().sort_by("length")
    lengths, counts = (column.to_numpy() for column in histogram.columns)
    if token_budget + 1 in lengths:
        raise ValueError(
            f"a sequence is longer than the budget of {token_budget} tokens"
        )
    boundaries = np.array(optimal_boundaries(lengths, counts, n_buckets), np.int64)
    batch_sizes = token_budget // boundaries
    bucket_sizes = np.diff(
        counts_to_offsets(counts)[np.searchsorted(lengths, [0, *boundaries], "right")]
    )
    batch_id_offsets = counts_to_offsets(-(-bucket_sizes // batch_sizes))

    def lookup_by_bucket(values: np.ndarray) -> Column:
        return get(lit(values.tolist()).cast("array<long>"), col("bucket"))

    upper_bounds = lit(boundaries.tolist()).cast("array<long>")
    bucketed_df = with_duplicate_index(keys_df, "content", "repeat").select(
        "row",
        size(F.filter(upper_bounds, lambda bound: bound < col("length"))).alias(
            "bucket"
        ),
        xxhash64(lit(seed), "content", "repeat").alias("draw"),
    )
    ranked_df = with_running_sums(bucketed_df, ["bucket"], ["draw", "row"], rank=lit(1))
    rank = col("rank.before")
    batch_size = lookup_by_bucket(batch_sizes)
    new_columns = {
        "bucket": col("bucket"),
        "padded_length": lookup_by_bucket(boundaries).cast("int"),
        "batch_id": lookup_by_bucket(batch_id_offsets)
        + call_function("div", rank, batch_size),
        "slot": (rank % batch_size).cast("int"),
    }
    placements_df = ranked_df.withColumns(new_columns).select("row", *new_columns)
    joined_df = shuffle_hash_lookup_join(
        keyed_df, placements_df, {"row": col(key_col)}, placement_col
    )
    return joined_df.withColumns({n: col(placement_col)[n] for n in new_columns}).drop(
        key_col, hash_col, placement_col
    )


def collate(batched_df: DataFrame, tokenizer: tiktoken.Encoding) -> DataFrame:
    """Return one row per batch, with sequence ``lengths`` and padded, row-major ``tokens``."""
    pad_token = lit(np.array([tokenizer.eot_token], token_dtype(tokenizer)).tobytes())
    row_bytes = col("padded_length") * token_dtype(tokenizer).itemsize
    sequences = sort_array(collect_list(struct("slot", "n_tokens", "tokens")))
    batches_df = batched_df.groupBy("batch_id", "bucket", "padded_length").agg(
        sequences.alias("members")
    )
    padded_hex = transform(
        "members.tokens", lambda tokens: F.hex(rpad(tokens, row_bytes, pad_token))
    )
    return batches_df.withColumns(
        {
            "lengths": col("members.n_tokens"),
            "tokens": unhex(array_join(padded_hex, "")),
        }
    ).drop("members")


def _split_long_text(text: str) -> Iterator[str]:
    """Split long text into chunks, at word boundaries where possible to preserve tokenization.

    The tokenizer's regex engine overflows its stack on a megabyte of whitespace.
    """
    start = 0
    while len(text) - start > _CHUNK_CHARACTERS:
        chunk = text[start : start + _CHUNK_CHARACTERS]
        chunk = chunk.rpartition(" ")[0].rstrip() or chunk
        yield chunk
        start += len(chunk)
    yield text[start:]
