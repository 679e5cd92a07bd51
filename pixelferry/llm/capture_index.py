"""A two-level capture index that serves lookups with byte-range reads.

``key entry`` lines are sorted by key and stored in independently compressed blocks. Each data file
has a sparse block index with one line per block. A lookup runs a binary search over the files and
then over the block index, and reads only the blocks that may contain the requested keys::

    00003.cdx.gz    gzip members of a thousand lines each
    00003.idx       first key, last key, offset and length of each member
    files/          Parquet: first and last key of each file
"""

from __future__ import annotations

import gzip
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws

from pixelferry.schemas import LONG, STRING, make_struct
from pixelferry.sources.expansion import expand_rows
from pixelferry.sources.tables import read_parquet
from pixelferry.storage import Folder

_FILE_SCHEMA = make_struct(first_key=STRING, last_key=STRING, name=STRING)
_BLOCK_SCHEMA = make_struct(name=STRING, offset=LONG, length=LONG)


def write_index(entries: DataFrame, root: str, lines_per_block: int) -> None:
    """Write an index of ``key`` (no whitespace) and ``entry`` (single line) rows to ``root/index``.

    Rows are range-partitioned on both columns, so a hot key is spread across multiple files.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = chain.from_iterable(batch["line"].to_pylist() for batch in batches)
        block = list(islice(lines, lines_per_block))
        if not block:
            return
        folder = Folder(root)
        name = f"{TaskContext.get().partitionId():05d}"
        block_index = []
        with folder.create(f"index/{name}.cdx.gz") as sink:
            while block:
                member = gzip.compress("\n".join([*block, ""]).encode(), 6, mtime=0)
                block_index.append(
                    (
                        _parse_key(block[0]),
                        _parse_key(block[-1]),
                        sink.tell(),
                        len(member),
                    )
                )
                sink.write(member)
                block = list(islice(lines, lines_per_block))
        index_text = "".join(" ".join(map(str, line)) + "\n" for line in block_index)
        folder.write(f"index/{name}.idx", index_text.encode())
        yield pa.record_batch(
            [[block_index[0][0]], [block_index[-1][1]], [name]],
            names=_FILE_SCHEMA.names,
        )

    sorted_entries = entries.repartitionByRange("key", "entry").sortWithinPartitions(
        "key", "entry"
    )
    lines = sorted_entries.select(concat_ws(" ", "key", "entry").alias("line"))
    lines.mapInArrow(write_partition, _FILE_SCHEMA).write.parquet(f"{root}/index/files")


def search_index(ranges: DataFrame, root: str) -> DataFrame:
    """Return ``key`` and ``entry`` for lines with ``low <= key < high``, for each distinct range.

    Matching blocks are located first and then repartitioned, so each block is read once and large
    ranges are read in parallel. Only the file list (one file per writer task) is broadcast.
    """
    spark = ranges.sparkSession
    file_rows = read_parquet(spark, _FILE_SCHEMA, f"{root}/index/files").collect()
    files = spark.sparkContext.broadcast(sorted(map(tuple, file_rows)))

    @_cache_last_read
    def read_block_index(name: str) -> list[list[str]]:
        return [
            line.split(" ")
            for line in _decode_lines(Folder(root).read(f"index/{name}.idx"))
        ]

    @_cache_last_read
    def read_block(name: str, offset: int, length: int) -> list[list[str]]:
        with Folder(root).open(f"index/{name}.cdx.gz") as source:
            member = source.read_at(length, offset)
        return [line.split(" ", 1) for line in _decode_lines(gzip.decompress(member))]

    def find_blocks(low: str, high: str) -> Iterator[tuple]:
        for _, _, name in _find_overlapping_spans(files.value, low, high):
            for _, _, offset, length in _find_overlapping_spans(
                read_block_index(name), low, high
            ):
                yield name, int(offset), int(length)

    def find_lines(low: str, high: str, *block) -> list[list[str]]:
        lines = read_block(*block)
        return lines[
            slice(
                *(bisect_left(lines, bound, key=itemgetter(0)) for bound in (low, high))
            )
        ]

    key_ranges = ranges.select("low", "high").distinct()
    key_ranges = key_ranges.repartitionByRange("low").sortWithinPartitions("low")
    bounds = {"start": col("low"), "stop": col("high")}
    blocks = expand_rows(
        key_ranges.withColumns(bounds), list(bounds), find_blocks, _BLOCK_SCHEMA
    )
    blocks = blocks.repartition("name", "offset").sortWithinPartitions("name", "offset")
    return expand_rows(
        blocks, blocks.columns, find_lines, make_struct(key=STRING, entry=STRING)
    )


def _parse_key(line: str) -> str:
    return line.partition(" ")[0]


def _decode_lines(content: bytes) -> list[str]:
    return content.decode().split("\n")[:-1]


def _find_overlapping_spans(
    spans: Sequence[Sequence], low: str, high: str
) -> Sequence[Sequence]:
    """Binary search sorted (first key, last key, ...) spans for overlaps with ``[low, high)``."""
    start = bisect_left(spans, low, key=itemgetter(1))
    return spans[start : bisect_left(spans, high, key=itemgetter(0))]


def _cache_last_read(read: Callable) -> Callable:
    """Cache the most recent result so a task processing sorted rows avoids repeated reads."""
    cache = {}

    def cached_read(*args):
        if args not in cache:
            cache.clear()
            cache[args] = read(*args)
        return cache[args]

    return cached_read
