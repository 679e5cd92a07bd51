"""Flat-maps rows in Python workers, emitting Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixelferry.session import BATCH_BYTES

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_BATCH_ROWS = 2_048


def expand_rows(
    df: DataFrame,
    input_cols: Sequence[str],
    expand_fn: Callable[..., Iterable[tuple]],
    added_schema: StructType,
) -> DataFrame:
    """Flat-map rows with ``expand_fn``, replacing ``input_cols`` with the ``added_schema`` columns.

    Other columns are repeated for each output row without conversion to Python. The output of
    ``expand_fn`` is consumed lazily, so one row can expand to more data than fits in task memory.
    """
    return df.mapInArrow(
        *build_expansion_transform(df, input_cols, expand_fn, added_schema)
    )


def build_expansion_transform(
    df: DataFrame,
    input_cols: Sequence[str],
    expand_fn: Callable[..., Iterable[tuple]],
    added_schema: StructType,
) -> tuple[BatchTransform, StructType]:
    """Return the batch transform used by :func:`expand_rows` and its output schema."""
    passthrough_schema = df.drop(*input_cols).schema
    passthrough_cols = passthrough_schema.names
    added_arrow_schema = to_arrow_schema(added_schema)

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            input_rows = zip(*(batch[name] for name in input_cols))
            rows = (
                (source_index, *row)
                for source_index, values in enumerate(input_rows)
                for row in expand_fn(*(value.as_py() for value in values))
            )
            for chunk in _iter_bounded_chunks(rows):
                source_indices, *columns = zip(*chunk)
                passthrough_arrays = [
                    batch[name].take(pa.array(source_indices))
                    for name in passthrough_cols
                ]
                added_arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(columns, added_arrow_schema)
                ]
                yield pa.record_batch(
                    passthrough_arrays + added_arrays,
                    names=passthrough_cols + added_arrow_schema.names,
                )

    return expand_batches, StructType([*passthrough_schema, *added_schema])


def iter_bounded_batches(
    rows: Iterable[tuple], schema: StructType
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow record batches of bounded size."""
    arrow_schema = to_arrow_schema(schema)
    for chunk in _iter_bounded_chunks(rows):
        yield pa.record_batch([*map(list, zip(*chunk))], schema=arrow_schema)


def _iter_bounded_chunks(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += sum(len(value) for value in row if isinstance(value, bytes | str))
        if len(chunk) == _BATCH_ROWS or size >= BATCH_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk
