"""Join an image table with a narrow DataFrame without shuffling the image data."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixelferry.scale import is_broadcastable, count_scan_tasks
from pixelferry.sinks.tables import materialize
from pixelferry.storage import open_file

_BATCH_ROWS = 128
_READ_AHEAD_BYTES = 2**23
# Columns that identify a file split. Each split is read by a single task.
_FILE_SPLIT_COLUMNS = ["_file", "_start"]


def broadcast_or_lookup_join(
    table: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], *, is_scan: bool
) -> DataFrame:
    """Inner join by broadcasting ``lookup_df`` if it is small, else with :func:`lookup_join`."""
    if is_broadcastable(lookup_df):
        return table.join(broadcast(lookup_df), list(join_keys))
    return lookup_join(table, lookup_df, join_keys, is_scan=is_scan)


def lookup_join(
    table: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], *, is_scan: bool
) -> DataFrame:
    """Perform an inner join that shuffles only ``lookup_df`` and the table's join keys.

    The join finds the file and row index of each match. Tasks then read those rows directly from
    the Parquet files.

    Args:
        is_scan: Whether ``table`` is a Parquet scan with unmodified columns. Any other DataFrame
            is first materialized to shared storage.
    """
    table = table if is_scan else materialize(table, "images")
    payload_schema = table.drop(*join_keys).schema
    output_schema = StructType([*lookup_df.schema, *payload_schema])
    payload_columns = payload_schema.names
    arrow_schema = to_arrow_schema(output_schema)

    def read_matched_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sorted_matches = pa.Table.from_batches(list(batches)).sort_by("_place")
        for rows in _read_rows_at_positions(sorted_matches, payload_columns):
            yield from rows.select(arrow_schema.names).cast(arrow_schema).to_batches()

    metadata_fields = {
        "_file": "file_path",
        "_start": "file_block_start",
        "_place": "row_index",
    }
    row_locations = table.select(
        *join_keys,
        *(
            col("_metadata")[field].alias(name)
            for name, field in metadata_fields.items()
        ),
    )
    matches = row_locations.join(lookup_df, list(join_keys)).repartition(
        max(1, count_scan_tasks(table)), *_FILE_SPLIT_COLUMNS
    )
    return matches.groupBy(_FILE_SPLIT_COLUMNS).applyInArrow(
        read_matched_rows, output_schema
    )


def _read_rows_at_positions(
    matches: pa.Table, columns: list[str]
) -> Iterator[pa.Table]:
    """Read ``columns`` at the row indices in ``matches`` and append them to those rows.

    ``matches`` must refer to a single file and be sorted by ascending row index.
    """
    row_indices = matches["_place"].to_numpy()
    with open_file(unquote(matches["_file"][0].as_py())) as source:
        parquet_file = pq.ParquetFile(source, buffer_size=_READ_AHEAD_BYTES)
        group_sizes = [
            parquet_file.metadata.row_group(group).num_rows
            for group in range(parquet_file.num_row_groups)
        ]
        group_offsets = np.cumsum([0, *group_sizes])
        for group in np.unique(
            np.searchsorted(group_offsets, row_indices, "right") - 1
        ).tolist():
            offset = group_offsets[group]
            for batch in parquet_file.iter_batches(
                _BATCH_ROWS, [group], columns, use_threads=False
            ):
                start, end = np.searchsorted(
                    row_indices, [offset, offset + batch.num_rows]
                )
                payload, batch_matches = (
                    batch.take(row_indices[start:end] - offset),
                    matches[start:end],
                )
                column_names = batch_matches.column_names + payload.column_names
                yield pa.table(batch_matches.columns + payload.columns, column_names)
                offset += batch.num_rows
