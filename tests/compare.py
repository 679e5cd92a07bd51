"""Compare results as multisets of rows, with a tolerance for floating-point sums."""

from __future__ import annotations

import io
import math
from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb

from pixelferry import schemas


def canonical(value):
    """Normalize a value to a hashable form comparable across Spark, DuckDB and plain Python."""
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.9g}")
    if isinstance(value, datetime):
        return value.timestamp()
    if isinstance(value, bytearray):
        return bytes(value)
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(canonical, value)) if isinstance(value, list | tuple) else value


def assert_rows_equal(df, expected):
    actual_counts = Counter(map(canonical, df.collect()))
    expected_counts = Counter(map(canonical, expected))
    missing = list((expected_counts - actual_counts).elements())
    unexpected = list((actual_counts - expected_counts).elements())
    for row in list(missing):
        close_match = next(
            (candidate for candidate in unexpected if _is_close(row, candidate)), None
        )
        if close_match is None:
            break
        missing.remove(row)
        unexpected.remove(close_match)
    assert not missing and not unexpected, (
        f"{len(missing)} rows are missing, such as {sorted(missing, key=repr)[:3]}; "
        f"{len(unexpected)} are unexpected, such as {sorted(unexpected, key=repr)[:3]}"
    )


def run_sql(sql, data_dir):
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df, sql, data_dir):
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_rows_equal(df, rows)


def get_physical_plan(df):
    """Return the DataFrame's formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right
