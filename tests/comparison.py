"""Run SQL statements in DuckDB and compare the results with Spark job output."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa

from broadsheet.sources.tables import SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
        return pa.table(connection.sql(statement))


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (1, str(round(value, 5) + 0.0))
    if isinstance(value, list):
        return (1, [_sort_key(item) for item in value])
    return (1, value.replace(tzinfo=None) if isinstance(value, datetime) else value)


def _values_match(found, wanted) -> bool:
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=2e-9)
    return _sort_key(found) == _sort_key(wanted)


def _rows(table: pa.Table) -> list[list]:
    return sorted((list(row.values()) for row in table.to_pylist()), key=_sort_key)


def assert_same_rows(found: pa.Table, wanted: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order."""
    assert found.column_names == wanted.column_names
    for actual_row, expected_row in zip(_rows(found), _rows(wanted)):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert found.num_rows == wanted.num_rows
