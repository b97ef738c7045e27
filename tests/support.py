"""Helpers for building tables and comparing results."""

import math
import uuid
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from blotter.sources.tables import SCHEMAS

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def add_parquet_file(data_dir, table_name, rows):
    """Append dict rows to a table as a new Parquet file. Missing columns are written as null."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns])
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def read_rows(data_dir, table_name):
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(sql, data_dir):
    """Run a DuckDB query against the tables in `data_dir` and return the rows as dicts."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    result = conn.execute(sql)
    columns = [column[0] for column in result.description]
    return [dict(zip(columns, row, strict=True)) for row in result.fetchall()]


def collect_dicts(df):
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df):
    """Collect a DataFrame as a sorted list of plain tuples."""
    return sorted((tuple(row) for row in df.collect()), key=_sort_key)


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts match, ignoring row order and float rounding error."""
    assert len(actual) == len(expected)
    if not actual:
        return
    columns = sorted(expected[0])
    assert sorted(actual[0]) == columns
    float_columns = {
        name
        for name in columns
        if any(isinstance(row[name], float) for row in expected)
    }
    columns.sort(key=lambda name: name in float_columns)
    sorted_rows = [
        sorted((tuple(row[name] for name in columns) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    ]
    for found, wanted in zip(*sorted_rows, strict=True):
        assert all(
            map(_values_match, found, wanted)
        ), f"{columns}: {found} is not {wanted}"


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(found) is type(wanted) and found == wanted


def _sort_key(row):
    return [(0, 0) if v is None else (2, 0) if v != v else (1, v) for v in row]
