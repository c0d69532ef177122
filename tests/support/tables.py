"""Helpers for writing small input tables and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from newsloom.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to one Parquet file with the schema of ``table``. Missing values become null."""
    columns = (column.split() for column in SCHEMAS[table].split(","))
    schema = pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def read_rows(data_dir: Path | str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: Path | str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def _row_sort_key(row: tuple) -> str:
    return repr(
        [round(value, 4) + 0.0 if isinstance(value, float) else value for value in row]
    )


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_rows(result: DataFrame | list, expected: list[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    actual, expected = (
        sorted(map(tuple, side), key=_row_sort_key) for side in (rows, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
