"""Helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cohortspark.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def data_folder(name: str) -> str:
    """Return the path of a supplied test dataset, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override ``spark.sql.*`` properties, restoring them on exit."""
    original_values = {name: spark.conf.get(f"spark.sql.{name}") for name in values}
    for name, value in values.items():
        spark.conf.set(f"spark.sql.{name}", value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(f"spark.sql.{name}", value)


def make_records(columns: str, *rows: tuple) -> list[dict]:
    """Convert row tuples to dicts keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows of an input table as one Parquet file. Omitted columns are null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write a source folder with the given rows. Omitted tables are empty."""
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, ()))
    return str(folder)


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a DuckDB query over the tables in a folder."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        return pa.table(connection.sql(query))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def assert_tables_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, non-nested types and rows (any order, with float tolerance)."""
    actual_table = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert actual_table.column_names == expected.column_names
    for field, expected_field in zip(actual_table.schema, expected.schema):
        assert pa.types.is_nested(field.type) or field.type == expected_field.type, (
            field,
            expected_field,
        )
    assert_rows_equal(_table_to_tuples(actual_table), _table_to_tuples(expected))


def assert_rows_equal(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(expected)


def _table_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*table.to_pydict().values()))


def _is_close(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-12)
    return value == other


def _sort_key(row: tuple) -> list:
    def to_comparable(value: object) -> object:
        if isinstance(value, float):
            return float(f"{value:.7g}")
        return repr(value) if isinstance(value, list) else value

    return [
        (False, 0) if value is None else (True, to_comparable(value)) for value in row
    ]
