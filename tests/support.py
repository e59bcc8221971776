"""Test helpers for writing input tables, inspecting query plans and comparing results."""

import io
import math
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quadtrail.sources.tables import SCHEMAS

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


def write_table(path: Path, table_name: str, rows: Iterable[tuple | dict]) -> None:
    """Write the rows of an input table to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(SCHEMAS[table_name], rows), path)


def write_input_tables(
    output_dir: Path, tables: Mapping[str, Iterable[tuple | dict]]
) -> str:
    """Write all input tables to `output_dir`. Tables missing from `tables` are written empty."""
    for table_name in SCHEMAS:
        write_table(
            output_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(output_dir)


def _to_arrow_table(schema: StructType, rows: Iterable[tuple | dict]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run a DuckDB query against the input tables in `data_dir`."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
    return connection.execute(sql)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame's rows as tuples in a deterministic order."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return _sort_rows(zip(*columns))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@contextmanager
def capture_write_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet or CSV write inside the `with` block."""
    plans = []

    def with_plan_capture(write_method):
        def wrapper(writer, *args, **kwargs):
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
            write_method(writer, *args, **kwargs)

        return wrapper

    with patch.multiple(
        DataFrameWriter,
        parquet=with_plan_capture(DataFrameWriter.parquet),
        csv=with_plan_capture(DataFrameWriter.csv),
    ):
        yield plans


def get_shuffle_partition_counts(*plans: str) -> set[int]:
    """Return the distinct partition counts of the hash and range shuffles in the plans."""
    return {
        int(num_partitions)
        for plan in plans
        for num_partitions in re.findall(
            r"(?:hash|range)partitioning\(.*, (\d+)\), ", plan
        )
    }


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame has exactly the expected rows, ignoring order and comparing floats with a tolerance."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_is_close, actual_row, expected_row))
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame's schema and rows match the result of the DuckDB query."""
    cursor = run_sql(data_dir, sql)
    actual_schema = [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ]
    expected_schema = [(name, str(dtype)) for name, dtype, *_ in cursor.description]
    assert (
        actual_schema == expected_schema
    ), f"{actual_schema} instead of {expected_schema}"
    assert_rows_equal(df, cursor.fetchall())


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> str:
        non_float_values = [value for value in row if not isinstance(value, float)]
        return repr(
            (
                non_float_values,
                [f"{value:.6g}" for value in row if isinstance(value, float)],
            )
        )

    return sorted(map(tuple, rows), key=sort_key)


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
