"""Helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from veragauge.files import HadoopFileSystem
from veragauge.sources.schemas import SCHEMAS


class SimulatedJobKill(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_commit(table: str, *, after: bool = False, skip: int = 0) -> Iterator[None]:
    """Simulate a job kill just before a commit to ``table``, or just after if ``after`` is set.

    The first ``skip`` commits succeed normally.
    """
    original_publish = HadoopFileSystem.publish_text
    commit_counter = count()

    def publish_or_fail(
        fs: HadoopFileSystem, directory: str, name: str, text: str
    ) -> None:
        should_fail = (
            directory.endswith(f"/{table}/versions") and next(commit_counter) >= skip
        )
        if after or not should_fail:
            original_publish(fs, directory, name, text)
        if should_fail:
            raise SimulatedJobKill(table)

    with mock.patch.object(HadoopFileSystem, "publish_text", publish_or_fail):
        yield


def get_data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table for a DDL schema or input table name. Missing keys become nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Build a DataFrame from ``rows`` using :func:`make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def read_records(data_dir: str, name: str) -> list[dict]:
    """Read all rows of an input table without using Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    dtype: str = "string",
) -> list:
    """Apply a column function to ``values``, evaluating it in Spark tasks as with real data."""
    df = make_df(spark, f"place int, value {dtype}", enumerate(values)).repartition(2)
    return [
        result
        for _, result in sorted(
            collect_tuples(df.select("place", function(df["value"])))
        )
    ]


def run_duckdb_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` on an in-process DuckDB with a view for each table in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_rows(
    result: DataFrame | pa.Table, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order: doubles within ``tolerance``, other values exactly."""
    actual_rows = sorted(collect_tuples(result), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        matches = all(
            _values_equal(a, b, tolerance)
            for a, b in zip(row, expected_row, strict=True)
        )
        assert matches, f"found {row}, expected {tuple(expected_row)}"


def assert_records(
    result: DataFrame, expected: Iterable[Mapping], tolerance: float = 1e-9
) -> None:
    """Apply :func:`assert_rows` to mappings, ignoring keys that are not result columns."""
    columns = result.columns
    assert_rows(
        result, [[row[column] for column in columns] for row in expected], tolerance
    )


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    """Assert that a result has the same columns, types and rows as a DuckDB query."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_duckdb_sql(data_dir, sql)
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"found {schemas[0]}, expected {schemas[1]}"
    assert_rows(actual, collect_tuples(expected))


def _values_equal(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _sort_key(row: Sequence) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return (
        exact_values,
        [round(value, 6) for value in row if isinstance(value, float)],
        repr(tuple(row)),
    )
