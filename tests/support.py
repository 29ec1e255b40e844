"""Shared test helpers for building small tables and comparing results regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sightmill.schemas import Schema, to_ddl

# Disable AQE partition coalescing so that small tables still exercise the cross-partition merge logic.
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_arrow_table(schema: Schema, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples in column order or from mappings, where missing keys become nulls."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
    )


def table(
    spark: SparkSession, schema: Schema, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def collect_tuples(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def _sort_key(row: tuple) -> tuple:
    """Return a sort key with floats rounded and placed last, so floating-point noise does not affect row order."""
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    return non_float_key, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual = sorted(collect_tuples(actual), key=_sort_key)
    expected = sorted(collect_tuples(expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    try:
        assert result_df.columns == expected.column_names
        assert_same_rows(result_df, expected)
    except AssertionError as error:
        error.add_note(f"on the dataset {data_dir}")
        raise


def read_records(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table into a list of dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_table(
    data_dir: Path, table_name: str, schema: Schema, rows: Iterable[Mapping | Sequence]
) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), data_dir / f"{table_name}.parquet")
    return str(data_dir)


class Stopped(Exception):
    """Raised by tests to simulate a crash."""
