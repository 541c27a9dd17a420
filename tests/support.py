"""Shared test helpers for writing small deliveries, running DuckDB SQL and comparing results."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from functools import cache
from io import StringIO
from itertools import count
from math import isclose
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortkit.queries.catalog import all_queries
from cohortkit.queries.definitions import sql_definition
from cohortkit.sources.schemas import TABLE_COLUMNS, ColumnKind, bronze_name

ResultLoader = Callable[[str], pa.Table]


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame from a DDL schema and rows. Naive timestamps are treated as UTC."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_raw_table(table: str, records: list[dict]) -> pa.Table:
    """Create an Arrow table with the raw table's schema, filling omitted columns with null."""
    types = {
        name: pa.int32() if kind is ColumnKind.CODE else pa.string()
        for name, kind in TABLE_COLUMNS[table].items()
    }
    return pa.Table.from_pylist(records, pa.schema(types))


def write_delivery(folder: Path, **tables: list[dict]) -> str:
    """Write the five raw tables as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in TABLE_COLUMNS:
        raw_table = create_raw_table(table, tables.get(table, []))
        pq.write_table(raw_table, folder / f"{bronze_name(table)}.parquet")
    return str(folder)


@contextmanager
def running(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> Iterator[ResultLoader]:
    """Run queries concurrently, since a single query leaves most cores idle on small inputs.

    Yield a function that blocks until the named query finishes, then returns its result or
    raises its exception.
    """
    queries = all_queries()
    pool = ThreadPoolExecutor(6)
    try:
        futures = {
            name: pool.submit(
                lambda query: query(spark, folder).toArrow(), queries[name]
            )
            for name in names
        }
        yield lambda name: futures[name].result()
    finally:
        pool.shutdown(cancel_futures=True)


@cache
def defined(name: str, folder: str) -> pa.Table:
    """Return a query's expected result by running its reference SQL."""
    return run_sql(sql_definition(name), folder)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run SQL in DuckDB against a delivery's raw tables."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in map(bronze_name, TABLE_COLUMNS):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries, with timestamps as naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pylist()


def column(result: DataFrame | pa.Table, name: str) -> list:
    """Return a column's values as a list."""
    return [record[name] for record in to_records(result)]


def to_mapping(result: DataFrame | pa.Table, key_col: str, value_col: str) -> dict:
    """Return a dict mapping ``key_col`` to ``value_col``, asserting that the keys are unique."""
    rows = to_records(result)
    by_key = {row[key_col]: row[value_col] for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def apply_to_texts(
    spark: SparkSession, transform: Callable[[Column], Column], texts: Iterable
) -> dict:
    """Apply a column transform to each string and return the results keyed by input."""
    df = create_df(spark, "text string", zip(texts))
    return to_mapping(df.withColumn("result", transform(df["text"])), "text", "result")


def _sort_key(row: dict) -> tuple:
    non_floats = [repr(value) for value in row.values() if not isinstance(value, float)]
    return non_floats, [value for value in row.values() if isinstance(value, float)]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, value types and rows match, ignoring row order and float rounding."""
    actual, expected = (
        x.toArrow() if isinstance(x, DataFrame) else x for x in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        *(sorted(to_records(x), key=_sort_key) for x in (actual, expected))
    ):
        for name, value in actual_row.items():
            assert type(value) is type(expected_row[name]), (
                name,
                actual_row,
                expected_row,
            )
            if isinstance(value, float):
                assert isclose(value, expected_row[name], rel_tol=1e-9, abs_tol=1e-9), (
                    name,
                    actual_row,
                    expected_row,
                )
            else:
                assert value == expected_row[name], (name, actual_row, expected_row)


class Stopped(Exception):
    """Raised to simulate a process crash."""


def inject_failure(
    target: object, name: str, at_call: int, after: Callable | None = None
):
    """Return a patch that makes a function raise ``Stopped`` on call number ``at_call``.

    That call skips the original function and runs ``after``, if given, before raising.
    """
    original = getattr(target, name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != at_call:
            return original(*args, **kwargs)
        if after:
            after(*args, **kwargs)
        raise Stopped

    return patch.object(target, name, wrapper)


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``DataFrame.explain`` as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def parse_iso_time(text: str) -> datetime:
    """Parse an ISO timestamp for comparison with ``to_records`` output."""
    return datetime.fromisoformat(text)
