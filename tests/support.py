"""Helpers for building test tables and comparing results."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hitloom.sources.schemas import Table

Rows = DataFrame | pa.Table | Iterable[dict]


@contextmanager
def settings(spark: SparkSession, changed: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def at(text: str) -> datetime:
    """Parse an ISO timestamp as UTC. The date defaults to Monday 2 March 2026 if omitted."""
    return datetime.fromisoformat(
        text if "-" in text else f"2026-03-02 {text}"
    ).replace(tzinfo=UTC)


def event(time: str | datetime, session: str = "a", path: str = "/", **columns) -> dict:
    """Build an event row with a content-derived ID; a page view unless ``event_name`` is given."""
    return {
        "event_id": f"{time}|{session}|{path}|{sorted(columns.items())}",
        "website_id": "site",
        "session_id": session,
        "visit_id": f"{session}1",
        "created_at": at(time) if isinstance(time, str) else time,
        "event_type": 2 if "event_name" in columns else 1,
        "url_path": path,
    } | columns


def make_arrow_table(schema: Table | str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the given schema, filling missing columns with nulls."""
    ddl = schema if isinstance(schema, str) else schema.schema
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(ddl)))


def frame(spark: SparkSession, schema: Table | str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame from ``rows`` using :func:`make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_table(
    data_dir: Path, table: Table, rows: Iterable[dict], name: str | None = None
) -> None:
    """Write ``rows`` to a single plain Parquet file, named after the table by default."""
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows), data_dir / f"{name or table.name}.parquet"
    )


def read_table(data_dir: str, table: Table) -> list[dict]:
    """Read the rows of a plain Parquet table without Spark."""
    return pq.read_table(Path(data_dir, f"{table.name}.parquet")).to_pylist()


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet file in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output, which includes AQE changes after ``collect``."""
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


def records(rows: Rows) -> list[dict]:
    """Convert a DataFrame, Arrow table or iterable of rows to a list of dictionaries."""
    rows = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def values(rows: Rows, *columns: str) -> list:
    """Return sorted values for a single column, or sorted tuples for multiple columns."""
    selected = sorted(
        (tuple(row[name] for name in columns) for row in records(rows)), key=_sort_key
    )
    return selected if len(columns) > 1 else [value for (value,) in selected]


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that rows match, ignoring row and column order. Only floats use a tolerance."""
    actual = records(actual)
    expected = records(expected)
    if actual and expected:
        assert sorted(actual[0]) == sorted(expected[0]), (
            list(actual[0]),
            list(expected[0]),
        )

    def sort_rows(rows: list[dict]) -> list[dict]:
        def row_sort_key(row: dict) -> tuple:
            cells = [row[name] for name in sorted(row)]
            return _sort_key(sorted(cells, key=lambda cell: isinstance(cell, float)))

        return sorted(rows, key=row_sort_key)

    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=False
    ):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert (
            not mismatches
        ), f"{len(actual)} and {len(expected)} rows; {mismatches} in {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=2e-6)
    return actual == expected


def _sort_key(value: object) -> tuple:
    """Return a sort key that supports mixed types and nulls."""
    if value is None:
        return (0,)
    if isinstance(value, int | float | Decimal):
        return (1, value)
    if isinstance(value, str):
        return (2, value)
    if isinstance(value, list | tuple | dict):
        return (
            3,
            list(map(_sort_key, value.values() if isinstance(value, dict) else value)),
        )
    return (4, value.isoformat())
