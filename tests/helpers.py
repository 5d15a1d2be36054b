"""Helpers for building small test inputs and comparing results."""

import io
import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from clicktrail.operators.events import from_archive
from clicktrail.schemas import (
    ARCHIVED_EVENT_SCHEMA,
    ENVELOPE_SCHEMA,
    Schema,
    to_struct_type,
)
from tests.awkward_shop import TABLES

START = datetime(2024, 1, 1, tzinfo=UTC)

# Disable automatic broadcast joins so that small test tables are planned like large ones.
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def at(seconds: float | None) -> datetime | None:
    """Return the timestamp ``seconds`` after ``START``."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def make_event_row(event_id, seconds, user_id=1, value=1, arrival=0) -> tuple:
    """Build an archived event row. Event and arrival times are given in seconds after ``START``."""
    return event_id, at(seconds), user_id, "any", value, at(arrival)


def create_df(spark: SparkSession, schema: Schema, data: list[tuple]) -> DataFrame:
    struct = to_struct_type(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def events(spark: SparkSession, *event_args: tuple) -> DataFrame:
    """Build an event DataFrame from tuples of :func:`make_event_row` arguments."""
    return from_archive(
        create_df(
            spark, ARCHIVED_EVENT_SCHEMA, [make_event_row(*row) for row in event_args]
        )
    )


def messages(spark: SparkSession, *payloads: bytes | None) -> DataFrame:
    """Build a DataFrame of topic messages that all arrive at ``START``."""
    return create_df(
        spark,
        ENVELOPE_SCHEMA,
        [(None, payload, "any", 0, n, START, 0) for n, payload in enumerate(payloads)],
    )


def get_data_files(df: DataFrame) -> set[str]:
    """Return the source file paths for the rows of a file-backed DataFrame."""
    return {path for (path,) in rows(df, "_metadata.file_path")}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns as sorted tuples, with nulls last and timestamps in UTC."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = f"{data_dir}/{name}.parquet"
        connection.read_parquet(
            f"{path}/*.parquet" if os.path.isdir(path) else path
        ).create_view(name)
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query and return the result in the same format as :func:`rows`."""
    return _to_sorted_tuples(connect_duckdb(data_dir).sql(sql).to_arrow_table())


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame's column names, types and rows match the result of a DuckDB query."""
    actual = _cast_timestamps_to_utc(df.toArrow())
    expected = _cast_timestamps_to_utc(
        connect_duckdb(data_dir).sql(sql).to_arrow_table()
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(_to_sorted_tuples(actual), _to_sorted_tuples(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two multisets of rows are equal, within a rounding tolerance for floating-point columns."""
    unexpected = sorted(
        (Counter(actual) - Counter(expected)).elements(), key=_nulls_last_key
    )
    missing = sorted(
        (Counter(expected) - Counter(actual)).elements(), key=_nulls_last_key
    )
    assert len(unexpected) == len(
        missing
    ), f"surplus: {unexpected[:5]}, missing: {missing[:5]}"
    for actual_row, expected_row in zip(unexpected, missing, strict=True):
        approx_row = tuple(
            pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
        assert actual_row == approx_row, f"{actual_row} is not {expected_row}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _cast_timestamps_to_utc(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us", "UTC") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types, strict=True)))


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    return sorted(
        zip(
            *[column.to_pylist() for column in _cast_timestamps_to_utc(table).columns],
            strict=True,
        ),
        key=_nulls_last_key,
    )


def _nulls_last_key(row: tuple) -> tuple:
    return tuple((value is None, value) for value in row)
