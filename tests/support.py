"""Helpers for building input tables from Python rows and comparing job results with their SQL specs."""

import io
import json
import uuid
from contextlib import redirect_stdout
from datetime import timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from gatehouse.functions.times import utc
from gatehouse.schemas import INPUT_TABLES, Columns
from gatehouse.sql_specs import all_specs, with_shared_definitions

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def arrow_table(columns: Columns, rows: list[tuple]) -> pa.Table:
    schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns.items())
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def make_dataframe(spark: SparkSession, rows: list[tuple], **columns: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(columns, rows))


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Append a Parquet file with the given rows to each named input table. Create other missing tables as empty."""
    for name, columns in INPUT_TABLES.items():
        table_dir = data_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                arrow_table(columns, tables.get(name, [])), table_dir / "_unfinished"
            )
            (table_dir / "_unfinished").rename(
                table_dir / f"{uuid.uuid4().hex}.parquet"
            )
    return str(data_dir)


def make_passage(
    name: str,
    at: str | None,
    gate: int = 1,
    card: int = 1,
    status: int | None = 1,
    direction: int | None = 1,
    published: str | None = None,
) -> tuple:
    """Build a row for the passages table. Defaults to a granted entry published one second after the event."""
    event_time = at and utc(at)
    return (
        name,
        gate,
        card,
        status,
        direction,
        event_time,
        utc(published) if published else event_time + timedelta(seconds=1),
    )


def landed(*loads: tuple[str, list[tuple]]) -> list[tuple]:
    """Build landing table rows from (load time, records) pairs."""
    records = [
        (f"run {time}", utc(time), *record) for time, batch in loads for record in batch
    ]
    return [(row_id, *record) for row_id, record in enumerate(records, start=1)]


def payload(**overrides) -> str:
    """Build a synthetic JSON passage message from valid defaults and the given field overrides."""
    defaults = {
        "id": "a",
        "dm_gate_key": 1,
        "dm_passcard_key": 1,
        "dm_status_id": 1,
        "dm_direction_id": 1,
    }
    return json.dumps(defaults | {"timestamp": "2024-04-01 08:00:00 UTC"} | overrides)


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    selected = (table[name] for name in columns or table.column_names)
    normalized = (
        values.cast(_ARROW_TYPES["timestamp"]) if _is_timestamp(values) else values
        for values in selected
    )
    return sorted(
        zip(*(values.to_pylist() for values in normalized), strict=True), key=_sort_key
    )


def get_query_plan(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain("formatted")
    return buffer.getvalue()


def query(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query that may reference the shared SQL definitions, and return its sorted rows."""
    return rows_of(_run_duckdb_query(data_dir, with_shared_definitions(sql)))


def assert_matches_spec(
    result: DataFrame | pa.Table, job_name: str, data_dir: str
) -> None:
    expected = _run_duckdb_query(data_dir, all_specs()[job_name])
    result = result.toArrow() if isinstance(result, DataFrame) else result
    assert result.column_names == expected.column_names
    assert rows_of(result) == [
        tuple(map(_approx_if_float, row)) for row in rows_of(expected)
    ]


def _run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(sql))


def _is_timestamp(values: pa.ChunkedArray) -> bool:
    return pa.types.is_timestamp(values.type)


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    )
