"""Test helpers for building small input tables and comparing results against DuckDB."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from riskframe.cli import JOBS
from riskframe.schema import RAW_TABLES

# Disable automatic broadcasts so joins are planned as they would be for large tables.
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _parse_ddl(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in ddl.split(","))


TABLE_TYPES = RAW_TABLES | {
    "score_requests": _parse_ddl(
        "request_id bigint, received_at timestamp_ntz, request_body string"
    ),
    "upload_files": _parse_ddl(
        "upload_id bigint, file_name string, uploaded_at timestamp_ntz, header_line string"
    ),
    "upload_lines": _parse_ddl("upload_id bigint, line_no bigint, line_text string"),
    "model_inputs": _parse_ddl("input_no bigint, input_name string"),
    "holdout_scores": _parse_ddl(
        "transaction_id bigint, run_id string, model_name string, transaction_amt double, product_cd string,"
        "device_type string, is_fraud int, probability double"
    ),
    "served_scores": _parse_ddl(
        "score_id bigint, batch_id bigint, transaction_id bigint, scored_at timestamp_ntz, logged_at timestamp_ntz,"
        "transaction_amt double, product_cd string, probability double"
    ),
}


def arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's full schema, filling missing columns with nulls."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in TABLE_TYPES[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to the folder as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_TYPES:
        pq.write_table(
            arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def append_stream_file(folder: Path, name: str, rows: Iterable[Mapping]) -> Path:
    """Append a Parquet file to a streaming source directory and return its path."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"delivery-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(arrow_table(name, rows), file_path)
    return file_path


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def get_reference_sql(job: str) -> str | None:
    """Return the job's reference SQL from its companion `_sql` module, or None if it has none."""
    module_name = f"{JOBS[job].__module__}_sql"
    return (
        getattr(import_module(module_name), f"{job.upper()}_SQL", None)
        if find_spec(module_name)
        else None
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_TYPES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return left == right or (
            len(left) == len(right) and all(map(_is_close, left, right))
        )
    return left == right


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first to minimize the effect of floating-point error on row order."""
    flattened = [
        item
        for value in row
        for item in (value if isinstance(value, list) else [value])
    ]
    exact_values = [repr(value) for value in flattened if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in flattened if isinstance(value, float)
    ]


def sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    arrow = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(zip(*(column.to_pylist() for column in arrow.columns)), key=_sort_key)


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that the rows match in any order, comparing doubles with a relative tolerance of 1e-9."""
    actual_rows = sorted_rows(actual)
    expected_rows = (
        sorted(expected, key=_sort_key)
        if isinstance(expected, list)
        else sorted_rows(expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _is_close(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; found, wanted: {mismatches[:3]}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a job's result has the same columns, types and rows as its reference SQL output."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)

    def get_column_types(table: pa.Table) -> list[tuple]:
        return [
            (field.name, getattr(field.type, "value_type", field.type))
            for field in table.schema
        ]

    assert get_column_types(actual) == get_column_types(expected)
    assert_rows_equal(actual, expected)
