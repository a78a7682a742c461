"""Test helpers for building small inputs and comparing results."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gaugeway.plans.sizing import SHARD_ROWS_KEY, TASK_EDGES_KEY
from gaugeway.session import build_session
from gaugeway.sources.schemas import TABLE_SCHEMAS

# Force the large-data code paths: nothing fits in a broadcast or one task, and many keys are hot.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    SHARD_ROWS_KEY: "5",
    TASK_EDGES_KEY: "8",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
}


def start_spark() -> SparkSession:
    """Start a local session for small inputs, with the JVM tuned for startup over throughput."""
    conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
        # As on cluster executors, tasks cannot import the library from the working directory.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("gaugeway tests", "local[*]", conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in TABLE_SCHEMAS[table_name].items()
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write each table's rows to a Parquet file in ``data_dir`` and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def write_lines(path: Path, lines: list[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with the Parquet files in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def rows_of(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps converted to naive UTC datetimes."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    rows = [tuple(map(_normalize_value, row)) for row in result]
    return sorted(rows, key=_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual = rows_of(actual)
    expected = rows_of(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    actual = result.toArrow()
    expected = run_duckdb(data_dir, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual, expected)


def get_executed_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def _get_column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def _sort_key(row: tuple):
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    rounded_floats = [round(value, 6) for value in row if isinstance(value, float)]
    return [value is None for value in row], non_floats, rounded_floats


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-12)
    return actual == expected
