"""Test helpers for locating sample data, querying DuckDB and comparing results."""

import json
import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from types import ModuleType
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.schemas import TABLE_SCHEMAS, LOADED_AT, get_ingested_schema
from tillworks.sources.keyed_table import KeyedTable

SHOP_TABLES = (*TABLE_SCHEMAS, "shipments", "inventory", "tickets", "csv_files")
WHOLESALE_TABLES = ("customer", "orders", "lineitem", "part")

_SPARK_TYPE_NAMES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}


def data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect()
    for table_name in (*(f"shop_{name}" for name in SHOP_TABLES), *WHOLESALE_TABLES):
        path = f"{folder}/{table_name}.parquet"
        if os.path.exists(path):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM read_parquet('{files}')"
            )
    return connection


def fetch_sql_rows(folder: str, statement: str) -> list[tuple]:
    """Run a DuckDB statement against the extracts in ``folder`` and return its rows."""
    return connect_duckdb(folder).sql(statement).fetchall()


def collect_sql_test_cases(*modules: ModuleType) -> list:
    """Return a (query function, SQL) test case for each public ``<QUERY>_SQL`` constant."""
    return [
        pytest.param(getattr(module, query), statement, id=query)
        for module in modules
        for name, statement in vars(module).items()
        if name.endswith("_SQL")
        and hasattr(module, query := name.removesuffix("_SQL").lower())
    ]


def assert_matches_sql(df: DataFrame, folder: str, statement: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB result."""
    connection = connect_duckdb(folder)
    schema_rows = connection.sql(f"DESCRIBE SELECT * FROM ({statement})").fetchall()
    columns = [(name, dtype.lower()) for name, dtype, *_ in schema_rows]
    assert df.dtypes == [
        (name, _SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in columns
    ]
    assert_rows_equal(df, connection.sql(statement).fetchall())


def assert_rows_equal(actual: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates. Doubles must agree to 12 digits."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def table(
    spark: SparkSession, name: str, columns: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a raw table with ``columns`` set. The rest are null, except the ingestion time."""
    schema = TABLE_SCHEMAS[name] if name == "sessions" else get_ingested_schema(name)
    records = [
        {LOADED_AT: parse_datetime("2025-01-01")} | dict(zip(columns.split(), row))
        for row in rows
    ]
    return create_df(
        spark, schema, [tuple(map(row.get, schema.names)) for row in records]
    )


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame via Arrow, so later actions do not need a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def parse_datetime(text: str) -> datetime:
    """Parse an ISO 8601 string without a time zone into a naive datetime."""
    return datetime.fromisoformat(text)


class Stopped(Exception):
    """Raised to simulate a crash."""


@contextmanager
def stop_while_publishing() -> Iterator[None]:
    """Simulate a crash after a partial write during the next keyed table update."""
    original_write = KeyedTable._write

    def write_partial_and_fail(
        keyed_table: KeyedTable, rows: DataFrame, *args, **options
    ) -> None:
        original_write(keyed_table, rows.limit(1), *args, **options)
        raise Stopped

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(KeyedTable, "_write", write_partial_and_fail)
        yield


class Task(NamedTuple):
    """Input, output, shuffle read and shuffle write record counts for one Spark task."""

    stage: int
    read: int
    written: int
    received: int
    sent: int


@contextmanager
def recorded_tasks(spark: SparkSession, folder: Path) -> Iterator[list[Task]]:
    """Log Spark events to a new ``folder`` and fill the yielded list with task metrics on exit."""
    folder.mkdir()
    sc, jvm, tasks = spark._jsc.sc(), spark._jvm, []
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield tasks
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "tasks").read_text().splitlines()):
        if event["Event"] == "SparkListenerTaskEnd" and (
            metrics := event.get("Task Metrics")
        ):
            tasks.append(
                Task(
                    event["Stage ID"],
                    metrics["Input Metrics"]["Records Read"],
                    metrics["Output Metrics"]["Records Written"],
                    metrics["Shuffle Read Metrics"]["Total Records Read"],
                    metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
                )
            )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on ``df``, this is the final AQE plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("\n+- == Initial Plan ==")[0]


def _sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    def sort_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (0, 0) if value is None else (1, value)

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
