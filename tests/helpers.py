"""Helpers for building small test DataFrames and comparing results."""

import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from importlib import import_module
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterledger import schemas
from meterledger.queries.catalog import Query
from meterledger.sources.frames import create_small_df
from meterledger.sources.snapshot import TABLES

NAN, INF = math.nan, math.inf

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
_ROW_METRICS_BY_NODE = {
    "FileSourceScanExec": ("scan", "numOutputRows"),
    "ShuffleExchangeExec": ("shuffle", "shuffleRecordsWritten"),
}


def day(number: int) -> date:
    """Return the given day of March 2024. Out-of-range numbers roll over into adjacent months."""
    return date(2024, 3, 1) + timedelta(days=number - 1)


def at(
    day_number: int,
    hour: int = 0,
    minute: int = 0,
    second: int = 0,
    microsecond: int = 0,
) -> datetime:
    midnight = datetime.combine(day(day_number), datetime.min.time(), UTC)
    return midnight + timedelta(
        hours=hour, minutes=minute, seconds=second, microseconds=microsecond
    )


def create_properties_df(spark, rows) -> DataFrame:
    return create_small_df(spark, rows, schemas.PROPERTY)


def readings_of(spark, rows) -> DataFrame:
    return create_small_df(spark, rows, schemas.READING)


def make_response(
    response_id, status, body, code="A", group="Heat", fetched_at=None, error=None
):
    return (
        response_id,
        code,
        group,
        day(17),
        day(31),
        fetched_at or at(31),
        status,
        body,
        error,
    )


def create_responses_df(spark, rows) -> DataFrame:
    return create_small_df(spark, rows, schemas.RESPONSE)


def record(
    record_id, fetched_at, time, value, code="A", location="L", group="Heat", unit="kWh"
):
    return (record_id, code, fetched_at, time, group, location, value, unit)


def create_records_df(spark, rows) -> DataFrame:
    return create_small_df(spark, rows, schemas.RECORD)


def collect_rows(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(rows: DataFrame | list) -> Counter:
    """Count the occurrences of each row, treating NaN as equal to itself."""
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple("NaN" if cell != cell else cell for cell in row) for row in rows
    )


def get_expected_sql(query: Query) -> str | None:
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(
    result_df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert equal column names, types and rows, with a float tolerance for summation order."""
    actual = result_df.toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert list(map(_kind, actual.schema.types)) == list(
        map(_kind, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        if actual_row != expected_row:
            assert list(map(_loosely, actual_row)) == list(
                expected_row
            ), f"{actual_row} != {expected_row}"


def _kind(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {data_type.value_type}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sort_rows(table: pa.Table) -> list[tuple]:
    """Sort by the non-float columns first so that rounding errors do not affect row order."""
    column_order = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema.types[i]),
    )

    def sort_key(cell):
        return (0, 0) if cell is None else (1, 0) if cell != cell else (2, cell)

    return sorted(
        collect_rows(table), key=lambda row: [sort_key(row[i]) for i in column_order]
    )


def _loosely(cell):
    return (
        pytest.approx(cell, rel=1e-11, abs=1e-9, nan_ok=True)
        if isinstance(cell, float)
        else cell
    )


def fail_on_evaluation(readings_df: DataFrame) -> DataFrame:
    """Replace ``reading_value`` with an expression that raises an error when evaluated."""
    error_expr = F.raise_error(
        F.concat_ws(" ", F.lit("made to fail at"), "property_code")
    )
    return readings_df.withColumn("reading_value", error_expr.cast("double"))


@contextmanager
def settings(spark, overrides: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Step(NamedTuple):
    name: str
    columns: set[str]
    rows: int


def collect_plan_metrics(df: DataFrame) -> list[Step]:
    """Execute the DataFrame and return the number of rows read by each scan and written by each shuffle."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    plan_metrics = []
    stack = [execution.executedPlan()]
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(n) for n in range(node.children().size())]
        if node_type in _ROW_METRICS_BY_NODE:
            name, metric = _ROW_METRICS_BY_NODE[node_type]
            plan_metrics.append(
                Step(
                    name,
                    set(node.schema().fieldNames()),
                    node.metrics().apply(metric).value(),
                )
            )
    return plan_metrics


def sum_node_rows(plan_metrics: list[Step], name: str, column: str) -> int:
    """Sum the row counts of the plan nodes called ``name`` whose output includes ``column``."""
    return sum(
        node.rows
        for node in plan_metrics
        if node.name == name and column in node.columns
    )
