"""Helpers for building small source directories and comparing results."""

import math
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from lintel.sources.catalog import SCHEMAS
from lintel.sources.files import Folder

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def write_rows(path, table, rows):
    """Write tuples or dicts as one Parquet file with the schema of a source table. Missing values are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def make_source(directory, **tables) -> str:
    """Create a source directory with the given rows and return its path. Unspecified tables are empty."""
    for table in SCHEMAS:
        write_rows(f"{directory}/{table}.parquet", table, tables.get(table, []))
    return str(directory)


def read_source_rows(source, table) -> list[dict]:
    return pq.read_table(f"{source}/{table}.parquet").to_pylist()


def run_sql(source, statement) -> pa.Table:
    """Run a DuckDB statement against the tables in a source directory."""
    with duckdb.connect() as connection:
        for table in Path(source).glob("*.parquet"):
            connection.read_parquet(str(table)).create_view(table.stem)
        return connection.sql(statement).to_arrow_table()


def to_sorted_tuples(rows) -> list[tuple]:
    """Convert a DataFrame, Arrow table or list of rows to tuples in a canonical order."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return sorted(
        map(tuple, rows),
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def assert_rows(actual, expected):
    """Assert that the rows match within floating-point tolerance, ignoring order."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result, source, statement):
    """Assert that ``result`` has the same column names, types and rows as the DuckDB statement's output."""
    expected = run_sql(source, statement)
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert_rows(result, expected)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def crash_before_publishing(table: str, after: int = 0):
    """Inject and expect a crash between writing and publishing ``table``. The first ``after`` publishes succeed."""
    original_publish = Folder.publish_text
    publish_counter = count()

    def publish_or_crash(folder, name, text):
        if f"/{table}/" in folder.path and next(publish_counter) == after:
            raise SimulatedCrash("stopped on purpose")
        original_publish(folder, name, text)

    with patch.object(Folder, "publish_text", publish_or_crash), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def make_scan_counter(spark):
    """Return a function that counts the rows Spark tasks have read from files or caches since this call."""
    context = spark.sparkContext._jsc.sc()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)

    def get_latest_stage_id() -> int:
        context.listenerBus().waitUntilEmpty()
        stages = context.statusStore().stageList(None, False, False, no_quantiles, [])
        return -1 if stages.isEmpty() else stages.head().stageId()

    stage_id, total_rows = get_latest_stage_id(), 0

    def count_scanned_rows() -> int:
        nonlocal stage_id, total_rows
        for stage_id in range(stage_id + 1, get_latest_stage_id() + 1):
            total_rows += (
                context.statusStore().lastStageAttempt(stage_id).inputRecords()
            )
        return total_rows

    return count_scanned_rows


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
