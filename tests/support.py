"""Helpers for building small test inputs and comparing results."""

import json
import math
import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillflow.operators.skew import PIECE_ROWS_SETTING
from tillflow.schemas import INPUT_SCHEMAS
from tillflow.sources.dimensions import Dimensions
from tillflow.sources.inputs import get_input_path

START = datetime(2025, 3, 1, tzinfo=UTC)

# Force the large-input code paths: disable auto-broadcast and treat keys with a few rows as hot.
LARGE_INPUT_CONF = {
    PIECE_ROWS_SETTING: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# JSON columns are compared by parsed value because their key order is unspecified.
JSON_COLUMNS = ("data", "err", "value")


def timestamp_at(**offset):
    return START + timedelta(**offset)


def millis_at(**offset):
    return round(timestamp_at(**offset).timestamp() * 1000)


def time_string_at(**offset):
    return timestamp_at(**offset).strftime("%Y-%m-%d %H:%M:%S")


def create_arrow_table(name, rows):
    """Build an Arrow input table, defaulting `seq` and `arrived_at` to increase in row order."""
    rows_with_defaults = [
        {"seq": seq, "arrived_at": timestamp_at(seconds=seq), "partition_id": 0, **row}
        for seq, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(
        rows_with_defaults, to_arrow_schema(INPUT_SCHEMAS[name])
    )


def create_input_df(spark, name, rows):
    return spark.createDataFrame(create_arrow_table(name, rows), INPUT_SCHEMAS[name])


def append_input_file(data_dir, name, rows):
    """Append a Parquet file to an input table and return the table's path."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    pq.write_table(create_arrow_table(name, rows), table_dir / "_unfinished")
    (table_dir / "_unfinished").rename(table_dir / f"part-{file_index}.parquet")
    return str(table_dir)


def write_inputs(data_dir, tables):
    """Write all input tables to `data_dir` and return its path. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        append_input_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


class Shop:
    """A set of initially empty input tables that tests append records to."""

    def __init__(self, base_dir):
        self.data_dir = write_inputs(base_dir / "data", {})
        self.locations = str(base_dir / "output"), str(base_dir / "progress")
        self.dimensions = Dimensions(self["user_info"], self["base_province"])
        self._positions = count(1)

    def __getitem__(self, name):
        return get_input_path(self.data_dir, name)

    def send(self, name, *rows):
        append_input_file(
            self.data_dir, name, [{"seq": next(self._positions), **row} for row in rows]
        )

    def list_table(self, table, kind):
        self.send(
            "route_config",
            {"table_name": table, "kind": kind, "added_at": timestamp_at()},
        )


def change(table, kind="insert", arrived_at=None, **data):
    payload = json.dumps({"table": table, "type": kind, "data": data})
    return {"payload": payload, "arrived_at": arrived_at or timestamp_at()}


def run_duckdb_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def collect_tuples(df, *columns):
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables are equal, ignoring row order and float rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for left, right in zip(_to_sorted_rows(actual), _to_sorted_rows(expected)):
        assert left == right or all(map(_is_close, left, right)), f"{left} != {right}"


def _to_sorted_rows(table):
    def sort_key(row):
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [value for value in row if isinstance(value, float)]

    def normalise_column(name):
        column_values = table[name].to_pylist()
        if name in JSON_COLUMNS and pa.types.is_string(table[name].type):
            return [
                text and json.dumps(json.loads(text), sort_keys=True)
                for text in column_values
            ]
        return column_values

    return sorted(zip(*map(normalise_column, table.column_names)), key=sort_key)


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def run_checks_concurrently(request, check):
    """Run `check` on the `name` parameter of every selected test that uses the calling fixture.

    Small queries are dominated by single-threaded planning, so running them concurrently is much
    faster. Return futures keyed by name so that each test can retrieve its own result.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(min(8, os.cpu_count())) as pool:
        return {name: pool.submit(check, name) for name in names}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
