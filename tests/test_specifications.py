"""Tests that every built-in query matches its SQL specification."""

import json
import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    LARGE_INPUT_CONF,
    assert_same_rows,
    millis_at,
    get_physical_plan,
    run_duckdb_sql,
    settings,
    run_checks_concurrently,
    time_string_at,
    write_inputs,
)
from tillflow.plans.index import discover_queries

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if query.sql]
BATCH_QUERIES = [
    name for name in QUERIES_WITH_SQL if "workspace" not in QUERIES[name].parameters
]
SLOW_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|EvalPython")


def check_query(spark, name, data_dir):
    query = QUERIES[name]
    result_df = query.run(spark, str(data_dir))
    assert_same_rows(result_df.toArrow(), run_duckdb_sql(query.sql, data_dir))
    assert not SLOW_OPERATORS.search(get_physical_plan(result_df))


@pytest.fixture(scope="module")
def on_sample(request, spark, data_root):
    """Check queries on the sample data, including the physical plans of intermediate writes."""
    original_write = DataFrameWriter.parquet

    def write_with_plan_check(writer, *args):
        assert not SLOW_OPERATORS.search(get_physical_plan(writer._df))
        original_write(writer, *args)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataFrameWriter, "parquet", write_with_plan_check)
        return run_checks_concurrently(
            request, lambda name: check_query(spark, name, data_root / "sf0.01")
        )


@pytest.fixture(scope="module")
def on_messy_rows(request, spark, messy_dir):
    with settings(spark, LARGE_INPUT_CONF):
        return run_checks_concurrently(
            request, lambda name: check_query(spark, name, messy_dir)
        )


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    empty_dir = write_inputs(tmp_path_factory.mktemp("empty"), {})

    def check_empty(name):
        if name in QUERIES_WITH_SQL:
            check_query(spark, name, empty_dir)
        elif name == "live_warehouse_serving":
            assert QUERIES[name].run(spark, empty_dir).filter("value != 0").isEmpty()
        else:
            assert QUERIES[name].run(spark, empty_dir).collect() == []

    return run_checks_concurrently(request, check_empty)


@pytest.fixture(scope="module")
def on_absurd_values(request, spark, tmp_path_factory):
    """Run queries on synthetic sentinel timestamps and amounts.

    A single bad record must not permanently block a job.
    """
    timestamps = [-(2**63), millis_at(hours=-1), millis_at() * 1000, 2**63 - 1]
    view = {
        "mid": "m",
        "user_id": "1",
        "channel": "",
        "page_id": "good_detail",
        "page_item": "1",
    }
    logs = [
        json.dumps({"common": {"mid": "m"}, "page": {}, "ts": ts}) for ts in timestamps
    ]
    amounts = enumerate([float("nan"), float("inf"), 9e17, 1.0])
    header = {"user_id": 1, "create_time": time_string_at(days=-1)}
    tables = {
        "page_log": [{**view, "ts": ts} for ts in timestamps],
        "app_log": [
            {"payload": log} for log in [*logs, "[" * 5_000, '{"ts":1e999,"ts":2}']
        ],
        "order_info": [
            {**header, "id": order_id, "total_amount": amount}
            for order_id, amount in amounts
        ],
    }
    data_dir = write_inputs(tmp_path_factory.mktemp("absurd"), tables)
    return run_checks_concurrently(
        request, lambda name: QUERIES[name].run(spark, data_dir).toArrow()
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_data(on_sample, name):
    on_sample[name].result()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_query_matches_sql_on_messy_data_with_hot_key_splitting(on_messy_rows, name):
    on_messy_rows[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_extreme_values(on_absurd_values, name):
    on_absurd_values[name].result()
