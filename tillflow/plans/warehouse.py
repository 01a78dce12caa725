"""Run the four core jobs, individually or chained, over all records in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillflow.plans import shared_sql as sql
from tillflow.plans.defaults import ITEM_NAME, resolve_job_paths
from tillflow.plans.derived import (
    read_change_routing_output,
    read_log_split_output,
    get_snapshot_dimensions,
)
from tillflow.sources.inputs import get_input_path
from tillflow.streaming.change_routing import ChangeRouting
from tillflow.streaming.daily_active import DailyActive
from tillflow.streaming.log_split import LogSplit
from tillflow.streaming.order_wide import OrderWide
from tillflow.streaming.polling import poll_until_drained
from tillflow.streaming.warehouse import Warehouse, WarehouseInputs


def log_split_job(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Split the raw logs and return each output record with its destination and a short label."""
    job = LogSplit(
        spark, get_input_path(data_dir, "app_log"), *resolve_job_paths(spark, workspace)
    )
    return read_log_split_output(job.catch_up())


LOG_SPLIT_JOB_SQL = f"""
WITH {sql.LOGS_CTE}
SELECT seq, 'error' AS destination, 0 AS position, {sql.member("j", "common.mid")} AS mid, ts,
       CAST({sql.integer_member("j", "err.error_code")} AS VARCHAR) AS label
FROM logs WHERE has_err
UNION ALL SELECT seq, 'reject', 0, NULL, NULL, NULL FROM logs WHERE NOT has_err AND NOT has_common
UNION ALL SELECT seq, 'start', 0, mid, ts, entry FROM start_logs
UNION ALL SELECT seq, 'page', 0, mid, ts, page_id FROM page_logs
UNION ALL SELECT seq, 'action', position, mid, ts, action_id FROM action_logs
UNION ALL SELECT seq, 'display', position, mid, ts, display_item FROM display_logs
"""


def change_routing_job(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Route the CDC events and return all resulting fact and dimension rows."""
    input_paths = get_input_path(data_dir, "db_changes"), get_input_path(
        data_dir, "route_config"
    )
    job = ChangeRouting(
        spark, *input_paths, *resolve_job_paths(spark, workspace)
    ).catch_up()
    return read_change_routing_output(job)


CHANGE_ROUTING_JOB_SQL = f"""
WITH {sql.ROUTED_CHANGES_CTE}
SELECT kind, seq, destination, op, row_id, {sql.to_spark_json("data")} AS data
FROM (SELECT * FROM facts UNION ALL SELECT * FROM dimension_rows)
"""


def daily_active_job(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Stream the page views into the daily-active table, and return it."""
    inputs = get_input_path(data_dir, "page_log"), get_snapshot_dimensions(data_dir)
    return (
        DailyActive(spark, *inputs, *resolve_job_paths(spark, workspace))
        .catch_up()
        .result()
    )


DAILY_ACTIVE_JOB_SQL = f"WITH {sql.daily_active()} SELECT * FROM daily_active"


def order_wide_job(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Stream the order headers and lines into the wide order table, and return it."""
    topic_paths = get_input_path(data_dir, "order_info"), get_input_path(
        data_dir, "order_detail"
    )
    job_paths = resolve_job_paths(spark, workspace)
    return (
        OrderWide(spark, *topic_paths, get_snapshot_dimensions(data_dir), *job_paths)
        .catch_up()
        .result()
    )


ORDER_WIDE_JOB_SQL = f"WITH {sql.order_wide()} SELECT * FROM wide"


def raw_logs_to_daily_actives(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Build the daily-active table from both raw topics via change routing and log splitting."""
    return _build_warehouse(spark, data_dir, workspace).catch_up_traffic()


RAW_LOGS_TO_DAILY_ACTIVES_SQL = f"""
WITH {sql.LOGS_CTE}, {sql.CURRENT_DIMENSIONS_CTE}, {sql.daily_active("page_logs", "users", "provinces")}
SELECT * FROM daily_active
"""


def raw_changes_to_order_wide(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Build the wide order table from the raw CDC topic via change routing and the fact topics."""
    return _build_warehouse(spark, data_dir, workspace).catch_up_orders()


RAW_CHANGES_TO_ORDER_WIDE_SQL = f"""
WITH {sql.CURRENT_DIMENSIONS_CTE}, {sql.INSERTED_ORDERS_CTE},
{sql.order_wide("new_headers", "new_lines", "users", "provinces")}
SELECT * FROM wide
"""


def live_warehouse_serving(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    day: date = date(2025, 3, 14),
    item_name: str = ITEM_NAME,
) -> DataFrame:
    """Run all four jobs concurrently, poll the dashboard and return the metrics from each poll."""
    warehouse = _build_warehouse(spark, data_dir, workspace)
    with warehouse.running(interval="250 milliseconds") as queries:
        return poll_until_drained(warehouse.dashboard, queries, day, item_name)


def _build_warehouse(
    spark: SparkSession, data_dir: str, workspace: str | None
) -> Warehouse:
    return Warehouse(
        spark, WarehouseInputs.in_folder(data_dir), *resolve_job_paths(spark, workspace)
    )
