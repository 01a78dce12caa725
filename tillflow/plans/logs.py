"""Queries on the raw clickstream logs in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.cluster.scratch import new_scratch_path, write_table
from tillflow.operators import logs
from tillflow.plans import shared_sql as sql
from tillflow.plans.defaults import resolve_job_paths
from tillflow.reports import app
from tillflow.sources.inputs import get_input_path, read_input
from tillflow.streaming.live_counts import ErrorRates


def log_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract page views from the raw logs."""
    parsed_df = logs.parse_logs(read_input(spark, data_dir, "app_log"), ["page"])
    return logs.page_views(parsed_df).drop("arrived_at")


LOG_PAGE_VIEWS_SQL = f"WITH {sql.LOGS_CTE} SELECT * EXCLUDE (j, ts), ts FROM page_logs"


def log_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract user actions from the raw logs, with device and page attributes."""
    raw_df = read_input(spark, data_dir, "app_log")
    return logs.actions(
        logs.parse_logs_with_field(raw_df, "actions", ["page", "actions"])
    )


LOG_ACTIONS_SQL = f"""
WITH {sql.LOGS_CTE} SELECT seq, position, * EXCLUDE (seq, position) FROM action_logs
"""


def log_displays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract impressions from the raw logs, with device and page attributes."""
    raw_df = read_input(spark, data_dir, "app_log")
    return logs.displays(
        logs.parse_logs_with_field(raw_df, "displays", ["page", "displays"])
    )


LOG_DISPLAYS_SQL = f"""
WITH {sql.LOGS_CTE} SELECT seq, position, * EXCLUDE (seq, position, ts), ts FROM display_logs
"""


def log_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract app start events from the raw logs."""
    raw_df = read_input(spark, data_dir, "app_log")
    return logs.starts(logs.parse_logs_with_field(raw_df, "start", ["start"]))


LOG_STARTS_SQL = f"WITH {sql.LOGS_CTE} SELECT * FROM start_logs"


def log_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract error events from the raw logs, with device ID and timestamp."""
    return logs.errors(
        logs.parse_logs_with_field(read_input(spark, data_dir, "app_log"), "err", [])
    )


LOG_ERRORS_SQL = f"""
WITH {sql.LOGS_CTE}
SELECT seq, {sql.member("j", "common.mid")} AS mid, ts,
       {sql.integer_member("j", "err.error_code")} AS error_code,
       {sql.member("j", "err.msg")} AS msg, {sql.to_spark_json("json_extract(j, '$.err')")} AS err
FROM logs WHERE has_err
"""


def log_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write invalid raw log records to a quarantine table and return it."""
    output = output or new_scratch_path(spark, "log-quarantine")
    parsed_df = logs.parse_logs(read_input(spark, data_dir, "app_log"), sections=[])
    return write_table(logs.get_rejected_records(parsed_df), output)


LOG_REJECTS_SQL = f"""
WITH {sql.LOGS_CTE}
SELECT seq, CASE WHEN j IS NULL THEN 'not_json_object' ELSE 'no_common' END AS reason, payload
FROM logs WHERE NOT has_err AND NOT has_common
"""


def impression_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click-through rate by page, display type and slot."""
    return app.compute_click_through_rates(
        logs.label_impression_clicks(read_input(spark, data_dir, "app_log"))
    )


IMPRESSION_CLICK_THROUGH_SQL = f"""
WITH {sql.LOGS_CTE},
shown AS (
    SELECT *, EXISTS (SELECT 1 FROM action_logs a WHERE a.seq = d.seq AND action_id = 'click'
                                                    AND action_item = display_item) AS hit
    FROM display_logs d)
SELECT page_id, display_type, display_pos_id AS pos_id, count(*) AS impressions,
       count(*) FILTER (hit) AS clicked, count(*) FILTER (hit) / count(*) AS click_rate
FROM shown GROUP BY ALL
"""


def app_start_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute load times and splash ad skip counts by app version and device model."""
    return app.compute_startup_performance(log_starts(spark, data_dir))


APP_START_PERFORMANCE_SQL = f"""
WITH {sql.LOGS_CTE},
builds AS (
    SELECT version_code, model, count(*) AS starts, count(open_ad_id) AS ads,
           count(open_ad_id) FILTER (open_ad_skip_ms > 0) AS ads_skipped,
           list(loading_time_ms ORDER BY loading_time_ms) FILTER (loading_time_ms >= 0) AS times
    FROM start_logs GROUP BY ALL)
SELECT version_code, model, starts, list_avg(times) AS mean_ms,
       times[(50 * len(times) + 99) // 100] AS p50_ms,
       times[(95 * len(times) + 99) // 100] AS p95_ms, ads, ads_skipped
FROM builds
"""


def stream_error_rates(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Stream raw logs, compute hourly error rates per app version and flag spikes."""
    job = ErrorRates(
        spark, get_input_path(data_dir, "app_log"), *resolve_job_paths(spark, workspace)
    )
    return job.catch_up().result()


STREAM_ERROR_RATES_SQL = f"""
WITH {sql.LOGS_CTE},
hours AS (
    SELECT {sql.day("ts")} AS dt, {sql.hour("ts")} AS hr,
           {sql.member("j", "common.vc")} AS version_code, count(*) AS logs,
           count(*) FILTER (has_err) AS errors,
           count(DISTINCT {sql.member("j", "common.mid")}) FILTER (has_err) AS devices_hit
    FROM logs WHERE ts IS NOT NULL GROUP BY ALL)
SELECT *, errors / logs AS error_rate, errors >= 3 AND 10 * errors > logs AS alert FROM hours
"""
