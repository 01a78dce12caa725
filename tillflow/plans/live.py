"""Streaming jobs for real-time metrics and side outputs, run over an entire data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.plans import shared_sql as sql
from tillflow.plans.defaults import resolve_job_paths
from tillflow.sources.inputs import get_input_path
from tillflow.streaming.live_counts import HotItems, TopicThroughput, TrafficWindows
from tillflow.streaming.order_watch import ProvinceRevenue, UnmatchedOrderRows
from tillflow.streaming.views import (
    DistinctViews,
    EarliestVisits,
    ExpiringFirstVisits,
    IdleSessions,
)
from tillflow.streaming.watermarked import ActiveDeviceCounter


def stream_view_dedup(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Stream page views and deduplicate redelivered events."""
    views_path = get_input_path(data_dir, "page_log")
    return (
        DistinctViews(spark, views_path, *resolve_job_paths(spark, workspace))
        .catch_up()
        .result()
    )


STREAM_VIEW_DEDUP_SQL = "SELECT DISTINCT * EXCLUDE (seq, arrived_at) FROM page_log"


def stream_first_visit_expiry(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Stream page views and emit first visits, expiring a date's state after 24 idle hours."""
    views_path = get_input_path(data_dir, "page_log")
    job_paths = resolve_job_paths(spark, workspace)
    return ExpiringFirstVisits(spark, views_path, *job_paths).catch_up().result()


STREAM_FIRST_VISIT_EXPIRY_SQL = f"""
WITH {sql.build_entries_cte()},
gaps AS (
    SELECT *, epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER w > 86400000000 AS forgets
    FROM entries WINDOW w AS (PARTITION BY dt ORDER BY arrived_at, seq)),
memories AS (
    SELECT *, count(*) FILTER (forgets) OVER (PARTITION BY dt ORDER BY arrived_at, seq) AS memory
    FROM gaps)
SELECT seq, dt, mid, ts,
       row_number() OVER (PARTITION BY dt, mid ORDER BY arrived_at, seq) > 1 AS readmitted
FROM memories QUALIFY row_number() OVER (PARTITION BY dt, memory, mid ORDER BY arrived_at, seq) = 1
"""


def stream_late_first_visit(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Stream page views and keep each device's earliest visit per day by event time."""
    views_path = get_input_path(data_dir, "page_log")
    job_paths = resolve_job_paths(spark, workspace)
    return EarliestVisits(spark, views_path, *job_paths).catch_up().result()


STREAM_LATE_FIRST_VISIT_SQL = f"""
WITH {sql.build_entries_cte()}
SELECT dt, mid, seq, ts, hr, channel, page_id,
       min(seq) OVER (PARTITION BY dt, mid) < seq AS corrected
FROM entries QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY ts, seq) = 1
"""


def stream_idle_sessions(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Sessionize the page view stream with a 30-minute inactivity gap."""
    views_path = get_input_path(data_dir, "page_log")
    return (
        IdleSessions(spark, views_path, *resolve_job_paths(spark, workspace))
        .catch_up()
        .result()
    )


STREAM_IDLE_SESSIONS_SQL = """
WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts, seq) > 1800000 AS was_idle
    FROM page_log WHERE mid IS NOT NULL AND ts IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (was_idle) OVER (PARTITION BY mid ORDER BY ts, seq) AS session_no
    FROM gaps)
SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS views,
       count(*) FILTER (page_id = 'payment') > 0 AS reached_payment
FROM numbered GROUP BY mid, session_no
"""


def stream_traffic_windows(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Count streamed page views, visitors and visits per channel in one-hour sliding windows."""
    views_path = get_input_path(data_dir, "page_log")
    job_paths = resolve_job_paths(spark, workspace)
    return TrafficWindows(spark, views_path, *job_paths).catch_up().result()


STREAM_TRAFFIC_WINDOWS_SQL = """
SELECT (CAST(floor(ts / 900000) AS BIGINT) - back) * 900000 AS window_start, channel,
       count(*) AS pv, count(DISTINCT mid) AS uv, count(*) FILTER (last_page_id IS NULL) AS entries
FROM (SELECT *, unnest(range(4)) AS back FROM page_log WHERE ts IS NOT NULL) GROUP BY ALL
"""


def stream_hot_items(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Stream page views and rank the most viewed items per hour."""
    input_paths = get_input_path(data_dir, "page_log"), get_input_path(
        data_dir, "sku_info"
    )
    return (
        HotItems(spark, *input_paths, *resolve_job_paths(spark, workspace))
        .catch_up()
        .result()
    )


STREAM_HOT_ITEMS_SQL = f"""
WITH counts AS (
    SELECT {sql.day("ts")} AS dt, {sql.hour("ts")} AS hr, page_item, count(*) AS views FROM page_log
    WHERE page_id = 'good_detail' AND ts IS NOT NULL AND page_item IS NOT NULL GROUP BY ALL)
SELECT dt, hr,
       CAST(row_number() OVER (PARTITION BY dt, hr ORDER BY views DESC, page_item) AS INT) AS rank,
       page_item, spu_name, views
FROM counts LEFT JOIN sku_info ON page_item = CAST(id AS VARCHAR) QUALIFY rank <= 7
"""


def stream_province_revenue(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Stream order headers and aggregate hourly orders, buyers and revenue per province."""
    input_paths = get_input_path(data_dir, "order_info"), get_input_path(
        data_dir, "base_province"
    )
    return (
        ProvinceRevenue(spark, *input_paths, *resolve_job_paths(spark, workspace))
        .catch_up()
        .result()
    )


STREAM_PROVINCE_REVENUE_SQL = f"""
WITH {sql.ORDERS_CTE}
SELECT dt AS create_date, substr(create_time, 12, 2) AS create_hour, province_id,
       name AS province_name, count(*) AS orders, count(DISTINCT user_id) AS buyers,
       {sql.total("total_amount")} AS amount
FROM placed LEFT JOIN base_province p ON p.id = province_id GROUP BY ALL
"""


def stream_join_expiry(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Drain both order topics and return the rows with no match within the join window."""
    topic_paths = get_input_path(data_dir, "order_info"), get_input_path(
        data_dir, "order_detail"
    )
    job = UnmatchedOrderRows(spark, *topic_paths, *resolve_job_paths(spark, workspace))
    return job.catch_up().release().result()


STREAM_JOIN_EXPIRY_SQL = """
WITH sides AS (
    SELECT 'header' AS side, seq, id, id AS order_id, epoch_us(arrived_at) AS micros FROM order_info
    UNION ALL SELECT 'line', seq, id, order_id, epoch_us(arrived_at) FROM order_detail)
SELECT a.side, a.seq, a.id, a.order_id,
       CASE WHEN count(b.seq) > 0 THEN 'expired' ELSE 'no_partner' END AS reason
FROM sides a LEFT JOIN sides b ON b.order_id = a.order_id AND b.side != a.side
GROUP BY a.side, a.seq, a.id, a.order_id
HAVING count(*) FILTER (abs(a.micros - b.micros) <= 86400000000) = 0
"""


def stream_active_counter(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Stream page views and count daily active devices with bounded state."""
    views_path = get_input_path(data_dir, "page_log")
    return (
        ActiveDeviceCounter(spark, views_path, *resolve_job_paths(spark, workspace))
        .catch_up()
        .result()
    )


STREAM_ACTIVE_COUNTER_SQL = f"""
WITH {sql.build_entries_cte()}
SELECT dt, count(DISTINCT mid) AS devices FROM entries
WHERE abs({sql.day("epoch_ms(arrived_at)")} - dt) <= 7 GROUP BY dt
"""


def stream_topic_throughput(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Stream raw CDC events and count records and bytes per partition and hour to show stalls."""
    changes_path = get_input_path(data_dir, "db_changes")
    return (
        TopicThroughput(spark, changes_path, *resolve_job_paths(spark, workspace))
        .catch_up()
        .result()
    )


STREAM_TOPIC_THROUGHPUT_SQL = """
SELECT epoch_us(arrived_at) // 3600000000 * 3600000 AS window_start, partition_id,
       count(*) AS records, CAST(coalesce(sum(strlen(payload)), 0) AS BIGINT) AS payload_bytes,
       max(seq) AS last_seq
FROM db_changes GROUP BY ALL
"""
