"""Traffic and session reports on the page views in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.cluster.scratch import new_scratch_path, write_table
from tillflow.plans import shared_sql as sql
from tillflow.plans.defaults import PERIODS
from tillflow.plans.derived import read_sessions
from tillflow.reports import sketches, traffic
from tillflow.reports.periods import Periods
from tillflow.sources.inputs import read_input


def pv_trend(
    spark: SparkSession, data_dir: str, periods: Periods = PERIODS
) -> DataFrame:
    """Count page views per day."""
    return traffic.count_daily_views(read_input(spark, data_dir, "page_log"), periods)


PV_TREND_SQL = f"""
WITH {sql.DATE_RANGES_CTE}, {sql.DATED_VIEWS_CTE}
SELECT days, dt, count(seq) AS pv FROM ranges LEFT JOIN views USING (dt) GROUP BY ALL
"""


def uv_trend(
    spark: SparkSession, data_dir: str, periods: Periods = PERIODS
) -> DataFrame:
    """Count unique visitors (distinct devices) per day."""
    return traffic.count_daily_visitors(
        read_input(spark, data_dir, "page_log"), periods
    )


UV_TREND_SQL = f"""
WITH {sql.DATE_RANGES_CTE}, {sql.DATED_VIEWS_CTE}
SELECT days, dt, count(DISTINCT mid) AS uv FROM ranges LEFT JOIN views USING (dt) GROUP BY ALL
"""


def visit_totals(
    spark: SparkSession, data_dir: str, periods: Periods = PERIODS
) -> DataFrame:
    """Count page views, unique visitors and new visitors for each period."""
    return traffic.visit_totals(read_input(spark, data_dir, "page_log"), periods)


VISIT_TOTALS_SQL = f"""
WITH {sql.DATE_RANGES_CTE}, {sql.DATED_VIEWS_CTE}
SELECT days, count(seq) AS pv_count, count(DISTINCT mid) AS uv_count,
       count(DISTINCT mid) FILTER (is_new = '1') AS new_count
FROM ranges LEFT JOIN views USING (dt) GROUP BY ALL
"""


def new_vs_returning(
    spark: SparkSession, data_dir: str, periods: Periods = PERIODS
) -> DataFrame:
    """Compare session metrics for new and returning visitors."""
    return traffic.new_vs_returning(read_input(spark, data_dir, "page_log"), periods)


NEW_VS_RETURNING_SQL = f"""
WITH {sql.DATE_RANGES_CTE}, {sql.SESSIONS_CTE},
typed AS (SELECT *, CASE WHEN is_new = '1' THEN 'new' ELSE 'old' END AS visitor_type FROM sessions)
SELECT days, visitor_type, CAST(coalesce(sum(typed.views), 0) AS BIGINT) AS views,
       count(DISTINCT mid) AS visitors, avg(100 * CAST(typed.views = 1 AS INT)) AS bounce_pct,
       avg(duration_ms) AS mean_duration_ms, avg(typed.views) AS mean_pages
FROM (SELECT *, unnest(['new', 'old']) AS visitor_type FROM ranges)
LEFT JOIN typed USING (dt, visitor_type) GROUP BY ALL
"""


def channel_pv(
    spark: SparkSession, data_dir: str, periods: Periods = PERIODS
) -> DataFrame:
    """Compute each channel's page view count and share of the total."""
    return traffic.count_views_by_channel(
        read_input(spark, data_dir, "page_log"), periods
    )


CHANNEL_PV_SQL = f"""
WITH {sql.DATE_RANGES_CTE}, {sql.DATED_VIEWS_CTE}
SELECT days, channel, count(*) AS pv,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY days) AS share_pct
FROM ranges JOIN views USING (dt) GROUP BY days, channel
"""


def channel_bounce(
    spark: SparkSession, data_dir: str, periods: Periods = PERIODS
) -> DataFrame:
    """Compute the bounce rate per channel."""
    return traffic.compute_channel_bounce_rates(
        read_input(spark, data_dir, "page_log"), periods
    )


CHANNEL_BOUNCE_SQL = f"""
WITH {sql.DATE_RANGES_CTE}, {sql.SESSIONS_CTE}
SELECT days, channel, count(*) AS sessions, count(*) FILTER (views = 1) AS bounces,
       100 * count(*) FILTER (views = 1) / count(*) AS bounce_pct
FROM ranges JOIN sessions USING (dt) GROUP BY ALL
"""


def page_paths(
    spark: SparkSession, data_dir: str, periods: Periods = PERIODS
) -> DataFrame:
    """Count page-to-page transitions at each session step."""
    return traffic.page_paths(read_input(spark, data_dir, "page_log"), periods)


PAGE_PATHS_SQL = f"""
WITH {sql.DATE_RANGES_CTE}, {sql.SESSIONS_CTE}
SELECT days, CAST(a.step AS INT) AS step, a.page_id AS source, b.page_id AS target,
       count(*) AS value
FROM ranges JOIN sessions s USING (dt)
JOIN steps a ON a.mid = s.mid AND a.session_no = s.session_no
JOIN steps b ON b.mid = s.mid AND b.session_no = s.session_no AND b.step = a.step + 1
GROUP BY ALL
"""


def conversion_funnel(
    spark: SparkSession, data_dir: str, periods: Periods = PERIODS
) -> DataFrame:
    """Count distinct users who reached each of the home, product, cart, order and payment pages."""
    return traffic.conversion_funnel(read_input(spark, data_dir, "page_log"), periods)


CONVERSION_FUNNEL_SQL = f"""
WITH {sql.DATE_RANGES_CTE}, {sql.DATED_VIEWS_CTE},
stages AS (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS stage,
           unnest(['home', 'good_detail', 'cart', 'trade', 'payment']) AS page_id,
           unnest(['首页', '商品详情', '加购物车', '订单', '支付']) AS name
    FROM ranges)
SELECT days, stage, name, count(DISTINCT user_id) AS value
FROM stages LEFT JOIN views USING (dt, page_id) GROUP BY ALL
"""


def visit_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the session table, partitioned by date, and return it."""
    output = output or new_scratch_path(spark, "sessions")
    sessions = read_sessions(spark, data_dir)
    return write_table(sessions, output, partition_by="dt").drop("is_new")


VISIT_SESSIONS_SQL = f"WITH {sql.SESSIONS_CTE} SELECT * EXCLUDE (is_new) FROM sessions"


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions that reach the home, product, cart, order and payment pages in sequence."""
    return traffic.compute_ordered_funnel(read_input(spark, data_dir, "page_log"))


ORDERED_FUNNEL_SQL = f"""
WITH {sql.SESSIONS_CTE},
trails AS (
    SELECT {sql.day("min(ts)")} AS dt,
           string_agg(coalesce(list_position(['home', 'good_detail', 'cart', 'trade', 'payment'],
                                             page_id), 0), '' ORDER BY step) AS trail
    FROM steps GROUP BY mid, session_no),
reached AS (
    SELECT dt, stage, count(*) AS all_sessions,
           count(*) FILTER (trail LIKE left('%1%2%3%4%5%', 2 * stage + 1)) AS sessions
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS stage FROM trails) GROUP BY ALL)
SELECT dt, stage, sessions,
       sessions / nullif(lag(sessions, 1, all_sessions) OVER (PARTITION BY dt ORDER BY stage), 0)
           AS step_rate
FROM reached
"""


def approx_unique_visitors(
    spark: SparkSession,
    data_dir: str,
    periods: Periods = PERIODS,
    output: str | None = None,
) -> DataFrame:
    """Store sketches by date and channel, and use them to estimate unique visitors per period."""
    output = output or new_scratch_path(spark, "visitor-summaries")
    visitor_sketches = sketches.build_visitor_sketches(
        read_input(spark, data_dir, "page_log")
    )
    stored_sketches = write_table(visitor_sketches, output)
    return sketches.estimate_unique_visitors(stored_sketches, periods)


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of dwell time for each page."""
    return sketches.estimate_dwell_quantiles(read_input(spark, data_dir, "page_log"))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters among the devices, users and items in the page views."""
    views = read_input(spark, data_dir, "page_log")
    return sketches.find_heavy_hitters(views, ["mid", "user_id", "page_item"])
