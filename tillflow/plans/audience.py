"""Active device reports over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.cluster.scratch import new_scratch_path
from tillflow.operators import visits
from tillflow.plans import shared_sql as sql
from tillflow.plans.defaults import SHOP_ZONE
from tillflow.reports import audience
from tillflow.sources.inputs import read_input


def dau_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active devices by province, gender and age band."""
    input_names = ("page_log", "user_info", "base_province")
    daily_active = visits.build_daily_actives(
        *(read_input(spark, data_dir, name) for name in input_names)
    )
    return audience.count_actives_by_segment(daily_active)


DAU_BY_SEGMENT_SQL = f"""
WITH {sql.daily_active()}
SELECT dt, province_name, user_gender, {sql.age_band("user_age")} AS age_band, count(*) AS devices,
       count(*) FILTER (is_new = '1') AS new_devices
FROM daily_active GROUP BY ALL
"""


def dau_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views, views with a device ID, entry views and first visits per date."""
    return audience.count_visit_filter_stages(read_input(spark, data_dir, "page_log"))


DAU_SCREENING_SQL = f"""
WITH {sql.DATED_VIEWS_CTE}, {sql.build_entries_cte()}
SELECT v.dt, count(*) AS views, count(v.mid) AS with_device, count(e.seq) AS entries,
       count(f.seq) AS active_devices
FROM views v LEFT JOIN entries e ON e.seq = v.seq LEFT JOIN first_visits f ON f.seq = v.seq
GROUP BY v.dt
"""


def dau_zone_backfill(
    spark: SparkSession, data_dir: str, zone: str = SHOP_ZONE, output: str | None = None
) -> DataFrame:
    """Backfill and return the daily first visits table, using dates in the shop's time zone."""
    output = output or new_scratch_path(spark, "first-visits")
    views = read_input(spark, data_dir, "page_log")
    return audience.backfill_first_visits(views, output, zone)


DAU_ZONE_BACKFILL_SQL = f"""
SELECT {sql.day("ts + 28800000")} AS dt, mid, {sql.hour("ts + 28800000")} AS hr,
       ts, user_id, channel
FROM page_log WHERE mid IS NOT NULL AND ts IS NOT NULL AND last_page_id IS NULL
QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY seq) = 1
"""


def rolling_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, weekly and monthly active devices and stickiness (DAU/MAU) per date."""
    return audience.count_rolling_actives(read_input(spark, data_dir, "page_log"))


ROLLING_ACTIVE_DEVICES_SQL = f"""
WITH {sql.build_entries_cte()}
SELECT d.dt, count(DISTINCT mid) FILTER (v.dt = d.dt) AS dau,
       count(DISTINCT mid) FILTER (v.dt > d.dt - 7) AS wau, count(DISTINCT mid) AS mau,
       dau / mau AS stickiness
FROM (SELECT DISTINCT dt FROM entries) d JOIN first_visits v ON v.dt BETWEEN d.dt - 29 AND d.dt
GROUP BY d.dt
"""


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for device cohorts grouped by first-seen date."""
    return audience.compute_retention(read_input(spark, data_dir, "page_log"))


DEVICE_RETENTION_SQL = f"""
WITH {sql.build_entries_cte()},
cohorts AS (
    SELECT mid, min(dt) AS cohort_date, count(*) OVER (PARTITION BY min(dt)) AS cohort_size
    FROM entries GROUP BY mid)
SELECT cohort_date, CAST(dt - cohort_date AS INT) AS day_offset, count(*) AS devices, cohort_size,
       count(*) / cohort_size AS retention
FROM first_visits JOIN cohorts USING (mid) GROUP BY cohort_date, dt, cohort_size
"""


def device_user_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve identities by grouping devices and accounts connected through sign-ins."""
    views, users = (
        read_input(spark, data_dir, name) for name in ("page_log", "user_info")
    )
    return audience.resolve_identities(views, users)


DEVICE_USER_IDENTITY_SQL = """
WITH RECURSIVE links AS (
    SELECT mid, id FROM page_log JOIN user_info ON user_id = CAST(id AS VARCHAR)
    WHERE mid IS NOT NULL GROUP BY mid, id QUALIFY count(*) OVER (PARTITION BY mid) <= 20),
neighbours AS (SELECT DISTINCT a.id, b.id AS other FROM links a JOIN links b USING (mid)),
reach AS (
    SELECT id, other FROM neighbours
    UNION SELECT r.id, n.other FROM reach r JOIN neighbours n ON n.id = r.other),
grouped AS (
    SELECT mid, id, group_id
    FROM links JOIN (SELECT id, min(other) AS group_id FROM reach GROUP BY id) USING (id))
SELECT DISTINCT mid, group_id, count(DISTINCT mid) OVER w AS devices,
       count(DISTINCT id) OVER w AS users
FROM grouped WINDOW w AS (PARTITION BY group_id)
"""
