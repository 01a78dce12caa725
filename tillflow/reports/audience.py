"""Audience reports: active devices, retention and identity resolution."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    datediff,
    expr,
    greatest,
    lead,
    least,
    lit,
    size,
)

from tillflow.cluster.scratch import materialize
from tillflow.functions.labels import age_band
from tillflow.functions.times import DAY_MS, event_date, midnight_millis
from tillflow.operators import visits
from tillflow.operators.enrich import look_up
from tillflow.operators.graph import connected_components
from tillflow.operators.ranking import get_top_n_per_key
from tillflow.operators.skew import skew_join
from tillflow.schemas import DATE, LONG, STRING, build_struct
from tillflow.sources.tables import KeyedTable

ROLLING_WINDOW_DAYS = {"dau": 1, "wau": 7, "mau": 30}

# Devices with more accounts than this are public or placeholder ids, so they don't link accounts.
MAX_USERS_PER_DEVICE = 20


def count_actives_by_segment(daily_active: DataFrame) -> DataFrame:
    """Count daily active and new devices by province, gender and age band."""
    age_band_col = age_band("user_age").alias("age_band")
    return daily_active.groupBy("dt", "province_name", "user_gender", age_band_col).agg(
        count("*").alias("devices"), expr("count_if(is_new = '1') AS new_devices")
    )


def count_visit_filter_stages(views: DataFrame) -> DataFrame:
    """Return daily counts after each filter stage, from page views to active devices."""
    dated_views = views.filter("ts IS NOT NULL").withColumn("dt", event_date("ts"))
    entry_device_id = expr("IF(last_page_id IS NULL, mid, NULL)")
    return dated_views.groupBy("dt").agg(
        count("*").alias("views"),
        count("mid").alias("with_device"),
        count(entry_device_id).alias("entries"),
        count_distinct(entry_device_id).alias("active_devices"),
    )


def get_first_visit_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of daily first visits that `backfill_first_visits` rebuilds."""
    schema = build_struct(
        dt=DATE, mid=STRING, hr=STRING, ts=LONG, user_id=STRING, channel=STRING
    )
    return KeyedTable(spark, path, schema, keys=["mid", "dt"], partition_by="dt")


def backfill_first_visits(
    views: DataFrame,
    path: str,
    zone: str | None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Backfill first visits for a date range in time zone `zone` and return the full table.

    Both bounds are inclusive, and a missing bound leaves that end open. All partitions in the range
    are overwritten in one step, including any that are now empty. Other partitions are unchanged.
    """
    in_range = lit(True)
    if first_day:
        in_range &= col("dt") >= first_day
        views = views.filter(col("ts") >= midnight_millis(first_day) - DAY_MS)
    if last_day:
        in_range &= col("dt") <= last_day
        views = views.filter(col("ts") < midnight_millis(last_day) + 2 * DAY_MS)
    table = get_first_visit_table(views.sparkSession, path)
    first_visits = visits.get_first_visits(
        visits.get_entry_views(views, zone).filter(in_range)
    )
    table.upsert(first_visits, replacing=table.read().filter(in_range))
    return table.read()


def count_rolling_actives(views: DataFrame) -> DataFrame:
    """Return exact daily, weekly and monthly active device counts for each date with activity.

    Each active day covers the interval until the device's next active day. This counts a device
    once per window without exploding its row into all 30 dates that it affects.
    """
    max_window_days = max(ROLLING_WINDOW_DAYS.values())
    next_active_date = lead("dt").over(Window.partitionBy("mid").orderBy("dt"))
    interval_days = least(datediff(next_active_date, "dt"), lit(max_window_days)).alias(
        "lasts"
    )
    intervals = (
        _get_active_days(views)
        .select("dt", interval_days)
        .groupBy("dt", "lasts")
        .count()
    )
    window_aggs = (
        expr(f"sum(IF(days_since < {days}, count, 0)) AS {name}")
        for name, days in ROLLING_WINDOW_DAYS.items()
    )
    return (
        intervals.selectExpr("*", "explode(sequence(0, lasts - 1)) AS days_since")
        .groupBy(date_add("dt", "days_since").alias("dt"))
        .agg(*window_aggs)
        .filter("dau > 0")
        .selectExpr("*", "dau / mau AS stickiness")
    )


def compute_retention(views: DataFrame) -> DataFrame:
    """Compute day-N device retention, with cohorts defined by first active date."""
    cohort_size = F.max("devices").over(Window.partitionBy("cohort_date"))
    return (
        _get_active_days(views)
        .withColumn("cohort_date", F.min("dt").over(Window.partitionBy("mid")))
        .groupBy("cohort_date", datediff("dt", "cohort_date").alias("day_offset"))
        .agg(count("*").alias("devices"))
        .withColumn("cohort_size", cohort_size)
        .selectExpr("*", "devices / cohort_size AS retention")
    )


def _get_active_days(views: DataFrame) -> DataFrame:
    """Return one row per device and active date, which bounds per-device window partitions."""
    return visits.get_entry_views(views).select("mid", "dt").distinct()


def resolve_identities(views: DataFrame, users: DataFrame) -> DataFrame:
    """Group devices and accounts into connected components linked by sign-ins.

    Returns each device with its group's lowest user id, device count and user count.
    """
    sign_ins = views.select("mid", "user_id").dropna()
    accounts = users.selectExpr("id", "id AS account")
    links = look_up(sign_ins.distinct(), "user_id", accounts, sign_ins).filter(
        "account IS NOT NULL"
    )
    # One account beyond the limit is enough to recognise a public device.
    devices = materialize(
        get_top_n_per_key(links, ["mid"], ["account"], MAX_USERS_PER_DEVICE + 1)
        .groupBy("mid")
        .agg(F.min("account").alias("node"), collect_list("account").alias("accounts"))
        .filter(size("accounts") <= MAX_USERS_PER_DEVICE)
    )
    # Link each device's accounts to its lowest account id, so the graph needs only account nodes.
    components = connected_components(
        devices.selectExpr("node AS a", "explode(accounts) AS b")
    )
    assignments = skew_join(devices, components, ["node"], "left")
    assignments = materialize(
        assignments.select("mid", coalesce("component", "node").alias("component"))
    )

    members = assignments.unionByName(components, allowMissingColumns=True)
    groups = members.groupBy("component").agg(
        coalesce(F.min("node"), "component").alias("group_id"),
        count("mid").alias("devices"),
        greatest(count("node"), lit(1)).alias("users"),
    )
    return skew_join(assignments, groups, ["component"]).drop("component")
