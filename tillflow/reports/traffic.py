"""Traffic reports: views, visitors, bounces, paths and funnels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    element_at,
    explode,
    expr,
    lit,
    sequence,
    struct,
)

from tillflow.functions.labels import FUNNEL_STEP_LABELS, funnel_stage
from tillflow.functions.times import event_date
from tillflow.operators.sessions import VisitSessions
from tillflow.operators.timeline import first_non_null, last_non_null, running_sum
from tillflow.reports.periods import Periods, pad_empty_groups


def count_daily_views(views: DataFrame, periods: Periods) -> DataFrame:
    """Count page views for every date in each period."""
    by_date = pad_empty_groups(
        periods.clip(views), periods.dates(views.sparkSession)
    ).groupBy("dt")
    return periods.assign(by_date.agg(count("ts").alias("pv")))


def count_daily_visitors(views: DataFrame, periods: Periods) -> DataFrame:
    """Count distinct devices for every date in each period."""
    by_date = pad_empty_groups(
        periods.clip(views), periods.dates(views.sparkSession)
    ).groupBy("dt")
    return periods.assign(by_date.agg(count_distinct("mid").alias("uv")))


def visit_totals(views: DataFrame, periods: Periods) -> DataFrame:
    """Count page views, distinct devices and self-reported new devices per period."""
    period_views = pad_empty_groups(
        periods.assign(periods.clip(views)), periods.blanks(views.sparkSession)
    )
    device_stats = period_views.groupBy("days", "mid").agg(
        count("ts").alias("views"), expr("bool_or(is_new = '1') AS is_new")
    )
    return device_stats.groupBy("days").agg(
        F.sum("views").alias("pv_count"),
        count("mid").alias("uv_count"),
        expr("count_if(is_new AND mid IS NOT NULL) AS new_count"),
    )


def new_vs_returning(views: DataFrame, periods: Periods) -> DataFrame:
    """Compare new and returning visitors by traffic, bounce rate, session duration and depth."""
    sessions = VisitSessions(views, periods.start_millis).summaries()
    labeled_sessions = sessions.withColumn(
        "visitor_type", expr("IF(is_new = '1', 'new', 'old')")
    )
    all_visitor_types = periods.blanks(
        sessions.sparkSession, visitor_type=["new", "old"]
    )
    return (
        pad_empty_groups(periods.assign(labeled_sessions), all_visitor_types)
        .groupBy("days", "visitor_type")
        .agg(
            expr("coalesce(sum(views), 0) AS views"),
            count_distinct("mid").alias("visitors"),
            expr("try_divide(100 * count_if(views = 1), count(views)) AS bounce_pct"),
            avg("duration_ms").alias("mean_duration_ms"),
            avg("views").alias("mean_pages"),
        )
    )


def count_views_by_channel(views: DataFrame, periods: Periods) -> DataFrame:
    """Return each channel's page view count and share of all views per period."""
    by_channel = periods.assign(periods.clip(views)).groupBy("days", "channel")
    counts = by_channel.agg(count("*").alias("pv"))
    period_totals = counts.groupBy("days").agg(F.sum("pv").alias("total"))
    counts_with_totals = counts.join(broadcast(period_totals), "days")
    return counts_with_totals.selectExpr(
        "days", "channel", "pv", "100 * pv / total AS share_pct"
    )


def compute_channel_bounce_rates(views: DataFrame, periods: Periods) -> DataFrame:
    """Compute the percentage of single-view sessions per channel and period."""
    sessions = VisitSessions(views, periods.start_millis).summaries()
    by_channel = periods.assign(sessions).groupBy("days", "channel")
    counts = by_channel.agg(
        count("*").alias("sessions"), expr("count_if(views = 1) AS bounces")
    )
    return counts.selectExpr("*", "100 * bounces / sessions AS bounce_pct")


def page_paths(views: DataFrame, periods: Periods) -> DataFrame:
    """Count page-to-page transitions, numbered by session step to keep the graph acyclic."""
    session_views = VisitSessions(views, periods.start_millis).views(
        view_no=running_sum(lit(1)),
        start_ts=first_non_null("ts"),
        previous=last_non_null(struct("page_id")).before(),
    )
    transitions = session_views.filter("view_no > 1").select(
        event_date("start_ts").alias("dt"),
        (col("view_no") - 1).cast("int").alias("step"),
        col("previous.page_id").alias("source"),
        col("page_id").alias("target"),
    )
    by_transition = periods.assign(transitions).groupBy(
        "days", "step", "source", "target"
    )
    return by_transition.agg(count("*").alias("value"))


def conversion_funnel(views: DataFrame, periods: Periods) -> DataFrame:
    """Count distinct users who viewed each funnel page. Stages are counted independently."""
    funnel_views = periods.clip(views).filter(
        col("page_id").isin(list(FUNNEL_STEP_LABELS))
    )
    views_with_stage = periods.assign(funnel_views).withColumn(
        "stage", funnel_stage("page_id")
    )
    all_stages = periods.blanks(
        views.sparkSession, stage=list(range(1, len(FUNNEL_STEP_LABELS) + 1))
    )
    stage_label = element_at(
        lit(list(FUNNEL_STEP_LABELS.values())), col("stage")
    ).alias("name")
    by_stage = pad_empty_groups(views_with_stage, all_stages).groupBy("days", "stage")
    return by_stage.agg(stage_label, count_distinct("user_id").alias("value"))


def compute_ordered_funnel(views: DataFrame) -> DataFrame:
    """Count daily sessions that reach each funnel stage in order, with step conversion rates."""
    depth_counts = VisitSessions(views).funnel_depths().groupBy("dt", "depth").count()
    return (
        depth_counts.withColumn(
            "stage", explode(sequence(lit(1), lit(len(FUNNEL_STEP_LABELS))))
        )
        .groupBy("dt", "stage")
        .agg(
            expr("sum(IF(depth >= stage, count, 0)) AS sessions"),
            expr("sum(IF(depth >= stage - 1, count, 0)) AS entering"),
        )
        .selectExpr(
            "dt", "stage", "sessions", "try_divide(sessions, entering) AS step_rate"
        )
    )
