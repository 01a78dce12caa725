"""App startup performance and placement click-through reports, built from parsed logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct

from tillflow.cluster.scratch import materialize
from tillflow.operators.skew import skew_join
from tillflow.operators.timeline import Timeline, running_sum

LOADING_PERCENTILES = (50, 95)


def compute_click_through_rates(impressions: DataFrame) -> DataFrame:
    """Compute click-through rates by page, display type and slot from `label_impression_clicks`."""
    by_slot = impressions.groupBy(
        "page_id", "display_type", col("display_pos_id").alias("pos_id")
    )
    counts = by_slot.agg(
        count("*").alias("impressions"), count_if("clicked").alias("clicked")
    )
    return counts.selectExpr("*", "clicked / impressions AS click_rate")


def compute_startup_performance(start_logs: DataFrame) -> DataFrame:
    """Compute loading time statistics and splash ad skips per app version and device model.

    The percentiles are exact. They are computed from cumulative counts over each group's loading
    time histogram, so that no single task holds all the values of a group.
    """
    group_key = struct("version_code", "model").alias("build")
    loading_ms = expr("IF(loading_time_ms >= 0, loading_time_ms, NULL) AS ms")
    histogram = materialize(
        start_logs.select("*", group_key, loading_ms)
        .groupBy("build", "ms")
        .agg(
            count("*").alias("starts"),
            count("ms").alias("timed"),
            count("open_ad_id").alias("ads"),
            expr("count_if(open_ad_id IS NOT NULL AND open_ad_skip_ms > 0) AS skipped"),
        )
    )
    totals = histogram.groupBy("build").agg(F.sum("timed").alias("all_timed"))
    cumulative_counts = Timeline(histogram, ["build"], ["ms"]).scan(
        skew_join(histogram, totals, ["build"]), reached=running_sum("timed")
    )
    percentiles = (
        expr(
            f"min(IF(100 * reached >= {percent} * all_timed, ms, NULL)) AS p{percent}_ms"
        )
        for percent in LOADING_PERCENTILES
    )
    metrics = cumulative_counts.groupBy("build").agg(
        F.sum("starts").alias("starts"),
        expr("try_divide(sum(CAST(ms AS double) * timed), sum(timed)) AS mean_ms"),
        *percentiles,
        F.sum("ads").alias("ads"),
        F.sum("skipped").alias("ads_skipped"),
    )
    return metrics.select("build.*", "*").drop("build")
