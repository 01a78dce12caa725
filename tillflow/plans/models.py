"""Models trained on a data directory and evaluated on a holdout of its most recent days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillflow.cluster.scratch import new_scratch_path
from tillflow.models.clicks import predict_clicks
from tillflow.models.forecast import forecast_traffic
from tillflow.models.page_flow import compute_payment_probabilities
from tillflow.models.recommendations import recommend_items
from tillflow.models.returns import predict_returns
from tillflow.models.segments import segment_buyers
from tillflow.operators.logs import label_impression_clicks
from tillflow.plans.derived import read_orders
from tillflow.sources.inputs import read_input

HELD_OUT_WEEK = date(2025, 3, 1)


def page_payment_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a visitor reaches payment from each page."""
    return compute_payment_probabilities(read_input(spark, data_dir, "page_log"))


def sku_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = HELD_OUT_WEEK,
    output: str | None = None,
) -> DataFrame:
    """Recommend the top ten items for each buyer."""
    output = output or new_scratch_path(spark, "recommendations")
    headers_df, lines_df = (
        read_input(spark, data_dir, name) for name in ("order_info", "order_detail")
    )
    return recommend_items(headers_df, lines_df, cutoff, output)


def device_return_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = HELD_OUT_WEEK,
    output: str | None = None,
) -> DataFrame:
    """Predict each device's probability of returning the next week, with the actual outcome."""
    output = output or new_scratch_path(spark, "return-model")
    views_df = read_input(spark, data_dir, "page_log")
    return predict_returns(views_df, cutoff, output)


def impression_click_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2025, 3, 13),
    output: str | None = None,
) -> DataFrame:
    """Predict the click probability of each held-out impression, with the actual outcome."""
    output = output or new_scratch_path(spark, "click-model")
    impressions_df = label_impression_clicks(read_input(spark, data_dir, "app_log"))
    return predict_clicks(impressions_df, cutoff, output)


def buyer_segments(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2025, 3, 8),
    output: str | None = None,
) -> DataFrame:
    """Group buyers into five segments by recency, frequency and monetary value (RFM)."""
    output = output or new_scratch_path(spark, "segments")
    return segment_buyers(read_orders(spark, data_dir), as_of, output)


def hourly_traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = HELD_OUT_WEEK,
    output: str | None = None,
) -> DataFrame:
    """Forecast one week of hourly page views per channel, alongside the actual counts."""
    output = output or new_scratch_path(spark, "forecast")
    views_df = read_input(spark, data_dir, "page_log")
    return forecast_traffic(views_df, start, output)
