"""Forecast next week's hourly page views per channel."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, floor, lit, pmod, posexplode

from tillflow.cluster.scratch import materialize, write_table
from tillflow.functions.times import HOUR_MS, event_date, event_hour, midnight_millis

HOURS_PER_WEEK = 7 * 24
HALF_LIFE_WEEKS = 4.0


def forecast_traffic(
    views: DataFrame,
    start_date: date,
    output_path: str,
    half_life_weeks: float = HALF_LIFE_WEEKS,
) -> DataFrame:
    """Return forecast and actual hourly views for the week beginning on `start_date`.

    Each forecast is the channel's previous-week total multiplied by day-of-week and hour-of-day
    seasonal factors. The factors are pooled over all channels and all earlier weeks, with weights
    that halve every `half_life_weeks`. This removes most of the noise of a seasonal naive baseline,
    which repeats the previous week. Writes `forecast` and `quality` (RMSE of the forecast and of
    the baseline) under `output_path`.
    """
    start_ms = midnight_millis(start_date)
    valid_views = views.filter(
        f"channel IS NOT NULL AND ts < {start_ms + HOURS_PER_WEEK * HOUR_MS}"
    )
    hour_offset = (floor(col("ts") / HOUR_MS) - start_ms // HOUR_MS).alias("hour")
    counts = materialize(
        valid_views.groupBy("channel", hour_offset).agg(count("*").alias("views"))
    )
    history = counts.filter("hour < 0")

    last_week_total = expr(f"sum(IF(hour >= -{HOURS_PER_WEEK}, views, 0)) AS level")
    seasonality = posexplode(
        lit(_compute_weekly_seasonality(history, half_life_weeks))
    ).alias("hour", "share")
    grid = history.groupBy("channel").agg(last_week_total).select("*", seasonality)
    observed = (
        counts.filter(f"hour >= -{HOURS_PER_WEEK}")
        .groupBy("channel", pmod("hour", lit(HOURS_PER_WEEK)).alias("slot"))
        .agg(
            expr("sum(IF(hour >= 0, views, 0)) AS actual"),
            expr("sum(IF(hour < 0, views, 0)) AS week_before"),
        )
        .withColumnRenamed("slot", "hour")
    )
    hour_start_ms = col("hour").cast("long") * HOUR_MS + start_ms
    forecast = (
        grid.join(observed, ["channel", "hour"], "left")
        .fillna(0)
        .select(
            "channel",
            event_date(hour_start_ms).alias("dt"),
            event_hour(hour_start_ms).alias("hr"),
            "actual",
            expr("level * share AS forecast"),
            "week_before",
        )
    )
    forecast = write_table(forecast, f"{output_path}/forecast")
    metrics = forecast.agg(
        expr("sqrt(avg(pow(forecast - actual, 2))) AS rmse"),
        expr("sqrt(avg(pow(week_before - actual, 2))) AS repeat_rmse"),
        avg("actual").alias("mean_actual"),
    )
    write_table(metrics, f"{output_path}/quality")
    return forecast.drop("week_before")


def _compute_weekly_seasonality(
    history: DataFrame, half_life_weeks: float
) -> list[float]:
    """Estimate the fraction of weekly views in each of the week's 168 hours."""
    age_weeks = floor((-1 - col("hour")) / HOURS_PER_WEEK)
    weighted_views = F.sum(col("views") * F.pow(0.5, age_weeks / half_life_weeks))
    hourly_totals = (
        history.groupBy(pmod("hour", lit(HOURS_PER_WEEK)))
        .agg(F.round(weighted_views, 6))
        .collect()
    )
    by_day, by_hour = [1] * 7, [1] * 24
    for hour_of_week, views in sorted(hourly_totals):
        by_day[hour_of_week // 24] += views
        by_hour[hour_of_week % 24] += views
    return [
        day / sum(by_day) * hour / sum(by_hour) for day in by_day for hour in by_hour
    ]
