"""Predict which devices will return within a week."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, datediff, lit, when

from tillflow.cluster.scratch import materialize, write_table
from tillflow.functions.times import DAY_MS, event_date, midnight_millis
from tillflow.models.classifier import (
    fit_classifier,
    evaluate_predictions,
    with_probability,
)
from tillflow.operators.visits import HAS_DEVICE_AND_TIME

HORIZON_DAYS = 7
LOOKBACK_DAYS = 21

# Aggregates over a device's earlier active days; `age` is 1 for the day before the cutoff.
_FEATURE_EXPRS = {
    "days_away": f"ln(least(min(age), {2 * LOOKBACK_DAYS}))",
    "days_known": f"ln(least(max(age), {LOOKBACK_DAYS}))",
    "days_active_last_week": f"log1p(count_if(age <= {HORIZON_DAYS}))",
    "days_active": f"log1p(count_if(age <= {LOOKBACK_DAYS}))",
}


def predict_returns(views: DataFrame, cutoff: date, output_path: str) -> DataFrame:
    """Score each device seen before `cutoff` and label whether it `returned` in the next week.

    Training uses a cutoff one week earlier, so no data on or after `cutoff` leaks into the model.
    Writes `model`, `scores` and `quality` under `output_path`.
    """
    end_ms = midnight_millis(cutoff) + HORIZON_DAYS * DAY_MS
    valid_views = views.filter(HAS_DEVICE_AND_TIME).filter(col("ts") < end_ms)
    active_days = materialize(
        valid_views.select("mid", event_date("ts").alias("dt")).distinct()
    )

    examples = build_device_features(active_days, cutoff - timedelta(days=HORIZON_DAYS))
    encoder = VectorAssembler(inputCols=list(_FEATURE_EXPRS), outputCol="features")
    model = fit_classifier(
        examples, list(_FEATURE_EXPRS), "returned", encoder, f"{output_path}/model"
    )

    predictions = with_probability(build_device_features(active_days, cutoff), model)
    scores = write_table(
        predictions.select("mid", "returned", "probability"), f"{output_path}/scores"
    )
    write_table(evaluate_predictions(scores, "returned"), f"{output_path}/quality")
    return scores


def build_device_features(active_days: DataFrame, cutoff: date) -> DataFrame:
    """Build the features and `returned` label for each device active before `cutoff`."""
    days_before = datediff(lit(cutoff), "dt")
    return (
        active_days.withColumn("age", when(days_before > 0, days_before))
        .groupBy("mid")
        .agg(
            count("age").alias("history"),
            bool_or(days_before.between(1 - HORIZON_DAYS, 0)).alias("returned"),
            *(F.expr(expr).alias(name) for name, expr in _FEATURE_EXPRS.items()),
        )
        .filter("history > 0")
        .drop("history")
    )
