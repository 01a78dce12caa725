"""Predict an impression's click probability from its placement and display type."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillflow.cluster.scratch import materialize, write_table
from tillflow.functions.times import midnight_millis
from tillflow.models.classifier import (
    fit_classifier,
    evaluate_predictions,
    with_probability,
)

FEATURE_COLUMNS = [
    "page_id",
    "display_type",
    "display_item_type",
    "display_order",
    "display_pos_id",
]
HASH_BUCKETS = 4_096


def predict_clicks(impressions: DataFrame, cutoff: date, output_path: str) -> DataFrame:
    """Train on impressions before `cutoff` and score those on or after it.

    `impressions` comes from `label_impression_clicks`. Features are hashed, so null and unseen
    values can be scored. Writes `model`, `scores` and `quality` under `output_path`.
    """
    examples = impressions.filter("ts IS NOT NULL")
    examples = materialize(
        examples.select("seq", "position", "ts", "clicked", *FEATURE_COLUMNS)
    )
    before_cutoff = col("ts") < midnight_millis(cutoff)

    encoder = FeatureHasher(
        inputCols=FEATURE_COLUMNS,
        categoricalCols=FEATURE_COLUMNS,
        numFeatures=HASH_BUCKETS,
        outputCol="features",
    )
    model = fit_classifier(
        examples.filter(before_cutoff),
        FEATURE_COLUMNS,
        "clicked",
        encoder,
        f"{output_path}/model",
    )

    predictions = with_probability(examples.filter(~before_cutoff), model)
    scores = write_table(
        predictions.drop("ts", *FEATURE_COLUMNS), f"{output_path}/scores"
    )
    write_table(evaluate_predictions(scores, "clicked"), f"{output_path}/quality")
    return scores
