"""Train, save and evaluate binary classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from tillflow.cluster.scratch import materialize
from tillflow.functions.columns import conform_to_schema


def fit_classifier(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    encoder: Transformer,
    path: str,
) -> PipelineModel:
    """Fit a logistic regression pipeline and save it to `path` for `PipelineModel.load`.

    Identical examples are first aggregated into one weighted row. A row of weight 0.5 is added per
    class as a prior, so training succeeds even when a class is missing or the input is empty.
    """
    label = col(label_col).cast("double").alias("label")
    weighted = examples.groupBy(*feature_cols, label).agg(
        count("*").cast("double").alias("weight")
    )
    classes = examples.sparkSession.range(2, numPartitions=1)
    prior = classes.selectExpr("id AS label", "0.5 AS weight")
    training = materialize(
        weighted.union(conform_to_schema(prior, weighted.schema).fillna(0))
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=1e-3, tol=1e-4, family="binomial"
    )
    model = Pipeline(stages=[encoder, regression]).fit(training)
    model.save(path)
    return model


def with_probability(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the predicted `probability` of the positive class."""
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return model.transform(df).select(*df.columns, probability)


def evaluate_predictions(predictions: DataFrame, label_col: str) -> DataFrame:
    """Return one row with the row count, ROC AUC, mean probability and observed positive rate."""
    labelled = predictions.select(
        "probability", col(label_col).cast("double").alias("label")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled
    )
    has_both_classes = F.min("label") < F.max("label")
    return labelled.agg(
        count("*").alias("rows"),
        when(has_both_classes, auc).alias("area_under_roc"),
        avg("probability").alias("mean_probability"),
        avg("label").alias("observed_share"),
    )
