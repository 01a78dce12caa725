"""Segment buyers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    datediff,
    floor,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillflow.cluster.scratch import materialize, materialize_with_count, write_table
from tillflow.cluster.threads import run_concurrently
from tillflow.functions import money

RFM_COLUMNS = ("recency_days", "orders", "amount")

# Buyers are binned into weighted grid cells of this width, in standard deviations. This keeps the
# cell count, and so the cost of k-means, nearly independent of the number of buyers.
CELL_WIDTH = 0.1

# K-means can converge to a poor local optimum, so run it twice and keep the lower-cost model.
SEEDS = (1, 2)


def segment_buyers(
    orders: DataFrame, as_of: date, output_path: str, num_segments: int = 5
) -> DataFrame:
    """Cluster buyers with k-means on standardized log RFM features of orders before `as_of`.

    The scaling parameters and centroids are saved as the one-row table `model` under `output_path`,
    so `assign_segments` can segment other buyers later.
    """
    buyers = materialize(compute_rfm_features(orders, as_of))
    log_features = [_log_transform(col_name) for col_name in RFM_COLUMNS]
    means, stddevs = buyers.agg(
        array(*(coalesce(avg(feature), lit(0.0)) for feature in log_features)),
        array(*(coalesce(stddev_pop(feature), lit(0.0)) for feature in log_features)),
    ).first()
    centroids = _fit_centroids(
        buyers, _standardize_features(means, stddevs), num_segments
    )
    model = orders.sparkSession.range(1, numPartitions=1).select(
        lit(means).alias("means"),
        lit(stddevs).alias("deviations"),
        lit(centroids).alias("centres"),
    )
    return assign_segments(buyers, write_table(model, f"{output_path}/model"))


def compute_rfm_features(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute each buyer's days since last order, order count and total spend before `as_of`."""
    prior_orders = orders.filter(
        col("user_id").isNotNull() & (col("create_date") < as_of)
    )
    return prior_orders.groupBy("user_id").agg(
        datediff(lit(as_of), F.max("create_date")).alias("recency_days"),
        count("*").alias("orders"),
        money.total("total_amount").alias("amount"),
    )


def assign_segments(buyers: DataFrame, model: DataFrame) -> DataFrame:
    """Add `segment`, the index of the saved centroid nearest to each buyer."""
    means, stddevs, centroids = model.select("means", "deviations", "centres").first()
    features = _standardize_features(means, stddevs)
    distances = (
        sum((x - c) ** 2 for x, c in zip(features, centroid)) for centroid in centroids
    )
    candidates = (
        struct(distance.alias("distance"), lit(index).alias("segment"))
        for index, distance in enumerate(distances)
    )
    return buyers.withColumn("segment", array_min(array(*candidates))["segment"])


def _log_transform(col_name: str) -> Column:
    return log1p(greatest(col_name, lit(0)))


def _standardize_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (_log_transform(col_name) - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for col_name, mean, stddev in zip(RFM_COLUMNS, means, stddevs)
    ]


def _fit_centroids(
    buyers: DataFrame, features: list[Column], num_segments: int
) -> list[list[float]]:
    cell_mean = array_to_vector(array(*map(avg, features)))
    cells, num_cells = materialize_with_count(
        buyers.groupBy(array(*(floor(x / CELL_WIDTH) for x in features)).alias("cell"))
        .agg(cell_mean.alias("features"), count("*").alias("weight"))
        .sortWithinPartitions("cell")
    )
    if num_cells <= num_segments:
        return [cell.features.tolist() for cell in cells.collect()] or [
            [0.0] * len(features)
        ]
    k_means = KMeans(k=num_segments, maxIter=50, tol=0.01, weightCol="weight")
    fit_tasks = (partial(k_means.fit, cells, {k_means.seed: seed}) for seed in SEEDS)
    models = run_concurrently(cells.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids_by_spend = sorted(
        best_model.clusterCenters(), key=lambda centroid: centroid[-1]
    )
    return [centroid.tolist() for centroid in centroids_by_spend]
