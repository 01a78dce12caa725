"""Broadcast and repartitioning decisions based on Spark's DataFrame size estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame

_REPARTITION_THRESHOLD_BYTES_PER_CORE = 32 * 1024 * 1024
_MIN_BYTES_PER_TASK = 128 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from file sizes without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input to increase parallelism before expensive per-row work.

    A large input already has enough splits and is returned unchanged, without a shuffle.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    if (
        num_partitions < 2
        or size_bytes > num_cores * _REPARTITION_THRESHOLD_BYTES_PER_CORE
    ):
        return df
    return df.repartition(num_partitions)
