"""Mergeable quantile sketches stored as DataFrame rows (DDSketch; Masson, Rim and Lee, 2019).

A sketch counts non-negative values in buckets of geometrically increasing width. Its columns are
the keys, `bucket` and `n`, so sketches merge with a union and a sum, in any order and with no added
error. Quantile estimates are deterministic and within RELATIVE_ERROR of the true value.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit, ln, when

RELATIVE_ERROR = 0.01

# Smaller values are treated as 0. The range from here to 10^12 spans about 2,000 buckets.
MIN_INDEXABLE_VALUE = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Build a sketch of a column per key, ignoring nulls. Hot keys are aggregated map-side."""
    bucket = ceil(
        ln(greatest(col(value_column) / MIN_INDEXABLE_VALUE, lit(1.0)))
        / math.log(_BUCKET_GROWTH_FACTOR)
    )
    non_null_df = df.filter(col(value_column).isNotNull())
    return non_null_df.groupBy(*keys, bucket.cast("int").alias("bucket")).agg(
        count("*").alias("n")
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same keys by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return, per key, the value count `n` and a named quantile for each probability in [0, 1]."""
    key_window = Window.partitionBy(*keys)
    bucket_value = (
        MIN_INDEXABLE_VALUE
        * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket")
        * 2
        / (1 + _BUCKET_GROWTH_FACTOR)
    )
    cumulative_counts = merge(sketches, keys).withColumns(
        {
            "_value": when(col("bucket") > 0, bucket_value).otherwise(0.0),
            "_through": F.sum("n").over(key_window.orderBy("bucket")),
            "_all": F.sum("n").over(key_window),
        }
    )
    quantile_exprs = [
        F.min(when(col("_through") >= probability * col("_all"), col("_value"))).alias(
            name
        )
        for name, probability in probabilities.items()
    ]
    return cumulative_counts.groupBy(*keys).agg(F.sum("n").alias("n"), *quantile_exprs)
