"""Prune table scans to the partitions and rows that could match a batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    lit,
    log2,
    percentile_approx,
    signum,
)

from tillflow.cluster.sizes import fits_broadcast
from tillflow.functions.columns import any_of
from tillflow.operators.skew import null_safe_join

# Skip partition pruning when a batch touches more than this many partitions.
MAX_NAMED_PARTITIONS = 1_000


def filter_by_keys(
    df: DataFrame, keys: DataFrame, sort_column: str | None = None
) -> DataFrame:
    """Filter `df` with a null-safe semi join on all columns of `keys`.

    Small key sets are broadcast so unmatched rows are dropped without a shuffle. For a large table
    sorted by a key column, Parquet predicate pushdown avoids reading most of those rows.
    """
    if sort_column and not fits_broadcast(df):
        df = df.filter(build_range_filter(keys, sort_column))
    lookup_keys = broadcast(keys) if fits_broadcast(keys) else keys.distinct()
    return null_safe_join(df, lookup_keys, keys.columns, "left_semi")


def get_partition_values(df: DataFrame, name: str) -> list[str | None] | None:
    """Return a column's distinct values as strings, or None if more than MAX_NAMED_PARTITIONS."""
    values = (
        df.select(col(name).cast("string")).distinct().take(MAX_NAMED_PARTITIONS + 1)
    )
    return (
        [value for (value,) in values] if len(values) <= MAX_NAMED_PARTITIONS else None
    )


def build_range_filter(df: DataFrame, name: str) -> Column:
    """Build a range filter covering every value of a column, for Parquet predicate pushdown.

    Batches are mostly recent data with a few late records. A single min/max range would span all
    history, so numeric values are bucketed by log2 distance from the median, one range per bucket.
    """
    column = col(name)
    numeric_value = column.cast("string").try_cast("double")
    (median,) = df.agg(percentile_approx(numeric_value, 0.5, 100)).first()
    distance = numeric_value - lit(median)
    bucket = signum(distance) * floor(log2(F.abs(distance) + 1))
    bucket_ranges = (
        df.filter(column.isNotNull())
        .groupBy(bucket)
        .agg(F.min(column), F.max(column))
        .collect()
    )
    return any_of(
        [
            column.isNull(),
            *(column.between(low, high) for _, low, high in bucket_ranges),
        ]
    )
