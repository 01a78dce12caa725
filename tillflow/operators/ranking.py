"""Top-N selection and deduplication by key.

Spark plans a filter on `row_number` as a group limit that also runs before the shuffle. Each map
task emits at most N rows per group, so no single task receives all rows of a hot key. Unlike
`max_by` on a struct, this form also lets unused columns be pruned from the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from tillflow.functions.columns import ColumnOrName


def get_top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first `n` rows per key in the given order, numbered from 1 in `rank_column`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_column, row_number).filter(col(rank_column) <= n)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order."""
    return get_top_n_per_key(rows, keys, order, 1, "_place").drop("_place")


def get_latest_per_id(records: DataFrame) -> DataFrame:
    """Return the latest record (highest `seq`) for each `id` in a topic."""
    return first_per_key(records, ["id"], [desc("seq")])


def filter_newer_than_stored(
    incoming: DataFrame, stored: DataFrame, key: str, version_columns: Sequence[str]
) -> DataFrame:
    """Return incoming rows that have a new key or a higher version than the stored row.

    Both inputs must have one row per key. The stored row is attached as the struct `displaced`,
    which is null for new keys.
    """
    joined = incoming.join(
        stored.select(key, struct("*").alias("displaced")), key, "left"
    )
    stored_version = struct(*(col(f"displaced.{name}") for name in version_columns))
    return joined.filter(
        col("displaced").isNull() | (struct(*version_columns) > stored_version)
    )


def get_replaced_rows(upserts: DataFrame) -> DataFrame:
    """Return the stored rows replaced by the result of `filter_newer_than_stored`."""
    return upserts.filter("displaced IS NOT NULL").select("displaced.*")
