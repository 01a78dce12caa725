"""Plain Parquet archive of the order topics: lines partitioned by date, headers keyed by id."""

from __future__ import annotations

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillflow.cluster.folders import Folder, literal_glob
from tillflow.functions.columns import create_empty_df
from tillflow.functions.times import text_date
from tillflow.operators.ranking import get_latest_per_id
from tillflow.schemas import DATE, ORDER_DETAIL, ORDER_INFO, extend_schema
from tillflow.sources.pruning import filter_by_keys


def append_lines(lines: DataFrame, path: str) -> None:
    """Append order lines, including duplicates, partitioned by creation date (null if unknown)."""
    lines_with_date = lines.withColumn("dt", text_date("create_time"))
    lines_with_date.hint("rebalance", "dt").write.mode("append").partitionBy(
        "dt"
    ).parquet(path)


def read_lines(spark: SparkSession, path: str, day: date | None = None) -> DataFrame:
    """Read all archived lines, or only the `day` partition. A missing partition yields no rows."""
    lines = _read_parquet(spark, path, extend_schema(ORDER_DETAIL, dt=DATE))
    return lines.filter(col("dt") == day) if day else lines


def upsert_headers(headers: DataFrame, path: str) -> None:
    """Append the latest header per id if it is newer than every stored version.

    This is idempotent: a replayed or partially written batch adds only the missing rows.
    """
    stored_headers = filter_by_keys(
        _read_parquet(headers.sparkSession, path, ORDER_INFO),
        headers.select("id"),
        "id",
    )
    max_stored_seqs = stored_headers.groupBy("id").agg(F.max("seq").alias("stored_seq"))
    candidates = get_latest_per_id(headers).join(max_stored_seqs, "id", "left")
    upserts = candidates.filter("stored_seq IS NULL OR seq > stored_seq").select(
        *ORDER_INFO.names
    )
    upserts.sortWithinPartitions("id").write.mode("append").parquet(path)


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest full row for each archived order header."""
    return get_latest_per_id(_read_parquet(spark, path, ORDER_INFO))


def split_into_batches(records: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a topic's backlog into consecutive `seq` ranges for sequential loading."""
    min_seq, max_seq = (
        seq or 0 for seq in records.agg(F.min("seq"), F.max("seq")).first()
    )
    bounds = [
        min_seq + (max_seq + 1 - min_seq) * i // num_batches
        for i in range(num_batches + 1)
    ]
    return [
        records.filter(f"seq >= {low} AND seq < {high}")
        for low, high in pairwise(bounds)
    ]


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if not Folder(spark, path).names():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(literal_glob(path))
