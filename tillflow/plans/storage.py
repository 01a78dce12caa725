"""Queries that load records from a data directory into topics and tables and read them back."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from tillflow.cluster.scratch import new_scratch_path
from tillflow.functions import money
from tillflow.plans import shared_sql as sql
from tillflow.schemas import VIEW_FIELDS, build_struct
from tillflow.sources import archive, topics
from tillflow.sources.inputs import read_input
from tillflow.sources.offsets import ConsumerGroups


def topic_resume_from_offsets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Consume the raw topics from saved offsets and report each consumer group's new offsets."""
    output = output or new_scratch_path(spark, "consumers")
    saved_offsets = read_input(spark, data_dir, "saved_offsets")
    raw_topics = {
        name: read_input(spark, data_dir, name) for name in ("app_log", "db_changes")
    }
    return ConsumerGroups(spark, output, saved_offsets).deliver(raw_topics)


TOPIC_RESUME_FROM_OFFSETS_SQL = """
WITH records AS (
    SELECT 'app_log' AS topic, partition_id, seq, payload FROM app_log
    UNION SELECT 'db_changes', partition_id, seq, payload FROM db_changes),
saved AS (SELECT DISTINCT * FROM saved_offsets WHERE topic IN ('app_log', 'db_changes')),
cursors AS (
    SELECT topic, group_id, partition_id FROM saved
    UNION SELECT topic, group_id, r.partition_id FROM saved JOIN records r USING (topic))
SELECT topic, group_id, partition_id, count(*) FILTER (seq >= saved.next_seq) AS records_read,
       min(seq) FILTER (seq >= saved.next_seq) AS first_seq,
       CAST(coalesce(sum(strlen(payload)) FILTER (seq >= saved.next_seq), 0) AS BIGINT)
           AS payload_bytes,
       greatest(max(saved.next_seq), max(seq) + 1) AS next_seq
FROM cursors
LEFT JOIN saved USING (topic, group_id, partition_id)
LEFT JOIN records USING (topic, partition_id)
GROUP BY ALL
"""


def topic_publish_keyed(
    spark: SparkSession, data_dir: str, partitions: int = 4, output: str | None = None
) -> DataFrame:
    """Publish the page views as JSON messages keyed by device, and read the topic back."""
    output = output or new_scratch_path(spark, "page-view-topic")
    messages = topics.to_messages(
        read_input(spark, data_dir, "page_log"), list(VIEW_FIELDS), key="mid"
    )
    topics.write_messages(messages, output, partitions)
    return topics.read_messages(spark, output, build_struct(**VIEW_FIELDS)).selectExpr(
        "seq",
        "key AS message_key",
        "partition_id",
        "size(json_object_keys(value)) AS field_count",
        *VIEW_FIELDS,
    )


def daily_append_and_scan(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2025, 1, 1),
    output: str | None = None,
) -> DataFrame:
    """Archive all order lines by date and return daily totals, scanning `day` separately."""
    output = output or new_scratch_path(spark, "line-archive")
    for batch in archive.split_into_batches(
        read_input(spark, data_dir, "order_detail"), 2
    ):
        archive.append_lines(batch, output)
    agg_exprs = [
        count("*").alias("row_count"),
        count_distinct("id").alias("line_count"),
        money.total("split_total_amount").alias("amount"),
    ]
    day_totals = archive.read_lines(spark, output, day).agg(
        lit(day).alias("dt"), *agg_exprs
    )
    remaining_lines = archive.read_lines(spark, output).filter(
        ~col("dt").eqNullSafe(day)
    )
    return day_totals.union(remaining_lines.groupBy("dt").agg(*agg_exprs))


DAILY_APPEND_AND_SCAN_SQL = f"""
SELECT dt, count(id) AS row_count, count(DISTINCT id) AS line_count,
       {sql.total("split_total_amount")} AS amount
FROM (SELECT {sql.parse_date("create_time")} AS dt, id, split_total_amount FROM order_detail
      UNION ALL SELECT DATE '2025-01-01', NULL, NULL)
GROUP BY dt
"""
