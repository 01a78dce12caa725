"""Deliver topic records to consumer groups whose offsets are stored outside Spark checkpoints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit, octet_length

from tillflow.cluster.scratch import materialize
from tillflow.functions.columns import union_all
from tillflow.operators.skew import skew_join
from tillflow.schemas import RAW_TOPIC, SAVED_OFFSETS, STRING, extend_schema
from tillflow.sources.tables import KeyedTable

PARTITION_KEY = ["topic", "partition_id"]
OFFSET_KEY = ["topic", "group_id", "partition_id"]


class ConsumerGroups:
    """Tracks each consumer group's offset (its next unread `seq`) per partition.

    Offsets are committed only after the records are written. If a delivery fails in between, the
    next one replays it, which is safe because delivered records are upserted by key.
    """

    def __init__(self, spark: SparkSession, output: str, initial_offsets: DataFrame):
        self.delivered = KeyedTable(
            spark,
            f"{output}/delivered",
            extend_schema(RAW_TOPIC, topic=STRING, group_id=STRING),
            keys=["topic", "group_id", "seq"],
            partition_by="topic",
            sort_by="group_id",
        )
        self._positions = KeyedTable(
            spark, f"{output}/positions", SAVED_OFFSETS, keys=OFFSET_KEY
        )
        self._saved_positions = initial_offsets.distinct()

    def positions(self) -> DataFrame:
        """Return the last committed offsets, or the initial offsets before the first delivery."""
        return (
            self._saved_positions
            if self._positions.is_new()
            else self._positions.read()
        )

    def deliver(self, topics: Mapping[str, DataFrame]) -> DataFrame:
        """Deliver unread records to each consumer group of `topics` and return delivery statistics.

        A group with no offset for a partition starts at the end of that partition.
        """
        records = union_all(
            df.withColumn("topic", lit(name)) for name, df in topics.items()
        )
        offsets = self.positions()
        is_requested_topic = col("topic").isin(list(topics))
        offset_ranges = materialize(
            _unread_offset_ranges(records, offsets.filter(is_requested_topic))
        )
        in_offset_range = expr("seq >= from_seq AND seq < next_seq")

        self.delivered.upsert(
            skew_join(records, offset_ranges, PARTITION_KEY).filter(in_offset_range)
        )
        self._positions.upsert(
            offsets.filter(~is_requested_topic).unionByName(
                offset_ranges.drop("from_seq")
            )
        )

        delivered_records = skew_join(
            self.delivered.read(), offset_ranges, OFFSET_KEY
        ).filter(in_offset_range)
        totals = delivered_records.groupBy(*OFFSET_KEY).agg(
            count("*").alias("records_read"),
            F.min("seq").alias("first_seq"),
            F.sum(octet_length("payload")).alias("payload_bytes"),
        )
        return (
            offset_ranges.join(totals, OFFSET_KEY, "left")
            .fillna(0, ["records_read", "payload_bytes"])
            .select(
                *OFFSET_KEY, "records_read", "first_seq", "payload_bytes", "next_seq"
            )
        )


def _unread_offset_ranges(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return the unread offset range [`from_seq`, `next_seq`) for each group and partition."""
    end_offsets = records.groupBy(*PARTITION_KEY).agg(
        (F.max("seq") + 1).alias("end_seq")
    )
    groups = offsets.select("topic", "group_id").distinct()
    return (
        groups.join(end_offsets, "topic")
        .join(offsets.withColumnRenamed("next_seq", "from_seq"), OFFSET_KEY, "full")
        .select(
            *OFFSET_KEY, "from_seq", greatest("from_seq", "end_seq").alias("next_seq")
        )
    )
