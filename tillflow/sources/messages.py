"""Sinks for publishing JSON messages to external consumers. Each row specifies its topic."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillflow.functions.columns import conform_to_schema
from tillflow.schemas import DATE, INT, LONG, STRING, build_struct
from tillflow.sources.tables import Table

# `day`, `seq` and `position` identify a message's source record and the element within it.
ROUTED_MESSAGE_SCHEMA = build_struct(
    topic=STRING, day=DATE, seq=LONG, position=INT, key=STRING, value=STRING
)


class MessageSink(Protocol):
    """A sink for messages that follow ROUTED_MESSAGE_SCHEMA. Missing columns default to null."""

    def publish(self, messages: DataFrame, batch_id: int | None = None) -> None: ...


class MessageFiles(Table):
    """A sink that writes one job's topics to Parquet directories. Publishing is idempotent."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            ROUTED_MESSAGE_SCHEMA,
            partition_by=["topic", "day"],
            topic=True,
        )

    def publish(self, messages: DataFrame, batch_id: int | None = None) -> None:
        if batch_id is None:
            messages = self.unseen(messages, ["topic", "seq", "position", "value"])
        self.append(messages, batch_id)


@dataclass(frozen=True)
class KafkaCluster:
    """A Kafka sink with at-least-once delivery. Requires Spark's Kafka connector."""

    servers: str

    def publish(self, messages: DataFrame, batch_id: int | None = None) -> None:
        records = conform_to_schema(
            messages, build_struct(topic=STRING, key=STRING, value=STRING)
        )
        records.write.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        ).save()
