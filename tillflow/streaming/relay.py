"""Publish an internal warehouse topic to external consumers."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillflow.schemas import drop_position_fields
from tillflow.sources.messages import MessageSink
from tillflow.sources.topics import Topic, open_stream, to_messages
from tillflow.streaming.job import BATCH_INTERVAL


def relay_topic(
    spark: SparkSession,
    source_topic: Topic,
    schema: StructType,
    sink: MessageSink,
    target_topic: str,
    checkpoint_path: str,
    key_column: str | None = None,
    interval: str = BATCH_INTERVAL,
) -> StreamingQuery:
    """Publish a topic's rows to `target_topic` as JSON, optionally keyed by `key_column`."""
    return (
        to_messages(
            open_stream(spark, source_topic, schema),
            drop_position_fields(schema).names,
            key_column,
        )
        .withColumn("topic", lit(target_topic))
        .writeStream.foreachBatch(sink.publish)
        .option("checkpointLocation", checkpoint_path)
        .trigger(processingTime=interval)
        .start()
    )
