"""Topics: streams of ordered records backed by Parquet files or Kafka."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    lit,
    pmod,
    struct,
    to_json,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillflow.functions.payloads import cast_fields, with_parsed_payload
from tillflow.schemas import (
    INT,
    LONG,
    POSITION_FIELDS,
    RAW_TOPIC,
    STRING,
    drop_position_fields,
    build_struct,
)

MESSAGE_SCHEMA = build_struct(seq=LONG, key=STRING, value=STRING, partition_id=INT)

# Kafka offsets are per partition. Interleaving the partitions gives each record a unique `seq`.
MAX_KAFKA_PARTITIONS = 1 << 16


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by Parquet files: an append-only directory, a glob, or a single file.

    Each micro-batch reads all new files, or the oldest `max_files_per_batch` of them. Set
    `by_broker_time` if the records came from a topic where `seq` is ordered only per partition.
    """

    path: str
    max_files_per_batch: int | None = None
    by_broker_time: bool = False

    def stream(self, spark: SparkSession, schema: StructType) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        # Spark can stream a single file only if its path is a glob.
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        return reader.parquet(f"{parent}{separator}{{{name}}}")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with JSON values. Requires Spark's Kafka connector on the classpath.

    A job without a checkpoint starts at the per-partition `offsets`, or the latest by default. The
    topic should use broker timestamps (`LogAppendTime`), since they order records across partitions.
    """

    servers: str
    name: str
    offsets: Mapping[int, int] | None = None
    max_records_per_batch: int | None = None
    by_broker_time: bool = True

    def options(self) -> dict[str, str]:
        starting_offsets = (
            json.dumps({self.name: dict(self.offsets)}) if self.offsets else "latest"
        )
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
        }
        if self.max_records_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_records_per_batch)
        return options

    def stream(self, spark: SparkSession, schema: StructType) -> DataFrame:
        kafka_df = spark.readStream.format("kafka").options(**self.options()).load()
        return from_kafka_records(kafka_df, schema)


class StreamSource(Protocol):
    """A source that provides a streaming DataFrame with a given schema."""

    def stream(self, spark: SparkSession, schema: StructType) -> DataFrame: ...


Topic = str | StreamSource


def open_stream(spark: SparkSession, topic: Topic, schema: StructType) -> DataFrame:
    """Read a topic as a streaming DataFrame. A string path is treated as a `FileTopic`."""
    return (FileTopic(topic) if isinstance(topic, str) else topic).stream(spark, schema)


def by_broker_time(topic: Topic) -> bool:
    """Return whether broker timestamps are needed to order records across partitions."""
    return getattr(topic, "by_broker_time", False)


def arrival(topic: Topic) -> Column:
    """Build the `arrival` column. Sorting by it and then by `seq` gives arrival order."""
    micros = unix_micros("arrived_at") if by_broker_time(topic) else lit(0).cast("long")
    return micros.alias("arrival")


def from_kafka_records(kafka_df: DataFrame, schema: StructType) -> DataFrame:
    """Convert Kafka connector rows to raw topic records, or parse them into `schema`."""
    raw_df = kafka_df.select(
        (col("offset") * MAX_KAFKA_PARTITIONS + col("partition")).alias("seq"),
        col("timestamp").alias("arrived_at"),
        col("partition").cast("long").alias("partition_id"),
        col("value").cast("string").alias("payload"),
    )
    if schema == RAW_TOPIC:
        return raw_df
    payload_schema = drop_position_fields(schema)
    return with_parsed_payload(raw_df, payload_schema).select(
        *POSITION_FIELDS, *cast_fields("doc", payload_schema)
    )


def as_json(columns: Sequence[str]) -> Column:
    """Serialize `columns` as a JSON object, omitting null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "true"})


def to_messages(
    df: DataFrame, columns: Sequence[str], key: str | None = None
) -> DataFrame:
    """Convert each row to a message with `seq`, `key` and a JSON `value` that omits null fields."""
    message_key = col(key) if key else lit(None)
    value = as_json(columns).alias("value")
    return df.select("seq", message_key.cast("string").alias("key"), value)


def write_messages(messages_df: DataFrame, path: str, num_partitions: int) -> None:
    """Write a topic hash-partitioned by key, or by `seq` for messages without a key.

    Each partition is a series of files, sorted by `seq` and named in that order. This lets multiple
    tasks write one partition, so a hot key stays ordered without passing through a single task.
    """
    partition_hash = when(col("key").isNull(), xxhash64("seq")).otherwise(
        xxhash64("key")
    )
    output_df = messages_df.withColumn(
        "partition_id", pmod(partition_hash, lit(num_partitions)).cast("int")
    )
    output_df.orderBy("partition_id", "seq").write.partitionBy("partition_id").parquet(
        path
    )


def read_messages(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored topic's messages and parse their JSON values into the columns of `schema`."""
    messages_df = spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    return messages_df.select("*", inline(array(from_json("value", schema))))
