"""Shared streaming job logic: startup, checkpoint recovery and exactly-once batch processing.

Spark commits a batch to the checkpoint only after the batch function returns, and replays the last
batch after a failure. A job is idempotent if it follows two rules: it reads its own tables as they
were `before` the batch, and it writes to each of them once, using the batch id.

Most jobs keep their state in those tables rather than in Spark's state store. This requires no
watermark, so late records are never dropped. Each batch is also reduced before the shuffle, so hot
keys do not cause skew.
"""

from __future__ import annotations

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.streaming import StreamingQuery

from tillflow.cluster.folders import Folder
from tillflow.cluster.scratch import scratch_scope
from tillflow.cluster.threads import run_concurrently
from tillflow.functions.columns import ColumnOrName, column
from tillflow.schemas import POSITION_FIELDS, STRING, build_struct
from tillflow.sources.tables import KeyedTable, Table

BATCH_INTERVAL = "5 seconds"
QUARANTINE_SCHEMA = build_struct(**POSITION_FIELDS, reason=STRING, payload=STRING)

# These apply to the stream's cloned session and do not affect the caller's session.
_BATCH_SETTINGS = {
    # A batch is small but fans out into many date partitions; keep its writes parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Let AQE choose a cached batch's partition count based on its size.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A batch is only cached for seconds, so compression is not worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its tables under `output` and its checkpoint under `progress`."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str, progress: str):
        self.spark = spark
        self.output = output
        self.progress = progress
        self._cached: list[DataFrame] = []

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the job's input as a streaming DataFrame."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    def prepare(self) -> None:
        """Run any setup needed before the first batch. Called on every start."""

    def start(self, interval: str = BATCH_INTERVAL) -> StreamingQuery:
        """Start or resume the job, polling for new records every `interval` until stopped."""
        return self._start(processingTime=interval)

    def catch_up(self) -> Self:
        """Process all available records, then stop."""
        self._start(availableNow=True).awaitTermination()
        return self

    def tables(self) -> list[Table]:
        """Return every table that the job writes."""
        return [value for value in vars(self).values() if isinstance(value, Table)]

    def cached(self, df: DataFrame) -> DataFrame:
        """Eagerly cache `df` for the current batch. This also gives Spark accurate size stats."""
        self._cached.append(df.persist())
        df.count()
        return df

    def recall(
        self, table: Table, keys_df: DataFrame, on: Sequence[str], batch_id: int
    ) -> DataFrame:
        """Look up the rows earlier batches stored for the keys in `keys_df`, cached for reuse."""
        stored = table.matching(keys_df, on, before=batch_id)
        return stored if table.is_new() else self.cached(stored)

    def write(self, *writes: Callable[[], object]) -> None:
        """Run a batch's writes concurrently to reduce batch duration."""
        run_concurrently(self.spark, *writes)

    def _start(self, **trigger) -> StreamingQuery:
        has_checkpoint = bool(Folder(self.spark, self.progress).names("offsets"))
        if not has_checkpoint and any(
            table.last_batch_id >= 0 for table in self.tables()
        ):
            raise ValueError(
                f"{self.output} was written by a stream whose progress is not in {self.progress}"
            )
        self.prepare()
        return (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
            .option("checkpointLocation", self.progress)
            .trigger(**trigger)
            .start()
        )

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        for key, value in _BATCH_SETTINGS.items():
            batch.sparkSession.conf.set(key, value)
        try:
            with scratch_scope():
                self.process(batch, batch_id)
        finally:
            while self._cached:
                self._cached.pop().unpersist()


def drain(query: StreamingQuery) -> None:
    """Wait until a running job has processed every record that was written before this call."""
    # The first wait may be satisfied by a source poll that started before this call.
    query.processAllAvailable()
    query.processAllAvailable()


def stop_between_batches(query: StreamingQuery, timeout_seconds: float = 60) -> None:
    """Stop a job once it is idle or on timeout. An interrupted batch is replayed on restart."""
    deadline = time.monotonic() + timeout_seconds
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and time.monotonic() < deadline
    ):
        time.sleep(0.05)
    query.stop()


def quarantine_table(spark: SparkSession, output: str, name: str) -> KeyedTable:
    """Return the table of a job's rejected records and their reasons, deduplicated by `seq`."""
    return KeyedTable(
        spark, f"{output}/quarantine/{name}", QUARANTINE_SCHEMA, keys=["seq"]
    )


def to_quarantine_rows(records: DataFrame, reason: ColumnOrName) -> DataFrame:
    """Convert decoded records to quarantine rows, serializing their payload as JSON."""
    payload = to_json(
        struct(*(name for name in records.columns if name not in POSITION_FIELDS))
    )
    return records.select(
        *POSITION_FIELDS, column(reason).alias("reason"), payload.alias("payload")
    )
