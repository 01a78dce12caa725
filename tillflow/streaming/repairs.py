"""Base class for raw topic jobs whose quarantined records can be repaired and reprocessed."""

from __future__ import annotations

from abc import abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillflow.cluster.scratch import materialize, scratch_scope
from tillflow.operators.ranking import first_per_key
from tillflow.operators.skew import skew_join
from tillflow.schemas import LONG, POSITION_FIELDS, RAW_TOPIC, STRING, build_struct
from tillflow.sources.tables import Table
from tillflow.sources.topics import Topic, open_stream
from tillflow.streaming.job import StreamJob, quarantine_table


class RepairableJob(StreamJob):
    """A job that stores invalid records in `quarantine` and their repairs in `accepted`."""

    def __init__(
        self,
        spark: SparkSession,
        raw_topic: Topic,
        name: str,
        output: str,
        progress: str,
    ):
        super().__init__(spark, output, progress)
        self.raw = raw_topic
        self.quarantine = quarantine_table(spark, output, name)
        repair_schema = build_struct(**POSITION_FIELDS, payload=STRING, repair_seq=LONG)
        self.accepted = Table(spark, f"{output}/repairs/{name}", repair_schema)

    @abstractmethod
    def refused(self, raw_records: DataFrame) -> DataFrame:
        """Return the raw records that the job would quarantine."""

    @abstractmethod
    def add_repaired(self, raw_records: DataFrame) -> None:
        """Write the output rows for repaired records, skipping any that were already written."""

    def stream(self) -> DataFrame:
        return open_stream(self.spark, self.raw, RAW_TOPIC)

    def repair(self, repairs: DataFrame) -> Self:
        """Apply repairs, each with its own `seq`, a `record_seq` and a full replacement `payload`.

        Each quarantined record gets its first valid repair and keeps its original position and
        arrival time. Other repairs are ignored. The accepted repair is persisted first and the
        record is removed from quarantine last, so an interrupted run is safe to retry.
        """
        with scratch_scope():
            quarantined = self.quarantine.read().select(*POSITION_FIELDS)
            unrepaired = quarantined.join(self.accepted.read(), "seq", "left_anti")
            candidates = skew_join(
                repairs.select("seq", "record_seq", "payload"),
                unrepaired.withColumnRenamed("seq", "record_seq"),
                ["record_seq"],
            )
            candidates = materialize(candidates)
            valid_repairs = candidates.join(
                self.refused(candidates).select("seq"), "seq", "left_anti"
            )
            first_repairs = first_per_key(valid_repairs, ["record_seq"], ["seq"])
            self.accepted.append(
                first_repairs.withColumns(
                    {"repair_seq": col("seq"), "seq": col("record_seq")}
                )
            )

            pending = materialize(
                self.accepted.read().join(quarantined, "seq", "left_semi")
            )
            if not pending.isEmpty():
                self.add_repaired(pending)
                self.quarantine.upsert(
                    pending.limit(0), replacing=pending.select("seq")
                )
        return self
