"""Stream time tracking based on record arrival timestamps."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillflow.schemas import LONG, build_struct
from tillflow.sources.tables import Table

_MIN_TIMESTAMP_MICROS = -(2**63)


class BatchTimeRange(NamedTuple):
    """Stream time before and after a batch, in epoch microseconds."""

    start: int
    end: int

    def has_passed(self, micros: Column) -> Column:
        """Check whether a timestamp is earlier than stream time at the end of the batch."""
        return micros < self.end

    def passes(self, micros: Column) -> Column:
        """Check whether stream time advances past a timestamp during this batch."""
        return (micros >= self.start) & (micros < self.end)


class ArrivalClock(Table):
    """Tracks a job's latest arrival time. Unlike wall-clock time, it is deterministic on replay."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, build_struct(micros=LONG), merge=_max_arrival_time
        )

    def advance(self, batch: DataFrame, batch_id: int) -> BatchTimeRange:
        """Advance the clock to the end of a batch and return the time range covered."""
        previous = self.read(before=batch_id).selectExpr(
            "micros AS start", "micros AS end"
        )
        arrivals = batch.selectExpr("NULL AS start", "unix_micros(arrived_at) AS end")
        bounds = previous.union(arrivals).agg(F.max("start"), F.max("end")).first()
        time_range = BatchTimeRange(
            *(_MIN_TIMESTAMP_MICROS if micros is None else micros for micros in bounds)
        )
        if time_range.end > time_range.start:
            now = self.spark.range(1, numPartitions=1).select(
                lit(time_range.end).alias("micros")
            )
            self.append(now, batch_id)
        return time_range


def _max_arrival_time(times: DataFrame) -> DataFrame:
    return times.agg(F.max("micros").alias("micros"))
