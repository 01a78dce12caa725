"""Count daily active devices using Spark's state store, with state bounded by a watermark."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    unix_date,
    unix_micros,
    unix_millis,
    when,
)

from tillflow.functions.times import DAY_MS
from tillflow.operators import visits
from tillflow.schemas import DATE, LONG, PAGE_LOG, build_struct
from tillflow.sources.tables import Table, sum_by_key
from tillflow.sources.topics import Topic, open_stream
from tillflow.streaming.clock import ArrivalClock
from tillflow.streaming.job import StreamJob, quarantine_table, to_quarantine_rows

STATE_RETENTION = timedelta(days=7)


class ActiveDeviceCounter(StreamJob):
    """Counts active devices per date, at a per-batch cost that doesn't grow with history.

    A date's deduplication state is retained from `memory` before it begins until `memory` after it
    ends. Retention uses arrival time, which is unaffected by device clock skew. An entry view
    cannot be deduplicated if it arrives outside that window or lags the topic by more than
    `memory`. Such rows are quarantined in `uncounted` so that no device is double-counted or
    silently dropped.
    """

    # Streaming deduplication has no map-side partial aggregation. A salted first pass replaces it
    # and leaves at most this many rows per hot device for the second pass.
    SALTS = 32

    def __init__(
        self,
        spark: SparkSession,
        views: Topic,
        output: str,
        progress: str,
        memory: timedelta = STATE_RETENTION,
    ):
        super().__init__(spark, output, progress)
        self.views = views
        self.memory_ms = memory // timedelta(milliseconds=1)
        schema = build_struct(dt=DATE, devices=LONG)
        self.counts = Table(spark, f"{output}/counts", schema, merge=sum_by_key(["dt"]))
        self.uncounted = quarantine_table(spark, output, "entries")
        self.clock = ArrivalClock(spark, f"{output}/clock")

    def stream(self) -> DataFrame:
        """Union all entry views with the deduplicated first visits, which are marked `is_first`.

        First visits are per device and date, and only cover views within the retention window.
        """
        # Every state partition writes files in every batch, so use only one partition per core.
        session = self.spark.newSession()
        session.conf.set(
            "spark.sql.shuffle.partitions", self.spark.sparkContext.defaultParallelism
        )
        age_ms = unix_millis("arrived_at") - unix_date("dt").cast("long") * DAY_MS
        is_retained = age_ms.between(
            -self.memory_ms, DAY_MS + self.memory_ms - 1
        ).eqNullSafe(True)
        entry_views = visits.get_entry_views(
            open_stream(session, self.views, PAGE_LOG)
        ).select(
            "seq", "arrived_at", "dt", "mid", "ts", is_retained.alias("remembered")
        )
        first_visits = (
            entry_views.filter("remembered")
            .withColumn("salt", pmod(F.hash("seq"), lit(self.SALTS)))
            .withWatermark("arrived_at", f"{DAY_MS + 2 * self.memory_ms} milliseconds")
            .dropDuplicatesWithinWatermark(["dt", "mid", "salt"])
            .dropDuplicatesWithinWatermark(["dt", "mid"])
            .select(*entry_views.columns, lit(True).alias("is_first"))
        )
        return entry_views.withColumn("is_first", lit(False)).union(first_visits)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # State only advances when a batch is read, so materialize it even if a replay writes nothing.
        batch = self.cached(batch)
        clock_span = self.clock.advance(batch, batch_id)
        is_late = unix_micros("arrived_at") + 1000 * self.memory_ms < clock_span.start
        is_outside_retention = ~col("remembered")
        reason = when(is_outside_retention, "date_not_remembered").when(
            is_late, "behind_the_topic"
        )
        counted = batch.filter(col("is_first") & reason.isNull())
        rejected = batch.filter(~col("is_first") & reason.isNotNull()).drop("is_first")
        self.write(
            lambda: self.counts.append(
                counted.selectExpr("dt", "1L AS devices"), batch_id
            ),
            lambda: self.uncounted.upsert(
                to_quarantine_rows(rejected, reason), batch_id
            ),
        )

    def result(self) -> DataFrame:
        """Return the current active device count per date."""
        return self.counts.read()
