"""Streaming jobs that deduplicate page views, extract first visits and build sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lag,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)

from tillflow.functions.times import DAY_MICROS, DAY_MS, event_date
from tillflow.operators import sessions, visits
from tillflow.operators.ranking import first_per_key
from tillflow.operators.skew import HotKeys, null_safe_join, skew_join
from tillflow.schemas import (
    DATE,
    BOOLEAN,
    LONG,
    PAGE_LOG,
    STRING,
    VIEW_FIELDS,
    build_struct,
)
from tillflow.sources.tables import KeyedTable, Table
from tillflow.sources.topics import Topic, open_stream
from tillflow.streaming.job import StreamJob


class PageViewJob(StreamJob):
    """Base class for jobs that read the page view topic."""

    def __init__(self, spark: SparkSession, views: Topic, output: str, progress: str):
        super().__init__(spark, output, progress)
        self.views = views

    def stream(self) -> DataFrame:
        return open_stream(self.spark, self.views, PAGE_LOG)


class DistinctViews(PageViewJob):
    """Deduplicates page views, no matter how late the duplicates arrive.

    The output table doubles as the deduplication state. Duplicates share an event time, so a batch
    is compared only with stored views in its own date partitions and time range.
    """

    def __init__(self, spark: SparkSession, views: Topic, output: str, progress: str):
        super().__init__(spark, views, output, progress)
        schema = build_struct(**VIEW_FIELDS, dt=DATE)
        self.table = Table(
            spark, f"{output}/views", schema, partition_by="dt", sort_by="ts"
        )

    def stream(self) -> DataFrame:
        return super().stream().select(*VIEW_FIELDS, event_date("ts").alias("dt"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = self.cached(batch)
        stored_views = self.table.matching(batch, ["dt", "ts", "mid"], before=batch_id)
        new_views = null_safe_join(
            batch.distinct(), stored_views.drop("dt"), list(VIEW_FIELDS), "left_anti"
        )
        self.table.append(new_views, batch_id)

    def result(self) -> DataFrame:
        """Return the distinct views written so far."""
        return self.table.read().drop("dt")


class ExpiringFirstVisits(PageViewJob):
    """Emits each device's first visit per date on arrival, using deduplication state with a TTL.

    A date's state expires when no entry view for it has arrived for over 24 hours. This starts a
    new `generation`, identified by the arrival time of its first entry view, in which a device can
    be emitted again and is marked `readmitted`. The topic must be delivered in arrival order.
    """

    QUIET_MICROS = DAY_MICROS

    def __init__(self, spark: SparkSession, views: Topic, output: str, progress: str):
        super().__init__(spark, views, output, progress)
        visit_schema = build_struct(
            seq=LONG, dt=DATE, mid=STRING, ts=LONG, readmitted=BOOLEAN, generation=LONG
        )
        self.passed = Table(spark, f"{output}/passed", visit_schema, partition_by="dt")
        state_schema = build_struct(dt=DATE, generation=LONG, last=LONG)
        self.dates = KeyedTable(
            spark, f"{output}/dates", state_schema, keys=["dt"], prefer=[desc("last")]
        )

    def stream(self) -> DataFrame:
        arrival_micros = unix_micros("arrived_at")
        period = floor(arrival_micros / self.QUIET_MICROS).alias("period")
        entry_views = visits.get_entry_views(super().stream())
        return entry_views.select(
            "seq", "dt", "mid", "ts", arrival_micros.alias("micros"), period
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        entry_views = self.cached(batch)
        generations = self.cached(self._generations(entry_views, batch_id))
        first_visits = first_per_key(
            entry_views, ["mid", "dt", "period"], ["micros", "seq"]
        )
        hot_keys = HotKeys(entry_views, ["dt", "period"])
        first_visits = skew_join(
            first_visits, generations.drop("last"), hot_keys.keys, hot=hot_keys
        )

        # Previously emitted visits have a null arrival time here, so they sort before new ones.
        emitted = self.passed.matching(
            entry_views, ["mid", "dt"], before=batch_id
        ).drop("readmitted")
        device_window = Window.partitionBy("mid", "dt").orderBy(
            "generation", "micros", "seq"
        )
        new_visits = (
            first_visits.unionByName(emitted, allowMissingColumns=True)
            .withColumn("previous", lag("generation").over(device_window))
            .filter("micros IS NOT NULL AND NOT previous <=> generation")
            .withColumn("readmitted", col("previous").isNotNull())
        )
        self.write(
            lambda: self.passed.append(new_visits, batch_id),
            lambda: self.dates.upsert(generations, batch_id),
        )

    def result(self) -> DataFrame:
        """Return the visits emitted so far."""
        return self.passed.read().drop("generation")

    def _generations(self, entry_views: DataFrame, batch_id: int) -> DataFrame:
        """Assign a generation to each date and arrival period.

        A period is one TTL long, so state cannot expire between two arrivals in the same period.
        """
        arrival_bounds = entry_views.groupBy("dt", "period").agg(
            F.min("micros").alias("first"), F.max("micros").alias("last")
        )
        stored_state = self.dates.read(before=batch_id)
        date_window = Window.partitionBy("dt").orderBy("period")
        last_arrival = F.max("last").over(
            date_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_generation = last_arrival.isNull() | (
            col("first") - last_arrival > self.QUIET_MICROS
        )
        return (
            arrival_bounds.unionByName(stored_state, allowMissingColumns=True)
            .withColumn(
                "generation",
                coalesce("generation", when(is_new_generation, col("first"))),
            )
            .withColumn("generation", F.max("generation").over(date_window))
            .filter("period IS NOT NULL")
            .drop("first")
        )


class EarliestVisits(PageViewJob):
    """Tracks each device's earliest visit per day by event time.

    An earlier visit that arrives late replaces the stored one and is marked `corrected`.
    """

    _VISIT = dict(ts=LONG, seq=LONG, hr=STRING, channel=STRING, page_id=STRING)

    def __init__(self, spark: SparkSession, views: Topic, output: str, progress: str):
        super().__init__(spark, views, output, progress)
        schema = build_struct(dt=DATE, mid=STRING, **self._VISIT, first_seq=LONG)
        self.table = Table(
            spark, f"{output}/visits", schema, partition_by="dt", merge=self._merge
        )

    def stream(self) -> DataFrame:
        entry_views = visits.get_entry_views(super().stream())
        return entry_views.selectExpr("dt", "mid", *self._VISIT, "seq AS first_seq")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(batch, batch_id)

    def result(self) -> DataFrame:
        """Return the earliest visit seen so far for each device and day."""
        columns = ["dt", "mid", "seq", "ts", "hr", "channel", "page_id"]
        return self.table.read().selectExpr(*columns, "first_seq < seq AS corrected")

    def _merge(self, entry_views: DataFrame) -> DataFrame:
        earliest = entry_views.groupBy("mid", "dt").agg(
            F.min(struct(*self._VISIT)).alias("visit"),
            F.min("first_seq").alias("first_seq"),
        )
        return earliest.select("dt", "mid", "visit.*", "first_seq")


class IdleSessions(PageViewJob):
    """Sessionizes page views with a 30-minute inactivity timeout.

    A late view may extend a session or merge two. Sessions are partitioned by start date, and those
    longer than a day go to the null partition. The sessions that a view can affect therefore lie in
    at most four partitions, regardless of its event time.
    """

    _SESSION = dict(
        mid=STRING, start_ts=LONG, end_ts=LONG, views=LONG, reached_payment=BOOLEAN
    )

    def __init__(self, spark: SparkSession, views: Topic, output: str, progress: str):
        super().__init__(spark, views, output, progress)
        self.table = KeyedTable(
            spark,
            f"{output}/sessions",
            build_struct(**self._SESSION, dt=DATE),
            keys=["mid", "start_ts", "dt"],
            partition_by="dt",
        )

    def stream(self) -> DataFrame:
        return super().stream().select("mid", "ts", "page_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spans = self.cached(sessions.build_activity_spans(batch))
        dates = sequence(
            event_date(col("start_ts") - sessions.SESSION_TIMEOUT_MS - DAY_MS),
            event_date(col("end_ts") + sessions.SESSION_TIMEOUT_MS),
        )
        partition_date = explode(array_append(dates, lit(None).cast("date"))).alias(
            "dt"
        )
        stored_sessions = self.recall(
            self.table, spans.select("mid", partition_date), ["mid", "dt"], batch_id
        )

        merged = sessions.sessionize_by_inactivity(
            spans.unionByName(stored_sessions.drop("dt"))
        )
        is_short_session = col("end_ts") - col("start_ts") <= DAY_MS
        updates = merged.withColumn(
            "dt", when(is_short_session, event_date("start_ts"))
        )
        self.table.upsert(updates, batch_id, replacing=stored_sessions)

    def result(self) -> DataFrame:
        """Return all sessions, including those that are still open."""
        return self.table.read().drop("dt")
