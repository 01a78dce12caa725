"""Streaming jobs that maintain exact real-time traffic and error metrics.

Late records are counted in their event hour. A record whose timestamp is out of range for a job's
output columns goes to that job's quarantine table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    octet_length,
    try_subtract,
    unix_millis,
)

from tillflow.functions.columns import union_all
from tillflow.functions.labels import ITEM_PAGE
from tillflow.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    event_date,
    event_hour,
    time_bucket_start,
)
from tillflow.operators.enrich import look_up
from tillflow.operators.logs import parse_logs
from tillflow.operators.ranking import get_top_n_per_key
from tillflow.schemas import (
    DOUBLE,
    BOOLEAN,
    INT,
    LONG,
    POSITION_FIELDS,
    RAW_TOPIC,
    SKU_INFO,
    STRING,
    build_struct,
)
from tillflow.sources.tables import KeyedTable, Table, sum_by_key
from tillflow.sources.topics import Topic, open_stream
from tillflow.streaming.job import StreamJob, quarantine_table, to_quarantine_rows
from tillflow.streaming.views import PageViewJob


def _assign_time_buckets(df: DataFrame, bucket_col: str, bucket_ms: int) -> DataFrame:
    """Drop rows without a timestamp and add each row's time bucket start as `bucket_col`."""
    return df.filter("ts IS NOT NULL").withColumn(
        bucket_col, time_bucket_start("ts", bucket_ms)
    )


def _has_event_date() -> Column:
    return event_date("ts").isNotNull()


def _quarantine_out_of_range(records: DataFrame) -> DataFrame:
    return to_quarantine_rows(records, lit("remote_time"))


def _merge_counters(
    table: KeyedTable, increments: Sequence[DataFrame], batch_id: int
) -> DataFrame:
    """Return the stored counters plus `increments`. The first must contain every affected key."""
    stored = table.matching(increments[0], table.keys, before=batch_id)
    combined = union_all(increments)
    counters = [name for name in combined.columns if name not in table.keys]
    return sum_by_key(table.keys)(
        combined.union(stored.select(*combined.columns))
    ).fillna(0, counters)


def _with_date_and_hour(df: DataFrame) -> DataFrame:
    time_cols = [
        event_date("hour_start").alias("dt"),
        event_hour("hour_start").alias("hr"),
    ]
    return df.select(*time_cols, "*").drop("hour_start")


class TrafficWindows(PageViewJob):
    """Counts views, visitors and visits per channel in one-hour windows sliding every 15 minutes.

    Unique visitor counts are exact: a device is counted only the first time it appears in a window.
    """

    SLIDE_MS = 15 * MINUTE_MS
    _WINDOW = dict(window_start=LONG, channel=STRING)

    def __init__(self, spark: SparkSession, views: Topic, output: str, progress: str):
        super().__init__(spark, views, output, progress)
        self.visitors = Table(
            spark,
            f"{output}/visitors",
            build_struct(**self._WINDOW, mid=STRING),
            sort_by="window_start",
        )
        self.windows = KeyedTable(
            spark,
            f"{output}/windows",
            build_struct(**self._WINDOW, pv=LONG, uv=LONG, entries=LONG),
            keys=list(self._WINDOW),
            sort_by="window_start",
        )
        self.quarantine = quarantine_table(spark, output, "views")

    def stream(self) -> DataFrame:
        return _assign_time_buckets(super().stream(), "slot", self.SLIDE_MS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        visitor_keys = self.visitors.schema.names
        is_in_range = try_subtract("slot", lit(HOUR_MS)).isNotNull()
        counts = count("*").alias("pv"), count_if(isnull("last_page_id")).alias(
            "entries"
        )
        bucket_counts = (
            batch.filter(is_in_range).groupBy("slot", "channel", "mid").agg(*counts)
        )
        starts = array(
            *(col("slot") - offset for offset in range(0, HOUR_MS, self.SLIDE_MS))
        )
        windowed = self.cached(bucket_counts).withColumn(
            "window_start", explode(starts)
        )

        devices = windowed.filter("mid IS NOT NULL").select(*visitor_keys).distinct()
        new_visitors = self.cached(
            self.visitors.unseen(devices, visitor_keys, before=batch_id)
        )
        increments = [
            windowed.select(*self._WINDOW, "pv", "entries"),
            new_visitors.selectExpr(*self._WINDOW, "1L AS uv"),
        ]
        self.write(
            lambda: self.windows.upsert(
                _merge_counters(self.windows, increments, batch_id), batch_id
            ),
            lambda: self.visitors.append(new_visitors, batch_id),
            lambda: self.quarantine.upsert(
                _quarantine_out_of_range(batch.filter(~is_in_range)), batch_id
            ),
        )

    def result(self) -> DataFrame:
        """Return the current metrics for each window."""
        return self.windows.read()


class HotItems(PageViewJob):
    """Ranks the most viewed items per hour. Only the hours present in a batch are re-ranked."""

    def __init__(
        self,
        spark: SparkSession,
        views: Topic,
        skus_path: str,
        output: str,
        progress: str,
        top_n: int = 7,
    ):
        super().__init__(spark, views, output, progress)
        self.skus_path = skus_path
        self.top = top_n
        self._per_item = sum_by_key(["hour_start", "page_item"])
        self.counts = Table(
            spark,
            f"{output}/counts",
            build_struct(hour_start=LONG, page_item=STRING, views=LONG),
            sort_by="hour_start",
            merge=self._per_item,
        )
        self.ranking = KeyedTable(
            spark,
            f"{output}/ranking",
            build_struct(
                hour_start=LONG, rank=INT, page_item=STRING, spu_name=STRING, views=LONG
            ),
            keys=["hour_start", "rank"],
            sort_by="hour_start",
        )
        self.quarantine = quarantine_table(spark, output, "views")

    def stream(self) -> DataFrame:
        views = _assign_time_buckets(super().stream(), "hour_start", HOUR_MS)
        return views.filter(col("page_id") == ITEM_PAGE).filter("page_item IS NOT NULL")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        valid_views = batch.filter(_has_event_date()).selectExpr(
            "hour_start", "page_item", "1L AS views"
        )
        increments = self.cached(self._per_item(valid_views))
        stored_counts = self.counts.matching(
            increments, ["hour_start"], before=batch_id
        )
        totals = self._per_item(increments.unionByName(stored_counts))
        ranked = get_top_n_per_key(
            totals, ["hour_start"], [desc("views"), "page_item"], self.top
        )
        item_names = (
            self.spark.read.schema(SKU_INFO)
            .parquet(self.skus_path)
            .select("id", "spu_name")
        )
        self.write(
            lambda: self.ranking.upsert(
                look_up(ranked, "page_item", item_names, increments), batch_id
            ),
            lambda: self.counts.append(increments, batch_id),
            lambda: self.quarantine.upsert(
                _quarantine_out_of_range(batch.filter(~_has_event_date())), batch_id
            ),
        )

    def result(self) -> DataFrame:
        """Return the current ranking."""
        return _with_date_and_hour(self.ranking.read())


class ErrorRates(StreamJob):
    """Computes the hourly error rate per app version from the raw logs, and flags spikes."""

    ALERT = "errors >= 3 AND errors * 10 > logs"
    _GROUP = dict(hour_start=LONG, version_code=STRING)

    def __init__(
        self, spark: SparkSession, raw_logs: Topic, output: str, progress: str
    ):
        super().__init__(spark, output, progress)
        self.raw_logs = raw_logs
        self.devices = Table(
            spark,
            f"{output}/devices",
            build_struct(**self._GROUP, mid=STRING),
            sort_by="hour_start",
        )
        metrics = dict(
            logs=LONG, errors=LONG, devices_hit=LONG, error_rate=DOUBLE, alert=BOOLEAN
        )
        self.rates = KeyedTable(
            spark,
            f"{output}/rates",
            build_struct(**self._GROUP, **metrics),
            keys=list(self._GROUP),
            sort_by="hour_start",
        )
        self.quarantine = quarantine_table(spark, output, "logs")

    def stream(self) -> DataFrame:
        return open_stream(self.spark, self.raw_logs, RAW_TOPIC)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        device_keys = self.devices.schema.names
        logs = _assign_time_buckets(
            parse_logs(batch, sections=()), "hour_start", HOUR_MS
        )
        logs = self.cached(logs.select(*POSITION_FIELDS, "ts", "err", *device_keys))
        counts = logs.filter(_has_event_date()).selectExpr(
            "hour_start",
            "version_code",
            "IF(err IS NULL, NULL, mid) AS mid",
            "1L AS logs",
            "IF(err IS NULL, 0L, 1L) AS errors",
        )
        counts = self.cached(sum_by_key(device_keys)(counts))
        new_error_devices = self.devices.unseen(
            counts.filter("mid IS NOT NULL"), device_keys, before=batch_id
        )

        increments = [
            counts.drop("mid"),
            new_error_devices.selectExpr(*self._GROUP, "1L AS devices_hit"),
        ]
        rates = _merge_counters(self.rates, increments, batch_id).selectExpr(
            "*", "errors / logs AS error_rate", f"{self.ALERT} AS alert"
        )
        self.write(
            lambda: self.rates.upsert(rates, batch_id),
            lambda: self.devices.append(new_error_devices, batch_id),
            lambda: self.quarantine.upsert(
                _quarantine_out_of_range(logs.filter(~_has_event_date())), batch_id
            ),
        )

    def result(self) -> DataFrame:
        """Return the current hourly error rates."""
        return _with_date_and_hour(self.rates.read())


class TopicThroughput(StreamJob):
    """Counts the records and bytes received per hour by each partition of a raw topic.

    Each batch appends its partial aggregates without reading the table, so it needs neither state
    nor a watermark.
    """

    _HOUR = dict(window_start=LONG, partition_id=LONG)

    def __init__(
        self, spark: SparkSession, raw_topic: Topic, output: str, progress: str
    ):
        super().__init__(spark, output, progress)
        self.raw = raw_topic
        schema = build_struct(
            **self._HOUR, records=LONG, payload_bytes=LONG, last_seq=LONG
        )
        self.hours = Table(spark, f"{output}/hours", schema, merge=self._merge)

    def stream(self) -> DataFrame:
        return open_stream(self.spark, self.raw, RAW_TOPIC).select(
            time_bucket_start(unix_millis("arrived_at"), HOUR_MS).alias("window_start"),
            "partition_id",
            lit(1).alias("records"),
            coalesce(octet_length("payload"), lit(0)).alias("payload_bytes"),
            col("seq").alias("last_seq"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.hours.append(batch, batch_id)

    def result(self) -> DataFrame:
        """Return the current hourly throughput metrics."""
        return self.hours.read()

    def _merge(self, metrics: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("records", "payload_bytes"))
        return metrics.groupBy(*self._HOUR).agg(
            *sums, F.max("last_seq").alias("last_seq")
        )
