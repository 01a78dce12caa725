"""Sessionize each device's page views by visit entry or by inactivity timeout."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    try_subtract,
    when,
)

from tillflow.functions.labels import FUNNEL_STEP_LABELS, PAYMENT_PAGE, funnel_stage
from tillflow.functions.times import MINUTE_MS, event_date
from tillflow.operators.timeline import RunningAggregate, Timeline
from tillflow.operators.visits import HAS_DEVICE_AND_TIME

SESSION_TIMEOUT_MS = 30 * MINUTE_MS


class VisitSessions:
    """Sessions that begin at a device's first view and at every view without a previous page.

    If `since` is set, only sessions starting at or after that timestamp are built. A device's
    earlier views collapse into one placeholder row, which starts any session still in progress.
    """

    def __init__(self, views: DataFrame, since: int | None = None):
        valid_views = views.filter(HAS_DEVICE_AND_TIME)
        self._views = (
            valid_views if since is None else valid_views.filter(col("ts") >= since)
        )
        self._timeline = Timeline(self._views, ["mid"], ["ts", "seq"])
        if since is not None:
            known_devices = (
                valid_views.filter(col("ts") < since).select("mid").distinct()
            )
            placeholders = known_devices.withColumn("ts", lit(since - 1).cast("long"))
            self._views = self._views.unionByName(
                placeholders, allowMissingColumns=True
            )

    def views(self, **aggregates: RunningAggregate) -> DataFrame:
        """Return every view with its `session_no` and the given per-session running aggregates."""
        is_entry = col("last_page_id").isNull()
        scanned = self._timeline.scan(self._views, is_entry, **aggregates)
        return scanned.withColumnRenamed("run_no", "session_no")

    def summaries(self) -> DataFrame:
        """Return one row per session, taking the date, channel and `is_new` from its first view."""
        sessions = self.views().groupBy("mid", "session_no")
        return sessions.agg(
            F.min(struct("ts", "seq", "page_id", "channel", "is_new")).alias("head"),
            F.max(struct("ts", "seq", "page_id")).alias("tail"),
            count("*").alias("views"),
            F.sum(coalesce("during_time", lit(0))).alias("duration_ms"),
        ).select(
            "mid",
            "session_no",
            event_date("head.ts").alias("dt"),
            col("head.ts").alias("start_ts"),
            col("tail.ts").alias("end_ts"),
            col("head.page_id").alias("entry_page"),
            col("tail.page_id").alias("exit_page"),
            "head.channel",
            "views",
            "duration_ms",
            "head.is_new",
        )

    def funnel_depths(self) -> DataFrame:
        """Return each session's date and `depth`, the number of funnel stages completed in order.

        A long session may span several chunks. Within each chunk, `from_k` is the lowest stage
        from which the chunk's views progress to stage k. The chunks are then merged in order.
        """
        stages = range(1, len(FUNNEL_STEP_LABELS) + 1)
        chunk_keys = [*self._timeline.piece_keys, "session_no"]
        preceding_window = Window.partitionBy(*chunk_keys).orderBy("ts", "seq")
        preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)

        steps = self.views().withColumn("stage", funnel_stage("page_id"))
        for k in stages:
            start_stage = lit(k)
            if k > 1:
                start_stage = least(
                    start_stage, F.min(f"from_{k - 1}").over(preceding_window)
                )
            steps = steps.withColumn(f"from_{k}", when(col("stage") == k, start_stage))

        start_stages = array(*(F.min(f"from_{k}") for k in stages))
        chunks = steps.groupBy(*chunk_keys).agg(
            F.min("ts").alias("ts"), start_stages.alias("origins")
        )
        sorted_chunks = sort_array(collect_list(struct(*chunk_keys, "origins")))

        def update_depth(depth, chunk):
            return greatest(
                depth, *(when(chunk.origins[k - 1] <= depth + 1, k) for k in stages)
            )

        return chunks.groupBy("mid", "session_no").agg(
            event_date(F.min("ts")).alias("dt"),
            aggregate(sorted_chunks, lit(0), update_depth).alias("depth"),
        )


def build_activity_spans(views: DataFrame) -> DataFrame:
    """Aggregate views into one span per device and half hour; no session can time out within one."""
    half_hour = floor(col("ts") / SESSION_TIMEOUT_MS).alias("half_hour")
    spans = views.filter(HAS_DEVICE_AND_TIME).groupBy("mid", half_hour)
    return spans.agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        count("*").alias("views"),
        bool_or(col("page_id").eqNullSafe(PAYMENT_PAGE)).alias("reached_payment"),
    ).drop("half_hour")


def sessionize_by_inactivity(spans: DataFrame) -> DataFrame:
    """Merge each device's spans, or existing sessions, that are at most 30 minutes apart.

    The window is safe from skew because even a hot device has at most 48 spans per day.
    """
    device_window = Window.partitionBy("mid").orderBy("start_ts", "end_ts")
    last_active_ts = F.max("end_ts").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(
        try_subtract("start_ts", last_active_ts) > SESSION_TIMEOUT_MS, lit(True)
    )
    return (
        spans.withColumn("opens", is_new_session.cast("int"))
        .withColumn("session_no", F.sum("opens").over(device_window))
        .groupBy("mid", "session_no")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("views").alias("views"),
            bool_or("reached_payment").alias("reached_payment"),
        )
        .drop("session_no")
    )
