"""Row history reports built from the CDC log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, struct

from tillflow.cluster.scratch import materialize
from tillflow.operators.changes import deduplicate_changes, decode_changes
from tillflow.operators.timeline import Timeline, last_non_null, running_sum
from tillflow.schemas import LONG, STRING, build_struct


def build_user_history(raw_changes: DataFrame, users: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions of user gender and birthday, valid from `from_seq` up to `to_seq`.

    A user's snapshot row is the first version and has a null `from_seq`. A change creates a new
    version only if it alters gender, birthday or the deleted flag.
    """
    schema = build_struct(id=LONG, gender=STRING, birthday=STRING)
    user_changes = deduplicate_changes(
        decode_changes(raw_changes, ["user_info"], schema)
    )
    user_changes = user_changes.filter("id IS NOT NULL").selectExpr(
        "id", "seq", "struct(gender, birthday, op = 'D' AS deleted) AS state"
    )
    snapshot = users.selectExpr(
        "id", "struct(gender, birthday, false AS deleted) AS state"
    )
    states = materialize(user_changes).unionByName(snapshot, allowMissingColumns=True)

    timeline = Timeline(states, ["id"], ["seq"])
    state_changes = _filter_changed_rows(timeline, states, "state")
    versions = materialize(timeline.scan(state_changes, version=running_sum(lit(1))))
    next_versions = versions.selectExpr("id", "version - 1 AS version", "seq AS to_seq")
    return versions.join(next_versions, ["id", "version"], "left").selectExpr(
        "id", "CAST(version AS int)", "state.*", "seq AS from_seq", "to_seq"
    )


def compute_status_transitions(raw_changes: DataFrame) -> DataFrame:
    """Return the count and the mean and max duration in seconds of each order status transition."""
    orders = decode_changes(
        raw_changes, ["order_info"], build_struct(id=LONG, order_status=STRING)
    )
    valid_changes = orders.filter(
        "op != 'D' AND id IS NOT NULL AND order_status IS NOT NULL"
    )
    statuses = materialize(
        deduplicate_changes(valid_changes).select("id", "seq", "ts", "order_status")
    )

    timeline = Timeline(statuses, ["id"], ["seq"])
    status_changes = _filter_changed_rows(timeline, statuses, "order_status")
    transitions = timeline.scan(
        status_changes, origin=last_non_null(struct("order_status", "ts")).before()
    )
    return (
        transitions.filter("origin IS NOT NULL")
        .selectExpr(
            "origin.order_status AS from_status",
            "order_status AS to_status",
            "try_subtract(ts, origin.ts) AS seconds",
        )
        .groupBy("from_status", "to_status")
        .agg(
            count("*").alias("transitions"),
            avg("seconds").alias("mean_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def _filter_changed_rows(timeline: Timeline, df: DataFrame, column: str) -> DataFrame:
    with_previous = timeline.scan(df, previous=last_non_null(column).before())
    return with_previous.filter(~col(column).eqNullSafe(col("previous"))).select(
        *df.columns
    )
