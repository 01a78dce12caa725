"""Queries on the raw change data capture (CDC) events in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.cluster.scratch import new_scratch_path, write_table
from tillflow.operators import changes
from tillflow.operators.orders import with_order_time
from tillflow.plans import shared_sql as sql
from tillflow.plans.defaults import resolve_job_paths
from tillflow.reports import history, quality
from tillflow.schemas import HEADER_FIELDS, LINE_FIELDS, build_struct
from tillflow.sources.inputs import get_input_path, read_input
from tillflow.streaming.change_routing import ArrivalTimeRouting
from tillflow.streaming.change_state import (
    OrderState,
    PointInTimeOrders,
    UnpaidOrders,
    UserDimension,
)


def change_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count CDC records by table, change type and routing outcome or drop reason."""
    raw_df, config_df = (
        read_input(spark, data_dir, name) for name in ("db_changes", "route_config")
    )
    return quality.audit_routing(raw_df, config_df)


CHANGE_ROUTING_AUDIT_SQL = f"""
WITH {sql.CHANGES_CTE},
listed AS (
    SELECT table_name, list(kind) AS kinds FROM route_config WHERE removed_at IS NULL GROUP BY ALL)
SELECT table_name, change_type,
       CASE WHEN j IS NULL THEN 'malformed' WHEN op IS NULL THEN 'ignored_type'
            WHEN NOT has_data THEN 'no_data' WHEN list_has_all(kinds, ['fact', 'dim']) THEN 'both'
            WHEN list_contains(kinds, 'fact') THEN 'fact'
            WHEN list_contains(kinds, 'dim') THEN 'dim'
            ELSE 'unlisted' END AS outcome,
       count(*) AS deliveries, count(DISTINCT seq) AS records
FROM deliveries LEFT JOIN listed USING (table_name) GROUP BY ALL
"""


def order_header_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode order header inserts into typed columns and add the order date and hour."""
    return with_order_time(_inserts(spark, data_dir, "order_info", HEADER_FIELDS))


ORDER_HEADER_DECODE_SQL = f"""
WITH {sql.CHANGES_CTE}
SELECT *, {sql.parse_date("create_time")} AS create_date,
       strftime({sql.parse_timestamp("create_time")}, '%H') AS create_hour
FROM (SELECT seq, {sql.HEADER_PROJECTION} FROM changes WHERE table_name = 'order_info' AND op = 'I')
"""


def order_line_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode order line inserts into typed columns."""
    return _inserts(spark, data_dir, "order_detail", LINE_FIELDS)


ORDER_LINE_DECODE_SQL = f"""
WITH {sql.CHANGES_CTE}
SELECT seq, {sql.LINE_PROJECTION} FROM changes WHERE table_name = 'order_detail' AND op = 'I'
"""


def _inserts(spark: SparkSession, data_dir: str, table: str, fields: dict) -> DataFrame:
    raw_df = read_input(spark, data_dir, "db_changes")
    inserts_df = changes.decode_changes(raw_df, [table], build_struct(**fields)).filter(
        "op = 'I'"
    )
    return changes.deduplicate_changes(inserts_df).select("seq", *fields)


def user_dim_upsert(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Upsert streamed user changes into the user dimension table and return it."""
    input_paths = get_input_path(data_dir, "db_changes"), get_input_path(
        data_dir, "user_info"
    )
    return (
        UserDimension(spark, *input_paths, *resolve_job_paths(spark, workspace))
        .catch_up()
        .result()
    )


_USER_STATES = f"""{sql.CHANGES_CTE},
user_states AS (
    SELECT id, {sql.member("data", "gender")} AS gender,
           {sql.member("data", "birthday")} AS birthday,
           {sql.member("data", "create_time")} AS create_time, seq, op = 'D' AS deleted
    FROM changes WHERE table_name = 'user_info' AND id IS NOT NULL
    UNION ALL SELECT id, gender, birthday, create_time, NULL, false FROM user_info)
"""

USER_DIM_UPSERT_SQL = f"""
WITH {_USER_STATES}
SELECT id, gender, birthday, create_time, seq AS last_seq, deleted FROM user_states
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC NULLS LAST) = 1
"""


def user_dim_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each user's gender and birthday."""
    output = output or new_scratch_path(spark, "user-history")
    raw_df, users_df = (
        read_input(spark, data_dir, name) for name in ("db_changes", "user_info")
    )
    return write_table(history.build_user_history(raw_df, users_df), output)


USER_DIM_HISTORY_SQL = f"""
WITH {_USER_STATES},
opening AS (
    SELECT * FROM user_states WINDOW w AS (PARTITION BY id ORDER BY seq NULLS FIRST)
    QUALIFY gender IS DISTINCT FROM lag(gender) OVER w
         OR birthday IS DISTINCT FROM lag(birthday) OVER w
         OR deleted IS DISTINCT FROM lag(deleted) OVER w)
SELECT id, CAST(row_number() OVER w AS INT) AS version, gender, birthday, deleted,
       seq AS from_seq, lead(seq) OVER w AS to_seq
FROM opening WINDOW w AS (PARTITION BY id ORDER BY seq NULLS FIRST)
"""


def stream_dim_refresh(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Stream CDC events and enrich new orders with a point-in-time join to the user dimension."""
    input_paths = get_input_path(data_dir, "db_changes"), get_input_path(
        data_dir, "user_info"
    )
    job = PointInTimeOrders(spark, *input_paths, *resolve_job_paths(spark, workspace))
    return job.catch_up().result()


STREAM_DIM_REFRESH_SQL = f"""
WITH {_USER_STATES},
inserted AS (
    SELECT seq, id, {sql.integer_member("data", "user_id")} AS user_id,
           {sql.parse_date(sql.member("data", "create_time"))} AS dt
    FROM changes WHERE table_name = 'order_info' AND op = 'I')
SELECT o.seq, o.id AS order_id, user_id, u.seq AS user_seq, gender AS user_gender,
       {sql.age("birthday", "dt")} AS user_age
FROM inserted o LEFT JOIN user_states u ON u.id = o.user_id AND (u.seq IS NULL OR u.seq < o.seq)
QUALIFY row_number() OVER (PARTITION BY o.seq ORDER BY u.seq DESC NULLS LAST) = 1
"""


def order_state_merge(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Merge streamed CDC events into the current order and line state, and return the orders."""
    job = OrderState(
        spark,
        get_input_path(data_dir, "db_changes"),
        *resolve_job_paths(spark, workspace),
    )
    header_cols = [
        "id",
        "user_id",
        "province_id",
        "order_status",
        "total_amount",
        "operate_time",
    ]
    return (
        job.catch_up().result().select(*header_cols, "last_seq", "line_count", "units")
    )


ORDER_STATE_MERGE_SQL = f"""
WITH {sql.CHANGES_CTE},
remaining AS (
    SELECT * FROM changes WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY seq DESC) = 1 AND op != 'D'),
h AS (SELECT seq, {sql.HEADER_PROJECTION} FROM remaining WHERE table_name = 'order_info'),
l AS (SELECT {sql.LINE_PROJECTION} FROM remaining WHERE table_name = 'order_detail')
SELECT h.id, user_id, province_id, order_status, total_amount, operate_time, seq AS last_seq,
       count(l.id) AS line_count, CAST(coalesce(sum(sku_num), 0) AS BIGINT) AS units
FROM h LEFT JOIN l ON l.order_id = h.id GROUP BY ALL
"""


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and durations of order status transitions."""
    return history.compute_status_transitions(read_input(spark, data_dir, "db_changes"))


ORDER_STATUS_TRANSITIONS_SQL = f"""
WITH {sql.CHANGES_CTE},
stays AS (
    SELECT id, seq, ts, {sql.member("data", "order_status")} AS status FROM changes
    WHERE table_name = 'order_info' AND op != 'D' AND id IS NOT NULL AND status IS NOT NULL
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY id ORDER BY seq)),
moves AS (
    SELECT status AS from_status, lead(status) OVER w AS to_status, lead(ts) OVER w - ts AS seconds
    FROM stays WINDOW w AS (PARTITION BY id ORDER BY seq))
SELECT from_status, to_status, count(*) AS transitions, avg(seconds) AS mean_seconds,
       max(seconds) AS max_seconds
FROM moves WHERE to_status IS NOT NULL GROUP BY ALL
"""


def change_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source table's fields, their JSON types and when they were first seen."""
    return quality.detect_schema_drift(read_input(spark, data_dir, "db_changes"))


CHANGE_SCHEMA_DRIFT_SQL = f"""
WITH {sql.CHANGES_CTE},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY table_name) AS all_changes
    FROM changes WHERE table_name IS NOT NULL)
SELECT table_name, m.key AS field,
       CASE WHEN m.type = 'VARCHAR' THEN 'string'
            WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(m.type) END AS json_type,
       count(*) AS changes, count(*) / max(all_changes) AS share,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM counted c, LATERAL json_each(c.data) m GROUP BY ALL
"""


def stream_config_reload(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Stream CDC events, routing each with the config in effect at its arrival time."""
    input_paths = get_input_path(data_dir, "db_changes"), get_input_path(
        data_dir, "route_config"
    )
    job = ArrivalTimeRouting(
        spark, *input_paths, *resolve_job_paths(spark, workspace)
    ).catch_up()
    return job.routed.read().select("seq", "kind", "table_name", "op", "row_id")


STREAM_CONFIG_RELOAD_SQL = f"""
WITH {sql.CHANGES_CTE}
SELECT DISTINCT seq, kind, table_name, op, row_id FROM changes JOIN route_config USING (table_name)
WHERE kind IN ('fact', 'dim') AND added_at <= arrived_at
  AND (removed_at IS NULL OR removed_at > arrived_at)
"""


def stream_unpaid_orders(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Stream CDC events and return the orders that were still unpaid when they expired."""
    job = UnpaidOrders(
        spark,
        get_input_path(data_dir, "db_changes"),
        *resolve_job_paths(spark, workspace),
    )
    return job.catch_up().result()


STREAM_UNPAID_ORDERS_SQL = f"""
WITH {sql.CHANGES_CTE},
h AS (SELECT seq, op, {sql.HEADER_PROJECTION} FROM changes WHERE table_name = 'order_info'),
inserted AS (
    SELECT * FROM h WHERE op = 'I' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1),
paid AS (
    SELECT id, min(operate_time) AS paid_time FROM h
    WHERE order_status = 'paid' AND {sql.parse_timestamp("operate_time")} IS NOT NULL GROUP BY id)
SELECT id AS order_id, user_id, expire_time, paid_time FROM inserted LEFT JOIN paid USING (id)
WHERE epoch_us({sql.parse_timestamp("expire_time")}) < (SELECT max(epoch_us(arrived_at)) FROM db_changes)
  AND (paid_time IS NULL OR paid_time > expire_time)
"""
