"""Queries built on the core jobs: corrections, replay, erasure, publishing, carts and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, from_json, lit, map_values, size

from tillflow.cluster.threads import run_concurrently
from tillflow.functions.columns import union_all
from tillflow.plans import sales, traffic
from tillflow.plans import shared_sql as sql
from tillflow.plans.defaults import RAW_PERIODS, resolve_job_paths
from tillflow.plans.derived import (
    read_change_routing_output,
    read_log_split_output,
    get_snapshot_dimensions,
)
from tillflow.plans.warehouse import CHANGE_ROUTING_JOB_SQL, LOG_SPLIT_JOB_SQL
from tillflow.reports.gaps import detect_change_gaps
from tillflow.reports.periods import Periods
from tillflow.schemas import ACTION_LOG, DISPLAY_LOG, START_LOG, VIEW_FIELDS
from tillflow.serving.reports import StoredReports
from tillflow.sources.inputs import get_input_path, read_input
from tillflow.sources.messages import MessageFiles
from tillflow.sources.upkeep import anonymize_users
from tillflow.streaming.change_routing import ChangeRouting
from tillflow.streaming.change_state import get_deleted_user_ids
from tillflow.streaming.daily_active import DailyActive
from tillflow.streaming.log_split import LogSplit
from tillflow.streaming.order_wide import OrderWide
from tillflow.streaming.warehouse import (
    CartChain,
    CurrentOrdersChain,
    Warehouse,
    WarehouseInputs,
)


def order_wide_current(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Build the wide order table with all updates, deletes and back-office corrections applied."""
    topic_paths = [
        get_input_path(data_dir, name) for name in ("db_changes", "order_corrections")
    ]
    inputs = (
        topic_paths,
        get_input_path(data_dir, "route_config"),
        get_snapshot_dimensions(data_dir),
    )
    pipeline = CurrentOrdersChain(spark, *inputs, *resolve_job_paths(spark, workspace))
    return pipeline.catch_up().orders.result()


def _latest_changes_sql(table: str, projection: str) -> str:
    return f"""
    SELECT * EXCLUDE (op, source) FROM (
        SELECT seq, op, source, TIMESTAMP '2025-01-01' AS arrived_at, {projection} FROM all_facts
        WHERE upper(table_name) = '{table}' AND {sql.integer_member("data", "id")} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY source DESC, seq DESC) = 1)
    WHERE op != 'D'"""


ORDER_WIDE_CURRENT_SQL = f"""
WITH {sql.CURRENT_DIMENSIONS_CTE},
all_facts AS (
    SELECT 0 AS source, * FROM facts UNION ALL
    (WITH db_changes AS (FROM order_corrections), {sql.ROUTED_CHANGES_CTE} SELECT 1, * FROM facts)),
last_headers AS ({_latest_changes_sql("ORDER_INFO", sql.HEADER_PROJECTION)}),
last_lines AS ({_latest_changes_sql("ORDER_DETAIL", sql.LINE_PROJECTION)}),
{sql.order_wide("last_headers", "last_lines", "users", "provinces")}
SELECT *, IF(order_status IN ('cancelled', 'refunded'), 0, split_total_amount) AS spend_amount
FROM wide
"""


def quarantine_replay(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Split and route the raw topics, replay repaired records, and return both jobs' output."""
    warehouse = Warehouse(
        spark, WarehouseInputs.in_folder(data_dir), *resolve_job_paths(spark, workspace)
    )
    repairs_df = read_input(spark, data_dir, "quarantine_repairs")
    split_job, routing_job = run_concurrently(
        spark,
        lambda: warehouse.log_split.catch_up().repair(
            repairs_df.filter("topic = 'app_log'")
        ),
        lambda: warehouse.routing.catch_up().repair(
            repairs_df.filter("topic = 'db_changes'")
        ),
    )
    rejected_df = routing_job.quarantine.read().selectExpr(
        "seq", "'reject' AS destination"
    )
    outputs = {
        "app_log": (split_job, read_log_split_output(split_job)),
        "db_changes": (
            routing_job,
            union_all([read_change_routing_output(routing_job), rejected_df]),
        ),
    }
    combined_df = union_all(
        df.join(job.accepted.read(), "seq", "left").withColumn("topic", lit(topic))
        for topic, (job, df) in outputs.items()
    )
    value_cols = ["mid", "ts", "label", "op", "row_id", "data", "repair_seq"]
    return combined_df.fillna({"position": 0}).select(
        "topic", "seq", "destination", "position", *value_cols
    )


_REFUSED_LOGS = (
    f"WITH {sql.LOGS_CTE} SELECT seq FROM logs WHERE NOT has_err AND NOT has_common"
)
_REFUSED_CHANGES = f"""
WITH {sql.ROUTED_CHANGES_CTE}
SELECT seq FROM deliveries WHERE j IS NULL
UNION SELECT seq FROM routed WHERE kind = 'dim' AND row_id IS NULL
"""


def _repaired(topic: str, rejected_sql: str) -> str:
    return f"""
{topic}_offers AS (FROM quarantine_repairs WHERE topic = '{topic}'),
{topic}_repairs AS (
    SELECT record_seq AS seq, seq AS repair_seq, payload FROM {topic}_offers
    WHERE record_seq IN ({rejected_sql})
      AND {topic}_offers.seq NOT IN (WITH {topic} AS (FROM {topic}_offers) FROM ({rejected_sql}))
    QUALIFY row_number() OVER (PARTITION BY record_seq ORDER BY repair_seq) = 1),
{topic}_repaired AS (
    SELECT seq, arrived_at, coalesce(r.payload, t.payload) AS payload
    FROM {topic} t LEFT JOIN {topic}_repairs r USING (seq))"""


QUARANTINE_REPLAY_SQL = f"""
WITH {_repaired("app_log", _REFUSED_LOGS)}, {_repaired("db_changes", _REFUSED_CHANGES)}
SELECT 'app_log' AS topic, seq, destination, position, mid, ts, label, NULL AS op, NULL AS row_id,
       NULL AS data, repair_seq
FROM (WITH app_log AS (FROM app_log_repaired) FROM ({LOG_SPLIT_JOB_SQL}))
LEFT JOIN app_log_repairs USING (seq)
UNION ALL
SELECT 'db_changes', seq, destination, 0, NULL, NULL, NULL, op, row_id, data, repair_seq
FROM (WITH db_changes AS (FROM db_changes_repaired)
      FROM ({CHANGE_ROUTING_JOB_SQL})
      UNION ALL BY NAME SELECT seq, 'reject' AS destination FROM ({_REFUSED_CHANGES}))
LEFT JOIN db_changes_repairs USING (seq)
"""


def warehouse_dashboard_reports(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    periods: Periods = RAW_PERIODS,
) -> DataFrame:
    """Split and route the raw topics, then return the metrics of all fifteen dashboard reports."""
    output_dir, checkpoint_dir = resolve_job_paths(spark, workspace)
    inputs = WarehouseInputs.in_folder(data_dir)
    warehouse = Warehouse(spark, inputs, output_dir, checkpoint_dir)
    run_concurrently(spark, warehouse.routing.catch_up, warehouse.log_split.catch_up)
    snapshot_paths = (
        inputs.users,
        inputs.provinces,
        get_input_path(data_dir, "sku_info"),
    )
    return StoredReports(spark, output_dir, *snapshot_paths).all_figures(periods)


def _current(table: str, columns: str) -> str:
    projection = ", ".join(
        f"{sql.member('data', name)} AS {name}" for name in columns.split(", ")
    )
    return f"""
current_{table} AS (
    FROM (SELECT id, seq, {projection} FROM dimension_rows
          WHERE upper(table_name) = upper('{table}') AND id IS NOT NULL
          UNION ALL SELECT id, NULL, {columns} FROM {table})
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC NULLS LAST) = 1)"""


def _report_metrics_sql(report: str, place: str, name: str, measures: str) -> str:
    module = traffic if hasattr(traffic, report) else sales
    report_sql = getattr(module, f"{report.upper()}_SQL").replace(
        "2025-03-07", "2025-03-14"
    )
    return f"""
SELECT '{report}' AS report, days, CAST({place} AS INT) AS place, CAST({name} AS VARCHAR) AS name,
       {"r.target" if report == "page_paths" else "NULL"} AS target,
       unnest({measures.split(", ")}) AS measure, unnest(CAST([{measures}] AS DOUBLE[])) AS value
FROM ({report_sql}) r"""


_REPORT_SHAPES = [
    ("pv_trend", "NULL", "dt", "pv"),
    ("uv_trend", "NULL", "dt", "uv"),
    ("visit_totals", "NULL", "NULL", "pv_count, uv_count, new_count"),
    (
        "new_vs_returning",
        "NULL",
        "visitor_type",
        "views, visitors, bounce_pct, mean_duration_ms, mean_pages",
    ),
    ("channel_pv", "NULL", "channel", "pv, share_pct"),
    ("channel_bounce", "NULL", "channel", "sessions, bounces, bounce_pct"),
    ("page_paths", "step", "source", "value"),
    ("conversion_funnel", "stage", "name", "value"),
    ("paying_share", "NULL", "name", "value"),
    (
        "user_totals",
        "NULL",
        "NULL",
        "user_total, order_user_total, new_user_count, new_order_user_count, pct",
    ),
    ("order_totals", "NULL", "NULL", "order_count, order_amount, order_user"),
    ("top_products", "rank", "spu_name", "amount"),
    ("top_brands", "rank", "brand", "amount"),
    ("category_share", "rank", "name", "value"),
    ("orders_by_area", "NULL", "name", "value"),
]

WAREHOUSE_DASHBOARD_REPORTS_SQL = f"""
WITH {sql.LOGS_CTE}, {sql.ROUTED_CHANGES_CTE}, {sql.INSERTED_ORDERS_CTE},
     {_current("user_info", "create_time")},
     {_current("sku_info", "spu_name, brand, category")}, {_current("base_province", "name")}
FROM (WITH page_log AS (FROM page_logs), order_info AS (FROM new_headers),
           order_detail AS (FROM new_lines), user_info AS (FROM current_user_info),
           sku_info AS (FROM current_sku_info), base_province AS (FROM current_base_province)
      {" UNION ALL ".join(_report_metrics_sql(*spec) for spec in _REPORT_SHAPES)})
"""


def raw_topics_to_messages(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Publish the split logs and the routed facts as JSON messages, and read their topics back."""
    output_dir, checkpoint_dir = resolve_job_paths(spark, workspace)
    inputs = WarehouseInputs.in_folder(data_dir)
    log_sink, fact_sink = (
        MessageFiles(spark, f"{output_dir}/messages/{name}")
        for name in ("logs", "facts")
    )
    split_job = LogSplit(
        spark, inputs.raw_logs, output_dir, f"{checkpoint_dir}/log_split", log_sink
    )
    routing_job = ChangeRouting(
        spark,
        inputs.raw_changes,
        inputs.route_config,
        output_dir,
        f"{checkpoint_dir}/routing",
        fact_sink,
    )
    run_concurrently(spark, split_job.catch_up, routing_job.catch_up)
    non_null_values = array_compact(
        map_values(from_json("value", "map<string, string>"))
    )
    messages_df = log_sink.read().union(fact_sink.read())
    return messages_df.select(
        "topic", "seq", "position", "value", size(non_null_values).alias("field_count")
    )


def _log_messages_sql(topic: str, source_table: str, columns: list[str]) -> str:
    json_fields = ", ".join(
        f"'{name}', {name}" for name in columns if name not in ("seq", "position")
    )
    position_expr = "position" if "position" in columns else 0
    json_without_nulls = f"json_merge_patch('{{}}', json_object({json_fields}))"
    return f"SELECT '{topic}', seq, {position_expr}, {json_without_nulls} FROM {source_table}"


RAW_TOPICS_TO_MESSAGES_SQL = f"""
WITH {sql.LOGS_CTE}, {sql.ROUTED_CHANGES_CTE},
messages (topic, seq, position, content) AS (
    SELECT 'DWD_ERROR_INFO', seq, 0, json_extract(j, '$.err') FROM logs WHERE has_err
    UNION ALL {_log_messages_sql("DWD_PAGE_LOG", "page_logs", list(VIEW_FIELDS))}
    UNION ALL {_log_messages_sql("DWD_PAGE_ACTION", "action_logs", ACTION_LOG.names)}
    UNION ALL {_log_messages_sql("DWD_PAGE_DISPLAY", "display_logs", DISPLAY_LOG.names)}
    UNION ALL {_log_messages_sql("DWD_START_LOG", "start_logs", START_LOG.names)}
    UNION ALL SELECT destination, seq, 0, data FROM facts)
SELECT topic, seq, position, {sql.to_spark_json("content")} AS value,
       CAST(len([1 FOR kind IN json_type(content, '$.*') IF kind != 'NULL']) AS INT) AS field_count
FROM messages
"""


def stream_cart_abandonment(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Classify add-to-cart events by 24-hour outcome: ordered, removed, open or abandoned."""
    pipeline = CartChain(
        spark, WarehouseInputs.in_folder(data_dir), *resolve_job_paths(spark, workspace)
    )
    return pipeline.catch_up().carts.result()


STREAM_CART_ABANDONMENT_SQL = f"""
WITH {sql.LOGS_CTE}, {sql.ROUTED_CHANGES_CTE}, {sql.INSERTED_ORDERS_CTE},
{sql.order_wide("new_headers", "new_lines")},
acts AS (
    SELECT DISTINCT action_id, user_id, action_item AS item, ts FROM action_logs
    WHERE action_item_type = 'sku_id' AND user_id IS NOT NULL AND item IS NOT NULL
      AND ts IS NOT NULL),
purchases AS (
    SELECT CAST(user_id AS VARCHAR) AS user_id, CAST(sku_id AS VARCHAR) AS item, order_id,
           epoch_ms({sql.parse_timestamp("create_time")}) AS ts
    FROM wide),
followed AS (
    SELECT user_id, item, ts,
           (SELECT first(order_id ORDER BY p.ts, order_id) FROM purchases p
            WHERE p.user_id = a.user_id AND p.item = a.item
              AND p.ts BETWEEN a.ts AND a.ts + 86400000) AS order_id,
           EXISTS (FROM acts r
                   WHERE r.action_id = 'cart_remove' AND r.user_id = a.user_id AND r.item = a.item
                     AND r.ts BETWEEN a.ts AND a.ts + 86400000) AS removed
    FROM acts a WHERE action_id = 'cart_add')
SELECT user_id, item, ts AS added_ts,
       CASE WHEN order_id IS NOT NULL THEN 'ordered' WHEN removed THEN 'removed'
            WHEN (ts + 86400000) * 1000 <= (SELECT epoch_us(max(arrived_at)) FROM db_changes)
            THEN 'abandoned' ELSE 'open' END AS outcome,
       order_id
FROM followed
"""


def deleted_user_erasure(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build both serving tables, anonymize deleted users in them, and return their rows."""
    output_dir, checkpoint_dir = resolve_job_paths(spark, folder)
    views_path, *order_paths = (
        get_input_path(data_dir, name)
        for name in ("page_log", "order_info", "order_detail")
    )
    dimensions = get_snapshot_dimensions(data_dir)
    active_job = DailyActive(
        spark, views_path, dimensions, output_dir, f"{checkpoint_dir}/daily_active"
    )
    wide_job = OrderWide(
        spark, *order_paths, dimensions, output_dir, f"{checkpoint_dir}/order_wide"
    )
    run_concurrently(spark, active_job.catch_up, wide_job.catch_up)
    deleted_user_ids = get_deleted_user_ids(read_input(spark, data_dir, "db_changes"))
    anonymize_users(
        [active_job.table, wide_job.table, wide_job.waiting_headers], deleted_user_ids
    )

    user_exprs = [
        "CAST(user_id AS string) AS user_id",
        "user_gender",
        "user_age",
        "province_name",
    ]
    visit_exprs = [
        "'daily_active' AS table_name",
        "dt",
        "mid AS row_key",
        *user_exprs,
        "NULL AS amount",
    ]
    line_exprs = [
        "'order_wide'",
        "create_date",
        "CAST(detail_id AS string)",
        *user_exprs,
        "split_total_amount",
    ]
    return (
        active_job.result()
        .selectExpr(*visit_exprs)
        .union(wide_job.result().selectExpr(*line_exprs))
    )


DELETED_USER_ERASURE_SQL = f"""
WITH {sql.CHANGES_CTE}, {sql.daily_active()}, {sql.order_wide()},
closed AS (
    SELECT CAST(id AS VARCHAR) AS account FROM changes
    WHERE table_name = 'user_info' GROUP BY id HAVING arg_max(op, seq) = 'D'),
stored AS (
    SELECT 'daily_active' AS table_name, dt, mid AS row_key, user_id, user_gender, user_age,
           province_name, NULL AS amount
    FROM daily_active UNION ALL
    SELECT 'order_wide', create_date, CAST(detail_id AS VARCHAR), CAST(user_id AS VARCHAR),
           user_gender, user_age, province_name, split_total_amount
    FROM wide)
SELECT table_name, dt, row_key, IF(account IS NULL, user_id, NULL) AS user_id,
       IF(account IS NULL, user_gender, NULL) AS user_gender,
       IF(account IS NULL, user_age, NULL) AS user_age, province_name, amount
FROM stored LEFT JOIN closed ON account = user_id
"""


def change_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact updates and deletes that indicate an earlier CDC event was lost."""
    return detect_change_gaps(
        *(read_input(spark, data_dir, name) for name in ("db_changes", "route_config"))
    )


def _json_value_sql(json_col: str) -> str:
    """Build SQL that normalizes a JSON field to text for comparison, or null if it is missing."""
    value_expr = f"json_extract({json_col}, '/' || field)"
    return f"""CASE WHEN json_type({value_expr}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN CAST(CAST({value_expr} AS DOUBLE) AS VARCHAR)
                    ELSE CAST({value_expr} AS VARCHAR) END"""


CHANGE_GAP_AUDIT_SQL = f"""
WITH {sql.ROUTED_CHANGES_CTE},
olds AS (
    SELECT DISTINCT seq, CAST(json_extract(j, '$.old') AS VARCHAR) AS old FROM deliveries
    WHERE op = 'U' AND {sql.is_object("j", "old")}),
steps AS (
    SELECT seq, table_name, row_id, op, data, old, lag(seq) OVER turn AS previous_seq,
           lag(op) OVER turn AS previous_op, lag(data) OVER turn AS previous
    FROM facts LEFT JOIN olds USING (seq) WHERE row_id IS NOT NULL
    WINDOW turn AS (PARTITION BY table_name, row_id ORDER BY seq)),
differences AS (
    SELECT seq, string_agg(DISTINCT field, '|' ORDER BY field) AS fields
    FROM (SELECT *,
                 unnest(list_concat(json_keys(data), json_keys(old), json_keys(previous))) AS field
          FROM steps WHERE previous_op != 'D')
    WHERE coalesce({_json_value_sql("old")}, {_json_value_sql("data")}, 'null')
          != coalesce({_json_value_sql("previous")}, 'null')
    GROUP BY seq)
SELECT seq, table_name, row_id,
       CASE WHEN previous_seq IS NULL THEN 'no_insert' WHEN previous_op = 'D' THEN 'after_delete'
            WHEN fields IS NOT NULL THEN 'missed_update' END AS finding,
       previous_seq, fields
FROM steps LEFT JOIN differences USING (seq) WHERE op != 'I' AND finding IS NOT NULL
"""
