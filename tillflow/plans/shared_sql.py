"""Shared DuckDB expressions and CTEs for the queries' SQL specifications."""

from __future__ import annotations

from tillflow.schemas import DOUBLE, HEADER_FIELDS, LINE_FIELDS, LONG, STRING


def parse_integer(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


def member(document: str, path: str) -> str:
    return f"json_extract_string({document}, '$.{path}')"


def integer_member(document: str, path: str) -> str:
    return parse_integer(member(document, path))


def money_member(document: str, path: str) -> str:
    return f"coalesce(TRY_CAST({member(document, path)} AS DOUBLE), 0)"


def is_object(document: str, path: str) -> str:
    return f"coalesce(json_type({document}, '$.{path}') = 'OBJECT', false)"


def to_spark_json(expr: str) -> str:
    """Build SQL to format JSON like Spark, escaping characters above U+FFFF as surrogate pairs."""
    surrogate_pair = (
        r"printf('\u%X\u%X', 55232 + unicode(c) // 1024, 56320 + unicode(c) % 1024)"
    )
    chars = f"string_split(CAST({expr} AS VARCHAR), '')"
    return f"array_to_string([IF(unicode(c) > 65535, {surrogate_pair}, c) FOR c IN {chars}], '')"


def day(millis: str) -> str:
    return f"CAST(epoch_ms({millis}) AS DATE)"


def hour(millis: str) -> str:
    return f"strftime(epoch_ms({millis}), '%H')"


def parse_timestamp(expr: str, fmt: str = "%Y-%m-%d %H:%M:%S") -> str:
    parsed = f"try_strptime({expr}, '{fmt}')"
    return f"CASE WHEN strftime({parsed}, '{fmt}') = {expr} THEN {parsed} END"


def parse_date(expr: str) -> str:
    return f"CAST({parse_timestamp(expr)} AS DATE)"


def age(birthday: str, as_of: str) -> str:
    birth_date = parse_timestamp(birthday, "%Y-%m-%d")
    before_birthday = (
        f"CAST(strftime({as_of}, '%m%d') < strftime({birth_date}, '%m%d') AS INT)"
    )
    return f"CASE WHEN {birth_date} <= {as_of} THEN CAST(year({as_of}) - year({birth_date}) - {before_birthday} AS INT) END"


def age_band(years: str) -> str:
    return f"""CASE WHEN {years} < 20 THEN '20岁以下' WHEN {years} < 30 THEN '20岁至29岁'
                    WHEN {years} >= 30 THEN '30岁以上' END"""


def tokenize(expr: str) -> str:
    normalized = rf"regexp_replace(lower({expr}), '(\p{{Han}})', ' \1 ', 'g')"
    return rf"regexp_extract_all({normalized}, '[\p{{Han}}\p{{L}}\p{{N}}]+')"


def total(amount: str) -> str:
    return f"CAST(coalesce(sum(CAST({amount} AS DECIMAL(18, 6))), 0) AS DOUBLE)"


_JSON_OBJECT_EXPR = """
    CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END
"""

LOGS_CTE = f"""
documents AS (SELECT seq, payload, {_JSON_OBJECT_EXPR} AS j FROM app_log),
logs AS (
    SELECT *, {is_object("j", "err")} AS has_err, {is_object("j", "common")} AS has_common,
           {integer_member("j", "ts")} AS ts
    FROM documents),
device_logs AS (
    SELECT seq, j, ts, {member("j", "common.mid")} AS mid, {member("j", "common.uid")} AS user_id,
           {member("j", "common.ar")} AS province_id, {member("j", "common.ch")} AS channel,
           {member("j", "common.is_new")} AS is_new, {member("j", "common.md")} AS model,
           {member("j", "common.os")} AS operate_system, {member("j", "common.vc")} AS version_code
    FROM logs WHERE has_common AND NOT has_err),
page_logs AS (
    SELECT *, {member("j", "page.page_id")} AS page_id,
           {member("j", "page.last_page_id")} AS last_page_id,
           {member("j", "page.item")} AS page_item,
           {member("j", "page.item_type")} AS page_item_type,
           {integer_member("j", "page.during_time")} AS during_time
    FROM device_logs WHERE {is_object("j", "page")}),
start_logs AS (
    SELECT * EXCLUDE (j, ts), {member("j", "start.entry")} AS entry,
           {integer_member("j", "start.open_ad_id")} AS open_ad_id,
           {integer_member("j", "start.loading_time")} AS loading_time_ms,
           {integer_member("j", "start.open_ad_ms")} AS open_ad_ms,
           {integer_member("j", "start.open_ad_skip_ms")} AS open_ad_skip_ms,
           coalesce({integer_member("j", "start.ts")}, ts) AS ts
    FROM device_logs WHERE {is_object("j", "start")}),
action_elements AS (
    SELECT * EXCLUDE (j), unnest(json_extract(j, '$.actions[*]')) AS e,
           CAST(generate_subscripts(json_extract(j, '$.actions[*]'), 1) - 1 AS INT) AS position
    FROM page_logs),
action_logs AS (
    SELECT * EXCLUDE (e, ts), {member("e", "action_id")} AS action_id,
           {member("e", "item")} AS action_item,
           coalesce({member("e", "item_type")}, {member("e", "item_tyep")}) AS action_item_type,
           {integer_member("e", "ts")} AS ts
    FROM action_elements WHERE json_type(e) = 'OBJECT'),
display_elements AS (
    SELECT * EXCLUDE (j), unnest(json_extract(j, '$.displays[*]')) AS e,
           CAST(generate_subscripts(json_extract(j, '$.displays[*]'), 1) - 1 AS INT) AS position
    FROM page_logs),
display_logs AS (
    SELECT * EXCLUDE (e),
           coalesce({member("e", "display_type")}, {member("e", "query")}) AS display_type,
           {member("e", "item")} AS display_item, {member("e", "item_type")} AS display_item_type,
           {integer_member("e", "order")} AS display_order,
           {integer_member("e", "pos_id")} AS display_pos_id
    FROM display_elements WHERE json_type(e) = 'OBJECT')
"""

CHANGES_CTE = f"""
deliveries AS (
    SELECT seq, arrived_at, j, {member("j", "table")} AS table_name,
           {member("j", "type")} AS change_type, {is_object("j", "data")} AS has_data,
           CASE WHEN change_type IN ('insert', 'bootstrap-insert') THEN 'I'
                WHEN change_type = 'update' THEN 'U' WHEN change_type = 'delete' THEN 'D' END AS op
    FROM (SELECT *, {_JSON_OBJECT_EXPR} AS j FROM db_changes)),
changes AS (
    SELECT DISTINCT seq, arrived_at, table_name, op, {integer_member("j", "ts")} AS ts,
           CAST(json_extract(j, '$.data') AS VARCHAR) AS data,
           {member("j", "data.id")} AS row_id, {integer_member("j", "data.id")} AS id
    FROM deliveries WHERE op IS NOT NULL AND has_data)
"""


def _json_projection_sql(fields: dict) -> str:
    extractors = {LONG: integer_member, DOUBLE: money_member, STRING: member}
    return ", ".join(
        f"{extractors[dtype]('data', name)} AS {name}" for name, dtype in fields.items()
    )


HEADER_PROJECTION = _json_projection_sql(HEADER_FIELDS)
LINE_PROJECTION = _json_projection_sql(LINE_FIELDS)

ROUTED_CHANGES_CTE = f"""{CHANGES_CTE},
routed AS (
    SELECT DISTINCT c.*, r.kind
    FROM changes c JOIN route_config r ON r.table_name = c.table_name AND r.removed_at IS NULL),
facts AS (
    SELECT *, 'DWD_' || upper(table_name) || '_' || op AS destination
    FROM routed WHERE kind = 'fact'),
dimension_rows AS (
    SELECT *, 'DIM:' || upper(table_name) || ':' || row_id AS destination
    FROM routed WHERE kind = 'dim' AND row_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY destination ORDER BY seq DESC) = 1)
"""

CURRENT_DIMENSIONS_CTE = f"""{ROUTED_CHANGES_CTE},
changed_users AS (
    SELECT row_id AS id, {member("data", "gender")} AS gender,
           {member("data", "birthday")} AS birthday
    FROM dimension_rows WHERE upper(table_name) = 'USER_INFO'),
changed_provinces AS (
    SELECT row_id AS id, {member("data", "name")} AS name,
           {member("data", "iso_code")} AS iso_code,
           {member("data", "area_code")} AS area_code,
           coalesce({member("data", "iso_3166_2")},
                    {member("data", "3166_2")}) AS iso_3166_2
    FROM dimension_rows WHERE upper(table_name) = 'BASE_PROVINCE'),
users AS (
    SELECT * FROM changed_users UNION ALL
    SELECT CAST(id AS VARCHAR), gender, birthday FROM user_info
    WHERE CAST(id AS VARCHAR) NOT IN (SELECT id FROM changed_users)),
provinces AS (
    SELECT * FROM changed_provinces UNION ALL
    SELECT CAST(id AS VARCHAR), name, iso_code, area_code, iso_3166_2 FROM base_province
    WHERE CAST(id AS VARCHAR) NOT IN (SELECT id FROM changed_provinces))
"""

INSERTED_ORDERS_CTE = f"""
new_headers AS (
    SELECT seq, arrived_at, {HEADER_PROJECTION} FROM facts
    WHERE destination = 'DWD_ORDER_INFO_I' AND id IS NOT NULL),
new_lines AS (
    SELECT seq, arrived_at, {LINE_PROJECTION} FROM facts
    WHERE destination = 'DWD_ORDER_DETAIL_I' AND id IS NOT NULL)
"""


def build_entries_cte(views: str = "page_log") -> str:
    return f"""
entries AS (
    SELECT *, {day("ts")} AS dt, {hour("ts")} AS hr FROM {views}
    WHERE mid IS NOT NULL AND ts IS NOT NULL AND last_page_id IS NULL),
first_visits AS (
    SELECT * FROM entries QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY seq) = 1)
"""


def daily_active(
    views: str = "page_log", users: str = "user_info", provinces: str = "base_province"
) -> str:
    return f"""{build_entries_cte(views)},
daily_active AS (
    SELECT dt, hr, mid, user_id, province_id, channel, is_new, model, operate_system, version_code,
           page_id, page_item, page_item_type, during_time, ts, u.gender AS user_gender,
           {age("u.birthday", "dt")} AS user_age, p.name AS province_name,
           p.iso_code AS province_iso_code, p.iso_3166_2 AS province_3166_2,
           p.area_code AS province_area_code
    FROM first_visits v
    LEFT JOIN {users} u ON CAST(u.id AS VARCHAR) = v.user_id
    LEFT JOIN {provinces} p ON CAST(p.id AS VARCHAR) = v.province_id)
"""


def order_wide(
    headers: str = "order_info",
    lines: str = "order_detail",
    users: str = "user_info",
    provinces: str = "base_province",
) -> str:
    return f"""
wide AS (
    SELECT l.id AS detail_id, l.order_id, sku_id, coalesce(order_price, 0) AS order_price, sku_num,
           sku_name, coalesce(split_total_amount, 0) AS split_total_amount,
           coalesce(split_activity_amount, 0) AS split_activity_amount,
           coalesce(split_coupon_amount, 0) AS split_coupon_amount, province_id, order_status,
           user_id, coalesce(total_amount, 0) AS total_amount,
           coalesce(activity_reduce_amount, 0) AS activity_reduce_amount,
           coalesce(coupon_reduce_amount, 0) AS coupon_reduce_amount,
           coalesce(original_total_amount, 0) AS original_total_amount,
           coalesce(feight_fee, 0) AS feight_fee,
           coalesce(feight_fee_reduce, 0) AS feight_fee_reduce,
           expire_time, refundable_time, l.create_time, operate_time, create_date,
           substr(h.create_time, 12, 2) AS create_hour, p.name AS province_name,
           p.area_code AS province_area_code, p.iso_3166_2 AS province_3166_2_code,
           p.iso_code AS province_iso_code, {age("u.birthday", "create_date")} AS user_age,
           u.gender AS user_gender
    FROM {lines} l
    JOIN (SELECT *, {parse_date("create_time")} AS create_date FROM {headers}) h
      ON h.id = l.order_id AND create_date IS NOT NULL
     AND abs(epoch_us(h.arrived_at) - epoch_us(l.arrived_at)) <= 86400000000
    LEFT JOIN {users} u ON CAST(u.id AS VARCHAR) = CAST(h.user_id AS VARCHAR)
    LEFT JOIN {provinces} p ON CAST(p.id AS VARCHAR) = CAST(h.province_id AS VARCHAR)
    QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY l.seq DESC, h.seq DESC) = 1)
"""


ORDERS_CTE = f"""
headers AS (
    SELECT * FROM order_info QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
placed AS (SELECT *, {parse_date("create_time")} AS dt FROM headers WHERE dt IS NOT NULL)
"""

LINES_CTE = f"""
lines AS (
    SELECT *, {parse_date("create_time")} AS dt FROM order_detail
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
"""

DATE_RANGES_CTE = """
periods AS (SELECT unnest([1, 7, 30]) AS days),
ranges AS (SELECT days, DATE '2025-03-07' - CAST(unnest(range(days)) AS INT) AS dt FROM periods)
"""

DATED_VIEWS_CTE = (
    f"views AS (SELECT *, {day('ts')} AS dt FROM page_log WHERE ts IS NOT NULL)"
)

SESSIONS_CTE = f"""
marked AS (
    SELECT *,
           last_page_id IS NULL OR row_number() OVER (PARTITION BY mid ORDER BY ts, seq) = 1
               AS opens
    FROM page_log WHERE mid IS NOT NULL AND ts IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY mid ORDER BY ts, seq) AS session_no
    FROM marked),
steps AS (
    SELECT *, row_number() OVER (PARTITION BY mid, session_no ORDER BY ts, seq) AS step
    FROM numbered),
sessions AS (
    SELECT mid, session_no, {day("min(ts)")} AS dt, min(ts) AS start_ts, max(ts) AS end_ts,
           first(page_id ORDER BY step) AS entry_page, last(page_id ORDER BY step) AS exit_page,
           first(channel ORDER BY step) AS channel, count(*) AS views,
           CAST(sum(coalesce(during_time, 0)) AS BIGINT) AS duration_ms,
           first(is_new ORDER BY step) AS is_new
    FROM steps GROUP BY mid, session_no)
"""
