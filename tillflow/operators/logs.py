"""Parse raw behaviour logs and split them into five event types.

A log with an `err` object is treated only as an error report. Any other log requires a `common`
object, and may contain an app start, a page view with its actions and impressions, both, or neither.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, posexplode
from pyspark.sql.types import StructType

from tillflow.cluster.sizes import repartition_if_small
from tillflow.functions.payloads import (
    integer,
    may_mention,
    parse_json_fields,
    extract_object_json,
    cast_fields,
    with_parsed_payload,
)
from tillflow.schemas import APP_LOG_JSON, DEVICE_FIELDS, ERROR_JSON, PAGE_FIELDS

SECTIONS = ("page", "actions", "displays", "start")

# Maps each output column to its source field in `common`.
_DEVICE_FIELD_MAPPING = {
    "mid": "mid",
    "user_id": "uid",
    "province_id": "ar",
    "channel": "ch",
    "is_new": "is_new",
    "model": "md",
    "operate_system": "os",
    "version_code": "vc",
}
_REJECT_REASON_EXPR = """
    CASE WHEN doc IS NULL THEN 'not_json_object'
         WHEN err IS NULL AND doc.common IS NULL THEN 'no_common' END
"""


def parse_logs(raw_logs: DataFrame, sections: Collection[str] = SECTIONS) -> DataFrame:
    """Parse each raw record into device columns, `ts`, `err` and the requested sections.

    Invalid records get a rejection `reason` and retain their `payload`.
    """
    skipped_sections = set(SECTIONS).difference(sections)
    selected_fields = [
        field for field in APP_LOG_JSON if field.name not in skipped_sections
    ]
    return (
        with_parsed_payload(repartition_if_small(raw_logs), StructType(selected_fields))
        .withColumns({"err": extract_object_json("err"), "ts": integer("doc.ts")})
        .withColumn("reason", expr(_REJECT_REASON_EXPR))
        .selectExpr(
            "seq",
            "arrived_at",
            "reason",
            "IF(reason IS NULL, NULL, payload) AS payload",
            "err",
            "ts",
            *(
                f"doc.common.{field} AS {name}"
                for name, field in _DEVICE_FIELD_MAPPING.items()
            ),
            *(f"doc.{section}" for section in sections),
        )
    )


def parse_logs_with_field(
    raw_logs: DataFrame, field: str, sections: Collection[str]
) -> DataFrame:
    """Parse logs like `parse_logs`, skipping payloads that cannot contain the given field."""
    return parse_logs(raw_logs.filter(may_mention(field)), sections)


def get_rejected_records(logs: DataFrame, *extra: Column) -> DataFrame:
    """Return invalid records with their original payload and rejection reason."""
    return logs.filter("reason IS NOT NULL").select("seq", "reason", "payload", *extra)


def errors(logs: DataFrame, *extra: Column) -> DataFrame:
    """Extract error reports with device and timestamp; `err` is the full error object as JSON."""
    reports = logs.filter("err IS NOT NULL").withColumn(
        "report", parse_json_fields("err", ERROR_JSON)
    )
    return reports.select(
        "seq", "mid", "ts", *cast_fields("report", ERROR_JSON), "err", *extra
    )


def page_views(logs: DataFrame, *extra: Column) -> DataFrame:
    """Extract page views in the schema of the page view topic."""
    return _flatten_page_logs(logs).select(
        "seq", "arrived_at", *DEVICE_FIELDS, *PAGE_FIELDS, "ts", *extra
    )


def actions(logs: DataFrame, *extra: Column) -> DataFrame:
    """Return one row per user action, with its page columns. `ts` is the action's own timestamp."""
    return _explode_section(logs, "actions").select(
        "seq",
        "position",
        *DEVICE_FIELDS,
        *PAGE_FIELDS,
        "element.action_id",
        col("element.item").alias("action_item"),
        coalesce("element.item_type", "element.item_tyep").alias("action_item_type"),
        integer("element.ts").alias("ts"),
        *extra,
    )


def displays(logs: DataFrame, *extra: Column) -> DataFrame:
    """Return one row per impression, with its page columns and the log timestamp."""
    return _explode_section(logs, "displays").select(
        "seq",
        "position",
        *DEVICE_FIELDS,
        *PAGE_FIELDS,
        coalesce("element.display_type", "element.query").alias("display_type"),
        col("element.item").alias("display_item"),
        col("element.item_type").alias("display_item_type"),
        integer("element.order").alias("display_order"),
        integer("element.pos_id").alias("display_pos_id"),
        "ts",
        *extra,
    )


def label_impression_clicks(raw_logs: DataFrame) -> DataFrame:
    """Extract impressions, setting `clicked` if the same log contains a click on the same item."""
    logs = parse_logs_with_field(raw_logs, "displays", ["page", "actions", "displays"])
    clicked_items = expr(
        "transform(filter(actions, a -> a.action_id = 'click'), a -> a.item)"
    )
    clicked = expr("array_contains(clicked_items, element.item) IS TRUE").alias(
        "clicked"
    )
    return displays(logs.withColumn("clicked_items", clicked_items), clicked)


def starts(logs: DataFrame, *extra: Column) -> DataFrame:
    """Extract app starts, falling back to the log timestamp if the event has none."""
    return _filter_by_section(logs, "start").select(
        "seq",
        *DEVICE_FIELDS,
        "start.entry",
        integer("start.open_ad_id").alias("open_ad_id"),
        integer("start.loading_time").alias("loading_time_ms"),
        integer("start.open_ad_ms").alias("open_ad_ms"),
        integer("start.open_ad_skip_ms").alias("open_ad_skip_ms"),
        coalesce(integer("start.ts"), "ts").alias("ts"),
        *extra,
    )


def _filter_by_section(logs: DataFrame, section: str) -> DataFrame:
    return logs.filter(f"reason IS NULL AND err IS NULL AND {section} IS NOT NULL")


def _flatten_page_logs(logs: DataFrame) -> DataFrame:
    return _filter_by_section(logs, "page").select(
        "*",
        "page.page_id",
        "page.last_page_id",
        col("page.item").alias("page_item"),
        col("page.item_type").alias("page_item_type"),
        integer("page.during_time").alias("during_time"),
    )


def _explode_section(logs: DataFrame, section: str) -> DataFrame:
    exploded = _flatten_page_logs(logs).select(
        "*", posexplode(section).alias("position", "element")
    )
    return exploded.filter("element IS NOT NULL")
