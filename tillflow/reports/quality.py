"""Data quality reports: routing, schema drift, reconciliation, missing keys and late arrivals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    from_json,
    lit,
    posexplode_outer,
    struct,
    try_subtract,
    unix_millis,
    when,
)

from tillflow.functions.columns import union_all
from tillflow.functions.money import cents, excess
from tillflow.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, event_date
from tillflow.operators import changes
from tillflow.operators.ranking import get_latest_per_id
from tillflow.operators.skew import HotKeys, skew_join
from tillflow.operators.timeline import Timeline, running_max

_ROUTING_OUTCOME_EXPR = """
    CASE WHEN problem IS NOT NULL THEN problem
         WHEN is_fact AND is_dim THEN 'both'
         WHEN is_fact THEN 'fact'
         WHEN is_dim THEN 'dim'
         ELSE 'unlisted' END
"""
_JSON_TYPE_EXPR = """
    CASE substring_index(schema_of_variant(value), '<', 1)
         WHEN 'STRING' THEN 'string'
         WHEN 'BOOLEAN' THEN 'boolean'
         WHEN 'VOID' THEN 'null'
         WHEN 'OBJECT' THEN 'object'
         WHEN 'ARRAY' THEN 'array'
         ELSE 'number' END
"""
_LATENESS_BUCKET_EXPR = f"""
    CASE WHEN lag_ms IS NULL THEN 'unknown'
         WHEN lag_ms < 0 THEN 'ahead'
         WHEN lag_ms < {MINUTE_MS} THEN 'minute'
         WHEN lag_ms < {HOUR_MS} THEN 'hour'
         WHEN lag_ms < {DAY_MS} THEN 'day'
         ELSE 'older' END
"""


def audit_routing(raw_changes: DataFrame, config: DataFrame) -> DataFrame:
    """Count all CDC records by table, change type and routing destination or drop reason."""
    group_cols = ["table_name", "change_type"]
    counts = (
        changes.parse_changes(raw_changes)
        .groupBy(*group_cols, "problem")
        .agg(count("*").alias("deliveries"), count_distinct("seq").alias("records"))
    )
    routed = counts.join(changes.get_current_routes(config), "table_name", "left")
    return routed.select(
        *group_cols,
        expr(_ROUTING_OUTCOME_EXPR).alias("outcome"),
        "deliveries",
        "records",
    )


def detect_schema_drift(raw_changes: DataFrame) -> DataFrame:
    """Profile the JSON types, frequency and `seq` range of each source table's top-level fields."""
    parsed = changes.parse_changes(raw_changes)
    valid_changes = changes.deduplicate_changes(
        parsed.filter("problem IS NULL AND table_name IS NOT NULL")
    )
    fields = posexplode_outer(from_json("data", "map<string, variant>"))
    profile = (
        valid_changes.select(
            "table_name", "seq", fields.alias("place", "field", "value")
        )
        .groupBy("table_name", "field", expr(_JSON_TYPE_EXPR).alias("json_type"))
        .agg(
            count("*").alias("changes"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            expr("count_if(coalesce(place, 0) = 0) AS leading"),
        )
    )
    # `leading` counts each change once, on its first field, so it sums to the table's total.
    share = col("changes") / F.sum("leading").over(Window.partitionBy("table_name"))
    return (
        profile.withColumn("share", share)
        .filter("field IS NOT NULL")
        .select(
            "table_name",
            "field",
            "json_type",
            "changes",
            "share",
            "first_seq",
            "last_seq",
        )
    )


def compute_match_status(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the latest order lines with their header match status, plus headers without lines."""
    orders = get_latest_per_id(headers).selectExpr(
        "id AS order_id", "user_id", "'matched' AS status"
    )
    details = get_latest_per_id(lines).selectExpr(
        "order_id", "id AS detail_id", "split_total_amount"
    )
    joined_lines = skew_join(
        details, orders, ["order_id"], "left", HotKeys(lines, ["order_id"])
    )
    unmatched_headers = orders.join(
        details.select("order_id").distinct(), "order_id", "left_anti"
    )
    return (
        joined_lines.fillna({"status": "detail_only"})
        .unionByName(
            unmatched_headers.withColumn("status", lit("header_only")),
            allowMissingColumns=True,
        )
        .select("order_id", "detail_id", "status", "user_id", "split_total_amount")
    )


def reconcile_order_amounts(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return orders that have no lines or whose header amounts differ from their line totals.

    Differences are reported in cents, or as null if they overflow a long.
    """

    def build_amount_struct(*amounts: Column) -> Column:
        return struct(
            sum(map(cents, amounts)).alias("cents"),
            sum(map(excess, amounts)).alias("rest"),
        )

    def compute_difference(measure: str) -> Column:
        in_range = F.sum(f"{measure}.rest") == 0
        return when(in_range, F.sum(f"{measure}.cents").try_cast("long")).alias(
            f"{measure}_gap"
        )

    header_amounts = get_latest_per_id(headers).select(
        col("id").alias("order_id"),
        lit(True).alias("is_header"),
        build_amount_struct(
            col("total_amount"), -col("feight_fee"), col("feight_fee_reduce")
        ).alias("total"),
        build_amount_struct(col("activity_reduce_amount")).alias("activity"),
        build_amount_struct(col("coupon_reduce_amount")).alias("coupon"),
    )
    measures = ("total", "activity", "coupon")
    line_amounts = get_latest_per_id(lines).select(
        "order_id",
        lit(False),
        *(build_amount_struct(-col(f"split_{measure}_amount")) for measure in measures),
    )
    return (
        header_amounts.union(line_amounts)
        .groupBy("order_id")
        .agg(
            bool_or("is_header").alias("has_header"),
            expr("count_if(NOT is_header) AS line_count"),
            *map(compute_difference, measures),
        )
        .filter("has_header")
        .filter(
            "line_count = 0 OR NOT (total_gap <=> 0 AND activity_gap <=> 0 AND coupon_gap <=> 0)"
        )
        .drop("has_header")
    )


def find_missing_dimension_keys(
    facts: Mapping[str, DataFrame], dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return foreign keys with no matching dimension row, with counts of the affected fact rows.

    `dimensions` maps each key column to its dimension table. Each key is checked in every fact
    table that contains it, and each fact table is read once.
    """

    def unpivot_fact_keys(table_name: str, df: DataFrame) -> DataFrame:
        key_cols = [key for key in dimensions if key in df.columns]
        string_keys = df.select("seq", *(col(key).cast("string") for key in key_cols))
        keys = string_keys.unpivot("seq", key_cols, "key_column", "key_value")
        return keys.withColumn("fact_table", lit(table_name))

    def select_dimension_keys(key: str, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            f"'{key}' AS key_column", "CAST(id AS string) AS key_value"
        )

    fact_keys = (
        union_all(unpivot_fact_keys(*fact) for fact in facts.items())
        .groupBy("fact_table", "key_column", "key_value")
        .agg(
            count("*").alias("row_count"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
    dim_keys = union_all(
        select_dimension_keys(*dimension) for dimension in dimensions.items()
    )
    return fact_keys.join(dim_keys, ["key_column", "key_value"], "left_anti").select(
        *fact_keys.columns
    )


def compute_arrival_lateness(views: DataFrame) -> DataFrame:
    """Summarise page view arrival lag and count views that arrive out of order for their device."""
    with_latest_ts = Timeline(views, ["mid"], ["seq"]).scan(
        views, latest_ts=running_max("ts")
    )
    arrival_ms = unix_millis("arrived_at")
    return (
        with_latest_ts.withColumn("lag_ms", try_subtract(arrival_ms, "ts"))
        .groupBy(
            event_date(arrival_ms).alias("arrival_date"),
            expr(_LATENESS_BUCKET_EXPR).alias("band"),
        )
        .agg(
            count("*").alias("views"),
            F.max("lag_ms").alias("max_lag_ms"),
            expr("count_if(mid IS NOT NULL AND latest_ts > ts) AS out_of_order"),
        )
    )
