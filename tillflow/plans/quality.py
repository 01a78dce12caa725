"""Data quality reports on the decoded topics in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.plans import shared_sql as sql
from tillflow.reports import quality
from tillflow.sources.inputs import read_input


def order_match_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order lines to their headers and flag unmatched rows on either side."""
    headers, lines = (
        read_input(spark, data_dir, name) for name in ("order_info", "order_detail")
    )
    return quality.compute_match_status(headers, lines)


ORDER_MATCH_STATUS_SQL = f"""
WITH {sql.ORDERS_CTE}, {sql.LINES_CTE}
SELECT coalesce(h.id, l.order_id) AS order_id, l.id AS detail_id,
       CASE WHEN h.id IS NULL THEN 'detail_only' WHEN l.id IS NULL THEN 'header_only'
            ELSE 'matched' END AS status,
       user_id, split_total_amount
FROM headers h FULL JOIN lines l ON l.order_id = h.id
"""


def order_amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose header amounts do not match the sum of their line amounts."""
    headers, lines = (
        read_input(spark, data_dir, name) for name in ("order_info", "order_detail")
    )
    return quality.reconcile_order_amounts(headers, lines)


def _to_cents_sql(amount: str) -> str:
    return f"CAST(round(100 * CAST(coalesce({amount}, 0) AS DECIMAL(24, 6))) AS BIGINT)"


ORDER_AMOUNT_RECONCILIATION_SQL = f"""
WITH {sql.ORDERS_CTE}, {sql.LINES_CTE}
SELECT h.id AS order_id, count(l.id) AS line_count,
       CAST(max({_to_cents_sql("total_amount")} - {_to_cents_sql("feight_fee")} + {_to_cents_sql("feight_fee_reduce")})
            - sum({_to_cents_sql("split_total_amount")}) AS BIGINT) AS total_gap,
       CAST(max({_to_cents_sql("activity_reduce_amount")})
            - sum({_to_cents_sql("split_activity_amount")}) AS BIGINT) AS activity_gap,
       CAST(max({_to_cents_sql("coupon_reduce_amount")})
            - sum({_to_cents_sql("split_coupon_amount")}) AS BIGINT) AS coupon_gap
FROM headers h LEFT JOIN lines l ON l.order_id = h.id GROUP BY h.id
HAVING line_count = 0 OR total_gap != 0 OR activity_gap != 0 OR coupon_gap != 0
"""


def dimension_miss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user, province and SKU keys in the fact tables that have no matching dimension row."""
    fact_tables = ("page_log", "order_info", "order_detail")
    dim_tables = {
        "user_id": "user_info",
        "province_id": "base_province",
        "sku_id": "sku_info",
    }
    return quality.find_missing_dimension_keys(
        {name: read_input(spark, data_dir, name) for name in fact_tables},
        {key: read_input(spark, data_dir, name) for key, name in dim_tables.items()},
    )


DIMENSION_MISS_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{fact_table}' AS fact_table, '{key}' AS key_column, CAST({key} AS VARCHAR) AS key_value,
           count(*) AS row_count, min(seq) AS first_seq, max(seq) AS last_seq
    FROM {fact_table} ANTI JOIN {dim_table} d ON CAST({key} AS VARCHAR) = CAST(d.id AS VARCHAR)
    GROUP BY ALL
    """
    for fact_table, key, dim_table in [
        ("page_log", "user_id", "user_info"),
        ("page_log", "province_id", "base_province"),
        ("order_info", "user_id", "user_info"),
        ("order_info", "province_id", "base_province"),
        ("order_detail", "sku_id", "sku_info"),
    ]
)


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival lag and out-of-order counts for page views."""
    return quality.compute_arrival_lateness(read_input(spark, data_dir, "page_log"))


ARRIVAL_LATENESS_SQL = f"""
WITH lags AS (
    SELECT *, epoch_us(arrived_at) // 1000 AS arrival, arrival - ts AS lag_ms,
           max(ts) OVER (PARTITION BY mid ORDER BY seq
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
    FROM page_log)
SELECT {sql.day("arrival")} AS arrival_date,
       CASE WHEN ts IS NULL THEN 'unknown' WHEN lag_ms < 0 THEN 'ahead'
            WHEN lag_ms < 60000 THEN 'minute' WHEN lag_ms < 3600000 THEN 'hour'
            WHEN lag_ms < 86400000 THEN 'day' ELSE 'older' END AS band,
       count(*) AS views, max(lag_ms) AS max_lag_ms,
       count(mid) FILTER (latest_before > ts) AS out_of_order
FROM lags GROUP BY ALL
"""
