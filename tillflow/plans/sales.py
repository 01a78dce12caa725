"""Sales reports on the orders in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.cluster.scratch import new_scratch_path, write_table
from tillflow.plans import shared_sql as sql
from tillflow.plans.defaults import PERIODS
from tillflow.plans.derived import read_lines, read_orders, read_wide_orders
from tillflow.reports import sales
from tillflow.reports.periods import Periods
from tillflow.sources.inputs import read_input

_REGISTERED = f"""
registered AS (
    SELECT id, {sql.parse_date("create_time")} AS dt FROM user_info
    WHERE dt IS NULL OR dt <= DATE '2025-03-07')
"""


def paying_share(
    spark: SparkSession, data_dir: str, periods: Periods = PERIODS
) -> DataFrame:
    """Count registered users with and without an order in each period."""
    users = read_input(spark, data_dir, "user_info")
    return sales.paying_share(users, read_orders(spark, data_dir), periods)


PAYING_SHARE_SQL = f"""
WITH {sql.DATE_RANGES_CTE}, {sql.ORDERS_CTE}, {_REGISTERED},
paying AS (
    SELECT days, count(DISTINCT r.id) AS n
    FROM ranges LEFT JOIN placed USING (dt) LEFT JOIN registered r ON r.id = user_id GROUP BY days)
SELECT days, '消费用户' AS name, n AS value FROM paying
UNION ALL SELECT days, '非消费用户', (SELECT count(*) FROM registered) - n FROM paying
"""


def user_totals(
    spark: SparkSession, data_dir: str, periods: Periods = PERIODS
) -> DataFrame:
    """Compute total and new user and buyer counts, plus spend per customer, for each period."""
    users = read_input(spark, data_dir, "user_info")
    return sales.user_totals(users, read_orders(spark, data_dir), periods)


USER_TOTALS_SQL = f"""
WITH {sql.DATE_RANGES_CTE}, {sql.ORDERS_CTE}, {_REGISTERED},
buyers AS (SELECT user_id, min(dt) AS dt FROM placed WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT days, (SELECT count(*) FROM registered) AS user_total,
       (SELECT count(*) FROM buyers WHERE dt <= DATE '2025-03-07') AS order_user_total,
       (SELECT count(*) FROM registered JOIN ranges r USING (dt) WHERE r.days = p.days)
           AS new_user_count,
       (SELECT count(*) FROM buyers JOIN ranges r USING (dt) WHERE r.days = p.days)
           AS new_order_user_count,
       (SELECT {sql.total("total_amount")} / nullif(count(DISTINCT user_id), 0)
        FROM placed JOIN ranges r USING (dt) WHERE r.days = p.days AND user_id IS NOT NULL) AS pct
FROM periods p
"""


def order_totals(
    spark: SparkSession, data_dir: str, periods: Periods = PERIODS
) -> DataFrame:
    """Compute the order count, order amount and distinct buyer count for each period."""
    return sales.order_totals(read_orders(spark, data_dir), periods)


ORDER_TOTALS_SQL = f"""
WITH {sql.DATE_RANGES_CTE}, {sql.ORDERS_CTE}
SELECT days, count(id) AS order_count, {sql.total("total_amount")} AS order_amount,
       count(DISTINCT user_id) AS order_user
FROM ranges LEFT JOIN placed USING (dt) GROUP BY days
"""


def top_products(
    spark: SparkSession, data_dir: str, periods: Periods = PERIODS, top: int = 7
) -> DataFrame:
    """Return the top products by sales amount for each period."""
    skus = read_input(spark, data_dir, "sku_info")
    return sales.rank_best_sellers(
        read_lines(spark, data_dir), skus, "spu_name", periods, top
    )


def top_brands(
    spark: SparkSession, data_dir: str, periods: Periods = PERIODS, top: int = 7
) -> DataFrame:
    """Return the top brands by sales amount for each period."""
    skus = read_input(spark, data_dir, "sku_info")
    return sales.rank_best_sellers(
        read_lines(spark, data_dir), skus, "brand", periods, top
    )


def _best_sellers_sql(by: str) -> str:
    return f"""
WITH {sql.DATE_RANGES_CTE}, {sql.LINES_CTE},
sold AS (
    SELECT days, {by}, {sql.total("split_total_amount")} AS amount
    FROM ranges JOIN lines USING (dt) JOIN sku_info s ON s.id = sku_id
    WHERE {by} IS NOT NULL GROUP BY ALL)
SELECT days, CAST(row_number() OVER (PARTITION BY days
                                     ORDER BY round(amount, 2) DESC, {by}) AS INT) AS rank,
       {by}, amount
FROM sold QUALIFY rank <= 7
"""


TOP_PRODUCTS_SQL = _best_sellers_sql("spu_name")
TOP_BRANDS_SQL = _best_sellers_sql("brand")


def category_share(
    spark: SparkSession, data_dir: str, periods: Periods = PERIODS, top: int = 7
) -> DataFrame:
    """Count order lines for the top categories, grouping the rest into an "other" bucket."""
    skus = read_input(spark, data_dir, "sku_info")
    return sales.category_share(read_lines(spark, data_dir), skus, periods, top)


CATEGORY_SHARE_SQL = f"""
WITH {sql.DATE_RANGES_CTE}, {sql.LINES_CTE},
sold AS (
    SELECT days, category FROM ranges JOIN lines USING (dt) LEFT JOIN sku_info s ON s.id = sku_id),
largest AS (
    SELECT days, CAST(row_number() OVER (PARTITION BY days
                                         ORDER BY count(*) DESC, category) AS INT) AS rank,
           category AS name, count(*) AS value
    FROM sold WHERE category IS NOT NULL GROUP BY days, category QUALIFY rank <= 7)
SELECT * FROM largest UNION ALL
SELECT days, 8, '其他', count(*)
FROM sold s ANTI JOIN largest l ON l.days = s.days AND name = category GROUP BY days
"""


def orders_by_area(
    spark: SparkSession, data_dir: str, periods: Periods = PERIODS
) -> DataFrame:
    """Count orders by province for each period."""
    provinces = read_input(spark, data_dir, "base_province")
    return sales.orders_by_area(read_orders(spark, data_dir), provinces, periods)


ORDERS_BY_AREA_SQL = f"""
WITH {sql.DATE_RANGES_CTE}, {sql.ORDERS_CTE}
SELECT days, name, count(*) AS value
FROM ranges JOIN placed USING (dt) LEFT JOIN base_province p ON p.id = province_id GROUP BY ALL
"""


def order_wide_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a cube of spend by date, province, gender and age band."""
    output = output or new_scratch_path(spark, "spend-cube")
    cube = sales.build_spend_cube(read_wide_orders(spark, data_dir))
    return write_table(cube, output)


ORDER_WIDE_CUBE_SQL = f"""
WITH {sql.order_wide()}
SELECT CAST(grouping(create_date, province_name, user_gender, age_band) AS INT) AS level,
       create_date, province_name, user_gender, age_band, count(*) AS line_count,
       count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS buyers,
       {sql.total("split_total_amount")} AS amount
FROM (SELECT *, {sql.age_band("user_age")} AS age_band FROM wide)
GROUP BY CUBE (create_date, province_name, user_gender, age_band) HAVING count(*) > 0
"""


def buyer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each buyer's order history and rank buyers by spend."""
    return sales.build_buyer_profiles(read_orders(spark, data_dir))


BUYER_PROFILE_SQL = f"""
WITH {sql.ORDERS_CTE}
SELECT user_id, min(dt) AS first_date, max(dt) AS last_date, count(*) AS orders,
       CAST(list(dt ORDER BY create_time)[2] - min(dt) AS INT) AS days_to_repeat,
       {sql.total("total_amount")} AS amount,
       rank() OVER (ORDER BY round({sql.total("total_amount")}, 2) DESC) AS spend_rank
FROM placed WHERE user_id IS NOT NULL GROUP BY user_id
"""


def order_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to the channel of the buyer's latest preceding visit (last touch)."""
    headers, views = (
        read_input(spark, data_dir, name) for name in ("order_info", "page_log")
    )
    return sales.attribute_orders_to_channels(headers, views)


ORDER_CHANNEL_ATTRIBUTION_SQL = f"""
WITH {sql.ORDERS_CTE}, {sql.build_entries_cte()}
SELECT o.id AS order_id, coalesce(total_amount, 0) AS total_amount, e.seq AS entry_seq, channel,
       created - ts AS lag_ms
FROM (SELECT *, epoch_ms({sql.parse_timestamp("create_time")}) AS created FROM placed) o
LEFT JOIN entries e
  ON e.user_id = CAST(o.user_id AS VARCHAR) AND ts BETWEEN created - 86400000 AND created
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY ts DESC, e.seq DESC) = 1
"""
