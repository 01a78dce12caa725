"""Real-time dashboard queries and other item searches, run for all dates in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import orders, visits
from tillflow.plans import shared_sql as sql
from tillflow.plans.defaults import ITEM_NAME
from tillflow.plans.derived import read_wide_orders
from tillflow.reports import search
from tillflow.serving import answers
from tillflow.sources.inputs import read_input

BUCKET_FIELDS = ("user_age", "user_gender", "province_name", "sku_id", "user_id")

_MATCHES = f"""{sql.order_wide()},
found AS (SELECT * FROM wide WHERE list_has_all({sql.tokenize("sku_name")}, ['pro', '手', '机']))
"""


def dau_realtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active devices in total and by hour, with the previous day's hourly counts."""
    views = read_input(spark, data_dir, "page_log")
    return answers.compute_hourly_activity(
        visits.get_first_visits(visits.get_entry_views(views))
    )


DAU_REALTIME_SQL = f"""
WITH {sql.build_entries_cte()},
counts AS (SELECT dt, hr, count(*) AS n FROM first_visits GROUP BY ALL),
grid AS (
    SELECT td, printf('%02d', unnest(range(24))) AS hr
    FROM (SELECT dt AS td FROM counts UNION SELECT dt + 1 FROM counts))
SELECT td, g.hr, coalesce(t.n, 0) AS dau_today, coalesce(y.n, 0) AS dau_yesterday,
       (SELECT count(*) FROM first_visits WHERE dt = td) AS dau_total
FROM grid g
LEFT JOIN counts t ON t.dt = td AND t.hr = g.hr
LEFT JOIN counts y ON y.dt = td - 1 AND y.hr = g.hr
"""


def stats_by_item_gender(
    spark: SparkSession, data_dir: str, item_name: str = ITEM_NAME
) -> DataFrame:
    """Aggregate daily spend on matching items by buyer gender."""
    return answers.compute_spend_by_gender(
        read_wide_orders(spark, data_dir, provinces=False), item_name
    )


STATS_BY_ITEM_GENDER_SQL = f"""
WITH {_MATCHES}
SELECT create_date, CASE WHEN user_gender = 'F' THEN '女' ELSE '男' END AS name,
       {sql.total("split_total_amount")} AS value
FROM found WHERE user_gender IS NOT NULL GROUP BY ALL
"""


def stats_by_item_age(
    spark: SparkSession, data_dir: str, item_name: str = ITEM_NAME
) -> DataFrame:
    """Aggregate daily spend on matching items into three age bands."""
    return answers.compute_spend_by_age(
        read_wide_orders(spark, data_dir, provinces=False), item_name
    )


STATS_BY_ITEM_AGE_SQL = f"""
WITH {_MATCHES},
grid AS (
    SELECT DISTINCT create_date, unnest(['20岁以下', '20岁至29岁', '30岁以上']) AS name FROM wide)
SELECT g.create_date, name, {sql.total("split_total_amount")} AS value
FROM grid g LEFT JOIN found f ON f.create_date = g.create_date AND {sql.age_band("user_age")} = name
GROUP BY ALL
"""


def detail_by_item(
    spark: SparkSession, data_dir: str, item_name: str = ITEM_NAME
) -> DataFrame:
    """Return the first two pages of matching order lines per date, with the total match count."""
    return answers.get_first_pages(
        read_wide_orders(spark, data_dir), item_name, pages=2, page_size=20
    )


DETAIL_BY_ITEM_SQL = f"""
WITH {_MATCHES}
SELECT create_date,
       CAST(row_number() OVER (PARTITION BY create_date
                               ORDER BY create_time DESC NULLS LAST, detail_id) AS INT) AS position,
       CAST((position - 1) // 20 + 1 AS INT) AS page_no,
       count(*) OVER (PARTITION BY create_date) AS total,
       detail_id, create_time, order_price, province_name, sku_name, sku_num, total_amount, user_age
FROM found QUALIFY position <= 40
"""


def spend_top_buckets(
    spark: SparkSession, data_dir: str, item_name: str = ITEM_NAME
) -> DataFrame:
    """Aggregate daily spend on matching items for each bucket field's 100 most frequent values."""
    return search.get_top_buckets(
        read_wide_orders(spark, data_dir), item_name, BUCKET_FIELDS
    )


SPEND_TOP_BUCKETS_SQL = f"WITH {_MATCHES}" + " UNION ALL ".join(f"""
    SELECT create_date, '{field}' AS field,
           CAST(row_number() OVER (PARTITION BY create_date
                                   ORDER BY count(*) DESC, {field}) AS INT) AS rank,
           CAST({field} AS VARCHAR) AS bucket, count(*) AS line_count,
           {sql.total("split_total_amount")} AS amount
    FROM found WHERE {field} IS NOT NULL GROUP BY create_date, {field} QUALIFY rank <= 100
    """ for field in BUCKET_FIELDS)


def item_match_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and total amount of matching order lines for each search phrase."""
    views, lines = (
        read_input(spark, data_dir, name) for name in ("page_log", "order_detail")
    )
    return search.compute_search_phrase_totals(views, lines)


ITEM_MATCH_TOTALS_SQL = f"""
WITH {sql.LINES_CTE},
phrases AS (
    SELECT page_item AS phrase, {sql.tokenize("page_item")} AS wanted, count(*) AS searches
    FROM page_log WHERE page_item_type = 'keyword' AND page_item IS NOT NULL GROUP BY ALL),
named AS MATERIALIZED (SELECT id, split_total_amount, {sql.tokenize("sku_name")} AS held FROM lines)
SELECT phrase, searches, count(id) AS total, {sql.total("split_total_amount")} AS amount
FROM phrases LEFT JOIN named ON len(wanted) > 0 AND list_has_all(held, wanted)
GROUP BY ALL
"""


def item_search_relevance(
    spark: SparkSession, data_dir: str, item_name: str = ITEM_NAME
) -> DataFrame:
    """Return the first page of matching order lines per date, ranked by BM25 relevance."""
    lines = orders.get_latest_lines(read_input(spark, data_dir, "order_detail"))
    return search.rank_by_relevance(lines, item_name)


ITEM_SEARCH_RELEVANCE_SQL = f"""
WITH {sql.LINES_CTE},
named AS (
    SELECT dt, id, {sql.tokenize("sku_name")} AS held FROM lines
    WHERE dt IS NOT NULL AND len(held) > 0),
terms AS (
    SELECT dt, id, token, len(held) AS l, len(list_filter(held, lambda t: t = token)) AS f
    FROM (SELECT *, unnest(['pro', '手', '机']) AS token FROM named)),
weighed AS (
    SELECT *, count(*) OVER w AS all_n, count(*) FILTER (f > 0) OVER w AS n, avg(l) OVER w AS a
    FROM terms WINDOW w AS (PARTITION BY dt, token)),
scored AS (
    SELECT dt, id AS detail_id,
           sum(ln(1 + (all_n - n + 0.5) / (n + 0.5)) * 2.2 * f
               / (f + 1.2 * (0.25 + 0.75 * l / a))) AS score
    FROM weighed GROUP BY ALL HAVING min(f) > 0)
SELECT dt, CAST(row_number() OVER (PARTITION BY dt
                                   ORDER BY round(score, 6) DESC, detail_id) AS INT) AS rank,
       detail_id, score
FROM scored QUALIFY rank <= 20
"""
