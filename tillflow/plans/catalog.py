"""Product catalog reports over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.plans import shared_sql as sql
from tillflow.reports import catalog
from tillflow.sources.inputs import read_input


def sku_view_to_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare product page views with orders for each SKU."""
    input_names = ("page_log", "order_detail", "sku_info")
    return catalog.compare_views_to_orders(
        *(read_input(spark, data_dir, name) for name in input_names)
    )


SKU_VIEW_TO_ORDER_SQL = f"""
WITH {sql.LINES_CTE},
viewed AS (
    SELECT id AS sku_id, category, count(seq) AS views, count(DISTINCT mid) AS viewers
    FROM sku_info LEFT JOIN page_log ON page_id = 'good_detail' AND page_item = CAST(id AS VARCHAR)
    GROUP BY ALL)
SELECT sku_id, category, views, viewers, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(sku_num), 0) AS BIGINT) AS units,
       {sql.total("split_total_amount")} AS amount,
       count(DISTINCT order_id) / nullif(views, 0) AS orders_per_view
FROM viewed LEFT JOIN lines USING (sku_id) GROUP BY sku_id, category, views, viewers
"""


def sku_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the SKUs most frequently bought in the same order as each SKU."""
    return catalog.find_bought_together(read_input(spark, data_dir, "order_detail"))


SKU_BOUGHT_TOGETHER_SQL = f"""
WITH {sql.LINES_CTE},
contents AS (
    SELECT order_id, sku_id, count(*) OVER (PARTITION BY sku_id) AS baskets FROM lines
    WHERE order_id IS NOT NULL AND sku_id IS NOT NULL GROUP BY order_id, sku_id),
pairs AS (
    SELECT a.sku_id, b.sku_id AS other_sku_id, a.baskets, b.baskets AS other_baskets,
           count(*) AS together
    FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.sku_id != b.sku_id
    GROUP BY ALL HAVING count(*) >= 2)
SELECT sku_id, CAST(row_number() OVER (PARTITION BY sku_id
                                       ORDER BY together DESC, other_sku_id) AS INT) AS rank,
       other_sku_id, together, together / baskets AS confidence,
       confidence * (SELECT count(DISTINCT order_id) FROM contents) / other_baskets AS lift
FROM pairs QUALIFY rank <= 7
"""


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine all frequent itemsets of categories that are ordered together."""
    lines, skus = (
        read_input(spark, data_dir, name) for name in ("order_detail", "sku_info")
    )
    return catalog.mine_frequent_category_sets(lines, skus)


FREQUENT_CATEGORY_SETS_SQL = f"""
WITH RECURSIVE {sql.LINES_CTE},
contents AS (
    SELECT DISTINCT order_id, category, count(DISTINCT order_id) OVER () AS all_baskets
    FROM lines JOIN sku_info s ON s.id = sku_id
    WHERE order_id IS NOT NULL AND category IS NOT NULL),
sets AS (
    SELECT order_id, [category] AS members, all_baskets FROM contents
    QUALIFY 500 * count(*) OVER (PARTITION BY category) >= greatest(2500, all_baskets)
    UNION ALL
    SELECT order_id, list_append(members, category), s.all_baskets
    FROM sets s JOIN contents USING (order_id) WHERE category > members[-1]
    QUALIFY 500 * count(*) OVER (PARTITION BY members, category) >= greatest(2500, s.all_baskets))
SELECT array_to_string(members, '|') AS categories, CAST(len(members) AS INT) AS set_size,
       count(*) AS baskets, count(*) / max(all_baskets) AS support
FROM sets GROUP BY members
"""


def sku_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score items with PageRank over transitions between product pages."""
    return catalog.compute_item_page_rank(read_input(spark, data_dir, "page_log"))


SKU_BROWSE_RANK_SQL = f"""
WITH RECURSIVE {sql.SESSIONS_CTE},
kept AS (
    SELECT page_item, lag(page_item) OVER (PARTITION BY mid, session_no ORDER BY step) AS source
    FROM steps WHERE page_id = 'good_detail' AND page_item IS NOT NULL),
nodes AS MATERIALIZED (SELECT page_item, count(*) OVER () AS n FROM kept GROUP BY page_item),
links AS MATERIALIZED (
    SELECT source, page_item AS target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM kept WHERE source != page_item GROUP BY source, page_item),
scores AS (
    SELECT 0 AS iteration, page_item, 1 / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, page_item,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(IF(linked, 0, score)) OVER () / n)
    FROM scores JOIN nodes USING (page_item)
    LEFT JOIN (SELECT DISTINCT source AS page_item, true AS linked FROM links) USING (page_item)
    LEFT JOIN (SELECT target AS page_item, sum(share * score) AS received
               FROM links JOIN scores s ON s.page_item = source GROUP BY target) USING (page_item)
    WHERE iteration < 20)
SELECT page_item, score FROM scores WHERE iteration = 20
"""
