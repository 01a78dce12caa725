"""Catalogue reports: view-to-order conversion, market basket analysis and item PageRank."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_distinct, when

from tillflow.cluster.scratch import materialize, materialize_with_count
from tillflow.functions import money
from tillflow.functions.labels import ITEM_PAGE
from tillflow.operators.baskets import rank_cooccurring_items
from tillflow.operators.enrich import look_up
from tillflow.operators.graph import page_rank
from tillflow.operators.ranking import get_latest_per_id
from tillflow.operators.sessions import VisitSessions
from tillflow.operators.skew import HotKeys, skew_join
from tillflow.operators.timeline import last_non_null


def compare_views_to_orders(
    views: DataFrame, lines: DataFrame, skus: DataFrame
) -> DataFrame:
    """Return product page views, viewers, orders, units and sales for every SKU."""
    view_metrics = (
        views.filter(col("page_id") == ITEM_PAGE)
        .groupBy("page_item")
        .agg(count("*").alias("views"), count_distinct("mid").alias("viewers"))
    )
    order_metrics = (
        get_latest_per_id(lines)
        .groupBy("sku_id")
        .agg(
            count_distinct("order_id").alias("orders"),
            F.sum("sku_num").alias("units"),
            money.total("split_total_amount").alias("amount"),
        )
    )
    metric_cols = ["views", "viewers", "orders", "units", "amount"]
    return (
        skus.selectExpr("id AS sku_id", "CAST(id AS string) AS page_item", "category")
        .join(view_metrics, "page_item", "left")
        .join(order_metrics, "sku_id", "left")
        .fillna(0, metric_cols)
        .selectExpr(
            "sku_id",
            "category",
            *metric_cols,
            "try_divide(orders, views) AS orders_per_view",
        )
    )


def find_bought_together(
    lines: DataFrame, top_n: int = 7, min_cooccurrences: int = 2
) -> DataFrame:
    """Return the most frequently co-purchased SKUs for each SKU, with confidence and lift."""
    purchases = get_latest_per_id(lines).selectExpr(
        "order_id AS basket", "sku_id AS item"
    )
    basket_items = materialize(purchases.dropna().distinct())
    basket_count = basket_items.select("basket").distinct().count()
    ranked = rank_cooccurring_items(basket_items, top_n, min_cooccurrences)
    for join_key in ("item", "other"):
        items = basket_items.select(col("item").alias(join_key))
        item_counts = items.groupBy(join_key).agg(
            count("*").alias(f"{join_key}_baskets")
        )
        ranked = skew_join(
            ranked, item_counts, [join_key], hot=HotKeys(items, [join_key])
        )
    return ranked.selectExpr(
        "item AS sku_id",
        "rank",
        "other AS other_sku_id",
        "together",
        "together / item_baskets AS confidence",
        f"together / item_baskets * {basket_count} / other_baskets AS lift",
    )


def mine_frequent_category_sets(
    lines: DataFrame,
    skus: DataFrame,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(2, 1000),
) -> DataFrame:
    """Mine frequent category itemsets of any size from orders using FP-growth.

    Basket size is bounded by the number of categories, regardless of an order's line count.
    """
    categorised = look_up(
        get_latest_per_id(lines), "sku_id", skus.select("id", "category"), lines
    )
    baskets, basket_count = materialize_with_count(
        categorised.dropna(subset=["order_id", "category"])
        .groupBy("order_id")
        .agg(collect_set("category").alias("items"))
        .drop("order_id")
    )
    min_count = max(min_baskets, ceil(min_support * basket_count))
    # Subtract 0.5 so that rounding inside FP-growth cannot raise the count threshold.
    support = min(1.0, (min_count - 0.5) / max(basket_count, 1))
    itemsets = FPGrowth(minSupport=support).fit(baskets).freqItemsets
    return itemsets.filter(col("freq") >= min_count).selectExpr(
        "array_join(sort_array(items), '|') AS categories",
        "size(items) AS set_size",
        "freq AS baskets",
        f"try_divide(freq, {basket_count}) AS support",
    )


def compute_item_page_rank(views: DataFrame) -> DataFrame:
    """Compute item PageRank, using transitions between product pages in a session as edges."""
    item = when(col("page_id") == ITEM_PAGE, col("page_item"))
    edges = materialize(
        VisitSessions(views)
        .views(source=last_non_null(item).before())
        .filter(item.isNotNull())
        .groupBy("source", col("page_item").alias("target"))
        .agg(count("*").alias("weight"))
    )
    nodes = edges.selectExpr("target AS node").distinct()
    return page_rank(nodes, edges.filter("source != target")).withColumnRenamed(
        "node", "page_item"
    )
