"""Recommend items from the item groups that each buyer purchases from repeatedly.

Order lines have no category, so groups are inferred: an item's group (the `shelf` column) is the
token in its name with the highest buyer loyalty. An item's score is the buyer's share of purchases
in that group times the item's share of the group. There is no item-item or buyer-item cross join,
so the cost scales only with the number of purchases.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode_outer,
    expr,
    lit,
    when,
)

from tillflow.cluster.scratch import materialize, materialize_with_count, write_table
from tillflow.cluster.threads import run_concurrently
from tillflow.functions.columns import union_all
from tillflow.functions.text import tokens
from tillflow.operators.orders import get_latest_orders
from tillflow.operators.ranking import (
    first_per_key,
    get_latest_per_id,
    get_top_n_per_key,
)
from tillflow.operators.skew import HotKeys, skew_join
from tillflow.operators.timeline import Timeline, running_sum

# Fallback group containing every item. It has the weight of one purchase and pads short lists.
GLOBAL_GROUP = ""

# Smoothing prior: a token's loyalty is computed with this many extra non-repeat purchases.
LOYALTY_PRIOR = 20

RANKS_PER_BLOCK = 16


def recommend_items(
    headers: DataFrame,
    lines: DataFrame,
    cutoff: date,
    output_path: str,
    top_n: int = 10,
) -> DataFrame:
    """Return each buyer's `top_n` items that others purchased before `cutoff` and they did not.

    Writes `recommendations` and `quality` under `output_path`. `quality` counts the buyers who
    later purchased a recommended item, against a baseline of best-sellers they did not yet own.
    """
    purchases = _build_purchases(headers, lines)
    train_purchases = purchases.filter(col("create_date") < cutoff)
    user_items, num_user_items = materialize_with_count(
        train_purchases.select("user_id", "sku_id").distinct()
    )
    item_groups = _assign_item_groups(train_purchases, user_items, num_user_items)
    candidates = materialize(_generate_candidates(user_items, item_groups, top_n))

    scores = candidates.groupBy("user_id", "sku_id").agg(F.sum("score").alias("score"))
    ranked = get_top_n_per_key(scores, ["user_id"], [desc("score"), "sku_id"], top_n)
    recommendations = ranked.select("user_id", "rank", "sku_id", "score")
    recommendations = write_table(recommendations, f"{output_path}/recommendations")

    global_candidates = candidates.filter(col("shelf") == GLOBAL_GROUP)
    best_sellers = get_top_n_per_key(global_candidates, ["user_id"], ["place"], top_n)
    test_purchases = purchases.filter(col("create_date") >= cutoff)
    write_table(
        _count_hits(user_items, test_purchases, recommendations, best_sellers),
        f"{output_path}/quality",
    )
    return recommendations


def _build_purchases(headers: DataFrame, lines: DataFrame) -> DataFrame:
    orders = (
        get_latest_orders(headers)
        .selectExpr("id AS order_id", "user_id", "create_date")
        .dropna()
    )
    items = (
        get_latest_per_id(lines)
        .select("order_id", "sku_id", "sku_name")
        .dropna(subset="sku_id")
    )
    return materialize(
        skew_join(items, orders, ["order_id"], hot=HotKeys(lines, ["order_id"]))
    )


def _assign_item_groups(
    purchases: DataFrame, user_items: DataFrame, num_user_items: int
) -> DataFrame:
    """Return (`sku_id`, `shelf`) rows mapping each item to its inferred and global groups."""
    name_counts = purchases.groupBy("sku_id", "sku_name").count()
    names = first_per_key(
        name_counts, ["sku_id"], [desc("count"), asc_nulls_last("sku_name")]
    )
    token_col = explode_outer(array_distinct(tokens("sku_name"))).alias("shelf")
    item_tokens = materialize(names.select("sku_id", token_col))

    item_counts = user_items.groupBy("user_id").agg(count("*").alias("items"))
    with_counts = skew_join(user_items, item_counts, ["user_id"])
    with_token = skew_join(
        with_counts.filter("items > 1"),
        item_tokens,
        ["sku_id"],
        hot=HotKeys(user_items, ["sku_id"]),
    )
    # Loyalty is the probability that a buyer's other items share the token, minus its base rate.
    repeat_rate = (
        f"sum(count * (count - 1) / (items - 1)) / (sum(count) + {LOYALTY_PRIOR})"
    )
    loyalty = (
        with_token.groupBy("user_id", "items", "shelf")
        .count()
        .groupBy("shelf")
        .agg(
            expr(
                f"round({repeat_rate} - try_divide(sum(count), {num_user_items}), 9) AS loyalty"
            )
        )
    )
    scored_tokens = skew_join(item_tokens, loyalty, ["shelf"])
    inferred_groups = first_per_key(
        scored_tokens, ["sku_id"], [desc("loyalty"), "shelf"]
    )
    global_items = item_tokens.select("sku_id", lit(GLOBAL_GROUP)).distinct()
    return materialize(inferred_groups.select("sku_id", "shelf").union(global_items))


def _generate_candidates(
    user_items: DataFrame, item_groups: DataFrame, top_n: int
) -> DataFrame:
    """Score at least the `top_n` best-selling unpurchased items in each of a buyer's groups."""
    group_purchases = skew_join(user_items, item_groups, ["sku_id"])
    ranked_items, candidate_ranks = run_concurrently(
        user_items.sparkSession,
        lambda: _rank_items_by_popularity(group_purchases),
        lambda: _generate_candidate_ranks(group_purchases, top_n),
    )
    candidates = skew_join(candidate_ranks, ranked_items, ["shelf", "place"])
    unpurchased = candidates.join(user_items, ["user_id", "sku_id"], "left_anti")
    return unpurchased.selectExpr(
        "user_id", "sku_id", "shelf", "place", "weight * share AS score"
    )


def _rank_items_by_popularity(group_purchases: DataFrame) -> DataFrame:
    """Return each item's rank (`place`) by descending buyer count and its `share` of the group."""
    sales = materialize(
        group_purchases.groupBy("shelf", "sku_id").agg(
            expr("-count(*) AS minus_buyers")
        )
    )
    totals = sales.groupBy("shelf").agg(F.sum("minus_buyers").alias("minus_all"))
    ranked = Timeline(sales, ["shelf"], ["minus_buyers", "sku_id"]).scan(
        skew_join(sales, totals, ["shelf"]), place=running_sum(lit(1))
    )
    share = expr("minus_buyers / minus_all AS share")
    return materialize(ranked.select("shelf", "place", "sku_id", share))


def _generate_candidate_ranks(group_purchases: DataFrame, top_n: int) -> DataFrame:
    """Generate ranks 1 to n + `top_n` for each group in which a buyer owns n items.

    At least `top_n` of those ranks are not owned by the buyer. A reseller may own most of the
    catalogue, so ranks are generated in blocks to spread the work across tasks.
    """
    user_groups = group_purchases.groupBy("user_id", "shelf").agg(
        when(col("shelf") == GLOBAL_GROUP, 1).otherwise(count("*")).alias("weight"),
        (count("*") + top_n).alias("last"),
    )
    blocks = user_groups.selectExpr(
        "*", f"explode(sequence(1, last, {RANKS_PER_BLOCK})) AS first"
    )
    ranks_expr = (
        f"explode(sequence(first, least(first + {RANKS_PER_BLOCK - 1}, last))) AS place"
    )
    return materialize(
        blocks.hint("rebalance").selectExpr("user_id", "shelf", "weight", ranks_expr)
    )


def _count_hits(
    user_items: DataFrame,
    test_purchases: DataFrame,
    recommendations: DataFrame,
    best_sellers: DataFrame,
) -> DataFrame:
    sources = {
        "owned": user_items,
        "later": test_purchases,
        "listed": recommendations,
        "best_seller": best_sellers,
    }
    item_flags = (
        union_all(df.withColumn("mark", lit(name)) for name, df in sources.items())
        .groupBy("user_id", "sku_id")
        .agg(*(bool_or(col("mark") == name).alias(name) for name in sources))
    )
    buyer_flags = item_flags.groupBy("user_id").agg(
        expr("bool_or(owned) AND bool_or(later AND NOT owned) AS tested"),
        expr("bool_or(later AND listed) AS hit"),
        expr("bool_or(later AND best_seller) AS best_seller_hit"),
    )
    return buyer_flags.agg(
        count_if("tested").alias("test_users"),
        count_if("hit").alias("hits"),
        count_if("best_seller_hit").alias("best_seller_hits"),
    )
