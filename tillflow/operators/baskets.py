"""Compute exact top co-occurring items without enumerating every item pair in large baskets.

Pairs are counted directly only in small baskets, where each row yields a bounded number of them.
Larger baskets are processed in size tiers. Within a tier, items that appear in exactly the same
baskets of that size or larger form an equivalence class. Co-occurrences are counted between
classes, and only the lowest few item IDs in a class can win a tie. An order containing the entire
catalogue is therefore a single class, with cost linear in its row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    lit,
    xxhash64,
)

from tillflow.cluster.scratch import materialize
from tillflow.functions.columns import union_all
from tillflow.operators.ranking import get_top_n_per_key
from tillflow.operators.skew import HotKeys, skew_join

SMALL_BASKET = 32
CLASSES_PER_BLOCK = 512


class _BasketTier(NamedTuple):
    """A tier's `item` to `class` (lowest member) mapping and `shared` baskets per class pair."""

    classes: DataFrame
    shared: DataFrame


def rank_cooccurring_items(
    basket_items: DataFrame,
    partners: int,
    least_shared: int,
    small_basket: int = SMALL_BASKET,
) -> DataFrame:
    """Rank each `item`'s `other` items by shared basket count (`together`), then by lowest ID.

    `basket_items` is a materialized table of distinct (`basket`, `item`) rows. Each tier's basket
    sizes are `small_basket` times those of the tier below.
    """
    hot_keys = HotKeys(basket_items, ["basket"])
    sizes = basket_items.groupBy("basket").count().filter(col("count") > small_basket)
    large_baskets = materialize(
        sizes.selectExpr("basket", f"floor(log({small_basket}, count)) AS level")
    )

    def filter_by_baskets(baskets: DataFrame, how: str = "left_semi") -> DataFrame:
        return skew_join(basket_items, baskets, ["basket"], how, hot_keys)

    tiers: list[_BasketTier] = []
    candidates = []
    for (level,) in sorted(
        large_baskets.select("level").distinct().collect(), reverse=True
    ):
        classes = _classes(
            filter_by_baskets(large_baskets.filter(col("level") >= level))
        )
        members = skew_join(
            filter_by_baskets(large_baskets.filter(col("level") == level)),
            classes,
            ["item"],
        )
        shared_counts = materialize(_count_class_cooccurrences(members))
        class_pairs = _add_tier_counts(
            shared_counts.toDF("item", "other", "together"), tiers
        )
        frequent_pairs = class_pairs.filter(col("together") >= least_shared)
        candidates.append(_get_top_partners_by_class(frequent_pairs, classes, partners))
        tiers.append(_BasketTier(classes, shared_counts))

    pair_counts = _count_pairs(filter_by_baskets(large_baskets, "left_anti"))
    if tiers:
        # A pair's count is complete in the lowest tier it occurs in and an undercount in others.
        all_pairs = union_all(
            [_add_tier_counts(materialize(pair_counts), tiers), *candidates]
        )
        pair_counts = all_pairs.groupBy("item", "other").agg(
            F.max("together").alias("together")
        )
    frequent_pairs = pair_counts.filter(col("together") >= least_shared)
    return get_top_n_per_key(
        frequent_pairs, ["item"], [desc("together"), "other"], partners
    )


def _count_pairs(small_basket_items: DataFrame) -> DataFrame:
    return (
        small_basket_items.groupBy("basket")
        .agg(collect_list("item").alias("items"))
        .selectExpr("explode(items) AS item", "items")
        .selectExpr("item", "explode(items) AS other")
        .filter("item != other")
        .groupBy("item", "other")
        .agg(count("*").alias("together"))
    )


def _classes(basket_items: DataFrame) -> DataFrame:
    """Group items by a 128-bit fingerprint of their basket set, without collecting the set."""
    hashes = (F.hex(bit_xor(xxhash64("basket", lit(seed)))) for seed in (1, 2))
    fingerprints = materialize(
        basket_items.groupBy("item").agg(concat_ws("-", *hashes).alias("mark"))
    )
    class_ids = fingerprints.groupBy("mark").agg(F.min("item").alias("class"))
    return materialize(
        skew_join(fingerprints, class_ids, ["mark"]).select("item", "class")
    )


def _count_class_cooccurrences(classified_items: DataFrame) -> DataFrame:
    """Count baskets `shared` by each class pair, tiling the self-join to spread it across tasks."""
    members = materialize(classified_items.select("basket", "class").distinct())
    num_blocks = ceil(count("*") / CLASSES_PER_BLOCK).alias("blocks")
    tiled = skew_join(
        members, members.groupBy("basket").agg(num_blocks), ["basket"]
    ).selectExpr(
        "basket",
        "class",
        "pmod(xxhash64(class), blocks) AS row",
        "explode(sequence(0, blocks - 1)) AS col",
    )
    transposed = tiled.selectExpr(
        "basket", "class AS other_class", "col AS row", "row AS col"
    )
    class_pairs = tiled.join(transposed.hint("merge"), ["basket", "row", "col"])
    return class_pairs.groupBy("class", "other_class").agg(count("*").alias("shared"))


def _add_tier_counts(pairs: DataFrame, tiers: Sequence[_BasketTier]) -> DataFrame:
    """Add each pair's shared basket counts from the given tiers to `together`."""
    for tier in tiers:
        other_classes = tier.classes.toDF("other", "other_class")
        with_classes = skew_join(pairs, tier.classes, ["item"], "left")
        with_classes = skew_join(
            with_classes, other_classes, ["other"], "left", HotKeys(pairs, ["other"])
        )
        with_counts = skew_join(
            with_classes, tier.shared, ["class", "other_class"], "left"
        )
        total_expr = "together + coalesce(shared, 0) AS together"
        pairs = materialize(with_counts.selectExpr("item", "other", total_expr))
    return pairs


def _get_top_partners_by_class(
    class_pairs: DataFrame, classes: DataFrame, partners: int
) -> DataFrame:
    """Return each item's top co-occurring items using class-level counts."""
    # Keep one extra candidate, because an item can appear in its own class's top results.
    limit = partners + 1
    top_members = get_top_n_per_key(
        classes.toDF("other", "other_class"), ["other_class"], ["other"], limit
    )
    class_counts = class_pairs.toDF("class", "other_class", "together")
    candidates = skew_join(class_counts, top_members.drop("rank"), ["other_class"])
    top_candidates = get_top_n_per_key(
        candidates, ["class"], [desc("together"), "other"], limit
    )
    item_pairs = skew_join(classes, top_candidates, ["class"]).filter("item != other")
    return item_pairs.select("item", "other", "together")
