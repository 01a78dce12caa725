"""Test distributed algorithms against brute-force results and on worst-case inputs."""

import random
from collections import Counter
from itertools import permutations

import pytest

from tests.support import create_input_df, settings, collect_tuples
from tillflow.cluster.scratch import materialize
from tillflow.operators import baskets
from tillflow.operators.graph import connected_components
from tillflow.operators.sessions import VisitSessions
from tillflow.reports.audience import resolve_identities


@pytest.mark.parametrize("edges_per_batch", ["16", "10000"])
def test_connected_components_of_long_chain_star_and_pair(spark, edges_per_batch):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, leaf) for leaf in range(1001, 1200)]
    edges_df = spark.createDataFrame(
        [*chain, *star, (-1, -2), (-2, -1), (-1, -1)], "a long, b long"
    )
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch}
    ):
        components_df = connected_components(edges_df)
    nodes_by_component = {}
    for node, component in components_df.select("node", "component").collect():
        nodes_by_component.setdefault(component, set()).add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        {-2, -1},
        set(range(301)),
        set(range(1000, 1200)),
    ]


def test_identity_resolution_excludes_public_devices(spark):
    logins = [("public", user_id) for user_id in range(21)] + [
        ("family", user_id) for user_id in range(20)
    ]
    logins += [("own", 20), ("own", "020"), ("second", 19), ("stranger", 99), (None, 3)]
    views_df = create_input_df(
        spark,
        "page_log",
        [{"mid": mid, "user_id": str(user_id)} for mid, user_id in logins],
    )
    users_df = create_input_df(
        spark, "user_info", [{"id": user_id} for user_id in range(21)]
    )
    assert collect_tuples(resolve_identities(views_df, users_df)) == [
        ("family", 0, 2, 20),
        ("own", 20, 1, 1),
        ("second", 0, 2, 20),
    ]


@pytest.mark.parametrize(
    "sizes",
    [[60, 60, 55] + [3] * 40, [25] * 12 + [2] * 30, [50, 40, 30] + [9] * 14 + [3] * 20],
)
def test_cooccurrence_ranking_matches_brute_force(spark, monkeypatch, sizes):
    monkeypatch.setattr(baskets, "CLASSES_PER_BLOCK", 4)
    rng = random.Random(len(sizes))
    orders = [rng.sample(range(60), size) for size in sizes]
    pair_counts = Counter(pair for items in orders for pair in permutations(items, 2))
    expected = []
    for item in range(60):
        candidates = sorted((-pair_counts[item, other], other) for other in range(60))
        top_items = [
            (other, -neg_count)
            for neg_count, other in candidates[:3]
            if -neg_count >= 2
        ]
        expected += [(item, rank, *entry) for rank, entry in enumerate(top_items, 1)]

    rows = [(basket, item) for basket, items in enumerate(orders) for item in items]
    basket_items_df = materialize(spark.createDataFrame(rows, "basket long, item long"))
    ranked_df = baskets.rank_cooccurring_items(
        basket_items_df, partners=3, least_shared=2, small_basket=4
    )
    assert collect_tuples(ranked_df, "item", "rank", "other", "together") == expected


def test_cooccurrence_avoids_enumerating_all_pairs_for_full_catalog_orders(spark):
    basket_items_df = materialize(
        spark.range(200_000).selectExpr("id % 2 AS basket", "id DIV 2 AS item")
    )
    ranked_df = baskets.rank_cooccurring_items(
        basket_items_df, partners=2, least_shared=2
    ).filter("item IN (1, 99999)")
    assert collect_tuples(ranked_df, "item", "other") == [
        (1, 0),
        (1, 2),
        (99_999, 0),
        (99_999, 1),
    ]


def test_cooccurrence_scales_to_large_order_whose_items_have_distinct_basket_sets(
    spark,
):
    side = 35
    items_df = spark.range(side**3).selectExpr("id AS item")
    # Treat items as cells of a cube. Each belongs to the large order and to one smaller order
    # per axis, so no two items have the same set of baskets.
    basket_ids_expr = f"""array(-1, 3 * (item DIV {side}), 3 * (item % {side**2}) + 1,
                      3 * (item DIV {side**2} * {side} + item % {side}) + 2)"""
    basket_items_df = materialize(
        items_df.selectExpr(f"explode({basket_ids_expr}) AS basket", "item")
    )
    ranked_df = baskets.rank_cooccurring_items(
        basket_items_df, partners=2, least_shared=2
    )
    item = side**2 + side + 1
    top_items = collect_tuples(ranked_df.filter(f"item = {item}"), "other", "together")
    assert top_items == [(side + 1, 2), (side**2 + 1, 2)]


def test_funnel_depth_is_tracked_across_session_chunks(spark, as_if_huge):
    paths_by_device = {
        "paid": ["home", "good_detail", "cart", "trade", "payment"],
        "backwards": ["payment", "trade", "cart", "good_detail", "home"],
        "skipped": ["cart", "home", "good_detail", "trade", "payment"],
    }
    views = [
        {"mid": mid, "ts": 1, "last_page_id": "", "page_id": page}
        for mid, path in paths_by_device.items()
        for stage in path
        for page in [stage] + ["search"] * 8
    ]
    depths_df = VisitSessions(create_input_df(spark, "page_log", views)).funnel_depths()
    assert collect_tuples(depths_df, "mid", "depth") == [
        ("backwards", 1),
        ("paid", 5),
        ("skipped", 2),
    ]
