"""Model page flow as a Markov chain to get the probability of reaching payment from each page.

The linear system is solved by block Jacobi iteration. Each channel's pages are ranked by views and
partitioned into blocks of bounded size. An iteration solves each block exactly, including its
cycles and dead ends, and propagates only the flow between blocks. Most channels fit in one block
and converge in one iteration. A long tail of rare pages adds a few more, only for affected blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from tillflow.cluster.scratch import materialize
from tillflow.cluster.workers import prepare_workers
from tillflow.functions.labels import PAYMENT_PAGE
from tillflow.operators.sessions import VisitSessions
from tillflow.operators.skew import HotKeys, skew_join
from tillflow.operators.timeline import (
    Timeline,
    first_non_null,
    last_non_null,
    running_max,
    running_sum,
)

PAGES_PER_BLOCK = 1_000

# Relative convergence tolerance: stop when no page's probability grows by more than this fraction.
TOLERANCE = 1e-13


def compute_payment_probabilities(
    views: DataFrame, block_size: int = PAGES_PER_BLOCK
) -> DataFrame:
    """Return the view count and probability of reaching payment for each channel and page."""
    prepare_workers(views.sparkSession)
    transition_counts = materialize(_count_transitions(views))
    pages = materialize(_assign_page_states(transition_counts, block_size))
    edges = materialize(_compute_transition_probabilities(transition_counts, pages))
    intra_block_edges = edges.where("state.block = next.block").selectExpr(
        "state.*", "next.place AS next_place", "share"
    )
    cross_block_edges = edges.where("state.block != next.block")
    hot_keys = HotKeys(cross_block_edges, ["next"])

    payment_pages = pages.where(col("page.page_id") == PAYMENT_PAGE)
    inflow = payment_pages.selectExpr("state", "1D AS inflow")
    probabilities = payment_pages.selectExpr("state", "0D AS chance")
    while not inflow.isEmpty():
        increments = materialize(
            _compute_probability_increments(intra_block_edges, inflow)
        )
        by_state = probabilities.union(increments).groupBy("state")
        probabilities = materialize(by_state.agg(F.sum("chance").alias("chance")))
        inflow = materialize(
            skew_join(
                cross_block_edges,
                increments.withColumnRenamed("state", "next"),
                ["next"],
                hot=hot_keys,
            )
            .groupBy("state")
            .agg(expr("sum(share * gain) AS inflow"))
            .join(probabilities, "state", "left")
            .where(f"inflow > {TOLERANCE} * coalesce(chance, 0)")
        )
    joined = pages.join(probabilities, "state", "left")
    return joined.selectExpr(
        "page.*", "views", "least(coalesce(chance, 0D), 1D) AS chance"
    )


def _count_transitions(views: DataFrame) -> DataFrame:
    """Count views by channel, previous page and page, through each session's first payment."""
    session_views = VisitSessions(views).views(
        opening=first_non_null(struct("channel")),
        source=last_non_null("page_id").before(),
        paid=running_max(col("page_id") == PAYMENT_PAGE).before(),
    )
    eligible_views = session_views.where("page_id IS NOT NULL AND paid IS NOT TRUE")
    return eligible_views.groupBy("opening.channel", "source", "page_id").agg(
        count("*").alias("moves")
    )


def _assign_page_states(transition_counts: DataFrame, block_size: int) -> DataFrame:
    """Return each channel's `page` with its `views` and `state` (a block and an index in it)."""
    pages = transition_counts.groupBy("channel", "page_id").agg(
        (-F.sum("moves")).alias("rarity")
    )
    timeline = Timeline(pages, ["channel"], ["rarity", "page_id"])
    block_expr = f"struct(channel, (rank - 1) div {block_size} AS number)"
    return timeline.scan(pages, rank=running_sum(lit(1))).selectExpr(
        "struct(channel, page_id) AS page",
        "-rarity AS views",
        f"struct({block_expr} AS block, (rank - 1) % {block_size} AS place) AS state",
    )


def _compute_transition_probabilities(
    transition_counts: DataFrame, pages: DataFrame
) -> DataFrame:
    """Compute the transition probability (`share`) from each `state` to each `next` state."""
    edges = transition_counts.where("source IS NOT NULL").selectExpr(
        "struct(channel, source AS page_id) AS page",
        "struct(channel, page_id) AS target",
        "moves",
    )
    targets = pages.selectExpr("page AS target", "state AS next")
    state_edges = skew_join(skew_join(edges, pages, ["page"]), targets, ["target"])
    return state_edges.selectExpr("state", "next", "moves / views AS share")


def _compute_probability_increments(
    intra_block_edges: DataFrame, inflow: DataFrame
) -> DataFrame:
    """Solve the blocks that have inflow and return the probability increment (`gain`) per state."""
    active_edges = intra_block_edges.join(
        inflow.select("state.block").distinct(), "block", "left_semi"
    )
    equations = active_edges.unionByName(
        inflow.select("state.*", "inflow"), allowMissingColumns=True
    )
    return (
        equations.select("block.*", "place", "next_place", "share", "inflow")
        .groupBy("channel", "number")
        .applyInPandas(
            _solve_block, "channel string, number long, place long, gain double"
        )
        .selectExpr("struct(struct(channel, number) AS block, place) AS state", "gain")
    )


def _solve_block(block: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Solve for the probability increments of a block's pages that can reach a page with inflow."""
    edges = rows.dropna(subset="share")
    inflow_rows = rows.dropna(subset="inflow")
    size = 1 + int(rows[["place", "next_place"]].max(axis=None))
    transitions = np.zeros((size, size))
    inflow = np.zeros(size)
    transitions[edges["place"], edges["next_place"].astype(int)] = edges["share"]
    inflow[inflow_rows["place"]] = inflow_rows["inflow"]

    can_reach = frontier = inflow > 0
    while frontier.any():
        frontier = transitions[:, frontier].any(axis=1) & ~can_reach
        can_reach = can_reach | frontier
    gain = np.linalg.solve(
        np.eye(can_reach.sum()) - transitions[np.ix_(can_reach, can_reach)],
        inflow[can_reach],
    )
    channel, block_number = block
    result = {
        "channel": channel,
        "number": block_number,
        "place": np.flatnonzero(can_reach),
        "gain": gain,
    }
    return pd.DataFrame(result)
