"""Approximate aggregations using bounded-size sketches built before any shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from tillflow.functions.times import event_date
from tillflow.operators.visits import HAS_DEVICE_AND_TIME
from tillflow.reports.periods import Periods

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
VISITOR_SKETCH_BITS = 14

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# With this many counters, the error in a value's count is under 0.05% of all rows.
HEAVY_HITTER_COUNTERS = 6_000
HEAVY_HITTER_THRESHOLD = 0.0045


def build_visitor_sketches(views: DataFrame) -> DataFrame:
    """Return the view count and a HyperLogLog sketch of device ids per date and channel."""
    # Hash the device ids first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("mid"), VISITOR_SKETCH_BITS).alias("devices")
    grouped = views.filter(HAS_DEVICE_AND_TIME).groupBy(
        event_date("ts").alias("dt"), "channel"
    )
    return grouped.agg(count("*").alias("pv"), sketch)


def estimate_unique_visitors(sketches: DataFrame, periods: Periods) -> DataFrame:
    """Return view counts and estimated distinct devices per period, by channel and overall."""
    group_cols = ("days", "channel")
    grouped = periods.assign(sketches).groupingSets(
        [group_cols, ("days",)], *group_cols
    )
    return grouped.agg(
        (grouping("channel") == 1).alias("all_channels"),
        F.sum("pv").alias("pv"),
        hll_sketch_estimate(hll_union_agg("devices")).alias("uv_estimate"),
    ).select("days", "all_channels", "channel", "pv", "uv_estimate")


def estimate_dwell_quantiles(
    views: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate dwell time percentiles for each page, excluding negative durations."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("during_time", fractions, QUANTILE_ACCURACY).alias(
        "quantiles"
    )
    grouped = views.filter("during_time >= 0").groupBy("page_id")
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "quantiles"))
    return (
        grouped.agg(count("*").alias("views"), quantiles)
        .select("page_id", "views", by_percentile.alias("percent", "dwell_ms"))
        .select("page_id", "percent", "views", "dwell_ms")
    )


def find_heavy_hitters(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Find the frequent values of each string column in `fields` in a single pass.

    Includes every value in at least 0.5% of a column's non-null rows, and none below 0.4%.
    """
    top_k = int(1 / HEAVY_HITTER_THRESHOLD) + 1
    values = df.unpivot([], list(fields), "field", "value").filter("value IS NOT NULL")
    return (
        values.groupBy("field")
        .agg(
            count("*").alias("field_rows"),
            expr(f"approx_top_k(value, {top_k}, {HEAVY_HITTER_COUNTERS}) AS frequent"),
        )
        .selectExpr("field", "field_rows", "inline(frequent) AS (value, estimate)")
        .filter(col("estimate") >= HEAVY_HITTER_THRESHOLD * col("field_rows"))
        .select("field", "value", "field_rows", "estimate")
    )
