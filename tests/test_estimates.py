"""Tests that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.support import run_duckdb_sql
from tillflow.plans import shared_sql, traffic
from tillflow.reports.sketches import find_heavy_hitters

EXACT_VISITORS_SQL = f"""
WITH {shared_sql.DATE_RANGES_CTE}, {shared_sql.DATED_VIEWS_CTE}
SELECT days, grouping(channel) = 1 AS all_channels, channel, count(*) AS pv,
       count(DISTINCT mid) AS uv
FROM ranges JOIN views USING (dt) WHERE mid IS NOT NULL GROUP BY days, ROLLUP (channel)
"""


@pytest.fixture(params=["messy", "sample"])
def data_dir(request, messy_dir, data_root):
    return messy_dir if request.param == "messy" else str(data_root / "sf0.1")


def test_approx_unique_visitors_within_error_bounds(spark, data_dir):
    estimates = {
        row[:3]: row
        for row in traffic.approx_unique_visitors(spark, data_dir).collect()
    }
    exact_rows = run_duckdb_sql(EXACT_VISITORS_SQL, data_dir).to_pylist()
    assert len(estimates) == len(exact_rows)
    for row in exact_rows:
        estimate = estimates[row["days"], row["all_channels"], row["channel"]]
        assert estimate.pv == row["pv"]
        assert abs(estimate.uv_estimate - row["uv"]) <= max(1, 0.03 * row["uv"])


def test_approx_dwell_quantiles_within_error_bounds(spark, data_dir):
    dwell_times_sql = """SELECT page_id, list(during_time ORDER BY during_time) AS times FROM page_log
                  WHERE during_time >= 0 GROUP BY ALL"""
    times_by_page = {
        row["page_id"]: row["times"]
        for row in run_duckdb_sql(dwell_times_sql, data_dir).to_pylist()
    }
    estimates = traffic.approx_dwell_quantiles(spark, data_dir).collect()
    assert len(estimates) == 3 * len(times_by_page)
    for page_id, percentile, view_count, dwell_ms in estimates:
        times = times_by_page[page_id]
        assert view_count == len(times)
        assert (
            bisect_left(times, dwell_ms) <= (percentile / 100 + 0.001) * view_count + 1
        )
        assert (
            bisect_right(times, dwell_ms) >= (percentile / 100 - 0.001) * view_count - 1
        )


def check_heavy_hitters(heavy_hitters, values):
    counts = Counter(value for value in values if value is not None)
    total_count = counts.total()
    assert {row.value for row in heavy_hitters} >= {
        v for v, n in counts.items() if n >= 0.005 * total_count
    }
    for row in heavy_hitters:
        assert (
            row.field_rows == total_count and counts[row.value] >= 0.004 * total_count
        )
        assert abs(row.estimate - counts[row.value]) <= 0.0005 * total_count


def test_heavy_hitters_within_error_bounds(spark, data_dir):
    heavy_hitters = traffic.approx_heavy_keys(spark, data_dir).collect()
    views = run_duckdb_sql("SELECT mid, user_id, page_item FROM page_log", data_dir)
    for field in views.column_names:
        check_heavy_hitters(
            [row for row in heavy_hitters if row.field == field],
            views[field].to_pylist(),
        )


def test_heavy_hitters_at_threshold_when_cardinality_exceeds_sketch_size(spark):
    df = spark.range(400_000).selectExpr(
        """CASE WHEN id % 200 = 0 THEN '' WHEN id % 252 = 1 THEN 'just too rare'
                ELSE CAST(id AS string) END AS mid"""
    )
    check_heavy_hitters(
        find_heavy_hitters(df, ["mid"]).collect(), df.toArrow()["mid"].to_pylist()
    )
