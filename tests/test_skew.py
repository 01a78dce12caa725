"""Tests that skew handling distributes hot keys across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, last, lit, row_number, spark_partition_id

from tests.support import get_physical_plan, settings, collect_tuples
from tillflow.operators import skew
from tillflow.operators.ranking import get_latest_per_id
from tillflow.operators.skew import PIECE_ROWS_SETTING, HotKeys, skew_join
from tillflow.operators.timeline import (
    Timeline,
    first_non_null,
    last_non_null,
    running_max,
    running_sum,
)


@pytest.fixture
def events(spark):
    """Return 3,000 skewed rows: a third have key 0 and a sixth have a null key."""
    return spark.range(3_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN pmod(hash(id), 400) END AS key",
        "nullif(pmod(hash(id, 1), 40), 0) AS ts",
        "id AS seq",
        "nullif(pmod(hash(id, 2), 4), 0) AS value",
        "pmod(hash(id, 3), 90) = 0 AS restart",
    )


def get_max_task_share(spark, df):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_detects_hot_keys_only_above_threshold(spark, events):
    assert not HotKeys(events, ["key"]).found
    with settings(spark, {PIECE_ROWS_SETTING: "100"}):
        assert collect_tuples(HotKeys(events, ["key"]).pieces, "key") == [(None,), (0,)]


@pytest.mark.parametrize("restarts", [False, True])
def test_split_timeline_matches_standard_window(events, as_if_huge, restarts):
    key_window = Window.partitionBy("key").orderBy("ts", "seq")
    is_run_start = (row_number().over(key_window) == 1) | (
        col("restart") & lit(restarts)
    )
    runs_df = events.withColumn("opens", is_run_start.cast("int"))
    runs_df = runs_df.withColumn("run_no", F.sum("opens").over(key_window))
    run_window = Window.partitionBy("key", "run_no").orderBy("ts", "seq")
    preceding_window = run_window.rowsBetween(Window.unboundedPreceding, -1)
    agg_pairs = {
        "total": (running_sum("value"), F.sum("value").over(run_window)),
        "highest": (running_max("seq").before(), F.max("seq").over(preceding_window)),
        "head": (first_non_null("value"), first("value", True).over(run_window)),
        "previous": (
            last_non_null("value").before(),
            last("value", True).over(preceding_window),
        ),
    }
    actual_df = Timeline(events, ["key"], ["ts", "seq"]).scan(
        events,
        col("restart") if restarts else None,
        **{name: running_agg for name, (running_agg, _) in agg_pairs.items()},
    )
    expected_df = runs_df.withColumns(
        {name: window_expr for name, (_, window_expr) in agg_pairs.items()}
    )
    columns = ["seq", *agg_pairs, *(["run_no"] if restarts else [])]
    assert collect_tuples(actual_df, *columns) == collect_tuples(expected_df, *columns)


def test_timeline_splits_hot_keys_across_window_partitions(spark, events):
    with settings(spark, {PIECE_ROWS_SETTING: "50"}):
        timeline = Timeline(events, ["key"], ["ts", "seq"])
    split_sizes_df = (
        timeline.scan(events, total=running_sum("value"))
        .groupBy(timeline.piece_keys)
        .count()
    )
    assert split_sizes_df.agg(F.max("count")).first()[0] <= 100


def test_timeline_supports_thousands_of_splits_per_key(spark, as_if_huge):
    df = spark.range(90_000).selectExpr("0 AS key", "id AS seq")
    numbered_df = Timeline(df, ["key"], ["seq"]).scan(df, number=running_sum(lit(1)))
    assert numbered_df.filter("number = seq + 1").count() == 90_000


def test_split_size_grows_when_split_count_is_capped(events, as_if_huge, monkeypatch):
    monkeypatch.setattr(skew, "MAX_PIECES", 10)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    timeline = Timeline(events, ["key"], ["seq"])
    numbered_df = timeline.scan(events, number=running_sum(lit(1))).filter("key = 0")
    assert 5 <= numbered_df.select(timeline.piece_keys).distinct().count() <= 15
    numbered_rows = collect_tuples(numbered_df, "seq", "number")
    assert [number for _, number in numbered_rows] == list(
        range(1, len(numbered_rows) + 1)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join_and_balances_partitions(
    spark, events, as_if_huge, how
):
    small_df = spark.range(600).selectExpr("id DIV 2 AS key", "id AS partner")
    joined_df = skew_join(events, small_df, ["key"], how)
    assert collect_tuples(joined_df) == collect_tuples(
        events.join(small_df, ["key"], how)
    )
    assert get_max_task_share(spark, joined_df) < 0.25


def test_skew_join_broadcasts_only_small_tables(spark, events):
    small_df, large_df = (
        spark.range(size).selectExpr("id AS key") for size in (10, 10**9)
    )
    assert "BuildRight" in get_physical_plan(
        skew_join(events, small_df, ["key"], "left")
    )
    assert "Broadcast" not in get_physical_plan(
        skew_join(events, large_df, ["key"], "left")
    )


def test_latest_per_id_partially_deduplicates_before_shuffle(events):
    plan = get_physical_plan(get_latest_per_id(events.withColumnRenamed("key", "id")))
    pre_shuffle_plan = plan[plan.index("Exchange") :]
    assert "WindowGroupLimit" in pre_shuffle_plan and "Partial" in pre_shuffle_plan


@pytest.mark.parametrize(
    "key",
    [
        "timestamp_micros(1741000000000000 + id)",
        "CAST(timestamp_micros(1741000000000000 + id) AS TIMESTAMP_NTZ)",
        "named_struct('turn', nullif(id, 0), 'digest', unhex(md5(string(id))))",
        "element_at(array(NULL, '', '\"é\\\\'), int(id) + 1)",
    ],
)
def test_pinned_rows_preserve_exact_key_values(spark, key):
    df = spark.range(3).selectExpr(f"{key} AS key", "id")
    pinned = skew.PinnedRows(df, ["key"])
    assert pinned.rows.orderBy("id").collect() == df.orderBy("id").collect()


def test_invalid_utf8_hot_keys_do_not_duplicate_rows(spark, as_if_huge):
    # These synthetic keys are deliberately invalid UTF-8.
    skewed_df = spark.range(100).selectExpr(
        "CAST(unhex(hex(254 + id % 2)) AS STRING) AS key", "id"
    )
    lookup_df = skewed_df.filter("id < 2").withColumnRenamed("id", "parity")
    joined_df = skew_join(skewed_df, lookup_df, ["key"])
    assert collect_tuples(joined_df, "id", "parity") == [(n, n % 2) for n in range(100)]
