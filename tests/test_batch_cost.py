"""Tests that batches, requests and tasks process only the rows they need, not the full table."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from tests.support import settings, collect_tuples
from tillflow.operators.skew import tiled_join
from tillflow.serving.dashboard import Dashboard
from tillflow.sources.dimensions import Dimensions, dimension_store
from tillflow.streaming.daily_active import daily_active_table
from tillflow.streaming.order_wide import order_wide_table

DAY = date(2025, 3, 1)
STORED_ROW_COUNT = 100_000


@pytest.fixture(autouse=True)
def plans_as_written(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


def sum_operator_metric(df, operator, metric):
    """Execute the query and sum `metric` over all physical plan nodes named `operator`."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName() == operator:
            total += node.metrics().apply(metric).value()
    return total


def count_shuffled_rows(df):
    return sum_operator_metric(df, "Exchange", "shuffleRecordsWritten")


def test_dimension_lookup_shuffles_and_parses_only_users_in_batch(spark, tmp_path):
    users_df = spark.range(STORED_ROW_COUNT)
    users_df.selectExpr("id", "'F' AS gender").write.parquet(f"{tmp_path}/users")
    changed_keys_df = users_df.filter("id % 2 = 0").selectExpr(
        "'USER_INFO' AS dimension", "id AS row_id"
    )
    for seq, gender in enumerate("UM"):
        updates_df = changed_keys_df.withColumns(
            {"seq": lit(seq), "data": lit(f'{{"gender":"{gender}"}}')}
        )
        dimension_store(spark, f"{tmp_path}/store").upsert(updates_df, seq)

    def look_up_users():
        facts_df = spark.sql(
            "VALUES '7', '07', '8', '8', 'guest', NULL AS facts(user_id)"
        )
        return Dimensions(f"{tmp_path}/users", "", f"{tmp_path}/store").users(
            spark, of=facts_df
        )

    assert collect_tuples(look_up_users(), "id", "gender") == [("7", "F"), ("8", "M")]
    assert count_shuffled_rows(look_up_users()) <= 3
    assert sum_operator_metric(look_up_users(), "Generate", "numOutputRows") == 2


def test_batches_and_requests_do_not_shuffle_full_day_of_rows(spark, tmp_path):
    dashboard = Dashboard(
        *(
            make_table(spark, str(tmp_path))
            for make_table in (daily_active_table, order_wide_table)
        )
    )
    initial_df = spark.range(STORED_ROW_COUNT).selectExpr(
        *(f"DATE '{DAY}' AS {name}" for name in ("dt", "create_date")),
        *(f"id AS {name}" for name in ("id", "mid", "seq", "detail_id")),
        "'08' AS hr",
        "'mug' AS sku_name",
        "'F' AS user_gender",
        "1D AS split_total_amount",
    )
    updates_df = initial_df.filter("id = 5").withColumns(
        {"hr": lit("07"), "sku_name": lit("jug")}
    )
    for table in (dashboard.daily_active, dashboard.order_wide):
        for batch_id in range(2):
            table.upsert(initial_df.filter(f"id % 2 = {batch_id}"), batch_id, new=True)
        table.upsert(updates_df, 2)

    lookup_keys_df = updates_df.selectExpr("dt", "string(mid)")
    assert (
        count_shuffled_rows(
            dashboard.daily_active.matching(lookup_keys_df, ["mid", "dt"])
        )
        <= 2
    )
    assert count_shuffled_rows(dashboard.active_devices(DAY)) < 200
    assert count_shuffled_rows(dashboard.spend(DAY, "mug", "gender")) < 50
    assert count_shuffled_rows(dashboard.order_lines(DAY, "mug").rows) <= 2
    hourly_counts = collect_tuples(dashboard.active_devices(DAY), "hr", "dau_today")
    assert hourly_counts[7:9] == [("07", 1), ("08", STORED_ROW_COUNT - 1)]
    assert collect_tuples(dashboard.spend(DAY, "mug", "gender"), "value") == [
        (STORED_ROW_COUNT - 1,)
    ]


def test_tiled_join_spreads_many_to_many_hot_key_across_partitions(spark, as_if_huge):
    names_df = spark.range(61).selectExpr(
        "IF(id < 60, 'hot', 'cold') AS token", "id AS name"
    )
    phrases_df = spark.range(42).selectExpr(
        "IF(id < 40, 'hot', 'cold') AS token", "id AS phrase"
    )
    joined_df = tiled_join(names_df, phrases_df, ["token"])
    assert collect_tuples(joined_df) == collect_tuples(
        names_df.join(phrases_df, "token")
    )
    max_partition_rows = (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < 60 * 40 / 4
