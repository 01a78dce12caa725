"""Tests for dashboard queries over stored tables, called directly and through the CLI."""

import json
from datetime import date

import pytest

from tests.support import (
    append_input_file,
    create_input_df,
    millis_at,
    run_duckdb_sql,
    collect_tuples,
)
from tillflow.cli import main, topic
from tillflow.functions.labels import AGE_BANDS
from tillflow.plans.warehouse import (
    RAW_LOGS_TO_DAILY_ACTIVES_SQL,
    live_warehouse_serving,
)
from tillflow.reports.audience import backfill_first_visits, get_first_visit_table
from tillflow.serving import dashboard as dashboard_module
from tillflow.serving.dashboard import Dashboard
from tillflow.sources.topics import FileTopic, KafkaTopic
from tillflow.streaming.daily_active import daily_active_table
from tillflow.streaming.order_wide import order_wide_table

DAY = date(2025, 3, 2)
EMPTY_DAY = date(2020, 1, 1)


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return str(tmp_path_factory.mktemp("served"))


@pytest.fixture(scope="module")
def dashboard(spark, output):
    dashboard = Dashboard(
        daily_active_table(spark, output), order_wide_table(spark, output)
    )
    visits_sql = """
        VALUES (DATE '2025-03-01', '08', 'a'), (DATE '2025-03-02', '08', 'a'),
               (DATE '2025-03-02', '09', 'b'), (DATE '2025-03-03', '09', 'c') AS v(dt, hr, mid)"""
    order_lines_sql = """
        SELECT *, DATE '2025-03-02' AS create_date FROM
        VALUES (1, 'Red Widget', 'F', 19, 1.5, 'b'), (2, 'WIDGET red', 'U', 30, 2.0, 'b'),
               (3, 'red widget', NULL, NULL, 4.0, NULL), (4, 'red widget', 'M', 31, 8.0, 'c'),
               (5, 'red widgets', 'F', 25, 16.0, 'd')
        AS l(detail_id, sku_name, user_gender, user_age, split_total_amount, create_time)"""
    dashboard.daily_active.upsert(spark.sql(visits_sql))
    dashboard.order_wide.upsert(spark.sql(order_lines_sql))
    return dashboard


def test_active_devices_by_hour(dashboard):
    hourly_rows = dashboard.active_devices(DAY).collect()
    assert [row.hr for row in hourly_rows] == [f"{hour:02}" for hour in range(24)]
    assert [tuple(row)[1:] for row in hourly_rows[7:10]] == [
        ("07", 0, 0, 2),
        ("08", 1, 1, 2),
        ("09", 1, 0, 2),
    ]


def test_spend_by_gender_and_by_age(dashboard):
    by_gender = dashboard.spend(DAY, "widget RED", "gender")
    assert collect_tuples(by_gender, "name", "value") == [("女", 1.5), ("男", 10.0)]
    by_age = dashboard.spend(DAY, "widget RED", "age").select("name", "value").collect()
    assert list(map(tuple, by_age)) == list(zip(AGE_BANDS, [1.5, 0.0, 10.0]))
    assert dashboard.spend(DAY, "?!", "gender").isEmpty()


@pytest.mark.parametrize("shallow_lines", [10_000, 0])
def test_pagination_returns_disjoint_pages_and_consistent_total(
    dashboard, monkeypatch, shallow_lines
):
    monkeypatch.setattr(dashboard_module, "SHALLOW_LINES", shallow_lines)
    pages = [
        dashboard.order_lines(DAY, "widget", page_no, page_size=3)
        for page_no in (1, 2, 10**12)
    ]
    assert [page.total for page in pages] == [4, 4, 4]
    ids_by_page = [[row.detail_id for row in page.rows.collect()] for page in pages]
    assert ids_by_page == [[4, 1, 2], [3], []]


def test_date_without_data_returns_zero_or_empty_results(dashboard):
    count_cols = ["dau_today", "dau_yesterday", "dau_total"]
    assert (
        collect_tuples(dashboard.active_devices(EMPTY_DAY), *count_cols)
        == [(0, 0, 0)] * 24
    )
    assert dashboard.spend(EMPTY_DAY, "widget", "gender").isEmpty()
    assert (
        collect_tuples(dashboard.spend(EMPTY_DAY, "widget", "age"), "value")
        == [(0.0,)] * 3
    )
    assert dashboard.order_lines(EMPTY_DAY, "widget").total == 0


def test_invalid_requests_raise_value_error(dashboard):
    with pytest.raises(ValueError, match="breakdown"):
        dashboard.spend(DAY, "widget", "province")
    for page_no, page_size in ((0, 20), (1, 0), (1, 10**9)):
        with pytest.raises(ValueError, match="at least 1"):
            dashboard.order_lines(DAY, "widget", page_no, page_size)


def test_polled_totals_converge_monotonically_while_jobs_run(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    day = date(2025, 3, 12)
    polls_df = live_warehouse_serving(spark, data_dir, day=day)
    totals = (
        polls_df.filter("panel = 'active_devices' AND name = 'total'")
        .orderBy("poll")
        .collect()
    )
    expected = (
        run_duckdb_sql(RAW_LOGS_TO_DAILY_ACTIVES_SQL, data_dir)["dt"]
        .to_pylist()
        .count(day)
    )
    assert [poll.caught_up for poll in totals] == [False] * (len(totals) - 1) + [True]
    assert [poll.value for poll in totals] == sorted(poll.value for poll in totals)
    assert totals[-1].value == expected > 0


def test_backfill_overwrites_only_requested_dates(spark, tmp_path):
    def make_views(mid, days):
        return [{"mid": mid, "ts": millis_at(days=day, hours=-8)} for day in days]

    path = str(tmp_path / "history")
    backfill_first_visits(
        create_input_df(spark, "page_log", make_views("old", range(4))), path, "+08:00"
    )
    page_log = append_input_file(tmp_path, "page_log", make_views("new", [0, 1, 3]))
    date_args = ["--first-day", "2025-03-02", "--last-day", "2025-03-03"]
    main(
        [
            "backfill",
            "--page-log",
            page_log,
            "--output",
            path,
            "--zone",
            "Asia/Shanghai",
            *date_args,
        ]
    )
    stored_rows = collect_tuples(
        get_first_visit_table(spark, path).read(), "dt", "mid", "hr"
    )
    assert [(dt.day, mid, hr) for dt, mid, hr in stored_rows] == [
        (1, "old", "00"),
        (2, "new", "00"),
        (4, "old", "00"),
    ]


def test_cli_dashboard_commands(dashboard, output, capsys):
    common_args = ["--output", output, "--date", str(DAY)]
    main(["order-lines", *common_args, "--item", "widget", "--size", "1"])
    main(["spend", *common_args, "--item", "widget", "--by", "age"])
    main(["active-devices", *common_args])
    page, spend, active_devices = map(json.loads, capsys.readouterr().out.splitlines())
    assert (page["total"], [line["detail_id"] for line in page["detail"]]) == (4, [4])
    assert spend[0] == {"name": AGE_BANDS[0], "value": 1.5}
    assert active_devices == {
        "dauTotal": 2,
        "dauTd": {"08": 1, "09": 1},
        "dauYd": {"08": 1},
    }


def test_cli_runs_job_and_query(spark, messy_dir, tmp_path):
    path_args = ["--output", f"{tmp_path}/output", "--progress", f"{tmp_path}/progress"]
    main(
        [
            "split-logs",
            "--logs",
            f"{messy_dir}/app_log.parquet",
            *path_args,
            "--catch-up",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/output/pages").count() > 0
    query_args = ["--set", "periods=2025-03-01", "--save", f"{tmp_path}/trend"]
    main(["query", "pv_trend", "--data", messy_dir, *query_args])
    assert max(collect_tuples(spark.read.parquet(f"{tmp_path}/trend"), "dt")) == (
        date(2025, 3, 1),
    )


def test_parses_topic_uris():
    assert topic("kafka://one:9092,two:9092/logs") == KafkaTopic(
        "one:9092,two:9092", "logs"
    )
    assert topic("hdfs:///topics/logs", 50) == FileTopic("hdfs:///topics/logs", 50)
