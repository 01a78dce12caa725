"""Scenario tests for streaming job behavior across micro-batches."""

import json
from dataclasses import replace
from datetime import date, timedelta
from threading import Event

import pytest

from tests.support import (
    timestamp_at,
    change,
    millis_at,
    time_string_at,
    collect_tuples,
)
from tillflow.sources.topics import FileTopic
from tillflow.streaming.change_routing import ChangeRouting
from tillflow.streaming.change_state import (
    PointInTimeOrders,
    UnpaidOrders,
    UserDimension,
)
from tillflow.streaming.daily_active import DailyActive
from tillflow.streaming.job import drain, stop_between_batches
from tillflow.streaming.log_split import LogSplit
from tillflow.streaming.order_watch import UnmatchedOrderRows
from tillflow.streaming.order_wide import OrderWide
from tillflow.streaming.views import EarliestVisits, ExpiringFirstVisits, IdleSessions
from tillflow.streaming.warehouse import Warehouse, WarehouseInputs
from tillflow.streaming.watermarked import ActiveDeviceCounter


def test_default_trigger_interval_is_five_seconds(spark, shop):
    query = LogSplit(spark, shop["app_log"], *shop.locations).start()
    try:
        assert query._jsq.streamingQuery().trigger().intervalMs() == 5_000
    finally:
        query.stop()


def test_graceful_stop_completes_current_batch(spark, shop):
    batch_started = Event()

    class InstrumentedLogSplit(LogSplit):
        def process(self, batch_df, batch_id):
            batch_started.set()
            super().process(batch_df, batch_id)

    full_log = {
        "common": {},
        "page": {},
        "start": {},
        "actions": [{}],
        "displays": [{}],
    }
    shop.send(
        "app_log",
        *({"payload": json.dumps(log)} for log in (full_log, {"err": {}}, {})),
    )
    job = InstrumentedLogSplit(spark, shop["app_log"], *shop.locations)
    query = job.start()
    assert batch_started.wait(60)
    stop_between_batches(query)
    assert not query.isActive
    assert all(
        table.last_batch_id == 0 for table in job.tables() if table is not job.accepted
    )


def test_job_restores_spark_conf_and_unpersists_cached_data(spark, shop):
    shop.send("app_log", {"payload": "{}"})
    original_conf = spark.conf.getAll
    LogSplit(spark, shop["app_log"], *shop.locations).catch_up()
    assert spark.conf.getAll == original_conf
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_job_rejects_existing_output_with_missing_checkpoint(spark, shop, tmp_path):
    shop.send("page_log", {"mid": "m", "ts": 1})
    output_dir, checkpoint_dir = shop.locations
    EarliestVisits(spark, shop["page_log"], output_dir, checkpoint_dir).catch_up()
    with pytest.raises(ValueError, match="progress"):
        EarliestVisits(
            spark, shop["page_log"], output_dir, str(tmp_path / "other")
        ).catch_up()


def test_routing_config_updates_apply_to_running_job_but_not_retroactively(spark, shop):
    job = ChangeRouting(
        spark, shop["db_changes"], shop["route_config"], *shop.locations
    )
    unrouted_change = {**change("cart", id=1), "seq": 100}
    query = job.start("0 seconds")
    try:
        shop.send("db_changes", unrouted_change)
        drain(query)
        shop.list_table("cart", "fact")
        shop.list_table("cart", "dim")
        # The truncated payload is synthetic.
        shop.send(
            "db_changes",
            unrouted_change,
            change("cart", id=2),
            change("cart"),
            {"payload": "{"},
        )
        drain(query)
    finally:
        query.stop()
    facts = collect_tuples(job.facts.read(), "destination", "row_id")
    assert facts == [("DWD_CART_I", None), ("DWD_CART_I", "2")]
    assert collect_tuples(job.dimensions.read(), "dimension", "row_id") == [
        ("CART", "2")
    ]
    assert collect_tuples(job.quarantine.read(), "reason") == [
        ("malformed",),
        ("no_id",),
    ]


def test_first_visit_retains_user_attributes_as_of_its_batch(spark, shop):
    def build_page_log(mid, hours):
        view = {
            "common": {"mid": mid, "uid": 1},
            "page": {},
            "ts": millis_at(hours=hours),
        }
        return {"payload": json.dumps(view)}

    shop.send("user_info", {"id": 1, "gender": "F", "birthday": "2000-03-02"})
    shop.list_table("user_info", "dim")
    warehouse = Warehouse(
        spark, WarehouseInputs.in_folder(shop.data_dir), *shop.locations
    )
    shop.send("app_log", build_page_log("a", 10))
    warehouse.catch_up_traffic()
    shop.send("db_changes", change("user_info", "delete", id=1, gender="M"))
    shop.send("app_log", build_page_log("a", 8), build_page_log("b", 9))
    active_devices = collect_tuples(
        warehouse.catch_up_traffic(), "mid", "hr", "user_gender", "user_age"
    )
    assert active_devices == [("a", "10", "F", 24), ("b", "09", "M", None)]
    assert (
        replace(warehouse.daily_active.dimensions, apply_deletes=True)
        .users(spark)
        .isEmpty()
    )


def test_batch_spanning_midnight_writes_both_date_partitions(spark, shop):
    views = [{"mid": "m", "ts": millis_at() - 1}, {"mid": "m", "ts": millis_at()}]
    shop.send("page_log", *views, {"mid": "m", "last_page_id": "home"}, {"ts": 1})
    job = DailyActive(
        spark, shop["page_log"], shop.dimensions, *shop.locations
    ).catch_up()
    assert collect_tuples(job.table.read([date(2025, 2, 28)]), "hr") == [("23",)]
    assert collect_tuples(job.table.read([date(2025, 3, 1)]), "hr") == [("00",)]
    assert collect_tuples(job.quarantine.read(), "seq", "reason") == [
        (3, "no_ts"),
        (4, "no_mid"),
    ]


def test_date_boundaries_use_configured_time_zone(spark, shop):
    shop.send(
        "page_log", {"mid": "m", "ts": millis_at() - 1}, {"mid": "m", "ts": millis_at()}
    )
    job = DailyActive(
        spark, shop["page_log"], shop.dimensions, *shop.locations, zone="+08:00"
    )
    assert collect_tuples(job.catch_up().result(), "dt", "hr") == [
        (date(2025, 3, 1), "07")
    ]


def test_order_lines_wait_for_header_and_move_to_its_new_date_partition(spark, shop):
    def restart_job():
        topics = shop["order_info"], shop["order_detail"]
        return OrderWide(spark, *topics, shop.dimensions, *shop.locations).catch_up()

    on_time_line = {"id": 1, "order_id": 9, "arrived_at": timestamp_at()}
    too_early_line = {
        "id": 9,
        "order_id": 9,
        "arrived_at": timestamp_at(microseconds=-1),
    }
    shop.send("order_detail", on_time_line, too_early_line)
    shop.send(
        "order_info", {"id": 9, "create_time": "soon", "arrived_at": timestamp_at()}
    )
    assert restart_job().result().isEmpty()

    shop.send(
        "order_info",
        {"id": 9, "create_time": time_string_at(), "arrived_at": timestamp_at(days=1)},
    )
    assert collect_tuples(restart_job().result(), "detail_id", "create_date") == [
        (1, date(2025, 3, 1))
    ]

    shop.send(
        "order_info",
        {
            "id": 9,
            "create_time": time_string_at(days=1),
            "arrived_at": timestamp_at(days=1),
        },
    )
    job = restart_job()
    assert job.table.read([date(2025, 3, 1)]).isEmpty()
    assert collect_tuples(job.table.read([date(2025, 3, 2)]), "detail_id") == [(1,)]
    assert collect_tuples(job.quarantine.read(), "reason") == [("no_valid_time",)]


def test_unmatched_row_is_reported_only_after_join_window_expires(spark, shop):
    job = UnmatchedOrderRows(
        spark, shop["order_info"], shop["order_detail"], *shop.locations
    )
    shop.send("order_info", {"id": 9, "arrived_at": timestamp_at()})
    assert job.catch_up().result().isEmpty()
    shop.send(
        "order_detail", {"id": 1, "order_id": 9, "arrived_at": timestamp_at(hours=25)}
    )
    assert collect_tuples(job.catch_up().result(), "side", "reason") == [
        ("header", "expired")
    ]
    assert collect_tuples(job.release().result(), "side") == [("header",), ("line",)]


def test_unpaid_alert_fires_on_timeout_and_is_retracted_by_on_time_payment(spark, shop):
    job = UnpaidOrders(spark, shop["db_changes"], *shop.locations)
    expire_time = time_string_at(minutes=15)
    shop.send("db_changes", change("order_info", id=1, expire_time=expire_time))
    assert job.catch_up().result().isEmpty()
    shop.send("db_changes", change("cart", arrived_at=timestamp_at(minutes=16)))
    assert collect_tuples(job.catch_up().result(), "order_id") == [(1,)]
    payment_update = change(
        "order_info", "update", id=1, order_status="paid", operate_time=expire_time
    )
    shop.send("db_changes", payment_update)
    assert job.catch_up().result().isEmpty()


def test_point_in_time_join_ignores_later_user_updates(spark, shop):
    shop.send("user_info", {"id": 1, "gender": "F"})
    shop.send("db_changes", change("order_info", id=7, user_id=1))
    job = PointInTimeOrders(
        spark, shop["db_changes"], shop["user_info"], *shop.locations
    )
    job.catch_up()
    user_update = change("user_info", "update", id="1", gender="M")
    shop.send("db_changes", user_update, change("order_info", id=8, user_id=1))
    assert collect_tuples(job.catch_up().result(), "order_id", "user_gender") == [
        (7, "F"),
        (8, "M"),
    ]
    assert collect_tuples(job.users(), "id", "gender") == [(1, "M")]


def test_user_change_without_valid_id_is_quarantined(spark, shop):
    shop.send(
        "db_changes",
        change("user_info", id="guest"),
        change("user_info", "delete", id=2),
    )
    job = UserDimension(
        spark, shop["db_changes"], shop["user_info"], *shop.locations
    ).catch_up()
    assert collect_tuples(job.result(), "id", "deleted") == [(2, True)]
    assert collect_tuples(job.quarantine.read(), "seq", "reason") == [(1, "no_id")]


def test_date_state_expires_only_after_more_than_one_idle_day(spark, shop):
    job = ExpiringFirstVisits(spark, shop["page_log"], *shop.locations)
    for arrived_at in (
        timestamp_at(),
        timestamp_at(days=1),
        timestamp_at(days=2, microseconds=1),
    ):
        shop.send("page_log", {"mid": "m", "ts": millis_at(), "arrived_at": arrived_at})
        job.catch_up()
    assert collect_tuples(job.result(), "seq", "readmitted") == [(1, False), (3, True)]


def test_late_view_merges_multi_day_session_with_next_session(spark, shop):
    def build_views(half_hour_offsets):
        return [
            {"mid": "m", "ts": millis_at(minutes=30 * offset)}
            for offset in half_hour_offsets
        ]

    job = IdleSessions(spark, shop["page_log"], *shop.locations)
    shop.send("page_log", *build_views(range(200)), *build_views([201]))
    assert collect_tuples(job.catch_up().result(), "views") == [(1,), (200,)]
    shop.send("page_log", *build_views([200]))
    assert collect_tuples(job.catch_up().result(), "start_ts", "views") == [
        (millis_at(), 202)
    ]


def test_backlog_can_be_processed_one_file_per_batch(spark, shop):
    shop.send("page_log", {"mid": "m", "ts": millis_at(hours=10)})
    shop.send("page_log", {"mid": "m", "ts": millis_at(hours=8)})
    job = EarliestVisits(
        spark, FileTopic(shop["page_log"], 1), *shop.locations
    ).catch_up()
    assert job.table.last_batch_id == 2
    assert collect_tuples(job.result(), "hr", "corrected") == [("08", True)]


def test_late_views_for_expired_date_are_routed_to_uncounted_table(spark, shop):
    job = ActiveDeviceCounter(
        spark, shop["page_log"], *shop.locations, memory=timedelta(hours=1)
    )
    for mid, event_day, arrival_hour in (
        ("a", 0, 0),
        ("b", 0, 5),
        ("a", 0, 6),
        ("a", 4, 96),
        ("a", 0, 97),
        ("c", 0, 7),
    ):
        view = {
            "mid": mid,
            "ts": millis_at(days=event_day),
            "arrived_at": timestamp_at(hours=arrival_hour),
        }
        shop.send("page_log", view, view)
        job.catch_up()
    assert collect_tuples(job.result()) == [
        (date(2025, 3, 1), 2),
        (date(2025, 3, 5), 1),
    ]
    expected_reasons = ["date_not_remembered"] * 2 + ["behind_the_topic"] * 2
    assert collect_tuples(job.uncounted.read(), "seq", "reason") == list(
        enumerate(expected_reasons, 9)
    )


def test_buffered_header_retains_user_and_province_as_of_its_batch(spark, shop):
    for table, table_type in (("user_info", "dim"), ("base_province", "dim")):
        shop.list_table(table, table_type)
    for table in ("order_info", "order_detail"):
        shop.list_table(table, "fact")
    shop.send("user_info", {"id": 1, "gender": "F"})
    shop.send("base_province", {"id": 1, "name": "old"})
    warehouse = Warehouse(
        spark, WarehouseInputs.in_folder(shop.data_dir), *shop.locations
    )
    header = {"user_id": 1, "province_id": 1, "create_time": time_string_at()}
    shop.send("db_changes", change("order_info", id=1, **header))
    warehouse.catch_up_orders()
    dimension_changes = change("user_info", id=1, gender="M"), change(
        "base_province", id=1, name="new"
    )
    order_lines = (
        change("order_detail", id=order_id, order_id=order_id) for order_id in (1, 2)
    )
    shop.send(
        "db_changes",
        *dimension_changes,
        change("order_info", id=2, **header),
        *order_lines,
    )
    enriched_orders = collect_tuples(
        warehouse.catch_up_orders(), "order_id", "user_gender", "province_name"
    )
    assert enriched_orders == [(1, "F", "old"), (2, "M", "new")]


def test_files_per_batch_limit_propagates_to_downstream_jobs(spark, shop):
    inputs = WarehouseInputs.in_folder(shop.data_dir)
    warehouse = Warehouse(spark, inputs, *shop.locations, files_per_batch=1)
    for mid in "abc":
        shop.send(
            "app_log",
            {"payload": json.dumps({"common": {"mid": mid}, "page": {}, "ts": 1})},
        )
        warehouse.log_split.catch_up()
    assert warehouse.daily_active.catch_up().result().count() == 3
    assert warehouse.daily_active.table.last_batch_id == 2
