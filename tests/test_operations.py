"""Synthetic scenario tests for corrections, repairs, erasure, messages, carts and CDC gaps."""

import json
from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    timestamp_at,
    change,
    millis_at,
    time_string_at,
    collect_tuples,
)
from tillflow.cli import main, create_message_sink
from tillflow.cluster.folders import Folder
from tillflow.plans import operations
from tillflow.sources.messages import KafkaCluster, MessageFiles
from tillflow.sources.upkeep import anonymize_users
from tillflow.streaming.daily_active import DailyActive
from tillflow.streaming.warehouse import CartChain, Warehouse, WarehouseInputs


@pytest.fixture(autouse=True)
def routes(shop):
    for table in ("order_info", "order_detail", "coupon"):
        shop.list_table(table, "fact")
    shop.list_table("coupon", "dim")


def build_job_args(shop):
    return [
        "--output",
        shop.locations[0],
        "--progress",
        shop.locations[1],
        "--catch-up",
    ]


def run_with_publish_failure(monkeypatch, action, table_folder):
    """Run `action`, injecting an OSError after its first publish to `table_folder`."""
    original_publish = Folder.publish
    attempts = count()

    def publish_then_fail(self, staged, name):
        if self.path != table_folder.path or next(attempts) == 0:
            original_publish(self, staged, name)
        if self.path == table_folder.path:
            raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up outage"):
        patch.setattr(Folder, "publish", publish_then_fail)
        action()


def test_spend_reflects_order_corrections(spark, shop, capsys):
    def build_header_change(change_type, day=0, status="paid"):
        return change(
            "order_info",
            change_type,
            id=1,
            user_id=1,
            create_time=time_string_at(days=day),
            order_status=status,
        )

    def get_spend_after(*corrections):
        shop.send("order_corrections", *corrections)
        topic_args = [
            "--changes",
            shop["db_changes"],
            "--corrections",
            shop["order_corrections"],
        ]
        snapshot_args = [
            "--users",
            shop["user_info"],
            "--provinces",
            shop["base_province"],
        ]
        main(
            [
                "current-orders",
                *topic_args,
                "--routes",
                shop["route_config"],
                *snapshot_args,
                *build_job_args(shop),
            ]
        )
        for day in ("2025-03-01", "2025-03-02"):
            main(
                [
                    "spend",
                    *build_job_args(shop)[:2],
                    "--date",
                    day,
                    "--item",
                    "mug",
                    "--by",
                    "gender",
                    "--current",
                ]
            )
        responses = map(json.loads, capsys.readouterr().out.splitlines())
        return [[group["value"] for group in response] for response in responses]

    shop.send("user_info", {"id": 1, "gender": "F"})
    order_line = change(
        "order_detail", id=1, order_id=1, sku_name="mug", split_total_amount=5
    )
    shop.send("db_changes", {**build_header_change("insert"), "seq": 999}, order_line)
    assert get_spend_after() == [[5], []]
    assert get_spend_after(build_header_change("update", day=1, status="refunded")) == [
        [],
        [0],
    ]
    assert get_spend_after(build_header_change("delete")) == [[], []]
    assert get_spend_after(
        build_header_change("update", day=1, status="Cancelled")
    ) == [[], [5]]


def test_repair_replay_is_idempotent_after_partial_failure(spark, shop, monkeypatch):
    def build_repair(topic, record_seq, payload):
        return {"topic": topic, "record_seq": record_seq, "payload": payload}

    view_payload = json.dumps({"common": {"mid": "m"}, "page": {}, "actions": [{}, {}]})
    stale_coupon, coupon_with_id = (
        change("coupon", id=coupon_id, off="old")["payload"] for coupon_id in (1, 2)
    )
    shop.send("app_log", {"seq": 1, "payload": "{"}, {"seq": 2, "payload": "{}"})
    malformed_change = {"seq": 1, "payload": None, "arrived_at": timestamp_at()}
    shop.send(
        "db_changes",
        malformed_change,
        {**change("coupon"), "seq": 2},
        {**change("coupon", id=1), "seq": 3},
    )
    repairs = [
        build_repair("app_log", 1, payload)
        for payload in ("{}", view_payload, '{"err":{}}')
    ]
    repairs += [
        build_repair("APP_LOG", 2, view_payload),
        build_repair("db_changes", 3, coupon_with_id),
    ]
    shop.send(
        "quarantine_repairs",
        *repairs,
        build_repair("db_changes", 1, stale_coupon),
        build_repair("db_changes", 2, coupon_with_id),
    )
    inputs = WarehouseInputs.in_folder(shop.data_dir)
    warehouse = Warehouse(spark, inputs, *shop.locations).catch_up()
    log_split = warehouse.log_split
    routing = warehouse.routing

    def replay_repairs():
        main(
            [
                "repair",
                "--repairs",
                shop["quarantine_repairs"],
                "--routes",
                shop["route_config"],
                *build_job_args(shop)[:2],
            ]
        )

    run_with_publish_failure(monkeypatch, replay_repairs, log_split.actions.folder)
    run_with_publish_failure(monkeypatch, replay_repairs, routing.facts.folder)
    replay_repairs()
    shop.send("db_changes", malformed_change)
    routing.catch_up()
    assert collect_tuples(log_split.actions.read(), "seq", "position") == [
        (1, 0),
        (1, 1),
    ]
    assert (
        collect_tuples(log_split.pages.read(), "seq") == [(1,)]
        and log_split.errors.read().isEmpty()
    )
    assert collect_tuples(log_split.quarantine.read(), "seq", "reason", "payload") == [
        (2, "no_common", "{}")
    ]
    assert collect_tuples(routing.current_facts(), "seq", "row_id") == [
        (1, "1"),
        (2, "2"),
        (3, "1"),
    ]
    assert collect_tuples(routing.dimensions.read(), "row_id", "seq") == [
        ("1", 3),
        ("2", 2),
    ]
    assert routing.quarantine.read().isEmpty()


def run_daily_active_with_closed_account(spark, shop):
    shop.send("user_info", {"id": 7, "gender": "F", "birthday": "2000-01-01"})
    visits = [("a", "7", 0), ("b", "07", 0), ("a", "7", 1), ("c", "8", 2)]
    shop.send(
        "page_log",
        *(
            {"mid": mid, "user_id": user_id, "ts": millis_at(days=day)}
            for mid, user_id, day in visits
        ),
    )
    return DailyActive(
        spark, shop["page_log"], shop.dimensions, *shop.locations
    ).catch_up()


def test_erasure_removes_user_from_all_files_and_skips_unaffected_partitions(
    spark, shop, monkeypatch
):
    job = run_daily_active_with_closed_account(spark, shop)
    unaffected_files = job.table.read([date(2025, 3, 3)]).inputFiles()
    run_with_publish_failure(
        monkeypatch,
        lambda: anonymize_users([job.table], spark.range(7, 8)),
        job.table.folder,
    )
    assert anonymize_users([job.table], spark.range(7, 8)) == []
    expected = [("a", None, None, None)] * 2 + [
        ("b", "07", None, None),
        ("c", "8", None, None),
    ]
    assert (
        collect_tuples(job.result(), "mid", "user_id", "user_gender", "user_age")
        == expected
    )
    arrow_tables = [
        pq.ParquetFile(path).read()
        for path in Path(job.table.folder.path).rglob("*.parquet")
    ]
    assert {
        user_id for table in arrow_tables for user_id in table["user_id"].to_pylist()
    } == {None, "07", "8"}
    assert job.table.read([date(2025, 3, 3)]).inputFiles() == unaffected_files


def test_erase_command_anonymizes_rows_and_reports_files_pending_deletion(
    spark, shop, capsys
):
    job = run_daily_active_with_closed_account(spark, shop)
    user_changes = [("delete", 7), ("delete", 8), ("insert", 8)]
    shop.send(
        "db_changes",
        *(
            change("user_info", change_type, id=user_id)
            for change_type, user_id in user_changes
        ),
    )
    main(["erase", "--change-log", shop["db_changes"], *build_job_args(shop)[:2]])
    main(["compact", *build_job_args(shop)[:2]])
    erasure_report, compaction_report = map(
        json.loads, capsys.readouterr().out.splitlines()
    )
    assert collect_tuples(job.result(), "user_id") == [
        (None,),
        (None,),
        ("07",),
        ("8",),
    ]
    assert (
        not erasure_report["complete"]
        and erasure_report["still_to_delete"] == compaction_report["safe_to_delete"]
    )
    folders_to_delete = [Path(folder) for folder in erasure_report["still_to_delete"]]
    partitions = [folder.parent.name for folder in folders_to_delete if folder.exists()]
    assert partitions == ["dt=2025-03-01", "dt=2025-03-02"]


def test_cli_publishes_messages_without_duplicates(spark, shop, tmp_path):
    logs = [
        {"common": {"mid": ""}, "page": {}, "actions": [3, {"ts": "5"}]},
        {"err": {"at": 1.5}},
        [],
    ]
    shop.send("app_log", *({"payload": json.dumps(log)} for log in logs))
    for _ in range(2):
        main(
            [
                "split-logs",
                "--logs",
                shop["app_log"],
                "--publish",
                f"{tmp_path}/out",
                *build_job_args(shop),
            ]
        )
    assert collect_tuples(
        MessageFiles(spark, f"{tmp_path}/out").read(), "topic", "position", "value"
    ) == [
        ("DWD_ERROR_INFO", 0, '{"at":1.5}'),
        ("DWD_PAGE_ACTION", 1, '{"mid":"","ts":5}'),
        ("DWD_PAGE_LOG", 0, '{"mid":""}'),
    ]
    assert create_message_sink("kafka://one:9092") == KafkaCluster("one:9092")


def test_cart_add_is_abandoned_on_timeout_and_corrected_by_late_records(spark, shop):
    def send_action(action_id, hours):
        action = {
            "action_id": action_id,
            "item": 5,
            "item_type": "sku_id",
            "ts": millis_at(hours=hours),
        }
        shop.send(
            "app_log",
            {
                "payload": json.dumps(
                    {"common": {"uid": 1}, "page": {}, "actions": [action]}
                )
            },
        )

    def get_outcome_after(*changes):
        shop.send("db_changes", *changes)
        pipeline = CartChain(
            spark, WarehouseInputs.in_folder(shop.data_dir), *shop.locations
        )
        return collect_tuples(pipeline.catch_up().carts.result(), "outcome", "order_id")

    def build_header_change(user_id):
        return change("order_info", id=9, user_id=user_id, create_time=time_string_at())

    send_action("cart_add", 0)
    just_before_timeout = timestamp_at(hours=24, microseconds=-1)
    assert get_outcome_after(change("cart", arrived_at=just_before_timeout)) == [
        ("open", None)
    ]
    assert get_outcome_after(change("cart", arrived_at=timestamp_at(hours=24))) == [
        ("abandoned", None)
    ]
    send_action("cart_remove", 1)
    order_line = change(
        "order_detail", id=1, order_id=9, sku_id=5, create_time=time_string_at(hours=24)
    )
    assert get_outcome_after(build_header_change(user_id=1), order_line) == [
        ("ordered", 9)
    ]
    assert get_outcome_after(build_header_change(user_id=2)) == [("removed", None)]


def test_change_gap_audit_compares_fields_as_json_values(spark, shop):
    def build_coupon_change(seq, change_type, data, old="null"):
        return {
            "seq": seq,
            "payload": f'{{"table":"coupon","type":"{change_type}","data":{data},"old":{old}}}',
        }

    shop.send(
        "db_changes",
        build_coupon_change(
            1, "update", '{"id":1,"n":100,"rule":{"a":1,"b":[2.0]},"gone":null}'
        ),
        build_coupon_change(
            2,
            "update",
            '{"rule":{"b":[2],"a":1},"n":1e2,"id":1,"new":"x"}',
            '{"new":null}',
        ),
        build_coupon_change(
            3,
            "delete",
            '{"id":"1","n":"100","rule":{"a":1,"b":[2]},"new":"X"}',
            '{"new":"x"}',
        ),
        build_coupon_change(4, "update", '{"id":1,"n":1234567890123456.78}'),
        build_coupon_change(5, "update", '{"id":1,"n":0}', '{"n":1234567890123456.79}'),
    )
    gaps_df = operations.change_gap_audit(spark, shop.data_dir)
    assert collect_tuples(gaps_df, "seq", "finding", "fields") == [
        (1, "no_insert", None),
        (3, "missed_update", "id|n|new"),
        (4, "after_delete", None),
        (5, "missed_update", "n"),
    ]
