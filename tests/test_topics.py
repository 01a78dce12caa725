"""Tests for publishing to topics, consuming from them, and tracking consumer offsets."""

import json
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import (
    append_input_file,
    assert_same_rows,
    timestamp_at,
    change,
    create_input_df,
    millis_at,
    settings,
    collect_tuples,
)
from tillflow.plans.storage import topic_publish_keyed
from tillflow.schemas import PAGE_LOG, RAW_TOPIC, VIEW_FIELDS
from tillflow.sources import topics
from tillflow.sources.inputs import read_input
from tillflow.sources.messages import MessageFiles
from tillflow.sources.offsets import ConsumerGroups
from tillflow.streaming.change_state import PointInTimeOrders
from tillflow.streaming.job import drain
from tillflow.streaming.relay import relay_topic
from tillflow.streaming.warehouse import Warehouse, WarehouseInputs

KAFKA_RECORD_SCHEMA = "partition int, offset long, timestamp timestamp, value binary"


class FakeKafkaTopic(topics.KafkaTopic):
    """A fake Kafka topic that streams connector records from the Parquet directory `name`."""

    def stream(self, spark, schema):
        records_df = spark.readStream.schema(KAFKA_RECORD_SCHEMA).parquet(self.name)
        return topics.from_kafka_records(records_df, schema)


def create_fake_topic(spark, path, *records):
    rows = [(*metadata, payload.encode()) for *metadata, payload in records]
    spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA).write.parquet(str(path))
    return FakeKafkaTopic("", str(path))


def test_published_views_round_trip_unchanged(spark, messy_dir):
    sent_df = read_input(spark, messy_dir, "page_log").drop("arrived_at")
    received = topic_publish_keyed(spark, messy_dir).toArrow()
    assert_same_rows(received.select(sent_df.columns), sent_df.toArrow())
    partitions_by_key = {}
    for message in received.to_pylist():
        assert message["message_key"] == message["mid"]
        assert message["field_count"] == sum(
            message[name] is not None for name in VIEW_FIELDS
        )
        partitions_by_key.setdefault(message["mid"], set()).add(message["partition_id"])
    assert partitions_by_key.pop(None) == {0, 1, 2, 3}
    assert all(len(partition_ids) == 1 for partition_ids in partitions_by_key.values())


def test_hot_key_is_written_by_multiple_tasks_and_preserves_order(spark, tmp_path):
    views_df = create_input_df(
        spark, "page_log", [{"mid": "hot", "seq": n * 37 % 500} for n in range(500)]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        topics.write_messages(
            topics.to_messages(views_df, ["mid"], "mid"), f"{tmp_path}/topic", 4
        )
    files = sorted(Path(tmp_path).glob("topic/*/*.parquet"))
    assert len(files) > 1 and len({file.parent for file in files}) == 1
    assert [
        n for file in files for n in pq.read_table(file)["seq"].to_pylist()
    ] == list(range(500))


def test_consumer_group_reads_each_record_once_and_defaults_to_latest_offset(
    spark, tmp_path
):
    offsets_df = create_input_df(
        spark, "saved_offsets", [{"topic": "logs", "group_id": "g", "next_seq": 2}]
    )
    records = [{"payload": "é", "partition_id": partition} for partition in (0, 0, 1)]

    def deliver():
        groups = ConsumerGroups(spark, str(tmp_path), offsets_df)
        report_df = groups.deliver({"logs": create_input_df(spark, "app_log", records)})
        columns = ["partition_id", "records_read", "payload_bytes", "next_seq"]
        return collect_tuples(report_df, *columns), collect_tuples(
            groups.delivered.read(), "seq"
        )

    assert deliver() == ([(0, 1, 2, 3), (1, 0, 0, 4)], [(2,)])
    assert deliver() == ([(0, 0, 0, 3), (1, 0, 0, 4)], [(2,)])
    records.append({"payload": None, "partition_id": 1})
    assert deliver() == ([(0, 0, 0, 3), (1, 1, 0, 5)], [(2,), (4,)])


def test_converts_kafka_records_to_topic_schema(spark):
    rows = [
        (0, 7, timestamp_at(), b'{"mid":"m","ts":"5"}'),
        (1, 7, timestamp_at(), b"{"),
        (0, 8, timestamp_at(), None),
    ]
    records_df = spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA)
    raw_df = topics.from_kafka_records(records_df, RAW_TOPIC)
    assert raw_df.schema.simpleString() == RAW_TOPIC.simpleString()
    decoded_df = topics.from_kafka_records(records_df, PAGE_LOG)
    assert decoded_df.schema.simpleString() == PAGE_LOG.simpleString()
    first, second, third = collect_tuples(decoded_df, "seq", "mid", "ts")
    assert first[0] < second[0] < third[0]
    assert [first[1:], second[1:], third[1:]] == [("m", 5), (None, None), (None, None)]


def test_kafka_topic_starts_from_given_offsets_or_latest():
    assert (
        topics.KafkaTopic("broker:9092", "logs").options()["startingOffsets"]
        == "latest"
    )
    resume_options = topics.KafkaTopic("broker:9092", "logs", {0: 5}).options()
    assert json.loads(resume_options["startingOffsets"]) == {"logs": {"0": 5}}


def test_first_visit_follows_arrival_order_across_partitions(spark, shop, tmp_path):
    def make_view(partition, offset, hour):
        log = {
            "common": {"mid": "m"},
            "page": {"page_id": str(offset)},
            "ts": millis_at(hours=hour),
        }
        return partition, offset, timestamp_at(hours=hour), json.dumps(log)

    logs_topic = create_fake_topic(
        spark,
        tmp_path / "kafka",
        make_view(0, 5, 20),
        make_view(1, 901, 8),
        make_view(1, 900, 8),
    )
    inputs = replace(WarehouseInputs.in_folder(shop.data_dir), raw_logs=logs_topic)
    daily_active_df = Warehouse(spark, inputs, *shop.locations).catch_up_traffic()
    assert collect_tuples(daily_active_df, "hr", "page_id") == [("08", "900")]


def test_order_joins_user_state_as_of_broker_arrival_time(spark, shop, tmp_path):
    changes_topic = create_fake_topic(
        spark,
        tmp_path / "kafka",
        (
            0,
            900,
            timestamp_at(hours=1),
            change("user_info", id=1, gender="F")["payload"],
        ),
        (1, 5, timestamp_at(hours=2), change("order_info", id=7, user_id=1)["payload"]),
        (
            0,
            901,
            timestamp_at(hours=3),
            change("user_info", id=1, gender="M")["payload"],
        ),
    )
    job = PointInTimeOrders(spark, changes_topic, shop["user_info"], *shop.locations)
    assert collect_tuples(job.catch_up().result(), "user_gender") == [("F",)]


def test_relay_forwards_each_row_as_json(spark, tmp_path):
    sink = MessageFiles(spark, f"{tmp_path}/messages")
    for mid in ("a", ""):
        views_path = append_input_file(tmp_path, "page_log", [{"mid": mid}])
        query = relay_topic(
            spark,
            views_path,
            PAGE_LOG,
            sink,
            "out",
            f"{tmp_path}/progress",
            None,
            "0 seconds",
        )
        drain(query)
        query.stop()
    sent_messages = collect_tuples(sink.read(["out"]), "key", "value")
    assert sent_messages == [(None, '{"mid":""}'), (None, '{"mid":"a"}')]
