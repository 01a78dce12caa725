"""Streaming job that splits the raw log topic by event type."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillflow.cluster.scratch import materialize
from tillflow.functions.columns import union_all
from tillflow.functions.times import arrival_day
from tillflow.operators import logs
from tillflow.schemas import (
    ACTION_LOG,
    DATE,
    DISPLAY_LOG,
    ERROR_LOG,
    PAGE_LOG,
    POSITION_FIELDS,
    START_LOG,
    extend_schema,
)
from tillflow.sources.messages import MessageSink
from tillflow.sources.tables import Table
from tillflow.sources.topics import Topic, as_json
from tillflow.streaming.repairs import RepairableJob

# Maps each output to its extractor function, schema and sink topic.
_OUTPUTS = {
    "errors": (logs.errors, ERROR_LOG, "DWD_ERROR_INFO"),
    "pages": (logs.page_views, PAGE_LOG, "DWD_PAGE_LOG"),
    "actions": (logs.actions, ACTION_LOG, "DWD_PAGE_ACTION"),
    "displays": (logs.displays, DISPLAY_LOG, "DWD_PAGE_DISPLAY"),
    "starts": (logs.starts, START_LOG, "DWD_START_LOG"),
}


def log_topic(spark: SparkSession, output: str, name: str) -> Table:
    """Return a topic that a `LogSplit` job writes under `output`, partitioned by arrival date."""
    schema = extend_schema(_OUTPUTS[name][1], day=DATE)
    return Table(spark, f"{output}/{name}", schema, partition_by="day", topic=True)


class LogSplit(RepairableJob):
    """Routes errors, page views, actions, impressions and app starts to separate topics.

    Each log is parsed once. Logs that cannot be split are quarantined with a reason. If a `sink` is
    given, rows are published to it as JSON messages instead of being stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_logs: Topic,
        output: str,
        progress: str,
        sink: MessageSink | None = None,
    ):
        super().__init__(spark, raw_logs, "logs", output, progress)
        self.sink = sink
        self.errors, self.pages, self.actions, self.displays, self.starts = (
            log_topic(spark, output, name) for name in _OUTPUTS
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = self.cached(logs.parse_logs(batch))
        if self.sink:
            writes = [partial(self.sink.publish, _build_messages(parsed), batch_id)]
        else:
            writes = [
                partial(table.append, df, batch_id) for table, df in self._split(parsed)
            ]
        self.write(
            *writes, lambda: self.quarantine.upsert(_select_rejects(parsed), batch_id)
        )

    def refused(self, raw: DataFrame) -> DataFrame:
        return _select_rejects(logs.parse_logs(raw, sections=()))

    def add_repaired(self, raw: DataFrame) -> None:
        parsed = materialize(logs.parse_logs(raw))

        def append_new_rows(table: Table, df: DataFrame) -> None:
            table.append(table.unseen(df, ["day", "seq"]))

        if self.sink:
            self.sink.publish(_build_messages(parsed))
        else:
            self.write(
                *(
                    partial(append_new_rows, table, df)
                    for table, df in self._split(parsed)
                )
            )

    def _split(self, parsed: DataFrame) -> list[tuple[Table, DataFrame]]:
        return [
            (getattr(self, name), extract_rows(parsed, arrival_day()))
            for name, (extract_rows, _, _) in _OUTPUTS.items()
        ]


def _select_rejects(parsed: DataFrame) -> DataFrame:
    return logs.get_rejected_records(parsed, col("arrived_at"))


def _build_messages(parsed: DataFrame) -> DataFrame:
    """Build one message per output row. For errors, the value is just the error object."""
    message_dfs = []
    for extract_rows, schema, topic in _OUTPUTS.values():
        payload_cols = [
            name for name in schema.names if name not in (*POSITION_FIELDS, "position")
        ]
        message = {
            "topic": lit(topic),
            "position": col("position") if "position" in schema.names else lit(0),
            "value": col("err") if "err" in payload_cols else as_json(payload_cols),
        }
        message_dfs.append(
            extract_rows(parsed, arrival_day())
            .withColumns(message)
            .select("day", "seq", *message)
        )
    return union_all(message_dfs)
