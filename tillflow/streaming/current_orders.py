"""Streaming job that keeps the wide order table in sync with updates and deletes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, when

from tillflow.functions.columns import union_all
from tillflow.operators import orders
from tillflow.operators.changes import decode
from tillflow.operators.ranking import first_per_key
from tillflow.operators.skew import skew_join
from tillflow.schemas import (
    DOUBLE,
    HEADER_FIELDS,
    INT,
    LINE_FIELDS,
    LONG,
    ORDER_WIDE,
    STRING,
    extend_schema,
    build_struct,
)
from tillflow.sources.dimensions import Dimensions
from tillflow.sources.tables import KeyedTable
from tillflow.sources.topics import Topic, open_stream
from tillflow.streaming.job import StreamJob

# Order statuses that do not count toward spend.
VOID_STATUSES = ("cancelled", "refunded")

_VERSION_FIELDS = dict(source=INT, seq=LONG, op=STRING)


def current_orders_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that a `CurrentOrders` job maintains under `output`."""
    return KeyedTable(
        spark,
        f"{output}/order_wide_current",
        extend_schema(ORDER_WIDE, spend_amount=DOUBLE),
        keys=["detail_id", "create_date"],
        partition_by="create_date",
    )


class CurrentOrders(StreamJob):
    """Joins every non-deleted order line to its current header, however far apart they arrived.

    `sources` holds one (header, line) pair of fact topics per CDC topic, in order. The latest
    change to a row takes precedence, and a later topic overrides an earlier one. A batch recomputes
    only changed lines and the lines of changed headers. A line is removed from its old date
    partition when it or its header is deleted or moved. `spend_amount` is 0 for cancelled and
    refunded orders.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: Sequence[tuple[Topic, Topic]],
        dimensions: Dimensions,
        output: str,
        progress: str,
    ):
        super().__init__(spark, output, progress)
        self.sources = sources
        self.dimensions = dimensions
        self.table = current_orders_table(spark, output)
        self.headers = self._latest_rows("current_headers", HEADER_FIELDS)
        self.lines = self._latest_rows("current_lines", LINE_FIELDS)

    def stream(self) -> DataFrame:
        fact_schema = build_struct(seq=LONG, op=STRING, data=STRING)
        return union_all(
            open_stream(self.spark, topic, fact_schema).withColumns(
                {"source": lit(source_index), "is_header": lit(is_header)}
            )
            for source_index, topics in enumerate(self.sources)
            for topic, is_header in zip(topics, (True, False))
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        def get_changes(condition: str, fields: dict) -> DataFrame:
            decoded = decode(
                batch.filter(condition).drop("is_header"), build_struct(**fields)
            )
            return self.cached(_get_latest_versions(decoded.filter("id IS NOT NULL")))

        headers = get_changes("is_header", HEADER_FIELDS)
        lines = get_changes("NOT is_header", LINE_FIELDS)
        # This matches every line that ever belonged to these orders, including all current lines.
        order_ids = headers.selectExpr("id AS order_id")
        affected_lines = self.lines.matching(order_ids, ["order_id"], before=batch_id)
        line_ids = self.cached(lines.select("id").union(affected_lines.select("id")))
        old_lines = self.recall(self.lines, line_ids, ["id"], batch_id)
        new_lines = self.cached(_get_latest_versions(old_lines.unionByName(lines)))

        header_ids = old_lines.unionByName(new_lines).selectExpr("order_id AS id")
        old_headers = self.recall(self.headers, header_ids, ["id"], batch_id)
        new_headers = self.cached(
            _drop_deleted(_get_latest_versions(old_headers.unionByName(headers)))
        )
        users = self.dimensions.users(self.spark, of=new_headers)
        enriched = orders.enrich_headers(
            new_headers, users, self.dimensions.provinces(self.spark)
        )

        is_void = col("order_status").isin(*VOID_STATUSES)
        spend = when(is_void, 0.0).otherwise(col("split_total_amount"))
        wide_rows = _join_headers_and_lines(
            enriched, _drop_deleted(new_lines)
        ).withColumn("spend_amount", spend)
        stale_rows = _join_headers_and_lines(
            orders.with_order_time(_drop_deleted(old_headers)), _drop_deleted(old_lines)
        )
        stale_rows = stale_rows.filter("create_date IS NOT NULL").select(
            *self.table.keys
        )
        self.write(
            lambda: self.table.upsert(wide_rows, batch_id, replacing=stale_rows),
            lambda: self.headers.upsert(headers, batch_id, unique=True),
            lambda: self.lines.upsert(lines, batch_id, unique=True),
        )

    def result(self) -> DataFrame:
        """Return the current wide order table."""
        return self.table.read()

    def _latest_rows(self, name: str, fields: dict) -> KeyedTable:
        """Return a table of the latest change per id. Tombstones stop replays undoing deletes."""
        schema = build_struct(**fields, **_VERSION_FIELDS)
        path = f"{self.output}/{name}"
        return KeyedTable(
            self.spark,
            path,
            schema,
            keys=["id"],
            prefer=_latest_first_ordering(),
            sort_by="id",
        )


def _latest_first_ordering() -> list:
    return [desc("source"), desc("seq")]


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return first_per_key(versions, ["id"], _latest_first_ordering())


def _drop_deleted(versions: DataFrame) -> DataFrame:
    return versions.filter("op != 'D'").drop(*_VERSION_FIELDS)


def _join_headers_and_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    headers = headers.drop("create_time").withColumnRenamed("id", "order_id")
    lines = lines.filter("order_id IS NOT NULL").withColumnRenamed("id", "detail_id")
    return skew_join(lines, headers, ["order_id"])
