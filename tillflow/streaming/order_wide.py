"""Streaming job that joins order headers and lines into the wide order table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, floor, lit, unix_micros
from pyspark.sql.types import StructType

from tillflow.cluster.threads import run_concurrently
from tillflow.operators import orders
from tillflow.operators.ranking import get_replaced_rows, filter_newer_than_stored
from tillflow.schemas import (
    DATE,
    LONG,
    ORDER_DETAIL,
    ORDER_INFO,
    ORDER_WIDE,
    extend_schema,
    build_struct,
)
from tillflow.sources.dimensions import Dimensions
from tillflow.sources.tables import KeyedTable, Table
from tillflow.sources.topics import Topic, open_stream
from tillflow.streaming.job import StreamJob, quarantine_table, to_quarantine_rows

_HEADER_ENRICHMENT_FIELDS = [
    field
    for field in ORDER_WIDE
    if field.name not in {"detail_id", *ORDER_INFO.names, *ORDER_DETAIL.names}
]
_ENRICHED_HEADER_SCHEMA = StructType(ORDER_INFO.fields + _HEADER_ENRICHMENT_FIELDS)

# Join state is partitioned into arrival periods twice the length of the join window, so all
# possible matches for a row fall within two partitions.
_PERIOD_MICROS = 2 * orders.JOIN_WINDOW_MICROS


def order_wide_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the wide order table that an `OrderWide` job writes under `output`."""
    return KeyedTable(
        spark,
        f"{output}/order_wide",
        ORDER_WIDE,
        keys=["detail_id", "create_date"],
        partition_by="create_date",
    )


def waiting_headers_table(spark: SparkSession, output: str) -> Table:
    """Return the state table where `OrderWide` buffers enriched headers for future lines."""
    return _join_state_table(
        spark, f"{output}/waiting_headers", _ENRICHED_HEADER_SCHEMA, "id"
    )


class OrderWide(StreamJob):
    """Joins each order line to its header within a 24-hour window, regardless of arrival order.

    Headers are enriched with user and province dimensions at processing time; those without a valid
    timestamp are quarantined. Both sides are buffered as join state, and a batch reads only the
    arrival periods it can match. `placements` tracks each line's current pair version and date
    partition, so a stale pair never overwrites a newer one and a line whose date changes is deleted
    from its old partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        headers: Topic,
        lines: Topic,
        dimensions: Dimensions,
        output: str,
        progress: str,
    ):
        super().__init__(spark, output, progress)
        self.headers = headers
        self.lines = lines
        self.dimensions = dimensions
        self.table = order_wide_table(spark, output)
        self.quarantine = quarantine_table(spark, output, "headers")
        self.waiting_headers = waiting_headers_table(spark, output)
        self.waiting_lines = _join_state_table(
            spark, f"{output}/waiting_lines", ORDER_DETAIL, "order_id"
        )
        self.placements = KeyedTable(
            spark,
            f"{output}/placements",
            build_struct(
                detail_id=LONG, create_date=DATE, line_seq=LONG, header_seq=LONG
            ),
            keys=["detail_id"],
            sort_by="detail_id",
        )

    def stream(self) -> DataFrame:
        """Union both topics into one stream so that their offsets are checkpointed together."""
        headers = open_stream(self.spark, self.headers, ORDER_INFO)
        lines = open_stream(self.spark, self.lines, ORDER_DETAIL)
        combined = headers.withColumn("is_header", lit(True)).unionByName(
            lines.withColumn("is_header", lit(False)), allowMissingColumns=True
        )
        return combined.filter("id IS NOT NULL")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = self.cached(batch)
        raw_headers = batch.filter("is_header").select(*ORDER_INFO.names)
        lines = batch.filter("NOT is_header AND order_id IS NOT NULL").select(
            *ORDER_DETAIL.names
        )
        headers, buffered_headers, buffered_lines = run_concurrently(
            self.spark,
            lambda: self._enriched(raw_headers),
            lambda: self._partners(self.waiting_headers, lines, "order_id", batch_id),
            lambda: self._partners(self.waiting_lines, raw_headers, "id", batch_id),
        )
        join_inputs = headers.unionByName(buffered_headers), lines.unionByName(
            buffered_lines
        )
        invalid_headers = orders.with_order_time(raw_headers).filter(
            "create_date IS NULL"
        )
        self.write(
            lambda: self._upsert_pairs(*join_inputs, batch_id),
            lambda: self.waiting_headers.append(_with_period(headers), batch_id),
            lambda: self.waiting_lines.append(_with_period(lines), batch_id),
            lambda: self.quarantine.upsert(
                to_quarantine_rows(invalid_headers, lit("no_valid_time")), batch_id
            ),
        )

    def result(self) -> DataFrame:
        """Return the current contents of the wide order table."""
        return self.table.read()

    def _enriched(self, headers: DataFrame) -> DataFrame:
        users = self.dimensions.users(self.spark, of=headers)
        provinces = self.dimensions.provinces(self.spark)
        return self.cached(orders.enrich_headers(headers, users, provinces))

    def _upsert_pairs(
        self, headers: DataFrame, lines: DataFrame, batch_id: int
    ) -> None:
        line_ids = lines.selectExpr("id AS detail_id")
        pairs, stored_versions = run_concurrently(
            self.spark,
            lambda: self.cached(orders.build_wide_orders(headers, lines)),
            lambda: self.recall(self.placements, line_ids, ["detail_id"], batch_id),
        )
        updates = filter_newer_than_stored(
            pairs, stored_versions, "detail_id", orders.PAIR_VERSION_COLUMNS
        )
        self.write(*self.pair_writes(updates, batch_id))

    def pair_writes(
        self, updates: DataFrame, batch_id: int
    ) -> list[Callable[[], None]]:
        """Return the write callbacks for a batch's new and updated header-line pairs."""
        stale_rows = get_replaced_rows(
            updates.filter("displaced.create_date != create_date")
        )
        is_new = col("displaced").isNull()
        return [
            lambda: self.table.upsert(
                updates, batch_id, replacing=stale_rows, unique=True, new=is_new
            ),
            lambda: self.placements.upsert(updates, batch_id, unique=True),
        ]

    def _partners(
        self, state_table: Table, df: DataFrame, join_key: str, batch_id: int
    ) -> DataFrame:
        """Look up buffered rows for the orders in `df`, in the arrival periods that can match."""
        first_period = floor(
            (unix_micros("arrived_at") - orders.JOIN_WINDOW_MICROS) / _PERIOD_MICROS
        )
        periods = explode(array(first_period, first_period + 1)).alias("period")
        lookup_keys = df.select(col(join_key).alias(state_table.sort_by), periods)
        return self.recall(
            state_table, lookup_keys, lookup_keys.columns, batch_id
        ).drop("period")


def _join_state_table(
    spark: SparkSession, path: str, schema: StructType, join_key: str
) -> Table:
    return Table(
        spark,
        path,
        extend_schema(schema, period=LONG),
        partition_by="period",
        sort_by=join_key,
    )


def _with_period(df: DataFrame) -> DataFrame:
    return df.withColumn("period", floor(unix_micros("arrived_at") / _PERIOD_MICROS))
