"""Streaming jobs that monitor the order topics for real-time revenue and unmatched rows."""

from __future__ import annotations

from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, exists, expr, lit, struct
from pyspark.sql.types import DecimalType

from tillflow.functions import money
from tillflow.functions.columns import union_all
from tillflow.operators.enrich import enrich_with_province
from tillflow.operators.orders import JOIN_WINDOW_MICROS, with_order_time
from tillflow.operators.ranking import (
    get_replaced_rows,
    get_latest_per_id,
    filter_newer_than_stored,
)
from tillflow.operators.skew import skew_join
from tillflow.schemas import (
    BASE_PROVINCE,
    DATE,
    DOUBLE,
    LONG,
    ORDER_DETAIL,
    ORDER_INFO,
    STRING,
    extend_schema,
    build_struct,
)
from tillflow.sources.tables import KeyedTable, Table, sum_by_key
from tillflow.sources.topics import Topic, open_stream
from tillflow.streaming.clock import ArrivalClock
from tillflow.streaming.job import StreamJob


class ProvinceRevenue(StreamJob):
    """Maintains hourly order count, buyer count and revenue per province, counting each order once.

    A newer version of an order retracts the previous one, even if its hour or province changed.
    The deltas are aggregated per buyer, and affected hours are recomputed from the buyer totals.
    """

    _GROUP = dict(create_date=DATE, create_hour=STRING, province_id=LONG)
    _AMOUNT = dict(exact=DecimalType(38, 6), excess=DOUBLE)

    def __init__(
        self,
        spark: SparkSession,
        headers: Topic,
        provinces_path: str,
        output: str,
        progress: str,
    ):
        super().__init__(spark, output, progress)
        self.headers = headers
        self.provinces_path = provinces_path
        self.orders = KeyedTable(
            spark,
            f"{output}/orders",
            build_struct(
                id=LONG, seq=LONG, **self._GROUP, user_id=LONG, total_amount=DOUBLE
            ),
            keys=["id"],
            sort_by="id",
        )
        self._per_buyer = sum_by_key([*self._GROUP, "user_id"])
        self.buyers = Table(
            spark,
            f"{output}/buyers",
            build_struct(**self._GROUP, user_id=LONG, orders=LONG, **self._AMOUNT),
            partition_by="create_date",
            sort_by="create_hour",
            merge=self._per_buyer,
        )
        self.revenue = KeyedTable(
            spark,
            f"{output}/revenue",
            build_struct(
                **self._GROUP,
                province_name=STRING,
                orders=LONG,
                buyers=LONG,
                amount=DOUBLE,
            ),
            keys=list(self._GROUP),
            sort_by="create_date",
        )

    def stream(self) -> DataFrame:
        headers = with_order_time(open_stream(self.spark, self.headers, ORDER_INFO))
        return headers.select(*self.orders.schema.names)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        group_cols = list(self._GROUP)
        incoming_df = self.cached(get_latest_per_id(batch_df))
        stored_df = self.recall(self.orders, incoming_df, ["id"], batch_id)
        updates_df = filter_newer_than_stored(incoming_df, stored_df, "id", ["seq"])
        changelog_df = self._booked(updates_df, +1).union(
            self._booked(get_replaced_rows(updates_df), -1)
        )
        deltas_df = self.cached(self._per_buyer(changelog_df))

        buyer_totals_df = self.buyers.matching(deltas_df, group_cols, before=batch_id)
        totals_df = (
            self._per_buyer(deltas_df.unionByName(buyer_totals_df))
            .filter("orders > 0")
            .groupBy(*group_cols)
            .agg(
                F.sum("orders").alias("orders"),
                count("user_id").alias("buyers"),
                money.value(money.sum_subtotals(struct(*self._AMOUNT))).alias("amount"),
            )
        )
        provinces_df = self.spark.read.schema(BASE_PROVINCE).parquet(
            self.provinces_path
        )
        enriched_df = enrich_with_province(
            totals_df, provinces_df, skewed_like=deltas_df
        )
        stale_df = self.revenue.matching(deltas_df, group_cols, before=batch_id)
        self.write(
            lambda: self.revenue.upsert(enriched_df, batch_id, replacing=stale_df),
            lambda: self.buyers.append(deltas_df, batch_id),
            lambda: self.orders.upsert(updates_df, batch_id, unique=True),
        )

    def result(self) -> DataFrame:
        """Return the current hourly metrics per province."""
        return self.revenue.read()

    def _booked(self, orders_df: DataFrame, sign: int) -> DataFrame:
        return orders_df.filter("create_date IS NOT NULL").select(
            *self._GROUP,
            "user_id",
            lit(sign).alias("orders"),
            (money.decimal_part("total_amount") * sign).alias("exact"),
            (money.excess("total_amount") * sign).alias("excess"),
        )


class UnmatchedOrderRows(StreamJob):
    """Reports order headers and lines with no match within the 24-hour join window.

    A row stays pending until the topics advance past the end of its window. It is then reported as
    'expired' if the other side of its order was seen at any time, or as 'no_partner' otherwise.
    Late arrivals correct the report. For the other side, only the first and last arrival per order
    and day are stored, which is enough to detect a match and keeps state small for any order size.
    """

    _ROW = dict(side=STRING, seq=LONG, id=LONG, order_id=LONG, micros=LONG)

    def __init__(
        self,
        spark: SparkSession,
        headers: Topic,
        lines: Topic,
        output: str,
        progress: str,
    ):
        super().__init__(spark, output, progress)
        self.headers = headers
        self.lines = lines
        report_schema = build_struct(**self._ROW, reason=STRING)
        self.clock = ArrivalClock(spark, f"{output}/clock")
        self.waiting = KeyedTable(
            spark,
            f"{output}/waiting",
            extend_schema(report_schema, due=LONG),
            keys=["seq", "side", "due"],
            sort_by="order_id",
        )
        self.unmatched = KeyedTable(
            spark,
            f"{output}/unmatched",
            report_schema,
            keys=["seq", "side"],
            sort_by="order_id",
        )
        self.sightings = Table(
            spark,
            f"{output}/sightings",
            build_struct(
                order_id=LONG, side=STRING, period=LONG, first=LONG, last=LONG
            ),
            sort_by="order_id",
            merge=_aggregate_arrival_bounds,
        )

    def stream(self) -> DataFrame:
        headers = open_stream(self.spark, self.headers, ORDER_INFO)
        lines = open_stream(self.spark, self.lines, ORDER_DETAIL)
        common_exprs = ["seq", "id", "arrived_at", "unix_micros(arrived_at) AS micros"]
        return headers.selectExpr(
            "'header' AS side", "id AS order_id", *common_exprs
        ).union(lines.selectExpr("'line' AS side", "order_id", *common_exprs))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self.cached(batch_df)
        interval = self.clock.advance(batch_df, batch_id)
        arrivals_df = batch_df.filter("order_id IS NOT NULL").selectExpr(
            "order_id",
            "side",
            f"floor(micros / {JOIN_WINDOW_MICROS}) AS period",
            "micros AS first",
            "micros AS last",
        )
        reported_df = self.recall(self.unmatched, arrivals_df, ["order_id"], batch_id)
        affected_df = self.waiting.matching(arrivals_df, ["order_id"], before=batch_id)
        expiring_df = self.waiting.read(before=batch_id).filter(
            interval.passes(col("due"))
        )
        recheck_df = self.cached(affected_df.union(expiring_df).distinct())
        candidates_df = union_all(
            df.select(*self._ROW) for df in (batch_df, recheck_df, reported_df)
        )
        stored_bounds_df = self.sightings.matching(
            candidates_df, ["order_id"], before=batch_id
        )
        unmatched_df = self.cached(
            _find_unmatched_rows(
                candidates_df,
                _aggregate_arrival_bounds(arrivals_df.union(stored_bounds_df)),
            )
        )

        unmatched_df = unmatched_df.withColumn(
            "due", col("micros") + JOIN_WINDOW_MICROS
        )
        is_overdue = interval.has_passed(col("due"))
        self.write(
            lambda: self.unmatched.upsert(
                unmatched_df.filter(is_overdue), batch_id, replacing=reported_df
            ),
            lambda: self.waiting.upsert(
                unmatched_df.filter(~is_overdue), batch_id, replacing=recheck_df
            ),
            lambda: self.sightings.append(arrivals_df, batch_id),
        )

    def release(self) -> Self:
        """Flush pending rows to the report. Call this on a stopped job once its input has ended."""
        pending_df = self.waiting.read()
        self.unmatched.upsert(pending_df)
        self.waiting.upsert(pending_df.limit(0), replacing=pending_df)
        return self

    def result(self) -> DataFrame:
        """Return the unmatched rows reported so far."""
        return self.unmatched.read().drop("micros")


def _aggregate_arrival_bounds(sightings: DataFrame) -> DataFrame:
    grouped = sightings.groupBy("order_id", "side", "period")
    return grouped.agg(F.min("first").alias("first"), F.max("last").alias("last"))


def _find_unmatched_rows(df: DataFrame, sightings: DataFrame) -> DataFrame:
    opposite_side = expr("IF(side = 'header', 'line', 'header') AS side")
    spans = collect_list(struct("first", "last")).alias("spans")
    bounds_df = sightings.select("order_id", opposite_side, "first", "last")
    bounds_df = bounds_df.groupBy("order_id", "side").agg(spans)

    def is_within_join_window(span: Column) -> Column:
        return col("micros").between(
            span["first"] - JOIN_WINDOW_MICROS, span["last"] + JOIN_WINDOW_MICROS
        )

    return (
        skew_join(df, bounds_df, ["order_id", "side"], "left")
        .filter(col("spans").isNull() | ~exists("spans", is_within_join_window))
        .withColumn("reason", expr("IF(spans IS NULL, 'no_partner', 'expired')"))
        .drop("spans")
    )
