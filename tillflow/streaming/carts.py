"""Jobs that attribute add-to-cart events to orders, or mark them abandoned after 24 hours."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    desc,
    explode,
    expr,
    lit,
    struct,
    try_subtract,
    when,
)

from tillflow.functions.columns import conform_to_schema, union_all
from tillflow.functions.times import DAY_MS, text_millis
from tillflow.operators.orders import PAIR_VERSION_COLUMNS
from tillflow.operators.ranking import (
    get_replaced_rows,
    first_per_key,
    filter_newer_than_stored,
)
from tillflow.operators.skew import null_safe_join
from tillflow.operators.timeline import Timeline, last_non_null
from tillflow.schemas import ACTION_LOG, INT, LONG, RAW_TOPIC, STRING, build_struct
from tillflow.sources.tables import KeyedTable, Table
from tillflow.sources.topics import Topic, open_stream
from tillflow.streaming.clock import ArrivalClock, BatchTimeRange
from tillflow.streaming.job import StreamJob
from tillflow.streaming.order_wide import OrderWide

_ORDER_LINE_FIELDS = dict(detail_id=LONG, order_id=LONG, line_seq=LONG, header_seq=LONG)
PURCHASE_SCHEMA = build_struct(
    **_ORDER_LINE_FIELDS, user_id=STRING, sku_id=STRING, create_time=STRING
)

_CART_KEY_FIELDS = dict(user_id=STRING, item=STRING)
_CART_DAY_KEY = [*_CART_KEY_FIELDS, "day"]

# Event types. In reverse time order, an add sorts after other events with the same timestamp.
_PURCHASE, _REMOVAL, _ADD = range(3)


class OrdersWithPurchases(OrderWide):
    """Extends the wide order job to publish new and updated order lines to `purchases`."""

    def __init__(self, *arguments):
        super().__init__(*arguments)
        self.purchases = Table(
            self.spark, f"{self.output}/purchases", PURCHASE_SCHEMA, topic=True
        )

    def pair_writes(
        self, latest_pairs_df: DataFrame, batch_id: int
    ) -> list[Callable[[], None]]:
        writes = super().pair_writes(latest_pairs_df, batch_id)
        return [*writes, lambda: self.purchases.append(latest_pairs_df, batch_id)]


class CartOutcomes(StreamJob):
    """Tracks the 24-hour outcome of each add-to-cart event: ordered, removed, open or abandoned.

    The current time is the latest arrival time in the change topic, the only source of orders.
    Events are partitioned by day, and each batch recomputes outcomes only for its own users and
    items, on the days its events can affect. Late or corrected purchases and late removals
    therefore update existing outcomes.
    """

    def __init__(
        self,
        spark: SparkSession,
        actions: Topic,
        purchases: Topic,
        raw_changes: Topic,
        output: str,
        progress: str,
    ):
        super().__init__(spark, output, progress)
        self.actions = actions
        self.purchases = purchases
        self.raw_changes = raw_changes
        self.clock = ArrivalClock(spark, f"{output}/cart_clock")
        self.lines = KeyedTable(
            spark,
            f"{output}/cart_lines",
            build_struct(**_ORDER_LINE_FIELDS, **_CART_KEY_FIELDS, ts=LONG),
            keys=["detail_id"],
            sort_by="detail_id",
        )
        self.events = KeyedTable(
            spark,
            f"{output}/cart_events",
            build_struct(
                **_CART_KEY_FIELDS,
                day=LONG,
                ts=LONG,
                kind=INT,
                detail_id=LONG,
                order_id=LONG,
            ),
            keys=[*_CART_DAY_KEY, "ts", "kind", "detail_id"],
            partition_by="day",
        )
        self.outcomes = KeyedTable(
            spark,
            f"{output}/cart_outcomes",
            build_struct(
                **_CART_KEY_FIELDS,
                added_ts=LONG,
                outcome=STRING,
                order_id=LONG,
                day=LONG,
            ),
            keys=[*_CART_DAY_KEY, "added_ts"],
            partition_by="day",
        )

    def stream(self) -> DataFrame:
        action = col("action_id")
        event_type = when(action == "cart_add", _ADD).when(
            action == "cart_remove", _REMOVAL
        )
        actions_df = (
            open_stream(self.spark, self.actions, ACTION_LOG)
            .filter("action_item_type = 'sku_id'")
            .select(
                "user_id",
                col("action_item").alias("item"),
                "ts",
                event_type.alias("kind"),
            )
            .dropna()
        )
        purchases_df = open_stream(self.spark, self.purchases, PURCHASE_SCHEMA).select(
            *_ORDER_LINE_FIELDS,
            "user_id",
            col("sku_id").alias("item"),
            text_millis("create_time").alias("ts"),
        )
        arrival_times_df = open_stream(self.spark, self.raw_changes, RAW_TOPIC).select(
            "arrived_at"
        )
        return union_all([actions_df, purchases_df, arrival_times_df])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self.cached(batch_df)
        time_range = self.clock.advance(batch_df, batch_id)
        purchases_df = batch_df.filter("detail_id IS NOT NULL").select(
            *self.lines.schema.names
        )
        purchases_df = first_per_key(
            purchases_df, ["detail_id"], [desc(name) for name in PAIR_VERSION_COLUMNS]
        )
        stored_df = self.recall(self.lines, purchases_df, ["detail_id"], batch_id)
        updates_df = self.cached(
            filter_newer_than_stored(
                purchases_df, stored_df, "detail_id", PAIR_VERSION_COLUMNS
            )
        )

        actions_df = self._as_events(
            batch_df.filter("kind IS NOT NULL"), col("kind")
        ).distinct()
        new_events_df = self.cached(
            actions_df.union(self._as_events(updates_df, lit(_PURCHASE)))
        )
        retracted_df = self._as_events(get_replaced_rows(updates_df), lit(_PURCHASE))
        outcomes_df = self.cached(
            self._judge_around(new_events_df, retracted_df, time_range, batch_id)
        )
        expired_df = self._lapsed(time_range, batch_id).join(
            outcomes_df, self.outcomes.keys, "left_anti"
        )
        self.write(
            lambda: self.outcomes.upsert(
                outcomes_df.unionByName(expired_df), batch_id, unique=True
            ),
            lambda: self.events.upsert(new_events_df, batch_id, replacing=retracted_df),
            lambda: self.lines.upsert(updates_df, batch_id, unique=True),
        )

    def result(self) -> DataFrame:
        """Return the current outcomes."""
        return self.outcomes.read().drop("day")

    def _as_events(self, df: DataFrame, event_type: Column) -> DataFrame:
        events_df = df.withColumns(
            {"kind": event_type, "day": expr(f"ts div {DAY_MS}")}
        )
        return conform_to_schema(
            events_df.dropna(subset=_CART_DAY_KEY), self.events.schema
        )

    def _judge_around(
        self,
        new_events_df: DataFrame,
        retracted_df: DataFrame,
        time_range: BatchTimeRange,
        batch_id: int,
    ) -> DataFrame:
        """Recompute outcomes for adds on the day of each changed event and the previous day."""

        def get_cart_day_keys(*day_offsets: int) -> DataFrame:
            shifted_day = explode(
                array(*(col("day") + offset for offset in day_offsets))
            )
            return new_events_df.union(retracted_df).select(
                *_CART_KEY_FIELDS, shifted_day.alias("day")
            )

        stored_df = self.recall(
            self.events, get_cart_day_keys(-1, 0, 1), _CART_DAY_KEY, batch_id
        )
        retained_df = null_safe_join(
            stored_df, retracted_df, self.events.keys, "left_anti"
        )
        outcomes_df = _compute_outcomes(
            retained_df.unionByName(new_events_df), _get_expiry_cutoff(time_range.end)
        )
        return outcomes_df.join(
            get_cart_day_keys(-1, 0).distinct(), _CART_DAY_KEY, "left_semi"
        )

    def _lapsed(self, time_range: BatchTimeRange, batch_id: int) -> DataFrame:
        """Mark open adds that expire in this batch as abandoned. The time filter is pushed down."""
        is_expiring = col("added_ts").between(
            _get_expiry_cutoff(time_range.start) + 1, _get_expiry_cutoff(time_range.end)
        )
        expired_df = (
            self.outcomes.read(before=batch_id)
            .filter(is_expiring)
            .filter("outcome = 'open'")
        )
        return expired_df.withColumn("outcome", lit("abandoned"))


def _get_expiry_cutoff(now_micros: int) -> int:
    """Return the latest add-to-cart timestamp, in milliseconds, whose 24-hour window has ended."""
    return now_micros // 1000 - DAY_MS


def _compute_outcomes(events_df: DataFrame, expiry_cutoff_ms: int) -> DataFrame:
    """Classify each add by its next purchase and removal, scanning carts in reverse time order."""
    reverse_sort_keys = {
        "earliness": bitwise_not("ts"),
        "lowness": bitwise_not("order_id"),
    }
    events_df = events_df.withColumns(reverse_sort_keys)
    event_type = col("kind")
    event = struct("ts", "order_id")
    scanned_df = Timeline(
        events_df, list(_CART_KEY_FIELDS), ["earliness", "kind", "lowness"]
    ).scan(
        events_df,
        purchase=last_non_null(when(event_type == _PURCHASE, event)),
        removal=last_non_null(when(event_type == _REMOVAL, event)),
    )
    is_ordered = try_subtract("purchase.ts", "ts") <= DAY_MS
    is_removed = try_subtract("removal.ts", "ts") <= DAY_MS
    outcome = (
        when(is_ordered, "ordered")
        .when(is_removed, "removed")
        .when(col("ts") > expiry_cutoff_ms, "open")
        .otherwise("abandoned")
    )
    return scanned_df.filter(event_type == _ADD).select(
        *_CART_DAY_KEY,
        col("ts").alias("added_ts"),
        outcome.alias("outcome"),
        when(is_ordered, col("purchase.order_id")).alias("order_id"),
    )
