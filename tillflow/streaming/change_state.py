"""Jobs that apply the CDC topic to maintain the current state of users and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tillflow.functions.times import age_on, parse_birth_date, text_date, text_millis
from tillflow.operators import changes
from tillflow.operators.ranking import first_per_key
from tillflow.operators.timeline import Timeline, last_non_null
from tillflow.schemas import (
    DATE,
    BOOLEAN,
    HEADER_FIELDS,
    INT,
    LINE_FIELDS,
    LONG,
    RAW_TOPIC,
    STRING,
    USER_FIELDS,
    USER_INFO,
    build_struct,
)
from tillflow.sources.tables import KeyedTable, Table
from tillflow.sources.topics import Topic, arrival, open_stream
from tillflow.streaming.clock import ArrivalClock
from tillflow.streaming.job import StreamJob, quarantine_table

_USER_VERSION_SCHEMA = build_struct(
    **USER_FIELDS, arrival=LONG, last_seq=LONG, deleted=BOOLEAN
)


def _parse_versions(raw: DataFrame, **fields_by_table: dict) -> DataFrame:
    """Decode the given tables' changes, adding their position `last_seq` and a `deleted` flag."""
    fields = {
        name: dtype
        for table in fields_by_table.values()
        for name, dtype in table.items()
    }
    decoded = changes.decode_changes(raw, list(fields_by_table), build_struct(**fields))
    return decoded.selectExpr("*", "seq AS last_seq", "op = 'D' AS deleted")


def _filter_by_table(versions: DataFrame, table_name: str) -> DataFrame:
    return versions.filter((col("table_name") == table_name) & col("id").isNotNull())


def get_deleted_user_ids(raw: DataFrame) -> DataFrame:
    """Return the `id` of every user whose latest change is a delete."""
    users = _filter_by_table(_parse_versions(raw, user_info=dict(id=LONG)), "user_info")
    latest = users.groupBy("id").agg(max_by("deleted", "last_seq").alias("deleted"))
    return latest.filter("deleted").select("id")


class _ChangeJob(StreamJob):
    def __init__(
        self, spark: SparkSession, raw_changes: Topic, output: str, progress: str
    ):
        super().__init__(spark, output, progress)
        self.raw_changes = raw_changes

    def stream(self) -> DataFrame:
        return open_stream(self.spark, self.raw_changes, RAW_TOPIC)

    def _latest_rows(self, name: str, fields: dict) -> KeyedTable:
        """Return a table of the latest version per id. Tombstones stop replays undoing deletes."""
        return KeyedTable(
            self.spark,
            f"{self.output}/{name}",
            build_struct(**fields, last_seq=LONG, deleted=BOOLEAN),
            keys=["id"],
            prefer=[desc_nulls_last("last_seq")],
            sort_by="id",
        )

    def _load_users(self, table: Table, snapshot_path: str) -> None:
        if table.is_new():
            snapshot = self.spark.read.schema(USER_INFO).parquet(snapshot_path)
            table.append(snapshot.withColumn("deleted", lit(False)))


class UserDimension(_ChangeJob):
    """Upserts user changes into an existing user dimension, keeping each user's latest full row.

    Users are soft-deleted with the `deleted` flag, so late-arriving facts can still join to them.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_changes: Topic,
        users_path: str,
        output: str,
        progress: str,
    ):
        super().__init__(spark, raw_changes, output, progress)
        self.users_path = users_path
        self.users = self._latest_rows("users", USER_FIELDS)
        self.quarantine = quarantine_table(spark, output, "users")

    def prepare(self) -> None:
        self._load_users(self.users, self.users_path)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        users = self.cached(_parse_versions(batch, user_info=USER_FIELDS))
        users_without_id = users.filter("id IS NULL").withColumn("reason", lit("no_id"))
        self.write(
            lambda: self.users.upsert(users.filter("id IS NOT NULL"), batch_id),
            lambda: self.quarantine.upsert(users_without_id, batch_id),
        )

    def result(self) -> DataFrame:
        """Return the current user dimension."""
        return self.users.read()


class OrderState(_ChangeJob):
    """Applies inserts, updates and deletes to the order and order line tables."""

    def __init__(
        self, spark: SparkSession, raw_changes: Topic, output: str, progress: str
    ):
        super().__init__(spark, raw_changes, output, progress)
        self.orders = self._latest_rows("orders", HEADER_FIELDS)
        self.lines = self._latest_rows("lines", LINE_FIELDS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        versions = _parse_versions(
            batch, order_info=HEADER_FIELDS, order_detail=LINE_FIELDS
        )
        versions = self.cached(versions.drop("payload"))
        self.write(
            lambda: self.orders.upsert(
                _filter_by_table(versions, "order_info"), batch_id
            ),
            lambda: self.lines.upsert(
                _filter_by_table(versions, "order_detail"), batch_id
            ),
        )

    def result(self) -> DataFrame:
        """Return the non-deleted orders, each with its line count and total units."""
        line_totals = (
            self.lines.read()
            .filter("NOT deleted")
            .groupBy(col("order_id").alias("id"))
            .agg(count("*").alias("line_count"), F.sum("sku_num").alias("units"))
        )
        orders = self.orders.read().filter("NOT deleted").drop("deleted")
        return orders.join(line_totals, "id", "left").fillna(0, ["line_count", "units"])


class PointInTimeOrders(_ChangeJob):
    """Enriches each new order with its user's attributes as of the order's position in the topic.

    The full user history is retained, so a later change never alters an order. An order is only
    corrected by a change that precedes it but is delivered after it, as can happen across
    partitions.
    """

    _ORDER = dict(arrival=LONG, seq=LONG, order_id=LONG, user_id=LONG, create_date=DATE)

    def __init__(
        self,
        spark: SparkSession,
        raw_changes: Topic,
        users_path: str,
        output: str,
        progress: str,
    ):
        super().__init__(spark, raw_changes, output, progress)
        self.users_path = users_path
        self.user_versions = Table(
            spark, f"{output}/user_versions", _USER_VERSION_SCHEMA, sort_by="id"
        )
        self.orders = KeyedTable(
            spark,
            f"{output}/orders",
            build_struct(
                **self._ORDER, user_seq=LONG, user_gender=STRING, user_age=INT
            ),
            keys=["seq"],
            sort_by="seq",
        )

    def prepare(self) -> None:
        self._load_users(self.user_versions, self.users_path)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        header_fields = dict(id=LONG, user_id=LONG, create_time=STRING)
        incoming = _parse_versions(
            batch, user_info=USER_FIELDS, order_info=header_fields
        )
        incoming = incoming.select("*", arrival(self.raw_changes)).drop("payload")
        incoming = self.cached(changes.deduplicate_changes(incoming))
        user_changes = _filter_by_table(incoming, "user_info").select(
            *_USER_VERSION_SCHEMA.names
        )
        orders = incoming.filter("table_name = 'order_info' AND op = 'I'").select(
            "arrival",
            "seq",
            col("id").alias("order_id"),
            "user_id",
            text_date("create_time").alias("create_date"),
        )
        orders = self.cached(
            orders.unionByName(self._overtaken(user_changes, batch_id))
        )

        user_ids = orders.selectExpr("user_id AS id")
        versions = user_changes.unionByName(
            self.recall(self.user_versions, user_ids, ["id"], batch_id)
        )
        self.write(
            lambda: self.orders.upsert(_join_user_as_of(orders, versions), batch_id),
            lambda: self.user_versions.append(user_changes, batch_id),
        )

    def result(self) -> DataFrame:
        """Return the enriched orders; `user_seq` identifies the user version joined to each."""
        return self.orders.read().drop("arrival", "create_date")

    def users(self) -> DataFrame:
        """Return the current user dimension."""
        latest_first = [desc_nulls_last("arrival"), desc_nulls_last("last_seq")]
        return first_per_key(self.user_versions.read(), ["id"], latest_first).drop(
            "arrival"
        )

    def _overtaken(self, user_changes: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored orders that may be affected by a late-arriving change to their user."""
        stored = self.orders.read(before=batch_id).select(*self._ORDER)
        (earliest,) = user_changes.agg(F.min(struct("arrival", "last_seq"))).first()
        if earliest is None:
            return stored.limit(0)
        time, seq = earliest
        later = stored.filter(f"arrival > {time} OR (arrival = {time} AND seq > {seq})")
        return later.join(
            user_changes.selectExpr("id AS user_id").distinct(), "user_id", "left_semi"
        )


def _join_user_as_of(orders: DataFrame, user_versions: DataFrame) -> DataFrame:
    user_states = user_versions.selectExpr(
        "id AS user_id",
        "arrival",
        "last_seq AS seq",
        "struct(last_seq, gender, birthday) AS state",
    )
    events = orders.unionByName(user_states, allowMissingColumns=True)
    timeline = Timeline(events, ["user_id"], ["arrival", "seq"])
    forward_filled = timeline.scan(events, buyer=last_non_null("state"))
    return forward_filled.filter("state IS NULL").select(
        *orders.columns,
        col("buyer.last_seq").alias("user_seq"),
        col("buyer.gender").alias("user_gender"),
        age_on(parse_birth_date("buyer.birthday"), "create_date").alias("user_age"),
    )


class UnpaidOrders(_ChangeJob):
    """Maintains one alert per order that was not paid by its expiry time.

    The current time is the topic's latest arrival time, so a replay raises the same alerts as the
    live run. An alert is retracted if the record of an on-time payment arrives later.
    """

    _ALERT = dict(order_id=LONG, user_id=LONG, expire_time=STRING, paid_time=STRING)

    def __init__(
        self, spark: SparkSession, raw_changes: Topic, output: str, progress: str
    ):
        super().__init__(spark, raw_changes, output, progress)
        alert_schema = build_struct(**self._ALERT)
        self.clock = ArrivalClock(spark, f"{output}/clock")
        self.orders = Table(
            spark,
            f"{output}/orders",
            build_struct(**self._ALERT, insert_seq=LONG),
            sort_by="order_id",
            merge=_aggregate_payment_state,
        )
        self.waiting = KeyedTable(
            spark,
            f"{output}/waiting",
            build_struct(**self._ALERT, due=LONG),
            keys=["order_id", "due"],
            sort_by="order_id",
        )
        self.alerts = KeyedTable(
            spark,
            f"{output}/alerts",
            alert_schema,
            keys=["order_id"],
            sort_by="order_id",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        time_range = self.clock.advance(batch, batch_id)
        updates = self.cached(_aggregate_payment_state(_extract_payment_events(batch)))
        previous_state = self.orders.matching(updates, ["order_id"], before=batch_id)
        new_state = _aggregate_payment_state(
            updates.unionByName(previous_state)
        ).select(*self._ALERT)
        newly_expired = self.waiting.read(before=batch_id).filter(
            time_range.passes(col("due"))
        )
        stale_waiting = self.waiting.matching(
            updates, ["order_id"], before=batch_id
        ).union(newly_expired)

        # Valid timestamps are fixed-width, so they compare correctly as strings.
        unpaid = new_state.filter("paid_time IS NULL OR paid_time > expire_time")
        unpaid = unpaid.withColumn("due", text_millis("expire_time") * 1000)
        unpaid = unpaid.unionByName(
            newly_expired.join(updates, "order_id", "left_anti")
        )
        is_expired = time_range.has_passed(col("due"))
        old_alerts = self.alerts.matching(updates, ["order_id"], before=batch_id)
        self.write(
            lambda: self.alerts.upsert(
                unpaid.filter(is_expired), batch_id, replacing=old_alerts
            ),
            lambda: self.waiting.upsert(
                unpaid.filter(~is_expired), batch_id, replacing=stale_waiting
            ),
            lambda: self.orders.append(updates, batch_id),
        )

    def result(self) -> DataFrame:
        """Return the current alerts."""
        return self.alerts.read()


def _extract_payment_events(raw: DataFrame) -> DataFrame:
    fields = dict(
        id=LONG,
        user_id=LONG,
        order_status=STRING,
        operate_time=STRING,
        expire_time=STRING,
    )
    orders = changes.decode_changes(raw, ["order_info"], build_struct(**fields))
    is_paid = (col("order_status") == "paid") & text_millis("operate_time").isNotNull()
    return orders.filter("id IS NOT NULL").select(
        col("id").alias("order_id"),
        "user_id",
        "expire_time",
        when(is_paid, col("operate_time")).alias("paid_time"),
        expr("IF(op = 'I', seq, NULL) AS insert_seq"),
    )


def _aggregate_payment_state(news: DataFrame) -> DataFrame:
    """Return each order's user and expiry from its first insert, and its earliest payment time."""
    return news.groupBy("order_id").agg(
        min_by("user_id", "insert_seq").alias("user_id"),
        min_by("expire_time", "insert_seq").alias("expire_time"),
        F.min("paid_time").alias("paid_time"),
        F.min("insert_seq").alias("insert_seq"),
    )
