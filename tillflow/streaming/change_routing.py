"""Jobs that route change data capture (CDC) records using lists of fact and dimension tables.

The routing config is reloaded for every batch, so edits take effect without a restart. The CDC tool
may replay an exact copy of a change at any later time, so processed positions are stored for
deduplication, partitioned by arrival day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr, lit, upper

from tillflow.cluster.scratch import materialize
from tillflow.functions.times import arrival_day
from tillflow.operators import changes
from tillflow.schemas import (
    DATE,
    BOOLEAN,
    LONG,
    POSITION_FIELDS,
    RAW_TOPIC,
    ROUTE_CONFIG,
    STRING,
    build_struct,
)
from tillflow.sources.dimensions import dimension_store
from tillflow.sources.messages import MessageSink
from tillflow.sources.tables import Table
from tillflow.sources.topics import Topic, open_stream
from tillflow.streaming.job import StreamJob
from tillflow.streaming.repairs import RepairableJob

_SEEN_CHANGES_SCHEMA = build_struct(day=DATE, seq=LONG)
_REJECT_REASON_SQL = """
    CASE WHEN problem = 'malformed' THEN problem
         WHEN problem IS NULL AND is_dim AND row_id IS NULL THEN 'no_id' END
"""


def fact_topics(spark: SparkSession, output: str) -> Table:
    """Return the `ChangeRouting` fact topics under `output`, each partitioned by arrival day."""
    fact_schema = build_struct(
        **POSITION_FIELDS,
        op=STRING,
        row_id=STRING,
        data=STRING,
        repaired=BOOLEAN,
        destination=STRING,
        day=DATE,
    )
    return Table(
        spark,
        f"{output}/facts",
        fact_schema,
        partition_by=["destination", "day"],
        topic=True,
    )


class ChangeRouting(RepairableJob):
    """Routes facts to topics by table and operation, and upserts dimension changes.

    A table configured as both a fact and a dimension is routed to both; unlisted tables are skipped.
    Malformed payloads and dimension changes without an ID are quarantined. If a `sink` is given,
    facts are published to it as JSON messages instead of being stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_changes: Topic,
        config_path: str,
        output: str,
        progress: str,
        sink: MessageSink | None = None,
    ):
        super().__init__(spark, raw_changes, "changes", output, progress)
        self.config_path = config_path
        self.sink = sink
        self.seen = _seen_changes_table(spark, output)
        self.facts = fact_topics(spark, output)
        self.dimensions = dimension_store(spark, f"{output}/dimensions")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self.seen.unseen(
            self.cached(self._routed(batch_df)),
            _SEEN_CHANGES_SCHEMA.names,
            before=batch_id,
        )

        def publish() -> None:
            # Write dimensions first, so consumers can look up the rows that a fact references.
            self.dimensions.upsert(_select_dimension_rows(new_df), batch_id)
            if self.sink:
                self.sink.publish(_build_messages(new_df), batch_id)
            else:
                self.facts.append(_select_facts(new_df), batch_id)

        self.write(
            publish,
            lambda: self.quarantine.upsert(
                new_df.filter("reason IS NOT NULL"), batch_id
            ),
            lambda: self.seen.append(new_df, batch_id),
        )

    def refused(self, raw_df: DataFrame) -> DataFrame:
        return self._routed(raw_df).filter("reason IS NOT NULL")

    def add_repaired(self, raw_df: DataFrame) -> None:
        routed_df = materialize(self._routed(raw_df))
        self.dimensions.upsert(_select_dimension_rows(routed_df))
        if self.sink:
            self.sink.publish(_build_messages(routed_df))
        else:
            facts_df = _select_facts(routed_df).withColumn("repaired", lit(True))
            self.facts.append(
                self.facts.unseen(facts_df, ["destination", "seq", "repaired"])
            )

    def current_facts(self) -> DataFrame:
        """Return the facts that have not been superseded by a repair.

        For a table that is both a fact and a dimension, a change without an ID is stored as a fact
        even though it is also quarantined.
        """
        repairs_df = self.accepted.read().selectExpr("seq AS repaired_seq")
        is_superseded = expr("seq = repaired_seq AND repaired IS NULL")
        return self.facts.read().join(repairs_df, is_superseded, "left_anti")

    def _routed(self, raw_df: DataFrame) -> DataFrame:
        """Parse records and assign routes. Only rejected records have a `reason` and a `payload`."""
        config_df = self.spark.read.schema(ROUTE_CONFIG).parquet(self.config_path)
        routed_df = changes.with_row_id(
            changes.with_routes(changes.parse_changes(raw_df), config_df)
        )
        validated_df = routed_df.select(
            "*", arrival_day(), expr(_REJECT_REASON_SQL).alias("reason")
        )
        return validated_df.withColumn(
            "payload", expr("IF(reason IS NULL, NULL, payload)")
        )


class ArrivalTimeRouting(StreamJob):
    """Routes each change using the config that was in effect at its arrival time.

    Results are independent of consumer lag, and config edits never affect changes already routed.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_changes: Topic,
        config_path: str,
        output: str,
        progress: str,
    ):
        super().__init__(spark, output, progress)
        self.raw_changes = raw_changes
        self.config_path = config_path
        self.seen = _seen_changes_table(spark, output)
        change_fields = dict(
            kind=STRING, table_name=STRING, op=STRING, row_id=STRING, data=STRING
        )
        partition_fields = dict(route=STRING, day=DATE)
        self.routed = Table(
            spark,
            f"{output}/routed",
            build_struct(**POSITION_FIELDS, **change_fields, **partition_fields),
            partition_by=list(partition_fields),
            topic=True,
        )

    def stream(self) -> DataFrame:
        return open_stream(self.spark, self.raw_changes, RAW_TOPIC)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        config_df = self.spark.read.schema(ROUTE_CONFIG).parquet(self.config_path)
        valid_df = (
            changes.parse_changes(batch_df).filter("problem IS NULL").drop("payload")
        )
        deduplicated_df = self.cached(
            changes.deduplicate_changes(valid_df).select("*", arrival_day())
        )
        new_df = self.seen.unseen(
            deduplicated_df, _SEEN_CHANGES_SCHEMA.names, before=batch_id
        )
        routed_df = changes.with_row_id(
            changes.route_by_arrival_time(new_df, config_df)
        )
        routed_df = routed_df.withColumn("route", concat_ws("-", "kind", "table_name"))
        self.write(
            lambda: self.routed.append(routed_df, batch_id),
            lambda: self.seen.append(new_df, batch_id),
        )


def _seen_changes_table(spark: SparkSession, output: str) -> Table:
    return Table(
        spark,
        f"{output}/seen_changes",
        _SEEN_CHANGES_SCHEMA,
        partition_by="day",
        sort_by="seq",
    )


def _select_facts(routed_df: DataFrame) -> DataFrame:
    facts_df = changes.deduplicate_changes(
        routed_df.filter("problem IS NULL AND is_fact")
    )
    return facts_df.withColumn("destination", changes.fact_destination())


def _select_dimension_rows(routed_df: DataFrame) -> DataFrame:
    dimensions_df = routed_df.filter(
        "problem IS NULL AND is_dim AND row_id IS NOT NULL"
    )
    return dimensions_df.withColumn("dimension", upper("table_name"))


def _build_messages(routed_df: DataFrame) -> DataFrame:
    message_exprs = [
        "destination AS topic",
        "day",
        "seq",
        "0 AS position",
        "data AS value",
    ]
    return _select_facts(routed_df).selectExpr(*message_exprs)
