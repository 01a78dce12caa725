"""Streaming job that maintains the daily-active table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from tillflow.operators import visits
from tillflow.operators.enrich import enrich_with_province, enrich_with_user
from tillflow.operators.ranking import first_per_key
from tillflow.operators.skew import null_safe_join
from tillflow.schemas import DAILY_ACTIVE, LONG, PAGE_LOG, extend_schema
from tillflow.sources.dimensions import Dimensions
from tillflow.sources.tables import KeyedTable
from tillflow.sources.topics import Topic, arrival, open_stream
from tillflow.streaming.job import StreamJob, quarantine_table, to_quarantine_rows

_VISIT = ["mid", "dt"]
_ARRIVAL_ORDER = ["arrival", "seq"]


def daily_active_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that a `DailyActive` job maintains under `output`."""
    return KeyedTable(
        spark,
        f"{output}/daily_active",
        extend_schema(DAILY_ACTIVE, arrival=LONG, seq=LONG),
        keys=_VISIT,
        prefer=_ARRIVAL_ORDER,
        partition_by="dt",
    )


class DailyActive(StreamJob):
    """Records each device's first visit per day, with its user and province details at that time.

    The first visit is determined by arrival order. However late it arrives, a view is assigned to
    its event date in `zone` (UTC by default). Views missing a device or timestamp are quarantined.
    """

    def __init__(
        self,
        spark: SparkSession,
        views: Topic,
        dimensions: Dimensions,
        output: str,
        progress: str,
        zone: str | None = None,
    ):
        super().__init__(spark, output, progress)
        self.views = views
        self.dimensions = dimensions
        self.zone = zone
        self.table = daily_active_table(spark, output)
        self.quarantine = quarantine_table(spark, output, "views")

    def stream(self) -> DataFrame:
        views = open_stream(self.spark, self.views, PAGE_LOG)
        return views.filter(
            f"last_page_id IS NULL OR NOT ({visits.HAS_DEVICE_AND_TIME})"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = self.cached(batch)
        entries = visits.get_entry_views(batch, self.zone).select(
            "*", arrival(self.views)
        )
        stored = self.table.matching(entries, _VISIT, before=batch_id)
        stored = stored.select(*_VISIT, struct(*_ARRIVAL_ORDER).alias("rival"))
        is_new = col("rival").isNull()
        first_visits = null_safe_join(
            first_per_key(entries, _VISIT, _ARRIVAL_ORDER), stored, _VISIT, "left"
        )
        first_visits = first_visits.filter(
            is_new | (struct(*_ARRIVAL_ORDER) < col("rival"))
        )

        enriched = enrich_with_user(
            first_visits, self.dimensions.users(self.spark, of=entries), "dt", entries
        )
        enriched = enrich_with_province(
            enriched, self.dimensions.provinces(self.spark), entries
        )
        invalid_views = batch.filter(f"NOT ({visits.HAS_DEVICE_AND_TIME})")
        reason = expr("IF(mid IS NULL, 'no_mid', 'no_ts')")
        self.write(
            lambda: self.table.upsert(enriched, batch_id, unique=True, new=is_new),
            lambda: self.quarantine.upsert(
                to_quarantine_rows(invalid_views, reason), batch_id
            ),
        )

    def result(self) -> DataFrame:
        """Return the current daily-active table."""
        return self.table.read().drop(*_ARRIVAL_ORDER)
