"""Pipelines that connect the core jobs, from the two raw topics to the dashboard.

raw logs ----> LogSplit ------> page views ----> DailyActive --.
                                                     ^          >--> Dashboard
raw changes -> ChangeRouting -> dimensions ----------+          |
                            `-> order inserts -> OrderWide ----'

Jobs pass rows downstream through persisted topics, and each resumes from its own checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillflow.cluster.threads import run_concurrently
from tillflow.operators.changes import decode
from tillflow.schemas import POSITION_FIELDS, STRING, drop_position_fields, build_struct
from tillflow.serving.dashboard import Dashboard
from tillflow.sources.dimensions import Dimensions
from tillflow.sources.inputs import get_input_path
from tillflow.sources.topics import FileTopic, Topic, by_broker_time
from tillflow.sources.upkeep import kept_compact
from tillflow.streaming.carts import CartOutcomes, OrdersWithPurchases
from tillflow.streaming.change_routing import ChangeRouting
from tillflow.streaming.current_orders import CurrentOrders
from tillflow.streaming.daily_active import DailyActive
from tillflow.streaming.job import BATCH_INTERVAL, StreamJob, stop_between_batches
from tillflow.streaming.log_split import LogSplit
from tillflow.streaming.order_wide import OrderWide

ORDER_TOPICS = ("DWD_ORDER_INFO", "DWD_ORDER_DETAIL")


@dataclass(frozen=True)
class WarehouseInputs:
    """The two raw topics, the routing config, and the initial dimension snapshots for CDC."""

    raw_logs: Topic
    raw_changes: Topic
    route_config: str
    users: str
    provinces: str

    @classmethod
    def in_folder(cls, data_dir: str) -> WarehouseInputs:
        """Resolve the input paths under `data_dir`."""
        names = ("app_log", "db_changes", "route_config", "user_info", "base_province")
        return cls(*(get_input_path(data_dir, name) for name in names))


@dataclass(frozen=True)
class FactTopic(FileTopic):
    """A topic written by `ChangeRouting`, whose JSON rows are decoded on read."""

    def stream(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return decode(
            super().stream(spark, build_struct(**POSITION_FIELDS, data=STRING)),
            drop_position_fields(schema),
        )


class Chain:
    """A pipeline of jobs in `stages`, upstream first. Jobs within a stage are independent."""

    spark: SparkSession
    stages: Sequence[Sequence[StreamJob]]

    def catch_up(self) -> Self:
        """Process all available records, stage by stage, then stop."""
        for stage in self.stages:
            run_concurrently(self.spark, *(job.catch_up for job in stage))
        return self

    @contextmanager
    def running(self, interval: str = BATCH_INTERVAL) -> Iterator[list[StreamingQuery]]:
        """Run all jobs concurrently within a `with` block and yield their queries, upstream first.

        The CDC backlog is routed first so that facts are not joined to stale dimensions.
        """
        jobs = [job for stage in self.stages for job in stage]
        for job in jobs:
            if isinstance(job, ChangeRouting):
                job.catch_up()
        queries = []
        with kept_compact([table for job in jobs for table in job.tables()]):
            try:
                for job in jobs:
                    queries.append(job.start(interval))
                yield queries
            finally:
                for query in queries:
                    stop_between_batches(query)


class Warehouse(Chain):
    """Pipeline of the four core jobs. `files_per_batch` rate-limits the two downstream jobs."""

    order_job: type[OrderWide] = OrderWide

    def __init__(
        self,
        spark: SparkSession,
        inputs: WarehouseInputs,
        output: str,
        progress: str,
        zone: str | None = None,
        files_per_batch: int | None = None,
    ):
        def get_job_paths(job_name: str) -> tuple[str, str]:
            return output, f"{progress}/{job_name}"

        self.spark = spark
        self.routing = ChangeRouting(
            spark, inputs.raw_changes, inputs.route_config, *get_job_paths("routing")
        )
        self.log_split = LogSplit(spark, inputs.raw_logs, *get_job_paths("log_split"))
        dimensions = Dimensions(
            inputs.users, inputs.provinces, self.routing.dimensions.folder.path
        )
        views = FileTopic(
            self.log_split.pages.location(),
            files_per_batch,
            by_broker_time(inputs.raw_logs),
        )
        insert_topics = [
            FactTopic(path, files_per_batch, by_broker_time(inputs.raw_changes))
            for path in (
                self.routing.facts.location(f"{name}_I") for name in ORDER_TOPICS
            )
        ]
        self.daily_active = DailyActive(
            spark, views, dimensions, *get_job_paths("daily_active"), zone
        )
        self.order_wide = self.order_job(
            spark, *insert_topics, dimensions, *get_job_paths("order_wide")
        )
        self.stages = [
            [self.routing, self.log_split],
            [self.order_wide, self.daily_active],
        ]
        self.dashboard = Dashboard(self.daily_active.table, self.order_wide.table)

    def catch_up_traffic(self) -> DataFrame:
        """Update dimensions and page views, then update and return the daily-active table."""
        run_concurrently(self.spark, self.routing.catch_up, self.log_split.catch_up)
        return self.daily_active.catch_up().result()

    def catch_up_orders(self) -> DataFrame:
        """Update dimensions and facts, then update and return the wide order table."""
        self.routing.catch_up()
        return self.order_wide.catch_up().result()


class CartChain(Warehouse):
    """Pipeline that derives the outcome of each add-to-cart event from the two raw topics."""

    order_job = OrdersWithPurchases

    def __init__(
        self,
        spark: SparkSession,
        inputs: WarehouseInputs,
        output: str,
        progress: str,
        files_per_batch: int | None = None,
    ):
        super().__init__(
            spark, inputs, output, progress, files_per_batch=files_per_batch
        )
        upstream_tables = self.log_split.actions, self.order_wide.purchases
        topics = [
            FileTopic(table.location(), files_per_batch) for table in upstream_tables
        ]
        self.carts = CartOutcomes(
            spark, *topics, inputs.raw_changes, output, f"{progress}/carts"
        )
        self.stages = [[self.routing, self.log_split], [self.order_wide], [self.carts]]


class CurrentOrdersChain(Chain):
    """Pipeline that builds current orders from CDC topics, with later topics taking precedence."""

    def __init__(
        self,
        spark: SparkSession,
        raw_changes: Sequence[Topic],
        route_config: str,
        snapshots: Dimensions,
        output: str,
        progress: str,
        files_per_batch: int | None = None,
    ):
        routing_jobs = [
            ChangeRouting(
                spark,
                raw_topic,
                route_config,
                f"{output}/source-{n}",
                f"{progress}/source-{n}",
            )
            for n, raw_topic in enumerate(raw_changes)
        ]
        sources = [
            [
                FileTopic(job.facts.location(f"{name}_?"), files_per_batch)
                for name in ORDER_TOPICS
            ]
            for job in routing_jobs
        ]
        dimensions = replace(
            snapshots, later_stores=[job.dimensions.folder.path for job in routing_jobs]
        )
        self.spark = spark
        self.orders = CurrentOrders(
            spark, sources, dimensions, output, f"{progress}/current_orders"
        )
        self.stages = [routing_jobs, [self.orders]]
