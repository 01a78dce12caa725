"""The dashboard's fifteen period reports, computed from warehouse tables."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import NumericType, StructType

from tillflow.cluster.scratch import materialize
from tillflow.functions.columns import conform_to_schema, union_all
from tillflow.operators.changes import decode
from tillflow.operators.orders import get_latest_lines, get_latest_orders
from tillflow.reports import sales, traffic
from tillflow.reports.periods import Periods
from tillflow.schemas import (
    DOUBLE,
    HEADER_FIELDS,
    INT,
    LINE_FIELDS,
    STRING,
    build_struct,
)
from tillflow.sources.dimensions import Dimensions
from tillflow.streaming.change_routing import fact_topics
from tillflow.streaming.log_split import log_topic

REPORTS = {
    "pv_trend": lambda tables, periods: traffic.count_daily_views(
        tables.views, periods
    ),
    "uv_trend": lambda tables, periods: traffic.count_daily_visitors(
        tables.views, periods
    ),
    "visit_totals": lambda tables, periods: traffic.visit_totals(tables.views, periods),
    "new_vs_returning": lambda tables, periods: traffic.new_vs_returning(
        tables.views, periods
    ),
    "channel_pv": lambda tables, periods: traffic.count_views_by_channel(
        tables.views, periods
    ),
    "channel_bounce": lambda tables, periods: traffic.compute_channel_bounce_rates(
        tables.views, periods
    ),
    "page_paths": lambda tables, periods: traffic.page_paths(tables.views, periods),
    "conversion_funnel": lambda tables, periods: traffic.conversion_funnel(
        tables.views, periods
    ),
    "paying_share": lambda tables, periods: sales.paying_share(
        tables.users, tables.orders, periods
    ),
    "user_totals": lambda tables, periods: sales.user_totals(
        tables.users, tables.orders, periods
    ),
    "order_totals": lambda tables, periods: sales.order_totals(tables.orders, periods),
    "top_products": lambda tables, periods: sales.rank_best_sellers(
        tables.lines, tables.skus, "spu_name", periods
    ),
    "top_brands": lambda tables, periods: sales.rank_best_sellers(
        tables.lines, tables.skus, "brand", periods
    ),
    "category_share": lambda tables, periods: sales.category_share(
        tables.lines, tables.skus, periods
    ),
    "orders_by_area": lambda tables, periods: sales.orders_by_area(
        tables.orders, tables.provinces, periods
    ),
}

METRICS_SCHEMA = build_struct(
    report=STRING,
    days=INT,
    place=INT,
    name=STRING,
    target=STRING,
    measure=STRING,
    value=DOUBLE,
)

# Report columns that map to `place` and `name` in METRICS_SCHEMA.
_RANK_COLUMNS = ("rank", "step", "stage")
_LABEL_COLUMNS = ("dt", "visitor_type", "channel", "source", "spu_name", "brand")


class StoredReports:
    """Builds reports from the log split and change routing outputs, never from the raw topics.

    Each request refreshes the file listings, so it reflects every batch written so far.
    """

    def __init__(
        self, spark: SparkSession, output: str, users: str, provinces: str, skus: str
    ):
        self._places = spark, output, users, provinces, skus

    def answer(self, report_name: str, end_date: date, days: int = 7) -> DataFrame:
        """Compute a report over `days` days ending on `end_date`. The range may have no data."""
        if report_name not in REPORTS or days < 1:
            raise ValueError(
                f"the report must be one of {list(REPORTS)}, for at least one day"
            )
        return REPORTS[report_name](
            _StoredTables(*self._places), Periods(end_date, (days,))
        )

    def all_figures(self, periods: Periods) -> DataFrame:
        """Return all report metrics, one per row, computed from the same table snapshots."""
        tables = _StoredTables(*self._places)
        tables.orders, tables.lines = materialize(tables.orders), materialize(
            tables.lines
        )
        return union_all(
            _unpivot_metrics(name, report_fn(tables, periods))
            for name, report_fn in REPORTS.items()
        )


class _StoredTables:
    """Input tables for the reports. Each table's files are listed lazily on first access."""

    def __init__(
        self, spark: SparkSession, output: str, users: str, provinces: str, skus: str
    ):
        self._spark = spark
        self._output = output
        self._skus = skus
        self._dimensions = Dimensions(users, provinces, f"{output}/dimensions")

    @cached_property
    def views(self) -> DataFrame:
        return log_topic(self._spark, self._output, "pages").read()

    @cached_property
    def orders(self) -> DataFrame:
        return get_latest_orders(
            self._inserts("DWD_ORDER_INFO_I", build_struct(**HEADER_FIELDS))
        )

    @cached_property
    def lines(self) -> DataFrame:
        return get_latest_lines(
            self._inserts("DWD_ORDER_DETAIL_I", build_struct(**LINE_FIELDS))
        )

    @cached_property
    def users(self) -> DataFrame:
        return self._dimensions.numbered(
            self._spark, "user_info", self._dimensions.users_path
        )

    @cached_property
    def provinces(self) -> DataFrame:
        path = self._dimensions.provinces_path
        return self._dimensions.numbered(self._spark, "base_province", path)

    @cached_property
    def skus(self) -> DataFrame:
        return self._dimensions.numbered(self._spark, "sku_info", self._skus)

    def _inserts(self, destination: str, schema: StructType) -> DataFrame:
        facts = fact_topics(self._spark, self._output).read([destination])
        return decode(facts.select("seq", "data"), schema).filter("id IS NOT NULL")


def _unpivot_metrics(report_name: str, report: DataFrame) -> DataFrame:
    """Unpivot a report's numeric columns into one row per metric value."""
    report = report.withColumnsRenamed(
        dict.fromkeys(_RANK_COLUMNS, "place") | dict.fromkeys(_LABEL_COLUMNS, "name")
    )
    metrics = [
        struct(
            lit(field.name).alias("measure"),
            col(field.name).cast(DOUBLE).alias("value"),
        )
        for field in report.schema
        if isinstance(field.dataType, NumericType)
        and field.name not in ("days", "place")
    ]
    keys = [key for key in ("days", "place", "name", "target") if key in report.columns]
    return conform_to_schema(
        report.select(lit(report_name).alias("report"), *keys, inline(array(*metrics))),
        METRICS_SCHEMA,
    )
