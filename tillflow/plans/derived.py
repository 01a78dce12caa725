"""Tables shared by the built-in queries, derived from a data directory or from job output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillflow.functions.columns import union_all
from tillflow.operators import orders
from tillflow.operators.changes import dimension_destination
from tillflow.operators.sessions import VisitSessions
from tillflow.sources.dimensions import Dimensions
from tillflow.sources.inputs import get_input_path, read_input
from tillflow.streaming.change_routing import ChangeRouting
from tillflow.streaming.log_split import LogSplit


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each order with a valid date."""
    return orders.get_latest_orders(read_input(spark, data_dir, "order_info"))


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each order line with a valid date."""
    return orders.get_latest_lines(read_input(spark, data_dir, "order_detail"))


def read_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per visit session."""
    return VisitSessions(read_input(spark, data_dir, "page_log")).summaries()


def read_wide_orders(
    spark: SparkSession, data_dir: str, provinces: bool = True
) -> DataFrame:
    """Build the wide order table, optionally enriched with province attributes."""
    raw_headers_df = read_input(spark, data_dir, "order_info")
    enriched_df = orders.enrich_headers(
        raw_headers_df,
        read_input(spark, data_dir, "user_info"),
        read_input(spark, data_dir, "base_province") if provinces else None,
    )
    return orders.build_wide_orders(
        enriched_df, read_input(spark, data_dir, "order_detail"), raw_headers_df
    )


def get_snapshot_dimensions(data_dir: str) -> Dimensions:
    """Return the user and province dimension snapshots."""
    return Dimensions(
        get_input_path(data_dir, "user_info"), get_input_path(data_dir, "base_province")
    )


def read_log_split_output(job: LogSplit) -> DataFrame:
    """Union the log split job's outputs, adding each record's destination and a short label."""
    outputs = {
        "error": (job.errors, "mid", "ts", "CAST(error_code AS string) AS label"),
        "start": (job.starts, "mid", "ts", "entry AS label"),
        "page": (job.pages, "mid", "ts", "page_id AS label"),
        "action": (job.actions, "position", "mid", "ts", "action_id AS label"),
        "display": (job.displays, "position", "mid", "ts", "display_item AS label"),
        "reject": (job.quarantine,),
    }
    combined_df = union_all(
        table.read().selectExpr("seq", f"'{name}' AS destination", *columns)
        for name, (table, *columns) in outputs.items()
    )
    position_expr = "coalesce(position, 0) AS position"
    return combined_df.selectExpr(
        "seq", "destination", position_expr, "mid", "ts", "label"
    )


def read_change_routing_output(job: ChangeRouting) -> DataFrame:
    """Union the fact and dimension rows written by the change routing job."""
    facts_df = job.current_facts().withColumn("kind", lit("fact"))
    dim_cols = {"kind": lit("dim"), "destination": dimension_destination()}
    routed_df = union_all([facts_df, job.dimensions.read().withColumns(dim_cols)])
    return routed_df.select("kind", "seq", "destination", "op", "row_id", "data")
