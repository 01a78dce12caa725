"""Queries for the dashboard's three request types, computed for any set of dates at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    col,
    count,
    desc_nulls_last,
    explode,
    expr,
    lit,
    when,
)

from tillflow.cluster.scratch import materialize
from tillflow.functions import money
from tillflow.functions.labels import AGE_BANDS, age_band, gender_label
from tillflow.functions.text import matches
from tillflow.functions.times import hours_of_day
from tillflow.operators.ranking import get_top_n_per_key

LISTING_COLUMNS = (
    "create_time",
    "order_price",
    "province_name",
    "sku_name",
    "sku_num",
    "total_amount",
    "user_age",
)


def compute_hourly_activity(
    first_visits: DataFrame, dates: DataFrame | None = None
) -> DataFrame:
    """Count devices by hour of first visit for each date `td` and its previous day.

    Returns 24 rows per date. Covers every date with a visit, the day after each of those, and any
    date in the `td` column of `dates`.
    """
    counts = first_visits.groupBy("dt", "hr").count()
    stacked_counts = counts.selectExpr(
        "hr",
        "stack(2, dt, count, 0L, date_add(dt, 1), 0L, count) AS (td, today, yesterday)",
    )
    if dates is not None:
        stacked_counts = stacked_counts.unionByName(dates, allowMissingColumns=True)
    hourly_counts = (
        stacked_counts.select("*", explode(hours_of_day()).alias("hour"))
        .groupBy("td", "hour")
        .agg(
            expr("sum(IF(hr = hour, today, 0)) AS dau_today"),
            expr("sum(IF(hr = hour, yesterday, 0)) AS dau_yesterday"),
        )
        .withColumnRenamed("hour", "hr")
    )
    return hourly_counts.withColumn(
        "dau_total", F.sum("dau_today").over(Window.partitionBy("td"))
    )


def compute_spend_by_gender(order_wide: DataFrame, item_name: str) -> DataFrame:
    """Sum spend on matching items by date and gender, omitting null and absent genders."""
    return (
        order_wide.filter(
            col("user_gender").isNotNull() & matches("sku_name", item_name)
        )
        .groupBy("create_date", gender_label("user_gender").alias("name"))
        .agg(money.total("split_total_amount").alias("value"))
    )


def compute_spend_by_age(
    order_wide: DataFrame, item_name: str, dates: DataFrame | None = None
) -> DataFrame:
    """Sum spend on matching items by date for all three age bands, filling empty bands with 0.

    Covers every date with an order line and any date in the `create_date` column of `dates`.
    """
    band = when(matches("sku_name", item_name), age_band("user_age")).alias("band")
    band_totals = order_wide.groupBy("create_date", band).agg(
        money.total("split_total_amount").alias("spent")
    )
    if dates is not None:
        band_totals = band_totals.unionByName(dates, allowMissingColumns=True)
    return (
        band_totals.withColumn("name", explode(lit(list(AGE_BANDS))))
        .groupBy("create_date", "name")
        .agg(expr("sum(IF(band = name, spent, 0D)) AS value"))
    )


def listing_sort_order() -> list:
    """Return a newest-first sort order. `detail_id` breaks ties so that pages never overlap."""
    return [desc_nulls_last("create_time"), asc("detail_id")]


def get_first_pages(
    order_wide: DataFrame,
    item_name: str,
    pages: int,
    page_size: int,
    columns: Sequence[str] = LISTING_COLUMNS,
) -> DataFrame:
    """Return each date's first pages of matching order lines, with its match count as `total`."""
    required_columns = dict.fromkeys(
        ["create_date", "create_time", "detail_id", *columns]
    )
    matching_lines = materialize(
        order_wide.filter(matches("sku_name", item_name)).select(*required_columns)
    )
    totals = matching_lines.groupBy("create_date").agg(count("*").alias("total"))
    top_lines = get_top_n_per_key(
        matching_lines,
        ["create_date"],
        listing_sort_order(),
        pages * page_size,
        "position",
    )
    page_no = ceil(col("position") / page_size).cast("int").alias("page_no")
    return top_lines.join(totals, "create_date").select(
        "create_date", "position", page_no, "total", "detail_id", *columns
    )
