"""Sales reports. `orders` and `lines` come from `get_latest_orders` and `get_latest_lines`."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
    grouping_id,
    isnull,
    lit,
    try_divide,
    when,
)

from tillflow.cluster.scratch import materialize
from tillflow.functions import money
from tillflow.functions.columns import union_all
from tillflow.functions.labels import NOT_PAYING, OTHER, PAYING, age_band
from tillflow.functions.times import DAY_MS, text_date, text_millis
from tillflow.operators import visits
from tillflow.operators.ranking import get_latest_per_id, get_top_n_per_key
from tillflow.operators.skew import skew_join
from tillflow.operators.timeline import Timeline, last_non_null, running_sum
from tillflow.reports.periods import Periods, pad_empty_groups

ATTRIBUTION_WINDOW_MS = DAY_MS
CUBE_DIMENSIONS = ["create_date", "province_name", "user_gender", "age_band"]


def order_totals(orders: DataFrame, periods: Periods) -> DataFrame:
    """Return the order count, order amount and distinct buyer count for each period."""
    period_orders = pad_empty_groups(
        periods.assign(orders, "create_date"), periods.blanks(orders.sparkSession)
    )
    return period_orders.groupBy("days").agg(
        count("id").alias("order_count"),
        money.total("total_amount").alias("order_amount"),
        count_distinct("user_id").alias("order_user"),
    )


def paying_share(users: DataFrame, orders: DataFrame, periods: Periods) -> DataFrame:
    """Count registered users with and without an order in each period."""
    last_orders = (
        orders.filter(col("create_date") <= periods.last_day)
        .groupBy(col("user_id").alias("id"))
        .agg(F.max("create_date").alias("last_order"))
    )
    registered = periods.repeat(
        _filter_registered_users(users, periods).join(last_orders, "id", "left")
    )
    counts = (
        pad_empty_groups(registered, periods.blanks(users.sparkSession))
        .groupBy("days")
        .agg(
            count("id").alias("everyone"),
            count_if(periods.holds("last_order")).alias("paying"),
        )
    )
    unpivot_expr = f"stack(2, '{PAYING}', paying, '{NOT_PAYING}', everyone - paying) AS (name, value)"
    return counts.selectExpr("days", unpivot_expr)


def user_totals(users: DataFrame, orders: DataFrame, periods: Periods) -> DataFrame:
    """Return cumulative and new user and buyer counts per period, with spend per buyer as `pct`."""
    orders_to_date = orders.filter(
        col("user_id").isNotNull() & (col("create_date") <= periods.last_day)
    )
    in_period = periods.holds("create_date")
    buyers = periods.repeat(orders_to_date).groupBy("days", "user_id")
    buyers = buyers.agg(
        F.min("create_date").alias("first_order"),
        bool_or(in_period).alias("bought"),
        money.subtotal(when(in_period, col("total_amount"))).alias("spent"),
    )
    buyers_and_users = union_all(
        [buyers, periods.repeat(_filter_registered_users(users, periods))]
    )
    return (
        pad_empty_groups(buyers_and_users, periods.blanks(users.sparkSession))
        .groupBy("days")
        .agg(
            count("id").alias("user_total"),
            count("user_id").alias("order_user_total"),
            count_if(periods.holds("registered_on")).alias("new_user_count"),
            count_if(periods.holds("first_order")).alias("new_order_user_count"),
            try_divide(
                money.value(money.sum_subtotals("spent")), count_if("bought")
            ).alias("pct"),
        )
    )


def _filter_registered_users(users: DataFrame, periods: Periods) -> DataFrame:
    registrations = users.select("id", text_date("create_time").alias("registered_on"))
    registered_on = col("registered_on")
    return registrations.filter(
        registered_on.isNull() | (registered_on <= periods.last_day)
    )


def rank_best_sellers(
    lines: DataFrame, skus: DataFrame, group_col: str, periods: Periods, top_n: int = 7
) -> DataFrame:
    """Return the top values of a SKU attribute, such as product or brand, by sales per period."""
    sales = _aggregate_sales_by(lines, skus, group_col, periods).filter(
        col(group_col).isNotNull()
    )
    ranked = get_top_n_per_key(
        sales, ["days"], [money.value("amount", places=2).desc(), group_col], top_n
    )
    return ranked.select(
        "days", "rank", group_col, money.value("amount").alias("amount")
    )


def category_share(
    lines: DataFrame, skus: DataFrame, periods: Periods, top_n: int = 7
) -> DataFrame:
    """Count order lines for the top categories in each period, grouping the rest under `OTHER`."""
    sales = _aggregate_sales_by(lines, skus, "category", periods)
    top_categories = get_top_n_per_key(
        sales, ["days"], [isnull("category"), desc("lines"), "category"], top_n
    )
    # Safe to broadcast: at most `top_n` rows per period.
    category_labels = top_categories.selectExpr(
        "days", "category", "rank", "category AS name"
    )
    return (
        sales.join(broadcast(category_labels), ["days", "category"], "left")
        .fillna({"rank": top_n + 1, "name": OTHER})
        .groupBy("days", "rank", "name")
        .agg(F.sum("lines").alias("value"))
    )


def _aggregate_sales_by(
    lines: DataFrame, skus: DataFrame, group_col: str, periods: Periods
) -> DataFrame:
    """Aggregate sales by period and SKU attribute, pre-aggregating per SKU to avoid join skew."""
    per_sku = (
        periods.assign(lines, "create_date")
        .groupBy("days", "sku_id")
        .agg(
            count("*").alias("lines"),
            money.subtotal("split_total_amount").alias("amount"),
        )
    )
    return (
        per_sku.join(
            skus.select(col("id").alias("sku_id"), group_col), "sku_id", "left"
        )
        .groupBy("days", group_col)
        .agg(
            F.sum("lines").alias("lines"), money.sum_subtotals("amount").alias("amount")
        )
    )


def orders_by_area(
    orders: DataFrame, provinces: DataFrame, periods: Periods
) -> DataFrame:
    """Count orders by period and province name. Unknown provinces are grouped under a null name."""
    counts = (
        periods.assign(orders, "create_date").groupBy("days", "province_id").count()
    )
    enriched = counts.join(
        provinces.selectExpr("id AS province_id", "name"), "province_id", "left"
    )
    return enriched.groupBy("days", "name").agg(F.sum("count").alias("value"))


def build_spend_cube(wide_orders: DataFrame) -> DataFrame:
    """Build a cube of lines, orders, buyers and spend over date, province, gender and age band.

    `level` is the grouping id, with a bit set for each rolled-up dimension. Date is the highest bit.
    """
    with_age_band = wide_orders.withColumn("age_band", age_band("user_age"))
    per_order = with_age_band.groupBy(*CUBE_DIMENSIONS, "order_id", "user_id").agg(
        count("*").alias("lines"), money.subtotal("split_total_amount").alias("spent")
    )
    cube = per_order.cube(*CUBE_DIMENSIONS).agg(
        grouping_id().cast("int").alias("level"),
        F.sum("lines").alias("line_count"),
        count_distinct("order_id").alias("orders"),
        count_distinct("user_id").alias("buyers"),
        money.value(money.sum_subtotals("spent")).alias("amount"),
    )
    return cube.select(
        "level", *CUBE_DIMENSIONS, "line_count", "orders", "buyers", "amount"
    )


def build_buyer_profiles(orders: DataFrame) -> DataFrame:
    """Summarise each buyer's order history and rank buyers by spend. Ties share a rank."""
    daily_totals = (
        orders.filter("user_id IS NOT NULL")
        .groupBy("user_id", "create_date")
        .agg(count("*").alias("placed"), money.subtotal("total_amount").alias("spent"))
    )
    cumulative_orders = F.sum("placed").over(
        Window.partitionBy("user_id").orderBy("create_date")
    )
    second_order_date = F.min(when(col("so_far") >= 2, col("create_date")))
    buyers = materialize(
        daily_totals.withColumn("so_far", cumulative_orders)
        .groupBy("user_id")
        .agg(
            F.min("create_date").alias("first_date"),
            F.max("create_date").alias("last_date"),
            F.sum("placed").alias("orders"),
            datediff(second_order_date, F.min("create_date")).alias("days_to_repeat"),
            money.value(money.sum_subtotals("spent")).alias("amount"),
            (0 - money.value(money.sum_subtotals("spent"), places=2)).alias("rank_key"),
        )
    )
    # Rank globally using a constant key, which Timeline splits into chunks like any hot key.
    rank_keys = buyers.selectExpr("0 AS everyone", "rank_key")
    cumulative_counts = Timeline(rank_keys, ["everyone"], ["rank_key"]).scan(
        rank_keys.groupBy("everyone", "rank_key").count(), reached=running_sum("count")
    )
    ranks = cumulative_counts.selectExpr(
        "rank_key", "reached - count + 1 AS spend_rank"
    )
    return skew_join(buyers, ranks, ["rank_key"]).drop("rank_key")


def attribute_orders_to_channels(headers: DataFrame, views: DataFrame) -> DataFrame:
    """Attribute each order to the buyer's last visit within a 24-hour lookback window, if any."""

    def to_order_events(df: DataFrame) -> DataFrame:
        return df.select(
            col("user_id").cast("string"),
            text_millis("create_time").alias("ts"),
            "seq",
            col("id").alias("order_id"),
            coalesce("total_amount", lit(0.0)).alias("total_amount"),
        ).filter("ts IS NOT NULL")

    entry_views = visits.get_entry_views(views).filter("user_id IS NOT NULL")
    entry_views = entry_views.selectExpr(
        "user_id", "ts", "seq", "struct(seq, ts, channel) AS visit"
    )
    # Visits have a null order_id, so they sort before orders with the same timestamp.
    order_by = ["ts", "order_id", "seq"]
    timeline = Timeline(
        union_all([entry_views, to_order_events(headers)]), ["user_id"], order_by
    )
    events = union_all([entry_views, to_order_events(get_latest_per_id(headers))])
    attributed_visit = expr(
        f"IF(last_visit.ts >= ts - {ATTRIBUTION_WINDOW_MS}, last_visit, NULL)"
    )
    return (
        timeline.scan(events, last_visit=last_non_null("visit"))
        .filter("order_id IS NOT NULL")
        .withColumn("visit", attributed_visit)
        .selectExpr(
            "order_id",
            "total_amount",
            "visit.seq AS entry_seq",
            "visit.channel",
            "ts - visit.ts AS lag_ms",
        )
    )
