"""Deduplicate order headers and lines, and join them into the wide order table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    expr,
    floor,
    inline,
    lit,
    pmod,
    struct,
    unix_micros,
)

from tillflow.cluster.scratch import materialize
from tillflow.functions.times import DAY_MICROS, text_date
from tillflow.operators.enrich import enrich_with_province, enrich_with_user
from tillflow.operators.ranking import first_per_key, get_latest_per_id
from tillflow.operators.skew import HotKeys, skew_join
from tillflow.operators.timeline import Timeline, running_max
from tillflow.schemas import DOUBLE

# A header and a line match only if they arrive within this interval of each other.
JOIN_WINDOW_MICROS = DAY_MICROS

# Orders with up to this many header versions join each line directly to every version.
MAX_DIRECT_JOIN_VERSIONS = 8

PAIR_VERSION_COLUMNS = ["line_seq", "header_seq"]

_RISING, _AT_START, _FALLING = 1, 0, -1


def with_order_time(headers: DataFrame) -> DataFrame:
    """Add `create_date` and `create_hour`, both null unless `create_time` is valid."""
    hour = expr("IF(create_date IS NULL, NULL, substring(create_time, 12, 2))")
    with_date = headers.withColumn("create_date", text_date("create_time"))
    return with_date.withColumn("create_hour", hour)


def get_latest_orders(headers: DataFrame) -> DataFrame:
    """Return the latest version of each order, if its `create_time` is valid."""
    return with_order_time(get_latest_per_id(headers)).filter("create_date IS NOT NULL")


def get_latest_lines(lines: DataFrame) -> DataFrame:
    """Return each line's latest version, with `create_date`, if its own `create_time` is valid."""
    with_date = get_latest_per_id(lines).withColumn(
        "create_date", text_date("create_time")
    )
    return with_date.filter("create_date IS NOT NULL")


def enrich_headers(
    headers: DataFrame, users: DataFrame, provinces: DataFrame | None = None
) -> DataFrame:
    """Keep headers with a valid `create_time` and add user and, optionally, province attributes."""
    valid_headers = with_order_time(headers).filter("create_date IS NOT NULL")
    enriched = enrich_with_user(
        valid_headers, users, "create_date", skewed_like=headers
    )
    if provinces is None:
        return enriched
    enriched = enrich_with_province(enriched, provinces, skewed_like=headers)
    return enriched.withColumnRenamed("province_3166_2", "province_3166_2_code")


def build_wide_orders(
    headers: DataFrame, lines: DataFrame, raw_headers: DataFrame | None = None
) -> DataFrame:
    """Join lines to headers, returning one row per matched line with null amounts filled with 0.

    If a line or its header has multiple versions, keep the pair with the latest line, then the
    latest header. Orders with many header versions use a sweep-line join to avoid comparing every
    line with every version. These orders are detected in `raw_headers`, the headers before
    enrichment, if provided.
    """
    header_ids = (headers if raw_headers is None else raw_headers).selectExpr(
        "id AS order_id"
    )
    headers, lines = _prepare_headers_for_join(headers), _prepare_lines_for_join(
        lines
    ).filter("order_id IS NOT NULL")
    header_hot_keys = HotKeys(header_ids, ["order_id"])
    line_hot_keys = HotKeys(lines, ["order_id"])
    sweep_orders = (
        header_ids.groupBy("order_id")
        .count()
        .filter(col("count") > MAX_DIRECT_JOIN_VERSIONS)
    )
    if sweep_orders.isEmpty():
        return _get_latest_pairs(_join_directly(headers, lines, line_hot_keys))

    sweep_orders = materialize(sweep_orders.select("order_id"))

    def filter_inputs(how: str) -> tuple[DataFrame, DataFrame]:
        return (
            skew_join(headers, sweep_orders, ["order_id"], how, header_hot_keys),
            skew_join(lines, sweep_orders, ["order_id"], how, line_hot_keys),
        )

    direct_pairs = _join_directly(*filter_inputs("left_anti"), line_hot_keys)
    return _get_latest_pairs(
        direct_pairs.unionByName(_join_by_sweep(*filter_inputs("left_semi")))
    )


def _prepare_headers_for_join(headers: DataFrame) -> DataFrame:
    """Rename header columns for the wide table and drop `create_time`, which the line provides."""
    column_mapping = {"id": "order_id", "seq": "header_seq", "arrived_at": "header_at"}
    return headers.drop("create_time").withColumnsRenamed(column_mapping)


def _prepare_lines_for_join(lines: DataFrame) -> DataFrame:
    return lines.withColumnsRenamed(
        {"id": "detail_id", "seq": "line_seq", "arrived_at": "line_at"}
    )


def _get_latest_pairs(pairs: DataFrame) -> DataFrame:
    """Keep the latest header-line pair for each line and fill null amounts with 0."""
    latest = first_per_key(
        pairs, ["detail_id"], [desc(name) for name in PAIR_VERSION_COLUMNS]
    )
    amount_columns = [field.name for field in latest.schema if field.dataType == DOUBLE]
    filled_amounts = {name: expr(f"coalesce({name}, 0D)") for name in amount_columns}
    return latest.drop("header_at", "line_at").withColumns(filled_amounts)


def _join_directly(
    headers: DataFrame, lines: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    gap_micros = F.abs(unix_micros("line_at") - unix_micros("header_at"))
    return skew_join(lines, headers, ["order_id"], hot=hot_keys).filter(
        gap_micros <= JOIN_WINDOW_MICROS
    )


def _join_by_sweep(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Join each line to its latest matching header in linear time, using running maxima.

    Time is bucketed into periods the length of the join window. A line matches all headers in its
    own period, those in the next period up to the line's offset, and those in the previous period
    from that offset onward. A running maximum over ascending offsets covers the first two sets,
    and one over descending offsets covers the third.
    """

    def explode_positions(arrival_column: str, *placements: tuple[int, int]) -> Column:
        micros = unix_micros(arrival_column)
        period = floor(micros / JOIN_WINDOW_MICROS)
        offset = pmod(micros, lit(JOIN_WINDOW_MICROS))
        positions = (
            struct(
                (period + shift).alias("period"),
                lit(direction == _FALLING).alias("falling"),
                (offset * direction).alias("offset"),
            )
            for shift, direction in placements
        )
        return inline(array(*positions))

    headers = materialize(headers)
    header_positions = explode_positions(
        "header_at", (0, _AT_START), (-1, _RISING), (+1, _FALLING)
    )
    header_events = headers.select("order_id", "header_seq", header_positions)
    line_events = lines.select(
        "order_id",
        "line_seq",
        explode_positions("line_at", (0, _RISING), (0, _FALLING)),
    )
    events = materialize(
        header_events.unionByName(line_events, allowMissingColumns=True)
    )

    # Headers have a null line_seq, so they sort before lines at the same offset.
    sort_columns = ["offset", "line_seq", "header_seq"]
    timeline = Timeline(events, ["order_id", "period", "falling"], sort_columns)
    scanned = timeline.scan(events, newest=running_max("header_seq"))
    matches = scanned.filter("line_seq IS NOT NULL AND newest IS NOT NULL")
    latest_matches = materialize(
        matches.groupBy("line_seq").agg(F.max("newest").alias("header_seq"))
    )
    return skew_join(
        lines.join(latest_matches, "line_seq"),
        headers.drop("order_id"),
        ["header_seq"],
        hot=HotKeys(latest_matches, ["header_seq"]),
    )
