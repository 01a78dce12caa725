"""Change data capture (CDC): parse the raw topic, route changes by table and decode rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    create_map,
    expr,
    lit,
    struct,
    try_element_at,
    upper,
)
from pyspark.sql.types import StructType

from tillflow.cluster.sizes import repartition_if_small
from tillflow.functions.columns import any_of, with_pushdown_barrier
from tillflow.functions.payloads import (
    integer,
    may_mention,
    parse_json_fields,
    extract_object_json,
    cast_fields,
    with_parsed_payload,
)
from tillflow.operators.ranking import first_per_key
from tillflow.operators.skew import skew_join
from tillflow.schemas import CHANGE_JSON, STRING, extend_schema, build_struct

# Maps each row-level change type to the operation code used for routing. Case-sensitive.
OPERATION_CODES = {"insert": "I", "bootstrap-insert": "I", "update": "U", "delete": "D"}

_REJECT_REASON_EXPR = """
    CASE WHEN doc IS NULL THEN 'malformed'
         WHEN op IS NULL THEN 'ignored_type'
         WHEN data IS NULL THEN 'no_data' END
"""


def parse_changes(raw: DataFrame) -> DataFrame:
    """Parse each raw record into a row with `table_name`, `op` and `data` as schemaless JSON.

    Records that are not row changes have a reject reason in `problem`.
    """
    return (
        with_parsed_payload(repartition_if_small(raw), CHANGE_JSON)
        .withColumns({"op": _operation_code(), "data": extract_object_json("data")})
        .withColumn("problem", expr(_REJECT_REASON_EXPR))
        .selectExpr(
            "seq",
            "arrived_at",
            "doc.`table` AS table_name",
            "doc.type AS change_type",
            "op",
            "data",
            "problem",
            "payload",
        )
    )


def decode_changes(
    raw: DataFrame, tables: Sequence[str], schema: StructType
) -> DataFrame:
    """Return row changes for `tables`, including replays, with `data` decoded using `schema`.

    Each row also has `table_name`, `op`, commit time `ts` and `payload`. Unparseable monetary
    amounts become 0 and other unparseable values become null. Payloads that cannot reference any
    of the tables are filtered out before parsing.
    """
    candidates = raw.filter(any_of(map(may_mention, tables)))
    envelope = StructType([field for field in CHANGE_JSON if field.name != "data"])
    parsed = with_parsed_payload(
        repartition_if_small(candidates), extend_schema(envelope, data=schema)
    )
    table = col("doc.table")
    table_changes = parsed.filter(table.isin(*tables) & col("doc.data").isNotNull())
    return table_changes.select(
        "seq",
        "arrived_at",
        table.alias("table_name"),
        _operation_code().alias("op"),
        integer("doc.ts").alias("ts"),
        "payload",
        *cast_fields("doc.data", schema),
    ).filter("op IS NOT NULL")


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate changes by `seq`. The CDC tool may replay a change, always as an exact copy."""
    return first_per_key(changes, ["seq"], ["seq"])


def decode(changes: DataFrame, schema: StructType) -> DataFrame:
    """Replace the JSON in `data` with the columns of `schema`, cast as in `decode_changes`."""
    parsed = changes.withColumn(
        "data", with_pushdown_barrier(parse_json_fields("data", schema))
    )
    return parsed.select("*", *cast_fields("data", schema)).drop("data")


def with_row_id(changes: DataFrame) -> DataFrame:
    """Add `row_id`, the `id` field of `data` as a string."""
    return changes.withColumn(
        "row_id",
        with_pushdown_barrier(parse_json_fields("data", build_struct(id=STRING))["id"]),
    )


def get_current_routes(config: DataFrame) -> DataFrame:
    """Return one row per table with an active route, flagged with `is_fact` and `is_dim`."""
    return (
        config.filter("removed_at IS NULL")
        .groupBy("table_name")
        .agg(
            expr("bool_or(kind = 'fact') AS is_fact"),
            expr("bool_or(kind = 'dim') AS is_dim"),
        )
    )


def with_routes(changes: DataFrame, config: DataFrame) -> DataFrame:
    """Add the current `is_fact` and `is_dim` flags; both are null for tables with no route."""
    return skew_join(changes, get_current_routes(config), ["table_name"], "left")


def route_by_arrival_time(changes: DataFrame, config: DataFrame) -> DataFrame:
    """Return one row per change and route `kind` active for its table at arrival time."""
    route_periods = (
        config.filter("kind IN ('fact', 'dim')")
        .groupBy("table_name", "kind")
        .agg(collect_list(struct("added_at", "removed_at")).alias("periods"))
    )
    active_at_arrival = """
        exists(periods, p -> p.added_at <= arrived_at
                             AND (p.removed_at IS NULL OR arrived_at < p.removed_at))
    """
    return (
        skew_join(changes, route_periods, ["table_name"])
        .filter(active_at_arrival)
        .drop("periods")
    )


def fact_destination() -> Column:
    """Build a fact's destination topic name from its table and operation."""
    return concat_ws("_", lit("DWD"), upper("table_name"), "op")


def dimension_destination() -> Column:
    """Build the fully qualified storage key of a dimension row."""
    return concat_ws(":", lit("DIM"), "dimension", "row_id")


def _operation_code() -> Column:
    code_map = create_map(
        *(lit(value) for pair in OPERATION_CODES.items() for value in pair)
    )
    return try_element_at(code_map, "doc.type")
