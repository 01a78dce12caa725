"""Detect missing CDC events by checking each change against the previous change to its row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    expr,
    from_json,
    lit,
    map_keys,
    schema_of_variant,
    sort_array,
    struct,
    to_json,
    when,
)

from tillflow.cluster.scratch import materialize
from tillflow.functions.columns import with_pushdown_barrier, let
from tillflow.operators import changes
from tillflow.operators.timeline import Timeline, last_non_null

_VARIANT_MAP_TYPE = "map<string, variant>"
_GAP_TYPE_EXPR = """
    CASE WHEN previous IS NULL THEN 'no_insert'
         WHEN previous.op = 'D' THEN 'after_delete'
         WHEN size(differing) > 0 THEN 'missed_update' END
"""


def detect_change_gaps(raw_changes: DataFrame, route_config: DataFrame) -> DataFrame:
    """Return fact table updates and deletes that indicate a missing earlier change.

    The before image is `data` for a delete, and `data` overlaid with `old` for an update. If it
    doesn't match the previous change's after image, `fields` lists the mismatched fields. Changes
    for a hot key are compared in chunks.
    """
    routed = changes.with_routes(changes.parse_changes(raw_changes), route_config)
    facts = changes.with_row_id(routed.filter("problem IS NULL AND is_fact"))
    old = when(
        col("op") == "U", from_json("payload", f"old {_VARIANT_MAP_TYPE}")["old"]
    )
    facts = facts.select(
        "seq", "table_name", "row_id", "op", "data", to_json(old).alias("old")
    )
    facts = materialize(changes.deduplicate_changes(facts.filter("row_id IS NOT NULL")))

    timeline = Timeline(facts, ["table_name", "row_id"], ["seq"])
    images = [
        from_json(column, _VARIANT_MAP_TYPE)
        for column in ("previous.data", "data", "old")
    ]
    return (
        timeline.scan(
            facts, previous=last_non_null(struct("seq", "op", "data")).before()
        )
        .filter("op != 'I'")
        .withColumn(
            "differing", with_pushdown_barrier(let(array(*images), _mismatched_fields))
        )
        .withColumn("finding", expr(_GAP_TYPE_EXPR))
        .filter("finding IS NOT NULL")
        .selectExpr(
            "seq",
            "table_name",
            "row_id",
            "finding",
            "previous.seq AS previous_seq",
            "IF(finding = 'missed_update', array_join(differing, '|'), NULL) AS fields",
        )
    )


def _mismatched_fields(images: Column) -> Column:
    """Return the sorted names of fields that differ between the previous row and before image."""
    previous = images[0]
    data = images[1]
    old = images[2]
    old_fields = coalesce(map_keys(old), array())
    fields = array_union(array_union(map_keys(previous), map_keys(data)), old_fields)

    def is_mismatched(field: Column) -> Column:
        return ~_variants_equal(previous[field], coalesce(old[field], data[field]))

    return sort_array(F.filter(fields, is_mismatched))


def _variants_equal(left: Column, right: Column) -> Column:
    """Check whether two variants are equal as JSON, treating a missing value as null."""
    json_cols = [coalesce(to_json(value), lit("null")) for value in (left, right)]
    # Comparing canonical JSON is enough, except that numbers with exponents serialize as doubles.
    has_exponent = lit("DOUBLE").isin(schema_of_variant(left), schema_of_variant(right))
    doubles_equal = json_cols[0].try_cast("double") == json_cols[1].try_cast("double")
    return (json_cols[0] == json_cols[1]) | (has_exponent & doubles_equal).eqNullSafe(
        True
    )
