"""Helpers for naming and combining columns and conforming DataFrames to a schema."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, from_json, lit, transform
from pyspark.sql.types import StructType

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(or_, conditions)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression in a generator to block predicate pushdown.

    Catalyst inlines a projected expression into every filter that it pushes down. It does not
    inline through a generator, so downstream operators reuse the result instead of recomputing it.
    """
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if a lambda in `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def typed_literal(value: object, data_type: str) -> Column:
    """Convert nested lists and dictionaries to a single literal of the given SQL type."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names, name = {name.lower() for name in df.columns}, f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and expand it into columns, replacing any of the same name."""
    temp_name = unique_column_name(df, "record")
    df = df.withColumn(temp_name, with_pushdown_barrier(struct_col))
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that Catalyst knows is empty, so joins with it are optimized away."""
    return conform_to_schema(spark.range(0).drop("id"), schema).filter("false")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Match a schema by name: cast existing columns, add missing ones as nulls, drop extras."""
    source_types = {field.name: field.dataType for field in df.schema}

    def build_select_expr(name: str) -> str:
        target_type = schema[name].dataType
        if source_types.get(name) == target_type:
            return f"`{name}`"
        source_expr = f"`{name}`" if name in source_types else "NULL"
        return f"CAST({source_expr} AS {target_type.simpleString()}) AS `{name}`"

    return df.selectExpr(*map(build_select_expr, schema.names))
