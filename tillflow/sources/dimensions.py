"""Current dimension tables, built by merging a stored snapshot with subsequent CDC events."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit
from pyspark.sql.types import StructType

from tillflow.cluster.sizes import fits_broadcast
from tillflow.functions.columns import with_pushdown_barrier, union_all
from tillflow.functions.payloads import integer, parse_json_fields
from tillflow.operators.ranking import first_per_key
from tillflow.schemas import INPUT_SCHEMAS, LONG, STRING, extend_schema, build_struct
from tillflow.sources.pruning import filter_by_keys
from tillflow.sources.tables import KeyedTable

# Some exports of the province table use an alternative column name.
_FIELD_ALIASES = {"iso_3166_2": "3166_2"}


def dimension_store(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table holding the latest full row (by `seq`) per dimension and id, as JSON."""
    return KeyedTable(
        spark,
        path,
        build_struct(dimension=STRING, row_id=STRING, seq=LONG, op=STRING, data=STRING),
        keys=["row_id", "dimension"],
        prefer=[desc("seq")],
        partition_by="dimension",
        sort_by="row_id",
    )


@dataclass(frozen=True)
class Dimensions:
    """Reads dimension snapshots and merges in changes from optional CDC stores.

    Every call refreshes the file listing, so a job that calls once per batch sees the current rows.
    Unless `apply_deletes` is set, deleted rows are retained so late-arriving facts can still join.
    `later_stores` lists the stores of subsequent change topics; each overrides those before it.
    """

    users_path: str
    provinces_path: str
    store_path: str | None = None
    apply_deletes: bool = False
    later_stores: Sequence[str] = ()

    def users(self, spark: SparkSession, of: DataFrame | None = None) -> DataFrame:
        """Return all users, or at least those referenced by the fact rows in `of`.

        With `of`, the cost scales with the number of referenced users.
        """
        lookup_keys = (
            None
            if of is None
            else of.select(col("user_id").cast("string").alias("row_id"))
        )
        return self._current(spark, "user_info", self.users_path, col, lookup_keys)

    def provinces(self, spark: SparkSession) -> DataFrame:
        """Return all provinces."""
        return self._current(spark, "base_province", self.provinces_path, col)

    def numbered(
        self, spark: SparkSession, table: str, snapshot_path: str
    ) -> DataFrame:
        """Return a dimension with one row per integer id for reporting. Other ids are dropped."""
        return self._current(spark, table, snapshot_path, integer)

    def _current(
        self,
        spark: SparkSession,
        table: str,
        snapshot_path: str,
        parse_id: Callable[[str], Column],
        lookup_keys: DataFrame | None = None,
    ) -> DataFrame:
        snapshot = spark.read.schema(INPUT_SCHEMAS[table]).parquet(snapshot_path)
        paths = filter(None, [self.store_path, *self.later_stores])
        stores = [
            dimension_store(spark, path).versions([table.upper()]) for path in paths
        ]
        stores = [store for store in stores if store.inputFiles()]
        if lookup_keys is not None and (stores or not fits_broadcast(snapshot)):
            snapshot = filter_by_keys(
                snapshot, lookup_keys.select(integer("row_id").alias("id")), "id"
            )
            stores = [filter_by_keys(store, lookup_keys, "row_id") for store in stores]
        if not stores:
            return snapshot

        layers = [snapshot.withColumn("row_id", col("id").cast("string")), *stores]
        versions = union_all(
            layer.withColumn("layer", lit(i)) for i, layer in enumerate(layers)
        )
        versions = versions.withColumn("id", parse_id("row_id")).filter(
            "id IS NOT NULL"
        )
        latest_rows = first_per_key(versions, ["id"], [desc("layer"), desc("seq")])
        current_rows = (
            latest_rows.filter("op IS DISTINCT FROM 'D'")
            if self.apply_deletes
            else latest_rows
        )
        return _decode_rows(current_rows, INPUT_SCHEMAS[table])


def _decode_rows(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema` from each row's snapshot values or CDC JSON payload."""

    def resolve_field(name: str) -> Column:
        json_values = (
            col("data")[json_key] for json_key in (name, _FIELD_ALIASES.get(name, name))
        )
        return coalesce(name, *json_values).alias(name)

    schema_with_aliases = extend_schema(
        schema, **dict.fromkeys(_FIELD_ALIASES.values(), STRING)
    )
    parsed = df.withColumn(
        "data", with_pushdown_barrier(parse_json_fields("data", schema_with_aliases))
    )
    return parsed.select(
        "id", *(resolve_field(name) for name in schema.names if name != "id")
    )
