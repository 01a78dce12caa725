"""Parquet tables that support micro-batch appends from a streaming job with concurrent readers.

    daily_active/dt=2025-03-01/batch=0000000007_000000_000000/part-...parquet

Each batch writes only its own rows to a hidden staging directory, then renames the output into
each partition. Replays are idempotent because existing batch directories are skipped. Rows with
the same key are merged on read. As with Spark checkpoints, directory renames must be atomic.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, lit
from pyspark.sql.types import StructType

from tillflow.cluster.folders import Folder, literal_glob
from tillflow.functions.columns import ColumnOrName, conform_to_schema, create_empty_df
from tillflow.operators.ranking import first_per_key
from tillflow.operators.skew import null_safe_join
from tillflow.schemas import BOOLEAN, STRING, extend_schema
from tillflow.sources.pruning import filter_by_keys, get_partition_values

# Maximum number of multi-version keys to broadcast. Broadcasting avoids shuffling all other rows.
MAX_CONTESTED_KEYS = 100_000

_RENAMES_AT_ONCE = 8
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Transform = Callable[[DataFrame], DataFrame]


class Batch(NamedTuple):
    """A batch directory ID: a micro-batch, a later `addition`, or a `rewrite` of all data so far."""

    number: int = -1
    addition: int = 0
    rewrite: int = 0

    def __str__(self) -> str:
        return f"batch={self.number:010}_{self.addition:06}_{self.rewrite:06}"


BatchesByPartition = dict[str, list[Batch]]


class Table:
    """An append-only table, optionally partitioned and sorted within files.

    `merge` reduces rows to one per key, for example by summing counts. Merging partial results
    must give the same output as merging all rows at once. A `topic` is a table that other jobs
    consume as a stream. It is never rewritten, because consumers would receive duplicate rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *,
        partition_by: str | Sequence[str] = (),
        sort_by: str | None = None,
        merge: Transform = lambda df: df,
        topic: bool = False,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = self._stored_schema = schema
        self.partition_by = (
            [partition_by] if isinstance(partition_by, str) else list(partition_by)
        )
        self.sort_by = sort_by
        self.topic = topic
        self._merge = merge

    @property
    def last_batch_id(self) -> int:
        """The ID of the latest micro-batch written to the table, or -1 if there is none."""
        return max(
            (batches[-1].number for batches in self._listing().values()), default=-1
        )

    def is_new(self) -> bool:
        """Return True if nothing has been written to the table yet."""
        return all(name.startswith("_") for name in self.folder.names())

    def location(self, partition: str = "*") -> str:
        """Return the glob a file stream source uses to read the topic or selected partitions."""
        return f"{literal_glob(self.folder.path)}/{self._levels(partition)}batch=*"

    def read(
        self, partitions: Collection | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to `partitions` and to batch IDs below `before`.

        Other partitions are pruned. A missing partition or table is treated as empty.
        """
        listing = self._current(partitions, before)
        return self._resolve(self._scan(listing), listing)

    def versions(self, partitions: Collection | None = None) -> DataFrame:
        """Return the stored row versions without merging them."""
        return self._scan(self._current(partitions))

    def matching(
        self, lookup_df: DataFrame, on: Sequence[str], before: int | None = None
    ) -> DataFrame:
        """Return rows matching `lookup_df` on the join keys `on`. Only those rows are shuffled."""
        keys = lookup_df.select(*on)
        if self.is_new():
            return self.read(())
        can_prune = self.partition_by and self.partition_by[0] in on
        listing = self._current(
            get_partition_values(keys, self.partition_by[0]) if can_prune else None,
            before,
        )
        matched_df = filter_by_keys(
            self._scan(listing), keys, self.sort_by if self.sort_by in on else None
        )
        return self._resolve(matched_df, listing)

    def unseen(
        self, df: DataFrame, on: Sequence[str], before: int | None = None
    ) -> DataFrame:
        """Return the rows of `df` with no match in the table on the join keys `on`."""
        return null_safe_join(
            df, self.matching(df, on, before).select(*on), on, "left_anti"
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows. The write is idempotent when a streaming `batch_id` is given."""
        self._publish(
            self._merge(conform_to_schema(df, self.schema)),
            partial(self._next, batch_id),
        )

    def rewrite(
        self,
        partitions: Collection | None = None,
        transform: Transform = lambda df: df,
        least_batches: int = 1,
        before: int | None = None,
    ) -> None:
        """Compact each partition into one directory, with an optional transform and batch cutoff."""
        listing = self._current(partitions, before)
        listing = {
            prefix: batches
            for prefix, batches in listing.items()
            if len(batches) >= least_batches
        }

        def get_rewrite_batch(place: str) -> Batch:
            return listing[place][-1]._replace(rewrite=listing[place][-1].rewrite + 1)

        if listing:
            df = conform_to_schema(
                transform(self._resolve(self._scan(listing), listing)),
                self._stored_schema,
            )
            self._publish(
                df if self.partition_by else df.hint("rebalance"),
                get_rewrite_batch,
                listing,
            )

    def superseded(self) -> list[str]:
        """Return the batch directories superseded by a rewrite, relative to the table root."""
        return [
            f"{prefix}{batch}"
            for prefix, batches in self._listing().items()
            for batch in batches[: -len(_batches_since_rewrite(batches))]
        ]

    def _levels(self, first: str = "*") -> str:
        return "".join(
            f"{name}={'*' if i else first}/" for i, name in enumerate(self.partition_by)
        )

    def _listing(self, first: str = "*") -> BatchesByPartition:
        """List batches, oldest first, for partitions whose top-level value matches glob `first`."""
        listing: BatchesByPartition = {}
        for path in self.folder.matches(f"{self._levels(first)}batch=*"):
            prefix, _, batch_suffix = path.rpartition("batch=")
            listing.setdefault(prefix, []).append(
                Batch(*map(int, batch_suffix.split("_")))
            )
        return listing

    def _current(
        self, partitions: Collection | None, before: int | None = None
    ) -> BatchesByPartition:
        partition_glob = "*"
        if partitions is not None:
            requested = {
                _NULL_PARTITION if value is None else str(value) for value in partitions
            }
            values = (name.partition("=")[2] for name in self.folder.names())
            partition_glob = f"{{{','.join(literal_glob(v) for v in values if unquote(v) in requested)}}}"
        listing = {} if partition_glob == "{}" else self._listing(partition_glob)
        if before is not None:
            listing = {
                prefix: [b for b in listing[prefix] if b.number < before]
                for prefix in listing
            }
        return {
            prefix: _batches_since_rewrite(batches)
            for prefix, batches in listing.items()
            if batches
        }

    def _scan(self, listing: BatchesByPartition) -> DataFrame:
        schema = extend_schema(self._stored_schema, batch=STRING)
        paths = [
            self.folder / f"{prefix}{batch}"
            for prefix in listing
            for batch in listing[prefix]
        ]
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*map(literal_glob, paths))

    def _resolve(self, stored_df: DataFrame, listing: BatchesByPartition) -> DataFrame:
        return self._visible(
            self._merge(stored_df) if _has_multiple_batches(listing) else stored_df
        )

    def _visible(self, merged_df: DataFrame) -> DataFrame:
        return conform_to_schema(merged_df, self.schema)

    def _next(self, batch_id: int | None, place: str) -> Batch:
        if batch_id is not None:
            return Batch(batch_id)
        latest_dir = max([str(Batch()), *self.folder.names(place)])
        number, addition, _ = map(int, latest_dir.removeprefix("batch=").split("_"))
        return Batch(number, addition + 1)

    def _publish(
        self,
        df: DataFrame,
        get_batch: Callable[[str], Batch],
        required_prefixes: Collection[str] = (),
    ) -> None:
        if self.partition_by:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            df = df.hint("rebalance", *self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, self.sort_by)
        staging_dir = f"_staging-{uuid4().hex}"

        def commit_partition(place: str) -> None:
            self.folder.publish(f"{staging_dir}/{place}", f"{place}{get_batch(place)}")

        try:
            df.write.partitionBy(*self.partition_by).parquet(self.folder / staging_dir)
            staged_paths = self.folder.matches(f"{staging_dir}/{self._levels()}")
            prefixes = {
                f"{path}/".removeprefix(f"{staging_dir}/") for path in staged_paths
            }
            with ThreadPoolExecutor(_RENAMES_AT_ONCE) as pool:
                list(pool.map(commit_partition, {*prefixes, *required_prefixes}))
        finally:
            self.folder.remove(staging_dir)


class KeyedTable(Table):
    """A table with one row per key. The key must determine a row's partition and sort value.

    Rows are deduplicated by keeping the first per key in `prefer` order, regardless of write
    order. On a tie, or without `prefer`, the most recently written row is kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *,
        keys: Sequence[str],
        prefer: Sequence[ColumnOrName] = (),
        **layout,
    ):
        deduplicate = partial(
            first_per_key, keys=keys, order=[*prefer, desc("batch"), "_removed"]
        )
        super().__init__(spark, path, schema, merge=deduplicate, **layout)
        self.keys = list(keys)
        self._stored_schema = extend_schema(schema, _removed=BOOLEAN, _contests=BOOLEAN)

    def upsert(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        *,
        replacing: DataFrame | None = None,
        unique: bool = False,
        new: Column | bool = False,
    ) -> None:
        """Upsert rows by key, and delete the stored rows in `replacing` that are absent from `df`.

        The write is idempotent when a streaming `batch_id` is given. Set `unique` to skip a shuffle
        when keys are guaranteed unique across `df` and `replacing` combined. `new` flags rows whose
        key is known not to be in the table yet, for use by `read_in_place`.
        """
        flags = {"_removed": lit(False), "_contests": ~lit(new)}
        changes_df = conform_to_schema(df.withColumns(flags), self._stored_schema)
        if replacing is not None:
            tombstones_df = replacing.withColumns(dict.fromkeys(flags, lit(True)))
            changes_df = changes_df.union(
                conform_to_schema(tombstones_df, self._stored_schema)
            )
        if not unique:
            changes_df = self._merge(changes_df.withColumn("batch", lit(""))).drop(
                "batch"
            )
        self._publish(changes_df, partial(self._next, batch_id))

    append = upsert

    def read_in_place(self, partitions: Collection) -> DataFrame:
        """Like `read`, but for tables of mostly `new` rows: only the other keys are shuffled."""
        listing = self._current(partitions)
        df = self._scan(listing)
        if not _has_multiple_batches(listing):
            return self._visible(df)
        conflict_keys = (
            df.filter("_contests")
            .select(*self.keys)
            .limit(MAX_CONTESTED_KEYS + 1)
            .toArrow()
        )
        if conflict_keys.num_rows > MAX_CONTESTED_KEYS:
            df = self._merge(df)
        elif conflict_keys.num_rows:
            keys = broadcast(self.spark.createDataFrame(conflict_keys))
            merged_df = self._merge(null_safe_join(df, keys, self.keys, "left_semi"))
            df = null_safe_join(df, keys, self.keys, "left_anti").unionByName(merged_df)
        return self._visible(df)

    def _visible(self, merged_df: DataFrame) -> DataFrame:
        return super()._visible(merged_df.filter("_removed IS NOT TRUE"))


def sum_by_key(keys: Sequence[str]) -> Transform:
    """Return a `merge` function for counter tables that sums the value columns per key."""

    def merge(df: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in df.columns
            if name not in (*keys, "batch")
        )
        return df.groupBy(*keys).agg(*sums)

    return merge


def _batches_since_rewrite(batches: list[Batch]) -> list[Batch]:
    return batches[
        max((i for i, batch in enumerate(batches) if batch.rewrite), default=0) :
    ]


def _has_multiple_batches(listing: BatchesByPartition) -> bool:
    return any(len(batches) > 1 for batches in listing.values())
