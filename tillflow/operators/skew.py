"""Hot key detection and salted joins for skewed data.

A placeholder device, a reseller's account or a flash-sale item can make up a large share of a table.
Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle, which excludes joins to a freshly aggregated side, and it never splits a window partition.
These helpers cover all such cases. Sampling affects only how rows are distributed, never the result.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    from_json,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tillflow.cluster.scratch import materialize
from tillflow.cluster.sizes import fits_broadcast
from tillflow.functions.columns import all_of

PIECE_ROWS_SETTING = "spark.tillflow.pieceRows"
DEFAULT_PIECE_ROWS = 25_000

# Any key outside the top 1,000 has under 0.1% of the rows and is not split.
# Together with the chunk limit, this bounds the hot key metadata that is collected or broadcast.
MAX_HOT_KEYS = 1_000
MAX_PIECES = 20_000
SAMPLES_PER_PIECE = 25
SAMPLE_SEED = 1

# A tile of a many-to-many join compares about this many pairs per row of the target chunk size.
PAIRS_PER_PIECE_ROW = 160

_WHOLE_TIMES = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class PinnedRows:
    """A bounded set of rows, one per key, collected once so that task retries see the same data.

    `rows` exposes them as a literal in the query plan, and `records` as dicts parsed from JSON.
    """

    def __init__(self, small_df: DataFrame, keys: Sequence[str]):
        self._few, self._keys = small_df, list(keys)
        json_rows = small_df.select(to_json(struct("*"), _WHOLE_TIMES)).collect()
        self._json = "[" + ",".join(text for (text,) in json_rows) + "]"
        self.records: list[dict] = json.loads(self._json)

    @property
    def rows(self) -> DataFrame:
        """The rows, deduplicated where keys serialize to the same JSON (e.g. invalid UTF-8)."""
        literal = from_json(lit(self._json), ArrayType(self._few.schema), _WHOLE_TIMES)
        one_row = self._few.sparkSession.range(1, numPartitions=1)
        return one_row.select(inline(literal)).dropDuplicates(self._keys)


class HotKeys:
    """Keys with enough rows to fill at least two chunks, detected lazily on first use."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self.rows = rows
        self.keys = list(keys)
        setting = rows.sparkSession.conf.get(
            PIECE_ROWS_SETTING, str(DEFAULT_PIECE_ROWS)
        )
        self._least_piece_rows = int(setting)

    @property
    def found(self) -> bool:
        """Whether any key is hot."""
        return bool(self._sizes.records)

    @cached_property
    def piece_rows(self) -> int:
        """The target number of rows per chunk of a hot key."""
        hot_row_count = sum(record["_rows"] for record in self._sizes.records)
        return max(self._least_piece_rows, hot_row_count // MAX_PIECES)

    @cached_property
    def pieces(self) -> DataFrame:
        """One row per hot key, with `_pieces`, the number of chunks to split it into."""
        num_chunks = ceil(col("_rows") / self.piece_rows)
        return self._sizes.rows.select(*self.keys, num_chunks.alias("_pieces"))

    @cached_property
    def _sizes(self) -> PinnedRows:
        sample_rate = compute_sample_rate(self._least_piece_rows)
        top_keys = (
            self.rows.select(*self.keys)
            .sample(sample_rate, SAMPLE_SEED)
            .groupBy(*self.keys)
            .agg(ceil(count("*") / sample_rate).alias("_rows"))
            .filter(col("_rows") >= 2 * self._least_piece_rows)
            .orderBy(desc("_rows"))
            .limit(MAX_HOT_KEYS)
        )
        return PinnedRows(top_keys, self.keys)


def compute_sample_rate(chunk_size: int) -> float:
    """Return the sampling fraction that yields about `SAMPLES_PER_PIECE` rows per chunk."""
    return min(1.0, SAMPLES_PER_PIECE / chunk_size)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left join on same-named columns using null-safe equality."""
    aliases = {name: f"_right_{name}" for name in on}
    condition = all_of(
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform an inner or left (outer, semi, anti) equi-join with a skewed left side.

    `right` must have few rows per key, and is broadcast if small enough. Otherwise, hot keys are
    salted and only their matching right rows are replicated, once per salt value. If `left` is
    expensive to compute, set `hot` to the hot keys of a cheaper table with the same skew.
    """
    on = list(on)
    if fits_broadcast(right):
        return left.join(broadcast(right), on, how)
    hot = hot or HotKeys(left, on)
    if not hot.found:
        return left.join(right, on, how)

    def with_chunk_count(df: DataFrame) -> DataFrame:
        return null_safe_join(df, broadcast(hot.pieces), on, "left").fillna(
            {"_pieces": 1}
        )

    # Derive the salt from the row's content so that it is deterministic across task retries.
    num_chunks = col("_pieces")
    salt = when(num_chunks > 1, pmod(xxhash64(*left.columns), num_chunks)).otherwise(0)
    all_salts = explode(sequence(lit(0), num_chunks - 1))
    salted = with_chunk_count(left).withColumn("_salt", salt).drop("_pieces")
    replicated = with_chunk_count(right).withColumn("_salt", all_salts).drop("_pieces")
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform an inner equi-join on keys that may be skewed on both sides.

    Each key's Cartesian product is split into a grid of tiles. Each row is salted into one bucket
    on its own axis and replicated along the other, so every pair is joined in exactly one tile.
    """
    on = list(on)
    chunk_size = int(
        left.sparkSession.conf.get(PIECE_ROWS_SETTING, str(DEFAULT_PIECE_ROWS))
    )
    bucket_size = min(chunk_size, math.isqrt(PAIRS_PER_PIECE_ROW * chunk_size))

    def count_buckets(df: DataFrame, axis: str) -> DataFrame:
        return df.groupBy(*on).agg(ceil(count("*") / bucket_size).alias(axis))

    grid_sizes = materialize(
        count_buckets(left, "_down").join(count_buckets(right, "_across"), on)
    )

    def assign_tiles(df: DataFrame, salt_axis: str, replica_axis: str) -> DataFrame:
        salt = pmod(xxhash64(*df.columns), col(salt_axis))
        all_salts = explode(sequence(lit(0), col(replica_axis) - 1))
        return (
            skew_join(df, grid_sizes, on)
            .withColumn(salt_axis, salt)
            .withColumn(replica_axis, all_salts)
        )

    # A tile has few input rows relative to its output, so AQE must not coalesce these partitions.
    tile_keys = [*on, "_down", "_across"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiled_left = assign_tiles(left, "_down", "_across").repartition(
        num_partitions, *tile_keys
    )
    tiled_right = assign_tiles(right, "_across", "_down").repartition(
        num_partitions, *tile_keys
    )
    return tiled_left.join(tiled_right, tile_keys).drop("_down", "_across")
