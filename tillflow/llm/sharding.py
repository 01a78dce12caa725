"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, a hash of the row key and child name gives each child an exponentially distributed
score, with its weight as the rate. The lowest score is selected (CRUSH's "straw2" rule, Weil et
al., 2006), so shards receive rows in proportion to their weight. Scores are independent of
siblings, so reweighting only moves rows into subtrees that gained weight or out of ones that lost it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    floor,
    lit,
    ln,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from tillflow.functions.columns import ColumnOrName, column, typed_literal, let

# Total blocks used to number slots across all shards. Limits the size of the broadcast offsets.
SLOT_BLOCKS = 1 << 16

_LEVELS = ("region", "rack", "number")
_NODE_FIELDS = "name string, weight double"
_TREE_SCHEMA = f"array<struct<{_NODE_FIELDS}, below array<struct<{_NODE_FIELDS}, below array<struct<{_NODE_FIELDS}>>>>>>"


@dataclass(frozen=True)
class Shard:
    """A shard and its location in the topology. A weight of 0 drains it."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


@dataclass(frozen=True)
class Topology:
    """A set of shards. The weight of a rack or region is the sum of its shards' weights."""

    shards: Sequence[Shard]

    def __post_init__(self) -> None:
        weights = [shard.weight for shard in self.shards]
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("shard numbers must be distinct")
        if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
            raise ValueError(
                "weights must be finite and not negative, and one must be positive"
            )

    @classmethod
    def even(
        cls, num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
    ) -> Topology:
        """Create equally weighted shards, numbered from 0, filling racks and regions in order."""
        racks = [number // shards_per_rack for number in range(num_shards)]
        locations = [
            (f"region-{rack // racks_per_region}", f"rack-{rack}") for rack in racks
        ]
        return cls(
            [Shard(number, *location) for number, location in enumerate(locations)]
        )

    def grown(self, weight: float = 1.0) -> Topology:
        """Return a new topology with one additional shard in its own region.

        Existing subtree weights are unchanged, so rows only move to the new shard. Adding it to an
        existing rack would also move rows from other regions to its neighbouring shards.
        """
        number = max(shard.number for shard in self.shards) + 1
        return Topology(
            [*self.shards, Shard(number, f"annex-{number}", "rack-0", weight)]
        )

    def shard_of(self, key: ColumnOrName, seed: int = 0) -> Column:
        """Return the shard number for a key, hashed as a string. Null is a valid key."""
        tree = typed_literal(
            _build_subtrees([shard for shard in self.shards if shard.weight]),
            _TREE_SCHEMA,
        )

        def select_shard(key_hash: Column) -> Column:
            region = _select_rendezvous_node(tree, key_hash)
            rack = _select_rendezvous_node(region["below"], key_hash)
            return _select_rendezvous_node(rack["below"], key_hash)["name"].cast("int")

        return let(xxhash64(lit(seed), column(key).cast("string")), select_shard)


def assign_shards(
    df: DataFrame,
    topology: Topology,
    id_column: str = "doc_id",
    key: ColumnOrName | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index within that shard.

    Rows are sharded by id, unless a `key` is given to co-locate related rows. Slots are ordered by
    a hash of the id, so a shard reads back in a deterministic pseudorandom order. They are numbered
    within hash ranges and then offset, so no single task has to hold an entire shard or key.

    Rows with duplicate or null ids are retained in adjacent slots. Existing `shard` and `slot`
    columns are overwritten and other columns pass through. Empty input yields empty output.
    """
    block_bits = max(1, (SLOT_BLOCKS // len(topology.shards)).bit_length() - 1)
    sort_hash = xxhash64(lit("slot"), lit(seed), col(id_column).cast("string"))
    sharded_df = df.select(
        struct("*").alias("row"),
        topology.shard_of(id_column if key is None else key, seed).alias("shard"),
        shiftright(sort_hash, 64 - block_bits).alias("block"),
        struct(sort_hash.alias("hash"), col(id_column).alias("id")).alias("order"),
    )
    block_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("block")
    ) - col("count")
    offsets = (
        sharded_df.groupBy("shard", "block")
        .count()
        .withColumn("before", block_offset)
        .drop("count")
    )
    block_row_number = row_number().over(
        Window.partitionBy("shard", "block").orderBy("order")
    )
    output_row = (
        col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    )
    return (
        sharded_df.withColumn("in_block", block_row_number)
        .join(broadcast(offsets), ["shard", "block"], "left")
        .withColumn("slot", col("before") + col("in_block") - 1)
        .select(output_row.alias("row"))
        .select("row.*")
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write sharded rows to new Parquet files of consecutive slots, partitioned by shard."""
    file_index = floor(col("slot") / rows_per_file)
    sorted_df = sharded_df.repartition("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def _build_subtrees(
    shards: Sequence[Shard], depth: int = 0, parent_path: str = ""
) -> list[dict]:
    """Build the subtrees at `depth`. Internal nodes are named by path, leaves by shard number."""
    level_key = attrgetter(_LEVELS[depth])
    nodes = []
    for value, members in groupby(sorted(shards, key=level_key), level_key):
        members, path = list(members), f"{parent_path}/{value}"
        node = {
            "name": str(value),
            "weight": math.fsum(shard.weight for shard in members),
        }
        if depth + 1 < len(_LEVELS):
            node |= {"name": path, "below": _build_subtrees(members, depth + 1, path)}
        nodes.append(node)
    return nodes


def _select_rendezvous_node(nodes: Column, key_hash: Column) -> Column:
    def score_node(node: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key_hash, node["name"]), 11) + 1
        ) / float(2**53)
        return struct((-ln(uniform) / node["weight"]).alias("time"), node.alias("node"))

    return array_min(transform(nodes, score_node))["node"]
