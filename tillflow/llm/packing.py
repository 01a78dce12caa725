"""Pack documents into training sequences of several allowed lengths.

Uses best-fit decreasing for bins of variable size and cost (Crainic et al., 2011). Pieces are
assigned, longest first, to the open sequence with the tightest fit. If none has enough space, a new
one is opened at the length with the lowest cost per token that fits the piece. Finally, each
sequence is shrunk to the cheapest length that fits its contents. A document is only split into
multiple pieces if it exceeds the maximum length.

The length with the lowest cost per token can still be wasteful if it needs a lot of padding, so
each length is tried as the minimum for new sequences and the lowest-cost plan is selected.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillflow.cluster.scratch import materialize_with_count
from tillflow.cluster.workers import prepare_workers

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)

# Pieces are hashed into buckets of about this size, and each bucket is packed in one task. A bucket
# has the same length distribution as the corpus, so this is almost as tight as packing globally.
PIECES_PER_BUCKET = 20_000

_PLACEMENT_COLUMNS = ("sequence_id", "offset", "capacity")


def compute_sequence_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    overhead: float = 128,
    attention_span: float = 32_768,
) -> dict[int, float]:
    """Return the training cost of one sequence of each length, in token equivalents.

    The cost is a fixed `overhead` plus a linear term and a quadratic attention term, which equals
    the linear term at `attention_span` tokens. With the defaults, 2,048 is cheapest per token.
    """
    return {
        length: overhead + length + length**2 / attention_span for length in lengths
    }


def find_cheapest_plan(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> np.ndarray:
    """Run `pack_best_fit` with each minimum capacity and return the lowest-cost plan."""

    def total_cost(placements: np.ndarray) -> float:
        return sum(
            costs[capacity]
            for capacity in placements[placements[:, 1] == 0, 2].tolist()
        )

    return min(
        (pack_best_fit(lengths, costs, min_capacity) for min_capacity in sorted(costs)),
        key=total_cost,
    )


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float], min_capacity: int = 0
) -> np.ndarray:
    """Pack pieces in input order and return each one's sequence index, offset and final capacity."""
    candidate_sizes = (size for size in costs if size >= min_capacity)
    by_unit_cost = sorted(candidate_sizes, key=lambda size: (costs[size] / size, -size))
    by_cost = sorted(costs, key=lambda size: (costs[size], size))
    open_bins: list[tuple[int, int]] = []
    loads: list[int] = []
    placements = []
    for length in lengths:
        best_fit_idx = bisect_left(open_bins, (length, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_idx)
        else:
            free_space = next(size for size in by_unit_cost if size >= length)
            bin_id = len(loads)
            loads.append(0)
        placements.append((bin_id, loads[bin_id]))
        loads[bin_id] += length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    capacities = [next(size for size in by_cost if size >= load) for load in loads]
    return np.array(
        [(*placement, capacities[placement[0]]) for placement in placements], np.int64
    ).reshape(-1, 3)


def pack_sequences(
    documents: DataFrame,
    costs: Mapping[int, float] | None = None,
    id_column: str = "doc_id",
    length_column: str = "n_tokens",
    lot_pieces: int = PIECES_PER_BUCKET,
) -> DataFrame:
    """Pack all document tokens into sequences. `costs` maps each allowed length to its cost.

    Returns one row per piece: the document id, the piece's `start` and `length` within the
    document, its `sequence_id`, its `offset` in that sequence, and the sequence's `capacity`.

    A document with a null, zero or negative length yields one row with length 0 and no sequence.
    Duplicate rows and null ids are packed normally. Ties on length are broken by id, so the result
    is independent of partitioning. Other columns are ignored. Empty input yields empty output.
    """
    costs = compute_sequence_costs() if costs is None else dict(costs)
    if not costs or min(costs) < 1:
        raise ValueError(
            "at least one sequence length is needed, and all must be positive"
        )
    prepare_workers(documents.sparkSession)

    max_length = lit(max(costs)).cast("long")
    total = col("total")
    starts = sequence(lit(0).cast("long"), greatest(total - 1, lit(0)), max_length)
    pieces, num_pieces = materialize_with_count(
        documents.select(
            col(id_column).alias("id"),
            greatest(col(length_column).cast("long"), lit(0)).alias("total"),
        )
        .withColumn("start", explode(starts))
        .select("id", "start", least(total - col("start"), max_length).alias("length"))
    )

    def pack_bucket(key: tuple[pa.Scalar, ...], bucket: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("id", "ascending"),
            ("start", "ascending"),
        ]
        bucket = bucket.take(
            np.repeat(np.arange(bucket.num_rows), bucket["copies"].to_numpy())
        )
        bucket = bucket.drop_columns(["lot", "copies"]).sort_by(sort_keys)
        placements = find_cheapest_plan(bucket["length"].to_pylist(), costs)
        placements[:, 0] += key[0].as_py() << 32
        return pa.table(
            [*bucket.columns, *placements.T],
            [*bucket.column_names, *_PLACEMENT_COLUMNS],
        )

    num_buckets = max(1, math.ceil(num_pieces / lot_pieces))
    placement_schema = StructType.fromDDL(
        ", ".join(f"`{name}` long" for name in _PLACEMENT_COLUMNS)
    )
    packed = (
        _assign_buckets(pieces.filter("length > 0"), num_buckets)
        .groupBy("lot")
        .applyInArrow(pack_bucket, StructType([*pieces.schema, *placement_schema]))
    )
    all_pieces = packed.unionByName(
        pieces.filter("length = 0"), allowMissingColumns=True
    )
    return all_pieces.withColumnRenamed("id", id_column)


def assemble_sequences(
    pieces: DataFrame,
    encoded: DataFrame,
    pad_id: int,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Build each sequence's padded token `ids` and the start `offsets` of its pieces.

    `encoded` must contain the token ids of the packed documents, with one row per document id.
    """
    tokens = encoded.select(col(id_column).alias("_id"), col(ids_column).alias("_ids"))
    token_slice = F.slice(
        "_ids", (col("start") + 1).cast("int"), col("length").cast("int")
    )
    parts = sort_array(collect_list(struct("offset", token_slice.alias("ids"))))
    padding = array_repeat(lit(pad_id), (col("capacity") - col("used")).cast("int"))
    return (
        pieces.filter("sequence_id IS NOT NULL")
        .join(tokens, col(id_column).eqNullSafe(col("_id")))
        .groupBy("sequence_id", "capacity")
        .agg(parts.alias("parts"), F.sum("length").alias("used"))
        .select(
            "sequence_id",
            concat(flatten("parts.ids"), padding).alias("ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _assign_buckets(pieces: DataFrame, num_buckets: int) -> DataFrame:
    """Return each distinct piece with its bucket (`lot`) and its number of `copies` in that bucket.

    Identical pieces, e.g. from duplicate rows or null ids, are spread round-robin to avoid skew.
    """
    base_bucket = pmod(xxhash64(*pieces.columns), lit(num_buckets))
    bucket_offsets = sequence(lit(0), least("count", lit(num_buckets)) - 1)
    return (
        pieces.groupBy(*pieces.columns)
        .count()
        .withColumn("step", explode(bucket_offsets))
        .select(
            *pieces.columns,
            ((base_bucket + col("step")) % num_buckets).alias("lot"),
            expr(f"(count - step + {num_buckets - 1}) div {num_buckets}").alias(
                "copies"
            ),
        )
    )
