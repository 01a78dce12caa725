"""Test sequence packing against a brute-force best-fit and check its invariants."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support import collect_tuples
from tillflow.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    find_cheapest_plan,
    pack_sequences,
    compute_sequence_costs,
)

COSTS = {4: 6.0, 8: 8.0, 16: 20.0}


def lengths(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, n_tokens long")


def brute_force_best_fit(chunk_lengths, costs):
    capacities, loads, placements = [], [], []
    for length in chunk_lengths:
        free_space = [
            (capacity - load, n)
            for n, (capacity, load) in enumerate(zip(capacities, loads))
        ]
        _, bin_id = min(
            (entry for entry in free_space if entry[0] >= length),
            default=(0, len(capacities)),
        )
        if bin_id == len(capacities):
            capacities.append(
                min((s for s in costs if s >= length), key=lambda s: (costs[s] / s, -s))
            )
            loads.append(0)
        placements.append([bin_id, loads[bin_id]])
        loads[bin_id] += length
    return [
        [n, offset, min((s for s in costs if s >= loads[n]), key=costs.get)]
        for n, offset in placements
    ]


def test_best_fit_opens_cheapest_bin_fills_tightest_and_shrinks_last():
    assert pack_best_fit([9, 6, 5, 4, 3, 2], COSTS).tolist() == [
        [0, 0, 16],
        [0, 9, 16],
        [1, 0, 8],
        [2, 0, 8],
        [1, 5, 8],
        [2, 4, 8],
    ]
    assert pack_best_fit([7, 3], COSTS).tolist() == [[0, 0, 8], [1, 0, 4]]


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_matches_brute_force(seed):
    rng = random.Random(seed)
    costs = {size: size * rng.uniform(0.8, 1.2) for size in (10, 25, 40, 100)}
    chunk_lengths = sorted(
        (min(100, int(rng.expovariate(0.04)) + 1) for _ in range(400)), reverse=True
    )
    assert pack_best_fit(chunk_lengths, costs).tolist() == brute_force_best_fit(
        chunk_lengths, costs
    )


def test_chooses_costlier_sequence_length_when_it_reduces_padding():
    assert set(pack_best_fit([1_100] * 70, compute_sequence_costs())[:, 2]) == {2_048}
    assert set(find_cheapest_plan([1_100] * 70, compute_sequence_costs())[:, 2]) == {
        8_192
    }
    assert set(find_cheapest_plan([1_000] * 70, compute_sequence_costs())[:, 2]) == {
        2_048
    }


def test_batched_packing_places_each_token_once_at_near_single_batch_cost(spark):
    rng = random.Random(1)
    token_counts = [
        700 if n % 3 == 0 else int(rng.lognormvariate(6, 1.3)) + 1 for n in range(9_000)
    ]
    corpus = lengths(spark, enumerate(token_counts))
    chunks_df = pack_sequences(corpus, lot_pieces=2_000)
    tokens_by_doc = defaultdict(int)
    tokens_by_sequence = defaultdict(int)
    capacities = {}
    for chunk in chunks_df.orderBy("doc_id", "start").collect():
        assert chunk.start == tokens_by_doc[chunk.doc_id] and chunk.start % 8_192 == 0
        tokens_by_doc[chunk.doc_id] += chunk.length
    for chunk in chunks_df.orderBy("sequence_id", "offset").collect():
        assert chunk.offset == tokens_by_sequence[chunk.sequence_id]
        tokens_by_sequence[chunk.sequence_id] += chunk.length
        capacities[chunk.sequence_id] = chunk.capacity
    assert list(tokens_by_doc.values()) == token_counts
    assert capacities == {
        n: min(s for s in compute_sequence_costs() if s >= tokens_by_sequence[n])
        for n in tokens_by_sequence
    }
    costs = compute_sequence_costs()
    single_batch_plan = find_cheapest_plan(
        [length for (length,) in collect_tuples(chunks_df, "length")][::-1], costs
    )
    single_batch_cost = sum(
        costs[capacity] for _, offset, capacity in single_batch_plan if offset == 0
    )
    assert sum(map(costs.get, capacities.values())) <= 1.005 * single_batch_cost
    assert sum(token_counts) / sum(capacities.values()) > 0.99


def test_handles_nulls_duplicates_long_document_column_collisions_and_empty_input(
    spark,
):
    rows = [(1, None), (2, 0), (3, -5), (None, 2), (4, 3), (4, 3), (5, 16_000)]
    corpus = lengths(spark, rows).withColumns(
        dict.fromkeys(["start", "lot", "id"], lit("x"))
    )
    chunks_df = pack_sequences(corpus, COSTS)
    unassigned_df = chunks_df.filter("sequence_id IS NULL")
    assert collect_tuples(unassigned_df, "doc_id", "length") == [(1, 0), (2, 0), (3, 0)]
    short_chunks_df = chunks_df.filter("length BETWEEN 1 AND 3")
    assert collect_tuples(short_chunks_df, "offset", "doc_id", "capacity") == [
        (0, 4, 8),
        (3, 4, 8),
        (6, None, 8),
    ]
    assert chunks_df.filter("doc_id = 5 AND length = 16").count() == 1_000
    assert pack_sequences(corpus.limit(0)).collect() == []
    with pytest.raises(ValueError):
        pack_sequences(corpus, {0: 1.0})


def test_assembles_sequences_from_chunks(spark):
    encoded_df = spark.createDataFrame(
        [(1, list(range(21))), (2, [70, 71])], "doc_id long, ids array<int>"
    )
    chunks_df = pack_sequences(encoded_df.withColumn("n_tokens", F.size("ids")), COSTS)
    assert collect_tuples(
        assemble_sequences(chunks_df, encoded_df, pad_id=-1), "ids", "offsets"
    ) == [
        (list(range(16)), [0]),
        ([16, 17, 18, 19, 20, 70, 71, -1], [0, 5]),
    ]


def test_duplicate_rows_are_distributed_evenly_across_batches(spark):
    df = spark.createDataFrame([(None, 700)] * 995, "doc_id long, n_tokens long")
    chunks = pack_sequences(df, lot_pieces=100).collect()
    batch_ids = [chunk.sequence_id >> 32 for chunk in chunks]
    assert sorted(map(batch_ids.count, set(batch_ids))) == [99] * 5 + [100] * 5
    assert len({(chunk.sequence_id, chunk.offset) for chunk in chunks}) == 995
