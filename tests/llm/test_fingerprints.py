"""Test bottom-k estimates against exact set operations, and merging of chunk sketches."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    collect_sorted_by_id,
    generate_text,
    shingles,
)
from tillflow.llm.fingerprints import BottomK, sketch_to_hex, split_overlapping_chunks
from tillflow.llm.text import shingle_set

SKETCHER = BottomK(size=512, width=3)


def estimate_metrics(spark, pairs):
    df = spark.createDataFrame(
        [(doc_id, *pair) for doc_id, pair in enumerate(pairs)],
        "doc_id long, a string, b string",
    )
    df = SKETCHER.sketch(SKETCHER.sketch(df, "a", "a"), "b", "b")
    similarity_cols = SKETCHER.resemblance("a", "b"), SKETCHER.containment("a", "b")
    return list(
        map(
            tuple,
            collect_sorted_by_id(df, *similarity_cols, SKETCHER.distinct_count("a")),
        )
    )


def compute_exact_metrics(a, b):
    a = shingles(a, SKETCHER.width)
    b = shingles(b, SKETCHER.width)
    return len(a & b) / len(a | b), len(a & b) / len(a), len(a)


def make_overlapping_pairs(num_words):
    shared, left_only, right_only = (
        generate_text(seed, num_words) for seed in range(3)
    )
    return [
        (shared, shared),
        (shared, right_only),
        (shared, f"{shared} {right_only}"),
        (f"{left_only} {shared}", f"{shared} {right_only}"),
    ]


def test_metrics_are_exact_for_small_sets(spark):
    pairs = [*make_overlapping_pairs(100), ("one", "ONE"), ("one two", "two one")]
    assert estimate_metrics(spark, pairs) == [
        compute_exact_metrics(*pair) for pair in pairs
    ]


def test_estimates_are_within_tolerance_for_large_sets(spark):
    pairs = make_overlapping_pairs(20_000)
    for actual, expected in zip(
        estimate_metrics(spark, pairs), [compute_exact_metrics(*pair) for pair in pairs]
    ):
        assert actual[:2] == pytest.approx(expected[:2], abs=0.07)
        assert actual[2] == pytest.approx(expected[2], rel=0.15)


def test_handles_empty_sets_and_extreme_size_imbalance(spark):
    pairs = [(None, " "), ("", "a"), ("a", None), ("a", generate_text(1, 200_000))]
    assert estimate_metrics(spark, pairs) == [
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
        (0, None, 1),
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(text=st.text("abé \n", max_size=80), characters=st.integers(1, 30))
def test_chunked_sketch_matches_full_text_sketch(text, characters):
    assert (
        BottomK(8, 3).of_text(text, characters).tolist()
        == shingle_set(text, 3)[:8].tolist()
    )
    assert len(shingle_set(text, 3)) == len(shingles(text, 3))


def test_chunk_sketches_merge_into_document_sketch(spark):
    texts = {"long": generate_text(1, 30_000), None: generate_text(2, 50), "blank": ""}
    chunks = [
        (name, chunk)
        for name, text in texts.items()
        for chunk in split_overlapping_chunks(text, 3, 200)
    ]
    sketches_df = SKETCHER.sketch(
        spark.createDataFrame(chunks * 2, "hash string, text string")
    )
    merged = dict(SKETCHER.merge_by(sketches_df, ["hash"]).collect())
    assert merged == {
        name: SKETCHER.of_text(text).tolist() for name, text in texts.items()
    }


def test_handles_edge_case_texts_duplicates_column_collision_and_empty_input(spark):
    corpus = create_documents(spark, EDGE_CASE_TEXTS, None, None).withColumn(
        "sketch", lit("x")
    )
    fingerprints = collect_sorted_by_id(
        SKETCHER.sketch(corpus.union(corpus)), sketch_to_hex("sketch")
    )
    assert fingerprints[0::2] == fingerprints[1::2]
    assert [len(fingerprint) for fingerprint in fingerprints[0::2]] == [
        16 * len(shingles(text, 3)) for text in EDGE_CASE_TEXTS
    ]
    assert (
        SKETCHER.merge_by(SKETCHER.sketch(corpus.limit(0)), ["source"]).collect() == []
    )
