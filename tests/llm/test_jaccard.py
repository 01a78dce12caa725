"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import duckdb
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents,
    collect_sorted_by_id,
    generate_text,
    shingles,
)
from tests.support import assert_same_rows, collect_tuples
from tillflow.llm.jaccard import JaccardJoin
from tillflow.llm.queries import SIMILARITY_GROUPS_SQL, similarity_groups


def make_near_duplicate_texts():
    """Generate shuffled texts for near-duplicate detection.

    Covers exact duplicates, a near-duplicate cluster, a chain of cumulative edits, texts that
    differ only by a suffix, a shared passage, and pairs exactly at the similarity threshold.
    """
    rng = random.Random(1)

    def apply_random_edits(text, num_edits):
        words = text.split()
        for _ in range(num_edits):
            pos = rng.randrange(len(words))
            inserted = [f"w{rng.randrange(40)}"] * rng.randrange(2)
            words[pos : pos + rng.randrange(2)] = inserted
        return " ".join(words)

    edit_chain = [generate_text(2, 120)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(edit_chain[-1], 1))
    numbered_words = [f"n{number}" for number in range(104)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[generate_text(3, 30), generate_text(3, 30).upper().replace(" ", "\n")] * 40,
        *(
            apply_random_edits(generate_text(4, 90), rng.randrange(5))
            for _ in range(90)
        ),
        *edit_chain,
        *(f"{generate_text(6, 60)} stamp{n % 9}" for n in range(12)),
        *(
            f"{generate_text(seed, 40)} a{n} b{n} c{n}"
            for seed in (7, 8)
            for n in range(4)
        ),
        generate_text(8, 40),
        *(
            f"{generate_text(5, 50)} {generate_text(100 + n, rng.randrange(25))}"
            for n in range(60)
        ),
        *(" ".join(numbered_words[:end]) for end in (83, 84, 91, 92, 102, 104)),
        *(generate_text(200 + n, n) for n in range(30)),
        *["a b", "A B", "a b c", "a a a", "a a a a a a a"],
    ]
    return rng.sample(texts, len(texts))


def brute_force_similar_pairs(shingle_sets, threshold):
    pairs = combinations(
        [doc_id for doc_id, shingle_set in enumerate(shingle_sets) if shingle_set], 2
    )
    similarities = {
        (a, b): Fraction(
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in pairs
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= Fraction(str(threshold))
    }


def check_groups(spark, texts, join):
    shingle_sets = [shingles(text, join.width) for text in texts]
    edges, component_ids = brute_force_similar_pairs(
        shingle_sets, join.threshold
    ), list(range(len(texts)))
    for a, b in edges:
        low, high = sorted([component_ids[a], component_ids[b]])
        component_ids = [
            low if component_id == high else component_id
            for component_id in component_ids
        ]
    expected = [
        (
            doc_id,
            len(shingle_set),
            component_ids[doc_id],
            sum(doc_id in edge for edge in edges),
            shingle_sets.index(shingle_set) if shingle_set else doc_id,
        )
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    assert collect_tuples(join.groups(create_documents(spark, texts))) == expected


@pytest.mark.parametrize(
    ("width", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.5), (2, 1.0)]
)
def test_groups_match_brute_force(spark, width, threshold):
    check_groups(spark, make_near_duplicate_texts(), JaccardJoin(width, threshold))


def test_small_tiles_and_hot_key_splitting_preserve_groups(spark, as_if_huge):
    check_groups(spark, make_near_duplicate_texts(), JaccardJoin(3, 0.9, tile_sets=7))


def test_groups_documents_differing_by_unique_suffix_without_pairwise_comparison(
    spark, monkeypatch
):
    prefix_counts = []
    original_method = JaccardJoin._meetings

    def record_prefix_count(join, sets, prefixes):
        prefix_counts.append(prefixes.count())
        return original_method(join, sets, prefixes)

    monkeypatch.setattr(JaccardJoin, "_meetings", record_prefix_count)
    corpus = spark.range(20_000).selectExpr(
        "id AS doc_id", f"'{generate_text(1, 40)} ' || id AS text"
    )
    groups_df = JaccardJoin().groups(corpus).groupBy("component_id", "n_links").count()
    assert collect_tuples(groups_df) == [(0, 19_999, 20_000)] and prefix_counts == [1]


def test_similar_pairs_lists_each_pair_of_distinct_sets_once(spark):
    texts = make_near_duplicate_texts()
    shingle_sets = [shingles(text, 5) for text in texts]
    expected = [
        (a, b, float(similarity))
        for (a, b), similarity in brute_force_similar_pairs(shingle_sets, 0.8).items()
        if shingle_sets.index(shingle_sets[a]) == a
        and shingle_sets.index(shingle_sets[b]) == b
    ]
    assert (
        collect_tuples(
            JaccardJoin(tile_sets=10).similar_pairs(create_documents(spark, texts))
        )
        == expected
    )
    assert any(similarity == 0.8 for *_, similarity in expected)


def test_long_texts_are_compared_without_truncation(spark):
    prefix = generate_text(1, 40_000)
    suffix = generate_text(2, 160_000)
    texts = [
        f"{prefix} {suffix}",
        f"{prefix} {generate_text(3, 160_000)}",
        f"new {suffix}",
    ]
    groups_df = JaccardJoin(threshold=0.75).groups(create_documents(spark, texts))
    assert collect_sorted_by_id(groups_df, "component_id") == [0, 1, 0]


def test_keeps_one_row_per_group_with_nulls_duplicates_and_column_collisions(spark):
    text_a, text_b, text_c = (generate_text(seed, 60) for seed in range(3))
    unique_rows = [
        (1, text_a),
        (None, text_b),
        (2, text_c),
        (3, None),
        (4, None),
        (5, ""),
    ]
    duplicate_rows = [(1, text_a), (2, f"{text_a} more"), (6, text_b), (3, None)]
    colliding_cols = dict.fromkeys(["row", "_row", "size", "component_id"], lit("mine"))
    corpus, expected_df = (
        spark.createDataFrame(
            [(*row, None, None) for row in rows], DOCUMENT_SCHEMA
        ).withColumns(colliding_cols)
        for rows in ([*unique_rows, *duplicate_rows], unique_rows)
    )
    deduped_df = JaccardJoin().keep_one_per_group(corpus)
    assert deduped_df.columns == corpus.columns and collect_tuples(
        deduped_df
    ) == collect_tuples(expected_df)
    assert JaccardJoin().keep_one_per_group(corpus.limit(0)).collect() == []


def test_sample_corpus_groups_match_reference_sql(spark, data_root):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_root}/sf0.01/documents.parquet'"
        )
        expected = connection.sql(SIMILARITY_GROUPS_SQL).to_arrow_table()
    assert_same_rows(
        similarity_groups(spark, str(data_root / "sf0.01")).toArrow(), expected
    )
