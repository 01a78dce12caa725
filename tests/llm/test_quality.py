"""Test quality metrics against brute force, and adaptive thresholds.

The low-quality texts are synthetic.
"""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, lit

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    PYTHON_OPERATOR_PATTERN,
    create_documents,
    collect_sorted_by_id,
    generate_text,
)
from tests.support import get_physical_plan, collect_tuples
from tillflow.llm import quality, quantiles
from tillflow.llm.quality import (
    QualityPolicy,
    evaluate_quality,
    filter_by_quality,
    measure,
)
from tillflow.llm.queries import quality_verdicts
from tillflow.llm.text import WORD_PATTERN

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
SMALL_GROUP_POLICY = QualityPolicy(least_documents=10)


def brute_force(text):
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            pos + n
            for pos, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * num_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def table(seed):
    return generate_text(seed, 60).replace(" ", " | ")


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "A", "#<", " ", " ", "\n", "\r\n", "\t"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(100)
    ]
    boundary_texts = [f"a b c d e {generate_text(1, n)} a b c d e" for n in (39, 40)]
    long_texts = [
        generate_text(2, 100_000),
        generate_text(3, 30_000) * 3,
        "x " * 100_000,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *boundary_texts,
        *long_texts,
        generate_text(4, 9),
        generate_text(4, 10),
        "a a a a a a",
    ]
    metrics_df = measure(create_documents(spark, texts))
    assert list(map(tuple, collect_sorted_by_id(metrics_df, *BASE_COLUMNS))) == list(
        map(brute_force, texts)
    )
    assert not PYTHON_OPERATOR_PATTERN.search(get_physical_plan(metrics_df))


def test_quantile_sketches_are_accurate_and_merge_losslessly(spark):
    rng = random.Random(2)
    values = [0.0] * 300 + [rng.lognormvariate(0, 3) for _ in range(2_000)]
    df = spark.createDataFrame(
        [(n % 3, v) for n, v in enumerate([*values, None])], "part int, v double"
    )
    ranks = {"low": 0.1, "middle": 0.5, "high": 0.99}
    (merged,) = quantiles.estimate_quantiles(
        quantiles.sketch(df, ["part"], "v"), [], ranks
    ).collect()
    assert (
        merged
        == quantiles.estimate_quantiles(
            quantiles.sketch(df, [], "v"), [], ranks
        ).first()
    )
    for name, rank in ranks.items():
        exact = sorted(values)[math.ceil(rank * len(values)) - 1]
        assert merged[name] == pytest.approx(exact, rel=quantiles.RELATIVE_ERROR)


@pytest.mark.parametrize("broadcast_groups", [1_000, 0])
def test_thresholds_are_per_group_with_fallback_for_small_groups(
    spark, monkeypatch, broadcast_groups
):
    monkeypatch.setattr(quality, "BROADCAST_GROUPS", broadcast_groups)
    baseline_rows = [(generate_text(n, 80), "en", "web") for n in range(200)]
    baseline_rows += [
        (table(n), lang, source)
        for n in range(20)
        for lang, source in [("en", "prices"), (None, None)]
    ]
    expected_by_group = {
        ("en", "web"): False,
        ("en", "prices"): True,
        ("en", "rare"): False,
        (None, "rare"): True,
        ("fr", "prices"): False,
    }
    rows = [*baseline_rows, *((table(99), *group) for group in expected_by_group)]
    corpus = spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)], DOCUMENT_SCHEMA
    )
    results = collect_sorted_by_id(evaluate_quality(corpus, SMALL_GROUP_POLICY))
    assert [row.kept for row in results] == [True] * len(baseline_rows) + list(
        expected_by_group.values()
    )
    assert "symbols" in results[-1].failed_rules


def test_filter_preserves_duplicates_null_ids_and_colliding_columns(spark):
    clean_rows = [(n, generate_text(n, 50), "en", None) for n in (*range(20), 0, None)]
    low_quality_rows = [
        (50, None, "en", None),
        (51, "", "en", None),
        (52, generate_text(1, 50).upper(), "en", None),
    ]
    colliding_cols = dict.fromkeys(
        ["kept", "n_words", "group", "_row", "_record"], lit("mine")
    )
    corpus = spark.createDataFrame(
        [*clean_rows, *low_quality_rows], DOCUMENT_SCHEMA
    ).withColumns(colliding_cols)
    filtered_df = filter_by_quality(corpus, SMALL_GROUP_POLICY)
    assert filtered_df.columns == corpus.columns
    assert collect_tuples(filtered_df) == collect_tuples(
        corpus.filter("doc_id IS NULL OR doc_id < 50")
    )
    assert (
        filter_by_quality(corpus.limit(0)).collect()
        == evaluate_quality(corpus.limit(0)).collect()
        == []
    )


def test_filter_avoids_recomputing_metrics_and_preserves_arbitrary_column_names(spark):
    docs = create_documents(spark, [generate_text(1, 50), "short"])
    edge_case_exprs = [
        "1 AS twin",
        "'b' AS twin",
        "NULL AS `no type`",
        "map('k', 1) AS `a.b`",
        "2 AS _0",
    ]
    corpus = docs.selectExpr("*", *edge_case_exprs)
    filtered_df = filter_by_quality(corpus)
    assert filtered_df.dtypes == corpus.dtypes
    assert filtered_df.collect() == corpus.filter("doc_id = 0").collect()
    assert "regexp_extract_all" not in get_physical_plan(filtered_df)


def test_applies_only_base_rules_when_corpus_is_too_small_for_thresholds(spark):
    assert collect_sorted_by_id(
        evaluate_quality(create_documents(spark, [table(1), "short"])), "kept"
    ) == [True, False]


def test_quality_results_agree_with_sample_labels(spark, data_root):
    results_df = quality_verdicts(spark, str(data_root / "sf0.1")).filter(
        "NOT base_failed"
    )
    labeled_df = results_df.join(
        spark.read.parquet(str(data_root / "sf0.1/labels.parquet")), "doc_id"
    )
    pass_rates = dict(
        labeled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.995 and pass_rates[0] < 0.05
