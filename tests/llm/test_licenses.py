"""Test the license index against a brute-force scan and on realistic license notices."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    PYTHON_OPERATOR_PATTERN,
    ascii_lower,
    create_documents,
    collect_sorted_by_id,
    generate_text,
)
from tests.support import get_physical_plan
from tillflow.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from tillflow.llm.licenses import LICENSE_WORD_PATTERN, LicenseIndex, scan_licenses
from tillflow.llm.queries import license_findings

PHRASE_LABELS = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def brute_force(text):
    words = re.findall(LICENSE_WORD_PATTERN, ascii_lower(text))
    matches = [
        (pos, label)
        for pos in range(len(words))
        for phrase, label in PHRASE_LABELS.items()
        if words[pos : pos + len(phrase.split())] == phrase.split()
    ]
    first_pos, last_pos = (matches[0][0], matches[-1][0]) if matches else (None, None)
    return (
        len(words),
        len(matches),
        first_pos,
        last_pos,
        ",".join(sorted({label for _, label in matches})),
    )


def test_base_phrase_positions_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        *PHRASE_LABELS,
        *" ".join(PHRASE_LABELS).upper().split(),
        "é",
        "4",
        "licenses",
    ]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice([" ", "-", "_\n", "", "\xa0"])
            for _ in range(n)
        )
        for n in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{generate_text(1, 200_000)} All rights reserved",
        "cc by " * 5_000,
    ]
    create_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_sorted_by_id(license_findings(spark, str(tmp_path)))
    assert [tuple(row)[1:6] for row in actual] == list(map(brute_force, texts))
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in actual
    )


def test_each_template_matches_own_text_with_full_coverage(spark):
    texts = [
        f"{generate_text(n, 20)}\n * {template.text}\n"
        for n, template in enumerate(DEFAULT_TEMPLATES)
    ]
    for template_id, matches in enumerate(
        collect_sorted_by_id(scan_licenses(create_documents(spark, texts)), "matches")
    ):
        assert [
            match.coverage for match in matches if match.template == template_id
        ] == [1.0]


def test_allows_wording_variations_but_requires_exact_key_phrases(spark):
    cases = {
        "# Licensed to you under the\n# Apache License (the License), Version 2.0": [
            "apache-2.0"
        ],
        "Licensed under the Apache License, Version 1.1": [],
        f"Licensed under the Apache License {generate_text(1, 30)} Version 2.0": [],
        "Licensed under the License Apache, Version 2.0": [],
        "Licensed under the GNU General Public License, version 3.": ["gpl", "gpl-3.0"],
        "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc"],
        "Er kam mit dem Zug, without a license": [],
    }
    scanned_df = scan_licenses(create_documents(spark, cases))
    assert collect_sorted_by_id(scanned_df, "labels") == list(cases.values())
    assert not PYTHON_OPERATOR_PATTERN.search(get_physical_plan(scanned_df))
    assert "Exchange" not in get_physical_plan(scanned_df)


def test_rare_words_have_higher_idf_weight(spark):
    corpus = create_documents(
        spark, ["the use of the"] * 30 + ["the shared use of", "zorbly shared use"]
    )
    index = LicenseIndex.fit(
        corpus, [LicenseTemplate("own", "the zorbly [shared use] of", 0.75)]
    )
    assert index.idf["zorbly"] > index.idf["shared"] > index.idf["the"]
    assert collect_sorted_by_id(scan_licenses(corpus, index), "labels")[-2:] == [
        [],
        ["own"],
    ]
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            corpus, LicenseIndex.fit(corpus, [LicenseTemplate("own", "no brackets")])
        )


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    corpus = create_documents(spark, [None, "", "cc by"], None, None)
    corpus = corpus.union(corpus).withColumns(
        {"score": lit("x"), "_record": lit("mine")}
    )
    actual = collect_sorted_by_id(scan_licenses(corpus), "n_words", "score", "_record")
    assert list(map(tuple, actual)) == [(0, 0.0, "mine")] * 4 + [(2, 1.0, "mine")] * 2
    assert scan_licenses(corpus.limit(0)).collect() == []
