"""Test token counts against full-text encoding with the reference tokenizer library."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    collect_sorted_by_id,
    generate_text,
    get_tokenizer_path,
)
from tests.support import get_physical_plan
from tillflow.llm import token_counts
from tillflow.llm.queries import (
    TOKEN_COUNT_VOCABULARY_FILE,
    SENTENCEPIECE_MODEL_FILE,
    read_table,
    token_totals,
)
from tillflow.llm.text import hash_words
from tillflow.llm.token_counts import (
    TokenCountTable,
    PreTokenCounter,
    count_tokens,
    build_token_count_table,
)
from tillflow.llm.vocabularies import read_vocabulary


def get_reference_token_counts(name, texts):
    path, texts = get_tokenizer_path(name), [text or "" for text in texts]
    if name.endswith(".model"):
        return list(map(len, SentencePieceProcessor(model_file=path).encode(texts)))
    return list(
        map(
            len, Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
        )
    )


@pytest.mark.parametrize(
    "name", [TOKEN_COUNT_VOCABULARY_FILE, "byte_bpe_50k.json", SENTENCEPIECE_MODEL_FILE]
)
@pytest.mark.parametrize("entries", [3, 10_000])
def test_counts_match_reference_regardless_of_lookup_table_size(spark, name, entries):
    rng = random.Random(1)
    fragments = [
        *" ".join(EDGE_CASE_TEXTS[1:]).split(" "),
        *"  \n\t'.sA1",
        "T\N{COMBINING DIAERESIS}",
        ",",
        "!",
    ]
    random_texts = ["".join(rng.choices(fragments, k=n % 40)) for n in range(600)]
    texts = [*EDGE_CASE_TEXTS, *random_texts, generate_text(1, 100_000), "ab" * 20_000]
    corpus = create_documents(spark, texts)
    path = get_tokenizer_path(name)
    table = build_token_count_table(corpus, path, entries=entries, sample_documents=200)
    counts_df = count_tokens(corpus, path, table=table)
    assert collect_sorted_by_id(counts_df, "n_tokens") == get_reference_token_counts(
        name, texts
    )
    assert "Exchange" not in get_physical_plan(counts_df)


def test_lookup_table_contains_most_frequent_pre_tokens(spark):
    corpus = create_documents(spark, ["Common common. COMMON b2 b2 rare"])
    table = build_token_count_table(
        corpus, get_tokenizer_path(TOKEN_COUNT_VOCABULARY_FILE), entries=2
    )
    assert table.look_up(hash_words([b"common", b"b2", b"rare"])).tolist() == [1, 2, -1]


def test_lookup_returns_correct_length_or_miss():
    keys = np.random.default_rng(1).integers(0, 2**64, 8_192, np.uint64)
    lengths = np.arange(4_096, dtype=np.int16)
    actual = TokenCountTable(keys[:4_096], lengths).look_up(keys)
    assert ((actual[:4_096] == lengths) | (actual[:4_096] == -1)).all()
    assert (actual[4_096:] == -1).all()
    assert (actual[:4_096] >= 0).mean() > 0.85


def test_cache_stays_bounded_and_returns_correct_counts(monkeypatch):
    monkeypatch.setattr(token_counts, "CACHE_ENTRIES", 50)
    counter = PreTokenCounter(
        read_vocabulary(get_tokenizer_path(TOKEN_COUNT_VOCABULARY_FILE))
    )
    for seed in range(30):
        pre_tokens = counter.cut(generate_text(seed, 40))
        assert list(counter.recall(pre_tokens)) == counter.encode(pre_tokens)
        assert len(counter._recent) + len(counter._older) < 2 * (50 + 40)


def test_handles_duplicates_column_collision_all_nulls_and_empty_input(spark):
    path = get_tokenizer_path(TOKEN_COUNT_VOCABULARY_FILE)
    corpus = create_documents(spark, [None, "two words"], None)
    corpus = corpus.union(corpus).withColumn("n_tokens", lit("x"))
    assert collect_sorted_by_id(count_tokens(corpus, path), "n_tokens") == [0, 0, 2, 2]
    assert collect_sorted_by_id(
        count_tokens(corpus.filter("text IS NULL"), path), "n_tokens"
    ) == [0, 0]
    assert count_tokens(corpus.limit(0), path).collect() == []


def test_sample_corpus_totals_match_reference(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    texts = collect_sorted_by_id(read_table(spark, sf_dir), "text")
    expected_counts = get_reference_token_counts(TOKEN_COUNT_VOCABULARY_FILE, texts)
    actual = collect_sorted_by_id(
        token_totals(spark, sf_dir), "n_bytes", "n_tokens", "over_limit"
    )
    assert list(map(tuple, actual)) == [
        (len(text.encode()), count, count > 2048)
        for text, count in zip(texts, expected_counts)
    ]
