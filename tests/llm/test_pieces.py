"""Test transducer encoding and decoding against the SentencePiece library."""

import random
import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    collect_sorted_by_id,
    generate_text,
    get_tokenizer_path,
)
from tillflow.llm.piece_model import PieceType, PieceModel
from tillflow.llm.pieces import PieceCodec
from tillflow.llm.queries import SENTENCEPIECE_MODEL_FILE, encoded_documents, read_table
from tillflow.llm.transducer import Transducer

HYPOTHESIS_SETTINGS = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)
TEXTS = st.text() | st.text(" ▁\naeinst-=.0é手")
USER_DEFINED_SYMBOLS = ["<x>", "<x><x>", "x><", "▁<pre>", "tseni", "ﬁ½", "\n\n", "🎁"]
TEXTS_WITH_SYMBOLS = st.lists(
    st.sampled_from([*USER_DEFINED_SYMBOLS, "<pre>", " "])
    | st.text(" <x>aeinstﬁ\n\u0301", max_size=4)
).map("".join)


def load_transducer_and_reference(path):
    return Transducer(PieceModel.read(path)), SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def bpe():
    return load_transducer_and_reference(get_tokenizer_path(SENTENCEPIECE_MODEL_FILE))


def encode_varint(value):
    high_bits, low_bits = divmod(value, 128)
    return (
        bytes([128 | low_bits]) + encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )


def field(field_number, payload):
    return encode_varint(field_number << 3 | 2) + encode_varint(len(payload)) + payload


def serialize_pieces(pieces):
    return b"".join(
        field(
            1,
            field(1, text.encode())
            + struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, kind),
        )
        for text, score, kind in pieces
    )


def write_model(path, pieces):
    """Write a unigram model with the given pieces and the default SentencePiece normalizer."""
    serialized_pieces = serialize_pieces([("<unk>", 0, PieceType.UNKNOWN), *pieces])
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    path.write_bytes(
        serialized_pieces + field(3, normalizer.serialized_normalizer_spec())
    )
    return str(path)


@pytest.fixture(scope="module")
def unigram_file(tmp_path_factory):
    rng = random.Random(1)
    subwords = {"".join(rng.choices("aeinst", k=rng.randint(1, 4))) for _ in range(300)}
    vocabulary = sorted(
        {"▁", "é", "f", "0.", *subwords, *(f"▁{text}" for text in subwords)}
    )
    pieces = [(text, -rng.uniform(1, 12), PieceType.NORMAL) for text in vocabulary]
    return write_model(tmp_path_factory.mktemp("pieces") / "unigram.model", pieces)


@pytest.fixture(scope="module")
def unigram(unigram_file):
    return load_transducer_and_reference(unigram_file)


@pytest.fixture(scope="module")
def with_markup(tmp_path_factory, unigram_file):
    serialized_symbols = serialize_pieces(
        (text, 0, PieceType.USER_DEFINED) for text in USER_DEFINED_SYMBOLS
    )
    models = {}
    for name, base_path in {
        "bpe": get_tokenizer_path(SENTENCEPIECE_MODEL_FILE),
        "unigram": unigram_file,
    }.items():
        path = tmp_path_factory.mktemp("markup") / f"{name}.model"
        path.write_bytes(Path(base_path).read_bytes() + serialized_symbols)
        models[name] = load_transducer_and_reference(str(path))
    return models


@HYPOTHESIS_SETTINGS
@given(text=TEXTS)
def test_shortest_path_encoding_matches_reference_bpe(bpe, text):
    transducer, reference = bpe
    (ids,) = transducer.encode([text])
    assert ids.tolist() == reference.encode(text)
    assert transducer.decode(ids) == text.replace("▁", " ")


@HYPOTHESIS_SETTINGS
@given(ids=st.lists(st.integers(0, 31_999) | st.integers(0, 300)))
def test_decoding_and_reencoding_arbitrary_ids_matches_reference(bpe, ids):
    transducer, reference = bpe
    text = transducer.decode(ids)
    assert text == reference.decode(ids)
    assert transducer.encode([text])[0].tolist() == reference.encode(text)


@HYPOTHESIS_SETTINGS
@given(text=TEXTS | st.sampled_from(EDGE_CASE_TEXTS[1:]))
def test_unigram_with_normalizer_and_no_byte_fallback_matches_reference(unigram, text):
    transducer, reference = unigram
    (ids,), expected = transducer.encode([text]), reference.encode(text)
    # Ignore order: permutations of the same pieces have equal scores, and rounding breaks the tie.
    assert sorted(ids) == sorted(expected)
    assert transducer.decode(ids) == reference.decode(expected)


@HYPOTHESIS_SETTINGS
@given(texts=st.lists(TEXTS_WITH_SYMBOLS, min_size=1, max_size=3))
def test_user_defined_pieces_are_never_merged_or_split(with_markup, texts):
    transducer, reference = with_markup["bpe"]
    for text, ids in zip(texts, transducer.encode(texts), strict=True):
        assert ids.tolist() == reference.encode(text)
        assert transducer.decode(ids) == reference.decode(ids.tolist())


@HYPOTHESIS_SETTINGS
@given(text=TEXTS_WITH_SYMBOLS)
def test_user_defined_pieces_skip_normalization_and_get_score_bonus(with_markup, text):
    transducer, reference = with_markup["unigram"]
    (ids,), expected = transducer.encode([text]), reference.encode(text)
    assert sorted(ids) == sorted(expected)
    assert transducer.decode(ids) == reference.decode(expected)


@pytest.mark.parametrize(
    ("text", "kind", "reason"),
    [
        ("ab", PieceType.UNUSED, "unused"),
        ("a b", PieceType.USER_DEFINED, "unmarked spaces"),
        ("\N{COMBINING ACUTE ACCENT}b", PieceType.USER_DEFINED, "combining"),
    ],
)
def test_rejects_unsupported_model(tmp_path, text, kind, reason):
    with pytest.raises(ValueError, match=reason):
        Transducer(
            PieceModel.read(write_model(tmp_path / "own.model", [(text, 0, kind)]))
        )


def test_handles_edge_case_and_long_texts_duplicates_column_collisions_and_empty_input(
    spark, bpe
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000),
        "a" * 50_000,
        " " * 5_000,
        "One",
    ]
    codec = PieceCodec(spark, get_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    corpus = create_documents(spark, texts).withColumns(
        {"ids": lit("x"), "_record": lit(1)}
    )
    actual = collect_sorted_by_id(codec.decode(codec.encode(corpus)))
    assert [row.ids for row in actual] == [bpe[1].encode(text or "") for text in texts]
    assert [row.decoded for row in actual] == [
        (text or "").replace("▁", " ") for text in texts
    ]
    assert collect_sorted_by_id(codec.round_trip(corpus)) == actual
    assert codec.round_trip(corpus.limit(0)).collect() == []


def test_decodes_null_and_out_of_vocabulary_ids(spark):
    ids_df = spark.createDataFrame(
        enumerate([None, [], [None, -1, 99_999]]), "doc_id long, ids array<int>"
    )
    decoded_df = PieceCodec(spark, get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)).decode(
        ids_df
    )
    assert collect_sorted_by_id(decoded_df, "decoded") == ["", "", " ⁇ " * 3]


def test_sample_corpus_round_trips_exactly(spark, bpe, data_root):
    sf_dir = str(data_root / "sf0.01")
    actual = collect_sorted_by_id(encoded_documents(spark, sf_dir))
    assert [row.ids for row in actual] == bpe[1].encode(
        collect_sorted_by_id(read_table(spark, sf_dir), "text")
    )
    assert all(row.round_trip for row in actual)
