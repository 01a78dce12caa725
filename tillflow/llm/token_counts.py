"""Exact token counts from pre-token lookups, without shuffling texts or pre-tokens.

A tokenizer encodes each pre-token independently, so a text's token count is the sum over its
pre-tokens. Most counts come from a broadcast hash table of frequent pre-tokens. Table misses fall
back to a cache in the Python worker, and only cache misses are encoded by the tokenizer library.
Neither lookup tier affects the result.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pandas_udf
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillflow.cluster.workers import prepare_workers
from tillflow.llm.text import hash_words
from tillflow.llm.vocabularies import read_vocabulary

# The broadcast table has two 10-byte slots per entry, so it takes at most 10 MiB.
TABLE_ENTRIES = 1 << 19
TABLE_DOCUMENTS = 10_000

# Each worker caches two generations of this many pre-tokens, each at most SHORT_BYTES long.
CACHE_ENTRIES = 500_000
SHORT_BYTES = 64

_CHARACTERS_AT_ONCE = 500_000
_ENCODED_AT_ONCE = 2_000

# Safe split point: whitespace-preserving tokenizers never merge across the position before a single
# space between two plain ASCII characters.
_BEFORE_LONE_SPACE = re.compile(rb"(?<=[0-9A-Za-z,.;:!?])(?= [0-9A-Za-z])")
_STOP_AFTER_LETTER = re.compile(rb"[.,!](?<=[a-z].)")

# UTF-8 lead bytes of combining accents, which compose differently with upper and lower case.
_ACCENTS = (b"\xcc", b"\xcd")


class PreTokenCounter:
    """Splits UTF-8 text into pre-tokens at tokenizer boundaries and counts the tokens in each.

    Supports `tokenizers` files and SentencePiece models whose tokens don't span multiple words.
    """

    def __init__(self, vocabulary: bytes):
        self._fragile = list(_ACCENTS)
        if vocabulary.lstrip(b" \t\r").startswith(b"{"):
            config = json.loads(vocabulary) | {"truncation": None, "padding": None}
            encode = Tokenizer.from_str(json.dumps(config)).encode_batch_fast
            self._encode = lambda texts: encode(texts, add_special_tokens=False)
            self._fragile += [
                token["content"].encode().lower() for token in config["added_tokens"]
            ]
        else:
            encode = SentencePieceProcessor(model_proto=vocabulary).encode
            self._encode = lambda texts: encode(texts, num_threads=1)
        anchor_length, *spaced_lengths = self._lengths(
            ["a", *(f"a{space}a {space}" for space in " \t\n\v\f\r")]
        )
        self._drops_blanks = all(
            length == 2 * anchor_length for length in spaced_lengths
        )
        raw_ids, normalized_ids = (
            getattr(ids, "ids", ids) for ids in self._encode(["Ab,C.d!", "ab ,c .d !"])
        )
        self._folds_words = raw_ids == normalized_ids
        self._anchor = anchor_length
        self._recent: dict[bytes, int] = {}
        self._older: dict[bytes, int] = {}

    def cut(self, text: str | None) -> list[bytes]:
        """Split a text into pre-tokens, leaving ambiguous boundaries to the tokenizer."""
        raw = (text or "").encode()
        if not self._drops_blanks:
            return _BEFORE_LONE_SPACE.split(b"\0" + raw)
        lowercased = raw.lower()
        if self._folds_words and not any(
            marker in lowercased for marker in self._fragile
        ):
            return _STOP_AFTER_LETTER.sub(rb" \g<0>", lowercased).split()
        return raw.split()

    def encode(self, pre_tokens: Sequence[bytes]) -> list[int]:
        """Return the number of tokens in each pre-token."""
        parts = [pre_token.decode() for pre_token in pre_tokens]
        if self._drops_blanks:
            return self._lengths(parts)
        # A tokenizer may add a prefix space, so a text's first pre-token is marked with a NUL byte.
        # The others are encoded after an anchor word, whose token count is then subtracted.
        lengths = self._lengths(
            [part[1:] if part[0] == "\0" else f"a{part}" for part in parts]
        )
        return [n - self._anchor * (part[0] != "\0") for n, part in zip(lengths, parts)]

    def recall(self, pre_tokens: Sequence[bytes]) -> Iterable[int]:
        """Return the number of tokens in each pre-token, encoding only cache misses."""
        lengths = {
            key: self._recent.get(key) or self._older.get(key)
            for key in set(pre_tokens)
        }
        misses = [key for key, length in lengths.items() if length is None]
        lengths.update(zip(misses, self.encode(misses)))
        if len(self._recent) >= CACHE_ENTRIES:
            self._older, self._recent = self._recent, {}
        self._recent.update(
            item for item in lengths.items() if len(item[0]) <= SHORT_BYTES
        )
        return map(lengths.__getitem__, pre_tokens)

    def _lengths(self, texts: Sequence[str]) -> list[int]:
        starts = range(0, len(texts), _ENCODED_AT_ONCE)
        return [
            len(ids)
            for i in starts
            for ids in self._encode(texts[i : i + _ENCODED_AT_ONCE])
        ]


class TokenCountTable:
    """An array-backed hash table that maps a pre-token's 64-bit hash to its token count.

    Each key has two candidate slots, and is omitted if more frequent keys occupy both.
    """

    def __init__(self, keys: np.ndarray, lengths: np.ndarray):
        num_slots = 2 << max(len(keys) - 1, 0).bit_length()
        self._keys = np.zeros(num_slots, np.uint64)
        self._lengths = np.full(num_slots, -1, np.int16)
        for shift in (0, 32):
            slots = self._places(keys, shift)
            insertable = np.flatnonzero(
                (self._lengths[slots] < 0) & (self.look_up(keys) < 0)
            )
            free_slots, first = np.unique(slots[insertable], return_index=True)
            self._keys[free_slots], self._lengths[free_slots] = (
                keys[insertable[first]],
                lengths[insertable[first]],
            )

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the token count for each key, or -1 if the key is missing."""
        first = self._places(keys, 0)
        second = self._places(keys, 32)
        slots = np.where(self._keys[first] == keys, first, second)
        return np.where(self._keys[slots] == keys, self._lengths[slots], -1).astype(
            np.int64
        )

    def _places(self, keys: np.ndarray, shift: int) -> np.ndarray:
        return ((keys >> shift) & (len(self._keys) - 1)).astype(np.intp)


@lru_cache(maxsize=2)
def _get_worker_counter(vocabulary: bytes) -> PreTokenCounter:
    return PreTokenCounter(vocabulary)


def _count_batch_tokens(
    texts: Iterable[str], table: TokenCountTable, counter: PreTokenCounter
) -> np.ndarray:
    """Count the tokens in each text using the lookup table, falling back to the worker's cache."""
    pre_tokens_by_text = [counter.cut(text) for text in texts]
    pre_tokens = list(chain.from_iterable(pre_tokens_by_text))
    lengths = table.look_up(hash_words(pre_tokens))
    misses = np.flatnonzero(lengths < 0)
    lengths[misses] = list(counter.recall([pre_tokens[i] for i in misses.tolist()]))
    offsets = np.cumsum([0, *map(len, pre_tokens_by_text)])
    return np.diff(np.append(0, np.cumsum(lengths))[offsets])


def build_token_count_table(
    documents: DataFrame,
    vocabulary_path: str,
    text: str = "text",
    entries: int = TABLE_ENTRIES,
    sample_documents: int = TABLE_DOCUMENTS,
) -> TokenCountTable:
    """Build a lookup table of up to `entries` of the most frequent pre-tokens in a document sample.

    The sample affects only performance, so a table can be reused for any similar corpus.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def find_frequent_pre_tokens(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        counter, frequencies = _get_worker_counter(vocabulary.value), Counter()
        for document in chain.from_iterable(batch["text"] for batch in batches):
            frequencies.update(counter.cut(document))
            if len(frequencies) > 2 * entries:
                frequencies = Counter(dict(frequencies.most_common(entries)))
        top = [
            key
            for key, _ in frequencies.most_common(entries)
            if len(key) <= SHORT_BYTES
        ]
        lengths = np.array(counter.encode(top), np.int16)
        yield pd.DataFrame({"key": hash_words(top).view(np.int64), "length": lengths})

    fraction = min(1.0, sample_documents / max(1, documents.count()))
    sample = (
        documents.select(col(text).alias("text"))
        .sample(fraction, 0)
        .limit(sample_documents)
    )
    counts = (
        sample.coalesce(1)
        .mapInPandas(find_frequent_pre_tokens, "key long, length short")
        .toArrow()
    )
    return TokenCountTable(
        counts["key"].to_numpy().view(np.uint64), counts["length"].to_numpy()
    )


def count_tokens(
    documents: DataFrame,
    vocabulary_path: str,
    text: str = "text",
    table: TokenCountTable | None = None,
) -> DataFrame:
    """Add `n_tokens`, the token count of the full text excluding BOS and EOS tokens.

    Special tokens inside a text follow the tokenizer library's default handling. Null text is
    treated as empty, and duplicate rows are counted independently. An existing `n_tokens` column is
    replaced and other columns are preserved. Empty input produces empty output.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    table = table or build_token_count_table(documents, vocabulary_path, text)
    broadcast_data = spark.sparkContext.broadcast(
        (read_vocabulary(vocabulary_path), table)
    )

    @pandas_udf("long")
    def count_tokens_udf(texts: pd.Series) -> pd.Series:
        vocabulary, lookup_table = broadcast_data.value
        counter = _get_worker_counter(vocabulary)
        texts = texts.fillna("")
        batches = texts.groupby(texts.map(len).cumsum() // _CHARACTERS_AT_ONCE)
        return pd.Series(
            np.concatenate(
                [
                    _count_batch_tokens(batch, lookup_table, counter)
                    for _, batch in batches
                ]
            )
        )

    return documents.withColumn("n_tokens", count_tokens_udf(text))
