"""Deobfuscate leetspeak, letter spacing and elongated words with a noisy-channel model.

Obfuscated text is modeled as plain text passed through a noisy channel. Each suspicious span is
expanded into a lattice of candidate characters, and the Viterbi algorithm finds the path that
minimizes the channel cost plus the character language model cost. Costs are negative natural log
probabilities. Text outside these spans is left unchanged.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pandas_udf

from tillflow.cluster.workers import prepare_workers
from tillflow.llm.text import code_points

# The letters each digit or symbol can represent, and the separators inserted between letters.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "+": "t",
    "€": "e",
    "!": "il",
    "|": "il",
}
SEPARATORS = ".-_*\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"

LOOK_ALIKE_COST = 1.0
LITERAL_SYMBOL_COST = 4.0
ELONGATION_COST = 0.5
DOUBLING_COST = 8.0
SEPARATOR_COST = 1.5

# The model predicts each symbol from the previous three. There are 32 symbols: the word boundary,
# a-z ignoring case and accents, and five buckets for other letters, so the model is always 4 MiB.
NGRAM_ORDER = 4
_BITS_PER_SYMBOL = 5
_NUM_SYMBOLS = 1 << _BITS_PER_SYMBOL
_NUM_NGRAMS = _NUM_SYMBOLS**NGRAM_ORDER
_BMP_SIZE = 1 << 16

# Matched against a text's character classes: "a" is a letter, "r" the third or later letter in a
# repeated run, "1" a look-alike, "!" a look-alike that is also punctuation, and "-" a separator.
_SUSPICIOUS_SPAN_PATTERN = re.compile(
    rb"""(?<![ar1!]) (?:
        (?P<spaced> [a1!] (?: [- ]{1,2} [a1!] ){2,} ) (?![ar1])
      | (?= a++ (?: [r1] | [-!]++ [a1] ) | [1!]++ a ) [ar1!]+ (?: - [ar1!]+ )* (?<!!)
    )""",
    re.VERBOSE,
)


class CharacterModel:
    """A character n-gram model with Witten-Bell smoothing and a Viterbi decoder."""

    def __init__(self, counts: np.ndarray):
        probs = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
        for order in range(1, NGRAM_ORDER + 1):
            order_counts = counts.reshape(-1, *[_NUM_SYMBOLS] * order).sum(axis=0)
            num_successors = np.maximum(
                (order_counts > 0).sum(axis=-1, keepdims=True), 1
            )
            probs = (order_counts + num_successors * probs) / (
                order_counts.sum(axis=-1, keepdims=True) + num_successors
            )
        self.costs = -np.log(probs).astype(np.float32).ravel()

    @classmethod
    def fit(cls, documents: DataFrame, text: str = "text") -> CharacterModel:
        """Fit the model on each document's full text. Tasks emit at most one count per n-gram."""
        prepare_workers(documents.sparkSession)

        def count_ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            counts = np.zeros(_NUM_NGRAMS, np.int64)
            for batch in batches:
                for doc_text in batch["text"].dropna():
                    np.add.at(counts, _encode_ngrams(doc_text), 1)
            observed_ngrams = np.flatnonzero(counts)
            yield pd.DataFrame({"gram": observed_ngrams, "n": counts[observed_ngrams]})

        partial_counts = documents.select(col(text).alias("text")).mapInPandas(
            count_ngrams, "gram int, n long"
        )
        totals = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
        return cls(
            np.bincount(totals["gram"].to_numpy(), totals["n"].to_numpy(), _NUM_NGRAMS)
        )

    def restore(self, text: str | None) -> str:
        """Return the most likely deobfuscated text, or an empty string for null input."""
        text, parts, prev_end = text or "", [], 0
        for match in _SUSPICIOUS_SPAN_PATTERN.finditer(_to_char_classes(text)):
            start, end = match.span()
            parts += text[prev_end:start], self._decode(
                text[start:end], bool(match["spaced"])
            )
            prev_end = end
        return "".join([*parts, text[prev_end:]])

    def _decode(self, span: str, is_spaced: bool) -> str:
        """Viterbi-decode a span. States are n-gram contexts; paths are linked lists of outputs."""
        costs = memoryview(self.costs)
        symbols = memoryview(_symbol_table())
        paths = {0: (0.0, None)}
        for arcs in [*_build_lattice(span, is_spaced), [(" ", 0.0)]]:
            next_paths = {}
            for char, channel_cost in arcs:
                symbol = symbols[min(ord(char), _BMP_SIZE - 1)] if char else None
                for state, (cost, path) in paths.items():
                    if symbol or (symbol == 0 and state % _NUM_SYMBOLS):
                        ngram = state << _BITS_PER_SYMBOL | symbol
                        cost = cost + costs[ngram]
                        state = ngram % (_NUM_NGRAMS >> _BITS_PER_SYMBOL)
                    if (
                        state not in next_paths
                        or cost + channel_cost < next_paths[state][0]
                    ):
                        next_paths[state] = (cost + channel_cost, (char, path))
            paths = next_paths
        cost, (_, path) = min(paths.values(), key=lambda candidate: candidate[0])
        # A span that scores worse than random characters is likely a code or key, so keep it as is.
        if cost > (len(span) + 1) * math.log(128):
            return span
        decoded_chars = []
        while path:
            char, path = path
            decoded_chars.append(char)
        return "".join(reversed(decoded_chars))


def deobfuscate(
    documents: DataFrame, model: CharacterModel, text: str = "text"
) -> DataFrame:
    """Add or replace the `restored` column with the most likely deobfuscation of each full text."""
    prepare_workers(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("string")
    def restore(texts: pd.Series) -> pd.Series:
        return texts.map(broadcast_model.value.restore)

    return documents.withColumn("restored", restore(text))


def _build_lattice(span: str, is_spaced: bool) -> Iterator[list[tuple[str, float]]]:
    """Yield the (replacement, cost) arcs for each character. An empty replacement is a deletion."""
    for _, run in groupby(span, str.lower):
        run = list(run)
        for run_index, char in enumerate(run):
            if char in SEPARATORS or char == " ":
                yield [
                    (char, SEPARATOR_COST * is_spaced),
                    ("", SEPARATOR_COST * (not is_spaced)),
                ]
                continue
            arcs = [(char, LITERAL_SYMBOL_COST * (char in LOOK_ALIKES))]
            arcs += [(letter, LOOK_ALIKE_COST) for letter in LOOK_ALIKES.get(char, "")]
            if run_index:
                arcs.append(("", ELONGATION_COST if len(run) > 2 else DOUBLING_COST))
            yield arcs


def _encode_ngrams(text: str) -> np.ndarray:
    """Encode the text's n-grams as integers, collapsing each run of non-letters to one boundary."""
    symbols = _symbol_table().take(code_points(f" {text} "), mode="clip")
    symbols = symbols[
        np.concatenate([[True], (symbols[1:] | symbols[:-1]) > 0])
    ].astype(np.intp)
    count = max(0, len(symbols) - NGRAM_ORDER + 1)
    return sum(
        symbols[i : i + count] << _BITS_PER_SYMBOL * (NGRAM_ORDER - 1 - i)
        for i in range(NGRAM_ORDER)
    )


def _to_char_classes(text: str) -> bytes:
    codes = code_points(text)
    char_classes = _char_class_table().take(codes, mode="clip")
    is_repeat = codes[1:] == codes[:-1]
    char_classes[2:][
        is_repeat[1:] & is_repeat[:-1] & (char_classes[2:] == ord("a"))
    ] = ord("r")
    return char_classes.tobytes()


@cache
def _symbol_table() -> np.ndarray:
    def to_symbol(char: str) -> int:
        base = unicodedata.normalize("NFKD", char.casefold())[0]
        return ord(base) - ord("a") + 1 if "a" <= base <= "z" else 27 + ord(base) % 5

    return np.array(
        [to_symbol(c) if c.isalpha() else 0 for c in map(chr, range(_BMP_SIZE))],
        np.uint8,
    )


@cache
def _char_class_table() -> np.ndarray:
    class_by_char = (
        dict.fromkeys(LOOK_ALIKES, "1")
        | dict.fromkeys("!|", "!")
        | dict.fromkeys(SEPARATORS, "-")
    )
    class_by_char[" "] = " "
    char_classes = [
        "a" if char.isalpha() else class_by_char.get(char, "#")
        for char in map(chr, range(_BMP_SIZE))
    ]
    return np.frombuffer("".join(char_classes).encode(), np.uint8)
