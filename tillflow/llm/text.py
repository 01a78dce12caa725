"""Word tokenization and shingling helpers shared by the operators in this package.

A word is a run of characters other than ASCII whitespace. Only A to Z are lowercased, so results
don't depend on the Unicode version or locale.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, translate
from xxhash import xxh3_64_intdigest

from tillflow.functions.columns import ColumnOrName, column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(column(text), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def split_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Split the text into an array of words, preserving order."""
    return regexp_extract_all(text, lit(pattern), 0)


def code_points(text: str) -> np.ndarray:
    """Return the text as an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Return the distinct shingles of `width` words as signed 64-bit hashes in ascending order.

    Text shorter than `width` words yields a single shingle. Null or blank text yields none.
    """
    # bytes.lower() and bytes.split() are ASCII-only, matching this module's definition of a word.
    word_hashes = hash_words((text or "").encode().lower().split())
    width = min(width, len(word_hashes))
    num_shingles = len(word_hashes) - width + 1
    shingles = word_hashes[:num_shingles]
    for offset in range(1, width):
        shingles = mix64(shingles) + word_hashes[offset : offset + num_shingles]
    sorted_hashes = np.sort(shingles.view(np.int64))
    return np.concatenate(
        [sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]]]
    )
