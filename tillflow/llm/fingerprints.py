"""Bottom-k sketches of a text's shingles (Broder, 1997; Beyer et al., 2007).

A sketch is a sorted array of the `size` smallest hashes in a set. Sketches can be merged into the
sketch of their union, which is a uniform sample of that union. All estimates here are exact for
sets with fewer than `size` members, and otherwise have a standard error of about 1 / sqrt(size).
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    lower,
    lpad,
    pandas_udf,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from tillflow.cluster.workers import prepare_workers
from tillflow.functions.columns import ColumnOrName, column, let
from tillflow.llm.text import shingle_set

# Longer texts are sketched in chunks to avoid holding all of their words in memory at once.
CHUNK_CHARACTERS = 1 << 20

_WHITESPACE_OR_END = re.compile(r"[\x20\x09-\x0D]|\Z")


@dataclass(frozen=True)
class BottomK:
    """Sketches of `size` hashes over `width`-word shingles. Comparable only if settings match."""

    size: int = 128
    width: int = 5

    def __post_init__(self) -> None:
        if self.size < 2 or self.width < 1:
            raise ValueError(
                "a sketch needs at least two hashes, and a shingle one word"
            )

    def sketch(
        self, documents: DataFrame, text: str = "text", sketch_column: str = "sketch"
    ) -> DataFrame:
        """Add the sketch of each document's full text as `sketch_column`.

        A text with fewer than `width` words is a single shingle. Null texts and texts with no words
        get an empty sketch. Identical texts, including duplicate rows, get identical sketches. An
        existing `sketch_column` is replaced and other columns pass through. Empty input returns an
        empty DataFrame.
        """
        prepare_workers(documents.sparkSession)

        @pandas_udf("array<long>")
        def compute_sketches(texts: pd.Series) -> pd.Series:
            return pd.Series(
                [self.of_text(doc_text) for doc_text in texts], dtype=object
            )

        return documents.withColumn(sketch_column, compute_sketches(text))

    def of_text(
        self, text: str | None, chunk_characters: int = CHUNK_CHARACTERS
    ) -> np.ndarray:
        """Compute the sketch of a single text."""
        chunks = split_overlapping_chunks(text or "", self.width, chunk_characters)
        sketches = (shingle_set(chunk, self.width)[: self.size] for chunk in chunks)
        return reduce(
            lambda acc, sketch: np.union1d(acc, sketch)[: self.size], sketches
        )

    def merge(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Merge two sketches into the sketch of their union."""
        return F.slice(sort_array(array_union(left, right)), 1, self.size)

    def merge_by(
        self, sketches: DataFrame, keys: Sequence[str], sketch_column: str = "sketch"
    ) -> DataFrame:
        """Merge sketches by key, for example chapters into a book or pages into a site.

        Each task emits only the smallest hashes per key, so a hot key does not cause skew. Null
        keys are grouped like any other, and a null sketch is treated as empty.
        """
        hashes = sketches.select(
            struct(*keys).alias("key"), explode_outer(sketch_column).alias("hash")
        )
        hash_rank = row_number().over(
            Window.partitionBy("key").orderBy(asc_nulls_last("hash"))
        )
        return (
            hashes.distinct()
            .withColumn("place", hash_rank)
            .where(col("place") <= self.size)
            .groupBy("key")
            .agg(sort_array(collect_list("hash")).alias("merged"))
            .select("key.*", col("merged").alias(sketch_column))
        )

    def resemblance(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Estimate the Jaccard similarity of two sets. Returns 1 if both are empty."""
        intersection = array_intersect(left, right)
        return let(
            self.merge(left, right),
            lambda sample: _containment_ratio(sample, intersection),
        )

    def containment(self, query: ColumnOrName, reference: ColumnOrName) -> Column:
        """Estimate the fraction of `query` contained in `reference`, or 1 if `query` is empty.

        Returns null when `reference` is so much larger that all hashes in its sketch are below the
        smallest hash in `query`.
        """
        query = column(query)
        reference = column(reference)
        kth_hash = get(reference, self.size - 1)
        sample = F.filter(query, lambda value: kth_hash.isNull() | (value <= kth_hash))
        can_estimate = (F.size(query) == 0) | (F.size(sample) > 0)
        return when(can_estimate, _containment_ratio(sample, reference))

    def distinct_count(self, sketch: ColumnOrName) -> Column:
        """Estimate the number of distinct shingles from the density of the smallest hashes."""
        kth_hash = get(sketch, self.size - 1)
        estimate = (self.size - 1) / (kth_hash / float(2**64) + 0.5)
        return coalesce(estimate, F.size(sketch).cast("double"))


def sketch_to_hex(sketch: ColumnOrName) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    hex_hashes = transform(sketch, lambda value: lpad(F.hex(value), 16, "0"))
    return lower(array_join(hex_hashes, ""))


def split_overlapping_chunks(
    text: str, width: int, chunk_characters: int
) -> Iterator[str]:
    """Split a text at word boundaries into overlapping chunks that preserve its shingle set."""
    start, buffer = 0, ""
    while len(text) - start > chunk_characters:
        end = _WHITESPACE_OR_END.search(text, start + chunk_characters).end()
        buffer, start = buffer + text[start:end], end
        last_words = buffer.encode().rsplit(None, width)
        if len(last_words) >= width:
            yield buffer
            buffer = b" ".join(last_words[-width:]).decode() + " "
    yield buffer + text[start:]


def _containment_ratio(sample: Column, reference: Column) -> Column:
    ratio = F.size(array_intersect(sample, reference)) / F.size(sample)
    return when(F.size(sample) == 0, 1.0).otherwise(ratio)
