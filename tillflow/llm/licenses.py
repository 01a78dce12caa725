"""Detect license notices using a positional index of their rarest words.

1. `LicenseIndex.fit` computes the document frequency of every template word.
2. The highest-IDF words in each template's first key phrase are indexed with their positions.
3. Each indexed word in a text votes for a template and its start position. A candidate needs a vote
   from every posting of the template, which amounts to a positional intersection.
4. A candidate matches if all key phrases are present and it meets the template's minimum coverage.

Key phrases are mandatory, so the index produces no false negatives. It is embedded in the query
plan as a literal whose size depends only on the templates, and the scan needs no shuffle.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    exists,
    explode,
    flatten,
    forall,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillflow.functions.columns import (
    ColumnOrName,
    typed_literal,
    let,
    with_struct_fields,
)
from tillflow.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from tillflow.llm.text import ascii_lower, null_to_empty, split_words

# Matches runs of digits, a-z and non-ASCII characters.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

POSTINGS_PER_TEMPLATE = 3

# Inserted or deleted words may shift the rest of a notice by up to this many positions.
POSITION_TOLERANCE = 4

_ALL_DOCUMENTS_KEY = ""
_POSTINGS_SCHEMA = "map<string, array<struct<template int, at int>>>"
_ENTRIES_SCHEMA = """array<struct<
    label string, least_coverage double, postings int, terms array<struct<word string, idf double>>,
    phrases array<struct<at int, words array<string>>>>>"""


def tokenize_license_text(text: ColumnOrName) -> Column:
    """Split a text into words. Match positions are zero-based indices into this array."""
    return split_words(ascii_lower(null_to_empty(text)), LICENSE_WORD_PATTERN)


@dataclass(frozen=True)
class LicenseIndex:
    """Templates with the inverse document frequency of each of their words."""

    templates: Sequence[LicenseTemplate]
    idf: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
        text: str = "text",
    ) -> LicenseIndex:
        """Compute each template word's IDF over all documents, collecting one count per word."""
        vocabulary = sorted(
            {word for template in templates for word in _tokenize(template.text)}
        )
        matched_words = array_distinct(
            F.filter(tokenize_license_text(text), lambda word: word.isin(vocabulary))
        )
        occurrences = documents.select(
            explode(array_append(matched_words, _ALL_DOCUMENTS_KEY)).alias("word")
        )
        doc_freqs = defaultdict(int, occurrences.groupBy("word").count().collect())
        num_documents = doc_freqs[_ALL_DOCUMENTS_KEY]
        idf = {
            word: 1 + math.log((1 + num_documents) / (1 + doc_freqs[word]))
            for word in vocabulary
        }
        return cls(templates, idf)

    def matches(self, words: Column) -> Column:
        """Return the template matches in a tokenized text, sorted by position.

        Each match has the `start` of its first key phrase, its `template` index, its `label`, and
        its `coverage`, the fraction of the template's IDF weight found near that position.
        """
        entries, postings = [], defaultdict(list)
        for template_index, template in enumerate(self.templates):
            entry, indexed_words = self._entry(template)
            entries.append(entry)
            for position, word in indexed_words:
                postings[word].append({"template": template_index, "at": position})
        catalog = typed_literal(entries, _ENTRIES_SCHEMA)
        candidates = let(
            _compute_votes(words, postings),
            lambda votes: _find_candidates(votes, catalog),
        )

        def verify_candidate(candidate: Column) -> Column:
            entry = catalog[candidate["template"]]
            return let(entry, lambda entry: _match_candidate(words, candidate, entry))

        return sort_array(array_compact(transform(candidates, verify_candidate)))

    def _entry(self, template: LicenseTemplate) -> tuple[dict, list[tuple[int, str]]]:
        """Build a template's catalog entry and the (position, word) pairs to index for it."""
        words, phrases = [], []
        for i, segment in enumerate(map(_tokenize, re.split(r"[\[\]]", template.text))):
            if i % 2 and segment:
                phrases.append({"at": len(words), "words": segment})
            words += segment
        if not phrases:
            raise ValueError(f"a template of {template.label} has no [key phrase]")
        first_phrase_words = enumerate(phrases[0]["words"], phrases[0]["at"])
        indexed_words = sorted(first_phrase_words, key=lambda pair: -self.idf[pair[1]])[
            :POSTINGS_PER_TEMPLATE
        ]
        entry = {
            "label": template.label,
            "least_coverage": template.least_coverage,
            "postings": len(indexed_words),
            "terms": [{"word": word, "idf": self.idf[word]} for word in words],
            "phrases": phrases,
        }
        return entry, indexed_words


def scan_licenses(
    documents: DataFrame, index: LicenseIndex | None = None, text: str = "text"
) -> DataFrame:
    """Add `n_words`, `matches`, their sorted distinct `labels`, and `score` (the highest coverage).

    If no index is given, one is fitted on `documents` with the default templates. The full text is
    scanned and overlapping matches are all reported. Null or empty texts have no matches and a
    score of 0. Each row is scanned independently, including duplicates. Existing columns with these
    four names are replaced and others pass through. Empty input returns an empty DataFrame.
    """
    index = index or LicenseIndex.fit(documents, text=text)

    def build_result(words: Column, matches: Column) -> Column:
        return struct(
            size(words).cast("long").alias("n_words"),
            matches.alias("matches"),
            sort_array(array_distinct(matches["label"])).alias("labels"),
            coalesce(array_max(matches["coverage"]), lit(0.0)).alias("score"),
        )

    def scan_words(words: Column) -> Column:
        return let(index.matches(words), lambda matches: build_result(words, matches))

    return with_struct_fields(documents, let(tokenize_license_text(text), scan_words))


def _tokenize(text: str) -> list[str]:
    return re.findall(LICENSE_WORD_PATTERN, text.encode().lower().decode())


def _compute_votes(words: Column, postings: Mapping[str, list[dict]]) -> Column:
    """Return sorted (template, origin) votes, one per posting of each indexed word in the text."""
    index = typed_literal(postings, _POSTINGS_SCHEMA)

    def get_word_votes(word: Column, position: Column) -> Column:
        def make_vote(posting: Column) -> Column:
            origin = position - posting["at"]
            return struct(posting["template"].alias("template"), origin.alias("origin"))

        return when(word.isin(list(postings)), transform(index[word], make_vote))

    return sort_array(flatten(array_compact(transform(words, get_word_votes))))


def _find_candidates(votes: Column, catalog: Column) -> Column:
    """Return each (template, origin) with a vote from all of its postings. Expects sorted votes."""

    def starts_full_run(vote: Column, i: Column) -> Column:
        return vote.eqNullSafe(
            get(votes, i + catalog[vote["template"]]["postings"] - 1)
        )

    return F.filter(votes, starts_full_run)


def _match_candidate(words: Column, candidate: Column, entry: Column) -> Column:
    """Return the match at a candidate's origin, or null if verification fails."""
    origin = candidate["origin"]
    first_phrase = entry["phrases"][0]
    shifts = lit(sorted(range(-POSITION_TOLERANCE, POSITION_TOLERANCE + 1), key=abs))

    def word_matches_at(word: Column, offset: Column) -> Column:
        return word.eqNullSafe(get(words, origin + offset))

    def phrase_matches_at(phrase: Column, shift: Column) -> Column:
        word_matches = transform(
            phrase["words"],
            lambda word, i: word_matches_at(word, phrase["at"] + shift + i),
        )
        return array_min(word_matches)

    def phrase_matches_nearby(phrase: Column) -> Column:
        return exists(shifts, lambda shift: phrase_matches_at(phrase, shift))

    def get_matched_idf(term: Column, offset: Column) -> Column:
        is_nearby = exists(
            shifts, lambda shift: word_matches_at(term["word"], offset + shift)
        )
        return when(is_nearby, term["idf"]).otherwise(0.0)

    def sum_weights(weights: Column) -> Column:
        return aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)

    def build_match_if_covered(coverage: Column) -> Column:
        match = struct(
            (origin + first_phrase["at"]).cast("long").alias("start"),
            candidate["template"].alias("template"),
            entry["label"].alias("label"),
            coverage.alias("coverage"),
        )
        return when(coverage >= entry["least_coverage"], match)

    all_phrases_match = phrase_matches_at(first_phrase, lit(0)) & forall(
        entry["phrases"], phrase_matches_nearby
    )
    coverage = sum_weights(transform(entry["terms"], get_matched_idf)) / sum_weights(
        entry["terms"]["idf"]
    )
    return when(all_phrases_match, let(coverage, build_match_if_covered))
