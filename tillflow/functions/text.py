"""Keyword matching on item names that mix Chinese and Latin text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_size,
    call_function,
    forall,
    lit,
    lower,
    regexp_extract_all,
)

from tillflow.functions.columns import ColumnOrName

_TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"


def tokens(text: ColumnOrName) -> Column:
    """Lowercase and tokenize into Han characters and other alphanumeric runs, keeping duplicates."""
    return regexp_extract_all(lower(text), lit(_TOKEN_PATTERN), 0)


def contains_all_tokens(
    text_tokens: ColumnOrName, query_tokens: ColumnOrName
) -> Column:
    """Check whether `text_tokens` contains every query token. An empty query matches nothing."""
    return (array_size(query_tokens) > 0) & (
        array_size(array_except(query_tokens, text_tokens)) == 0
    )


def matches(name: ColumnOrName, phrase: str) -> Column:
    """Check whether a name contains every token of a search phrase, in any order.

    Tokenization is expensive, so names are prefiltered with a substring check.
    """
    query_tokens = tokens(lit(phrase))
    is_candidate = forall(query_tokens, lambda token: lower(name).contains(token))
    return is_candidate & contains_all_tokens(tokens(name), query_tokens)


def token_bitmask(token_array: ColumnOrName) -> Column:
    """Hash each token to one bit of a 64-bit mask. A superset's mask has all its subsets' bits."""

    def set_token_bit(mask: Column, token: Column) -> Column:
        return mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), F.hash(token))
        )

    return aggregate(token_array, lit(0).cast("long"), set_token_bit)
