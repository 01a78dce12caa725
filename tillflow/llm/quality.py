"""Document quality rules with thresholds fitted per language and source.

Typical values vary by group: German words are long, and price tables contain many symbols. Each
signal is therefore sketched per group, and a document fails if it falls far outside its group's
quartiles. Unlike a percentile cutoff, these Tukey fences reject nothing from a fully clean group.

    measure -> sketch_signals -> fit_thresholds -> apply_thresholds

Sketches from multiple crawls can be stored, merged and fitted together without rereading the text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    map_from_entries,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillflow.cluster.scratch import materialize
from tillflow.functions.columns import let, with_struct_fields
from tillflow.llm import quantiles
from tillflow.llm.text import WORD_PATTERN, null_to_empty, split_words

GROUPS = ("lang", "source")

# Settings for the base rules, which apply to every group.
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW_WORDS = 5

# Maximum number of groups whose thresholds (about 300 bytes each) are broadcast.
BROADCAST_GROUPS = 100_000


@dataclass(frozen=True)
class QualityRule:
    """A quality signal, as a SQL expression over the `measure` counts, and the bounds to enforce.

    `least_spread` is a floor on the interquartile range, for groups with little variance.
    """

    name: str
    signal: str
    least_spread: float
    low: bool = False
    high: bool = True


# The denominators are smoothed so that one unusual line or number can't fail a very short text.
RULES = (
    QualityRule("word_length", "word_chars / n_words", 1.25, low=True),
    QualityRule("symbols", "n_symbols / (n_words + 5)", 0.04),
    QualityRule("capitals", "n_capitals / (word_chars + 25)", 0.1),
    QualityRule("non_letters", "n_non_letters / (word_chars + 100)", 0.1),
    QualityRule("duplicate_lines", "n_dup_lines / (n_lines + 5)", 0.13),
    QualityRule("echoed_words", "n_echoes / (n_words + 5)", 0.08),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Quality rules, grouping columns (broadest first) and threshold settings.

    Each bound lies `fence` interquartile ranges beyond its quartile. A group with fewer than
    `least_documents` falls back to its parent's thresholds: the language, then the whole corpus.
    """

    rules: Sequence[QualityRule] = RULES
    groups: Sequence[str] = GROUPS
    fence: float = 3.0
    least_documents: int = 100


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts used by the quality rules and a `base_failed` flag, based on the full text.

    `n_words` and `word_chars` count words and their code points; `n_symbols`, `n_capitals` and
    `n_non_letters` count characters within words; `n_lines` counts non-blank lines, and
    `n_dup_lines` those that duplicate an earlier line; `n_repeat_words` counts words covered by any
    repeated 5-gram, and `n_echoes` counts words equal to the previous word. Null text is treated as
    empty. Existing columns with these names are overwritten.
    """
    full_text = null_to_empty(text)
    lines = F.filter(split(full_text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def count_chars(char_class: str) -> Column:
        return length(array_join(split_words(full_text, f"{char_class}+"), ""))

    def build_counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_chars("[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_echoes": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_non_letters": count_chars(r"[^\p{L}\p{M}\s]"),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    counts = let(
        split_words(full_text),
        lambda words: let(lines, lambda text_lines: build_counts(words, text_lines)),
    )
    is_repetitive = 100 * col("n_repeat_words") > MOST_REPEATED_PERCENT * col("n_words")
    base_failed = (col("n_words") < LEAST_WORDS) | is_repetitive
    return with_struct_fields(documents, counts).withColumn("base_failed", base_failed)


def sketch_signals(
    metrics: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Build a quantile sketch per `group` and `rule` from documents that pass the base rules."""
    signals = create_map(*_rule_map_entries(policy, lambda rule: expr(rule.signal)))
    values = metrics.filter(~col("base_failed")).select(
        _group_key(policy).alias("group"), explode(signals).alias("rule", "value")
    )
    return quantiles.sketch(values, ["group", "rule"], "value")


def fit_thresholds(
    sketches: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return one row of thresholds per `group` that has enough documents.

    `fences` maps each rule to its `low` and `high` bounds. A parent group is keyed by a prefix of
    the group key, and its sketch is built by merging those of its subgroups.
    """
    levels = [F.slice("group", 1, depth) for depth in range(len(policy.groups) + 1)]
    rollup_sketches = sketches.withColumn("group", explode(array(*levels)))
    quartiles = quantiles.estimate_quantiles(
        rollup_sketches, ["group", "rule"], {"q1": 0.25, "q3": 0.75}
    )

    def compute_bounds(rule: QualityRule) -> Column:
        margin = policy.fence * greatest(col("q3") - col("q1"), lit(rule.least_spread))
        low = when(lit(rule.low), col("q1") - margin)
        high = when(lit(rule.high), col("q3") + margin)
        return struct(low.alias("low"), high.alias("high"))

    entry = struct(
        "rule", create_map(*_rule_map_entries(policy, compute_bounds))[col("rule")]
    )
    return (
        quartiles.filter(col("n") >= policy.least_documents)
        .groupBy("group")
        .agg(map_from_entries(collect_list(entry)).alias("fences"))
    )


def apply_thresholds(
    metrics: DataFrame, thresholds: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Add `failed_rules`, the names of the rules a document violates, and a `kept` flag.

    Bounds are inclusive. If no matching group has thresholds, only the base rules apply. Above
    BROADCAST_GROUPS a shuffle join is used, and adaptive query execution splits skewed groups.
    """
    thresholds = materialize(thresholds)
    group_count_by_depth = dict(thresholds.groupBy(size("group")).count().collect())
    df = metrics.select(struct("*").alias("row"), _group_key(policy).alias("group"))
    candidate_bounds = []
    for depth in sorted(group_count_by_depth, reverse=True):
        join_key = f"group_{depth}"
        bounds_column = f"fences_{depth}"
        level_thresholds = thresholds.filter(size("group") == depth).toDF(
            join_key, bounds_column
        )
        if group_count_by_depth[depth] <= BROADCAST_GROUPS:
            level_thresholds = broadcast(level_thresholds)
        df = df.join(
            level_thresholds, F.slice("group", 1, depth) == col(join_key), "left"
        )
        candidate_bounds.append(col(bounds_column))
    resolved_bounds = coalesce(
        *candidate_bounds, lit(None).cast(thresholds.schema["fences"].dataType)
    )
    # Temporarily store the bounds in `failed_rules` to avoid overwriting any other column.
    df = df.select(col("row").withField("failed_rules", resolved_bounds).alias("row"))

    def check_rule(rule: QualityRule) -> Column:
        value = expr(rule.signal)
        bounds = col("failed_rules")[rule.name]
        violation = when((value < bounds["low"]) | (value > bounds["high"]), rule.name)
        return when(col("n_words") > 0, violation)

    return (
        df.select("row.*")
        .withColumn(
            "failed_rules", array_compact(array(*map(check_rule, policy.rules)))
        )
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
    )


def evaluate_quality(
    documents: DataFrame,
    policy: QualityPolicy = QualityPolicy(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's id, groups, counts and quality result, scanning the text once.

    Null and empty texts fail the base rules. A null language or source forms its own group.
    Duplicate rows are counted and evaluated individually. Other columns are ignored. Empty input
    yields empty output.
    """
    projected = documents.select(id_column, *policy.groups, text)
    metrics = materialize(measure(projected, text).drop(text))
    thresholds = fit_thresholds(sketch_signals(metrics, policy), policy)
    return apply_thresholds(metrics, thresholds, policy)


def filter_by_quality(
    documents: DataFrame, policy: QualityPolicy = QualityPolicy(), text: str = "text"
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with their original columns unchanged.

    Rows are materialized with their counts, which is much cheaper than recomputing the counts and
    needs no shuffle. Threshold fitting then reads only the counts.
    """
    # Parquet requires unique column names, so rename the columns by position before writing.
    positional_schema = documents.toDF(
        *(f"_{i}" for i in range(len(documents.columns)))
    ).schema
    df = documents.select(
        struct("*").cast(positional_schema).alias("_row"), *policy.groups, text
    )
    metrics = materialize(measure(df, text).drop(text))
    thresholds = fit_thresholds(sketch_signals(metrics, policy), policy)
    passed_df = apply_thresholds(metrics, thresholds, policy).filter("kept")
    return passed_df.select("_row.*").toDF(*documents.columns)


def _group_key(policy: QualityPolicy) -> Column:
    return array(*(col(name).cast("string") for name in policy.groups)).cast(
        "array<string>"
    )


def _rule_map_entries(
    policy: QualityPolicy, value: Callable[[QualityRule], Column]
) -> list[Column]:
    return [part for rule in policy.rules for part in (lit(rule.name), value(rule))]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting keeps this O(n log n) on long texts."""
    start_words = F.slice(words, 1, greatest(size(words) - (WINDOW_WORDS - 1), lit(0)))
    ngram_hashes = transform(
        start_words,
        lambda _, i: xxhash64(*(words[i + offset] for offset in range(WINDOW_WORDS))),
    )

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def has_duplicate(entry: Column, i: Column) -> Column:
            prev_hash = get(sorted_ngrams, i - 1)["hash"]
            next_hash = get(sorted_ngrams, i + 1)["hash"]
            return entry["hash"].eqNullSafe(prev_hash) | entry["hash"].eqNullSafe(
                next_hash
            )

        return sort_array(F.filter(sorted_ngrams, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        width = lit(WINDOW_WORDS)
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), width)
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        indexed_ngrams = transform(
            hashes,
            lambda ngram_hash, i: struct(ngram_hash.alias("hash"), i.alias("start")),
        )
        has_repeats = size(array_distinct(hashes)) < size(hashes)
        covered_count = let(
            let(sort_array(indexed_ngrams), find_repeated_starts), count_covered_words
        )
        return when(has_repeats, covered_count).otherwise(0)

    return let(ngram_hashes, count_from_hashes)
