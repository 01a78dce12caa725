"""Toxicity scoring for deobfuscated text.

Each text is restored by `deobfuscation` and then scored by a sparse logistic regression on word and
prefix features (cues) learned from labelled examples. There is no built-in word list, so it works
in any language the labels cover, and the weights explain why a text was flagged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    col,
    concat,
    count,
    desc,
    explode,
    lit,
    ln,
    pandas_udf,
    split,
    substring,
    when,
    xxhash64,
)

from tillflow.cluster.scratch import materialize, scratch_scope
from tillflow.cluster.workers import prepare_workers
from tillflow.functions.columns import unique_column_name
from tillflow.llm.deobfuscation import CharacterModel, deobfuscate
from tillflow.llm.text import code_points

TOXICITY_THRESHOLD = 0.3

# Limits on the number of labelled training documents and on the number of features.
MAX_EXAMPLES = 30_000
MAX_FEATURES = 1_000

_PREFIX_LENGTHS = range(3, 9)
_MAX_FEATURE_LENGTH = 40
_MIN_ODDS_RATIO = 2
_TYPICAL_TEXT_LENGTH = 2_000
_L1_PENALTY = 0.5
_NUM_ITERATIONS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression toxicity classifier with a character model for deobfuscation.

    `cues` maps features to weights. Each feature starts with a space, and whole words end with one.
    """

    characters: CharacterModel
    cues: dict[str, float]
    length_weight: float
    bias: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        id_column: str = "doc_id",
        text: str = "text",
        max_examples: int = MAX_EXAMPLES,
        max_features: int = MAX_FEATURES,
    ) -> ToxicityModel:
        """Fit the character model on all documents and the classifier on those with `toxic` 0 or 1.

        Training uses the `max_examples` labels with the lowest id hashes. Null labels are ignored
        and examples are deduplicated. Even if an id maps to several texts, the weights are fitted
        on at most `max_examples` texts. If there are no toxic examples, every score is 0.
        """
        character_model = CharacterModel.fit(documents, text)
        typed_labels = labels.select(
            col(id_column).alias("id"), col("toxic").cast("int")
        )
        ordered_labels = typed_labels.where("toxic IN (0, 1)").orderBy(
            xxhash64("id"), "toxic"
        )
        sampled_labels = ordered_labels.limit(max_examples)
        texts = documents.select(col(id_column).alias("id"), col(text).alias("text"))
        restored = deobfuscate(
            texts.join(broadcast(sampled_labels), "id"), character_model
        )

        @pandas_udf("string")
        def normalize_udf(texts: pd.Series) -> pd.Series:
            return texts.map(_normalize_text)

        with scratch_scope():
            examples = restored.select(
                "toxic", normalize_udf("restored").alias("words")
            ).distinct()
            examples = materialize(examples)
            toxic_rate = examples.agg(avg("toxic")).first()[0]
            if not toxic_rate:
                return cls(character_model, {}, 0.0, -math.inf)
            features = _select_features(examples, toxic_rate, max_features)
            *weights, length_weight, bias = _fit_weights(
                examples, features, max_examples
            )
        nonzero_weights = {
            feature: weight for feature, weight in zip(features, weights) if weight
        }
        return cls(character_model, nonzero_weights, length_weight, bias)

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        automaton = _build_automaton(self.cues)
        weights = list(self.cues.values())
        logits = []
        for text in texts:
            normalized = _normalize_text(self.characters.restore(text))
            weighted_sum = sum(
                weights[i] * math.log1p(n)
                for i, n in _count_matches(automaton, normalized).items()
            )
            logits.append(
                self.bias
                + self.length_weight * _length_feature(normalized)
                + weighted_sum
            )
        return _sigmoid(np.array(logits))


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    output_column: str = "score",
) -> DataFrame:
    """Add `output_column`, the toxicity probability computed from the full text alone.

    Null text is scored as an empty string, which matches no features. Identical texts, including
    duplicate rows, get identical scores. An existing `output_column` is replaced and other columns
    are preserved. Empty input produces empty output.
    """
    prepare_workers(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("double")
    def score_udf(texts: pd.Series) -> pd.Series:
        return pd.Series(broadcast_model.value.scores(texts))

    return documents.withColumn(output_column, score_udf(text))


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that score below `threshold`, with their columns unchanged."""
    score_column = unique_column_name(documents, "score")
    scored = score_toxicity(documents, model, text, score_column)
    return scored.where(col(score_column) < threshold).drop(score_column)


def _select_features(
    examples: DataFrame, toxic_rate: float, max_features: int
) -> list[str]:
    """Select the features most associated with toxic examples, using a log-likelihood ratio test.

    A prefix that occurs only within one longer feature is dropped, since it would also match words
    not seen in training.
    """
    word = explode(array_distinct(split("words", " "))).alias("word")
    padded = concat(lit(" "), "word", lit(" "))
    prefixes = [
        substring(padded, 1, 1 + length)
        for length in (*_PREFIX_LENGTHS, _MAX_FEATURE_LENGTH)
    ]
    toxic_count = col("toxic")
    total_count = col("seen")

    def compute_llr_term(observed: Column, rate: float) -> Column:
        return when(
            observed > 0, observed * ln(observed / (total_count * rate))
        ).otherwise(0.0)

    llr = compute_llr_term(toxic_count, toxic_rate) + compute_llr_term(
        total_count - toxic_count, 1 - toxic_rate
    )
    top_features = (
        examples.select("toxic", word)
        .where("word != ''")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), count("*").alias("seen"))
        .withColumn("cue", explode(array_distinct(array(*prefixes))))
        .groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen"))
        .where(
            toxic_count * (1 - toxic_rate)
            > _MIN_ODDS_RATIO * (total_count - toxic_count) * toxic_rate
        )
        .orderBy(llr.desc(), desc("cue"))
        .limit(max_features)
        .collect()
    )
    redundant = {
        (row.cue[:end], row.toxic)
        for row in top_features
        for end in range(len(row.cue))
    }
    return [row.cue for row in top_features if (row.cue, row.toxic) not in redundant]


def _fit_weights(
    examples: DataFrame, features: Sequence[str], max_examples: int
) -> list[float]:
    """Fit a logistic regression by coordinate descent.

    Returns one weight per feature, followed by the length weight and the bias. Feature weights are
    L1-regularized and non-negative, so words that merely co-occur with insults get zero weight and
    benign words cannot offset a toxic feature.
    """

    @pandas_udf("cue array<short>, n array<int>, length double")
    def featurize_udf(texts: pd.Series) -> pd.DataFrame:
        automaton = _build_automaton(features)
        extracted = [
            (_count_matches(automaton, text), _length_feature(text)) for text in texts
        ]
        rows = [
            (list(matches), list(matches.values()), length)
            for matches, length in extracted
        ]
        return pd.DataFrame(rows, columns=["cue", "n", "length"])

    featurized = examples.select(
        "toxic", xxhash64("words").alias("order"), featurize_udf("words")
    )
    featurized = featurized.toDF("toxic", "order", "of").select(
        "toxic", "order", "of.*"
    )
    table = featurized.orderBy("order", "toxic").limit(max_examples).toArrow()
    feature_ids = table["cue"].combine_chunks()
    counts = table["n"].combine_chunks()
    feature_order = np.argsort(feature_ids.flatten(), kind="stable")
    ends = np.cumsum(np.bincount(feature_ids.flatten(), minlength=len(features)))
    row_indices = np.split(
        feature_ids.value_parent_indices().to_numpy()[feature_order], ends
    )[:-1]
    values = np.split(np.log1p(counts.flatten().to_numpy()[feature_order]), ends)[:-1]

    labels = table["toxic"].to_numpy()
    all_rows = np.arange(table.num_rows)
    row_indices += [all_rows, all_rows]
    values += [table["length"].to_numpy(), np.ones(table.num_rows)]
    weights = np.zeros(len(values))
    logits = np.zeros(table.num_rows)
    for _ in range(_NUM_ITERATIONS):
        for i in range(-2, len(features)):
            rows, value = row_indices[i], values[i]
            probs = _sigmoid(logits[rows])
            gradient = ((probs - labels[rows]) * value).sum()
            gradient += _L1_PENALTY * (1 if i >= 0 else weights[i] if i == -2 else 0)
            step = np.clip(
                -gradient / ((probs * (1 - probs) * value**2).sum() + _L1_PENALTY),
                -1,
                1,
            )
            step = max(step, -weights[i]) if i >= 0 else step
            weights[i] += step
            logits[rows] += step * value
    return weights.tolist()


def _normalize_text(text: str) -> str:
    """Lowercase the text, pad it with spaces and replace each non-letter with a space."""
    codes = code_points(f" {text.lower()} ")
    letters = np.where(_letter_mask().take(codes, mode="clip"), codes, ord(" "))
    return letters.tobytes().decode("utf-32-le")


@cache
def _letter_mask() -> np.ndarray:
    return np.array([chr(code).isalpha() for code in range(1 << 16)])


def _length_feature(text: str) -> float:
    """Compute a length feature that offsets incidental matches in long texts. It is bounded, so
    padding cannot hide an insult.
    """
    return len(text) / (len(text) + _TYPICAL_TEXT_LENGTH)


def _build_automaton(features: Sequence[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for index, feature in enumerate(features):
        automaton.add_word(feature, index)
    automaton.make_automaton()
    return automaton


def _count_matches(automaton: ahocorasick.Automaton, text: str) -> Counter[int]:
    return Counter(
        index for _, index in (automaton.iter(text) if len(automaton) else ())
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
