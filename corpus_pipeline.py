"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Its result is written as Parquet to the
cluster's shared folder and read back, so losing an executor only recomputes part of one stage. Each
intermediate result is deleted once the next is written, so copies of the corpus don't accumulate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.cluster.scratch import materialize_with_cleanup
from tillflow.llm.jaccard import JaccardJoin
from tillflow.llm.packing import pack_sequences
from tillflow.llm.quality import filter_by_quality
from tillflow.llm.queries import (
    read_table,
    read_training_labels,
    compute_training_lengths,
)
from tillflow.llm.toxicity import ToxicityModel, drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic after deobfuscation."""
    return drop_toxic(
        docs, ToxicityModel.fit(docs, read_training_labels(spark, sf_dir))
    )


def without_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the thresholds for their language and source."""
    return filter_by_quality(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (5-word shingles, Jaccard >= 0.8)."""
    return JaccardJoin(width=5, threshold=0.8).keep_one_per_group(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens of the remaining documents into training sequences."""
    return pack_sequences(compute_training_lengths(docs))


STAGES = [
    ("toxicity", without_toxic),
    ("quality_rules", without_junk),
    ("ngram_jaccard_join", without_near_copies),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`."""

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_table(spark, sf_dir)
        _, stage = STAGES[num_stages - 1]
        return materialize_with_cleanup(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
