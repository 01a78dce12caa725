"""Predefined queries that each apply one operator to the full corpus in a data directory.

The directory contains `documents.parquet` (doc_id, text, lang, source) and `labels.parquet`
(doc_id, toxic).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    lit,
    octet_length,
    size,
    sort_array,
)

from tillflow.cluster.sizes import repartition_if_small
from tillflow.llm.jaccard import JaccardJoin
from tillflow.llm.license_templates import BASE_PHRASES, DEFAULT_TEMPLATES
from tillflow.llm.licenses import scan_licenses
from tillflow.llm.packing import pack_sequences
from tillflow.llm.pieces import PieceCodec
from tillflow.llm.quality import evaluate_quality
from tillflow.llm.sharding import Topology, assign_shards
from tillflow.llm.text import null_to_empty
from tillflow.llm.token_counts import count_tokens
from tillflow.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel, score_toxicity
from tillflow.llm.vocabularies import resolve_vocabulary_path
from tillflow.sources.inputs import get_input_path

TOKEN_COUNT_VOCABULARY_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table, repartitioning it across cores if it is a single small file."""
    df = spark.read.parquet(get_input_path(data_dir, name))
    return repartition_if_small(df) if len(df.inputFiles()) == 1 else df


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set used to measure accuracy."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return spark.read.parquet(get_input_path(data_dir, "labels")).filter(~is_held_out())


def compute_training_lengths(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's training length as `n_tokens`, including one end-of-document token."""
    vocabulary_path = resolve_vocabulary_path(
        TOKEN_COUNT_VOCABULARY_FILE, tokenizer_dir
    )
    return count_tokens(documents, vocabulary_path).selectExpr(
        "doc_id", "n_tokens + 1 AS n_tokens"
    )


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 8
) -> DataFrame:
    """Return each document's shard and slot, plus its shard if one more shard were added."""
    topology = Topology.even(num_shards)
    text = null_to_empty("text")
    manifest = read_table(spark, data_dir).select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    grown_shard = topology.grown().shard_of("doc_id")
    return assign_shards(manifest, topology).withColumn("grown_shard", grown_shard)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and group thresholds."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_quality(read_table(spark, data_dir))
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", failed_rules
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained without holdout labels."""
    documents = read_table(spark, data_dir)
    model = ToxicityModel.fit(documents, read_training_labels(spark, data_dir))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    codec = PieceCodec(
        spark, resolve_vocabulary_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    return codec.round_trip(read_table(spark, data_dir)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        (col("decoded") == null_to_empty("text")).alias("round_trip"),
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 512 to 8,192 tokens and return each piece's placement."""
    return pack_sequences(
        compute_training_lengths(read_table(spark, data_dir), tokenizer_dir)
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and, separately, its base phrase match positions."""
    base_template_ids = [DEFAULT_TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    base_matches = F.filter(
        "matches", lambda match: match["template"].isin(base_template_ids)
    )
    scanned = scan_licenses(read_table(spark, data_dir)).withColumn(
        "base", base_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by at least 90% Jaccard similarity on three-word shingles."""
    return JaccardJoin(width=3, threshold=0.9).groups(read_table(spark, data_dir))


SIMILARITY_GROUPS_SQL = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    placed AS (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
               generate_subscripts(words, 1) AS place
        FROM worded),
    shingles AS (
        SELECT DISTINCT doc_id,
               concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
        FROM placed
        WINDOW text AS (PARTITION BY doc_id ORDER BY place)
        QUALIFY place <= greatest(n_words - 2, 1)),
    sizes AS (
        SELECT doc_id, count(shingle) AS n
        FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    shared AS (
        SELECT a.doc_id, b.doc_id AS other, count(*) AS n
        FROM shingles a JOIN shingles b USING (shingle)
        WHERE a.doc_id != b.doc_id GROUP BY ALL),
    links AS (
        SELECT s.doc_id, other, s.n = a.n AND s.n = b.n AS is_copy
        FROM shared s JOIN sizes a ON a.doc_id = s.doc_id JOIN sizes b ON b.doc_id = other
        WHERE 100 * s.n >= 90 * (a.n + b.n - s.n)),
    reach AS (
        SELECT doc_id, doc_id AS reached FROM sizes
        UNION
        SELECT reach.doc_id, other FROM reach JOIN links ON links.doc_id = reached),
    components AS (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id)
    SELECT doc_id, n AS n_shingles, component_id, count(other) AS n_links,
           least(doc_id, min(other) FILTER (is_copy)) AS representative_id
    FROM sizes JOIN components USING (doc_id) LEFT JOIN links USING (doc_id)
    GROUP BY doc_id, n, component_id
"""


def token_totals(
    spark: SparkSession,
    data_dir: str,
    max_tokens: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds a `max_tokens` context."""
    vocabulary_path = resolve_vocabulary_path(
        TOKEN_COUNT_VOCABULARY_FILE, tokenizer_dir
    )
    return count_tokens(read_table(spark, data_dir), vocabulary_path).select(
        "doc_id",
        octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > max_tokens).alias("over_limit"),
    )
