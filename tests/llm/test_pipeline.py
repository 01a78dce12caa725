"""Test each corpus pipeline stage. The toxic, low-quality and duplicate texts are synthetic."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

import corpus_pipeline
from tests.llm.corpus import DOCUMENT_SCHEMA, collect_sorted_by_id, generate_text
from tillflow.cluster.folders import Folder
from tillflow.cluster.scratch import get_shared_folder
from tillflow.llm.queries import read_table, compute_training_lengths

CLEAN_TEXTS = {n: generate_text(n, 150) for n in range(200)} | {
    200: generate_text(200, 60_000)
}
TOXIC_TEXTS = {n: f"{generate_text(n, 100)} stupid idiot" for n in range(300, 340)}
OBFUSCATED_TEXTS = {400: f"{generate_text(400, 100)} s t u p i d, 1d10t"}
LOW_QUALITY_TEXTS = {
    500: None,
    501: "",
    502: "again and " * 80,
    503: generate_text(503, 90).replace(" ", " | "),
}
DUPLICATE_TEXTS = {
    600: CLEAN_TEXTS[0],
    601: f"{CLEAN_TEXTS[1]} one more",
    602: CLEAN_TEXTS[2].title(),
}


def write_corpus(spark, sf_dir, rows, labels):
    colliding_cols = dict.fromkeys(
        ["score", "kept", "component_id", "n_tokens"], lit("mine")
    )
    corpus = spark.createDataFrame(
        [(*row, None, None) for row in rows], DOCUMENT_SCHEMA
    )
    corpus.withColumns(colliding_cols).write.parquet(f"{sf_dir}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels_df.write.parquet(f"{sf_dir}/labels.parquet")
    return str(sf_dir)


def test_stages_drop_expected_documents_and_pack_the_rest(spark, tmp_path):
    rows = [
        *(
            CLEAN_TEXTS
            | TOXIC_TEXTS
            | OBFUSCATED_TEXTS
            | LOW_QUALITY_TEXTS
            | DUPLICATE_TEXTS
        ).items(),
        (3, CLEAN_TEXTS[3]),
    ]
    sf_dir = write_corpus(
        spark,
        tmp_path,
        rows,
        [(doc_id, int(doc_id in TOXIC_TEXTS)) for doc_id in CLEAN_TEXTS | TOXIC_TEXTS],
    )
    docs = read_table(spark, sf_dir)
    remaining_ids = {doc_id for doc_id, _ in rows}
    for (name, stage), removed in zip(
        corpus_pipeline.STAGES,
        [TOXIC_TEXTS | OBFUSCATED_TEXTS, LOW_QUALITY_TEXTS, DUPLICATE_TEXTS],
    ):
        stage(spark, docs, sf_dir).write.parquet(f"{sf_dir}/{name}")
        filtered_df = spark.read.parquet(f"{sf_dir}/{name}")
        remaining_ids = remaining_ids - removed.keys()
        assert (
            filtered_df.dtypes == docs.dtypes and filtered_df.exceptAll(docs).isEmpty()
        )
        assert set(collect_sorted_by_id(filtered_df, "doc_id")) == remaining_ids
        docs = filtered_df
    assert collect_sorted_by_id(docs, "doc_id") == list(CLEAN_TEXTS)
    packed_lengths_df = (
        corpus_pipeline.run(spark, sf_dir).groupBy("doc_id").agg(F.sum("length"))
    )
    assert collect_sorted_by_id(packed_lengths_df) == collect_sorted_by_id(
        compute_training_lengths(docs)
    )


def test_shared_folder_retains_only_previous_stage_output(spark, tmp_path, monkeypatch):
    shared_folder = Folder(spark, get_shared_folder(spark))
    table_counts = []
    existing_tables = set(shared_folder.names())

    def drop_first_document(spark, docs, sf_dir):
        table_counts.append(len(set(shared_folder.names()) - existing_tables))
        return docs.filter(col("doc_id") >= len(table_counts))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("without_first", drop_first_document)] * 4
    )
    result_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, enumerate("abcdef"), [])
    )
    assert collect_sorted_by_id(result_df, "text") == ["e", "f"]
    assert (
        table_counts == [0, 1, 1, 1]
        and len(set(shared_folder.names()) - existing_tables) == 1
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
