"""Tests for text deobfuscation and toxicity scoring. The obfuscated insults are synthetic."""

import pytest
from pyspark.sql.functions import lit, when

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    collect_sorted_by_id,
    generate_text,
)
from tests.support import collect_tuples
from tillflow.llm.deobfuscation import deobfuscate
from tillflow.llm.queries import is_held_out, toxicity_scores
from tillflow.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
)

INSULTS = ["stupid idiot", "worthless loser", "idiot loser", "stupid worthless"]
TEXTS = [
    f"{generate_text(n, 40)} a {INSULTS[n % 4] if n < 80 else 'good fellow'}."
    for n in range(300)
]
OBFUSCATION_CASES = {
    "a 5tup1d 1d10t!": "a stupid idiot!",
    "worthle$$ l0$er": "worthless loser",
    "1oser id!ot": "loser idiot",
    "a s t u p i d i.d.i.o.t": "a stupid idiot",
    "stuuuupid looooserrrr": "stupid loser",
    "stu-pid id\N{ZERO WIDTH SPACE}iot": "stupid idiot",
    "l_0_s_3_r 1d1000t": "loser idiot",
}


def labels(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    label_values = [int(n < 80) if n % 10 else None for n in range(len(TEXTS))]
    return ToxicityModel.fit(
        create_documents(spark, [*TEXTS, *EDGE_CASE_TEXTS]),
        labels(spark, [*label_values, 0, 0]),
    )


def test_deobfuscates_leetspeak_spacing_and_repeated_letters(spark, model):
    restored_df = deobfuscate(
        create_documents(spark, OBFUSCATION_CASES), model.characters
    )
    assert collect_sorted_by_id(restored_df, "restored") == list(
        OBFUSCATION_CASES.values()
    )


def test_language_model_collapses_repeated_letters_to_correct_length(model):
    assert (
        model.characters.restore("gooooood looooser felllllow") == "good loser fellow"
    )


def test_plain_text_is_unchanged(model):
    for text in [
        TEXTS[0],
        "Pay $5, or 3.14 in 2024!! A good fellow | the rest",
        "手机 🎁",
        "",
    ]:
        assert model.characters.restore(text) == text


def test_obfuscated_and_plain_insults_have_equal_scores(spark, model):
    texts = [
        f"{generate_text(900, 40)} {insult}"
        for pair in OBFUSCATION_CASES.items()
        for insult in pair
    ]
    scores = collect_sorted_by_id(
        score_toxicity(create_documents(spark, texts), model), "score"
    )
    assert scores[0::2] == scores[1::2] and min(scores) >= TOXICITY_THRESHOLD


def test_detects_insult_at_end_of_long_text(model):
    filler = generate_text(901, 200_000)
    clean_score, toxic_score, repeated_char_score = model.scores(
        [filler, f"{filler} 1d10t stupid loser", "a" * 20_000]
    )
    assert max(clean_score, repeated_char_score) < TOXICITY_THRESHOLD <= toxic_score


def test_handles_edge_case_texts_duplicates_column_conflicts_and_empty_input(
    spark, model
):
    edge_cases_df = create_documents(spark, [*EDGE_CASE_TEXTS, TEXTS[0]]).withColumns(
        {"score": lit("x"), "_score": lit(9)}
    )
    scores = collect_sorted_by_id(score_toxicity(edge_cases_df, model), "score")
    assert scores[0] == scores[1] and all(
        0 <= score < TOXICITY_THRESHOLD for score in scores[:-1]
    )
    duplicated_df = edge_cases_df.union(edge_cases_df)
    assert collect_tuples(drop_toxic(duplicated_df, model)) == collect_tuples(
        duplicated_df.where(f"doc_id < {len(EDGE_CASE_TEXTS)}")
    )
    assert drop_toxic(edge_cases_df.limit(0), model).collect() == []


def test_scores_are_zero_without_toxic_training_examples(spark):
    for texts, label_values in ([], []), (TEXTS[:3], [0, None, 0]):
        fitted_model = ToxicityModel.fit(
            create_documents(spark, texts), labels(spark, label_values)
        )
        assert list(fitted_model.scores(["1d10t", None])) == [0, 0]


def test_fits_with_only_toxic_labels_and_null_text(spark):
    fitted_model = ToxicityModel.fit(
        create_documents(spark, [None, "idiot"]), labels(spark, [1, 1])
    )
    assert fitted_model.scores(["anything"])[0] > TOXICITY_THRESHOLD


def test_max_examples_applies_to_duplicate_doc_ids(spark):
    same_id_df = create_documents(spark, TEXTS[:80]).withColumn("doc_id", lit(0))
    capped_model, full_model = (
        ToxicityModel.fit(same_id_df, labels(spark, [1]), max_examples=limit)
        for limit in (2, 80)
    )
    # When all training examples are toxic, the bias grows with the sample size.
    assert 0 < capped_model.bias < full_model.bias - 1


def test_held_out_accuracy_on_sample_data(spark, data_root):
    scored_df = toxicity_scores(spark, str(data_root / "sf0.1")).where("held_out")
    labels_df = spark.read.parquet(str(data_root / "sf0.1/labels.parquet"))
    evaluation_pdf = scored_df.join(labels_df, "doc_id").toPandas()
    assert evaluation_pdf.predicted[evaluation_pdf.toxic == 1].mean() > 0.9
    assert evaluation_pdf.predicted[evaluation_pdf.toxic == 0].mean() < 0.01


def test_scores_are_independent_of_held_out_labels_language_and_source(spark, tmp_path):
    original_df = labels(spark, [int(n < 80) for n in range(len(TEXTS))])
    flipped_df = original_df.withColumn(
        "toxic", when(is_held_out(), 1 - original_df.toxic).otherwise(original_df.toxic)
    )
    for name, labels_df in {"true": original_df, "flipped": flipped_df}.items():
        create_documents(spark, TEXTS, name, name).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        labels_df.write.parquet(f"{tmp_path}/{name}/labels.parquet")
    original_scores, flipped_scores = (
        collect_tuples(toxicity_scores(spark, f"{tmp_path}/{name}"))
        for name in ("true", "flipped")
    )
    assert original_scores == flipped_scores
