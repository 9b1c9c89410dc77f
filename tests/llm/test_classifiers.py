"""Test the accuracy of the language and toxicity models on held-out texts."""

from zlib import crc32

import pytest
from pyspark.sql.functions import expr

from pricewright.llm import queries
from pricewright.llm.language_id import train_language_model
from pricewright.llm.samples import sample_per_label
from pricewright.llm.toxicity import drop_toxic, train_toxicity_model
from pricewright.operators.frames import create_local_dataframe
from pricewright.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_toxic_text,
    generate_text,
)

# Synthetic languages; "bb" is written in two scripts.
SYLLABLES = [
    ("aa", ("ka", "lo", "mi", "ne", "tu")),
    ("bb", ("sch", "ung", "ber", "keit", "öf")),
    ("bb", ("ша", "ни", "ко", "вер", "ты")),
]


def evaluate_column(spark, texts, column):
    return [row[0] for row in make_documents_df(spark, texts).select(column).collect()]


def test_samples_are_bounded_and_independent_of_partitioning(spark):
    docs_df = make_documents_df(
        spark, [*(f"text {n}" for n in range(300)), *["copy"] * 20]
    )
    labels_df = docs_df.selectExpr(
        "doc_id", "CASE WHEN doc_id > 5 THEN doc_id < 300 END AS label"
    )
    sample = sorted(sample_per_label(docs_df, labels_df, 30).collect())
    assert sample[0] == (False, "copy", 1.0) and 15 < len(sample) <= 31
    assert sample == sorted(
        sample_per_label(docs_df.repartition(5), labels_df, 30).collect()
    )


def test_identifies_languages_with_multiple_scripts_and_noisy_labels(spark):
    rows = [
        (n, generate_text(n, 60, SYLLABLES[n % 3][1]), SYLLABLES[n % 3][0])
        for n in range(240)
    ]
    rows += [(300 + n, generate_text(n, 60, SYLLABLES[0][1]), "bb") for n in range(12)]
    rows += [
        (400, None, "cc"),
        (401, "123", "cc"),
        (402, "kalo", None),
        (None, "kalo", "cc"),
    ]
    model = train_language_model(
        create_local_dataframe(spark, rows, "doc_id LONG, text STRING, lang STRING")
    )
    held_out = [
        generate_text(1000 + n, 60, SYLLABLES[n % 3][1]).upper() for n in range(30)
    ]
    mostly_bb_text = f"{generate_text(1, 20, SYLLABLES[0][1])} {generate_text(2, 100_000, SYLLABLES[1][1])}"
    texts = [*held_out, mostly_bb_text, "αυτό δεν το έμαθε ποτέ", None, "", "12 -- 😀"]
    *known, mixed, unknown, null, empty, symbols = evaluate_column(
        spark, texts, model.identify("text")
    )
    assert [prediction.language for prediction in known] == ["aa", "bb", "bb"] * 10
    assert all(0.8 < prediction.score <= 1 for prediction in known)
    assert mixed.nearest == "bb"
    assert (
        unknown.nearest in ("aa", "bb")
        and unknown.rejected
        and unknown.language == "und"
    )
    assert null == empty == symbols == ("und", 0.0, True, "und")


def test_language_is_undetermined_without_training_data(spark, no_documents):
    prediction_col = train_language_model(no_documents).identify("text")
    assert evaluate_column(spark, ["words"], prediction_col["language"]) == ["und"]
    assert no_documents.select(prediction_col).collect() == []


def test_language_query(spark, typical_dir):
    docs_df = read_table(spark, typical_dir, "documents")
    rows = (
        queries.document_languages(spark, typical_dir).join(docs_df, "doc_id").collect()
    )
    assert len(rows) == docs_df.count()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.95 * len(is_correct)


@pytest.fixture(scope="module")
def insult_model(spark):
    """Train a toxicity model on data with many near-duplicate toxic texts sharing a benign word."""
    texts = [
        generate_toxic_text(n, 40 + n) if n % 5 == 0 else generate_text(n, 40 + n)
        for n in range(300)
    ]
    texts += [f"{generate_toxic_text(0, 400)} teapot {n}" for n in range(60)]
    docs_df = make_documents_df(spark, [*texts, *EDGE_CASE_TEXTS])
    is_toxic = expr(
        "CASE WHEN doc_id != 1 THEN doc_id BETWEEN 300 AND 359 OR doc_id % 5 = 0 END"
    )
    return train_toxicity_model(
        docs_df, docs_df.select("doc_id", is_toxic.cast("int").alias("toxic"))
    )


def test_detects_toxic_words_regardless_of_position_and_case(spark, insult_model):
    toxic = [generate_toxic_text(n, 100) for n in range(500, 520)]
    toxic += [
        f"{generate_text(1, 100_000)} {generate_toxic_text(2, 100)}",
        "“ÜMPFWAD”, kalo!",
    ]
    clean = [generate_text(n, 100) for n in range(600, 620)] + [
        generate_text(3, 100_000),
        "teapot",
        *EDGE_CASE_TEXTS,
    ]
    scores = evaluate_column(spark, [*toxic, *clean], insult_model.score("text"))
    assert all(0.5 <= score <= 1 for score in scores[: len(toxic)])
    assert all(0 <= score < 0.5 for score in scores[len(toxic) :])


def test_drops_only_toxic_rows(spark, insult_model, no_documents):
    docs_df = make_documents_df(
        spark, [generate_toxic_text(1, 30), "kalo", "kalo", None], [1, 1, 1, None]
    )
    assert drop_toxic(docs_df, insult_model).collect() == docs_df.collect()[1:]
    assert drop_toxic(no_documents, insult_model).collect() == []


def test_predicts_non_toxic_without_training_data(spark, no_documents):
    model = train_toxicity_model(
        no_documents, no_documents.selectExpr("doc_id", "1 AS toxic")
    )
    assert (
        evaluate_column(spark, [generate_toxic_text(1, 30)], model.score("text"))[0]
        < 0.5
    )


def test_toxicity_query(spark, large_dir):
    scores_df = queries.toxicity_scores(spark, large_dir)
    rows = scores_df.join(read_table(spark, large_dir, "labels"), "doc_id").collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    clean_preds, toxic_preds = (
        [r.predicted for r in rows if r.held_out and r.toxic == y] for y in (0, 1)
    )
    assert sum(toxic_preds) >= 0.85 * len(toxic_preds) and sum(
        clean_preds
    ) <= 0.01 * len(clean_preds)
