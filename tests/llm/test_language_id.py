import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, split, when

from tests.llm.support import EDGE_CASE_ROWS, row_multiset, random_text, table
from ultralake.llm import jobs
from ultralake.llm.language_id import (
    drop_unidentified,
    language_of,
    train_language_model,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    return spark.read.parquet(str(data_dir / "sf0.01/documents.parquet"))


@pytest.fixture(scope="module")
def model(documents):
    return train_language_model(documents.filter(~jobs.in_fold(3, 1)))


def predict(df, model):
    return df.withColumn("prediction", language_of(model)).select(
        "prediction.*", *df.columns[:3]
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, documents, tmp_path
):
    masked_label = when(jobs.in_fold(3, 1), "xx").otherwise(col("lang"))
    documents.withColumn("lang", masked_label).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    predictions_df = jobs.languages(spark, str(tmp_path))

    rows = predictions_df.filter("held_out").join(documents, "doc_id").collect()
    assert len(rows) > 250
    assert sum(
        row.lang_pred == row.lang and not row.rejected for row in rows
    ) >= 0.98 * len(rows)


def test_single_word_scores_are_calibrated(documents, model):
    word_col = explode(F.slice(split("text", " "), 20, 10)).alias("text")
    words_df = documents.filter(jobs.in_fold(3, 1)).select("doc_id", "lang", word_col)

    rows = predict(words_df, model).filter("lang_pred != 'und'").collect()

    for low, high in (0, 0.8), (0.8, 1):
        bin_rows = [row for row in rows if low < row.score <= high]
        accuracy = sum(row.lang_pred == row.lang for row in bin_rows) / len(bin_rows)
        assert accuracy == pytest.approx(
            sum(row.score for row in bin_rows) / len(bin_rows), abs=0.1
        )


def test_rejects_texts_without_letters_or_in_unknown_script(spark, documents, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! 🏃"),
        (4, "Совсем другой язык"),
        (5, documents.first().text),
    ]

    predictions = predict(table(spark, rows), model).orderBy("doc_id").collect()

    assert [tuple(row[:3]) for row in predictions[:3]] == [("und", 0, True)] * 3
    assert predictions[3].rejected and predictions[3].lang_pred in model.languages
    assert row_multiset(drop_unidentified(table(spark, rows), model), "doc_id") == {
        (5,): 1
    }


def test_training_and_prediction_handle_edge_case_rows(spark):
    df = table(
        spark,
        [(*row, "xx" if row[0] else None) for row in EDGE_CASE_ROWS],
        LABELLED_SCHEMA,
    )

    predictions = predict(df, train_language_model(df, steps=3)).collect()

    assert len(predictions) == len(EDGE_CASE_ROWS)
    assert {row.lang_pred for row in predictions} == {"xx", "und"}
    assert all(0 <= row.score <= 1 for row in predictions)


def test_duplicates_do_not_count_toward_per_language_sample_quota(spark):
    rows = [
        (doc_id, random_text(8, doc_id), "aa" if doc_id < 10 else "bb")
        for doc_id in range(60)
    ]

    baseline_model, model_with_duplicates = (
        train_language_model(
            table(spark, rows + rows[:1] * num_copies, LABELLED_SCHEMA), 40, steps=3
        )
        for num_copies in (0, 5000)
    )

    assert model_with_duplicates.languages == ["aa", "bb"]
    assert (model_with_duplicates.embeddings == baseline_model.embeddings).all()


def test_model_trained_without_labels_predicts_undetermined(spark):
    model = train_language_model(table(spark, [], LABELLED_SCHEMA))

    assert predict(table(spark, [(1, "text")]), model).first()[:3] == ("und", 0, False)
    assert predict(table(spark, []), model).collect() == []
