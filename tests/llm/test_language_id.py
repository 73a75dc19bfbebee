from dataclasses import astuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from nextread.llm import queries
from nextread.llm.byte_network import ByteNetwork
from nextread.llm.language_id import (
    LanguageSettings,
    fit_language_model,
    identify_languages,
    filter_by_language_confidence,
)
from tests.llm.corpus import documents, sorted_rows, make_edge_case_documents


@pytest.fixture(scope="module")
def model(spark, sample_folder):
    return queries.fit_on_training_split(queries.read_table(spark, sample_folder))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = [rng.normal(0, 0.3, shape) for shape in ((256, 8), (24, 6), (6, 3), 3)]
    network = ByteNetwork(*weights)
    windows = rng.integers(0, 5, (4, 12), np.uint8)
    labels = np.array([0, 1, 2, 1])

    def compute_loss():
        return -np.log(network.probabilities(windows)[range(4), labels]).mean()

    for weight, gradient in zip(weights, network.gradients(windows, labels)):
        step = rng.normal(0, 1e-7, weight.shape)
        loss_before = compute_loss()
        weight += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_identifies_language_of_held_out_documents(
    spark, sample_folder, sample_documents
):
    lang_by_id = {row["doc_id"]: row["lang"] for row in sample_documents}
    rows = queries.language_predictions(spark, sample_folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(lang_by_id)
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == lang_by_id[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.97
    )


def test_model_is_independent_of_ids_and_partitioning(spark, sample_folder):
    df = queries.read_table(spark, sample_folder)
    fast_settings = LanguageSettings(max_windows=400, steps=20)
    baseline = fit_language_model(df, fast_settings)
    retrained = fit_language_model(
        df.repartition(5).withColumn("doc_id", lit(0)).drop("source"), fast_settings
    )
    assert all(
        map(np.array_equal, astuple(baseline.network), astuple(retrained.network))
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_folder, model):
    masked_lang = when(queries.is_held_out(), "xx").otherwise(col("lang"))
    retrained = queries.fit_on_training_split(
        queries.read_table(spark, sample_folder).withColumn("lang", masked_lang)
    )
    assert retrained.languages == model.languages and np.array_equal(
        retrained.network.filters, model.network.filters
    )


def test_prediction_uses_full_text(model, sample_documents):
    def concat_texts(lang):
        return " ".join(row["text"] for row in sample_documents if row["lang"] == lang)

    [prediction] = model.predict(
        pa.array([concat_texts("en")[:40_000] + concat_texts("fr")[:80_000]])
    ).tolist()
    assert (
        prediction["lang_pred"] == "fr"
        and 0.55 < prediction["score"] < 0.8
        and prediction["certainty"] > 0.95
    )


def test_windows_do_not_cross_document_boundaries(model):
    scores = [
        model.predict(pa.array(["re", next_text]))[0]["score"].as_py()
        for next_text in ("ß", "ñ", "th")
    ]
    assert scores == pytest.approx(
        [model.predict(pa.array(["re"]))[0]["score"].as_py()] * 3
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    df, rows = make_edge_case_documents(spark)
    result_df = identify_languages(df, model).select(
        "doc_id", col("lang_pred") == "und", col("score") == 0
    )
    expected = [
        (doc_id, *[not any(map(str.isalpha, text))] * 2) for doc_id, text in rows
    ]
    assert sorted_rows(result_df) == sorted_rows(expected)
    assert sorted_rows(filter_by_language_confidence(df, model, 0)) == sorted_rows(
        df.where(col("text").rlike(r"\p{L}"))
    )


def test_trains_on_single_language(spark):
    df = documents(spark, ["just one", "42", None], lang=["en", "de", "fr"])
    result_df = identify_languages(
        df, fit_language_model(df, LanguageSettings(steps=5))
    )
    assert sorted_rows(result_df) == [(0, "en", 1.0), (1, "und", 0.0), (2, "und", 0.0)]


@pytest.mark.parametrize("texts", [[], ["no labels here"]])
def test_unlabeled_corpus_is_undetermined_and_not_filtered(spark, texts):
    df = documents(spark, texts)
    assert sorted_rows(identify_languages(df, fit_language_model(df))) == [
        (0, "und", 0.0)
    ] * len(texts)
    assert filter_by_language_confidence(df, fit_language_model(df)).count() == len(
        texts
    )
