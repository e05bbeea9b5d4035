import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cupel.llm import gru
from cupel.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from cupel.llm.queries import read_table
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    create_documents_df,
    read_input_rows,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan, collect_rows


@pytest.fixture(scope="module")
def docs(spark, small_data_dir):
    return read_table(spark, small_data_dir, "documents")


@pytest.fixture(scope="module")
def model(docs):
    return fit_language_model(docs)


def test_backpropagation_matches_numerical_gradients():
    rng = np.random.default_rng(0)
    network = gru.ByteGRU(*(3 * w.astype(float) for w in gru.init_network(3, 2, rng)))
    sequences = rng.integers(0, 3, (5, 4))
    labels = np.array([0, 1, 1, 0])

    def compute_loss():
        return -np.log(
            gru.probabilities(network, sequences)[:, labels, np.arange(4)]
        ).mean()

    for weights, gradient in zip(
        network, gru.compute_gradients(network, sequences, labels)
    ):
        perturbation = rng.normal(0, 1e-7, weights.shape)
        loss_before = compute_loss()
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_predicts_language_of_held_out_documents(docs, model, small_data_dir):
    true_labels = dict(read_input_rows(small_data_dir, "documents", "doc_id", "lang"))

    predictions_df = identify_languages(docs, model)

    rows = collect_rows(predictions_df)
    assert all(
        is_held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, is_held_out, _, _ in rows
    )
    assert (
        np.mean(
            [
                lang == true_labels[doc_id]
                for doc_id, is_held_out, lang, _ in rows
                if is_held_out
            ]
        )
        >= 0.95
    )
    assert filter_by_language(docs, model).count() >= 0.98 * len(true_labels)
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_training_ignores_held_out_labels_and_row_order(docs):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    mislabeled_df = docs.withColumn(
        "lang", F.when(is_held_out, "xx").otherwise(F.col("lang"))
    ).repartition(5)

    baseline_model, mislabeled_model = (
        fit_language_model(df, steps=3) for df in (docs, mislabeled_df)
    )

    assert (
        baseline_model.languages
        == mislabeled_model.languages
        == ("de", "en", "es", "fr")
    )
    assert all(map(np.array_equal, baseline_model.network, mislabeled_model.network))


def test_prediction_uses_full_text(spark, model, small_data_dir):
    rows = read_input_rows(small_data_dir, "documents", "lang", "text")
    text_by_lang = {
        lang: " ".join(text for doc_lang, text in rows if doc_lang == lang)
        for lang in ("en", "de")
    }

    predictions_df = identify_languages(
        create_documents_df(
            spark, [(1, text_by_lang["en"][:9000] + text_by_lang["de"][:27000])]
        ),
        model,
    )

    [(_, _, lang, score)] = collect_rows(predictions_df)
    assert lang == "de" and 0.6 < score < 0.8


def test_filters_out_scripts_unseen_in_training(spark, model, small_data_dir):
    (_, known_script_text), *_ = sorted(
        read_input_rows(small_data_dir, "documents", "n_chars", "text"), reverse=True
    )
    unseen_script_texts = [
        "Сегодня хорошая погода. ",
        "今天天气很好。",
        "Ο καιρός είναι καλός. ",
        "आज मौसम अच्छा है ",
    ]
    docs_df = create_documents_df(
        spark,
        enumerate(
            [
                f"{known_script_text} 🙂 “да”",
                *(20 * text for text in unseen_script_texts),
            ]
        ),
    )

    assert_rows_equal(filter_by_language(docs_df, model).select("doc_id"), [(0,)])
    assert {row[2] for row in collect_rows(identify_languages(docs_df, model))} <= set(
        model.languages
    )


def test_returns_prediction_for_every_edge_case_row(spark, model):
    rows = make_edge_case_rows()
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    rows_with_letters = [row for row in rows if any(map(str.isalpha, row[1] or ""))]

    predictions_df = identify_languages(docs_df, model)

    actual_df = predictions_df.select(
        "doc_id", F.col("lang_pred") != "und", F.col("score").between(0.2, 1)
    )
    assert_rows_equal(
        actual_df,
        [(row[0], row in rows_with_letters, row in rows_with_letters) for row in rows],
    )
    assert_rows_equal(
        filter_by_language(docs_df, model, 0),
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows_with_letters],
    )


def test_predicts_undetermined_without_training_labels(docs):
    empty_model = fit_language_model(docs.limit(0))

    assert_rows_equal(
        identify_languages(docs, empty_model).select("lang_pred", "score").distinct(),
        [("und", 0)],
    )
    assert identify_languages(docs.limit(0), empty_model).count() == 0
    assert filter_by_language(docs, empty_model).count() == docs.count()
