"""Tests for toxicity scoring. The abusive text in these tests is synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cupel.llm.boosting import fit_isotonic, fit_trees
from cupel.llm.queries import toxicity_scores
from cupel.llm.toxic_features import LearnedLexicon, features
from cupel.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    create_documents_df,
    read_input_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, get_physical_plan, collect_rows

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"
TOXIC_TEXTS = (
    "you 1d10t",
    "what a m*ron",
    "zorblat",
    "zorblaten",
    "STOP THAT RIGHT NOW!!!",
)


def is_held_out(doc_id):
    return zlib.crc32(b"%d" % doc_id) % 5 == 0


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["so you", "IDIOT!! a b", "c you big 1d10t", "", "sooo f o o l zorblat"]
    lexicon = LearnedLexicon(proven=[b"zorblat"])

    batch_features = features(pa.array(texts), lexicon)

    assert batch_features["hits"].tolist() == [0, 1, 1, 0, 1]
    assert batch_features["second_person_closeness"].tolist() == [0, 0, 0.5, 0, 0]
    nonzero_index_by_feature = {
        "emphasis": 1,
        "shouting": 1,
        "disguised_letter": 2,
        "stretched_letter": 4,
        "spaced_letter": 4,
    }
    for name, expected_index in nonzero_index_by_feature.items():
        assert np.flatnonzero(batch_features[f"{name}_rate"]).tolist() == [
            expected_index
        ]
    for i, text in enumerate(texts):
        single_features = features(pa.array([text]), lexicon)
        assert [values[0] for values in single_features.values()] == [
            v[i] for v in batch_features.values()
        ]


def test_lexicon_features_use_leave_one_out_counts():
    lexicon = LearnedLexicon([b"twice", b"disputed"], toxic=[2, 2], clean=[0, 1])
    texts = pa.array(["twice", "disputed"])

    assert features(texts, lexicon)["suspects"].tolist() == [1, 0]
    assert features(texts, lexicon, np.array([True, False]))["suspects"].tolist() == [
        0,
        1,
    ]


def test_trees_learn_two_feature_interaction():
    samples = np.random.default_rng(0).random((3000, 4))
    labels = ((samples[:, 1] > 0.3) ^ (samples[:, 3] > 0.7)).astype(float)

    trees = fit_trees(samples[:2000], labels[:2000])

    assert np.mean((trees.margins(samples[2000:]) > 0) == labels[2000:]) > 0.96


def test_isotonic_calibration_pools_adjacent_violators():
    curve = fit_isotonic(
        np.array([1.0, 2, 3, 4, 5, 5, 6]), np.array([0.0, 1, 0, 0, 1, 0, 1])
    )

    assert curve.probabilities(np.array([0, 3, 5, 9])) == pytest.approx(
        [0, 1 / 3, 1 / 2, 1]
    )


def test_learns_known_obfuscated_and_novel_abuse_without_label_leakage(spark):
    rng = random.Random(0)
    true_labels = {doc_id: doc_id % 3 == 0 for doc_id in range(900)}
    rows = [
        (
            n,
            f"{generate_text(n, 20)} {rng.choice(TOXIC_TEXTS) * is_toxic} {generate_text(-n, 9)}",
        )
        for n, is_toxic in true_labels.items()
    ]
    # To detect leakage, invert the held-out labels and add a marker word that correlates with them.
    labels = [
        (n, int(is_toxic != is_held_out(n))) for n, is_toxic in true_labels.items()
    ]
    rows = [
        (n, text + " quux" * (is_held_out(n) and not true_labels[n]))
        for n, text in rows
    ]
    labels += [(1000, 0), (1001, None), (1007, 0), (1007, 0), (None, 1), (5000, 1)]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows + make_edge_case_rows())
    )

    model = fit_toxicity_model(docs, create_df(spark, LABEL_SCHEMA, labels))
    scored_df = score_toxicity(docs, model)

    scored_rows = collect_rows(scored_df)
    assert b"zorblat" in model.learned.proven and b"quux" not in model.learned.words
    assert (
        np.mean(
            [
                predicted == true_labels[n]
                for n, held_out, _, predicted in scored_rows
                if held_out and n in true_labels
            ]
        )
        > 0.97
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted in scored_rows
    )
    expected = [
        (n, n is None or is_held_out(n)) for n, _ in rows + make_edge_case_rows()
    ]
    assert_rows_equal(scored_df.select("doc_id", "held_out"), expected)
    assert "Exchange" not in get_physical_plan(scored_df)


def test_held_out_precision_recall_and_brier_score(spark, small_data_dir):
    data_dir = small_data_dir.replace("sf0.001", "sf0.1")
    true_labels = dict(read_input_rows(data_dir, "labels", "doc_id", "toxic"))

    scored_rows = collect_rows(toxicity_scores(spark, data_dir).where("held_out"))

    labels, scores = np.array(
        [(true_labels[n], score) for n, _, score, _ in scored_rows if n in true_labels]
    ).T
    assert (
        labels[scores >= 0.5].mean() > 0.9 and (scores[labels == 1] >= 0.5).mean() > 0.9
    )
    assert np.mean((scores - labels) ** 2) < 0.02


def test_predicts_no_toxicity_without_positive_labels_or_input_rows(spark):
    docs = create_documents_df(spark, [(1, "idiot"), (2, "idiot")])

    for labels in ([], [(1, 0), (2, 0)]):
        model = fit_toxicity_model(docs, create_df(spark, LABEL_SCHEMA, labels))

        assert_rows_equal(
            score_toxicity(docs, model).select("score", "predicted"), [(0, 0)] * 2
        )
    assert score_toxicity(create_documents_df(spark, []), model).count() == 0
