import numpy as np
import pyarrow as pa
import pytest

from daylake.llm import ordinal, quality
from daylake.llm.ordinal import SparseRows
from daylake.llm.queries import train_and_grade
from daylake.operators.inline import inline_table
from daylake.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    as_documents,
    collect_by_id,
    make_corpus,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def test_gradients_match_finite_differences():
    point = np.array([0.3, -2.0, 1.0, 4.0, 0.0, -1.0, 0.5, 0.7])
    grades = np.array([0, 1, 2, 3, 2])
    loss, score_grad, threshold_grad = ordinal.negative_log_likelihood(
        point[:5], point[5:], grades
    )
    perturbed_losses = [
        ordinal.negative_log_likelihood(perturbed[:5], perturbed[5:], grades)[0]
        for perturbed in point + 1e-7 * np.eye(8)
    ]
    assert (np.array(perturbed_losses) - loss) / 1e-7 == pytest.approx(
        [*score_grad, *threshold_grad], abs=1e-4
    )


def test_fit_recovers_known_parameters():
    rng = np.random.default_rng(0)
    num_samples = 30_000
    columns = rng.integers(0, 3, num_samples)
    weights = np.array([-2.0, 0.0, 2.0])
    thresholds = np.array([-2, -0.5, 1, 3])
    grades = np.searchsorted(
        thresholds, weights[columns] + rng.logistic(size=num_samples)
    )
    model = ordinal.fit(
        SparseRows(np.arange(num_samples + 1), columns, np.ones(num_samples), 3),
        grades,
        5,
        1e-4,
        300,
    )
    assert model.weights[:, None] - model.thresholds == pytest.approx(
        weights[:, None] - thresholds, abs=0.1
    )


def test_grades_holdout_documents_accurately(spark, large_dir):
    docs_df = read_table(spark, large_dir, "documents")
    labels_df = read_table(spark, large_dir, "labels")
    labels_df = quality.grades_from_labels(labels_df)
    model = quality.train(docs_df, labels_df.filter("doc_id % 4 > 0"))
    holdout_df = quality.grade(docs_df, model).join(
        labels_df.filter("doc_id % 4 = 0"), "doc_id"
    )
    means_df = (
        holdout_df.selectExpr("grade", "int(kept)", "expected_grade")
        .groupBy("grade")
        .avg("kept", "expected_grade")
    )
    keep_rates, mean_predictions = zip(
        *(row[1:] for row in sorted(means_df.collect())), strict=True
    )
    assert keep_rates[0] < 0.05 and keep_rates[1] < 0.02 and keep_rates[2] > 0.98
    assert mean_predictions == pytest.approx((0, 1, 2), abs=0.25)


def test_maps_label_flags_to_grades(spark):
    labels_df = inline_table(
        spark,
        [(1, 0, 0), (2, 1, 1), (3, 1, 0), (4, 1, None), (5, None, 0)],
        LABELS_SCHEMA,
    )
    assert collect_by_id(quality.grades_from_labels(labels_df)) == {
        1: (1,),
        2: (0,),
        3: (2,),
        4: (None,),
        5: (None,),
    }
    labels_df = inline_table(
        spark, [(1, 0, 1), (2, None, 1), (3, 0, None)], LABELS_SCHEMA
    )
    assert collect_by_id(quality.grades_from_labels(labels_df)) == {
        1: (0,),
        2: (0,),
        3: (None,),
    }


def test_edge_case_documents_and_labels_yield_valid_probabilities(spark):
    labels = [
        (1, 0, 0),
        (6, 1, 0),
        (7, 1, 0),
        (7, 1, 0),
        (9, 1, 0),
        (9, 0, 1),
        (8, None, 0),
        (None, 1, 0),
        (99, 1, 1),
    ]
    predictions = collect_by_id(
        train_and_grade(
            make_corpus(spark, EDGE_CASE_ROWS),
            inline_table(spark, labels, LABELS_SCHEMA),
        )
    )
    assert (
        predictions.keys() == as_documents(EDGE_CASE_ROWS).keys()
        and predictions[1] == predictions[2] == predictions[3]
    )
    assert all(
        0 <= 2 * tail_prob <= expected_grade <= 2
        for expected_grade, tail_prob, _ in predictions.values()
    )
    assert (predictions[7][2], predictions[9][2]) == (True, False)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS[:5], []], ids=["no labels", "empty"])
def test_keeps_all_documents_without_training_examples(spark, rows):
    predictions_df = train_and_grade(
        make_corpus(spark, rows), inline_table(spark, [], LABELS_SCHEMA)
    )
    assert collect_by_id(predictions_df) == dict.fromkeys(
        as_documents(rows), (2, 1, True)
    )


@pytest.mark.parametrize("bound", [{"max_examples": 7}, {"max_example_bytes": 140}])
def test_training_sample_respects_size_limits(spark, monkeypatch, bound):
    monkeypatch.setattr(ordinal, "fit", lambda rows, grades, *_: len(grades))
    docs_df = make_corpus(spark, {n: generate_text(n, 20)[:20] for n in range(50)})
    assert (
        quality.train(
            docs_df, docs_df.selectExpr("doc_id", "doc_id % 3 AS grade"), **bound
        )
        == 7
    )


def test_training_collects_only_selected_features_and_matches_full_fit(
    spark, monkeypatch
):
    # Synthetic data: texts with a marker word that identifies their grade, plus an empty text.
    texts = {
        n: f"{generate_text(n, 40, 300)} mark{'abc'[n % 3]}" for n in range(90)
    } | {90: ""}
    all_features = quality.features(pa.array(texts.values()))
    expected = ordinal.fit(all_features, np.arange(91) % 3, 3, 2e-5, 200, 25)
    collected_columns, original_fit = [], ordinal.fit

    def spy_fit(rows, *args):
        collected_columns.extend(rows.columns)
        return original_fit(rows, *args)

    monkeypatch.setattr(ordinal, "fit", spy_fit)
    docs_df = make_corpus(spark, texts).repartition(4)
    model = quality.train(
        docs_df, docs_df.selectExpr("doc_id", "doc_id % 3 AS grade"), max_weights=25
    )
    assert len(set(collected_columns)) == 25 < len(set(all_features.columns))
    assert np.array_equal(model.weights, expected.weights) and np.array_equal(
        model.thresholds, expected.thresholds
    )
