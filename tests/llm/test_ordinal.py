import numpy as np
import pytest

from grainhouse.llm import queries
from grainhouse.llm.corpus import DOCUMENTS, LABELS
from grainhouse.llm.ordinal import (
    TrainingConfig,
    fit_grades,
    loss_gradients,
    score_grades,
)
from grainhouse.llm.queries import GOOD, POOR, TOXIC, labels_to_grades
from grainhouse.sources.raw import read_table
from tests.llm.samples import collect_by_id, documents, generate_text
from tests.support import to_multiset, create_df

RATING_SCHEMA = "doc_id bigint, grade int"


def test_gradients_match_finite_differences():
    scores = np.array([-2.0, 0.3, 0.1, 4.0, 1.0])
    grades = np.array([0, 1, 2, 3, 0])
    thresholds = np.array([-1, 0.5, 0.9])

    def compute_loss(params):
        cutpoints = np.array([-np.inf, *params[5:], np.inf])
        tail_probs = 1 / (1 + np.exp(cutpoints[[grades, grades + 1]] - params[:5]))
        return -np.log(tail_probs[0] - tail_probs[1]).sum()

    params = np.concatenate([scores, thresholds])
    numerical_gradients = [
        (compute_loss(params + step) - compute_loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(len(params))
    ]
    np.testing.assert_allclose(
        np.concatenate(loss_gradients(scores, grades, thresholds)),
        numerical_gradients,
        atol=1e-6,
    )


def test_learns_five_ordered_grades_from_bounded_sample(spark):
    quality_words = ["clear", "sourced", "thorough", "original"]
    docs = documents(
        spark,
        [
            f"{generate_text(seed, 30)} {' '.join(quality_words[: seed % 5])}"
            for seed in range(1000)
        ],
    )
    ratings = create_df(
        spark,
        RATING_SCHEMA,
        [(seed, seed % 5) for seed in range(800)] + [(None, 1), (900, None), (901, 77)],
    )
    model = fit_grades(docs, ratings, 5, TrainingConfig(max_rows=500, hash_bits=18))
    assert (np.diff(model.thresholds) > 0).all()
    holdout_predictions = score_grades(
        docs.filter("doc_id >= 800"), model, min_grade=3
    ).collect()
    assert (
        np.mean(
            [abs(row.expected_grade - row.doc_id % 5) for row in holdout_predictions]
        )
        < 0.2
    )
    assert all(row.kept == (row.doc_id % 5 >= 3) for row in holdout_predictions)


def test_grade_distribution_is_uniform_without_ratings(spark):
    docs = documents(spark, ["text", "", None])
    scored = score_grades(
        docs, fit_grades(docs, create_df(spark, RATING_SCHEMA, []), 4), min_grade=1
    )
    assert to_multiset(scored.drop("text")) == to_multiset(
        [(0, 1.5, 0.75, True), (1, 1.5, 0.75, False), (2, 1.5, 0.75, False)]
    )


def test_null_label_yields_null_grade_unless_toxic(spark):
    labels = create_df(
        spark,
        LABELS.schema,
        [(0, 1, 0), (1, 0, 0), (2, 1, 1), (3, None, 1), (4, None, 0), (5, 1, None)],
    )
    assert to_multiset(labels_to_grades(labels)) == to_multiset(
        enumerate([GOOD, POOR, TOXIC, TOXIC, None, None])
    )


def test_keeps_good_and_rejects_toxic_and_poor_holdout_documents(spark, large_dir):
    docs = read_table(spark, large_dir, DOCUMENTS)
    ratings = labels_to_grades(read_table(spark, large_dir, LABELS))
    model = fit_grades(docs, ratings.filter("doc_id % 3 > 0"), 3)
    holdout_predictions = (
        score_grades(docs.join(ratings.filter("doc_id % 3 = 0"), "doc_id"), model, GOOD)
        .select("grade", "kept")
        .collect()
    )
    keep_rates = {
        grade: np.mean([row.kept for row in holdout_predictions if row.grade == grade])
        for grade in (TOXIC, POOR, GOOD)
    }
    assert keep_rates == pytest.approx({TOXIC: 0, POOR: 0, GOOD: 1}, abs=0.05)


def test_quality_grades_query_scores_every_document(spark, small_dir):
    scored = collect_by_id(queries.quality_grades(spark, small_dir))
    assert len(scored) == read_table(spark, small_dir, DOCUMENTS).count()
    assert all(
        0 <= 2 * row.tail_probability <= row.expected_grade <= 2
        for row in scored.values()
    )
