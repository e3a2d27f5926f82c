"""Tests for ordinal regression on data with known parameters, and for the quality classifier on held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm.ordinal import Features, fit_ordinal, sample_examples
from skyledger.llm.quality_classifier import (
    fit_quality_model,
    grade_documents,
    hashed_features,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)


def make_ratings_df(spark, grades):
    return spark.createDataFrame(list(grades), "doc_id long, grade int")


def test_fit_recovers_weights_and_ordered_thresholds():
    rng = np.random.default_rng(1)
    design_matrix = rng.standard_normal((20_000, 3))
    weights = [1.5, -1.0, 0.0]
    thresholds = [-2.0, 0.5, 1.0]
    grades = np.searchsorted(
        thresholds, design_matrix @ weights + rng.logistic(size=len(design_matrix))
    )
    features = Features(
        np.tile([0, 1, 4], len(design_matrix)),
        design_matrix.ravel(),
        np.full(len(design_matrix), 3),
    )
    model = fit_ordinal(features, grades, n_grades=4, dimension=5, penalty=0.1)
    assert model.weights == pytest.approx([1.5, -1, 0, 0, 0], abs=0.06)
    assert model.thresholds == pytest.approx(thresholds, abs=0.06)
    assert model.tails(features).sum(axis=1).mean() == pytest.approx(
        grades.mean(), abs=0.01
    )


def test_predicts_grades_of_held_out_texts(spark):
    rng = random.Random(2)

    def generate_text(grade):
        """Generate synthetic spam, with more uppercase words and exclamation marks at lower grades."""
        uppercase_rate = (0.9, 0.4, 0)[grade]
        return " ".join(
            f"{word.upper()}!!" if rng.random() < uppercase_rate else word
            for word in generate_prose(rng).split()
        )

    df = make_documents_df(spark, [generate_text(doc_id % 3) for doc_id in range(450)])
    invalid_ratings = [(301, None), (302, 9), (None, 1), (-5, 0)]
    ratings_df = make_ratings_df(
        spark, [(doc_id, doc_id % 3) for doc_id in range(300)] + invalid_ratings
    )
    held_out = by_id(
        grade_documents(df, fit_quality_model(df, ratings_df, 3), min_grade=2)
    )[300:]
    assert (
        np.mean([round(row.expected_grade) == row.doc_id % 3 for row in held_out])
        > 0.95
    )
    assert all(row.kept == (row.doc_id % 3 == 2) for row in held_out)


def test_features_do_not_depend_on_other_texts_in_batch():
    texts = [text or "" for text in [*EDGE_CASE_TEXTS, "la", "la la"]]
    per_text_features = [hashed_features(pa.array([text])) for text in texts]
    for batched, parts in zip(
        hashed_features(pa.array(texts)), zip(*per_text_features)
    ):
        assert np.array_equal(batched, np.concatenate(parts))


def test_sample_respects_example_and_feature_limits(spark):
    df = make_documents_df(spark, ["a b"] * 50)
    ratings_df = make_ratings_df(spark, ((doc_id, 1) for doc_id in range(50)))
    assert len(sample_examples(df, ratings_df, hashed_features, 20, 10**6)[1]) == 20
    assert (
        len(sample_examples(df, ratings_df, hashed_features, 20, 30)[0].columns) == 28
    )


def test_grades_edge_case_rows_without_ratings(spark):
    df = with_conflicting_columns(
        make_documents_df(
            spark,
            [*EDGE_CASE_TEXTS, "x"],
            ids=[*range(len(EDGE_CASE_TEXTS) - 1), None, 3],
        ),
        "kept",
        "grade",
    )
    model = fit_quality_model(df, make_ratings_df(spark, []), 3)
    actual = by_id(grade_documents(df, model))
    assert [row.expected_grade for row in actual] == pytest.approx(
        [0] * 3 + [1] * 7, abs=0.01
    )
    assert [(row.kept, row.grade) for row in actual] == [(False, "mine")] * 3 + [
        (True, "mine")
    ] * 7
    assert grade_documents(make_documents_df(spark, []), model).collect() == []
