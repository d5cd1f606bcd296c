"""Tests for the ordinal quality model on held-out rows. The toxic words are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stationwatch.llm.ordinal import fit_ordinal
from stationwatch.llm.quality import (
    TrainingConfig,
    drop_low_quality,
    fit_quality,
    grade_documents,
)
from stationwatch.llm.text_features import SparseFeatures, extract_hashed_features
from tests.llm.corpus import generate_text, table
from tests.support import create_df, collect_sorted_rows

RATINGS_SCHEMA = "doc_id BIGINT, grade INT"


def test_fit_recovers_weights_and_thresholds_from_simulated_grades():
    rng = np.random.default_rng(1)
    values = rng.normal(size=(20_000, 3))
    weights = [1.5, -0.7, 0.0]
    thresholds = [-1.0, 0.2, 2.0]
    grades = np.searchsorted(
        thresholds, values @ weights + rng.logistic(size=len(values))
    )
    features = SparseFeatures(
        len(values), *np.indices(values.shape).reshape(2, -1), values.ravel()
    )
    model = fit_ordinal(features, grades, grades=4, buckets=3, sparsity=0.0, sweeps=20)
    assert [*model.weights, *model.thresholds] == pytest.approx(
        weights + thresholds, abs=0.06
    )


def test_predicts_grades_for_held_out_documents(spark):
    rng = random.Random(8)

    def build_text(grade: int) -> str:
        words = generate_text(rng, rng.randrange(40, 300)).split()
        if grade == 0:
            return rng.choice([" ".join(words[:4] * 30), "### ".join(words)])
        return " ".join(
            words + [f"grr{rng.randrange(5)}" for _ in range(3 * (grade == 1))]
        )

    grades = rng.choices(range(3), [1, 1, 3], k=900)
    docs_df = table(spark, [(n, build_text(grade)) for n, grade in enumerate(grades)])
    ratings_df = create_df(spark, list(enumerate(grades))[:600], RATINGS_SCHEMA)
    model = fit_quality(docs_df, ratings_df, 3, TrainingConfig(max_examples=400))
    predictions = collect_sorted_rows(
        grade_documents(docs_df, model, 2), "doc_id", "expected_grade", "kept"
    )[600:]
    assert model.thresholds[0] < model.thresholds[1]
    assert (
        np.mean([round(predicted) == grades[n] for n, predicted, _ in predictions])
        > 0.95
    )
    assert (
        np.mean([is_kept == (grades[n] == 2) for n, _, is_kept in predictions]) > 0.97
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["a a b", "b a a b a a b", "", "A! 12"]
    weights = np.random.default_rng(2).normal(size=64)
    unbatched_scores = [
        extract_hashed_features(pa.array([text]), 64).times(weights)[0]
        for text in texts
    ]
    assert extract_hashed_features(pa.array(texts), 64).times(weights) == pytest.approx(
        unbatched_scores
    )


@pytest.mark.parametrize(
    "ratings",
    [[], [(3, 2)], [(1, 0), (3, 2), (3, 2), (None, 1), (2, None), (2, 9), (8, 0)]],
)
def test_handles_edge_case_documents_and_ratings(spark, ratings):
    long_text = generate_text(random.Random(9), 200_000)
    docs_df = table(
        spark, [(None, "x"), (1, None), (2, ""), (3, long_text), (3, long_text)]
    )
    model = fit_quality(docs_df, create_df(spark, ratings, RATINGS_SCHEMA), 3)
    graded_df = grade_documents(docs_df, model, 2)
    _, null_row, empty_row, long_row, duplicate_row = collect_sorted_rows(
        graded_df, "doc_id", "expected_grade", "kept"
    )
    assert null_row[1:] == empty_row[1:] and long_row == duplicate_row
    assert long_row[2] and 0 <= null_row[1] <= long_row[1] <= 2

    docs_df = docs_df.withColumn(
        "odd.name", F.expr("map('a', array(struct(1.5, current_date())))")
    )
    filtered_df = drop_low_quality(docs_df, model, 2)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id") == collect_sorted_rows(
        graded_df.filter("kept AND doc_id IS NOT NULL"), "doc_id"
    )
