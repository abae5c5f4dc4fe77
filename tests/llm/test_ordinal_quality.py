"""Tests for the cumulative-link ordinal quality model. Rated texts are synthetic."""

from dataclasses import replace

import numpy as np
import pytest

from tabrisk.llm.ordinal_quality import (
    OrdinalModel,
    TrainingConfig,
    _maximise_likelihood,
    fit_ordinal_model,
)
from tabrisk.llm.queries import (
    CLEAN,
    JUNK,
    TOXIC,
    labels_to_ratings,
    quality_grades,
    read,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_passthrough_columns_unchanged,
    assert_single_python_pass,
    load_records,
    with_passthrough_columns,
    generate_words,
)
from tests.support import data_dir

RATINGS_SCHEMA = "doc_id long, grade double"


def generate_rated_text(seed, grade):
    return f"{generate_words(seed, 60)}{' clickbait' * (5 - grade) ** 2}{' evidence' * grade**2}"


@pytest.fixture(scope="module")
def starred(table):
    grades = {doc_id: 1 + doc_id % 5 for doc_id in range(200)}
    return table(
        DOCS_SCHEMA,
        [
            (doc_id, generate_rated_text(doc_id, grade))
            for doc_id, grade in grades.items()
        ],
    ), table(RATINGS_SCHEMA, grades.items())


@pytest.fixture(scope="module")
def model(starred):
    return fit_ordinal_model(*starred)


def test_fit_recovers_true_parameters():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(30_000, 3))
    weights = [2.0, -1.0, 0.0]
    thresholds = [-2.0, 0.5, 1.0]
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = _maximise_likelihood(
        features, levels, np.full(3, 1e-3), max_steps=10
    )
    np.testing.assert_allclose(
        np.concatenate(fitted_params), thresholds + weights, atol=0.06
    )
    with pytest.raises(RuntimeError, match="converge"):
        _maximise_likelihood(features, levels, np.full(3, 1e-3), max_steps=1)


def test_predicts_grades_and_tail_probabilities_sum_to_expected_grade(table, model):
    assert model.grades == [1, 2, 3, 4, 5] and model.thresholds == sorted(
        model.thresholds
    )
    docs = table(
        DOCS_SCHEMA,
        [(grade, generate_rated_text("new", grade)) for grade in range(1, 6)],
    )
    scores_by_grade = [model.score(docs, grade).toPandas() for grade in range(1, 7)]
    np.testing.assert_allclose(
        scores_by_grade[0].expected_grade, [1, 2, 3, 4, 5], atol=0.3
    )
    np.testing.assert_allclose(
        sum(scored.tail_probability for scored in scores_by_grade),
        scores_by_grade[0].expected_grade,
    )
    assert scores_by_grade[3].kept.tolist() == [False, False, False, True, True]


def test_filters_junk_and_toxic_held_out_documents(spark):
    folder = data_dir("sf0.1")
    docs = read(spark, folder, "documents")
    ratings = labels_to_ratings(read(spark, folder, "labels"))
    scored = fit_ordinal_model(docs, ratings.where("doc_id % 4 > 0")).score(docs, CLEAN)
    keep_rates = (
        scored.join(ratings.where("doc_id % 4 = 0"), "doc_id")
        .toPandas()
        .groupby("grade")
        .kept.mean()
    )
    assert (
        keep_rates[CLEAN] > 0.99
        and keep_rates[JUNK] < 0.03
        and keep_rates[TOXIC] < 0.08
    )


def test_generalizes_to_unseen_forms_of_predictive_words(table):
    def generate_text(seed, stem):
        return " ".join(
            [generate_words(seed, 60), *(f"{stem}{seed}x{form}" for form in range(5))]
        )

    stems = ("clickbait", "evidence")
    docs = table(
        DOCS_SCHEMA,
        [(doc_id, generate_text(doc_id, stems[doc_id % 2])) for doc_id in range(80)],
    )
    model = fit_ordinal_model(
        docs, table(RATINGS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(60)])
    )
    assert all(
        row.kept == row.doc_id % 2
        for row in model.score(docs.where("doc_id >= 60"), 1).collect()
    )


def test_query_scores_every_document(spark):
    scored = quality_grades(spark, data_dir("sf0.001")).toPandas()
    assert sorted(scored.doc_id) == sorted(
        doc["doc_id"] for doc in load_records("documents")
    )
    assert (
        scored.expected_grade.between(JUNK, CLEAN).all()
        and 0.6 < scored.kept.mean() < 0.95
    )


def test_training_sample_is_capped_and_ignores_duplicates_and_invalid_ratings(
    table, starred
):
    docs, ratings = starred
    dirty_ratings = ratings.union(ratings).union(
        table(RATINGS_SCHEMA, [(None, 1), (1, None), (2, float("nan")), (0, 5)])
    )
    config = TrainingConfig(max_rows=60)
    baseline_model = fit_ordinal_model(docs, ratings, config)
    dirty_data_model = fit_ordinal_model(docs.union(docs), dirty_ratings, config)
    assert baseline_model == dirty_data_model
    assert (
        len(fit_ordinal_model(docs, ratings, replace(config, max_rows=1)).grades) == 1
    )


def test_handles_edge_case_rows(spark, table, model, tmp_path):
    input_rows = [
        (1, None),
        (2, ""),
        (None, generate_rated_text(0, 5)),
        (None, generate_rated_text(0, 5)),
        (3, generate_words(0, 300_000)),
    ]
    docs = with_passthrough_columns(
        table(DOCS_SCHEMA, input_rows), "grade id _record kept"
    )
    null_row, empty_row, first, second, long_row = result = (
        model.score(docs, 5).drop("doc_id", "text").collect()
    )
    assert (
        null_row == empty_row
        and first == second
        and first.kept is True
        and 1 <= long_row.expected_grade <= 5
    )
    assert_passthrough_columns_unchanged(result, "grade id _record")
    assert_single_python_pass(model.score(docs, 5))

    untrained_model = fit_ordinal_model(docs, table(RATINGS_SCHEMA, []))
    assert {
        (row.expected_grade, row.kept)
        for row in untrained_model.score(docs, 5).drop("text").collect()
    } == {(None, True)}
    uninformative_model = fit_ordinal_model(
        docs, table(RATINGS_SCHEMA, [(1, 0), (2, 1)])
    )
    assert uninformative_model.score(docs, 1).first().tail_probability == pytest.approx(
        0.5
    )
    assert model.score(table(DOCS_SCHEMA, []), 5).collect() == []

    model.save(spark, str(tmp_path / "model.json"))
    assert OrdinalModel.load(spark, str(tmp_path / "model.json")) == model
