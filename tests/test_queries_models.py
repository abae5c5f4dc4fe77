"""The modelling jobs end to end: what they return, what they store, and held-out accuracy.

The classifiers and searches run with their default settings, and the jobs that build on them with small models.
"""

import json
from typing import NamedTuple

import numpy as np
import pandas as pd
import pytest

from tabrisk.credit.recipe import QUICK_SETTINGS, SEARCHES
from tabrisk.plans.depths import get_grid_depths
from tabrisk.plans.prune import SETTINGS_FILE, get_pruned_settings_output
from tabrisk.plans.workspace import Workspace
from tabrisk.queries import models
from tabrisk.sources import files
from tests.support import computed_ahead, data_dir, roc_auc

SMALL_SETTINGS = QUICK_SETTINGS.updated(
    {
        "n_folds": 2,
        "parameters": {
            "forest": {"n_trees": 20, "max_depth": 3},
            "boosted": {"n_trees": 4, "max_depth": 2},
        },
        "searches": {
            "forest": {
                "grid": {"max_depth": [2, 3], "max_leaves": [8]},
                "n_candidates": 2,
            },
            "boosted": {
                "grid": {"learning_rate": [0.2, 0.3, 0.4], "l2": [1]},
                "n_candidates": 2,
            },
        },
        "baselines": ["dummy"],
    }
)

QUERIES_WITH_DEFAULTS = [
    models.random_search_boosted,
    models.random_search_forest,
    models.grid_search_logistic,
    models.logistic_classifier,
    models.forest_classifier,
    models.boosted_classifier,
    models.tree_depth_comparison,
]
QUERIES = [
    models.resampling_comparison,
    models.preprocessing_comparison,
    models.train_and_select_model,
    models.feature_ablation,
    *QUERIES_WITH_DEFAULTS,
    models.evaluate_model,
    models.prune_features,
    models.diagnose_model_errors,
    models.explain_rows,
    models.feature_importance,
]


class JobRun(NamedTuple):
    rows: pd.DataFrame
    workspace: Workspace

    def report(self, job, name):
        return self.workspace.report(job, name).read().toPandas()


@pytest.fixture(scope="module")
def run_of(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("jobs")

    def run(query):
        output = str(root / query.__name__)
        options = {} if query in QUERIES_WITH_DEFAULTS else {"settings": SMALL_SETTINGS}
        return JobRun(
            query(spark, data_dir("sf0.01"), output, **options).toArrow().to_pandas(),
            Workspace(spark, output),
        )

    with computed_ahead(QUERIES, run) as result:
        yield result


@pytest.mark.parametrize(
    "query",
    [models.logistic_classifier, models.forest_classifier, models.boosted_classifier],
)
def test_classifiers_score_everyone_and_beat_chance_on_validation_rows(run_of, query):
    scored, workspace = run_of(query)
    assert (
        scored.sk_id_curr.is_unique
        and len(scored) == workspace.load_training_table().rows.count()
    )
    assert (
        scored.score.between(0, 1).all()
        and (scored.prediction == (scored.score >= 0.5)).all()
    )
    held_out = scored[scored.split == "validation"]
    assert roc_auc(held_out.target, held_out.score) > 0.6


def test_the_linear_model_stores_its_coefficients_by_name(run_of):
    terms = (
        run_of(models.logistic_classifier)
        .report("logistic", "coefficients")
        .set_index("term")
        .coefficient
    )
    assert len(terms) == 71 and terms["remainder__ext_source_2"] < 0


@pytest.mark.parametrize(
    ("query", "kind"),
    [
        (models.grid_search_logistic, "logistic"),
        (models.random_search_forest, "forest"),
        (models.random_search_boosted, "boosted"),
    ],
)
def test_searches_store_their_folds_and_refit_the_best(run_of, query, kind):
    run = run_of(query)
    assert run.rows.sort_values("roc_auc_mean").is_best.tolist() == [False, True]
    means = run.report(kind, "fold_metrics").groupby("candidate_no").roc_auc.mean()
    assert (
        sorted(means) == pytest.approx(sorted(run.rows.roc_auc_mean))
        and means.max() > 0.6
    )
    search = run.report(kind, "search").iloc[0]
    lacking = {
        "forest": ["min_split_rows", "max_leaves"],
        "boosted": ["max_leaves", "min_gain", "l1", "l2"],
    }
    assert list(search.not_honoured) == lacking.get(kind, [])
    assert list(search.approximated) == (["redraw_every"] if kind == "boosted" else [])
    assert run.workspace.load_model(kind).model.parameters == json.loads(
        search.best_params
    )


def test_selection_ranks_all_four_and_stores_only_the_winner(run_of):
    run = run_of(models.train_and_select_model)
    board = run.rows.sort_values("place")
    assert board.roc_auc.is_monotonic_decreasing
    assert board.metric_source.tolist() == ["cv", "cv", "cv", "validation"]
    assert board.is_stored.tolist() == [True, False, False, False]
    assert [
        run.workspace.model_output(kind).exists() for kind in board.model
    ] == board.is_stored.tolist()
    validation = run.report("selection", "validation_metrics").set_index("model")
    assert (
        len(validation) == 4 and validation.roc_auc["dummy"] == board.roc_auc.iloc[-1]
    )


def test_the_evaluation_agrees_with_its_stored_scores_and_curves(run_of):
    run = run_of(models.evaluate_model)
    summary = run.rows.set_index("metric")
    scores = run.report("forest", "validation_scores")
    assert (summary.n_validation == len(scores)).all() and summary.cv_mean.between(
        0, 1
    ).all()
    assert summary.validation_value["roc_auc"] == pytest.approx(
        roc_auc(scores.target, scores.score)
    )
    curve = run.report("forest", "roc_curve").sort_values("point_no")
    assert summary.validation_value["roc_auc"] == pytest.approx(
        np.trapezoid(curve.tpr, curve.fpr)
    )
    right = (
        run.report("forest", "confusion_matrix")
        .query("actual == predicted")
        .n_rows.sum()
    )
    assert summary.validation_value["accuracy"] == pytest.approx(right / len(scores))
    assert len(run.report("forest", "pr_curve")) == scores.score.nunique() + 1
    assert len(run.report("forest", "feature_importance")) == 10


def test_diagnosis_lists_exactly_the_misjudged_training_applicants(run_of):
    run = run_of(models.diagnose_model_errors)
    scores = run.report("errors", "training_scores")
    assert len(scores) == run.workspace.load_training_table().train.count()
    assert sorted(run.rows.sk_id_curr) == sorted(
        scores.query("target != prediction").sk_id_curr
    )
    assert set(zip(run.rows.actual, run.rows.predicted)) == {
        ("Target", "Not TARGET"),
        ("Not TARGET", "Target"),
    }
    assert run.report("errors", "wrong_sample").shape == (5, 74)
    assert (
        run.report("errors", "first_wrong_explained").sk_id_curr.tolist()
        == [run.rows.sk_id_curr.min()] * 70
    )


def test_every_new_applicant_is_explained_in_full(spark, run_of):
    cells = run_of(models.explain_rows).rows.groupby("sk_id_curr")
    assert (
        cells.ngroups
        == spark.read.parquet(f"{data_dir('sf0.01')}/new_applications.parquet").count()
    )
    assert (cells.contribution.count() == 70).all()
    log_odds = np.log(cells.score.first() / (1 - cells.score.first()))
    np.testing.assert_allclose(
        cells.base_value.first() + cells.contribution.sum(), log_odds, atol=1e-9
    )


def test_outside_scores_matter_most_to_both_tree_models(run_of):
    ranked = (
        run_of(models.feature_importance).rows.sort_values("place").groupby("model")
    )
    assert ranked.size().to_dict() == {"boosted": 10, "forest": 10}
    assert ranked.feature.first().str.startswith("remainder__ext_source").all()
    assert (
        ranked.importance.first() == 1
    ).all() and ranked.importance.is_monotonic_decreasing.all()


def test_pruning_keeps_what_it_says_and_stores_a_model_of_just_that(spark, run_of):
    run = run_of(models.prune_features)
    verdicts = run.rows.sort_values("place")
    assert (
        verdicts.place.tolist() == list(range(1, 71))
        and verdicts.importance.is_monotonic_decreasing
    )
    assert ((verdicts.outcome == "weak") == (verdicts.importance < 0.01)).all()
    kept = sorted(verdicts.feature[verdicts.outcome == "kept"])
    assert (
        "remainder__ext_source_2" in kept
        and sorted(run.workspace.load_model("pruned").model.features) == kept
    )
    changes = files.read_json(
        spark,
        f"{get_pruned_settings_output(run.workspace, 'pruned').current().path}/{SETTINGS_FILE}",
    )
    assert sorted(SMALL_SETTINGS.updated(changes).cleaning.keep) == sorted(
        name.split("__")[1] for name in kept
    )
    for name, scores in run.report("pruned", "validation_scores").groupby("model"):
        assert verdicts[f"roc_auc_{name}"].tolist() == pytest.approx(
            [roc_auc(scores.target, scores.score)] * 70
        )


def test_a_search_without_depths_falls_back_on_the_shipped_ones():
    assert [
        get_grid_depths(kind, SMALL_SETTINGS) for kind in ("forest", "boosted")
    ] == [[2, 3], [5, 6, 7, 8, 9]]


def test_every_depth_of_both_grids_is_fitted_as_asked(run_of):
    run = run_of(models.tree_depth_comparison)
    summary = run.rows.set_index(["model", "max_depth"]).sort_index()
    trees = run.report("depths", "trees").groupby(["model", "max_depth"])
    assert (
        trees.depth.max().tolist() == summary.depth_reached.tolist()
        and (trees.size() == summary.n_trees).all()
    )
    for kind in ("forest", "boosted"):
        own = summary.loc[kind]
        assert own.index.tolist() == SEARCHES[kind].grid["max_depth"]
        assert (own.depth_reached <= own.index).all() and own.depth_reached.max() > 6
        assert (
            own.fit_roc_auc.iloc[-1]
            > own.fit_roc_auc.iloc[0]
            > own.validation_roc_auc.iloc[0]
        )
    for row in run.report("depths", "settings").itertuples():
        assert json.loads(row.params)["max_depth"] == row.max_depth and list(
            row.not_honoured
        ) == ["max_leaves"]


def test_resampling_touches_only_the_fitting_folds(run_of):
    folds = run_of(models.resampling_comparison).rows.pivot(
        index="fold", columns="variant"
    )
    assert (folds.n_scored.nunique(axis=1) == 1).all()
    assert (
        folds.n_positive["none"] + folds.n_negative["none"]
    ).sum() == folds.n_scored["none"].sum()
    assert folds.n_positive["under_0.2"].equals(folds.n_positive["none"])
    assert folds.n_negative["under_0.2"].equals(5 * folds.n_positive["none"])
    assert folds.roc_auc.shape == (2, 5) and folds.roc_auc.mean().min() > 0.55


def test_ablation_misses_the_outside_scores_most(run_of):
    changes = run_of(models.feature_ablation).rows.set_index("removed")
    assert sorted(70 - changes.n_features) == [0, 3, 4, 5, 5, 6, 12, 13]
    assert changes.roc_auc_change.idxmin() == "outside_scores"
    means = changes.roc_auc_mean
    np.testing.assert_allclose(
        changes.roc_auc_change, means - means["nothing"], atol=1e-12
    )


def test_preprocessing_variants_are_set_against_the_shipped_rules(run_of):
    run = run_of(models.preprocessing_comparison)
    folds = run.report("experiments", "preprocessing").pivot(
        index="fold", columns="trial", values="roc_auc"
    )
    verdicts = run.rows.set_index("variant").sort_index()
    gains = folds.sub(folds["shipped"], axis=0)
    np.testing.assert_allclose(verdicts.roc_auc_change, gains.mean(), atol=1e-12)
    assert verdicts.keep.tolist() == (gains.mean() > 2 * gains.sem()).tolist()
    assert len(verdicts) == 5 and verdicts.roc_auc_mean.min() > 0.6
