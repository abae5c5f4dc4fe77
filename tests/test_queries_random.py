"""Check the randomized and approximate built-in queries against brute-force results on the same tables."""

import math

import numpy as np
import pandas as pd
import pytest

from tabrisk.operators import neighbors
from tabrisk.queries import (
    cleaning,
    encoding,
    encoding_sql,
    metrics,
    models,
    profiling,
    sampling,
    sampling_sql,
)
from tabrisk.queries.common_sql import APPLICANTS, table
from tests.support import (
    brute_force_neighbors,
    computed_ahead,
    cross_fitted_rates,
    data_dir,
    logistic_gradient,
    roc_auc,
    run_sql,
)

QUERIES = [
    sampling.stratified_split,
    sampling.stratified_folds,
    sampling.sample_rows,
    sampling.undersample_majority,
    cleaning.impute_prior,
    encoding.target_encode_crossfit,
    sampling.balanced_training_matrix,
    sampling.smote_oversample,
    sampling.approx_neighbors,
    sampling.oversample_and_clean,
    models.baseline_classifier,
    models.logistic_coefficients,
    profiling.approx_feature_quantiles,
    encoding.approx_quantile_bin,
    metrics.approx_roc_auc,
]


def index_by_id(pdf):
    return pdf.set_index("sk_id_curr").sort_index() if "sk_id_curr" in pdf else pdf


@pytest.fixture(scope="module", params=["ordinary", "odd"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd" else data_dir("sf0.01")


@pytest.fixture(scope="module")
def result_of(spark, folder):
    with pytest.MonkeyPatch.context() as patch:
        # Shrink the projection cells so the neighbor search is as approximate on this small dataset as it is at scale.
        patch.setattr(neighbors, "PROJECTION_CELL_POINTS", 128)
        with computed_ahead(
            QUERIES,
            lambda query: index_by_id(query(spark, folder).toArrow().to_pandas()),
        ) as get_result:
            yield get_result


@pytest.fixture(scope="module")
def applicants(folder):
    return index_by_id(run_sql(APPLICANTS, folder).to_pandas())


@pytest.fixture(scope="module")
def matrix(folder):
    return index_by_id(
        run_sql(encoding_sql.matrix("remainder"), folder).to_pandas()
    ).drop(columns="target")


def assert_rank_within(values, estimate, quantile, relative_error):
    assert (values < estimate).sum() <= (quantile + relative_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - relative_error) * len(values) - 1


def test_stratified_split_preserves_class_ratio(result_of, applicants):
    result = result_of(sampling.stratified_split)
    assert result.target.equals(applicants.target)
    validation_labels = result.target[result.split == "validation"]
    assert len(validation_labels) == math.ceil(len(result) / 5)
    assert (
        abs(validation_labels.sum() - len(validation_labels) * result.target.mean())
        <= 0.5
    )


def test_stratified_folds_are_balanced(result_of, applicants):
    result = result_of(sampling.stratified_folds)
    assert result.target.equals(applicants.target)
    counts = pd.crosstab(result.fold, result.target)
    assert (
        counts.index.tolist() == list(range(5))
        and (counts.max() - counts.min()).max() <= 1
    )


def test_sample_returns_distinct_source_rows(result_of, applicants):
    result = result_of(sampling.sample_rows)
    assert len(result) == result.index.nunique() == 5
    pd.testing.assert_frame_equal(
        result, applicants.loc[result.index], check_dtype=False
    )


@pytest.mark.parametrize(
    "query", [sampling.undersample_majority, sampling.balanced_training_matrix]
)
def test_undersampling_meets_ratio_and_balances_class_weights(
    result_of, applicants, query
):
    result = result_of(query)
    n_positive = applicants.target.sum()
    assert result.target.equals(applicants.target)
    weights = result[result.kept].groupby("target").class_weight
    assert weights.size().tolist() == [n_positive * 10 // 3, n_positive]
    assert weights.sum().tolist() == pytest.approx([result.kept.sum() / 2] * 2)


def test_prior_imputation_samples_from_observed_distribution(result_of, applicants):
    result = result_of(cleaning.impute_prior)
    for name, flag_col in [
        ("occupation_type", "occupation_was_missing"),
        ("ext_source_1", "ext_source_1_was_missing"),
    ]:
        observed = applicants[name][applicants[name] != "NaN"].dropna()
        imputed = result[name][result[flag_col]]
        assert (
            result[name][~result[flag_col]].equals(observed)
            and imputed.isin(observed).all()
        )
        median = observed.sort_values().iloc[len(observed) // 2]
        assert abs(
            (imputed <= median).mean() - (observed <= median).mean()
        ) < 2 / math.sqrt(len(imputed))


def test_cross_fitted_target_encoding_matches_reference(result_of, applicants):
    result = result_of(encoding.target_encode_crossfit)
    for name in encoding.CATEGORIES:
        expected = cross_fitted_rates(applicants[name], result.target, result.fold)
        np.testing.assert_allclose(result[f"targ__{name}"], expected)


def test_training_matrix_matches_reference(result_of, applicants, matrix):
    result = result_of(sampling.balanced_training_matrix)
    passthrough = result.filter(like="remainder__")
    np.testing.assert_allclose(
        passthrough, matrix[passthrough.columns], rtol=1e-9, atol=1e-9
    )
    org_types = applicants.organization_type.mask(applicants.organization_type == "NaN")
    np.testing.assert_allclose(
        result.targ__organization_type,
        cross_fitted_rates(org_types, result.target, result.fold),
    )


def test_smote_interpolates_between_minority_neighbors(result_of, applicants, folder):
    result = result_of(sampling.smote_oversample)
    class_counts = applicants.target.value_counts()
    assert sorted(result.synthetic_no) == list(
        range(1, class_counts[0] * 3 // 10 - class_counts[1] + 1)
    )
    pairs = run_sql(sampling_sql.NEAREST_DEFAULTERS, folder).to_pandas()
    assert set(zip(result.base_id, result.neighbor_id)) <= set(
        zip(pairs.sk_id_curr, pairs.neighbor_id)
    )
    points = applicants[sampling.LOAN_FEATURES].fillna(0)
    base = points.loc[result.base_id].to_numpy()
    neighbor = points.loc[result.neighbor_id].to_numpy()
    np.testing.assert_allclose(
        result[points.columns], base + result[["gap"]].to_numpy() * (neighbor - base)
    )


def test_approx_neighbors_have_high_recall(result_of, matrix):
    result = result_of(sampling.approx_neighbors)
    points = matrix.fillna(0)
    differences = (
        points.loc[result.index].to_numpy() - points.loc[result.neighbor_id].to_numpy()
    )
    np.testing.assert_allclose(
        result.distance, np.linalg.norm(differences, axis=1), atol=1e-6
    )
    _, true_distances = brute_force_neighbors(
        points.index.to_numpy(), points.to_numpy(), 5
    )
    distances = result.pivot(columns="neighbor_no", values="distance").to_numpy()
    assert (distances <= true_distances[:, -1:] * (1 + 1e-9)).mean() >= 0.9


def test_smote_enn_approximates_brute_force(result_of, applicants, matrix):
    result = result_of(sampling.oversample_and_clean).sort_values(
        ["is_synthetic", "row_no"]
    )
    synthetic = result[result.is_synthetic]
    original = matrix.fillna(0)
    assert result.row_no[~result.is_synthetic].tolist() == original.index.tolist()
    assert result.target.sum() == (applicants.target == 0).sum() * 3 // 10
    base = original.loc[synthetic.base_id].to_numpy()
    neighbor = original.loc[synthetic.neighbor_id].to_numpy()
    points = np.vstack(
        [original, base + synthetic[["gap"]].to_numpy() * (neighbor - base)]
    )
    neighbor_indices, _ = brute_force_neighbors(np.arange(len(points)), points, 3)
    labels = result.target.to_numpy()
    is_correct = result.kept == (labels[neighbor_indices] == labels[:, None]).all(
        axis=1
    )
    assert is_correct.groupby(labels).mean().min() >= 0.9


def test_baseline_classifier_samples_from_class_prior(result_of):
    result = result_of(models.baseline_classifier)
    n_positive = result.target[result.split == "train"].sum()
    prior = n_positive / (n_positive + n_positive * 10 // 3)
    assert (result.prior == prior).all() and (result.score == result.prediction).all()
    for _, scores in result.groupby("target").score:
        assert abs(scores.mean() - prior) <= 4 * math.sqrt(
            prior * (1 - prior) / len(scores)
        )


def test_scorecard_coefficients_converge(result_of, applicants):
    result = result_of(models.logistic_coefficients)
    assert len(result) == 16
    for c, terms in result.groupby("c"):
        coefficients = dict(zip(terms.term, terms.coefficient))
        gradient = logistic_gradient(
            applicants[models.SCORECARD_FEATURES], applicants.target, coefficients, c
        )
        assert np.abs(gradient).max() < 1e-8


def test_approx_quantiles_are_within_rank_error(result_of, folder):
    result = result_of(profiling.approx_feature_quantiles)
    assert len(result) == 24
    for source, columns in profiling.SKETCHED_COLUMNS.items():
        source_pdf = run_sql(table(source), folder).to_pandas()
        for row in result[result.feature.isin(columns)].itertuples():
            assert row.n_values == source_pdf[row.feature].count()
            assert_rank_within(
                source_pdf[row.feature].dropna(), row.estimate, row.pct / 100, 0.001
            )


def test_approx_quantile_bins_have_valid_edges_and_assignments(result_of, applicants):
    for name, binned in result_of(encoding.approx_quantile_bin).groupby("feature"):
        edges = np.unique(binned.lower_edge.dropna())
        for edge, quantile in zip(edges, [0.2, 0.4, 0.6, 0.8], strict=True):
            assert_rank_within(applicants[name].dropna(), edge, quantile, 0.005)
        bins = np.where(
            binned.feature_value.isna(),
            np.nan,
            np.searchsorted(edges, binned.feature_value, side="right"),
        )
        np.testing.assert_array_equal(binned.bin_no, bins)
        assert not (
            (binned.lower_edge > binned.feature_value)
            | (binned.upper_edge <= binned.feature_value)
        ).any()


def test_approx_roc_auc_is_close_to_exact(result_of, applicants):
    result = result_of(metrics.approx_roc_auc).set_index("model")
    for name in metrics.EXTERNAL_SCORE_COLUMNS:
        scored = applicants.dropna(subset=name)
        assert (
            result.loc[name, ["n_negative", "n_positive"]].tolist()
            == np.bincount(scored.target).tolist()
        )
        assert result.roc_auc[name] == pytest.approx(
            roc_auc(scored.target, 1 - scored[name]), abs=0.002
        )
