"""Tests for model training, scoring, explanation and persistence."""

import math
from dataclasses import replace
from itertools import permutations
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Row

from tabrisk.models import newton, training_set
from tabrisk.models import trees as tree_models
from tabrisk.models.learners import MODEL_KINDS, applied_parameters, fit_each
from tabrisk.models.linear import LogisticModel
from tabrisk.models.preparation import PreparedTable, recode_label
from tabrisk.models.risk_model import RiskModel
from tabrisk.models.settings import FeaturePruning, Resampling, Settings
from tabrisk.models.stages import CleaningStage, EncodingStage, RiskClassifier
from tabrisk.models.storage import load_fitted, save_fitted
from tabrisk.models.training_set import TrainingSet, assemble_features
from tabrisk.operators import lookup
from tabrisk.operators.encoding import EncodingRules
from tabrisk.operators.frames import nan_to_null
from tabrisk.operators.sampling import ClassSizes
from tabrisk.plans import depths
from tabrisk.plans.prune import select_features
from tabrisk.runtime import checkpoint, map_concurrently
from tests.planted import SYNTHETIC_SETTINGS, generate_synthetic_rows
from tests.support import assert_same_table, collect_column, logistic_gradient, roc_auc


@pytest.fixture(scope="module")
def train(spark):
    return generate_synthetic_rows(spark, 1500, seed=1)


@pytest.fixture(scope="module")
def prepared(train):
    return PreparedTable.fit(train, SYNTHETIC_SETTINGS)


@pytest.fixture(scope="module")
def models(spark, prepared):
    train_set = prepared.training_set()

    def fit_model(kind):
        return RiskModel.fit_prepared(
            prepared, train_set, kind, SYNTHETIC_SETTINGS.parameters.get(kind, {})
        )

    return map_concurrently(spark, MODEL_KINDS, fit_model)


@pytest.fixture(scope="module")
def held_out(spark, prepared):
    return checkpoint(
        prepared.preparation.matrix(generate_synthetic_rows(spark, 1500, seed=2))
    )


@pytest.mark.parametrize("kind", MODEL_KINDS)
def test_holdout_auc_beats_chance_except_for_dummy_model(models, held_out, kind):
    scored_pdf = models[kind].score_matrix(held_out).toPandas()
    assert len(scored_pdf) == 1500 and scored_pdf.score.between(0, 1).all()
    assert (scored_pdf.prediction == (scored_pdf.score >= 0.5)).all()
    auc = roc_auc(scored_pdf.y, scored_pdf.score)
    assert abs(auc - 0.5) < 0.05 if kind == "dummy" else auc > 0.8


@pytest.mark.parametrize("kind", MODEL_KINDS)
def test_save_and_load_preserves_scores(spark, models, train, tmp_path, kind):
    save_fitted(spark, models[kind], str(tmp_path))
    reloaded = load_fitted(spark, str(tmp_path))
    assert_same_table(
        reloaded.score(train, frozen=True), models[kind].score(train, frozen=True)
    )


def test_fit_is_independent_of_input_partitioning(models, train):
    refitted = RiskClassifier(SYNTHETIC_SETTINGS, "forest").fit(
        checkpoint(train.repartition(5))
    )
    assert_same_table(
        refitted.transform(train), models["forest"].score(train, frozen=True)
    )


def test_resampling_updates_class_sizes_and_balanced_weights(train, prepared):
    original_sizes = ClassSizes.of(train, "y")
    train_sets = {
        method: prepared.training_sets(Resampling(method, 0.5))[0]
        for method in ("none", "under", "over")
    }
    assert train_sets["none"].sizes == original_sizes
    assert train_sets["under"].sizes == (
        2 * original_sizes.n_positive,
        original_sizes.n_positive,
    )
    assert train_sets["over"].sizes.n_negative < original_sizes.n_negative
    for train_set in train_sets.values():
        weights = (
            train_set.examples("balanced").toPandas().groupby("label").weight.sum()
        )
        assert weights.tolist() == pytest.approx([train_set.sizes.total / 2] * 2)


def test_oversampled_rows_are_stored_compressed(prepared):
    input_files = prepared.training_sets(Resampling("over", 0.5))[0].rows.inputFiles()
    assert input_files and all(path.endswith(".zstd.parquet") for path in input_files)


def test_folds_round_trip_with_one_stored_column_per_feature(spark):
    columns = (
        "id",
        "id % 2 AS y",
        "int(id < 4) AS batch_no",
        "id / 3 AS a",
        "nullif(id, 5) AS b",
    )
    df = spark.range(8).selectExpr(*columns).select("*", assemble_features(["a", "b"]))
    first_fold, _ = TrainingSet.of_batches(
        df, ["a", "b"], "id", "y", [ClassSizes(2, 2)] * 2
    )
    assert collect_column(first_fold.rows, training_set.FEATURES_COLUMN) == [
        [n / 3, None if n == 5 else n] for n in range(4, 8)
    ]
    stored_df = spark.read.parquet(first_fold.rows.inputFiles()[0])
    assert [data_type for _, data_type in stored_df.dtypes] == [
        "bigint",
        "double",
        "double",
        "double",
    ]


@pytest.mark.parametrize("c", [0.01, 100.0])
def test_logistic_fit_converges_with_unscaled_and_collinear_features(train, c):
    features = ["signal", "amount", "twice", "constant"]
    df = (
        nan_to_null(train)
        .selectExpr("*", "2 * signal AS twice", "7D AS constant")
        .select("*", assemble_features(features))
    )
    model = LogisticModel.fit(TrainingSet.of(df, features, "id", "y"), c)
    pdf = df.toPandas()
    assert (
        np.abs(logistic_gradient(pdf[features], pdf.y, dict(model.terms), c)).max()
        < 1e-8
    )


def test_logistic_fit_converges_with_shuffle_aggregation(train, monkeypatch):
    monkeypatch.setattr(newton, "MAX_FETCHED_SUMS", 0)
    monkeypatch.setattr(training_set, "MIN_CELLS_PER_TASK", 2000)
    features = ["signal", "noise"]
    df = nan_to_null(train).select("*", assemble_features(features))
    model = LogisticModel.fit(TrainingSet.of(df, features, "id", "y"), 0.01)
    pdf = df.toPandas()
    assert (
        np.abs(logistic_gradient(pdf[features], pdf.y, dict(model.terms), 0.01)).max()
        < 1e-6
    )


def test_fit_raises_on_non_convergence(prepared):
    with pytest.raises(ArithmeticError, match="did not converge in 2 passes"):
        RiskModel.fit_prepared(
            prepared, prepared.training_set(), "logistic", {"max_passes": 2}
        )


def test_sparse_and_dense_one_hot_scores_match(spark, train, tmp_path):
    train_df = checkpoint(train.selectExpr("*", "string(id % 23 + y) AS branch"))
    scoring_df = train_df.selectExpr("* EXCEPT (branch)", "string(id % 30) AS branch")

    def fit_model(encoder, kind="logistic"):
        return RiskModel.fit(
            train_df,
            kind,
            SYNTHETIC_SETTINGS.updated(
                {"encoding": {"target": [], encoder: ["kind", "branch"]}}
            ),
        )

    save_fitted(spark, fit_model("sparse_one_hot"), str(tmp_path))
    sparse = load_fitted(spark, str(tmp_path))
    dense = fit_model("one_hot")
    assert (
        len(sparse.features) == 5
        and len(sparse.classifier.terms) == len(dense.classifier.terms) == 31
    )
    scores = [
        collect_column(model.score(scoring_df, frozen=True), "score")
        for model in (sparse, dense)
    ]
    np.testing.assert_allclose(*scores, atol=1e-8)
    with pytest.raises(
        ValueError, match="another encoding than sparse_one_hot for oneh__kind"
    ):
        fit_model("sparse_one_hot", "forest")


def test_logistic_fit_converges_with_high_cardinality_feature(spark):
    df = checkpoint(
        spark.range(60_000).selectExpr(
            "id", "int(hash(id) % 4 = 0) AS y", "id % 20000 AS employer"
        )
    )
    settings = Settings("id", "y", encoding=EncodingRules(sparse_one_hot=["employer"]))
    model = RiskModel.fit(
        df,
        "logistic",
        settings.updated({"parameters": {"logistic": {"class_weight": None}}}),
    )
    scored_pdf = model.score(df, frozen=True).toPandas()
    expected_coefficients = (
        0.1 * (scored_pdf.y - scored_pdf.score).groupby(scored_pdf.oneh__employer).sum()
    )
    np.testing.assert_allclose(
        model.classifier.by_place["oneh__employer"], expected_coefficients, atol=1e-9
    )


@pytest.mark.parametrize("kind", ["forest", "boosted"])
def test_distributed_tree_training_is_deterministic(train, monkeypatch, kind):
    monkeypatch.setattr(training_set, "MIN_CELLS_PER_TASK", 1000)
    scores = []
    for df in (train, checkpoint(train.repartition(5))):
        prepared = PreparedTable.fit(df, SYNTHETIC_SETTINGS)
        assert (train_set := prepared.training_set()).n_tasks > 2
        model = RiskModel.fit_prepared(
            prepared, train_set, kind, SYNTHETIC_SETTINGS.parameters[kind]
        )
        scores.append(model.score(train, frozen=True))
    assert_same_table(*scores)


def test_task_size_grows_before_task_count():
    small, large, huge = (
        training_set._task_count(n_rows * 71)
        for n_rows in (70_000, 700_000, 700_000_000)
    )
    assert 1 < small <= large < 2 * small
    assert 700_000_000 * 71 / huge <= training_set.MAX_CELLS_PER_TASK


def test_fits_exceeding_cache_budget_run_sequentially(prepared, monkeypatch):
    active_learners = []
    concurrency_levels = []
    original_fit = tree_models._Boosted.fit

    def spy_fit(learner, df):
        active_learners.append(learner)
        concurrency_levels.append(len(active_learners))
        model = original_fit(learner, df)
        active_learners.remove(learner)
        return model

    monkeypatch.setattr(tree_models._Boosted, "fit", spy_fit)
    monkeypatch.setattr(tree_models, "FITTED_CELLS_PER_CORE", 1)
    fit_each("boosted", [prepared.training_set()] * 3, {"n_trees": 1}, seed=1)
    assert concurrency_levels == [1, 1, 1]


def test_depth_comparison_reuses_persisted_training_data(spark, train, monkeypatch):
    persisted_flags = []
    original_fit = depths.fit_classifier

    def spy_fit(kind, train_set, *args):
        persisted_flags.append(train_set.layout.storageLevel.useDisk)
        return original_fit(kind, train_set, *args)

    monkeypatch.setattr(depths, "fit_classifier", spy_fit)
    table = SimpleNamespace(train=train, validation=train)
    workspace = SimpleNamespace(
        spark=spark,
        load_training_table=lambda: table,
        write_reports=lambda _, reports: reports,
    )
    settings = SYNTHETIC_SETTINGS.updated(
        {"searches": {"forest": {"grid": {"max_depth": [1, 2]}}}}
    )
    assert depths.compare_depths(
        workspace, settings, {"forest": {}}
    ).count() == 2 and persisted_flags == [True, True]


def test_training_set_rejects_single_class(train):
    with pytest.raises(ValueError, match="Both classes"):
        TrainingSet.of(
            train.where("y = 0").select("*", assemble_features(["noise"])),
            ["noise"],
            "id",
            "y",
        )


def expected_tree_output(nodes, node, row, known_features, leaf_output):
    if node["leftChild"] < 0:
        return leaf_output(node)
    feature, (threshold,) = (
        node["split"]["featureIndex"],
        node["split"]["leftCategoriesOrThreshold"],
    )
    children = [nodes[node["leftChild"]], nodes[node["rightChild"]]]
    if feature in known_features:
        children = [children[int(row[feature] > threshold)]]
    outputs = [
        expected_tree_output(nodes, child, row, known_features, leaf_output)
        for child in children
    ]
    return np.average(outputs, weights=[child["rawCount"] for child in children])


@pytest.mark.parametrize("kind", ["forest", "boosted"])
@pytest.mark.parametrize("n_rows", [2, 200])
def test_contributions_match_shapley_values_and_sum_to_model_output(
    models, held_out, tmp_path, kind, n_rows
):
    model = models[kind]
    model.classifier.trees.save(str(tmp_path / "trees"))
    trees = {}
    for record in pq.read_table(tmp_path / "trees" / "data").to_pylist():
        trees.setdefault(record["treeID"], {})[record["nodeData"]["id"]] = record[
            "nodeData"
        ]
    weights = model.classifier.trees.treeWeights

    def leaf_output(node):
        if kind == "boosted":
            return 2 * node["prediction"]
        return node["impurityStats"][1] / sum(node["impurityStats"]) / len(trees)

    def evaluate_coalition(row, coalition):
        outputs = {
            tree_id: expected_tree_output(tree, tree[0], row, coalition, leaf_output)
            for tree_id, tree in trees.items()
        }
        return sum(weights[tree_id] * output for tree_id, output in outputs.items())

    shap_pdf = model.explain(held_out.where(f"id < {n_rows}")).toPandas()
    assert len(shap_pdf) == n_rows * len(model.features)
    for _, row_shap in shap_pdf[shap_pdf.id < 5].groupby("id"):
        row_shap = row_shap.set_index("feature").loc[model.features]
        row, marginal_sums = row_shap.feature_value.tolist(), np.zeros(len(row_shap))
        for order in permutations(range(len(row))):
            marginal_sums[list(order)] += np.diff(
                [evaluate_coalition(row, order[:size]) for size in range(len(row) + 1)]
            )
        np.testing.assert_allclose(
            row_shap.contribution, marginal_sums / math.factorial(len(row)), atol=1e-12
        )

    per_row = shap_pdf.groupby("id").agg(
        {"contribution": "sum", "base_value": "first", "score": "first"}
    )
    output = (
        np.log(per_row.score / (1 - per_row.score))
        if kind == "boosted"
        else per_row.score
    )
    np.testing.assert_allclose(
        per_row.base_value + per_row.contribution, output, atol=1e-9
    )


def test_importance_is_mean_absolute_contribution(models, held_out):
    ranked_pdf = (
        models["boosted"]
        .feature_importance(held_out, n_top=2)
        .orderBy("place")
        .toPandas()
    )
    shap_pdf = models["boosted"].explain(held_out).toPandas()
    mean_abs_shap = (
        shap_pdf.contribution.abs().groupby(shap_pdf.feature).mean().nlargest(2)
    )
    assert (
        ranked_pdf.feature.tolist() == mean_abs_shap.index.tolist()
        and ranked_pdf.feature[0] == "remainder__signal"
    )
    np.testing.assert_allclose(ranked_pdf.mean_abs_contribution, mean_abs_shap)
    np.testing.assert_allclose(
        ranked_pdf.importance, mean_abs_shap / mean_abs_shap.max()
    )


def test_importance_aggregates_per_partition_without_exploding_contributions(
    models, held_out, monkeypatch
):
    monkeypatch.setattr(tree_models.TreeEnsemble, "_with_contributions", None)
    importance = models["forest"].feature_importance
    assert_same_table(
        importance(held_out.where("id < 7").union(held_out.where("id >= 7"))),
        importance(held_out),
    )
    assert importance(held_out.limit(0)).isEmpty()


def test_redundancy_is_attributed_to_top_ranked_retained_correlated_feature():
    importances = {"a": 1.0, "b": 0.9, "c": 0.8, "d": 0.01, "e": 0.009}
    ranking = [
        Row(feature=name, importance=importances[name], place=rank)
        for rank, name in enumerate(importances, 1)
    ]
    correlations = {
        frozenset(pair): r
        for pair, r in {
            "ab": -0.8,
            "bc": 0.9,
            "cd": 0.99,
            "ad": 0.75,
            "ae": 0.9,
        }.items()
    }
    assert [
        decision[3:]
        for decision in select_features(ranking, correlations, FeaturePruning())
    ] == [
        ("kept", None, None),
        ("redundant", "a", -0.8),
        ("kept", None, None),
        ("redundant", "a", 0.75),
        ("weak", None, None),
    ]
    null_importances = [
        Row(feature=name, importance=None, place=rank)
        for rank, name in enumerate("ab", 1)
    ]
    assert [
        decision[3]
        for decision in select_features(
            null_importances, correlations, FeaturePruning()
        )
    ] == ["kept", "redundant"]


def test_explain_rejects_linear_model(models, held_out):
    with pytest.raises(ValueError, match="Only tree models"):
        models["logistic"].explain(held_out)


def test_pipeline_save_and_load_preserves_all_fitted_state(
    train, tmp_path, monkeypatch
):
    monkeypatch.setattr(lookup, "INLINE_LIMIT_BYTES", 0)
    categorical_encodings = {
        encoder: ["kind"] for encoder in ("one_hot", "frequency", "ordinal")
    }
    settings = SYNTHETIC_SETTINGS.updated(
        {
            "cleaning": {"fills": {"noise": "prior"}, "rare": {"kind": (20, "Other")}},
            "encoding": {
                "scale": ["noise"],
                "bins": ["amount"],
                **categorical_encodings,
            },
        }
    )
    pipeline_model = Pipeline(
        stages=[CleaningStage(settings), EncodingStage(settings)]
    ).fit(train)
    pipeline_model.save(str(tmp_path / "pipeline"))
    assert_same_table(
        PipelineModel.load(str(tmp_path / "pipeline")).transform(train),
        pipeline_model.transform(train),
    )


def test_recode_label_maps_known_values_and_rejects_unknown(table):
    df = table("id long, y string", enumerate(["yes", "no", "maybe"]))
    settings = replace(SYNTHETIC_SETTINGS, label_codes={"yes": 1, "no": 0})
    assert collect_column(recode_label(df.where("id < 2"), settings), "y") == [1, 0]
    with pytest.raises(ValueError, match="such as 'maybe'"):
        recode_label(df, settings)


def test_applied_parameters_reports_effective_values():
    applied = applied_parameters(
        "boosted", {"row_share": 0.5, "redraw_every": 0, "l2": 5}
    )
    assert applied["row_share"] == 1 and "l2" not in applied
    unsupported = {"max_leaves": 20, "min_split_rows": 75}
    applied = applied_parameters(
        "forest", {"max_depth": 10, "min_leaf_rows": 4, **unsupported}
    )
    assert (applied["max_depth"], applied["min_leaf_rows"]) == (10, 4)
    for kind, parameters in [("boosted", {"depht": 3}), ("deep net", {})]:
        with pytest.raises(ValueError, match="Unknown"):
            applied_parameters(kind, parameters)
