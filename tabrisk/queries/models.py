"""Training, tuning, evaluating and explaining the default-risk models.

Queries default to ``QUICK_SETTINGS``; pass ``DEFAULT_SETTINGS`` for full-size models and the full parameter grids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.credit.features import APPLICANT_KEY, LABEL, EXTERNAL_SCORE_COLUMNS
from tabrisk.credit.recipe import QUICK_SETTINGS, SEARCHES
from tabrisk.models.linear import LogisticModel, PriorGuesser
from tabrisk.models.preparation import PreparedTable, clean_batch
from tabrisk.models.risk_model import RiskModel
from tabrisk.models.settings import Settings
from tabrisk.models.training_set import TrainingSet, assemble_features
from tabrisk.operators.frames import (
    select_existing_columns,
    create_small_dataframe,
    union_all,
)
from tabrisk.operators.metrics import prediction
from tabrisk.operators.sampling import (
    TRAIN,
    VALIDATION,
    ClassSizes,
    stratified_split,
    undersampled_sizes,
)
from tabrisk.plans import depths, evaluate, experiments, prune
from tabrisk.plans.diagnose import diagnose_errors
from tabrisk.plans.profile import analysis_name
from tabrisk.plans.score import enrich_new_batch
from tabrisk.plans.train import select_model, tune_models, write_coefficients
from tabrisk.queries.common import prepare_workspace, materialize_applicants
from tabrisk.queries.sampling import MATRIX_OVERVIEW
from tabrisk.runtime import checkpoint, run_concurrently, map_concurrently
from tabrisk.sources.tables import ParquetInputs

# Features for a small, interpretable scorecard.
SCORECARD_FEATURES = [
    *EXTERNAL_SCORE_COLUMNS,
    "days_birth",
    "region_rating_client",
    "flag_work_phone",
    "flag_document_3",
]


def baseline_classifier(
    spark: SparkSession, data_dir: str, settings: Settings = QUICK_SETTINGS
) -> DataFrame:
    """Predict randomly from the undersampled training class prior, as a baseline for the other models."""
    labels = materialize_applicants(spark, data_dir)
    split_df = stratified_split(
        labels, APPLICANT_KEY, LABEL, settings.validation_share, settings.seed
    )
    class_sizes = undersampled_sizes(
        ClassSizes.of(split_df.filter(F.col("split") == TRAIN), LABEL),
        settings.resampling.ratio,
    )
    baseline = PriorGuesser.fit(class_sizes, APPLICANT_KEY, settings.seed)
    scored_df = baseline.score(split_df.withColumn("prior", F.lit(baseline.prior)))
    return scored_df.withColumn("prediction", prediction(settings.threshold))


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class-weighted logistic scorecard coefficients, fitted on all applicants for each default ``c`` value."""
    features_df = materialize_applicants(spark, data_dir, *SCORECARD_FEATURES).select(
        "*", assemble_features(SCORECARD_FEATURES)
    )
    training_set = TrainingSet.of(features_df, SCORECARD_FEATURES, APPLICANT_KEY, LABEL)
    models = map_concurrently(
        spark,
        SEARCHES["logistic"].grid["c"],
        lambda c: LogisticModel.fit(training_set, c),
    )
    records = [
        (c, term, coefficient)
        for c, model in models.items()
        for term, coefficient in model.terms
    ]
    return create_small_dataframe(
        spark, records, "c double, term string, coefficient double"
    )


def _score_both_splits(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    kind: str,
    settings: Settings,
) -> DataFrame:
    workspace = prepare_workspace(spark, data_dir, output, settings)
    table = workspace.load_training_table()
    model, validation_df = run_concurrently(
        spark,
        lambda: RiskModel.fit(table.train, kind, settings),
        lambda: clean_batch(table.validation, settings),
    )
    write_coefficients(workspace, model, kind)
    scores_by_split = {
        # The model already stores the training split's statistics, so reuse them.
        TRAIN: model.score(table.train, frozen=True),
        VALIDATION: model.score_matrix(
            model.preparation.encoder.transform(validation_df)
        ),
    }
    return union_all(
        scored_df.select(
            APPLICANT_KEY, LABEL, F.lit(split).alias("split"), "score", "prediction"
        )
        for split, scored_df in scores_by_split.items()
    )


def logistic_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = QUICK_SETTINGS,
) -> DataFrame:
    """Score all applicants with the logistic regression baseline and save its coefficients by feature name."""
    return _score_both_splits(spark, data_dir, output, "logistic", settings)


def forest_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = QUICK_SETTINGS,
) -> DataFrame:
    """Score all applicants with a random forest fitted on the training split."""
    return _score_both_splits(spark, data_dir, output, "forest", settings)


def boosted_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = QUICK_SETTINGS,
) -> DataFrame:
    """Score all applicants with gradient-boosted trees fitted on the training split."""
    return _score_both_splits(spark, data_dir, output, "boosted", settings)


def _run_hyperparameter_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    kind: str,
    settings: Settings,
) -> DataFrame:
    workspace = prepare_workspace(spark, data_dir, output, settings)
    tuning_result = tune_models(workspace, [kind], settings)[kind]
    workspace.save_model(kind, tuning_result.model, workspace.load_training_table())
    return tuning_result.search.candidates


def grid_search_logistic(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = QUICK_SETTINGS,
) -> DataFrame:
    """Return CV metrics for each logistic regression ``c`` value. Save fold metrics and the refitted best model."""
    candidates = _run_hyperparameter_search(
        spark, data_dir, output, "logistic", settings
    )
    return candidates.selectExpr(
        "double(get_json_object(params, '$.c')) AS c", "* EXCEPT (candidate_no, params)"
    )


def random_search_forest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = QUICK_SETTINGS,
) -> DataFrame:
    """Return random search CV metrics for the random forest. Save fold metrics and the refitted best model."""
    return _run_hyperparameter_search(spark, data_dir, output, "forest", settings)


def random_search_boosted(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = QUICK_SETTINGS,
) -> DataFrame:
    """Return random search CV metrics for the boosted trees. Save fold metrics and the refitted best model."""
    return _run_hyperparameter_search(spark, data_dir, output, "boosted", settings)


def train_and_select_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = QUICK_SETTINGS,
) -> DataFrame:
    """Return the leaderboard of all four tuned models. Save the best model unless it is a baseline."""
    return select_model(prepare_workspace(spark, data_dir, output, settings), settings)


def evaluate_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = QUICK_SETTINGS,
    kind: str = "forest",
) -> DataFrame:
    """Return a tuned model's cross-validation and validation metrics, and save its full report."""
    return evaluate.evaluate_model(
        prepare_workspace(spark, data_dir, output, settings), kind, settings
    )["summary"]


def diagnose_model_errors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = QUICK_SETTINGS,
) -> DataFrame:
    """Return an overview of training applicants misclassified by the boosted model. Save the full error analysis."""
    workspace = prepare_workspace(spark, data_dir, output, settings)
    model = RiskModel.fit(workspace.load_training_table().train, "boosted", settings)
    misclassified_df = diagnose_errors(workspace, model, settings.seed)["wrong_rows"]
    return select_existing_columns(
        misclassified_df,
        [
            APPLICANT_KEY,
            "score",
            "actual",
            "predicted",
            *map(analysis_name, MATRIX_OVERVIEW),
        ],
    )


def explain_rows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = QUICK_SETTINGS,
) -> DataFrame:
    """Return each feature's log-odds contribution to the boosted model's score for each new applicant."""
    table = prepare_workspace(spark, data_dir, output, settings).load_training_table()
    model, new_batch = run_concurrently(
        spark,
        lambda: RiskModel.fit(table.train, "boosted", settings),
        lambda: clean_batch(enrich_new_batch(ParquetInputs(spark, data_dir)), settings),
    )
    return model.explain(model.preparation.encoder.transform(new_batch))


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = QUICK_SETTINGS,
) -> DataFrame:
    """Return the ten most important features of each tree model, measured on the full validation split."""
    table = prepare_workspace(spark, data_dir, output, settings).load_training_table()
    prepared, validation_df = run_concurrently(
        spark,
        lambda: PreparedTable.fit(table.train, settings),
        lambda: clean_batch(table.validation, settings),
    )
    training_set, validation_matrix = run_concurrently(
        spark,
        prepared.training_set,
        lambda: checkpoint(prepared.preparation.encoder.transform(validation_df)),
    )

    def compute_importance(kind: str) -> DataFrame:
        model = RiskModel.fit_prepared(
            prepared, training_set, kind, settings.parameters.get(kind, {})
        )
        return model.feature_importance(validation_matrix).select(
            F.lit(kind).alias("model"), "*"
        )

    return union_all(
        map_concurrently(spark, ["forest", "boosted"], compute_importance).values()
    )


def prune_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = QUICK_SETTINGS,
) -> DataFrame:
    """Flag the boosted model's features as kept, weak or redundant. Save the pruned model and its feature list."""
    return prune.prune_features(
        prepare_workspace(spark, data_dir, output, settings), settings
    )


def tree_depth_comparison(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = QUICK_SETTINGS,
    n_trees: int | None = 20,
) -> DataFrame:
    """Compare both tree models at every depth in their grids. Pass ``n_trees=None`` for full-size ensembles."""
    fixed_params = {
        kind: {**params, "n_trees": n_trees or params["n_trees"]}
        for kind, params in depths.FIXED_PARAMS.items()
    }
    return depths.compare_depths(
        prepare_workspace(spark, data_dir, output, settings), settings, fixed_params
    )


def resampling_comparison(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = QUICK_SETTINGS,
) -> DataFrame:
    """Compare per-fold ROC AUC for no resampling, three undersampling ratios and synthetic oversampling."""
    return experiments.compare_resampling(
        prepare_workspace(spark, data_dir, output, settings), settings
    )


def feature_ablation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = QUICK_SETTINGS,
) -> DataFrame:
    """Measure the change in cross-validated ROC AUC when each feature group is dropped."""
    return experiments.ablate_features(
        prepare_workspace(spark, data_dir, output, settings), settings
    )


def preprocessing_comparison(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = QUICK_SETTINGS,
) -> DataFrame:
    """Compare imputation, rare-category, clipping and encoding variants with the defaults and report which to keep."""
    return experiments.compare_preprocessing(
        prepare_workspace(spark, data_dir, output, settings), settings
    )
