"""Profile an enriched table: summary statistics, missing values, correlations, class balance and histograms."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.credit.recipe import DEFAULT_SETTINGS
from tabrisk.models.preparation import Preparation
from tabrisk.models.settings import Settings
from tabrisk.operators import profiling
from tabrisk.operators.cleaning import clean
from tabrisk.operators.frames import union_all
from tabrisk.operators.ordering import take_top_n
from tabrisk.operators.profiling import HistogramSpec
from tabrisk.plans.workspace import Workspace
from tabrisk.runtime import checkpoint, run_concurrently

CLASS_NAMES = {1: "Default", 0: "Repaid"}
PREVIEW_ROWS = 5

# Histograms of the most important model features: matrix column, number of bins, and the quantiles to trim to.
HISTOGRAMS = {
    "ext_source_2": HistogramSpec("pass__ext_source_2", 15, 0.01, 0.999),
    "expected_term": HistogramSpec("pass__expected_term", 15, 0, 0.99),
    "overfinance_amount": HistogramSpec("pass__overfinance_amount", 10, 0.01, 0.99),
    "days_employed": HistogramSpec("pass__days_employed", 15, 0.001, 1),
    "overfinance_amount_full": HistogramSpec("pass__overfinance_amount", 10),
    "targ__occupation_type": HistogramSpec("targ__occupation_type", 25),
}


def analysis_name(feature: str) -> str:
    """Shorten the prefix of a passthrough feature to ``pass__``, which reads better in reports."""
    return feature.replace("remainder__", "pass__", 1)


def with_analysis_names(matrix: DataFrame) -> DataFrame:
    """Rename all columns using ``analysis_name``."""
    return matrix.toDF(*map(analysis_name, matrix.columns))


def build_analysis_matrix(
    enriched_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit cleaning and encoding on a table and return its feature matrix. Checkpoint it before multi-column scans."""
    _, matrix = Preparation.fit_transform(enriched_df, settings)
    return with_analysis_names(matrix)


def clean_without_imputation(
    enriched_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Clean the features without imputing or casting, so that missing values can be analysed."""
    return clean(
        enriched_df, settings.cleaning.keeping_gaps(), settings.key, settings.label
    )


def get_feature_columns(
    df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> list[str]:
    """Return all column names except the key and the label."""
    return [name for name in df.columns if name not in (settings.key, settings.label)]


def compute_missing_correlations(
    unimputed_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute missingness correlations between the 15 features with the most missing values."""
    top_missing_df = profiling.missing_profile(
        unimputed_df, get_feature_columns(unimputed_df, settings)
    ).filter("is_top")
    return profiling.missing_correlation(
        unimputed_df, [row.feature for row in top_missing_df.collect()]
    )


def profile_training_table(
    workspace: Workspace,
    settings: Settings = DEFAULT_SETTINGS,
    train_only: bool = False,
) -> dict[str, DataFrame]:
    """Profile the stored training table, write the reports under ``reports/profile`` and return them by name."""
    table = workspace.load_training_table()
    enriched_df = table.train if train_only else table.rows.drop("split")
    matrix, unimputed_df = run_concurrently(
        workspace.spark,
        lambda: checkpoint(build_analysis_matrix(enriched_df, settings)),
        lambda: clean_without_imputation(enriched_df, settings),
    )
    features = get_feature_columns(matrix, settings)
    histograms = {
        name: spec for name, spec in HISTOGRAMS.items() if spec.column in features
    }
    builders: dict[str, Callable[[], DataFrame]] = {
        "preview": lambda: take_top_n(matrix, [settings.key], PREVIEW_ROWS),
        "describe_features": lambda: profiling.describe(matrix, features),
        "missing_profile": lambda: profiling.missing_profile(
            unimputed_df, get_feature_columns(unimputed_df, settings)
        ),
        "missing_correlation": lambda: compute_missing_correlations(
            unimputed_df, settings
        ),
        "strong_correlations": lambda: profiling.strong_correlations(matrix, features),
        "label_correlation": lambda: profiling.label_correlation(
            matrix, features, settings.label
        ),
        "class_balance": lambda: profiling.class_balance(
            enriched_df, settings.label, CLASS_NAMES
        ),
        "feature_histograms": lambda: profiling.histograms(matrix, histograms),
    }
    return workspace.build_reports("profile", builders)


def combine_report_metrics(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the metrics of the seven reports into one table: ``report``, ``item``, ``detail`` and ``figure``."""
    stats_df = reports["describe_features"]
    top_missing_df = reports["missing_profile"].filter("is_top")
    metrics_by_report = {
        "describe_features": stats_df.unpivot(
            "feature", stats_df.columns[1:], "detail", "figure"
        ),
        "missing_profile": top_missing_df.selectExpr(
            "feature", "'missing_share'", "missing_share"
        ),
        "missing_correlation": reports["missing_correlation"].select(
            "feature_a", "feature_b", "r"
        ),
        "strong_correlations": reports["strong_correlations"].select(
            "feature_a", "feature_b", "r"
        ),
        "label_correlation": reports["label_correlation"].selectExpr(
            "feature", "'abs_r'", "abs_r"
        ),
        "class_balance": reports["class_balance"].selectExpr(
            "class_name", "'share'", "share"
        ),
        "feature_histograms": reports["feature_histograms"].select(
            "histogram", "bin_no", "n_rows"
        ),
    }
    return union_all(
        df.toDF("item", "detail", "figure").select(
            F.lit(name).alias("report"),
            "item",
            F.col("detail").cast("string"),
            F.col("figure").cast("double"),
        )
        for name, df in metrics_by_report.items()
    )
