"""Binary classification metrics for scores against 0/1 labels.

Every function takes rows with a non-null ``score`` and a label column, and first aggregates them to counts per
distinct score, so tied scores add no cost and share a single point on a curve.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.functions import sql
from tabrisk.functions.scalars import array_literal
from tabrisk.operators.frames import column, create_small_dataframe
from tabrisk.operators.ordering import (
    RANGE_ID_COLUMN,
    materialize_ranges,
    with_running_totals,
    rank_top_n,
    with_lead_values,
    with_range_id,
)

METRICS = ("accuracy", "f1", "precision", "recall", "roc_auc")
DEFAULT_THRESHOLD = 0.5

_CROSS_RANGE_CONCORDANT_PAIRS = f"""
    aggregate(
        sort_array(collect_list(struct({RANGE_ID_COLUMN}, positives, negatives))),
        struct(0D AS wins, 0D AS below),
        (so_far, next) -> struct(so_far.wins + next.positives * so_far.below, so_far.below + next.negatives)
    ).wins
"""


def prediction(threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Return the predicted label: 1 if ``score`` is at least the threshold, else 0."""
    return (F.col("score") >= threshold).cast("int")


def _count_labels_by_score(
    scored_df: DataFrame, label_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    counts = (
        F.count_if(column(label_col) == value).alias(name)
        for value, name in enumerate(["negatives", "positives"])
    )
    return scored_df.groupBy(*group_cols, "score").agg(*counts)


def _count_concordant_pairs(
    counts_df: DataFrame, group_cols: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum the count columns per group and add ``wins``, the number of pairs where the positive outscores the negative.

    Pairs within a score range are counted by a window over that range. Pairs across ranges are derived from
    the range totals, which have one row per shuffle partition. A tied pair counts as 0.5.
    """
    totals = [F.sum(name).alias(name) for name in ("positives", "negatives", *sum_cols)]
    negatives_below = (
        F.sum("negatives").over(
            Window.partitionBy(*group_cols, RANGE_ID_COLUMN).orderBy("score")
        )
        - F.col("negatives") / 2
    )
    return (
        with_range_id(counts_df, [*group_cols, "score"])
        .withColumn("wins", F.col("positives") * negatives_below)
        .groupBy(*group_cols, RANGE_ID_COLUMN)
        .agg(F.sum("wins").alias("wins"), *totals)
        .groupBy(*group_cols)
        .agg(F.expr(f"sum(wins) + {_CROSS_RANGE_CONCORDANT_PAIRS} AS wins"), *totals)
    )


def classification_metrics(
    scored_df: DataFrame,
    label_col: str,
    group_cols: Sequence[str] = (),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute ``n_rows``, accuracy, F1, precision, recall and the exact ROC AUC, grouped by ``group_cols``.

    A zero denominator gives 0, except that ROC AUC is null when a class is absent.
    """
    predicted = prediction(threshold)
    counts_df = _count_labels_by_score(scored_df, label_col, group_cols).withColumns(
        {"tp": predicted * F.col("positives"), "fp": predicted * F.col("negatives")}
    )
    return _count_concordant_pairs(counts_df, group_cols, ["tp", "fp"]).selectExpr(
        *group_cols,
        "coalesce(positives + negatives, 0) AS n_rows",
        "coalesce(try_divide(tp + negatives - fp, positives + negatives), 0) AS accuracy",
        "coalesce(try_divide(2 * tp, tp + fp + positives), 0) AS f1",
        "coalesce(try_divide(tp, tp + fp), 0) AS precision",
        "coalesce(try_divide(tp, positives), 0) AS recall",
        "try_divide(wins, double(positives) * negatives) AS roc_auc",
    )


def compare_models(
    scored_df: DataFrame,
    label_col: str,
    models: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute metrics, ROC AUC first, for each listed value of the ``model`` column, including models with no rows."""
    metrics_df = _fill_missing_models(
        classification_metrics(scored_df, label_col, ["model"], threshold), models
    )
    return metrics_df.select(
        "model", "n_rows", "roc_auc", "accuracy", "f1", "precision", "recall"
    )


def _fill_missing_models(metrics_df: DataFrame, models: Sequence[str]) -> DataFrame:
    models_df = create_small_dataframe(
        metrics_df.sparkSession, [(model,) for model in models], "model string"
    )
    return models_df.join(metrics_df, "model", "left").fillna(
        0, [name for name in metrics_df.columns if name != "roc_auc"]
    )


def estimate_roc_auc(
    scored_df: DataFrame,
    label_col: str,
    models: Sequence[str],
    max_error: float = 0.002,
) -> DataFrame:
    """Compute exact class counts and ROC AUC within ``max_error`` per ``model``, in one pass without shuffling input rows.

    Each class's scores are summarised by evenly spaced quantiles from a sketch. This shifts each class's distribution
    by less than half of ``max_error``, however the scores cluster, and the AUC by less than the sum of both shifts.
    """
    n_quantiles = math.ceil(4 / max_error)
    midpoints = array_literal(
        [(i + 0.5) / n_quantiles for i in range(n_quantiles)], "array<double>"
    )
    quantiles_df = scored_df.groupBy("model", column(label_col).alias("label")).agg(
        F.count("*").alias("n"),
        F.percentile_approx("score", midpoints, 2 * n_quantiles).alias("scores"),
    )
    counts_df = (
        quantiles_df.select("model", "label", "n", F.explode("scores").alias("score"))
        .groupBy("model", "score")
        .agg(
            F.expr("count_if(label = 0) AS negatives"),
            F.expr("count_if(label = 1) AS positives"),
            F.expr("max(IF(label = 0, n, 0)) AS n_negative"),
            F.expr("max(IF(label = 1, n, 0)) AS n_positive"),
        )
    )
    negatives_below = (
        F.sum("negatives").over(Window.partitionBy("model").orderBy("score"))
        - F.col("negatives") / 2
    )
    estimates_df = (
        counts_df.withColumn("wins", F.col("positives") * negatives_below)
        .groupBy("model")
        .agg(
            F.max("n_positive").alias("n_positive"),
            F.max("n_negative").alias("n_negative"),
            F.expr("try_divide(sum(wins), sum(positives) * sum(negatives)) AS roc_auc"),
        )
    )
    return _fill_missing_models(estimates_df, models)


def confusion_matrix(
    scored_df: DataFrame, label_col: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return ``n_rows`` for all four combinations of ``actual`` and ``predicted``, including zero counts."""
    cells = (
        F.struct(
            F.lit(actual).alias("actual"),
            F.lit(predicted).alias("predicted"),
            F.count_if(
                (column(label_col) == actual) & (prediction(threshold) == predicted)
            ).alias("n_rows"),
        )
        for actual in (0, 1)
        for predicted in (0, 1)
    )
    return scored_df.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))


def roc_curve(scored_df: DataFrame, label_col: str) -> DataFrame:
    """Compute the exact ROC curve from (0, 0), dropping points that lie midway between their two neighbours."""
    order_by = [F.desc("score")]
    partitioned_df = materialize_ranges(
        _count_labels_by_score(scored_df, label_col), order_by
    )
    lead_df = with_lead_values(
        partitioned_df,
        order_by,
        {"next_negatives": "negatives", "next_positives": "positives"},
    )
    cumulative_df, totals = with_running_totals(
        lead_df, order_by, {"fp": "negatives", "tp": "positives"}
    )
    is_first = "fp = negatives AND tp = positives"
    corners_df = cumulative_df.filter(
        f"{is_first} OR NOT (negatives <=> next_negatives AND positives <=> next_positives)"
    )
    numbered_df, _ = with_running_totals(corners_df, order_by, {"point_no": F.lit(1)})
    origin_df = create_small_dataframe(
        scored_df.sparkSession,
        [(0, None, 0, 0)],
        "point_no long, threshold double, fp long, tp long",
    )
    return origin_df.union(
        numbered_df.select("point_no", "score", "fp", "tp")
    ).selectExpr(
        "*",
        f"try_divide(fp, {sql.number(totals['fp'])}) AS fpr",
        f"try_divide(tp, {sql.number(totals['tp'])}) AS tpr",
    )


def pr_curve(scored_df: DataFrame, label_col: str) -> DataFrame:
    """Compute precision and recall at every distinct score, preceded by the endpoint (precision 1, recall 0)."""
    order_by = [F.desc("score")]
    partitioned_df = materialize_ranges(
        _count_labels_by_score(scored_df, label_col), order_by
    )
    cumulative_df, totals = with_running_totals(
        partitioned_df,
        order_by,
        {"fp": "negatives", "tp": "positives", "point_no": F.lit(1)},
    )
    schema = "point_no long, threshold double, precision double, recall double"
    return create_small_dataframe(
        scored_df.sparkSession, [(0, None, 1.0, 0.0)], schema
    ).union(
        cumulative_df.selectExpr(
            "point_no",
            "score",
            "try_divide(tp, tp + fp)",
            f"try_divide(tp, {sql.number(totals['tp'])})",
        )
    )


def rank_models(
    metrics_df: DataFrame, n_models: int, primary_metric: str = "roc_auc"
) -> DataFrame:
    """Rank models (one row per ``model``) by the primary metric, adding ``place``, ``is_best`` and ``is_worst``."""
    ranked_df = rank_top_n(
        metrics_df, [F.desc_nulls_last(primary_metric), "model"], n_models
    )
    return ranked_df.withColumns(
        {"is_best": F.col("place") == 1, "is_worst": F.col("place") == n_models}
    )
