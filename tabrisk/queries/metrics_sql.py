"""DuckDB SQL for the evaluation metrics and curves of the external scores."""

from tabrisk.credit.features import EXTERNAL_SCORE_COLUMNS
from tabrisk.queries.common_sql import APPLICANTS, render_per_column


def _scores_sql(score_column: str, *required_columns: str) -> str:
    not_null_filter = render_per_column(
        "{c} IS NOT NULL", [score_column, *required_columns], " AND "
    )
    return f"(SELECT target, 1 - {score_column} AS score, (score >= 0.5)::INT AS guess FROM {APPLICANTS} WHERE {not_null_filter})"


def _metrics_sql(scores_query: str) -> str:
    """Build SQL for the classification metrics. ROC AUC uses the mean rank of the positives (Mann-Whitney U)."""
    return f"""
        SELECT count(*) AS n_rows,
               coalesce(avg((guess = target)::INT), 0) AS accuracy,
               coalesce(2 * sum(guess * target) / nullif(sum(guess) + sum(target), 0), 0) AS f1,
               coalesce(sum(guess * target) / nullif(sum(guess), 0), 0) AS precision,
               coalesce(sum(guess * target) / nullif(sum(target), 0), 0) AS recall,
               (avg(mid_rank) FILTER (target = 1) - (sum(target) + 1) / 2) / nullif(sum(1 - target), 0) AS roc_auc
        FROM (SELECT *, (rank() OVER (ORDER BY score) + count(*) OVER (ORDER BY score)) / 2 AS mid_rank FROM {scores_query})
    """


SCORE_METRICS = _metrics_sql(_scores_sql("ext_source_3"))

CONFUSION_COUNTS = f"""
    SELECT actual, predicted, count(score) AS n_rows
    FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(actual, predicted)
    LEFT JOIN {_scores_sql("ext_source_3")} ON actual = target AND predicted = guess
    GROUP BY actual, predicted
"""

_CURVE_POINTS = f"""(
    SELECT score AS threshold, sum(sum(1 - target)) OVER falling::BIGINT AS fp,
           sum(sum(target)) OVER falling::BIGINT AS tp
    FROM {_scores_sql("ext_source_2")} GROUP BY score WINDOW falling AS (ORDER BY score DESC)
)"""

ROC_POINTS = f"""
    WITH corners AS (
        SELECT * FROM {_CURVE_POINTS} WINDOW falling AS (ORDER BY threshold DESC)
        QUALIFY coalesce(
            2 * fp <> lag(fp) OVER falling + lead(fp) OVER falling
            OR 2 * tp <> lag(tp) OVER falling + lead(tp) OVER falling,
            true
        )
        UNION ALL SELECT NULL, 0, 0
    )
    SELECT row_number() OVER (ORDER BY threshold DESC NULLS FIRST) - 1 AS point_no, threshold, fp, tp,
           fp / nullif(max(fp) OVER (), 0) AS fpr, tp / nullif(max(tp) OVER (), 0) AS tpr
    FROM corners
"""

PRECISION_RECALL_POINTS = f"""
    SELECT row_number() OVER (ORDER BY threshold DESC) AS point_no, threshold, tp / (tp + fp) AS precision,
           tp / nullif(max(tp) OVER (), 0) AS recall
    FROM {_CURVE_POINTS}
    UNION ALL SELECT 0, NULL, 1, 0
"""

_METRICS_PER_MODEL = " UNION ALL ".join(
    f"SELECT '{column}' AS model, * FROM ({_metrics_sql(_scores_sql(column, *EXTERNAL_SCORE_COLUMNS))})"
    for column in EXTERNAL_SCORE_COLUMNS
)

RANKED_SCORES = f"""
    SELECT model, n_rows, roc_auc, accuracy, f1, precision, recall,
           row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model)::INT AS place,
           place = 1 AS is_best, place = 3 AS is_worst
    FROM ({_METRICS_PER_MODEL})
"""
