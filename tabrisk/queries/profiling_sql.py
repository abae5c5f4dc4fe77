"""DuckDB SQL for the exploratory reports."""

from tabrisk.credit.recipe import FEATURE_FILLS
from tabrisk.plans.profile import HISTOGRAMS
from tabrisk.queries.cleaning_sql import clean_without_imputation_sql
from tabrisk.queries.common_sql import APPLICANTS, render_per_column
from tabrisk.queries.encoding_sql import (
    PASSTHROUGH_FEATURES,
    unpivot_sql,
    matrix,
    get_matrix_columns,
)
from tabrisk.queries.features_sql import ENRICHED_APPLICANTS, ENRICHED_NEW_APPLICANTS

_SHARED_CTES = f"""
    WITH cells AS MATERIALIZED ({unpivot_sql(matrix("pass"), "sk_id_curr, target", get_matrix_columns("pass"))}),
    gaps AS MATERIALIZED (
        SELECT sk_id_curr, unnest({list(FEATURE_FILLS)}) AS feature,
               unnest([{render_per_column("({c} IS NULL)::INT", FEATURE_FILLS)}]) AS gap
        FROM ({clean_without_imputation_sql(ENRICHED_APPLICANTS)})
    )
"""

_STATISTICS = """
    SELECT feature, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
           quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
           max(x) AS max_value
    FROM (SELECT feature, feature_value AS x FROM cells) GROUP BY feature
"""

_MISSING = """
    SELECT feature, sum(gap)::BIGINT AS n_missing, avg(gap) AS missing_share,
           row_number() OVER (ORDER BY sum(gap) DESC, feature)::INT AS place, place <= 15 AS is_top
    FROM gaps GROUP BY feature HAVING sum(gap) > 0
"""

_MOST_MISSING = f"(SELECT feature FROM ({_MISSING}) WHERE is_top AND missing_share < 1)"

_MISSING_CORRELATIONS = f"""
    SELECT a.feature AS feature_a, b.feature AS feature_b, corr(a.gap, b.gap) AS r,
           sum(a.gap * b.gap)::BIGINT AS n_both_missing
    FROM gaps AS a JOIN gaps AS b ON a.sk_id_curr = b.sk_id_curr AND a.feature < b.feature
    WHERE a.feature IN {_MOST_MISSING} AND b.feature IN {_MOST_MISSING}
    GROUP BY ALL
"""

_PAIRWISE_CORRELATIONS = """
    SELECT feature_a, feature_b, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r,
           count(x) AS n_rows
    FROM (
        SELECT a.feature AS feature_a, IF(b.feature_value IS NULL, NULL, a.feature_value) AS x,
               b.feature AS feature_b, IF(a.feature_value IS NULL, NULL, b.feature_value) AS y
        FROM cells AS a JOIN cells AS b ON a.sk_id_curr = b.sk_id_curr AND a.feature < b.feature
    )
    GROUP BY ALL
"""

_STRONG_CORRELATIONS = f"SELECT * FROM ({_PAIRWISE_CORRELATIONS}) WHERE round(abs(r), 9) > 0.7 AND round(abs(r), 9) < 1"

_LABEL_CORRELATIONS = """
    SELECT *, row_number() OVER (ORDER BY round(abs_r, 9) DESC NULLS LAST, feature)::INT AS place
    FROM (SELECT feature, nullif(abs(corr(feature_value, target)), 'NaN'::DOUBLE) AS abs_r FROM cells GROUP BY feature)
    QUALIFY place <= 10
"""

CLASS_BALANCE = f"""
    SELECT CASE target WHEN 1 THEN 'Default' ELSE 'Repaid' END AS class_name, count(*) AS n_rows,
           count(*) / sum(count(*)) OVER () AS share
    FROM {APPLICANTS} WHERE target IN (0, 1) GROUP BY target
"""

_BINS = " UNION ALL ".join(f"""(
    WITH kept AS (
        SELECT feature_value AS x FROM cells WHERE feature = '{spec.column}'
        QUALIFY x BETWEEN quantile_cont(x, {spec.lower_quantile}) OVER ()
                      AND quantile_cont(x, {spec.upper_quantile}) OVER ()
    ), bins AS (
        SELECT unnest(range(1, {spec.n_bins + 1})) AS bin_no, {spec.n_bins} AS k,
               min(x) - 0.5 * (min(x) = max(x))::INT AS low, max(x) + 0.5 * (min(x) = max(x))::INT AS high
        FROM kept HAVING count(*) > 0
    )
    SELECT '{name}' AS histogram, bin_no::INT AS bin_no, low + (high - low) * (bin_no - 1) / k AS lower_edge,
           low + (high - low) * bin_no / k AS upper_edge, count(x) AS n_rows
    FROM bins LEFT JOIN kept ON least(floor(round(k * (x - low) / (high - low), 9)) + 1, k) = bin_no
    GROUP BY ALL
    )""" for name, spec in HISTOGRAMS.items())

FEATURE_STATISTICS = _SHARED_CTES + _STATISTICS
MISSING_RATES = _SHARED_CTES + _MISSING
MISSING_CORRELATIONS = _SHARED_CTES + _MISSING_CORRELATIONS
ALL_CORRELATIONS = _SHARED_CTES + _PAIRWISE_CORRELATIONS
STRONG_CORRELATIONS = _SHARED_CTES + _STRONG_CORRELATIONS
LABEL_CORRELATIONS = _SHARED_CTES + _LABEL_CORRELATIONS
HISTOGRAM_BINS = f"{_SHARED_CTES} SELECT * FROM ({_BINS})"

MATRIX_PREVIEW = f"SELECT * FROM ({matrix('pass')}) ORDER BY sk_id_curr LIMIT 5"

_STATISTIC_NAMES = [
    "n_values",
    "mean_value",
    "std_value",
    "min_value",
    "p25",
    "p50",
    "p75",
    "max_value",
]

ALL_REPORT_METRICS = f"""
    {_SHARED_CTES}
    SELECT 'describe_features' AS report, feature AS item, unnest({_STATISTIC_NAMES}) AS detail,
           unnest([{render_per_column("{c}::DOUBLE", _STATISTIC_NAMES)}]) AS figure FROM ({_STATISTICS})
    UNION ALL SELECT 'missing_profile', feature, 'missing_share', missing_share FROM ({_MISSING}) WHERE is_top
    UNION ALL SELECT 'missing_correlation', feature_a, feature_b, r FROM ({_MISSING_CORRELATIONS})
    UNION ALL SELECT 'strong_correlations', feature_a, feature_b, r FROM ({_STRONG_CORRELATIONS})
    UNION ALL SELECT 'label_correlation', feature, 'abs_r', abs_r FROM ({_LABEL_CORRELATIONS})
    UNION ALL SELECT 'class_balance', class_name, 'share', share FROM ({CLASS_BALANCE})
    UNION ALL SELECT 'feature_histograms', histogram, bin_no::VARCHAR, n_rows FROM ({_BINS})
"""


def _batch_summary_sql(enriched_sql: str) -> str:
    return f"""(
        SELECT feature, avg((feature_value IS NULL)::INT) AS gaps,
               avg(feature_value) AS mean, stddev_samp(feature_value) AS std
        FROM ({unpivot_sql(clean_without_imputation_sql(enriched_sql), "sk_id_curr", PASSTHROUGH_FEATURES)}) GROUP BY feature
    )"""


FEATURE_DRIFT = f"""
    SELECT feature, known.gaps AS train_missing_share, fresh.gaps AS new_missing_share, known.mean AS train_mean,
           fresh.mean AS new_mean, known.std AS train_std,
           (fresh.mean - known.mean) / nullif(known.std, 0) AS mean_shift
    FROM {_batch_summary_sql(ENRICHED_APPLICANTS)} AS known
    JOIN {_batch_summary_sql(ENRICHED_NEW_APPLICANTS)} AS fresh USING (feature)
"""
