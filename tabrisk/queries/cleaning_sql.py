"""DuckDB SQL for the cleaning queries."""

from tabrisk.credit.recipe import CLEANING, ENCODING, FEATURE_FILLS
from tabrisk.queries.cleaning import CLEANED_OVERVIEW, MONEY_COLUMNS
from tabrisk.queries.common_sql import APPLICANTS, render_per_column, table
from tabrisk.queries.features_sql import ENRICHED_APPLICANTS, enrich_sql
from tabrisk.queries.inputs_sql import PARSE_DECIMAL


def _mode_sql(column: str, source: str) -> str:
    return f"(SELECT {column} FROM {source} WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"


def _clip_sql(
    column: str, source: str, lower: float = 0.01, upper: float = 0.99
) -> str:
    low, high = (
        f"(SELECT quantile_cont({column}::DOUBLE, {quantile}) FROM {source})"
        for quantile in (lower, upper)
    )
    return f"CASE WHEN {column} < {low} THEN {low} WHEN {column} > {high} THEN {high} ELSE {column} END AS {column}"


def _map_codes_sql(query: str, nullify_nan_strings: bool) -> str:
    nullif_exprs = render_per_column(
        ", nullif({c}, 'NaN') AS {c}",
        ENCODING.target if nullify_nan_strings else [],
        "",
    )
    return f"""
        SELECT * REPLACE (
            CASE code_gender WHEN 'F' THEN 1 WHEN 'M' THEN 0 WHEN 'XNA' THEN 0 END::BIGINT AS code_gender,
            CASE flag_own_car WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END::BIGINT AS flag_own_car,
            nullif(days_employed, 365243) AS days_employed {nullif_exprs}
        ) FROM ({query})
    """


def _impute_sql(column: str, rule: object) -> str:
    statistics = {
        "mean": f"(SELECT avg({column}) FROM learned)",
        "median": f"(SELECT quantile_cont({column}, 0.5) FROM learned)",
        "mode": _mode_sql(column, "learned"),
    }
    expr = f"coalesce({column}, {statistics.get(rule, repr(rule))})"
    return (
        f"trunc({expr})::BIGINT AS {column}"
        if column in CLEANING.casts
        else f"{expr} AS {column}"
    )


def cleaned(query: str, stats_query: str | None = None) -> str:
    """Build SQL that applies the default cleaning rules, using statistics from ``stats_query`` or else ``query``."""
    impute_exprs = ", ".join(
        _impute_sql(name, rule)
        for name, rule in FEATURE_FILLS.items()
        if rule is not None
    )
    return f"""
        WITH learned AS MATERIALIZED ({_map_codes_sql(stats_query or query, True)}),
             learned_filled AS (SELECT {_impute_sql("days_credit_update_min", "mean")} FROM learned)
        SELECT * REPLACE ({_clip_sql("days_credit_update_min", "learned_filled")})
        FROM (SELECT * REPLACE ({impute_exprs}) FROM {f"({_map_codes_sql(query, True)})" if stats_query else "learned"})
    """


def clean_without_imputation_sql(query: str) -> str:
    """Build SQL that applies the default cleaning rules to enriched rows, skipping imputation and casts."""
    return f"""
        WITH mapped AS MATERIALIZED ({_map_codes_sql(query, False)})
        SELECT * REPLACE ({_clip_sql("days_credit_update_min", "mapped")}) FROM mapped
    """


CLEANED_FEATURES = (
    f"SELECT {', '.join(CLEANED_OVERVIEW)} FROM ({cleaned(ENRICHED_APPLICANTS)})"
)

UNIMPUTED_FEATURES = f"SELECT {', '.join(CLEANED_OVERVIEW)} FROM ({clean_without_imputation_sql(ENRICHED_APPLICANTS)})"

NEW_BATCH_CLEANED_WITH_TRAINING_STATS = f"""
    SELECT {", ".join(name for name in CLEANED_OVERVIEW if name != "target")}
    FROM ({cleaned(enrich_sql("new_applications", "applications"), ENRICHED_APPLICANTS)})
"""

_WHITESPACE_PATTERN = r"[\s\v\pZ\x1c-\x1f\x85]+"
_STRIP_CURRENCY = f"regexp_replace(regexp_replace({{c}}, '[$,]', '', 'g'), '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"
_AMOUNTS = render_per_column(
    render_per_column(PARSE_DECIMAL, [_STRIP_CURRENCY]) + " AS {c}", MONEY_COLUMNS
)

PARSED_AMOUNTS = f"SELECT sk_id_curr, {_AMOUNTS} FROM application_forms"

CLEANED_FORMS = f"""
    WITH surviving AS (
        SELECT sk_id_curr, code_gender, nullif(occupation_type, 'NaN') AS occupation_type,
               nullif(days_employed, 365243) AS days_employed, {render_per_column("nullif({c}, 'NaN') AS {c}", MONEY_COLUMNS)}
        FROM application_forms WHERE code_gender <> 'NaN'
    ), filled AS (
        SELECT * REPLACE (
            coalesce(days_employed, avg(days_employed) OVER ()) AS days_employed,
            coalesce(occupation_type, 'Unknown') AS occupation_type, coalesce(amt_annuity, '$0') AS amt_annuity
        ) FROM surviving
    ), parsed AS (SELECT * REPLACE ({_AMOUNTS}) FROM filled)
    SELECT * REPLACE (
        CASE WHEN 100 * count(*) OVER (PARTITION BY occupation_type) <= count(*) OVER () THEN 'Other'
             ELSE occupation_type END AS occupation_type,
        trunc(days_employed)::BIGINT AS days_employed,
        {_clip_sql("amt_income_total", "parsed")}
    ) FROM parsed
"""

MAPPED_CODES = """
    SELECT sk_id_curr,
           CASE f.code_gender WHEN 'F' THEN '1' WHEN 'M' THEN '0' WHEN 'XNA' THEN '0'
                ELSE f.code_gender END AS code_gender,
           CASE flag_own_car WHEN 'Y' THEN '1' WHEN 'N' THEN '0' ELSE flag_own_car END AS flag_own_car,
           nullif(days_employed, 365243) AS days_employed,
           CASE f.code_gender WHEN 'F' THEN 1 WHEN 'M' THEN 0 WHEN 'XNA' THEN 0 END::BIGINT AS gender_lookup
    FROM application_forms AS f
"""

IMPUTED_BY_RULE = f"""
    WITH surviving AS (
        SELECT * REPLACE (nullif(occupation_type, 'NaN') AS occupation_type)
        FROM {APPLICANTS} WHERE ext_source_3 IS NOT NULL
    )
    SELECT sk_id_curr, target,
           coalesce(amt_annuity, (SELECT avg(amt_annuity) FROM {APPLICANTS})) AS amt_annuity,
           ext_source_3,
           coalesce(amt_req_credit_bureau_year, avg(amt_req_credit_bureau_year) OVER ()) AS amt_req_credit_bureau_year,
           coalesce(apartments_avg, quantile_cont(apartments_avg, 0.5) OVER ()) AS apartments_avg,
           coalesce(occupation_type, {_mode_sql("occupation_type", "surviving")}) AS occupation_type,
           coalesce(ext_source_1, -1) AS ext_source_1
    FROM surviving
"""


def _merge_rare_categories_sql(column: str, threshold_pct: float) -> str:
    is_rare = f"100 * count(*) OVER (PARTITION BY {column}) <= {threshold_pct} * count({column}) OVER ()"
    return f"CASE WHEN {column} IS NOT NULL AND {is_rare} THEN 'Other' ELSE {column} END AS {column}"


RARE_CATEGORIES_MERGED = f"""
    SELECT sk_id_curr, {_merge_rare_categories_sql("occupation_type", 0.75)}, {_merge_rare_categories_sql("organization_type", 1)} FROM {APPLICANTS}
"""

CAST_CREDITS = f"""
    SELECT sk_id_bureau, TRY_CAST(trunc(amt_credit_sum_debt) AS BIGINT) AS amt_credit_sum_debt,
           days_credit::DOUBLE AS days_credit, days_credit_update::VARCHAR AS days_credit_update,
           credit_day_overdue <> 0 AS credit_day_overdue, credit_type <> '' AS credit_type
    FROM {table("bureau")}
"""

CLIPPED_CREDITS = f"""
    WITH credits AS {table("bureau")}
    SELECT sk_id_bureau, {_clip_sql("days_credit_update", "credits")}, {_clip_sql("amt_credit_sum_debt", "credits")},
           {_clip_sql("days_credit_enddate", "credits", lower=0)}
    FROM credits
"""

TRIMMED_APPLICANTS = f"""
    SELECT sk_id_curr, target, ext_source_2, quantile_cont(ext_source_2, 0.01) OVER () AS lower_bound,
           quantile_cont(ext_source_2, 0.999) OVER () AS upper_bound
    FROM {APPLICANTS} QUALIFY ext_source_2 BETWEEN lower_bound AND upper_bound
"""
