"""DuckDB SQL for the credit history aggregates and the enriched applicant table."""

from tabrisk.queries.common_sql import render_per_column, table
from tabrisk.queries.features import ENRICHED_OVERVIEW

_CREDITS = f"""
    {table("bureau")} LEFT JOIN (
        SELECT sk_id_bureau, min(months_balance) AS oldest_balance_month,
               max(CASE WHEN status = 'C' THEN 1 ELSE 0 END)::BIGINT AS ever_c
        FROM bureau_balance GROUP BY sk_id_bureau
    ) USING (sk_id_bureau)
"""

CREDIT_HISTORIES = (
    f"SELECT sk_id_bureau, sk_id_curr, oldest_balance_month, ever_c FROM {_CREDITS}"
)

BUREAU_FEATURES = f"""
    SELECT sk_id_curr,
           count(*) FILTER (credit_active = 'Closed') AS credit_closed_cnt_sum,
           count(*) FILTER (credit_active = 'Active') AS credit_active_cnt_sum,
           avg(days_credit) AS days_credit_mean,
           avg(days_credit_enddate) AS days_credit_enddate_mean,
           avg(days_enddate_fact) AS days_enddate_fact_mean,
           avg(amt_credit_sum) AS amt_credit_sum_mean,
           avg(amt_credit_sum_debt) AS amt_credit_sum_debt_mean,
           stddev_samp(amt_credit_sum_debt) AS amt_credit_sum_debt_std,
           avg(amt_credit_sum_limit) AS amt_credit_sum_limit_mean,
           count(*) FILTER (credit_type = 'Consumer credit') AS credit_type_consumer_sum,
           count(*) FILTER (credit_type IS DISTINCT FROM 'Consumer credit') AS credit_type_not_consumer_sum,
           min(days_credit_update) AS days_credit_update_min,
           max(credit_day_overdue) AS credit_day_overdue_max,
           min(oldest_balance_month) AS oldest_balance_month_min,
           avg(ever_c) AS ever_c_mean
    FROM {_CREDITS} WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
"""

_APPLICATIONS_WITH_MEASURES = f"""(
    SELECT * REPLACE (CASE WHEN amt_down_payment > cap THEN cap ELSE amt_down_payment END AS amt_down_payment),
           list_position(['XNA', 'low_action', 'low_normal', 'middle', 'high'], name_yield_group)::BIGINT - 1
               AS yield_score,
           coalesce(amt_application / nullif(amt_credit, 0), 1) AS application_ratio,
           (name_contract_status IS NOT DISTINCT FROM 'Approved')::BIGINT AS cnt_contstatus_approved,
           (name_contract_status IS NOT DISTINCT FROM 'Refused')::BIGINT AS cnt_contstatus_refused,
           (name_contract_status IS NOT DISTINCT FROM 'Canceled')::BIGINT AS cnt_contstatus_canceled
    FROM (SELECT *, quantile_cont(amt_down_payment, 0.9) OVER () AS cap FROM {table("previous_applications")})
)"""

PREVIOUS_APPLICATION_MEASURES = f"""
    SELECT sk_id_prev, sk_id_curr, yield_score, application_ratio, amt_down_payment,
           cnt_contstatus_approved, cnt_contstatus_refused, cnt_contstatus_canceled
    FROM {_APPLICATIONS_WITH_MEASURES}
"""

TOP_GOODS_CATEGORIES = """
    SELECT sk_id_curr, name_goods_category AS top_goods_category, count(*) AS n_rows
    FROM previous_applications WHERE sk_id_curr IS NOT NULL AND name_goods_category IS NOT NULL
    GROUP BY sk_id_curr, name_goods_category
    QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY count(*) DESC, name_goods_category) = 1
"""

PREVIOUS_APPLICATION_FEATURES = f"""
    SELECT * EXCLUDE (n_rows) FROM (
        SELECT sk_id_curr,
               avg(amt_down_payment) AS amt_down_payment_mean,
               sum(cnt_contstatus_approved)::BIGINT AS cnt_contstatus_approved_sum,
               sum(cnt_contstatus_refused)::BIGINT AS cnt_contstatus_refused_sum,
               sum(cnt_contstatus_canceled)::BIGINT AS cnt_contstatus_canceled_sum,
               avg(yield_score) AS yield_score_mean,
               avg(nflag_insured_on_approval) AS nflag_insured_on_approval_mean,
               avg(amt_application) AS amt_application_mean,
               avg(application_ratio) AS application_ratio_mean,
               avg(rate_down_payment) AS rate_down_payment_mean,
               avg(cnt_payment) AS cnt_payment_mean,
               stddev_samp(cnt_payment) AS cnt_payment_std,
               avg(days_first_due) AS days_first_due_mean
        FROM {_APPLICATIONS_WITH_MEASURES} WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
    ) LEFT JOIN ({TOP_GOODS_CATEGORIES}) USING (sk_id_curr)
"""

CARD_STATEMENT_MEASURES = f"""
    SELECT sk_id_prev, sk_id_curr, months_balance,
           amt_balance / nullif(amt_credit_limit_actual, 0) AS balance_limit_ratio,
           amt_payment_current - amt_inst_min_regularity AS payment_over_min
    FROM {table("credit_card_balance")}
"""

CARD_FEATURES = f"""
    SELECT sk_id_curr,
           avg(amt_credit_limit_actual) AS amt_credit_limit_actual_mean,
           avg(amt_balance) AS amt_balance_mean,
           max(cnt_instalment_mature_cum) AS cnt_instalment_mature_cum_max,
           avg(amt_balance / nullif(amt_credit_limit_actual, 0)) AS balance_limit_ratio_mean
    FROM {table("credit_card_balance")} WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
"""

PAYMENT_MEASURES = f"""
    SELECT sk_id_prev, sk_id_curr, num_instalment_number,
           amt_payment - amt_instalment AS payment_diff, days_entry_payment - days_instalment AS late_days
    FROM {table("installments_payments")}
"""

INSTALLMENT_FEATURES = f"""
    SELECT sk_id_curr,
           avg(amt_payment - amt_instalment) AS payment_diff_mean,
           stddev_samp(amt_payment - amt_instalment) AS payment_diff_std,
           avg(days_entry_payment - days_instalment) AS late_days_mean,
           max(days_entry_payment - days_instalment) AS late_days_max,
           coalesce(sum(amt_payment), 0) AS amt_payment_sum
    FROM {table("installments_payments")} WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
"""

POS_CASH_FEATURES = """
    SELECT sk_id_curr, avg(sk_dpd) AS sk_dpd_mean, max(sk_dpd_def) AS sk_dpd_def_max,
           min(months_balance) AS months_balance_min, max(months_balance) AS months_balance_max,
           count(months_balance) AS months_balance_count
    FROM pos_cash_balance WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
"""

_ROLLUP_AGGREGATES = """
    coalesce(sum({c}), 0) AS {c}_sum, avg({c}) AS {c}_mean, stddev_samp({c}) AS {c}_std,
    min({c}) AS {c}_min, max({c}) AS {c}_max, count({c}) AS {c}_count
"""

PAYMENTS_PER_LOAN = f"""
    SELECT sk_id_prev, {render_per_column(_ROLLUP_AGGREGATES, ["amt_instalment", "amt_payment"])}
    FROM {table("installments_payments")} GROUP BY sk_id_prev
"""


def enrich_sql(batch_table: str, tenure_table: str) -> str:
    """Build SQL for a batch's 77 enriched columns, using the median employment tenure from ``tenure_table``."""
    rollups = [
        BUREAU_FEATURES,
        PREVIOUS_APPLICATION_FEATURES,
        CARD_FEATURES,
        INSTALLMENT_FEATURES,
        POS_CASH_FEATURES,
    ]
    median_tenure = f"(SELECT quantile_cont(abs(days_employed), 0.5) FROM {tenure_table} WHERE days_employed <> 365243)"
    return f"""
        SELECT *,
               name_family_status IS NOT DISTINCT FROM 'Married' AS name_family_status_married,
               amt_credit / nullif(amt_goods_price, 0) AS overfinance_amount,
               amt_credit / nullif(amt_annuity, 0) AS expected_term,
               amt_annuity * cnt_payment_mean AS est_total_repaid,
               yield_score_mean * amt_credit AS profit_amount,
               amt_income_total / nullif({median_tenure} / 365, 0) AS income_per_year_employed
        FROM (SELECT DISTINCT * FROM {table(batch_table)})
        {render_per_column("LEFT JOIN ({c}) USING (sk_id_curr)", rollups, " ")}
    """


ENRICHED_APPLICANTS = enrich_sql("applications", "applications")
ENRICHED_NEW_APPLICANTS = enrich_sql("new_applications", "new_applications")
ENRICHED_APPLICANTS_OVERVIEW = (
    f"SELECT {', '.join(ENRICHED_OVERVIEW)} FROM ({ENRICHED_APPLICANTS})"
)
