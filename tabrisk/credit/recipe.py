"""Default modelling settings for loan applications: the model features and their preprocessing."""

from tabrisk.credit.features import APPLICANT_KEY, LABEL, UNKNOWN_DAYS_SENTINEL
from tabrisk.models.settings import Resampling, SearchSpace, Settings
from tabrisk.operators.cleaning import CleaningRules
from tabrisk.operators.encoding import EncodingRules

# The 70 model features in feature matrix order, mapped to their imputation rules. None means no imputation.
FEATURE_FILLS = {
    # Current application
    "code_gender": None,
    "flag_own_car": None,
    "amt_income_total": None,
    "amt_credit": None,
    "amt_annuity": "mean",
    "region_population_relative": None,
    "days_birth": None,
    "days_employed": "mean",
    "days_registration": None,
    "days_id_publish": None,
    "flag_work_phone": None,
    "occupation_type": "Unknown",
    "name_housing_type": "mode",
    "cnt_fam_members": "mean",
    "region_rating_client": None,
    "organization_type": None,
    "ext_source_1": -1,
    "ext_source_2": -1,
    "ext_source_3": -1,
    "days_last_phone_change": "mode",
    "amt_req_credit_bureau_year": "mean",
    "flag_document_3": None,
    "hour_appr_process_start": "mode",
    "own_car_age": -1,
    "apartments_avg": 0,
    # Bureau credits at other lenders
    "credit_closed_cnt_sum": 0,
    "credit_active_cnt_sum": 0,
    "days_credit_mean": "mean",
    "days_credit_enddate_mean": "mean",
    "amt_credit_sum_mean": "mean",
    "amt_credit_sum_debt_mean": "mean",
    "amt_credit_sum_debt_std": "mean",
    "amt_credit_sum_limit_mean": "mean",
    "days_credit_update_min": "mean",
    "days_enddate_fact_mean": "mean",
    "credit_type_consumer_sum": "mean",
    "credit_type_not_consumer_sum": "mean",
    "oldest_balance_month_min": 1,
    # Previous applications
    "amt_down_payment_mean": "mean",
    "cnt_contstatus_approved_sum": 0,
    "cnt_contstatus_refused_sum": 0,
    "cnt_contstatus_canceled_sum": 0,
    "yield_score_mean": "mean",
    "cnt_payment_mean": "mean",
    "cnt_payment_std": "mean",
    "amt_application_mean": "mean",
    "application_ratio_mean": "mean",
    "top_goods_category": "Unknown",
    "rate_down_payment_mean": "mean",
    "days_first_due_mean": "mean",
    # Card statements
    "amt_credit_limit_actual_mean": -1,
    "amt_balance_mean": -1,
    "cnt_instalment_mature_cum_max": -1,
    "balance_limit_ratio_mean": -1,
    # Installment payments
    "payment_diff_mean": "mean",
    "payment_diff_std": "mean",
    "late_days_mean": "mean",
    "late_days_max": 0,
    "amt_payment_sum": 0,
    # Point-of-sale and cash loans
    "sk_dpd_mean": 0,
    "sk_dpd_def_max": 0,
    "months_balance_min": "mean",
    "months_balance_max": "mean",
    "months_balance_count": "median",
    # Derived features
    "overfinance_amount": "mean",
    "name_family_status_married": None,
    "expected_term": "mean",
    "est_total_repaid": "mean",
    "profit_amount": "mean",
    "income_per_year_employed": "mean",
}

CLEANING = CleaningRules(
    keep=list(FEATURE_FILLS),
    lookups={
        "code_gender": {"F": 1, "M": 0, "XNA": 0},
        "flag_own_car": {"Y": 1, "N": 0},
    },
    replacements={"days_employed": {UNKNOWN_DAYS_SENTINEL: None}},
    fills={name: rule for name, rule in FEATURE_FILLS.items() if rule is not None},
    casts={
        "credit_type_consumer_sum": "int",
        "credit_type_not_consumer_sum": "int",
        "cnt_fam_members": "int",
        "days_last_phone_change": "int",
        "own_car_age": "int",
    },
    clips={"days_credit_update_min": [1, 99]},
)

ENCODING = EncodingRules(
    target=[
        "occupation_type",
        "organization_type",
        "name_housing_type",
        "top_goods_category",
    ]
)

# Hyperparameter search space for each model, and the number of candidates to sample from it.
SEARCHES = {
    "logistic": SearchSpace({"c": [0.01, 0.1]}),
    "forest": SearchSpace(
        {
            "max_depth": [5, 6, 8, 10],
            "n_trees": [100, 130, 170, 200],
            "min_leaf_rows": [1, 4, 8, 10, 20],
            "min_split_rows": [10, 50, 75, 100],
            "max_leaves": [20, 40, 80, 100],
            "row_share": [0.15, 0.2, 0.3, 0.5],
            "features_per_split": ["sqrt", "log2", 0.5],
            "impurity": ["gini", "entropy"],
        },
        n_candidates=35,
    ),
    "boosted": SearchSpace(
        {
            "max_depth": [5, 6, 7, 8, 9],
            "n_trees": [150, 250, 350, 450, 500, 550],
            "learning_rate": [0.01, 0.03, 0.05, 0.06],
            "max_leaves": [15, 20, 30, 50, 70],
            "min_leaf_rows": [20, 50, 100, 125],
            "min_gain": [0.01, 0.1, 0.5, 1],
            "row_share": [0.5, 0.6, 0.75, 0.9],
            "redraw_every": [0, 1, 5, 7],
            "feature_share": [0.5, 0.6, 0.8, 1],
            "l1": [0.1, 1, 5, 10],
            "l2": [0.5, 1, 5, 10],
        },
        n_candidates=100,
    ),
}

DEFAULT_SETTINGS = Settings(
    key=APPLICANT_KEY,
    label=LABEL,
    cleaning=CLEANING,
    encoding=ENCODING,
    resampling=Resampling("under", 0.3),
    searches=SEARCHES,
)

# The default settings with small models and two candidates per search, so a trial run takes a minute instead of hours.
# The grids differ from the full ones only in the number of trees.
QUICK_SETTINGS = DEFAULT_SETTINGS.updated(
    {
        "parameters": {
            "forest": {"n_trees": 60, "max_depth": 6, "row_share": 0.3},
            "boosted": {"n_trees": 20, "learning_rate": 0.2, "row_share": 1.0},
        },
        "searches": {
            "forest": {
                "n_candidates": 2,
                "grid": {**SEARCHES["forest"].grid, "n_trees": [40, 50]},
            },
            "boosted": {
                "n_candidates": 2,
                "grid": {**SEARCHES["boosted"].grid, "n_trees": [15, 20]},
            },
        },
    }
)
