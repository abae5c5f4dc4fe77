"""Input table schemas. Application columns that are not declared here can also be used as features."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BIGINT = LongType()
DOUBLE = DoubleType()
TEXT = StringType()


def _build_schema(*column_groups: tuple[DataType, str]) -> StructType:
    return StructType(
        [
            StructField(name, data_type)
            for data_type, names in column_groups
            for name in names.split()
        ]
    )


def get_undeclared_fields(
    actual_schema: StructType, declared_schema: StructType
) -> StructType:
    """Return the fields of ``actual_schema`` not in ``declared_schema``, matching names case-insensitively."""
    declared_names = {name.lower() for name in declared_schema.names}
    return StructType(
        [field for field in actual_schema if field.name.lower() not in declared_names]
    )


APPLICATIONS = _build_schema(
    (BIGINT, "sk_id_curr target"),
    (
        TEXT,
        "code_gender flag_own_car occupation_type organization_type name_housing_type name_family_status",
    ),
    (
        BIGINT,
        "days_birth days_employed days_id_publish flag_work_phone flag_document_3",
    ),
    (BIGINT, "region_rating_client hour_appr_process_start"),
    (
        DOUBLE,
        "amt_income_total amt_credit amt_annuity amt_goods_price region_population_relative",
    ),
    (
        DOUBLE,
        "days_registration cnt_fam_members ext_source_1 ext_source_2 ext_source_3",
    ),
    (
        DOUBLE,
        "days_last_phone_change amt_req_credit_bureau_year own_car_age apartments_avg",
    ),
)

SCHEMAS = {
    "applications": APPLICATIONS,
    "new_applications": StructType(
        [field for field in APPLICATIONS if field.name != "target"]
    ),
    "bureau": _build_schema(
        (BIGINT, "sk_id_bureau sk_id_curr"),
        (TEXT, "credit_active credit_type"),
        (BIGINT, "days_credit days_credit_update credit_day_overdue"),
        (
            DOUBLE,
            "days_credit_enddate days_enddate_fact amt_credit_sum amt_credit_sum_debt amt_credit_sum_limit",
        ),
    ),
    "bureau_balance": _build_schema(
        (BIGINT, "sk_id_bureau months_balance"), (TEXT, "status")
    ),
    "previous_applications": _build_schema(
        (BIGINT, "sk_id_prev sk_id_curr"),
        (TEXT, "name_contract_status name_yield_group name_goods_category"),
        (
            DOUBLE,
            "amt_application amt_credit amt_down_payment rate_down_payment cnt_payment days_first_due",
        ),
        (DOUBLE, "nflag_insured_on_approval"),
    ),
    "credit_card_balance": _build_schema(
        (BIGINT, "sk_id_prev sk_id_curr months_balance"),
        (
            DOUBLE,
            "amt_balance amt_credit_limit_actual amt_payment_current amt_inst_min_regularity",
        ),
        (DOUBLE, "cnt_instalment_mature_cum"),
    ),
    "installments_payments": _build_schema(
        (BIGINT, "sk_id_prev sk_id_curr num_instalment_number"),
        (DOUBLE, "days_instalment days_entry_payment amt_instalment amt_payment"),
    ),
    "pos_cash_balance": _build_schema(
        (BIGINT, "sk_id_prev sk_id_curr months_balance sk_dpd sk_dpd_def")
    ),
    "application_forms": _build_schema(
        (BIGINT, "sk_id_curr"),
        (TEXT, "code_gender flag_own_car occupation_type name_housing_type"),
        (BIGINT, "days_employed flag_work_phone"),
        (DOUBLE, "cnt_fam_members own_car_age"),
        (TEXT, "amt_income_total amt_credit amt_annuity"),
    ),
    "application_csv_lines": _build_schema(
        (BIGINT, "line_id"), (TEXT, "file_name raw_line")
    ),
}

HISTORY_TABLES = (
    "bureau",
    "bureau_balance",
    "previous_applications",
    "credit_card_balance",
    "installments_payments",
    "pos_cash_balance",
)
