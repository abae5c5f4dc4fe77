"""DuckDB SQL for the encoding queries. Encoders use subqueries on the training set ``known`` for each ``batch`` row."""

from tabrisk.credit.recipe import ENCODING, FEATURE_FILLS
from tabrisk.queries.cleaning_sql import cleaned
from tabrisk.queries.common_sql import APPLICANTS, NEW_APPLICANTS, render_per_column
from tabrisk.queries.encoding import CATEGORIES
from tabrisk.queries.features_sql import ENRICHED_APPLICANTS, ENRICHED_NEW_APPLICANTS

_STANDARD_SCALING = """
    (batch.{c} - (SELECT avg({c}) FROM known))
    / (SELECT CASE WHEN min({c}) = max({c}) THEN 1 ELSE stddev_pop({c}) END FROM known) AS nums__{c}
"""

_FREQUENCY_ENCODING = """
    (SELECT count(*) FROM known WHERE known.{c} IS NOT DISTINCT FROM batch.{c})
    / (SELECT count(*) FROM known) AS freq__{c}
"""

_TARGET_ENCODING = """
    coalesce((
        SELECT w * m + (1 - w) * p FROM (
            SELECT *, n * p * (1 - p) / nullif(n * p * (1 - p) + m * (1 - m), 0) AS w FROM (
                SELECT {c} AS category, count(*) AS n, avg(target) AS m, (SELECT avg(target) FROM known) AS p
                FROM known GROUP BY {c}
            )
        ) WHERE category IS NOT DISTINCT FROM batch.{c}
    ), (SELECT avg(target) FROM known)) AS targ__{c}
"""

_ORDINAL_ENCODING = """
    CASE WHEN NOT EXISTS (FROM known WHERE known.{c} IS NOT DISTINCT FROM batch.{c}) THEN -1
         WHEN batch.{c} IS NOT NULL THEN (SELECT count(DISTINCT known.{c}) FROM known WHERE known.{c} < batch.{c})
    END AS ordi__{c}
"""

_QUANTILE_BINNING = """
    CASE WHEN batch.{c} IS NOT NULL AND (SELECT count({c}) FROM known) > 0 THEN (
        SELECT count(DISTINCT edge) FROM (
            SELECT unnest(quantile_cont({c}, [0.2, 0.4, 0.6, 0.8])) AS edge, min({c}) AS low, max({c}) AS high
            FROM known
        ) WHERE edge > low AND edge < high AND edge <= batch.{c}
    ) END::INT AS bins__{c}
"""


def _encode_new_batch_sql(select_list: str) -> str:
    return f"WITH known AS MATERIALIZED {APPLICANTS} SELECT sk_id_curr, {select_list} FROM {NEW_APPLICANTS} AS batch"


SCALED = _encode_new_batch_sql(
    render_per_column(
        _STANDARD_SCALING,
        ["amt_income_total", "amt_credit", "days_birth", "ext_source_1"],
    )
)
FREQUENCY_ENCODED = _encode_new_batch_sql(
    render_per_column(_FREQUENCY_ENCODING, CATEGORIES)
)
TARGET_ENCODED = _encode_new_batch_sql(render_per_column(_TARGET_ENCODING, CATEGORIES))
ORDINAL_ENCODED = _encode_new_batch_sql(
    render_per_column(
        _ORDINAL_ENCODING, ["organization_type", "hour_appr_process_start"]
    )
)
QUANTILE_BINNED = _encode_new_batch_sql(
    render_per_column(
        _QUANTILE_BINNING, ["amt_income_total", "ext_source_2", "cnt_fam_members"]
    )
)

_ONE_HOT_ENCODING = r"""
    SELECT sk_id_curr, '{c}' AS source_column, (place - 1)::INT AS category_no, category,
           regexp_replace('oneh__{c}_' || coalesce(category, 'nan'), '[^\pL\pN_]', '_', 'g') AS feature,
           ({c} IS NOT DISTINCT FROM category)::INT AS indicator
    FROM (
        SELECT sk_id_curr, {c}, unnest(vocabulary) AS category, generate_subscripts(vocabulary, 1) AS place
        FROM new_applications, (SELECT list(DISTINCT {c} ORDER BY {c} NULLS LAST) AS vocabulary FROM applications)
    )
"""

ONE_HOT_ENCODED = render_per_column(
    _ONE_HOT_ENCODING, ["name_housing_type", "name_family_status"], " UNION ALL "
)

_ENCODED_COLUMN_EXPRS = {
    "nums__amt_credit": render_per_column(_STANDARD_SCALING, ["amt_credit"]),
    "freq__organization_type": render_per_column(
        _FREQUENCY_ENCODING, ["organization_type"]
    ),
    "targ__occupation_type": render_per_column(_TARGET_ENCODING, ["occupation_type"]),
    "ordi__hour_appr_process_start": render_per_column(
        _ORDINAL_ENCODING, ["hour_appr_process_start"]
    ),
    "bins__amt_income_total": render_per_column(
        _QUANTILE_BINNING, ["amt_income_total"]
    ),
    "remainder__days_birth": "days_birth AS remainder__days_birth",
    "remainder__ext_source_2": "ext_source_2 AS remainder__ext_source_2",
}


def unpivot_sql(query: str, id_columns: str, features: list[str]) -> str:
    """Build SQL that unpivots a wide query into the ID columns, ``feature`` and ``feature_value``."""
    values = render_per_column("{c}::DOUBLE", features)
    return f"SELECT {id_columns}, unnest({features}) AS feature, unnest([{values}]) AS feature_value FROM ({query})"


ENCODED_TABLE = f"""
    SELECT sk_id_curr,
           (row_number() OVER (PARTITION BY sk_id_curr ORDER BY encoder_no, category_no) - 1)::INT AS feature_no,
           feature, feature_value
    FROM (
        SELECT *, list_position({list(_ENCODED_COLUMN_EXPRS)}, feature) AS encoder_no, -1 AS category_no
        FROM ({unpivot_sql(_encode_new_batch_sql(", ".join(_ENCODED_COLUMN_EXPRS.values())), "sk_id_curr", list(_ENCODED_COLUMN_EXPRS))})
        UNION ALL
        SELECT sk_id_curr, feature, indicator, 1, category_no FROM ({render_per_column(_ONE_HOT_ENCODING, ["name_housing_type"])})
    )
"""

PASSTHROUGH_FEATURES = [name for name in FEATURE_FILLS if name not in ENCODING.target]


def get_matrix_columns(prefix: str) -> list[str]:
    """Return the 70 feature matrix column names, with ``prefix`` on the passthrough columns."""
    return [f"targ__{name}" for name in ENCODING.target] + [
        f"{prefix}__{name}" for name in PASSTHROUGH_FEATURES
    ]


def matrix(prefix: str, is_new_batch: bool = False) -> str:
    """Build SQL for the wide feature matrix of the labeled training table or the unlabeled new batch."""
    return f"""
        WITH known AS MATERIALIZED ({cleaned(ENRICHED_APPLICANTS)})
        SELECT sk_id_curr, {"NULL" if is_new_batch else "target"} AS target, {render_per_column(_TARGET_ENCODING, ENCODING.target)},
               {render_per_column("{c}::DOUBLE AS " + prefix + "__{c}", PASSTHROUGH_FEATURES)}
        FROM {f"({cleaned(ENRICHED_NEW_APPLICANTS)})" if is_new_batch else "known"} AS batch
    """


MATRIX_CELLS = " UNION ALL ".join(
    unpivot_sql(
        matrix("remainder", batch == "new"),
        f"'{batch}' AS batch, sk_id_curr",
        get_matrix_columns("remainder"),
    )
    for batch in ("train", "new")
)
