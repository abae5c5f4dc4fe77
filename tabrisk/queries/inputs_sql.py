"""DuckDB SQL for loading and validating the raw inputs."""

from tabrisk.queries.common_sql import render_per_column, table
from tabrisk.sources.schemas import APPLICATIONS, BIGINT, DOUBLE, HISTORY_TABLES, TEXT

_CELL_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_PARSE_INTEGER = (
    "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"
)
PARSE_DECIMAL = (
    r"CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    " AND isfinite(TRY_CAST({c} AS DOUBLE)) THEN TRY_CAST({c} AS DOUBLE) END"
)

_RECORDS = f"""(
    WITH pieces AS (
        SELECT line_id, file_name,
               CASE WHEN regexp_full_match(raw_line, '{_CELL_PATTERN}(?:,{_CELL_PATTERN}){{28}}')
                    THEN regexp_extract_all(raw_line || ',', '({_CELL_PATTERN}),', 1) END AS raw
        FROM application_csv_lines
        WHERE raw_line <> '' AND split_part(raw_line, ',', 1) NOT IN ('sk_id_curr', '"sk_id_curr"')
    ), unquoted AS (
        SELECT *, [CASE WHEN p LIKE '"%' THEN replace(p[2:-2], '""', '"') ELSE p END FOR p IN raw] AS texts FROM pieces
    )
    SELECT line_id, file_name,
           [CASE WHEN t NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN t END FOR t IN texts]
           AS cells
    FROM unquoted
)"""

_CELLS = {
    field.name: f"cells[{position}]" for position, field in enumerate(APPLICATIONS, 1)
}
_PARSERS = {BIGINT: _PARSE_INTEGER, DOUBLE: PARSE_DECIMAL, TEXT: "{c}"}
_TYPED_COLUMNS = ", ".join(
    f"{render_per_column(_PARSERS[f.dataType], [_CELLS[f.name]])} AS {f.name}"
    for f in APPLICATIONS
)
_HAS_PARSE_ERROR = " OR ".join(
    f"({cell} IS NOT NULL AND {name} IS NULL)" for name, cell in _CELLS.items()
)

VALIDATED_RECORDS = f"""
    SELECT line_id, file_name, problem, {render_per_column("CASE WHEN problem IS NULL THEN {c} END AS {c}", _CELLS)}
    FROM (
        SELECT *, CASE WHEN cells IS NULL THEN 'shape' WHEN {_HAS_PARSE_ERROR} THEN 'number'
                       WHEN sk_id_curr IS NULL THEN 'key'
                       WHEN target IS NULL OR target NOT IN (0, 1) THEN 'label' END AS problem
        FROM (SELECT *, {_TYPED_COLUMNS} FROM {_RECORDS})
    )
"""

INFERRED_TYPES = f"""
    WITH cells AS (
        SELECT unnest(cells) AS cell, unnest(range(1, 30)) AS column_no, unnest({list(_CELLS)}) AS column_name
        FROM {_RECORDS} WHERE cells IS NOT NULL
    ), counts AS (
        SELECT column_no::INT AS column_no, column_name, count(*) - count(cell) AS n_missing,
               count(whole) AS n_integer, count(*) FILTER (whole IS NULL AND number IS NOT NULL) AS n_decimal,
               count(cell) - count(number) AS n_text
        FROM (SELECT *, {render_per_column(_PARSE_INTEGER, ["cell"])} AS whole, {render_per_column(PARSE_DECIMAL, ["cell"])} AS number FROM cells)
        GROUP BY ALL
    )
    SELECT *, CASE WHEN n_text > 0 THEN 'string' WHEN n_decimal > 0 OR n_missing > 0 THEN 'double' ELSE 'bigint' END
              AS inferred_type
    FROM counts
"""

DISTINCT_APPLICATIONS = f"SELECT *, count(*) - 1 AS copies_removed FROM {table('applications')} GROUP BY ALL"

DUPLICATES_PER_TABLE = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, coalesce(sum(n), 0)::BIGINT AS n_rows, count(*) AS n_distinct,
           coalesce(sum(n - 1), 0)::BIGINT AS n_repeats, coalesce(max(n), 0) AS max_copies
    FROM (SELECT *, count(*) AS n FROM {table(name)} GROUP BY ALL)
    """ for name in ("applications", "new_applications", *HISTORY_TABLES))


def _foreign_key_audit_sql(name: str) -> str:
    foreign_key = "sk_id_curr"
    parent_query = "SELECT sk_id_curr AS id FROM applications UNION SELECT sk_id_curr FROM new_applications"
    if name == "bureau_balance":
        foreign_key = "sk_id_bureau"
        parent_query = "SELECT sk_id_bureau AS id FROM bureau"
    return f"""
        SELECT '{name}' AS table_name, count(*) AS n_rows, count(*) - count({foreign_key}) AS null_key_rows,
               count({foreign_key}) FILTER ({foreign_key} NOT IN ({parent_query})) AS orphan_rows,
               count({foreign_key}) FILTER ({foreign_key} IN ({parent_query})) AS linked_rows,
               (SELECT count(*) FROM ({parent_query}) ANTI JOIN {name} ON id = {foreign_key}) AS parents_without_rows,
               (SELECT coalesce(max(n), 0) FROM (SELECT count({foreign_key}) AS n FROM {name} GROUP BY {foreign_key}))
                   AS max_rows_per_key
        FROM {name}
    """


HISTORY_FOREIGN_KEY_AUDIT = " UNION ALL ".join(
    map(_foreign_key_audit_sql, HISTORY_TABLES)
)
