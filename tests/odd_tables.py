"""Copies of the test tables with synthetic nulls, NaNs, duplicates and key skew. Only keys and labels stay non-null."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from tabrisk.sources.schemas import HISTORY_TABLES, SCHEMAS

NON_NULL_COLUMNS = ("target", "file_name", "raw_line")
TABLES_WITH_DUPLICATES = (
    "applications",
    "bureau_balance",
    "credit_card_balance",
    "installments_payments",
    "pos_cash_balance",
)


def write_odd_tables(source_dir: str, output_dir: Path) -> None:
    """Write a dirty copy of every table in ``source_dir`` to ``output_dir``."""
    rng = np.random.default_rng(7)
    for table_name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        if table_name == "applications":
            table = table.take(np.unique(table["sk_id_curr"], return_index=True)[1])
        if table_name in HISTORY_TABLES and "sk_id_curr" in table.column_names:
            table = _overwrite_random_values(table, "sk_id_curr", 100001, 1 / 3, rng)
        for field in list(table.schema)[1:]:
            if field.name not in NON_NULL_COLUMNS:
                table = _overwrite_random_values(table, field.name, None, 0.1, rng)
                if not pa.types.is_integer(field.type):
                    nan_value = np.nan if pa.types.is_floating(field.type) else "NaN"
                    table = _overwrite_random_values(
                        table, field.name, nan_value, 0.05, rng
                    )
        row_indices = np.arange(len(table))
        if table_name in TABLES_WITH_DUPLICATES:
            row_indices = np.concatenate(
                [row_indices, row_indices[::7], np.zeros(len(table) // 2, int)]
            )
        pq.write_table(
            table.take(rng.permutation(row_indices)),
            output_dir / f"{table_name}.parquet",
        )


def _overwrite_random_values(
    table: pa.Table,
    column: str,
    value: object,
    fraction: float,
    rng: np.random.Generator,
) -> pa.Table:
    updated_values = pc.if_else(
        rng.random(len(table)) < fraction,
        pa.scalar(value, table[column].type),
        table[column],
    )
    return table.set_column(table.column_names.index(column), column, updated_values)
