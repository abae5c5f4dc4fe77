"""Synthetic data and assertion helpers for the corpus operator tests."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import data_dir, get_physical_plan

DOCS_SCHEMA = "doc_id long, text string"

_SYLLABLES = "ba be di do fa gu ha ki la lo me mi na no pe ra ri sa so ta te um ve wo ya zu ñe ké".split()


def generate_words(seed: object, n_words: int) -> str:
    """Generate synthetic words with a compression ratio similar to prose."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def generate_unique_lines(seed: object, n_lines: int) -> list[str]:
    """Generate lines of text that are unique to the seed and line index."""
    return [generate_words((seed, i), 8) for i in range(n_lines)]


def load_records(table_name: str, scale: str = "sf0.001") -> list[dict]:
    """Load a sample table as a list of dicts."""
    return pq.read_table(f"{data_dir(scale)}/{table_name}.parquet").to_pylist()


def with_passthrough_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns that an operator should preserve, each with its own name as its value."""
    return df.withColumns({name: F.lit(name) for name in column_names.split()})


def assert_passthrough_columns_unchanged(rows: list, column_names: str) -> None:
    """Assert that ``rows`` is non-empty and the columns added by ``with_passthrough_columns`` are unchanged."""
    assert rows and all(
        row[name] == name for row in rows for name in column_names.split()
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan contains no Python UDFs."""
    assert not any(
        node in get_physical_plan(df) for node in ("EvalPython", "InPandas", "InArrow")
    )


def assert_single_python_pass(df: DataFrame) -> None:
    """Assert that the physical plan has no shuffle and exactly one ``ArrowEvalPython`` node."""
    plan = get_physical_plan(df)
    assert "Exchange" not in plan and plan.count(") ArrowEvalPython") == 1
