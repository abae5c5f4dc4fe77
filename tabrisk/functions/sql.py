"""SQL expression builders for transformations that touch every column of a wide table.

A single ``selectExpr`` is planned much faster than hundreds of ``Column`` calls.
"""

import math
from collections.abc import Iterable
from typing import Any


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def number(value: float | None) -> str:
    """Format a number as an exact SQL literal: bigint for an integer, double for a float or ``None``."""
    if value is None:
        return "double(NULL)"
    if isinstance(value, int):
        return f"({value:d}L)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def literal(value: Any) -> str:
    """Format a scalar as an exact SQL literal. Strings are hex-encoded to prevent SQL injection."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value)
    if isinstance(value, (int, float)):
        return number(value)
    return f"string(X'{str(value).encode().hex()}')"


def array(elements: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(elements)})"


def as_double(name: str) -> str:
    """Build SQL that casts a column to double, mapping true to 1, false to 0 and NaN to null."""
    return f"nanvl(double({quoted(name)}), NULL)"
