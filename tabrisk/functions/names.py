"""Helpers to sanitize and deduplicate feature names."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_name(name: str) -> str:
    """Replace each character other than a Unicode letter, number or underscore with an underscore."""
    return re.sub(r"\W", "_", name)


def safe_name_column(name: Column) -> Column:
    """Sanitize a column of names using the same rule as ``safe_name``."""
    return F.regexp_replace(name, r"[^\p{L}\p{N}_]", "_")


def deduplicate_names(names: Iterable[str]) -> list[str]:
    """Append a numeric suffix to names that are already in use, comparing case-insensitively as Spark does."""
    seen: set[str] = set()
    result = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.upper().casefold() in seen:
            suffix += 1
            candidate = f"{name}_{suffix}"
        seen.add(candidate.upper().casefold())
        result.append(candidate)
    return result
