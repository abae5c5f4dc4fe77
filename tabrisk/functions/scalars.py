"""Scalar column expressions: ratios, flags, value mappings, number parsing and casts. Invalid values become null."""

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType, StringType

from tabrisk.functions import sql

INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_WHITESPACE_PATTERN = r"[\s\p{Z}\x1c-\x1f\x85]*+"

CAST_TYPES = {"int": "bigint", "float": "double", "str": "string", "bool": "boolean"}

_STRING_TYPE = StringType()


def array_literal(values: Sequence[Any], data_type: str) -> Column:
    """Build an array literal from scalars, lists or dicts, avoiding the per-element JVM calls of ``lit``."""
    return F.from_json(F.lit(json.dumps(list(values))), data_type)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Infinity times zero is NaN. Unlike ``when``, this lets Spark evaluate an expensive expression only once.
    return F.nanvl(value + value * 0, F.lit(None))


def ratio(
    numerator: Column | str, denominator: Column | str, default: float | None = None
) -> Column:
    """Divide two columns, returning ``default`` for a null operand, a zero denominator or a non-finite result."""
    quotient = finite_or_null(F.try_divide(numerator, denominator))
    return quotient if default is None else F.coalesce(quotient, F.lit(float(default)))


def equals_flag(column: str, value: Any) -> Column:
    """Return 1 where the column equals ``value`` and 0 otherwise, using null-safe equality."""
    return F.col(column).eqNullSafe(value).cast("bigint")


def not_equals_flag(column: str, value: Any) -> Column:
    """Return 0 where the column equals ``value`` and 1 otherwise, using null-safe equality."""
    return 1 - equals_flag(column, value)


def clip(
    value: Column, lower: Column | float | None, upper: Column | float | None
) -> Column:
    """Cast to double and clip to the given bounds. Nulls are preserved and a missing bound is ignored."""
    number = F.nanvl(value.cast("double"), F.lit(None))
    return F.when(
        number.isNotNull(), F.least(F.greatest(number, F.lit(lower)), F.lit(upper))
    )


def lookup(
    value: Column, mapping: Mapping[Any, Any], value_type: DataType = _STRING_TYPE
) -> Column:
    """Apply ``mapping``, returning null for unmapped values. The result has the type of the replacements."""
    replacements = {
        old: F.expr(_replacement_literal(new)) for old, new in mapping.items()
    }
    return _first_match(value, value_type, replacements, F.lit(None))


def replace_values(
    value: Column, mapping: Mapping[Any, Any], value_type: DataType = _STRING_TYPE
) -> Column:
    """Apply ``mapping``, leaving unmapped values unchanged. The result keeps the column's type."""
    type_name = value_type.simpleString()
    fractional_values = [
        new for new in mapping.values() if isinstance(new, float) and new % 1 > 0
    ]
    if fractional_values and isinstance(value_type, IntegralType):
        raise ValueError(
            f"The replacement {fractional_values[0]} does not fit a column of {type_name}"
        )
    replacements = {
        old: F.expr(f"CAST({_replacement_literal(new)} AS {type_name})")
        for old, new in mapping.items()
    }
    return _first_match(value, value_type, replacements, value)


def _replacement_literal(value: Any) -> str:
    return sql.literal(None if str(value).lower() == "nan" else value)


def _first_match(
    value: Column,
    value_type: DataType,
    replacements: Mapping[Any, Column],
    otherwise: Column,
) -> Column:
    cases = None
    for key, replacement in replacements.items():
        # Cast keys from strings, because JSON config files only support string keys.
        matches = value == F.expr(
            f"TRY_CAST({sql.literal(str(key))} AS {value_type.simpleString()})"
        )
        cases = (
            F.when(matches, replacement)
            if cases is None
            else cases.when(matches, replacement)
        )
    return otherwise if cases is None else cases.otherwise(otherwise)


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed integer as a bigint, returning null for invalid input or overflow."""
    return F.when(text.rlike(rf"\A{INTEGER_PATTERN}\z"), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number as a double, or return null. Stricter than a cast, which accepts '1d'."""
    return finite_or_null(
        F.when(text.rlike(rf"\A{DECIMAL_PATTERN}\z"), text.try_cast("double"))
    )


def parse_money(value: Column) -> Column:
    """Parse an amount such as ' $1,234.50', ignoring dollar signs, commas and surrounding whitespace."""
    cleaned = F.replace(F.replace(value.cast("string"), F.lit("$")), F.lit(","))
    matches = F.regexp_extract_all(
        cleaned,
        F.lit(rf"\A{_WHITESPACE_PATTERN}({DECIMAL_PATTERN}){_WHITESPACE_PATTERN}\z"),
    )
    return finite_or_null(F.get(matches, 0).cast("double"))


def cast_value(value: Column, value_type: DataType, target: str) -> Column:
    """Cast to 'int' (truncating), 'float', 'str' or 'bool' (true unless zero or empty). Nulls are preserved."""
    if target not in CAST_TYPES:
        raise ValueError(
            f"Unknown type {target!r}; choose from {', '.join(CAST_TYPES)}"
        )
    if isinstance(value_type, (DoubleType, FloatType)):
        # Spark would round 2**63 down to the largest bigint instead of treating it as an overflow.
        value = (
            F.when(value < 2.0**63, value)
            if target == "int"
            else F.nanvl(value, F.lit(None))
        )
    elif isinstance(value_type, StringType):
        if target == "bool":
            return value != ""
        if target == "float":
            return parse_decimal(F.trim(value))
    return value.try_cast(CAST_TYPES[target])
