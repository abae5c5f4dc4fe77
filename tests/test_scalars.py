"""Tests for scalar expressions and column name helpers."""

import math
import sys

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tabrisk.functions import scalars, sql
from tabrisk.functions.draws import uniform
from tabrisk.functions.names import deduplicate_names, safe_name
from tabrisk.operators.cleaning import coerce_types
from tabrisk.operators.frames import (
    select_existing_columns,
    normalize_column_names,
    unpivot_features,
)
from tests.support import collect_column, collect_sorted_rows


def values(df, expression):
    return collect_column(df.withColumn("result", expression), "result")


def test_ratio_returns_null_or_default_when_undefined(table):
    df = table(
        "id long, a double, b double",
        [(0, 6, 3), (1, 5, 0), (2, 0, 0), (3, None, 2), (4, math.nan, 1)],
    )
    assert values(df, scalars.ratio("a", "b")) == [2, None, None, None, None]
    assert values(df, scalars.ratio("a", "b", default=1)) == [2, 1, 1, 1, 1]


def test_equality_flags_treat_null_as_not_equal(numbered):
    df = numbered("string", ["a", "A", None])
    assert values(df, scalars.equals_flag("x", "a")) == [1, 0, 0]
    assert values(df, scalars.not_equals_flag("x", "a")) == [0, 1, 1]


def test_unmapped_values_are_preserved_by_replace_and_nulled_by_lookup(numbered):
    df = numbered("string", ["a", "b", "c", "z", None])
    mapping = {"a": "b", "b": "c", "c": "NAN"}
    assert values(df, scalars.replace_values(F.col("x"), mapping)) == [
        "b",
        "c",
        None,
        "z",
        None,
    ]
    assert values(df, scalars.lookup(F.col("x"), mapping)) == [
        "b",
        "c",
        None,
        None,
        None,
    ]


def test_replace_values_rejects_replacement_that_would_be_truncated(spark):
    with pytest.raises(ValueError, match="0.5 does not fit"):
        scalars.replace_values(F.col("x"), {1: 0.5, 2: math.nan}, LongType())


def test_clip_preserves_missing_values_and_ignores_unset_bounds(numbered):
    df = numbered("double", [-5, 1, 9, None, math.nan])
    assert values(df, scalars.clip(F.col("x"), 0.0, 2.0)) == [0, 1, 2, None, None]
    assert values(df, scalars.clip(F.col("x"), None, 2.0)) == [-5, 1, 2, None, None]


def test_parse_money(numbered):
    valid = {
        "$1,234.50": 1234.5,
        " $7 ": 7,
        "-$5.00": -5,
        "1.2e3": 1200,
        "\t .5 ": 0.5,
        "+3.": 3,
    }
    invalid = [
        None,
        "",
        "$",
        "NaN",
        "1d",
        "(5.00)",
        "12 000",
        "€4",
        "1e999",
        "٣",
        "Infinity",
        "9" * 5000 + "x",
    ]
    parsed = values(
        numbered("string", [*valid, *invalid]), scalars.parse_money(F.col("x"))
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


@pytest.mark.parametrize(
    ("source", "target", "given", "expected"),
    [
        (
            "double",
            "int",
            [2.9, -2.9, 2.0**63, -1e30, math.nan, None],
            [2, -2, None, None, None, None],
        ),
        ("long", "float", [3, None], [3.0, None]),
        ("string", "float", [" 2.5", "1d"], [2.5, None]),
        ("long", "str", [-12, None], ["-12", None]),
        ("double", "bool", [0, -0.5, math.nan], [False, True, None]),
        ("string", "bool", ["", " ", "false", None], [False, True, True, None]),
    ],
)
def test_coerce_types(numbered, source, target, given, expected):
    assert (
        collect_column(coerce_types(numbered(source, given), {"x": target}), "x")
        == expected
    )


@pytest.mark.parametrize(
    ("casts", "named"), [({"absent": "int"}, "absent"), ({"x": "decimal"}, "decimal")]
)
def test_coerce_types_rejects_unknown_column_or_type(numbered, casts, named):
    with pytest.raises(ValueError, match=named):
        coerce_types(numbered("long", [1]), casts)


def test_literals_round_trip(spark):
    # The SQL injection string is synthetic test data.
    literals = [
        None,
        True,
        -(2**63),
        0.1 + 0.2,
        5e-324,
        -sys.float_info.max,
        math.inf,
        "'); DROP \\ `é` ${x} {y}",
        "",
    ]
    assert (
        list(spark.range(1).selectExpr(*map(sql.literal, literals)).first()) == literals
    )
    nested = [[0.1 + 0.2, None], [], [1e-300]]
    assert (
        spark.range(1)
        .select(scalars.array_literal(nested, "array<array<double>>"))
        .first()[0]
        == nested
    )


def test_random_values_are_uniform_and_uncorrelated_across_purposes_and_seeds(spark):
    samples_df = spark.range(20_000).select(
        "id", uniform("id", "a", 1), uniform("id", "b", 1), uniform("id", "a", 2)
    )
    samples_pdf = samples_df.toDF(
        "id", "first", "other_purpose", "other_seed"
    ).toPandas()
    assert samples_pdf["first"].between(0, 1, inclusive="left").all()
    assert samples_pdf["first"].quantile([0.1, 0.5, 0.9]).tolist() == pytest.approx(
        [0.1, 0.5, 0.9], abs=0.015
    )
    assert samples_pdf.corr()["first"].drop("first").abs().max() < 0.03


def test_column_names_are_sanitized_and_deduplicated(spark):
    assert safe_name("House / café_2") == "House___café_2"
    assert deduplicate_names(["a", "A", "a_2"]) == ["a", "A_2", "a_2_2"]
    assert normalize_column_names(
        spark.range(1).select("id", "id").toDF("a b", "a.b")
    ).columns == ["a_b", "a_b_2"]


def test_select_existing_columns_uses_requested_order_and_skips_missing(table):
    assert select_existing_columns(
        table("a long, `b.c` long, d long", []), ["b.c", "absent", "a"]
    ).columns == ["b.c", "a"]


def test_unpivot_preserves_nulls(table):
    df = table("id long, a boolean, b double", [(7, True, None)])
    assert collect_sorted_rows(unpivot_features(df, ["id"], ["a", "b"])) == [
        (7, 0, "a", 1.0),
        (7, 1, "b", None),
    ]
