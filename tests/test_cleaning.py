"""Tests for imputation, the cleaning stages and their execution order."""

import math
from collections import Counter

import numpy as np
import pytest

from tabrisk.operators.cleaning import (
    Cleaner,
    CleaningRules,
    clean,
    select_retained_rows,
    trim_quantiles,
)
from tabrisk.operators.frames import union_all
from tabrisk.operators.imputation import impute
from tests.support import assert_same_table, collect_column, collect_sorted_rows


@pytest.mark.parametrize(
    ("value_type", "present", "rule", "fill"),
    [
        ("long", [1, 2], "mean", 1.5),
        ("double", [1, 2, 3, 10], "median", 2.5),
        ("long", [3, 3, 1, 1, 2], "mode", 1),
        ("string", ["b", "b", "B", "B", "a"], "mode", "B"),
        ("boolean", [True, True, False], "mode", True),
        ("string", ["a"], "it's unknown", "it's unknown"),
        ("long", [1], 0.5, 0.5),
        ("string", ["1"], "mean", None),
        ("double", [], "mean", None),
        ("double", [], "median", None),
        ("string", [], "mode", None),
        ("string", [], "prior", None),
    ],
)
def test_imputation_strategies(numbered, value_type, present, rule, fill):
    assert collect_column(
        impute(numbered(value_type, [*present, None]), {"x": rule}, "id"), "x"
    ) == [*present, fill]


def test_numeric_nan_and_exact_nan_string_are_treated_as_missing(table):
    df = table("id long, x double, y string", [(0, math.nan, "NaN"), (1, 4, "nan")])
    assert collect_sorted_rows(impute(df, {"x": "mean"}, "id")) == [
        (0, 4, None),
        (1, 4, "nan"),
    ]


@pytest.mark.parametrize(
    ("rules", "fill"),
    [({"a": "drop", "b": "mean"}, 2), ({"b": "mean", "a": "drop"}, 51)],
)
def test_drop_rule_only_affects_statistics_of_later_rules(table, rules, fill):
    df = table("id long, a long, b long", [(0, None, 100), (1, 1, 2), (2, 1, None)])
    assert collect_column(impute(df, rules, "id"), "b") == [2, fill]


def test_unknown_strategy_for_numeric_column_raises(numbered):
    with pytest.raises(ValueError, match="'average'"):
        impute(numbered("double", [1]), {"x": "average"}, "id")


def test_prior_imputation_follows_observed_distribution_regardless_of_partitioning(
    numbered,
):
    observed = ["a"] * 700 + ["b"] * 290 + list("cdefghijkl")
    df = numbered("string", observed + [None] * 5000)
    imputed = collect_column(impute(df, {"x": "prior"}, "id"), "x")
    assert imputed[:1000] == observed
    sampled_counts = Counter(imputed[1000:])
    assert set(sampled_counts) <= set(observed)
    for value, count in Counter(observed).items():
        assert abs(sampled_counts[value] - 5 * count) <= 4 * math.sqrt(5 * count) + 1
    assert (
        collect_column(impute(df.repartition(3), {"x": "prior"}, "id"), "x") == imputed
    )


def test_rare_category_threshold_is_inclusive(numbered):
    df = numbered("string", ["a", "a", "a", "b", None])
    assert collect_column(
        clean(df, CleaningRules(rare={"x": (25, "Other")}), "id"), "x"
    ) == ["a", "a", "a", "Other", None]
    assert collect_column(
        clean(df, CleaningRules(rare={"x": (24.9, "Other")}), "id"), "x"
    ) == ["a", "a", "a", "b", None]


def test_clip_percentile_is_interpolated(numbered):
    clipped_df = clean(
        numbered("long", [1, 2, 3, 10, None]),
        CleaningRules(clips={"x": (None, 90)}),
        "id",
    )
    assert collect_column(clipped_df, "x") == [1, 2, 3, pytest.approx(7.9), None]


def test_imputed_mean_is_truncated_by_later_cast(numbered):
    rules = CleaningRules(fills={"x": "mean"}, casts={"x": "int"})
    assert collect_column(
        clean(numbered("long", [2, 3, 3, None]), rules, "id"), "x"
    ) == [2, 3, 3, 2]


def test_currency_is_parsed_after_imputation(numbered):
    rules = CleaningRules(fills={"x": "$0"}, money=["x"])
    assert collect_column(
        clean(numbered("string", ["$5", None, "five"]), rules, "id"), "x"
    ) == [5, 0, None]


def test_rules_for_missing_columns_are_skipped_or_raise(numbered):
    df = numbered("long", [1])
    skipped_rules = CleaningRules(
        ["z", "x"],
        {"z": {1: 2}},
        {"z": {1: 2}},
        {"z": "drop"},
        ["z"],
        clips={"z": (1, 99)},
    )
    assert collect_sorted_rows(clean(df, skipped_rules, "id")) == [(0, 1)]
    for rules in (
        CleaningRules(casts={"z": "int"}),
        CleaningRules(rare={"z": (1, "Other")}),
    ):
        with pytest.raises(ValueError, match="absent column.* z"):
            clean(df, rules, "id")


def test_key_and_label_pass_through_unchanged(table):
    df = table("id long, y long, x long, z long", [(1, 1, 1, 1)])
    rules = CleaningRules(
        keep=["x"], replacements={name: {1: 9} for name in df.columns}
    )
    assert collect_sorted_rows(clean(df, rules, "id", "y")) == [(1, 1, 9)]


def test_fitted_cleaner_uses_only_training_statistics(table):
    rules = CleaningRules(
        fills={"x": "mean"}, rare={"c": (30, "Other")}, clips={"x": (0, 100)}
    )
    schema = "id long, x double, c string"
    cleaner = Cleaner.fit(table(schema, [(0, 1, "a"), (1, 3, "a")]), rules, "id")
    assert collect_sorted_rows(
        cleaner.transform(table(schema, [(5, None, "new"), (6, 99, "a")]))
    ) == [(5, 2, "Other"), (6, 3, "a")]


def test_stacked_batches_are_cleaned_independently(table):
    rng = np.random.default_rng(4)

    def inject_null(value):
        return None if rng.random() < 0.2 else value

    records = [
        (
            row_id,
            batch,
            *(inject_null(rng.poisson(5 + 9 * batch)) for _ in range(5)),
            inject_null(str(rng.zipf(2))),
        )
        for batch in range(3)
        for row_id in range(60)
    ]
    df = table(
        "id long, batch_no int, a double, b double, c double, d double, e double, f string",
        records,
    )
    rules = CleaningRules(
        fills={
            "a": "mean",
            "b": "drop",
            "c": "median",
            "d": "mode",
            "e": "prior",
            "f": "mode",
        },
        rare={"f": (8, "Other")},
        casts={"a": "int"},
        clips={"a": (10, 90), "c": (None, 75)},
    )
    expected_df = union_all(
        clean(df.filter(df.batch_no == batch), rules, "id") for batch in range(3)
    )
    assert_same_table(clean(df, rules, "id", n_batches=3), expected_df)
    assert_same_table(
        select_retained_rows(df, rules, ["id", "batch_no"]),
        expected_df.select("id", "batch_no"),
    )


def test_trim_quantiles_includes_bounds_and_drops_missing_values(numbered):
    trimmed_df = trim_quantiles(
        numbered("double", [0, 1, 1, 3, 4, None, math.nan]), "x", 0.25, 0.75
    )
    assert collect_sorted_rows(trimmed_df.drop("id")) == [
        (1, 1, 3),
        (1, 1, 3),
        (3, 1, 3),
    ]
