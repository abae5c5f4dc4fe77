"""Tests for rollups, most frequent categories, data quality audits and the credit features built on them."""

import math

import numpy as np
import pytest

from tabrisk.credit import features
from tabrisk.operators.audit import (
    audit_referential_integrity,
    count_duplicates,
    deduplicate_rows,
)
from tabrisk.operators.rollup import (
    STATISTICS,
    Rollup,
    join_rollups,
    combine_rollups,
    most_frequent_category,
)
from tests.support import assert_same_table, collect_sorted_rows

ALL_STATISTICS_ROLLUP = Rollup("id", {"x": STATISTICS})


def test_rollup_ignores_missing_values_and_drops_null_keys(table):
    df = table(
        "id long, x double",
        [(1, None), (1, math.nan), (2, 3), (None, 4), (3, 0.1), (3, 0.1), (3, 0.1)],
    )
    all_missing, single_value, all_equal = collect_sorted_rows(
        ALL_STATISTICS_ROLLUP.apply(df)
    )
    assert all_missing == (1, 0, None, None, None, None, 0)
    assert single_value == (2, 3, 3, None, 3, 3, 1)
    assert all_equal[3] == 0


def test_rollup_error_names_unknown_statistic_or_column(table):
    with pytest.raises(ValueError, match="median"):
        Rollup("id", {"x": ["median"]})
    with pytest.raises(ValueError, match="column.* x"):
        ALL_STATISTICS_ROLLUP.apply(table("id long", []))


def test_merging_batches_matches_full_rollup(table):
    rng = np.random.default_rng(0)
    amounts = np.where(rng.random(150) < 0.4, np.nan, 1e6 + rng.normal(size=150) * 50)
    records = list(zip(rng.integers(0, 40, 150).tolist(), amounts.tolist()))
    merged_df = ALL_STATISTICS_ROLLUP.mergeable(
        table("id long, x double", records[:50])
    )
    for batch in (records[50:100], [], records[100:]):
        merged_df = ALL_STATISTICS_ROLLUP.merge(
            merged_df,
            ALL_STATISTICS_ROLLUP.mergeable(table("id long, x double", batch)),
            "full",
        )
    assert_same_table(
        merged_df.select("id", *ALL_STATISTICS_ROLLUP.feature_names),
        ALL_STATISTICS_ROLLUP.apply(table("id long, x double", records)),
    )


def test_most_frequent_category_ignores_nulls_and_breaks_ties_by_smallest_value(table):
    df = table(
        "id long, x string",
        [(1, x) for x in [*"bbaa", None, None, None]] + [(2, None), (None, "a")],
    )
    assert collect_sorted_rows(most_frequent_category(df, "id", "x", "top")) == [
        (1, "a", 2)
    ]


def test_join_rollups_returns_null_counts_for_unmatched_parents(table):
    counts_df = Rollup("id", {"x": ["count"]}).apply(
        table("id long, x long", [(1, 5), (9, 5)])
    )
    assert collect_sorted_rows(
        join_rollups(table("id long", [(1,), (2,)]), "id", [counts_df])
    ) == [(1, 1), (2, None)]


def test_combine_rollups_preserves_keys_from_all_inputs(table):
    rollup_dfs = [
        table("id long, a long", [(1, 10), (2, 20)]),
        table("id long, b string", [(2, "x"), (3, "y")]),
    ]
    assert collect_sorted_rows(combine_rollups("id", rollup_dfs)) == [
        (1, 10, None),
        (2, 20, "x"),
        (3, None, "y"),
    ]


def test_credit_without_monthly_balances_has_null_history_features(table):
    credits_df = table("sk_id_bureau long", [(10,), (11,), (12,)])
    balance_rows = [(10, -3, "C"), (10, -7, "X"), (12, None, "c")]
    balances_df = table(
        "sk_id_bureau long, months_balance long, status string", balance_rows
    )
    assert collect_sorted_rows(
        features.join_credit_history(credits_df, balances_df)
    ) == [(10, -7, 1), (11, None, None), (12, None, 0)]


@pytest.mark.parametrize(
    ("days", "median"), [([-365, -1095, 365243, None], 730), ([365243, None], None)]
)
def test_median_days_employed_excludes_sentinel_and_null_values(table, days, median):
    assert (
        features.median_days_employed(table("days_employed long", zip(days))) == median
    )


def test_deduplication_treats_nan_as_null_and_is_case_sensitive(table):
    df = table(
        "a string, b double", [("x", None), ("x", math.nan), ("x", None), ("X", None)]
    )
    assert collect_sorted_rows(deduplicate_rows(df)) == [("X", None, 0), ("x", None, 2)]
    assert collect_sorted_rows(count_duplicates(df)) == [(4, 2, 2, 3)]
    assert collect_sorted_rows(count_duplicates(df.limit(0))) == [(0, 0, 0, 0)]


def test_referential_integrity_audit(table):
    child_df = table("id long", zip([1, 1, 7, None, None, None]))
    parent_df = table("id long", zip([1, 2]))
    assert collect_sorted_rows(
        audit_referential_integrity(child_df, parent_df, "id")
    ) == [(6, 3, 1, 2, 1, 2)]
