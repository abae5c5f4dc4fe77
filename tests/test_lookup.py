"""Tests that a fitted lookup table returns the same values whether it is inlined, broadcast or shuffled."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabrisk.operators import lookup
from tabrisk.operators.categories import CategoryValues, group_by_category
from tabrisk.operators.lookup import KeyFilter
from tests.support import (
    NO_PARTITION_COALESCING,
    collect_column,
    get_physical_plan,
    session_settings,
)

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SKEWED_KEYS = (
    ["hot"] * 2000 + [None] * 300 + ["", "é"] + [f"tail {i % 250}" for i in range(700)]
)


def build_count_lookup(df):
    counts = group_by_category(df, ["x"]).agg(F.count("*").alias("value"))
    return CategoryValues.of(counts, ["x"], "id")


@pytest.mark.parametrize(
    ("closed_ways", "joins"),
    [
        ([], []),
        (["INLINE_LIMIT_BYTES"], ["BroadcastHashJoin"]),
        (["INLINE_LIMIT_BYTES", "BROADCAST_LIMIT_BYTES"], ["SortMergeJoin"]),
    ],
)
def test_lookup_size_determines_join_strategy_but_not_result(
    spark, numbered, monkeypatch, closed_ways, joins
):
    for limit_name in closed_ways:
        monkeypatch.setattr(lookup, limit_name, 0)
    with session_settings(spark, NO_AUTOMATIC_BROADCAST):
        result_df = build_count_lookup(numbered("string", SKEWED_KEYS)).attach(
            numbered("string", [*SKEWED_KEYS, "unseen"]), ["n"]
        )
        assert [
            join
            for join in ("BroadcastHashJoin", "SortMergeJoin")
            if join in get_physical_plan(result_df)
        ] == joins
        assert collect_column(result_df, "n") == [
            *map(Counter(SKEWED_KEYS).get, SKEWED_KEYS),
            None,
        ]


def test_shuffle_join_spreads_hot_key_across_partitions(spark, numbered, monkeypatch):
    monkeypatch.setattr(lookup, "INLINE_LIMIT_BYTES", 0)
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 0)
    df = numbered("string", SKEWED_KEYS)
    with session_settings(spark, NO_AUTOMATIC_BROADCAST | NO_PARTITION_COALESCING):
        result = (
            build_count_lookup(df)
            .attach(df, ["n"])
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    assert result.task.value_counts(normalize=True).max() < 0.2


def test_equal_integer_and_double_match_same_category(numbered):
    result_df = build_count_lookup(numbered("long", [2, 2, 0])).attach(
        numbered("double", [2.0, -0.0, 2.5, 1e300]), ["n"]
    )
    assert collect_column(result_df, "n") == [2, 1, None, None]


@pytest.mark.parametrize(("limit", "kept"), [(2**20, [3, 6]), (0, [3, 4, 5, 6])])
def test_key_filter_broadcasts_only_small_key_sets(
    spark, table, monkeypatch, limit, kept
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", limit)
    monkeypatch.setattr(lookup, "MAX_KEY_RANGES", 1)
    assert (
        collect_column(
            KeyFilter.of(table("id long", zip([6, 3, 3])), "id").narrow(
                spark.range(10)
            ),
            "id",
        )
        == kept
    )
    assert KeyFilter.of(table("id long", []), "id").narrow(spark.range(10)).isEmpty()


def test_key_ranges_exclude_largest_gaps(table, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_KEY_RANGES", 3)
    keys_df = table("id long", zip([None, -500, 1, 5, 9, 2**62, 2**62 + 1]))
    assert KeyFilter.of(keys_df, "id").ranges == [
        (-500, -500),
        (1, 9),
        (2**62, 2**62 + 1),
    ]
    assert KeyFilter.of(table("id string", zip("cab")), "id").ranges == [("a", "c")]
