"""Tests for physical plan structure, which determines how queries scale beyond test-sized data."""

import re

import pytest

from tabrisk.credit.features import enrich
from tabrisk.credit.recipe import DEFAULT_SETTINGS
from tabrisk.models.preparation import Preparation
from tabrisk.models.training_set import FEATURES_COLUMN, feature_means
from tabrisk.operators import lookup
from tabrisk.operators.rollup import combine_rollups
from tabrisk.plans import score
from tabrisk.plans.prepare import deduplicate_rows
from tabrisk.queries import features, inputs, metrics, sampling
from tabrisk.queries.common import build_enriched_applicants
from tabrisk.runtime import materialize
from tabrisk.sources.tables import ParquetInputs
from tests.support import (
    assert_same_table,
    data_dir,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
)


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def count_plan_operators(df, operator):
    return len(
        re.findall(rf"^\(\d+\) \w*{operator}\b", get_physical_plan(df), re.MULTILINE)
    )


def test_rollup_prunes_filters_and_preaggregates_before_single_shuffle(spark):
    rollup_df = features.pos_cash_features(spark, data_dir("sf0.001"))
    plan = get_physical_plan(rollup_df)
    assert count_plan_operators(rollup_df, "Exchange") == 1 and "partial_avg" in plan
    assert "PushedFilters: [IsNotNull(sk_id_curr)]" in plan and "sk_id_prev" not in plan


def test_enrichment_reduces_rows_before_every_shuffle_by_applicant(spark):
    enriched_df = build_enriched_applicants(spark, data_dir("sf0.001"))
    plan_nodes = dict(
        re.findall(
            r"^\((\d+)\) (.*?)\n\n",
            get_physical_plan(enriched_df),
            re.MULTILINE | re.DOTALL,
        )
    )
    exchange_ids = [
        int(node_id)
        for node_id, text in plan_nodes.items()
        if "hashpartitioning(sk_id_curr" in text
    ]
    assert len(exchange_ids) == 8
    assert all(
        re.match(r"\w*Aggregate|WindowGroupLimit", plan_nodes[str(node_id - 1)])
        for node_id in exchange_ids
    )


def test_deduplication_shuffles_only_rows_with_duplicate_keys(table, monkeypatch):
    records = [
        (1, "a"),
        (2, "b"),
        (2, "b"),
        (2, "c"),
        (3, None),
        (3, None),
        (None, "d"),
        (None, "d"),
        (None, "e"),
    ]
    df = table("id long, x string", records)
    deduplicated_df = deduplicate_rows(df, "id")
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(df.distinct())
    unique_key_plan, duplicate_key_plan = (
        get_physical_plan(deduplicate_rows(df, "id"))
        .split("\n\n")[0]
        .split("+- HashAggregate", 1)
    )
    assert (
        "LeftAnti" in unique_key_plan
        and " Exchange" not in unique_key_plan
        and "LeftSemi" in duplicate_key_plan
    )
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 0)
    assert collect_sorted_rows(deduplicate_rows(df, "id")) == collect_sorted_rows(
        deduplicated_df
    )


def test_reading_training_table_split_uses_partition_pruning(training_table):
    assert re.search(
        r"PartitionFilters: .*split#\d+ = validation",
        get_physical_plan(training_table.validation),
    )


def test_fitted_preprocessing_avoids_joins_shuffles_and_python_udfs(training_table):
    _, features_df = Preparation.fit_transform(training_table.train, DEFAULT_SETTINGS)
    assert [
        count_plan_operators(features_df, operator)
        for operator in ("Join", "Exchange", "Python")
    ] == [0, 0, 0]


def test_stratified_split_avoids_sorts_and_shuffles(spark):
    split_df = sampling.stratified_split(spark, data_dir("sf0.001"))
    assert [
        count_plan_operators(split_df, operator) for operator in ("Sort", "Exchange")
    ] == [0, 0]


@pytest.mark.parametrize(
    "query",
    [
        metrics.roc_curve,
        metrics.pr_curve,
        sampling.enn_clean,
        features.top_goods_category,
    ],
)
def test_row_level_queries_avoid_single_partition_and_cross_joins(spark, query):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop",
        get_physical_plan(query(spark, data_dir("sf0.001"))),
    )


def test_csv_parsing_avoids_python_udfs(spark):
    assert (
        count_plan_operators(
            inputs.infer_csv_types(spark, data_dir("sf0.001")), "Python"
        )
        == 0
    )


def test_smote_enn_result_scan_prunes_point_column(spark):
    plan = get_physical_plan(sampling.oversample_and_clean(spark, data_dir("sf0.001")))
    assert "Scan parquet" in plan and "point#" not in plan


def test_new_batch_enrichment_prefilters_applicants_and_preserves_features(
    spark, monkeypatch
):
    monkeypatch.setattr(score, "materialize", lambda df: df)
    tables = ParquetInputs(spark, data_dir("sf0.001"))
    enriched_df = score.enrich_new_batch(tables)
    assert (
        len(
            re.findall(
                r"Condition : .*sk_id_curr#\d+L >= ", get_physical_plan(enriched_df)
            )
        )
        >= 5
    )
    assert_same_table(enriched_df, enrich(tables, tables.read("new_applications")).rows)


def test_write_partitioned_by_fold_avoids_sort(spark, tmp_path):
    query = "SELECT id, int(id % 5) AS fold FROM range(100)"
    assert_same_table(
        materialize(spark.sql(query), partition_by=["fold"]), spark.sql(query)
    )
    spark.sql(
        f"CREATE TABLE by_fold (id long, fold int) USING parquet PARTITIONED BY (fold) LOCATION '{tmp_path}'"
    )
    (plan,) = spark.sql(f"EXPLAIN INSERT INTO by_fold {query}").first()
    spark.sql("DROP TABLE by_fold")
    assert "WriteFiles" in plan and "Sort [" not in plan


def test_combine_rollups_uses_one_aggregate_per_input_regardless_of_column_count(table):
    loans_df = table(
        "key long, a double, b long, c string", [(1, 0.5, None, "x"), (2, 1.5, 3, None)]
    )
    cards_df = table("key long, d double, e long", [(2, 2.5, 4), (3, None, 5)])
    combined_df = combine_rollups("key", [loans_df, cards_df])
    assert get_physical_plan(combined_df).count("partial_max(") == 2
    assert collect_sorted_rows(combined_df) == [
        (1, 0.5, None, "x", None, None),
        (2, 1.5, 3, None, 2.5, 4),
        (3, *[None] * 4, 5),
    ]


def test_feature_means_uses_one_aggregate_for_all_features_and_folds(table):
    records = [
        (0, [1.0, None] * 40),
        (0, [3.0, None] * 40),
        (1, [float("nan"), 4.0] * 40),
        (1, [5.0, 6.0] * 40),
    ]
    means_df = feature_means(
        table(f"batch_no int, {FEATURES_COLUMN} array<double>", records), 2
    )
    assert get_physical_plan(means_df).count("partial_avg(") == 1
    assert [row.mean for row in means_df.orderBy("batch_no", "place").collect()] == [
        2,
        None,
    ] * 40 + [5, 5] * 40
