"""Check that splits, folds and samples have exact sizes and are independent of row order and partitioning."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabrisk.operators.sampling import (
    sample_rows,
    stratified_folds,
    stratified_split,
    undersample,
)
from tests.support import collect_sorted_rows


@pytest.fixture
def classes(spark):
    """Return a factory for DataFrames with the given numbers of negative and positive rows."""
    return lambda n_negative, n_positive: spark.range(
        n_negative + n_positive
    ).selectExpr("id", f"int(id < {n_positive}) AS y")


@pytest.mark.parametrize(
    ("sizes", "held_out"),
    [
        ((920, 81), (185, 16)),
        ((7, 7), (2, 1)),
        ((2, 9), (1, 2)),
        ((1, 0), (1, 0)),
        ((0, 0), (0, 0)),
    ],
)
def test_split_allocates_validation_rows_by_largest_remainder(classes, sizes, held_out):
    labels = [
        row.y
        for row in stratified_split(classes(*sizes), "id", "y")
        .where("split = 'validation'")
        .collect()
    ]
    assert (labels.count(0), labels.count(1)) == held_out


@pytest.mark.parametrize("sizes", [(923, 83), (4, 4), (3, 0)])
def test_folds_are_balanced_per_class_and_overall(classes, sizes):
    assignments = stratified_folds(classes(*sizes), "id", "y").toPandas()
    counts = pd.crosstab(assignments.fold, assignments.y).reindex(
        range(5), fill_value=0
    )
    counts["total"] = counts.sum(axis=1)
    assert counts["total"].sum() == sum(sizes)
    assert (counts.max() - counts.min()).max() <= 1


def test_sampling_assignments_are_deterministic_and_uncorrelated(classes):
    def build_assignments(df, seed=42):
        assigned_df = undersample(
            stratified_folds(stratified_split(df, "id", "y", seed=seed), "id", "y"),
            "id",
            "y",
            0.3,
        )
        return assigned_df.where("y = 0").select(
            "id", (F.col("split") == "train").alias("is_train"), "fold", "kept"
        )

    df = classes(9000, 1000)
    assignments = collect_sorted_rows(build_assignments(df))
    assert (
        collect_sorted_rows(build_assignments(df.orderBy(F.desc("id")).repartition(3)))
        == assignments
    )
    assert collect_sorted_rows(build_assignments(df, seed=1)) != assignments
    correlations = pd.DataFrame(assignments).corr().abs()
    assert correlations[correlations < 1].max().max() < 0.04


def test_undersampling_keeps_all_positives_and_balances_class_weights(classes):
    counts_df = (
        undersample(classes(90, 10), "id", "y", 0.3)
        .where("kept")
        .groupBy("y", "class_weight")
        .count()
    )
    assert collect_sorted_rows(counts_df) == [(0, 43 / 66, 33), (1, 2.15, 10)]


def test_undersampling_size_is_unaffected_by_floating_point_error(classes):
    assert undersample(classes(100, 7), "id", "y", 0.07).where("kept").count() == 107


@pytest.mark.parametrize(
    ("sizes", "message"), [((10, 0), "no row has label 1"), ((32, 10), "takes 33 rows")]
)
def test_undersampling_raises_when_a_class_has_too_few_rows(classes, sizes, message):
    with pytest.raises(ValueError, match=message):
        undersample(classes(*sizes), "id", "y", 0.3)


@pytest.mark.parametrize("record", [(1, 2), (1, None), (None, 0)])
def test_split_rejects_null_key_or_invalid_label(table, record):
    with pytest.raises(ValueError, match="1 row"):
        stratified_split(table("id long, y long", [(0, 0), record]), "id", "y")


def test_sample_has_requested_size_and_is_deterministic_per_seed(spark):
    df = spark.range(1000)
    sample = collect_sorted_rows(sample_rows(df, "id", 5))
    assert len(set(sample)) == 5
    assert collect_sorted_rows(sample_rows(df.repartition(3), "id", 5)) == sample
    assert collect_sorted_rows(sample_rows(df, "id", 5, seed=1)) != sample
    assert sample_rows(spark.range(3), "id", 5).count() == 3
