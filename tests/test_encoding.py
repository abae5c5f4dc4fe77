"""Tests for the six feature encoders, individually and combined."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabrisk.operators import lookup
from tabrisk.operators.encoding import (
    EncodingRules,
    FrequencyEncoder,
    OneHotEncoder,
    OrdinalEncoder,
    QuantileBinner,
    SparseOneHotEncoder,
    StandardScaler,
    TableEncoder,
    TargetEncoder,
)
from tabrisk.operators.frames import union_all
from tabrisk.operators.sampling import assign_folds
from tests.support import (
    assert_same_table,
    collect_column,
    cross_fitted_rates,
    collect_sorted_rows,
)


def collect_encoded_values(encoder, df):
    (output_col,) = encoder.outputs
    return collect_column(encoder.transform(df), output_col)


@pytest.mark.parametrize(
    ("training", "expected"),
    [([1, 3], [-1, 2, None]), ([0.1] * 3, [0.9, 3.9, None]), ([None], [None] * 3)],
)
def test_scaler_uses_population_stddev(numbered, training, expected):
    scaler = StandardScaler.fit(numbered("double", training), ["x"])
    assert (
        collect_encoded_values(scaler, numbered("double", [1, 4, math.nan])) == expected
    )


def test_one_hot_distinguishes_categories_with_colliding_names(numbered):
    encoder = OneHotEncoder.fit(numbered("string", [None, "a/b", "a b", "a b"]), ["x"])
    assert encoder.labels == ["oneh__x_a_b", "oneh__x_a_b", "oneh__x_nan"]
    indicators = encoder.transform(numbered("string", ["a/b", None, "unseen"])).drop(
        "x"
    )
    assert collect_sorted_rows(indicators) == [(0, 0, 1, 0), (1, 0, 0, 1), (2, 0, 0, 0)]


def test_one_hot_supports_high_cardinality(spark, numbered):
    train_df = spark.range(20_000).selectExpr(
        "id", "IF(id = 0, NULL, format_string('é %05d', id)) AS x"
    )
    assert len(OneHotEncoder.fit(train_df, ["x"]).outputs) == 20_000
    encoder = SparseOneHotEncoder.fit(train_df, ["x"], "id")
    indicators = encoder.indicators(
        numbered("string", ["é 00007", None, "unseen"])
    ).toPandas()
    assert (
        len(indicators)
        == len(indicators.drop_duplicates(["id", "category_no"]))
        == 3 * 20_000
    )
    active_indicators = indicators[indicators.indicator == 1].sort_values("id")
    assert active_indicators[["id", "category_no", "feature"]].to_numpy().tolist() == [
        [0, 6, "oneh__x_é_00007"],
        [1, 19_999, "oneh__x_nan"],
    ]


def test_sparse_one_hot_supports_shuffle_join_and_empty_training_data(
    numbered, monkeypatch
):
    monkeypatch.setattr(lookup, "INLINE_LIMIT_BYTES", 0)
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 0)
    encoder = SparseOneHotEncoder.fit(numbered("long", [10, 9]), ["x"], "id")
    new_df = numbered("long", [10, 3])
    assert collect_encoded_values(encoder, new_df) == [1, -1]
    indicators = encoder.indicators(new_df).select(
        "id", "category_no", "category", "indicator"
    )
    assert collect_sorted_rows(indicators) == [
        (0, 0, "9", 0),
        (0, 1, "10", 1),
        (1, 0, "9", 0),
        (1, 1, "10", 0),
    ]
    assert (
        SparseOneHotEncoder.fit(numbered("long", []), ["x"], "id")
        .indicators(new_df)
        .collect()
        == []
    )


def test_frequency_encoder_treats_null_as_category(numbered):
    encoder = FrequencyEncoder.fit(
        numbered("string", ["a", "a", None, ""]), ["x"], "id"
    )
    assert collect_encoded_values(
        encoder, numbered("string", ["a", None, "", "NaN"])
    ) == [0.5, 0.25, 0.25, 0]


@pytest.mark.parametrize(
    ("labels", "expected"), [([1, 0, 0, 0], [0.4, 0, 0.25]), ([1, 1, 1, 1], [1, 1, 1])]
)
def test_target_encoder_shrinks_toward_global_mean(table, numbered, labels, expected):
    encoder = TargetEncoder.fit(
        table("x string, y long", zip(["a", "a", None, None], labels)), ["x"], "id", "y"
    )
    assert collect_encoded_values(
        encoder, numbered("string", ["a", None, "unseen"])
    ) == pytest.approx(expected)


def test_cross_fitting_uses_only_out_of_fold_rows(table):
    rng = np.random.default_rng(5)
    categories = [None if value == 2 else str(value) for value in rng.zipf(1.7, 300)]
    df = table(
        "id long, x string, y long",
        zip(range(300), categories, rng.binomial(1, 0.3, 300).tolist()),
    )
    folds = assign_folds(df, "id", "y")
    encoder = TargetEncoder.fit(df, ["x"], "id", "y", folds)
    encoded = encoder.transform(df, folds).withColumn("fold", folds.number).toPandas()
    np.testing.assert_allclose(
        encoded.targ__x, cross_fitted_rates(encoded.x, encoded.y, encoded.fold)
    )
    assert_same_table(
        encoder.transform(df), TargetEncoder.fit(df, ["x"], "id", "y").transform(df)
    )


@pytest.mark.parametrize(
    ("value_type", "training", "given", "places"),
    [
        ("long", [10, 9, 9, -1], [9, 10, -1, 5, None], [1, 2, 0, -1, -1]),
        (
            "string",
            ["b", "B", "", None],
            ["", "B", "b", "c", None],
            [0, 1, 2, -1, None],
        ),
    ],
)
def test_ordinal_encoder_assigns_indices_in_sorted_order(
    numbered, value_type, training, given, places
):
    encoder = OrdinalEncoder.fit(numbered(value_type, training), ["x"], "id")
    assert collect_encoded_values(encoder, numbered(value_type, given)) == places


@pytest.mark.parametrize(
    ("training", "bins"),
    [
        (range(11), [0, 1, 4, 4, None]),
        ([7, 7], [0, 0, 0, 0, None]),
        ([None], [None] * 5),
    ],
)
def test_value_on_bin_edge_falls_in_upper_bin(numbered, training, bins):
    binner = QuantileBinner.fit(numbered("double", training), ["x"])
    assert (
        collect_encoded_values(binner, numbered("double", [-5, 2, 10, 99, None]))
        == bins
    )


def test_features_follow_encoder_order_with_remainder_last(table):
    df = table(
        "id long, y long, `is it` boolean, c string, x double",
        [(0, 0, True, "a", 1), (1, 1, False, "b", 3)],
    )
    encoder = TableEncoder.fit(
        df, EncodingRules(bins=["x"], one_hot=["c"], scale=["x"]), "id", "y"
    )
    assert encoder.features == [
        "nums__x",
        "oneh__c_a",
        "oneh__c_b",
        "bins__x",
        "remainder__is_it",
    ]
    assert encoder.features_of(["c", "is it"]) == [
        "oneh__c_a",
        "oneh__c_b",
        "remainder__is_it",
    ]
    assert collect_sorted_rows(encoder.transform(df.drop("y"))) == [
        (0, -1, 1, 0, 0, 1),
        (1, 1, 0, 1, 4, 0),
    ]


def test_string_column_without_encoding_rule_raises(table):
    with pytest.raises(ValueError, match="c are not numeric"):
        TableEncoder.fit(
            table("id long, y long, c string", []), EncodingRules(), "id", "y"
        )


def test_stacked_batches_are_encoded_independently(spark):
    df = (
        spark.range(90)
        .selectExpr("id", "explode(array(0, 1)) AS batch_no")
        .where("id % (3 + batch_no) > 0")
    )
    df = df.selectExpr(
        "*", "int(id % 5 = 0) AS y", "nullif(id * id % (4 + 9 * batch_no), 3) AS x"
    )
    rules = EncodingRules(
        scale=["x"], frequency=["x"], target=["x"], ordinal=["x"], bins=["x"]
    )

    def fit_transform(input_df, n_batches):
        folds = assign_folds(input_df, "id", "y", n_batches=n_batches)
        return TableEncoder.fit(input_df, rules, "id", "y", folds).transform(
            input_df, folds
        )

    stacked_df = fit_transform(df, 2)
    batch_dfs = (df.where(df.batch_no == batch).drop("batch_no") for batch in (0, 1))
    expected_dfs = (
        fit_transform(batch_df, 1).withColumn("batch_no", F.lit(batch))
        for batch, batch_df in enumerate(batch_dfs)
    )
    assert_same_table(stacked_df, union_all(expected_dfs).select(stacked_df.columns))
