"""Tests for exact and approximate quantiles and global ordering, using NumPy as the reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabrisk.operators import quantiles
from tabrisk.operators.ordering import (
    RANGE_ID_COLUMN,
    materialize_ranges,
    with_row_number,
    with_running_totals,
    rank_top_n,
    with_lead_values,
)
from tests.support import NO_PARTITION_COALESCING, collect_column, session_settings

PROBABILITIES = [0, 0.001, 0.25, 1 / 3, 0.5, 0.9, 0.999, 1]

_generator = np.random.default_rng(1)
DISTRIBUTIONS = {
    "both signs": _generator.normal(size=5000),
    "all magnitudes": 10.0 ** _generator.uniform(-300, 300, 5000),
    "one value in a third": np.where(
        _generator.random(5000) < 1 / 3, 0.0, _generator.exponential(size=5000)
    ),
    "crowded with one outlier": np.append(1 + _generator.random(20_000) * 1e-9, 1.01),
    "neighbouring doubles": 1 + _generator.integers(0, 3, 10_000) * 2.0**-52,
    "single": np.array([4.5]),
}


@pytest.mark.parametrize("name", DISTRIBUTIONS)
def test_exact_quantiles_match_numpy(numbered, name):
    values = DISTRIBUTIONS[name]
    actual = quantiles.exact_quantiles(
        numbered("double", [*values.tolist(), None, math.nan]), {"x": PROBABILITIES}
    )
    np.testing.assert_allclose(
        actual["x"], np.quantile(values, PROBABILITIES), rtol=1e-12
    )


def test_multi_pass_rank_selection_is_exact_for_large_integers(numbered, monkeypatch):
    monkeypatch.setattr(quantiles, "FAN_OUT", 8)
    values = sorted((2**62 + np.random.default_rng(2).integers(0, 3000, 2000)).tolist())
    selector = quantiles.RankSelector(
        numbered("long", values).selectExpr("0 AS series", "x AS value")
    )
    assert selector.at([(0, 0), (0, 777), (0, 1999)]) == {
        (0, rank): values[rank] for rank in (0, 777, 1999)
    }


def test_quantiles_are_computed_per_batch(table):
    df = table(
        "batch_no int, a long, b double",
        [(0, 1, None), (0, 2, None), (2, 10, 5), (2, 30, None)],
    )
    actual = quantiles.batch_quantiles(df, {"a": [0.5], "b": [0, 1]}, n_batches=3)
    assert actual == {
        "a": [[1.5], [None], [20]],
        "b": [[None, None], [None, None], [5, 5]],
    }


def test_exact_quantile_rejects_probability_above_one(numbered):
    with pytest.raises(ValueError, match="from 0 to 1"):
        quantiles.exact_quantile(numbered("long", [1]), "x", 90)


def test_approximate_quantiles_stay_within_rank_error_bound(spark):
    df = spark.range(0, 100_000, numPartitions=16).selectExpr(
        "id * 7919 % 100000 AS x", "double(NULL) AS empty"
    )
    actual = {
        row.feature: row
        for row in quantiles.estimate_quantiles(
            df, ["x", "empty"], PROBABILITIES, 0.001
        ).collect()
    }
    assert actual["x"].n_values == 100_000
    np.testing.assert_allclose(
        actual["x"].estimates, np.array(PROBABILITIES) * 100_000, atol=101
    )
    assert (actual["empty"].n_values, actual["empty"].estimates) == (0, None)


def test_running_totals_and_lead_values_span_range_partitions(spark, numbered):
    amounts = np.random.default_rng(3).integers(0, 9, 500).tolist()
    with session_settings(spark, NO_PARTITION_COALESCING):
        partitioned_df = materialize_ranges(numbered("long", amounts), ["id"])
    assert partitioned_df.select(RANGE_ID_COLUMN).distinct().count() > 1
    running_totals_df, totals = with_running_totals(
        partitioned_df, ["id"], {"so_far": "x"}
    )
    assert collect_column(running_totals_df, "so_far") == np.cumsum(amounts).tolist()
    assert totals == {"so_far": sum(amounts)}
    assert collect_column(
        with_lead_values(partitioned_df, ["id"], {"next": "x"}), "next"
    ) == [*amounts[1:], None]


def test_row_numbering_and_top_n_ranking(numbered):
    df = numbered("string", ["b", "c", "a"])
    numbered_df, count = with_row_number(df, ["x"], "place")
    assert (collect_column(numbered_df, "place"), count) == ([1, 2, 0], 3)
    assert with_row_number(df.limit(0), ["x"], "place")[1] == 0
    assert collect_column(rank_top_n(df, [F.desc("x")], 2), "x", by="place") == [
        "c",
        "b",
    ]
