"""Tests for Hilbert curve indexing and shard assignment."""

import datetime
import zlib
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tabrisk.llm.queries import hilbert_shards
from tabrisk.llm.sharding import (
    assign_shards,
    cell_edges,
    hilbert_index,
    shard_bounds,
    write_shards,
)
from tests.llm.corpus import (
    assert_passthrough_columns_unchanged,
    assert_no_python_udfs,
    load_records,
    with_passthrough_columns,
)
from tests.support import (
    NO_PARTITION_COALESCING,
    data_dir,
    collect_sorted_rows,
    session_settings,
)


def assert_balanced_contiguous_shards(rows, n_shards):
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    base_size, remainder = divmod(len(rows), n_shards)
    expected_positions = [
        (shard, slot)
        for shard in range(n_shards)
        for slot in range(base_size + (shard < remainder))
    ]
    assert [(row.shard, row.slot) for row in rows] == expected_positions
    assert all(
        previous.curve_index <= current.curve_index
        for previous, current in pairwise(rows)
    )


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, n_axes, bits):
    coordinates = [F.shiftright("id", axis * bits) % 2**bits for axis in range(n_axes)]
    points = collect_sorted_rows(
        spark.range(2 ** (n_axes * bits)).select(
            hilbert_index(coordinates, bits).alias("index"), *coordinates
        )
    )
    assert [point[0] for point in points] == list(range(len(points)))
    assert {
        sum(abs(a - b) for a, b in zip(previous[1:], current[1:]))
        for previous, current in pairwise(points)
    } == {1}


def test_cell_edges_are_quantiles(spark):
    assert cell_edges(spark.range(100).selectExpr("id * id AS x"), "x", 2) == [
        625,
        2500,
        5625,
    ]


def test_shard_bounds_allow_data_skipping_on_each_dimension(spark, tmp_path):
    df = spark.range(8000).selectExpr(
        "id AS doc_id", "exp(hash(id) / 1e9) AS x", "md5(string(id)) AS y"
    )
    with session_settings(spark, NO_PARTITION_COALESCING):
        result = assign_shards(df, ["x", "y"], 64)
        repartitioned_result = assign_shards(df.repartition(3), ["x", "y"], 64)
    assert collect_sorted_rows(result) == collect_sorted_rows(repartitioned_result)
    assert_balanced_contiguous_shards(result.collect(), 64)
    assert_no_python_udfs(result)
    write_shards(result, str(tmp_path / "shards"))
    bounds = shard_bounds(
        spark.read.parquet(str(tmp_path / "shards")), ["x", "y"]
    ).collect()
    assert [row.n_rows for row in bounds] == [125] * 64
    assert sum(row.x_min <= 1.3 <= row.x_max for row in bounds) <= 16
    assert sum(row.y_min <= "5" <= row.y_max for row in bounds) <= 16


def test_corpus_shards_are_balanced_and_complete(spark):
    result = hilbert_shards(spark, data_dir("sf0.001")).collect()
    assert_balanced_contiguous_shards(result, 16)
    texts = {doc["doc_id"]: doc["text"].encode() for doc in load_records("documents")}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows")
        for doc_id, text in sorted(texts.items())
    ]
    assert sorted(row[:4] for row in result) == expected


def test_handles_edge_case_rows(table):
    schema = "doc_id long, source string, score double, day date, unset int"
    day = datetime.date(2020, 1, 1)
    input_rows = [
        (None, None, None, None, None),
        (1, "", float("nan"), day, None),
        (2, "x" * 10**6, -1.0, day, None),
    ]
    input_rows += [(3, "hot", 0.0, day, None)] * 20
    passthrough_columns = "value count _place _range upto"
    dimensions = ["source", "score", "day", "unset"]
    df = with_passthrough_columns(
        table(schema, input_rows), f"{passthrough_columns} shard curve_index"
    )
    for n_shards in (4, 30):
        result = assign_shards(df, dimensions, n_shards).collect()
        assert len(result) == len(input_rows)
        assert_balanced_contiguous_shards(result, n_shards)
        assert_passthrough_columns_unchanged(result, passthrough_columns)
    assert assign_shards(table(schema, []), dimensions, 4).collect() == []
