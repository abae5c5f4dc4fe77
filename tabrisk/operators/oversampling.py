"""Class rebalancing with SMOTE (Chawla et al. 2002) and edited nearest neighbours (ENN, Wilson 1972).

All functions take the ``id``, ``label`` and ``point`` columns produced by ``neighbors.to_points``, and scan
their input more than once.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.draws import DEFAULT_SEED, uniform, uniform_index
from tabrisk.operators.frames import create_small_dataframe, union_all
from tabrisk.operators.lookup import (
    ENTRY_BYTES,
    LookupTable,
    broadcast_if_small,
    with_lookup_columns,
)
from tabrisk.operators.neighbors import nearest_neighbors
from tabrisk.operators.ordering import with_row_number
from tabrisk.operators.quantiles import as_fraction
from tabrisk.runtime import checkpoint, run_concurrently, materialize

SMOTE_NEIGHBORS = 5
ENN_NEIGHBORS = 3

_SYNTHETIC_SCHEMA = (
    "synthetic_no long, base_id long, neighbor_id long, gap double, point array<double>"
)


def generate_smote_samples(
    points: DataFrame, ratio: float, seed: int = DEFAULT_SEED, approximate: bool = False
) -> DataFrame:
    """Generate enough synthetic positives to bring the positive count up to ``ratio`` times the negative count.

    Each sample is interpolated a random fraction ``gap`` of the way from a random positive, ``base_id``, to one of
    its five nearest positives, ``neighbor_id``. Samples are numbered by ``synthetic_no``, starting at 1.
    """
    n_negative, n_positive, n_features = points.selectExpr(
        "count_if(label = 0)", "count_if(label = 1)", "max(size(point))"
    ).collect()[0]
    n_synthetic = math.floor(as_fraction(ratio) * n_negative - n_positive)
    spark = points.sparkSession
    if n_synthetic <= 0 or n_positive < 2:
        return create_small_dataframe(spark, [], _SYNTHETIC_SCHEMA)

    positives_df = points.filter("label = 1")
    neighbors_df, (row_numbers_df, _) = run_concurrently(
        spark,
        lambda: nearest_neighbors(positives_df, SMOTE_NEIGHBORS, approximate),
        lambda: with_row_number(positives_df.select("id"), ["id"], "place"),
    )
    # All positives have the same neighbour count, so sampling a pair uniformly picks both base and neighbour uniformly.
    n_neighbors = min(SMOTE_NEIGHBORS, n_positive - 1)
    n_pairs = n_positive * n_neighbors
    pairs_df = neighbors_df.join(row_numbers_df, "id").selectExpr(
        f"place * {n_neighbors} + neighbor_no - 1 AS pair_no",
        "id AS base_id",
        "neighbor_id",
    )
    draws_df = spark.range(1, n_synthetic + 1).select(
        F.col("id").alias("synthetic_no"),
        uniform_index("id", n_pairs, "synthetic pair", seed).alias("pair_no"),
        uniform("id", "synthetic gap", seed).alias("gap"),
    )
    sampled_df = checkpoint(
        draws_df.join(broadcast_if_small(pairs_df, n_pairs), "pair_no")
    )
    point_lookup = LookupTable(
        positives_df.selectExpr("id AS entry", "point AS value"),
        n_positive * (8 * n_features + ENTRY_BYTES),
    )
    endpoints_df = with_lookup_columns(
        sampled_df,
        "synthetic_no",
        {name: (F.col(f"{name}_id"), point_lookup) for name in ("base", "neighbor")},
    )
    interpolated = F.zip_with(
        "base",
        "neighbor",
        lambda base, neighbor: base + F.col("gap") * (neighbor - base),
    )
    return endpoints_df.select(
        "synthetic_no", "base_id", "neighbor_id", "gap", interpolated.alias("point")
    )


def with_enn_flags(points: DataFrame, approximate: bool = False) -> DataFrame:
    """Add ``n_agreeing``, how many of a point's three nearest neighbours share its label, and ``kept``, true if all do."""
    votes_df = (
        nearest_neighbors(
            points.select("id", "label", "point"), ENN_NEIGHBORS, approximate
        )
        .groupBy("id")
        .agg(
            F.expr("int(count_if(neighbor_label = label)) AS n_agreeing"),
            F.expr("bool_and(neighbor_label = label) AS kept"),
        )
    )
    return points.join(votes_df, "id", "left").fillna({"n_agreeing": 0, "kept": True})


def apply_smote_enn(
    points: DataFrame, ratio: float, seed: int = DEFAULT_SEED, approximate: bool = True
) -> DataFrame:
    """Union the original points with SMOTE samples and compute the ENN ``kept`` flag over the combined set.

    ``row_no`` is the original id or the synthetic sample number; ``id`` is unique across both. The search is approximate
    by default, since on a full feature matrix an exact search would scan many cells to find only a few neighbours.
    """
    smote_df, max_id = run_concurrently(
        points.sparkSession,
        lambda: materialize(generate_smote_samples(points, ratio, seed, approximate)),
        lambda: points.agg(F.max("id")).collect()[0][0] or 0,
    )
    original_df = points.selectExpr("*", "false AS is_synthetic", "id AS row_no")
    synthetic_df = smote_df.withColumnRenamed("synthetic_no", "row_no").withColumns(
        {"id": F.col("row_no") + max_id, "label": F.lit(1), "is_synthetic": F.lit(True)}
    )
    return with_enn_flags(union_all([original_df, synthetic_df]), approximate).drop(
        "n_agreeing"
    )
