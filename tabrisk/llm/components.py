"""Distributed connected components, with a salted join to handle skew from high-degree nodes."""

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.functions.scalars import array_literal
from tabrisk.runtime import checkpoint

MAX_SALTED_KEYS = 256
MAX_SALTS = 4096
MIN_ROWS_PER_SALT = 100


def join_salted(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Left-join ``lookup_df``, which must have unique bigint keys, salting hot keys to spread them across tasks.

    ``df`` is read twice. The salt is derived from the ``spread_by`` column, which should vary within each key.
    """
    counts = df.groupBy(join_key).count().filter(F.col("count") > MIN_ROWS_PER_SALT)
    hot_keys = dict(
        counts.orderBy(F.desc("count"), join_key).limit(MAX_SALTED_KEYS).collect()
    )
    if not hot_keys:
        return df.join(lookup_df, join_key, "left")
    salt_counts = [
        1,
        *(
            min(math.ceil(n_rows / MIN_ROWS_PER_SALT), MAX_SALTS)
            for n_rows in hot_keys.values()
        ),
    ]
    key_position = F.array_position(
        array_literal(list(hot_keys), "array<bigint>"), F.col(join_key)
    )
    n_salts = array_literal(salt_counts, "array<bigint>")[key_position]
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), n_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [join_key, "_salt"], "left").drop("_salt")


def spanning_forest_edges(pairs: np.ndarray) -> np.ndarray:
    """Reduce ``pairs`` to a spanning forest that links each non-root node to the smallest node in its component."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    edges = edges.reshape(-1, 2)
    roots = np.arange(len(nodes))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
        edges = roots[edges]
    return np.column_stack([nodes, nodes[roots]])[nodes != nodes[roots]]


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component, given edges as two bigint columns.

    Roots have no row of their own. Alternates large-star and small-star steps (Kiveris et al., 2014), so the iteration
    count is logarithmic in component size and the edge count never grows. Each iteration is checkpointed.
    """
    directed_df = pairs.select(
        F.greatest(*pairs.columns).alias("node"),
        F.least(*pairs.columns).alias("parent"),
    )
    edges = checkpoint(directed_df.filter("node > parent").distinct())
    while True:
        edges = checkpoint(_small_star(_large_star(edges.select("node", "parent"))))
        if edges.agg(F.count_if("moved")).first()[0] == 0:
            return edges.select("node", F.col("parent").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own smallest parent, if it has one."""
    grandparents = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "above")
    return join_salted(edges, grandparents, "parent", spread_by="node").select(
        "node",
        F.coalesce("above", "parent").alias("parent"),
        F.col("above").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent and link the node's other parents to that parent."""
    min_parent_df = edges.withColumn(
        "smallest", F.min("parent").over(Window.partitionBy("node"))
    )
    needs_relink = F.col("parent") != F.col("smallest")
    grouped = min_parent_df.groupBy(
        F.when(needs_relink, F.col("parent")).otherwise(F.col("node")), "smallest"
    )
    return grouped.agg(F.bool_or(F.col("moved") | needs_relink)).toDF(
        "node", "parent", "moved"
    )
