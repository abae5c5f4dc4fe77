"""Near-duplicate detection using SimHash fingerprints and BK-trees.

Fingerprints are deduplicated first, so identical copies form a single graph node. The distinct fingerprints are
sharded so that any two within the Hamming radius share at least one shard, because they must match on some blocks of
bits (Manku, Jain and Das Sarma, 2007). Each shard is indexed by a BK-tree of bounded size, and a fingerprint is looked
up only in the trees of its own shards. The trees are broadcast if their total size allows, and are otherwise
sort-merge joined to their queries by shard. Neither strategy misses a match.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.functions.scalars import array_literal
from tabrisk.llm.bk_tree import N_BITS, BKTree
from tabrisk.llm.columns import (
    make_batched_udf,
    row_key,
    unique_column_name,
    utf8_bytes,
)
from tabrisk.llm.components import (
    connected_components,
    join_salted,
    spanning_forest_edges,
)
from tabrisk.operators.frames import column
from tabrisk.operators.lookup import broadcast_if_small
from tabrisk.runtime import checkpoint, materialize

_SEED = 42
_NODE_BYTES = 16
_QUERIES_PER_BLOCK = 1024


@dataclass(frozen=True)
class SimHash:
    """SimHash settings: fingerprints of ``shingle_words``-word shingles match within Hamming distance ``radius``.

    The other settings affect only the query plan, never the result: shards hold about ``shard_size`` fingerprints,
    buckets larger than ``max_bucket_size`` are split on additional bits, and trees totalling up to
    ``max_broadcast_bytes`` are broadcast.
    """

    shingle_words: int = 3
    radius: int = 2
    shard_size: int = 512
    max_bucket_size: int = 2**14
    max_broadcast_bytes: int = 10 * 2**20

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 <= self.radius <= 12
            or self.max_bucket_size < 2**self.radius
        ):
            raise ValueError(
                "SimHash needs shingles of words, a radius of 0 to 12 and buckets of at least 2**radius"
            )

    def fingerprint(self, text: bytes) -> int:
        """Return the bits set in over half of the shingles' XXH64 hashes as a signed integer, or 0 for blank text.

        Lowercasing and whitespace tokenisation are ASCII-only. A text with too few words yields one shorter shingle.
        """
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, N_BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def near_duplicate_groups(
    docs_df: DataFrame,
    settings: SimHash = SimHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null and blank texts have fingerprint 0 and are matched like any other; long texts are never truncated. Duplicate
    rows are preserved, and sharing an id does not connect rows. ``component_id`` is null only if every id in the group
    is null. Empty input gives an empty result. Other columns are not read, so their names cannot collide.
    """
    fingerprints_df = _compute_fingerprints(
        docs_df, column(id_column), text_column, settings
    )
    members_df = checkpoint(_assign_components(fingerprints_df, settings))
    component_ids_df = members_df.groupBy("root").agg(
        F.min("document").alias("component_id")
    )
    components_df = join_salted(
        members_df.drop("document"), component_ids_df, "root", spread_by="fingerprint"
    )
    labelled_df = join_salted(
        fingerprints_df, components_df, "fingerprint", spread_by="document"
    )
    return labelled_df.select(
        F.col("document").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    settings: SimHash = SimHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row per ``near_duplicate_groups`` group: the one with the smallest id, nulls last."""
    key = row_key(id_column, docs_df.columns)
    key_col = unique_column_name(docs_df, "key")
    row_num_col = unique_column_name(docs_df, "place")
    members_df = _assign_components(
        _compute_fingerprints(docs_df, key, text_column, settings), settings
    )
    retained_keys_df = (
        members_df.groupBy("root").agg(F.min("document").alias(key_col)).select(key_col)
    )
    # Cast to the exact type of the materialized key so the window and the join share one shuffle of the documents.
    keyed_df = docs_df.withColumn(
        key_col, key.cast(retained_keys_df.schema[key_col].dataType)
    )
    numbered_df = keyed_df.withColumn(
        row_num_col, F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return (
        numbered_df.filter(F.col(row_num_col) == 1)
        .join(retained_keys_df, key_col)
        .drop(key_col, row_num_col)
    )


def _compute_fingerprints(
    docs_df: DataFrame, doc_key: Column, text_column: str, settings: SimHash
) -> DataFrame:
    simhash_udf = make_batched_udf(
        docs_df.sparkSession, lambda: settings.fingerprint, "bigint"
    )
    return materialize(
        docs_df.select(
            doc_key.alias("document"),
            simhash_udf(utf8_bytes(text_column)).alias("fingerprint"),
        )
    )


def _assign_components(fingerprints_df: DataFrame, settings: SimHash) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest ``document`` and its component's ``root`` fingerprint."""
    distinct_df = checkpoint(
        fingerprints_df.groupBy("fingerprint").agg(F.min("document").alias("document"))
    )
    roots_df = connected_components(
        build_fingerprint_edges(distinct_df.select("fingerprint"), settings)
    )
    joined_df = distinct_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined_df.withColumn("root", F.coalesce("root", "fingerprint"))


def build_fingerprint_edges(distinct_df: DataFrame, settings: SimHash) -> DataFrame:
    """Return (``left``, ``right``) edges with the same connected components as all pairs within the radius."""
    spark = distinct_df.sparkSession
    buckets_df, n_entries = _assign_buckets(distinct_df, settings)
    n_shards = max(1, math.ceil(n_entries / settings.shard_size))
    shards_df = buckets_df.groupBy(
        F.pmod("bucket", F.lit(n_shards)).alias("shard")
    ).agg(F.collect_set("fingerprint").alias("members"))
    build_tree_udf = make_batched_udf(spark, lambda: _build_serialized_tree, "binary")
    trees_df = shards_df.select("shard", build_tree_udf("members").alias("tree"))
    block_starts = F.explode(
        F.sequence(F.lit(1), F.size("members"), F.lit(_QUERIES_PER_BLOCK))
    )
    query_blocks_df = shards_df.withColumn("start", block_starts).select(
        "shard",
        "start",
        F.slice("members", F.col("start"), _QUERIES_PER_BLOCK).alias("queries"),
    )
    if n_entries * _NODE_BYTES <= settings.max_broadcast_bytes:
        query_blocks_df = query_blocks_df.repartition("shard", "start")
        trees_df = F.broadcast(trees_df)
    else:
        trees_df = trees_df.hint("merge")
    search_udf = make_batched_udf(
        spark,
        lambda: _make_searcher(settings.radius),
        "left array<bigint>, right array<bigint>",
    )
    matches_df = query_blocks_df.join(trees_df, "shard").select(
        search_udf(F.struct("tree", "queries")).alias("found")
    )
    return matches_df.select(F.inline(F.arrays_zip("found.left", "found.right"))).toDF(
        "left", "right"
    )


def _build_serialized_tree(members: np.ndarray) -> bytes:
    return np.concatenate(BKTree.build(members)).tobytes()


def _make_searcher(radius: int) -> Callable[[dict], tuple]:
    def search(block: dict) -> tuple:
        tree = BKTree(*np.array_split(np.frombuffer(block["tree"], np.int64), 2))
        return tuple(
            spanning_forest_edges(
                tree.search(np.array(block["queries"], np.int64), radius)
            ).T
        )

    return search


def _assign_buckets(distinct_df: DataFrame, settings: SimHash) -> tuple[DataFrame, int]:
    """Return (``fingerprint``, ``bucket``) rows and their count. Fingerprints within the radius share a bucket.

    A bucket holds the fingerprints that are equal under a bitmask. Oversized buckets are split repeatedly by extending
    the mask. This terminates because eventually too few bits remain outside the mask for a bucket to be oversized.
    """
    bucket = F.xxhash64(
        "bucket", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    masks = _extend_masks(0, settings.radius, n_agreeing=2)
    entries_df = distinct_df.withColumns(
        {"bucket": F.lit(0), "mask": F.explode(array_literal(masks, "array<bigint>"))}
    )
    entries_df = entries_df.withColumn("bucket", bucket)
    n_entries = distinct_df.count() * len(masks)
    while True:
        oversized_df = checkpoint(
            entries_df.groupBy("bucket")
            .count()
            .filter(F.col("count") > settings.max_bucket_size)
        )
        n_oversized, n_split_entries = oversized_df.agg(
            F.count("*"), F.sum("count")
        ).first()
        if not n_oversized:
            return entries_df, n_entries
        extended_masks = [
            _extend_masks(mask, settings.radius, n_agreeing=1) for mask in masks
        ]
        mask_index = (
            F.array_position(array_literal(masks, "array<bigint>"), F.col("mask")) - 1
        )
        split_masks = F.when(
            F.col("count").isNotNull(),
            array_literal(extended_masks, "array<array<bigint>>")[mask_index],
        )
        flagged_df = entries_df.join(
            broadcast_if_small(oversized_df, n_oversized), "bucket", "left"
        )
        entries_df = flagged_df.select(
            "fingerprint",
            "bucket",
            F.explode(split_masks.otherwise(F.array("mask"))).alias("mask"),
        )
        entries_df = entries_df.withColumn("bucket", bucket)
        n_entries = n_entries + n_split_entries * settings.radius
        masks = [mask for group in extended_masks for mask in group]


def _extend_masks(mask: int, radius: int, n_agreeing: int) -> list[int]:
    """Extend ``mask`` so any two fingerprints within the radius that match under it also match under an extension."""
    free_bits = [
        bit for bit in (np.int64(1) << np.arange(N_BITS)).tolist() if not mask & bit
    ]
    n_blocks = radius + n_agreeing
    block_masks = [sum(free_bits[offset::n_blocks]) for offset in range(n_blocks)]
    return [mask + sum(selected) for selected in combinations(block_masks, n_agreeing)]
