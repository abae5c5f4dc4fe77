"""Tests for SimHash fingerprints, BK-trees and connected components against brute-force references."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import xxhash

from tabrisk.llm import bk_tree
from tabrisk.llm.bk_tree import BKTree, hamming
from tabrisk.llm.components import (
    connected_components,
    join_salted,
    spanning_forest_edges,
)
from tabrisk.llm.queries import read, simhash_groups
from tabrisk.llm.simhash import (
    SimHash,
    _assign_buckets,
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_passthrough_columns_unchanged,
    load_records,
    with_passthrough_columns,
    generate_words,
)
from tests.support import (
    NO_PARTITION_COALESCING,
    data_dir,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
)


def fingerprint_by_loop(text):
    tokens = text.encode().lower().split()
    shingles = (
        [b" ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_pairs(values, radius):
    return {
        (values[a], values[b])
        for a, b in zip(*np.nonzero(hamming(values[:, None], values) <= radius))
    }


def find_component_roots_reference(edges):
    components = {}
    for left, right in edges:
        if components.setdefault(left, {left}) is not components.setdefault(
            right, {right}
        ):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


@pytest.fixture(scope="module")
def clustered():
    """Return chains of similar fingerprints, plus one dense cluster holding about a third of all values."""
    rng, values = random.Random(0), {0, 2**64 - 1}
    for _ in range(150):
        value = rng.getrandbits(64)
        for _ in range(8):
            values.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            )
    center = rng.getrandbits(64)
    variable_bits = [*range(0, 64, 4), 1, 5, 9, 63]
    values |= {
        center ^ sum(1 << bit for bit in rng.sample(variable_bits, 6))
        for _ in range(600)
    }
    return np.array(list(values), np.uint64).view(np.int64)


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "one\x0bTWO",
        "É é a",
        "a b c d",
        "a a a a a b",
        generate_words(0, 99),
    ],
)
def test_fingerprint_matches_reference(text):
    assert SimHash().fingerprint(text.encode()) % 2**64 == fingerprint_by_loop(text)


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_search_matches_brute_force(clustered, radius):
    assert set(
        map(tuple, BKTree.build(clustered).search(clustered, radius))
    ) == brute_force_pairs(clustered, radius)


def test_bk_tree_search_prunes_most_nodes(monkeypatch):
    values = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 5000)
    comparison_counts = []
    tree = BKTree.build(values)
    monkeypatch.setattr(
        bk_tree,
        "hamming",
        lambda left, right: comparison_counts.append(len(left)) or hamming(left, right),
    )
    tree.search(values[:100], 2)
    assert sum(comparison_counts) / 100 < len(values) / 10


@pytest.mark.parametrize(
    "settings",
    [
        SimHash(),
        SimHash(radius=3),
        SimHash(shard_size=16, max_bucket_size=40, max_broadcast_bytes=0),
    ],
)
def test_edges_preserve_components_regardless_of_partitioning(
    table, clustered, settings
):
    fingerprints_df = table("fingerprint long", zip(clustered.tolist()))
    edges = build_fingerprint_edges(fingerprints_df, settings)
    assert ("SortMergeJoin" in get_physical_plan(edges)) == (
        settings.max_broadcast_bytes == 0
    )
    assert find_component_roots_reference(
        edges.collect()
    ) == find_component_roots_reference(brute_force_pairs(clustered, settings.radius))
    entries, n_entries = _assign_buckets(fingerprints_df, settings)
    bucket_sizes = Counter(row.bucket for row in entries.collect())
    assert (
        bucket_sizes.total() == n_entries
        and max(bucket_sizes.values()) <= settings.max_bucket_size
    )


def test_connected_components_on_chain_star_and_random_graphs(table):
    rng = random.Random(1)
    chain = rng.sample(range(1000, 1100), 100)
    edges = [*zip(chain, chain[1:]), *((5000, leaf) for leaf in range(4800, 5200))]
    edges += [(rng.randrange(-300, 300), rng.randrange(-300, 300)) for _ in range(250)]
    assert dict(
        connected_components(table("a long, b long", edges)).collect()
    ) == find_component_roots_reference(edges)
    assert dict(
        spanning_forest_edges(np.array(edges)).tolist()
    ) == find_component_roots_reference(edges)


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(20_000).selectExpr("id AS key", "id + 1 AS value")
    with session_settings(
        spark, {**NO_PARTITION_COALESCING, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        result = (
            join_salted(skewed_df, lookup_df, "key", "id")
            .selectExpr("*", "spark_partition_id() AS task")
            .toPandas()
        )
    assert (
        len(result) == 30_000
        and (result.value.fillna(0) == (result.key + 1) * (result.key < 20_000)).all()
    )
    assert result.task.value_counts().max() < 6000


def test_corpus_groups_match_reference(spark):
    fingerprints = {
        doc["doc_id"]: fingerprint_by_loop(doc["text"])
        for doc in load_records("documents", "sf0.01")
    }
    roots = find_component_roots_reference(
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    expected = [
        (doc_id, f"{value:016x}", roots.get(doc_id, doc_id))
        for doc_id, value in sorted(fingerprints.items())
    ]
    assert collect_sorted_rows(simhash_groups(spark, data_dir("sf0.01"))) == expected


def test_groups_near_duplicates_transitively(table):
    texts = [generate_words("growing", 400 + step) for step in range(150)]
    fingerprints = dict(enumerate(map(fingerprint_by_loop, texts)))
    roots = find_component_roots_reference(
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    result = near_duplicate_groups(table(DOCS_SCHEMA, enumerate(texts))).drop(
        "fingerprint"
    )
    assert collect_sorted_rows(result) == [
        (doc_id, roots.get(doc_id, doc_id)) for doc_id in fingerprints
    ]
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root]).bit_count() > 2
        for doc_id, root in roots.items()
    )


def test_drop_near_duplicates_shuffles_text_once_after_map_side_deduplication(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_nodes = get_physical_plan(
            drop_near_duplicates(read(spark, data_dir("sf0.001"), "documents"))
        ).split("\n\n")
    (pre_shuffle_node,) = (
        previous
        for previous, node in pairwise(plan_nodes)
        if ") Exchange" in node and "text#" in node
    )
    assert "WindowGroupLimit" in pre_shuffle_node


def test_handles_edge_case_rows(table):
    long_text = generate_words(0, 300_000)
    passthrough_columns = "document fingerprint root _key _place _salt component_id"
    input_rows = [
        (1, None),
        (2, " "),
        (3, long_text + " more"),
        (4, long_text),
        (5, "a b"),
        (5, "a b"),
        (5, "c"),
        (None, "A B"),
    ]
    docs = with_passthrough_columns(
        table(DOCS_SCHEMA, [*input_rows, (None, "alone")]), passthrough_columns
    )
    assignment_counts = Counter(
        (row.doc_id, row.component_id) for row in near_duplicate_groups(docs).collect()
    )
    assert assignment_counts == Counter(
        [
            (1, 1),
            (2, 1),
            (3, 3),
            (4, 3),
            (5, 5),
            (5, 5),
            (5, 5),
            (None, 5),
            (None, None),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [*input_rows[0:8:2], (None, "alone")]
    )
    assert_passthrough_columns_unchanged(deduplicated_df.collect(), passthrough_columns)
    assert near_duplicate_groups(table(DOCS_SCHEMA, [])).collect() == []
