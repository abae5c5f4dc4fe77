"""Tests for containment search against a brute-force reference. Benchmark items are synthetic."""

import random
from collections import Counter

import pytest
import regex

from tabrisk.llm.decontamination import (
    Containment,
    drop_contaminated,
    find_contamination,
)
from tabrisk.llm.queries import benchmark_contamination
from tabrisk.operators import lookup
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_passthrough_columns_unchanged,
    assert_no_python_udfs,
    load_records,
    with_passthrough_columns,
    generate_words,
)
from tests.support import data_dir, collect_sorted_rows, session_settings

ITEMS_SCHEMA = "item_id long, text string"


def find_leaks_reference(docs, items, threshold=0.8):
    def extract_shingles(text):
        tokens = regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
        return set(zip(*(tokens[offset:] for offset in range(5))))

    docs, items = (
        [(key, extract_shingles(text)) for key, text in rows] for rows in (docs, items)
    )
    pairs = (
        (doc_id, item_id, len(item_shingles), len(item_shingles & doc_shingles))
        for doc_id, doc_shingles in docs
        for item_id, item_shingles in items
    )
    return sorted(
        (*pair, pair[3] / pair[2]) for pair in pairs if pair[3] / pair[2] >= threshold
    )


@pytest.mark.parametrize(
    ("threshold", "broadcast_bytes"), [(0.8, lookup.BROADCAST_LIMIT_BYTES), (0.5, -1)]
)
def test_partial_overlaps_match_reference_around_threshold(
    spark, table, monkeypatch, threshold, broadcast_bytes
):
    rng = random.Random(0)
    common_phrase = "which of the following is true"
    items = [
        (size, f"{common_phrase * (size % 2)} {generate_words(('item', size), size)}")
        for size in [*range(5, 60), 300]
    ]
    docs = []
    for doc_id in range(400):
        item_words = rng.choice(items)[1].split()
        del item_words[: rng.randint(0, len(item_words) // 2)]
        item_words[rng.randrange(len(item_words))] += rng.choice(["", "", "x"])
        docs.append(
            (
                doc_id,
                f"{generate_words(doc_id, rng.choice([0, 9, 2000]))} {' '.join(item_words)} {common_phrase}",
            )
        )
    expected = find_leaks_reference(docs, items, threshold)
    assert (
        any(row[-1] == threshold for row in expected)
        and len({row[0] for row in expected}) < 390
    )

    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", broadcast_bytes)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = find_contamination(
            table(DOCS_SCHEMA, docs),
            table(ITEMS_SCHEMA, items),
            Containment(threshold=threshold),
        )
        assert collect_sorted_rows(result) == expected


def test_corpus_contamination_matches_reference(spark):
    docs = [(doc["doc_id"], doc["text"]) for doc in load_records("documents", "sf0.01")]
    expected = find_leaks_reference(
        docs,
        [
            (item["item_id"], item["text"])
            for item in load_records("benchmark", "sf0.01")
        ],
    )
    result = benchmark_contamination(spark, data_dir("sf0.01"))
    assert expected and collect_sorted_rows(result) == expected
    assert_no_python_udfs(result)


def test_handles_edge_case_rows(table):
    item = generate_words("item", 12)
    passthrough_columns = "document _document words hash item phrase cutoff item_id"
    item_rows = [
        (1, item),
        (1, item),
        (None, "Red green blue?"),
        (2, None),
        (3, ""),
        (4, "red"),
    ]
    items = with_passthrough_columns(
        table(ITEMS_SCHEMA, item_rows), "doc_id words count"
    )
    reformatted_item = item.upper().replace(" ", "!\n")
    clean_rows = [(1, None), (2, ""), (3, "red green"), (4, "same id"), (None, "no id")]
    contaminated_rows = [
        (4, item),
        (4, item),
        (None, reformatted_item),
        (5, f"{generate_words(0, 300_000)} {item}"),
        (6, "so red, green, blue"),
    ]
    docs = with_passthrough_columns(
        table(DOCS_SCHEMA, clean_rows + contaminated_rows), passthrough_columns
    )
    match_counts = Counter(row[:2] for row in find_contamination(docs, items).collect())
    assert match_counts == Counter([(4, 1), (None, 1), (5, 1), (6, None)])
    decontaminated_rows = drop_contaminated(docs, items).collect()
    assert Counter(row[:2] for row in decontaminated_rows) == Counter(clean_rows)
    assert_passthrough_columns_unchanged(decontaminated_rows, passthrough_columns)
    assert find_contamination(table(DOCS_SCHEMA, []), items).collect() == []
    assert drop_contaminated(
        table(DOCS_SCHEMA, clean_rows), table(ITEMS_SCHEMA, [])
    ).count() == len(clean_rows)
