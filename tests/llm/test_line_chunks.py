"""Tests for content-defined line chunking and chunk deduplication."""

import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tabrisk.llm.line_chunks import Chunking, remove_repeated_chunks
from tabrisk.llm.queries import read, texts_without_repeated_chunks
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_passthrough_columns_unchanged,
    assert_no_python_udfs,
    generate_unique_lines,
    load_records,
    with_passthrough_columns,
)
from tests.support import (
    data_dir,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
)


def split_chunks_reference(text, chunking=Chunking()):
    lines = re.split(r"\n(?=[^\S\n]*\S)", text, flags=re.ASCII)
    line_hashes = [xxhash.xxh64_intdigest(line.encode(), 42) for line in lines]
    rolling_hashes = []
    for i in range(len(lines)):
        window_hash = 0
        for lag in range(min(chunking.window, i + 1)):
            window_hash ^= (
                line_hashes[i - lag] << lag | line_hashes[i - lag] >> (64 - lag)
            ) % 2**64
        rolling_hashes.append(window_hash - 2**64 * (window_hash >= 2**63))
    radius, starts = chunking.min_lines - 1, [0]
    for i in range(chunking.min_lines, len(lines) - radius):
        if (
            min(rolling_hashes[i - radius : i])
            > rolling_hashes[i]
            <= min(rolling_hashes[i + 1 : i + radius + 1])
        ):
            starts.append(i)
    boundaries = []
    for start, end in zip(starts, [*starts[1:], len(lines)]):
        boundaries += range(
            start, max(start, end - chunking.min_lines) + 1, chunking.max_lines
        )
    return [
        tuple(lines[start:end])
        for start, end in zip(boundaries, [*boundaries[1:], len(lines)])
    ]


def deduplicate_chunks_reference(docs, chunking=Chunking(), keep_first=True):
    chunked_docs = [
        (doc_id, text, split_chunks_reference(text, chunking))
        for doc_id, text in sorted(docs)
    ]
    chunk_counts = Counter(chunk for *_, chunks in chunked_docs for chunk in chunks)
    seen = set()
    result = []
    for doc_id, text, chunks in chunked_docs:
        retained_chunks = []
        for chunk in chunks:
            if (
                len(chunk) == 1
                or chunk_counts[chunk] == 1
                or (keep_first and chunk not in seen)
            ):
                retained_chunks.append("\n".join(chunk))
            seen.add(chunk)
        result.append(
            (
                doc_id,
                deduplicated_text := "\n".join(retained_chunks),
                len(chunks) - len(retained_chunks),
                len(text) - len(deduplicated_text),
            )
        )
    return result


@pytest.fixture(scope="module")
def shifted():
    return [
        (
            offset,
            "\n".join(
                generate_unique_lines((offset, "before"), offset)
                + generate_unique_lines("shared", 40)
                + generate_unique_lines(offset, 5)
            ),
        )
        for offset in range(8)
    ]


def test_corpus_deduplication_matches_reference(spark):
    expected = deduplicate_chunks_reference(
        (doc["doc_id"], doc["text"]) for doc in load_records("documents", "sf0.01")
    )
    assert (
        collect_sorted_rows(texts_without_repeated_chunks(spark, data_dir("sf0.01")))
        == expected
    )
    assert 0 < sum(row[2] > 0 for row in expected) < len(expected) / 4


@pytest.mark.parametrize(
    ("chunking", "keep_first"), [(Chunking(), True), (Chunking(3, 3, 4), False)]
)
def test_removes_duplicate_passage_at_any_offset(table, shifted, chunking, keep_first):
    result = collect_sorted_rows(
        remove_repeated_chunks(
            table(DOCS_SCHEMA, shifted), chunking, keep_first=keep_first
        )
    )
    assert result == deduplicate_chunks_reference(shifted, chunking, keep_first)
    assert (result[0][1] == shifted[0][1]) == keep_first
    for doc_id, text, *_ in result[1:]:
        assert (
            len(set(text.split("\n")) & set(generate_unique_lines("shared", 40))) < 14
        )
        assert set(
            generate_unique_lines((doc_id, "before"), doc_id)
            + generate_unique_lines(doc_id, 5)
        ) <= set(text.split("\n"))


def test_resolves_hash_collisions_by_comparing_content(table, shifted):
    class ConstantHashChunking(Chunking):
        def chunks(self, text):
            return F.transform(
                super().chunks(text),
                lambda chunk: chunk.withField("chunk_hash", F.lit(0)),
            )

    assert collect_sorted_rows(
        remove_repeated_chunks(table(DOCS_SCHEMA, shifted), ConstantHashChunking())
    ) == deduplicate_chunks_reference(shifted)


def test_handles_edge_case_rows(table):
    page = "\n\n".join(generate_unique_lines("page", 6))
    other_page = "\n".join(generate_unique_lines("other", 4))
    long_text = "again\n" * 200_000 + "again"
    input_rows = [
        (1, None),
        (2, ""),
        (3, " \n\n"),
        (4, " \n\n"),
        (5, "one"),
        (6, "one"),
        (7, page),
        (7, page),
        (7, other_page),
    ]
    passthrough_columns = "document _document _SPANS _remaining first_line content a.b"
    docs = with_passthrough_columns(
        table(DOCS_SCHEMA, [*input_rows, (8, page), (None, page), (9, long_text)]),
        f"{passthrough_columns} n_removed_chunks",
    )
    result = remove_repeated_chunks(docs).collect()
    (deduplicated_text,) = (row.text for row in result if row.doc_id == 9)
    assert Counter((row.doc_id, row.text) for row in result) == Counter(
        [*input_rows, (8, ""), (None, ""), (9, deduplicated_text)]
    )
    assert (
        deduplicated_text == deduplicate_chunks_reference([(9, long_text)])[0][1]
        and len(deduplicated_text) < 300
    )
    assert {row.n_removed_chars for row in result if row.doc_id in (1, 8, None)} == {
        0,
        len(page),
    }
    assert_passthrough_columns_unchanged(result, passthrough_columns)
    assert remove_repeated_chunks(table(DOCS_SCHEMA, [])).collect() == []


def test_plan_scans_documents_once_without_python_udfs(spark):
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        result = remove_repeated_chunks(read(spark, data_dir("sf0.001"), "documents"))
        assert get_physical_plan(result).count("documents.parquet") == 1
        assert_no_python_udfs(result)
