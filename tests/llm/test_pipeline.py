"""Tests for the corpus pipeline stages, from raw documents to tokens. Injected documents are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tabrisk.llm.queries import read
from tabrisk.runtime import materialize
from tests.llm.corpus import (
    assert_passthrough_columns_unchanged,
    generate_unique_lines,
    load_records,
    with_passthrough_columns,
    generate_words,
)
from tests.support import data_dir

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_words("item", 20)


@pytest.fixture(scope="module")
def folder(table, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, 1, 0) for doc_id in range(30)] + [
        (doc_id, 0, None) for doc_id in range(100, 108)
    ]
    table("doc_id long, quality int, toxic int", labels).write.parquet(
        f"{path}/labels.parquet"
    )
    table("item_id long, text string", [(0, BENCHMARK_ITEM)]).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def collect_stage_outputs(spark, docs, folder):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs, folder))
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return [result.collect() for result in results]


def test_each_stage_removes_only_expected_documents(spark, table, folder):
    texts = {
        doc_id: "\n".join(generate_unique_lines(doc_id, 12)) for doc_id in range(40)
    }
    texts |= {
        doc_id: generate_words(doc_id, 90).replace(" ", "### ")
        for doc_id in range(100, 112)
    }
    texts |= {
        200: texts[0],
        201: "\n".join([texts[1], *generate_unique_lines(201, 9)]),
        400: f"{generate_words(400, 80)} {BENCHMARK_ITEM}",
    }
    texts |= {300: generate_words(300, 3000), 301: generate_words(300, 3001)}
    input_rows = [
        (doc_id, text, "en", None, len(text)) for doc_id, text in texts.items()
    ]
    passthrough_columns = "kept others n_removed_chunks fingerprint"
    docs = with_passthrough_columns(
        table(DOCUMENTS_SCHEMA, input_rows + input_rows[5:6]), passthrough_columns
    )

    results = collect_stage_outputs(spark, docs, folder)
    id_counts = [
        Counter(row.doc_id for row in rows) for rows in [docs.collect(), *results]
    ]
    removed_ids = [
        sorted((before - after).elements())
        for before, after in zip(id_counts, id_counts[1:])
    ]
    assert removed_ids == [list(range(100, 112)), [200], [5, 301], [400], []]
    assert [row.doc_id for row in results[3] if row.text != texts[row.doc_id]] == [201]
    assert all(row.n_chars == len(row.text) for row in results[3])
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0 for row in results[4]
    )
    assert_passthrough_columns_unchanged(results[4], passthrough_columns)


@pytest.mark.parametrize(
    "given",
    [
        [],
        [
            (None,) * 5,
            (900, "", "", "", 0),
            (901, generate_words(0, 200_000), None, None, None),
        ],
    ],
)
def test_handles_empty_tables_nulls_and_long_texts(spark, table, folder, given):
    tokenized = collect_stage_outputs(spark, table(DOCUMENTS_SCHEMA, given), folder)[-1]
    assert sorted((row.doc_id, row.round_trips) for row in tokenized) == [
        (doc[0], True) for doc in given[1:]
    ]


def test_retains_most_clean_corpus_documents(spark):
    folder = data_dir("sf0.01")
    result = corpus_pipeline.run(spark, folder).select("doc_id", "round_trips")
    labeled_df = read(spark, folder, "labels").join(result, "doc_id", "left").toPandas()
    keep_rates = (
        labeled_df.round_trips.notna()
        .groupby([labeled_df.quality, labeled_df.toxic])
        .mean()
    )
    assert keep_rates[1, 0] > 0.85 and keep_rates[0, 0] < 0.05
    assert (
        result.where("round_trips").count()
        == result.count()
        < len(load_records("documents", "sf0.01"))
    )
