"""Tests for word count and compression ratio quality rules. Low-quality texts are synthetic."""

import base64
import random

import duckdb
import pytest
import zstandard

from tabrisk.llm.compression_rules import (
    CompressionBand,
    QualityRules,
    apply_quality_rules,
    fit_quality_rules,
)
from tabrisk.llm.queries import quality_rule_results, read
from tabrisk.llm.queries_sql import WORD_COUNTS
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_passthrough_columns_unchanged,
    assert_single_python_pass,
    with_passthrough_columns,
    generate_words,
)
from tests.support import assert_same_table, collect_column, data_dir


def assert_counts_equal_sql(result, docs):
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        expected = connection.sql(WORD_COUNTS).to_arrow_table()
    assert_same_table(result.select(*expected.column_names), expected)


def keep_rate_by_quality(labeled_df):
    passing_df = labeled_df.filter("NOT base_failed").selectExpr(
        "quality", "int(kept) AS kept"
    )
    return dict(passing_df.groupBy("quality").avg("kept").collect())


def generate_noise_text(n_words):
    rng = random.Random(0)
    return " ".join(
        base64.b85encode(rng.randbytes(24)).decode() for _ in range(n_words)
    )


def test_corpus_word_counts_match_sql_and_high_quality_documents_are_kept(spark):
    folder = data_dir("sf0.01")
    result = quality_rule_results(spark, folder)
    assert_counts_equal_sql(result, read(spark, folder, "documents"))
    high_quality_rows = (
        result.join(read(spark, folder, "labels"), "doc_id")
        .filter("quality = 1 AND NOT base_failed")
        .collect()
    )
    assert len(high_quality_rows) > 300 and all(row.kept for row in high_quality_rows)
    assert result.filter("base_failed AND kept").count() == 0
    assert_single_python_pass(result)


def test_rejects_low_quality_documents_that_pass_base_rules(spark):
    folder = data_dir("sf0.1")
    labeled_df = quality_rule_results(spark, folder).join(
        read(spark, folder, "labels"), "doc_id"
    )
    keep_rates = keep_rate_by_quality(labeled_df)
    assert keep_rates[0] < 0.25 and keep_rates[1] > 0.995


def test_fitted_bands_generalize_to_held_out_documents(spark):
    folder = data_dir("sf0.1")
    labeled_df = read(spark, folder, "documents").join(
        read(spark, folder, "labels"), "doc_id"
    )
    rules = fit_quality_rules(
        labeled_df.filter("quality = 1 AND doc_id % 2 = 0"),
        QualityRules(language_column="lang"),
    )
    keep_rates = keep_rate_by_quality(
        apply_quality_rules(labeled_df.filter("doc_id % 2 = 1"), rules)
    )
    assert keep_rates[0] < 0.25 and keep_rates[1] > 0.99


def test_fits_bands_per_language(table):
    def generate_digit_text(seed, n_words):
        rng = random.Random(seed)
        return " ".join(str(rng.randrange(10**12)) for _ in range(n_words))

    def generate_letter_text(seed, n_words):
        rng = random.Random(seed)
        return " ".join(
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6))
            for _ in range(n_words)
        )

    # Both languages are synthetic. One training example is noise mislabeled as high quality.
    schema = "lang string, text string"
    unfitted_rules = QualityRules(language_column="lang")
    examples = [("soft", generate_words(seed, 900)) for seed in range(150)] + [
        ("soft", generate_noise_text(200)),
        (None, None),
    ]
    examples += [("dense", generate_letter_text(seed, 900)) for seed in range(40)]
    rules = fit_quality_rules(table(schema, examples), unfitted_rules)
    cases = [
        ("soft", generate_words("new", 700), True),
        ("soft", generate_words("new", 30_000), True),
        ("soft", generate_letter_text("new", 700), False),
        ("soft", generate_letter_text("new", 30_000), False),
        ("dense", generate_letter_text("new", 700), True),
        ("dense", generate_words("new", 700), False),
        ("dense", generate_digit_text("new", 300), False),
        ("unseen", generate_letter_text("new", 700), True),
        (None, generate_words("new", 700), True),
    ]
    docs = table(f"{schema}, expected boolean", cases)
    assert all(row.kept for row in apply_quality_rules(docs, unfitted_rules).collect())
    assert all(
        row.kept == row.expected for row in apply_quality_rules(docs, rules).collect()
    )
    assert (
        fit_quality_rules(
            table(schema, examples[::-1] + examples[:1] * 500), unfitted_rules
        )
        == rules
    )
    assert fit_quality_rules(table(schema, []), unfitted_rules) == unfitted_rules


def test_each_rule_reports_rejection_reason(table):
    repetitive_text = " ".join(
        f"row_of_the_very_same_generated_listing_{number}" for number in range(150)
    )
    reason_by_text = {
        generate_words(1, 60): None,
        generate_words(2, 30_000): None,
        generate_words(3, 49): "too_few_words",
        f"{generate_words(4, 30)} " * 3: "repeated_words",
        repetitive_text: "repetitive",
        generate_noise_text(200): "incompressible",
        f"{generate_words(5, 1200)} {repetitive_text}": "repetitive_chunks",
        f"{generate_words(6, 1500)} {generate_noise_text(200)}": "incompressible_chunks",
    }
    result = (
        apply_quality_rules(table(DOCS_SCHEMA, enumerate(reason_by_text)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.reason, row.kept) for row in result] == [
        (reason, reason is None) for reason in reason_by_text.values()
    ]
    for row in result:
        assert row.compression_ratio == len(
            zstandard.compress(row.text.encode(), 3)
        ) / len(row.text.encode())


def test_compression_limits_depend_on_text_length(table):
    rules = QualityRules(
        bands=[CompressionBand(0, 0.0, 2.0), CompressionBand(1000, 0.9, 1.0)]
    )
    docs = table(
        DOCS_SCHEMA, [(0, generate_words(1, 100)), (1, generate_words(1, 300))]
    )
    assert collect_column(apply_quality_rules(docs, rules), "kept", "doc_id") == [
        True,
        False,
    ]
    with pytest.raises(ValueError, match="ascend"):
        QualityRules(bands=[CompressionBand(10, 0, 1)])


def test_handles_edge_case_rows(table):
    mixed_whitespace_text = "é\x0bb\x0cc\N{NO-BREAK SPACE}d\x1ce <#>\n \n \nx\r\nx\nx"
    input_rows = enumerate(
        [
            None,
            "",
            " \n\t",
            "a a a a",
            "a b c x a b c",
            mixed_whitespace_text,
            generate_words(7, 300_000),
        ]
    )
    docs = with_passthrough_columns(
        table(DOCS_SCHEMA, input_rows), "_record words n_words KEPT"
    )
    assert_counts_equal_sql(apply_quality_rules(docs), docs.select("doc_id", "text"))
    assert_passthrough_columns_unchanged(
        apply_quality_rules(docs).drop("text").collect(), "_record words"
    )
    first, second = apply_quality_rules(
        table(DOCS_SCHEMA, [(None, None)] * 2)
    ).collect()
    assert first == second and (first.compression_ratio, first.kept) == (None, False)
    assert apply_quality_rules(table(DOCS_SCHEMA, [])).collect() == []
