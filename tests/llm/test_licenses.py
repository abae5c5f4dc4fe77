"""Tests for license matching against brute-force scoring of every passage. License notices are synthetic."""

import random
import textwrap
from collections import Counter
from itertools import combinations, pairwise
from pathlib import Path

import pytest

from tabrisk.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from tabrisk.llm.licenses import LicenseMatcher, scan_licenses
from tabrisk.llm.queries import document_licenses
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_passthrough_columns_unchanged,
    assert_single_python_pass,
    load_records,
    with_passthrough_columns,
    generate_words,
)
from tests.support import data_dir

LICENSE_BY_NOTICE = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}


def dice(left, right):
    left = Counter(pairwise(left))
    right = Counter(pairwise(right))
    return 2 * (left & right).total() / (left.total() + right.total())


@pytest.fixture(scope="module")
def license_of():
    matcher = LicenseMatcher(DEFAULT_TEMPLATES, 0.85)
    return lambda text: matcher.scan(text.encode())[0]


@pytest.mark.parametrize("threshold", [0.6, 0.8, 1.0])
def test_length_pruning_has_no_false_negatives(threshold):
    rng, outcomes = random.Random(0), set()
    for _ in range(150):
        template_tokens, tokens = rng.choices("wxyz", k=rng.randint(2, 9)), rng.choices(
            "uwxyz", k=25
        )
        matches = LicenseMatcher(
            [LicenseTemplate("L", "c", " ".join(template_tokens))], threshold
        ).passages(tokens)
        best_score = max(
            dice(template_tokens, tokens[start:end])
            for start, end in combinations(range(len(tokens) + 1), 2)
        )
        assert bool(matches) == (best_score >= threshold)
        assert all(
            threshold <= p.dice == dice(template_tokens, tokens[p.first : p.last + 2])
            for p in matches
        )
        outcomes.add(bool(matches))
    assert outcomes == {True, False}


def test_identifies_every_template_after_reformatting(license_of):
    for template in DEFAULT_TEMPLATES:
        comment_body = "\n * ".join(textwrap.wrap(template.text.upper(), 40))
        assert (
            license_of(
                f"{generate_words(0, 30)}\n/* {comment_body} */ {generate_words(1, 30)}"
            )
            == template.license
        )


def test_matches_minor_edits_and_ignores_unrelated_text(license_of):
    mit_text = next(
        template.text for template in DEFAULT_TEMPLATES if template.license == "MIT"
    )
    assert (
        license_of(
            mit_text.replace("any person", "anyone at all").replace("merge, ", "")
        )
        == "MIT"
    )
    assert (
        license_of(
            "Available under a Creative Commons Attribution-ShareAlike 4.0 licence"
        )
        == "CC-BY-SA-4.0"
    )
    assert (
        license_of(
            "Taxis are licensed under the city's rules, and all rights of way are reserved."
        )
        is None
    )
    assert (
        license_of("The seats are available under the terms of the contract.") is None
    )


@pytest.mark.parametrize(
    "file, expected", [("CC0-1.0.txt", "CC0-1.0"), ("LGPL-3.txt", "LGPL-3.0")]
)
def test_detects_full_license_text_with_and_without_title(license_of, file, expected):
    full_text = (Path(__file__).parent / "license_texts" / file).read_text(
        encoding="utf-8"
    )
    assert license_of(full_text) == license_of(full_text.split("\n", 4)[4]) == expected


def test_detects_headings_and_license_fields(license_of):
    expected = {
        "Creative Commons Attribution-NonCommercial 4.0 International Public License": "CC-BY-NC-4.0",
        "Creative Commons Legal Code\n\nAttribution-NoDerivs 3.0 Unported": "CC-BY-ND-3.0",
        "License: CC BY-NC 4.0": "CC-BY-NC-4.0",
        "Licence: MIT": "MIT",
        "license: gpl-3.0": "GPL-3.0",
    }
    assert {text: license_of(text) for text in expected} == expected


def test_corpus_licenses_match_embedded_notices(spark):
    matches_by_doc = {
        row.doc_id: row.license_matches
        for row in document_licenses(spark, data_dir("sf0.01")).collect()
    }
    docs = load_records("documents", "sf0.01")
    expected = {
        doc["doc_id"]: {
            name for notice, name in LICENSE_BY_NOTICE.items() if notice in doc["text"]
        }
        for doc in docs
    }
    assert {
        doc_id: {match.license for match in matches}
        for doc_id, matches in matches_by_doc.items()
    } == expected
    assert set().union(*expected.values()) == set(LICENSE_BY_NOTICE.values())


def test_handles_edge_case_rows(table):
    multi_license_text = "İé. All rights reserved. Released under the MIT License."
    texts = [
        None,
        "",
        multi_license_text,
        multi_license_text,
        f"{generate_words(0, 300_000)} all rights reserved",
    ]
    result = scan_licenses(
        with_passthrough_columns(
            table(DOCS_SCHEMA, [(None, text) for text in texts]), "_record dice license"
        )
    )
    rows = result.collect()
    assert [row.license for row in rows] == [
        None,
        None,
        "MIT",
        "MIT",
        "All-Rights-Reserved",
    ]
    assert rows[0].license_matches == [] and rows[2] == rows[3]
    matched_texts = [
        multi_license_text[match.start : match.end] for match in rows[2].license_matches
    ]
    assert matched_texts == ["All rights reserved", "Released under the MIT License"]
    assert_passthrough_columns_unchanged(rows, "_record dice")
    assert_single_python_pass(result)
    templates_with_duplicates = [
        LicenseTemplate("first", "", "the MIT license"),
        LicenseTemplate("second", "", "the MIT license"),
        LicenseTemplate("", "", ""),
    ]
    assert (
        scan_licenses(
            table(DOCS_SCHEMA, [(1, multi_license_text)]), templates_with_duplicates
        )
        .first()
        .license
        == "first"
    )
    assert scan_licenses(table(DOCS_SCHEMA, [])).collect() == []
