"""Tests for HTML block extraction and the main-content decision tree classifier. All pages are synthetic."""

import html
import re

import pytest

from tabrisk.llm.html_blocks import BlockFeatures, extract_blocks
from tabrisk.llm.html_examples import generate_example_pages
from tabrisk.llm.html_extraction import (
    extract_main_text,
    fit_block_classifier,
    label_blocks,
)
from tabrisk.llm.queries import page_main_texts
from tests.llm.corpus import (
    assert_passthrough_columns_unchanged,
    assert_single_python_pass,
    load_records,
    with_passthrough_columns,
    generate_words,
)
from tests.support import data_dir, collect_sorted_rows

PARAGRAPHS = [
    generate_words(1, 70),
    "Short one.",
    generate_words(2, 45),
    generate_words(3, 90),
]
TITLE = "<h1>The title</h1>"
BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
ARTICLE = TITLE + BODY
MAIN_TEXT = " ".join(["The title", *PARAGRAPHS])
MENU_HTML = (
    "<ul>"
    + "".join(
        f"<li><a href='/{name}'>{name}</a>" for name in ("Home", "News", "About us")
    )
    + "</ul>"
)
OTHER_PARAGRAPH_HTML = f"<p>{generate_words(4, 40)}</p>"


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_block_classifier(label_blocks(generate_example_pages(spark)))


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("<p>a<b>b</b> \n c<br>d<p>e</p>f", ["ab c d", "e", "f"]),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#xE9;&nbsp;x &bogus; 1 < 2</p>",
            ["<p> &amp; éé x &bogus; 1 < 2"],
        ),
        (
            "<title>t</title><SCRIPT>x='</p><p>no'</SCRIPT><style>p{}</style>a<!-- <p>no --> b",
            ["a b"],
        ),
        (
            "<p title='a > b' data-x=\"<p>\">yes</p><p hidden>no</p><i style='display: none'>no</i>",
            ["yes"],
        ),
        (
            "<p>a <svg><path d='1'/><text>no</text></svg>b<button>no</button><script src='x'/> c",
            ["a b c"],
        ),
        (
            "<![if odd]><?php no ?></b></table>a<td>b<td>c<p class='unfinished",
            ["a", "b", "c"],
        ),
        ("a &#" + "9" * 5000 + "; b", ["a \N{REPLACEMENT CHARACTER} b"]),
    ],
    ids=range(7),
)
def test_extract_blocks_returns_visible_text(source, expected):
    assert [text for text, _ in extract_blocks(source)] == expected


def test_block_features_include_adjacent_blocks():
    _, (_, middle_features), _ = extract_blocks(
        "<div><a href='/'>one</a></div><p>ab cd <a href='/'>efgh</a></p><p>x y</p>"
    )
    assert middle_features[:6] == (3, 0.5, 1, 1, 2, 0)


@pytest.mark.parametrize(
    "source",
    [
        f"<header>{OTHER_PARAGRAPH_HTML}<nav>{MENU_HTML}</nav></header><main><article>{ARTICLE}<aside>{OTHER_PARAGRAPH_HTML}</aside></article>"
        f"<section><h2>Readers say</h2>{OTHER_PARAGRAPH_HTML * 9}</section></main><footer>{OTHER_PARAGRAPH_HTML}</footer>",
        f"<body class='has-sidebar'><div id='cookieNotice'>{OTHER_PARAGRAPH_HTML}</div><div class='sidebar-left'><div>{ARTICLE}"
        f"<div class='ad-slot'>{OTHER_PARAGRAPH_HTML}</div></div><div class='sidebar'>{OTHER_PARAGRAPH_HTML}</div></div>"
        f"<div class='comments'>{OTHER_PARAGRAPH_HTML * 9}</div>",
        f"<form><div>{MENU_HTML}</div><div>{ARTICLE}</div><div>Some small print</div></form>",
        f"<div>{OTHER_PARAGRAPH_HTML}</div><div>{MENU_HTML}</div><div><div>{ARTICLE}</div><div>{OTHER_PARAGRAPH_HTML}{MENU_HTML}</div></div>"
        f"<div>{f'<div><a href=/u>Reader</a>{OTHER_PARAGRAPH_HTML}</div>' * 9}</div><form>{OTHER_PARAGRAPH_HTML}</form>",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE}<td>{OTHER_PARAGRAPH_HTML}</table>",
        f"<article>{ARTICLE}<article>{OTHER_PARAGRAPH_HTML}</article></article>",
        ARTICLE,
        f"<div><div>{TITLE}</div><div class='no-ads'>{BODY}</div></div><div>{f'<div>{OTHER_PARAGRAPH_HTML}</div>' * 12}</div>",
        f"<div>{MENU_HTML}</div><div>{TITLE}<div>{'<br><br>'.join(PARAGRAPHS)}</div></div><div>{OTHER_PARAGRAPH_HTML}</div>",
    ],
    ids=[
        "semantic",
        "classes",
        "in a form",
        "bare",
        "table",
        "nested article",
        "fragment",
        "title apart",
        "breaks",
    ],
)
def test_extracts_main_text_from_unseen_layouts(classifier, source):
    assert classifier.main_text(source.encode()) == MAIN_TEXT


def test_classifier_is_accurate_on_held_out_blocks_and_uses_link_density(
    spark, classifier
):
    blocks = label_blocks(generate_example_pages(spark, 90, first_seed=1000)).collect()
    assert sum(
        classifier.is_content(block.features) == block.label for block in blocks
    ) > 0.98 * len(blocks)
    split_features = {
        BlockFeatures._fields[node.feature]
        for node in classifier.nodes.values()
        if node.left >= 0
    }
    assert "link_density" in split_features


def test_corpus_main_text_matches_article_element(spark):
    def extract_article_text(source):
        inner_html = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = load_records("pages", "sf0.1")
    expected = sorted(
        (
            page["page_id"],
            page["url"],
            text := extract_article_text(page["html"]),
            len(text),
        )
        for page in pages
    )
    assert collect_sorted_rows(page_main_texts(spark, data_dir("sf0.1"))) == expected


def test_handles_edge_case_rows(table, classifier):
    deeply_nested_html = (
        "<div>" * 20_000 + "<article>" + f"<p><b>{PARAGRAPHS[0]}" * 5000
    )
    input_rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{MENU_HTML}</nav>"),
        (None, ARTICLE),
        (None, ARTICLE),
        (4, deeply_nested_html),
    ]
    pages = with_passthrough_columns(
        table("page_id long, html string", input_rows),
        "features label _record text n_chars",
    )
    result = extract_main_text(pages, classifier)
    expected = ["", "", "", MAIN_TEXT, MAIN_TEXT, " ".join([PARAGRAPHS[0]] * 5000)]
    assert [(row.text, row.n_chars) for row in result.collect()] == [
        (text, len(text)) for text in expected
    ]
    assert_passthrough_columns_unchanged(
        result.drop("html", "text").collect(), "features label _record"
    )
    assert_single_python_pass(result)
    assert extract_main_text(pages.limit(0), classifier).collect() == []
    with pytest.raises(ValueError, match="labelled pages"):
        fit_block_classifier(
            label_blocks(table("html string, main_text string", [(None, None)]))
        )
