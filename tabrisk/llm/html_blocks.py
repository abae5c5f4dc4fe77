"""Parse a web page into text blocks, each with features that distinguish main content from boilerplate."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

_ATTRIBUTES = r"""(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+"""
_MARKUP = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>script|style|title|textarea|iframe|noscript)(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</(?P=raw)\b[^>]*+>?|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LAYOUT_NAME = re.compile(r"\b(?:has|no|with|without)[-_]\S*")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big button cite code data del dfn em font i iframe img input ins kbd label link mark
    meta nobr picture q rp rt ruby s samp script select small source span strike strong sub sup svg time tt u var
    wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADINGS | frozenset(
    "blockquote caption dd dt figcaption li p pre".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in a class, id or role attribute, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr legal login
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies
    reply respond search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)

# Scores are multiplied by _LEAD around a title and around the first block after it with _PARAGRAPH_WORDS or more words.
_PARAGRAPH_WORDS, _LEAD = 20, 3


class BlockFeatures(NamedTuple):
    """Classifier input features for a text block.

    Link density is the fraction of a block's characters inside links. ``in_furniture`` flags boilerplate elements.
    ``in_article`` is 1 inside the page's article or main element, -1 outside it, and 0 if there is none.
    ``in_densest`` refers to the element that directly contains the most non-link text, within the article if any.
    """

    n_words: float
    link_density: float
    previous_words: float
    previous_link_density: float
    next_words: float
    next_link_density: float
    in_furniture: float
    in_article: float
    in_densest: float
    is_title: float
    is_paragraph: float


@dataclass(eq=False)
class _Element:
    tag: str
    parent: "_Element | None"
    block: "_Element | None" = None
    unread: bool = False
    in_link: bool = False
    landmark: str | None = None
    under_landmark: str | None = None
    furniture: bool = False
    holds_title: bool = False
    n_words: float = 0
    density: float = 0
    in_article: bool = False
    in_densest: bool = False


class _Block(NamedTuple):
    text: str
    n_words: int
    link_density: float
    element: _Element | None

    @property
    def n_plain_words(self) -> float:
        return self.n_words * (1 - self.link_density)


class _PageParser:
    """Single-pass HTML parser that closes tags implicitly, as browsers do, and splits text at block-level tags."""

    def __init__(self, source: str):
        self._current = root = _Element("", None)
        root.block = root
        self.elements, self.blocks = [root], []
        self._open = Counter()
        self._pieces = []
        self._link_chars = 0
        position = 0
        for markup in _MARKUP.finditer(source):
            self._add_text(source[position : markup.start()])
            position = markup.end()
            if markup["tag"]:
                self._add_tag(
                    markup["tag"].lower(), bool(markup["end"]), markup["attributes"]
                )
        self._add_text(source[position:])
        self._end_block()

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self._current.unread:
            self._pieces.append(text := _decode_entities(raw_text))
            if self._current.in_link:
                self._link_chars += len("".join(text.split()))

    def _end_block(self) -> None:
        if self._pieces:
            if words := "".join(self._pieces).split():
                text = " ".join(words)
                link_density = self._link_chars / (len(text) - len(words) + 1)
                self.blocks.append(
                    _Block(text, len(words), link_density, self._current.block)
                )
            self._pieces, self._link_chars = [], 0

    def _add_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag == "br":
            return self._add_text(" ")
        if is_end_tag:
            self._close(tag)
        elif (
            tag not in _INLINE_TAGS
            and not self._open["svg"]
            and not self._open["select"]
        ):
            while (
                open_tag := self._current.block.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end_block()
                self._close(open_tag)
            if not self._current.unread:
                self._end_block()
        if (
            not is_end_tag
            and tag not in _VOID_TAGS
            and (tag == "a" or not attributes.endswith("/"))
        ):
            self._current = _new_element(tag, attributes, self._current)
            self.elements.append(self._current)
            self._open[tag] += 1

    def _close(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and not self._current.block.unread:
            self._end_block()
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag, self._current = self._current.tag, self._current.parent
            self._open[closed_tag] -= 1


def _decode_entities(raw_text: str) -> str:
    try:
        return html.unescape(raw_text)
    except ValueError:
        # Raised for numeric references with thousands of digits, which are not valid code points.
        return html.unescape(
            re.sub(r"&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", raw_text)
        )


def _new_element(tag: str, attributes: str, parent: _Element) -> _Element:
    parsed_attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    identifiers = (
        " ".join(parsed_attrs.get(name, "") for name in ("class", "id", "role"))
        if parsed_attrs
        else ""
    )
    keywords = {
        word.lower() for word in _NAME_WORD.findall(_LAYOUT_NAME.sub("", identifiers))
    }
    element = _Element(tag, parent, holds_title=tag in ("h1", "main"))
    element.block = parent.block if tag in _INLINE_TAGS else element
    element.in_link = parent.in_link or (tag == "a" and "href" in parsed_attrs)
    is_hidden = "hidden" in parsed_attrs or (
        "style" in parsed_attrs and bool(_INVISIBLE_STYLE.search(parsed_attrs["style"]))
    )
    element.unread = parent.unread or tag in _SKIPPED_TAGS or is_hidden
    element.landmark = (
        tag
        if tag in ("article", "main")
        else "main" if parsed_attrs.get("role") == "main" else None
    )
    element.under_landmark = parent.landmark or parent.under_landmark
    # A header inside the article contains its title, so is not boilerplate; a nested article is treated as a comment.
    is_page_header = (
        tag == "header" or "header" in keywords
    ) and not element.under_landmark
    is_comment = tag == element.under_landmark == "article"
    has_boilerplate_keyword = tag not in ("html", "body") and not keywords.isdisjoint(
        _BOILERPLATE_WORDS
    )
    element.furniture = (
        tag in _BOILERPLATE_TAGS
        or is_page_header
        or is_comment
        or has_boilerplate_keyword
    )
    return element


def _propagate_boilerplate(page: _PageParser) -> None:
    """Count each element's non-link words and propagate the boilerplate flag to descendants."""
    root, *descendants = page.elements
    for block in page.blocks:
        block.element.n_words += block.n_plain_words
    for element in reversed(descendants):
        if element.holds_title or not element.furniture:
            element.parent.n_words += element.n_words
        element.parent.holds_title |= element.holds_title
    for element in descendants:
        # A form or "sidebar-left" element containing the title and most of the text is a wrapper, not boilerplate.
        is_page_wrapper = element.holds_title and element.n_words > root.n_words / 2
        element.furniture = element.parent.furniture or (
            element.furniture and not is_page_wrapper
        )


def _score_elements(blocks: list[_Block]) -> None:
    """Add each block's non-link word count to the scores of its nearest containers, boosting those near a title."""
    boosted_elements, after_title = set(), False
    for block in blocks:
        container = block.element
        is_title = block.element.tag == "h1"
        if is_title or (after_title and block.n_plain_words >= _PARAGRAPH_WORDS):
            boosted_elements |= {container, container.parent or container}
            after_title = is_title
        for weight in (0, 1, 0.6) if container.tag in _PARAGRAPH_TAGS else (1, 0.9):
            if container is not None:
                container.density += weight * block.n_plain_words
                container = container.parent
    for element in boosted_elements:
        element.density *= _LEAD


def _locate_article(page: _PageParser) -> bool:
    """Set the elements' ``in_article`` and ``in_densest`` flags. Return True if an article landmark was found."""
    root, *descendants = page.elements
    candidates = [
        e
        for e in descendants
        if e.landmark
        and not e.furniture
        and (e.holds_title or e.n_words >= root.n_words / 3)
    ]
    article = max(
        candidates,
        key=lambda e: (e.landmark == "article", e.holds_title, e.n_words),
        default=None,
    )
    for element in descendants:
        element.in_article = element is article or element.parent.in_article
    densest = max(
        page.elements, key=lambda element: (element.in_article, element.density)
    )
    root.in_densest = root is densest
    for element in descendants:
        element.in_densest = element is densest or element.parent.in_densest
    return article is not None


def extract_blocks(source: str) -> list[tuple[str, BlockFeatures]]:
    """Return the page's visible text blocks and their features in document order. Malformed HTML never raises.

    Character references are decoded and consecutive whitespace is collapsed to a single space.
    """
    page = _PageParser(source.removeprefix("\N{BYTE ORDER MARK}"))
    _propagate_boilerplate(page)
    _score_elements([block for block in page.blocks if not block.element.furniture])
    outside_article_value = -1 if _locate_article(page) else 0
    padded_blocks = [sentinel := _Block("", 0, 0.0, None), *page.blocks, sentinel]
    blocks_with_features = []
    for prev_block, (text, n_words, link_density, element), next_block in zip(
        padded_blocks, page.blocks, padded_blocks[2:]
    ):
        text_features = (
            n_words,
            link_density,
            prev_block.n_words,
            prev_block.link_density,
            next_block.n_words,
            next_block.link_density,
        )
        position_features = (
            element.furniture,
            element.in_article or outside_article_value,
            element.in_densest,
        )
        tag_features = element.tag == "h1", element.tag in _PARAGRAPH_TAGS
        blocks_with_features.append(
            (
                text,
                BlockFeatures._make(
                    map(float, text_features + position_features + tag_features)
                ),
            )
        )
    return blocks_with_features
