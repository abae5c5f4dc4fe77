"""Detect licence texts and notices using the Dice coefficient of word bigrams.

A passage of a bigrams that shares s with a template of b bigrams scores 2s / (a + b). To reach a threshold t, it must
share at least bt / (2 - t) bigrams and contain at most b(2 - t) / t. The first bound prunes nearly all templates for
a document before any passage is scored, and the second limits the length of the remaining candidates. Neither causes
false negatives. The scan is a single pass with no shuffle.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tabrisk.llm.columns import make_batched_udf, utf8_bytes, expand_struct
from tabrisk.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate

# Cap the total template size, since templates are sent to every executor.
MAX_TEMPLATE_CHARS = 16 * 2**20

_WORD = re.compile(r"[^\W\d_]+|\d+")
# Maps words that notices use interchangeably to a canonical form.
_WORD_SYNONYMS = {
    "licence": "license",
    "licenced": "licensed",
    "released": "licensed",
    "distributed": "licensed",
    "available": "licensed",
    "published": "licensed",
    "a": "the",
    "v": "version",
    "https": "http",
}
_FLOAT_TOLERANCE = 1e-9
_RESULT_SCHEMA = """
    license string, license_category string, license_dice double,
    license_matches array<struct<license string, category string, dice double, start long, end long>>
"""

Bigram = tuple[str, str]


def normalised_words(text: str) -> list[str]:
    """Tokenise text into lowercase words and numbers, dropping punctuation and whitespace and normalising synonyms."""
    words = list(map(str.lower, _WORD.findall(text)))
    return list(map(_WORD_SYNONYMS.get, words, words))


class Passage(NamedTuple):
    """A span of bigrams from ``first`` to ``last`` inclusive, with its similarity to a template."""

    template_no: int
    first: int
    last: int
    n_shared: int
    dice: float


class LicenseMatcher:
    """Match text against an inverted index of template bigrams, capping each bigram at its count in the template."""

    def __init__(self, templates: Sequence[LicenseTemplate], threshold: float):
        self._templates = templates
        self._threshold = threshold - _FLOAT_TOLERANCE
        self._bigrams = [
            Counter(pairwise(normalised_words(template.text))) for template in templates
        ]
        self._fewest = [
            math.ceil(counts.total() * self._threshold / (2 - self._threshold))
            for counts in self._bigrams
        ]
        self._index: dict[Bigram, list[int]] = defaultdict(list)
        for template_no, counts in enumerate(self._bigrams):
            for bigram in counts:
                self._index[bigram].append(template_no)

    def scan(self, text_bytes: bytes) -> tuple:
        """Return the best match's licence, category and Dice score, followed by all matches in text order."""
        text = text_bytes.decode(errors="replace")
        passages = self.passages(normalised_words(text))
        if not passages:
            return None, None, None, []
        spans = [word.span() for word in _WORD.finditer(text)]
        matches = []
        for passage in passages:
            name, category, _ = self._templates[passage.template_no]
            matches.append(
                (
                    name,
                    category,
                    passage.dice,
                    spans[passage.first][0],
                    spans[passage.last + 1][1],
                )
            )
        return *matches[0][:3], sorted(matches, key=lambda match: match[3])

    def passages(self, words: Sequence[str]) -> list[Passage]:
        """Return non-overlapping matches, ranked by shared minus differing bigrams, then by template and position."""
        if self._index.keys().isdisjoint(pairwise(words)):
            return []
        positions: dict[Bigram, list[int]] = defaultdict(list)
        for position, bigram in enumerate(pairwise(words)):
            if bigram in self._index:
                positions[bigram].append(position)
        max_shared: Counter[int] = Counter()
        for bigram, matches in positions.items():
            max_shared.update(
                {
                    idx: min(len(matches), self._bigrams[idx][bigram])
                    for idx in self._index[bigram]
                }
            )
        candidates = (
            idx for idx, n_shared in max_shared.items() if n_shared >= self._fewest[idx]
        )
        matches = [
            passage for idx in candidates for passage in self._matching(idx, positions)
        ]
        return _remove_overlaps(
            sorted(matches, key=lambda p: (-self._evidence(p), p.template_no, p.first)),
            len(words),
        )

    def _evidence(self, passage: Passage) -> int:
        n_total = (
            passage.last
            - passage.first
            + 1
            + self._bigrams[passage.template_no].total()
        )
        return passage.n_shared - (n_total - 2 * passage.n_shared)

    def _matching(
        self, template_no: int, positions: dict[Bigram, list[int]]
    ) -> Iterator[Passage]:
        """Yield the best passage starting at each occurrence of a template bigram, if it meets the threshold."""
        counts = self._bigrams[template_no]
        min_shared = self._fewest[template_no]
        # If the template has a bigram k times, a hit counts only if its k-th previous hit is outside the passage.
        hits = []
        for bigram in counts.keys() & positions.keys():
            hits += zip(positions[bigram], [-1] * counts[bigram] + positions[bigram])
        offsets, prior_offsets = np.array(sorted(hits)).T
        ends = np.searchsorted(
            offsets,
            offsets
            + math.floor(counts.total() * (2 - self._threshold) / self._threshold),
        )
        for i in np.flatnonzero(ends - np.arange(len(offsets)) >= min_shared):
            window = slice(i, ends[i])
            n_shared = np.cumsum(prior_offsets[window] < offsets[i])
            dice = 2 * n_shared / (offsets[window] - offsets[i] + 1 + counts.total())
            if dice[best := dice.argmax()] >= self._threshold:
                yield Passage(
                    template_no,
                    int(offsets[i]),
                    int(offsets[i + best]),
                    int(n_shared[best]),
                    float(dice[best]),
                )


def _remove_overlaps(passages: Iterable[Passage], n_words: int) -> list[Passage]:
    covered, selected = np.zeros(n_words, bool), []
    for passage in passages:
        if not covered[passage.first : passage.last + 2].any():
            covered[passage.first : passage.last + 2] = True
            selected.append(passage)
    return selected


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    threshold: float = 0.85,
    text_column: str = "text",
) -> DataFrame:
    """Add ``license_matches`` and the best match's ``license``, ``license_category`` and ``license_dice`` to each row.

    Matches can occur anywhere in a text of any length; ``start`` and ``end`` are code point offsets. If nothing
    matches, as with null or empty text, the list is empty and the other added columns are null. Ties go to the earlier
    template. Rows are scanned independently, so duplicates get the same result and empty input gives empty output.
    Existing columns with the same names are overwritten.
    """
    if (
        not 0.01 <= threshold <= 1
        or sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            f"A scan needs a threshold of 0.01 to 1 and at most {MAX_TEMPLATE_CHARS} template characters"
        )
    scan_udf = make_batched_udf(
        docs.sparkSession,
        lambda: LicenseMatcher(templates, threshold).scan,
        _RESULT_SCHEMA,
    )
    return expand_struct(docs, scan_udf(utf8_bytes(text_column)))
