"""Generate a small labelled dataset of synthetic pages to train the block classifier when real labels are unavailable.

Pages combine common site sections in one of three markup styles: semantic tags, descriptive class names, or neither.
The text consists of numbered placeholder tokens, since the classifier uses only structural features.
"""

import random
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tabrisk.operators.frames import create_small_dataframe

_STYLES = ("semantic", "classes", "bare")
_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "sidebar": "aside",
    "footer": "footer",
    "post": "article",
}


class _PageGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._style = _STYLES[seed % len(_STYLES)]
        self._numbers = count()
        self.main_blocks: list[str] = []

    def page(self) -> str:
        top_html = self._some(
            self._part("header", f"<div>{self._words(1, 6)}</div>{self._links(1, 2)}"),
            self._part("menu", self._links(1, 2)),
            self._part("cookie", f"<p>{self._words(10, 35)} {self._link(1, 3)}</p>"),
            self._part("ad", self._words(3, 16)),
        )
        sidebar = self._part(
            "sidebar",
            f"<h3>{self._words(1, 3)}</h3><p>{self._words(8, 45)}</p>{self._links(2, 9)}",
        )
        middle_sections = [self._article(), self._some(sidebar)]
        self._random.shuffle(middle_sections)
        comments = (
            f"<div><div>{self._link(1, 2)}</div><p>{self._words(3, 70)}</p></div>"
            for _ in self._times(1, 4)
        )
        bottom_html = self._some(
            self._part("comments", f"<h3>{self._words(1, 3)}</h3>{''.join(comments)}"),
            f"<form><p>{self._words(4, 20)}</p><label>{self._words(1, 3)}</label><input></form>",
            self._part(
                "footer", f"<p>{self._words(4, 30)}</p>{self._some(self._links(1, 3))}"
            ),
        )
        return f"<html><body>{top_html}<div>{''.join(middle_sections)}</div>{bottom_html}</body></html>"

    def _article(self) -> str:
        title = self._content("h1", 1, 14)
        paragraph_tag = self._random.choice(["p", "p", "p", "div"])
        max_words = self._random.choice([60, 100, 200])
        body = [
            self._content(paragraph_tag, 25, max_words),
            self._content(paragraph_tag, 25, max_words),
        ]
        for _ in self._times(0, 8):
            match self._random.randrange(12):
                case 0:
                    body.append(
                        self._content("h2", 1, 8)
                        + self._content(paragraph_tag, 10, max_words)
                    )
                case 1:
                    body.append(
                        f"<ul>{''.join(self._content('li', 1, 15) for _ in self._times(2, 4))}</ul>"
                    )
                case 2:
                    body.append(
                        f"<table><tr>{''.join(self._content('td', 1, 4) for _ in self._times(2, 4))}</table>"
                    )
                case 3:
                    body.append(self._part("related", self._links(2, 9)))
                case 4 if self._style != "bare":
                    body.append(
                        self._part(
                            "ad",
                            self._random.choice(["{}", "<p>{}</p>"]).format(
                                self._words(1, 80)
                            ),
                        )
                    )
                case 5 | 6:
                    body.append(self._content(paragraph_tag, 1, 8))
                case _:
                    body.append(self._content(paragraph_tag, 8, max_words))
        outer_title, inner_title = ("", title) if self._chance(0.8) else (title, "")
        return outer_title + self._part("post", inner_title + "".join(body))

    def _content(self, tag: str, min_words: int, max_words: int) -> str:
        words = self._words(min_words, max_words).split()
        self.main_blocks.append(" ".join(words))
        if n_link_words := int(
            len(words) * self._random.uniform(0, 0.7)
        ) * self._chance(0.3):
            words[-n_link_words:] = [
                f"<a href='/'>{' '.join(words[-n_link_words:])}</a>"
            ]
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _part(self, section: str, inner_html: str) -> str:
        if self._style == "semantic" and section in _SEMANTIC_TAGS:
            return (
                f"<{_SEMANTIC_TAGS[section]}>{inner_html}</{_SEMANTIC_TAGS[section]}>"
            )
        omit_class = self._style == "bare" or (section != "ad" and self._chance(0.3))
        return (
            f"<div>{inner_html}</div>"
            if omit_class
            else f"<div class='{section}'>{inner_html}</div>"
        )

    def _links(self, min_words: int, max_words: int) -> str:
        return f"<ul>{''.join(f'<li>{self._link(min_words, max_words)}' for _ in self._times(2, 5))}</ul>"

    def _link(self, min_words: int, max_words: int) -> str:
        return f"<a href='/'>{self._words(min_words, max_words)}</a>"

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"w{next(self._numbers):04}" for _ in self._times(min_words, max_words)
        )

    def _some(self, *sections: str) -> str:
        return "".join(section for section in sections if self._chance(0.7))

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability


def generate_example_pages(
    spark: SparkSession, n_pages: int = 150, first_seed: int = 0
) -> DataFrame:
    """Generate synthetic pages with ``html`` and ground-truth ``main_text`` columns, deterministically per seed."""
    generators = map(_PageGenerator, range(first_seed, first_seed + n_pages))
    pages = [
        (generator.page(), " ".join(generator.main_blocks)) for generator in generators
    ]
    return create_small_dataframe(spark, pages, "html string, main_text string")
