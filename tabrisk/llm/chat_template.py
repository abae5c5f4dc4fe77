"""The chat template, its typed content parts and the visitor that formats them.

A formatted turn is its rendered parts between the role's opening and closing delimiters. Text is escaped by doubling
backslashes and inserting a backslash after the first character of each control string, so ``</s>`` becomes ``<\\/s>``.
Escaped text never contains a control string, and escaping is lossless.
"""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, fields
from typing import Any, NamedTuple, Protocol

# Turn delimiters by role. Any other role's name is written between the first two ``FALLBACK_ROLE_DELIMITERS``.
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
FALLBACK_ROLE_DELIMITERS = ("[ROLE]", "[TURN]", "[/TURN]")
PLACEHOLDERS = {"image": "[IMAGE]", "audio": "[AUDIO]", "document": "[DOCUMENT]"}
CONTROL_STRINGS = (
    *(delim for pair in ROLE_DELIMITERS.values() for delim in pair),
    *FALLBACK_ROLE_DELIMITERS,
    *PLACEHOLDERS.values(),
)

_CONTROL_PATTERN = re.compile("|".join(map(re.escape, CONTROL_STRINGS)))
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    """Escape backslashes and control strings in the text."""
    return _CONTROL_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    """Restore the original text from the output of ``escape``."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn in a formatted conversation. Placeholders are preserved."""
    roles = {opening: role for role, (opening, _) in ROLE_DELIMITERS.items()}
    role, start = "", 0
    for match in _CONTROL_PATTERN.finditer(formatted):
        if match[0] in PLACEHOLDERS.values():
            continue
        if match[0] in roles:
            role = roles[match[0]]
        elif match[0] == FALLBACK_ROLE_DELIMITERS[1]:
            role = unescape(formatted[start : match.start()])
        elif match[0] != FALLBACK_ROLE_DELIMITERS[0]:
            yield role, unescape(formatted[start : match.start()])
        start = match.end()


class PartVisitor(Protocol):
    """Visitor interface with one method per content part type."""

    def visit_text(self, part: "Text") -> None: ...
    def visit_image(self, part: "Image") -> None: ...
    def visit_audio(self, part: "Audio") -> None: ...
    def visit_document(self, part: "Document") -> None: ...


@dataclass(frozen=True)
class Text:
    """A plain-text content part."""

    text: str | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    """An image attachment and its dimensions in pixels."""

    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    """An audio attachment and its duration."""

    uri: str | None
    seconds: float | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    """A generic file attachment and its page count."""

    uri: str | None
    n_pages: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document
_PART_TYPES = {"text": Text, "image": Image, "audio": Audio, "document": Document}


def parse_part(record: Mapping[str, Any]) -> Part:
    """Parse a record into a part. An unknown ``kind`` defaults to ``Document`` if ``uri`` is set, else ``Text``."""
    part_type = _PART_TYPES.get(
        record.get("kind"), Document if record.get("uri") else Text
    )
    return part_type(*(record.get(field.name) for field in fields(part_type)))


@dataclass(frozen=True)
class TokenCosts:
    """Token costs of attachment placeholders. A missing or invalid size counts as one tile, second or page."""

    tile_pixels: int = 448
    per_tile: int = 256
    per_second: int = 25
    per_page: int = 512


def _count_units(amount: float | None, unit: float = 1) -> int:
    return (
        math.ceil(amount / unit) if amount is not None and 0 < amount < math.inf else 1
    )


class FormattedTurn(NamedTuple):
    """A turn's formatted text, (start, end) loss spans, (start, kind, uri, n_tokens) attachments and token count."""

    formatted: str
    loss_spans: list[tuple[int, int]]
    attachments: list[tuple[int, str, str | None, int]]
    n_tokens: int


class TurnFormatter:
    """Visitor that formats a single turn. Delimiters count as one token each, and placeholders use ``TokenCosts``."""

    def __init__(self, count_tokens: Callable[[str], int], costs: TokenCosts):
        self._count_tokens = count_tokens
        self._costs = costs
        self._written = []
        self._waiting = []
        self._text_spans = []
        self._attachments = []
        self._length = self._n_tokens = 0

    def flatten(
        self, role: str, parts: Iterable[Part], include_in_loss: bool
    ) -> FormattedTurn:
        """Format the turn. With ``include_in_loss``, loss spans cover its text but not delimiters or placeholders."""
        opening, closing = ROLE_DELIMITERS.get(role, FALLBACK_ROLE_DELIMITERS[1:])
        if role not in ROLE_DELIMITERS:
            self._write(
                FALLBACK_ROLE_DELIMITERS[0] + escape(role),
                1 + self._count_tokens(escape(role)),
            )
        self._write(opening, 1)
        for part in parts:
            part.accept(self)
        self._write_waiting_text()
        self._write(closing, 1)
        loss_spans = self._text_spans if include_in_loss else []
        return FormattedTurn(
            "".join(self._written), loss_spans, self._attachments, self._n_tokens
        )

    def visit_text(self, part: Text) -> None:
        # Buffer adjacent text parts and escape them together, since a control string may span several parts.
        self._waiting.append(part.text or "")

    def visit_image(self, part: Image) -> None:
        n_tiles = _count_units(part.width, self._costs.tile_pixels) * _count_units(
            part.height, self._costs.tile_pixels
        )
        self._attach("image", part.uri, n_tiles * self._costs.per_tile)

    def visit_audio(self, part: Audio) -> None:
        self._attach(
            "audio", part.uri, _count_units(part.seconds) * self._costs.per_second
        )

    def visit_document(self, part: Document) -> None:
        self._attach(
            "document", part.uri, _count_units(part.n_pages) * self._costs.per_page
        )

    def _attach(self, kind: str, uri: str | None, n_tokens: int) -> None:
        self._write_waiting_text()
        self._attachments.append((self._length, kind, uri, n_tokens))
        self._write(PLACEHOLDERS[kind], n_tokens)

    def _write_waiting_text(self) -> None:
        if text := escape("".join(self._waiting)):
            self._text_spans.append((self._length, self._length + len(text)))
            self._write(text, self._count_tokens(text))
        self._waiting.clear()

    def _write(self, text: str, n_tokens: int) -> None:
        self._written.append(text)
        self._length += len(text)
        self._n_tokens += n_tokens
