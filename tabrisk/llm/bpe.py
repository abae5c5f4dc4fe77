"""Byte-level BPE encoding with a finite-state transducer, and streaming decoding.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent pair of tokens
(Berglund, Martens and van der Merwe, 2024). A nondeterministic transducer can therefore guess token boundaries and
validate each token against the previous one. The deterministic version tracks all candidate tokenizations at once and
emits a token as soon as they agree on it, a few bytes later. It is far too large to build in full, so each task lazily
builds only the states that its input reaches. Encoding and decoding each take a single pass, with no shuffle.
"""

import base64
import math
import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tabrisk.llm.columns import make_batched_udf, utf8_bytes, expand_struct
from tabrisk.operators.frames import column

# Pre-tokenizes text into separately encoded pieces: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Limit the file size because the vocabulary is sent to every executor.
MAX_RANKS_FILE_BYTES = 32 * 2**20

_MAX_CACHED_PIECES = 300_000
_MAX_CACHED_PIECE_LENGTH = 32
_IDS_PER_BLOCK = 4096

Ranks = Mapping[bytes, int]


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a local vocabulary with one Base64 token and rank per line. The default file is in ``TOKENIZER_DIR``."""
    file = Path(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
    if file.stat().st_size > MAX_RANKS_FILE_BYTES:
        raise ValueError(f"{file} is too large for a vocabulary")
    entries = (line.split() for line in file.read_bytes().splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{file} is not a byte-level vocabulary: some bytes have no token"
        )
    return ranks


class _TransducerState(dict):
    """State for the bytes read but not yet emitted. Maps an input byte to (packed output ids, next state).

    ``guesses`` holds the candidate tokenizations as (completed tokens, partial token). The last has no partial token.
    """

    __slots__ = ("guesses", "final_output")

    def __init__(
        self, candidates: Iterable[tuple[tuple[bytes, ...], bytes]], final_output: bytes
    ):
        self.guesses = tuple(candidates)
        self.final_output = final_output


class _PieceCache(dict):
    """Cache of packed ids for short pieces, most of which are recurring words."""

    def __init__(self, encode: Callable[[bytes], bytes]):
        self._encode = encode

    def __missing__(self, piece: str) -> bytes:
        packed = self._encode(piece.encode())
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = packed
        return packed


class _MergeRules:
    """Checks whether two tokens can be adjacent. Merges apply lowest rank first, with ties going to the leftmost."""

    def __init__(self, ranks: Ranks):
        self._ranks, self._history = ranks, cache(self._replay)

    def allow(self, prev_token: bytes | None, token: bytes) -> bool:
        """Return whether BPE produces ``token`` without any merge crossing its boundary with ``prev_token``."""
        right = self._history(token)
        if not right or prev_token is None:
            return bool(right)
        left = self._history(prev_token)
        left_idx = 0
        right_idx = 0
        while True:
            (left_rank, _, last), (right_rank, first, _) = (
                left[left_idx],
                right[right_idx],
            )
            boundary_rank = self._ranks.get(last + first, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_idx += 1
            elif left_rank < math.inf:
                left_idx += 1
            else:
                return True

    def _replay(self, token: bytes) -> list[tuple[float, bytes, bytes]]:
        """Return a token's merge history: (next rank, first part, last part) before each merge and after the last.

        The history is empty if the merges cannot produce the token.
        """
        parts = [bytes([byte]) for byte in token]
        history = []
        while len(parts) > 1:
            ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == math.inf:
                return []
            history.append((min_rank, parts[0], parts[-1]))
            idx = ranks.index(min_rank)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return [*history, (math.inf, token, token)]


class Transducer:
    """Linear-time BPE encoder. Its state cache resets after ``max_moves`` transitions, without affecting the output."""

    def __init__(
        self, ranks: Ranks, pattern: str = SPLIT_PATTERN, max_moves: int = 250_000
    ):
        self._max_moves = max_moves
        self._pattern = regex.compile(pattern)
        self._packed = {
            token: rank.to_bytes(4, "little") for token, rank in ranks.items()
        }
        self._unfinished = {
            token[:length] for token in ranks for length in range(len(token))
        }
        self._merges, self._pieces = _MergeRules(ranks), _PieceCache(self._run)
        self._start = _TransducerState([((), b"")], b"")
        self._states = {b"": self._start}
        self._n_moves = 0

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids. Special token strings are treated as ordinary text."""
        pieces = self._pattern.findall(text, concurrent=False)
        return np.frombuffer(b"".join(map(self._pieces.__getitem__, pieces)), "<i4")

    @property
    def lookahead(self) -> int:
        """The maximum number of bytes buffered by any cached state."""
        return max(map(len, self._states))

    def _run(self, piece: bytes) -> bytes:
        if piece in self._packed:
            return self._packed[piece]
        state, output = self._start, []
        for byte in piece:
            emitted, state = state.get(byte) or self._add_move(state, byte)
            output.append(emitted)
        return b"".join(output) + state.final_output

    def _add_move(
        self, state: _TransducerState, byte: int
    ) -> tuple[bytes, _TransducerState]:
        """Add a transition by subset construction: advance all candidates and emit their common prefix."""
        if self._n_moves >= self._max_moves:
            self._forget()
        next_byte, candidates, completed = bytes([byte]), [], None
        for tokens, prefix in state.guesses:
            prefix += next_byte
            if prefix in self._unfinished:
                candidates.append((tokens, prefix))
            if (
                not completed
                and prefix in self._packed
                and self._merges.allow(tokens[-1] if tokens else None, prefix)
            ):
                completed = (*tokens, prefix)
        n_common = len(completed)
        for tokens, _ in candidates:
            while tokens[:n_common] != completed[:n_common]:
                n_common -= 1
        buffered = b"".join(completed[n_common:])
        if buffered not in self._states:
            remaining = [
                (tokens[n_common:], prefix)
                for tokens, prefix in (*candidates, (completed, b""))
            ]
            self._states[buffered] = _TransducerState(
                remaining, self._pack(completed[n_common:])
            )
        self._n_moves += 1
        state[byte] = transition = (
            self._pack(completed[:n_common]),
            self._states[buffered],
        )
        return transition

    def _pack(self, tokens: Iterable[bytes]) -> bytes:
        return b"".join([self._packed[token] for token in tokens])

    def _forget(self) -> None:
        for state in self._states.values():
            state.clear()
        self._states, self._n_moves = {b"": self._start}, 0


# State machine for well-formed UTF-8 (Unicode, table 3-7). Each state lists its (min byte, max byte, next state).
_UTF8_START_STATE = "start"
_UTF8_TRANSITIONS = {
    "start": [
        (0xC2, 0xDF, "one more"),
        (0xE0, 0xE0, "after E0"),
        (0xE1, 0xEC, "two more"),
        (0xED, 0xED, "after ED"),
        (0xEE, 0xEF, "two more"),
        (0xF0, 0xF0, "after F0"),
        (0xF1, 0xF3, "three more"),
        (0xF4, 0xF4, "after F4"),
    ],
    "one more": [(0x80, 0xBF, "start")],
    "two more": [(0x80, 0xBF, "one more")],
    "three more": [(0x80, 0xBF, "two more")],
    "after E0": [(0xA0, 0xBF, "one more")],
    "after ED": [(0x80, 0x9F, "one more")],
    "after F0": [(0x90, 0xBF, "two more")],
    "after F4": [(0x80, 0x8F, "two more")],
}


class StreamDecoder:
    """Decodes token ids incrementally, buffering each multi-byte character until it is complete.

    Invalid UTF-8 becomes U+FFFD, just as when all ids are decoded at once. Unknown ids raise ``ValueError``.
    """

    def __init__(self, ranks: Ranks):
        by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
        )
        self._held = b""

    def feed(self, ids: Sequence[int] | np.ndarray) -> str:
        """Decode the next ids and return the characters they complete."""
        ids = np.asarray(ids, np.int64)
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        if tokens.null_count:
            raise ValueError(
                f"The vocabulary has no token {ids[tokens.to_pylist().index(None)]}"
            )
        data = self._held + tokens.buffers()[-1][: tokens.total_values_length]
        n_complete = len(data) - _count_incomplete_bytes(data)
        self._held = data[n_complete:]
        return data[:n_complete].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer and reset for the next stream. An incomplete character becomes U+FFFD."""
        buffered, self._held = self._held, b""
        return buffered.decode(errors="replace")


def _count_incomplete_bytes(data: bytes) -> int:
    """Count the bytes of a trailing incomplete character. UTF-8 is self-synchronising, so the last three suffice."""
    state, n_bytes = _UTF8_START_STATE, 0
    for byte in data[-3:]:
        if (next_state := _next_utf8_state(state, byte)) is None:
            next_state = _next_utf8_state(_UTF8_START_STATE, byte) or _UTF8_START_STATE
            n_bytes = 0
        state = next_state
        n_bytes = 0 if next_state == _UTF8_START_STATE else n_bytes + 1
    return n_bytes


def _next_utf8_state(state: str, byte: int) -> str | None:
    return next(
        (
            next_state
            for low, high, next_state in _UTF8_TRANSITIONS[state]
            if low <= byte <= high
        ),
        None,
    )


def encode_texts(
    docs: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each row's text into a ``token_ids`` column, without truncation.

    Null or empty text yields an empty array, and invalid UTF-8 is read as U+FFFD. Rows are encoded independently, so
    duplicates get identical ids and empty input gives empty output. An existing ``token_ids`` column is overwritten.
    """
    encode_udf = make_batched_udf(
        docs.sparkSession, lambda: _make_encoder(ranks, pattern), "array<int>"
    )
    return docs.withColumn("token_ids", encode_udf(utf8_bytes(text_column)))


def decode_tokens(
    df: DataFrame,
    ranks: Ranks,
    ids_column: str = "token_ids",
    block_size: int = _IDS_PER_BLOCK,
) -> DataFrame:
    """Decode each row's ids in blocks into a ``decoded`` column. Null arrays count as empty; null ids are skipped."""
    decode_udf = make_batched_udf(
        df.sparkSession, lambda: make_block_decoder(ranks, block_size), "string"
    )
    return df.withColumn("decoded", decode_udf(column(ids_column)))


def encode_and_decode(
    docs: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    text_column: str = "text",
) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_tokens`` in one UDF, using one Python worker per task instead of two."""

    def make_round_trip() -> Callable[[bytes], tuple[np.ndarray, str]]:
        encode = _make_encoder(ranks, pattern)
        decode = make_block_decoder(ranks)
        return lambda text: (ids := encode(text), decode(ids))

    round_trip_udf = make_batched_udf(
        docs.sparkSession, make_round_trip, "token_ids array<int>, decoded string"
    )
    return expand_struct(docs, round_trip_udf(utf8_bytes(text_column)))


def _make_encoder(ranks: Ranks, pattern: str) -> Callable[[bytes], np.ndarray]:
    transducer = Transducer(ranks, pattern)
    return lambda text: transducer.encode(text.decode(errors="replace"))


def make_block_decoder(
    ranks: Ranks, block_size: int = _IDS_PER_BLOCK
) -> Callable[[np.ndarray | None], str]:
    """Return a function that decodes one document's ids block by block with a ``StreamDecoder``."""
    decoder = StreamDecoder(ranks)

    def decode(ids: np.ndarray | None) -> str:
        offsets = range(0, 0 if ids is None else len(ids), block_size)
        return (
            "".join(
                decoder.feed(ids[offset : offset + block_size]) for offset in offsets
            )
            + decoder.finish()
        )

    return decode
