"""Tests comparing the BPE transducer with tiktoken, and streaming decoding with one-shot decoding."""

import hashlib
import os
import random
import struct
import unicodedata

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tabrisk.llm.bpe import (
    SPLIT_PATTERN,
    StreamDecoder,
    Transducer,
    decode_tokens,
    encode_texts,
    read_ranks,
    encode_and_decode,
)
from tabrisk.llm.queries import token_round_trips
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_passthrough_columns_unchanged,
    assert_single_python_pass,
    load_records,
    with_passthrough_columns,
    generate_words,
)
from tests.support import data_dir, collect_sorted_rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
UTF8_BOUNDARY_BYTES = b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe2\xed\xf0\xf1\xf4\xff"


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


@pytest.mark.parametrize(
    "file", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_on_edge_cases(file):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], file))
    rng = random.Random(0)
    tokens = [token.strip().decode(errors="ignore") for token in ranks]
    characters = [
        c for c in map(chr, range(0x3100)) if unicodedata.category(c) != "Cn"
    ] + list("😀𝒜漢한")
    texts = [
        "",
        "I'll  don't 'S \t\n\n x  ",
        "<|endoftext|>",
        "a" * 3001,
        " " * 999 + "=" * 777,
        "1234567890" * 30,
    ]
    texts += [
        "".join(f"a{c} {c}{c}1 {c}  {c}'s" for c in characters),
        "".join(rng.choices(tokens, k=5000)),
    ]
    transducer = Transducer(ranks)
    reference_encode = make_tiktoken_encoder(ranks)
    for text in texts:
        assert transducer.encode(text).tolist() == reference_encode(text)


@pytest.mark.parametrize("seed", range(30))
def test_encoding_matches_tiktoken_on_random_vocabularies_with_unreachable_tokens(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(40)
    )
    ranks = BYTE_RANKS | {token: 256 + i for i, token in enumerate(tokens)}
    transducer = Transducer(ranks, max_moves=25)
    reference_encode = make_tiktoken_encoder(ranks)
    for text in ("".join(rng.choices("abc", k=rng.randint(1, 40))) for _ in range(100)):
        assert transducer.encode(text).tolist() == reference_encode(text)


def test_lookahead_is_bounded_for_long_pieces(ranks):
    transducer = Transducer(ranks)
    for piece in ("a" * 1_000_000, generate_words(0, 50_000).replace(" ", "")):
        assert StreamDecoder(ranks).feed(transducer.encode(piece).tolist()) == piece
    assert transducer.lookahead <= 32


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.sampled_from(UTF8_BOUNDARY_BYTES), max_size=5)))
def test_streaming_decode_matches_one_shot_decode(blocks):
    decoder = StreamDecoder(BYTE_RANKS)
    decoded = "".join(map(decoder.feed, blocks)) + decoder.finish()
    assert decoded == b"".join(map(bytes, blocks)).decode(errors="replace")


def test_decoder_buffers_partial_characters_and_rejects_unknown_tokens():
    decoder = StreamDecoder(BYTE_RANKS)
    assert [decoder.feed([byte]) for byte in "a😀é".encode()] == [
        "a",
        "",
        "",
        "",
        "😀",
        "",
        "é",
    ]
    with pytest.raises(ValueError, match="no token 999"):
        decoder.feed([999])


def test_sample_documents_round_trip_in_single_python_pass(spark, ranks):
    reference_encode = make_tiktoken_encoder(ranks)
    expected = []
    for doc in load_records("documents", "sf0.01"):
        token_ids = reference_encode(doc["text"])
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), doc["text"].encode()
        expected.append(
            (
                doc["doc_id"],
                len(token_ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    result_df = token_round_trips(spark, data_dir("sf0.01"))
    assert collect_sorted_rows(result_df) == sorted(expected)
    assert_single_python_pass(result_df)


def test_handles_null_empty_duplicate_and_long_texts(table, ranks):
    texts = [None, "", "twice", "twice", "😀\x00\r\n", generate_words(1, 300_000)]
    docs_df = with_passthrough_columns(
        table(DOCS_SCHEMA, [(None, text) for text in texts]), "ids token_ids decoded"
    )
    result = decode_tokens(encode_texts(docs_df, ranks), ranks, block_size=3).collect()
    assert [row.decoded for row in result] == [text or "" for text in texts]
    assert [row.token_ids for row in result] == [
        *map(make_tiktoken_encoder(ranks), (text or "" for text in texts))
    ]
    assert_passthrough_columns_unchanged(result, "ids")
    assert encode_and_decode(docs_df, ranks).collect() == result
    null_tokens_df = table("token_ids array<int>", [(None,), ([ranks[b"a"], None],)])
    assert [row.decoded for row in decode_tokens(null_tokens_df, ranks).collect()] == [
        "",
        "a",
    ]
    assert encode_texts(table(DOCS_SCHEMA, []), ranks).collect() == []
