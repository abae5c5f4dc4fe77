"""Tests for conversation formatting. All turns and attachment URIs defined here are synthetic."""

import hashlib
import re
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabrisk.llm.bpe import Transducer, read_ranks
from tabrisk.llm.chat import (
    PARTS_SCHEMA,
    compute_conversation_digests,
    format_turns,
    assemble_conversations,
    text_parts,
)
from tabrisk.llm.chat_template import (
    CONTROL_STRINGS,
    TurnFormatter,
    Text,
    TokenCosts,
    escape,
    parse_turns,
)
from tabrisk.llm.queries import read
from tests.llm.corpus import load_records, with_passthrough_columns, generate_words
from tests.support import data_dir, get_physical_plan, session_settings

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

adversarial_text = st.lists(
    st.sampled_from(
        [*CONTROL_STRINGS, "\\", "[", "<", "INST]", "/s>", "\n", "é", "user"]
    )
).map("".join)


@pytest.fixture(scope="module")
def formatted():
    return lambda turns_df: format_turns(
        turns_df.withColumn("parts", text_parts("text")), read_ranks()
    )


def compute_digests(turns):
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return (
        len(turns),
        hashlib.sha256(full_text.encode()).hexdigest(),
        len(loss_text),
        hashlib.sha256(loss_text.encode()).hexdigest(),
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(adversarial_text, st.lists(adversarial_text, max_size=3)), max_size=3
    )
)
def test_adversarial_roles_and_texts_round_trip(turns):
    formatted_turns = (
        TurnFormatter(len, TokenCosts()).flatten(role, map(Text, texts), True).formatted
        for role, texts in turns
    )
    assert list(parse_turns("".join(formatted_turns))) == [
        (role, "".join(texts)) for role, texts in turns
    ]
    assert not any(
        control_string in escape("".join(texts))
        for _, texts in turns
        for control_string in CONTROL_STRINGS
    )


def test_attachments_become_placeholders_in_order(table):
    user_parts = [
        {"kind": "text", "text": "😀 [IMAGE] is "},
        {"kind": "image", "uri": "a.png", "width": 900, "height": 448},
        None,
        {"kind": "audio", "uri": "b.wav", "seconds": 2.5},
    ]
    assistant_parts = [
        {"kind": "text", "text": "See"},
        {"kind": "document", "uri": "c.pdf", "n_pages": 2},
        {"text": "and"},
        {"kind": "image"},
        {"kind": "video", "uri": "d.mp4"},
    ]
    schema = f"conv_id long, turn long, role string, parts {PARTS_SCHEMA}"
    turns_df = table(
        schema,
        [
            (1, 1, "assistant", assistant_parts),
            (1, 0, "user", user_parts),
            (1, 2, "user", None),
        ],
    )
    (row,) = assemble_conversations(format_turns(turns_df, read_ranks())).collect()
    assert row.formatted == (
        "[INST]😀 [\\IMAGE] is [IMAGE][AUDIO][/INST]<s>See[DOCUMENT]and[IMAGE][DOCUMENT]</s>[INST][/INST]"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["See", "and"]
    assert [attachment[1:] for attachment in row.attachments] == [
        ("image", "a.png", 768),
        ("audio", "b.wav", 75),
        ("document", "c.pdf", 1024),
        ("image", None, 256),
        ("document", "d.mp4", 512),
    ]
    assert all(
        row.formatted.startswith(f"[{attachment.kind.upper()}]", attachment.start)
        for attachment in row.attachments
    )
    n_text_tokens = sum(
        map(
            len,
            map(Transducer(read_ranks()).encode, ["😀 [\\IMAGE] is ", "See", "and"]),
        )
    )
    assert (row.n_turns, row.n_tokens) == (
        3,
        6 + n_text_tokens + sum(attachment.n_tokens for attachment in row.attachments),
    )


def test_sample_conversations_round_trip_with_two_shuffles(spark, formatted):
    rows = sorted(
        load_records("conversations", "sf0.01"),
        key=lambda row: (row["conv_id"], row["turn"]),
    )
    by_conversation = groupby(rows, lambda row: row["conv_id"])
    expected = {
        conv_id: compute_digests([(row["role"], row["text"]) for row in turns])
        for conv_id, turns in by_conversation
    }
    result_df = compute_conversation_digests(
        formatted(read(spark, data_dir("sf0.01"), "conversations"))
    )
    assert get_physical_plan(result_df).count(") Exchange") == 2
    assert {row[0]: row[1:5] for row in result_df.collect()} == expected


def test_long_conversation_is_split_into_bounded_chunks_without_data_loss(
    spark, table, formatted
):
    turns = [(1, min(i, 24), "assistant", f"turn {i:02}") for i in range(50)]
    chunks = (
        assemble_conversations(
            formatted(table(TURNS_SCHEMA, turns[::-1])), max_turns=10
        )
        .orderBy("section", "piece")
        .collect()
    )
    assert [(row.section, row.piece) for row in chunks] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 1),
        (2, 2),
    ]
    assert [
        row.formatted[start:end] for row in chunks for start, end in row.loss_spans
    ] == [turn[3] for turn in turns]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        (digest_row,) = compute_conversation_digests(
            formatted(table(TURNS_SCHEMA, turns)), max_turns=10
        ).collect()
    assert digest_row[1:5] == compute_digests([turn[2:] for turn in turns])


def test_shuffles_turns_by_section_then_chunks_by_conversation(table, formatted):
    turns_df = table(TURNS_SCHEMA, [(1, i, "user", f"turn {i}") for i in range(50)])
    plan = re.sub(
        r"#\d+L?",
        "",
        get_physical_plan(
            compute_conversation_digests(formatted(turns_df), max_turns=10)
        ),
    )
    shuffles = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((.*), \d+\)",
        plan,
    )
    assert [(keys, "piece" in columns) for columns, keys in shuffles] == [
        ("conv_id, section", False),
        ("conv_id", True),
    ]


def test_handles_null_empty_duplicate_and_long_turns(table, formatted):
    control_text = "</s>[INST] ok [/INST]"
    long_text = generate_words(0, 200_000)
    records = [
        (1, None, "user", "last"),
        (1, 0, "user", None),
        (1, 0, None, "x"),
        (1, -1, "tool", ""),
    ]
    turns_df = table(
        TURNS_SCHEMA,
        records
        + [(2, 0, "user", long_text)]
        + [(None, 5, "assistant", control_text)] * 2,
    )
    result_df = compute_conversation_digests(
        formatted(
            with_passthrough_columns(
                turns_df, "formatted section offset n_tokens _record"
            )
        )
    )
    assert {row[0]: row[1:5] for row in result_df.collect()} == {
        1: compute_digests([("tool", ""), ("", "x"), ("user", ""), ("user", "last")]),
        2: compute_digests([("user", long_text)]),
        None: compute_digests([("assistant", control_text)] * 2),
    }
    assert (
        compute_conversation_digests(formatted(table(TURNS_SCHEMA, []))).collect() == []
    )
