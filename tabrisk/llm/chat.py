"""Format conversations as training text, with a loss mask, attachment references and token counts.

Turns are formatted map-side, so long conversations do not skew the expensive work. A single shuffle then assembles
them into conversations. Very long conversations are split into numbered pieces that are built by separate tasks.
"""

import hashlib
from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tabrisk.llm.bpe import Ranks, Transducer
from tabrisk.llm.chat_template import (
    TurnFormatter,
    FormattedTurn,
    TokenCosts,
    parse_turns,
    parse_part,
    unescape,
)
from tabrisk.llm.columns import make_batched_udf, text_or_empty, expand_struct

# Schema of the ``parts`` column. Unused fields may be omitted.
PARTS_SCHEMA = "array<struct<kind string, text string, uri string, width int, height int, seconds double, n_pages int>>"

_FORMATTED_TURN_SCHEMA = """
    formatted string,
    loss_spans array<struct<start long, end long>>,
    attachments array<struct<start long, kind string, uri string, n_tokens long>>,
    n_tokens long
"""
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_tokens long"
_DIGESTS_PER_BATCH = 10_000

MAX_TURNS = 4096


def text_parts(text_column: str) -> Column:
    """Build the ``parts`` array for a plain-text turn."""
    return F.array(
        F.struct(
            F.lit("text").alias("kind"),
            F.make_valid_utf8(text_or_empty(text_column)).alias("text"),
        )
    )


def format_turns(
    turns: DataFrame,
    ranks: Ranks,
    costs: TokenCosts = TokenCosts(),
    trained_roles: Collection[str] = ("assistant",),
) -> DataFrame:
    """Apply the chat template to each row of ``conv_id``, ``turn``, ``role`` and ``parts``.

    ``ranks`` is the vocabulary used to count tokens. A null role or text is treated as empty, and null parts are
    skipped. Text is never truncated. Other columns are dropped.
    """

    def make_formatter() -> Callable[[dict], FormattedTurn]:
        encode = Transducer(ranks).encode

        def format_turn(turn: dict) -> FormattedTurn:
            parts = [
                parse_part(record)
                for record in turn["parts"] or ()
                if record is not None
            ]
            formatter = TurnFormatter(lambda text: len(encode(text)), costs)
            return formatter.flatten(turn["role"], parts, turn["role"] in trained_roles)

        return format_turn

    input_df = turns.select(
        "conv_id", "turn", text_or_empty("role").alias("role"), "parts"
    )
    format_udf = make_batched_udf(
        turns.sparkSession, make_formatter, _FORMATTED_TURN_SCHEMA
    )
    return expand_struct(input_df, format_udf(F.struct("role", "parts"))).drop("parts")


def assemble_conversations(
    formatted_df: DataFrame, max_turns: int = MAX_TURNS
) -> DataFrame:
    """Aggregate ``format_turns`` output by conversation into ``formatted``, ``loss_spans``, ``attachments`` and counts.

    Offsets are code points into ``formatted``, and attachments are in placeholder order. Each row holds at most
    ``max_turns`` turns: a ``section`` covers that many turn numbers and has more than one ``piece`` only if turn
    numbers are duplicated. Concatenating a conversation's rows by ``section`` and ``piece`` gives its full text.

    Turns are not deduplicated. Ties on turn number are broken by role and text, and null turn numbers sort last, in a
    null section. Rows with a null ``conv_id`` form one conversation. Empty input gives empty output.
    """
    order = [F.col("turn").asc_nulls_last(), "role", "formatted", "attachments"]
    window = (
        Window.partitionBy("conv_id", "section")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    length = F.length("formatted")
    indexed_df = formatted_df.withColumn(
        "section", F.floor(F.col("turn") / max_turns)
    ).withColumns(
        {
            "place": F.row_number().over(window) - 1,
            "offset": F.sum(length).over(window) - length,
        }
    )
    pieces = indexed_df.groupBy(
        "conv_id", "section", F.floor(F.col("place") / max_turns).alias("piece")
    ).agg(
        F.array_sort(
            F.collect_list(F.struct("offset", "formatted", "loss_spans", "attachments"))
        ).alias("turns"),
        F.count("*").alias("n_turns"),
        F.sum("n_tokens").alias("n_tokens"),
    )

    def concat_turn_arrays(name: str, *offset_fields: str) -> Column:
        def shift_offsets(turn: Column, entry: Column) -> Column:
            for field in offset_fields:
                entry = entry.withField(
                    field, entry[field] + turn["offset"] - F.col("turns")[0]["offset"]
                )
            return entry

        return F.flatten(
            F.transform(
                "turns",
                lambda turn: F.transform(turn[name], lambda e: shift_offsets(turn, e)),
            )
        )

    columns = {
        "formatted": F.array_join("turns.formatted", ""),
        "loss_spans": concat_turn_arrays("loss_spans", "start", "end"),
        "attachments": concat_turn_arrays("attachments", "start"),
    }
    return pieces.withColumns(columns).drop("turns")


def compute_conversation_digests(
    formatted_df: DataFrame, max_turns: int = MAX_TURNS
) -> DataFrame:
    """Audit ``assemble_conversations`` by parsing its text and loss spans into per-conversation digests and counts.

    ``turns_sha256`` hashes each turn's role and text, both newline-terminated. ``loss_sha256`` hashes the unescaped
    text in the loss spans. Pieces are built by separate tasks, but SHA-256 is sequential, so a second shuffle sends
    all pieces of a conversation to one task, which streams through them in order.
    """
    pieces = (
        assemble_conversations(formatted_df, max_turns)
        .drop("attachments")
        .repartition("conv_id")
    )
    schema = StructType([pieces.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)])
    arrow_type = to_arrow_type(schema)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            (conv_id, *_compute_digests(group))
            for conv_id, group in groupby(rows, itemgetter("conv_id"))
        )
        while digest_batch := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(digest_batch, arrow_type))

    return pieces.sortWithinPartitions(
        "conv_id", F.asc_nulls_last("section"), "piece"
    ).mapInArrow(hash_batches, schema)


def _compute_digests(pieces: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_tokens = 0
    for piece in pieces:
        for role, text in parse_turns(piece["formatted"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in piece["loss_spans"]:
            text = unescape(piece["formatted"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
        formatted_chars += len(piece["formatted"])
        n_tokens += piece["n_tokens"]
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_tokens,
    )
