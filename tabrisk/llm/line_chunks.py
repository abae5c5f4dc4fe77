"""Deduplicate multi-line chunks across a corpus using only DataFrame functions.

Documents are split by content-defined chunking, with boundaries at local minima of a rolling hash over line hashes.
A boundary depends only on nearby lines, so a shared passage is chunked the same way wherever it appears.

Chunk hashes identify duplicate candidates, and only those are compared byte for byte. Both steps are aggregations
that select the occurrences to keep. This avoids skew: even a chunk found in a third of all documents produces one row
per task and is never used as a join key. The documents themselves are shuffled once.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.llm.columns import bind, row_key, unique_column_name
from tabrisk.operators.frames import column
from tabrisk.runtime import materialize

# Match a newline only before a non-blank line, so blank lines stay attached to the preceding line.
_LINE_BREAK = r"\n(?=[^\S\n]*+\S)"
_LOCATION_COLUMNS = ["document", "first_line", "last_line"]


@dataclass(frozen=True)
class Chunking:
    """Content-defined chunking settings. Chunks average ``2 * min_lines - 1`` lines.

    The rolling hash covers ``window`` lines. A span with no local minimum, such as a single repeated line, is split
    every ``max_lines`` lines.
    """

    window: int = 2
    min_lines: int = 2
    max_lines: int = 16

    def __post_init__(self) -> None:
        if not (1 <= self.window <= 64 and 2 <= self.min_lines <= self.max_lines):
            raise ValueError(
                "Chunking needs a window of 1 to 64 lines and 2 <= min_lines <= max_lines"
            )

    def chunks(self, text: Column) -> Column:
        """Split text into chunks, each with a zero-based ``first_line`` and ``last_line`` and a ``chunk_hash``."""

        def build_chunks(hashes: Column) -> Column:
            n_lines = F.size(hashes)
            minima = bind(
                F.transform(
                    hashes, lambda _, line_no: self._rolling_hash(hashes, line_no)
                ),
                self._minima,
            )
            starts = bind(
                minima, lambda boundaries: self._with_forced_cuts(boundaries, n_lines)
            )
            return bind(
                starts, lambda boundaries: _build_chunk_metadata(boundaries, hashes)
            )

        return bind(
            F.transform(F.split(text, _LINE_BREAK), lambda line: F.xxhash64(line)),
            build_chunks,
        )

    def _rolling_hash(self, hashes: Column, line_no: Column) -> Column:
        """Compute the cyclic polynomial hash (Buzhash) of the window ending at ``line_no``."""
        terms = (
            _rotate_left(F.coalesce(F.get(hashes, line_no - lag), F.lit(0)), lag)
            for lag in range(self.window)
        )
        return reduce(lambda left, right: left.bitwiseXOR(right), terms)

    def _minima(self, hashes: Column) -> Column:
        def is_chunk_start(idx: Column) -> Column:
            is_minimum = idx.between(self.min_lines, F.size(hashes) - self.min_lines)
            for step in range(1, self.min_lines):
                is_minimum &= (hashes[idx] < F.get(hashes, idx - step)) & (
                    hashes[idx] <= F.get(hashes, idx + step)
                )
            return (idx == 0) | is_minimum

        return F.filter(F.sequence(F.lit(0), F.size(hashes) - 1), is_chunk_start)

    def _with_forced_cuts(self, starts: Column, n_lines: Column) -> Column:
        def split_span(start: Column, idx: Column) -> Column:
            end = F.coalesce(F.get(starts, idx + 1), n_lines)
            return F.sequence(
                start, F.greatest(start, end - self.min_lines), F.lit(self.max_lines)
            )

        return F.flatten(F.transform(starts, split_span))


def _rotate_left(value: Column, bits: int) -> Column:
    return (
        F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))
        if bits
        else value
    )


def _build_chunk_metadata(starts: Column, hashes: Column) -> Column:
    def build_chunk(first: Column, idx: Column) -> Column:
        last = F.coalesce(F.get(starts, idx + 1), F.size(hashes)) - 1
        chunk_hash = F.xxhash64(_elements_at(hashes, F.sequence(first, last)))
        return F.struct(
            first.alias("first_line"),
            last.alias("last_line"),
            chunk_hash.alias("chunk_hash"),
        )

    return F.transform(starts, build_chunk)


def _elements_at(values: Column, positions: Column) -> Column:
    # Inside a lambda, ``slice`` would copy the whole array for every call.
    return F.transform(positions, lambda position: values[position])


def _line_numbers(span: Column) -> Column:
    return F.sequence(span["first_line"], span["last_line"])


def remove_repeated_chunks(
    docs: DataFrame,
    chunking: Chunking = Chunking(),
    *,
    keep_first: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Every row with repeated multi-line chunks cut out of its text, and ``n_removed_chunks``, ``n_removed_chars``.

    A chunk repeats if the same bytes form a chunk elsewhere, in this document or another. With ``keep_first`` its
    first occurrence stays, by id (nulls last) and then by line; otherwise all go.

    Null, empty and one-line texts are returned as they are, and a text that loses every chunk becomes empty. Rows
    equal in all columns are one document and get the same result; rows that share only an id are separate ones. Work
    is linear in the length of a text. An empty table gives an empty result. The two counts replace any columns of
    their names, and all other columns pass through.
    """
    # The join key uses every column, so both joins below need the same rows and partitioning and reuse one shuffle.
    join_key = row_key(id_column, docs.columns)
    text = column(text_column).cast("string")
    key_col = unique_column_name(docs, "document")
    spans_col = unique_column_name(docs, "spans")

    def join_spans(locations: DataFrame, how: str) -> DataFrame:
        spans_by_doc = locations.groupBy("document").agg(
            F.collect_set(F.struct("first_line", "last_line"))
        )
        return docs.join(
            spans_by_doc.toDF(key_col, spans_col),
            join_key.eqNullSafe(F.col(key_col)),
            how,
        )

    chunks = docs.select(join_key.alias("document"), F.inline(chunking.chunks(text)))
    candidates = _find_duplicate_candidates(
        materialize(chunks.filter("last_line > first_line"))
    )
    contents = join_spans(candidates, "inner").select(
        F.col(key_col).alias("document"),
        _explode_chunk_contents(text, F.col(spans_col)),
    )
    duplicates = candidates.join(
        _select_retained_chunks(contents, keep_first), _LOCATION_COLUMNS, "left_anti"
    )

    deduped_col = unique_column_name(docs, "remaining")
    is_unchanged = F.col(spans_col).isNull()
    deduped_docs = join_spans(duplicates, "left").withColumn(
        deduped_col,
        F.when(is_unchanged, text).otherwise(_remove_spans(text, F.col(spans_col))),
    )
    output_columns = {
        text_column: F.col(deduped_col),
        "n_removed_chunks": F.coalesce(F.array_size(spans_col), F.lit(0)).cast("long"),
        "n_removed_chars": F.when(is_unchanged, 0)
        .otherwise(F.length(text) - F.length(deduped_col))
        .cast("long"),
    }
    return deduped_docs.withColumns(output_columns).drop(
        key_col, spans_col, deduped_col
    )


def _find_duplicate_candidates(chunks: DataFrame) -> DataFrame:
    """Return the locations of chunks whose hash occurs more than once."""
    by_hash = chunks.groupBy("chunk_hash").agg(
        F.count("*").alias("n"), F.first(F.struct(*_LOCATION_COLUMNS)).alias("place")
    )
    return chunks.select(*_LOCATION_COLUMNS).join(
        by_hash.filter("n = 1").select("place.*"), _LOCATION_COLUMNS, "left_anti"
    )


def _explode_chunk_contents(text: Column, spans: Column) -> Column:
    def add_contents(lines: Column) -> Column:
        def extract_content(span: Column) -> Column:
            return F.array_join(_elements_at(lines, _line_numbers(span)), "\n").cast(
                "binary"
            )

        return F.transform(
            spans, lambda span: span.withField("content", extract_content(span))
        )

    return F.inline(bind(F.split(text, _LINE_BREAK), add_contents))


def _select_retained_chunks(contents: DataFrame, keep_first: bool) -> DataFrame:
    """Return the chunk locations to keep. Grouping by content prevents false matches from hash collisions."""
    location = F.struct(*_LOCATION_COLUMNS)
    groups = contents.groupBy("content").agg(
        F.min(location).alias("first"), F.max(location).alias("last")
    )
    return (groups if keep_first else groups.filter("first = last")).select("first.*")


def _remove_spans(text: Column, spans: Column) -> Column:
    def join_retained_lines(lines: Column) -> Column:
        retained = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1),
            F.flatten(F.transform(spans, _line_numbers)),
        )
        return F.array_join(_elements_at(lines, retained), "\n")

    return bind(F.split(text, _LINE_BREAK), join_retained_lines)
