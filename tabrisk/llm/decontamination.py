"""Detect benchmark contamination in documents using only built-in DataFrame functions.

A short item has near-zero Jaccard similarity to a long document that contains it, so fixed-length signatures would
miss the match. Both sides are therefore partitioned by size, and the sketch length depends on the partition:

- An item's sketch is its k smallest shingle hashes (bottom-k MinHash). In each partition, k exceeds the number of
  shingles of the largest item that can be missing from a document that still counts as containing it.
- A document's sketch is its hashes up to a cutoff: the largest sketch hash in any partition whose items the document
  is long enough to contain.

A document that contains an item must then share a known number of the item's sketch hashes, so there are no false
negatives. Candidate pairs are verified against the shingle text.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tabrisk.llm.columns import row_key, text_or_empty, unique_column_name
from tabrisk.operators.lookup import broadcast_if_small
from tabrisk.operators.quantiles import as_fraction
from tabrisk.runtime import checkpoint

_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"

# Sketch hashes beyond the number allowed to be missing, so that one shared phrase does not produce a candidate pair.
_EXTRA_SKETCH_HASHES = 2

# Shingles found in more items than this are common phrases, used in a sketch only if the item has too few others.
_COMMON_SHINGLE_ITEM_THRESHOLD = 16


@dataclass(frozen=True)
class Containment:
    """Matching rule: a document contains an item if it has at least ``threshold`` of the item's distinct shingles.

    Words are lowercased runs of letters and digits. An item shorter than a shingle is matched as a single phrase.
    Items with fewer than ``min_words`` words are too short to indicate contamination and never match.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    min_words: int = 3

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.min_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Containment needs at least one word per shingle and item, and a threshold in (0, 1]"
            )

    def required(self, n_shingles: Column) -> Column:
        """Return the minimum number of an item's shingles that a document must have to match."""
        fraction = as_fraction(self.threshold).limit_denominator(10**6)
        return F.ceil(n_shingles * fraction.numerator / fraction.denominator)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    rule: Containment = Containment(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document-item match, with both ids, ``n_item_shingles``, ``n_shared`` and ``containment``.

    ``items`` must have ``item_id`` and ``text`` columns. Null and empty texts never match, and texts are never
    truncated. Both inputs are deduplicated on id and text; rows with the same id or a null id but different text are
    matched separately. If either input is empty, so is the result. Other columns are ignored and cannot cause name
    collisions.
    """
    return _find_matches(docs, items, rule, id_column, text_column).select(
        F.col("document.id").alias(id_column),
        F.col("item.id").alias("item_id"),
        F.col("n_shingles").alias("n_item_shingles"),
        "n_shared",
        (F.col("n_shared") / F.col("n_shingles")).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: Containment = Containment(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination`` and return the remaining rows unchanged."""
    key_column = unique_column_name(docs, "document")
    contaminated_keys = checkpoint(
        _find_matches(docs, items, rule, id_column, text_column)
        .select("document")
        .distinct()
        .toDF(key_column)
    )
    join_condition = row_key(id_column, [text_column]) == F.col(key_column)
    return docs.join(
        broadcast_if_small(contaminated_keys, contaminated_keys.count()),
        join_condition,
        "left_anti",
    )


def _find_matches(
    docs: DataFrame,
    items: DataFrame,
    rule: Containment,
    id_column: str,
    text_column: str,
) -> DataFrame:
    doc_texts = docs.select(
        row_key(id_column, [text_column]).alias("document"),
        text_or_empty(text_column).alias("text"),
    )
    item_shingles = checkpoint(_build_item_shingles(items, rule))
    item_sketches = item_shingles.filter("rank <= sketch_size")
    agg_exprs = (
        F.min("required").alias("fewest"),
        F.max("hash").alias("cutoff"),
        F.count("*").alias("n_hashes"),
    )
    size_partitions = (
        item_sketches.groupBy("size_limit", "width").agg(*agg_exprs).collect()
    )
    widths = sorted(
        {partition.width for partition in size_partitions} or {rule.shingle_words}
    )
    candidate_pairs = checkpoint(
        _find_candidate_pairs(doc_texts, item_sketches, size_partitions, widths)
    )

    candidate_keys = broadcast_if_small(
        candidate_pairs.select("document"), candidate_pairs.count()
    )
    candidate_docs = doc_texts.join(candidate_keys, "document", "left_semi").select(
        "document", _words("text")
    )
    doc_shingles = _explode_shingles(candidate_docs, "phrase", widths, _concat_words)
    candidate_item_shingles = candidate_pairs.join(item_shingles, "item")
    shared_shingles = candidate_item_shingles.join(
        doc_shingles, ["document", "phrase"], "left_semi"
    )
    overlap_counts = shared_shingles.groupBy(
        "document", "item", "n_shingles", "required"
    ).agg(F.count("*").alias("n_shared"))
    return overlap_counts.filter("n_shared >= required")


def _words(text_column: str) -> Column:
    return F.array_remove(
        F.split(F.lower(text_or_empty(text_column)), _WORD_SEPARATOR_PATTERN), ""
    ).alias("words")


def _concat_words(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def _explode_shingles(
    tokenized: DataFrame,
    output_column: str,
    widths: Sequence[int],
    combine: Callable[..., Column],
) -> DataFrame:
    """Explode ``words`` into one shingle per position and width, built by ``combine``. Trailing ones may be shorter.

    Zipping shifted copies of the array allows code generation, whereas a per-word lambda would be interpreted.
    """
    passthrough_columns = tokenized.drop("words").columns
    word_columns = [f"word{offset}" for offset in range(max(widths))]
    shifted_arrays = (
        F.slice("words", offset + 1, F.size("words")).alias(name)
        for offset, name in enumerate(word_columns)
    )
    ngrams = tokenized.select(
        *passthrough_columns, F.inline(F.arrays_zip(*shifted_arrays))
    )
    first_expr, *other_exprs = (combine(*word_columns[:width]) for width in widths)
    return ngrams.select(
        *passthrough_columns,
        (
            F.explode(F.array(first_expr, *other_exprs)) if other_exprs else first_expr
        ).alias(output_column),
    )


def _build_item_shingles(items: DataFrame, rule: Containment) -> DataFrame:
    """Return one row per item and distinct shingle. Rows with ``rank <= sketch_size`` form the item's sketch."""
    distinct_items = items.select(
        row_key("item_id", ["text"]).alias("item"), "text"
    ).distinct()
    tokenized = distinct_items.select("item", _words("text")).filter(
        F.size("words") >= rule.min_words
    )
    items_with_width = tokenized.withColumn(
        "width", F.least(F.size("words"), F.lit(rule.shingle_words))
    )
    shingles = _explode_shingles(
        items_with_width, "phrase", [rule.shingle_words], _concat_words
    )
    distinct_shingles = shingles.filter(
        F.size(F.split("phrase", " ")) == F.col("width")
    ).distinct()
    common_shingles = (
        distinct_shingles.groupBy("phrase")
        .count()
        .filter(F.col("count") > _COMMON_SHINGLE_ITEM_THRESHOLD)
    )
    # Hashing an array is equivalent to passing its elements as separate arguments, as is done for document shingles.
    hashed_shingles = distinct_shingles.join(
        common_shingles, "phrase", "left"
    ).withColumn("hash", F.xxhash64(F.split("phrase", " ")))

    item_window = Window.partitionBy("item")
    ranked_shingles = hashed_shingles.withColumns(
        {
            "n_shingles": F.count("*").over(item_window),
            "rank": F.row_number().over(item_window.orderBy("count", "hash")),
        }
    )
    n_shingles = F.col("n_shingles")
    size_limit = F.pow(F.lit(2), F.ceil(F.log2(n_shingles))).cast("long")
    sketch_size = F.least(
        size_limit - rule.required(size_limit) + _EXTRA_SKETCH_HASHES, n_shingles
    )
    size_columns = {
        "size_limit": size_limit,
        "sketch_size": sketch_size,
        "required": rule.required(n_shingles),
    }
    return ranked_shingles.withColumns(size_columns).drop("count")


def _find_candidate_pairs(
    doc_texts: DataFrame,
    item_sketches: DataFrame,
    size_partitions: Sequence[Row],
    widths: Sequence[int],
) -> DataFrame:
    """Return the (``document``, ``item``) pairs whose sketches overlap enough for containment to be possible."""
    n_words = F.size("words")
    null_cutoff = F.lit(None).cast("long")
    cutoffs = [
        F.when(
            n_words - partition.width + 1 >= partition.fewest, F.lit(partition.cutoff)
        )
        for partition in size_partitions
    ]
    docs_with_cutoff = doc_texts.select("document", _words("text")).withColumn(
        "cutoff", F.array_max(F.array(null_cutoff, *cutoffs))
    )
    doc_sketches = _explode_shingles(
        docs_with_cutoff, "hash", widths, F.xxhash64
    ).filter("hash <= cutoff")

    inverted_index = item_sketches.selectExpr(
        "hash", "item", "rank", "sketch_size - (n_shingles - required) AS must_share"
    )
    hits = doc_sketches.join(
        broadcast_if_small(
            inverted_index, sum(partition.n_hashes for partition in size_partitions)
        ),
        "hash",
    )
    hit_counts = hits.groupBy("document", "item", "must_share").agg(
        F.count_distinct("rank").alias("n_hits")
    )
    return hit_counts.filter("n_hits >= must_share").select("document", "item")
