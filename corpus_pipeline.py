"""Corpus pipeline: quality filtering, line and near-duplicate deduplication, decontamination and tokenization.

Each stage takes a Spark session, the output of the previous stage, and the directory containing the Parquet tables
``documents``, ``labels`` and ``benchmark``. Every stage except the last preserves its input columns.
Null text is treated as empty, duplicate rows are dropped in the near-duplicate stage, and empty input produces empty
output. See the operators' docstrings for details.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.llm.bpe import read_ranks, encode_and_decode
from tabrisk.llm.columns import text_or_empty
from tabrisk.llm.decontamination import drop_contaminated
from tabrisk.llm.line_chunks import remove_repeated_chunks
from tabrisk.llm.ordinal_quality import fit_ordinal_model
from tabrisk.llm.queries import CLEAN, labels_to_ratings, read
from tabrisk.llm.simhash import drop_near_duplicates
from tabrisk.operators.frames import column
from tabrisk.runtime import materialize


def _packed(docs: DataFrame) -> DataFrame:
    """Select the id and text, and pack the other columns into a struct so operator outputs cannot overwrite them."""
    metadata_df = docs.drop("doc_id", "text")
    return docs.select(
        "doc_id",
        "text",
        F.struct("doc_id", *map(column, metadata_df.columns)).alias("others"),
    )


def _unpack_columns(packed_df: DataFrame, original_df: DataFrame) -> DataFrame:
    return packed_df.select("text", "others.*").select(
        *map(column, original_df.columns)
    )


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely clean than junk or toxic. Keep all documents if none is labelled."""
    model = fit_ordinal_model(docs, labels_to_ratings(read(spark, sf_dir, "labels")))
    return _unpack_columns(model.score(_packed(docs), CLEAN).filter("kept"), docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks and recompute ``n_chars``. Drop documents whose text is removed entirely."""
    deduplicated_df = remove_repeated_chunks(_packed(docs)).filter(
        "n_removed_chunks = 0 OR text != ''"
    )
    updated_metadata = F.col("others").withField(
        "n_chars", F.length("text").cast("long")
    )
    return _unpack_columns(deduplicated_df.withColumn("others", updated_metadata), docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of the 5-word shingles of any benchmark item."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with ``token_ids`` and ``n_tokens``; ``round_trips`` flags whether decoding restores it."""
    decoded_df = encode_and_decode(docs, read_ranks())
    checks = {
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trips": F.col("decoded") == text_or_empty("text"),
    }
    return decoded_df.withColumns(checks).drop("text", "decoded")


STAGES = [
    ("quality_classifier", keep_clean),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
