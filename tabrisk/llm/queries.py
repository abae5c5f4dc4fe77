"""Queries that run each corpus operator with default settings on a full table from a directory of Parquet tables."""

from collections.abc import Callable
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.llm.bpe import Ranks, make_block_decoder, encode_texts, read_ranks
from tabrisk.llm.columns import make_batched_udf, utf8_bytes
from tabrisk.llm.compression_rules import (
    QualityRules,
    apply_quality_rules,
    fit_quality_rules,
)
from tabrisk.llm.decontamination import find_contamination
from tabrisk.llm.html_examples import generate_example_pages
from tabrisk.llm.html_extraction import (
    extract_main_text,
    fit_block_classifier,
    label_blocks,
)
from tabrisk.llm.licenses import scan_licenses
from tabrisk.llm.line_chunks import remove_repeated_chunks
from tabrisk.llm.ordinal_quality import fit_ordinal_model
from tabrisk.llm.sharding import assign_shards
from tabrisk.llm.simhash import near_duplicate_groups
from tabrisk.runtime import materialize

# Grades derived from the ``quality`` and ``toxic`` flags in ``labels``, from worst to best.
JUNK, TOXIC, CLEAN = 0, 1, 2

SHARD_DIMENSIONS = ("source", "lang", "size")


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def labels_to_ratings(labels: DataFrame) -> DataFrame:
    """Grade low-quality documents as junk and good ones as toxic or clean. A null flag may give a null grade."""
    toxicity_grade = F.when(F.col("toxic") == 1, TOXIC).when(F.col("toxic") == 0, CLEAN)
    return labels.select(
        "doc_id",
        F.when(F.col("quality") == 0, JUNK)
        .when(F.col("quality") == 1, toxicity_grade)
        .alias("grade"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents").select("doc_id", "text")


def texts_without_repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate multi-line chunks, keeping first occurrences, and return each document's text and removal counts."""
    return remove_repeated_chunks(_read_texts(spark, data_dir))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a decision tree trained on the built-in example pages."""
    classifier = fit_block_classifier(label_blocks(generate_example_pages(spark)))
    return extract_main_text(read(spark, data_dir, "pages"), classifier).select(
        "page_id", "url", "text", "n_chars"
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit rules to documents labelled good and return each document's word counts, compression ratios and result."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    good_ids = read(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    rules = fit_quality_rules(
        docs, QualityRules(language_column="lang"), good_keys=good_ids
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    detail_columns = [
        "reason",
        "compression_ratio",
        "repetitive_share",
        "incompressible_share",
    ]
    return apply_quality_rules(docs, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", *detail_columns
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade and probability of being clean with a model trained on ``labels``."""
    docs = _read_texts(spark, data_dir)
    return (
        fit_ordinal_model(docs, labels_to_ratings(read(spark, data_dir, "labels")))
        .score(docs, CLEAN)
        .drop("text")
    )


def _make_token_digester(ranks: Ranks) -> Callable[[np.ndarray], tuple[int, str, str]]:
    decode = make_block_decoder(ranks)
    return lambda ids: (
        len(ids),
        sha256(ids.astype("<u4")).hexdigest(),
        sha256(decode(ids).encode()).hexdigest(),
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    ranks = read_ranks(ranks_file)
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    # This UDF is the only consumer of the token ids, so it runs in the encoder's worker and they never reach the JVM.
    digests = make_batched_udf(spark, lambda: _make_token_digester(ranks), schema)(
        "token_ids"
    ).alias("digests")
    return (
        encode_texts(_read_texts(spark, data_dir), ranks)
        .select("doc_id", digests)
        .select("doc_id", "digests.*")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def hilbert_shards(spark: SparkSession, data_dir: str, n_shards: int = 16) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and clustering by source, language and size."""
    size = F.octet_length(utf8_bytes("text")).cast("long") + 1
    checksum = F.crc32(utf8_bytes("text"))
    docs = read(spark, data_dir, "documents").withColumns(
        {"size": size, "text_crc32": checksum}
    )
    metadata = materialize(docs.select("doc_id", "text_crc32", *SHARD_DIMENSIONS))
    assignments = assign_shards(metadata, SHARD_DIMENSIONS, n_shards)
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (document, benchmark item) pair where the document contains the item."""
    return find_contamination(
        _read_texts(spark, data_dir), read(spark, data_dir, "benchmark")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document."""
    return scan_licenses(_read_texts(spark, data_dir)).drop("text")
