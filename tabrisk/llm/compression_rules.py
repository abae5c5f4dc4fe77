"""Text quality filters based on word counts and compression ratios.

The zstandard compression ratio of prose depends mostly on its length. A much lower ratio indicates repetitive text;
a ratio near 1 indicates encoded data or noise. Fixed-size chunks are checked as well as the full text, because a
document that is half of each has a normal ratio overall. Filtering takes a single pass with no shuffle.

Language-independent thresholds catch only extreme cases: symbol spam and lists compress just 10% more than prose.
``fit_quality_rules`` therefore fits the thresholds to examples of good prose, per language and length.
"""

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tabrisk.llm.columns import (
    make_batched_udf,
    text_or_empty,
    utf8_bytes,
    expand_struct,
)
from tabrisk.operators.frames import column

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3
_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    compression_ratio double, lowest_ratio double, highest_ratio double,
    repetitive_share double, incompressible_share double
"""
_EXAMPLE_SCHEMA = "n_words long, n_repeat_words long, bands array<struct<min_bytes long, lowest double, highest double>>"

# Start lengths of the fitted bands: four per doubling, from 128 bytes to beyond the maximum possible text length.
_BAND_STARTS = tuple(round(128 * 2 ** (step / 4)) for step in range(98))
_ANY_LANGUAGE = ""
# Percentile and set aggregations store every distinct ratio, so rounding bounds their memory usage.
_DECIMALS = 3


class CompressionBand(NamedTuple):
    """Allowed range of compression ratios (compressed / original size) for texts of at least ``min_bytes``."""

    min_bytes: int
    lowest: float
    highest: float


# Tuned for level 3. Wide enough for prose in alphabetic scripts and Chinese; Base64 stays above 0.75 at any length.
# Below 128 bytes the frame header dominates the compressed size, so any ratio passes.
PROSE_BANDS = (
    CompressionBand(0, 0.0, 16.0),
    CompressionBand(128, 0.40, 1.10),
    CompressionBand(256, 0.34, 0.95),
    CompressionBand(512, 0.29, 0.85),
    CompressionBand(1024, 0.24, 0.76),
    CompressionBand(2048, 0.21, 0.73),
    CompressionBand(8192, 0.17, 0.70),
    CompressionBand(65536, 0.12, 0.67),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A document fails if more than ``max_bad_share`` of its bytes are in out-of-band chunks.

    ``fitted_bands`` is keyed by the value of ``language_column``; other languages fall back to ``bands``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: Sequence[CompressionBand] = PROSE_BANDS
    chunk_bytes: int = 2048
    max_bad_share: float = 0.3
    level: int = 3
    language_column: str | None = None
    fitted_bands: Mapping[str, Sequence[CompressionBand]] = field(
        default_factory=dict, hash=False
    )

    def __post_init__(self) -> None:
        for bands in (self.bands, *self.fitted_bands.values()):
            lengths = [band.min_bytes for band in bands]
            if (
                lengths[:1] != [0]
                or lengths != sorted(set(lengths))
                or self.chunk_bytes < 1
            ):
                raise ValueError(
                    "Bands must ascend from 0 bytes, and chunks must hold at least one byte"
                )

    def band(self, n_bytes: int, language: str = _ANY_LANGUAGE) -> CompressionBand:
        """Return the band for a text or chunk of the given length and language."""
        bands = self.fitted_bands.get(language, self.bands)
        return bands[bisect_right(bands, n_bytes, key=lambda band: band.min_bytes) - 1]


@dataclass(frozen=True)
class Calibration:
    """Parameters for fitting compression ratio bounds to examples.

    On each side of a band's median, the spread is the distance to the ``tail`` or ``1 - tail`` quantile.
    Each bound lies just past the most extreme example, and at least ``min_spreads`` from the median to allow for
    unseen prose. Examples beyond ``max_spreads`` are treated as mislabelled outliers. Statistics based on fewer than
    ``min_examples`` examples are considered unreliable.
    """

    tail: float = 0.01
    min_spreads: float = 1.5
    max_spreads: float = 2.0
    min_examples: int = 30

    def __post_init__(self) -> None:
        if (
            not 0 <= self.tail < 0.5
            or not 1 <= self.min_spreads <= self.max_spreads
            or self.min_examples < 1
        ):
            raise ValueError(
                "A calibration needs 0 <= tail < 0.5, 1 <= min_spreads <= max_spreads and an example"
            )


def fit_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    calibration: Calibration = Calibration(),
    text_column: str = "text",
    good_keys: DataFrame | None = None,
) -> QualityRules:
    """Return ``rules`` with bands fitted to the compression ratios of good documents, per language and length.

    The examples are all of ``docs`` or, if ``good_keys`` is given, the rows that match it on all its columns.
    Examples that pass the base rules are deduplicated, and each contributes the ratios of its full text, its chunks
    and its prefixes for all shorter bands. Only ratios are shuffled, and one row per language and band is collected.

    A language with too few examples at some length uses the band pooled over all languages, widened towards its own
    ratios. A null or empty language uses the pooled band unchanged. ``rules.bands`` remains the fallback for lengths
    with too few examples overall (chunks of such texts still use fitted bands) and for languages with no examples,
    whose script may compress very differently. An empty DataFrame therefore yields no fitted bands.
    """
    default_rules = replace(rules, fitted_bands={})

    def make_measure_fn() -> Callable[[bytes], tuple]:
        compress = zstandard.ZstdCompressor(level=default_rules.level).compress
        return lambda text: _measure_example(text, compress, default_rules.chunk_bytes)

    # Marked nondeterministic so that Spark does not re-evaluate the UDF for the filters below.
    measure_udf = make_batched_udf(
        docs.sparkSession, make_measure_fn, _EXAMPLE_SCHEMA
    ).asNondeterministic()
    columns = _language_expr(rules).alias("language"), measure_udf(
        utf8_bytes(text_column)
    ).alias("example")
    if good_keys is None:
        metrics = docs.select(*columns)
    else:
        # Compute metrics before the join; otherwise a large key set would cause every text to be shuffled.
        join_key = F.struct(*map(column, good_keys.columns)).alias("key")
        metrics = docs.select(join_key, *columns).join(
            good_keys.dropna().select(join_key), "key", "semi"
        )
    too_short, too_many_repeats = _base_failures(rules)
    examples = (
        metrics.select("language", "example.*")
        .distinct()
        .filter(~too_short & ~too_many_repeats)
    )
    language_groups = F.explode(
        F.array_distinct(F.array("language", F.lit(_ANY_LANGUAGE)))
    )
    ratios = examples.withColumn("language", language_groups).select(
        "language", F.inline("bands")
    )
    min_ratio = F.round("lowest", _DECIMALS)
    max_ratio = F.round("highest", _DECIMALS)
    band_stats = ratios.groupBy("language", "min_bytes").agg(
        F.count("*").alias("n_examples"),
        F.percentile(min_ratio, calibration.tail).alias("low"),
        F.median(F.round((F.col("lowest") + F.col("highest")) / 2, _DECIMALS)).alias(
            "median"
        ),
        F.percentile(max_ratio, 1 - calibration.tail).alias("high"),
        F.array_union(F.collect_set(min_ratio), F.collect_set(max_ratio)).alias(
            "ratios"
        ),
    )
    stats_by_language: dict[str, dict[int, Row]] = defaultdict(dict)
    for row in band_stats.collect():
        stats_by_language[row.language][row.min_bytes] = row
    fitted_bands = {
        language: tuple(
            _fit_language_bands(
                stats, stats_by_language[_ANY_LANGUAGE], default_rules, calibration
            )
        )
        for language, stats in stats_by_language.items()
    }
    return replace(rules, fitted_bands=fitted_bands)


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_column: str = "text"
) -> DataFrame:
    """Add quality metrics, ``base_failed``, ``kept`` and the first rejection ``reason``, if any, to every row.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words
    covered by a repeated trigram. ``base_failed`` flags texts with too few words or too many repeats.

    Null text is treated as empty: all counts are 0, the ratio is null and the row is rejected. Texts are never
    truncated. Rows are evaluated independently, so duplicates get the same result and empty input gives empty output.
    The added columns overwrite existing columns with the same names.
    """

    def make_metrics_fn() -> Callable[[dict], tuple]:
        compress = zstandard.ZstdCompressor(level=rules.level).compress
        return lambda doc: _compute_text_counts(
            doc["text"]
        ) + _compute_compression_metrics(doc["text"], doc["language"], compress, rules)

    udf_input = F.struct(
        utf8_bytes(text_column).alias("text"), _language_expr(rules).alias("language")
    )
    docs_with_metrics = expand_struct(
        docs,
        make_batched_udf(docs.sparkSession, make_metrics_fn, _METRICS_SCHEMA)(
            udf_input
        ),
    )
    too_short, too_many_repeats = _base_failures(rules)
    too_many_bad_chunks = (
        F.col("repetitive_share") + F.col("incompressible_share") > rules.max_bad_share
    )
    reason = (
        F.when(too_short, "too_few_words")
        .when(too_many_repeats, "repeated_words")
        .when(F.col("compression_ratio") < F.col("lowest_ratio"), "repetitive")
        .when(F.col("compression_ratio") > F.col("highest_ratio"), "incompressible")
        .when(
            too_many_bad_chunks
            & (F.col("repetitive_share") >= F.col("incompressible_share")),
            "repetitive_chunks",
        )
        .when(too_many_bad_chunks, "incompressible_chunks")
    )
    return docs_with_metrics.withColumns(
        {
            "base_failed": too_short | too_many_repeats,
            "kept": reason.isNull(),
            "reason": reason,
        }
    )


def _language_expr(rules: QualityRules) -> Column:
    if rules.language_column is None:
        return F.lit(_ANY_LANGUAGE)
    return F.make_valid_utf8(text_or_empty(rules.language_column))


def _base_failures(rules: QualityRules) -> tuple[Column, Column]:
    n_words = F.col("n_words")
    return (
        n_words < rules.min_words,
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words,
    )


def _compute_text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_chars = len(b"".join(words).decode(errors="replace"))
    n_symbols = len(text) - len(text.translate(None, _SYMBOLS))
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(_REPEAT_WINDOW))))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    is_repeated = (
        np.fromiter(map(ngram_counts.__getitem__, ngrams), np.int64, len(ngrams)) > 1
    )
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(_REPEAT_WINDOW))))


def _iter_chunks(text: bytes, chunk_bytes: int) -> Iterator[bytes]:
    return (
        text[offset : offset + chunk_bytes]
        for offset in range(0, len(text), chunk_bytes)
    )


def _measure_example(
    text: bytes, compress: Callable[[bytes], bytes], chunk_bytes: int
) -> tuple[int, int, list[CompressionBand]]:
    """Return the word counts for the base rules, and the text's min and max ratio in each band up to its length."""
    ratios_by_band: dict[int, list[float]] = {}
    for band_start, next_start in pairwise(
        _BAND_STARTS[: bisect_right(_BAND_STARTS, len(text)) + 1]
    ):
        ratios_by_band[band_start] = [
            len(compress(prefix)) / len(prefix)
            for prefix in (text[:band_start], text[: next_start - 1])
        ]
    for chunk in _iter_chunks(text, chunk_bytes):
        if next_band_index := bisect_right(_BAND_STARTS, len(chunk)):
            ratios_by_band[_BAND_STARTS[next_band_index - 1]].append(
                len(compress(chunk)) / len(chunk)
            )
    words = text.split()
    return (
        len(words),
        _count_repeated_words(words),
        [
            CompressionBand(band_start, min(ratios), max(ratios))
            for band_start, ratios in ratios_by_band.items()
        ],
    )


def _fit_ratio_bounds(stats: Row, calibration: Calibration) -> tuple[float, float]:
    def compute_bounds(n_spreads: float) -> list[float]:
        return [
            stats.median + n_spreads * (quantile - stats.median)
            for quantile in (stats.low, stats.high)
        ]

    lower_cutoff, upper_cutoff = compute_bounds(calibration.max_spreads)
    covered_ratios = [
        ratio for ratio in stats.ratios if lower_cutoff <= ratio <= upper_cutoff
    ] + compute_bounds(calibration.min_spreads)
    return min(covered_ratios) - 10**-_DECIMALS, max(covered_ratios) + 10**-_DECIMALS


def _fit_language_bands(
    language_stats: Mapping[int, Row],
    pooled_stats: Mapping[int, Row],
    default_rules: QualityRules,
    calibration: Calibration,
) -> Iterator[CompressionBand]:
    """Yield the bands for one language, fitted from its own statistics and those pooled over all languages."""

    def has_enough_examples(stats_by_band: Mapping[int, Row], band_start: int) -> bool:
        return (
            band_start in stats_by_band
            and stats_by_band[band_start].n_examples >= calibration.min_examples
        )

    def fit_band(stats: Row, scale: float = 1.0) -> CompressionBand:
        lower_bound, upper_bound = _fit_ratio_bounds(stats, calibration)
        return CompressionBand(
            stats.min_bytes,
            lower_bound * min(scale, 1.0),
            upper_bound * max(scale, 1.0),
        )

    yield from (
        band for band in default_rules.bands if band.min_bytes < _BAND_STARTS[0]
    )
    language_scale = 1.0
    for band_start in _BAND_STARTS:
        if not has_enough_examples(pooled_stats, band_start):
            break
        if band_start in language_stats:
            language_scale = (
                language_stats[band_start].median / pooled_stats[band_start].median
            )
        yield (
            fit_band(language_stats[band_start])
            if has_enough_examples(language_stats, band_start)
            else fit_band(pooled_stats[band_start], language_scale)
        )
    yield default_rules.band(band_start)._replace(min_bytes=band_start)
    yield from (band for band in default_rules.bands if band.min_bytes > band_start)


def _compute_compression_metrics(
    text: bytes, language: str, compress: Callable[[bytes], bytes], rules: QualityRules
) -> tuple:
    doc_band = rules.band(len(text), language)
    if not text:
        return None, doc_band.lowest, doc_band.highest, 0.0, 0.0
    repetitive_bytes = incompressible_bytes = 0
    for chunk in _iter_chunks(text, rules.chunk_bytes):
        ratio = len(compress(chunk)) / len(chunk)
        chunk_band = rules.band(len(chunk), language)
        repetitive_bytes += len(chunk) * (ratio < chunk_band.lowest)
        incompressible_bytes += len(chunk) * (ratio > chunk_band.highest)
    return (
        len(compress(text)) / len(text),
        doc_band.lowest,
        doc_band.highest,
        repetitive_bytes / len(text),
        incompressible_bytes / len(text),
    )
