"""Encoders that are fitted on training data and convert columns to numeric features.

Each encoder's ``transform`` adds columns named ``<prefix>__<column>``. Per-category statistics stay in a DataFrame
unless they are very small, so a vocabulary may be as large as the data. Only ``OneHotEncoder``, which creates a
column per category, always collects its vocabulary to the driver; ``SparseOneHotEncoder`` does not.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, zip_longest
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.functions import sql
from tabrisk.functions.names import deduplicate_names, safe_name, safe_name_column
from tabrisk.operators.batches import (
    BATCH_COLUMN,
    batch_columns,
    batch_number_sql,
    batch_value_sql,
    stack_numeric_columns,
    unstack,
)
from tabrisk.operators.categories import (
    CategoryValues,
    group_by_category,
    category_as_string,
)
from tabrisk.operators.frames import (
    column,
    nan_to_null,
    get_numeric_columns,
    require_columns,
    string_at_index,
    union_all,
    with_expressions,
)
from tabrisk.operators.lookup import ENTRY_BYTES, LookupTable, with_lookup_columns
from tabrisk.operators.ordering import (
    materialize_ranges,
    with_row_number,
    with_running_totals,
)
from tabrisk.operators.quantiles import as_fraction, batch_quantiles, estimate_quantiles
from tabrisk.operators.sampling import ClassSizes, Folds
from tabrisk.runtime import checkpoint, run_concurrently, map_concurrently


@dataclass(frozen=True)
class StandardScaler:
    """Subtracts the training mean and divides by the population standard deviation, or by 1 if that is 0."""

    means: Mapping[str, Sequence[float | None]]
    deviations: Mapping[str, Sequence[float | None]]

    @classmethod
    def fit(
        cls, df: DataFrame, names: Sequence[str], n_batches: int = 1
    ) -> "StandardScaler":
        """Compute all means and standard deviations in a single pass."""
        has_variance = "min(value) < max(value)"
        agg_exprs = [
            f"IF({has_variance}, avg(value), min(value)) AS mean",
            f"IF({has_variance}, stddev_pop(value), 1) AS deviation",
        ]
        stats = (
            stack_numeric_columns(df, names, n_batches)
            .groupBy("series")
            .agg(*map(F.expr, agg_exprs))
            .collect()
        )
        return cls(
            means=unstack({row.series: row.mean for row in stats}, names, n_batches),
            deviations=unstack(
                {row.series: row.deviation for row in stats}, names, n_batches
            ),
        )

    @property
    def outputs(self) -> list[str]:
        """Names of the columns added by ``transform``."""
        return [f"nums__{name}" for name in self.means]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the scaled columns, preserving nulls."""
        scaled_exprs = (
            f"try_divide({sql.as_double(name)} - {batch_value_sql(means)}, {batch_value_sql(self.deviations[name])})"
            for name, means in self.means.items()
        )
        return with_expressions(df, dict(zip(self.outputs, scaled_exprs)))


@dataclass(frozen=True)
class OneHotEncoder:
    """Creates one 0/1 column per training category, sorted with nulls last. Unseen values encode as all zeros.

    All batches share the same output columns, so a category's column is all zeros in batches where it is absent.
    """

    vocabularies: Mapping[str, Sequence[Any]]

    @classmethod
    def fit(cls, df: DataFrame, names: Sequence[str]) -> "OneHotEncoder":
        """Collect each column's full vocabulary, which determines the output schema."""

        def collect_vocabulary(name: str) -> list[Any]:
            distinct_df = nan_to_null(df.select(column(name).alias("value"))).distinct()
            return sorted(
                (row.value for row in distinct_df.collect()),
                key=lambda value: (value is None, value),
            )

        return cls(map_concurrently(df.sparkSession, names, collect_vocabulary))

    @property
    def entries(self) -> list[tuple[str, Any]]:
        """The source column and category for each output column."""
        return [
            (name, value)
            for name, values in self.vocabularies.items()
            for value in values
        ]

    @property
    def labels(self) -> list[str]:
        """Sanitized names for the entries. May contain duplicates."""
        return [
            safe_name(f"oneh__{name}_{'nan' if value is None else value}")
            for name, value in self.entries
        ]

    @property
    def outputs(self) -> list[str]:
        """Names of the columns added by ``transform``."""
        return deduplicate_names(self.labels)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the indicator columns."""
        indicator_exprs = (
            f"int({sql.quoted(name)} <=> {sql.literal(value)})"
            for name, value in self.entries
        )
        return with_expressions(
            nan_to_null(df, self.vocabularies), dict(zip(self.outputs, indicator_exprs))
        )


@dataclass(frozen=True)
class SparseOneHotEncoder:
    """One-hot encodes columns of any cardinality, storing only the active index. Unseen values encode as -1.

    ``vocabulary`` is a DataFrame that indexes each column's training categories, sorted with nulls last. A logistic
    model consumes the indices directly and fits one coefficient per index. All batches share the vocabulary.
    """

    vocabulary: DataFrame
    places: CategoryValues
    sizes: Sequence[int]

    @classmethod
    def fit(
        cls, df: DataFrame, names: Sequence[str], key: str
    ) -> "SparseOneHotEncoder":
        """Assign an index to each distinct value of each column."""

        def index_categories(col_idx: int) -> tuple[DataFrame, int]:
            distinct_df = nan_to_null(
                df.select(column(names[col_idx]).alias("category"))
            ).distinct()
            indexed_df, vocab_size = with_row_number(
                distinct_df, [F.asc_nulls_last("category")], "value"
            )
            lookup_key = category_as_string(indexed_df, "category").alias("entry")
            return (
                indexed_df.select(
                    F.lit(col_idx).alias("column_no"), lookup_key, "value"
                ),
                vocab_size,
            )

        vocab_dfs, vocab_sizes = zip(
            *map_concurrently(
                df.sparkSession, range(len(names)), index_categories
            ).values()
        )
        vocab_df = checkpoint(union_all(vocab_dfs))
        return cls(vocab_df, CategoryValues.of(vocab_df, names, key), list(vocab_sizes))

    @property
    def outputs(self) -> list[str]:
        """Names of the columns added by ``transform``."""
        return [f"oneh__{name}" for name in self.places.tables]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the category index columns."""
        return self.places.attach(df, self.outputs, "coalesce({value}, -1)")

    def indicators(self, df: DataFrame) -> DataFrame:
        """Return a 0/1 ``indicator`` per row and category, with the category's index, value and ``feature`` name."""
        key = self.places.key
        active_indices = F.posexplode(F.array(*map(column, self.outputs))).alias(
            "column_no", "own"
        )
        vocab_size = F.lit(list(self.sizes))[F.col("column_no")]
        indices_df = (
            self.transform(df)
            .select(column(key), active_indices)
            .filter(vocab_size > 0)
        )
        exploded_df = indices_df.withColumn(
            "category_no", F.explode(F.sequence(F.lit(0), vocab_size - 1))
        )
        lookup_df = self.vocabulary.selectExpr(
            "struct(column_no, int(value) AS category_no) AS entry", "entry AS value"
        )
        (n_bytes,) = lookup_df.selectExpr(
            f"sum(coalesce(octet_length(value), 0) + {ENTRY_BYTES})"
        ).collect()[0]
        lookups = {
            "category": (
                F.struct("column_no", "category_no"),
                LookupTable(lookup_df, n_bytes or 0),
            )
        }
        source_col = string_at_index(list(self.places.tables), "column_no")
        return with_lookup_columns(exploded_df, key, lookups).select(
            column(key),
            source_col.alias("source_column"),
            "category_no",
            "category",
            safe_name_column(
                F.concat_ws(
                    "_",
                    F.lit("oneh_"),
                    source_col,
                    F.coalesce("category", F.lit("nan")),
                )
            ).alias("feature"),
            F.expr("int(category_no = own) AS indicator"),
        )


@dataclass(frozen=True)
class FrequencyEncoder:
    """Encodes each category, including null, as its relative training frequency. Unseen values encode as 0."""

    counts: CategoryValues
    n_rows: Sequence[int]

    @classmethod
    def fit(
        cls, df: DataFrame, names: Sequence[str], key: str, n_batches: int = 1
    ) -> "FrequencyEncoder":
        """Count the categories of all columns in one aggregation."""
        counts_df = group_by_category(df, names, n_batches).agg(
            F.count("*").alias("value")
        )
        totals_df = df.selectExpr(
            *(
                f"count_if({batch_number_sql(n_batches)} = {batch})"
                for batch in range(n_batches)
            )
        )
        counts, (n_rows,) = run_concurrently(
            df.sparkSession,
            lambda: CategoryValues.of(counts_df, names, key, n_batches),
            totals_df.collect,
        )
        return cls(counts, list(n_rows))

    @property
    def outputs(self) -> list[str]:
        """Names of the columns added by ``transform``."""
        return [f"freq__{name}" for name in self.counts.tables]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the frequency-encoded columns."""
        return self.counts.attach(
            df,
            self.outputs,
            f"coalesce(try_divide({{value}}, {batch_value_sql(self.n_rows)}), 0)",
        )


@dataclass(frozen=True)
class TargetEncoder:
    """Encodes each category, including null, as its positive rate smoothed toward the overall rate.

    For a category with n rows and rate m in a batch with rate p, the category rate has weight
    n*p*(1-p) / (n*p*(1-p) + m*(1-m)). Unseen values encode as p. Each batch stores a list of rates: the rate over
    all its rows, followed by one out-of-fold rate per fold if fitted with folds.
    """

    rates: CategoryValues
    overall: Sequence[Sequence[float | None]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        names: Sequence[str],
        key: str,
        label: str,
        folds: Folds | None = None,
    ) -> "TargetEncoder":
        """Compute the rates for all columns in one aggregation, per batch and fold if ``folds`` is given."""
        if folds is None:
            overall_rates = [[ClassSizes.of(df, label).positive_rate]]
        else:
            overall_rates = [
                _out_of_fold_rates(fold_sizes) for fold_sizes in folds.sizes
            ]
        label_col = column(label).cast("double")
        rate_idx = (folds.number if folds else F.lit(0)) + 1
        rates_sql = sql.array(
            _smoothed_rate_sql(f"IF(slot = {i}, NULL, outcome)", batch_value_sql(rates))
            for i, rates in enumerate(zip(*overall_rates))
        )
        rates_df = group_by_category(
            df, names, len(overall_rates), outcome=label_col, slot=rate_idx
        ).agg(F.expr(f"{rates_sql} AS value"))
        return cls(
            CategoryValues.of(rates_df, names, key, len(overall_rates)), overall_rates
        )

    @property
    def outputs(self) -> list[str]:
        """Names of the columns added by ``transform``."""
        return [f"targ__{name}" for name in self.rates.tables]

    def transform(self, df: DataFrame, folds: Folds | None = None) -> DataFrame:
        """Add the encoded columns. Pass the ``folds`` from ``fit`` to encode out-of-fold and avoid target leakage."""
        rates_sql = f"coalesce({{value}}, {sql.array(f'double({batch_value_sql(rates)})' for rates in zip(*self.overall))})"
        if folds is None:
            return self.rates.attach(df, self.outputs, f"{rates_sql}[0]")
        indexed_df = df.withColumn("_slot", folds.number + 1)
        return self.rates.attach(indexed_df, self.outputs, f"{rates_sql}[_slot]").drop(
            "_slot"
        )


def _out_of_fold_rates(fold_sizes: Sequence[ClassSizes]) -> list[float | None]:
    subsets = [
        fold_sizes,
        *(
            [*fold_sizes[:held_out], *fold_sizes[held_out + 1 :]]
            for held_out in range(len(fold_sizes))
        ),
    ]
    return [ClassSizes.together(subset).positive_rate for subset in subsets]


def _smoothed_rate_sql(label_sql: str, overall_rate: str) -> str:
    category_rate = f"avg({label_sql})"
    scaled_variance = f"count({label_sql}) * {overall_rate} * (1 - {overall_rate})"
    weight = f"try_divide({scaled_variance}, {scaled_variance} + {category_rate} * (1 - {category_rate}))"
    return f"coalesce({weight} * {category_rate} + (1 - {weight}) * {overall_rate}, {overall_rate})"


@dataclass(frozen=True)
class OrdinalEncoder:
    """Encodes each category as its index in the sorted training vocabulary.

    Unseen values encode as -1. Nulls are preserved if the training data had nulls, and encode as -1 otherwise.
    """

    places: CategoryValues

    @classmethod
    def fit(
        cls, df: DataFrame, names: Sequence[str], key: str, n_batches: int = 1
    ) -> "OrdinalEncoder":
        """Index each column's distinct values, sorting numbers by value and strings by code point."""
        sort_cols = [BATCH_COLUMN, F.asc_nulls_last("category")]
        batch_indicators = {
            f"n{batch}": F.expr(f"int({BATCH_COLUMN} = {batch})")
            for batch in range(n_batches)
        }
        # Wrap the index in an array to distinguish a null seen in training (null index) from an unseen value.
        index_col = F.expr(
            f"array(IF(category IS NULL, NULL, {sql.array(batch_indicators)}[{BATCH_COLUMN}] - 1)) AS value"
        )

        def index_categories(col_idx: int) -> DataFrame:
            values_df = df.selectExpr(
                batch_number_sql(n_batches), sql.quoted(names[col_idx])
            ).toDF(BATCH_COLUMN, "category")
            indexed_df, _ = with_running_totals(
                materialize_ranges(nan_to_null(values_df).distinct(), sort_cols),
                sort_cols,
                batch_indicators,
            )
            lookup_key = category_as_string(indexed_df, "category").alias("entry")
            return indexed_df.select(
                F.lit(col_idx).alias("column_no"), lookup_key, BATCH_COLUMN, index_col
            )

        vocab_df = union_all(
            map_concurrently(
                df.sparkSession, range(len(names)), index_categories
            ).values()
        )
        return cls(CategoryValues.of(vocab_df, names, key, n_batches))

    @property
    def outputs(self) -> list[str]:
        """Names of the columns added by ``transform``."""
        return [f"ordi__{name}" for name in self.places.tables]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ordinal-encoded columns."""
        return self.places.attach(df, self.outputs, "coalesce({value}, array(-1L))[0]")


@dataclass(frozen=True)
class QuantileBinner:
    """Assigns values to bins of equal training frequency. The bin index is the number of edges at or below the value.

    ``edges`` holds one list per column and batch. The bin is null for null values and for columns that had no
    non-null training values, whose edges are ``None``.
    """

    edges: Mapping[str, Sequence[Sequence[float] | None]]

    @classmethod
    def fit(
        cls, df: DataFrame, names: Sequence[str], n_bins: int = 5, n_batches: int = 1
    ) -> "QuantileBinner":
        """Compute exact bin edges. Duplicates and edges equal to the min or max are dropped, leaving fewer bins."""
        probabilities = [as_fraction(i) / n_bins for i in range(n_bins + 1)]
        quantiles = batch_quantiles(df, dict.fromkeys(names, probabilities), n_batches)
        return cls(
            {
                name: [
                    None if None in edges else sorted(set(edges))[1:-1]
                    for edges in quantiles[name]
                ]
                for name in names
            }
        )

    @classmethod
    def estimate(
        cls,
        df: DataFrame,
        names: Sequence[str],
        n_bins: int = 5,
        rank_error: float = 0.005,
    ) -> "QuantileBinner":
        """Approximate the bin edges for one batch in a single pass, each within ``rank_error`` of its exact rank."""
        probabilities = [i / n_bins for i in range(1, n_bins)]
        quantiles = {
            row.feature: row.estimates
            for row in estimate_quantiles(
                df, names, probabilities, rank_error
            ).collect()
        }
        return cls(
            {
                name: [
                    None if quantiles[name] is None else sorted(set(quantiles[name]))
                ]
                for name in names
            }
        )

    @property
    def outputs(self) -> list[str]:
        """Names of the columns added by ``transform``."""
        return [f"bins__{name}" for name in self.edges]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the bin index columns."""
        bin_exprs = (
            _bin_number_sql(sql.as_double(name), edges)
            for name, edges in self.edges.items()
        )
        return with_expressions(df, dict(zip(self.outputs, bin_exprs)))


def _bin_number_sql(value_sql: str, edges: Sequence[Sequence[float] | None]) -> str:
    first_bin = batch_value_sql(
        [None if batch_edges is None else 0 for batch_edges in edges]
    )
    edges_by_index = zip_longest(*(batch_edges or [] for batch_edges in edges))
    edge_indicators = (
        f"IF({value_sql} >= {batch_value_sql(edge)}, 1, 0)" for edge in edges_by_index
    )
    return " + ".join(
        [f"int(IF({value_sql} IS NULL, NULL, {first_bin}))", *edge_indicators]
    )


Encoder = (
    StandardScaler
    | OneHotEncoder
    | SparseOneHotEncoder
    | FrequencyEncoder
    | TargetEncoder
    | OrdinalEncoder
    | QuantileBinner
)


@dataclass(frozen=True)
class EncodingRules:
    """Input columns for each encoder. All other columns pass through as ``remainder__<column>``."""

    scale: Sequence[str] = ()
    one_hot: Sequence[str] = ()
    sparse_one_hot: Sequence[str] = ()
    frequency: Sequence[str] = ()
    target: Sequence[str] = ()
    ordinal: Sequence[str] = ()
    bins: Sequence[str] = ()

    @property
    def routed(self) -> list[str]:
        """All columns assigned to an encoder."""
        return [name for names in vars(self).values() for name in names]


@dataclass(frozen=True)
class TableEncoder:
    """Combines fitted encoders to convert a cleaned DataFrame to a feature matrix of named double columns."""

    encoders: Sequence[Encoder]
    passed: Sequence[str]
    carried: Sequence[str]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        rules: EncodingRules,
        key: str,
        label: str,
        folds: Folds | None = None,
    ) -> "TableEncoder":
        """Fit every encoder that has input columns on each batch in ``folds``. The key and label are never features."""
        require_columns(df, rules.routed, "An encoding rule")
        n_batches = folds.n_batches if folds else 1
        passthrough_cols = [key, label, *batch_columns(n_batches)]
        remainder_cols = [
            name
            for name in df.columns
            if name not in (*passthrough_cols, *rules.routed)
        ]
        if non_numeric_cols := sorted(
            set(remainder_cols) - set(get_numeric_columns(df, remainder_cols))
        ):
            raise ValueError(
                f"The column(s) {', '.join(non_numeric_cols)} are not numeric and need an encoding rule"
            )
        encoder_specs = [
            (rules.scale, lambda: StandardScaler.fit(df, rules.scale, n_batches)),
            (rules.one_hot, lambda: OneHotEncoder.fit(df, rules.one_hot)),
            (
                rules.sparse_one_hot,
                lambda: SparseOneHotEncoder.fit(df, rules.sparse_one_hot, key),
            ),
            (
                rules.frequency,
                lambda: FrequencyEncoder.fit(df, rules.frequency, key, n_batches),
            ),
            (
                rules.target,
                lambda: TargetEncoder.fit(df, rules.target, key, label, folds),
            ),
            (
                rules.ordinal,
                lambda: OrdinalEncoder.fit(df, rules.ordinal, key, n_batches),
            ),
            (
                rules.bins,
                lambda: QuantileBinner.fit(df, rules.bins, n_batches=n_batches),
            ),
        ]
        return cls(
            run_concurrently(
                df.sparkSession, *(fit_fn for names, fit_fn in encoder_specs if names)
            ),
            remainder_cols,
            passthrough_cols,
        )

    @property
    def feature_labels(self) -> list[str]:
        """Sanitized feature names in matrix order. One-hot feature names may contain duplicates."""
        names_by_encoder = (
            e.labels if isinstance(e, OneHotEncoder) else e.outputs
            for e in self.encoders
        )
        names = [
            *(name for names in names_by_encoder for name in names),
            *(f"remainder__{name}" for name in self.passed),
        ]
        return [safe_name(name) for name in names]

    @property
    def features(self) -> list[str]:
        """Feature column names: ``feature_labels`` with duplicates numbered to make them unique."""
        return deduplicate_names(self.feature_labels)

    @property
    def origins(self) -> list[str]:
        """The source column for each feature."""
        return [
            *(
                name
                for encoder in self.encoders
                for name in _get_source_columns(encoder)
            ),
            *self.passed,
        ]

    @property
    def sparse_sizes(self) -> dict[str, int]:
        """The vocabulary size of each sparse one-hot feature, keyed by feature column."""
        sizes = (
            e.sizes if isinstance(e, SparseOneHotEncoder) else [None] * len(e.outputs)
            for e in self.encoders
        )
        return {
            feature: size
            for feature, size in zip(self.features, chain(*sizes))
            if size is not None
        }

    def features_of(self, names: Sequence[str]) -> list[str]:
        """Return the feature columns derived from the given input columns."""
        return [
            feature
            for feature, source in zip(self.features, self.origins)
            if source in names
        ]

    def transform(self, df: DataFrame, folds: Folds | None = None) -> DataFrame:
        """Return the key, the label if present, and the features. Pass the ``folds`` from ``fit`` to cross-fit."""
        passthrough_cols = [
            sql.quoted(name) for name in self.carried if name in df.columns
        ]
        for encoder in self.encoders:
            df = (
                encoder.transform(df, folds)
                if isinstance(encoder, TargetEncoder)
                else encoder.transform(df)
            )
        source_cols = [
            *(name for encoder in self.encoders for name in encoder.outputs),
            *self.passed,
        ]
        alias_pairs = zip(map(sql.quoted, source_cols), map(sql.quoted, self.features))
        return df.selectExpr(
            *passthrough_cols,
            *(f"double({source}) AS {feature}" for source, feature in alias_pairs),
        )


def _get_source_columns(encoder: Encoder) -> list[str]:
    if isinstance(encoder, OneHotEncoder):
        return [name for name, _ in encoder.entries]
    return [output.partition("__")[2] for output in encoder.outputs]
