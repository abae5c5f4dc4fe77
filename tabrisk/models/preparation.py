"""Preprocess an enriched table into a feature matrix for training or scoring.

Training and scoring intentionally differ. Training rows are encoded out of fold (cross-fitted) to prevent target
leakage, and are then resampled. Rows to score are encoded using all training rows and are never resampled.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.scalars import lookup
from tabrisk.models.settings import Resampling, Settings
from tabrisk.models.training_set import FEATURES_COLUMN, TrainingSet, assemble_features
from tabrisk.operators.batches import batch_columns, batch_number_sql
from tabrisk.operators.cleaning import Cleaner, clean, select_retained_rows
from tabrisk.operators.encoding import TableEncoder
from tabrisk.operators.frames import column, require_columns
from tabrisk.operators.neighbors import to_points
from tabrisk.operators.oversampling import apply_smote_enn
from tabrisk.operators.sampling import (
    ClassSizes,
    Folds,
    build_undersample_mask,
    assign_folds,
)
from tabrisk.runtime import run_concurrently, map_concurrently, materialize


def recode_label(df: DataFrame, settings: Settings) -> DataFrame:
    """Map raw labels to 0 and 1 if label codes are configured. Raise ``ValueError`` for unmapped labels."""
    if not settings.label_codes:
        return df
    label = settings.label
    require_columns(df, [label], "The label mapping")
    recoded = lookup(column(label), settings.label_codes, df.schema[label].dataType)
    n_unmapped, example = (
        df.filter(recoded.isNull()).agg(F.count("*"), F.min(column(label))).collect()[0]
    )
    if n_unmapped:
        raise ValueError(
            f"{n_unmapped} row(s) have a {label} that the label codes do not list, such as {example!r}"
        )
    return df.withColumn(label, recoded)


def clean_batch(df: DataFrame, settings: Settings, n_batches: int = 1) -> DataFrame:
    """Clean a batch using its own statistics. No model is needed, so this can run concurrently with training."""
    return clean(
        df, settings.cleaning, settings.key, settings.label, settings.seed, n_batches
    )


@dataclass(frozen=True)
class Preparation:
    """The cleaning statistics and encodings fitted on a training table."""

    cleaner: Cleaner
    encoder: TableEncoder
    key: str
    label: str
    seed: int

    @classmethod
    def fit_transform(
        cls, train: DataFrame, settings: Settings
    ) -> tuple["Preparation", DataFrame]:
        """Fit on all of ``train`` and also return its feature matrix. To train a model, use ``PreparedTable``."""
        key = settings.key
        label = settings.label
        seed = settings.seed
        cleaner = Cleaner.fit(train, settings.cleaning, key, label, seed)
        cleaned_df = cleaner.transform(train)
        encoder = TableEncoder.fit(cleaned_df, settings.encoding, key, label)
        return cls(cleaner, encoder, key, label, seed), encoder.transform(cleaned_df)

    def matrix(self, df: DataFrame, *, frozen: bool = False) -> DataFrame:
        """Clean and encode a batch. Cleaning uses the batch's statistics, or the training statistics if ``frozen``."""
        cleaner = (
            self.cleaner
            if frozen
            else Cleaner.fit(df, self.cleaner.rules, self.key, self.label, self.seed)
        )
        return self.encoder.transform(cleaner.transform(df))


@dataclass(frozen=True)
class PreparedTable:
    """A cleaned training table with its fitted preprocessing and the folds used for out-of-fold encoding.

    ``labels`` holds the key, label and batch of the cleaned rows, for passes that need only those columns.
    """

    settings: Settings
    preparation: Preparation
    cleaned: DataFrame
    labels: DataFrame
    folds: Folds

    @classmethod
    def fit(
        cls, train: DataFrame, settings: Settings, n_batches: int = 1
    ) -> "PreparedTable":
        """Fit the cleaner and encoder on each batch of ``train``, which should be cheap to scan."""
        key = settings.key
        label = settings.label
        seed = settings.seed
        labels_df = select_retained_rows(
            train, settings.cleaning, [key, label, *batch_columns(n_batches)]
        )
        cleaner, folds = run_concurrently(
            train.sparkSession,
            lambda: Cleaner.fit(train, settings.cleaning, key, label, seed, n_batches),
            lambda: assign_folds(
                labels_df,
                key,
                label,
                settings.n_folds,
                seed,
                n_batches,
                purpose="cross-fitting",
            ),
        )
        cleaned_df = cleaner.transform(train)
        encoder = TableEncoder.fit(cleaned_df, settings.encoding, key, label, folds)
        return cls(
            settings,
            Preparation(cleaner, encoder, key, label, seed),
            cleaned_df,
            labels_df,
            folds,
        )

    def cross_fitted_matrix(self) -> DataFrame:
        """Return all training rows with out-of-fold encodings."""
        return self.preparation.encoder.transform(self.cleaned, self.folds)

    def training_set(self) -> TrainingSet:
        """Return the cross-fitted training set for a single batch, resampled as configured."""
        (training,) = self.training_sets(self.settings.resampling)
        return training

    def training_sets(self, resampling: Resampling) -> list[TrainingSet]:
        """Return the resampled, cross-fitted training set for each batch."""
        if resampling.method == "over":
            return self._oversampled(resampling.ratio)
        key = self.settings.key
        label = self.settings.label
        seed = self.settings.seed
        df = self.cleaned
        sizes = [ClassSizes.together(fold_sizes) for fold_sizes in self.folds.sizes]
        if resampling.method == "under":
            mask, sizes = build_undersample_mask(
                self.labels, key, label, resampling.ratio, seed, self.folds.n_batches
            )
            df = df.filter(mask)
        encoder = self.preparation.encoder
        encoded_df = encoder.transform(df, self.folds)
        assembled_df = encoded_df.select(
            *map(column, encoder.carried), assemble_features(encoder.features)
        )
        return TrainingSet.of_batches(
            assembled_df, encoder.features, key, label, sizes, encoder.sparse_sizes
        )

    def _oversampled(self, ratio: float) -> list[TrainingSet]:
        if sparse_sizes := self.preparation.encoder.sparse_sizes:
            raise ValueError(
                f"Oversampling needs another encoding than sparse_one_hot for {', '.join(sparse_sizes)}"
            )
        key = self.settings.key
        label = self.settings.label
        n_batches = self.folds.n_batches
        encoded_df = self.cross_fitted_matrix()
        features = self.preparation.encoder.features
        batch_cols = batch_columns(n_batches)
        points_df = materialize(
            to_points(encoded_df, key, label, features, *batch_cols),
            partition_by=batch_cols,
        )

        def resample(batch_id: int) -> TrainingSet:
            batch_df = points_df.filter(
                f"{batch_number_sql(n_batches)} = {batch_id}"
            ).select("id", "label", "point")
            resampled_df = apply_smote_enn(batch_df, ratio, self.settings.seed).filter(
                "kept"
            )
            train_df = materialize(
                resampled_df.selectExpr(
                    "id", "double(label) AS label", f"point AS {FEATURES_COLUMN}"
                )
            )
            return TrainingSet.of_stored(
                train_df, features, key, [ClassSizes.of(train_df, "label")]
            )[0]

        return list(
            map_concurrently(
                encoded_df.sparkSession, range(n_batches), resample
            ).values()
        )
