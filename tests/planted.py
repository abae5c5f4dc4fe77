"""A small synthetic dataset with a known signal, and training settings for it."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tabrisk.models.settings import Resampling, Settings
from tabrisk.operators.cleaning import CleaningRules
from tabrisk.operators.encoding import EncodingRules
from tabrisk.operators.frames import create_small_dataframe
from tabrisk.runtime import checkpoint

SYNTHETIC_SETTINGS = Settings(
    key="id",
    label="y",
    cleaning=CleaningRules(
        fills={"amount": "mean", "kind": "mode"}, clips={"amount": (1, 99)}
    ),
    encoding=EncodingRules(target=["kind"]),
    resampling=Resampling("under", 0.5),
    parameters={
        "forest": {"n_trees": 4, "max_depth": 4},
        "boosted": {"n_trees": 3, "min_leaf_rows": 10},
    },
    n_folds=3,
)


def generate_synthetic_rows(spark: SparkSession, n_rows: int, seed: int) -> DataFrame:
    """Generate rows where ``y`` depends on ``signal``, ``amount`` and ``kind`` but not on ``noise``.

    Every feature has missing values.
    """
    rng = np.random.default_rng(seed)
    signal, noise, log_amount = rng.normal(size=(3, n_rows))
    kind = rng.choice(["a", "b", "c", "NaN"], n_rows, p=[0.5, 0.3, 0.15, 0.05])
    log_odds = -2.5 + 2 * signal + 0.5 * log_amount + (kind == "b")
    labels = rng.binomial(1, 1 / (1 + np.exp(-log_odds)))
    numeric_features = np.where(
        rng.random((3, n_rows)) < 0.05,
        np.nan,
        [signal, noise, 1e6 * np.exp(log_amount)],
    )
    records = zip(
        range(n_rows), labels.tolist(), kind.tolist(), *numeric_features.tolist()
    )
    schema = "id long, y long, kind string, signal double, noise double, amount double"
    return checkpoint(create_small_dataframe(spark, records, schema).coalesce(2))
