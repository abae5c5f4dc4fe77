"""Shared test helpers."""

import os
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from typing import Any

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabrisk.sources.schemas import SCHEMAS

# Keeps tiny inputs in several partitions, as large ones would be.
NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


class Stopped(Exception):
    """Raised to simulate a killed job."""


def data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor, such as 'sf0.01'."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(query: str, input_dir: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``input_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order, with a 1e-9 tolerance for floats."""
    left, right = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert list(zip(left.column_names, left.schema.types)) == list(
        zip(right.column_names, right.schema.types)
    )
    assert left.num_rows == right.num_rows
    fields = sorted(left.schema, key=lambda field: pa.types.is_floating(field.type))
    left, right = (
        table.sort_by([(field.name, "ascending") for field in fields])
        for table in (left, right)
    )
    for field in fields:
        left_col, right_col = left[field.name], right[field.name]
        if pa.types.is_floating(field.type):
            assert left_col.is_null().equals(right_col.is_null()), field.name
            np.testing.assert_allclose(
                left_col.to_numpy(),
                right_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=field.name,
            )
        else:
            differences = [
                pair
                for pair in zip(left_col.to_pylist(), right_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not differences, f"{field.name}: {differences[:5]}"


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted by every column."""
    return [tuple(row) for row in df.orderBy(*range(1, len(df.columns) + 1)).collect()]


def collect_column(df: DataFrame, column: str, by: str = "id") -> list:
    """Collect the values of ``column``, ordered by the ``by`` column."""
    return [row[column] for row in df.orderBy(by).collect()]


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC from mean ranks, independently of the library under test."""
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def cross_fitted_rates(
    categories: pd.Series, labels: pd.Series, folds: pd.Series
) -> list[float]:
    """Compute smoothed out-of-fold target encodings row by row, as a reference implementation."""
    codes = pd.factorize(categories)[0]
    targets = labels.to_numpy()
    fold_ids = folds.to_numpy()
    rates = []
    for code, fold in zip(codes, fold_ids):
        prior = targets[fold_ids != fold].mean()
        category_targets = targets[(fold_ids != fold) & (codes == code)]
        weight = len(category_targets) * prior * (1 - prior)
        rates.append(
            prior
            + weight
            / (weight + category_targets.var())
            * (category_targets.mean() - prior)
            if weight
            else prior
        )
    return rates


def logistic_gradient(
    features: pd.DataFrame, labels: pd.Series, terms: Mapping[str, float], c: float
) -> np.ndarray:
    """Compute the gradient of the L2-regularised, class-balanced log loss, which is zero at the minimum.

    Each component is normalised by the sum of its absolute per-row contributions.
    """
    design_matrix = features.fillna(features.mean()).assign(intercept=1.0)
    values = design_matrix.to_numpy(float)
    targets = labels.to_numpy()
    coefficients = np.array([terms[name] for name in design_matrix])
    weights = len(targets) / (2 * np.bincount(targets)[targets])
    errors = weights * (1 / (1 + np.exp(-values @ coefficients)) - targets)
    return (c * errors @ values + np.append(coefficients[:-1], 0)) / (
        c * np.abs(errors) @ np.abs(values)
    )


def brute_force_neighbors(
    ids: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each point's k nearest neighbors, excluding the point itself.

    Ties are broken by ascending id.
    """
    indices, distances = [], []
    for query_index, point in enumerate(points):
        all_distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        order = np.lexsort((ids, all_distances))
        indices.append(order[order != query_index][:k])
        distances.append(all_distances[indices[-1]])
    return np.array(indices), np.array(distances)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Collect ``df`` and count the rows output by its Parquet scans. Adaptive query execution must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "parquet" in scan.nodeName()
    )


@contextmanager
def computed_ahead(
    cases: Iterable[Hashable], compute: Callable[[Any], Any]
) -> Iterator[Callable[[Any], Any]]:
    """Compute cases concurrently and yield a function that waits for a given case's result.

    Running small jobs sequentially would leave most cores idle.
    """
    with ThreadPoolExecutor(5) as pool:
        futures = {case: pool.submit(compute, case) for case in cases}
        yield lambda case: futures[case].result()
        pool.shutdown(cancel_futures=True)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
