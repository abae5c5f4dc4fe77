"""Newton's method for L2-regularised logistic regression, with one aggregation over the rows per iteration.

Unscaled features make the problem ill-conditioned, so a quasi-Newton solver needs many passes over the data.
Aggregating the Hessian along with the gradient converges in about ten. Sparse one-hot features contribute only the
entries for each row's active indicators, so the work per row does not depend on the number of categories.
"""

from collections.abc import Generator, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.operators.frames import union_all
from tabrisk.runtime import cached

RELATIVE_TOLERANCE = 1e-11

# Increase the Hessian diagonal by this fraction to handle collinear features without changing the optimum.
_DAMPING = 1e-12

# Up to this many partial sums are collected directly to the driver; any more are aggregated with a shuffle first.
MAX_FETCHED_SUMS = 200_000


class DesignLayout(NamedTuple):
    """Column order of the design matrix: dense features minus their ``centre``, the intercept, then all indicators.

    ``starts`` holds the start offset of each feature flagged in ``is_sparse``, followed by the total number of terms.
    """

    is_sparse: np.ndarray
    centre: np.ndarray
    starts: np.ndarray

    @property
    def bordered(self) -> np.ndarray:
        """Indices of the dense terms, plus the extra trailing index where the gradient and loss are accumulated."""
        return np.append(np.arange(self.starts[0]), self.starts[-1])


class _Derivatives(NamedTuple):
    """The loss, its gradient, and its Hessian in sparse coordinate (COO) format."""

    loss: float
    gradient: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    amounts: np.ndarray


class Problem(NamedTuple):
    """Training rows (``label``, ``weight``, ``values``), the number of tasks that read them, and their layout."""

    examples: DataFrame
    n_tasks: int
    design: DesignLayout


def minimise(
    problems: Sequence[Problem], c: float, max_passes: int
) -> list[np.ndarray]:
    """Return the optimal coefficients for each problem. All problems share each pass over the cached rows."""
    examples_df = union_all(
        problem.examples.coalesce(problem.n_tasks).withColumn(
            "problem", F.lit(problem_id)
        )
        for problem_id, problem in enumerate(problems)
    )
    n_sums = sum(
        problem.n_tasks * problem.design.starts[-1] ** 2 for problem in problems
    )
    with cached(
        examples_df.mapInArrow(
            _pack_blocks, "problem long, label binary, weight binary, values binary"
        )
    ) as blocks_df:
        return _minima(
            blocks_df,
            [problem.design for problem in problems],
            c,
            max_passes,
            n_sums > MAX_FETCHED_SUMS,
        )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch into one column-major binary block per problem to avoid per-value conversion on every pass."""
    for batch in batches:
        for problem_id in batch["problem"].unique().to_pylist():
            subset = batch.filter(batch["problem"].to_numpy() == problem_id)
            columns = {
                "label": subset["label"],
                "weight": subset["weight"],
                "values": subset["values"].flatten(),
            }
            arrays = {
                name: col.to_numpy().astype(float).reshape(len(subset), -1)
                for name, col in columns.items()
            }
            yield pa.record_batch(
                {
                    "problem": [problem_id],
                    **{name: [a.T.tobytes()] for name, a in arrays.items()},
                }
            )


def _minima(
    blocks_df: DataFrame,
    designs: Sequence[DesignLayout],
    c: float,
    max_passes: int,
    use_shuffle: bool,
) -> list[np.ndarray]:
    solvers = [_newton_descent(design) for design in designs]
    candidates = {problem_id: next(solver) for problem_id, solver in enumerate(solvers)}
    solutions = {}
    for _ in range(max_passes):
        for problem_id, derivatives in _compute_derivatives(
            blocks_df, designs, candidates, c, use_shuffle
        ).items():
            try:
                candidates[problem_id] = solvers[problem_id].send(derivatives)
            except StopIteration as converged:
                solutions[problem_id] = converged.value
                del candidates[problem_id]
        if not candidates:
            return [solutions[problem_id] for problem_id in sorted(solutions)]
    raise ArithmeticError(
        f"Logistic regression did not converge in {max_passes} passes"
    )


def _newton_descent(
    design: DesignLayout,
) -> Generator[np.ndarray, _Derivatives, np.ndarray]:
    """Yield candidate coefficients and receive their derivatives until convergence, halving steps that overshoot."""
    penalty_mask = (np.arange(design.starts[-1]) != len(design.centre)).astype(float)
    coefs = np.zeros(len(penalty_mask))
    step = np.zeros(len(penalty_mask))
    best_objective = np.inf
    while True:
        candidate = coefs - step
        derivatives = yield candidate
        objective = derivatives.loss + penalty_mask @ candidate**2 / 2
        if not objective <= best_objective:
            step /= 2
            continue
        coefs, best_objective = candidate, objective
        gradient = derivatives.gradient + penalty_mask * coefs
        step = _solve_newton_step(derivatives, penalty_mask, design.starts[0], gradient)
        if gradient @ step <= RELATIVE_TOLERANCE * objective:
            return coefs - step


def _compute_derivatives(
    blocks_df: DataFrame,
    designs: Sequence[DesignLayout],
    candidates: Mapping[int, np.ndarray],
    c: float,
    use_shuffle: bool,
) -> dict[int, _Derivatives]:
    """Aggregate each problem's Hessian, gradient and loss as one augmented matrix, per partition and then by entry."""

    def to_record_batch(
        problem_id: int, rows: np.ndarray, columns: np.ndarray, values: np.ndarray
    ) -> pa.RecordBatch:
        flat_index = np.ravel(rows * (len(candidates[problem_id]) + 1) + columns)
        return pa.record_batch(
            {
                "entry": flat_index * len(designs) + problem_id,
                "amount": np.ravel(values),
            }
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense_sums: dict[int, np.ndarray] = {}
        for problem, *packed in (
            block for batch in batches for block in zip(*batch.columns)
        ):
            if (problem_id := problem.as_py()) in candidates:
                label, weight, values = (
                    np.frombuffer(blob.as_buffer()) for blob in packed
                )
                features = values.reshape(-1, len(label))
                dense, sparse = _block_sums(
                    label,
                    c * weight,
                    features,
                    designs[problem_id],
                    candidates[problem_id],
                )
                dense_sums[problem_id] = dense_sums.get(problem_id, 0) + dense
                if sparse:
                    sparse_table = pa.Table.from_batches(
                        [to_record_batch(problem_id, *triplet) for triplet in sparse]
                    )
                    yield from sparse_table.combine_chunks().to_batches()
        for problem_id, sums in dense_sums.items():
            yield to_record_batch(
                problem_id,
                designs[problem_id].bordered[:, None],
                designs[problem_id].bordered,
                sums,
            )

    partial_sums_df = blocks_df.mapInArrow(sum_partition, "entry long, amount double")
    sums_table = (
        partial_sums_df.groupBy("entry").sum("amount")
        if use_shuffle
        else partial_sums_df
    ).toArrow()
    keys, (totals,) = _sum_by_key(*(values.to_numpy() for values in sums_table.columns))
    flat_indices, problem_ids = np.divmod(keys, len(designs))
    return {
        i: _unpack_derivatives(
            flat_indices[problem_ids == i], totals[problem_ids == i], designs[i]
        )
        for i in candidates
    }


def _block_sums(
    label: np.ndarray,
    weight: np.ndarray,
    features: np.ndarray,
    design: DesignLayout,
    coefs: np.ndarray,
) -> tuple[np.ndarray, list[tuple]]:
    """Return a block's partial sums: a matrix for dense terms and (rows, columns, values) triplets for indicators."""
    n_dense = design.starts[0]
    dense = np.ones((n_dense, len(label)))
    per_row = np.empty((n_dense + 1, len(label)))
    np.subtract(features[~design.is_sparse], design.centre[:, None], out=dense[:-1])
    indicators = features[design.is_sparse].astype(np.int64) + design.starts[:-1, None]
    log_odds = coefs[:n_dense] @ dense + coefs[indicators].sum(axis=0)
    softplus = np.logaddexp(0, log_odds)
    probability = np.exp(log_odds - softplus)
    hessian_weight = weight * probability * (1 - probability)
    np.multiply(dense, hessian_weight, out=per_row[:-1])
    per_row[-1] = weight * (probability - label)
    loss_row = np.append(np.zeros(n_dense), weight @ (softplus - label * log_odds))
    sparse = []
    for feature_index, indices in enumerate(indicators):
        active, totals = _sum_by_key(indices, *per_row)
        # An indicator's diagonal Hessian entry equals its cross term with the intercept.
        sparse += [
            (active, design.bordered[:, None], totals),
            (active, active, totals[n_dense - 1]),
        ]
        for other_indices in indicators[:feature_index]:
            pairs, (totals,) = _sum_by_key(
                indices * len(coefs) + other_indices, hessian_weight
            )
            rows, columns = np.divmod(pairs, len(coefs))
            sparse += [(rows, columns, totals), (columns, rows, totals)]
    return np.vstack([dense @ per_row.T, loss_row]), sparse


def _unpack_derivatives(
    flat_indices: np.ndarray, values: np.ndarray, design: DesignLayout
) -> _Derivatives:
    n_dense = design.starts[0]
    n_terms = design.starts[-1]
    rows, columns = np.divmod(flat_indices, n_terms + 1)
    last_column = np.bincount(rows, values * (columns == n_terms))
    # Only one of the two symmetric entries was summed for each pair of an indicator and a dense term, so mirror it.
    in_hessian = (rows < n_terms) & (columns < n_terms)
    to_mirror = (n_dense <= rows) & (rows < n_terms) & (columns < n_dense)
    transpose_pairs = (rows, columns), (columns, rows), (values, values)
    return _Derivatives(
        last_column[-1],
        last_column[:-1],
        *(np.append(a[in_hessian], b[to_mirror]) for a, b in transpose_pairs),
    )


def _sum_by_key(
    keys: np.ndarray, *value_arrays: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, group_ids = np.unique(keys, return_inverse=True)
    return unique_keys, np.array(
        [np.bincount(group_ids, values) for values in value_arrays]
    )


def _solve_newton_step(
    derivatives: _Derivatives,
    penalty_mask: np.ndarray,
    n_dense: int,
    gradient: np.ndarray,
) -> np.ndarray:
    """Solve for the Newton step using preconditioned conjugate gradients.

    The preconditioner inverts the dense block exactly, so a problem with only dense features takes one iteration.
    """
    in_block = (derivatives.rows < n_dense) & (derivatives.columns < n_dense)
    diagonal = (
        np.bincount(
            derivatives.rows,
            derivatives.amounts * (derivatives.rows == derivatives.columns),
            len(gradient),
        )
        + penalty_mask
    )
    ridge = penalty_mask + _DAMPING * diagonal
    dense_block = derivatives.amounts[in_block].reshape(n_dense, n_dense) + np.diag(
        ridge[:n_dense]
    )
    scale = np.sqrt(np.outer(diagonal[:n_dense], diagonal[:n_dense]))
    inverse = np.linalg.inv(dense_block / scale) / scale

    def precondition(residual: np.ndarray) -> np.ndarray:
        return np.append(
            inverse @ residual[:n_dense], residual[n_dense:] / diagonal[n_dense:]
        )

    step, residual, direction = (
        np.zeros(len(gradient)),
        gradient,
        precondition(gradient),
    )
    norm_sq = initial_norm_sq = residual @ direction
    for _ in range(len(gradient)):
        if norm_sq <= RELATIVE_TOLERANCE * initial_norm_sq:
            break
        hessian_product = (
            np.bincount(
                derivatives.rows,
                derivatives.amounts * direction[derivatives.columns],
                len(step),
            )
            + ridge * direction
        )
        step_size = norm_sq / (direction @ hessian_product)
        step, residual = (
            step + step_size * direction,
            residual - step_size * hessian_product,
        )
        prev_norm_sq, norm_sq = norm_sq, residual @ (
            preconditioned_residual := precondition(residual)
        )
        direction = preconditioned_residual + norm_sq / prev_norm_sq * direction
    return step
