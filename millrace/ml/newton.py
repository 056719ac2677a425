"""Logistic regression by Newton's method, with one Spark aggregation per step.

An outlier such as a shared account can have feature values a million times larger than the rest.
That distorts the standardisation MLlib's L-BFGS relies on, so it stops far from the optimum, while
MLlib's IRLS solver has no step-size control and diverges. Newton steps are scale-invariant, and
with a line search they converge in about ten passes.

Categorical features are aggregated by level index instead of being one-hot encoded. Per-row cost
depends on the number of features, not their cardinality, so one solver handles models of any width.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.frames import cached
from millrace.ml.curvature import StructuredHessian
from millrace.ml.errors import TrainingError
from millrace.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_PASSES = 200
# The fit converges when the next step's predicted decrease in mean log loss is below this.
TOLERANCE = 1e-11
# Line search multipliers of the Newton step, evaluated in one pass; the full step comes first.
STEP_LENGTHS = (1.0, 1 / 32, 1 / 4, 4.0, 32.0)
# A row is still drifting towards probability 0 or 1 if a step moves its log odds by more than this.
DRIFT_THRESHOLD = 0.5
# If the fit appears converged while rows still drift, try one step scaled by LEAP. Retry only
# after the loss has decreased by LEAP_GAIN.
LEAP, LEAP_GAIN = 48.0, 1e-7
# Above this partition count, partial sums are aggregated with a shuffle before being collected.
DIRECT_SUM_PARTITIONS = 32

LossAndDerivatives = tuple[np.ndarray, bool, np.ndarray, StructuredHessian]


def _softplus(x: np.ndarray) -> np.ndarray:
    return np.maximum(x, 0.0) + np.log1p(np.exp(-np.abs(x)))


def _sum_by_cell(
    cells: Sequence[np.ndarray], values: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    unique_cells, inverse_indices = np.unique(
        np.concatenate(cells), return_inverse=True
    )
    return unique_cells, np.bincount(inverse_indices, np.concatenate(values))


def _get_coefficient_offsets(
    schema: pa.Schema, widths: Sequence[int]
) -> tuple[dict[str, int], dict[str, int]]:
    """Return each feature's first coefficient index, as (numeric, categorical) mappings."""
    offsets = dict(zip(schema.names[2:], np.cumsum([1, *widths]), strict=False))
    numeric = {
        name: idx
        for name, idx in offsets.items()
        if schema.field(name).type == pa.float64()
    }
    return numeric, {name: idx for name, idx in offsets.items() if name not in numeric}


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise each batch to one binary value so Arrow conversion does not dominate every pass."""
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"block": [batch.serialize().to_pybytes()]})


def _compute_partition_sums(
    packed: Iterator[pa.RecordBatch],
    schema: pa.Schema,
    widths: Sequence[int],
    start: np.ndarray,
    step: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's loss per step length and full-step derivatives, keyed by cell id.

    Negative ids hold the losses, the drifting row count, the gradient, and the Hessian rows for the
    intercept and numeric features. The other ids hold Hessian entries for co-occurring level pairs.
    """
    size, (numeric_offsets, categorical_offsets) = len(start), _get_coefficient_offsets(
        schema, widths
    )
    dense_indices = [0, *numeric_offsets.values()]
    # Reference levels have no coefficient, so they all map to one padding slot.
    padded = np.append([start, step], [[0.0], [0.0]], axis=1)
    losses = np.zeros(len(STEP_LENGTHS))
    derivatives = np.zeros((1 + len(dense_indices), size + 1))
    pair_ids = np.zeros(0, np.int64)
    pair_sums = np.zeros(0)
    drift_count = 0

    for block in chain.from_iterable(blocks["block"] for blocks in packed):
        batch = pa.ipc.read_record_batch(pa.py_buffer(block.as_py()), schema)
        label, weight = batch[0].to_numpy(), batch[1].to_numpy()
        dense_values = np.array(
            [np.ones(len(batch)), *(batch[name].to_numpy() for name in numeric_offsets)]
        )
        categoricals = (
            (batch[name].to_numpy(), offset)
            for name, offset in categorical_offsets.items()
        )
        level_indices = [
            np.where(idx > 0, idx.astype(np.int64) + offset - 1, size)
            for idx, offset in categoricals
        ]

        # Margins are signed so that a positive value favours the wrong class.
        sign = 1.0 - 2.0 * label
        margin, delta = sign * (
            padded[:, dense_indices] @ dense_values
            + sum(padded[:, idx] for idx in level_indices)
        )
        losses += [
            weight @ _softplus(margin + length * delta) for length in STEP_LENGTHS
        ]
        drift_count += np.count_nonzero(np.abs(delta) > DRIFT_THRESHOLD)
        error_prob = np.exp(-_softplus(-(margin + delta)))
        curvature = weight * error_prob * (1.0 - error_prob)

        terms = np.vstack([weight * sign * error_prob, curvature * dense_values])
        derivatives[:, dense_indices] += terms @ dense_values.T
        for idx in level_indices:
            derivatives += [np.bincount(idx, term, size + 1) for term in terms]
        batch_pairs = [
            first * (size + 1) + second
            for first, second in combinations(level_indices, 2)
        ]
        pair_ids, pair_sums = _sum_by_cell(
            [pair_ids, *batch_pairs], [pair_sums, *[curvature] * len(batch_pairs)]
        )

    dense_sums = np.concatenate([losses, [drift_count], derivatives[:, :size].ravel()])
    cells = np.append(np.arange(-len(dense_sums), 0), pair_ids)
    yield pa.RecordBatch.from_pydict(
        {"cell": cells, "amount": np.append(dense_sums, pair_sums)}
    )


def _measure(
    blocks: DataFrame,
    partitions: int,
    schema: pa.Schema,
    widths: Sequence[int],
    start: np.ndarray,
    step: np.ndarray,
) -> LossAndDerivatives:
    """Compute the losses, drift flag, gradient and Hessian in one pass over the data."""
    partition_fn = partial(
        _compute_partition_sums, schema=schema, widths=widths, start=start, step=step
    )
    partials_df = blocks.mapInArrow(partition_fn, "cell bigint, amount double")
    if partitions > DIRECT_SUM_PARTITIONS:
        partials_df = partials_df.groupBy("cell").sum("amount")
    cells, sums = _sum_by_cell(
        *([column.to_numpy()] for column in partials_df.toArrow().columns)
    )

    size = len(start)
    losses, drift_count, derivatives = np.split(
        sums[cells < 0], np.cumsum([len(STEP_LENGTHS), 1])
    )
    derivatives = derivatives.reshape(-1, size)
    row_idx, col_idx = np.divmod(cells, size + 1)
    is_pair = (cells >= 0) & (row_idx < size) & (col_idx < size)
    dense_indices = [0, *_get_coefficient_offsets(schema, widths)[0].values()]
    hessian = StructuredHessian(
        dense_indices,
        derivatives[1:],
        row_idx[is_pair],
        col_idx[is_pair],
        sums[is_pair],
    )
    return losses, bool(drift_count[0]), derivatives[0], hessian


def _minimize(
    objective_fn: Callable[[np.ndarray, np.ndarray], LossAndDerivatives],
    start: np.ndarray,
    ridge: np.ndarray,
    total_weight: float,
) -> tuple[np.ndarray, list[float]]:
    """Take Newton steps from `start` until the mean penalised loss converges.

    An extreme outlier can dominate the Hessian long after its loss has become negligible, causing
    false convergence. An extrapolated step saturates its probability and removes that influence.
    """
    coefficients, step = start, np.zeros_like(start)
    is_drifting = False
    last_extrapolation_loss = np.inf
    history: list[float] = []
    for _ in range(MAX_PASSES):
        losses, step_has_drift, gradient, hessian = objective_fn(coefficients, step)
        is_drifting = step_has_drift if step.any() else is_drifting
        candidates = coefficients + np.outer(STEP_LENGTHS, step)
        losses = (losses + np.square(candidates) @ ridge / 2) / total_weight
        best_idx = int(np.argmin(losses))
        if step.any() and losses[best_idx] > history[-1] + TOLERANCE:
            step = step * min(STEP_LENGTHS) ** 2
        elif losses[best_idx] < losses[0] - TOLERANCE:
            # The derivatives were evaluated at the full step; recompute them here on the next pass.
            coefficients = candidates[best_idx]
            step = np.zeros_like(start)
        else:
            coefficients = candidates[0]
            history.append(float(losses[0]))
            penalised_gradient = gradient + ridge * coefficients
            step = -hessian.solve(penalised_gradient, ridge)
            if (
                len(history) > 1
                and -(penalised_gradient @ step) / total_weight / 2 < TOLERANCE
            ):
                if not is_drifting or history[-1] > last_extrapolation_loss - LEAP_GAIN:
                    return coefficients, history
                step = LEAP * step
                last_extrapolation_loss = history[-1]
    raise TrainingError(
        f"the logistic regression did not converge in {MAX_PASSES} passes"
    )


def fit_logistic(
    rows: DataFrame,
    widths: Sequence[int],
    penalties: Sequence[float],
    centres: Mapping[str, float],
    total_weight: float,
    positive_weight: float,
) -> tuple[np.ndarray, list[float]]:
    """Return the fitted coefficients (intercept first) and the mean log loss at each iteration.

    `rows` holds the label, the sample weight, and then one column per entry of `widths`: a double
    for a numeric feature or an integer level index for a categorical one. Each feature has a ridge
    penalty, which is included in the loss. Numeric features are centred on `centres` during the
    fit, which does not change the model. `total_weight` and `positive_weight` are the summed sample
    weights of all rows and of the positive rows.
    """
    feature_cols = rows.columns[2:]
    centred_df = rows.withColumns(
        {name: col(name) - centre for name, centre in centres.items()}
    )

    def expand_to_coefficients(
        intercept: float, per_feature: Sequence[float]
    ) -> np.ndarray:
        return np.repeat([intercept, *per_feature], [1, *widths])

    start = expand_to_coefficients(
        np.log(positive_weight / (total_weight - positive_weight)),
        [0.0] * len(feature_cols),
    )
    with cached(centred_df.mapInArrow(_serialize_batches, "block binary")) as blocks:
        schema = to_arrow_schema(centred_df.schema)
        objective_fn = partial(
            _measure, blocks, rows.rdd.getNumPartitions(), schema, widths
        )
        coefficients, history = _minimize(
            objective_fn, start, expand_to_coefficients(0.0, penalties), total_weight
        )
    coefficients[0] -= coefficients @ expand_to_coefficients(
        0.0, [centres.get(n, 0.0) for n in feature_cols]
    )
    return coefficients, history
