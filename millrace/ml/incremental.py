"""Incremental linear regression on a growing table, without rescanning historical rows.

The row count, means and covariances are sufficient statistics for least squares. Merging each
batch's statistics into a running aggregate gives the same fit as training on all data loaded so far.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, covar_pop

from millrace.frames import collect_bounded, create_local_df
from millrace.ml.curvature import make_symmetric_solver
from millrace.ml.encoding import Number
from millrace.ml.models import LinearModel

MOMENTS_SCHEMA = "row_count bigint, means array<double>, covariances array<double>"
MAX_POOLED_BATCHES = 10_000
# Variance this small relative to the squared mean is rounding error; treat the column as constant.
_NEGLIGIBLE_VARIANCE = 1e-24


def compute_batch_moments(
    df: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Aggregate rows with no missing features or label into one row of moments; empty if none."""
    columns = [*feature_cols, label_col]
    covariances = (covar_pop(*sorted(pair)) for pair in product(columns, columns))
    moments = df.dropna(subset=columns).agg(
        count("*").alias("row_count"),
        array(*map(avg, columns)).alias("means"),
        array(*covariances).alias("covariances"),
    )
    return moments.filter(col("row_count") > 0)


def merge_moments(moments: DataFrame) -> DataFrame:
    """Merge a small set of batch or previously merged moments into one row; empty if none."""
    merged = []
    if batches := collect_bounded(moments, MAX_POOLED_BATCHES, "rows of moments"):
        counts, means, covariances = map(np.array, zip(*batches, strict=True))
        weights = counts / counts.sum()
        mean_deltas = means - weights @ means
        covariance = (
            weights @ covariances + ((mean_deltas.T * weights) @ mean_deltas).ravel()
        )
        merged.append(
            (int(counts.sum()), (weights @ means).tolist(), covariance.tolist())
        )
    return create_local_df(moments.sparkSession, merged, MOMENTS_SCHEMA)


def refit_linear(
    moments: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> LinearModel | None:
    """Fit least squares over all batches in `moments`, or return None if there is no data."""
    if (merged := merge_moments(moments).first()) is None:
        return None
    row_count, means = merged.row_count, merged.means
    covariance = np.reshape(merged.covariances, (len(means), len(means)))
    has_variance = np.diag(covariance) > _NEGLIGIBLE_VARIANCE * np.square(means)
    covariance *= np.outer(has_variance, has_variance)

    weights = make_symmetric_solver(covariance[:-1, :-1])(covariance[:-1, -1])
    residual_coefs = np.append(-weights, 1.0)
    scales = np.sqrt(np.diag(covariance)).tolist()
    return LinearModel(
        label=label_col,
        features=[
            Number(name, means[i], scales[i]) for i, name in enumerate(feature_cols)
        ],
        training_rows=row_count,
        loss_history=[max(float(residual_coefs @ covariance @ residual_coefs), 0.0)],
        intercept=means[-1],
        weights={
            name: [value]
            for name, value in zip(feature_cols, weights.tolist(), strict=True)
        },
    )
