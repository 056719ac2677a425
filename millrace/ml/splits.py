"""Deterministic train/holdout splits, each expressed as a predicate that is never null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, pmod

from millrace.functions.columns import row_hash

# The holdout fraction is 1 / HOLDOUT_FOLDS.
HOLDOUT_FOLDS = 5


def hash_holdout(columns: Sequence[str]) -> Column:
    """Return a predicate selecting about 20% of rows by a hash of `columns`.

    Equal values go to the same split. Unlike `randomSplit`, this is independent of partitioning.
    """
    return pmod(row_hash(columns), HOLDOUT_FOLDS) == 0


def id_holdout(id_column: str) -> Column:
    """Return a predicate selecting ids divisible by five, a split other tools can reproduce."""
    return (col(id_column) % HOLDOUT_FOLDS).eqNullSafe(0)


def holdout_periods(num_periods: int) -> int:
    """Return the number of trailing periods to hold out: 20%, rounded down, and at least one."""
    return max(1, num_periods // HOLDOUT_FOLDS)


def sequential_holdout(period: Column, first_period: int, num_periods: int) -> Column:
    """Return a predicate selecting the last 20% of consecutive periods and any later ones.

    A period is never split between training and holdout.
    """
    return (
        period >= first_period + num_periods - holdout_periods(num_periods)
    ).eqNullSafe(True)
