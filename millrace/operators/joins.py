"""Equi-joins and aggregations that handle key skew."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    to_json,
)
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    IntegerType,
    StringType,
    StructType,
)

from millrace.frames import create_local_df, unique_column_name
from millrace.functions.columns import quoted, row_hash
from millrace.functions.numeric import null_to_zero
from millrace.storage import materialize

# A key with more rows than this is considered hot and is spread over several tasks.
HOT_ROWS = 20_000
# Salts are hash-partitioned, so several per task are needed to balance the load.
SALTS_PER_TASK = 16
# `apply_partitioned_by_key` tasks hold several aggregates at once, so they use smaller partitions.
TASKS_PER_PARTITION = 3
# Maximum uncompressed size of a broadcast lookup table.
BROADCAST_BYTES = 64 * 1024 * 1024

_SALTABLE_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def _compute_salt_counts(key_counts: DataFrame) -> list[tuple[object, int]]:
    """Return (key, salt count) pairs for hot keys, with salt counts proportional to row counts.

    The result is limited to the number of shuffle partitions, since no more keys than that can
    exceed the average partition size.
    """
    num_partitions = int(
        key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_keys = key_counts.toDF("key", "count").filter(col("count") > HOT_ROWS)
    return [
        (value, SALTS_PER_TASK * min(num_partitions, math.ceil(num_rows / HOT_ROWS)))
        for value, num_rows in hot_keys.orderBy(desc("count"), "key")
        .limit(num_partitions)
        .collect()
    ]


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    sizes: str | None = None,
) -> DataFrame:
    """Join on `key` where `left` may have hot keys and `right` has few rows per key.

    One scan of the key column finds the hot keys. Their left rows are salted and their right rows
    are replicated once per salt; all other keys join as usual. Adaptive query execution cannot
    handle this skew when the other side is the output of an aggregate or a window.

    If a column of `right` already holds each key's left row count, pass its name as `sizes` to
    skip the scan.
    """
    if how not in _SALTABLE_JOIN_TYPES:
        raise ValueError(
            f"a salted join must be one of {_SALTABLE_JOIN_TYPES}, not {how!r}"
        )
    salt_counts = _compute_salt_counts(
        right.select(key, sizes) if sizes else left.groupBy(key).count()
    )
    if not salt_counts:
        return left.join(right, key, how)

    hot_key_col, num_salts_col, salt_col = (
        unique_column_name(n, left, right) for n in ("_hot_key", "_salts", "_salt")
    )
    schema = (
        StructType()
        .add(hot_key_col, left.schema[key].dataType)
        .add(num_salts_col, IntegerType())
    )
    salt_lookup = broadcast(create_local_df(left.sparkSession, salt_counts, schema))
    is_hot = col(key).eqNullSafe(col(hot_key_col))

    # Salting by row position spreads even exact duplicates. Sorting first makes the salts
    # independent of input order, so a retried task sends the same rows to the same partitions.
    salt = pmod(F.hash(monotonically_increasing_id()), num_salts_col)
    hot_rows = left.join(salt_lookup, is_hot).sortWithinPartitions(
        row_hash(list(map(quoted, left.columns)))
    )
    cold_rows = left.join(salt_lookup, is_hot, "left_anti").withColumn(salt_col, lit(0))
    salted_left = cold_rows.union(
        hot_rows.withColumn(salt_col, salt).drop(hot_key_col, num_salts_col)
    )

    all_salts = explode(sequence(lit(0), null_to_zero(col(num_salts_col) - 1)))
    salted_right = right.join(salt_lookup, is_hot, "left").withColumn(
        salt_col, all_salts
    )
    return salted_left.join(
        salted_right.drop(hot_key_col, num_salts_col), [key, salt_col], how
    ).drop(salt_col)


def apply_partitioned_by_key(
    step: Callable[..., DataFrame], key: str, df: DataFrame, *other_dfs: DataFrame
) -> DataFrame:
    """Apply `step(df, *other_dfs)`, which groups `df` repeatedly and must treat keys independently.

    `df` is repartitioned by `key` once, and all aggregations that group by it reuse that shuffle.
    A hot key would overload one task, so one scan of the key column finds the hot keys first.
    They are processed separately without repartitioning, so that each aggregation reduces and
    redistributes their rows.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = min(TASKS_PER_PARTITION * num_partitions, df.count() // HOT_ROWS + 1)
    salt_counts = _compute_salt_counts(df.groupBy(key).count())
    if not salt_counts:
        return step(df.repartition(num_tasks, key), *other_dfs)

    hot_keys = [value for value, _ in salt_counts if value is not None]
    is_hot = col(key).isNull() | col(key).isin(hot_keys)
    cold_result = step(
        df.filter(~is_hot).repartition(num_tasks, key),
        *(o.filter(~is_hot) for o in other_dfs),
    )
    return cold_result.unionByName(
        step(df.filter(is_hot), *(o.filter(is_hot) for o in other_dfs))
    )


def _estimate_uncompressed_bytes(df: DataFrame) -> int:
    row_bytes = lit(8 * (len(df.columns) + 1)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += null_to_zero(octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            row_bytes += null_to_zero(octet_length(to_json(field.name)))
    return df.agg(null_to_zero(F.sum(row_bytes))).first()[0]


class LookupTable:
    """A lookup table with one row per key, materialized and sized once for use in large joins.

    It is broadcast if its estimated size is within `BROADCAST_BYTES`, which avoids shuffling the
    large side. Otherwise it uses a salted join. Set `is_stored` if `df` is already materialized.
    """

    def __init__(self, df: DataFrame, key: str, *, is_stored: bool = False) -> None:
        self.rows = df if is_stored else materialize(df)
        self.key = key
        self.is_small = _estimate_uncompressed_bytes(self.rows) <= BROADCAST_BYTES

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join `facts`, as the left side, to the lookup table."""
        if self.is_small:
            return facts.join(broadcast(self.rows), self.key, how)
        return salted_join(facts, self.rows, self.key, how)
