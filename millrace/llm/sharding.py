"""Deterministic shuffling into shards, using a Feistel permutation of global row numbers.

A row's shuffled position is an invertible function of its row number, given the row count and a
seed. Readers can therefore map a row to its slot, or a slot to its row, without a lookup table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    row_number,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from millrace.frames import unique_column_name
from millrace.functions.columns import quoted, row_hash
from millrace.llm.batches import mix_hash64, build_struct_array
from millrace.llm.columns import with_struct_fields
from millrace.storage import materialize

PERMUTATION_ROUNDS = 8
# Target bucket size for row numbering. The bucket count is capped at 2**_MOST_BUCKET_BITS, which
# bounds the size of the offsets table. Neither setting affects the resulting row numbers.
ROWS_PER_BUCKET = 100_000
_LEAST_BUCKET_BITS, _MOST_BUCKET_BITS = 12, 20


@dataclass(frozen=True)
class Permutation:
    """A seeded bijection on the integers from 0 to `size` - 1."""

    size: int
    seed: int = 0

    def _network(self, values: np.ndarray, rounds: range) -> np.ndarray:
        """Apply a balanced Feistel network. Running the rounds in reverse order inverts it."""
        half_bits = np.uint64(max(1, ((self.size - 1).bit_length() + 1) // 2))
        mask = (np.uint64(1) << half_bits) - np.uint64(1)
        round_keys = mix_hash64(
            mix_hash64(np.array([self.seed]))
            + np.arange(PERMUTATION_ROUNDS, dtype=np.uint64)
        )
        left, right = values >> half_bits, values & mask
        for round_idx in rounds:
            left, right = right, left ^ (
                mix_hash64(right ^ round_keys[round_idx]) & mask
            )
        return right << half_bits | left

    def _walk(
        self, indices: np.ndarray, step: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Cycle-walk each index until it is back in range, in under four steps on average."""
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = step(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def positions(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to shuffled positions. A position is `slot * num_shards + shard`."""
        return self._walk(
            row_numbers, lambda values: self._network(values, range(PERMUTATION_ROUNDS))
        )

    def row_numbers(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row numbers."""
        return self._walk(
            positions,
            lambda values: self._network(values, range(PERMUTATION_ROUNDS)[::-1]),
        )


def _assign_row_numbers(
    rows: DataFrame, key: Sequence[str], row_count: int, number: str
) -> DataFrame:
    """Assign zero-based row numbers in key hash order, with one shuffle and no global sort."""
    target_bits = (row_count // ROWS_PER_BUCKET).bit_length()
    bucket_bits = min(max(target_bits, _LEAST_BUCKET_BITS), _MOST_BUCKET_BITS)
    bucket_col = unique_column_name("_bucket", rows)
    key_hash = row_hash(key)
    bucketed = rows.withColumn(bucket_col, shiftright(key_hash, 64 - bucket_bits))

    cumulative_window = Window.orderBy(bucket_col).rowsBetween(
        Window.unboundedPreceding, 0
    )
    offset = F.sum("count").over(cumulative_window) - col("count")
    offsets = materialize(
        bucketed.groupBy(bucket_col).count().select(bucket_col, offset.alias(number))
    )

    content_hash = xxhash64(to_json(struct(*map(quoted, rows.columns))))
    rank_in_bucket = row_number().over(
        Window.partitionBy(bucket_col).orderBy(key_hash, *key, content_hash)
    )
    with_offsets = bucketed.join(broadcast(offsets), bucket_col)
    return with_offsets.withColumn(number, col(number) + rank_in_bucket - 1).drop(
        bucket_col
    )


def assign_shards(
    rows: DataFrame, num_shards: int, seed: int = 0, key: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add or replace `row_number`, `shard` and `slot`. Empty input produces empty output.

    Shard sizes differ by at most one row, and slots are contiguous from 0. The assignment depends
    on the keys and the seed, not on row order, partitioning or text. Rows with null or duplicate
    keys each get their own slot, with ties broken by their other columns.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    permutation = Permutation(rows.count(), seed)

    @arrow_udf("row_number bigint, shard int, slot bigint")
    def compute_assignment(row_numbers: pa.Array) -> pa.Array:
        slot, shard = np.divmod(
            permutation.positions(row_numbers.to_numpy()), num_shards
        )
        return build_struct_array(
            row_number=row_numbers, shard=shard.astype(np.int32), slot=slot
        )

    row_number_col = unique_column_name("_number", rows)
    numbered = _assign_row_numbers(rows, key, permutation.size, row_number_col)
    return with_struct_fields(numbered, compute_assignment(row_number_col)).drop(
        row_number_col
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard and sorted by slot.

    A large shard is written by several tasks; reading its files in name order preserves slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
