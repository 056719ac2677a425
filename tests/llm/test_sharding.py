"""Test that shard assignment is balanced, deterministic and computable from row numbers."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from millrace.llm import queries, sharding
from millrace.llm.sharding import Permutation, assign_shards
from tests.support.tables import collect_pandas, collect_dicts, collect_tuples


@pytest.mark.parametrize("size", [0, 1, 2, 3, 5, 64, 65, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    positions = Permutation(size, seed=3).positions(np.arange(size))
    assert sorted(positions) == list(range(size))
    assert list(Permutation(size, seed=3).row_numbers(positions)) == list(range(size))


def test_permutation_is_uncorrelated_across_seeds_and_supports_large_tables():
    row_numbers = np.arange(10_000)
    orderings = [
        row_numbers,
        *(Permutation(10_000, seed).positions(row_numbers) for seed in (0, 1)),
    ]
    assert np.abs(np.corrcoef(orderings) - np.eye(3)).max() < 0.05
    large_perm = Permutation(10**15 + 7)
    assert list(large_perm.row_numbers(large_perm.positions(row_numbers))) == list(
        row_numbers
    )
    with pytest.raises(ValueError, match="only numbers"):
        large_perm.positions(np.array([-1]))


def test_shard_plan_for_sample_documents(spark, small_dir, given):
    rows = collect_pandas(queries.shard_plan(spark, small_dir)).sort_values("doc_id")
    encoded = [row["text"].encode() for row in given("documents")]
    assert list(rows["size"]) == [len(text) + 16 for text in encoded]
    assert list(rows.text_crc32) == list(map(zlib.crc32, encoded))
    assert sorted(rows.row_number) == list(range(len(encoded)))
    assert list(rows.slot * 40 + rows.shard) == list(
        Permutation(len(rows)).positions(rows.row_number)
    )


def test_edge_case_slots_are_independent_of_order_and_partitioning(
    documents, cluttered, monkeypatch
):
    pairs = [
        *((i, "same") for i in range(95)),
        (1, None),
        (1, ""),
        (None, "x" * 200_000),
    ]
    pairs += [(None, None), (2, "same"), (3, "same")]

    def collect_assignments(df):
        assigned = assign_shards(cluttered(df), 7)
        return collect_tuples(
            assigned.orderBy("slot", "shard").select("slot", "shard", "doc_id", "text")
        )

    baseline = collect_assignments(documents(pairs))
    assert [assignment[:2] for assignment in baseline] == [
        divmod(i, 7) for i in range(101)
    ]
    monkeypatch.setattr(sharding, "_LEAST_BUCKET_BITS", 2)
    assert collect_assignments(documents(pairs[::-1]).repartition(5)) == baseline
    assert assign_shards(documents([]), 7).collect() == []


def test_written_shards_are_sorted_by_slot(documents, tmp_path):
    assigned = assign_shards(documents((i, f"text {i}") for i in range(50)), 3)
    sharding.write_shards(assigned, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    written = [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]
    assert written == collect_dicts(
        assigned.where("shard = 1").orderBy("slot").drop("shard")
    )
