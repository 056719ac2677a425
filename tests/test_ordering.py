"""Test that block-wise series operators exactly match a single window over the full series."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import collect_list, count, row_number

from millrace.frames import create_local_df
from millrace.operators import ordering
from tests.support.plans import largest_partition_share, settings
from tests.support.tables import assert_same_rows, collect_dicts, collect_tuples


def full_series_window():
    return Window.partitionBy("key").orderBy("at")


def generate_series_rows(seed):
    """Generate dense, sparse and very short series with both negative and positive positions."""
    rng = random.Random(seed)
    return [
        (key, position, rng.choice([None, *range(9)]))
        for key, size in (
            ("dense", 150),
            ("sparse", 15),
            ("short", 2),
            (f"only {seed}", 1),
        )
        for position in rng.sample(range(-100, 100), size)
    ]


def make_series_df(spark, rows):
    return create_local_df(spark, rows, "key string, at long, value long")


@pytest.mark.parametrize("block_size", [1, 4, 13, 1000])
@pytest.mark.parametrize(("before", "after"), [(3, 2), (0, 1)])
def test_row_window_spans_block_boundaries(spark, block_size, before, after):
    def transform(df, window):
        return df.withColumn(
            "near", collect_list("at").over(window.rowsBetween(-before, after))
        )

    df = make_series_df(spark, generate_series_rows(block_size))
    window_options = {"before": before, "after": after, "block_size": block_size}
    blockwise_df = ordering.apply_row_window(
        df, "key", "at", transform, **window_options
    )
    assert_same_rows(
        collect_dicts(blockwise_df), collect_dicts(transform(df, full_series_window()))
    )


@pytest.mark.parametrize(("block_size", "seam_rows"), [(1, 2), (13, 7), (40, 1000)])
def test_wide_block_boundaries_are_recomputed_in_chunks(
    spark, monkeypatch, block_size, seam_rows
):
    def transform(df, window):
        return df.withColumn("near", collect_list("at").over(window.rowsBetween(-5, 3)))

    monkeypatch.setattr(ordering, "SEAM_ROWS", seam_rows)
    df = make_series_df(spark, generate_series_rows(block_size))
    window_options = {
        "before": 5,
        "after": 3,
        "block_size": block_size,
        "wide_seams": True,
    }
    blockwise_df = ordering.apply_row_window(
        df, "key", "at", transform, **window_options
    )
    assert_same_rows(
        collect_dicts(blockwise_df), collect_dicts(transform(df, full_series_window()))
    )


@pytest.mark.parametrize("block_size", [7, 10, 1000])
def test_range_window_spans_block_boundaries(spark, block_size):
    def transform(df, window):
        return df.withColumn(
            "recent", collect_list("at").over(window.rangeBetween(-7, 0))
        )

    df = make_series_df(spark, generate_series_rows(block_size))
    blockwise_df = ordering.apply_range_window(
        df, "key", "at", transform, reach=7, block_size=block_size
    )
    assert_same_rows(
        collect_dicts(blockwise_df), collect_dicts(transform(df, full_series_window()))
    )


@pytest.mark.parametrize("block_size", [1, 9, 1000])
def test_as_of_join(spark, block_size):
    left_rows = generate_series_rows(1) * 2
    right_rows = generate_series_rows(2)[100:] + generate_series_rows(3)[100:]

    def find_as_of_match(key, position):
        candidates = [row for row in right_rows if row[0] == key and row[1] <= position]
        return max(
            candidates,
            key=lambda r: (r[1], -1 if r[2] is None else r[2]),
            default=[None] * 3,
        )

    joined_df = ordering.as_of_join(
        make_series_df(spark, left_rows),
        make_series_df(spark, right_rows),
        "key",
        "at",
        order=["value"],
        columns={"matched_at": "at", "matched": "value"},
        block_size=block_size,
    )
    expected = [
        dict(zip(joined_df.columns, (*r, *find_as_of_match(*r[:2])[1:]), strict=True))
        for r in left_rows
    ]
    assert_same_rows(collect_dicts(joined_df), expected)


def test_add_row_numbers_handles_many_duplicates_without_skew(spark):
    df = make_series_df(spark, generate_series_rows(4) + [("dense", 1000, 1)] * 300)
    rows_per_key = count("*").over(Window.partitionBy("key"))
    expected_df = df.withColumns(
        {"number": row_number().over(full_series_window()), "of": rows_per_key}
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = ordering.add_row_numbers(df, "key", ["at"], "number", "of")
        assert_same_rows(collect_dicts(numbered_df), collect_dicts(expected_df))
        assert largest_partition_share(numbered_df) < 0.3


def test_get_latest_per_key_returns_one_intact_row(spark):
    df = make_series_df(
        spark, [("a", 2, None), ("a", 1, 9), ("a", None, 9), (None, 1, 1), (None, 1, 2)]
    )
    assert set(collect_tuples(ordering.get_latest_per_key(df, ["key"], ["at"]))) == {
        ("a", 2, None),
        (None, 1, 2),
    }
    assert collect_tuples(ordering.get_latest_per_key(df, [], ["at"])) == [
        ("a", 2, None)
    ]
    assert collect_tuples(ordering.get_latest_per_key(df.limit(0), [], ["at"])) == []
