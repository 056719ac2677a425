"""Order-dependent operations on series that may be too large for one task.

A window partitioned by the series key sends a whole series to one task. These operators split
each series into blocks, process the blocks in parallel, and correct the block boundaries using a
few rows per block. Results are identical to those of a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lag,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
)

from millrace.functions.numeric import floor_div, null_to_zero
from millrace.storage import materialize

WindowTransform = Callable[[DataFrame, WindowSpec], DataFrame]

# Rows per chunk when recomputing block boundaries with `wide_seams`.
SEAM_ROWS = 20_000


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to the `order` columns, with nulls ranked lowest.

    The remaining columns break ties, so the result never depends on input order. Using an
    aggregate reduces each group before the shuffle and also works on streaming DataFrames.
    """
    tiebreak_cols = [name for name in df.columns if name not in {*keys, *order}]
    latest = df.groupBy(*keys).agg(F.max(struct(*order, *tiebreak_cols)).alias("_best"))
    if not keys:
        latest = latest.filter(col("_best").isNotNull())
    return latest.select(*keys, "_best.*").select(*df.columns)


def get_latest_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    n: int,
    rank: str = "recency_rank",
) -> DataFrame:
    """Return the latest `n` rows per key according to `order`, ranked from 1.

    Spark applies the limit to every input partition first, so a hot key shuffles few rows.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc, order))
    ranked = df.withColumn(rank, F.row_number().over(window)).filter(col(rank) <= n)
    return ranked.withColumn(rank, col(rank).cast("long"))


def get_top_n(df: DataFrame, order: Sequence[Column], n: int, rank: str) -> DataFrame:
    """Return the top `n` rows by `order`, ranked from 1. Only those rows move to one partition."""
    row_number = F.row_number().over(Window.orderBy(*order)).cast("long")
    return df.orderBy(*order).limit(n).withColumn(rank, row_number)


def _apply_in_overlapping_chunks(
    rows: DataFrame,
    key: str,
    position_col: str,
    step: WindowTransform,
    before: int,
    after: int,
) -> DataFrame:
    """Apply `step` to chunks of `SEAM_ROWS` rows, each padded with rows from adjacent chunks.

    Row numbers are computed within each block and offset by the sizes of the preceding blocks, so
    the per-key window processes only one row per block.
    """
    preceding_blocks = (
        Window.partitionBy(key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        rows.groupBy(key, "_block")
        .count()
        .select(
            key,
            "_block",
            null_to_zero(F.sum("count").over(preceding_blocks)).alias("_offset"),
        )
    )
    row_in_block = F.row_number().over(
        Window.partitionBy(key, "_block").orderBy(position_col)
    )
    numbered = rows.join(offsets, [key, "_block"]).withColumn(
        "_number", col("_offset") + row_in_block
    )

    def chunk_id(shift: int) -> Column:
        return floor_div(col("_number") + shift, SEAM_ROWS)

    chunked = numbered.withColumn(
        "_stretch", explode(sequence(chunk_id(-after), chunk_id(before)))
    )
    transformed = step(
        chunked, Window.partitionBy(key, "_stretch").orderBy(position_col)
    )
    return transformed.filter(col("_stretch") == chunk_id(0)).drop(
        "_offset", "_number", "_stretch"
    )


def apply_row_window(
    df: DataFrame,
    key: str,
    position_col: str,
    step: WindowTransform,
    *,
    before: int,
    after: int,
    block_size: int,
    wide_seams: bool = False,
) -> DataFrame:
    """Apply `step`, which reads at most `before` preceding and `after` following rows in a series.

    `position_col` holds integers that are unique within a key, so a block has at most `block_size`
    rows. Rows whose window frame fits within their block are computed there. Boundary rows are
    recomputed over the first and last few rows of every block, which include their full frame
    regardless of gaps in position. Both branches reuse the same shuffle.

    Set `wide_seams` if the frame is so wide that boundary rows make up much of a series. Those
    rows are then processed in overlapping chunks, and the result is materialized.
    """
    frame_span = before + after
    block_window = Window.partitionBy(key, "_block").orderBy(position_col)

    def is_near_boundary(rows_before: int, rows_after: int) -> Column:
        preceding = lag(position_col, rows_before)
        following = lead(position_col, rows_after)
        return (
            preceding.over(block_window).isNull()
            | following.over(block_window).isNull()
        )

    if "_block" not in df.columns:
        df = df.withColumn("_block", floor_div(position_col, block_size))
    flagged = df.withColumns(
        {
            "_on_seam": is_near_boundary(before, after),
            "_by_seam": is_near_boundary(frame_span, frame_span),
        }
    )
    transformed = step(flagged, block_window)
    if wide_seams:
        transformed = materialize(transformed)
        boundary_input = transformed.filter("_by_seam").select(*flagged.columns)
        boundary_rows = materialize(
            _apply_in_overlapping_chunks(
                boundary_input, key, position_col, step, before, after
            ).filter("_on_seam")
        )
    else:
        boundary_window = Window.partitionBy(key).orderBy(position_col)
        boundary_rows = step(flagged.filter("_by_seam"), boundary_window).filter(
            "_on_seam"
        )
    interior_rows = transformed.filter(~col("_on_seam"))
    return interior_rows.unionByName(boundary_rows).drop(
        "_block", "_on_seam", "_by_seam"
    )


def apply_range_window(
    df: DataFrame,
    key: str,
    position_col: str,
    step: WindowTransform,
    *,
    reach: int,
    block_size: int,
) -> DataFrame:
    """Apply `step`, which looks back at most `reach` units of `position_col` in a series.

    Rows at the end of each block are replicated into the next, and the copies dropped afterwards.
    The window is ordered by the offset from the block's start, so its bounds cannot overflow.
    """
    if reach > block_size:
        raise ValueError(
            "a block must be at least as long as the range that is looked back"
        )
    offset = pmod(position_col, block_size)
    block_shift = col("_lent")
    block_shifts = sequence(lit(0), (offset >= block_size - reach).cast("int"))
    blocks = df.withColumn("_lent", explode(block_shifts)).withColumns(
        {
            "_block": floor_div(position_col, block_size) + block_shift,
            "_offset": offset - block_shift * block_size,
        }
    )
    block_window = Window.partitionBy(key, "_block").orderBy("_offset")
    return (
        step(blocks, block_window)
        .filter(block_shift == 0)
        .drop("_lent", "_block", "_offset")
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    position_col: str,
    *,
    order: Sequence[str],
    columns: Mapping[str, str],
    block_size: int,
    left_cover: DataFrame | None = None,
    keep_blocks: bool = False,
) -> DataFrame:
    """Join each left row to its key's latest right row at or before its integer `position_col`.

    `order` breaks ties between right rows at one position, and `columns` maps output names to right
    columns. Both sides are unioned and right rows are forward-filled within each block. Each block
    is seeded with the latest right row of all preceding blocks, using one summary row per block.

    Seeding requires the set of blocks in `left`. If `left` is expensive to compute, pass a cheaper
    DataFrame with a superset of its keys and positions as `left_cover`. `keep_blocks` retains the
    block column so that `apply_row_window` can reuse the partitioning without another shuffle.
    """
    block_id = floor_div(position_col, block_size).alias("_block")
    fields = dict.fromkeys([position_col, *order, *columns.values()])
    candidates = right.select(key, position_col, struct(*fields).alias("_match"))

    left_blocks = (
        (left if left_cover is None else left_cover).select(key, block_id).distinct()
    )
    latest_per_block = (
        candidates.select(key, block_id, "_match")
        .unionByName(left_blocks, allowMissingColumns=True)
        .groupBy(key, "_block")
        .agg(F.max("_match").alias("_match"))
    )
    preceding_blocks = (
        Window.partitionBy(key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds = latest_per_block.withColumn(
        "_match", F.max("_match").over(preceding_blocks)
    )

    combined = (
        left.withColumn("_is_left", lit(True))
        .unionByName(
            get_latest_per_key(candidates, [key, position_col], ["_match"]),
            allowMissingColumns=True,
        )
        .withColumn("_block", block_id)
        .unionByName(seeds.filter(col("_match").isNotNull()), allowMissingColumns=True)
    )
    # Relies on nulls sorting first: seeds have a null position and right rows a null `_is_left`.
    fill_window = (
        Window.partitionBy(key, "_block")
        .orderBy(position_col, "_is_left")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = combined.withColumn(
        "_match", last("_match", ignorenulls=True).over(fill_window)
    )
    right_cols = [col("_match")[source].alias(name) for name, source in columns.items()]
    block_cols = ["_block"] if keep_blocks else []
    return filled.filter("_is_left").select(*left.columns, *right_cols, *block_cols)


def add_row_numbers(
    df: DataFrame, key: str, order: Sequence[str], number: str, total_col: str
) -> DataFrame:
    """Add a 1-based row number by `order` and the total row count for each non-null key.

    A global sort splits a hot key across as many range partitions as its size requires, even if
    its rows are identical. A row's number is its position in its partition plus the key's row count
    in preceding partitions. Both sets of row IDs are materialized so retries cannot change them.
    """
    with_ids = materialize(df.withColumn("_copy", monotonically_increasing_id()))
    sort_key = [key, *order, "_copy"]
    sorted_rows = materialize(
        with_ids.repartitionByRange(*sort_key)
        .sortWithinPartitions(*sort_key)
        .drop("_copy")
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    key_window = Window.partitionBy(key)
    preceding_ranges = key_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        sorted_rows.groupBy(key, "_range")
        .agg(count("*").alias("_rows"), F.min("_place").alias("_first"))
        .select(
            key,
            "_range",
            (
                null_to_zero(F.sum("_rows").over(preceding_ranges)) - col("_first") + 1
            ).alias("_shift"),
            F.sum("_rows").over(key_window).alias(total_col),
        )
    )
    return sorted_rows.join(offsets, [key, "_range"]).select(
        *df.columns, (col("_place") + col("_shift")).alias(number), total_col
    )
