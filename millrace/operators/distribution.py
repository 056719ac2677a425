"""Aggregations for distribution charts: histogram, density curve, box plot and annotations."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    percentile_approx,
    sequence,
    stddev_samp,
    try_divide,
    when,
)
from pyspark.sql.types import IntegralType

from millrace.functions.numeric import truncated_div

# Densities below this are reported as 0.
NEGLIGIBLE_DENSITY = 1e-12
# Beyond this many bandwidths a Gaussian kernel underflows to exactly 0 in double precision.
KERNEL_CUTOFF = 39
# Box-plot quartiles of n values have a rank error of at most n / QUARTILE_ACCURACY.
QUARTILE_ACCURACY = 1_000


def _count_values(df: DataFrame, column: str) -> DataFrame:
    non_null = df.filter(col(column).isNotNull())
    return non_null.groupBy(col(column).alias("value")).agg(F.count("*").alias("rows"))


def _sum_by_index(
    df: DataFrame, index_col: str, value_col: str, size: int
) -> DataFrame:
    """Sum `value_col` for each index from 0 to `size` - 1, filling missing indices with 0."""
    zeros = df.sparkSession.range(0, size, 1, 1).select(
        col("id").alias(index_col), lit(0).alias(value_col)
    )
    return (
        df.unionByName(zeros).groupBy(index_col).agg(F.sum(value_col).alias(value_col))
    )


def compute_histogram(
    df: DataFrame, column: str, bins: int = 50, count: str = "row_count"
) -> DataFrame:
    """Count values in equal-width bins from the minimum to the maximum, including empty bins.

    Bins are half-open, [start, end), except that the last one includes the maximum. Integers
    are binned with exact arithmetic. A constant column uses a range of width 1 around its value.
    """
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    if min_value == max_value:
        start = (min_value or 0) - 0.5
        range_width = 1.0
        bin_index = lit(bins // 2)
    else:
        start = float(min_value)
        range_width = float(max_value - min_value)
        if isinstance(df.schema[column].dataType, IntegralType):
            operands = lit(min_value), lit(max_value), col("value")
            low, high, value = (operand.cast("decimal(20,0)") for operand in operands)
            bin_index = truncated_div((value - low) * bins, high - low)
        else:
            bin_index = floor((col("value") - start) * bins / range_width)
    binned = _count_values(df, column).select(
        least(bin_index, lit(bins - 1)).cast("long").alias("bin_no"),
        col("rows").alias(count),
    )
    bin_no = col("bin_no")
    return _sum_by_index(
        binned, "bin_no", count, 0 if min_value is None else bins
    ).select(
        bin_no,
        (start + bin_no * range_width / bins).alias("bin_start"),
        (start + (bin_no + 1) * range_width / bins).alias("bin_end"),
        count,
    )


def density(
    df: DataFrame, column: str, num_points: int = 200, at: str = "value"
) -> DataFrame:
    """Compute a Gaussian kernel density estimate at evenly spaced points over the column's range.

    The bandwidth follows Scott's rule. Each distinct value is weighted by its count and evaluated
    only at points within the kernel cutoff. The result is empty for fewer than two distinct values.
    """
    aggregates = F.count(column), F.min(column), F.max(column), stddev_samp(column)
    num_values, min_value, max_value, stddev = df.agg(*aggregates).first()
    if min_value == max_value or not stddev:
        null_double = lit(None).cast("double")
        return df.sparkSession.range(0).select(
            col("id").alias("point_no"),
            null_double.alias(at),
            null_double.alias("density"),
        )

    bandwidth = stddev * num_values**-0.2
    step = float(max_value - min_value) / (num_points - 1)
    position = float(min_value) + col("point_no") * step
    nearest = F.round((col("value") - float(min_value)) / step).cast("long")
    radius = math.ceil(min(KERNEL_CUTOFF * bandwidth / step, num_points)) + 1
    point_indices = sequence(
        greatest(nearest - radius, lit(0)), least(nearest + radius, lit(num_points - 1))
    )
    distance = (position - col("value")) / bandwidth
    kernels = (
        _count_values(df, column)
        .withColumn("point_no", explode(point_indices))
        .select(
            "point_no", (col("rows") * exp(-0.5 * distance * distance)).alias("mass")
        )
    )
    estimate = col("mass") / (num_values * bandwidth * math.sqrt(2 * math.pi))
    return _sum_by_index(kernels, "point_no", "mass", num_points).select(
        "point_no",
        position.alias(at),
        when(estimate < NEGLIGIBLE_DENSITY, 0.0).otherwise(estimate).alias("density"),
    )


def compute_box_plot_stats(
    df: DataFrame, keys: Sequence[str], column: str, name: str, count: str
) -> DataFrame:
    """Compute the non-null count, exact min and max, and approximate quartiles per group."""
    quartiles = percentile_approx(column, [0.25, 0.5, 0.75], QUARTILE_ACCURACY)
    return (
        df.filter(col(column).isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("*").alias(count),
            F.min(column).alias(f"min_{name}"),
            *(
                quartiles[i].alias(f"{q}_{name}")
                for i, q in enumerate(("q1", "median", "q3"))
            ),
            F.max(column).alias(f"max_{name}"),
        )
    )


def range_share_aggregates(
    column: str, low: float, high: float
) -> tuple[Column, Column]:
    """Return aggregates for the count and percentage of all rows within inclusive bounds."""
    in_range_count = count_if(col(column).between(low, high))
    return in_range_count, try_divide(100.0 * in_range_count, F.count("*"))


def combined_min_max(columns: Sequence[str]) -> tuple[Column, Column]:
    """Return aggregates for the overall minimum and maximum across `columns`."""
    return least(*map(F.min, columns)), greatest(*map(F.max, columns))


def compute_scatter_grid(
    df: DataFrame, x: str, y: str, bins: int, *aggregates: Column
) -> DataFrame:
    """Bin scatter plot points into a square grid and compute `aggregates` per non-empty cell.

    Both axes span the `combined_min_max` range, so the line x = y runs through the diagonal cells.
    Each cell is identified by its lower edges, `<x>_from` and `<y>_from`.
    """
    points = df.filter(isnotnull(x) & isnotnull(y))
    min_value, max_value = (
        float(bound or 0) for bound in points.agg(*combined_min_max([x, y])).first()
    )
    bin_width = (max_value - min_value) / bins or 1.0

    def lower_edge(axis: str) -> Column:
        bin_index = least(floor((col(axis) - min_value) / bin_width), lit(bins - 1))
        return (min_value + bin_index * bin_width).alias(f"{axis}_from")

    return points.groupBy(lower_edge(x), lower_edge(y)).agg(*aggregates)
