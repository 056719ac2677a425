"""Sales analytics over order lines.

Every operator aggregates first, so windows and sorts only process one row per group or calendar
period. Null keys form their own group, and null amounts are ignored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    lit,
    rank,
    row_number,
    trunc,
    when,
)

from millrace.functions.numeric import MONEY_DECIMAL_PLACES, money_ratio
from millrace.functions.times import months_since_epoch, month_start, year_month
from millrace.operators.ordering import get_top_n

MONTHS_PER_YEAR = 12


def _sum_by(
    df: DataFrame, keys: Sequence[Column | str], value: str, output_col: str
) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(value).alias(output_col))


def _desc_by_rounded_total(total_col: str) -> Column:
    return F.round(total_col, MONEY_DECIMAL_PLACES).desc_nulls_last()


def _drop_null_dates(df: DataFrame, date: str) -> DataFrame:
    return df.filter(col(date).isNotNull())


def get_distinct_values(df: DataFrame, column: str, condition: Column) -> DataFrame:
    """Return the sorted distinct values of `column` in rows matching `condition`."""
    return df.filter(condition).select(column).distinct().orderBy(column)


def count_by(
    df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count rows per group, largest first. Each of `conditions` adds a count in the same scan."""
    conditional_counts = [
        count_if(condition).alias(label)
        for label, condition in (conditions or {}).items()
    ]
    return (
        df.groupBy(*keys)
        .agg(count("*").alias(count_col), *conditional_counts)
        .orderBy(desc(count_col), *keys)
    )


def get_top_n_by_sum(df: DataFrame, key: str, value: str, n: int = 10) -> DataFrame:
    """Return the top `n` groups by `total_<value>`, with their rank in `<value>_rank`."""
    total_col = f"total_{value}"
    sort_order = [_desc_by_rounded_total(total_col), asc_nulls_last(key)]
    return get_top_n(
        _sum_by(df, [key], value, total_col), sort_order, n, f"{value}_rank"
    )


def compute_filtered_mean(df: DataFrame, value: str, condition: Column) -> DataFrame:
    """Return one row with `avg_<value>`, the unweighted mean over rows matching `condition`."""
    return df.filter(condition).agg(avg(value).alias(f"avg_{value}"))


def count_distinct_by(
    df: DataFrame, key: str, column: str, count_col: str
) -> DataFrame:
    """Return the exact count of distinct non-null values of `column` per group."""
    return df.groupBy(key).agg(count_distinct(column).alias(count_col))


def compute_trailing_monthly_revenue(
    df: DataFrame,
    date: str,
    value: str,
    months: int = MONTHS_PER_YEAR,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Compute monthly revenue from `start` (inclusive) to `end` (exclusive).

    `end` defaults to the first day of the latest month in the data, excluding that partial month.
    `start` defaults to `months` before `end`. The bounds are resolved first so that they can be
    pushed down as literals to prune the scan.
    """
    if end is None:
        last_month = df.agg(months_since_epoch(F.max(date))).first()[0]
        end_date = month_start(lit(last_month).cast("int"))
    else:
        end_date = lit(end)
    start_date = add_months(end_date, -months) if start is None else lit(start)
    filtered_df = df.filter((col(date) >= start_date) & (col(date) < end_date))
    monthly_df = _sum_by(
        filtered_df, [trunc(date, "month").alias("month")], value, "monthly_revenue"
    )
    return monthly_df.select(year_month("month").alias("year_month"), "monthly_revenue")


def find_negative_totals(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return the groups with a negative `total_<value>`, most negative first."""
    total_col = f"total_{value}"
    losses_df = _sum_by(df, [key], value, total_col).filter(
        F.round(total_col, MONEY_DECIMAL_PLACES) < 0
    )
    return losses_df.orderBy(total_col, key)


def compute_totals_with_attribute(
    df: DataFrame,
    key: str,
    attribute_col: str,
    value: str,
    ids: Sequence[object] | None = None,
) -> DataFrame:
    """Return the total and one attribute value per non-null key, optionally filtered to `ids`.

    If a key has several attribute values, the minimum is used. Computing it in the same aggregation
    as the sum avoids a join that could fan out and inflate the total.
    """
    key_filter = col(key).isNotNull() if ids is None else col(key).isin(list(ids))
    aggregates = F.min(attribute_col).alias(attribute_col), F.sum(value).alias(
        f"total_{value}"
    )
    return df.filter(key_filter).groupBy(key).agg(*aggregates)


def get_top_n_per_group(
    df: DataFrame, group_col: str, item_col: str, value: str, n: int = 3
) -> DataFrame:
    """Return the top `n` items by total in each group. Ties share a rank and are all included."""
    total_col = f"total_{value}"
    rank_col = f"{value}_rank"
    rank_window = Window.partitionBy(group_col).orderBy(
        _desc_by_rounded_total(total_col)
    )
    ranked_df = _sum_by(df, [group_col, item_col], value, total_col).withColumn(
        rank_col, rank().over(rank_window)
    )
    return ranked_df.filter(col(rank_col) <= n).withColumn(
        rank_col, col(rank_col).cast("long")
    )


def get_top_item_per_group(
    df: DataFrame, group_col: str, item_col: str, value: str
) -> DataFrame:
    """Return the item with the highest total in each group, breaking ties by ascending name."""
    total_col = f"total_{value}"
    rank_window = Window.partitionBy(group_col).orderBy(
        _desc_by_rounded_total(total_col), asc_nulls_last(item_col)
    )
    totals_df = _sum_by(df, [group_col, item_col], value, total_col)
    ranked_df = totals_df.withColumn("_place", row_number().over(rank_window))
    return ranked_df.filter(col("_place") == 1).drop("_place")


def get_top_n_by_increase(
    df: DataFrame,
    key: str,
    date: str,
    value: str,
    base_year: int,
    year: int,
    n: int = 5,
) -> DataFrame:
    """Return the top `n` groups by change in total between two years. Both totals must exist."""

    def is_in_year(calendar_year: int) -> Column:
        return col(date).between(
            dt.date(calendar_year, 1, 1), dt.date(calendar_year, 12, 31)
        )

    base_col = f"{value}_{base_year}"
    comparison_col = f"{value}_{year}"
    return (
        df.filter(is_in_year(base_year) | is_in_year(year))
        .groupBy(key)
        .agg(
            F.sum(when(is_in_year(base_year), col(value))).alias(base_col),
            F.sum(when(is_in_year(year), col(value))).alias(comparison_col),
        )
        .withColumn("yoy_delta", col(comparison_col) - col(base_col))
        .filter(col("yoy_delta").isNotNull())
        .orderBy(_desc_by_rounded_total("yoy_delta"), asc_nulls_last(key))
        .limit(n)
    )


def compute_yoy_growth(df: DataFrame, date: str, value: str) -> DataFrame:
    """Compute yearly revenue and percentage growth over the previous year present in the data."""
    order_year = F.year(date).cast("long").alias("order_year")
    yearly_df = _sum_by(
        _drop_null_dates(df, date), [order_year], value, "yearly_revenue"
    )
    prev_revenue = lag("yearly_revenue").over(Window.orderBy("order_year"))
    scaled_delta = 100 * (col("yearly_revenue") - col("prev_revenue"))
    return yearly_df.withColumn("prev_revenue", prev_revenue).withColumn(
        "yoy_pct", money_ratio(scaled_delta, "prev_revenue")
    )


def compute_moving_average(
    df: DataFrame, date: str, value: str, n: int = 3
) -> DataFrame:
    """Compute monthly revenue and its trailing `n`-row mean, `ma_<n>`, skipping missing months."""
    month = trunc(date, "month").alias("month")
    monthly_df = _sum_by(_drop_null_dates(df, date), [month], value, "monthly_revenue")
    trailing_window = Window.orderBy("month").rowsBetween(1 - n, 0)
    return monthly_df.withColumn(
        f"ma_{n}", avg("monthly_revenue").over(trailing_window)
    )


def _margin_aggregates() -> list[Column]:
    return [
        F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
        money_ratio(F.sum("profit"), F.sum("sales")).alias("profit_margin"),
        avg("discount").alias("avg_discount"),
    ]


def compute_quarterly_margins(
    df: DataFrame, keys: Sequence[str], date: str
) -> DataFrame:
    """Compute row count, sales, profit, margin and mean discount per group and quarter.

    Losses are flagged in `below_break_even`.
    """
    is_loss = (F.round(F.sum("profit"), MONEY_DECIMAL_PLACES) < 0).eqNullSafe(True)
    return df.groupBy(*keys, trunc(date, "quarter").alias("year_quarter")).agg(
        count("*").alias("row_count"),
        *_margin_aggregates(),
        is_loss.alias("below_break_even"),
    )


def margin_slices(df: DataFrame, dimensions: Sequence[str], date: str) -> DataFrame:
    """Compute quarterly sales, profit, margin and mean discount for each dimension separately.

    `slice_by` names the dimension and `slice_value` holds its value. All dimensions share one scan.
    """
    id_cols = ["year_quarter", "sales", "profit", "discount"]
    return (
        df.withColumn("year_quarter", trunc(date, "quarter"))
        .unpivot(id_cols, list(dimensions), "slice_by", "slice_value")
        .groupBy("slice_by", "slice_value", "year_quarter")
        .agg(*_margin_aggregates(), count("*").alias("row_count"))
    )


def year_coverage(df: DataFrame, date: str) -> DataFrame:
    """Count the months with data in each year and flag incomplete years."""
    month_bitmask = bit_or(call_function("shiftleft", lit(1), F.month(date)))
    return (
        _drop_null_dates(df, date)
        .groupBy(F.year(date).cast("long").alias("order_year"))
        .agg(bit_count(month_bitmask).cast("long").alias("months_present"))
        .withColumn("is_incomplete", col("months_present") < MONTHS_PER_YEAR)
    )
