"""Order-line sales reports. Strings are matched exactly, and rows are not deduplicated."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.operators import sales
from millrace.plans.jobs import job
from millrace.plans.retail.loading import retail_export_load
from millrace.sources.tables import InputSource, LoadedTables, read_table
from millrace.sources.warehouse import Warehouse


def _read_order_lines(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    return read_table(spark, data_dir, "store_lines")


@job
def retail_kpi_job(
    spark: SparkSession,
    data_dir: InputSource,
    warehouse: Warehouse | None = None,
    *,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Replace the KPI table with monthly revenue for the last twelve full months.

    `start` (inclusive) and `end` (exclusive) override the order date range.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    lines_df = _read_order_lines(spark, data_dir)
    revenue_df = sales.compute_trailing_monthly_revenue(
        lines_df, "order_date", "sales", start=start, end=end
    )
    return warehouse.replace_and_count("monthly_revenue_kpi", revenue_df)


@job
def margin_kpi_job(
    spark: SparkSession,
    data_dir: InputSource,
    warehouse: Warehouse | None = None,
    *,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Replace the KPI table of profit margins by sub-category, ship mode and quarter.

    `start` (inclusive) and `end` (exclusive) filter by order date.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    lines_df = _read_order_lines(spark, data_dir)
    if start:
        lines_df = lines_df.filter(col("order_date") >= start)
    if end:
        lines_df = lines_df.filter(col("order_date") < end)
    margins_df = sales.compute_quarterly_margins(
        lines_df, ["sub_category", "ship_mode"], "order_date"
    )
    return warehouse.replace_and_count("margin_kpi", margins_df)


@job
def retail_exports_to_kpis(
    spark: SparkSession,
    data_dir: InputSource,
    warehouse: Warehouse | None = None,
    *,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Load the landed order-line exports, then run `margin_kpi_job` on the published view."""
    warehouse = warehouse or Warehouse.trial(spark)
    retail_export_load(spark, data_dir, warehouse)
    return margin_kpi_job(
        spark, LoadedTables(warehouse), warehouse, start=start, end=end
    )


@job
def west_sub_categories(
    spark: SparkSession, data_dir: InputSource, *, region: str = "West"
) -> DataFrame:
    """Return the distinct sub-categories sold in `region`."""
    return sales.get_distinct_values(
        _read_order_lines(spark, data_dir), "sub_category", col("region") == region
    )


@job
def ship_mode_counts(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Count order lines per ship mode, overall and for technology products."""
    count_filters = {"technology_order_count": col("category") == "Technology"}
    return sales.count_by(
        _read_order_lines(spark, data_dir), ["ship_mode"], "order_count", count_filters
    )


@job
def top_profit_customers(
    spark: SparkSession, data_dir: InputSource, *, n: int = 10
) -> DataFrame:
    """Return the top `n` customers by total profit."""
    return sales.get_top_n_by_sum(
        _read_order_lines(spark, data_dir), "customer_id", "profit", n
    )


@job
def east_technology_discount(
    spark: SparkSession,
    data_dir: InputSource,
    *,
    category: str = "Technology",
    region: str = "East",
) -> DataFrame:
    """Return the mean discount for `category` in `region`."""
    condition = (col("category") == category) & (col("region") == region)
    return sales.compute_filtered_mean(
        _read_order_lines(spark, data_dir), "discount", condition
    )


@job
def segment_customer_counts(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Count distinct customers per segment."""
    lines_df = _read_order_lines(spark, data_dir)
    return sales.count_distinct_by(
        lines_df, "segment", "customer_id", "unique_customers"
    )


@job
def loss_making_sub_categories(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return the sub-categories with negative total profit."""
    return sales.find_negative_totals(
        _read_order_lines(spark, data_dir), "sub_category", "profit"
    )


@job
def product_sales_totals(
    spark: SparkSession, data_dir: InputSource, *, products: Sequence[str] | None = None
) -> DataFrame:
    """Return total sales per product, optionally filtered to `products`.

    A renamed product is reported under a single name.
    """
    lines_df = _read_order_lines(spark, data_dir)
    return sales.compute_totals_with_attribute(
        lines_df, "product_id", "product_name", "sales", products
    )


@job
def top_states_per_region(
    spark: SparkSession, data_dir: InputSource, *, n: int = 3
) -> DataFrame:
    """Return the top `n` states by sales in each region, including ties."""
    return sales.get_top_n_per_group(
        _read_order_lines(spark, data_dir), "region", "state", "sales", n
    )


@job
def most_improved_sub_categories(
    spark: SparkSession,
    data_dir: InputSource,
    *,
    base_year: int = 2016,
    year: int = 2017,
    n: int = 5,
) -> DataFrame:
    """Return the top `n` sub-categories by revenue increase from `base_year` to `year`."""
    lines_df = _read_order_lines(spark, data_dir)
    return sales.get_top_n_by_increase(
        lines_df, "sub_category", "order_date", "sales", base_year, year, n
    )


@job
def best_sub_category_per_region(
    spark: SparkSession, data_dir: InputSource
) -> DataFrame:
    """Return the single highest-revenue sub-category in each region."""
    return sales.get_top_item_per_group(
        _read_order_lines(spark, data_dir), "region", "sub_category", "sales"
    )


@job
def phones_yearly_growth(
    spark: SparkSession, data_dir: InputSource, *, sub_category: str = "Phones"
) -> DataFrame:
    """Return yearly revenue for `sub_category` and its growth over the previous year with data."""
    lines_df = _read_order_lines(spark, data_dir).filter(
        col("sub_category") == sub_category
    )
    return sales.compute_yoy_growth(lines_df, "order_date", "sales")


@job
def corporate_moving_average(
    spark: SparkSession, data_dir: InputSource, *, segment: str = "Corporate"
) -> DataFrame:
    """Return monthly revenue for `segment` with its three-month moving average."""
    lines_df = _read_order_lines(spark, data_dir).filter(col("segment") == segment)
    return sales.compute_moving_average(lines_df, "order_date", "sales")


@job
def margin_slices(
    spark: SparkSession, data_dir: InputSource, *, sub_category: str = "Tables"
) -> DataFrame:
    """Return the quarterly margin and discount for `sub_category`, by region and by ship mode.

    If losses correlate with the discount in both dimensions, discounting is the more likely cause.
    """
    lines_df = _read_order_lines(spark, data_dir).filter(
        col("sub_category") == sub_category
    )
    return sales.margin_slices(lines_df, ["region", "ship_mode"], "order_date")


@job
def year_coverage(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Count months with orders per year and flag incomplete years unsuitable for comparison."""
    return sales.year_coverage(_read_order_lines(spark, data_dir), "order_date")
