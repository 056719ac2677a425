"""Data quality checks, curation and features for the one-minute price history."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from millrace.functions.numeric import null_to_zero
from millrace.operators import bars, quality
from millrace.plans.jobs import job
from millrace.sources.files import cluster_for_write
from millrace.sources.tables import InputSource, read_table
from millrace.sources.warehouse import Warehouse
from millrace.storage import materialize

log = logging.getLogger(__name__)

CURATED_TABLE = "price_history"
# Minimum number of ticks for an asset to be useful for training.
MIN_TICKS_PER_ASSET = 10
# Maximum number of assets listed in a warning; the report includes all of them.
MAX_LOGGED_ASSETS = 20
# Bar columns checked for completeness, keyed by their name in the report.
CHECKED_COLUMNS = {
    "close": "close_price",
    "volume": "volume",
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
}


def _read_raw_bars(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    return read_table(spark, data_dir, "price_bars")


def sum_over_assets(asset_metrics_df: DataFrame) -> dict[str, int]:
    """Sum each metric across assets. Boolean columns yield the number of flagged assets."""
    sum_exprs = (
        null_to_zero(F.sum(col(c).cast("long"))).alias(c)
        for c in asset_metrics_df.drop("asset").columns
    )
    return asset_metrics_df.agg(*sum_exprs).first().asDict()


def compute_input_completeness(
    raw_bars_df: DataFrame, ticks_df: DataFrame
) -> DataFrame:
    """Count bars, non-null bar values and ticks for each asset present in either input."""
    tick_counts_df = ticks_df.groupBy("asset").agg(count("*").alias("streaming_count"))
    bar_counts_df = quality.compute_completeness(
        raw_bars_df, CHECKED_COLUMNS, ["asset"]
    )
    counts_df = bar_counts_df.join(tick_counts_df, "asset", "full").fillna(0)
    return counts_df.withColumn(
        "too_few_ticks", col("streaming_count") < MIN_TICKS_PER_ASSET
    )


def _warn_about_sparse_assets(completeness_df: DataFrame) -> None:
    sparse_df = completeness_df.filter("too_few_ticks")
    if sparsest_assets := [
        row.asset
        for row in sparse_df.orderBy("streaming_count", "asset").take(MAX_LOGGED_ASSETS)
    ]:
        sparse_count = (
            sparse_df.count()
            if len(sparsest_assets) == MAX_LOGGED_ASSETS
            else len(sparsest_assets)
        )
        log.warning(
            "%d assets have fewer than %d ticks; the thinnest are %s",
            sparse_count,
            MIN_TICKS_PER_ASSET,
            sparsest_assets,
        )


@job
def price_input_completeness(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Report each asset's bar completeness and whether it has enough ticks for training."""
    ticks_df = read_table(spark, data_dir, "price_ticks")
    completeness_df = materialize(
        compute_input_completeness(_read_raw_bars(spark, data_dir), ticks_df)
    )
    _warn_about_sparse_assets(completeness_df)
    return completeness_df


@job
def bar_series_checks(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Check each asset for gaps, duplicates, negative prices, zero volume and out-of-order bars."""
    return bars.compute_series_checks(_read_raw_bars(spark, data_dir))


@job
def price_history_curation(
    spark: SparkSession, data_dir: InputSource, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report data quality issues in the raw history, then overwrite the curated table.

    The table is partitioned by date, and each partition is clustered by close price and volume.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    raw_bars_df = _read_raw_bars(spark, data_dir)
    warehouse.report(
        "price_history_checks", sum_over_assets(bars.compute_series_checks(raw_bars_df))
    )
    curated_df = bars.curate_bars(raw_bars_df)
    clustered_df = cluster_for_write(
        curated_df, ["bar_date"], ["close_price", "volume"]
    )
    return warehouse.replace_table(CURATED_TABLE, clustered_df, "bar_date").select(
        *curated_df.columns
    )


@job
def bar_features(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Compute returns, lags, volatility, rolling statistics and next-bar labels per cleaned bar."""
    return bars.compute_price_features(
        bars.clean_bars(_read_raw_bars(spark, data_dir))
    ).drop("volume")


@job
def bar_live_features(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Join each cleaned bar to the latest live price and daily change as of its close."""
    ticks_df = read_table(spark, data_dir, "price_ticks")
    return bars.clean_bars_with_quotes(_read_raw_bars(spark, data_dir), ticks_df).drop(
        "volume"
    )


@job
def price_change_kpis(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Compute 1-, 5- and 60-minute price changes, volatility and volume trend per cleaned bar."""
    return bars.compute_price_kpis(
        bars.clean_bars(_read_raw_bars(spark, data_dir))
    ).drop("volume")
