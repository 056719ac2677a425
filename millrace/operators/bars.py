"""Validation, curation and per-asset time series features for one-minute price bars.

One asset can have years of bars, so no operator here sends a whole series to one task. Series are
partitioned by day; after deduplication a day has at most 86,400 rows per asset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    count_if,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    stddev_samp,
    to_date,
    when,
)

from millrace.functions.numeric import floor_div, null_to_zero
from millrace.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    epoch_to_timestamp_ntz,
    is_valid_epoch,
    periods_since_epoch,
)
from millrace.operators.ordering import as_of_join, apply_row_window, apply_range_window

PRICES = ("open_price", "high_price", "low_price", "close_price")
ROLLING_BARS = 5
HISTORY_FEATURES = (
    "lag_close_1",
    "lag_close_5",
    "volatility_1min",
    "volatility_5min",
    "rolling_mean_5",
    "rolling_volume_5",
)
QUOTE_FEATURES = ("streaming_current_price", "streaming_24h_change")
# Lookback periods for the price-change metrics, in minutes.
CHANGE_MINUTES = (1, 5, 60)
# Row order is checked in blocks of this many consecutive row ids.
LINES_PER_BLOCK = 1 << 17


def _deduplicate_bars(raw_df: DataFrame) -> DataFrame:
    """Keep the row with the highest `row_id` per asset and epoch, then drop zero-volume bars."""
    # Row ids are unique, so per-column `max_by` selects from one row and allows a hash aggregate.
    agg_exprs = (max_by(name, "row_id").alias(name) for name in (*PRICES, "volume"))
    latest_df = (
        raw_df.filter(col("epoch_s").isNotNull())
        .groupBy("asset", "epoch_s")
        .agg(*agg_exprs)
    )
    return latest_df.filter(~col("volume").eqNullSafe(0))


def curate_bars(raw_df: DataFrame) -> DataFrame:
    """Return timestamped bars without duplicates or zero volume. Anomalous prices are kept."""
    bar_time = epoch_to_timestamp_ntz("epoch_s")
    return _deduplicate_bars(raw_df.filter(is_valid_epoch("epoch_s"))).select(
        "asset",
        bar_time.alias("bar_time"),
        to_date(bar_time).alias("bar_date"),
        *PRICES,
        "volume",
    )


def clean_bars(raw_df: DataFrame) -> DataFrame:
    """Prepare bars for features: deduplicate, drop zero volume and require a positive close."""
    valid_df = _deduplicate_bars(raw_df).filter(col("close_price") > 0)
    return valid_df.select("asset", "epoch_s", "close_price", "volume")


def _compute_coverage_checks(raw_df: DataFrame) -> DataFrame:
    """Compute data quality counts per asset, using hourly minute bitmaps to reduce shuffle size."""
    minute = floor_div("epoch_s", SECONDS_PER_MINUTE)
    minute_bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod(minute, 60).cast("int")
    )
    counts = {
        "total_rows": F.count("*"),
        "null_timestamps": count_if(col("epoch_s").isNull()),
        "negative_price_rows": count_if(least(*PRICES) < 0),
        "zero_volume_rows": count_if(col("volume") == 0),
    }
    sums = [F.sum(name).alias(name) for name in counts]
    bounds = [F.min("first").alias("first"), F.max("last").alias("last")]
    hourly_df = (
        raw_df.withColumns({"first": minute, "last": minute})
        .groupBy(
            "asset",
            floor_div("epoch_s", SECONDS_PER_HOUR).alias("hour"),
            pmod("epoch_s", SECONDS_PER_MINUTE),
        )
        .agg(
            bit_or(minute_bit).alias("bits"),
            *bounds,
            *(v.alias(k) for k, v in counts.items()),
        )
        .groupBy("asset", "hour")
        .agg(
            F.sum(bit_count("bits")).alias("epochs"),
            bit_count(bit_or("bits")).alias("minutes"),
            *bounds,
            *sums,
        )
    )
    timestamped_count = F.sum("total_rows") - F.sum("null_timestamps")
    return hourly_df.groupBy("asset").agg(
        (timestamped_count - null_to_zero(F.sum("epochs"))).alias("duplicate_rows"),
        (F.max("last") - F.min("first") + 1 - F.sum("minutes")).alias(
            "missing_minutes"
        ),
        *sums,
    )


def _count_out_of_order_rows(raw_df: DataFrame, lines_per_block: int) -> DataFrame:
    """Count rows timestamped before the previous row, within each block and at its boundary."""
    block_window = Window.partitionBy("asset", "block").orderBy("row_id")
    block_stats_df = (
        raw_df.filter(col("epoch_s").isNotNull())
        .withColumn("block", floor_div("row_id", lines_per_block))
        .withColumn("goes_back", col("epoch_s") < lag("epoch_s").over(block_window))
        .groupBy("asset", "block")
        .agg(
            count_if("goes_back").alias("inside"),
            min_by("epoch_s", "row_id").alias("first"),
            max_by("epoch_s", "row_id").alias("last"),
        )
    )
    starts_out_of_order = col("first") < lag("last").over(
        Window.partitionBy("asset").orderBy("block")
    )
    count = col("inside") + null_to_zero(starts_out_of_order.cast("long"))
    return block_stats_df.select("asset", count.alias("out_of_order_rows"))


def compute_series_checks(
    raw_df: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Count null timestamps, duplicates, missing minutes and invalid or out-of-order rows per asset."""
    checks = (
        "total_rows",
        "null_timestamps",
        "duplicate_rows",
        "missing_minutes",
        "negative_price_rows",
        "zero_volume_rows",
        "out_of_order_rows",
    )
    return (
        _compute_coverage_checks(raw_df)
        .unionByName(
            _count_out_of_order_rows(raw_df, lines_per_block), allowMissingColumns=True
        )
        .groupBy("asset")
        .agg(*(null_to_zero(F.sum(name)).alias(name) for name in checks))
    )


def aggregate_full_window(
    agg_expr: Column, value_col: str, window: WindowSpec, window_size: int
) -> Column:
    """Aggregate over `window`, returning null unless it holds `window_size` non-null values."""
    return when(F.count(value_col).over(window) == window_size, agg_expr.over(window))


def _add_price_features(bars: DataFrame, series: WindowSpec) -> DataFrame:
    close = col("close_price")
    rolling_window = series.rowsBetween(1 - ROLLING_BARS, 0)

    def aggregate_rolling(agg_fn, value_col: str) -> Column:
        return aggregate_full_window(
            agg_fn(value_col), value_col, rolling_window, ROLLING_BARS
        )

    previous_close = lag(close).over(series)
    next_close = lead(close).over(series)
    return bars.withColumns(
        {
            "lag_close_1": previous_close,
            "lag_close_5": lag(close, ROLLING_BARS).over(series),
            "return_1": close / previous_close - 1,
        }
    ).withColumns(
        {
            "volatility_1min": F.abs("return_1"),
            "volatility_5min": aggregate_rolling(stddev_samp, "return_1"),
            "rolling_mean_5": aggregate_rolling(avg, "close_price"),
            "rolling_volume_5": aggregate_rolling(F.sum, "volume"),
            "next_close": next_close,
            "up_next_min": (next_close > close).cast("long"),
        }
    )


def compute_price_features(
    bars: DataFrame, block_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Add lags, returns, volatility, rolling aggregates and next-bar labels to clean bars.

    Windows are row-based and span time gaps. A value is null if a row it requires is missing.
    """
    return apply_row_window(
        bars,
        "asset",
        "epoch_s",
        _add_price_features,
        before=ROLLING_BARS,
        after=1,
        block_size=block_seconds,
    )


def clean_bars_with_quotes(
    raw_df: DataFrame,
    ticks_df: DataFrame,
    block_seconds: int = SECONDS_PER_DAY,
    *,
    keep_blocks: bool = False,
) -> DataFrame:
    """Clean bars and as-of join each to the latest priced tick strictly before its minute ends.

    Set `keep_blocks` to avoid a shuffle when window features are computed next.
    """
    # A tick can match any bar that starts less than a minute before it, or later.
    earliest_bar_epoch = periods_since_epoch("ingestion_time", 1) - (
        SECONDS_PER_MINUTE - 1
    )
    return as_of_join(
        clean_bars(raw_df),
        ticks_df.filter(col("price_usd").isNotNull()).withColumn(
            "epoch_s", earliest_bar_epoch
        ),
        "asset",
        "epoch_s",
        order=["ingestion_time", "tick_id"],
        columns={
            "quote_time": "ingestion_time",
            "streaming_current_price": "price_usd",
            "streaming_24h_change": "change_percent_24h",
        },
        block_size=block_seconds,
        left_cover=raw_df.filter(col("epoch_s").isNotNull()),
        keep_blocks=keep_blocks,
    )


def _add_change_metrics(bars: DataFrame, series: WindowSpec) -> DataFrame:
    def compute_pct_change(minutes: int) -> Column:
        lag_window = series.rangeBetween(
            -minutes * SECONDS_PER_MINUTE, -minutes * SECONDS_PER_MINUTE
        )
        return 100 * (col("close_price") / F.max("close_price").over(lag_window) - 1)

    last_hour_window = series.rangeBetween(1 - SECONDS_PER_HOUR, 0)
    previous_hour_window = series.rangeBetween(
        1 - 2 * SECONDS_PER_HOUR, -SECONDS_PER_HOUR
    )
    return bars.withColumns(
        {
            **{
                f"change_{minutes}m_pct": compute_pct_change(minutes)
                for minutes in CHANGE_MINUTES
            },
            "volatility_60m": stddev_samp("close_price").over(last_hour_window),
            "volume_60m": null_to_zero(F.sum("volume").over(last_hour_window)),
            "previous_volume_60m": null_to_zero(
                F.sum("volume").over(previous_hour_window)
            ),
        }
    )


def compute_price_kpis(
    bars: DataFrame, block_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Add time-based price changes, 60-minute volatility and volume for each of the last two hours."""
    return apply_range_window(
        bars,
        "asset",
        "epoch_s",
        _add_change_metrics,
        reach=2 * SECONDS_PER_HOUR,
        block_size=block_seconds,
    )
