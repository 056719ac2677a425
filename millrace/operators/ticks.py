"""Operators for live price quotes: latest state, candles, gap filling and price history joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    timestamp_seconds,
    try_divide,
)

from millrace.functions.numeric import null_to_zero
from millrace.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_MINUTE,
    minutes_since_epoch,
    periods_since_epoch,
    period_start,
)
from millrace.operators.joins import LookupTable
from millrace.operators.ordering import (
    get_latest_per_key,
    get_latest_n_per_key,
    apply_row_window,
)

# Ticks are ordered by the collector's timestamp, then by arrival order.
TICK_ORDER = ("ingestion_time", "tick_id")
# A candle stores the sort keys of its first and last ticks so that it can be updated incrementally.
CANDLE_BOUNDARY_COLUMNS = ("first_tick", "last_tick")
QUOTE_FIELDS = ("price_usd", "change_percent_24h", "volume_usd_24h")

# Enriched tick features copied from a tick or bar column, with nulls replaced by 0.
_COPIED_FEATURES = {
    "streaming_change_24h": "change_percent_24h",
    "streaming_volume_24h": "volume_usd_24h",
    "batch_latest_close": "close_price",
    "batch_latest_volume": "volume",
    "batch_latest_open": "open_price",
    "batch_latest_high": "high_price",
    "batch_latest_low": "low_price",
}
ENRICHED_FEATURES = (*_COPIED_FEATURES, "minutes_since_batch")

_MINUTES_PER_DAY = SECONDS_PER_DAY // SECONDS_PER_MINUTE


def latest_prices(ticks: DataFrame) -> DataFrame:
    """Return the latest tick for each asset, even if its price is null."""
    return get_latest_per_key(ticks, ["asset"], TICK_ORDER)


def build_latest_prices_query(ticks: str) -> str:
    """Build the SQL for a view of each asset's latest tick price in the table named by `ticks`."""
    return f"""
        SELECT asset, newest.tick_id, newest.ingestion_time, newest.price_usd
        FROM (SELECT asset, max(struct({", ".join(TICK_ORDER)}, price_usd)) AS newest
              FROM {ticks} GROUP BY asset)"""


def recent_ticks(ticks: DataFrame, n: int) -> DataFrame:
    """Return the latest `n` ticks for each asset, with a one-based `recency_rank`."""
    return get_latest_n_per_key(ticks, ["asset"], TICK_ORDER, n)


def get_latest_bars(bars: DataFrame) -> DataFrame:
    """Return the latest bar for each asset, even if its close price is null."""
    return get_latest_per_key(
        bars.filter(col("epoch_s").isNotNull()), ["asset"], ["epoch_s", "row_id"]
    )


def build_latest_priced_bar_lookup(bars: DataFrame) -> LookupTable:
    """Build a lookup of each asset's latest bar with a non-null close, for joining to ticks."""
    return LookupTable(
        get_latest_bars(bars.filter(col("close_price").isNotNull())), "asset"
    )


def enrich_with_latest_bar(ticks: DataFrame, bar_lookup: LookupTable) -> DataFrame:
    """Add `ENRICHED_FEATURES` to each tick, derived from the tick and its asset's latest bar.

    This is a snapshot join, not an as-of join, so older ticks get the same bar. Ticks without a
    matching bar are dropped.
    """
    leading_cols = ("tick_id", "asset", "ingestion_time", "price_usd")
    return bar_lookup.join(ticks).select(
        *leading_cols,
        *ticks.drop(*leading_cols, *_COPIED_FEATURES.values()).columns,
        *(
            null_to_zero(source).alias(name)
            for name, source in _COPIED_FEATURES.items()
        ),
        minutes_since_epoch("ingestion_time", "epoch_s").alias("minutes_since_batch"),
    )


def build_live_vs_batch_query(
    ticks: str, latest_bars_table: str, *, broadcast: bool
) -> str:
    """Build SQL that pairs each tick's price with the close from a table of `get_latest_bars` rows.

    Both sides are plain scans, so without `broadcast`, adaptive query execution splits the
    partitions of a skewed asset.
    """
    return f"""
        SELECT {"/*+ BROADCAST(bars) */" if broadcast else ""}
               tick_id, asset, ingestion_time, price_usd, close_price AS last_batch_close
        FROM {ticks} AS ticks JOIN {latest_bars_table} AS bars USING (asset)"""


def add_prediction_errors(
    scored_df: DataFrame, actual_col: str, predicted_col: str
) -> DataFrame:
    """Add `absolute_error` and `error_percentage` (of the actual value, rounded to two decimals)."""
    error = F.abs(col(actual_col) - col(predicted_col))
    return scored_df.withColumns(
        {
            "absolute_error": error,
            "error_percentage": F.round(try_divide(100 * error, actual_col), 2),
        }
    )


def ticks_to_candles(ticks: DataFrame, interval_seconds: int) -> DataFrame:
    """Convert each tick with a non-null price into a single-tick candle for its interval."""
    return ticks.filter(col("price_usd").isNotNull()).select(
        "asset",
        period_start("ingestion_time", interval_seconds).alias("candle_start"),
        *(
            col("price_usd").alias(f"{prefix}_price")
            for prefix in ("open", "high", "low", "close")
        ),
        lit(1).cast("long").alias("tick_count"),
        *(struct(*TICK_ORDER).alias(name) for name in CANDLE_BOUNDARY_COLUMNS),
    )


def merge_candles(candles: DataFrame) -> DataFrame:
    """Merge `ticks_to_candles` rows or previously merged candles into one per asset and interval."""
    aggregates = {
        "open_price": min_by("open_price", "first_tick"),
        "high_price": F.max("high_price"),
        "low_price": F.min("low_price"),
        "close_price": max_by("close_price", "last_tick"),
        "tick_count": F.sum("tick_count"),
        "first_tick": F.min("first_tick"),
        "last_tick": F.max("last_tick"),
    }
    keys = [name for name in candles.columns if name not in aggregates]
    return candles.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def _add_last_minute(quotes: DataFrame, series: WindowSpec) -> DataFrame:
    return quotes.withColumn("last_minute", lead("minute").over(series) - 1)


def forward_fill_quotes(
    ticks: DataFrame, block_minutes: int = _MINUTES_PER_DAY
) -> DataFrame:
    """Forward-fill quotes to one row per asset and minute.

    Each series runs from the asset's first priced tick to its last tick, priced or not. A minute
    uses the latest priced tick before its end, with no staleness limit. Long gaps are first split
    into chunks of `block_minutes` so that separate tasks can fill them.
    """
    bucketed_df = ticks.withColumn(
        "minute", periods_since_epoch("ingestion_time", SECONDS_PER_MINUTE)
    )
    quotes = get_latest_per_key(
        bucketed_df.filter(col("price_usd").isNotNull()),
        ["asset", "minute"],
        TICK_ORDER,
    )
    end_markers_df = bucketed_df.groupBy("asset").agg(
        (F.max("minute") + 1).alias("minute")
    )
    intervals_df = apply_row_window(
        quotes.drop("tick_id").unionByName(end_markers_df, allowMissingColumns=True),
        "asset",
        "minute",
        _add_last_minute,
        before=0,
        after=1,
        block_size=block_minutes,
    ).filter(col("last_minute").isNotNull())

    chunk_starts = sequence("minute", "last_minute", lit(block_minutes).cast("long"))
    chunks_df = intervals_df.withColumn("start", explode(chunk_starts)).repartition(
        "asset", "start"
    )
    minutes = sequence("start", least(col("start") + block_minutes - 1, "last_minute"))
    return chunks_df.withColumn("filled_minute", explode(minutes)).select(
        "asset",
        timestamp_seconds(col("filled_minute") * SECONDS_PER_MINUTE).alias(
            "minute_start"
        ),
        col("ingestion_time").alias("source_time"),
        *QUOTE_FIELDS,
        (col("filled_minute") > col("minute")).alias("is_filled"),
    )
