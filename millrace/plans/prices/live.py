"""Streaming jobs and tick views for the live quote feed.

A streaming job processes all available data and stops, or keeps running for `timeout` seconds.
When restarted on the same warehouse, it resumes where it stopped without data loss or duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, pmod, xxhash64

from millrace.functions.times import SECONDS_PER_MINUTE, utc_date
from millrace.operators import ticks
from millrace.operators.joins import LookupTable
from millrace.plans.jobs import job
from millrace.plans.prices.enrichment import INGESTION_DATE, append_enriched_ticks
from millrace.sources.tables import (
    FILES_PER_BATCH,
    WAREHOUSE_TABLE_NAMES,
    SCHEMAS,
    InputSource,
    read_table,
    stream_table,
    build_table_query,
)
from millrace.sources.warehouse import Warehouse
from millrace.streaming.consumer import consume_messages, run_producer_and_consumer
from millrace.streaming.messages import to_messages
from millrace.streaming.runner import (
    append_stream,
    stream_warehouse_table,
    merge_stream,
)

MESSAGES_TABLE = "tick_messages"
TICKS_TABLE = WAREHOUSE_TABLE_NAMES["price_ticks"]
ENRICHED_TABLE = "enriched_ticks"
LATEST_TABLE, CANDLES = "latest_prices", "candles"
NEWEST_BARS = "newest_bars"
COMPARISON_VIEW = "live_vs_batch"

# The latest prices table is hash-partitioned by asset into this many buckets, and a batch rewrites
# only the buckets it has ticks for. Do not change this value for an existing table.
PRICE_BUCKETS = 16
CANDLE_SECONDS = 5 * SECONDS_PER_MINUTE
# Number of recent ticks shown in feed freshness checks.
RECENT_TICK_COUNT = 10


@job
def tick_stream_ingest(
    spark: SparkSession,
    data_dir: InputSource,
    warehouse: Warehouse | None = None,
    *,
    timeout: float | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Publish ticks as JSON messages and consume them into a table partitioned by ingestion date.

    Messages that cannot be parsed are written to a dead-letter table.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    schema = SCHEMAS["price_ticks"]
    message_stream = to_messages(
        stream_table(spark, data_dir, "price_ticks", files_per_batch), schema
    )
    warehouse.ensure_table(MESSAGES_TABLE, message_stream.schema)

    def produce(stream_timeout: float | None) -> None:
        append_stream(message_stream, warehouse, MESSAGES_TABLE, timeout=stream_timeout)

    def consume(stream_timeout: float | None) -> None:
        consume_messages(
            stream_warehouse_table(warehouse, MESSAGES_TABLE, files_per_batch),
            schema,
            warehouse,
            TICKS_TABLE,
            day=INGESTION_DATE,
            day_of="ingestion_time",
            timeout=stream_timeout,
        )

    run_producer_and_consumer(spark, produce, consume, timeout)
    ticks_df = warehouse.table(TICKS_TABLE)
    recent_ticks_df = ticks_df.orderBy(*map(desc, ticks.TICK_ORDER)).limit(
        RECENT_TICK_COUNT
    )
    warehouse.report("newest_ticks", recent_ticks_df)
    return ticks_df


@job
def tick_enrichment_stream(
    spark: SparkSession,
    data_dir: InputSource,
    warehouse: Warehouse | None = None,
    *,
    timeout: float | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Enrich each incoming tick with its asset's latest priced bar and append it to a table.

    Bars that arrive mid-stream apply to all subsequent ticks. Ticks are buffered until their asset
    has a bar.
    """
    return append_enriched_ticks(
        warehouse or Warehouse.trial(spark),
        data_dir,
        ENRICHED_TABLE,
        lambda df: df,
        timeout=timeout,
        files_per_batch=files_per_batch,
    )


@job
def latest_price_stream(
    spark: SparkSession,
    data_dir: InputSource,
    warehouse: Warehouse | None = None,
    *,
    timeout: float | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert each asset's latest tick into a table. A late tick never overwrites a newer one."""
    warehouse = warehouse or Warehouse.trial(spark)
    tick_stream = stream_table(spark, data_dir, "price_ticks", files_per_batch).select(
        "asset",
        "tick_id",
        "ingestion_time",
        "price_usd",
        pmod(xxhash64("asset"), PRICE_BUCKETS).alias("bucket"),
    )
    merge_stream(
        tick_stream,
        ticks.latest_prices,
        warehouse,
        LATEST_TABLE,
        partition_by="bucket",
        timeout=timeout,
    )
    return warehouse.table(LATEST_TABLE).drop("bucket")


@job
def tick_candles_stream(
    spark: SparkSession,
    data_dir: InputSource,
    warehouse: Warehouse | None = None,
    *,
    timeout: float | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain five-minute candles per asset, updating them for arbitrarily late ticks.

    A watermark would drop late ticks, and without one streaming state would grow unbounded.
    Instead, each micro-batch is merged into the affected date partitions of the candles table.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    date_column = "candle_date"
    tick_stream = stream_table(spark, data_dir, "price_ticks", files_per_batch)
    candle_stream = ticks.ticks_to_candles(tick_stream, CANDLE_SECONDS).withColumn(
        date_column, utc_date("candle_start")
    )
    merge_stream(
        candle_stream,
        ticks.merge_candles,
        warehouse,
        CANDLES,
        partition_by=date_column,
        timeout=timeout,
    )
    return warehouse.table(CANDLES).drop(date_column, *ticks.CANDLE_BOUNDARY_COLUMNS)


def replace_comparison_view(warehouse: Warehouse, data_dir: InputSource) -> LookupTable:
    """Replace the latest-bars table and the view joining all ticks to it; return the bar lookup."""
    latest_bars_df = ticks.get_latest_bars(
        read_table(warehouse.spark, data_dir, "price_bars")
    )
    bar_lookup = LookupTable(
        warehouse.replace_table(NEWEST_BARS, latest_bars_df), "asset", is_stored=True
    )
    ticks_query = build_table_query(warehouse.spark, data_dir, "price_ticks")
    bars_table = warehouse.identifier(NEWEST_BARS)
    comparison_query = ticks.build_live_vs_batch_query(
        ticks_query, bars_table, broadcast=bar_lookup.is_small
    )
    warehouse.replace_view(COMPARISON_VIEW, comparison_query)
    return bar_lookup


@job
def live_vs_batch_view(
    spark: SparkSession, data_dir: InputSource, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replace the view that compares each live price with its asset's latest historical close."""
    warehouse = warehouse or Warehouse.trial(spark)
    replace_comparison_view(warehouse, data_dir)
    return warehouse.table(COMPARISON_VIEW)


@job
def tick_freshness(
    spark: SparkSession, data_dir: InputSource, *, n: int = RECENT_TICK_COUNT
) -> DataFrame:
    """Return the `n` most recent ticks per asset to check feed freshness."""
    recent_ticks_df = ticks.recent_ticks(read_table(spark, data_dir, "price_ticks"), n)
    return recent_ticks_df.select(
        "asset", "recency_rank", "tick_id", "ingestion_time", *ticks.QUOTE_FIELDS
    )


@job
def tick_gap_fill(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return one quote per asset and minute, forward-filling gaps left by failed polls."""
    return ticks.forward_fill_quotes(read_table(spark, data_dir, "price_ticks"))
