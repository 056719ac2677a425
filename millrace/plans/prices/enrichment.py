"""Enrich a tick stream with each asset's latest bar as new ticks and bars arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from millrace.frames import cached, empty_like
from millrace.functions.times import utc_date
from millrace.operators import ticks
from millrace.operators.joins import LookupTable
from millrace.session import run_concurrently
from millrace.sources.tables import ALL_FILES, InputSource, stream_table
from millrace.sources.warehouse import Warehouse
from millrace.streaming.runner import Transform, for_each_batch

INGESTION_DATE = "ingestion_date"


def _merge_latest_bars(
    existing_bars_df: DataFrame, new_bars_df: DataFrame, batch_id: int
) -> DataFrame:
    """Upsert the latest bar per asset. `since_batch` is the batch ID of the asset's first bar."""
    latest_bars_df = ticks.get_latest_bars(
        existing_bars_df.drop("since_batch").unionByName(new_bars_df)
    )
    merged_df = latest_bars_df.join(
        existing_bars_df.select("asset", "since_batch"), "asset", "left"
    )
    return merged_df.fillna(batch_id, "since_batch").select(*existing_bars_df.columns)


def append_enriched_ticks(
    warehouse: Warehouse,
    data_dir: InputSource,
    table: str,
    transform: Transform,
    *,
    timeout: float | None,
    files_per_batch: int,
) -> DataFrame:
    """Join each tick to its asset's latest priced bar, apply `transform` and append to `table`.

    Ticks and bars are unioned into one stream, so each micro-batch merges only its new bar files
    into `<table>_bars`. Ticks whose asset has no bar yet are buffered in `<table>_waiting` and
    processed in the batch that delivers its first bar. Every step is idempotent on batch replay.

    Returns the contents of `table`.
    """
    spark, bars_table, pending_table = (
        warehouse.spark,
        f"{table}_bars",
        f"{table}_waiting",
    )
    tick_stream = stream_table(spark, data_dir, "price_ticks", files_per_batch)
    tick_stream = tick_stream.withColumn(INGESTION_DATE, utc_date("ingestion_time"))
    # Read the entire bar backlog in one batch so that ticks are never joined to stale bars.
    bar_stream = stream_table(spark, data_dir, "price_bars", ALL_FILES).dropna(
        subset=["close_price"]
    )

    if not warehouse.has_table(bars_table):
        empty_bars_df = empty_like(bar_stream).withColumn(
            "since_batch", lit(0).cast("long")
        )
        warehouse.replace_table(bars_table, empty_bars_df)
    bar_lookup = LookupTable(warehouse.table(bars_table), "asset", is_stored=True)

    def enrich_and_transform(ticks_df: DataFrame) -> DataFrame:
        return transform(ticks.enrich_with_latest_bar(ticks_df, bar_lookup))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal bar_lookup
        is_tick = col("tick_id").isNotNull()
        with cached(
            ticks.get_latest_bars(batch_df.filter(~is_tick).select(*bar_stream.columns))
        ) as new_bars_df:
            if new_bars_df.count():
                merged_bars_df = _merge_latest_bars(
                    bar_lookup.rows, new_bars_df, batch_id
                )
                stored_bars_df = warehouse.replace_table(bars_table, merged_bars_df)
                bar_lookup = LookupTable(stored_bars_df, "asset", is_stored=True)
                warehouse.expire_own_versions(bars_table)

        with cached(
            batch_df.filter(is_tick).select(*tick_stream.columns)
        ) as new_ticks_df:
            to_enrich_df, unmatched_df = new_ticks_df, bar_lookup.join(
                new_ticks_df, "left_anti"
            )
            new_assets_df = bar_lookup.rows.filter(col("since_batch") == batch_id)
            if batch_id and not new_assets_df.isEmpty():
                matched_pending_df = warehouse.table(pending_table).join(
                    new_assets_df, "asset", "left_semi"
                )
                to_enrich_df = to_enrich_df.unionByName(matched_pending_df)
            run_concurrently(
                spark,
                lambda: warehouse.append_batch(
                    table, enrich_and_transform(to_enrich_df), batch_id
                ),
                lambda: warehouse.append_batch(pending_table, unmatched_df, batch_id),
            )

    warehouse.ensure_table(pending_table, tick_stream.schema, INGESTION_DATE)
    warehouse.ensure_table(
        table, enrich_and_transform(empty_like(tick_stream)).schema, INGESTION_DATE
    )
    combined_stream = tick_stream.unionByName(bar_stream, allowMissingColumns=True)
    for_each_batch(combined_stream, warehouse, table, process_batch, timeout=timeout)
    return warehouse.table(table).drop(INGESTION_DATE)
