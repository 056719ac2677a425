"""Run streaming queries that write their output and checkpoints to a warehouse.

Without a timeout, a query processes all available data and stops, which suits scheduled jobs. With
a timeout, it runs for that many seconds. Either way, the next run resumes from the checkpoint.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.frames import cached, empty_like
from millrace.sources.tables import FILES_PER_BATCH, create_file_stream_reader
from millrace.sources.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, int], None]
Transform = Callable[[DataFrame], DataFrame]

POLL_INTERVAL_SECONDS = 0.25


def _await_current_batch(query: StreamingQuery) -> None:
    progress = query.lastProgress
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and query.lastProgress == progress
    ):
        query.awaitTermination(POLL_INTERVAL_SECONDS)


def _run_query(
    writer: DataStreamWriter,
    start: Callable[[DataStreamWriter], StreamingQuery],
    checkpoint_dir: str,
    timeout: float | None,
) -> Counter[str]:
    """Run a query until it finishes or times out, and return the totals of its observed metrics."""
    writer = writer.option("checkpointLocation", checkpoint_dir)
    query = start(writer.trigger(availableNow=True) if timeout is None else writer)
    deadline = time.monotonic() + (float("inf") if timeout is None else timeout)
    totals: Counter[str] = Counter()
    last_counted_batch_id = -1

    def accumulate_metrics() -> None:
        nonlocal last_counted_batch_id
        for progress in query.recentProgress:
            if progress.batchId > last_counted_batch_id and progress.observedMetrics:
                last_counted_batch_id = progress.batchId
                for metrics in progress.observedMetrics.values():
                    totals.update(metrics.asDict())

    try:
        while (
            not query.awaitTermination(POLL_INTERVAL_SECONDS)
            and time.monotonic() < deadline
        ):
            accumulate_metrics()
        _await_current_batch(query)
    finally:
        query.stop()
    if error := query.exception():
        raise error
    accumulate_metrics()
    return totals


def append_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    table: str,
    *,
    partition_by: str | None = None,
    timeout: float | None = None,
) -> Counter[str]:
    """Append a stream to a table with exactly-once semantics, creating the table if needed.

    Returns this run's totals for any count metrics attached to the stream with `observe`.
    """
    warehouse.ensure_table(table, stream.schema, partition_by)
    return _run_query(
        stream.writeStream.format("parquet"),
        lambda writer: writer.toTable(
            warehouse.identifier(table), partitionBy=partition_by
        ),
        warehouse.folder("checkpoints", table),
        timeout,
    )


def stream_warehouse_table(
    warehouse: Warehouse, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the rows that `append_stream` commits to a table."""
    return create_file_stream_reader(warehouse.spark, files_per_batch).table(
        warehouse.identifier(table)
    )


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: BatchHandler,
    *,
    timeout: float | None = None,
) -> None:
    """Call `handler` with each micro-batch and its batch ID.

    An interrupted batch is replayed with the same ID, so `handler` must be idempotent, for example
    by writing with `Warehouse.append_batch`.
    """
    writer = stream.writeStream.foreachBatch(handler)
    _run_query(
        writer, DataStreamWriter.start, warehouse.folder("checkpoints", name), timeout
    )


def merge_stream(
    stream: DataFrame,
    merge: Transform,
    warehouse: Warehouse,
    table: str,
    *,
    partition_by: str,
    timeout: float | None = None,
) -> None:
    """Upsert a stream into a table, keeping it equal to `merge` applied to all rows received.

    The table is created if needed. `merge` must reduce rows to one per key and accept its own
    output as input. The table is the only state, so late data is never dropped. Each batch rewrites
    the affected partitions exactly once.
    """
    if not warehouse.has_table(table):
        warehouse.replace_partitions(table, merge(empty_like(stream)), partition_by, [])
    partition_col = col(partition_by).cast("string")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(merge(batch_df)) as updates_df:
            affected_partitions = [
                value
                for (value,) in updates_df.select(partition_col).distinct().collect()
            ]
            existing_df = warehouse.table(table).filter(
                partition_col.isin(affected_partitions)
            )
            merged_df = merge(existing_df.unionByName(updates_df)).hint(
                "rebalance", partition_by
            )
            warehouse.replace_partitions(
                table, merged_df, partition_by, affected_partitions, batch_id=batch_id
            )
        warehouse.expire_own_versions(table)

    for_each_batch(stream, warehouse, table, upsert_batch, timeout=timeout)
