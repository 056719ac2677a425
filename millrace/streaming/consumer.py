"""Consume JSON messages into a table, with a dead-letter table and optional derived tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from millrace.functions.times import utc_date
from millrace.session import run_concurrently
from millrace.sources.warehouse import Warehouse
from millrace.streaming.messages import (
    BODY,
    select_invalid_messages,
    parse_messages,
    select_valid_rows,
)
from millrace.streaming.runner import Transform, append_stream, stream_warehouse_table

REJECT_DATE = "reject_date"


def consume_messages(
    messages_df: DataFrame,
    schema: str,
    warehouse: Warehouse,
    table: str,
    *,
    day: str,
    day_of: str,
    derived: Mapping[str, Transform] | None = None,
    timeout: float | None = None,
) -> None:
    """Append valid messages to `table`, and invalid ones with their bodies to `<table>_rejects`.

    `table` is partitioned by the column `day`, the UTC date of `day_of`. `derived` maps downstream
    table names to transforms of `table`, such as model scoring, whose output must include `day`.
    Missing tables are created. Each has its own file sink and checkpoint, which guarantees
    exactly-once delivery even if a run is interrupted.
    """
    spark = warehouse.spark
    parsed_df = parse_messages(messages_df, schema)
    valid_df = select_valid_rows(parsed_df).withColumn(day, utc_date(day_of))
    invalid_df = select_invalid_messages(parsed_df, messages_df.drop(BODY).columns)
    rejects_df = invalid_df.withColumn(REJECT_DATE, utc_date(current_timestamp()))
    warehouse.ensure_table(table, valid_df.schema, day)

    def append_to_sinks(
        sinks: list[tuple[DataFrame, str, str]], query_timeout: float | None
    ) -> None:
        queries = (
            partial(
                append_stream,
                df,
                warehouse,
                name,
                partition_by=partition_by,
                timeout=query_timeout,
            )
            for df, name, partition_by in sinks
        )
        run_concurrently(spark, *queries)

    ingest_sinks = [
        (valid_df, table, day),
        (rejects_df, f"{table}_rejects", REJECT_DATE),
    ]
    derived_sinks = [
        (transform(stream_warehouse_table(warehouse, table)), name, day)
        for name, transform in (derived or {}).items()
    ]
    run_producer_and_consumer(
        spark,
        partial(append_to_sinks, ingest_sinks),
        partial(append_to_sinks, derived_sinks),
        timeout,
    )


def run_producer_and_consumer(
    spark: SparkSession,
    produce: Callable[[float | None], object],
    consume: Callable[[float | None], object],
    timeout: float | None = None,
) -> None:
    """Run a producer and its consumer, passing each a timeout.

    With a timeout they run concurrently. The consumer always finishes by draining the backlog.
    """
    if timeout is None:
        produce(None)
    else:
        run_concurrently(spark, partial(produce, timeout), partial(consume, timeout))
    consume(None)
