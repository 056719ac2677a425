"""Batch ingestion and queries for polled aircraft states."""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.times import utc_date
from millrace.operators import telemetry
from millrace.operators.joins import LookupTable
from millrace.operators.telemetry import LIVE_SCHEMA, BoundingBox
from millrace.plans.jobs import job
from millrace.session import run_concurrently
from millrace.sources.files import load_jsonl, write_jsonl
from millrace.sources.tables import (
    WAREHOUSE_TABLE_NAMES,
    SCHEMAS,
    InputSource,
    read_table,
)
from millrace.sources.warehouse import Warehouse
from millrace.streaming.messages import read_messages

STATES_TABLE = WAREHOUSE_TABLE_NAMES["aircraft_states"]
LEDGER_TABLE = "loaded_polls"
POLL_DATE = "poll_date"
STATES_SCHEMA = f"poll_id bigint, state_index bigint, {SCHEMAS['aircraft_states']}"
# Airspace to monitor when a job does not specify an area.
DEFAULT_AREA = BoundingBox(south=34.0, north=34.5, west=-118.5, east=-118.0)

_LEDGER_SCHEMA = f"poll_id bigint, {POLL_DATE} date"


def _filter_unloaded_polls(polls_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return polls not in the ledger, anti-joining on IDs first to avoid shuffling payloads."""
    if ledger_df.isEmpty():
        return polls_df
    new_ids_df = polls_df.select("poll_id").join(ledger_df, "poll_id", "anti")
    return LookupTable(new_ids_df, "poll_id").join(polls_df, "left_semi")


def _load_batch(warehouse: Warehouse, intake_dir: str, batch: dict[str, int]) -> None:
    """Idempotently append a landed batch and record its polls in the ledger."""
    spark = warehouse.spark
    epoch_second = batch["epoch_second"]
    tables = {
        LEDGER_TABLE: spark.read.schema(_LEDGER_SCHEMA).parquet(f"{intake_dir}/polls")
    }
    if batch["rows_loaded"]:
        landing_dir = warehouse.folder("landing", STATES_TABLE, str(epoch_second))
        landed_df = load_jsonl(spark, landing_dir, STATES_SCHEMA)
        tables[STATES_TABLE] = landed_df.withColumn(
            POLL_DATE, utc_date("query_time_bq")
        )
    run_concurrently(
        spark,
        *(
            partial(warehouse.append_batch, *item, epoch_second)
            for item in tables.items()
        ),
    )


@job
def state_batch_load(
    spark: SparkSession, data_dir: InputSource, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage states from new polls as JSON Lines, append them and return the states table.

    Each run writes one batch to a landing directory named after its epoch second. If there are no
    new states, none are staged or loaded. A ledger tracks every processed poll ID, including polls
    without states, so no poll is reprocessed and the states table is never scanned.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    warehouse.ensure_table(
        STATES_TABLE, f"{STATES_SCHEMA}, {POLL_DATE} date", POLL_DATE
    )
    warehouse.ensure_table(LEDGER_TABLE, _LEDGER_SCHEMA, POLL_DATE)
    batch = {"epoch_second": int(time.time()), "rows_loaded": 0}
    if warehouse.current_version("intake", STATES_TABLE):
        # Replay the previous batch in case that run failed between the two table writes.
        intake_dir, previous_batch = warehouse.load_document("intake", STATES_TABLE)
        _load_batch(warehouse, intake_dir, previous_batch)
        batch["epoch_second"] = max(
            batch["epoch_second"], previous_batch["epoch_second"] + 1
        )

    polls_df = _filter_unloaded_polls(
        read_table(spark, data_dir, "state_polls"), warehouse.table(LEDGER_TABLE)
    )
    states_df = telemetry.normalize_batch(telemetry.explode_states(polls_df))
    intake_dir = warehouse.new_version("intake", STATES_TABLE)
    ledger_entries_df = polls_df.select(
        "poll_id", utc_date("query_time").alias(POLL_DATE)
    )
    is_empty, _ = run_concurrently(
        spark,
        states_df.isEmpty,
        lambda: ledger_entries_df.write.parquet(f"{intake_dir}/polls"),
    )
    if not is_empty:
        landing_dir = warehouse.folder(
            "landing", STATES_TABLE, str(batch["epoch_second"])
        )
        write_jsonl(states_df, landing_dir)
        batch["rows_loaded"] = spark.read.text(landing_dir).count()
    warehouse.save_document(intake_dir, batch)
    _load_batch(warehouse, intake_dir, batch)
    warehouse.report("state_batch_load", {"rows_loaded": batch["rows_loaded"]})
    return warehouse.table(STATES_TABLE).drop(POLL_DATE)


@job
def states_in_box(
    spark: SparkSession,
    data_dir: InputSource,
    *,
    area: BoundingBox = DEFAULT_AREA,
    aircraft: Sequence[str] | None = None,
    snapshot: dt.datetime | None = None,
) -> DataFrame:
    """Return states in a bounding box, optionally filtered by aircraft address or poll time."""
    state_filter = telemetry.build_state_filter(area, aircraft, snapshot)
    return read_table(spark, data_dir, "aircraft_states", state_filter)


def _read_live_states(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    return read_messages(read_table(spark, data_dir, "state_messages"), LIVE_SCHEMA)


@job
def flight_tracks(
    spark: SparkSession, data_dir: InputSource, *, callsign: str | None = None
) -> DataFrame:
    """Return time-ordered tracks for one or all callsigns, with start and end points flagged."""
    return telemetry.build_tracks(_read_live_states(spark, data_dir), callsign)


@job
def flight_track_endpoints(
    spark: SparkSession, data_dir: InputSource, *, callsign: str | None = None
) -> DataFrame:
    """Return each callsign's start and end positions and times, for use as map markers."""
    return telemetry.get_track_endpoints(_read_live_states(spark, data_dir), callsign)
