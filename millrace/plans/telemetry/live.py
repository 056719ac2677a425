"""Streaming aircraft telemetry: publish, consume and score messages, and retrain on new data.

Each job processes the available data and stops, or keeps running for `timeout` seconds. A rerun
on the same warehouse resumes from the checkpoint without data loss or duplicates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from millrace import ml
from millrace.frames import cached, create_local_df
from millrace.functions.times import utc_date
from millrace.ml import incremental
from millrace.ml.inspection import compute_uncentered_intercept
from millrace.operators import telemetry
from millrace.operators.telemetry import (
    LIVE_SCHEMA,
    STATE_KEY,
    VELOCITY_FEATURES,
    BoundingBox,
)
from millrace.plans.jobs import job
from millrace.plans.telemetry.state_models import (
    LIVE_VELOCITY_MODEL,
    live_model_retrain,
    load_or_train_live_velocity_model,
)
from millrace.plans.telemetry.states import (
    DEFAULT_AREA,
    POLL_DATE,
    STATES_SCHEMA,
    state_batch_load,
)
from millrace.session import run_concurrently
from millrace.sources.landing import stream_payload_files
from millrace.sources.tables import FILES_PER_BATCH, InputSource, stream_table
from millrace.sources.warehouse import Warehouse
from millrace.streaming.consumer import consume_messages, run_producer_and_consumer
from millrace.streaming.messages import read_messages, to_messages
from millrace.streaming.runner import (
    append_stream,
    stream_warehouse_table,
    for_each_batch,
)

MESSAGES_TABLE = "published_states"
LIVE_TABLE = "live_states"
LIVE_PREDICTIONS = "live_velocity_predictions"
AREA_MESSAGES = "area_messages"
AREA_TABLE = "area_states"
AREA_PREDICTIONS = "area_predictions"
LANDED_TABLE = "landed_states"
LANDED_MOMENTS = "landed_velocity_moments"
LANDED_MODEL = "landed_velocity"
LANDED_PREDICTIONS = "landed_velocity_predictions"
EARLY_QUEUE = "deliveries_before_refresh"
LATE_QUEUE = "deliveries_after_refresh"
REFRESH_TABLE = "refresh_states"
VERSIONED_PREDICTIONS = "versioned_velocity_predictions"

# Partition columns: message publish date and sensor reading date.
PUBLISH_DATE = "publish_date"
SENSOR_DATE = "sensor_date"
# Default cutover time: messages published at or after it are scored by the retrained model.
DEFAULT_REFRESH_TIME = dt.datetime(2025, 3, 6, tzinfo=dt.timezone.utc)

_VELOCITY_COLUMNS = (*VELOCITY_FEATURES, "velocity")
_PUBLISH_DATE_PARTITIONING = {"day": PUBLISH_DATE, "day_of": "publish_time"}


def _stream_polled_states(
    spark: SparkSession, data_dir: InputSource, files_per_batch: int
) -> DataFrame:
    return telemetry.explode_states(
        stream_table(spark, data_dir, "state_polls", files_per_batch)
    )


def _publish(
    states: DataFrame, warehouse: Warehouse, table: str, timeout: float | None
) -> None:
    """Append one message per publishable state, and report this run's counts under `table`."""
    is_publishable = telemetry.is_publishable()
    metrics = count_if(is_publishable).alias("published"), count_if(
        ~is_publishable
    ).alias("skipped")
    live_states = (
        telemetry.normalize_live(states)
        .observe("states", *metrics)
        .filter(is_publishable)
    )
    messages = to_messages(live_states, LIVE_SCHEMA, envelope=STATE_KEY)
    totals = append_stream(messages, warehouse, table, timeout=timeout)
    warehouse.report(
        table, {"published": totals["published"], "skipped": totals["skipped"]}
    )


def _predict_velocity(
    model: ml.LinearModel, keys: list[str], live: DataFrame
) -> DataFrame:
    features_df = live.withColumnRenamed("geo_altitude", "altitude")
    return model.predict(features_df.select(*keys, *_VELOCITY_COLUMNS))


@job
def state_live_publish(
    spark: SparkSession,
    data_dir: InputSource,
    warehouse: Warehouse | None = None,
    *,
    timeout: float | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Publish a JSON message for each polled state with a velocity and an altitude.

    Returns all published messages, parsed from the messages table.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    _publish(
        _stream_polled_states(spark, data_dir, files_per_batch),
        warehouse,
        MESSAGES_TABLE,
        timeout,
    )
    return read_messages(warehouse.table(MESSAGES_TABLE), LIVE_SCHEMA)


@job
def state_stream_ingest(
    spark: SparkSession,
    data_dir: InputSource,
    warehouse: Warehouse | None = None,
    *,
    timeout: float | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append valid queued messages to the live table and return it. Quarantine invalid messages."""
    warehouse = warehouse or Warehouse.trial(spark)
    messages = stream_table(spark, data_dir, "state_messages", files_per_batch)
    consume_messages(
        messages,
        LIVE_SCHEMA,
        warehouse,
        LIVE_TABLE,
        **_PUBLISH_DATE_PARTITIONING,
        timeout=timeout,
    )
    return warehouse.table(LIVE_TABLE).drop(PUBLISH_DATE)


@job
def state_stream_scoring(
    spark: SparkSession,
    data_dir: InputSource,
    warehouse: Warehouse | None = None,
    *,
    timeout: float | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Consume the queued messages and predict each aircraft's velocity as its message arrives.

    This independent consumer has its own live table, so it can run alongside `state_stream_ingest`.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    model = load_or_train_live_velocity_model(warehouse, data_dir)
    passthrough_cols = ["message_id", "icao24", "sensor_timestamp", PUBLISH_DATE]
    consume_messages(
        stream_table(spark, data_dir, "state_messages", files_per_batch),
        LIVE_SCHEMA,
        warehouse,
        f"scored_{LIVE_TABLE}",
        **_PUBLISH_DATE_PARTITIONING,
        derived={LIVE_PREDICTIONS: partial(_predict_velocity, model, passthrough_cols)},
        timeout=timeout,
    )
    return warehouse.table(LIVE_PREDICTIONS).drop(PUBLISH_DATE)


def _score_with_model_version(model: ml.LinearModel, live: DataFrame) -> DataFrame:
    passthrough_cols = ["message_id", "publish_time", "icao24", PUBLISH_DATE]
    return _predict_velocity(model, passthrough_cols, live).select(
        *passthrough_cols,
        lit(model.version).cast("long").alias("model_version"),
        lit(model.training_rows).cast("long").alias("training_rows"),
        model.prediction_column,
    )


@job
def live_model_refresh(
    spark: SparkSession,
    data_dir: InputSource,
    warehouse: Warehouse | None = None,
    *,
    refresh_at: dt.datetime = DEFAULT_REFRESH_TIME,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score messages before `refresh_at`, retrain on newly loaded states, then score the rest.

    The two sets of messages are enqueued in order for a single consumer, which resumes from its
    checkpoint with the currently saved model. Each prediction records its model version.
    The model is retrained once per warehouse; use `live_model_retrain` to retrain on demand.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    messages = stream_table(spark, data_dir, "state_messages", files_per_batch)
    is_before_refresh = col("publish_time") < refresh_at
    for queue in EARLY_QUEUE, LATE_QUEUE:
        warehouse.ensure_table(queue, messages.schema)

    def enqueue_and_score(queue: str, new_messages: DataFrame) -> None:
        append_stream(new_messages, warehouse, queue)
        pre_refresh_stream, post_refresh_stream = (
            stream_warehouse_table(warehouse, q, files_per_batch)
            for q in (EARLY_QUEUE, LATE_QUEUE)
        )
        score_batch = partial(
            _score_with_model_version, ml.load_model(warehouse, LIVE_VELOCITY_MODEL)
        )
        consume_messages(
            pre_refresh_stream.union(post_refresh_stream),
            LIVE_SCHEMA,
            warehouse,
            REFRESH_TABLE,
            **_PUBLISH_DATE_PARTITIONING,
            derived={VERSIONED_PREDICTIONS: score_batch},
        )

    if not ml.saved_version(warehouse, LIVE_VELOCITY_MODEL):
        load_or_train_live_velocity_model(warehouse, data_dir)
    run_concurrently(
        spark,
        lambda: enqueue_and_score(EARLY_QUEUE, messages.filter(is_before_refresh)),
        lambda: state_batch_load(spark, data_dir, warehouse),
    )
    if ml.saved_version(warehouse, LIVE_VELOCITY_MODEL) == 1:
        live_model_retrain(spark, data_dir, warehouse)
    enqueue_and_score(LATE_QUEUE, messages.filter(~is_before_refresh))
    return warehouse.table(VERSIONED_PREDICTIONS).drop(PUBLISH_DATE)


@job
def live_area_relay(
    spark: SparkSession,
    data_dir: InputSource,
    warehouse: Warehouse | None = None,
    *,
    area: BoundingBox = DEFAULT_AREA,
    timeout: float | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Run a producer and consumer to publish, ingest and score the polled states within `area`."""
    warehouse = warehouse or Warehouse.trial(spark)
    model = load_or_train_live_velocity_model(warehouse, data_dir)
    states = _stream_polled_states(spark, data_dir, files_per_batch).filter(
        area.contains_position()
    )
    warehouse.ensure_table(
        AREA_MESSAGES, "poll_id bigint, state_index bigint, body string"
    )
    passthrough_cols = [
        *STATE_KEY,
        "icao24",
        "sensor_timestamp",
        "latitude",
        "longitude",
        SENSOR_DATE,
    ]

    def consume(consumer_timeout: float | None) -> None:
        consume_messages(
            stream_warehouse_table(warehouse, AREA_MESSAGES, files_per_batch),
            LIVE_SCHEMA,
            warehouse,
            AREA_TABLE,
            day=SENSOR_DATE,
            day_of="sensor_timestamp",
            derived={
                AREA_PREDICTIONS: partial(_predict_velocity, model, passthrough_cols)
            },
            timeout=consumer_timeout,
        )

    run_producer_and_consumer(
        spark, partial(_publish, states, warehouse, AREA_MESSAGES), consume, timeout
    )
    return warehouse.table(AREA_PREDICTIONS).drop(SENSOR_DATE)


def _update_training_moments(
    warehouse: Warehouse, training_df: DataFrame, batch_id: int
) -> DataFrame:
    """Idempotently merge a batch into the cumulative training moments and return them as one row."""
    moments = incremental.compute_batch_moments(
        training_df, "velocity", VELOCITY_FEATURES
    )
    if warehouse.has_table(LANDED_MOMENTS):
        moments = moments.union(warehouse.table(LANDED_MOMENTS).drop("model"))
    merged_moments = incremental.merge_moments(moments).withColumn(
        "model", lit(LANDED_MODEL)
    )
    stored_moments = warehouse.replace_partitions(
        LANDED_MOMENTS, merged_moments, "model", [LANDED_MODEL], batch_id=batch_id
    )
    warehouse.expire_own_versions(LANDED_MOMENTS)
    return stored_moments.drop("model")


def _load_and_retrain(
    warehouse: Warehouse,
    save: Callable[[ml.Model], None],
    batch: DataFrame,
    batch_id: int,
) -> None:
    with cached(batch.withColumn(POLL_DATE, utc_date("query_time_bq"))) as states:
        warehouse.append_batch(LANDED_TABLE, states, batch_id)
        moments = _update_training_moments(
            warehouse, telemetry.build_airborne_training_set(states), batch_id
        )
        if model := incremental.refit_linear(moments, "velocity", VELOCITY_FEATURES):
            save(model)
            features_df = states.select(
                *STATE_KEY, "icao24", *_VELOCITY_COLUMNS, POLL_DATE
            )
            warehouse.append_batch(
                LANDED_PREDICTIONS, model.predict(features_df), batch_id
            )


@job
def landing_zone_retrain(
    spark: SparkSession,
    data_dir: InputSource,
    warehouse: Warehouse | None = None,
    *,
    landing_dir: str | None = None,
    timeout: float | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest each poll file exactly once, refit the velocity model and score the new states.

    Reads JSON payloads from `landing_dir` if set, otherwise the `state_polls` table. Refits are
    incremental: each covers all states loaded so far but reads only the new ones. Returns a one-row
    summary of the latest model; with no training data, `training_rows` is 0 and the rest is null.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    numeric_fields = ", ".join(
        f"{name} double" for name in (*_VELOCITY_COLUMNS, "predicted_velocity")
    )
    predictions_schema = (
        f"poll_id bigint, state_index bigint, icao24 string, {numeric_fields}"
    )
    for table, schema in (LANDED_TABLE, STATES_SCHEMA), (
        LANDED_PREDICTIONS,
        predictions_schema,
    ):
        warehouse.ensure_table(table, f"{schema}, {POLL_DATE} date", POLL_DATE)
    if landing_dir is None:
        polls = stream_table(spark, data_dir, "state_polls", files_per_batch)
    else:
        polls = stream_payload_files(spark, landing_dir, files_per_batch)
    states = telemetry.normalize_batch(telemetry.explode_states(polls))
    process_batch = partial(
        _load_and_retrain, warehouse, ml.rolling_saver(warehouse, LANDED_MODEL)
    )
    for_each_batch(states, warehouse, LANDED_TABLE, process_batch, timeout=timeout)

    summary_cols = [
        "intercept",
        *(f"{name}_weight" for name in VELOCITY_FEATURES),
        "mean_squared_error",
    ]
    row = [0, *(None for _ in summary_cols)]
    if ml.has_model(warehouse, LANDED_MODEL):
        model = ml.load_model(warehouse, LANDED_MODEL)
        weights = (model.weights[name][0] for name in VELOCITY_FEATURES)
        row = [
            model.training_rows,
            compute_uncentered_intercept(model),
            *weights,
            model.loss_history[-1],
        ]
    schema = ", ".join(
        ["training_rows bigint", *(f"{name} double" for name in summary_cols)]
    )
    return create_local_df(spark, [row], schema)
