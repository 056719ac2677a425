"""Aircraft velocity regression and on-ground classification models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from millrace import ml
from millrace.frames import create_local_df
from millrace.operators import telemetry
from millrace.operators.telemetry import GROUND_FEATURES, LIVE_SCHEMA, VELOCITY_FEATURES
from millrace.plans.jobs import IS_HOLDOUT, job, train_and_publish
from millrace.sources.tables import InputSource, LoadedTables, read_table
from millrace.sources.warehouse import Warehouse
from millrace.streaming.messages import read_messages

VELOCITY_MODEL = "velocity"
LIVE_VELOCITY_MODEL = "live_velocity"
GROUND_MODEL = "on_ground"


def _read_aircraft_states(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    return read_table(spark, data_dir, "aircraft_states")


def _retrain_live_velocity_model(warehouse: Warehouse, states_df: DataFrame) -> None:
    model = ml.train_linear(
        telemetry.build_airborne_training_set(states_df), "velocity", VELOCITY_FEATURES
    )
    ml.save_model(warehouse, LIVE_VELOCITY_MODEL, model)


def load_or_train_live_velocity_model(
    warehouse: Warehouse, data_dir: InputSource
) -> ml.LinearModel:
    """Load the live scoring model, first training it on all airborne states if it is missing."""
    if not ml.has_model(warehouse, LIVE_VELOCITY_MODEL):
        _retrain_live_velocity_model(
            warehouse, _read_aircraft_states(warehouse.spark, data_dir)
        )
    return ml.load_model(warehouse, LIVE_VELOCITY_MODEL)


@job
def live_model_retrain(
    spark: SparkSession, data_dir: InputSource, warehouse: Warehouse
) -> DataFrame:
    """Retrain the live velocity model on the training states plus all states loaded since.

    The next scoring run uses the new model. If the loaded states are missing or training fails, the
    job fails and the previous model stays in use. Returns the model version and training row count.
    """
    loaded_df = read_table(spark, LoadedTables(warehouse), "aircraft_states")
    _retrain_live_velocity_model(
        warehouse, _read_aircraft_states(spark, data_dir).unionByName(loaded_df)
    )
    model = ml.load_model(warehouse, LIVE_VELOCITY_MODEL)
    summary = [(model.version, model.training_rows)]
    return create_local_df(spark, summary, "model_version bigint, training_rows bigint")


def _retrain_ground_model(
    warehouse: Warehouse, data_dir: InputSource
) -> ml.LogisticModel:
    training_df = telemetry.build_ground_training_set(
        _read_aircraft_states(warehouse.spark, data_dir)
    )
    model = ml.train_logistic(training_df, "on_ground", GROUND_FEATURES)
    ml.save_model(warehouse, GROUND_MODEL, model)
    return model


@job
def velocity_model(
    spark: SparkSession, data_dir: InputSource, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train, evaluate and save a linear model of airborne velocity, then return its predictions."""
    warehouse = warehouse or Warehouse.trial(spark)
    columns = ["icao24", "query_time_bq", *VELOCITY_FEATURES, "velocity"]
    airborne_df = telemetry.build_airborne_training_set(
        _read_aircraft_states(spark, data_dir)
    )
    dataset_df = airborne_df.select(*columns).withColumn(
        IS_HOLDOUT, ml.hash_holdout(columns)
    )
    model = train_and_publish(
        warehouse,
        VELOCITY_MODEL,
        ml.train_linear,
        dataset_df,
        "velocity",
        VELOCITY_FEATURES,
    )
    warehouse.report(f"{VELOCITY_MODEL}_training", ml.training_info(model))
    return ml.load_model(warehouse, VELOCITY_MODEL).predict(dataset_df)


@job
def ground_label_check(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Count on-ground and airborne states before and after the training filters."""
    return telemetry.count_ground_labels(_read_aircraft_states(spark, data_dir))


@job
def ground_model_training(
    spark: SparkSession, data_dir: InputSource, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train and save the on-ground classifier on all usable states; return loss per iteration."""
    model = _retrain_ground_model(warehouse or Warehouse.trial(spark), data_dir)
    return ml.training_info(model).select(
        "*",
        lit(model.training_rows).cast("long").alias("training_rows"),
        lit(model.positive_rows).cast("long").alias("ground_rows"),
    )


@job
def ground_live_classification(
    spark: SparkSession, data_dir: InputSource, warehouse: Warehouse | None = None
) -> DataFrame:
    """Classify every valid message with the saved on-ground model, training it first if missing."""
    warehouse = warehouse or Warehouse.trial(spark)
    if not ml.has_model(warehouse, GROUND_MODEL):
        _retrain_ground_model(warehouse, data_dir)
    model = ml.load_model(warehouse, GROUND_MODEL)
    live_df = read_messages(read_table(spark, data_dir, "state_messages"), LIVE_SCHEMA)
    altitude = col("geo_altitude").alias("altitude")
    input_df = live_df.select("message_id", "icao24", altitude, "velocity")
    scored_df = model.predict(telemetry.impute_ground_features(input_df))
    return scored_df.select(
        *input_df.columns, col(model.prediction_column).cast("long")
    )
