"""Delay models for completed flights."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from millrace import ml
from millrace.operators.flights import IS_COMPLETED, build_clean_flights_query
from millrace.plans.airlines import loading
from millrace.plans.jobs import IS_HOLDOUT, job, train_and_publish
from millrace.session import run_concurrently
from millrace.sources import landing
from millrace.sources.tables import InputSource, build_table_query
from millrace.sources.warehouse import Warehouse

COMPLETED_VIEW = "completed_flights"
LATE_LABEL = "is_arrival_delayed"

REGRESSION_FEATURES = ("carrier", "day_of_week", "dep_delay", "distance")
# Never include the arrival delay: the label is derived from it, so it would leak the target.
CLASSIFIER_FEATURES = (
    "fl_date",
    "carrier",
    "origin",
    "dest",
    "dep_delay",
    "distance",
    "day_of_week",
)
# Small airports have few flights, so regularize categorical weights with a standard normal prior.
CATEGORICAL_PENALTY = 1.0
CLUSTER_FEATURES = ("dep_delay", "arr_delay", "distance")
NUM_CLUSTERS = 5


def _load_completed_flights(
    warehouse: Warehouse, data_dir: InputSource, view: str | None
) -> DataFrame:
    """Read the existing cleaned `view`, or create one over `ontime_flights` if it is None."""
    if view is None:
        source_query = build_table_query(
            warehouse.spark, data_dir, "ontime_flights", IS_COMPLETED
        )
        warehouse.replace_view(COMPLETED_VIEW, build_clean_flights_query(source_query))
    return warehouse.table(view or COMPLETED_VIEW)


def _select_with_holdout_flag(
    flights_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Select `columns` and add a hash-based holdout flag, so duplicates land in the same split."""
    return flights_df.select(*columns).withColumn(IS_HOLDOUT, ml.hash_holdout(columns))


def _has_both_delays() -> Column:
    return isnotnull("dep_delay") & isnotnull("arr_delay")


def _train_and_publish_regression(
    warehouse: Warehouse, rows: DataFrame
) -> ml.LinearModel:
    return train_and_publish(
        warehouse,
        "arrival_delay",
        ml.train_linear,
        rows,
        "arr_delay",
        REGRESSION_FEATURES,
    )


def _train_and_publish_classifier(
    warehouse: Warehouse, rows: DataFrame
) -> ml.LogisticModel:
    train = partial(ml.train_logistic, level_penalty=CATEGORICAL_PENALTY)
    return train_and_publish(
        warehouse, "late_arrival", train, rows, LATE_LABEL, CLASSIFIER_FEATURES
    )


def _train_and_publish_clusters(
    warehouse: Warehouse, rows: DataFrame, k: int = NUM_CLUSTERS
) -> ml.ClusterModel:
    model = ml.train_kmeans(rows.filter(_has_both_delays()), CLUSTER_FEATURES, k)
    ml.save_model(warehouse, "flight_clusters", model)
    warehouse.report("flight_cluster_centres", ml.centroids(model))
    return model


@job
def arrival_delay_regression(
    spark: SparkSession,
    data_dir: InputSource,
    warehouse: Warehouse | None = None,
    *,
    view: str | None = None,
) -> DataFrame:
    """Train, evaluate and save a linear regression of arrival delay, then score every flight.

    `view` names a published cleaned view to train on, such as the loader's `ontime_cleaned`.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    input_df = _select_with_holdout_flag(
        _load_completed_flights(warehouse, data_dir, view),
        [*REGRESSION_FEATURES, "arr_delay"],
    )
    return _train_and_publish_regression(warehouse, input_df).predict(input_df)


@job
def late_arrival_classifier(
    spark: SparkSession,
    data_dir: InputSource,
    warehouse: Warehouse | None = None,
    *,
    view: str | None = None,
) -> DataFrame:
    """Train, evaluate and save a late-arrival classifier, then score every flight.

    The date is encoded as a numeric trend, so new dates do not increase the feature count.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    input_df = _select_with_holdout_flag(
        _load_completed_flights(warehouse, data_dir, view),
        [*CLASSIFIER_FEATURES, LATE_LABEL],
    )
    model = _train_and_publish_classifier(warehouse, input_df)
    return model.predict(input_df).select(
        *input_df.columns,
        col(model.probability_column).alias("prob_delayed"),
        col(model.prediction_column).alias("predicted_delayed"),
    )


@job
def flight_clusters(
    spark: SparkSession,
    data_dir: InputSource,
    warehouse: Warehouse | None = None,
    *,
    view: str | None = None,
    k: int = NUM_CLUSTERS,
) -> DataFrame:
    """Cluster flights by delays and distance, and return each flight with its centroid."""
    warehouse = warehouse or Warehouse.trial(spark)
    input_df = _load_completed_flights(warehouse, data_dir, view).select(
        *CLUSTER_FEATURES
    )
    return _train_and_publish_clusters(warehouse, input_df, k).predict(
        input_df.filter(_has_both_delays())
    )


def train_and_score_loaded_flights(warehouse: Warehouse) -> DataFrame:
    """Train and save all three models on the loader's cleaned view, then score its rows.

    Raises `LookupError` if the view is missing. If it is empty, returns an empty DataFrame and
    leaves the saved models unchanged.
    """
    flights_df = warehouse.table(loading.CLEANED_VIEW)
    input_df = _select_with_holdout_flag(flights_df, flights_df.columns)
    centroid_types = {
        "centroid_id": "long",
        **{f"centroid_{name}": "double" for name in CLUSTER_FEATURES},
    }
    if input_df.isEmpty():
        output_types = {
            "predicted_arr_delay": "double",
            "prob_delayed": "double",
            **centroid_types,
        }
        return input_df.withColumns(
            {name: lit(None).cast(dtype) for name, dtype in output_types.items()}
        )

    trainers = (
        _train_and_publish_regression,
        _train_and_publish_classifier,
        _train_and_publish_clusters,
    )
    regressor, classifier, cluster_model = run_concurrently(
        warehouse.spark, *(partial(train, warehouse, input_df) for train in trainers)
    )
    return cluster_model.predict(
        classifier.with_probability(regressor.predict(input_df))
    ).select(
        *input_df.columns,
        regressor.prediction_column,
        col(classifier.probability_column).alias("prob_delayed"),
        *(when(_has_both_delays(), col(name)).alias(name) for name in centroid_types),
    )


@job
def ontime_archives_to_models(
    spark: SparkSession, data_dir: InputSource, warehouse: Warehouse | None = None
) -> DataFrame:
    """Backfill the on-time archives month by month, then train and apply the three flight models.

    Months are loaded separately, oldest first, so an interrupted backfill keeps its completed
    months. The oldest month is reloaded at the end to pick up its late-arriving files.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    archives_df = landing.select_monthly_archives(
        landing.read_landed_files(spark, data_dir)
    )
    months = list(loading.list_archive_months(archives_df).values())
    for month in [*months, months[0]] if months else [None]:
        loading.ontime_monthly_etl(
            spark, data_dir, warehouse, first_month=month, last_month=month
        )
    return train_and_score_loaded_flights(warehouse)
