"""Test the flight delay models against exact reference fits."""

import datetime as dt

import numpy as np
import pytest

from millrace import ml
from millrace.plans.airlines import delay_models
from tests.support import exact_fits
from tests.support.tables import (
    assert_matches_sql,
    collect_pandas,
    read_table_rows,
    write_table,
)

COMPLETED_FLIGHTS_CLAUSE = "FROM ontime_flights WHERE cancelled = 0 AND diverted = 0"


def assert_holdout_split(rows, columns):
    distinct_rows = rows.drop_duplicates([*columns, "is_holdout"])
    assert not distinct_rows.duplicated(columns).any()
    assert 0.15 <= distinct_rows.is_holdout.mean() <= 0.25


def test_arrival_delay_regression(spark, data_dir, warehouse):
    result_df = delay_models.arrival_delay_regression(spark, data_dir, warehouse)
    passthrough_df = result_df.drop("is_holdout", "predicted_arr_delay")
    columns = (
        "carrier, day_of_week::VARCHAR AS day_of_week, dep_delay, distance, arr_delay"
    )
    assert_matches_sql(
        passthrough_df, data_dir, f"SELECT {columns} {COMPLETED_FLIGHTS_CLAUSE}"
    )

    rows = collect_pandas(result_df)
    assert_holdout_split(rows, passthrough_df.columns)
    reference_model = exact_fits.fit_least_squares(
        rows[~rows.is_holdout],
        "arr_delay",
        ["dep_delay", "distance"],
        ["carrier", "day_of_week"],
    )
    np.testing.assert_allclose(
        rows.predicted_arr_delay, reference_model(rows), atol=1e-6
    )
    holdout = rows[rows.is_holdout].dropna(subset=["arr_delay"])
    assert warehouse.last_report("arrival_delay_metrics")[
        "mean_squared_error"
    ] == pytest.approx(
        exact_fits.mean_squared_error(holdout.arr_delay, holdout.predicted_arr_delay)
    )


def test_late_arrival_classifier(spark, data_dir, warehouse):
    result_df = delay_models.late_arrival_classifier(spark, data_dir, warehouse)
    passthrough_df = result_df.drop("is_holdout", "prob_delayed", "predicted_delayed")
    columns = """try(make_date(flight_year, flight_month, day_of_month)) AS fl_date, carrier,
                 origin, dest, dep_delay, distance, day_of_week::VARCHAR AS day_of_week,
                 coalesce(arr_delay > 15, false) AS is_arrival_delayed"""
    assert_matches_sql(
        passthrough_df, data_dir, f"SELECT {columns} {COMPLETED_FLIGHTS_CLAUSE}"
    )

    rows = collect_pandas(result_df)
    assert_holdout_split(rows, passthrough_df.columns)
    assert rows.prob_delayed.between(0, 1).all()
    assert (rows.predicted_delayed == (rows.prob_delayed > 0.5)).all()
    training = rows[~rows.is_holdout]
    label = "is_arrival_delayed"
    baseline_model = exact_fits.logistic(
        training, label, ["dep_delay", "distance"], ["carrier"]
    )
    assert exact_fits.log_loss(
        training[label], training.prob_delayed
    ) <= exact_fits.log_loss(training[label], baseline_model(training))
    assert warehouse.last_report("late_arrival_metrics")["roc_auc"] > 0.75


def test_flight_clusters(spark, data_dir, warehouse):
    result_df = delay_models.flight_clusters(spark, data_dir, warehouse)
    feature_names = list(delay_models.CLUSTER_FEATURES)
    features_sql = f"SELECT {', '.join(feature_names)} {COMPLETED_FLIGHTS_CLAUSE} AND dep_delay + arr_delay IS NOT NULL"
    assert_matches_sql(result_df.select(*feature_names), data_dir, features_sql)

    rows = collect_pandas(result_df)
    imputed = rows[feature_names].fillna(rows[feature_names].mean())
    assigned_centroids = rows.set_index("centroid_id")[
        [f"centroid_{name}" for name in feature_names]
    ]
    centroids = assigned_centroids.drop_duplicates().sort_index()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    scale = imputed.std().to_numpy()
    scaled_points = imputed.to_numpy() / scale
    scaled_centroids = centroids.to_numpy() / scale
    distances = np.linalg.norm(scaled_points[:, None] - scaled_centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), rows.centroid_id - 1]
    np.testing.assert_allclose(assigned_distances, distances.min(axis=1), atol=1e-9)
    cluster_means = imputed.groupby(rows.centroid_id).mean().to_numpy() / scale
    assert np.linalg.norm(cluster_means - scaled_centroids, axis=1).max() < 0.05

    first_report = warehouse.last_report("flight_cluster_centres")
    np.testing.assert_allclose(
        [[row[name] for name in feature_names] for row in first_report], centroids
    )
    delay_models.flight_clusters(spark, data_dir, warehouse)
    rerun_report = warehouse.last_report("flight_cluster_centres")
    assert rerun_report == [pytest.approx(row) for row in first_report]


def test_classifier_is_no_worse_than_baseline_with_two_years_of_dates(
    spark, small_dir, tmp_path, warehouse
):
    flights = read_table_rows(small_dir, "ontime_flights")
    for i, flight in enumerate(flights):
        flight_date = dt.date(2023, 1, 1) + dt.timedelta(i % 730)
        flight.update(
            flight_year=flight_date.year,
            flight_month=flight_date.month,
            day_of_month=flight_date.day,
        )
    data_dir = write_table(tmp_path, "ontime_flights", flights)
    label = "is_arrival_delayed"
    scored_df = delay_models.late_arrival_classifier(spark, data_dir, warehouse)
    training = collect_pandas(scored_df).query("~is_holdout")
    baseline_probabilities = exact_fits.logistic(
        training, label, ["dep_delay", "distance"], ["carrier"]
    )(training)
    assert exact_fits.log_loss(
        training[label], training.prob_delayed
    ) <= exact_fits.log_loss(training[label], baseline_probabilities)
    assert len(ml.load_model(warehouse, "late_arrival").weights["fl_date"]) == 1


@pytest.mark.parametrize(
    "job", [delay_models.flight_clusters, delay_models.arrival_delay_regression]
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
