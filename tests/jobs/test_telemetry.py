"""Test the aircraft telemetry jobs against pure-Python references and exact model fits."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from millrace import ml, storage
from millrace.operators.telemetry import TRACK_FIELDS, VELOCITY_FEATURES
from millrace.plans.telemetry import live, state_models, states
from tests.support import exact_fits, plain_telemetry
from tests.support.tables import (
    assert_matches_sql,
    assert_same_rows,
    collect_pandas,
    query_pandas,
    reopen_warehouse,
    collect_dicts,
)

AIRBORNE_SQL = """SELECT icao24, query_time_bq, altitude, vertical_rate, heading, velocity
              FROM aircraft_states
              WHERE NOT on_ground AND altitude + vertical_rate + heading + velocity IS NOT NULL"""
GROUND_SQL = """SELECT on_ground, coalesce(altitude, 0) AS altitude, coalesce(velocity, 0) AS velocity
            FROM aircraft_states s
            WHERE NOT on_ground OR on_ground AND coalesce(s.altitude, s.velocity) IS NOT NULL"""


def add_expected_velocity(data_dir, messages, keys):
    airborne = query_pandas(data_dir, AIRBORNE_SQL)
    predict = exact_fits.fit_least_squares(airborne, "velocity", VELOCITY_FEATURES)
    columns = (*keys, *VELOCITY_FEATURES, "velocity")
    rows = [
        {name: (m | {"altitude": m["geo_altitude"]})[name] for name in columns}
        for m in messages
    ]
    predictions = predict(pd.DataFrame(rows, columns=columns)).tolist()
    return [
        row | {"predicted_velocity": p}
        for row, p in zip(rows, predictions, strict=True)
    ]


def test_batch_load(spark, data_dir, warehouse):
    expected = plain_telemetry.expected_batch_states(data_dir)
    assert_same_rows(
        collect_dicts(states.state_batch_load(spark, data_dir, warehouse)), expected
    )
    assert warehouse.last_report("state_batch_load") == {"rows_loaded": len(expected)}
    lines = spark.read.text(warehouse.folder("landing", states.STATES_TABLE, "*"))
    assert lines.count() == len(expected)
    assert lines.where("value LIKE '%:null%'").isEmpty()


def test_empty_batch_writes_no_landing_files(spark, empty_dir, warehouse):
    assert states.state_batch_load(spark, empty_dir, warehouse).collect() == []
    assert not storage.exists(spark, warehouse.folder("landing"))


def test_live_publish(spark, data_dir, warehouse):
    expected = plain_telemetry.published_states(data_dir)
    published_df = live.state_live_publish(
        spark, data_dir, warehouse, files_per_batch=1
    )
    assert_same_rows(collect_dicts(published_df), expected)
    skipped = len(plain_telemetry.expected_batch_states(data_dir)) - len(expected)
    counts = {"published": len(expected), "skipped": skipped}
    assert warehouse.last_report(live.MESSAGES_TABLE) == counts
    messages_df = warehouse.table(live.MESSAGES_TABLE)
    assert messages_df.where(
        "size(json_object_keys(body)) != 17 OR body NOT LIKE '%Z\"}'"
    ).isEmpty()


def test_stream_ingest(spark, data_dir, warehouse):
    valid, rejected = plain_telemetry.parse_queued_messages(data_dir)
    assert_same_rows(
        collect_dicts(live.state_stream_ingest(spark, data_dir, warehouse)), valid
    )
    assert_same_rows(
        collect_dicts(warehouse.table("live_states_rejects").drop("reject_date")),
        rejected,
    )


def test_stream_scoring(spark, data_dir):
    valid, _ = plain_telemetry.parse_queued_messages(data_dir)
    expected = add_expected_velocity(
        data_dir, valid, ["message_id", "icao24", "sensor_timestamp"]
    )
    assert_same_rows(
        collect_dicts(live.state_stream_scoring(spark, data_dir)), expected
    )


def test_model_refresh_scores_with_version_active_at_publish_time(
    spark, data_dir, warehouse
):
    initial = query_pandas(data_dir, AIRBORNE_SQL)
    polled = pd.DataFrame(plain_telemetry.expected_batch_states(data_dir))
    loaded = polled[polled.on_ground.eq(False)].dropna(
        subset=[*VELOCITY_FEATURES, "velocity"]
    )
    expected = []
    for version, rows in enumerate(
        [initial, pd.concat([initial, loaded[initial.columns]])], 1
    ):
        messages = [
            message | {"altitude": message["geo_altitude"]}
            for message in plain_telemetry.parse_queued_messages(data_dir)[0]
            if (message["publish_time"] < live.DEFAULT_REFRESH_TIME) == (version == 1)
        ]
        predictions = exact_fits.fit_least_squares(rows, "velocity", VELOCITY_FEATURES)(
            pd.DataFrame(messages)
        )
        expected += [
            {name: message[name] for name in ("message_id", "publish_time", "icao24")}
            | {
                "model_version": version,
                "training_rows": len(rows),
                "predicted_velocity": value,
            }
            for message, value in zip(messages, predictions.tolist(), strict=True)
        ]
    assert_same_rows(
        collect_dicts(live.live_model_refresh(spark, data_dir, warehouse)), expected
    )
    assert_same_rows(
        collect_dicts(
            live.live_model_refresh(spark, data_dir, reopen_warehouse(warehouse))
        ),
        expected,
    )


def test_retraining_requires_loaded_states_and_replaces_live_model(
    spark, small_dir, warehouse
):
    before = state_models.load_or_train_live_velocity_model(warehouse, small_dir)
    with pytest.raises(LookupError, match="polled_states"):
        state_models.live_model_retrain(spark, small_dir, warehouse)
    assert (
        state_models.load_or_train_live_velocity_model(warehouse, small_dir) == before
    )
    states.state_batch_load(spark, small_dir, warehouse)
    state_models.live_model_retrain(spark, small_dir, reopen_warehouse(warehouse))
    after = state_models.load_or_train_live_velocity_model(warehouse, small_dir)
    assert after.version == 2 and after.training_rows > before.training_rows


def test_model_refresh_on_empty_input_returns_no_rows(spark, empty_dir):
    assert live.live_model_refresh(spark, empty_dir).collect() == []


def test_area_relay(spark, data_dir):
    states_in_area = [
        state
        for state in plain_telemetry.published_states(data_dir)
        if 34 <= (state["latitude"] or 0) <= 34.5
        and -118.5 <= (state["longitude"] or 0) <= -118
    ]
    keys = [
        "poll_id",
        "state_index",
        "icao24",
        "sensor_timestamp",
        "latitude",
        "longitude",
    ]
    expected = add_expected_velocity(data_dir, states_in_area, keys)
    assert_same_rows(collect_dicts(live.live_area_relay(spark, data_dir)), expected)


def test_incremental_retraining_matches_full_fit(spark, data_dir, warehouse):
    loaded = pd.DataFrame(plain_telemetry.expected_batch_states(data_dir))
    rows = loaded[loaded.on_ground.eq(False)].dropna(
        subset=[*VELOCITY_FEATURES, "velocity"]
    )
    expected = exact_fits.fit_least_squares(rows, "velocity", VELOCITY_FEATURES)(rows)

    summary = live.landing_zone_retrain(spark, data_dir, warehouse, files_per_batch=1)
    count, intercept, *weights, mse = summary.first()
    assert count == len(rows)
    np.testing.assert_allclose(
        intercept + rows[list(VELOCITY_FEATURES)] @ weights, expected, 1e-8
    )
    assert mse == pytest.approx(exact_fits.mean_squared_error(rows.velocity, expected))
    assert warehouse.table(live.LANDED_TABLE).count() == len(loaded)
    assert warehouse.table(live.LANDED_PREDICTIONS).count() == len(loaded)


def test_retraining_on_empty_input(spark, empty_dir):
    assert tuple(live.landing_zone_retrain(spark, empty_dir).first()) == (
        0,
        *[None] * 5,
    )


def build_expected_tracks(data_dir):
    tracks = defaultdict(list)
    timestamped = [
        m
        for m in plain_telemetry.parse_queued_messages(data_dir)[0]
        if m["sensor_timestamp"]
    ]
    for message in sorted(
        timestamped, key=lambda m: (m["sensor_timestamp"], m["message_id"])
    ):
        if message["callsign"]:
            tracks[message["callsign"]].append(message)
    return tracks


def test_tracks(spark, data_dir):
    columns = ("callsign", "message_id", "sensor_timestamp", *TRACK_FIELDS)
    expected = [
        {name: point[name] for name in columns}
        | {
            "point_no": point_no,
            "is_start": point_no == 1,
            "is_end": point_no == len(track),
        }
        for track in build_expected_tracks(data_dir).values()
        for point_no, point in enumerate(track, 1)
    ]
    assert_same_rows(collect_dicts(states.flight_tracks(spark, data_dir)), expected)


def test_track_endpoints(spark, data_dir):
    fields = {
        "time": "sensor_timestamp",
        "longitude": "longitude",
        "latitude": "latitude",
    }
    expected = [
        {"callsign": callsign, "points": len(track)}
        | {f"start_{name}": track[0][field] for name, field in fields.items()}
        | {f"end_{name}": track[-1][field] for name, field in fields.items()}
        for callsign, track in build_expected_tracks(data_dir).items()
    ]
    assert_same_rows(
        collect_dicts(states.flight_track_endpoints(spark, data_dir)), expected
    )


def test_velocity_model(spark, data_dir, warehouse):
    result = state_models.velocity_model(spark, data_dir, warehouse)
    assert_matches_sql(
        result.drop("is_holdout", "predicted_velocity"), data_dir, AIRBORNE_SQL
    )
    rows = collect_pandas(result)
    training = rows[~rows.is_holdout]
    predict = exact_fits.fit_least_squares(training, "velocity", VELOCITY_FEATURES)
    np.testing.assert_allclose(rows.predicted_velocity, predict(rows), 1e-8)
    [metrics] = warehouse.last_report("velocity_training")
    min_loss = exact_fits.mean_squared_error(training.velocity, predict(training))
    assert metrics["loss"] == pytest.approx(min_loss)


def test_ground_model_training_and_live_classification(spark, data_dir, warehouse):
    rows = query_pandas(data_dir, GROUND_SQL)
    predict_proba = exact_fits.logistic(rows, "on_ground", ["altitude", "velocity"])

    history = collect_pandas(
        state_models.ground_model_training(spark, data_dir, warehouse)
    )
    assert list(history.iteration) == list(range(max(len(history), 2)))
    assert (history.loss.diff().dropna() <= 1e-10).all()
    min_loss = exact_fits.log_loss(rows.on_ground, predict_proba(rows))
    assert history.loss.iloc[-1] == pytest.approx(min_loss, abs=1e-6)
    assert set(zip(history.training_rows, history.ground_rows, strict=True)) == {
        (len(rows), rows.on_ground.sum())
    }

    classified = collect_pandas(
        state_models.ground_live_classification(spark, data_dir, warehouse)
    )
    expected = [
        {name: message[name] for name in ("message_id", "icao24")}
        | {
            "altitude": message["geo_altitude"] or 0.0,
            "velocity": message["velocity"] or 0.0,
        }
        for message in plain_telemetry.parse_queued_messages(data_dir)[0]
    ]
    assert_same_rows(
        classified.drop(columns="predicted_on_ground").to_dict("records"), expected
    )
    probabilities = predict_proba(classified)
    is_confident = abs(probabilities - 0.5) > 0.05
    assert (classified.predicted_on_ground == (probabilities > 0.5))[is_confident].all()


def test_training_on_empty_input_raises_training_error(spark, empty_dir):
    with pytest.raises(ml.TrainingError, match="no training rows"):
        state_models.ground_model_training(spark, empty_dir)
