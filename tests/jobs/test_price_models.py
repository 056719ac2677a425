"""Test the price models against exact reference fits on data built with DuckDB."""

import datetime as dt
import logging

import numpy as np
import pandas as pd
import pytest

from millrace.operators.bars import HISTORY_FEATURES, QUOTE_FEATURES
from millrace.operators.ticks import ENRICHED_FEATURES
from millrace.operators.volatility import HORIZON
from millrace.plans.prices import bar_models, sql, tick_models
from tests.support import exact_fits
from tests.support.tables import assert_matches_sql, collect_pandas, query_pandas

WEEK_START = pd.Timestamp("2025-11-23", tz="UTC")
NON_COLLINEAR_FEATURES = [
    name for name in ENRICHED_FEATURES if not name.endswith(("_open", "_high", "_low"))
]
BAR_KEY = ["asset", "epoch_s"]


def enriched_ticks(data_dir):
    ticks = query_pandas(data_dir, sql.ENRICHED_TICKS).set_index("tick_id").sort_index()
    return ticks.assign(
        is_usable=ticks.price_usd.notna() & (ticks.ingestion_time >= WEEK_START)
    )


def fit_reference_price_model(training, ridge=0.0):
    return exact_fits.fit_least_squares(
        training, "price_usd", ENRICHED_FEATURES, ridge=ridge
    )


@pytest.fixture(scope="session")
def predictions(spark, data_dir):
    result_df = tick_models.price_combined_model(spark, data_dir)
    return collect_pandas(result_df).set_index("tick_id").sort_index()


def test_combined_model(data_dir, predictions):
    ticks = enriched_ticks(data_dir)
    assert predictions.index.equals(ticks.index)
    assert predictions.actual_price.equals(ticks.price_usd)
    assert ((predictions.data_split != "unused") == ticks.is_usable).all()
    assert (
        0.15
        <= (predictions.data_split == "holdout").sum() / ticks.is_usable.sum()
        <= 0.25
    )

    training = ticks[predictions.data_split == "train"]
    baseline_predictions = exact_fits.fit_least_squares(
        training, "price_usd", NON_COLLINEAR_FEATURES
    )(training)
    training_predictions = predictions.predicted_price[training.index]
    baseline_mse = exact_fits.mean_squared_error(
        training.price_usd, baseline_predictions
    )
    assert exact_fits.mean_squared_error(
        training.price_usd, training_predictions
    ) <= baseline_mse * (1 + 1e-6)
    assert predictions.predicted_price.notna().all()
    absolute_error = (predictions.actual_price - predictions.predicted_price).abs()
    np.testing.assert_allclose(predictions.absolute_error, absolute_error)
    error_pct = 100 * absolute_error / predictions.actual_price.replace(0, np.nan)
    np.testing.assert_allclose(predictions.error_percentage, error_pct, atol=0.005001)


def test_ridge_regularization_keeps_attributions_below_max_price(
    spark, data_dir, warehouse
):
    result_df = tick_models.price_combined_model(spark, data_dir, warehouse, ridge=1e-5)
    rows = collect_pandas(result_df).set_index("tick_id").sort_index()
    ticks = enriched_ticks(data_dir)
    reference_model = fit_reference_price_model(
        ticks[rows.data_split == "train"], ridge=1e-5
    )
    np.testing.assert_allclose(rows.predicted_price, reference_model(ticks), 1e-7)
    explanations = collect_pandas(
        tick_models.price_explanations(spark, data_dir, warehouse)
    )
    assert explanations.attribution.abs().max() < rows.actual_price.max()


def test_as_of_shifts_training_window_and_warns_on_sparse_assets(
    spark, roughened_dir, caplog
):
    as_of = dt.datetime(2025, 11, 29, 12, tzinfo=dt.timezone.utc)
    with caplog.at_level(logging.WARNING):
        rows = collect_pandas(
            tick_models.price_combined_model(spark, roughened_dir, as_of=as_of)
        )
    in_window = rows.ingestion_time.between(as_of - dt.timedelta(days=7), as_of)
    assert (
        (rows.data_split != "unused") == (in_window & rows.actual_price.notna())
    ).all()
    assert "fewer than 10 ticks" in caplog.text and "'unpriced'" in caplog.text


def test_empty_input_returns_no_rows_and_null_metrics(spark, empty_dir):
    assert tick_models.price_dashboard_kpis(spark, empty_dir).collect() == []
    assert tick_models.price_explanations(spark, empty_dir).collect() == []
    assert tuple(tick_models.price_model_metrics(spark, empty_dir).first()) == (
        0,
        *[None] * 6,
    )


def test_model_metrics(spark, data_dir):
    ticks = enriched_ticks(data_dir).query("is_usable")
    training = ticks[ticks.index % 5 != 0]
    holdout = ticks[ticks.index % 5 == 0]
    predicted = fit_reference_price_model(training)(holdout)
    residuals = holdout.price_usd - predicted
    variance = holdout.price_usd.var(ddof=0)
    msle = exact_fits.mean_squared_error(
        np.log1p(holdout.price_usd), np.log1p(predicted)
    )
    expected = {
        "holdout_rows": len(holdout),
        "mean_absolute_error": residuals.abs().mean(),
        "mean_squared_error": (residuals**2).mean(),
        "mean_squared_log_error": msle,
        "median_absolute_error": residuals.abs().median(),
        "r2_score": 1 - (residuals**2).mean() / variance,
        "explained_variance": 1 - residuals.var(ddof=0) / variance,
    }
    metrics = tick_models.price_model_metrics(spark, data_dir).first().asDict()
    assert metrics == pytest.approx(expected, rel=0.01)


def test_explanations(spark, data_dir, predictions):
    rows = collect_pandas(tick_models.price_explanations(spark, data_dir))
    rows = rows.assign(weakness=-rows.attribution.abs())
    rows = rows.sort_values(["tick_id", "weakness", "feature"])
    assert list(rows.attribution_rank) == [1, 2, 3, 4, 5] * len(predictions)
    assert rows.notna().all(axis=None) and rows.baseline_price.nunique() == 1

    per_tick = rows.groupby("tick_id")
    reconstructed_price = (
        per_tick.attribution.sum()
        + per_tick.other_attribution.first()
        + rows.baseline_price[0]
    )
    np.testing.assert_allclose(
        reconstructed_price, per_tick.predicted_price.first(), atol=1e-6
    )
    np.testing.assert_allclose(
        reconstructed_price, predictions.predicted_price, atol=1e-5
    )

    ticks = enriched_ticks(data_dir)
    for feature, feature_rows in rows.groupby("feature"):
        np.testing.assert_allclose(
            feature_rows.feature_value, ticks[feature][feature_rows.tick_id]
        )
        deviation = (
            feature_rows.feature_value
            - ticks[feature][predictions.data_split == "train"].mean()
        )
        weight = (
            feature_rows.attribution @ deviation / max(deviation @ deviation, 1e-12)
        )
        np.testing.assert_allclose(
            feature_rows.attribution, weight * deviation, rtol=1e-6, atol=1e-6
        )


def test_dashboard_kpis(spark, data_dir, predictions, warehouse):
    sorted_predictions = predictions.sort_values(["ingestion_time", "tick_id"])
    recent_by_asset = sorted_predictions.groupby("asset").tail(25).groupby("asset")
    latest = recent_by_asset.tail(1).set_index("asset")
    batch_closes = (
        query_pandas(data_dir, sql.LIVE_VS_BATCH)
        .groupby("asset")
        .last_batch_close.max()
    )
    expected = pd.DataFrame(
        {
            "prediction_time": latest.ingestion_time,
            "live_price": latest.actual_price,
            "last_batch_close": batch_closes[latest.index],
            "recent_ticks": recent_by_asset.size(),
            "recent_from": recent_by_asset.ingestion_time.min(),
            "predicted_price": latest.predicted_price,
            "absolute_error": latest.absolute_error,
            "mean_absolute_error": recent_by_asset.absolute_error.mean(),
            "mean_error_percentage": recent_by_asset.error_percentage.mean(),
        }
    )
    kpis = collect_pandas(tick_models.price_dashboard_kpis(spark, data_dir, warehouse))
    pd.testing.assert_frame_equal(
        kpis.set_index("asset").sort_index(), expected, atol=1e-5
    )
    assert warehouse.table("latest_model_metrics").count() == len(expected)
    assert (
        warehouse.table("recent_price_predictions").count()
        == expected.recent_ticks.sum()
    )
    new_session = spark.newSession()
    sql_by_view = {
        "latest_live_price": sql.LATEST_PRICES,
        "live_vs_batch": sql.LIVE_VS_BATCH,
    }
    for view_name, reference_sql in sql_by_view.items():
        assert_matches_sql(
            new_session.table(warehouse.identifier(view_name)), data_dir, reference_sql
        )


def test_streaming_and_recent_predictions_match_batch(spark, data_dir, predictions):
    recent_predictions = (
        predictions.sort_values(["ingestion_time", "tick_id"]).groupby("asset").tail(25)
    )
    cases = (
        (
            tick_models.tick_prediction_stream(spark, data_dir, files_per_batch=1),
            predictions,
        ),
        (
            tick_models.recent_prediction_errors(spark, data_dir).drop("recency_rank"),
            recent_predictions,
        ),
    )
    for result_df, expected in cases:
        rows = collect_pandas(result_df).set_index("tick_id").sort_index()
        pd.testing.assert_frame_equal(
            rows, expected.drop(columns="data_split").sort_index()
        )


def join_expected_bar_inputs(data_dir, result, label):
    """Join a bar model's output one-to-one with its expected input features."""
    inputs = query_pandas(data_dir, sql.BAR_FEATURES).dropna(
        subset=list(HISTORY_FEATURES)
    )
    quotes = query_pandas(data_dir, sql.BAR_LIVE_FEATURES)[
        [*BAR_KEY, *QUOTE_FEATURES]
    ].fillna(0)
    rows = result.merge(inputs.merge(quotes), on=[*BAR_KEY, label], validate="1:1")
    assert len(rows) == len(inputs) == len(result)
    assert 0.15 <= rows.is_holdout.mean() <= 0.25 or len(rows) < 1000
    return rows


def test_direction_model_and_threshold_tuning(spark, data_dir, warehouse):
    result = collect_pandas(
        bar_models.price_direction_model(spark, data_dir, warehouse)
    )
    rows = join_expected_bar_inputs(data_dir, result, "up_next_min")
    assert (
        rows.prob_up.between(0, 1).all()
        and (rows.predicted_up == (rows.prob_up > 0.5)).all()
    )
    assert (rows.is_hit.isna() == rows.up_next_min.isna()).all()
    training, holdout = (
        split for _, split in rows.dropna(subset=["is_hit"]).groupby("is_holdout")
    )
    reference_model = exact_fits.logistic(training, "up_next_min", bar_models.FEATURES)
    assert exact_fits.log_loss(training.up_next_min, training.prob_up) == pytest.approx(
        exact_fits.log_loss(training.up_next_min, reference_model(training)), abs=1e-6
    )
    assert (holdout.is_hit == (holdout.predicted_up == holdout.up_next_min)).all()
    [metrics] = warehouse.last_report("price_direction_hit_rate")
    assert metrics["hit_rate"] == pytest.approx(holdout.is_hit.mean())
    assert warehouse.table("price_direction_explanations").count() == 5 * len(rows)

    tuning = collect_pandas(bar_models.direction_threshold_tuning(spark, data_dir))
    tuning = tuning.set_index("threshold_pct").sort_index()
    actual_up = holdout.up_next_min == 1
    for threshold, row in tuning.iterrows():
        predicted_up = holdout.prob_up > threshold / 100
        confusion_masks = (
            predicted_up & actual_up,
            predicted_up & ~actual_up,
            ~predicted_up & ~actual_up,
            ~predicted_up & actual_up,
        )
        assert list(row.iloc[:4]) == [mask.sum() for mask in confusion_masks]
    assert list(tuning.index[tuning.is_best]) == [tuning.f1_score.round(9).idxmax()]


def test_next_close_model(spark, data_dir):
    result = collect_pandas(bar_models.next_close_model(spark, data_dir))
    rows = join_expected_bar_inputs(data_dir, result, "next_close")
    reference_model = exact_fits.fit_least_squares(
        rows[~rows.is_holdout], "next_close", bar_models.FEATURES
    )
    np.testing.assert_allclose(
        rows.predicted_next_close, reference_model(rows), rtol=1e-5
    )


def test_volatility_labels_and_split(spark, data_dir):
    rows = collect_pandas(bar_models.volatility_cluster_forecast(spark, data_dir))
    bars = query_pandas(data_dir, sql.BAR_FEATURES).dropna(subset=["return_1"])
    rows = rows.merge(bars, on=BAR_KEY, validate="1:1").sort_values(BAR_KEY)
    assert len(rows) == len(bars) and rows.prob_spell.between(0, 1).all()
    for _, asset_bars in rows.groupby("asset"):
        squared_log_returns = np.log1p(asset_bars.return_1) ** 2
        rolling_volatility = np.sqrt(
            squared_log_returns.rolling(HORIZON, min_periods=1).apply(np.mean, raw=True)
        )
        np.testing.assert_allclose(
            asset_bars.recent_volatility, rolling_volatility, atol=1e-12
        )
        np.testing.assert_allclose(
            asset_bars.coming_volatility, rolling_volatility.shift(-HORIZON), atol=1e-12
        )
        label_overlaps_holdout = asset_bars.data_split.shift(-HORIZON) == "holdout"
        assert not (label_overlaps_holdout & (asset_bars.data_split == "train")).any()
    assert rows[rows.data_split == "train"].is_spell.mean() == pytest.approx(
        0.25, abs=0.03
    )


def test_volatility_forecast_beats_persistence_baseline_on_holdout(spark, large_dir):
    rows = collect_pandas(bar_models.volatility_cluster_forecast(spark, large_dir))
    holdout = rows[rows.data_split == "holdout"].dropna(subset=["is_spell"])
    persistence_scores = holdout.recent_volatility / holdout.spell_threshold
    model_auc = exact_fits.roc_auc(holdout.is_spell, holdout.prob_spell)
    assert model_auc > max(
        0.7, exact_fits.roc_auc(holdout.is_spell, persistence_scores)
    )
